"""Deterministic pseudo-random columns derived from a row key.

``rand`` depends on partitioning and row order, so task retries and reruns can produce different
values. Hashing the key gives each row the same value regardless of where it is computed. Values
generated with different salts are independent.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    get,
    lit,
    rint,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Fixed middle section of every generated UUID, including the version and variant digits.
UUID_MARKER = "-7a6e-4d1c-9e05-"

_DOUBLE_BITS = 53


def uniform(key: str, salt: str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    bits = shiftrightunsigned(xxhash64(lit(salt), key), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def random_int(key: str, salt: str, low: int, high: int) -> Column:
    """Return a random integer between ``low`` and ``high``, inclusive."""
    return (uniform(key, salt) * (high - low + 1)).cast("int") + low


def random_double(key: str, salt: str, low: float, high: float, places: int) -> Column:
    """Return a random double between ``low`` and ``high``, rounded to ``places`` decimals."""
    return rint((uniform(key, salt) * (high - low) + low) * 10**places) / 10**places


def choice(key: str, salt: str, values: Sequence[str]) -> Column:
    """Pick one of ``values`` uniformly at random."""
    return get(lit(list(values)), random_int(key, salt, 0, len(values) - 1))


def random_bool(key: str, salt: str, probability: float) -> Column:
    """Return true with the given probability."""
    return uniform(key, salt) < probability


def uuid(key: str, salt: str, attempt: int = 0) -> Column:
    """Return an ID in UUIDv4 format. Each ``attempt`` yields a different ID for the same key.

    The first and last eight hex digits come from a hash that is injective on 64-bit integers,
    so distinct keys of that type never collide.
    """
    bits = xxhash64(lit(salt), key)
    high = shiftright(bits, 32).cast("int")
    low = bits.bitwiseAND(2**32 - 1)
    return format_string(f"%08x{UUID_MARKER}{attempt:04x}%08x", high, low)
