"""Spark expressions for word tokenization and shingling."""

import string
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from riskstream.llm.columns import let

_ASCII_SEPARATORS = "".join(
    filter(lambda char: not char.isalnum(), map(chr, range(128)))
)


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace into non-empty tokens, without normalizing them."""
    # Splitting on a single literal character is more than twice as fast as splitting on a regex.
    has_other_whitespace = reduce(or_, map(text.contains, "\t\n\v\f\r"))
    tokens = when(has_other_whitespace, split(text, r"\s")).otherwise(split(text, " "))
    return array_remove(tokens, "")


def ascii_lowercase_words(text: Column) -> Column:
    """Extract runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    normalized = translate(
        text,
        string.ascii_uppercase + _ASCII_SEPARATORS,
        string.ascii_lowercase + " " * len(_ASCII_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def lowercase_words(text: Column) -> Column:
    """Extract lowercased runs of Unicode letters, marks and digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def next_elements(items: Column, index: Column, count: int) -> list[Column]:
    """Return the ``count`` elements after a zero-based index, with nulls past the array's end."""
    return [get(items, index + offset) for offset in range(1, count + 1)]


def shingle_hashes(words: Column, length: int) -> Column:
    """Hash each ``length``-word shingle to 64 bits. Shorter non-empty input yields one shingle."""
    return let(
        padded_shingle_hashes(words, length),
        lambda padded: F.slice(
            padded, 1, greatest(size(padded) - (length - 1), lit(1))
        ),
    )


def padded_shingle_hashes(words: Column, length: int) -> Column:
    """Return :func:`shingle_hashes`, right-padded with the first hash to one element per word.

    Each word is hashed once. A shingle XORs its word hashes, each shifted by its position, so the
    result depends on word order.
    """
    if not 1 <= length <= 16:
        raise ValueError("a shingle has 1 to 16 words")

    def combine_hashes(hashes: Column) -> Column:
        def hash_shingle(first: Column, index: Column) -> Column:
            rest = enumerate(next_elements(hashes, index, length - 1), 1)
            return reduce(
                Column.bitwiseXOR, (shiftleft(word, pos) for pos, word in rest), first
            )

        first_shingle = coalesce(hash_shingle(hashes[0], lit(0)), xxhash64(hashes))
        return transform(
            hashes, lambda word, i: coalesce(hash_shingle(word, i), first_shingle)
        )

    return let(transform(words, lambda word: xxhash64(word)), combine_hashes)
