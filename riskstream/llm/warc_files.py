"""Executor-side WARC file I/O: write records, scan a byte range, and read from an offset.

Files ending in ``.gz`` contain one gzip member per record.
"""

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
from pyarrow.fs import FileSystem

BLANK_LINE = b"\r\n\r\n"

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 2**20
_INFLATE_BYTES = 2**13


def write_file(uri: str, records: Iterable[bytes]) -> None:
    """Write serialized records to a file sequentially."""
    fs, path = FileSystem.from_uri(uri)
    with fs.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for record in records:
            stream.write(
                zlib.compress(record, 1, _GZIP_FORMAT)
                if uri.endswith(".gz")
                else record
            )


def find_candidates(uri: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the candidate records in a byte range and of their successors.

    A payload may itself contain well-formed records, so a single task can't rule out false
    positives.
    """
    magic, find_end = (
        (_GZIP_MAGIC, _find_gzip_member_end)
        if uri.endswith(".gz")
        else (_VERSION_LINE, _find_record_end)
    )
    with _open_buffered(uri) as stream:
        stream.seek(start)
        window = stream.read(end - start + _VERSION_BYTES)
        offsets = (start + match.start() for match in magic.finditer(window))
        links = [
            (src, dst)
            for src in offsets
            if src < end and (dst := find_end(stream, src))
        ]
    return tuple(np.array(links, np.int64).reshape(-1, 2).T)


def find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Find the first non-candidate offset on each candidate's chain by pointer jumping."""
    next_indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    while (pointers[pointers] != pointers).any():
        pointers = pointers[pointers]
    return successors[pointers]


def read_chain(
    uri: str, start: int, end: int
) -> Iterator[tuple[int, dict | None, bytes | None]]:
    """Yield each record's offset, header fields and payload, from a verified offset up to ``end``.

    On a truncated or corrupt record, yield ``(offset, None, None)`` and stop.
    """
    with _open_buffered(uri) as stream:
        while start < end:
            data, successor = _read_record(stream, start, uri.endswith(".gz"))
            content = io.BytesIO(data)
            fields = _read_header_fields(content)
            block = content.read(int(fields["content-length"])) if fields else None
            if block is None or content.read() != BLANK_LINE:
                yield start, None, None
                return
            is_http = fields.get("content-type", "").startswith("application/http")
            yield start, fields, block.partition(BLANK_LINE)[2] if is_http else block
            start = successor


def _open_buffered(uri: str) -> io.BufferedReader:
    fs, path = FileSystem.from_uri(uri)
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)


def _read_record(
    stream: io.BufferedReader, start: int, is_gzip: bool
) -> tuple[bytes, int | None]:
    chunks = []
    if is_gzip:
        successor = _find_gzip_member_end(stream, start, chunks)
    elif successor := _find_record_end(stream, start):
        stream.seek(start)
        chunks.append(stream.read(successor - start))
    return b"".join(chunks) if successor else b"", successor


def _read_header_fields(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the header at the current position into fields by lowercase name; None if invalid."""
    if not _VERSION_LINE.fullmatch(stream.read(_VERSION_BYTES)):
        return None
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r\n")
        elif ":" in line:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip(" \t\r\n")
        else:
            return None
    return (
        fields
        if re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
        else None
    )


def _find_record_end(stream: io.BufferedReader, start: int) -> int | None:
    stream.seek(start)
    if (fields := _read_header_fields(stream)) is None:
        return None
    block_end = stream.tell() + int(fields["content-length"])
    if block_end > stream.raw.size():
        return None
    stream.seek(block_end)
    return stream.tell() if stream.read(len(BLANK_LINE)) == BLANK_LINE else None


def _find_gzip_member_end(
    stream: BinaryIO, start: int, content: list[bytes] | None = None
) -> int | None:
    stream.seek(start)
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    while not decompressor.eof:
        if not (compressed := stream.read(_INFLATE_BYTES)):
            return None
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error:
            return None
        if content is not None:
            content.append(chunk)
    return stream.tell() - len(decompressor.unused_data)
