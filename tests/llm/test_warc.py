"""Test WARC round trips, including payloads that look like WARC records. All pages are synthetic."""

import gzip
import random
import re
from pathlib import Path

import pytest

from riskstream.llm.jobs import archive_pages
from riskstream.llm.tables import PAGES
from riskstream.llm.warc import index_payloads, read_warc, write_warc
from riskstream.llm.warc_files import find_candidates
from riskstream.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    generate_prose,
    sha256,
    read_stored_rows,
    with_colliding_columns,
)
from tests.support import assert_same_rows, spark_rows


def make_raw_warc_record(block: bytes, extra_content_length: int = 0) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n"
    return header % (len(block) + extra_content_length) + block + b"\r\n\r\n"


def expected_index(pages: list[tuple]) -> list[dict]:
    def build_entry(page_id: int | None, html: str) -> dict:
        original_id = min(
            (n for n, _, other in pages if other == html and n is not None),
            default=None,
        )
        is_revisit = len(html.encode()) >= 100 and page_id != original_id
        return {
            "page_id": page_id,
            "payload_bytes": len(html.encode()),
            "payload_digest": sha256(html),
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": original_id if is_revisit else None,
        }

    return [build_entry(page_id, html or "") for page_id, _, html in pages]


def test_job_indexes_every_page(spark, corpus_dir):
    pages = [tuple(row.values()) for row in read_stored_rows(corpus_dir, "pages")]
    assert_same_rows(
        spark_rows(archive_pages(spark, corpus_dir)), expected_index(pages)
    )


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_with_small_byte_ranges(spark, tmp_path, compress):
    fake_record = make_raw_warc_record(b"made up").decode()
    # Embedded fake records that end at another fake, at the next real record, or far past EOF.
    record_like_payloads = [
        fake_record * 400,
        fake_record[:-4],
        make_raw_warc_record(b"", 10**15).decode(),
        "WARC/1.1\r\n" * 500,
    ]
    payloads = [
        *record_like_payloads,
        None,
        "",
        "é" * 50,
        "é" * 49 + "e",
        generate_prose(0, 3_000),
        "\r\n\r\n",
    ]
    pages = [
        (30 - n, f"http://example.org/{n}", html) for n, html in enumerate(payloads * 2)
    ]
    pages += [
        pages[-2],
        (None, None, "é" * 50),
        (40, "http://x/\r\nContent-Length: 1", "text"),
    ]
    df = with_colliding_columns(create_small_dataframe(spark, pages, PAGES.schema))
    path = f"{tmp_path}/an archive"

    write_warc(df.coalesce(2), path, compress=compress)
    records = read_warc(spark, path, range_bytes=4_001)

    assert_same_rows(spark_rows(index_payloads(records)), expected_index(pages))
    assert (
        records.filter("page_id = 40").first().url == "http://x/%0D%0AContent-Length: 1"
    )
    with pytest.raises(FileExistsError):
        write_warc(df, path)


def test_written_files_can_be_parsed_sequentially(spark, tmp_path):
    pages = [(n, f"http://example.org/{n}", "é" * 80) for n in (1, 2)]
    write_warc(
        create_small_dataframe(spark, pages, PAGES.schema).coalesce(1), str(tmp_path)
    )

    rest = gzip.decompress((tmp_path / "part-00000.warc.gz").read_bytes())
    headers = {}
    while rest:
        header, rest = rest.split(b"\r\n\r\n", 1)
        fields = dict(re.findall(r"(?m)^([\w-]+): ([^\r]*)", header.decode()))
        length = int(fields["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and rest[length : length + 4] == b"\r\n\r\n"
        )
        headers[fields["WARC-Type"]], rest = fields, rest[length + 4 :]

    assert headers["revisit"]["WARC-Refers-To"] == headers["response"]["WARC-Record-ID"]
    assert headers["revisit"]["WARC-Payload-Digest"] == f"sha256:{sha256('é' * 80)}"


@pytest.mark.parametrize("name", ["nested.warc", "nested.warc.gz"])
def test_nested_records_are_candidates_but_are_not_returned(spark, tmp_path, name):
    def maybe_compress(record: bytes) -> bytes:
        return (
            gzip.compress(record, compresslevel=0) if name.endswith(".gz") else record
        )

    rng = random.Random(0)
    blocks = [
        maybe_compress(make_raw_warc_record(rng.randbytes(40))) * n for n in range(8)
    ]
    file = Path(tmp_path, name)
    # Deliberately truncate the last record.
    file.write_bytes(
        b"".join(maybe_compress(make_raw_warc_record(block)) for block in blocks)[:-9]
    )

    *complete, truncated = spark_rows(
        read_warc(spark, str(tmp_path), range_bytes=600), "offset"
    )

    assert len(find_candidates(file.as_uri(), 0, file.stat().st_size)[0]) > 30
    assert [row["payload"] for row in complete] == blocks[:-1]
    assert (truncated["record_type"], truncated["payload"]) == ("damaged", None)
