"""Write pages as WARC archives, and read archives of any size in parallel.

The reader scans every byte range of every file for candidate records, each of which links its own
offset to its successor's. Only the chain starting at offset 0 contains real records: payload text
can look like a record, but is unreachable from that chain. Pointer jumping resolves the chain,
first within each range and then across ranges with joins, to find each task's start offset.

Tasks access files through Arrow, so archives can be stored on a shared mount, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sha2,
    to_json,
    when,
)

from riskstream.llm.columns import record, with_lookup
from riskstream.llm.staging import StageFn, checkpoint_result, staging
from riskstream.llm.warc_files import (
    BLANK_LINE,
    find_chain_ends,
    find_candidates,
    read_chain,
    write_file,
)
from riskstream.operators.lookups import broadcast_if_small
from riskstream.sources.files import STAGING, Folder

RANGE_BYTES = 8 * 2**20

# The profile that the WARC 1.1 standard defines for a revisit of an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RANGES_PER_TASK = 8
_BATCH_BYTES = 8 * 2**20


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    compress: bool = True,
) -> None:
    """Write one WARC 1.1 record per row of ``page_id, url, html`` into a new or empty folder.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the lowest ``page_id`` (nulls last) become
    responses, and the rest become revisits of that page. A null id or URL omits the corresponding
    header field, and line breaks in URLs are percent-encoded. Each task writes one staging file,
    which is moved to its final name only after all tasks have succeeded.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.make(STAGING)
    staging_uri = folder.uri(STAGING)
    suffix = ".warc.gz" if compress else ".warc"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (value.as_py() for batch in batches for value in batch["record"])
        if (first := next(records, None)) is not None:
            name = uuid.uuid4().hex + suffix
            write_file(f"{staging_uri}/{name}", chain([first], records))
            yield pa.record_batch([[name]], ["name"])

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _with_revisit_targets(pages, min_revisit_bytes).select(
        _serialize_record(date).alias("record")
    )
    for index, (name,) in enumerate(
        records.mapInArrow(write_partition, "name string").collect()
    ):
        folder.move(f"{STAGING}/{name}", f"part-{index:05d}{suffix}")


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the records of the ``.warc`` and ``.warc.gz`` files at ``path``.

    Each row has ``file, offset, record_type, record_id, page_id, url, refers_to_record``, all
    header ``fields`` keyed by lowercase name, and the ``payload`` without its HTTP header. A
    truncated or corrupt file yields one ``damaged`` row at the failing offset; the rest of the file
    can't be verified and is skipped. ``range_bytes`` affects performance only.
    """
    listing = spark.read.load(path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    with staging(spark, "warc") as stage:
        files = stage(
            listing.filter("length > 0").selectExpr(
                "monotonically_increasing_id() AS file_no",
                "_metadata.file_path AS file",
                "length",
                f"(length - 1) DIV {range_bytes:d} + 1 AS n_ranges",
            )
        )
        n_ranges, max_ranges = files.agg(F.sum("n_ranges"), F.max("n_ranges")).first()
        n_tasks = max(
            (n_ranges or 0) // _RANGES_PER_TASK, spark.sparkContext.defaultParallelism
        )
        range_starts = explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))

        def partition_ranges(ranges: DataFrame) -> DataFrame:
            end = expr(
                f"least((offset DIV {range_bytes:d} + 1) * {range_bytes:d}, length)"
            )
            bounded = ranges.select("file_no", "file", "offset", end.alias("end"))
            return bounded.repartition(n_tasks, "file_no", "offset")

        links = partition_ranges(files.withColumn("offset", range_starts)).mapInArrow(
            _scan_ranges, "file_no long, offset long, target long"
        )
        roots = files.select("file_no", lit(0).cast("long").alias("offset"))
        start_offsets = _find_reachable_offsets(
            roots, stage(links), max_ranges or 1, stage
        )
        verified = checkpoint_result(
            start_offsets.join(files, "file_no").filter("offset < length")
        )

    fields = col("fields")
    return (
        partition_ranges(verified)
        .mapInArrow(
            _read_ranges,
            "file string, offset long, fields map<string,string>, payload binary",
        )
        .select(
            "file",
            "offset",
            when(fields.isNull(), "damaged")
            .otherwise(fields["warc-type"])
            .alias("record_type"),
            fields["warc-record-id"].alias("record_id"),
            fields["warc-page-id"].try_cast("long").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            fields["warc-refers-to"].alias("refers_to_record"),
            "fields",
            "payload",
        )
    )


def index_payloads(records: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to`` for each record.

    Size and SHA-256 are computed from the stored payload. A revisit uses the payload of the
    referenced response, whose page id is ``refers_to``. All three are null if that response is
    missing.
    """
    payload_stats = record(
        page_id=col("page_id"),
        n_bytes=octet_length("payload").cast("long"),
        digest=sha2("payload", 256),
    )
    index = checkpoint_result(
        records.select(
            "record_type", "record_id", "refers_to_record", payload_stats.alias("own")
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = index.filter(is_revisit)
    responses = checkpoint_result(
        index.filter("record_type = 'response'")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(F.min("own").alias("stored"))
    )
    return (
        revisits.join(responses, "refers_to_record", "left")
        .unionByName(index.filter(~is_revisit).withColumn("stored", col("own")))
        .select(
            "own.page_id",
            col("stored.n_bytes").alias("payload_bytes"),
            col("stored.digest").alias("payload_digest"),
            "record_type",
            when(is_revisit, col("stored.page_id")).alias("refers_to"),
        )
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with its ``payload``, ``digest`` and, for revisits, its ``original``."""
    payload = coalesce("html", lit("")).cast("binary")
    page = record(is_nameless=isnull("page_id"), id=col("page_id"), url=col("url"))
    captures = pages.select(page.alias("page"), payload.alias("payload"))
    captures = captures.withColumn("digest", sha2("payload", 256))
    originals = (
        captures.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy(col("digest").alias("key"))
        .agg(F.min("page").alias("page"), count("*").alias("n"))
        .filter("n > 1")
    )

    def select_original(match: Column) -> dict[str, Column]:
        return {"original": when(~match.page.id.eqNullSafe(col("page.id")), match.page)}

    return with_lookup(
        captures, col("digest"), broadcast_if_small(originals), select_original
    )


def _serialize_record(date: str) -> Column:
    page, original = col("page"), col("original")
    is_revisit = original.isNotNull()
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length("payload"),
    }
    http_header = _serialize_header("HTTP/1.1 200 OK", http_fields)
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page, date),
        "WARC-Date": lit(date),
        "WARC-Target-URI": _escape_newlines(page.url),
        "WARC-Page-ID": page.id,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original, date)),
        "WARC-Refers-To-Target-URI": _escape_newlines(original.url),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    return concat(
        _serialize_header("WARC/1.1", warc_fields), http_header, body, lit(BLANK_LINE)
    )


def _serialize_header(first_line: str, fields: dict[str, Column]) -> Column:
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _record_id(page: Column, date: str) -> Column:
    """Build a name-based UUID, so a revisit can reference a record written by another task."""
    name_hash = md5(to_json(record(page=page, digest=col("digest"), date=lit(date))))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _escape_newlines(url: Column) -> Column:
    return replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each candidate record to the first offset on its chain beyond its range, if any."""
    for task in (row for batch in batches for row in batch.to_pylist()):
        offsets, successors = find_candidates(task["file"], task["offset"], task["end"])
        targets = find_chain_ends(offsets, successors)
        is_exit = targets >= task["end"]
        columns = [
            pa.repeat(task["file_no"], is_exit.sum()),
            offsets[is_exit],
            targets[is_exit],
        ]
        yield pa.record_batch(columns, ["file_no", "offset", "target"])


def _find_reachable_offsets(
    roots: DataFrame, links: DataFrame, max_length: int, stage: StageFn
) -> DataFrame:
    """Find offsets reachable from ``roots`` by pointer jumping, for chains up to ``max_length``."""
    join_keys = ["file_no", "offset"]
    # Prune candidates with no incoming link from another range; most are mid-range and have none.
    entry_points = roots.union(links.select("file_no", "target")).distinct()
    reached = roots
    links = links.join(entry_points, join_keys, "semi")
    for _ in range((max_length - 1).bit_length()):
        links = stage(links.select(*join_keys, "target"))
        reached = stage(
            reached.union(reached.join(links, join_keys).select("file_no", "target"))
        )
        next_hops = links.toDF("file_no", "via", "target")
        links = links.withColumnRenamed("target", "via").join(
            next_hops, ["file_no", "via"]
        )
    return reached


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    string_map = pa.map_(pa.string(), pa.string())
    row_type = pa.struct(
        {
            "file": pa.string(),
            "offset": pa.int64(),
            "fields": string_map,
            "payload": pa.binary(),
        }
    )
    rows, n_bytes = [], 0
    for task in (row for batch in batches for row in batch.to_pylist()):
        for offset, fields, payload in read_chain(
            task["file"], task["offset"], task["end"]
        ):
            rows.append((task["file"], offset, fields, payload))
            n_bytes += len(payload or b"") + sum(map(len, (fields or {}).values()))
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
