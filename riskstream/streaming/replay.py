"""Replay of stored tables through streaming jobs, for backfills and pre-production testing."""

import json
import math
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskstream.sources.batches import group_files_by_value, write_partitions
from riskstream.sources.files import Folder, temporary_folder
from riskstream.sources.tables import Table
from riskstream.streaming.runs import (
    has_triggered,
    run_available_now,
    run_live,
    running,
)

WriterFactory = Callable[[DataFrame], DataStreamWriter]

SINGLE_FILE_SPLITS = 8

_PLAN_FILE = "plan.json"
_GLOB_SYNTAX = re.compile(r"[][{}*?,\\]")
# A file listing taken before a partition arrives can end a wait early, but not twice in a row.
_WAITS_PER_PART = 3


class Replay:
    """Replays rows as a file stream, with one micro-batch per value of an integer column.

    Epoch ``n`` contains the rows for ``keys[n]``. The plan and checkpoint are stored in ``folder``,
    so a new replay there resumes after a stop or crash, and only appends greater keys.

    If the rows are the table at ``source`` and its files are already split by the column, they are
    streamed in place. Otherwise they are staged once, and the partitions are moved into a watched
    directory one at a time, each after the previous one has been processed.
    """

    def __init__(
        self, rows: DataFrame, by: str, folder: Folder, source: str | None = None
    ):
        self.checkpoint = folder.subfolder("checkpoint")
        self._folder = folder
        self._schema = rows.schema
        self._source = source
        self._plan = (
            json.loads(folder.read_text(_PLAN_FILE))
            if folder.exists(_PLAN_FILE)
            else []
        )
        if new_steps := self._further_steps(rows, by):
            self._plan += new_steps
            folder.write_text(_PLAN_FILE, json.dumps(self._plan))

    @property
    def keys(self) -> list[int | None]:
        """The batch keys in epoch order: ascending, nulls last."""
        return [step["key"] for step in self._plan]

    def key_of(self, epoch: int) -> int | None:
        """Return the batch key shared by all rows in an epoch."""
        return self._plan[epoch]["key"]

    def play(self, writer_factory: WriterFactory, until: int | None = None) -> None:
        """Run a stream writer over all uncommitted epochs, or only those before ``until``."""
        n_committed = max(map(int, self.checkpoint.names("commits")), default=-1) + 1
        pending = range(len(self._plan))[n_committed:until]
        for is_staged, epochs in groupby(
            pending, lambda epoch: "part" in self._plan[epoch]
        ):
            if is_staged:
                self._play_staged(writer_factory, epochs)
            else:
                for epoch in epochs:
                    run_available_now(
                        writer_factory(self._stream_in_place(epoch)), self.checkpoint
                    )

    def discard_played_parts(self) -> None:
        """Delete the partitions this replay staged and delivered. Call after all epochs commit."""
        for epoch in range(len(self._plan)):
            self._folder.discard_own(f"inbox/{epoch}")

    def _further_steps(self, rows: DataFrame, by: str) -> list[dict]:
        if None in self.keys:
            return []
        max_key = max(self.keys, default=-math.inf)
        if files := self._source and group_files_by_value(rows, by):
            return [
                {"key": key, "files": paths}
                for key, paths in files.items()
                if key > max_key
            ]
        partitions = write_partitions(
            rows.filter(rows[by] > max_key) if self._plan else rows, by, self._folder
        )
        return [
            {"key": key, "part": partition_dir}
            for key, partition_dir in partitions.items()
        ]

    def _stream_in_place(self, epoch: int) -> DataFrame:
        """Stream only this epoch's source files, regardless of file age."""
        source = Folder(self._folder.spark, self._source)
        uris = [source.uri(), *self._plan[epoch]["files"]]
        root, *paths = (unquote(urlsplit(uri).path) for uri in uris)
        patterns = (
            _GLOB_SYNTAX.sub(r"\\\g<0>", path.removeprefix(f"{root}/"))
            for path in paths
        )
        reader = source.spark.readStream.schema(self._schema)
        reader = reader.options(basePath=source.root, maxFileAge="36500d")
        return reader.parquet(source.path(f"{{{','.join(patterns)}}}"))

    def _play_staged(
        self, writer_factory: WriterFactory, epochs: Iterable[int]
    ) -> None:
        reader = self._folder.spark.readStream.schema(self._schema)
        stream = reader.parquet(self._folder.make("inbox"), recursiveFileLookup=True)
        with running(writer_factory(stream), self.checkpoint) as query:
            for epoch in epochs:
                # The partition may already have been moved to the inbox just before a crash.
                if self._folder.exists(partition_dir := self._plan[epoch]["part"]):
                    self._folder.move(partition_dir, f"inbox/{epoch}")
                self._await_commit(query, epoch)

    def _await_commit(self, query: StreamingQuery, epoch: int) -> None:
        for _ in range(_WAITS_PER_PART):
            query.processAllAvailable()
            if not query.isActive:
                raise query.exception() or InterruptedError(
                    "the replay was stopped from outside"
                )
            if self.checkpoint.exists(f"commits/{epoch}"):
                return
        raise RuntimeError(
            f"{self._folder.root} lacks the rows or the checkpoint of epoch {epoch}"
        )


@contextmanager
def replay_of(
    rows: DataFrame, by: str = "batch_id", source: str | None = None
) -> Iterator[Replay]:
    """Yield a temporary replay whose staged data and checkpoint are deleted on exit."""
    with temporary_folder(rows.sparkSession, "replay") as folder:
        yield Replay(rows, by, folder, source)


def replay_with_restart(
    spark: SparkSession, table: Table, data_dir: str, writer_factory: WriterFactory
) -> None:
    """Stream up to half of a table's files, stop, and restart from the checkpoint for the rest.

    Files are read in place, except that a single-file table is first copied into multiple files,
    because a file stream cannot stop partway through a file.
    """
    with temporary_folder(spark, "replay") as temp_dir:
        if Folder(spark, table.path(data_dir)).is_file():
            _write_several_files(table.read(spark, data_dir), table.path(temp_dir.root))
            data_dir = temp_dir.root
        half_size = Folder(spark, table.path(data_dir)).size() // 2
        checkpoint = temp_dir.subfolder("checkpoint")

        initial_writer = writer_factory(
            table.read_stream(spark, data_dir, batch_bytes=half_size)
        )
        run_live(initial_writer, checkpoint, interval="1 day", until=has_triggered)
        run_available_now(
            writer_factory(table.read_stream(spark, data_dir)), checkpoint
        )


def _write_several_files(rows: DataFrame, path: str) -> None:
    rows_per_file = math.ceil(rows.count() / SINGLE_FILE_SPLITS)
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
