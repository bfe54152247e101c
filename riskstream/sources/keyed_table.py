"""A Parquet table with one row per key, updated by micro-batch upserts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskstream.sources.files import Folder

# A table up to this size is cheap enough to rewrite for every micro-batch.
ALWAYS_REWRITE_BYTES = 64 * 2**20
# Larger tables are compacted once pending deltas reach this fraction of the snapshot size.
REWRITE_AT_SHARE = 0.25


class KeyedTable:
    """A merge-on-read table that supports upserts on plain Parquet.

    ``combine`` reduces rows of ``schema`` to one per key. It must be associative and commutative,
    like sum or max.

    Each micro-batch adds a subdirectory named after its stream and epoch, which is used to detect
    redelivered batches. It contains either a full snapshot or, if compaction would cost far more
    than the batch, a delta with only the batch's combined changes. The amortized cost per
    micro-batch is therefore proportional to batch size rather than table size. Superseded
    subdirectories are deleted by the run that wrote them; any left by a stopped run are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._folder = Folder(spark, path)
        self._schema = schema
        self._combine = combine

    def has_epoch(self, epoch_id: int, stream_id: str = "") -> bool:
        """Return whether this micro-batch, or a later one from the same stream, has been merged."""
        commits = (
            name.rpartition("-")[0].split("-", 2) for name in self._folder.names()
        )
        return any(
            stream == stream_id and int(epoch) >= epoch_id
            for _, epoch, stream in commits
        )

    def n_merged(self) -> int:
        """Return the number of micro-batches merged across all streams."""
        return max(
            (int(name.split("-")[0]) + 1 for name in self._folder.names()), default=0
        )

    def merge(self, df: DataFrame, epoch_id: int, stream_id: str = "") -> None:
        """Upsert a micro-batch, skipping it if it has already been merged."""
        if self.has_epoch(epoch_id, stream_id):
            return
        active_dirs = self._current_parts()
        prefix = f"{self.n_merged():012d}-{epoch_id}-{stream_id}"
        if not self._is_worth_rewriting(active_dirs):
            self._folder.write_table_once(f"{prefix}-changes", self._combine(df))
            return
        if active_dirs:
            df = df.unionByName(self._scan(df.sparkSession, active_dirs))
        stale_dirs = [name for name in self._folder.names() if name not in active_dirs]
        self._folder.write_table_once(f"{prefix}-table", self._combine(df))
        # Retain the directories just compacted until the next compaction, for in-flight readers.
        for name in stale_dirs:
            self._folder.discard_own(name)

    def read(self) -> DataFrame:
        """Read the table as of the last merged micro-batch, with one row per key."""
        spark = self._folder.spark
        active_dirs = self._current_parts()
        if not active_dirs:
            return spark.createDataFrame([], self._schema)
        df = self._scan(spark, active_dirs)
        return df if len(active_dirs) == 1 else self._combine(df)

    def _current_parts(self) -> list[str]:
        """Return the directory names of the latest snapshot and all subsequent deltas."""
        names = self._folder.names()
        latest_snapshot = max(
            (name for name in names if name.endswith("-table")), default=""
        )
        return [name for name in names if name >= latest_snapshot]

    def _is_worth_rewriting(self, active_dirs: list[str]) -> bool:
        snapshot_bytes = self._folder.size(active_dirs[0]) if active_dirs else 0
        if snapshot_bytes <= ALWAYS_REWRITE_BYTES:
            return True
        return (
            sum(map(self._folder.size, active_dirs[1:]))
            >= REWRITE_AT_SHARE * snapshot_bytes
        )

    def _scan(self, spark: SparkSession, names: list[str]) -> DataFrame:
        return spark.read.schema(self._schema).parquet(*map(self._folder.path, names))
