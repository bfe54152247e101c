"""Helpers to run a checkpointed streaming query, once over a backlog or live on a trigger."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskstream.sources.files import Folder

POLL_SECONDS = 0.1

_FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
_PLAIN_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def run_available_now(writer: DataStreamWriter, checkpoint: Folder) -> None:
    """Process all data currently available in the source, then stop."""
    with running(writer.trigger(availableNow=True), checkpoint) as query:
        query.awaitTermination()


def run_live(
    writer: DataStreamWriter,
    checkpoint: Folder,
    interval: str,
    until: Callable[[StreamingQuery], bool] = lambda query: False,
) -> None:
    """Trigger every ``interval``; stop when ``until`` returns true, on interrupt or on failure."""
    with running(writer.trigger(processingTime=interval), checkpoint) as query:
        while not (query.awaitTermination(POLL_SECONDS) or until(query)):
            continue


def has_triggered(query: StreamingQuery) -> bool:
    """Return whether the query has completed its first trigger, which fires on startup."""
    return query.lastProgress is not None


def has_caught_up(query: StreamingQuery) -> bool:
    """Return whether the query's last reported trigger found no new data."""
    progress = query.lastProgress
    return bool(progress) and all(
        src.startOffset == src.endOffset for src in progress.sources
    )


def get_running_stream_id(batch_df: DataFrame) -> str:
    """Return the calling stream's checkpointed query id. Call from within ``foreachBatch``.

    A new checkpoint has a new id and restarts its epochs at 0, so both the id and the epoch are
    needed to tell whether a micro-batch has already been written.
    """
    return (
        batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        or "none"
    )


@contextmanager
def running(writer: DataStreamWriter, checkpoint: Folder) -> Iterator[StreamingQuery]:
    """Start a query from its checkpoint, yield it, and always stop it on exit."""
    with _use_local_checkpoint_manager(checkpoint):
        query = writer.start(checkpointLocation=checkpoint.root)
        try:
            yield query
        finally:
            query.stop()


@contextmanager
def _use_local_checkpoint_manager(checkpoint: Folder) -> Iterator[None]:
    """Temporarily use the FileSystem-based manager for local checkpoints, if none is configured.

    On a local or mounted disk the default manager is no safer, but spawns several shell commands
    for every rename, which nearly doubles the duration of a small micro-batch.
    """
    conf = checkpoint.spark.conf
    if not checkpoint.is_local or conf.get(_FILE_MANAGER, None):
        yield
        return
    conf.set(_FILE_MANAGER, _PLAIN_FILE_MANAGER)
    try:
        yield
    finally:
        conf.unset(_FILE_MANAGER)
