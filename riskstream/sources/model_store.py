"""Storage for a trainer's output: all model versions and one metrics document per batch.

::

    models/model_<model id>_batch_<batch id>.json    weights, counters and feature state
    models/_tables/<kind>/tables=<name>/             Parquet tables for a wide model
    metrics/batch_<batch id>_metrics.json            accuracy, loss and row counts

A document is renamed to its final path only once fully written, so partial writes are never read.
File names are derived from the ids, so repeating a save does not create duplicate documents.
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import replace
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, format_string

from riskstream.models import Evaluation, Model
from riskstream.sources.files import Folder

VERSION_SCHEMA = """model_id bigint, batch_id bigint, saved_at timestamp, rows_seen bigint,
    vocabularies array<array<string>>, means array<double>, stddevs array<double>,
    weights array<double>, intercept double"""

METRICS_SCHEMA = """batch_id bigint, model_id bigint, accuracy double, log_loss double,
    n_rows bigint, n_used bigint, n_correct bigint"""

_METRICS_NAME = "batch_%d_metrics.json"
_MODEL_NAME = "model_%d_batch_%d.json"
_MODEL_NAME_PATTERN = re.compile(r"model_(-?\d+)_batch_-?\d+\.json")
# Points to the latest version, so it can be loaded without listing the directory.
_LATEST_POINTER_PATH = "models/_newest"
_TABLES_DIR = "models/_tables"


class ModelStore:
    """Saves and loads model versions and metrics under an output directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.folder = Folder(spark, output_dir)

    def save_metrics(self, model: Model, n_rows: int, evaluation: Evaluation) -> None:
        """Save a model's metrics on its training batch of ``n_rows``, overwriting earlier ones."""
        document = {
            "batch_id": model.batch_id,
            "model_id": model.model_id,
            "accuracy": evaluation.accuracy,
            "log_loss": evaluation.log_loss,
            "n_rows": n_rows,
            "n_used": evaluation.n_used,
            "n_correct": evaluation.n_correct,
        }
        self.folder.write_text(
            f"metrics/{_METRICS_NAME % model.batch_id}", json.dumps(document)
        )

    def save_model(self, model: Model) -> None:
        """Save a version keyed by model id and batch id, retaining all other versions."""
        filename = _MODEL_NAME % (model.model_id, model.batch_id)
        document = model.to_document() | {"saved_at": datetime.now(UTC).isoformat()}
        if model.is_wide:
            document["tables"] = self._save_tables(model)
        # Write the pointer first. If the save is interrupted, the dangling pointer is ignored.
        self.folder.write_text(
            _LATEST_POINTER_PATH,
            max(filename, self._newest_name() or filename, key=_model_id),
        )
        self.folder.write_text(f"models/{filename}", json.dumps(document))

    @contextmanager
    def new_generation(self) -> Iterator["ModelStore"]:
        """Yield an empty staging store that replaces all versions and metrics on success."""
        staging_dir = self.folder.draft_name()
        yield ModelStore(self.folder.spark, self.folder.path(staging_dir))
        stale_dirs = [
            name for name in ("models", "metrics") if self.folder.exists(name)
        ]
        self.folder.swap_in(staging_dir, stale_dirs)

    def import_versions(self, versions_df: DataFrame) -> None:
        """Import a DataFrame with one row per model version and an ``is_complete`` flag.

        Executors write every version to a staging directory. Only complete versions are moved to
        their final paths; the rest remain uncommitted, like any interrupted save.
        """
        staging_dir = self.folder.draft_name()
        (
            versions_df.withColumn(
                "name", format_string(_MODEL_NAME, "model_id", "batch_id")
            )
            .write.partitionBy("is_complete", "name")
            .json(
                self.folder.path(staging_dir),
                timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            )
        )
        complete_dir = f"{staging_dir}/is_complete=true"
        self.folder.write_text(_LATEST_POINTER_PATH, "")
        for partition_dir in self.folder.names(complete_dir):
            (part_file,) = self.folder.names(f"{complete_dir}/{partition_dir}")
            filename = partition_dir.removeprefix("name=")
            self.folder.move(
                f"{complete_dir}/{partition_dir}/{part_file}", f"models/{filename}"
            )

    def load_model(self) -> Model:
        """Return the version with the highest model id, or an untrained model if none exists."""
        filename = self._newest_name()
        if filename is None:
            return Model()
        document = json.loads(self.folder.read_text(f"models/{filename}"))
        model = Model.from_document(document)
        return (
            self._with_tables(model, document["tables"])
            if "tables" in document
            else model
        )

    def versions(self) -> DataFrame:
        """Return all committed versions. Wide models include all weights but no vocabularies."""
        if not self.folder.exists(f"{_TABLES_DIR}/weights"):
            return self._documents("models", VERSION_SCHEMA)
        one_hot_weights_df = (
            self.folder.subfolder(f"{_TABLES_DIR}/weights")
            .read_table("slot int, weight double, tables string")
            .groupBy("tables")
            .agg(expr("sort_array(collect_list(struct(slot, weight))).weight AS flags"))
        )
        return (
            self._documents("models", f"{VERSION_SCHEMA}, tables string")
            .join(one_hot_weights_df, "tables", "left")
            .withColumn("weights", expr("coalesce(flags || weights, weights)"))
            .drop("tables", "flags")
        )

    def metrics(self) -> DataFrame:
        """Return all metrics documents as a DataFrame."""
        return self._documents("metrics", METRICS_SCHEMA)

    def history(self) -> DataFrame:
        """Join each training batch's metrics with the model version it produced."""
        return self.metrics().join(self.versions(), ["batch_id", "model_id"])

    def _newest_name(self) -> str | None:
        # The pointer may be missing, or a running trainer may replace it during the read.
        with suppress(Py4JJavaError):
            latest_filename = self.folder.read_text(_LATEST_POINTER_PATH)
            if latest_filename and self.folder.exists(f"models/{latest_filename}"):
                return latest_filename
        filenames = filter(_MODEL_NAME_PATTERN.fullmatch, self.folder.names("models"))
        return max(filenames, key=_model_id, default=None)

    def _save_tables(self, model: Model) -> str:
        tables_id = uuid.uuid4().hex
        tables = {
            "vocabulary": model.features.table,
            "weights": model.coefficients.table,
            "resting": model.resting_table,
        }
        for kind, df in tables.items():
            if df is not None:
                self.folder.write_table_once(
                    f"{_TABLES_DIR}/{kind}/tables={tables_id}", df
                )
        return tables_id

    def _with_tables(self, model: Model, name: str) -> Model:
        def load_table(kind: str) -> DataFrame | None:
            table_folder = self.folder.subfolder(f"{_TABLES_DIR}/{kind}/tables={name}")
            return (
                table_folder.spark.read.parquet(table_folder.root)
                if table_folder.exists()
                else None
            )

        return replace(
            model,
            features=replace(model.features, table=load_table("vocabulary")),
            coefficients=replace(model.coefficients, table=load_table("weights")),
            resting_table=load_table("resting"),
        )

    def _documents(self, subfolder: str, schema: str) -> DataFrame:
        spark = self.folder.spark
        if not self.folder.exists(subfolder):
            return spark.createDataFrame([], schema)
        path = self.folder.path(subfolder)
        return spark.read.json(path, schema, mode="FAILFAST", pathGlobFilter="*.json")


def _model_id(name: str) -> int:
    return int(_MODEL_NAME_PATTERN.fullmatch(name)[1])
