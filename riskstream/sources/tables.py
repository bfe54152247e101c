"""Parquet tables in a data directory, read with explicit schemas."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskstream.models import Model
from riskstream.sources.files import read_parquet_stream

# Maximum input size per micro-batch when a table is read as a stream.
MAX_MICRO_BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class Table:
    """A table stored as ``<name>.parquet``, either a single file or a directory of files."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_stream(
        self,
        spark: SparkSession,
        data_dir: str,
        batch_bytes: int = MAX_MICRO_BATCH_BYTES,
    ) -> DataFrame:
        """Read the table as a file stream, with at least one file per micro-batch."""
        max_bytes = min(max(batch_bytes, 1), MAX_MICRO_BATCH_BYTES)
        return read_parquet_stream(
            spark, self.path(data_dir), self.schema, maxBytesPerTrigger=max_bytes
        )


MESSAGES = Table(
    "loan_messages",
    "msg_offset bigint, batch_id bigint, broker_time timestamp, msg_key binary, msg_value binary",
)

# Messages without the key and broker time columns, for streams that only decode the payload.
PAYLOADS = Table(MESSAGES.name, "msg_offset bigint, batch_id bigint, msg_value binary")

APPLICATIONS = Table(
    "loan_applications",
    """record_id bigint, batch_id bigint, timestamp_text string, application_id string,
    person_income int, person_home_ownership string, loan_amnt int, loan_intent string,
    loan_int_rate double, loan_percent_income double, previous_loan_defaults_on_file string,
    label int""",
)

REQUESTS = Table(
    "loan_requests",
    """request_id bigint, received_at timestamp, application_id string, person_income int,
    person_home_ownership string, loan_amnt int, loan_intent string, loan_int_rate double,
    previous_loan_defaults_on_file string""",
)

LEARNER_ROWS = Table(
    "learner_rows",
    """row_id bigint, batch_id bigint, vec_size int, vec_indices array<int>,
    vec_values array<double>, label int""",
)

OUTPUT_FILES = Table(
    "output_files",
    "write_id bigint, run_id bigint, file_path string, written_at timestamp, file_text string",
)

SAVED_MODELS = Table(
    "saved_models",
    """model_id bigint, source_batch_id bigint, saved_at timestamp, is_complete boolean,
    rows_seen bigint, home_values array<string>, intent_values array<string>,
    prior_values array<string>, means array<double>, stddevs array<double>,
    weights array<double>, intercept double""",
)

CATEGORY_LEVELS = Table(
    "category_levels",
    "level_id bigint, field_name string, level_index int, category string",
)

SCORECARD_RULES = Table(
    "scorecard_rules",
    """rule_id bigint, scorecard_id bigint, field_name string, comparison string,
    threshold double, match_values array<string>, points int""",
)

EVENTS = Table("events", "event_id bigint, ts timestamp")

ALL_TABLES = (
    MESSAGES,
    APPLICATIONS,
    REQUESTS,
    LEARNER_ROWS,
    OUTPUT_FILES,
    SAVED_MODELS,
    CATEGORY_LEVELS,
    SCORECARD_RULES,
    EVENTS,
)


def read_saved_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all saved models, including incomplete ones, mapped to the model store schema."""
    return SAVED_MODELS.read(spark, data_dir).selectExpr(
        "model_id",
        "source_batch_id AS batch_id",
        "saved_at",
        "is_complete",
        "rows_seen",
        "array(home_values, intent_values, prior_values) AS vocabularies",
        "means",
        "stddevs",
        "weights",
        "intercept",
    )


def read_complete_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the fully saved model versions, which are safe to use."""
    return read_saved_versions(spark, data_dir).where("is_complete")


def read_newest_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the complete model version with the highest model id."""
    latest = (
        read_complete_versions(spark, data_dir)
        .orderBy("model_id", ascending=False)
        .first()
    )
    if latest is None:
        raise LookupError(
            f"{SAVED_MODELS.path(data_dir)} holds no complete model version"
        )
    return Model.from_document(latest.asDict())


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
