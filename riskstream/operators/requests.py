"""Transform raw loan requests, real or synthetic, into labelled records for publishing."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from riskstream import loans
from riskstream.functions import draws
from riskstream.functions.numbers import rounded_ratio
from riskstream.functions.times import format_iso_timestamp

_ID_SALT = "application id"


def with_loan_to_income_ratio(requests: DataFrame) -> DataFrame:
    """Add the loan-to-income ratio, rounded to two decimal places."""
    return requests.withColumn(loans.RATIO, rounded_ratio(loans.AMOUNT, loans.INCOME))


def with_timestamp_text(requests: DataFrame) -> DataFrame:
    """Add ``timestamp_text``, which is ``received_at`` formatted as an ISO timestamp."""
    return requests.withColumn("timestamp_text", format_iso_timestamp("received_at"))


def to_records(requests: DataFrame) -> DataFrame:
    """Add the timestamp text, ratio, risk score and label. Duplicates yield identical records."""
    return loans.SCORECARD.label(
        with_loan_to_income_ratio(with_timestamp_text(requests)), key="request_id"
    )


def fill_application_ids(requests: DataFrame) -> DataFrame:
    """Replace null or empty application ids with generated ones, and add ``id_is_new``.

    Generated ids are derived from ``request_id``, so they are deterministic and unique per request.
    However, a previously generated id can reappear on another request. Generated ids contain a
    marker, so the join that detects collisions for regeneration only runs if the input has one.
    """
    flagged = requests.selectExpr("*", "coalesce(application_id, '') = '' AS id_is_new")
    filled = _generate_ids(flagged, "id_is_new", attempt=0)
    previously_generated = requests.filter(
        col("application_id").contains(draws.UUID_MARKER)
    )
    if previously_generated.isEmpty():
        return filled

    used_ids = previously_generated.selectExpr(
        "application_id", "true AS _is_taken"
    ).distinct()
    generated_df = filled.filter("id_is_new")
    unchanged_df = filled.filter("NOT id_is_new")
    for attempt in count(1):
        joined = generated_df.join(used_ids, "application_id", "left")
        if joined.filter("_is_taken").isEmpty():
            break
        generated_df = _generate_ids(joined, "_is_taken", attempt).drop("_is_taken")
    return unchanged_df.unionByName(generated_df)


def generate_random_requests(arrivals: DataFrame) -> DataFrame:
    """Add an application id and six independent, uniform random attributes per ``request_id``.

    Values are deterministic for a given request, in both batch and streaming queries.
    """
    key, ranges = "request_id", loans.NUMBER_RANGES
    random_cols = {"application_id": draws.uuid(key, _ID_SALT)}
    for name in (loans.INCOME, loans.AMOUNT):
        random_cols[name] = draws.random_int(key, name, *ranges[name])
    random_cols[loans.RATE] = draws.random_double(
        key, loans.RATE, *ranges[loans.RATE], places=1
    )
    for name, values in loans.CATEGORY_VALUES.items():
        random_cols[name] = draws.choice(key, name, values)
    return arrivals.withColumns(random_cols)


def _generate_ids(requests: DataFrame, flag_col: str, attempt: int) -> DataFrame:
    generated_id = when(col(flag_col), draws.uuid("request_id", _ID_SALT, attempt))
    return requests.withColumn(
        "application_id", coalesce(generated_id, "application_id")
    )
