"""Predefined jobs: functions that take a SparkSession and a data directory and return a DataFrame.

Jobs that write output use a new directory under ``spark.checkpoint.dir``, or ``output_dir`` if they
accept one. A module's companion ``<module>_sql.py`` defines its expected results in DuckDB SQL.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from riskstream.plans import (
    audits,
    deployments,
    evaluation,
    features,
    intake,
    monitoring,
    publishing,
    scorecards,
    scoring,
    stream_training,
    training,
)

_MODULES = (
    publishing,
    scorecards,
    intake,
    monitoring,
    audits,
    features,
    stream_training,
    training,
    scoring,
    evaluation,
    deployments,
)

# Registry of all public functions defined in the modules above, keyed by name.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
