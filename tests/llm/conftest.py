import os
from pathlib import Path

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def sample_corpus():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    return corpus.write_tables(
        tmp_path_factory.mktemp("corpus"), corpus.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpus.write_tables(tmp_path_factory.mktemp("no-corpus"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def corpus_dir(request):
    """Parametrize a test over the sample, edge-case and empty corpus directories."""
    return request.getfixturevalue(f"{request.param}_corpus")


@pytest.fixture
def no_broadcasts(monkeypatch, spark_conf, many_partitions):
    """Force every join to use its fallback for inputs that are too large to broadcast."""
    spark_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("riskstream.operators.lookups.MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("riskstream.llm.staging.MAX_BROADCAST_BYTES", -1)
