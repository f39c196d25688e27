import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from riskloom.llm.queries import TOKENIZER, corpus_encoder
from riskloom.llm.tokenizing import tokenizer_path
from riskloom.operators import joins
from riskloom.session import session_settings
from riskloom.sources.scratch import materialize
from tests.llm.corpus import make_edge_case_documents


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("awkward") / "documents.parquet")
    make_edge_case_documents(spark).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(awkward):
    return materialize(awkward.drop("a.b").filter("false"))


@pytest.fixture(scope="session")
def encoder():
    return corpus_encoder()


@pytest.fixture(scope="session")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins, so small tables are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def forbid_broadcasts(many_partitions, monkeypatch):
    """Return a callable that disables broadcasting for all subsequent lookup joins."""
    return lambda: monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)


@pytest.fixture
def stored_frames(monkeypatch):
    """Capture every DataFrame written to Parquet during the test, so its query plan can be inspected."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return written_dfs
