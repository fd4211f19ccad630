import pytest

from shelfcast.llm.vocabulary import Vocabulary
from shelfcast.operators import relations
from tests.llm.corpus import make_edge_case_documents


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def odd(spark):
    """Return edge-case documents with extra columns that collide with operator column names."""
    return spark.createDataFrame(make_edge_case_documents())


@pytest.fixture
def as_if_large(monkeypatch):
    """Disable broadcasting of lookup tables and treat every repeated key as a hot key."""
    monkeypatch.setattr(relations, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(relations, "HOT_KEY_ROWS", 2)
