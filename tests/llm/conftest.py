"""Document DataFrame fixtures for the corpus tests."""

import pytest
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key row rank part size offset words score count start end root node digest weight
copies times group span position component_id n_words n_links message parent _origin a.b""".split()


@pytest.fixture
def documents(table):
    """Build a documents DataFrame from (id, text) pairs."""
    return lambda *rows: table("doc_id long, text string", *rows)


@pytest.fixture
def cluttered():
    """Add columns whose names collide with the operators' internal columns."""
    return lambda df: df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    )
