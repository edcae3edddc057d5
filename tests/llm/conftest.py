import pytest


@pytest.fixture
def table(spark):
    """Builds a small table from rows and a schema."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)


@pytest.fixture
def rows():
    """Rows of a table as sorted tuples."""
    return lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
