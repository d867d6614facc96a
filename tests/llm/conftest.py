import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Builds a small table: table("id long, text string", rows)."""

    def build(schema, rows):
        return spark.createDataFrame(rows, schema)

    return build
