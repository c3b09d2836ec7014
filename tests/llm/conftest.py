import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Build a documents table from texts, numbered from 1 or with given ids; a clashing column is added."""

    def build(rows):
        rows = [row if isinstance(row, tuple) else (at + 1, row) for at, row in enumerate(rows)]
        # Columns with names that the operators use inside.
        return spark.createDataFrame([(*row, "x", 7) for row in rows], "doc_id long, text string, id string, key int").repartition(3)

    return build
