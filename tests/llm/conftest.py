import pytest
from corpus_rows import SCHEMA, corpus
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def rows():
    return corpus()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The corpus with columns whose names the operators might use themselves."""
    df = spark.createDataFrame(rows, SCHEMA)
    clash = ["size", "site", "shard", "bundle", "print", "root", "id_", "spans", "part", "start", "block", "places", "ids", "words"]
    return df.withColumns({c: F.lit("clash") for c in clash}).repartition(5).cache()


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def careless(spark, rows):
    """Rows with null columns, repeated rows and repeated ids."""
    odd = [*rows[:12], *rows[:3], (None, rows[4][1], None, None, None), (None, None, None, None, None)]
    odd += [(1, "another text under an id in use " * 8, None, "s1", None)]
    return spark.createDataFrame(odd, SCHEMA).cache()
