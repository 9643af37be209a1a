"""From raw documents to token ids: the corpus stages in order, each on what the last one kept.

Every stage takes (spark, docs, tables_dir). ``run`` writes each result to the shared
checkpoint folder and starts the next stage from these files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm.bpe import encode_documents
from candlewick.llm.common import saved
from candlewick.llm.mixing import mixed_documents
from candlewick.llm.pii import mask_personal_data
from candlewick.llm.quality import drop_poor_documents
from candlewick.llm.simhash import drop_near_duplicates
from candlewick.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_poor_documents(docs, read_table(spark, tables_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by the names of its kinds."""
    return mask_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents of each source, some of them twice, until it has its target weight."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every text to token ids."""
    return encode_documents(docs).select("doc_id", "source", "lang", "ids")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", mask_private),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
