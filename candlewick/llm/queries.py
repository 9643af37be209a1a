"""Apply each corpus operator to the whole ``documents`` table of a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm.bpe import token_report
from candlewick.llm.digests import compare_with_edits
from candlewick.llm.divergence import divergence_report
from candlewick.llm.exact_copies import copies_report
from candlewick.llm.mixing import mix_report
from candlewick.llm.pii import personal_data_report
from candlewick.llm.quality import quality_report
from candlewick.llm.repetition import repetition_report
from candlewick.llm.secret_scan import secret_report
from candlewick.llm.sharding import shard_report
from candlewick.llm.simhash import near_duplicate_report
from candlewick.llm.substrings import repeated_passage_report
from candlewick.session import read_table


def secrets_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, by shape and by entropy."""
    return secret_report(read_table(spark, tables_dir, "documents"))


def quality_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is worth keeping, by its text, site and section."""
    return quality_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def digests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))


def tokens_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of the ids and of the decoded text."""
    return token_report(read_table(spark, tables_dir, "documents"))


def personal_data_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(read_table(spark, tables_dir, "documents"))


def repetition_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats, and whether that is too much."""
    return repetition_report(read_table(spark, tables_dir, "documents"))


def near_duplicates_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicate_report(read_table(spark, tables_dir, "documents"))


def shards_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and place of every document, in 16 shards of nearly equal size."""
    return shard_report(read_table(spark, tables_dir, "documents"))


def repeated_passages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier ones have."""
    return repeated_passage_report(read_table(spark, tables_dir, "documents"))


def mix_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words a mix of all sources takes of every document."""
    return mix_report(read_table(spark, tables_dir, "documents"))


def exact_copies_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return copies_report(read_table(spark, tables_dir, "documents"))


def source_divergence_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the words of every source differ from those of the other sources of its language."""
    return divergence_report(read_table(spark, tables_dir, "documents"))
