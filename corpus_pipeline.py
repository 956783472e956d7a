"""From raw documents to token files, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the rows it keeps, with
the columns of ``documents``; the last returns the list of tokenised documents.
Every stage's result is written and read again, so a lost executor never costs
more than the stage at work.

Null texts and empty texts are rejected by the quality rules. Of equal rows one
stays. An empty table gives no documents, and no token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import drop_leaked
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_duplicates import drop_near_duplicates
from tidemark.llm.quality_rules import drop_low_quality
from tidemark.llm.queries import write_and_read_tokens
from tidemark.llm.workspace import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    return drop_low_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaked(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def balance_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mixture reads them, in its order: the order
    of the files written, and of the rows in each."""
    mixed = mix_sources(docs)
    return mixed.repartitionByRange("mix_place").sortWithinPartitions("mix_place").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the mixture, and where each document lies in them. The
    ids follow the order in which ``docs``, a table read from files, is stored:
    a document's key is the number of its file, then its row."""
    number = lambda pattern: F.regexp_extract(F.col("_metadata.file_name"), pattern, 1).try_cast("long")
    file = F.coalesce(number(r"part-(\d+)"), F.lit(0)) * (1 << 13) + F.coalesce(number(r"-c(\d+)\."), F.lit(0))
    placed = docs.select("doc_id", "text", (file * (1 << 30) + F.col("_metadata.row_index")).alias("place"))
    tokens = write_and_read_tokens(placed.select(F.col("place").alias("doc_id"), "text")).withColumnRenamed("doc_id", "place")
    return tokens.join(placed.select("place", "doc_id"), "place").select("doc_id", "place", "start", "n_tokens", "ids_crc32")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark leaks", keep_unleaked),
    ("source mixture", balance_sources),
    ("token files", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
