"""Ready-made jobs over a folder of corpus tables: ``documents``, ``labels``,
``pages`` and ``benchmark``. Each takes (spark, tables_dir) and returns a
DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    decontamination,
    infill,
    main_text,
    mixing,
    near_duplicates,
    phrases,
    quality_rules,
    repeated_strings,
    secret_scan,
    sentence_spans,
    spot_signatures,
    token_store,
    web_archive,
)
from tidemark.llm.workspace import new_folder, stored


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, and whether the learned rules keep it."""
    judged = quality_rules.judge_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of passwords, keys and random-looking strings in every document."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_entropy")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading order of all documents, with small sources read more often."""
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "mix_pass", "mix_block", "mix_place")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, tables_dir, "documents")).drop("mark")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, written and read back."""
    return write_and_read_tokens(_table(spark, tables_dir, "documents"))


def write_and_read_tokens(docs: DataFrame) -> DataFrame:
    """Encode ``docs`` with the lower-case word vocabulary of the folder that
    TOKENIZER_DIR names, each text closed by id 2."""
    folder = new_folder(docs.sparkSession, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shards = stored(token_store.write_tokens(docs, folder, tokenizer, end_id=2), "token-shards")
    return token_store.read_digests(docs.sparkSession, folder, shards)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WARC archives of all pages, read back in the order of the capture index."""
    folder = new_folder(spark, "archives")
    runs = stored(web_archive.write_archives(_table(spark, tables_dir, "pages"), folder), "archive-runs")
    return web_archive.capture_history(runs, folder)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = main_text.extract_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the sentences of repeated passages."""
    return sentence_spans.remove_repeated_spans(_table(spark, tables_dir, "documents"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without repeated strings of 200 bytes."""
    return repeated_strings.remove_repeated_strings(_table(spark, tables_dir, "documents")).drop("kept")


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document rearranged for filling in its middle, and of the text rebuilt from that."""
    cut = infill.fill_in_middle(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored_text(F.col("form"), F.col("output")), 256).alias("restored_sha256"),
    )


def fixed_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most firmly bound phrases of each language."""
    return phrases.mine_phrases(_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to an edited copy and to the next document."""
    return spot_signatures.compare_with_edits(_table(spark, tables_dir, "documents"))
