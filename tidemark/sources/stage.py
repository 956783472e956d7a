"""The stage: a folder of landed files, listed and read as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def relative_path(path, root: str):
    """The part of a file URI after the stage root, with a leading slash."""
    bare = root.rstrip("/")
    if "://" in bare:
        bare = bare.split("://", 1)[1]
    if bare.startswith("file:"):
        bare = bare[len("file:"):]
    pos = F.instr(path, bare)
    return path.substr(pos + F.lit(len(bare)), F.length(path))


def list_stage(spark: SparkSession, stage_dir: str) -> DataFrame:
    """One row per file under ``stage_dir`` (subfolders included): path
    relative to the stage, exact byte size and modification time.  File
    contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(stage_dir)
    return files.select(
        relative_path(F.col("path"), stage_dir).alias("file_path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def split_lines(files: DataFrame, root: str) -> DataFrame:
    """(file_path, line_no, line) from whole-file rows (``value`` text and
    ``_tm_path``).  Lines end at ``\\n``; a carriage return stays in the
    line, and a final newline ends the last line rather than starting one."""
    body = F.regexp_replace(F.col("value"), "\n\\z", "")
    lines = files.select(
        relative_path(F.col("_tm_path"), root).alias("file_path"),
        F.when(F.col("value") == "", F.array()).otherwise(F.split(body, "\n", -1)).alias("_tm_lines"),
    )
    return lines.select("file_path", F.posexplode("_tm_lines").alias("_tm_pos", "line")).select(
        "file_path", (F.col("_tm_pos") + 1).cast("int").alias("line_no"), "line"
    )


def read_stage_lines(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Every file of the stage as (file_path, line_no, line).  A file is read
    whole, as the unit a load accepts or quarantines."""
    files = (
        spark.read.option("recursiveFileLookup", "true").text(stage_dir, wholetext=True)
        .withColumn("_tm_path", F.col("_metadata.file_path"))
    )
    return split_lines(files, stage_dir)
