"""Structured Streaming jobs that move files: the landing relay, the CSV
auto-ingest into staging, and the consumer of a change log.

Each job is a file-source stream driven into ``foreachBatch``.  The stream
checkpoint records which files were taken by which micro-batch, and every
batch writes its output under ``batch=<id>``, overwriting on a replay, so a
restart on the same checkpoint neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.store import finished_folders
from tidemark.sources.csv_lines import parse_lines
from tidemark.sources.stage import relative_path, split_lines
from tidemark.spec import CUSTOMER, Dimension


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, every: str) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def relay_files(
    spark: SparkSession, watched_dir: str, stage_dir: str, checkpoint: str,
    available_now: bool = True, every: str = "1 minute", files_per_batch: int | None = None,
) -> StreamingQuery:
    """Forward every new file under ``watched_dir`` to the same relative path
    under ``stage_dir``, byte for byte, exactly once across restarts."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.load(watched_dir)
    watched = watched_dir

    target_root = stage_dir.rstrip("/")

    def copy_rows(rows):
        """Write each file's bytes under the stage (runs on executors).  The
        copy goes to a temporary name next to its target and is renamed into
        place, so readers of the stage never see half a file."""
        import uuid as _uuid

        from pyarrow import fs as pafs

        for row in rows:
            target = f"{target_root}{row['rel']}"
            if "://" in target:
                filesystem, path = pafs.FileSystem.from_uri(target)
            else:
                filesystem, path = pafs.LocalFileSystem(), target.removeprefix("file:")
            parent = path.rsplit("/", 1)[0]
            filesystem.create_dir(parent, recursive=True)
            temp = f"{parent}/.tm-{_uuid.uuid4().hex}.part"
            with filesystem.open_output_stream(temp) as out:
                out.write(bytes(row["content"]))
            filesystem.move(temp, path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.select(relative_path(F.col("path"), watched).alias("rel"), "content")
        files.foreachPartition(copy_rows)

    return _start(stream, handle, checkpoint, available_now, every)


def staged_file_lines(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Each staged file with its number of newline-terminated lines."""
    files = spark.read.option("recursiveFileLookup", "true").text(stage_dir, wholetext=True)
    files = files.withColumn("_tm_path", F.col("_metadata.file_path"))
    newlines = F.size(F.split(F.col("value"), "\n", -1)) - 1
    return files.select(relative_path(F.col("_tm_path"), stage_dir).alias("file_path"), newlines.cast("long").alias("lines"))


def number_good_lines(parsed: DataFrame, dim: Dimension = CUSTOMER) -> DataFrame:
    """Good parsed lines with ``file_row``: their position among the good
    data lines of their file.  Used inside one micro-batch, whose files are
    whole, so a window per file is exact."""
    from pyspark.sql import Window

    good = parsed.where(F.col("bad").isNull())
    w = Window.partitionBy("file_path").orderBy("line_no")
    return good.withColumn("file_row", F.row_number().over(w)).select(
        *dim.keys, *dim.attributes, "file_path", "file_row"
    )


def auto_ingest(
    spark: SparkSession, stage_dir: str, out_root: str, checkpoint: str, dim: Dimension = CUSTOMER,
    available_now: bool = True, every: str = "1 minute", bytes_per_batch: int = 1 << 30,
) -> StreamingQuery:
    """Load CSV files into staging as they arrive in the stage.

    Each micro-batch parses its whole files with the fixed positional schema,
    appends good rows to ``<out_root>/staging/batch=<id>``, quarantines bad
    lines with their reason under ``<out_root>/quarantine/batch=<id>`` and
    records the loaded paths under ``<out_root>/loaded/batch=<id>``.  It takes
    the files that wait, up to ``bytes_per_batch``, so that many small files
    don't cost a micro-batch each."""
    stream = (
        spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", bytes_per_batch).load(stage_dir)
        .withColumn("_tm_path", F.col("_metadata.file_path"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = split_lines(batch, stage_dir).persist()
        parsed = parse_lines(lines, dim)
        number_good_lines(parsed, dim).write.mode("overwrite").parquet(f"{out_root}/staging/batch={batch_id}")
        bad = parsed.where(F.col("bad").isNotNull()).select("file_path", "line_no", F.col("bad").alias("reason"))
        bad.join(lines, ["file_path", "line_no"], "left").write.mode("overwrite").parquet(
            f"{out_root}/quarantine/batch={batch_id}")
        lines.select("file_path").distinct().write.mode("overwrite").parquet(f"{out_root}/loaded/batch={batch_id}")
        lines.unpersist()

    return _start(stream, handle, checkpoint, available_now, every)


def consume_changes(
    spark: SparkSession, log_dir: str, schema, out_root: str, checkpoint: str,
    available_now: bool = True, every: str = "1 minute", files_per_batch: int = 1,
) -> StreamingQuery:
    """Consume a change log (Parquet files arriving in ``log_dir``) exactly
    once: every micro-batch writes its rows with its ``batch_id`` under
    ``<out_root>/consumed/batch=<id>``."""
    stream = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(log_dir)
        .withColumn("_tm_src", F.col("_metadata.file_path"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{out_root}/consumed/batch={batch_id}")

    return _start(stream, handle, checkpoint, available_now, every)


def pending_changes(spark: SparkSession, log_dir: str, schema, out_root: str) -> DataFrame:
    """Preview: log rows in files that no micro-batch has consumed yet.
    Reading them does not advance the consumer."""
    log = spark.read.schema(schema).parquet(log_dir)
    consumed = finished_folders(spark, f"{out_root}/consumed/batch=*")
    if not consumed:
        return log
    taken = spark.read.parquet(*consumed).select(F.col("_tm_src").alias("_tm_file")).distinct()
    return log.withColumn("_tm_file", F.col("_metadata.file_path")).join(taken, "_tm_file", "left_anti").drop("_tm_file")
