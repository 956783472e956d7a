"""Generation of stand-in customer batches and their CSV files.

Attribute values are drawn from value pools (the distinct values of each
column of an existing table).  The choice depends only on the seed, the id
and the column, through a 64-bit hash, so the same seed and ``n`` give the
same rows on any cluster.  Pools are numbered with a chunked running count,
so even a pool as large as the customer base is numbered without a single
task holding it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefn import batch_label
from tidemark.operators.scan import position
from tidemark.spec import CUSTOMER, Dimension


def value_pools(source: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, idx, value): each column's distinct non-NULL values,
    numbered from 1 in value order, with ``pool_size``."""
    stacked = source.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_tm_p")).select("_tm_p.*").where(F.col("value").isNotNull()).distinct()
    numbered = position(stacked, ["column_name"], [F.col("value").asc()], "idx")
    sizes = stacked.groupBy("column_name").agg(F.count(F.lit(1)).alias("pool_size"))
    return numbered.join(F.broadcast(sizes), "column_name")


def generate_batch(
    spark: SparkSession, pools: DataFrame, n: int, seed: int, at: Column, dim: Dimension = CUSTOMER
) -> DataFrame:
    """``n`` rows with ids ``0..n-1``; each attribute is the pool member at a
    hash of (seed, id, column) modulo the pool size.  Adds ``file_name``,
    ``customer_<yyyyMMddHHmmss>.csv`` for the batch time ``at``."""
    names = F.array(*[F.lit(a) for a in dim.attributes])
    ids = spark.range(n).select(F.col("id").alias(dim.keys[0]), F.explode(names).alias("column_name"))
    # One size per attribute: a table bounded by the schema, not the data.
    sizes = pools.select("column_name", "pool_size").distinct()
    picks = ids.join(F.broadcast(sizes), "column_name")
    picks = picks.withColumn(
        "idx", F.pmod(F.xxhash64(F.lit(seed), F.col(dim.keys[0]), F.col("column_name")), F.col("pool_size")) + 1
    )
    chosen = picks.join(pools.select("column_name", "idx", "value"), ["column_name", "idx"])
    wide = chosen.groupBy(dim.keys[0]).pivot("column_name", list(dim.attributes)).agg(F.first("value"))
    name = F.concat(F.lit("customer_"), batch_label(at), F.lit(".csv"))
    return wide.select(dim.keys[0], *dim.attributes, name.alias("file_name"))


# Options that make Spark's CSV writer and reader round-trip any text value:
# standard quoting with doubled quotes, no whitespace trimming, values with
# line breaks kept inside quotes.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    # Batch values are never NULL; a quoted empty field must read back as ''.
    "nullValue": "\u0000",
}


def write_batch_file(batch: DataFrame, folder: str, file_name: str, dim: Dimension = CUSTOMER) -> str:
    """Write ``batch`` as one headed CSV file ``<folder>/<file_name>``.

    Spark writes a folder of part files; the batch is written as a single
    part into a scratch folder of its own and that part is then renamed to
    the batch file name with the Hadoop file system of the target path."""
    spark = batch.sparkSession
    scratch = f"{folder.rstrip('/')}/_tm_writing_{file_name}"
    batch.select(*dim.keys, *dim.attributes).coalesce(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(
        scratch
    )
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(scratch)
    fs = src_dir.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
    if fs.exists(target) or not fs.rename(parts[0], target):
        raise FileExistsError(f"batch file {target.toString()} already exists")
    fs.delete(src_dir, True)
    return target.toString()


def read_batch_file(spark: SparkSession, path: str, dim: Dimension = CUSTOMER) -> DataFrame:
    """Read a batch file back with the fixed positional schema."""
    schema = ", ".join([f"{dim.keys[0]} BIGINT", *[f"{a} STRING" for a in dim.attributes]])
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
