"""Size checks that decide between a broadcast and a shuffled join.

A side is broadcast only when both its row count and its bytes are proven to
stay below a limit; beyond it the shuffled plan is used.  Each task measures its
own rows, so a check moves two numbers per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 128 << 20

# What a value of fixed width takes in a row, at most.
FIXED_BYTES = 16


def broadcast_row_limit(df: DataFrame) -> int:
    """The session's row limit for broadcasting, ``tidemark.broadcastRows``."""
    value = df.sparkSession.conf.get("tidemark.broadcastRows", None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def broadcast_byte_limit(df: DataFrame) -> int:
    """The session's byte limit for broadcasting, ``tidemark.broadcastBytes``."""
    value = df.sparkSession.conf.get("tidemark.broadcastBytes", None)
    return int(value) if value else DEFAULT_BROADCAST_BYTES


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row of ``df`` takes in memory."""
    size = F.lit(FIXED_BYTES * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size = size + F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size = size + F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
    return size.cast("long")


def may_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` stays below both limits.  Its bytes are summed only if its
    row count passes, so a large table is counted, never read in full."""
    if df.count() > broadcast_row_limit(df):
        return False
    return (df.agg(F.sum(row_bytes(df))).first()[0] or 0) <= broadcast_byte_limit(df)
