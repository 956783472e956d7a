"""Positional parsing of staged CSV lines with JVM-side regular expressions.

A line is valid CSV when it is a comma-separated list of fields, each either
quoted (``"..."`` with ``""`` standing for one quote) or unquoted without any
quote.  Lines that fail are classified so the load can quarantine them with a
reason instead of failing or silently dropping them:

* ``bad_quote``: an unclosed quoted field, text after a closing quote, or a
  quote inside an unquoted field;
* ``field_count``: not exactly as many fields as the schema has columns;
* ``bad_id``: a non-empty id that is not a signed decimal integer in range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.spec import CUSTOMER, Dimension

# One CSV field: quoted with doubled inner quotes, or unquoted without quotes.
# Possessive quantifiers keep the matcher from backtracking on long values.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
VALID_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
# With a comma put before the line, every field follows one.
FIELD_AFTER_COMMA = r',("(?:[^"]++|"")*+"|[^",]*+)'
INTEGER = r"^[+-]?[0-9]+\z"


def header_line(dim: Dimension = CUSTOMER) -> str:
    return ",".join([*dim.keys, *dim.attributes])


def parse_lines(lines: DataFrame, dim: Dimension = CUSTOMER, id_column: str | None = None) -> DataFrame:
    """Parse (file_path, line_no, line) rows into typed columns plus ``bad``.

    A final carriage return and a leading byte-order mark are removed; empty
    lines and header lines are skipped.  An unquoted empty field is NULL;
    other values are kept exactly as written.  Bad lines keep NULL columns.
    """
    names: Sequence[str] = [*dim.keys, *dim.attributes]
    id_col = id_column or dim.keys[0]
    text = F.regexp_replace(F.regexp_replace(F.col("line"), r"\r\z", ""), r"^\uFEFF", "")
    staged = lines.select("file_path", "line_no", text.alias("_tm_text"))
    staged = staged.where((F.col("_tm_text") != "") & (F.col("_tm_text") != header_line(dim)))
    staged = staged.withColumn("_tm_ok", F.col("_tm_text").rlike(VALID_LINE))
    staged = staged.withColumn("_tm_raw", F.when(F.col("_tm_ok"), F.regexp_extract_all(F.concat(F.lit(","), "_tm_text"), F.lit(FIELD_AFTER_COMMA), F.lit(1))))
    values = F.transform(
        F.col("_tm_raw"),
        lambda f: F.when(
            F.startswith(f, F.lit('"')), F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
        )
        .when(f == "", F.lit(None).cast("string"))
        .otherwise(f),
    )
    staged = staged.withColumn("_tm_vals", values)
    id_idx = list(names).index(id_col)
    raw_id = F.col("_tm_vals")[id_idx]
    id_ok = raw_id.isNull() | (raw_id == "") | (raw_id.rlike(INTEGER) & raw_id.try_cast("bigint").isNotNull())
    bad = (
        F.when(~F.col("_tm_ok"), F.lit("bad_quote"))
        .when(F.size("_tm_raw") != len(names), F.lit("field_count"))
        .when(~id_ok, F.lit("bad_id"))
    )
    staged = staged.withColumn("bad", bad)
    good = F.col("bad").isNull()
    cols = []
    for i, name in enumerate(names):
        v = F.col("_tm_vals")[i]
        if name == id_col:
            v = v.try_cast("bigint")
        cols.append(F.when(good, v).alias(name))
    return staged.select("file_path", "line_no", *cols, "bad")
