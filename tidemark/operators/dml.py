"""Row-level DML on a current table, expressed as DataFrame transformations."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.spec import ACTION, IS_UPDATE, Dimension


def insert_rows(table: DataFrame, rows: DataFrame, dim: Dimension, at: Column) -> DataFrame:
    """Append ``rows`` by column name; columns they omit take their default
    (the stamp takes ``at``, anything else NULL).  No uniqueness check."""
    filled = rows
    for field in table.schema.fields:
        if field.name not in rows.columns:
            default = at if field.name == dim.stamp else F.lit(None)
            filled = filled.withColumn(field.name, default.cast(field.dataType))
    return table.unionByName(filled.select(*table.columns))


def update_where(
    table: DataFrame, predicate: Column, assignments: dict[str, Column], dim: Dimension, at: Column | None
) -> DataFrame:
    """Set ``assignments`` on the rows where ``predicate`` is true (NULL is
    false); with ``at`` the updated rows are also stamped.  One projection."""
    hit = F.coalesce(predicate, F.lit(False))
    new = dict(assignments)
    if at is not None:
        new[dim.stamp] = at
    cols = [
        (F.when(hit, new[c].cast(table.schema[c].dataType)).otherwise(F.col(c)) if c in new else F.col(c)).alias(c)
        for c in table.columns
    ]
    return table.select(*cols)


def delete_where(table: DataFrame, predicate: Column) -> DataFrame:
    """Remove the rows where ``predicate`` is true; NULL keeps the row."""
    return table.where(~F.coalesce(predicate, F.lit(False)))


@dataclass(frozen=True)
class EditedTable:
    """A table under several statements in turn, which remembers what each row
    was before the first. Every row carries its original image and what became
    of it, so equal rows are tracked one by one, and neither the statements nor
    the change rows need a join or a shuffle."""

    rows: DataFrame
    dim: Dimension

    @classmethod
    def of(cls, table: DataFrame, dim: Dimension) -> EditedTable:
        columns = dim.current_columns
        return cls(table.select(*columns, F.struct(*columns).alias("_tm_old"), F.lit(False).alias("_tm_hit"), F.lit(False).alias("_tm_gone")), dim)

    def insert(self, rows: DataFrame, at: Column) -> EditedTable:
        """As ``insert_rows``."""
        given = rows.withColumn("_tm_hit", F.lit(False)).withColumn("_tm_gone", F.lit(False))
        return replace(self, rows=insert_rows(self.rows, given, self.dim, at))

    def update(self, predicate: Column, assignments: dict[str, Column], at: Column | None) -> EditedTable:
        """As ``update_where``."""
        found = F.coalesce(predicate, F.lit(False)) & ~F.col("_tm_gone")
        marked = {**assignments, "_tm_hit": F.lit(True)}
        return replace(self, rows=update_where(self.rows, found, marked, self.dim, at))

    def delete(self, predicate: Column) -> EditedTable:
        """As ``delete_where``."""
        gone = F.col("_tm_gone") | F.coalesce(predicate, F.lit(False))
        return replace(self, rows=self.rows.withColumn("_tm_gone", gone))

    def table(self) -> DataFrame:
        """The table after the statements."""
        return self.rows.where(~F.col("_tm_gone")).select(*self.dim.current_columns)

    def changes(self) -> DataFrame:
        """The net change rows: a pair for an updated row, one row for a deleted
        or an inserted one, nothing for a row that was inserted and deleted."""
        old, gone = F.col("_tm_old"), F.col("_tm_gone")
        updated = old.isNotNull() & F.col("_tm_hit") & ~gone
        row = lambda image, action: F.struct(image.alias("image"), F.lit(action).alias("action"), updated.alias("pair"))
        before = F.when(updated | (old.isNotNull() & gone), row(old, "DELETE"))
        after = F.when(updated | (old.isNull() & ~gone), row(F.struct(*self.dim.current_columns), "INSERT"))
        found = self.rows.select(F.explode(F.array_compact(F.array(before, after))).alias("r"))
        return found.select(*(F.col("r.image")[c].alias(c) for c in self.dim.current_columns), F.col("r.action").alias(ACTION), F.col("r.pair").alias(IS_UPDATE))
