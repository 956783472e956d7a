"""Dimension descriptions shared by every operator."""

from __future__ import annotations

from dataclasses import dataclass

# Open end of a version that is still valid, as stored in history tables.
OPEN_END_TEXT = "9999-12-31 00:00:00"


@dataclass(frozen=True)
class Dimension:
    """A keyed table maintained as Type 1 (current state) and Type 2 (history).

    ``keys`` identify a business entity, ``attributes`` are the tracked
    columns whose change creates a new version.  The remaining names are the
    audit columns added by the current table and by the history table.
    """

    keys: tuple[str, ...]
    attributes: tuple[str, ...]
    stamp: str = "update_timestamp"
    start: str = "start_time"
    end: str = "end_time"
    current_flag: str = "is_current"

    @property
    def current_columns(self) -> list[str]:
        return [*self.keys, *self.attributes, self.stamp]

    @property
    def history_columns(self) -> list[str]:
        return [*self.keys, *self.attributes, self.start, self.end, self.current_flag]

    @property
    def change_set_columns(self) -> list[str]:
        return [*self.history_columns, "dml_type"]


# The customer dimension: a numeric key and seven free-text attributes.
CUSTOMER = Dimension(
    keys=("customer_id",),
    attributes=("first_name", "last_name", "email", "street", "city", "state", "country"),
)

# Column names of a row-level change feed.
ACTION = "change_action"
IS_UPDATE = "is_update"
