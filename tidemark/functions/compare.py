"""Row comparison predicates for merges and change detection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when some pair differs with both values non-NULL (SQL ``<>``).

    A change to or from NULL is not seen, as with ``a <> b`` in a merge
    condition.  Never NULL.
    """
    terms = [F.coalesce(a != b, F.lit(False)) for a, b in zip(left, right, strict=True)]
    return reduce(lambda x, y: x | y, terms, F.lit(False))


def any_differs_null_safe(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when some pair differs, NULL being an ordinary value."""
    terms = [~a.eqNullSafe(b) for a, b in zip(left, right, strict=True)]
    return reduce(lambda x, y: x | y, terms, F.lit(False))


def differing_names(names: Sequence[str], left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Array of the names whose values differ null-safely, in the given order."""
    items = [F.when(~a.eqNullSafe(b), F.lit(n)) for n, a, b in zip(names, left, right, strict=True)]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def keys_equal(left, right, keys: Sequence[str]) -> Column:
    """SQL equality of key columns between two aliased frames (NULL never matches)."""
    return reduce(lambda x, y: x & y, [left[k] == right[k] for k in keys])


def keys_equal_null_safe(left, right, keys: Sequence[str]) -> Column:
    """Null-safe equality of key columns between two frames."""
    return reduce(lambda x, y: x & y, [left[k].eqNullSafe(right[k]) for k in keys])


def all_not_null(cols: Sequence[str]) -> Column:
    return reduce(lambda x, y: x & y, [F.col(c).isNotNull() for c in cols])


def any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda x, y: x | y, [F.col(c).isNull() for c in cols])
