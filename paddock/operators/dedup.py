"""Keep one row per key, deterministically.

``dropDuplicates(keys)`` keeps an arbitrary row, so a re-run of the same file
may keep a different one.  Here the survivor is the row with the smallest
order column (NULL last), with every other column as a tie-breaker, so the
choice is repeatable.  Where rows equal in the order column are copies, the
tie-breakers can be left out; then only the columns in use are read.  Spark plans ``row_number() == 1`` with a partial
window group limit before the shuffle, so each task ships at most one row
per key it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__keep_rank"


def keep_lowest(df: DataFrame, keys: Sequence[str], order_by: str | Sequence[str],
                tie_breakers: bool = True) -> DataFrame:
    """One row per ``keys`` (NULL counts as a value): the row with the lowest ``order_by``."""
    order_cols = [order_by] if isinstance(order_by, str) else list(order_by)
    rest = [c for c in df.columns if c not in order_cols and c not in keys]
    ordering: list[Column] = [F.col(c).asc_nulls_last() for c in order_cols]
    if tie_breakers:
        ordering += [F.col(c).asc_nulls_last() for c in rest]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)

