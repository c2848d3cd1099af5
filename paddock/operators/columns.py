"""Column-level operators used by the loads: renames, lineage columns, column order."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by an explicit map.  Unlike ``withColumnRenamed``, a name that is
    not a column of ``df`` (compared exactly, case included) is an error, not
    a silent no-op."""
    unknown = [old for old in mapping if old not in df.columns]
    if unknown:
        raise KeyError(f"cannot rename missing columns {unknown}; columns are {df.columns}")
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def tag_source(df: DataFrame, tag: str, column: str = "data_source") -> DataFrame:
    """Add a constant source label to every row."""
    return df.withColumn(column, F.lit(tag))


def stamp_ingestion(df: DataFrame, now: dt.datetime | None = None, column: str = "ingestion_date") -> DataFrame:
    """Add the load time as one timestamp for the whole run (fixed on the driver,
    so every re-evaluation of the plan writes the same value)."""
    return df.withColumn(column, F.lit(now or dt.datetime.now()).cast("timestamp"))


def move_column_last(df: DataFrame, column: str) -> DataFrame:
    """Put ``column`` at the end, keeping the order of the others."""
    return df.select(*[c for c in df.columns if c != column], column)


def at_most(df: DataFrame, column: str, bound: int | float) -> DataFrame:
    """Rows whose ``column`` is at or under ``bound``; NULL fails the test."""
    return df.where(F.col(column) <= bound)
