"""Keyed merge (upsert) of a source frame into a target frame.

Semantics follow SQL ``MERGE`` with equality keys:

* a target row matched by a source row is updated (all columns by
  default, or the given expressions), optionally only when a condition
  holds;
* an unmatched source row is inserted (all columns by default, or the
  given expressions; columns left out are NULL);
* an unmatched target row is kept unchanged; nothing is deleted;
* keys compare with ``=``, so a NULL key never matches (``null_safe``
  switches to ``<=>``);
* a target row matched by two or more source rows is an error, raised
  before anything is written.

The plan is one full outer join with a presence marker on each side, or a
window over the rows of both sides where these are already dealt alike.
Values are chosen by the markers, not by ``coalesce``, so a NULL in the
source does overwrite a target value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import new_work_dir

_S, _T = "__src_", "__tgt_"
_IN_S, _IN_T = "__in_src", "__in_tgt"
#: Column of :func:`merge_dealt_rows`: the source rows that match this target row.
MATCHES = "__matches"


def src(name: str) -> Column:
    """A source column, for use in update and insert expressions."""
    return F.col(_S + name)


def tgt(name: str) -> Column:
    """A target column, for use in update expressions and conditions."""
    return F.col(_T + name)


class MergeConflict(RuntimeError):
    """Two or more source rows match one target row."""

    def __init__(self, keys: Sequence[str], path: str, count: int):
        self.keys = list(keys)
        self.path = path
        self.count = count
        super().__init__(f"merge on {self.keys}: several source rows match one target row for {count} keys, listed in {path}")


def _key_match(keys: Sequence[str], null_safe: bool) -> Column:
    parts = [tgt(k).eqNullSafe(src(k)) if null_safe else tgt(k) == src(k) for k in keys]
    return reduce(lambda a, b: a & b, parts)


def repeated_keys(source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Keys that occur more than once in the source (keys with a NULL only when ``null_safe``)."""
    repeated = source.groupBy(*keys).count().where(F.col("count") > 1).drop("count")
    if not null_safe:
        repeated = repeated.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    return repeated


def conflicting_keys(target: DataFrame, source: DataFrame, keys: Sequence[str],
                     null_safe: bool = False) -> DataFrame:
    """Source keys that occur more than once and match at least one target row."""
    repeated = repeated_keys(source, keys, null_safe)
    t = target.select(*[F.col(k).alias(_T + k) for k in keys])
    r = repeated.select(*[F.col(k).alias(_S + k) for k in keys])
    return r.join(t, _key_match(keys, null_safe), "left_semi").select(
        *[src(k).alias(k) for k in keys])


def check_no_conflicts(target: DataFrame, source: DataFrame, keys: Sequence[str],
                       null_safe: bool = False) -> None:
    """Raise :class:`MergeConflict` when a target row would be matched twice.

    The source alone is checked first; the target is scanned only when the
    source repeats a key.  All offending keys are written as Parquet to a folder
    of their own, which the error names.
    """
    if not repeated_keys(source, keys, null_safe).limit(1).collect():
        return
    spark = source.sparkSession
    path = new_work_dir(spark, "merge-conflicts")
    conflicting_keys(target, source, keys, null_safe).write.parquet(path)
    count = spark.read.parquet(path).count()
    if count:
        raise MergeConflict(keys, path, count)


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, Column] | None = None,
    insert: Mapping[str, Column] | None = None,
    matched_condition: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """The target's rows after merging ``source`` (a pure function; no check, no write).

    ``update`` maps target columns to expressions over :func:`src` and
    :func:`tgt`; columns not named keep their target value.  ``None``
    means "update every column from the source".  ``insert`` maps target
    columns to expressions over :func:`src`; ``None`` means "insert every
    column from the source".  The output has the target's columns.
    """
    columns = target.columns
    t = target.select(*[F.col(c).alias(_T + c) for c in columns], F.lit(True).alias(_IN_T))
    s = source.select(*[F.col(c).alias(_S + c) for c in source.columns], F.lit(True).alias(_IN_S))
    joined = t.join(s, _key_match(keys, null_safe), "full_outer")
    matched = F.col(_IN_T).isNotNull() & F.col(_IN_S).isNotNull()
    return joined.select(*_merged(target, columns, matched, update, insert, matched_condition))


def _merged(target: DataFrame, columns: Sequence[str], matched: Column, update: Mapping[str, Column] | None,
            insert: Mapping[str, Column] | None, matched_condition: Column | None) -> list[Column]:
    """The merged ``columns`` of rows that hold both sides' values and the marker of the target."""
    if update is None:
        update = {c: src(c) for c in columns}
    if insert is None:
        insert = {c: src(c) for c in columns}
    if matched_condition is not None:
        matched = matched & F.coalesce(matched_condition, F.lit(False))
    out = []
    for c in columns:
        kind = target.schema[c].dataType
        inserted = insert.get(c, F.lit(None)).cast(kind)
        updated = update.get(c, tgt(c)).cast(kind)
        out.append(
            F.when(matched, updated).when(F.col(_IN_T).isNotNull(), tgt(c)).otherwise(inserted).alias(c))
    return out


def merge_dealt_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    dealt_by: str,
    update: Mapping[str, Column] | None = None,
    insert: Mapping[str, Column] | None = None,
    matched_condition: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Like :func:`merge_rows`, for two frames hash-partitioned alike by ``dealt_by``.

    That column must follow from the keys, and these have the same types on both
    sides.  Rows with equal keys are in one task then, so they meet in a
    window and nothing is shuffled.  The output also has ``dealt_by`` and ``MATCHES``;
    where this is above 1, the merge must not be used.
    """
    columns = [c for c in target.columns if c != dealt_by]
    group = [dealt_by, *keys]

    def side(rows: DataFrame, marker: str) -> DataFrame:
        rest = [c for c in rows.columns if c not in group]
        return rows.select(*group, F.struct(F.lit(True).alias(marker), *rest).alias(marker))

    same = Window.partitionBy(*group)
    rows = side(target, _IN_T).unionByName(side(source, _IN_S), allowMissingColumns=True).select(
        *group, _IN_T, _IN_S, F.first(_IN_S, ignorenulls=True).over(same).alias("__match"),
        F.count(_IN_S).over(same).alias("__sources"), F.count(_IN_T).over(same).alias("__targets"))
    comparable = F.lit(True) if null_safe else reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    stored = F.col(_IN_T).isNotNull()
    rows = rows.where(stored | (F.col("__targets") == 0) | ~comparable).select(
        dealt_by, _IN_T, *[F.col(k).alias(_T + k) for k in keys], *[F.col(k).alias(_S + k) for k in keys],
        *[F.col(_IN_T)[c].alias(_T + c) for c in columns if c not in keys],
        *[F.when(stored, F.col("__match")[c]).otherwise(F.col(_IN_S)[c]).alias(_S + c) for c in source.columns if c not in group],
        F.when(stored & comparable, F.col("__sources")).otherwise(0).alias(MATCHES))
    merged = _merged(target, columns, F.col(MATCHES) > 0, update, insert, matched_condition)
    if update is None and insert is None:  # equal on both sides, and the rows are sorted by them
        merged = [tgt(c).alias(c) if c in keys else value for c, value in zip(columns, merged)]
    return rows.select(dealt_by, MATCHES, *merged)


def first_load_rows(source: DataFrame, columns: Sequence[str],
                    insert: Mapping[str, Column] | None = None) -> DataFrame:
    """Rows a merge into an empty target inserts: the insert expressions over every source row."""
    s = source.select(*[F.col(c).alias(_S + c) for c in source.columns])
    if insert is None:
        return s.select(*[src(c).alias(c) for c in columns])
    return s.select(*[insert.get(c, F.lit(None)).alias(c) for c in columns])
