"""Keyed merge, partition overwrite and staged publishing on small hand-built rows."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators.merge import MATCHES, MergeConflict, merge_dealt_rows, merge_rows
from paddock.sources import tables
from paddock.plans.store import upsert
from paddock.sources.tables import StoredTable

SCHEMA = T.StructType([
    T.StructField("p", T.IntegerType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("v", T.StringType()),
])
TARGET = [(1, 1, "a"), (1, 2, "b"), (1, None, "c"), (2, 1, "d"), (None, 1, "e")]


def rows(df):
    return sorted(tuple(r) for r in df.collect()) if not isinstance(df, list) else sorted(df, key=str)


def _sorted(values):
    return sorted(values, key=lambda r: tuple((v is None, v) for v in r))


def stored(spark, path, data=TARGET):
    table = StoredTable(path, SCHEMA, "p")
    table.overwrite(spark.createDataFrame(data, SCHEMA))
    return table


def files_of(path):
    out = {}
    for base, _, names in os.walk(path):
        for name in names:
            if name.endswith(".parquet"):
                full = os.path.join(base, name)
                out[full] = os.stat(full).st_mtime_ns
    return out


def test_upsert_updates_inserts_and_keeps(spark, scratch_dir):
    table = stored(spark, f"{scratch_dir}/t")
    source = spark.createDataFrame(
        [(1, 1, None), (1, None, "x"), (3, 1, "y"), (3, 1, "z"), (None, 1, "w")], SCHEMA)
    upsert(table, source, ["p", "k"])
    assert _sorted(tuple(r) for r in table.read(spark).collect()) == _sorted([
        (1, 1, None), (1, 2, "b"), (1, None, "c"), (1, None, "x"), (2, 1, "d"),
        (3, 1, "y"), (3, 1, "z"), (None, 1, "e"), (None, 1, "w")])


def test_multiple_match_fails_and_leaves_table(spark, scratch_dir):
    table = stored(spark, f"{scratch_dir}/t")
    before = files_of(table.path)
    source = spark.createDataFrame([(1, 1, "x"), (1, 1, "y")], SCHEMA)
    with pytest.raises(MergeConflict) as err:
        upsert(table, source, ["p", "k"])
    assert err.value.count == 1
    assert [tuple(r) for r in spark.read.parquet(err.value.path).collect()] == [(1, 1)]
    assert files_of(table.path) == before
    assert _sorted(tuple(r) for r in table.read(spark).collect()) == _sorted(TARGET)


def test_empty_source_changes_nothing(spark, scratch_dir):
    table = stored(spark, f"{scratch_dir}/t")
    upsert(table, spark.createDataFrame([], SCHEMA), ["p", "k"])
    assert _sorted(tuple(r) for r in table.read(spark).collect()) == _sorted(TARGET)


def test_partition_overwrite_keeps_other_partitions_files(spark, scratch_dir):
    table = stored(spark, f"{scratch_dir}/t")
    before = files_of(table.path)
    table.overwrite_partitions(spark.createDataFrame([(1, 9, "z")], SCHEMA))
    assert _sorted(tuple(r) for r in table.read(spark).collect()) == _sorted(
        [(1, 9, "z"), (2, 1, "d"), (None, 1, "e")])
    after = files_of(table.path)
    untouched = {f: t for f, t in before.items() if "p=1" not in f}
    assert untouched and all(after.get(f) == t for f, t in untouched.items())


def test_whole_overwrite_drops_absent_partitions(spark, scratch_dir):
    table = stored(spark, f"{scratch_dir}/t")
    table.overwrite(spark.createDataFrame([(1, 9, "z")], SCHEMA))
    assert [tuple(r) for r in table.read(spark).collect()] == [(1, 9, "z")]


def test_upsert_touches_only_source_partitions(spark, scratch_dir):
    table = stored(spark, f"{scratch_dir}/t")
    before = files_of(table.path)
    upsert(table, spark.createDataFrame([(2, 1, "d2")], SCHEMA), ["p", "k"])
    after = files_of(table.path)
    kept = {f: t for f, t in before.items() if "p=2" not in f}
    assert kept and all(after.get(f) == t for f, t in kept.items())
    assert _sorted(tuple(r) for r in table.read(spark).collect()) == _sorted(
        [(1, 1, "a"), (1, 2, "b"), (1, None, "c"), (2, 1, "d2"), (None, 1, "e")])


def test_source_null_overwrites_target_value(spark):
    target = spark.createDataFrame([(1, 1, "a")], SCHEMA)
    source = spark.createDataFrame([(1, 1, None)], SCHEMA)
    assert [tuple(r) for r in merge_rows(target, source, ["p", "k"]).collect()] == [(1, 1, None)]


def test_conditional_and_null_safe_merge(spark):
    target = spark.createDataFrame([(None, 5, "old"), (1, 3, "keep")], SCHEMA)
    source = spark.createDataFrame([(None, 2, "new"), (1, 4, "ignored")], SCHEMA)
    from paddock.operators.merge import src, tgt
    out = merge_rows(target, source, ["p"], matched_condition=src("k") < tgt("k"), null_safe=True)
    assert _sorted(tuple(r) for r in out.collect()) == _sorted([(None, 2, "new"), (1, 3, "keep")])


def test_touched_partitions_are_those_of_the_source(spark, scratch_dir):
    from paddock.plans import store
    table = stored(spark, f"{scratch_dir}/t")
    source = spark.createDataFrame([(1, 5, "x"), (None, 7, "y")], SCHEMA)
    touched = _sorted(tuple(r) for r in store.touched_partitions(table.read(spark), source, "p").collect())
    assert touched == _sorted([(1, 1, "a"), (1, 2, "b"), (1, None, "c"), (None, 1, "e")])


def _stopping_rename(monkeypatch, after: int):
    """Renames fail once ``after`` of them are done, as if the job had been stopped there."""
    done = []

    def rename(spark, src, dst):
        if len(done) == after:
            raise InterruptedError
        done.append(src)
        real(spark, src, dst)

    real = tables.rename
    monkeypatch.setattr(tables, "rename", rename)


@pytest.mark.parametrize("after", range(1, 6))
def test_stopped_partition_merge_ends_like_an_unbroken_one(spark, scratch_dir, monkeypatch, after):
    table = stored(spark, f"{scratch_dir}/t")
    source = spark.createDataFrame([(1, 1, "a2"), (2, 9, "z")], SCHEMA)
    with monkeypatch.context() as patch:
        _stopping_rename(patch, after)
        with pytest.raises(InterruptedError):
            upsert(table, source, ["p", "k"])
    upsert(table, source, ["p", "k"])
    assert _sorted(tuple(r) for r in table.read(spark).collect()) == _sorted([
        (1, 1, "a2"), (1, 2, "b"), (1, None, "c"), (2, 1, "d"), (2, 9, "z"), (None, 1, "e")])


def test_table_survives_a_stop_between_the_two_renames(spark, scratch_dir, monkeypatch):
    table = stored(spark, f"{scratch_dir}/t")
    with monkeypatch.context() as patch:
        _stopping_rename(patch, 2)
        with pytest.raises(InterruptedError):
            table.overwrite(spark.createDataFrame([(5, 5, "new")], SCHEMA))
    upsert(table, spark.createDataFrame([(6, 6, "more")], SCHEMA), ["p", "k"])
    assert _sorted(tuple(r) for r in table.read(spark).collect()) == [(5, 5, "new"), (6, 6, "more")]


def folders_of(path):
    return {name for name in os.listdir(path) if "=" in name}


def test_neighbouring_partition_values_share_a_folder(spark, scratch_dir):
    table = StoredTable(f"{scratch_dir}/t", SCHEMA, "p", together=10)
    table.overwrite(spark.createDataFrame([(p, 1, "a") for p in range(40)] + [(None, 1, "e")], SCHEMA))
    assert folders_of(table.path) == {f"p_folder={n}" for n in range(4)} | {"p_folder=__HIVE_DEFAULT_PARTITION__"}
    before = files_of(table.path)
    upsert(table, spark.createDataFrame([(12, 1, "b"), (15, 2, "c")], SCHEMA), ["p", "k"])
    table.overwrite_partitions(spark.createDataFrame([(17, 3, "d")], SCHEMA))
    after = files_of(table.path)
    kept = {f: t for f, t in before.items() if "p_folder=1" not in f}
    assert len(kept) == 4 and all(after.get(f) == t for f, t in kept.items())
    assert _sorted(tuple(r) for r in table.read(spark).collect()) == _sorted(
        [(p, 1, "a") for p in range(40) if p not in (12, 17)] + [(12, 1, "b"), (15, 2, "c"), (17, 3, "d"), (None, 1, "e")])


def test_named_and_null_partitions_of_shared_folders(spark, scratch_dir):
    table = StoredTable(f"{scratch_dir}/t", SCHEMA, "p", together=10)
    table.overwrite(spark.createDataFrame(TARGET + [(25, 1, "f")], SCHEMA))
    named = spark.createDataFrame([(2,), (25,)], "p int")
    table.overwrite_partitions(spark.createDataFrame([(None, 7, "z")], SCHEMA), named=named)
    assert _sorted(tuple(r) for r in table.read(spark).collect()) == _sorted(
        [(1, 1, "a"), (1, 2, "b"), (1, None, "c"), (None, 7, "z")])


def test_table_with_a_folder_for_every_value_is_merged_as_it_is(spark, scratch_dir):
    path = stored(spark, f"{scratch_dir}/t").path
    table = StoredTable(path, SCHEMA, "p", together=10)
    upsert(table, spark.createDataFrame([(1, 1, "a2"), (7, 1, "g")], SCHEMA), ["p", "k"])
    table.overwrite_partitions(spark.createDataFrame([(2, 5, "h")], SCHEMA))
    assert folders_of(path) == {"p=1", "p=2", "p=7", "p=__HIVE_DEFAULT_PARTITION__"}
    assert _sorted(tuple(r) for r in table.read(spark).collect()) == _sorted(
        [(1, 1, "a2"), (1, 2, "b"), (1, None, "c"), (2, 5, "h"), (7, 1, "g"), (None, 1, "e")])


def test_very_many_races_have_few_folders(spark, scratch_dir):
    from paddock.plans import store
    from paddock.plans.loads import QUALIFYING
    table = store.table_for(spark, scratch_dir, QUALIFYING)
    races = spark.range(30000).select(*(
        (F.col("id") if f.name in ("race_id", "qualify_id") else F.lit(None)).cast(f.dataType).alias(f.name) for f in table.schema))
    table.overwrite(races)
    assert len(folders_of(table.path)) <= table.folders
    assert table.read(spark).count() == 30000


@pytest.mark.parametrize("null_safe", [False, True])
def test_merge_within_folders_shuffles_each_side_once(spark, scratch_dir, null_safe):
    table = StoredTable(f"{scratch_dir}/t", SCHEMA, "p", 2)
    target = spark.createDataFrame([*TARGET, (1, 1, "again"), (9, 9, None)], SCHEMA)
    source = spark.createDataFrame([(1, 1, None), (1, None, "n"), (None, 1, "m"), (5, 5, "x"), (5, 5, "y"), (None, None, "z")], SCHEMA)
    merged = merge_dealt_rows(table.by_folder(target), table.by_folder(source), ["p", "k"], table.folder_column, null_safe=null_safe)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert merged.agg(F.max(MATCHES)).first()[0] == 1
    assert _sorted(tuple(r) for r in merged.select("p", "k", "v").collect()) \
        == _sorted(tuple(r) for r in merge_rows(target, source, ["p", "k"], null_safe=null_safe).collect())


def test_conflict_within_shared_folders_leaves_the_table(spark, scratch_dir):
    table = StoredTable(f"{scratch_dir}/t", SCHEMA, "p", 2)
    table.overwrite(spark.createDataFrame(TARGET, SCHEMA))
    before = files_of(scratch_dir)
    twice = spark.createDataFrame([(1, 1, "x"), (1, 1, "x"), (4, 4, "y")], SCHEMA)
    with pytest.raises(MergeConflict) as err:
        upsert(table, twice, ["p", "k"])
    assert err.value.count == 1
    assert files_of(scratch_dir) == before
    upsert(table, twice, ["p", "k"], repeats=True)
    assert _sorted(tuple(r) for r in table.read(spark).collect()) == _sorted([(1, 1, "x"), *TARGET[1:], (4, 4, "y")])
