"""The mix against a queue that is sorted and cut in plain Python."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.llm import source_mix
from paddock.llm.source_mix import in_order, mix_sources, source_targets, weights_in_turn

ROWS = "doc_id bigint, source string, size bigint, target string"


def plain_targets(sizes, weights, budget):
    """Share by weight, stop at three times the size, share the rest again."""
    target, open_sources = {}, {s for s in sizes if weights.get(s)}
    while open_sources:
        share = (budget - sum(target.values())) / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if 3 * sizes[s] <= share * weights[s]}
        if not full:
            return target | {s: share * weights[s] for s in open_sources}
        target |= {s: 3 * sizes[s] for s in full}
        open_sources -= full
    return target


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(0, 5)), min_size=1, max_size=6))
def test_targets(spark, sources):
    rows = [(f"s{at}" if at else None, size, weight) for at, (size, weight) in enumerate(sources)]
    df = spark.createDataFrame(rows, "source string, source_size bigint, weight int")
    total = sum(size for _, size, _ in rows)
    expected = plain_targets({s: n for s, n, _ in rows}, {s: w for s, _, w in rows}, total)
    for row in source_targets(df).collect():
        assert row.target == pytest.approx(expected.get(row.source, 0))


@pytest.fixture(scope="module")
def rows(spark):
    made = [(at, [None, "a", "b", "b", "b", "c"][at % 6], at * 37 % 101) for at in range(600)]
    made += [made[3], (None, "b", 50), (None, "b", None), (7, "rare", 5)]
    return spark.createDataFrame([(*row, "own") for row in made], ROWS).repartition(5)


@pytest.mark.parametrize("window_rows", [10, 100_000])
def test_queue_is_cut_at_the_budget(rows, window_rows, monkeypatch):
    monkeypatch.setattr(source_mix, "WINDOW_ROWS", window_rows)
    mixed = mix_sources(rows, weights_in_turn(rows)).cache()
    again = mix_sources(rows.repartition(2), weights_in_turn(rows))
    assert sorted(map(str, mixed.collect())) == sorted(map(str, again.collect()))
    out = mixed.collect()
    assert len(out) == rows.count()
    budget, largest = sum(r.size for r in out), max(r.size for r in out)
    queued = in_order(mixed).collect()
    assert [r.finish for r in queued] == sorted(r.finish for r in queued)
    assert budget - largest < sum(r.size for r in queued) <= budget
    for source in {r.source for r in out}:
        own = [r for r in out if r.source == source]
        taken = sum(r.taken for r in own)
        assert taken == sum(r.size for r in queued if r.source == source)
        assert abs(taken - own[0].target) <= largest and all(r.taken <= 3 * r.size for r in own)
        # A source is taken evenly: no document twice more often than another.
        copies = {len(r.finishes) for r in own if r.size}
        assert max(copies) - min(copies) <= 1
        assert own[0].source_size == sum(r.size for r in own)


def test_odd_tables(spark, rows):
    empty = mix_sources(rows.limit(0), weights_in_turn(rows))
    assert empty.count() == 0
    none = mix_sources(rows.withColumn("size", F.lit(0)), weights_in_turn(rows))
    assert none.agg(F.sum("taken")).first()[0] == 0 and none.count() == rows.count()
    unlisted = mix_sources(rows, weights_in_turn(rows).where("source = 'a'"))
    assert {r.source for r in unlisted.where("taken > 0").select("source").collect()} == {"a"}
    words = spark.createDataFrame([(None,), ("",), (" \n",), ("a\tb\vc  d ",)], "text string").select(source_mix.word_count("text"))
    assert [r[0] for r in words.collect()] == [0, 0, 0, 4]
