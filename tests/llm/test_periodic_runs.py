"""Runs against a search of every lag, over sequences built from nested repeats."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from paddock.llm.periodic_runs import collapse_runs, maximal_runs, run_summary


def every_run(codes, least=12):
    found = {}
    for period in range(1, len(codes) // 2 + 1):
        start = 0
        while start < len(codes) - period:
            end = start
            while end < len(codes) - period and codes[end] == codes[end + period]:
                end += 1
            if end - start + period >= max(least, 2 * period) and end > start:
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


BLOCKS = st.recursive(
    st.lists(st.integers(0, 2), min_size=1, max_size=6),
    lambda inner: st.lists(st.tuples(inner, st.integers(1, 6), st.integers(0, 4)), min_size=1, max_size=3).map(
        lambda parts: [x for block, times, cut in parts for x in (block * times)[:max(1, len(block) * times - cut)]]),
    max_leaves=6)


@settings(max_examples=300, deadline=None)
@given(BLOCKS)
def test_all_runs_are_found(codes):
    codes = codes[:600]
    assert [(s, p, n) for s, n, p in maximal_runs(np.array(codes, np.int64)).tolist()] == every_run(codes)


def test_long_periods_and_very_long_texts():
    block = np.random.default_rng(3).integers(0, 50, 3000)
    assert maximal_runs(np.tile(block, 3)[:8000]).tolist() == [[0, 8000, 3000]]
    assert maximal_runs(np.zeros(1_000_000, np.int64)).tolist() == [[0, 1_000_000, 1]]


def test_texts_collapse_to_first_periods(spark):
    rows = [(1, "x " + "go on " * 9 + "end", "own"), (2, None, None), (3, " \n", ""), (4, "word\t" * 50_000, "own"),
            (5, "a b c", "own"), (5, "a b c", "own"), (None, "no\vrun", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    out = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()}
    assert out == {1: (20, [(1, 18, 2)], "x go on end"), 2: (0, [], ""), 3: (0, [], ""),
                   4: (50_000, [(0, 50_000, 1)], "word"), 5: (3, [], "a b c"), None: (2, [], "no run")}
    assert collapse_runs(docs).count() == len(rows) and collapse_runs(docs.limit(0)).count() == 0
    longest = run_summary(docs).where("doc_id = 1").first()
    assert (longest.n_runs, longest.start, longest.length, longest.period, longest.exponent_milli) == (1, 1, 18, 2, 9000)
    assert tuple(run_summary(docs).where("doc_id = 3").first())[1:6] == (0, None, None, None, None)
