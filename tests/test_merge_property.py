"""Property test: the keyed merge equals a brute-force model of SQL MERGE."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paddock.operators.merge import MergeConflict, check_no_conflicts, merge_rows

SCHEMA = "p int, k int, v string"

keys = st.one_of(st.none(), st.integers(0, 2))
rows = st.lists(st.tuples(keys, keys, st.one_of(st.none(), st.sampled_from("abc"))), max_size=6)


def model(target, source):
    """SQL MERGE: update all on match (keys compared with '='), insert otherwise, keep the rest."""
    def match(t, s):
        return t[0] is not None and t[1] is not None and t[0] == s[0] and t[1] == s[1]
    for t in target:
        if sum(1 for s in source if match(t, s)) > 1:
            raise MergeConflict(["p", "k"], "", 1)
    out = []
    for t in target:
        hits = [s for s in source if match(t, s)]
        out.append(hits[0] if hits else t)
    out += [s for s in source if not any(match(t, s) for t in target)]
    return out


def _sorted(values):
    return sorted(values, key=lambda r: tuple((v is None, v) for v in r))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows, source=rows)
def test_merge_matches_model(spark, target, source):
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(source, SCHEMA)
    try:
        want = model(target, source)
    except MergeConflict:
        try:
            check_no_conflicts(t, s, ["p", "k"])
        except MergeConflict:
            return
        raise AssertionError("conflict not detected")
    check_no_conflicts(t, s, ["p", "k"])
    got = [tuple(r) for r in merge_rows(t, s, ["p", "k"]).collect()]
    assert _sorted(got) == _sorted(want)
