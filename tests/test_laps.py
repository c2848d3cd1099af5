import os

import pytest

from paddock.plans import laps
from tests.sqlcheck import duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_lap_quantiles_within_rank_error(spark, data_root, folder):
    raw_dir = os.path.join(data_root, folder)
    got = {r.circuit_id: r for r in laps.lap_time_quantiles_by_circuit(spark, raw_dir).collect()}
    con = duck(raw_dir)
    rows = con.execute("""
        SELECT r.circuitId, list(l.milliseconds ORDER BY l.milliseconds)
        FROM (SELECT DISTINCT * FROM lap_times WHERE milliseconds IS NOT NULL) l
        JOIN races r ON l.raceId = r.raceId GROUP BY r.circuitId""").fetchall()
    assert len(rows) == len(got)
    for circuit, values in rows:
        n = len(values)
        row = got[circuit]
        assert row.laps == n
        for q, value in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions, (circuit, q, value)
            assert min(abs(r - q * n) for r in positions) <= 0.01 * n


def test_large_lap_feeds_are_dealt_into_more_parts(spark, monkeypatch):
    feed = spark.range(4000).selectExpr("id div 40 as raceId", "id % 40 as driverId")
    monkeypatch.setattr(laps, "ROWS_PER_TASK", 100)
    dealt = laps.by_race(feed, feed)
    assert dealt.rdd.getNumPartitions() == 41
    assert sorted(map(tuple, dealt.collect())) == sorted(map(tuple, feed.collect()))
