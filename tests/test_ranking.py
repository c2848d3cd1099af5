"""The distributed global rank equals rank() over one ordered window."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators.leaderboard import global_rank_desc


@pytest.mark.parametrize("seed", [1, 2])
def test_global_rank_equals_window_rank(spark, seed):
    rng = random.Random(seed)
    # Made-up values: many ties, a value held by a third of the rows, and NULLs.
    values = [rng.randint(0, 50) for _ in range(2000)] + [7] * 1000 + [None] * 13
    values += [rng.random() * 100 for _ in range(500)]
    df = spark.createDataFrame([(i, float(v) if v is not None else None) for i, v in enumerate(values)],
                               "id int, v double")
    want = {r.id: r.r for r in df.select("id", F.rank().over(Window.orderBy(F.col("v").desc())).alias("r"))
            .collect()}
    got = {r.id: r.r for r in global_rank_desc(df, "v", "r", buckets=16).collect()}
    assert got == want


def test_global_rank_of_few_rows(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 9)], "id int, v long")
    assert sorted((r.id, r.r) for r in global_rank_desc(df, "v", "r").collect()) == [(1, 2), (2, 2), (3, 1)]
    empty = spark.createDataFrame([], "id int, v long")
    assert global_rank_desc(empty, "v", "r").count() == 0
