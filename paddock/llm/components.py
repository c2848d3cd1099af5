"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import shared_root


def components(links: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``(node, label)`` for every node of ``links(a, b)``; the label is the component's smallest node.

    Each round hangs every node under its smallest neighbour, if that is smaller,
    and under that one's in turn; then the links are drawn between the nodes that
    are left, of which there are fewer each time.  Every round is cut by a
    checkpoint in the shared folder, and nothing but the news that no link is
    left reaches the Spark driver.  Links to oneself and repeated links do no
    harm.  No links: no rows.
    """
    shared_root(links.sparkSession)
    links = links.select("a", "b").distinct().checkpoint()
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    links = links.where("a != b")
    for _ in range(max_rounds):
        ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("next")),
                                             F.struct(F.col("b").alias("node"), F.col("a").alias("next")))))
        under = ends.groupBy("node").agg(F.min("next").alias("next")).where("next < node")
        above = under.select(F.col("node").alias("next"), F.col("next").alias("top"))
        moves = under.join(above, "next", "left").select("node", F.coalesce("top", "next").alias("next")).checkpoint()

        def moved(df: DataFrame, column: str) -> DataFrame:
            to = moves.select(F.col("node").alias(column), F.col("next").alias("moved"))
            return df.join(to, column, "left").withColumn(column, F.coalesce("moved", column)).drop("moved")

        labels = moved(labels, "label").checkpoint()
        links = moved(moved(links, "a"), "b").where("a != b").distinct().checkpoint()
        if links.isEmpty():
            return labels.select("node", "label")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
