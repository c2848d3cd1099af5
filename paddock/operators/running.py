"""Running totals over a whole table in order, without one task that holds it all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import shared_root


def running_totals(df: DataFrame, order: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """``df`` with every column of ``sums`` replaced by its sum over the rows up to and including the row.

    The rows are dealt into ranges of ``order``; each range is added up by itself
    and starts from the total of the ranges before it.  Rows equal in ``order`` must not occur.
    """
    shared_root(df.sparkSession)
    # A checkpoint fixes which range a row is in.
    parts = df.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()).checkpoint()
    so_far = (Window.unboundedPreceding, Window.currentRow)
    totals = parts.groupBy("__part").agg(*(F.sum(c).alias(f"__{c}") for c in sums))
    earlier = totals.select("__part", *((F.sum(f"__{c}").over(Window.orderBy("__part").rowsBetween(*so_far)) - F.col(f"__{c}"))
                                        .alias(f"__{c}") for c in sums))
    own = Window.partitionBy("__part").orderBy(*order).rowsBetween(*so_far)
    added = parts.select("*", *(F.sum(c).over(own).alias(f"__own_{c}") for c in sums)).join(earlier, "__part")
    return added.select(*((F.col(f"__own_{c}") + F.col(f"__{c}")).alias(c) if c in sums else c for c in df.columns))
