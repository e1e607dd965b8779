"""Exact order statistics without gathering a column.

``exact_lower_median`` finds the k-th smallest value from the counts of the
distinct values, which are dealt out by range: partial aggregation keeps common
values small, and only the ranges' totals reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetops.session import shared_root


def kth_smallest(values: DataFrame, col: str, k: int) -> float | None:
    """The k-th smallest (1-based) value of a column with no nulls or NaNs.

    Equal values are counted first.  The distinct ones are dealt out by range, so
    the ranges' totals tell which of them holds the k-th value.
    """
    shared_root(values.sparkSession)
    counts = (values.groupBy(col).agg(F.count("*").alias("n")).repartitionByRange(col)
              .withColumn("part", F.spark_partition_id()).checkpoint())
    below = 0
    for row in counts.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect():
        if below + row["n"] >= k:
            upto = F.sum("n").over(Window.partitionBy("part").orderBy(col)) + below
            return (counts.where(F.col("part") == row["part"]).withColumn("upto", upto)
                    .where(F.col("upto") >= k).agg(F.min(col)).first()[0])
        below += row["n"]
    return None


def exact_lower_median(df: DataFrame, col: str) -> float | None:
    """Smallest present value v with at least half of the present values <= v.

    Present means neither null nor NaN.  For 1, 2, 4, 5 this is 2.
    """
    present = df.select(F.col(col).cast("double").alias(col)).where(
        F.col(col).isNotNull() & ~F.isnan(F.col(col)))
    n = present.count()
    if n == 0:
        return None
    return kth_smallest(present, col, math.ceil(n / 2))
