"""Least-squares trend lines per series and what follows from them.

A series' line is fitted with Spark's ``regr_*`` aggregates: they keep
numerically stable running moments, merge partially (so a hot series is
pre-aggregated in every map task before the shuffle) and need one pass and
constant memory per series.  Nothing ever gathers a series' points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetops.functions.time import MS_PER_DAY


def trend_aggregates(x: str = "x", y: str = "y") -> list[Column]:
    """Aggregates of one fit: count, slope, intercept and the sums behind R² and RMSE."""
    return [
        F.count(F.lit(1)).alias("n_points"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_intercept"),
        F.regr_r2(y, x).alias("_r2"),
        F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"),
        F.regr_sxx(y, x).alias("_sxx"),
    ]


def trend_columns(df: DataFrame) -> DataFrame:
    """Turn the raw aggregates into slope, intercept, r2, rmse, trend and exhaustion.

    The slope exists only when the x values differ (``sxx > 0``); with one
    point or one instant the line is unfit and every derived value is null,
    RMSE included (it must never read 0 for an unfit series).
    """
    fit = F.col("_sxx") > 0
    slope = F.when(fit, F.col("_slope"))
    sse = F.greatest(F.col("_syy") - F.col("_slope") * F.col("_sxy"), F.lit(0.0))
    return (
        df.withColumn("slope", slope)
        .withColumn("intercept", F.when(fit, F.col("_intercept")))
        .withColumn("r2", F.when(fit, F.coalesce(F.col("_r2"), F.lit(1.0))))
        .withColumn("rmse", F.when(fit, F.sqrt(sse / F.col("n_points"))))
        .withColumn("slope_per_day", F.col("slope") * F.lit(float(MS_PER_DAY)))
        .withColumn(
            "trend",
            F.when(F.col("slope").isNull(), F.lit("unfit"))
            .when(F.col("slope") < 0, F.lit("depleting"))
            .when(F.col("slope") > 0, F.lit("growing"))
            .otherwise(F.lit("flat")),
        )
        .withColumn(
            "exhaustion_ms",
            F.when(F.col("slope") != 0, F.try_divide(-F.col("intercept"), F.col("slope"))),
        )
        .drop("_slope", "_intercept", "_r2", "_syy", "_sxy", "_sxx")
    )


def fit_trends(points: DataFrame, keys: list[str], x: str = "x", y: str = "y") -> DataFrame:
    """One fitted line per series key: n_points, slope, intercept, r2, rmse, trend, exhaustion_ms."""
    return trend_columns(points.groupBy(*keys).agg(*trend_aggregates(x, y)))


def fitted_values(points: DataFrame, trends: DataFrame, keys: list[str]) -> DataFrame:
    """Attach each point's fitted value and residual (actual minus fitted).

    The trend table has one small row per series; it is joined back on the
    series key with a shuffle join that AQE may turn into a broadcast when the
    runtime size of the trends is small.
    """
    lines = trends.select(*keys, "slope", "intercept")
    joined = points.join(lines, on=keys, how="left")
    fitted = F.col("intercept") + F.col("slope") * F.col("x")
    return joined.withColumn("fitted", fitted).withColumn("residual", F.col("y") - F.col("fitted"))


def value_at(trends: DataFrame, x_ms: Column) -> Column:
    """Value of each series' line at epoch ms ``x_ms``; null for an unfit line."""
    return F.col("intercept") + F.col("slope") * x_ms
