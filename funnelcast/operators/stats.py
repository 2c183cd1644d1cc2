"""Per-group statistics with a grand-total row: counts, means and quantiles.

Quantiles are taken on whole seconds (longs) so that results are observed
values and rounding is exact. The approximate path uses Spark's mergeable
quantile sketch (``percentile_approx``); the exact path finds the rank through
two bounded histograms instead of sorting a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.workspace import checkpoint_dir

# Rank error of the quantile sketch: 1 / accuracy of the group size (0.01%).
SKETCH_ACCURACY = 10000

# Width of the coarse histogram bucket for exact quantiles: one hour of seconds.
BUCKET_SECONDS = 3600


def half_up_hundredths_of_hour(seconds: Column) -> Column:
    """seconds / 3600 rounded half up to two decimals, computed in integers."""
    s = seconds.cast("long")
    return ((F.lit(2) * s + F.lit(36)) - F.pmod(F.lit(2) * s + F.lit(36), F.lit(72))) / F.lit(72) / F.lit(100.0)


def value_counts(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Rows per (group, value), NULL values counted as 0 (combined map-side)."""
    return df.groupBy(*by, value).agg(F.count(value).alias("_c"))


def exact_lower_quantile(counts: DataFrame, value: str, by: Sequence[str], q: float,
                         out: str = "quantile") -> DataFrame:
    """The value at rank ceil(q * n) in ascending order, per group, exactly.

    ``counts`` comes from :func:`value_counts`. Then:

    1. rows per (group, hour bucket), combined map-side;
    2. a running sum over a group's buckets (at most one row per hour of range)
       finds the bucket holding the rank;
    3. a running sum over that bucket's distinct values (at most 3600) finds the value.

    No step sorts or holds a whole group's values.
    """
    by = list(by)
    counts = counts.where(F.col("_c") > 0).withColumn(
        "_bucket", F.floor(F.col(value) / F.lit(BUCKET_SECONDS)))
    buckets = counts.groupBy(*by, "_bucket").agg(F.sum("_c").alias("_bc"))
    group = Window.partitionBy(*by)
    running = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = buckets.select(
        *by, "_bucket", "_bc",
        F.sum("_bc").over(running).alias("_cum"),
        F.ceil(F.lit(q) * F.sum("_bc").over(group)).alias("_rank"),
    )
    target = ranked.where((F.col("_cum") - F.col("_bc") < F.col("_rank")) & (F.col("_cum") >= F.col("_rank")))
    target = target.select(*[F.col(k).alias(f"_t_{k}") for k in by], F.col("_bucket").alias("_t_bucket"),
                           (F.col("_rank") - (F.col("_cum") - F.col("_bc"))).alias("_r"))
    # Null-safe keys infer no IS NOT NULL filter, so nothing is pushed below the
    # shared ``counts`` aggregate and its exchange is computed once and reused.
    on = F.col("_bucket").eqNullSafe(F.col("_t_bucket"))
    for k in by:
        on = on & F.col(k).eqNullSafe(F.col(f"_t_{k}"))
    inside = counts.join(target, on).drop(*[f"_t_{k}" for k in by], "_t_bucket")
    running2 = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = inside.withColumn("_cum2", F.sum("_c").over(running2)).where(
        (F.col("_cum2") - F.col("_c") < F.col("_r")) & (F.col("_cum2") >= F.col("_r")))
    return picked.select(*by, F.col(value).alias(out))


def with_total_group(df: DataFrame, by: str, label: str, value: str) -> DataFrame:
    """Each row twice, once under its group and once under ``label``, plus one
    placeholder row (``value`` NULL) under ``label``.

    Aggregating the result by ``by`` and ``_total`` gives the per-group rows and the
    all-rows total in one aggregation over one computation of ``df``; a group that
    happens to be called ``label`` keeps its own row. The placeholder
    keeps the total row present on empty input. Aggregates must skip NULL
    values (count the value column, not rows).
    """
    doubled = df.select(F.inline(F.array(
        F.struct(F.col(by).alias(by), F.lit(False).alias("_total")),
        F.struct(F.lit(label).alias(by), F.lit(True).alias("_total")))), value)
    placeholder = df.sparkSession.createDataFrame([(label, True, None)], doubled.schema)
    return doubled.unionByName(placeholder)


def latency_stats(df: DataFrame, value: str, by: str, total_label: str, median: str = "approx") -> DataFrame:
    """Per group and for all rows under ``total_label``: n, the sum and the median of ``value``.

    ``value`` holds whole seconds. ``median="approx"`` is an observed value from
    a mergeable sketch; ``"exact"`` is the value at rank ceil(n/2), found through
    bounded histograms over a checkpointed value-count table. The total row is
    present even on empty input. Returns ``by, n, sum, median``.
    """
    rows = with_total_group(df, by, total_label, value)
    if median == "approx":
        return rows.groupBy(by, "_total").agg(
            F.count(value).alias("n"), F.sum(value).alias("sum"),
            F.percentile_approx(value, 0.5, SKETCH_ACCURACY).alias("median")).drop("_total")
    if median != "exact":
        raise ValueError(f"median must be 'approx' or 'exact', not {median!r}")
    # One row per (group, distinct value), read three times below: written once
    # to the shared checkpoint folder rather than recomputed.
    checkpoint_dir(df.sparkSession)
    counts = value_counts(rows, value, [by, "_total"]).checkpoint()
    stats = counts.groupBy(by, "_total").agg(F.sum("_c").cast("long").alias("n"),
                                   F.sum(F.col(value) * F.col("_c")).alias("sum"))
    medians = exact_lower_quantile(counts, value, [by, "_total"], 0.5, "median").withColumnsRenamed(
        {by: "_group", "_total": "_group_total"})
    same = F.col(by).eqNullSafe(F.col("_group")) & (F.col("_total") == F.col("_group_total"))
    return stats.join(medians, same, "left").drop("_group", "_total", "_group_total")
