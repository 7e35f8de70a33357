"""Exact order statistics without gathering a group into one task.

An exact percentile needs the k-th smallest value of a group.  Sorting a
whole group in one window partition would put a large tenant on one task, so
values are first counted in fine logarithmic buckets (an aggregate that
combines map-side), the bucket holding rank k is found from running counts
over that small histogram, and only the distinct values of that bucket, with
their counts, are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.responses import latencies, status_class

BUCKETS_PER_OCTAVE = 256


def log_bucket(v: Column, per_octave: int = BUCKETS_PER_OCTAVE) -> Column:
    """Monotone bucket of a value: about ``per_octave`` buckets per doubling, both signs."""
    pos = F.floor(F.log2(F.lit(1.0) + v) * F.lit(per_octave))
    neg = F.lit(-1) - F.floor(F.log2(F.lit(1.0) - v) * F.lit(per_octave))
    return F.when(v >= 0, pos).otherwise(neg).cast("long")


def exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Per group, for each integer percent p, the smallest value with at least p% of
    the group's values at or below it: the value of rank ceil(p * n / 100).

    Returns group columns plus one ``p{p}`` column per percent.
    """
    g = list(group_cols)
    b = df.select(*g, F.col(value_col).alias("_v")).withColumn("_b", log_bucket(F.col("_v")))
    hist = b.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*g)
    hist = hist.select(
        "*",
        F.sum("_c").over(w.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_c").over(w).alias("_n"),
    )
    pct = F.explode(F.array(*[F.lit(int(p)) for p in percents])).alias("_p")
    targets = hist.select("*", pct).withColumn(
        "_k", F.greatest(F.lit(1), F.floor((F.col("_p") * F.col("_n") + F.lit(99)) / F.lit(100))).cast("long")
    )
    targets = targets.where((F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_k") <= F.col("_cum"))).select(
        *g, "_b", "_p", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_r")
    )
    t = targets.select(*[F.col(c).alias(f"_t_{c}") for c in g], F.col("_b").alias("_t_b"), "_p", "_r")
    cond = [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in g] + [F.col("_b") == F.col("_t_b")]
    in_target = b.join(t, cond).select(*g, "_b", "_v", "_p", "_r")
    # Count equal values first, so ties collapse map-side; the window then runs
    # over the distinct values of one bucket only.
    counted = in_target.groupBy(*g, "_p", "_b", "_r", "_v").agg(F.count(F.lit(1)).alias("_vc"))
    w = Window.partitionBy(*g, "_p", "_b").orderBy("_v")
    ranked = counted.withColumn("_cum", F.sum("_vc").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    picked = ranked.where((F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_vc") < F.col("_r")))
    return picked.groupBy(*g).agg(*[F.max(F.when(F.col("_p") == p, F.col("_v"))).alias(f"p{p}") for p in percents])


def fetch_latency_stats(responses: DataFrame) -> DataFrame:
    """Exact latency statistics per account and status class (2xx, 4xx, 5xx)."""
    lat = latencies(responses, "status").withColumn("status_class", status_class(F.col("status")))
    keys = ["account", "status_class"]
    basic = lat.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("latency_ms").alias("min_ms"),
        F.avg("latency_ms").alias("mean_ms"),
        F.max("latency_ms").alias("max_ms"),
    )
    pct = exact_percentiles(lat, keys, "latency_ms", [50, 99])
    pct = pct.select(*[F.col(k).alias(f"_q_{k}") for k in keys], "p50", "p99")
    on = [F.col(k).eqNullSafe(F.col(f"_q_{k}")) for k in keys]
    return basic.join(pct, on).select(
        *keys, "n", "min_ms", "mean_ms", "max_ms", F.col("p50").alias("p50_ms"), F.col("p99").alias("p99_ms")
    )
