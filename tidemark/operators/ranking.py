"""Skew-safe ranking helpers.

A single tenant can hold a large share of all rows, so no helper here puts a
whole tenant into one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def position_within(
    df: DataFrame, group_cols: Sequence[str], order_col: str, out_col: str, block: int = DEFAULT_BLOCK
) -> DataFrame:
    """0-based position of each row inside its group, by a unique integer column.

    Computed in two levels: rows are numbered inside blocks of ``block``
    consecutive order values, and each block's offset is the running count of
    the blocks before it.  Because the order column is unique, a block holds at
    most ``block`` rows, so no task sees more than that however large a group
    is.  Only the small per-block count table is windowed per group.
    """
    keys = list(group_cols)
    blk = "_pw_block"
    staged = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block)).cast("long"))
    local = staged.withColumn(
        "_pw_local", F.row_number().over(Window.partitionBy(*keys, blk).orderBy(order_col)) - F.lit(1)
    )
    counts = staged.groupBy(*keys, blk).agg(F.count(F.lit(1)).alias("_pw_n"))
    offsets = counts.select(
        *keys,
        blk,
        F.coalesce(
            F.sum("_pw_n").over(
                Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_pw_off"),
    )
    return (
        local.join(offsets, [*keys, blk])
        .withColumn(out_col, (F.col("_pw_off") + F.col("_pw_local")).cast("int"))
        .drop(blk, "_pw_local", "_pw_off")
    )


def top_k_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_col: str | None = None,
    salts: int = 64,
) -> DataFrame:
    """The first ``k`` rows per group by ``order``, ranked 1..k without gaps.

    Two rounds: a top-k inside each (group, salt) slice, then a top-k over the
    at most ``salts * k`` survivors of each group.  A hot group is thus cut into
    ``salts`` slices in the first round and shrinks to a few rows before the
    final ranking.  Ties must be broken by ``order`` itself for a stable result.
    """
    keys = list(group_cols)
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts)) if salt_col else F.lit(0)
    sliced = df.withColumn("_tk_salt", salt)
    first = sliced.withColumn(
        "_tk_rn", F.row_number().over(Window.partitionBy(*keys, "_tk_salt").orderBy(*order))
    ).where(F.col("_tk_rn") <= k)
    return (
        first.drop("_tk_salt", "_tk_rn")
        .withColumn(rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
        .where(F.col(rank_col) <= k)
    )


def running_total(df: DataFrame, order_col: str, value_col: str, out_col: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Sum of ``value_col`` over all rows before each row, by a unique integer column.

    Sums run inside blocks of ``block`` consecutive order values; only the
    blocks' totals, one row each, are summed in a single task.
    """
    blocked = df.withColumn("_rt_block", F.floor(F.col(order_col) / F.lit(block)).cast("long"))
    earlier = Window.orderBy("_rt_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocked.groupBy("_rt_block").agg(F.sum(value_col).alias("_rt_sum"))
    starts = totals.select("_rt_block", F.coalesce(F.sum("_rt_sum").over(earlier), F.lit(0)).alias("_rt_start"))
    inside = Window.partitionBy("_rt_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_rt_local", F.coalesce(F.sum(value_col).over(inside), F.lit(0)))
    return local.join(starts, "_rt_block").withColumn(out_col, F.col("_rt_start") + F.col("_rt_local")).drop(
        "_rt_block", "_rt_start", "_rt_local"
    )


#: Ranges of values that one pass of ``first_rows`` counts.
RANGES = 1000


def first_rows(df: DataFrame, k: int, order: Sequence[Column]) -> Column:
    """A condition that holds for exactly the first ``k`` rows of ``df`` by the integers ``order``.

    Together they must tell all rows apart.  Nothing is sorted: the last row to
    take is searched for, one column after the other, by counting the rows in
    ever smaller ranges of values.  Each pass reads ``df`` and brings at most
    ``RANGES`` counts to the driver.
    """
    rest = df.select(*[c.cast("decimal(20,0)").alias(f"c{i}") for i, c in enumerate(order)])
    last = []
    for i in range(len(order)):
        low, high, n = rest.agg(F.min(f"c{i}"), F.max(f"c{i}"), F.count(F.lit(1))).first()
        if k <= 0 or n <= k:
            break
        low, high = int(low), int(high)
        while low < high:
            width = (high - low) // RANGES + 1
            ranges = rest.where(F.col(f"c{i}").between(low, high)).groupBy(F.expr(f"(c{i} - {low}BD) div {width}").alias("r"))
            for r, n in sorted(ranges.count().collect()):
                if n >= k:
                    break
                k -= n
            low, high = low + r * width, min(high, low + (r + 1) * width - 1)
        last.append(low)
        rest = rest.where(F.col(f"c{i}") == low)
    if k <= 0:
        return F.lit(False)
    if not last:
        return F.lit(True)
    return F.struct(*[c.cast("decimal(20,0)") for c in order[: len(last)]]) <= F.struct(*[F.lit(v).cast("decimal(20,0)") for v in last])
