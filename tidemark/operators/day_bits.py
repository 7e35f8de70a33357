"""Sets of days as bitmaps.

A look-back window asks for the same few dates of a user again and again.
Which of them arrived is kept as one bit a day, in words of 64 days counted
from 1970-01-01, so a 60-day window takes one or two rows per user instead of
sixty.  Words of several runs merge with OR; what is missing, how many days
there are and where gaps lie follow from bit operations.  Only a result with
one row per day turns bits back into dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def word_of(day: Column) -> Column:
    """The word that holds a date's bit."""
    return F.shiftright(F.unix_date(day), 6)


def bit_of(day: Column) -> Column:
    """The date's bit in its word."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.unix_date(day).bitwiseAND(F.lit(63)))


def merged_days(df: DataFrame, keys: Sequence[str], **bits: Column) -> DataFrame:
    """Bitmaps per ``keys`` and word; null bits count as unset.

    Rows merge before the shuffle, so repeated deliveries and long histories cost
    one row per key and word and task.
    """
    merged = [F.coalesce(F.bit_or(bit), F.lit(0).cast("long")).alias(name) for name, bit in bits.items()]
    return df.groupBy(*keys, word_of(F.col("work_date")).alias("word")).agg(*merged)


def window_words(runs: DataFrame, *run_cols: str) -> DataFrame:
    """The words of each run's window, with the window's days set in ``planned``.

    Runs with an empty window have none.
    """
    first, last = F.date_sub("as_of", F.col("num_days") - F.lit(1)), F.col("as_of")
    words = runs.where(F.col("num_days") > 0).select(
        *run_cols,
        F.unix_date(first).alias("_first"),
        F.unix_date(last).alias("_last"),
        F.explode(F.sequence(word_of(first), word_of(last))).alias("word"),
    )
    start = F.col("word") * F.lit(64)
    every = F.lit(-1).cast("long")
    from_first = F.call_function("shiftleft", every, F.greatest(F.col("_first") - start, F.lit(0)))
    to_last = F.call_function("shiftrightunsigned", every, F.lit(63) - F.least(F.col("_last") - start, F.lit(63)))
    return words.select(*run_cols, "word", from_first.bitwiseAND(to_last).alias("planned"))


def missing_days(planned: DataFrame, arrived: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``planned`` with the days that ``arrived`` lacks in ``missing``; complete words drop out."""
    left = F.col("planned").bitwiseAND(F.bitwise_not(F.coalesce("arrived", F.lit(0).cast("long"))))
    return planned.join(arrived, [*keys, "word"], "left").withColumn("missing", left).where(F.col("missing") != 0)


def day_at(position: Column) -> Column:
    """The date of a position (0 to 63) in the row's word."""
    return F.date_from_unix_date(F.col("word") * F.lit(64) + position)


def positions(bits: Column) -> Column:
    """The positions of the set bits, in ascending order."""
    return F.filter(F.sequence(F.lit(0), F.lit(63)), lambda at: F.getbit(bits, at) == 1)


def day_ranges(words: DataFrame, keys: Sequence[str], bits: str) -> DataFrame:
    """Maximal ranges of consecutive set days per ``keys``: gap_start, gap_end, n_days.

    A range starts at a bit whose lower neighbour is unset and ends at one whose
    upper neighbour is.  Ranges that meet at the border of two words are joined.
    """
    b = F.col(bits)
    starts = b.bitwiseAND(F.bitwise_not(F.shiftleft(b, 1)))
    ends = b.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(b, 1)))
    parts = words.select(
        *keys, "word", F.explode(F.arrays_zip(positions(starts).alias("first"), positions(ends).alias("last"))).alias("part")
    ).select(*keys, day_at(F.col("part.first")).alias("_first"), day_at(F.col("part.last")).alias("_last"))
    by_day = Window.partitionBy(*keys).orderBy("_first")
    new = F.coalesce(F.datediff("_first", F.lag("_last").over(by_day)) > 1, F.lit(True))
    return (
        parts.withColumn("_new", new.cast("int"))
        .withColumn("_range", F.sum("_new").over(by_day))
        .groupBy(*keys, "_range")
        .agg(F.min("_first").alias("gap_start"), F.max("_last").alias("gap_end"))
        .select(*keys, "gap_start", "gap_end", (F.datediff("gap_end", "gap_start") + F.lit(1)).alias("n_days"))
    )
