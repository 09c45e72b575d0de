"""Event-time windows: tumbling and sliding counts.

Windows are epoch-aligned, half-open ``[start, end)`` and in UTC.  Windows with
no rows produce no output row.

A sliding window of ``size`` and ``slide`` puts every row into
``size / slide`` windows.  Spark's ``window()`` expands each row that many
times before aggregating, which costs 720 copies of every ad click for a
1-hour window sliding by 5 seconds.  The counts are therefore built
from *panes* (Li et al., "No Pane, No Gain", SIGMOD Record 2005): rows are
first counted per slide-sized pane and key, with map-side partial aggregation where
the fan-out is large and keys are few.
The pane counts are then turned into window counts with a difference array
over window starts (see ``_windows_from_spans``, and ``_windows_in_order`` for small
fan-outs, where keys are many and each has few panes), so no pane is copied into
each of its windows; the work after the pane counts is proportional to the
number of output rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.timefmt import MICROS_PER_SECOND, col_of, micros
from clickflow.operators.joins import join_on
from clickflow.operators.running import running_total

#: Fan-out above which the running sums of a key are carried from day to day.
PANE_FANOUT_THRESHOLD = 16
#: Time bucket of the running scans over window starts.
SCAN_BUCKET_S = 86400
#: Parts for each shuffle partition in which counts are spread over their windows.
PARTS_PER_PARTITION = 2


def _floor_to(us: Column, step_us: int) -> Column:
    return us - F.pmod(us, F.lit(step_us))


def tumbling_start(ts: Column | str, size_s: int) -> Column:
    """Start of the tumbling window of ``size_s`` seconds that holds ``ts``."""
    step = size_s * MICROS_PER_SECOND
    return F.timestamp_micros(_floor_to(micros(ts), step))


def with_tumbling_window(df: DataFrame, ts: str, size_s: int) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window of each row."""
    start_us = _floor_to(micros(ts), size_s * MICROS_PER_SECOND)
    return df.withColumn("window_start", F.timestamp_micros(start_us)).withColumn(
        "window_end", F.timestamp_micros(start_us + F.lit(size_s * MICROS_PER_SECOND))
    )


def tumbling_counts(df: DataFrame, ts: str, size_s: int, keys: Sequence[str] = (), count_name: str = "count") -> DataFrame:
    """Rows per tumbling window and key."""
    windowed = with_tumbling_window(df.select(ts, *keys), ts, size_s)
    return windowed.groupBy("window_start", "window_end", *keys).agg(F.count(F.lit(1)).alias(count_name))


def _check_sizes(size_s: int, slide_s: int) -> int:
    if size_s <= 0 or slide_s <= 0:
        raise ValueError("window size and slide must be positive")
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    return size_s // slide_s


def expand_sliding(df: DataFrame, ts: str, size_s: int, slide_s: int) -> DataFrame:
    """One copy of each row per sliding window that holds it, with the bounds.

    Adds ``window_start`` and ``window_end``.  Equivalent to Spark's
    ``window(ts, size, slide)`` for whole-second sizes.
    """
    fanout = _check_sizes(size_s, slide_s)
    slide_us = slide_s * MICROS_PER_SECOND
    size_us = size_s * MICROS_PER_SECOND
    last_start = _floor_to(micros(ts), slide_us)
    out = df.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))))
    start_us = last_start - F.col("_k").cast("long") * F.lit(slide_us)
    return (
        out.withColumn("window_start", F.timestamp_micros(start_us))
        .withColumn("window_end", F.timestamp_micros(start_us + F.lit(size_us)))
        .drop("_k")
    )


def sliding_counts(
    df: DataFrame,
    ts: str,
    size_s: int,
    slide_s: int,
    keys: Sequence[str] = (),
    count_name: str = "count",
    *,
    panes: bool | None = None,
    min_end: str | None = None,
) -> DataFrame:
    """Rows per sliding window and key: ``window_start, window_end, *keys, count``.

    ``panes=None`` carries running sums from day to day when a row falls into more
    than ``PANE_FANOUT_THRESHOLD`` windows; otherwise each day is summed by itself.  ``min_end`` names a column of epoch
    microseconds: a row then counts only in the windows that end after it
    (the windows still open when the row arrives in a stream); null admits
    every window.
    """
    fanout = _check_sizes(size_s, slide_s)
    use_panes = fanout > PANE_FANOUT_THRESHOLD if panes is None else panes
    slide_us = slide_s * MICROS_PER_SECOND
    size_us = size_s * MICROS_PER_SECOND
    extra = [F.col(min_end).alias("_min_end")] if min_end else []
    base = df.select(col_of(ts).alias("_ts"), *keys, *extra)
    base = base.select(_floor_to(micros("_ts"), slide_us).alias("_pane"), *keys, *(["_min_end"] if min_end else []))
    pane = F.col("_pane")
    if keys and not use_panes:
        # Many keys have few rows in a pane. Counts within each part of the input would be nearly as many as its rows, all in
        # the memory of one task; so the rows are dealt out before they are counted.
        base = base.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys, "_pane")
    if not use_panes and not min_end:
        counted = base.groupBy("_pane", *keys).agg(F.count(F.lit(1)).alias("_n"))
        return _windows_in_order(counted, keys, slide_us, size_us, count_name)
    first_start = pane - F.lit(size_us - slide_us)
    if min_end:
        # earliest aligned start whose window ends after _min_end
        admitted = _floor_to(F.col("_min_end") - F.lit(size_us), slide_us) + F.lit(slide_us)
        first_start = F.greatest(first_start, F.coalesce(admitted, first_start))
    grouped = (
        base.withColumn("_first", first_start)
        .where(F.col("_first") <= F.col("_pane"))
        .groupBy("_pane", "_first", *keys)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return _windows_from_spans(grouped, keys, slide_us, size_us, count_name)


def _windows_in_order(counted: DataFrame, keys: Sequence[str], slide_us: int, size_us: int, count_name: str) -> DataFrame:
    """Window counts from the counts ``_n`` of each pane and key, read in time order.

    A pane's count is added at the first window start that it reaches and
    taken away one slide after its last.  Spans are cut where a day ends, so
    every key and day is summed by itself.  Windows come out one after the
    other: no task holds all windows of its keys, which are up to
    ``size / slide`` times as many as the pane counts.
    """
    day = slide_us * -(-SCAN_BUCKET_S * MICROS_PER_SECOND // slide_us)
    first = F.col("_pane") - F.lit(size_us - slide_us)
    days = F.sequence(F.floor(first / F.lit(day)), F.floor(F.col("_pane") / F.lit(day)))
    begin = F.col("_day") * F.lit(day)
    added = F.struct(F.greatest(first, begin).alias("t"), F.col("_n").alias("d"))
    taken = F.struct(F.least(F.col("_pane") + F.lit(slide_us), begin + F.lit(day)).alias("t"), (-F.col("_n")).alias("d"))
    changes = (
        counted.withColumn("_day", F.explode(days))
        .select(*keys, "_day", F.explode(F.array(added, taken)).alias("_change"))
        .select(*keys, "_day", F.col("_change.t").alias("_t"), F.col("_change.d").alias("_d"))
    )
    # The windows are many more than the changes, and what follows may sort them: many small parts, which are not merged.
    parts = PARTS_PER_PARTITION * int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = Window.partitionBy(*keys, "_day").orderBy("_t")
    stretches = (
        changes.repartition(parts, *keys, "_day")
        .select(*keys, "_t", F.sum("_d").over(in_order).alias(count_name), F.lead("_t").over(in_order).alias("_next"))
        # of changes at the same time, the last one has the next time
        .where((F.col(count_name) > 0) & (F.col("_next") > F.col("_t")))
    )
    starts = F.sequence(F.col("_t"), F.col("_next") - F.lit(slide_us), F.lit(slide_us))
    return stretches.select(F.explode(starts).alias("_start"), *keys, count_name).select(
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(size_us)).alias("window_end"),
        *keys,
        count_name,
    )


def _windows_from_spans(grouped: DataFrame, keys: Sequence[str], slide_us: int, size_us: int, count_name: str) -> DataFrame:
    """Window counts from groups that add ``_n`` to the starts ``[_first, _pane]``.

    A difference array over window starts: each group adds ``+n`` at its
    first start and ``-n`` one slide after its last.  A running sum per key
    gives the count of every stretch of starts between two changes, and only
    stretches with a positive count are expanded to their windows.  The work
    is proportional to the output, not to output times the fan-out.  The
    running sum and the next change are computed a day at a time, carried
    over from tables with one row per key and day, so a hot key or the
    keyless count is spread over many tasks.
    """
    deltas = grouped.select(*keys, F.col("_first").alias("_t"), F.col("_n").alias("_d")).unionByName(
        grouped.select(*keys, (F.col("_pane") + F.lit(slide_us)).alias("_t"), (-F.col("_n")).alias("_d"))
    )
    changes = deltas.groupBy(*keys, "_t").agg(F.sum("_d").alias("_d"))
    # running sums and next change times in day buckets, so no task holds a whole key's history
    bucket = F.floor(F.col("_t") / F.lit(SCAN_BUCKET_S * MICROS_PER_SECOND))
    summed = running_total(changes.withColumn("_b", bucket), list(keys), ["_t"], "_d", "_v", F.col("_b"))
    firsts = summed.groupBy(*keys, "_b").agg(F.min("_t").alias("_first_t"))
    later = Window.partitionBy(*keys).orderBy("_b")
    following = firsts.select(*keys, "_b", F.lead("_first_t").over(later).alias("_next_bucket_t"))
    inside = Window.partitionBy(*keys, "_b").orderBy("_t")
    with_next = summed.withColumn("_next", F.lead("_t").over(inside))
    stretches = (
        join_on(with_next, following, [*keys, "_b"])
        .withColumn("_next", F.coalesce("_next", "_next_bucket_t"))
        .where(F.col("_v") > 0)
    )
    starts = F.sequence(F.col("_t"), F.col("_next") - F.lit(slide_us), F.lit(slide_us))
    return stretches.select(
        F.explode(starts).alias("_start"), *keys, F.col("_v").cast("long").alias(count_name)
    ).select(
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(size_us)).alias("window_end"),
        *keys,
        count_name,
    )
