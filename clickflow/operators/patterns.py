"""Event patterns per key: adjacent pairs and anchored bursts.

*Adjacent pairs* (fail directly followed by fail): each event is compared
with the previous event of its key in ``(ts, arrival)`` order.

*Anchored bursts*: going through a key's events in order, a member event
outside any open burst opens one at its time ``t0``; the burst takes the later
members up to ``t0 + within``.  With ``interrupted_by_others`` a non-member
event up to ``t0 + within`` cancels the open burst, and in any case a
non-member ends the stretch, so the next member opens a new burst.  Bursts
with at least ``min_count`` members are reported.

The opening times follow greedily from one another, which no built-in
window function expresses.  The work is cut exactly: a gap longer than
``within`` between consecutive members, or a non-member between them,
always starts a fresh burst, so the events split into *clusters* of
back-to-back members that can be folded independently.  Cluster ids come
from the stitched scans in ``clickflow.operators.sequence``; single-member
clusters are discarded before any Python runs, and the remaining clusters are
shuffled by id, sorted inside each partition and folded in one streaming
``mapInPandas`` pass, ``O(bursts * log n)`` with binary search.  An open
burst is carried across Arrow batches as a few numbers, so a cluster of any
length folds in constant memory.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.timefmt import MICROS_PER_SECOND
from clickflow.operators.sequence import fill_forward, with_neighbours
from clickflow.sources.tables import ARRIVAL


def adjacent_pairs(
    events: DataFrame,
    key: str,
    member: Column,
    within_s: float | None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Pairs of adjacent events of a key that are both members.

    Returns the later event's columns plus ``prev_ts`` and ``prev_<c>`` for
    ``c`` in ``carry``.  With ``within_s`` the later event must come less than
    ``within_s`` seconds after the earlier; ``None`` removes the bound.
    """
    flagged = events.withColumn("_member", member)
    cols = ["ts", "_member", *carry]
    paired = with_neighbours(flagged, [key], ["ts", ARRIVAL], cols, previous=True)
    cond = F.col("_member") & F.coalesce(F.col("prev__member"), F.lit(False))
    if within_s is not None:
        gap_us = F.unix_micros("ts") - F.unix_micros("prev_ts")
        cond = cond & (gap_us < F.lit(int(within_s * MICROS_PER_SECOND)))
    return paired.where(cond)


def _burst_schema(key_field: T.StructField, carry: Sequence[T.StructField]) -> T.StructType:
    return T.StructType(
        [
            key_field,
            *carry,
            T.StructField("first_us", T.LongType()),
            T.StructField("last_us", T.LongType()),
            T.StructField("fail_count", T.LongType()),
        ]
    )


_CLUSTER = ["_cl_us", "_cl_file", "_cl_row"]


def _fold_sorted(key: str, carry: Sequence[str], within_us: int, min_count: int, cancel: bool):
    """Greedy anchored bursts over member rows sorted by cluster, then (ts, arrival).

    Runs over a partition's Arrow batches in order.  Inside a batch each
    cluster is cut with binary search; a burst still open at the end of a
    batch is carried to the next one as a few numbers, so memory stays
    constant however long a cluster is.  The last burst of a cluster is
    cancelled when a non-member follows the cluster inside the burst.
    """
    columns = [key, *carry, "first_us", "last_us", "fail_count"]

    def run(batches):
        state = None  # the open burst: cluster id, head row, anchor, count, last, end fields

        def close(st, out):
            cancelled = cancel and st["end_other"] and st["end_us"] is not None and st["end_us"] <= st["anchor"] + within_us
            if st["count"] >= min_count and not cancelled:
                out.append({**st["head"], "first_us": st["anchor"], "last_us": st["last"], "fail_count": st["count"]})

        for pdf in batches:
            out: list[dict] = []
            if len(pdf):
                ids = pdf[_CLUSTER]
                starts = np.flatnonzero((ids != ids.shift()).any(axis=1).to_numpy())
                bounds = list(starts) + [len(pdf)]
                us_all = pdf["_us"].to_numpy(dtype=np.int64)
                for lo, hi in zip(bounds[:-1], bounds[1:]):
                    cid = tuple(ids.iloc[lo])
                    ts = us_all[lo:hi]
                    end_us = pdf["_end_us"].iloc[hi - 1]
                    end = {"end_us": None if pd.isna(end_us) else int(end_us), "end_other": bool(pdf["_end_other"].iloc[hi - 1])}
                    i, n = 0, hi - lo
                    if state is not None and state["cid"] != cid:
                        close(state, out)
                        state = None
                    if state is not None:
                        j = int(np.searchsorted(ts, state["anchor"] + within_us, side="right"))
                        if j:
                            state["count"] += j
                            state["last"] = int(ts[j - 1])
                        state.update(end)
                        if j == n:
                            continue
                        close(state, out)
                        state, i = None, j
                    while i < n:
                        j = int(np.searchsorted(ts, ts[i] + within_us, side="right"))
                        head = {c: pdf[c].iloc[lo + i] for c in (key, *carry)}
                        burst = {"cid": cid, "head": head, "anchor": int(ts[i]), "count": j - i, "last": int(ts[j - 1]), **end}
                        if j == n:
                            state = burst
                            break
                        close(burst, out)
                        i = j
            yield pd.DataFrame(out, columns=columns)
        if state is not None:
            out = []
            close(state, out)
            yield pd.DataFrame(out, columns=columns)

    return run


def anchored_bursts(
    events: DataFrame,
    key: str,
    member: Column,
    within_s: float,
    *,
    min_count: int = 2,
    interrupted_by_others: bool = True,
) -> DataFrame:
    """Bursts of member events; one row per reported burst.

    Returns the opening event's columns (without ``arrival``) plus
    ``first_ts``, ``last_ts`` and ``fail_count``.  ``events`` needs ``ts``
    and ``arrival``.  Without ``interrupted_by_others`` non-members are
    ignored entirely.  Clusters are shuffled by their id and folded in
    sorted order with ``mapInPandas``, one pass per partition.
    """
    within_us = int(within_s * MICROS_PER_SECOND)
    flagged = events.withColumn("_member", member)
    if not interrupted_by_others:
        flagged = flagged.where(F.col("_member"))
    order = ["ts", ARRIVAL]
    seq = with_neighbours(flagged, [key], order, ["ts", "_member"], previous=True, following=True)
    seq = seq.withColumn("_us", F.unix_micros("ts"))
    starts = F.col("_member") & (
        F.col("prev_ts").isNull()
        | ~F.col("prev__member")
        | ((F.col("_us") - F.unix_micros("prev_ts")) > F.lit(within_us))
    )
    # a cluster is named by its first member's time and arrival position
    seq = seq.withColumn("_start", F.when(starts, F.struct(F.col("_us").alias("us"), F.col(ARRIVAL).alias("at"))))
    seq = fill_forward(seq, [key], order, "_start", "_cluster")
    continues = F.col("_member") & ~starts
    next_continues = F.coalesce(F.col("next__member"), F.lit(False)) & (
        (F.unix_micros("next_ts") - F.col("_us")) <= F.lit(within_us)
    )
    # a cluster of one member holds no burst: drop it without a shuffle
    members = seq.where(F.col("_member") & (continues | next_continues))
    carry = [c for c in events.columns if c not in (key, ARRIVAL)]
    inputs = members.select(
        key,
        F.col("_cluster.us").alias("_cl_us"),
        F.col("_cluster.at.file").alias("_cl_file"),
        F.col("_cluster.at.row").alias("_cl_row"),
        "_us",
        F.col(ARRIVAL + ".file").alias("_file"),
        F.col(ARRIVAL + ".row").alias("_row"),
        F.unix_micros("next_ts").alias("_end_us"),
        F.coalesce(~F.col("next__member"), F.lit(False)).alias("_end_other"),
        *carry,
    )
    sorted_runs = inputs.repartition(key, *_CLUSTER).sortWithinPartitions(key, *_CLUSTER, "_us", "_file", "_row")
    fields = {f.name: f for f in events.schema.fields}
    bursts = sorted_runs.mapInPandas(
        _fold_sorted(key, carry, within_us, min_count, interrupted_by_others),
        _burst_schema(fields[key], [fields[c] for c in carry]),
    )
    return bursts.withColumn("first_ts", F.timestamp_micros("first_us")).withColumn(
        "last_ts", F.timestamp_micros("last_us")
    )
