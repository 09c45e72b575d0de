"""Keyed state machines over a stream, fed in event-time order.

Rows reach a stateful operator in micro-batches, in no particular order
inside a batch.  The detection rules, however, are defined over each key's
events in ``(ts, arrival)`` order.  ``run_in_order`` buffers each key's rows
in state and hands them to a small per-key state machine only once the
watermark has passed them, when no earlier row of the key can still arrive.
Alerts are therefore delayed by the watermark delay.

State lives in Spark's state store, keyed by the grouping key, so the work
is spread by key over the cluster and survives restarts through the query's
checkpoint.  A key's buffer holds only rows newer than the watermark, i.e.
at most the disorder allowance's worth of its events.

The machines themselves are plain Python classes with three hooks:

* ``on_event(st, ev, emit)``: consume one event (a ``dict``) in order;
* ``on_time(st, wm_us, emit)``: event time has reached ``wm_us``; every
  future event of the key is at or after it;
* ``wake_at(st)``: the event time (µs) at which ``on_time`` has work to do,
  or ``None``; and ``finished(st, wm_us)``: the state can be dropped.

Event and state values are plain JSON-able scalars; times are epoch µs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType

US = "_us"
FILE = "_file"
ROW = "_row"
STATE_SCHEMA = StructType([StructField("pending", StringType()), StructField("machine", StringType())])


def _plain(value):
    """Turn numpy and pandas scalars into JSON-able Python values."""
    if value is None:
        return None
    if isinstance(value, float) and value != value:
        return None
    if hasattr(value, "item"):
        return value.item()
    return value


def _timeout_ms(at_us: int, wm_ms: int) -> int:
    """Spark fires an event-time timeout once the watermark is past it (ms)."""
    return max(at_us // 1000, wm_ms + 1)


def ordered_step(machine, key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One call of the grouped state function for ``machine``."""
    wm_ms = state.getCurrentWatermarkMs()
    wm_us = wm_ms * 1000
    if state.exists:
        pending_json, machine_json = state.get
        pending = json.loads(pending_json)
        st = json.loads(machine_json)
    else:
        pending, st = [], machine.start()
    for pdf in pdfs:
        for rec in pdf.to_dict("records"):
            ev = {k: _plain(v) for k, v in rec.items()}
            if wm_ms > 0 and ev[US] < wm_us:
                continue
            pending.append(ev)
    pending.sort(key=lambda e: (e[US], e[FILE] or "", e[ROW]))
    out: list[dict] = []
    emit = out.append
    keep = []
    released = 0
    for ev in pending:
        if wm_ms > 0 and ev[US] < wm_us:
            machine.on_time(st, ev[US], emit)
            machine.on_event(st, ev, emit)
            released += 1
        else:
            keep.append(ev)
    if wm_ms > 0:
        machine.on_time(st, wm_us, emit)
    if not keep and wm_ms > 0 and machine.finished(st, wm_us):
        state.remove()
    else:
        state.update((json.dumps(keep), json.dumps(st)))
        wakes = [w for w in (machine.wake_at(st),) if w is not None]
        if keep:
            wakes.append(keep[0][US])
        if wakes:
            state.setTimeoutTimestamp(_timeout_ms(min(wakes), wm_ms))
    columns = [f.name for f in machine.output_schema.fields]
    # Whole numbers beside nulls would turn into floats and lose digits.
    yield pd.DataFrame(out, columns=columns, dtype=object) if out else pd.DataFrame({c: [] for c in columns})


def run_in_order(
    stream: DataFrame,
    keys: Sequence[str],
    machine,
    fields: Sequence[str],
    *,
    delay_s: float,
    ts: str = "ts",
    output_mode: str = "append",
) -> DataFrame:
    """Apply ``machine`` per key to ``stream`` in event-time order.

    ``stream`` needs ``ts`` and the arrival columns ``_file`` and ``_row``
    (see ``clickflow.streaming.sources``); ``fields`` are the columns handed
    to the machine besides the key.  The watermark allows ``delay_s`` of
    disorder; rows behind it are dropped as late.
    """
    # Spark drops rows at the watermark itself; a millisecond more keeps those exactly at the limit.
    delay_ms = int(round(delay_s * 1000)) + 1
    names = list(dict.fromkeys([*keys, *fields]))
    # pandas would turn whole numbers beside nulls into floats, so they travel as text.
    whole = [c for c in names if stream.schema[c].dataType == LongType()]
    prepared = stream.withWatermark(ts, f"{delay_ms} milliseconds").select(
        *[F.col(c).cast("string").alias(c) if c in whole else c for c in names], F.unix_micros(ts).alias(US), FILE, ROW, ts
    )

    def typed(pdf: pd.DataFrame) -> pd.DataFrame:
        numbers = {c: pd.Series([None if pd.isna(v) else int(v) for v in pdf[c]], index=pdf.index, dtype=object) for c in whole}
        return pdf.drop(columns=[ts]).assign(**numbers)

    def step(key, pdfs, state):
        return ordered_step(machine, key, map(typed, pdfs), state)

    return prepared.groupBy(*keys).applyInPandasWithState(
        step,
        outputStructType=machine.output_schema,
        stateStructType=STATE_SCHEMA,
        outputMode=output_mode,
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
