"""Per-key state machines of the continuous detection jobs.

Each machine sees one key's events in ``(ts, arrival)`` order (see
``clickflow.streaming.ordered``) and mirrors a batch rule of
``clickflow.operators``: the batch jobs define the results, these machines
produce the same rows incrementally.  Times are epoch microseconds; output
columns ending in ``_us`` are turned back into timestamps by the jobs.
Events arrive with their classification already computed by Spark (``fail``,
``kind``), so the machines only keep counters and times.
"""

from __future__ import annotations

from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType


def _schema(**fields) -> StructType:
    types = {"long": LongType(), "string": StringType(), "bool": BooleanType()}
    return StructType([StructField(name, types[kind]) for name, kind in fields.items()])


class AdjacentFails:
    """A fail directly after a fail of the same user, optionally less than ``within_us`` apart."""

    output_schema = _schema(user_id="long", first_fail_us="long", last_fail_us="long", first_ip="string", last_ip="string")

    def __init__(self, within_us: int | None):
        self.within_us = within_us

    def start(self) -> dict:
        return {"fail": False, "us": None, "ip": None}

    def on_event(self, st: dict, ev: dict, emit) -> None:
        if ev["fail"] and st["fail"] and (self.within_us is None or ev["_us"] - st["us"] < self.within_us):
            emit({"user_id": ev["user_id"], "first_fail_us": st["us"], "last_fail_us": ev["_us"], "first_ip": st["ip"], "last_ip": ev["ip"]})
        st.update(fail=bool(ev["fail"]), us=ev["_us"], ip=ev["ip"])

    def on_time(self, st: dict, now_us: int, emit) -> None:
        return None

    def wake_at(self, st: dict) -> int | None:
        return None

    def finished(self, st: dict, now_us: int) -> bool:
        if not st["fail"]:
            return True
        return self.within_us is not None and now_us - st["us"] >= self.within_us


class AnchoredBursts:
    """Bursts of fails anchored at their first fail and ``within_us`` long.

    A burst closes when event time passes its end; it is reported when it
    holds at least two fails.  With ``interrupted_by_others`` any other event
    inside the burst cancels it; without, other events are ignored, which
    gives the bursts over fails alone.
    """

    output_schema = _schema(
        user_id="long", first_fail_us="long", last_fail_us="long", fail_count="long", head_ip="string", head_event_type="string"
    )

    def __init__(self, within_us: int, interrupted_by_others: bool):
        self.within_us = within_us
        self.interrupted = interrupted_by_others

    def start(self) -> dict:
        return {"t0": None, "count": 0, "last": None, "ip": None, "type": None, "user": None}

    def _close(self, st: dict, emit) -> None:
        if st["count"] >= 2:
            emit(
                {
                    "user_id": st["user"],
                    "first_fail_us": st["t0"],
                    "last_fail_us": st["last"],
                    "fail_count": st["count"],
                    "head_ip": st["ip"],
                    "head_event_type": st["type"],
                }
            )
        st.update(self.start())

    def on_event(self, st: dict, ev: dict, emit) -> None:
        if st["t0"] is not None:
            if ev["fail"]:
                st["count"] += 1
                st["last"] = ev["_us"]
            elif self.interrupted:
                st.update(self.start())
            return
        if ev["fail"]:
            st.update(t0=ev["_us"], count=1, last=ev["_us"], ip=ev["ip"], type=ev["event_type"], user=ev["user_id"])

    def on_time(self, st: dict, now_us: int, emit) -> None:
        if st["t0"] is not None and now_us > st["t0"] + self.within_us:
            self._close(st, emit)

    def wake_at(self, st: dict) -> int | None:
        return None if st["t0"] is None else st["t0"] + self.within_us + 1

    def finished(self, st: dict, now_us: int) -> bool:
        return st["t0"] is None


class CreateThenPay:
    """Each create of a key with the first later pay: paid under ``limit_us``, else timeout."""

    output_schema = _schema(order_id="long", create_us="long", status="string", pay_us="long", pay_order_id="long")

    def __init__(self, limit_us: int):
        self.limit_us = limit_us

    def start(self) -> dict:
        return {"creates": []}

    def on_event(self, st: dict, ev: dict, emit) -> None:
        if ev["kind"] == "create":
            st["creates"].append([ev["order_id"], ev["_us"]])
        elif ev["kind"] == "pay":
            for order_id, created in st["creates"]:
                paid = ev["_us"] - created < self.limit_us
                emit(
                    {
                        "order_id": order_id,
                        "create_us": created,
                        "status": "paid" if paid else "timeout",
                        "pay_us": ev["_us"] if paid else None,
                        "pay_order_id": ev["order_id"] if paid else None,
                    }
                )
            st["creates"] = []

    def on_time(self, st: dict, now_us: int, emit) -> None:
        waiting = []
        for order_id, created in st["creates"]:
            if now_us - created >= self.limit_us:
                emit({"order_id": order_id, "create_us": created, "status": "timeout", "pay_us": None, "pay_order_id": None})
            else:
                waiting.append([order_id, created])
        st["creates"] = waiting

    def wake_at(self, st: dict) -> int | None:
        return min(c for _, c in st["creates"]) + self.limit_us if st["creates"] else None

    def finished(self, st: dict, now_us: int) -> bool:
        return not st["creates"]


class PaymentStatus:
    """Current status of an order: paid, paid_late, paid_without_create or timeout.

    Emits a row whenever the status or its times change; timeout once event
    time reaches create + ``timeout_us`` without a pay.  Events more than
    ``age_us`` after the order's first event are ignored.  The order stays
    known, so such an event never counts as the start of a new one.
    """

    output_schema = _schema(order_id="long", status="string", create_us="long", pay_us="long", revision="long")

    def __init__(self, timeout_us: int, age_us: int):
        self.timeout_us = timeout_us
        self.age_us = age_us

    def start(self) -> dict:
        return {"order": None, "first": None, "create": None, "pay": None, "said": None, "revision": 0}

    def _status(self, st: dict, now_us: int | None) -> str | None:
        create, pay = st["create"], st["pay"]
        if pay is not None:
            if create is None or create > pay:
                return "paid_without_create"
            return "paid" if pay - create < self.timeout_us else "paid_late"
        if create is not None and now_us is not None and now_us - create >= self.timeout_us:
            return "timeout"
        return None

    def _report(self, st: dict, now_us: int | None, emit) -> None:
        status = self._status(st, now_us)
        said = [status, st["create"], st["pay"]]
        if status is not None and said != st["said"]:
            st["revision"] += 1
            emit({"order_id": st["order"], "status": status, "create_us": st["create"], "pay_us": st["pay"], "revision": st["revision"]})
            st["said"] = said

    def on_event(self, st: dict, ev: dict, emit) -> None:
        if st["first"] is None:
            st.update(order=ev["order_id"], first=ev["_us"])
        if ev["_us"] - st["first"] > self.age_us:
            return
        if ev["kind"] == "create" and st["create"] is None:
            st["create"] = ev["_us"]
        elif ev["kind"] == "pay" and st["pay"] is None:
            st["pay"] = ev["_us"]
        self._report(st, None, emit)

    def on_time(self, st: dict, now_us: int, emit) -> None:
        if st["first"] is not None:
            self._report(st, now_us, emit)

    def wake_at(self, st: dict) -> int | None:
        waiting = st["create"] is not None and st["pay"] is None and st["said"] is None
        return st["create"] + self.timeout_us if waiting else None

    def finished(self, st: dict, now_us: int) -> bool:
        return st["first"] is None


class DailyCap:
    """Passes the first ``cap`` clicks of a (user, ad, UTC day) group.

    Emits ``pass`` rows for the passing clicks, a ``warning`` at click
    ``cap + 1`` as it happens, and once the day has closed one ``blacklist``
    row with the time of click ``cap + 1`` and the day's click total.  The
    group's state is dropped when its day closes.
    """

    output_schema = _schema(
        kind="string", user_id="long", ad_id="long", day="long", province="string", city="string", click_us="long",
        click_count="long",
    )
    DAY_US = 86_400_000_000

    def __init__(self, cap: int):
        self.cap = cap

    def start(self) -> dict:
        return {"n": 0, "day": None, "user": None, "ad": None, "blocked": None}

    def on_event(self, st: dict, ev: dict, emit) -> None:
        st["n"] += 1
        st.update(day=ev["day"], user=ev["user_id"], ad=ev["ad_id"])
        row = {k: ev[k] for k in ("user_id", "ad_id", "day", "province", "city")}
        if st["n"] <= self.cap:
            emit({"kind": "pass", **row, "click_us": ev["_us"], "click_count": st["n"]})
        elif st["n"] == self.cap + 1:
            st["blocked"] = ev["_us"]
            emit({"kind": "warning", **row, "click_us": ev["_us"], "click_count": st["n"]})

    def _day_over(self, st: dict, now_us: int) -> bool:
        return st["day"] is not None and now_us >= (st["day"] + 1) * self.DAY_US

    def on_time(self, st: dict, now_us: int, emit) -> None:
        if self._day_over(st, now_us) and st["blocked"] is not None:
            emit(
                {
                    "kind": "blacklist", "user_id": st["user"], "ad_id": st["ad"], "day": st["day"], "province": None,
                    "city": None, "click_us": st["blocked"], "click_count": st["n"],
                }
            )
            st["blocked"] = None

    def wake_at(self, st: dict) -> int | None:
        return None if st["day"] is None else (st["day"] + 1) * self.DAY_US

    def finished(self, st: dict, now_us: int) -> bool:
        return self._day_over(st, now_us) and st["blocked"] is None


class FirstPayAndReceipt:
    """Reconciles the first pay and the first receipt of a transaction id.

    Matched when both are at most ``tolerance_us`` apart.  A side is reported
    unmatched once event time is ``tolerance_us`` past it with no partner in
    reach.  Settled ids stay known, so later pays and receipts of them are ignored.
    """

    output_schema = _schema(
        tx_id="string", status="string", order_id="long", pay_us="long", receipt_us="long", pay_channel="string"
    )

    def __init__(self, tolerance_us: int):
        self.tolerance_us = tolerance_us

    def start(self) -> dict:
        return {"tx": None, "first": None, "pay": None, "order": None, "receipt": None, "channel": None, "pay_done": False, "receipt_done": False}

    def _settle(self, st: dict, now_us: int | None, emit) -> None:
        pay, receipt = st["pay"], st["receipt"]
        if pay is not None and receipt is not None and not st["pay_done"] and not st["receipt_done"]:
            if abs(receipt - pay) <= self.tolerance_us:
                emit({"tx_id": st["tx"], "status": "matched", "order_id": st["order"], "pay_us": pay, "receipt_us": receipt, "pay_channel": st["channel"]})
                st.update(pay_done=True, receipt_done=True)
                return
        if pay is not None and not st["pay_done"]:
            partner_gone = receipt is not None or (now_us is not None and now_us - pay > self.tolerance_us)
            if partner_gone:
                emit({"tx_id": st["tx"], "status": "unmatched_pay", "order_id": st["order"], "pay_us": pay, "receipt_us": None, "pay_channel": None})
                st["pay_done"] = True
        if receipt is not None and not st["receipt_done"]:
            partner_gone = pay is not None or (now_us is not None and now_us - receipt > self.tolerance_us)
            if partner_gone:
                emit({"tx_id": st["tx"], "status": "unmatched_receipt", "order_id": None, "pay_us": None, "receipt_us": receipt, "pay_channel": st["channel"]})
                st["receipt_done"] = True

    def on_event(self, st: dict, ev: dict, emit) -> None:
        if st["first"] is None:
            st.update(tx=ev["tx_id"], first=ev["_us"])
        if ev["side"] == "pay" and st["pay"] is None:
            st.update(pay=ev["_us"], order=ev["order_id"])
        elif ev["side"] == "receipt" and st["receipt"] is None:
            st.update(receipt=ev["_us"], channel=ev["pay_channel"])
        self._settle(st, None, emit)

    def on_time(self, st: dict, now_us: int, emit) -> None:
        if st["first"] is not None:
            self._settle(st, now_us, emit)

    def wake_at(self, st: dict) -> int | None:
        wakes = []
        for side, done in (("pay", "pay_done"), ("receipt", "receipt_done")):
            if st[side] is not None and not st[done]:
                wakes.append(st[side] + self.tolerance_us + 1)
        return min(wakes, default=None)

    def finished(self, st: dict, now_us: int) -> bool:
        return st["first"] is None
