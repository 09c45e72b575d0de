"""Predicates that classify events.

Values are compared exactly as written unless a rule says to trim: the logs
carry dirt such as `` pv``, ``PV`` or ``FAIL`` that must not be folded.

Every predicate is true or false, never null, and is written as a
conjunction or disjunction with a plain null test so that Spark can push that
part down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space removed by "trim": space, tab, line feed, carriage
#: return, vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def strip(col: Column | str) -> Column:
    """Remove surrounding ASCII white space (Spark's ``trim`` removes spaces only)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITESPACE))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_view(behavior: Column | str = "behavior") -> Column:
    """A page view: behaviour ``pv`` after trimming, case-sensitive; null is not."""
    return _c(behavior).isNotNull() & (strip(behavior) == F.lit("pv"))


def is_purchase(behavior: Column | str = "behavior") -> Column:
    """A purchase: the behaviour contains ``buy`` (so ``rebuy`` counts, ``Buy`` does not)."""
    c = _c(behavior)
    return c.isNotNull() & c.contains("buy")


def is_login_fail(event_type: Column | str = "event_type") -> Column:
    """A failed login: ``fail`` after trimming; ``FAIL``, ``locked`` and null are not."""
    return _c(event_type).isNotNull() & (strip(event_type) == F.lit("fail"))


def is_not_uninstall(behavior: Column | str = "behavior") -> Column:
    """Keeps every marketing event except exactly ``UNINSTALL`` (null is kept)."""
    c = _c(behavior)
    return c.isNull() | (c != F.lit("UNINSTALL"))


def event_is(event_type: Column | str, value: str) -> Column:
    """Exact, null-safe equality of an event type."""
    c = _c(event_type)
    return c.isNotNull() & (c == F.lit(value))
