"""Joining carry tables back on keys that may be null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, names: Sequence[str], how: str = "left") -> DataFrame:
    """Join on equal ``names``, where null matches null; ``names`` appear once in the result.

    Per-key scans group null keys together, so the tables they carry over
    must join back to those rows as well; a plain equi-join would drop them.
    """
    renamed = right.select(*[F.col(c).alias("_j_" + c) for c in names], *[c for c in right.columns if c not in names])
    same = [left[c].eqNullSafe(renamed["_j_" + c]) for c in names]
    return left.join(renamed, same, how).drop(*["_j_" + c for c in names])
