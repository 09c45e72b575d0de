"""Documents in shards of bounded size, and the number of buckets in which shards exchange what they hold."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text of a shard, and text whose values share a bucket.
SHARD_BYTES = BUCKET_BYTES = 8 << 20


@dataclass(frozen=True)
class Layout:
    """How much text there is, in how many shards it lies, and 2 to which power buckets there are."""

    size: int
    shards: int
    bits: int

    @classmethod
    def of(cls, documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> Layout:
        size = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
        return cls(size, size // shard_bytes + 1, max(4, (size // BUCKET_BYTES).bit_length()))

    def placed(self, documents: DataFrame) -> DataFrame:
        """The documents with their shard in __shard. It depends on doc_id and text alone, so a lost task gives it again."""
        return documents.withColumn("__shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.shards)))


def bits_to_bytes(flags: np.ndarray, edges: np.ndarray) -> list[bytes]:
    """The flags between neighbouring edges, eight to a byte."""
    return [np.packbits(flags[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]


def bits_from_bytes(packed: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """The flags of all parts, of which the sizes are given."""
    parts = [np.unpackbits(np.frombuffer(p, dtype=np.uint8), count=n) for p, n in zip(packed, sizes, strict=True)]
    return np.concatenate([np.zeros(0, dtype=np.uint8), *parts]).astype(bool)
