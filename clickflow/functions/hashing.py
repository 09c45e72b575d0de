"""The visitor-bitmap offset of a user id.

The bitmap visitor count stores each viewing user as one bit of a 2^29-bit
map.  The bit offset is a polynomial hash of the decimal text of the id with
base 61, reduced modulo 2^29.  Reducing after every step gives the same value
as reducing once at the end, and keeps the running value far from overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Hash base and bitmap width of the visitor-bitmap job.
HASH_BASE = 61
BITMAP_BITS = 29


def bitmap_offset(user_id: Column | str, *, base: int = HASH_BASE, bits: int = BITMAP_BITS) -> Column:
    """``h = 0; for c in str(user_id): h = (h * base + ord(c)) mod 2^bits``."""
    c = F.col(user_id) if isinstance(user_id, str) else user_id
    modulus = 1 << bits
    chars = F.split(c.cast("string"), "")
    return F.aggregate(
        chars,
        F.lit(0).cast("long"),
        lambda acc, ch: F.pmod(acc * F.lit(base) + F.ascii(ch).cast("long"), F.lit(modulus)),
    )
