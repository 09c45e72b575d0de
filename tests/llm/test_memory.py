"""Python workers hold small portions at once and give back the memory that a step no longer uses."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickflow.llm import repeated_passages
from clickflow.llm.frames import tidily


def _resident_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 2**20


def _many_arrays() -> np.ndarray:
    """The last of many arrays, which lies above the others on the heap."""
    return [np.ones(100_000, dtype=np.uint8) for _ in range(3000)][-1]


def test_used_memory_goes_back_to_the_system():
    before = _resident_mb()
    kept = tidily(_many_arrays)
    assert len(kept) == 100_000 and _resident_mb() - before < 100


def _variants(n: int, size: int) -> list[str]:
    """Made-up texts that differ from each other in a letter here and there."""
    draw = random.Random(5)
    base = draw.choices("abcdefgh ", k=size)
    texts = []
    for _ in range(n):
        own = base.copy()
        for at in range(draw.randrange(90), size, 90):
            own[at] = "X"
        texts.append("".join(own))
    return texts


def _left(texts: list[str], length: int) -> list[bytes]:
    seen, out = set(), []
    for text in texts:
        own = [text[k : k + length] for k in range(len(text) - length + 1)]
        gone = {k + i for k, passage in enumerate(own) if passage in seen for i in range(length)}
        out.append("".join(c for k, c in enumerate(text) if k not in gone).encode())
        seen.update(own)
    return out


def test_suffixes_of_a_bucket_are_sorted_in_portions(spark, monkeypatch):
    sizes, sort, by_bucket = [], repeated_passages.sort_suffixes, repeated_passages.by_bucket

    def noted(text, starts, length):
        sizes.append(len(text))
        return sort(text, starts, length)

    def here(sent, reply, schema):
        """The exchange of texts, replied to in this process."""
        if "texts" not in sent.columns:
            return by_bucket(sent, reply, schema)
        table = sent.toArrow()
        with monkeypatch.context() as patch:
            patch.setattr(repeated_passages, "sort_suffixes", noted)
            patch.setattr(repeated_passages, "_CHUNK", 1 << 12)
            replies = [reply(k, table.filter(pc.equal(table["bucket"], k))) for k in pc.unique(table["bucket"]).to_pylist()]
        return spark.createDataFrame(pa.concat_tables(replies)).select("shard", "contents", "first", "last")

    monkeypatch.setattr(repeated_passages, "by_bucket", here)
    texts = _variants(12, 4000)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: bytes(r["kept"]) for r in repeated_passages.remove_repeated_passages(documents).collect()}
    assert [kept[k] for k in range(len(texts))] == _left(texts, 50)
    assert max(sizes) <= 1 << 12
