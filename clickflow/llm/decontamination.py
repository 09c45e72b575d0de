"""Passages of benchmark items in documents, found by Wu-Manber multi-pattern search over words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.frames import durable, with_arrow_columns
from clickflow.llm.text import ALPHANUMERIC, LOWER, mix, run_hashes, slices, utf8, word_bounds
from clickflow.sources.tables import read_table

WINDOW = 10

#: Benchmark text that one pass over the documents searches for. The tables of the search take about ten times as much
#: memory. A larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20

#: Words that one search pointer walks through; many pointers move at once.
STRIDE = 256


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all rows, and the number of words in each row."""
    lower = LOWER[data]
    starts, _, counts = word_bounds(lower, offsets, ALPHANUMERIC)
    return run_hashes(lower, starts, ALPHANUMERIC), counts


@dataclass
class Patterns:
    """Test strings of one length in words, with the tables of the search.

    words: those of all items; at: where each test string starts in them. items: the item of each test string.
    shift: by the hash of a block of words, how far the search may move on; 0 where a test string can end.
    last: the hashes of the last blocks in order; order: the test strings in that order.
    """

    words: np.ndarray
    at: np.ndarray
    items: np.ndarray
    length: int
    block: int
    shift: np.ndarray
    last: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, words: np.ndarray, at: np.ndarray, items: np.ndarray, length: int) -> Patterns:
        block = min(2, length)
        bits = max(12, len(at).bit_length() + 3)
        shift = np.full(1 << bits, length - block + 1, dtype=np.uint8)
        for end in range(block, length + 1):
            last = _block_hash([words[at + end - 1 - k] for k in range(block)], bits)
            # Blocks nearer to the end come later, so the least shift stays.
            shift[last] = length - end
        order = np.argsort(last, kind="stable")
        return cls(words, at.astype(np.int32), items.astype(np.int32), length, block, shift, last[order].astype(np.int32), order.astype(np.int32))

    def find(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word of each occurrence in the rows of `words`, and the test string that occurs there."""
        length, bits = self.length, len(self.shift).bit_length() - 1
        row_end = np.cumsum(counts)
        first_end, long = row_end - counts + length - 1, counts >= length
        pieces = np.where(long, -(-(counts - length + 1) // STRIDE), 0)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = np.repeat(first_end, pieces) + nth * STRIDE
        stop = np.minimum(at + STRIDE, np.repeat(row_end, pieces))
        found = []
        while len(at):
            block = _block_hash([words[at - k] for k in range(self.block)], bits)
            step = self.shift[block].astype(np.int64)
            if (hit := step == 0).any():
                found.append((at[hit], block[hit]))
            at = at + np.maximum(step, 1)
            if not (on := at < stop).all():
                at, stop = at[on], stop[on]
        if not found:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        ends, blocks = (np.concatenate(x) for x in zip(*found, strict=True))
        first, upto = (np.searchsorted(self.last, blocks.astype(np.int32), side=s) for s in ("left", "right"))
        n = upto - first
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        starts, pattern = np.repeat(ends, n) - length + 1, self.order[np.repeat(first, n) + nth]
        for k in range(length):
            same = words[starts + k] == self.words[self.at[pattern] + k]
            starts, pattern = starts[same], pattern[same]
        return starts, pattern


def _block_hash(words: list[np.ndarray], bits: int) -> np.ndarray:
    """Table index of a block, given its words from the last to the first."""
    total = words[0].copy()
    for w in words[1:]:
        total = total * np.uint64(31) + w
    return (mix(total) >> np.uint64(64 - bits)).astype(np.int64)


def item_patterns(texts: pa.Array) -> list[Patterns]:
    """Every window of the items' words, or the whole item if it is shorter, in a group for each length."""
    words, counts = _words(*utf8(texts))
    starts, groups = np.cumsum(counts) - counts, []
    for length in range(1, WINDOW + 1):
        own = np.flatnonzero(counts == length if length < WINDOW else counts >= length)
        n = counts[own] - length + 1
        if len(own):
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at = np.repeat(starts[own], n) + nth
            groups.append(Patterns.build(words, at, np.repeat(own, n), length))
    return groups


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Mark the words of each document that lie in a passage of a benchmark item.

    Words are runs of letters, digits and characters outside ASCII, with A-Z in lower case. A passage is a
    window of ten consecutive words of an item; an item of fewer words is one passage. The search moves over
    the document by a table of block shifts, which skips most positions; where a passage can end, the hash of
    the last block selects the passages to compare.

    Adds n_words, n_hit (words in any passage), hit_runs (first and last + 1 of each marked run, counted in
    words) and item_ids (distinct, as strings) to the documents' columns; columns with these names are
    replaced. Null and empty texts have no words. Items without words are never found; an item without an id
    marks words but is not listed. Repeated documents are marked alike; of repeated items each id is listed once.
    Each pass broadcasts at most BLOCK_BYTES of item text, or one item, and its marks are stored before the next,
    so no stage holds the tables of two passes.
    """
    spark = documents.sparkSession
    found = documents.withColumns(
        {"n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"), "hit_runs": F.lit(None).cast("array<int>"), "item_ids": F.lit(None).cast("array<string>")}
    )
    for k, block in enumerate(_blocks(benchmark)):
        found = _marked(durable(found) if k else found, spark.sparkContext.broadcast(block))
    return found.withColumns({c: F.coalesce(c, F.array().cast(kind)) for c, kind in (("hit_runs", "array<int>"), ("item_ids", "array<string>"))})


def _blocks(benchmark: DataFrame):
    """Item ids and texts in blocks of bounded size; one empty block for an empty benchmark, so that words are counted."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if texts and size + len(row[1] or "") > BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
    yield ids, texts


def _marked(documents: DataFrame, block) -> DataFrame:
    """Search the documents for one block of items, and merge what is found with the marks they have."""
    built = []

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        ids, texts = block.value
        if not built:
            built.extend(item_patterns(pa.array(texts, pa.string())))
        data, offsets = utf8(batch["text"])
        old_runs, old_items = batch["hit_runs"], batch["item_ids"]
        n_words, n_hit, runs, items = [], [], [], []
        for a, b in slices(offsets):
            words, counts = _words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            ends = np.cumsum(counts)
            change = np.zeros(len(words) + 1, dtype=np.int64)
            own: list[set] = [set() for _ in counts]
            for group in built:
                starts, pattern = group.find(words, counts)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + group.length, -1)
                rows = np.searchsorted(ends, starts, side="right")
                for row, item in np.unique(np.stack([rows, group.items[pattern]]), axis=1).T:
                    if ids[item] is not None:
                        own[row].add(ids[item])
            for k in range(a, b):
                if old_runs[k].is_valid and len(old_runs[k]):
                    edges = np.array(old_runs[k].as_py()).reshape(-1, 2) + ends[k - a] - counts[k - a]
                    np.add.at(change, edges[:, 0], 1)
                    np.add.at(change, edges[:, 1], -1)
                if old_items[k].is_valid:
                    own[k - a].update(old_items[k].as_py())
            hit = np.cumsum(change)[:-1] > 0
            upto = np.concatenate([[0], np.cumsum(hit)])
            per_row = upto[ends] - upto[ends - counts]
            for k, (end, n, hits) in enumerate(zip(ends, counts, per_row, strict=True)):
                inside = np.concatenate([[False], hit[end - n : end], [False]]) if hits else np.zeros(2, dtype=bool)
                runs.append(np.flatnonzero(inside[1:] != inside[:-1]).astype(np.int32))
                items.append(sorted(own[k]))
            n_words.append(counts)
            n_hit.append(per_row)
        whole = lambda parts: pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *parts]), pa.int64())
        return [whole(n_words), whole(n_hit), pa.array(runs, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]

    return with_arrow_columns(documents, compute, "n_words long, n_hit long, hit_runs array<int>, item_ids array<string>")


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, in which no passage of a benchmark item occurs."""
    clean = benchmark_hits(documents.select(F.struct("*").alias("document"), "text"), benchmark).where("n_hit = 0")
    return clean.select("document.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and in which items."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return benchmark_hits(documents, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
