"""Removal of word sequences that occur earlier in the corpus, found in suffix trees that are split by prefix."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.shards import Layout, bits_from_bytes, bits_to_bytes
from clickflow.llm.text import SPACED, distinct, mix, run_hashes, utf8, word_bounds
from clickflow.sources.tables import read_table

#: Words of a block. The edges of a tree are labelled with whole blocks, each known by 32 bits of its hash.
BLOCK = 4

#: One in this many pairs of blocks is looked up in the corpus to see whether it occurs again.
LOOKED_UP = 3

#: Suffixes of a group beyond which its prefix gets another block, and the text on which this is estimated.
GROUP_SIZE, SAMPLE_BYTES = 1 << 21, 16 << 20

#: Words whose hashes are computed at once.
_CHUNK = 1 << 17

_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)


@dataclass
class Words:
    """The words of a shard's texts: where they lie, and for each position the hash of the next BLOCK words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    left: np.ndarray
    counts: np.ndarray
    blocks: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray | pa.Array) -> Words:
        data, offsets = utf8(texts)
        starts, ends, counts = word_bounds(data, offsets, SPACED)
        edges = np.append(starts[::_CHUNK], len(data))
        parts = [run_hashes(data[a:b], starts[k * _CHUNK : (k + 1) * _CHUNK] - a, SPACED) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))]
        hashes = np.concatenate([np.zeros(0, dtype=np.uint64), *parts, np.zeros(BLOCK, dtype=np.uint64)])
        blocks = np.zeros(len(starts), dtype=np.uint64)
        for k in range(BLOCK):
            blocks = blocks * _STEP + hashes[k : k + len(starts)]
        row = np.repeat(np.arange(len(counts)), counts)
        left = np.cumsum(counts)[row] - np.arange(len(starts)) if len(starts) else starts
        return cls(data, starts, ends, row, left, counts, mix(blocks))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the pairs of blocks that are looked up, and their positions."""
        at = np.flatnonzero(self.left >= 2 * BLOCK)
        pairs = mix(self.blocks[at] * _STEP + self.blocks[at + BLOCK])
        chosen = pairs % np.uint64(LOOKED_UP) == 0
        return pairs[chosen], at[chosen]

    def suffixes(self, at: np.ndarray, length: int) -> np.ndarray:
        """The first `length` words of the suffixes at these positions, as blocks; the last one may overlap the one before."""
        depths = [*range(0, length - BLOCK, BLOCK), length - BLOCK]
        return np.stack([self.blocks[at + d] >> np.uint64(32) for d in depths], axis=1).astype(np.uint32)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), dtype=bool)


def prefix_keys(suffixes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The hash of each suffix's prefix: its first block, and one more as long as the prefix is a frequent one."""
    keys = mix(suffixes[:, 0].astype(np.uint64) + np.uint64(1))
    longer = np.arange(len(keys))
    for depth in range(1, suffixes.shape[1]):
        longer = longer[_among(keys[longer], frequent)]
        keys[longer] = mix(keys[longer] * _STEP + suffixes[longer, depth])
    return keys


def frequent_prefixes(documents: DataFrame, size: int, length: int, group_size: int) -> np.ndarray:
    """Prefixes that more than `group_size` suffixes share, estimated on about SAMPLE_BYTES of text.

    They only decide how long the prefixes of the groups are; the removed words are the same with any list. There
    are at most as many as the text has words for each `group_size`, times the blocks of a window.
    """
    share = size // SAMPLE_BYTES + 1
    sample = documents.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0).select("text")

    def count(batches):
        for batch in batches:
            words = Words.of(batch["text"])
            suffixes = words.suffixes(np.flatnonzero(words.left >= length), length)
            frequent = np.zeros(0, dtype=np.uint64)
            for _ in range(suffixes.shape[1] - 1):
                keys, n = np.unique(prefix_keys(suffixes, frequent), return_counts=True)
                often = keys[n * share * 100 > group_size]
                new = ~_among(often, frequent)
                if not new.any():
                    break
                yield pa.record_batch({"prefix": often[new].view(np.int64), "n": n[_among(keys, often[new])]})
                frequent = np.union1d(frequent, often)

    total = sample.mapInArrow(count, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n")).where(F.col("n") * share > group_size)
    return np.sort(np.array([r["prefix"] for r in total.select("prefix").collect()], dtype=np.int64).view(np.uint64))


def deep_nodes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix tree of a group, down to whole windows: its leaves in order, and where the leaves of each deepest node begin.

    Two neighbouring leaves part at the depth to which their blocks agree. Where they agree in all, they hang
    below one node as deep as a window; with several leaves, it is an internal node, and its window a repeat.
    """
    order = np.lexsort(suffixes.T[::-1])
    leaves = suffixes[order]
    agree = np.cumprod(leaves[1:] == leaves[:-1], axis=1).sum(axis=1)
    return order, np.flatnonzero(np.append(True, agree < suffixes.shape[1])[: len(order)])


def remove_repeated_words(documents: DataFrame, length: int = 20, group_size: int = GROUP_SIZE) -> DataFrame:
    """Cut every word that a window of `length` words covers which also starts earlier in the corpus.

    Earlier is in a document with a smaller doc_id, or before in the same one. Windows are judged on the input.
    Words are separated by white space. Adds kept (the words left, joined by one space), n_words and n_removed to
    the columns of `documents`, in place of columns with these names. doc_id must be a whole number. Null and
    empty texts have no words. A document without a doc_id keeps all its words and removes none elsewhere, and
    documents with the same doc_id don't affect each other.

    Shards of documents first learn which short sequences occur only once; suffixes that begin with them have no
    repeat and stay out of the trees. All others go to the group of their prefix, each distinct window of a shard
    once. Frequent prefixes are longer, so that each group fits into memory. The groups answer with one bit for each
    window: whether a smaller doc_id has it too.
    """
    if length < 2 * BLOCK:
        raise ValueError(f"length must be at least {2 * BLOCK}")
    if not isinstance(documents.schema["doc_id"].dataType, T.IntegralType):
        raise TypeError("doc_id must be a whole number")
    layout = Layout.of(documents)
    bits = layout.bits
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_prefixes(documents, layout.size, length, group_size))
    added = T.StructType.fromDDL("kept string, n_words long, n_removed long")
    rest = [c for c in documents.columns if c not in added.names]
    placed = layout.placed(documents.select(*(F.col(f"`{c}`") for c in rest)))
    top = lambda keys: (keys >> np.uint64(64 - bits)).astype(np.int64)

    def sent(shard: int, buckets: np.ndarray, **columns: np.ndarray) -> pa.Table:
        first = np.flatnonzero(np.diff(buckets, prepend=-1))
        edges = np.append(first, len(buckets))
        packed = {name: pa.array([values[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary()) for name, values in columns.items()}
        return pa.table({"bucket": buckets[first], "shard": pa.array(np.full(len(first), shard)), **packed})

    def lookups(table: pa.Table) -> pa.Table:
        pairs = distinct(Words.of(table["text"]).pairs()[0])
        return sent(table["__shard"][0].as_py(), top(pairs), pairs=(pairs >> np.uint64(32 - bits)).astype(np.uint32))

    def answer(table: pa.Table, edges: np.ndarray, flags: np.ndarray, stage: int) -> pa.Table:
        return pa.table({"shard": table["shard"], "stage": pa.array(np.full(len(edges) - 1, stage)), "bucket": table["bucket"], "flags": pa.array(bits_to_bytes(flags, edges), pa.binary())})

    def repeated_pairs(table: pa.Table) -> pa.Table:
        values = [np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in table["pairs"]]
        _, place, n = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
        return answer(table, np.cumsum([0, *map(len, values)]), n[place] > 1, 1)

    def flags(table: pa.Table, stage: int, buckets: np.ndarray) -> np.ndarray:
        """What the buckets answered, for each value sent to them."""
        own = {b: f for s, b, f in zip(*(table[c].to_pylist() for c in ("stage", "bucket", "flags")), strict=True) if s == stage}
        named, sizes = np.unique(buckets, return_counts=True)
        return bits_from_bytes([own[b] for b in named.tolist()], sizes)

    def candidates(docs: pa.Table, answers: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows that may be repeated: position and doc_id in the order of windows and ids; where each distinct one begins; and in the order of buckets, which, with their blocks."""
        words = Words.of(docs["text"])
        pairs, at = words.pairs()
        known, place, n = np.unique(pairs, return_inverse=True, return_counts=True)
        once = ~((n > 1) | flags(answers, 1, top(known)))
        unique = np.zeros(len(words.starts) + 1, dtype=np.int64)
        unique[at + 1] = once[place]
        unique = np.cumsum(unique)
        has_id = docs["doc_id"].is_valid().to_numpy()
        windows = np.flatnonzero((words.left >= length) & has_id[words.row])
        windows = windows[unique[windows + length - 2 * BLOCK + 1] == unique[windows]]
        suffixes = words.suffixes(windows, length)
        whole = np.zeros(len(windows), dtype=np.uint64)
        for depth in range(suffixes.shape[1]):
            whole = mix(whole * _STEP + suffixes[:, depth])
        ids = docs["doc_id"].cast(pa.int64()).fill_null(0).to_numpy()[words.row[windows]]
        order = np.lexsort((ids, whole))
        first = np.flatnonzero(np.append(True, np.diff(whole[order]) != 0)[: len(order)])
        own = suffixes[order[first]]
        buckets = top(prefix_keys(own, frequent.value))
        dealt = np.argsort(buckets, kind="stable")
        return words, windows[order], ids[order], first, dealt, own[dealt], buckets[dealt]

    def windows(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.binary(), pa.binary())], names=["bucket", "shard", "suffixes", "ids"])
        _, _, ids, first, dealt, suffixes, buckets = candidates(docs, answers)
        return sent(docs["__shard"][0].as_py(), buckets, suffixes=suffixes, ids=ids[first][dealt])

    def earlier_elsewhere(table: pa.Table) -> pa.Table:
        ids = [np.frombuffer(x.as_buffer(), dtype=np.int64) for x in table["ids"]]
        edges, ids = np.cumsum([0, *map(len, ids)]), np.concatenate(ids)
        suffixes = np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in table["suffixes"]]).reshape(len(ids), -1)
        order, nodes = deep_nodes(suffixes)
        least = np.minimum.reduceat(ids[order], nodes)
        earlier = np.empty(len(ids), dtype=bool)
        earlier[order] = np.repeat(least, np.diff(np.append(nodes, len(order)))) < ids[order]
        return answer(table, edges, earlier, 2)

    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        words, at, ids, first, dealt, _, buckets = candidates(docs, answers)
        elsewhere = np.empty(len(first), dtype=bool)
        elsewhere[dealt] = flags(answers, 2, buckets)
        n = np.diff(np.append(first, len(at)))
        again = np.append(False, words.row[at[1:]] == words.row[at[:-1]])[: len(at)]
        again[first] = False
        repeated = at[np.repeat(elsewhere, n) | (ids > np.repeat(ids[first], n)) | again]
        change = np.zeros(len(words.starts) + 1, dtype=np.int64)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + length, -1)
        stays = np.cumsum(change)[:-1] == 0
        kept = _joined(words, stays)
        removed = words.counts - np.bincount(words.row[stays], minlength=docs.num_rows)
        return pa.table([*(docs[c] for c in rest), kept, pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64())], names=[*rest, *added.names])

    answers = "shard long, stage long, bucket long, flags binary"
    repeats = placed.groupBy("__shard").applyInArrow(lookups, "bucket long, shard long, pairs binary").groupBy("bucket").applyInArrow(repeated_pairs, answers)
    trees = placed.groupBy("__shard").cogroup(repeats.groupBy("shard")).applyInArrow(windows, "bucket long, shard long, suffixes binary, ids binary")
    found = repeats.unionByName(trees.groupBy("bucket").applyInArrow(earlier_elsewhere, answers))
    schema = T.StructType([*(documents.schema[c] for c in rest), *added.fields])
    return placed.groupBy("__shard").cogroup(found.groupBy("shard")).applyInArrow(cut, schema)


def _joined(words: Words, stays: np.ndarray) -> pa.Array:
    """The words that stay in each text, joined by one space."""
    row, starts = words.row[stays], words.starts[stays]
    last = np.append(row[1:] != row[:-1], True)[: len(row)]
    sizes = words.ends[stays] - starts + ~last
    ends = np.cumsum(sizes)
    out = np.append(words.data, np.uint8(32))[np.repeat(starts - (ends - sizes), sizes) + np.arange(sizes.sum())]
    out[ends[~last] - 1] = 32
    edges = np.concatenate([[0], ends])[np.searchsorted(row, np.arange(len(words.counts) + 1))]
    return pa.Array.from_buffers(pa.large_string(), len(words.counts), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(out)]).cast(pa.string())


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words an earlier sequence of 20 words repeats, and a hash of what remains."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_words(documents).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
