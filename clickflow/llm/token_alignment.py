"""Alignment of the tokens that two tokenizers make of the same text."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.frames import durable, small
from clickflow.llm.shards import Layout
from clickflow.llm.text import run_hashes, slices, utf8
from clickflow.sources.tables import read_table

#: Visible ASCII bytes. Texts are cut before a space that follows one of them.
VISIBLE = np.zeros(256, dtype=bool)
VISIBLE[33:127] = True


#: Text that is aligned at once; a longer document is aligned alone.
PART_BYTES = 3 << 20

#: The pattern by which byte-level vocabularies split a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass
class Vocabulary:
    """A tokenizer: the bytes of each id, and a function from texts that begin with a space to lists of ids."""

    pieces: pa.Array
    sizes: np.ndarray
    encode: Callable[[list[str]], list[list[int]]]
    by_word: bool

    @classmethod
    def of(cls, pieces: list[bytes], encode: Callable[[list[str]], list[list[int]]]) -> Vocabulary:
        """by_word: no piece has a space after a visible ASCII character, so texts cut there have the same tokens."""
        return cls(pa.array(pieces, pa.large_binary()), np.array([len(p) for p in pieces]), encode, not any(re.search(rb"[!-~] ", p) for p in pieces))


def _encoder_by_rank(file: dict, pieces: list[bytes]) -> Callable[[list[str]], list[list[int]]] | None:
    """A faster encoder with the same results, for files whose ids are in the order of their merges and whose words are split by the usual pattern."""
    model, split = file["model"], file.get("pre_tokenizer") or {}
    merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model.get("merges", [])]
    in_order = [model["vocab"].get(m) for m in merges] == list(range(256, 256 + len(merges)))
    if not in_order or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or file.get("normalizer"):
        return None
    from tiktoken import Encoding

    ranks = {pieces[k]: k for k in range(256 + len(merges))}
    encoding = Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return lambda texts: [encoding.encode_ordinary(t) for t in texts]


@lru_cache(maxsize=4)
def load_vocabulary(kind: str, content: bytes) -> Vocabulary:
    """A tokenizer from the content of its file: .json for a byte-level vocabulary, .model for one of pieces."""
    if kind == ".json":
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(content.decode())
        tokenizer.encode_special_tokens = True
        # Printable Latin-1 characters stand for their own byte, the following ones from 256 on for all others.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in own]
        byte = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}
        pieces = [bytes(byte[c] for c in tokenizer.id_to_token(k) or "" if c in byte) for k in range(tokenizer.get_vocab_size())]
        by_rank = _encoder_by_rank(json.loads(content), pieces)
        return Vocabulary.of(pieces, by_rank or (lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]))
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        pieces = [bytes([int(p[1:-1], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode() for k in range(model.get_piece_size()) for p in [model.id_to_piece(k)]]
        # The model puts a space before each text by itself.
        return Vocabulary.of(pieces, lambda texts: model.encode([t[1:] for t in texts], num_threads=1))
    raise ValueError(f"{kind} is no known kind of tokenizer file")


def gallop(wanted: np.ndarray, ends: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """For each wanted value, the place of the first end that isn't smaller, at or after its `begin`.

    The search doubles its step until it has passed the value, then halves the last step. All values are searched
    for at once. The last end is at least as large as each of them.
    """
    below, above = begin - 1, begin.copy()
    waiting, step = np.flatnonzero(ends[above] < wanted) if len(wanted) else begin, 1
    while len(waiting):
        below[waiting] = above[waiting]
        above[waiting] = np.minimum(above[waiting] + step, len(ends) - 1)
        waiting = waiting[ends[above[waiting]] < wanted[waiting]]
        step *= 2
    waiting = np.flatnonzero(above - below > 1)
    while len(waiting):
        middle = (below[waiting] + above[waiting]) // 2
        smaller = ends[middle] < wanted[waiting]
        below[waiting[smaller]] = middle[smaller]
        above[waiting[~smaller]] = middle[~smaller]
        waiting = waiting[above[waiting] - below[waiting] > 1]
    return above


@dataclass
class Side:
    """The tokens that one tokenizer makes of all parts: ids, the byte at which each ends, their part, and their number in each."""

    ids: np.ndarray
    ends: np.ndarray
    part: np.ndarray
    counts: np.ndarray

    def first(self) -> np.ndarray:
        """The first token of each part."""
        return np.cumsum(self.counts) - self.counts

    def only(self, parts: np.ndarray, sizes: np.ndarray) -> Side:
        """The tokens of the marked parts, as if there were no others; sizes: bytes of each part."""
        own = parts[self.part]
        gone = np.cumsum(np.where(parts, 0, sizes))
        return Side(self.ids[own], self.ends[own] - gone[self.part[own]], (np.cumsum(parts) - 1)[self.part[own]], self.counts[parts])


def links(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens that overlap, as places in a and in b; then which tokens of a and of b end where one of the other side does.

    In each part, the side with fewer tokens looks its ends up in the other. Each of its tokens overlaps all from
    the one after the previous end to the one that holds its own.
    """
    ends_with = np.zeros(len(a.ids), dtype=bool), np.zeros(len(b.ids), dtype=bool)
    pairs = []
    fewer = a.counts <= b.counts
    for mine, other, drives, swapped in ((a, b, fewer, False), (b, a, ~fewer, True)):
        own = np.flatnonzero(drives[mine.part])
        begin = other.first()[mine.part[own]]
        last = gallop(mine.ends[own], other.ends, begin)
        common = other.ends[last] == mine.ends[own]
        after = np.append(0, (last + common)[:-1])[: len(own)]
        from_ = np.maximum(begin, np.where(np.append(True, mine.part[own[1:]] != mine.part[own[:-1]])[: len(own)], begin, after))
        n = last - from_ + 1
        to = np.repeat(from_ - (np.cumsum(n) - n), n) + np.arange(n.sum())
        pairs.append((np.repeat(own, n), to)[:: -1 if swapped else 1])
        ends_with[swapped][own[common]] = True
        ends_with[not swapped][last[common]] = True
    return *(np.concatenate(x) for x in zip(*pairs, strict=True)), *ends_with


def group_texts(a: Side, b: Side, end_a: np.ndarray, end_b: np.ndarray) -> list[bytes]:
    """The groups of each part as text: ids of a, a bar, ids of b, a semicolon. A group ends where both sides do."""
    group_a, group_b = (np.cumsum(e) - e for e in (end_a, end_b))
    n_a, n_b = (np.bincount(g, minlength=int(end_a.sum())) for g in (group_a, group_b))
    place_a = np.arange(len(group_a)) + (np.cumsum(n_b) - n_b)[group_a]
    place_b = np.arange(len(group_b)) + np.cumsum(n_a)[group_b]
    size = int(max(a.ids.max(initial=0), b.ids.max(initial=0))) + 1
    word = np.empty(len(group_a) + len(group_b), dtype=np.int64)
    word[place_a] = a.ids + size * end_a
    word[place_b] = b.ids + 2 * size * end_b
    table = pa.concat_arrays([words.slice(0, size) for words in _numbers(1 << (size - 1).bit_length())])
    data, offsets = utf8(table.take(pa.array(word)))
    edges = offsets[np.append(0, np.cumsum(a.counts + b.counts))]
    whole = data.tobytes()
    return [whole[x:y] for x, y in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]


@lru_cache(maxsize=2)
def _numbers(size: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """The numbers below size as text, followed by a comma, a bar and a semicolon."""
    return tuple(pa.array([f"{k}{mark}" for k in range(size)], pa.large_string()) for mark in ",|;")


class Aligned:
    """The tokens of a shard's texts on both sides.

    Texts are cut into parts at spaces, where all tokens end, and each distinct part is aligned once. `rows` names the
    texts that have tokens, `part` the parts of each in order, and `edges` where those of a text begin and end.
    """

    def __init__(self, texts: pa.ChunkedArray, first: Vocabulary, second: Vocabulary) -> None:
        texts = pc.fill_null(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, "").cast(pa.large_string())
        filled = pc.greater(pc.binary_length(texts), 0)
        data, offsets = utf8(pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts.filter(filled), pa.scalar(" ", pa.large_string())))
        starts = np.zeros(len(data), dtype=bool)
        if first.by_word and second.by_word:
            starts[1:] = (data[1:] == 32) & VISIBLE[data[:-1]]
            # Models give no tokens for a part that is only the space before it.
            starts[offsets[1:] - 1] = False
        starts[offsets[:-1]] = True
        starts = np.flatnonzero(starts)
        _, one, part = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), run_hashes(data, starts)]), return_index=True, return_inverse=True)
        sizes = np.diff(np.append(starts, len(data)))[one]
        ends = np.cumsum(sizes)
        raw = data[np.repeat(starts[one] - (ends - sizes), sizes) + np.arange(sizes.sum())]
        whole = raw.tobytes()
        words = [whole[x:y].decode() for x, y in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]

        same, sides = np.ones(len(words), dtype=bool), []
        for vocabulary in (first, second):
            encoded = vocabulary.encode(words) if words else []
            counts = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
            ids = np.fromiter(chain.from_iterable(encoded), dtype=np.int64, count=counts.sum())
            owner = np.repeat(np.arange(len(counts)), counts)
            same &= np.bincount(owner, weights=vocabulary.sizes[ids], minlength=len(words)).astype(np.int64) == sizes
            sides.append((vocabulary, ids, owner, counts))
        for vocabulary, ids, owner, _ in sides:
            made = utf8_bytes(vocabulary.pieces.take(pa.array(ids[same[owner]])))
            own = np.repeat(same, sizes)
            differs = np.flatnonzero(own)[made != raw[own]]
            same[np.searchsorted(ends, differs, side="right")] = False
        self.a, self.b = (Side(ids, np.cumsum(v.sizes[ids]), owner, counts) for v, ids, owner, counts in (self._whole(s, same) for s in sides))

        edges = np.searchsorted(starts, offsets)
        whole_texts = np.add.reduceat(~same[part], edges[:-1]) == 0 if len(part) else np.zeros(0, dtype=bool)
        self.rows = np.flatnonzero(filled.to_numpy(zero_copy_only=False))[whole_texts]
        n = np.diff(edges)
        self.part = (np.cumsum(same) - 1)[part[np.repeat(whole_texts, n)]]
        self.edges = np.append(0, np.cumsum(n[whole_texts]))
        self.link_a, self.link_b, self.end_a, self.end_b = links(self.a, self.b)

    @staticmethod
    def _whole(side: tuple, same: np.ndarray) -> tuple:
        vocabulary, ids, owner, counts = side
        own = same[owner]
        return vocabulary, ids[own], (np.cumsum(same) - 1)[owner[own]], counts[same]

    def per_text(self, per_part: np.ndarray) -> np.ndarray:
        """Sums over the parts of each text."""
        return np.add.reduceat(per_part[self.part], self.edges[:-1]) if len(self.part) else np.zeros(0, dtype=np.int64)

    def linked_ids(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct pairs of ids that each text links: text (counted without those that have no tokens), either id, and how often."""
        pairs, pair = np.unique(self.a.ids[self.link_a] << 32 | self.b.ids[self.link_b], return_inverse=True)
        owner = self.a.part[self.link_a]
        order = np.argsort(owner, kind="stable")
        n = np.bincount(owner, minlength=len(self.a.counts))
        text = np.repeat(np.arange(len(self.rows)), np.diff(self.edges))
        seen, times = _summed(text * len(n) + self.part, np.ones(len(text), dtype=np.int64))
        text, part = np.divmod(seen, max(1, len(n)))
        more = n[part]
        at = np.repeat((np.cumsum(n) - n)[part] - (np.cumsum(more) - more), more) + np.arange(more.sum())
        linked, times = _summed(np.repeat(text, more) * len(pairs) + pair[order[at]], np.repeat(times, more))
        text, pair = np.divmod(linked, max(1, len(pairs)))
        return text, pairs[pair] >> 32, pairs[pair] & 0xFFFFFFFF, times


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys, and the sum of the values of each."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[: len(keys)])
    return keys[order[first]], np.add.reduceat(values[order], first) if len(first) else values


def utf8_bytes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """All bytes of a binary column."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else [0, 0]
    return np.frombuffer(data, dtype=np.uint8)[edges[0] : edges[-1]] if data is not None and data.size else np.zeros(0, dtype=np.uint8)


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of one length as compressed bytes."""
    return pa.compress(np.stack(columns).astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: pa.Array | pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    """The three columns of all packed values, one after the other."""
    parts = [np.frombuffer(pa.decompress(x.as_buffer(), 12 * n, "zstd"), dtype=np.uint8).reshape(4, -1).T.copy().view(np.uint32).reshape(3, -1) for x, n in zip(packed, sizes.tolist(), strict=True) if n]
    return np.concatenate([np.zeros((3, 0), dtype=np.uint32), *parts], axis=1).astype(np.int64)


def align_tokens(documents: DataFrame, first: str | Path, second: str | Path) -> DataFrame:
    """How the tokens of two tokenizers (paths of their files) line up in each text.

    Both encode a space and the text. Returns the columns of `documents` but for text, and, in place of columns with
    these names: n_a and n_b (tokens of either), n_groups (stretches between places where tokens of both end), n_links
    (pairs of tokens that overlap), groups_sha256 (hash of the ids of all groups), n_best (links whose two ids are
    linked in as many documents as the first id is with any) and count_sum (documents that link the two ids, summed over
    the links). A text that is null, empty or not given back exactly by both has no tokens: zeros and an empty hash.
    Each row counts as a document, repeated ones too.
    """
    context = documents.sparkSession.sparkContext
    files = context.broadcast([(Path(p).suffix, Path(p).read_bytes()) for p in (first, second)])
    n_first = len(load_vocabulary(*files.value[0]).pieces)
    own = T.StructType.fromDDL("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string")
    corpus = T.StructType.fromDDL("n_best long, count_sum long")
    rest = [c for c in documents.columns if c not in {"text", *own.names, *corpus.names}]
    placed = Layout.of(documents).placed(documents.select(*(F.col(f"`{c}`") for c in rest), "text"))
    carried = T.StructType.fromDDL("__shard long, __pairs binary, __n_pairs long")

    def describe(docs: pa.Table) -> pa.Table:
        edges = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(docs["text"]), 0).to_numpy()))
        return pa.concat_tables([describe_part(docs.slice(a, b - a)) for a, b in slices(edges, PART_BYTES)])

    def describe_part(docs: pa.Table) -> pa.Table:
        texts = Aligned(docs["text"], *(load_vocabulary(*f) for f in files.value))
        groups, n_links = (np.bincount(part, minlength=len(texts.a.counts)) for part in (texts.a.part[texts.end_a], texts.a.part[texts.link_a]))
        columns = np.zeros((4, docs.num_rows), dtype=np.int64)
        columns[:, texts.rows] = [texts.per_text(s) for s in (texts.a.counts, texts.b.counts, groups, n_links)]
        parts = group_texts(texts.a, texts.b, texts.end_a, texts.end_b)
        text, *linked = texts.linked_ids()
        hashes, pairs, n_pairs = [""] * docs.num_rows, [b""] * docs.num_rows, np.zeros(docs.num_rows, dtype=np.int64)
        cuts = np.searchsorted(text, np.arange(len(texts.rows) + 1)).tolist()
        for k, (row, x, y) in enumerate(zip(texts.rows.tolist(), texts.edges[:-1].tolist(), texts.edges[1:].tolist(), strict=True)):
            hashes[row] = hashlib.sha256(b"".join([parts[p] for p in texts.part[x:y].tolist()])[:-1]).hexdigest()
            pairs[row] = _packed(*(c[cuts[k] : cuts[k + 1]] for c in linked))
            n_pairs[row] = cuts[k + 1] - cuts[k]
        shard = docs["__shard"].cast(pa.int64())
        return pa.table([*(docs[c] for c in rest), *(pa.array(c) for c in columns), pa.array(hashes, pa.string()), shard, pa.array(pairs, pa.binary()), pa.array(n_pairs)], names=[*rest, *own.names, *carried.names])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch["__n_pairs"].to_numpy()
            a, b, _ = _unpacked(batch["__pairs"], n)
            shards, shard = np.unique(np.repeat(batch["__shard"].to_numpy(), n), return_inverse=True)
            pairs, pair = np.unique(a << 32 | b, return_inverse=True)
            held, times = _summed(shard * len(pairs) + pair, np.ones(len(pair), dtype=np.int64))
            shard, pair = np.divmod(held, max(1, len(pairs)))
            yield pa.record_batch({"shard": shards[shard], "a": pairs[pair] >> 32, "b": pairs[pair] & 0xFFFFFFFF, "n": times})

    def compare(docs: pa.Table, counted: pa.Table) -> pa.Table:
        sizes = docs["__n_pairs"].to_numpy()
        a, b, times = _unpacked(docs["__pairs"], sizes)
        known = counted["a"].to_numpy() << 32 | counted["b"].to_numpy()
        order = np.argsort(known)
        place = order[np.searchsorted(known[order], a << 32 | b)]
        n, best = counted["n"].to_numpy()[place], counted["best"].to_numpy()[place]
        edges = np.append(0, np.cumsum(sizes))
        sums = [np.diff(np.append(0, np.cumsum(x))[edges]) for x in (times * (n == best), times * n)]
        return pa.table([*(docs[c] for c in (*rest, *own.names)), *(pa.array(x) for x in sums)], names=[*rest, *own.names, *corpus.names])

    kept = [documents.schema[c] for c in rest]
    described = durable(placed.groupBy("__shard").applyInArrow(describe, T.StructType([*kept, *own.fields, *carried.fields])))
    asked = described.select(*carried.names).mapInArrow(count, "shard long, a long, b long, n long")
    counts = asked.groupBy("a", "b").agg(F.sum("n").alias("n"))
    best = counts.groupBy("a").agg(F.max("n").alias("best"))
    answers = asked.select("shard", "a", "b").distinct().join(counts, ["a", "b"]).join(small(best, n_first, 1 << 20), "a")
    return described.groupBy("__shard").cogroup(answers.groupBy("shard")).applyInArrow(compare, T.StructType([*kept, *own.fields, *corpus.fields]))


def aligned_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, how the tokens of a byte-level and of a piece vocabulary line up; their folder defaults to TOKENIZER_DIR."""
    folder = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return align_tokens(documents, folder / "byte_bpe_50k.json", folder / "piece_bpe_32k.model")
