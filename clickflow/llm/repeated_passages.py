"""Removal of passages that an earlier document holds too, found by sorting suffixes around shared anchors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.buckets import by_bucket, packed, unpacked
from clickflow.llm.frames import tidily
from clickflow.llm.shards import Layout
from clickflow.llm.suffixes import sort_suffixes
from clickflow.llm.text import byte_sums, gathered, mix, slices, utf8
from clickflow.sources.tables import read_table

#: Bytes of an anchor. Of the anchors inside a passage, the one with the least hash represents it.
ANCHOR = 24

#: Positions whose hashes or suffixes are in memory together; each takes about 100 bytes.
_CHUNK = 1 << 17

#: Text of a shard. Spark and the Python worker each hold a few times as much.
_SHARD_BYTES = 4 << 20

#: Bytes of text that a task returns at once.
_REPLY_BYTES = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)


@dataclass
class Stretches:
    """Runs of positions whose passages have the same anchor: first and last position, the anchor's hash and the run's.

    Equal passages have equal anchors, so a passage needs to be compared only with those of the same anchor.
    """

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    content: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, length: int) -> Stretches:
        """All passages of `length` bytes that lie inside one row."""
        window, parts = length - ANCHOR + 1, []
        row_end = offsets[1:]
        for begin in range(0, max(0, len(data) - length + 1), _CHUNK):
            own = data[begin : begin + _CHUNK + length - 1]
            sums, down = byte_sums(own)
            n = len(own) - length + 1
            hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(own) - ANCHOR + 1])
            least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
            size = 1
            while 2 * size <= window:
                least = np.minimum(least[:-size], least[size:])
                size *= 2
            if size < window:
                least = np.minimum(least[: size - window], least[window - size :])
            anchor = (least & _PLACE).astype(np.int64)[:n]
            at = np.arange(begin, begin + n)
            inside = at + length <= row_end[np.searchsorted(row_end, at, side="right")]
            edge = np.ones(n, dtype=bool)
            edge[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
            first = np.flatnonzero(edge)
            last = np.append(first[1:], n) - 1
            first, last = first[inside[first]], last[inside[first]]
            whole = lambda p, sums=sums, down=down: (sums[p + length] - sums[p]) * down[p]
            content = mix(mix(whole(first)) + np.uint64(3) * mix(whole(last) + (last - first).astype(np.uint64)))
            # The least hashes are all small; mixed again, they spread over the buckets.
            parts.append((first + begin, last + begin, mix(hashes[anchor[first]]), content))
        if not parts:
            return cls(*(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.uint64, np.uint64)))
        columns = list(zip(*parts, strict=True))
        parts.clear()
        return cls(*(np.concatenate(columns.pop(0)) for _ in range(4)))


def _opened(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, Stretches, np.ndarray]:
    """The bytes and offsets of the texts that have an id, their stretches, and the id of each stretch."""
    known = table.select(["doc_id", "text"])
    if known["doc_id"].null_count:
        known = known.filter(known["doc_id"].is_valid())
    data, offsets = utf8(known["text"])
    found = Stretches.of(data, offsets, length)
    ids = known["doc_id"].cast(pa.int64()).to_numpy()
    return data, offsets, found, ids[np.searchsorted(offsets[1:], found.first, side="right")] if len(ids) else found.first


def _firsts(content: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One stretch of each content, from the smallest id, and for each stretch the smallest id of its content."""
    order = np.lexsort([ids, content])
    new = np.diff(content[order], prepend=~content[order][:1]) != 0
    least = np.empty(len(ids), dtype=np.int64)
    least[order] = ids[order][new][np.cumsum(new) - 1]
    return order[new], least


def _repeated_runs(text: np.ndarray, begin: np.ndarray, n: np.ndarray, ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages that also start in a stretch with a smaller id: the stretch, and the run's first and last place in it.

    The n passages of each stretch begin at `begin` in the text.
    """
    sizes = n + length - 1
    of = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    order, new = sort_suffixes(gathered(text, begin, sizes), (np.cumsum(sizes) - sizes)[of] + place, length)
    own = ids[of]
    earliest = np.minimum.reduceat(own[order], np.flatnonzero(new))
    earlier = np.zeros(len(of), dtype=bool)
    earlier[order] = earliest[np.cumsum(new) - 1] < own[order]
    first = np.flatnonzero(earlier & ~(np.append(False, earlier[:-1]) & (place > 0)))
    last = np.flatnonzero(earlier & ~(np.append(earlier[1:], False) & np.append(place[1:] > 0, False)))
    return of[first], place[first], place[last]


def _covered(first: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Whether each of `size` positions lies in one of the ranges from `first` up to `end`."""
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate(end[order])
    apart = first[1:] > end[:-1]
    change = np.zeros(size + 1, dtype=np.int8)
    change[first[np.append(True, apart)[: len(first)]]] = 1
    change[end[np.append(apart, True)[: len(end)]]] = -1
    return np.cumsum(change, dtype=np.int8, out=change)[:size].view(bool)


def remove_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Cut from each text every byte of a passage of `length` bytes that also starts in a document with a smaller doc_id.

    Texts are compared as UTF-8 bytes, as they are in the input, and passages lie inside one document. Adds
    kept (the remaining bytes), n_bytes, n_removed and n_spans (removed runs) to the columns of `documents`;
    columns with these names are replaced. Null and empty texts have no bytes. A document without an id keeps
    all its bytes and removes none elsewhere, and documents with equal ids don't affect each other.

    Documents are spread over shards. Shards first tell which anchors they hold. For the anchors that several
    hold, they send the text around, once for each content. Suffixes of these texts are sorted, and each shard
    learns which of its passages a smaller document of another shard holds.
    """
    if length < ANCHOR:
        raise ValueError(f"length must be at least {ANCHOR}")
    if not isinstance(documents.schema["doc_id"].dataType, T.IntegralType):
        raise TypeError("doc_id must be a whole number")
    layout, place_type = Layout.of(documents, _SHARD_BYTES), np.min_scalar_type(2 * length)
    bits = layout.bits
    added = T.StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long")
    rest = [c for c in documents.columns if c not in added.names]
    placed = layout.placed(documents.select(*(F.col(f"`{c}`") for c in rest)))

    def anchors(table: pa.Table) -> pa.Table:
        _, _, found, _ = _opened(table, length)
        buckets, columns = packed(np.unique(found.anchor), bits)
        return pa.table([pa.array(buckets), pa.array(np.full(len(buckets), table["__shard"][0].as_py())), *columns], names=["bucket", "shard", "anchors"])

    def shared(_: int, table: pa.Table) -> pa.Table:
        sizes = np.array([len(x.as_buffer()) // 4 for x in table["anchors"]])
        values = unpacked(table, "anchors", np.uint32)
        _, place, n = np.unique(values, return_inverse=True, return_counts=True)
        several = n[place] > 1
        edges = np.concatenate([[0], np.cumsum(sizes)])
        held = [values[a:b][several[a:b]].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return pa.table([table["bucket"], table["shard"], pa.array(held, pa.binary())], names=["bucket", "shard", "anchors"]).filter(pa.array([bool(x) for x in held]))

    def texts(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["bucket", "shard", "parts", "contents", "ids", "sizes", "texts"]
        if not left.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), *[pa.binary()] * 5)], names=names)
        data, _, found, ids = _opened(left, length)
        wanted = [np.frombuffer(x.as_buffer(), dtype=np.uint32).astype(np.uint64) + (np.uint64(b.as_py()) << np.uint64(32)) for b, x in zip(right["bucket"], right["anchors"], strict=True)]
        elsewhere = np.isin(found.anchor >> np.uint64(32 - bits), np.concatenate([np.zeros(0, dtype=np.uint64), *wanted]))
        _, place, n = np.unique(found.anchor, return_inverse=True, return_counts=True)
        own = np.flatnonzero(elsewhere | (n[place] > 1))
        if len(own):
            own = own[_firsts(found.content[own], ids[own])[0]]
        own = own[np.argsort(found.anchor[own], kind="stable")]
        anchor, first, sizes = found.anchor[own], found.first[own], (found.last - found.first)[own] + length
        part = (anchor >> np.uint64(56 - bits)).astype(np.uint8)
        buckets, columns = packed(anchor, bits, part, found.content[own], ids[own], sizes.astype(place_type))
        edges = np.cumsum([0, *(len(x.as_buffer()) for x in columns[1])])
        small = [pa.compress(gathered(data, first[a:b], sizes[a:b]), "zstd", asbytes=True) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return pa.table([pa.array(buckets), pa.array(np.full(len(buckets), left["__shard"][0].as_py())), *columns[1:], pa.array(small, pa.binary())], names=names)

    def repeated(_: int, table: pa.Table) -> pa.Table:
        parts, contents, ids, sizes = (unpacked(table, c, t) for c, t in (("parts", np.uint8), ("contents", np.uint64), ("ids", np.int64), ("sizes", place_type)))
        counts = [len(x.as_buffer()) for x in table["parts"]]
        shards = np.repeat(table["shard"].to_numpy(), counts)
        sizes = sizes.astype(np.int64)
        n = sizes - length + 1
        begin = np.cumsum(sizes) - sizes
        text, at = np.empty(sizes.sum(), dtype=np.uint8), 0
        for x, size in zip(table["texts"], np.add.reduceat(sizes, np.cumsum([0, *counts[:-1]])), strict=True):
            text[at : at + size] = np.frombuffer(pa.decompress(x.as_buffer(), int(size), "zstd"), dtype=np.uint8)
            at += size

        # One copy of each content is sorted. All others lie in a later document than that copy. Equal passages are in
        # the same part, so parts are sorted apart.
        one, least = _firsts(contents, ids)
        one = one[np.argsort(parts[one], kind="stable")]
        part = np.append(np.flatnonzero(np.diff(parts[one].astype(np.int64), prepend=-1)), len(one))
        runs = []
        for a, b in slices(np.append(0, np.cumsum(sizes[one]))[part], _CHUNK):
            some = one[part[a] : part[b]]
            of, *places = _repeated_runs(text, begin[some], n[some], ids[some], length)
            runs.append((contents[some[of]], *places))
        content, from_place, to_place = (np.concatenate(x) for x in zip(*runs, strict=True))
        order = np.argsort(content, kind="stable")
        content, from_place, to_place = content[order], from_place[order], to_place[order]

        first_of = np.flatnonzero(ids == least)
        first_of = first_of[np.argsort(contents[first_of], kind="stable")]
        low, high = (np.searchsorted(content, contents[first_of], side=s) for s in ("left", "right"))
        run = np.repeat(low, high - low) + np.arange((high - low).sum()) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        later = np.flatnonzero(ids > least)
        stretch = np.concatenate([np.repeat(first_of, high - low), later])
        first = np.concatenate([from_place[run], np.zeros(len(later), dtype=np.int64)]).astype(place_type)
        last = np.concatenate([to_place[run], n[later] - 1]).astype(place_type)

        ranked = np.argsort(shards[stretch], kind="stable")
        to, at = np.unique(shards[stretch[ranked]], return_index=True)
        cuts = np.append(at, len(ranked))
        pack = lambda values: pa.array([values[ranked[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
        return pa.table([pa.array(to, pa.int64()), pack(contents[stretch]), pack(first), pack(last)], names=["shard", "contents", "first", "last"])

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        data, offsets, found, ids = _opened(left, length)
        later = ids > _firsts(found.content, ids)[1]
        first, end = [found.first[later]], [found.last[later] + length]
        if len(ids) and right.num_rows:
            contents = unpacked(right, "contents", np.uint64)
            order = np.argsort(found.content, kind="stable")
            low, high = (np.searchsorted(found.content[order], contents, side=s) for s in ("left", "right"))
            n = high - low
            at = found.first[order[np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]]
            first.append(at + np.repeat(unpacked(right, "first", place_type), n))
            end.append(at + np.repeat(unpacked(right, "last", place_type), n) + length)
        del found, ids, later
        gone = _covered(np.concatenate(first), np.concatenate(end), len(data))
        known = left["doc_id"].is_valid().to_numpy()
        rows, every = np.cumsum(known) - 1, left["text"]

        def reply(begin: int, to: int) -> pa.Table:
            kept, counts = [], []
            for k in range(begin, to):
                if known[k]:
                    a, b = offsets[rows[k]], offsets[rows[k] + 1]
                    out = gone[a:b]
                    kept.append(data[a:b][~out].tobytes())
                    counts.append((b - a, out.sum(), (out & ~np.append(False, out[:-1])).sum()))
                else:
                    kept.append((every[k].as_py() or "").encode())
                    counts.append((len(kept[-1]), 0, 0))
            counts = np.array(counts, dtype=np.int64).reshape(-1, 3)
            return pa.table([*(left[c].slice(begin, to - begin) for c in rest), pa.array(kept, pa.binary()), *(pa.array(c) for c in counts.T)], names=[*rest, *added.names])

        # Spark takes in one portion after the other.
        sizes = pc.fill_null(pc.binary_length(every), 0).to_numpy()
        return pa.concat_tables([reply(a, b) for a, b in slices(np.append(0, np.cumsum(sizes, dtype=np.int64)), _REPLY_BYTES)] or [reply(0, 0)])

    held = placed.groupBy("__shard").applyInArrow(lambda table: tidily(anchors, table), "bucket long, shard long, anchors binary")
    wanted = by_bucket(held, shared, "bucket long, shard long, anchors binary")
    sent = placed.groupBy("__shard").cogroup(wanted.groupBy("shard")).applyInArrow(lambda left, right: tidily(texts, left, right), "bucket long, shard long, parts binary, contents binary, ids binary, sizes binary, texts binary")
    found = by_bucket(sent, repeated, "shard long, contents binary, first binary, last binary")
    schema = T.StructType([*(documents.schema[c] for c in rest), *added.fields])
    return placed.groupBy("__shard").cogroup(found.groupBy("shard")).applyInArrow(lambda left, right: tidily(cut, left, right), schema)


def without_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """The documents, with all their columns, after the removal. One that loses all its words goes.

    A character that a cut divides is dropped whole. n_chars, if there is such a column, counts the new text.
    """
    columns = {"text": F.when(F.col("n_removed") > 0, _decoded("kept")).otherwise(F.col("text"))}
    if "n_chars" in documents.columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length(_decoded("kept")).cast(documents.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    rows = documents.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in documents.columns if c not in ("doc_id", "text"))).alias("others"))
    changed = remove_repeated_passages(rows, length).select("doc_id", "text", "others.*", "kept", "n_removed")
    left = (F.col("n_removed") == 0) | _decoded("kept").rlike(r"\S")
    return changed.where(left).select(*(columns.get(c, F.col(f"`{c}`")).alias(c) for c in documents.columns))


def _decoded(column: str) -> Column:
    """Text of bytes, without what is no whole character."""
    return F.replace(F.make_valid_utf8(F.col(column).cast("string")), F.lit("\ufffd"), F.lit(""))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many bytes an earlier document repeats, and a hash of what remains."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
