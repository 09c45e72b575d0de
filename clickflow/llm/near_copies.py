"""Documents whose sets of word shingles are nearly equal, found through prefixes of token combinations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.buckets import bucket_bits, by_bucket, concatenated, packed, pieces, unpacked
from clickflow.llm.components import connected_components
from clickflow.llm.frames import counted, durable, map_batches, shuffle_partitions, shuffles_released, small, without_rows
from clickflow.llm.text import LOWER, SPACED, mix, run_hashes, shingle_hashes, slices, utf8, word_bounds
from clickflow.sources.tables import read_table

#: A shingle in more documents than this is frequent, if it is among the MAX_FREQUENT most frequent ones.
RARE, MAX_FREQUENT = 30, 500_000

#: Candidates whose documents a broadcast selects; more are selected by a shuffled join.
SELECTED_ROWS = 500_000

#: Bits of the mark that summarises a set.
MARK_BITS = 1024

#: Sets of a group that one comparison takes on either side; larger groups are split into blocks, each pair of which is a task of its own.
BLOCK = 2048

#: Pairs of a group whose marks are compared at once; each takes about 400 bytes.
PAIRS = 1 << 16

#: Text that one packed exchange row draws on, and text whose sets are in memory together.
BATCH_BYTES, SET_BYTES = 8 << 20, 4 << 20


def _distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. For many small arrays this takes a fraction of np.unique's time."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text has its whole word sequence as its only one."""
    data, offsets = utf8(texts)
    for a, b in slices(offsets):
        lower = LOWER[data[offsets[a] : offsets[b]]]
        starts, _, counts = word_bounds(lower, offsets[a : b + 1] - offsets[a], SPACED)
        words = run_hashes(lower, starts, SPACED)
        hashes, first = shingle_hashes(words, counts, size)
        ends = np.cumsum(counts)
        edges = np.searchsorted(first, np.concatenate([[0], ends]))
        for k, n in enumerate(counts):
            if n >= size:
                yield _distinct(hashes[edges[k] : edges[k + 1]])
            elif n:
                own = words[ends[k] - n : ends[k]]
                yield mix(np.array([np.bitwise_xor.reduce(mix(own + np.arange(n, dtype=np.uint64)))], dtype=np.uint64) + np.uint64(n))
            else:
                yield words[:0]


def _node(tokens: np.ndarray) -> np.uint64:
    """A hash of a set. Equal sets are one node of the graph."""
    return mix(np.array([mix(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))], dtype=np.uint64))[0]


def _mark(tokens: np.ndarray, bits: int = MARK_BITS) -> bytes:
    """For each bit whether an odd number of tokens falls on it. Two marks differ in no more bits than their sets in tokens."""
    return np.packbits(np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1 == 1).tobytes()


def _long_mark(tokens: np.ndarray) -> bytes | None:
    """A mark with more bits than tokens, for sets that are too large for the common one to tell apart."""
    return _mark(tokens, 1 << len(tokens).bit_length()) if len(tokens) > MARK_BITS else None


def _differing(x: bytes, y: bytes) -> int:
    """Bits in which two marks differ; the longer one is folded to the length of the other."""
    p, q = (np.frombuffer(m, dtype=np.uint64) for m in (x, y))
    size = min(len(p), len(q))
    folded = (np.bitwise_xor.reduce(m.reshape(-1, size), axis=0) for m in (p, q))
    return int(np.bitwise_count(np.bitwise_xor(*folded)).sum())


def _among(tokens: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    if not len(frequent):
        return np.zeros(len(tokens), dtype=bool)
    return frequent[np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)] == tokens


def _signatures(tokens: np.ndarray, frequent: np.ndarray, share: int) -> np.ndarray:
    """Keys of which two sets have one in common if their similarity is at least `share` percent.

    Of such a set at most `allowed` tokens are missing in the other. Rare tokens are keys by themselves; each
    accounts for one missing token if no key is shared. If the rare tokens are too few, the prefix goes on with
    frequent ones, which fall into slots by their hash. Pairs of tokens of a slot are keys, so without a
    shared key all but one token of a slot are missing. The number of slots depends on the magnitude of the
    set's size; a set near the next magnitude uses both. It is at most half the size, so the keys suffice.
    """
    allowed = len(tokens) * (100 - share) // 100
    # Most sets have enough rare tokens near their front, so that the others need not be looked up.
    front = tokens[: 2 * (allowed + 1)]
    rare = front[~_among(front, frequent)][: allowed + 1]
    if len(rare) > allowed:
        return mix(rare)
    common = _among(tokens, frequent)
    rare = tokens[~common][: allowed + 1]
    if len(rare) > allowed:
        return mix(rare)
    keys, rest = [mix(rare)], tokens[common]
    magnitudes = {len(tokens).bit_length(), (len(tokens) * 100 // share).bit_length()}
    for magnitude in magnitudes:
        slot = rest % np.uint64(1 << max(0, magnitude - 3))
        order = np.argsort(slot, kind="stable")
        edges = np.append(np.flatnonzero(np.diff(slot[order], prepend=np.uint64(1 << 63))), len(rest))
        missing = len(rare)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            own = rest[order[a:b]]
            i, j = np.triu_indices(len(own), 1)
            keys.append(mix(own[i] * np.uint64(31) + own[j] + np.uint64(magnitude)))
            missing += len(own) - 1
            if missing > allowed:
                break
    return np.unique(np.concatenate(keys))


def frequent_shingles(documents: DataFrame, size: int) -> np.ndarray:
    """The shingles in more than RARE documents, the MAX_FREQUENT most frequent ones where there are more.

    They only decide by which keys sets meet; any list gives the same links.
    """
    bits = bucket_bits(documents.sparkSession)

    def send(batches):
        for table in concatenated(batches, BATCH_BYTES):
            buckets, columns = packed(np.concatenate([np.zeros(0, dtype=np.uint64), *shingle_sets(table["text"], size)]), bits)
            yield pa.RecordBatch.from_arrays([pa.array(buckets), *columns], names=["bucket", "tokens"])

    def count(bucket: int, table: pa.Table) -> pa.Table:
        tokens, n = np.unique(unpacked(table, "tokens", np.uint32), return_counts=True)
        own = n > RARE
        whole = (np.uint64(bucket) << np.uint64(32)) + tokens[own].astype(np.uint64)
        return pa.table({"token": whole.view(np.int64), "n": n[own].astype(np.int64)})

    sent = map_batches(documents.select("text"), send, "bucket long, tokens binary")
    numbers = by_bucket(sent, count, "token long, n long")
    with shuffles_released(documents.sparkSession):
        most = numbers.orderBy(F.desc("n"), "token").limit(MAX_FREQUENT).select("token").toPandas()["token"]
    return np.sort(most.to_numpy(dtype=np.int64).view(np.uint64))


def candidate_groups(documents: DataFrame, size: int, share: int) -> DataFrame:
    """(group, members, node): sets that have a key in common and their number; groups of the same sets are one."""
    spark = documents.sparkSession
    bits = bucket_bits(spark)
    frequent = spark.sparkContext.broadcast(frequent_shingles(documents, size))

    def send(batches):
        for table in concatenated(batches, BATCH_BYTES):
            keys, nodes, seen = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.uint64)], set()
            for tokens in shingle_sets(table["text"], size):
                if len(tokens) and (node := _node(tokens)) not in seen:
                    seen.add(node)
                    # Frequent shingles are known by their leading bits, as they were exchanged.
                    keys.append(_signatures(tokens >> np.uint64(32 - bits), frequent.value, share))
                    nodes.append(np.full(len(keys[-1]), node))
            buckets, columns = packed(np.concatenate(keys), bits, np.concatenate(nodes))
            yield pa.RecordBatch.from_arrays([pa.array(buckets), *columns], names=["bucket", "keys", "nodes"])

    def group(bucket: int, table: pa.Table) -> pa.Table:
        keys, nodes = unpacked(table, "keys", np.uint32), unpacked(table, "nodes", np.uint64)
        order = np.lexsort([nodes, keys])
        keys, nodes = keys[order], nodes[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        keys, nodes = keys[new], nodes[new]
        first = np.flatnonzero(np.diff(keys.astype(np.int64), prepend=-1))
        n = np.diff(np.append(first, len(keys)))
        members = mix(np.add.reduceat(mix(nodes), first)) if len(first) else nodes
        _, once = np.unique(members, return_index=True)
        kept = np.zeros(len(first), dtype=bool)
        kept[once] = True
        own = np.repeat(kept & (n > 1), n)
        return pa.table({"group": np.repeat(members, n)[own].view(np.int64), "members": np.repeat(n, n)[own], "node": nodes[own].view(np.int64)})

    sent = map_batches(documents.select("text"), send, "bucket long, keys binary, nodes binary")
    return by_bucket(sent, group, "group long, members long, node long").distinct()


def _likely(marks: np.ndarray, n: np.ndarray, labels: np.ndarray, blocks: np.ndarray, share: int, most: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """Pairs (later, earlier) of different labels that sizes and marks don't rule out: for each set the first `most` earlier ones.

    The last value tells whether some set has more. Where the sets are of two blocks, only pairs across them count.
    """
    later, earlier, more = [], [], False
    across = blocks[0] != blocks[-1] or (blocks != blocks[0]).any()
    for begin in range(0, len(n), step := max(1, PAIRS // len(n))):
        own = slice(begin, begin + step)
        possible = (labels[own, None] != labels) & (100 * n[own, None] >= share * n) & (100 * n >= share * n[own, None])
        possible &= np.arange(len(n))[own, None] > np.arange(len(n))
        if across:
            possible &= blocks[own, None] != blocks
        x, y = np.nonzero(possible)
        x += begin
        differ = np.bitwise_count(marks[x] ^ marks[y]).sum(axis=1, dtype=np.int64)
        both = (n[x] + n[y] - differ) // 2
        near = 100 * both >= share * (n[x] + n[y] - both)
        x, y = x[near], y[near]
        first = np.arange(len(x)) - np.searchsorted(x, x) < most
        more |= not first.all()
        later.append(x[first])
        earlier.append(y[first])
    return np.concatenate(later), np.concatenate(earlier), more


def _proposed(members: DataFrame, share: int, most: int) -> DataFrame:
    """(group, more, a, b, of_a, of_b): pairs of nodes to compare, with their documents; more: the group has further ones."""
    buckets = 2 * shuffle_partitions(members.sparkSession)

    def propose(bucket: int, table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("i", "ascending"), ("j", "ascending"), ("node", "ascending")])
        task = np.stack([table[c].to_numpy() for c in ("group", "i", "j")])
        edges = np.concatenate([[0], np.flatnonzero((task[:, 1:] != task[:, :-1]).any(axis=0)) + 1, [table.num_rows]])
        marks = np.frombuffer(b"".join(table["mark"].to_pylist()), dtype=np.uint64).reshape(-1, MARK_BITS // 64)
        n, labels, blocks = (table[c].to_numpy() for c in ("n_shingles", "label", "block"))
        later, earlier, more = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=bool)]
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            own = slice(begin, end)
            if (labels[own] != labels[begin]).any():
                x, y, further = _likely(marks[own], n[own], labels[own], blocks[own], share, most)
                later.append(x + begin)
                earlier.append(y + begin)
                more.append(np.full(len(x), further))
        x, y = table.take(np.concatenate(later)), table.take(np.concatenate(earlier))
        return pa.table({"group": x["group"], "more": np.concatenate(more), "a": y["node"], "b": x["node"], "of_a": y["doc_id"], "of_b": x["doc_id"]})

    blocks = F.ceil(F.col("members") / BLOCK)
    split = members.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    split = split.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("other", "members")
    id_type = members.schema["doc_id"].dataType.simpleString()
    dealt = split.withColumn("bucket", F.pmod(F.xxhash64("group", "i", "j"), F.lit(buckets)))
    return by_bucket(dealt, propose, f"group long, more boolean, a long, b long, of_a {id_type}, of_b {id_type}")


def _without_unlike(pairs: DataFrame, rows: int, long_marks: DataFrame, share: int) -> DataFrame:
    """The pairs without those of large sets whose long marks differ in too many bits for the share."""

    def compare(batches):
        for batch in batches:
            n = batch["n"].to_numpy() + batch["m"].to_numpy()
            differ = [_differing(x.as_py(), y.as_py()) for x, y in zip(batch["x"], batch["y"], strict=True)]
            both = (n - np.array(differ, dtype=np.int64)) // 2
            yield batch.select(["a", "b"]).filter(pa.array(100 * both < share * (n - both)))

    left = long_marks.toDF("a", "n", "x").join(small(pairs.select("a", "b"), rows, SELECTED_ROWS), "a")
    unlike = map_batches(left.join(long_marks.toDF("b", "m", "y"), "b"), compare, "a long, b long")
    return pairs.join(unlike, ["a", "b"], "left_anti")


def _to_bytes(tokens: np.ndarray) -> bytes:
    """The leading 40 bits of each token, enough to tell the shingles of two documents apart."""
    return (tokens >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _from_bytes(value: pa.Scalar) -> np.ndarray:
    raw = np.frombuffer(value.as_buffer(), dtype=np.uint8).reshape(-1, 5)
    return np.pad(raw, ((0, 0), (0, 3))).view("<u8").ravel()


def _linked(pairs: DataFrame, rows: int, of_a: DataFrame, of_b: DataFrame, share: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough; of_a and of_b hold the sets of either end."""

    def compare(batches):
        for batch in batches:
            both, total = np.zeros((2, batch.num_rows), dtype=np.int64)
            for k, (x, y) in enumerate(zip(batch["x"], batch["y"], strict=True)):
                p, q = _from_bytes(x), _from_bytes(y)
                both[k] = len(np.intersect1d(p, q, assume_unique=True))
                total[k] = len(p) + len(q) - both[k]
            yield batch.select(["a", "b"]).filter(pa.array(100 * both >= share * total))

    left = of_a.select(F.col("node").alias("a"), F.col("tokens").alias("x"))
    right = of_b.select(F.col("node").alias("b"), F.col("tokens").alias("y"))
    near = left.join(small(pairs, rows, SELECTED_ROWS), "a")
    return map_batches(near.join(right, "b").select("a", "b", "x", "y"), compare, "a long, b long")


def near_copy_groups(documents: DataFrame, size: int, share: int) -> DataFrame:
    """(doc_id, content, n_shingles, component): the group of each row; content is the xxhash64 of its text.

    Of the sets that share a key, each is compared with the first one that its size and mark make likely. Where
    sets have more such partners, in other components than their own by then, the next rounds take 16 times as
    many, until none is left out; so no link is lost, and a group of near copies costs about one comparison for
    each member.
    """

    def describe(batches):
        for batch in pieces(batches, SET_BYTES):
            sets = list(shingle_sets(batch["text"], size))
            nodes = np.array([_node(s) for s in sets], dtype=np.uint64).view(np.int64)
            n = np.array([len(s) for s in sets], dtype=np.int64)
            marks, long_marks = (pa.array([mark(s) for s in sets], pa.binary()) for mark in (_mark, _long_mark))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["content"], pa.array(nodes), pa.array(n), marks, long_marks], names=["doc_id", "content", "node", "n_shingles", "mark", "long_mark"])

    def tokens(batches):
        for batch in pieces(batches, SET_BYTES):
            sets = list(shingle_sets(batch["text"], size))
            # Where ids repeat, a text may have come for another one's set.
            own = pa.array([len(s) > 0 and _node(s).view(np.int64) == node.as_py() for s, node in zip(sets, batch["node"], strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array([_to_bytes(s) for s in sets], pa.binary())], names=["node", "tokens"]).filter(own)

    spark = documents.sparkSession
    id_type = documents.schema["doc_id"].dataType.simpleString()
    described = durable(map_batches(documents.select("doc_id", "text", F.xxhash64("text").alias("content")), describe, f"doc_id {id_type}, content long, node long, n_shingles long, mark binary, long_mark binary"))
    long_marks = durable(described.where("long_mark IS NOT NULL").select("node", "n_shingles", "long_mark").dropDuplicates(["node"]))
    marks = described.where("n_shingles > 0").groupBy("node", "n_shingles").agg(F.first("mark").alias("mark"), F.min("doc_id").alias("doc_id"))
    members = durable(candidate_groups(documents, size, share).join(marks, "node"))

    def sets(nodes: DataFrame) -> DataFrame:
        nodes, rows = counted(nodes.toDF("node", "doc_id").distinct())
        texts = documents.select("doc_id", "text").join(small(nodes, rows, SELECTED_ROWS), "doc_id")
        return map_batches(texts.select("node", "text"), tokens, "node long, tokens binary")

    def verified(pairs: DataFrame, rows: int) -> DataFrame:
        # Many sets are compared with the same few, so the ends are read apart: the second ones are few.
        return _linked(pairs.select("a", "b"), rows, sets(pairs.select("a", "of_a")), sets(pairs.select("b", "of_b")), share)

    labels, most = spark.createDataFrame([], "node long, component long"), 1
    while True:
        labelled = members.join(labels, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
        proposed, rows = counted(_proposed(labelled, share, most))
        if not rows:
            break
        known = labels.select(F.col("node").alias("a"), F.col("component").alias("b"))
        if most == 1:
            # Groups may name different partners for a set; one is enough at first, and all these groups come again.
            first = F.min(F.struct("b", "of_b")).alias("first")
            pairs, again = proposed.groupBy("a").agg(F.first("of_a").alias("of_a"), first).select("a", "of_a", "first.*"), proposed
        else:
            pairs, again = proposed.select("a", "of_a", "b", "of_b").distinct(), proposed.where("more")
        links = verified(*counted(_without_unlike(*counted(pairs), long_marks, share)))
        labels = connected_components(known.unionByName(links))
        again = again.select("group").distinct()
        members, most = durable(members.join(again, "group", "left_semi")), 16 * most
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))
    return described.join(labels, "node", "left").select("doc_id", "content", "n_shingles", component.alias("component"))


def near_copy_components(documents: DataFrame, size: int = 5, share: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents joined by chains of near copies.

    Two documents are linked if they have at least `share` percent of their distinct shingles of `size` words in
    common. component_id is the smallest doc_id that links reach. Words are separated by white space, with A-Z in
    lower case. A text of fewer words has one shingle, its words; one without words has none and no link.
    Documents with equal sets are one node, so copies are never paired with each other.
    """
    groups = near_copy_groups(documents, size, share)
    least = groups.where("component IS NOT NULL").groupBy(F.col("component").alias("of")).agg(F.min("doc_id").alias("least"))
    return groups.join(least, F.col("component") == F.col("of"), "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, without all but one of each group of near copies.

    The one with the smallest doc_id stays; of several with that id, one. Documents without an id stay only if
    their whole group has none. Texts without words stay, whatever their number.
    """
    groups = durable(near_copy_groups(documents, 5, 80).where("component IS NOT NULL"))
    row = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "content")
    first = groups.groupBy(F.col("component").alias("of")).agg(F.min(row).alias("first"))
    joined = groups.join(first, F.col("component") == F.col("of"))
    left = without_rows(documents, joined.where(~row.eqNullSafe(F.col("first"))))
    again = durable(groups.groupBy("doc_id", "content").count().where("count > 1").select(F.col("doc_id").alias("__id"), F.col("content").alias("__content")))
    if again.isEmpty():
        return left
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__content"))
    once = left.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(again, same, "left_anti").unionByName(once)


def near_copy_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of distinct four-word shingles and its group of documents that share 85 % of them."""
    return near_copy_components(read_table(spark, data_dir, "documents"), size=4, share=85)
