"""Language identification that fuses text likelihoods with what a document and its site declare."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.frames import durable, map_batches, small, with_arrow_columns, without_rows
from clickflow.llm.text import LOWER, slices, utf8
from clickflow.sources.tables import read_table

#: Trigrams of bytes are counted in 2 to this power buckets.
BITS = 13

#: Bytes of text whose trigrams are in memory together; a longer document is handled alone.
SLICE_BYTES = 1 << 18

#: A text counts as this many independent trigrams at most, since neighbouring trigrams overlap.
EVIDENCE = 60.0

#: Trigrams that estimate a language, however few of the documents declare it. Languages with fewer are not told apart.
MIN_TRIGRAMS = 1000

#: Documents that the prior of the level above weighs as much as.
PRIOR_WEIGHT = 10.0


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each three bytes of a row that hold a letter and no digit, and their number in each row."""
    lower = LOWER[data].astype(np.uint32)
    if len(lower) < 3:
        return np.zeros(0, dtype=np.int64), np.zeros(len(offsets) - 1, dtype=np.int64)
    letter = ((lower >= 97) & (lower <= 122)) | (lower >= 128)
    plain = letter | (lower == 32)
    inside = plain[:-2] & letter[1:-1] & plain[2:]
    inside[(offsets[1:-1, None] - [1, 2]).ravel().clip(0, len(inside) - 1)] = False
    value = (lower[:-2] << 16 | lower[1:-1] << 8 | lower[2:])[inside]
    buckets = (value * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    upto = np.concatenate([[0], np.cumsum(inside)])
    return buckets.astype(np.int64), np.diff(upto[np.minimum(offsets, len(inside))])


@dataclass
class TextModel:
    """Log probability of each trigram bucket in each language, and the languages' shares.

    The last language is None. It stands for all that have no estimate: its trigrams are those of the languages with
    too few, and otherwise all equally likely.
    """

    languages: list[str | None]
    table: np.ndarray
    shares: np.ndarray

    def likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihood of each text in each language, as EVIDENCE trigrams at most, and the number of trigrams."""
        data, offsets = utf8(texts)
        sums, sizes = [np.zeros((0, len(self.languages)))], [np.zeros(0, dtype=np.int64)]
        for a, b in slices(offsets, SLICE_BYTES):
            buckets, counts = _trigrams(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            ends = np.cumsum(counts)
            columns = (np.concatenate([[0.0], np.cumsum(column[buckets], dtype=np.float64)]) for column in self.table.T)
            total = np.stack([c[ends] - c[ends - counts] for c in columns], axis=1)
            sums.append(total * np.minimum(1.0, EVIDENCE / np.maximum(counts, 1))[:, None])
            sizes.append(counts)
        return np.concatenate(sums), np.concatenate(sizes)


def fit_text_model(documents: DataFrame, declared: str = "lang", text: str = "text") -> TextModel | None:
    """Trigram counts of all documents by the language that they declare; None if no language has enough."""

    def count(batches):
        for batch in batches:
            languages = batch[declared].dictionary_encode()
            code = np.asarray(languages.indices.fill_null(-1))
            data, offsets = utf8(batch[text])
            totals = np.zeros((len(languages.dictionary), 1 << BITS), dtype=np.int64)
            for a, b in slices(offsets, SLICE_BYTES):
                buckets, counts = _trigrams(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                of = np.repeat(code[a:b], counts)
                flat = (of * (1 << BITS) + buckets)[of >= 0]
                totals += np.bincount(flat, minlength=totals.size).reshape(totals.shape)
            row, bucket = np.nonzero(totals)
            names = languages.dictionary.cast(pa.string()).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([names, pa.array(bucket), pa.array(totals[row, bucket])], names=["language", "bucket", "n"])

    declaring = documents.where(F.col(declared).isNotNull()).select(declared, text)
    counts = map_batches(declaring, count, "language string, bucket long, n long")
    counts = durable(counts.groupBy("language", "bucket").agg(F.sum("n").alias("n")))
    enough = counts.groupBy("language").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_TRIGRAMS)
    languages = sorted(r["language"] for r in enough.collect())
    if not languages:
        return None
    known = lambda column: F.when(F.col(column).isin(languages), F.col(column)).alias("of")
    place = lambda rows: pc.index_in(rows["of"], pa.array(languages)).fill_null(len(languages)).to_numpy()
    table = np.full((1 << BITS, len(languages) + 1), 0.5)
    rows = counts.groupBy(known("language"), "bucket").agg(F.sum("n").alias("n")).toArrow()
    table[rows["bucket"].to_numpy(), place(rows)] += rows["n"].to_numpy()
    weight = np.ones(len(languages) + 1)
    rows = declaring.groupBy(known(declared)).agg(F.count("*").alias("n")).toArrow()
    weight[place(rows)] = rows["n"].to_numpy()
    return TextModel([*languages, None], np.log(table / table.sum(axis=0)).astype(np.float32), weight / weight.sum())


def _sums(frame: DataFrame, keys: list[Column], n: int, name: str) -> DataFrame:
    """Expected number of documents in each language for each key, as an array."""
    sums = F.array(*(F.sum(F.col("__share")[k]) for k in range(n)))
    return frame.groupBy(*keys).agg(sums.alias(name))


def identify_languages(documents: DataFrame, declared: str = "lang", host: str = "source", text: str = "text", min_probability: float = 0.5) -> DataFrame:
    """The most probable language of each document, given its text, its declared language and its site.

    The text gives a likelihood for each language by its trigrams. The expected languages of all documents by
    declared language and by address suffix (what follows the last point of the host, if there is one) say how
    likely each language declares or uses these; by host they give a prior, which leans on the suffix's
    distribution where a host has few documents, as that leans on the whole table's. A document's own share is
    taken out of its host's sums.

    Every declared language with enough text for an estimate is told apart, however rare it is. A text that fits
    none of them better than evenly drawn trigrams is in an unknown language.

    Returns all columns but the text, with language, probability and accepted. A document without letters or in an
    unknown language has no language and isn't accepted, nor is one whose best language is less probable than
    `min_probability`. A missing declaration or host is a value of its own. If no declared language has enough
    text, no document is accepted.
    """
    model = fit_text_model(documents, declared, text)
    if model is None:
        none = {"language": F.lit(None).cast("string"), "probability": F.lit(0.0), "accepted": F.lit(False)}
        return documents.drop(text).withColumns(none)
    n, shared = len(model.languages), documents.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        likelihoods, sizes = shared.value.likelihoods(batch[text])
        share = likelihoods + np.log(shared.value.shares)
        share = np.exp(share - share.max(axis=1, keepdims=True, initial=-np.inf))
        share /= share.sum(axis=1, keepdims=True)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), n).cast(pa.list_(pa.float64())) for x in (likelihoods, share)]
        return [*lists, pa.array(sizes)]

    suffix = F.when(F.col(host).contains("."), F.lower(F.substring_index(host, ".", -1)))
    scored = with_arrow_columns(documents, score, "__text array<double>, __share array<double>, __trigrams long", drop=(text,))
    scored = durable(scored.withColumn("__suffix", suffix))
    lettered = scored.where("__trigrams > 0")
    everything = lettered.agg(F.array(*(F.sum(F.col("__share")[k]) for k in range(n)))).first()[0]
    base = [(x or 0.0) + 1.0 / n for x in everything]
    total = F.array(*map(F.lit, base))
    whole = F.array(*(F.lit(x / sum(base)) for x in base))

    size = lambda a: F.aggregate(a, F.lit(0.0), lambda x, y: x + y)
    leaned = lambda sums, prior: F.zip_with(sums, prior, lambda x, p: (F.greatest(x, F.lit(0.0)) + PRIOR_WEIGHT * p) / (F.greatest(size(sums), F.lit(0.0)) + PRIOR_WEIGHT))
    chance = lambda sums: F.zip_with(sums, total, lambda x, t: (x + 0.01 * t) / (1.01 * t))

    by_declared = durable(_sums(lettered, [F.col(declared).alias("__as_declared")], n, "__declared"))
    by_suffix = durable(_sums(lettered, [F.col("__suffix").alias("__as_suffix")], n, "__of_suffix"))
    by_host = durable(_sums(lettered, [F.col(host).alias("__as_host")], n, "__of_host"))
    joined = scored
    for frame, column, key in ((by_declared, declared, "__as_declared"), (by_suffix, "__suffix", "__as_suffix"), (by_host, host, "__as_host")):
        joined = joined.join(small(frame, frame.count()), F.col(column).eqNullSafe(F.col(key)), "left")
    others = F.zip_with("__of_host", "__share", lambda x, own: x - own)
    logs = [
        F.col("__text"),
        F.transform(chance(F.col("__declared")), F.ln),
        F.when(F.col("__suffix").isNotNull(), F.transform(chance(F.col("__of_suffix")), F.ln)).otherwise(F.array_repeat(F.lit(0.0), n)),
        F.transform(leaned(others, leaned(F.col("__of_suffix"), whole)), F.ln),
    ]
    fused = logs[0]
    for part in logs[1:]:
        fused = F.zip_with(fused, part, lambda x, y: x + y)
    best = F.array_max("__fused")
    names = F.array(*map(F.lit, model.languages))
    return (
        joined.withColumn("__fused", fused)
        .withColumn("language", F.when(F.col("__trigrams") > 0, F.element_at(names, F.array_position("__fused", best).cast("int"))))
        .withColumn("probability", F.when(F.col("language").isNotNull(), 1 / size(F.transform("__fused", lambda x: F.exp(x - best)))).otherwise(0.0))
        .withColumn("accepted", F.col("language").isNotNull() & (F.col("probability") >= min_probability))
        .drop("__text", "__share", "__trigrams", "__suffix", "__fused", "__as_declared", "__declared", "__as_suffix", "__of_suffix", "__as_host", "__of_host")
    )


def in_known_languages(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose language is identified."""
    keyed = documents.select("doc_id", "lang", "source", "text", F.xxhash64("text").alias("content"))
    rejected = identify_languages(keyed).where("not accepted").select("doc_id", "content")
    return without_rows(documents, rejected)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, its probability and whether the document is accepted."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    return identify_languages(documents).select("doc_id", F.col("lang").alias("declared"), "language", "probability", "accepted")
