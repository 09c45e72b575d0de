"""Document quality from a text classifier and from the posteriors of the document's host and path."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.frames import durable, small, with_arrow_columns
from clickflow.llm.samples import labelled_sample, logistic
from clickflow.llm.text import SPACED, run_hashes, slices, utf8, word_bounds
from clickflow.sources.tables import read_table

#: Training documents of each class at most.
PER_CLASS = 5000

#: Characters whose shares of a text are features; all others that are no letters, digits or white space form one more.
CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:", b"!?", b"#*$%&", b"|<>{}[]=/\\", bytes(range(128, 256)))

#: Bounds of the weight of a site's prior, in documents.
MIN_WEIGHT, MAX_WEIGHT = 2.0, 1000.0


def _class_table() -> np.ndarray:
    table = np.full(256, len(CLASSES), dtype=np.int64)
    for k, members in enumerate(CLASSES):
        table[list(members)] = k
    return table


_CLASS = _class_table()


def quality_features(texts: pa.Array) -> np.ndarray:
    """Of each text: shares of character classes, length, word length, and how much its words repeat."""
    data, offsets = utf8(texts)
    kinds = len(CLASSES) + 1
    parts = [np.zeros((0, 2 * kinds + 4))]
    for a, b in slices(offsets):
        own, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        n, size = b - a, np.maximum(np.diff(at), 1)
        shares = np.bincount(np.repeat(np.arange(n), np.diff(at)) * kinds + _CLASS[own], minlength=n * kinds).reshape(n, kinds) / size[:, None]
        starts, ends, counts = word_bounds(own, at, SPACED)
        words, row = run_hashes(own, starts, SPACED), np.repeat(np.arange(n), counts)
        again = np.zeros(len(words), dtype=bool)
        again[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
        order = np.lexsort([words, row])
        seen = np.zeros(len(words), dtype=bool)
        seen[1:] = (words[order][1:] == words[order][:-1]) & (row[order][1:] == row[order][:-1])
        per_word = lambda flags, of: np.bincount(of, weights=flags, minlength=n) / np.maximum(counts, 1)
        extra = np.column_stack([np.log1p(counts), per_word(ends - starts, row), per_word(again, row), per_word(seen, row[order])])
        parts.append(np.column_stack([shares, np.sqrt(shares), extra]))
    return np.concatenate(parts)


def train_quality(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Centre and scale of the features and the regression's coefficients; None without labels of both classes."""
    sample = labelled_sample(documents, labels, "quality", PER_CLASS, usable)
    if sample["label"].nunique() < 2:
        return None
    x = quality_features(pa.array(sample["text"], pa.string()))
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    return centre, scale, logistic((x - centre) / scale, sample["label"].to_numpy(float), sample["weight"].to_numpy(float))


def site_quality(documents: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray] | None, host: str = "source", path: str = "lang", min_probability: float = 0.5) -> DataFrame:
    """The probability that a document is good, given its text and the documents of the same host and path.

    The classifier's log odds are evidence about the text alone. The expected share of good documents of a host
    leans on the share of all documents, and that of a path on its host's, each as strongly as the shares of
    hosts, or of paths, resemble each other; a document's own evidence is left out. The path's share replaces
    the general one as the prior of the document.

    Returns all columns but the text, with text_probability, site_prior, probability and kept. Texts without
    words are not kept. A missing host or path is a value of its own. Without a model the prior is 0.5 everywhere.
    """

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        x = quality_features(batch["text"])
        if shared is None:
            return [pa.array(np.zeros(len(x))), pa.array(x[:, -4] > 0)]
        centre, scale, beta = shared.value
        return [pa.array(np.clip((x - centre) / scale @ beta[:-1] + beta[-1], -12, 12)), pa.array(x[:, -4] > 0)]

    shared = None if model is None else documents.sparkSession.sparkContext.broadcast(model)
    scored = durable(with_arrow_columns(documents, score, "__logit double, __worded boolean", drop=("text",)))
    scored = scored.withColumn("__p", 1 / (1 + F.exp(-F.col("__logit"))))
    mean = scored.where("__worded").agg(F.avg("__p")).first()[0] or 0.5
    mean = min(max(mean, 1e-3), 1 - 1e-3)

    sums = [F.sum("__p").alias("__good"), F.count("*").alias("__n")]
    paths = durable(scored.where("__worded").groupBy(F.col(host).alias("__host"), F.col(path).alias("__path")).agg(*sums))
    hosts = durable(paths.groupBy(F.col("__host").alias("__of_host")).agg(F.sum("__good").alias("__host_good"), F.sum("__n").alias("__host_n")))
    host_weight = _prior_weight(hosts.select(F.col("__host_good").alias("good"), F.col("__host_n").alias("n"), F.lit(mean).alias("around")))
    same_host = F.col("__host").eqNullSafe(F.col("__of_host"))
    sites = durable(paths.join(small(hosts, hosts.count()), same_host))
    path_weight = _prior_weight(sites.select(F.col("__good").alias("good"), F.col("__n").alias("n"), (F.col("__host_good") / F.col("__host_n")).alias("around")))

    own, one = F.when(F.col("__worded"), F.col("__p")).otherwise(0.0), F.col("__worded").cast("int")
    posterior = lambda good, n, prior, weight: (F.greatest(F.coalesce(good, F.lit(0.0)) - own, F.lit(0.0)) + weight * prior) / (F.greatest(F.coalesce(n, F.lit(0)) - one, F.lit(0)) + weight)
    of_host = posterior(F.col("__host_good"), F.col("__host_n"), F.lit(mean), host_weight)
    prior = posterior(F.col("__good"), F.col("__n"), of_host, path_weight)
    odds = F.col("__logit") - F.lit(float(np.log(mean / (1 - mean)))) + F.ln(F.col("site_prior") / (1 - F.col("site_prior")))
    same_site = F.col(host).eqNullSafe(F.col("__host")) & F.col(path).eqNullSafe(F.col("__path"))
    return (
        scored.join(small(sites, sites.count()), same_site, "left")
        .withColumn("text_probability", F.col("__p"))
        .withColumn("site_prior", F.least(F.greatest(prior, F.lit(1e-4)), F.lit(1 - 1e-4)))
        .withColumn("probability", F.when(F.col("__worded"), 1 / (1 + F.exp(-odds))).otherwise(0.0))
        .withColumn("kept", F.col("probability") >= min_probability)
        .drop("__logit", "__worded", "__p", "__host", "__path", "__good", "__n", "__of_host", "__host_good", "__host_n")
    )


def _prior_weight(groups: DataFrame) -> float:
    """How many documents the prior of a group is worth, from how far the groups' shares vary beyond chance."""
    share = F.col("good") / F.col("n")
    chance = F.col("around") * (1 - F.col("around"))
    row = groups.where("n > 1").agg(F.sum(F.col("n") * (share - F.col("around")) ** 2), F.sum(chance), F.sum(F.col("n") * chance), F.sum("n")).first()
    if not row[3]:
        return MIN_WEIGHT
    beyond = (row[0] - row[1]) / row[3]
    within = row[2] / row[3]
    return float(min(MAX_WEIGHT, max(MIN_WEIGHT, within / beyond - 1))) if beyond > 0 else MAX_WEIGHT


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document from its text, its source and the source's section in its language."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = train_quality(documents, labels)
    return site_quality(documents.select("doc_id", "source", "lang", "text"), model).select("doc_id", "text_probability", "site_prior", "probability", "kept")
