"""Quality rules: repeated text inside documents, and lines that many documents of a host share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.frames import durable, small, with_arrow_columns
from clickflow.llm.text import LOWER, SPACED, mix, run_hashes, shingle_hashes, slices, utf8, word_bounds
from clickflow.sources.tables import read_table

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

#: A-Z to a-z and every digit to 0, so that lines that differ in a number or in case are equal.
NORMAL = LOWER.copy()
NORMAL[48:58] = 48

FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, __content long, __lines array<struct<line:long,words:int>>"


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it occurs twice or more, and whether it occurs earlier."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    again = np.zeros(len(keys) + 1, dtype=bool)
    again[1:-1] = ranked[1:] == ranked[:-1]
    twice, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    twice[order], later[order] = again[1:] | again[:-1], again[:-1]
    return twice, later


def _measure(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """The counts and the content hash of each row; then its number of lines with a word, their hashes and words."""
    n = len(offsets) - 1
    per_row = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    starts, _, counts = word_bounds(data, offsets, SPACED)
    rows = np.repeat(np.arange(n), counts)
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    words = run_hashes(data, starts, SPACED)

    windows, first = shingle_hashes(words, counts, 5)
    twice, _ = _repeats(windows ^ salt[rows[first]])
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, first[twice], 1)
    np.add.at(change, first[twice] + 5, -1)
    repeated = np.bincount(rows, weights=np.cumsum(change)[:-1] > 0, minlength=n).astype(np.int64)

    filled = offsets[:-1][np.diff(offsets) > 0]
    breaks = np.flatnonzero(data == 10) + 1
    line_starts = np.union1d(filled, breaks[breaks < len(data)])
    line_of_word = np.searchsorted(line_starts, starts, side="right") - 1
    own, first_word, in_line = np.unique(line_of_word, return_index=True, return_counts=True)
    line_rows = rows[first_word]
    exact = run_hashes(data, line_starts, np.arange(256) != 10)[own]
    _, later = _repeats(exact ^ salt[line_rows])

    normal = run_hashes(NORMAL[data], starts, SPACED)
    place = np.arange(len(words)) - np.repeat(first_word, in_line)
    line_hash = mix(np.add.reduceat(mix(normal + place.astype(np.uint64)), first_word)) if len(own) else normal

    content = np.zeros(n, dtype=np.uint64)
    content[np.diff(offsets) > 0] = run_hashes(data, filled)
    counted = [
        counts,
        per_row(SPACED[data] & ((data & 0xC0) != 0x80)),
        per_row(SYMBOLS[data]),
        np.bincount(line_rows, weights=later, minlength=n).astype(np.int64),
        repeated,
        content.view(np.int64),
    ]
    return counted, np.bincount(line_rows, minlength=n), line_hash.view(np.int64), in_line


def text_measures(batch: pa.RecordBatch) -> list[pa.Array]:
    data, offsets = utf8(batch["text"])
    parts = [_measure(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in slices(offsets)]
    whole = lambda arrays: np.concatenate([np.zeros(0, dtype=np.int64), *arrays]).astype(np.int64)
    counted = [pa.array(whole(p[0][k] for p in parts)) for k in range(6)]
    ends = np.concatenate([[0], np.cumsum(whole(p[1] for p in parts))]).astype(np.int32)
    lines = pa.StructArray.from_arrays([pa.array(whole(p[2] for p in parts)), pa.array(whole(p[3] for p in parts).astype(np.int32))], ["line", "words"])
    return [*counted, pa.ListArray.from_arrays(pa.array(ends), lines)]


def line_rules(
    documents: DataFrame, host: str = "source", min_documents: int = 10, max_share: float = 0.01, min_left: float = 0.5, max_documents: int = 1000
) -> DataFrame:
    """Reject documents that repeat themselves or consist mostly of lines that their host repeats.

    A line is compared by its words, with case and digits levelled. It is removed where more than
    `min_documents` different texts of its host hold it, and more than the share `max_share` of them; a line of
    four words or more also where more than `max_documents` texts do, however large the host. Copies of a text
    count once, so a clean text does not fail because it was crawled often. A document is rejected when the lines
    left hold less than `min_left` of its words.

    Returns all columns but the text, and: n_words, word_chars (characters in words), n_symbols, n_dup_lines
    (lines equal to an earlier one), n_repeat_words (words in five-word windows that occur twice), base_failed
    (fewer than 10 words, or over 20 % of them repeated), n_line_words (words in removed lines) and kept. Null
    and empty texts have no words and fail. Documents without a host form one host.
    """
    measured = durable(with_arrow_columns(documents, text_measures, FIELDS, drop=("text",)).withColumn("__row", F.monotonically_increasing_id()))
    lines = measured.select("__row", F.col(host).alias("__host"), "__content", F.explode("__lines").alias("__line"))
    lines = lines.select("__row", "__host", "__content", "__line.*")
    texts = measured.groupBy(F.col(host).alias("__of_host")).agg(F.count_distinct("__content").alias("__texts"))
    shared = (
        lines.groupBy("__host", "line")
        .agg(F.count_distinct("__content").alias("__documents"), F.max("words").alias("__words"))
        .where(F.col("__documents") > min_documents)
        .join(texts, F.col("__host").eqNullSafe(F.col("__of_host")))
        .where((F.col("__documents") > max_share * F.col("__texts")) | ((F.col("__documents") > max_documents) & (F.col("__words") >= 4)))
        .select(F.col("__host").alias("__of_host"), F.col("line").alias("__shared"))
    )
    shared = durable(shared)
    on = (F.col("line") == F.col("__shared")) & F.col("__host").eqNullSafe(F.col("__of_host"))
    removed = lines.join(small(shared, shared.count()), on).groupBy(F.col("__row").alias("__of_row")).agg(F.sum("words").alias("__removed"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        measured.join(removed, F.col("__row") == F.col("__of_row"), "left")
        .withColumn("base_failed", failed)
        .withColumn("n_line_words", F.coalesce("__removed", F.lit(0)).cast("long"))
        .withColumn("kept", ~failed & (F.col("n_words") - F.col("n_line_words") >= min_left * F.col("n_words")))
        .drop("__row", "__of_row", "__removed", "__content", "__lines")
    )


def rule_checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the counts of the quality rules and whether it stays."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_rules(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_line_words"
    )
