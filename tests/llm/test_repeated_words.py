"""Removal of repeated word sequences against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from clickflow.llm import repeated_words, shards
from clickflow.llm.repeated_words import deep_nodes, remove_repeated_words

SCHEMA = "doc_id long, text string, kept string, size string"


def texts() -> list[str | None]:
    """Random prose that shares passages with itself, with other texts and with copies; some texts are odd."""
    draw = random.Random(21)
    words = ["".join(draw.choices("abcé", k=draw.randint(1, 4))) for _ in range(60)]
    prose = lambda n: draw.choices(words, k=n)
    shared = [prose(n) for n in (8, 11, 12, 13, 40)]
    out: list[str | None] = [None, "", " \n\t", "one", "same " * 50]
    for _ in range(60):
        own = prose(draw.randint(0, 40))
        for _ in range(draw.randint(0, 4)):
            own += draw.choice(shared) + prose(draw.randint(0, 5))
        out.append(draw.choice([" ", "\n", "  "]).join(own))
    return [*out, *out[-5:], " ".join(prose(4000))]


def kept_by_brute_force(rows: list[tuple], length: int) -> list[tuple[str, int, int]]:
    split = [(k, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for k, text in rows]
    first: dict[tuple, int] = {}
    for k, words in split:
        for p in range(len(words) - length + 1) if k is not None else ():
            w = tuple(words[p : p + length])
            first[w] = min(first.get(w, k), k)
    out = []
    for k, words in split:
        gone, seen = [False] * len(words), set()
        for p in range(len(words) - length + 1) if k is not None else ():
            w = tuple(words[p : p + length])
            if first[w] < k or w in seen:
                gone[p : p + length] = [True] * length
            seen.add(w)
        out.append((" ".join(w for w, g in zip(words, gone, strict=True) if not g), len(words), sum(gone)))
    return out


@pytest.mark.parametrize(("length", "group_size", "shard"), [(12, 1 << 20, 1 << 20), (10, 1, 2000), (20, 40, 500)])
def test_words_are_cut_as_by_brute_force(spark, monkeypatch, length, group_size, shard):
    monkeypatch.setattr(shards, "SHARD_BYTES", shard)
    draw = random.Random(length)
    rows = [(k, t, "old", "clash") for k, t in enumerate(texts())]
    rows += [(None, rows[9][1], None, None), (rows[9][0], rows[9][1], None, None), (rows[9][0], rows[12][1], None, None)]
    draw.shuffle(rows)
    got = remove_repeated_words(spark.createDataFrame(rows, SCHEMA), length, group_size)
    assert got.columns == ["doc_id", "text", "size", "kept", "n_words", "n_removed"]
    order = lambda r: tuple((x is not None, x) for x in r)
    expected = [(k, t, *cut) for (k, t, *_), cut in zip(rows, kept_by_brute_force([r[:2] for r in rows], length), strict=True)]
    assert sorted((tuple(r) for r in got.drop("size").collect()), key=order) == sorted(expected, key=order)


def test_frequent_prefixes_are_longer():
    suffixes = np.array([[1, 2, 3], [1, 2, 4], [1, 5, 6], [7, 8, 9]], dtype=np.uint32)
    short = repeated_words.prefix_keys(suffixes, np.zeros(0, dtype=np.uint64))
    assert len(set(short[:3])) == 1 and short[3] != short[0]
    longer = repeated_words.prefix_keys(suffixes, np.sort(short[:1]))
    assert longer[0] == longer[1] != longer[2] and longer[3] == short[3]


def test_deepest_nodes_group_equal_windows():
    suffixes = np.array([[2, 1], [1, 9], [2, 1], [1, 3], [2, 1], [1, 9]], dtype=np.uint32)
    order, nodes = deep_nodes(suffixes)
    assert [sorted(g.tolist()) for g in np.split(order, nodes[1:])] == [[3], [1, 5], [0, 2, 4]]


def test_no_documents_and_wrong_arguments(spark):
    assert remove_repeated_words(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(TypeError):
        remove_repeated_words(spark.createDataFrame([("a", "b")], "doc_id string, text string"))
    with pytest.raises(ValueError, match="length"):
        remove_repeated_words(spark.createDataFrame([], SCHEMA), 5)
