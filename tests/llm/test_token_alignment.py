"""Token alignment against plain loops over whole texts, and its search on its own."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickflow.llm import shards
from clickflow.llm.token_alignment import align_tokens, gallop

FILES = [Path(os.environ["TOKENIZER_DIR"]) / name for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

#: Texts made up for the test: odd spaces, marks of special tokens, other scripts, unfinished characters' neighbours.
TEXTS = [
    None,
    "",
    " ",
    "   \n\t  ",
    "Plain words, and 12345 numbers; it's fine.",
    "two  spaces   three\n\n line  \n  indented code()  ",
    "<|endoftext|> and <s> or </s> <unk> <0x41>",
    "ünï çödé 東京都の天気 🙂🙂 naïve é x y　z ▁mark",
    "trailing space ",
    "a" * 3000 + " " * 50 + "b",
    "tab\tand\x00null \x1c sep",
]


def naive(texts: list[str | None]) -> list[tuple]:
    """n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 of each text."""
    tokenizer, model = Tokenizer.from_file(str(FILES[0])), SentencePieceProcessor(model_file=str(FILES[1]))
    tokenizer.encode_special_tokens = True
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in own)}
    out, holds = [], defaultdict(set)
    for at, text in enumerate(texts):
        raw = (" " + (text or "")).encode()
        a = [(k, bytes(byte[c] for c in tokenizer.id_to_token(k))) for k in tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(k, bytes([int(model.id_to_piece(k)[1:-1], 16)]) if model.is_byte(k) else model.id_to_piece(k).replace("▁", " ").encode()) for k in model.encode(text or "")]
        if not text or any(b"".join(p for _, p in side) != raw for side in (a, b)):
            out.append(None)
            continue
        spans = []
        for side in (a, b):
            end, rows = 0, []
            for k, piece in side:
                rows.append((k, end, end + len(piece)))
                end += len(piece)
            spans.append(rows)
        links = [(x[0], y[0]) for x in spans[0] for y in spans[1] if x[1] < y[2] and y[1] < x[2]]
        for pair in links:
            holds[pair].add(at)
        common = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(k) for k, _, e in side if low < e <= high) for side in spans) for low, high in zip([0, *common[:-1]], common, strict=True)]
        out.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = defaultdict(int)
    for (x, _), texts_ in holds.items():
        best[x] = max(best[x], len(texts_))
    count = lambda pair: len(holds[pair])
    return [(0, 0, 0, 0, 0, 0, "") if r is None else (*r[:3], len(r[3]), sum(count(p) == best[p[0]] for p in r[3]), sum(map(count, r[3])), r[4]) for r in out]


@pytest.mark.parametrize("shard", [1 << 20, 300])
def test_tokens_are_aligned_as_by_plain_loops(spark, monkeypatch, shard):
    monkeypatch.setattr(shards, "SHARD_BYTES", shard)
    draw = random.Random(4)
    words = ["the", "of", "naïve", "tokenizers", "x=1;", "Straße", "hello,", "\n", "  "]
    texts = [*TEXTS, *[" ".join(draw.choices(words, k=draw.randint(1, 30))) for _ in range(30)]]
    texts += texts[4:7]
    rows = [(k, t, "clash", "extra") for k, t in enumerate(texts)]
    got = align_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_a string, size string"), *FILES).orderBy("doc_id")
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(got.columns) == sorted(["doc_id", "size", *names])
    assert [tuple(r) for r in got.select(*names).collect()] == naive(texts)


def test_gallop_finds_the_first_end_that_is_large_enough():
    draw = np.random.default_rng(2)
    ends = np.unique(draw.integers(0, 5000, 900))
    wanted = np.sort(draw.choice(np.arange(ends[-1] + 1), 400, replace=False))
    right = np.searchsorted(ends, wanted)
    for begin in (np.zeros_like(right), np.maximum(0, right - draw.integers(0, 40, len(right)))):
        assert (gallop(wanted, ends, begin) == right).all()


def test_no_documents_have_no_tokens(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
    with pytest.raises(ValueError, match="tokenizer"):
        align_tokens(spark.createDataFrame([], "doc_id long, text string"), __file__, FILES[1])
