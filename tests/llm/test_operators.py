"""Corpus operators against brute force, on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import random
import re
import time
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from clickflow.llm import decontamination, near_copies, quotations
from clickflow.llm.decontamination import benchmark_hits
from clickflow.llm.frames import checkpoint_folder
from clickflow.llm.language import identify_languages
from clickflow.llm.line_frequency import line_rules
from clickflow.llm.main_text import main_text, minimum_cut
from clickflow.llm.mixing import mix_sources
from clickflow.llm.near_copies import near_copy_components, one_of_each_group
from clickflow.llm.quotations import link_quotations
from clickflow.llm.repeated_passages import remove_repeated_passages
from clickflow.llm.site_quality import site_quality
from clickflow.llm.suffixes import BlindTrie, sort_suffixes
from clickflow.llm.toxicity import Network, _gather, score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def texts() -> list[str | None]:
    """Random prose with copies, near copies, shared passages, an empty, a missing and a long text."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéü", k=draw.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    base, shared = prose(80).split(), prose(14)
    near = [" ".join([*base[:k], "Other", *base[k + 1 :]]) for k in (3, 40, 79)]
    out = [prose(60), " ".join(base), *near, prose(20) + " " + shared, shared + " " + prose(30), prose(3000), None, "", "  \n\t", "one two", "One two", prose(40)]
    return [*out, out[0], out[-1]]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t, "xy"[k % 2] if k % 5 else None, ["a.example.org", "b", None][k % 3], "clash") for k, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("length", [50, 200])
def test_passages_are_cut_as_by_brute_force(documents, length):
    first: dict[bytes, int] = {}
    for k, t in enumerate(texts()):
        raw = (t or "").encode()
        for p in range(len(raw) - length + 1):
            first.setdefault(raw[p : p + length], k)
    got = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeated_passages(documents, length).collect()}
    for k, t in enumerate(texts()):
        raw = (t or "").encode()
        gone = np.zeros(len(raw), dtype=bool)
        for p in range(len(raw) - length + 1):
            if first[raw[p : p + length]] < k:
                gone[p : p + length] = True
        assert got[k] == bytes(b for b, out in zip(raw, gone, strict=True) if not out)


@pytest.mark.parametrize(("size", "share"), [(4, 85), (5, 80)])
def test_near_copies_are_joined_as_by_brute_force(documents, size, share):
    sets = []
    for t in texts():
        w = words(t)
        sets.append({tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    component = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= share * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copy_components(documents, size, share).collect()}
    assert got == {k: (len(s), component[k]) for k, s in enumerate(sets)}


def test_one_of_two_texts_with_another_word_stays(spark):
    base = [f"w{k}" for k in range(50)]
    other = [*base[:25], "other", *base[26:]]  # 41 of 51 five-word shingles in common
    rows = [(1, " ".join(base)), (2, " ".join(other)), (3, " ".join(reversed(base)))]
    assert {r["doc_id"] for r in one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {1, 3}


def test_repeated_and_missing_ids_lose_no_other_text(spark):
    text = lambda name, n=40: " ".join(f"{name}{k}" for k in range(n))
    near = text("a") + " more"
    rows = [(1, text("a"), "x"), (2, near, "x"), (2, text("b"), "x"), (None, text("a"), "x"), (None, text("c"), "x"), (None, text("c"), "x")]
    rows += [(3, text("d"), "x"), (3, text("d"), "y"), (4, None, "x"), (4, None, "x"), (5, "", "x")]
    left = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    expected = [(1, text("a")), (2, text("b")), (None, text("c")), (3, text("d")), (4, None), (4, None), (5, "")]
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in left))) == sorted(map(str, expected))


def test_frequent_shingles_are_counted_over_all_documents(spark):
    # Made-up texts: each phrase opens either 30 or 31 of them, and no other shingle comes twice.
    phrases = {f"a{k} b{k} c{k} d{k}": 30 + k % 2 for k in range(12)}
    rows = [(f"{phrase} {n}of{k}",) for k, (phrase, times) in enumerate(phrases.items()) for n in range(times)]
    got = near_copies.frequent_shingles(spark.createDataFrame(rows, "text string"), 4)
    often = np.concatenate(list(near_copies.shingle_sets(pa.array([p for p, times in phrases.items() if times > 30]), 4)))
    assert got.tolist() == sorted((often >> np.uint64(32 - near_copies.bucket_bits(spark))).tolist())


def test_large_groups_of_near_copies_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 4)
    draw = random.Random(8)
    base, rows = [f"w{k}" for k in range(100)], []
    for _ in range(60):  # copies at distances around the limit
        own = list(base)
        for k in draw.sample(range(100), draw.randint(0, 4)):
            own[k] = f"x{draw.random()}"
        rows.append((len(rows), " ".join(own)))
    sets = [{tuple(t.split()[k : k + 4]) for k in range(97)} for _, t in rows]
    component = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 85 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r["doc_id"]: r["component_id"] for r in near_copy_components(spark.createDataFrame(rows, "doc_id long, text string"), size=4, share=85).collect()}
    assert got == dict(enumerate(component)) and len(set(component)) > 1


def test_benchmark_words_are_marked(spark, documents):
    long, short = texts()[5].split()[5:20], "One, two!"
    items = spark.createDataFrame([(7, " ".join(long)), (30, short), (8, None), (None, "")], "item_id long, text string")
    got = {r["doc_id"]: r for r in benchmark_hits(documents, items).collect()}
    assert (got[5]["n_hit"], got[5]["item_ids"]) == (15, ["7"])
    assert (got[11]["n_hit"], got[11]["item_ids"], got[12]["n_hit"]) == (2, ["30"], 2)
    assert got[8]["n_words"] == got[9]["n_words"] == got[0]["n_hit"] == 0


def benchmark_by_brute_force(text: str | None, items: list[tuple[str, str | None]]) -> tuple[int, int, list[str]]:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = split(text), set(), set()
    for name, item in items:
        of_item = split(item)
        size = min(10, len(of_item))
        windows = {tuple(of_item[k : k + size]) for k in range(len(of_item) - size + 1)} if size else set()
        for k in range(len(own) - size + 1):
            if tuple(own[k : k + size]) in windows:
                hit.update(range(k, k + size))
                found.add(name)
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block", [1 << 20, 60])
def test_benchmark_passages_are_found_as_by_brute_force(spark, documents, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)  # the smaller one takes a pass for about every item
    draw, items = random.Random(11), []
    for k in range(12):
        source = draw.choice([t for t in texts() if t and len(t.split()) > 20]).split()
        at = draw.randrange(len(source) - 15)
        items.append((f"i{k}", " ".join(source[at : at + draw.choice([1, 2, 5, 9, 10, 15])])))
    items += [("none", None), ("blank", " .,"), ("twice", items[0][1]), ("tail", "no such words " + items[1][1])]
    found = benchmark_hits(documents, spark.createDataFrame(items, "item_id string, text string"))
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(r["item_ids"])) for r in found.collect()}
    assert got == {k: benchmark_by_brute_force(t, items) for k, t in enumerate(texts())}


def test_clusters_need_a_shared_checkpoint_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_lines_that_a_host_repeats_are_removed(spark):
    own = lambda k: f"w{k}a w{k}b w{k}c w{k}d w{k}e w{k}f"
    spread = "all about our shop number 5 and its many offers today here now"
    rows = [(k, f"{own(k)}\n{spread}", "h") for k in range(20)] + [(20, f"{own(20)} {own(21)}", "h"), (21, None, None)]
    got = {r["doc_id"]: r for r in line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0]["n_line_words"] == 13 and not got[0]["kept"] and not got[0]["base_failed"]
    assert got[20]["kept"] and got[21]["base_failed"] and not got[21]["kept"]


def test_common_lines_of_large_hosts_are_removed_and_other_columns_stay(spark):
    own = lambda k: " ".join(f"{chr(97 + k // 20)}{chr(97 + k % 20)}{c}" for c in "abcdefghijkl")  # digits don't tell lines apart
    notice = "please read the notes on our new site before you write to us today thanks"
    rows = [(k, f"{own(k)}\n{notice}" if k < 30 else f"{own(k)}\nthanks all", "h", "mine", k) for k in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, content string, lines long")
    got = {r["doc_id"]: r for r in line_rules(frame, max_share=0.9, max_documents=20).collect()}
    assert [(got[k]["n_line_words"], got[k]["kept"]) for k in (0, 30)] == [(15, False), (0, True)]
    assert (got[7]["content"], got[7]["lines"]) == ("mine", 7)


def test_mix_meets_its_targets(spark):
    rows = [(k, "w " * (1 + k % 7), "abc"[k % 3]) for k in range(3000)] + [(3000, None, None), (3001, "x y", None)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    by = got.groupby(got["source"].fillna("~")).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by["target"].sum() == pytest.approx(by["size"].sum())
    assert by.loc["~", "target"] == pytest.approx(3 * 2)
    assert (abs(by["taken"] - by["target"]) <= 7).all() and (got["taken"] <= 3 * got["size"]).all()


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (mix_sources, near_copy_components, remove_repeated_passages, line_rules, identify_languages, one_of_each_group):
        assert operator(empty).count() == 0
    assert site_quality(empty, None).count() == score_toxicity(empty, None).count() == 0
    assert benchmark_hits(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert link_quotations(spark.createDataFrame([], "conv_id long, turn long, text string")).count() == 0


def test_declared_language_and_text_agree(spark):
    draw = random.Random(2)
    say = lambda letters: " ".join("".join(draw.choices(letters, k=4)) for _ in range(30))
    rows = [(k, say("abcd" if k % 2 else "wxyz"), "ab" if k % 2 else "wx", f"h{k % 3}.org") for k in range(60)]
    rows += [(60, say("abcd"), None, None), (61, say("wxyz"), "ab", "h0.org"), (62, "123 !", "ab", None), (63, None, None, None)]
    got = {r["doc_id"]: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [got[k]["language"] for k in (0, 1, 60, 61, 62, 63)] == ["wx", "ab", "ab", "wx", None, None]
    assert got[60]["accepted"] and not got[62]["accepted"]


def test_rare_languages_are_told_apart_and_others_unknown(spark):
    draw = random.Random(9)
    say = lambda letters, n: " ".join("".join(draw.choices(letters, k=4)) for _ in range(n))
    rows = [(k, say("abcd" if k % 2 else "wxyz", 40), "ab" if k % 2 else "wx", "h") for k in range(3000)]
    rows += [(3000 + k, say("mnop", 200), "mn", "h") for k in range(3)]  # 0.1 % of the documents
    rows += [(3003, say("mnop", 40), None, "h"), (3004, say("qrst", 40), None, "h"), (3005, say("efgh", 40), "ef", "h")]
    got = {r["doc_id"]: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [(got[k]["language"], got[k]["accepted"]) for k in (0, 1, 3000, 3002, 3003)] == [("wx", True), ("ab", True), *[("mn", True)] * 3]
    assert [(got[k]["language"], got[k]["accepted"]) for k in (3004, 3005)] == [(None, False)] * 2


def test_sites_without_a_model_lean_on_nothing(documents):
    got = {r["doc_id"]: r for r in site_quality(documents, None).collect()}
    assert got[0]["probability"] == pytest.approx(0.5) and not got[8]["kept"]


def test_toxicity_is_learned(spark):
    draw = random.Random(3)
    text = lambda bad: " ".join("badword" if bad and k % 25 == 3 else "".join(draw.choices("abcdefgh", k=5)) for k in range(100))
    sample = pd.DataFrame({"doc_id": range(120), "text": [text(k % 3 == 0) for k in range(120)], "label": [int(k % 3 == 0) for k in range(120)], "weight": 1.0})
    model = train_toxicity(sample)
    fresh = model.scores(pa.array([text(True), text(False), None, ""]))
    assert fresh[0] > 0.5 > fresh[1] and (0 <= fresh).all() and (fresh <= 1).all()
    assert train_toxicity(sample[sample["label"] == 0]) is None
    assert score_toxicity(spark.createDataFrame([(1, "x")], "doc_id long, text string"), None).first()["score"] == 0


def test_network_gradients_match_differences():
    network, draw = Network(2), np.random.default_rng(1)
    x, held = _gather(draw.normal(size=(2, 60)).astype(np.float32), np.array([0, 10, 40]), np.array([48, 48, 20]))
    y, weight = np.array([1.0, 0, 1]), np.ones(3)
    loss = lambda: float(np.mean(np.logaddexp(0, network.logits(x, held)) - y * network.logits(x, held)))
    grad = network.gradients(x, held, y, weight)
    for name, at in (("w", (0, 3, 1)), ("u", (1, 20, 2)), ("attend", (4,)), ("out", (2,))):
        value = getattr(network, name)
        old = value[at]
        value[at] = old + 1e-2
        up = loss()
        value[at] = old - 1e-2
        down = loss()
        value[at] = old
        assert grad[name][at] == pytest.approx((up - down) / 2e-2, abs=2e-3)


def test_suffixes_are_sorted():
    draw = np.random.default_rng(4)
    text = draw.integers(97, 99, 4000).astype(np.uint8)
    text[1000:1400] = text[:400]
    text[1045] = 120
    starts = np.arange(0, 3900)
    order, new = sort_suffixes(text, starts, 50)
    strings = [text[s : s + 50].tobytes() for s in starts[order]]
    assert strings == sorted(strings)
    assert [k for k in range(1, len(strings)) if strings[k] != strings[k - 1]] == list(np.flatnonzero(new)[1:])


def test_blind_trie_orders_and_groups():
    draw, trie = random.Random(6), BlindTrie(6)
    strings = ["".join(draw.choices("ab", k=6)).encode() for _ in range(200)]
    for k, s in enumerate(strings):
        trie.insert(s, k)
    assert [strings[g[0]] for g in trie.groups()] == sorted(set(strings))
    assert all(len({strings[k] for k in g}) == 1 for g in trie.groups())


def test_cut_is_minimal():
    draw = random.Random(7)
    for _ in range(40):
        costs = [draw.randint(-9, 9) for _ in range(7)]
        edges = [(*draw.sample(range(7), 2), draw.randint(0, 6)) for _ in range(9)]
        price = lambda inside, costs=costs, edges=edges: sum(abs(c) for c, i in zip(costs, inside, strict=True) if (c > 0) != i and c) + sum(w for a, b, w in edges if inside[a] != inside[b])
        assert price(minimum_cut(costs, edges)) == min(price([bool(m >> k & 1) for k in range(7)]) for m in range(128))


def test_main_text_of_a_page():
    page = """<body><nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies on this site. Accept them.</div>
    <article><h1>A &amp; B</h1><p>First   long<br>paragraph of the story.<div class=ad>Buy this now, it is cheap.</div><p>End.</article>
    <div id="comments"><p>I liked reading this long story very much.</div><script>"<p>no</p>"</script><footer>Imprint</footer>"""
    assert main_text(page) == "A & B\nFirst long paragraph of the story.\nEnd."
    assert main_text(None) == main_text("") == ""


@pytest.mark.parametrize(
    "page",
    [
        '<body class="single-post has-sidebar"><article>{}</article></body>',
        '<div class="content-sidebar-wrap"><main>{}</main><aside>See our shop.</aside></div>',
        '<article class="post category-legal">{}</article>',
        "<html><head><title>Shop</title><meta charset=utf-8><body><article>{}</article>",
        "<article><svg-icon></svg-icon><svg viewBox='0 0 1 1' /><svg><text>no</text></svg>{}</article>",
        "<article title=don't>{}</article><div class='comments'><article class=comment><p>I liked this story very much, thanks.</p></article></div>",
    ],
)
def test_articles_of_common_pages_are_kept(page):
    story = "<p title=don't>The first long sentence of a story.</p><p>Here <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds, says the author.</p>"
    assert main_text(page.replace("{}", story)) == "The first long sentence of a story.\nHere x=1 holds, says the author."


def test_long_pages_take_time_in_proportion():
    page = "<article>" + "<p>One more sentence of a very long story.</p>" * 20_000
    start = time.monotonic()
    assert main_text(page).count("\n") == 19_999
    assert time.monotonic() - start < 20


def test_quotes_become_links(spark):
    rows = [
        (1, 0, "Shall we meet? Monday is fine."),
        (1, 1, "Ann wrote:\n> Shall we\n> meet? Monday is fine.\nYes."),
        (1, 2, ">> Shall we meet?\n> Yes.\nGood."),
        (1, 3, "A new subject."),
        (1, None, None),
    ]  # invented messages
    got = {r["turn"]: r for r in link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()}
    assert [(got[k]["text"], got[k]["reply_to"], got[k]["thread"]) for k in (1, 2, 3)] == [("Yes.", 0, 0), ("Good.", 1, 0), ("A new subject.", None, 3)]
    assert got[2]["n_linked"] == 2 and got[None]["text"] == ""


def test_quotes_belong_to_the_message_that_they_fit_best(spark, monkeypatch):
    monkeypatch.setattr(quotations, "PLACES", 2)
    rows = [
        (1, 0, "The hall is free. We start at nine. Bring a chair."),
        (1, 1, "The hall is free. We start at nine."),
        (1, 2, "> The hall is free. We start at nine.\nGood."),
        (1, 3, "> The hall is free. We start at nine. Bring a chair.\nTwo chairs?"),
        (1, 4, "> We start at nine. Bring a chair.\nI have none."),
        (1, 5, "Good."),
        (1, 9, "> Good.\nFine."),
        (2, 1, "> Good.\nAnother talk."),
        (1, 9, "> Good.\nFine."),
    ]  # invented messages
    got = link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()
    replies = {(r["conv_id"], r["turn"]): (r["reply_to"], r["n_quoted"], r["n_linked"]) for r in got}
    assert len(got) == len(rows)
    assert [replies[1, k] for k in (2, 3, 4, 9)] == [(1, 2, 2), (0, 3, 3), (0, 2, 2), (5, 1, 1)]
    assert replies[2, 1] == (None, 1, 0)
