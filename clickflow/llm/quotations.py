"""Conversations without quotes: quoted passages are linked to the messages that they come from."""

from __future__ import annotations

import re
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.frames import durable, with_arrow_columns

MARKS = re.compile(r"[ \t]*((?:>[ \t]?)+)")

#: The line that mail programs put before a quote.
ATTRIBUTION = re.compile(r"^.{0,200}\b(?:wrote|writes|schrieb|a écrit|escribió)\b[^\n]{0,80}:\s*$", re.I)
SENTENCE = re.compile(r"(?<=[.!?…])\s+")
NOT_WORD = re.compile(r"[\W_]+")

#: Kinds of keys: one sentence, two adjacent ones, all of a message.
SENTENCE_KEY, PAIR_KEY, MESSAGE_KEY = 1, 2, 3

#: Places of a conversation that are searched together for the origin of a sentence.
PLACES = 4096

KEYS = "array<struct<level:int,kind:int,hash:long,chars:long>>"


def quote_levels(text: str) -> list[tuple[int, str]]:
    """Runs of lines of one quote level, from the first to the last, without their marks. Level 0 is the author's own."""
    runs: list[tuple[int, list[str]]] = []
    for line in text.split("\n"):
        marks = MARKS.match(line)
        level = marks[1].count(">") if marks else 0
        line = line[marks.end() :] if marks else line
        if not runs or runs[-1][0] != level:
            runs.append((level, []))
        runs[-1][1].append(line)
    for (_, lines), (above, _) in zip(runs, runs[1:], strict=False):
        while above and lines and (not lines[-1].strip() or ATTRIBUTION.match(lines[-1])):
            lines.pop()
    return [(level, "\n".join(lines).strip("\n")) for level, lines in runs]


def passages(text: str) -> list[str]:
    """The sentences of a text in lower case without punctuation, so that wrapped lines and marks don't matter."""
    found = (NOT_WORD.sub(" ", s).strip().lower() for s in SENTENCE.split(" ".join(text.split())))
    return [s for s in found if s]


def quote_keys(runs: list[tuple[int, str]], level: int) -> list[dict[str, int]]:
    """Hashes of the sentences of one quote level, of adjacent pairs of them, and of all of them together."""
    found, whole = [], []

    def add(kind: int, *sentences: str) -> None:
        digest = blake2b("\n".join([str(kind), *sentences]).encode(errors="replace"), digest_size=8).digest()
        found.append({"level": level, "kind": kind, "hash": int.from_bytes(digest, "little", signed=True), "chars": sum(map(len, sentences))})

    for text in (t for at, t in runs if at == level):
        own = passages(text)
        whole += own
        for sentence in own:
            add(SENTENCE_KEY, sentence)
        for pair in zip(own, own[1:], strict=False):
            add(PAIR_KEY, *pair)
    if whole:
        add(MESSAGE_KEY, *whole)
    return found


def _parsed(batch: pa.RecordBatch) -> list[pa.Array]:
    own, keys = [], []
    for value in batch["text"]:
        runs = quote_levels(value.as_py() or "")
        own.append("\n".join(t for level, t in runs if not level and t.strip()).strip())
        keys.append([k for level in sorted({at for at, _ in runs}) for k in quote_keys(runs, level)])
    kind = pa.struct([("level", pa.int32()), ("kind", pa.int32()), ("hash", pa.int64()), ("chars", pa.int64())])
    return [pa.array(own, pa.string()), pa.array(keys, pa.list_(kind))]


def latest_origins(keys: DataFrame) -> DataFrame:
    """The keys of quotes with __origin, the latest earlier place of the conversation that has the key in its own words.

    Places are searched in ranges, and what a range hands on to later ones is one row, so a sentence that a long
    conversation repeats doesn't meet in one task.
    """
    place = F.when(F.col("level") == 0, F.col("__at"))
    ranged = keys.withColumns({"__own": place, "__range": F.floor(F.col("__at").cast("double") / PLACES)})
    group = ["__conv", "hash", "__range"]
    earlier = Window.partitionBy(*group).orderBy("__at", F.desc("level")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = Window.partitionBy("__conv", "hash").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(*group).agg(F.max("__own").alias("__last")).select(*group, F.max("__last").over(ranges).alias("__before"))
    found = ranged.withColumn("__here", F.max("__own").over(earlier)).where("level > 0").join(before, group)
    return found.withColumn("__origin", F.coalesce("__here", "__before")).drop("__own", "__range", "__here", "__before")


def link_quotations(messages: DataFrame, conversation: str = "conv_id", place: str = "turn") -> DataFrame:
    """Replace quotes in messages by links to the messages they quote.

    Lines that begin with > are quotes, nested as deep as they have marks. Each quoted sentence is hashed without
    case, punctuation and line breaks, and belongs to the latest earlier message of the conversation that has it in
    its own words; so do pairs of adjacent sentences. A message replies to the one whose own words are its whole
    outermost quote, or else to the one from which most of that quote comes (the later one if equal).
    thread is the place of the message at which its chain of replies begins; a conversation sorted by thread and
    place has each reply after what it answers.

    The text keeps only the author's own words. Adds reply_to, thread, n_quoted (quoted sentences) and n_linked
    (those whose origin is known); columns with these names are replaced. Messages at the same place share
    their links. A message without a place is never linked, and is a thread without a number.
    """
    parsed = durable(with_arrow_columns(messages, _parsed, f"__own string, __keys {KEYS}"))
    key = [F.col(conversation).alias("__conv"), F.col(place).alias("__at")]
    placed = parsed.where(F.col(place).isNotNull() & F.col(conversation).isNotNull())
    keys = placed.select(*key, F.explode("__keys").alias("__key")).groupBy("__conv", "__at", "__key").agg(F.count("*").alias("__times"))
    linked = durable(latest_origins(keys.select("__conv", "__at", "__key.*", "__times")).where("__origin IS NOT NULL"))
    fits = F.struct(F.max(F.col("kind") == MESSAGE_KEY).alias("whole"), F.sum(F.col("chars") * F.col("__times")).alias("chars"))
    shares = linked.where("level = 1").groupBy("__conv", "__at", "__origin").agg(fits.alias("__fits"))
    replies = shares.groupBy("__conv", "__at").agg(F.max_by("__origin", F.struct("__fits", "__origin")).alias("reply_to"))

    # Each round doubles the number of replies that a link skips, until all links end at the start of a thread.
    jumps = durable(replies.withColumn("thread", F.col("reply_to")))
    while True:
        next_ = jumps.select("__conv", F.col("__at").alias("thread"), F.col("thread").alias("__further"))
        further = durable(jumps.join(next_, ["__conv", "thread"], "left"))
        jumps = further.select("__conv", "__at", "reply_to", F.coalesce("__further", "thread").alias("thread"))
        if further.where("__further is not null").isEmpty():
            break
    counts = linked.where(F.col("kind") == SENTENCE_KEY).groupBy("__conv", "__at").agg(F.sum("__times").alias("n_linked"))
    copies = placed.groupBy(*key).agg(F.count("*").alias("__copies"))
    found = jumps.join(counts, ["__conv", "__at"], "full").join(copies, ["__conv", "__at"])
    added = ["reply_to", "thread", "n_quoted", "n_linked"]
    rest = [F.col("__own").alias("text") if c == "text" else F.col(f"`{c}`") for c in messages.columns if c not in added]
    joined = parsed.drop(*added).join(found, (F.col(conversation) == F.col("__conv")) & (F.col(place) == F.col("__at")), "left")
    return joined.select(
        *rest,
        "reply_to",
        F.coalesce("thread", F.col(place)).alias("thread"),
        F.size(F.filter("__keys", lambda k: (k["level"] > 0) & (k["kind"] == SENTENCE_KEY))).cast("long").alias("n_quoted"),
        F.coalesce((F.col("n_linked") / F.col("__copies")).cast("long"), F.lit(0)).alias("n_linked"),
    )
