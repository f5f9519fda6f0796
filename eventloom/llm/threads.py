"""Conversations rebuilt from messages that quote each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.llm.common import materialise, once

QUOTE = r"^(?:\s?>)+"
# Shorter passages, such as greetings, say too little on their own about where they come from.
MIN_PASSAGE = 12


def quote_level(line: Column) -> Column:
    """How many quote signs stand before a line: ``> > text`` has level 2."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), r"\s", ""))


def normalised(line: Column) -> Column:
    """A line without quote signs, case, punctuation and spacing, so that re-wrapped quotes still match."""
    return F.regexp_replace(F.lower(F.regexp_replace(line, QUOTE, "")), r"[^\p{L}\p{N}]+", "")


def parse_lines(messages: DataFrame) -> DataFrame:
    """Add ``lines`` (level, text, normalised text) and ``own_text``, the message without quotes."""
    split = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    lines = F.transform(split, lambda x: F.struct(quote_level(x).alias("level"), x.alias("raw"), normalised(x).alias("norm")))
    own = F.trim(F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["raw"]), "\n"))
    return once(messages, {"lines": lines}).withColumn("own_text", own)


def passages(parsed: DataFrame) -> DataFrame:
    """``(message_id, sent_at, level, hash, size, paired, sure)`` of the passages that can identify a message.

    These are every line of some length, all text of a level and, ``paired``, passages with the quote that they
    answer: the first line below a deeper quote with that quote's last line, and all text
    of a level with all text one level deeper, which is empty in a message without quotes.
    A message's own text with its first-level quote is, in a reply that quotes both, the
    first level with the second. Short text counts with the quote that it answers; alone
    it is not ``sure``, and identifies a message only if no other wrote the same.
    """
    def passage(level: Column, key: Column, text: Column, paired: bool, sure: Column) -> Column:
        return F.struct(level.cast("int").alias("level"), F.md5(key).alias("hash"), F.length(text).alias("size"),
                        F.lit(paired).alias("paired"), sure.alias("sure"))

    def pair(level: Column, text: Column, quote: Column) -> Column:
        return passage(level, F.concat_ws("|", text, quote), text, True, F.lit(True))

    def block(level: int) -> Column:
        return F.array_join(F.transform(F.filter("said", lambda x: x["level"] == level), lambda x: x["norm"]), "/")

    said = once(parsed.select("message_id", "sent_at", "lines"), {"said": F.filter("lines", lambda x: x["norm"] != "")})
    blocks = once(said, {f"block{level}": block(level) for level in range(3)})
    lines = F.transform(F.filter("said", lambda x: F.length(x["norm"]) >= MIN_PASSAGE),
                        lambda x: passage(x["level"], x["norm"], x["norm"], False, F.lit(True)))
    answers = F.filter(F.zip_with("said", F.slice("said", 2, F.greatest(F.size("said"), F.lit(1))), lambda quote, x: F.when(
        quote["level"] == x["level"] + 1, pair(x["level"], x["norm"], quote["norm"]))),
        lambda x: x.isNotNull())
    whole = []
    for level in range(2):
        text, quote = F.col(f"block{level}"), F.col(f"block{level + 1}")
        long = F.length(text) >= MIN_PASSAGE
        whole += [F.when(text != "", passage(F.lit(level), F.concat(F.lit("//"), text), text, False, long)),
                  F.when(long | (quote != ""), pair(F.lit(level), text, F.concat(F.lit("|"), quote)))]
    whole = F.filter(F.array(*whole), lambda x: x.isNotNull())
    return blocks.select("message_id", "sent_at", F.inline(F.concat(lines, answers, whole)))


def link_replies(parsed: DataFrame) -> DataFrame:
    """``(message_id, parent_id)``: each reply with the message that its first-level quote comes from.

    A passage belongs to the earliest message that wrote it, so a passage that thousands
    share still gives one link. Among a reply's passages the one written by the fewest
    messages decides, then one paired with the quote it answers, then the longest: text
    that several messages wrote leads to the one that wrote it below the same quote.
    A message never replies to a later one, nor to itself; where rows share an id, the
    earliest of them dates the message, so replies never run in a circle.
    """
    found = materialise(passages(parsed))
    written = found.where("level = 0").groupBy("hash").agg(
        F.min(F.struct("sent_at", "message_id")).alias("origin"), F.count(F.lit(1)).alias("writers"),
        (F.min("message_id") == F.max("message_id")).alias("only"))
    quoted = found.where("level = 1").select("message_id", "sent_at", "hash", "size", "paired", "sure")
    dated = found.groupBy("message_id").agg(F.min("sent_at").alias("since"))
    hits = (quoted.join(written, "hash").where((F.struct("sent_at", "message_id") > F.col("origin")) & (F.col("sure") | F.col("only")))
            .join(dated, "message_id").join(dated.select(F.col("message_id").alias("_parent"), F.col("since").alias("_since")),
                                            F.col("_parent") == F.col("origin.message_id"))
            .where(F.struct("since", "message_id") > F.struct("_since", "_parent")))
    return hits.groupBy("message_id").agg(
        F.min_by("origin.message_id", F.struct("writers", ~F.col("paired"), -F.col("size"), "hash")).alias("parent_id"))


def thread_positions(ids: DataFrame, replies: DataFrame) -> DataFrame:
    """``(message_id, parent_id, thread_id, turn)``: first message of the thread and replies since it.

    Every round doubles the distance that a message has looked back, so a thread of n
    replies takes about log2(n) rounds, and no thread is gathered in one task. Messages that
    have reached their thread's first one are settled and only looked up from then on.
    """
    start = materialise(ids.join(replies, "message_id", "left").select(
        "message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("up"),
        F.when(F.col("parent_id").isNull(), 0).otherwise(1).cast("long").alias("turn")))
    first, settled, climbing = start.where("turn = 0"), start.limit(0), start.where("turn > 0")
    while climbing.limit(1).count():
        above = settled.unionByName(climbing).select(F.col("message_id").alias("up"), F.col("up").alias("_up"), F.col("turn").alias("_turn"))
        stepped = materialise(climbing.join(above, "up", "left").select(
            "message_id", "parent_id", F.coalesce("_up", "up").alias("up"),
            (F.col("turn") + F.coalesce("_turn", F.lit(0))).alias("turn"), F.col("_up").isNull().alias("there")))
        settled = settled.unionByName(stepped.where("there").drop("there"))
        climbing = stepped.where("not there").drop("there")
    return first.unionByName(settled).select("message_id", "parent_id", F.col("up").alias("thread_id"), "turn")


def build_conversations(messages: DataFrame) -> DataFrame:
    """Messages ``(message_id, sent_at, text)`` as conversations in reply order, without their quotes.

    Adds ``thread_id`` (its first message), ``turn`` (replies since that one), ``parent_id``
    and ``own_text``; ordered by thread, turn and time they read as conversations. Messages
    that quote nothing known begin a thread; null texts count as empty. Rows with a null
    id are kept as threads of their own with a null ``thread_id``. Repeated rows stay. Other
    columns stay too, but for those with the names of the new ones, which are replaced.
    """
    messages = messages.drop("lines", "own_text", "thread_id", "turn", "parent_id")
    parsed = parse_lines(messages)
    ids = messages.select("message_id").where("message_id is not null").distinct()
    placed = thread_positions(ids, link_replies(parsed.where("message_id is not null")))
    return (parsed.drop("lines").join(placed, "message_id", "left")
            .withColumn("turn", F.coalesce("turn", F.lit(0).cast("long"))))
