"""Personal data in documents: fixed formats, and identifiers found by the contexts they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.common import (SPAN_TYPE, count_kind, documents, find_spans, in_blocks, let, match_starts, materialise, no_spans,
                                  once, row_key, spans_text)

# A match can start where a run of its characters starts or where the last match ended, so
# every pattern reads a long run once instead of once from each of its characters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

# Tokens that may be identifiers: they hold a digit or an at sign. Groups of digits joined by
# spaces, brackets, dots or hyphens are one token; an IPv4 address is never part of a longer one.
DIGITS = r"(?![0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]))[0-9][0-9().-]*+"
MENTION = (rf"(?<!\S)(?:[+(]*+{DIGITS}\x20++(?:[().-]++\x20++)?+(?=\(?{DIGITS}[,;:!?]*+(?!\S)))*+"
           r"[^\s0-9@]*+[0-9@]\S*+")
CONTEXT_CHARS = 80
ROUNDS = 3
# A pattern is trusted from this share of known identifiers and this many different ones.
CONFIDENT, SUPPORT = 0.9, 5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def fixed_formats(text: Column) -> Column:
    """Spans of email addresses, IPv4 addresses, payment card numbers and international phone numbers."""
    def small(part: Column) -> Column:
        number = F.ltrim(part, F.lit("0"))
        return (F.length(number) < 3) | ((F.length(number) == 3) & (number <= "255"))

    return F.concat(
        find_spans(text, EMAIL, "email", 0, hint="@"),
        find_spans(text, ADDRESS, "ip", 1, lambda m: F.forall(F.split(m, r"\."), small)),
        find_spans(text, CARD, "card", 2, lambda m: (F.length(_digits(m)) <= 19) & F.call_function("luhn_check", _digits(m))),
        find_spans(text, PHONE, "phone", 3, lambda m: F.length(_digits(m)).between(9, 15), r"\+[0-9]"))


def _patterns(before: Column, after: Column) -> Column:
    """Contexts of a mention: two words before it, two after it, and one on either side.

    Words are in lower case with digits as 0. A side without words gives no context.
    """
    def plain(text: Column) -> Column:
        return F.trim(F.regexp_replace(F.lower(F.translate(text, "\n\t\r", "   ")), "[0-9]+", "0"))

    def contexts(left: Column, right: Column) -> Column:
        near, next_ = F.substring_index(left, " ", -1), F.substring_index(right, " ", 1)
        return F.array_compact(F.array(
            F.when(left != "", F.concat(F.substring_index(left, " ", -2), F.lit(" _"))),
            F.when(right != "", F.concat(F.lit("_ "), F.substring_index(right, " ", 2))),
            F.when((left != "") & (right != ""), F.concat(near, F.lit(" _ "), next_))))

    return let(plain(before), lambda left: let(plain(after), lambda right: contexts(left, right)))


def _placed(text: Column) -> Column:
    """array<struct<start, end, value, patterns>> of all mentions; contexts are cut from the text around each, not from the whole."""
    def place(found: Column, gaps: Column) -> Column:
        def joined(*parts: Column) -> Column:
            return F.concat(*[F.coalesce(p, F.lit("")) for p in parts])

        # The last two mentions and the text after each hold at least two words.
        return F.transform(match_starts(gaps, found), lambda start, i: F.struct(
            start.alias("start"), (start + F.length(F.get(found, i))).alias("end"), F.get(found, i).alias("value"),
            _patterns(F.right(joined(F.get(found, i - 2), F.get(gaps, i - 1), F.get(found, i - 1), F.get(gaps, i)), F.lit(CONTEXT_CHARS)),
                      F.left(joined(F.get(gaps, i + 1), F.get(found, i + 1), F.get(gaps, i + 2), F.get(found, i + 2)), F.lit(CONTEXT_CHARS))
                      ).alias("patterns")))

    return let(F.regexp_extract_all(text, F.lit(MENTION), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, let(F.split(text, MENTION, -1), lambda gaps: place(found, gaps))))


def mentions(docs: DataFrame) -> DataFrame:
    """``(key, start, end, token, patterns, kind)``: possible identifiers with their contexts.

    ``kind`` is that of the fixed format a mention belongs to, or null, and ``token`` then
    the whole identifier. Expects the columns ``key, text, fixed_spans``.
    """
    def overlapping(spans: Column, start: Column, end: Column) -> Column:
        return F.filter(spans, lambda s: (s["start"] < end) & (start < s["end"]))

    def with_known(block: Column) -> Column:
        # Only the fixed formats near a block of mentions are compared with each of them.
        near = overlapping(F.col("fixed_spans"), F.get(block, 0)["start"], F.get(block, F.size(block) - 1)["end"])
        return let(near, lambda spans: F.transform(block, lambda m: let(
            F.get(overlapping(spans, m["start"], m["end"]), 0), lambda known: F.struct(
                m["start"].alias("start"), m["end"].alias("end"), F.coalesce(known["value"], m["value"]).alias("token"),
                m["patterns"].alias("patterns"), known["kind"].alias("kind")))))

    placed = once(docs.select("key", "text", "fixed_spans"), {"_placed": _placed(F.col("text"))}).where("_placed is not null")
    return placed.select("key", F.inline(F.flatten(F.transform(in_blocks(F.col("_placed")), with_known))))


def may_identify(token: Column) -> Column:
    return (F.length(_digits(token)) >= 4) | token.contains("@")


def trusted_patterns(found: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``(pattern, kind, confidence)`` of the contexts that surround identifiers of one kind.

    Identifiers in fixed formats start with full belief. In each round a pattern's confidence is
    the belief in its instances over their number and one more, and it needs ``SUPPORT`` different ones. The
    tokens of trusted patterns are then believed as much as the best of these and count
    in the next round, so they lead to patterns that no fixed format has.
    """
    edges = materialise(found.select(F.explode("patterns").alias("pattern"), "token", "kind").groupBy("pattern", "token").agg(
        F.max("kind").alias("kind"), F.count(F.lit(1)).alias("n")))
    totals = edges.groupBy("pattern").agg(F.sum("n").alias("total"))
    seeds = edges.where("kind is not null").select("token", "kind", F.lit(1.0).alias("belief")).distinct()
    unknown = edges.where(F.col("kind").isNull() & may_identify(F.col("token"))).drop("kind")
    believed = seeds
    for left in reversed(range(rounds)):
        instances = edges.drop("kind").join(believed, "token").groupBy("pattern", "kind").agg(
            F.sum(F.col("n") * F.col("belief")).alias("mass"), F.count(F.lit(1)).alias("support"))
        trusted = materialise(instances.where(F.col("support") >= SUPPORT).join(totals, "pattern").select(
            "pattern", "kind", (F.col("mass") / (F.col("total") + 1)).alias("confidence")).where(F.col("confidence") >= CONFIDENT))
        if left:
            more = unknown.join(trusted, "pattern").groupBy("token", "kind").agg(F.max("confidence").alias("belief"))
            believed = seeds.unionByName(more)
    return trusted


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``fixed_spans`` and ``found_spans``: where personal data stands in each text.

    Contexts that nearly always surround identifiers of one kind mark further tokens of
    at least four digits or with an at sign as identifiers of that kind, named
    ``like_<kind>``. A null text counts as empty; every row stays, repeated ones too. Columns
    of ``docs`` with the names of the new ones are replaced.
    """
    docs = docs.drop("fixed_spans", "found_spans")
    body = F.coalesce(F.col("text"), F.lit(""))
    marked = once(docs, {"fixed_spans": fixed_formats(body), "_row_key": row_key(F.col("doc_id"), F.col("text"))})
    found = materialise(mentions(marked.select(F.col("_row_key").alias("key"), "text", "fixed_spans")))
    patterns = trusted_patterns(found)
    # Rows of equal content share a key, so each place is kept once.
    places = (found.where(F.col("kind").isNull() & may_identify(F.col("token")))
              .select("key", "start", "end", "token", F.explode("patterns").alias("pattern")).join(patterns, "pattern")
              .groupBy("key", "start", "end", "token").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("like")))
    span = F.struct("start", F.lit(len(KINDS)).alias("rank"), "end", F.concat(F.lit("like_"), "like").alias("kind"),
                    F.col("token").alias("value"))
    more = materialise(places.groupBy(F.col("key").alias("_row_key")).agg(F.collect_list(span).cast(SPAN_TYPE).alias("found_spans")))
    joined = marked.join(more, "_row_key", "left")
    return joined.select(*docs.columns, "fixed_spans", F.coalesce("found_spans", no_spans()).alias("found_spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span, overlapping ones joined, replaced by its kind in angle brackets.

    Spans are replaced block by block, each in its own stretch of the text.
    """
    def start(at: Column) -> Column:
        return F.struct(F.lit("").alias("done"), at.cast("long").alias("at"))

    def within(piece: Column, base: Column, block: Column) -> Column:
        return F.aggregate(block, start(base), lambda a, s: F.struct(
            F.when(s["start"] >= a["at"], F.concat(
                a["done"], F.substring(piece, (a["at"] - base + 1).cast("int"), (s["start"] - a["at"]).cast("int")),
                F.lit("<"), F.upper(s["kind"]), F.lit(">"))).otherwise(a["done"]).alias("done"),
            F.greatest(a["at"], s["end"]).alias("at")))

    def replaced(a: Column, block: Column) -> Column:
        reach = F.greatest(F.get(block, F.size(block) - 1)["start"] - a["at"], F.lit(0).cast("long"))
        piece = F.substring(text, (a["at"] + 1).cast("int"), reach.cast("int"))
        return let(let(piece, lambda p: within(p, a["at"], block)), lambda b: F.struct(F.concat(a["done"], b["done"]).alias("done"), b["at"].alias("at")))

    pieces = F.aggregate(in_blocks(F.sort_array(spans)), start(F.lit(0)), replaced,
                         lambda a: F.concat(a["done"], F.substring(text, (a["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, pieces).otherwise(text)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of the fixed formats, and all spans."""
    found = find_personal_data(documents(spark, folder).select("doc_id", "text"))
    fixed = F.col("fixed_spans")
    return found.select("doc_id", *[count_kind(fixed, k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(spans_text(fixed), 256).alias("base_sha256"),
                        spans_text(F.concat(fixed, F.col("found_spans"))).alias("spans"))
