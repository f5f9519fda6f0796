"""Credentials in documents: fixed formats, and random-looking strings found by character models."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.common import (count_kind, documents, find_spans, hashed_sample, let, no_spans, once,
                                  outside, spans_text)

ASSIGNMENT = (r"""(?=[pstaPSTA])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
# The end of a keyword and the sign after it, which every assignment has.
ASSIGNMENT_SIGN = r"""[dntyDNTY]["']?\x20*[:=]"""
# Runs are taken whole, so a lower bound in the pattern equals dropping short runs afterwards.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_KEY = r"[0-9a-f]{24,}"
# A whole run of the characters that keys are written in.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
MIN_VALUE = 6
ASCII = 128


def fixed_formats(text: Column) -> Column:
    """Spans of assigned values, access keys and long hexadecimal strings."""
    assigned = find_spans(text, ASSIGNMENT, "assign", 0,
                          lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 2)) >= MIN_VALUE, ASSIGNMENT_SIGN)
    return F.concat(assigned, find_spans(text, ACCESS_KEY, "access", 1), find_spans(text, HEX_KEY, "hex", 2))


def labelled_strings(docs: DataFrame, rows: int = 1000, seed: int = 7) -> DataFrame:
    """Labelled strings ``(value, random)`` to train on, made from about ``rows`` documents.

    Ordinary: identifiers, paths, dated names and ruled lines joined from neighbouring words of the documents.
    Random: digests of the documents' ids in hexadecimal, base 64 and capitals, equally many characters of each.
    """
    sample = hashed_sample(docs.select("doc_id", F.col("text")), rows, seed)
    words = F.regexp_extract_all("text", F.lit("[A-Za-z]{2,}"), F.lit(0))

    def named(word: Column, after: Column, i: Column) -> Column:
        low, day = F.lower(word), F.concat_ws("-", (1990 + i % 45).cast("string"), F.lpad((i % 12 + 1).cast("string"), 2, "0"),
                                              F.lpad((i % 28 + 1).cast("string"), 2, "0"))
        return F.array(F.concat_ws("_", word, after), F.concat(low, F.initcap(after), F.initcap(word)), F.concat_ws("/", low, after, low),
                       F.concat_ws("-", low, after, day), F.concat_ws("/", after, F.replace(day, F.lit("-"), F.lit("/"))),
                       F.upper(F.concat_ws("_", after, word)), F.concat(after, (i % 20).cast("string")),
                       F.concat(low, *[F.repeat(F.lit(line), F.lit(10)) for line in "-=_"]))

    ordinary = sample.select(F.explode(F.flatten(let(words, lambda ws: F.transform(ws, lambda w, i: named(
        w, F.coalesce(F.get(ws, i + 1), w), i))))).alias("value"), F.lit(False).alias("random"))
    digests = F.transform(F.sequence(F.lit(1), F.lit(20)),
                          lambda i: F.sha2(F.concat_ws(":", i, F.col("doc_id").cast("string")), 256))
    encoded = F.transform(digests, lambda d: F.rtrim(F.base64(F.unhex(d)), F.lit("=")))
    random = (sample.select(F.transform(digests, lambda d: F.left(d, F.lit(43))).alias("hex"), encoded.alias("b64"))
              .select(F.explode(F.concat("hex", "b64", F.transform("b64", F.upper))).alias("value"),
                      F.lit(True).alias("random")))
    return ordinary.unionByName(random)


def train_ratios(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of ASCII characters, random against ordinary strings.

    Both models are first-order Markov chains with add-half smoothing over the
    printable characters. The pair (a, b) has index ``128 * a + b``. Strings
    without a pair of characters, and null ones, add nothing.
    """
    followed = let(F.transform(F.split("value", ""), F.ascii),
                   lambda c: F.transform(c, lambda a, i: a * ASCII + F.get(c, i + 1)))
    pairs = (labelled.select("random", F.explode(followed).alias("pair"))
             .where("pair is not null").groupBy("random", "pair").count())
    counts = {(r["random"], r["pair"]): r["count"] for r in pairs.where(F.col("pair") < ASCII * ASCII).collect()}
    table = [0.0] * (ASCII * ASCII)
    for a in range(33, 127):
        totals = {label: sum(counts.get((label, a * ASCII + b), 0) for b in range(33, 127)) for label in (True, False)}
        for b in range(33, 127):
            chance = {label: (counts.get((label, a * ASCII + b), 0) + 0.5) / (totals[label] + 47) for label in (True, False)}
            table[a * ASCII + b] = round(math.log(chance[True] / chance[False]), 3)
    return table


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio over the character pairs of an ASCII string; above 0 is likelier random."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    return let(F.transform(F.split(value, ""), F.ascii), lambda c: F.aggregate(
        F.sequence(F.lit(1), F.size(c) - 1), F.lit(0.0),
        lambda total, i: total + F.coalesce(F.get(table, F.get(c, i - 1) * ASCII + F.get(c, i)), F.lit(0.0)))
        / (F.size(c) - 1))


def find_secrets(docs: DataFrame, ratios: list[float], threshold: float = 1.0, text: str = "text") -> DataFrame:
    """Add ``fixed_spans`` and ``random_spans``: where credentials stand in each text.

    Random spans are runs of key characters, digits alone left out, whose mean
    log-likelihood ratio reaches ``threshold`` and which overlap no fixed format. A
    null text counts as empty and has no spans; every row stays, repeated ones too. Columns
    of ``docs`` with the names of the new ones are replaced.
    """
    docs = docs.drop("fixed_spans", "random_spans")
    body = F.coalesce(F.col(text), F.lit(""))
    likely = find_spans(body, CANDIDATE, "random", 3,
                        lambda v: v.rlike("[A-Za-z]") & (randomness(v, ratios) >= threshold))
    found = once(docs, {"fixed_spans": fixed_formats(body), "_random_before": likely})
    free = F.when(F.size("_random_before") > 0, outside(F.col("_random_before"), F.col("fixed_spans"))).otherwise(no_spans())
    return found.withColumn("random_spans", free).drop("_random_before")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of every document: counts and digest of the fixed formats, and all spans."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = find_secrets(docs, train_ratios(labelled_strings(docs)))
    fixed = F.col("fixed_spans")
    return found.select(
        "doc_id", *[count_kind(fixed, k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(spans_text(fixed), 256).alias("base_sha256"),
        spans_text(F.concat(fixed, F.col("random_spans"))).alias("spans"))
