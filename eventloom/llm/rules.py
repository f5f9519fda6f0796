"""Quality rules: one threshold table over length, symbol, stop-word and line ratios."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.common import WORD, documents, let, once, spaced, words_of

WINDOW = 5
SYMBOLS = "[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the of and to in is it that for on with as was are be this by or an at from "
              "der die das und ist von mit den nicht ein eine zu im auf für sich des dem "
              "le la les de des et un une est en que qui dans pour pas sur au du par "
              "el los las y del se no una con por su para lo").split()
SPELLINGS = [form for w in STOP_WORDS for form in (w, w.capitalize())]


class Rule(NamedTuple):
    """A document passes when ``low <= ratio <= high``."""

    ratio: str
    low: float
    high: float


RULES = (
    Rule("word_length", 1.5, 20.0),       # mean code points of a word
    Rule("symbols_per_word", 0.0, 0.1),
    Rule("stop_words", 0.02, 1.0),        # share of words, with one more than there are, as a short text may have none
    Rule("repeated_lines", 0.0, 0.3),     # share of lines with a word
    Rule("repeated_words", 0.0, 0.2),     # share of words in repeated five-word windows
)


def repeated_words(words: Column) -> Column:
    """Words that lie in a five-word window found twice or more, its first occurrence included."""
    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - (WINDOW - 1), F.lit(0))),
                           lambda first, i: F.xxhash64(first, *[F.get(w, i + k) for k in range(1, WINDOW)]))

    def covered(places: Column) -> Column:
        # Each repeated window adds the words that the next one does not cover.
        return F.aggregate(places, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
                           lambda a, p: F.struct((a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"),
                                                 p.alias("last")), lambda a: a["n"])

    def repeated(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda o: covered(F.sort_array(F.transform(F.filter(
            F.transform(o, lambda x, k: F.struct(x["i"].alias("i"), (
                F.coalesce(F.get(o, k - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(o, k + 1)["h"] == x["h"], F.lit(False))).alias("twice"))),
            lambda x: x["twice"]), lambda x: x["i"]))))

    return let(words, lambda w: let(windows(w), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), repeated(hashes)).otherwise(0).cast("long")))


def measures(text: Column) -> dict[str, Column]:
    """Counts of one text; a null text has none of anything."""
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD))
    counted = let(words_of(body), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.replace(spaced(body), F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        F.size(F.filter(w, lambda x: x.isin(SPELLINGS))).cast("long").alias("n_stop_words"),
        repeated_words(w).alias("n_repeat_words")))
    return {
        "w": counted,
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "lines": let(lines, lambda ls: F.struct(F.size(ls).cast("long").alias("n"),
                                                (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("dup"))),
    }


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one condition over the columns that ``apply_rules`` makes."""
    passed = F.lit(True)
    for rule in rules:
        passed = passed & F.col(rule.ratio).between(rule.low, rule.high)
    return passed


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add counts, ratios and ``passed`` to every document, in one projection without user functions.

    Texts without words have ratios of 0 and so fail the rule on word length. No
    row is dropped; repeated rows get the same result. Columns of ``docs`` with the names of
    the new ones are replaced.
    """
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "passed", *[rule.ratio for rule in RULES])
    measured = once(docs, {f"_measured_{k}": c for k, c in measures(F.col(text)).items()})
    words, lines = F.greatest(F.col("_measured_w.n_words"), F.lit(1)), F.greatest(F.col("_measured_lines.n"), F.lit(1))
    ratios = measured.select(
        *docs.columns, "_measured_w.n_words", "_measured_w.word_chars", F.col("_measured_n_symbols").alias("n_symbols"),
        F.col("_measured_lines.dup").alias("n_dup_lines"), "_measured_w.n_repeat_words",
        (F.col("_measured_w.word_chars") / words).alias("word_length"), (F.col("_measured_n_symbols") / words).alias("symbols_per_word"),
        F.least((F.col("_measured_w.n_stop_words") + 1) / words, F.lit(1.0)).alias("stop_words"),
        (F.col("_measured_lines.dup") / lines).alias("repeated_lines"), (F.col("_measured_w.n_repeat_words") / words).alias("repeated_words"))
    return ratios.withColumn("passed", passes(rules))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    ruled = apply_rules(documents(spark, folder).select("doc_id", "text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return ruled.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"),
                        "word_length", "symbols_per_word", "stop_words", "repeated_lines")
