"""Helpers shared by the corpus operators: match positions, row keys and shared tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.session import materialise

# Words of a text where only ASCII white space separates them.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), 0)


def spaced(text: Column) -> Column:
    """The text with every ASCII white-space character turned into a space."""
    for char in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(char), F.lit(" "))
    return text


def words_of(text: Column) -> Column:
    """The runs of ``WORD`` characters in order; splits at one fixed character, which needs no pattern matching."""
    return F.array_remove(F.split(spaced(text), " ", -1), "")


def once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` so that each is computed once per row, however often it is used later.

    The optimiser copies plain projected expressions into every place that uses
    them; it never does so with the output of a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def row_key(doc_id: Column, text: Column) -> Column:
    """Key of a row's content: rows that agree in id and text share it, also where the id is null."""
    return F.md5(F.concat(F.coalesce(doc_id.cast("string"), F.lit("-")), F.lit("|"), F.coalesce(text, F.lit(""))))


def _last(values: Column) -> Column:
    return F.coalesce(F.get(values, F.size(values) - 1), F.lit(0).cast("long"))


def _sums(values: Column) -> Column:
    return F.aggregate(values, F.array().cast("array<bigint>"), lambda a, v: F.concat(a, F.array(_last(a) + v)))


def running_sums(values: Column) -> Column:
    """Running totals of an array<bigint>.

    Summed in blocks of about the root of the array's length, so that an array of a
    million entries takes a thousand copies of a thousand entries, not a million of all.
    """
    def blocked(v: Column) -> Column:
        width = F.greatest(F.ceil(F.sqrt(F.size(v))).cast("int"), F.lit(1))
        starts = F.sequence(F.lit(0), F.floor((F.size(v) - 1) / width).cast("int"))
        blocks = F.transform(starts, lambda b: _sums(F.slice(v, b * width + 1, width)))
        return let(blocks, lambda bs: F.flatten(F.zip_with(
            bs, F.slice(F.concat(F.array(F.lit(0).cast("long")), _sums(F.transform(bs, _last))), 1, F.size(bs)),
            lambda block, offset: F.transform(block, lambda x: x + offset))))
    return let(values, lambda v: F.when(F.size(v) == 0, v).otherwise(blocked(v)))


def in_blocks(values: Column) -> Column:
    """The entries of an array in order, in about as many arrays as each of them has entries."""
    return let(values, lambda v: let(F.greatest(F.ceil(F.sqrt(F.size(v))).cast("int"), F.lit(1)), lambda width: F.filter(F.transform(
        F.sequence(F.lit(0), F.floor(F.size(v) / width).cast("int")), lambda b: F.slice(v, b * width + 1, width)), lambda b: F.size(b) > 0)))


def match_starts(gaps: Column, found: Column) -> Column:
    """Code-point positions of the matches ``found``, given the text between them."""
    return running_sums(F.zip_with(
        F.slice(gaps, 1, F.size(found)), F.concat(F.array(F.lit("")), F.slice(found, 1, F.size(found) - 1)),
        lambda gap, before: (F.length(gap) + F.length(before)).cast("long")))


SPAN_TYPE = "array<struct<start:bigint,rank:int,end:bigint,kind:string,value:string>>"


def no_spans() -> Column:
    return F.array().cast(SPAN_TYPE)


def find_spans(text: Column, pattern: str, kind: str, rank: int,
               accept: Callable[[Column], Column] | None = None, hint: str | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` with their code-point positions.

    Matches that ``accept`` refuses are dropped after matching. The pattern must not
    match the empty text. ``rank`` orders kinds that start at the same place.
    ``hint`` is a cheaper pattern that every text with a match also matches.
    """
    def located(found: Column) -> Column:
        return F.zip_with(match_starts(F.split(text, pattern, -1), found), found, lambda start, value: F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(value)).alias("end"),
            F.lit(kind).alias("kind"), value.alias("value")))

    def kept(found: Column) -> Column:
        spans = located(found)
        return F.filter(spans, lambda s: F.coalesce(accept(s["value"]), F.lit(False))) if accept else spans

    spans = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                lambda found: F.when(F.size(found) == 0, no_spans()).otherwise(kept(found).cast(SPAN_TYPE)))
    return F.when(text.rlike(hint), spans).otherwise(no_spans()) if hint else spans


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span in order, comma-joined."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def outside(spans: Column, others: Column) -> Column:
    """The spans that overlap none of ``others``."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def hashed_sample(docs: DataFrame, rows: int, seed: int) -> DataFrame:
    """About ``rows`` rows, the same on each run, spread evenly over the table.

    For fitting models only. Tables of up to ``rows`` rows are taken whole.
    """
    total = docs.count()
    if total <= rows:
        return docs
    cut = int(rows / total * 2**31)
    return docs.where(F.xxhash64(F.lit(seed), F.col("doc_id")).bitwiseAND(2**31 - 1) < cut)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
