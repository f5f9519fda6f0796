"""Mixing of sources to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.llm.common import WORD, documents, materialise

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_rates(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """Target size and repetition rate of each source from ``(source, size)`` rows.

    Sources in code-point order, null last, take the weights in turn and share the
    total size by them. A target stops at ``most`` times its source's size; the
    excess goes to the others by weight, which is the level at which all capped and
    weighted shares add up to the total. Works on one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = per_source.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn.cast("int")))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = F.lit(most) * F.col("source_size")
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    # The level each source would meet if all sources that fill up earlier were full.
    levels = weighted.withColumn("level", left / open_weight)
    # The true level is the highest that its own source can take.
    level = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything)
    target = F.least(limit.cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    return (levels.select("source", "source_size", target.alias("target"))
            .withColumn("rate", F.when(F.col("source_size") > 0, F.least(
                F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(0.0)))


def copies(rate: Column, doc_id: Column, seed: Column | int) -> Column:
    """floor(rate) copies and one more with probability equal to the fraction, decided by the id's hash."""
    chance = F.xxhash64(doc_id, F.lit(seed).cast("int")).bitwiseAND(2**52 - 1) / F.lit(float(2**52))
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def seeded_rates(sizes: DataFrame, seeds: int = 16) -> DataFrame:
    """Rates of ``(doc_id, source, size)`` rows, with the seed that brings each source nearest its target.

    One extra aggregate tries ``seeds`` seeds at once. It matters for sources with few
    or very uneven documents, where a single draw can end far from the target.
    """
    rates = materialise(source_rates(sizes))
    joined = sizes.join(rates.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    tried = joined.groupBy("source").agg(F.first("target").alias("_target"), F.array(*[
        F.sum(F.col("size") * copies(F.col("rate"), F.col("doc_id"), seed)) for seed in range(seeds)]).alias("_taken"))
    best = F.array_min(F.transform("_taken", lambda taken, seed: F.struct(
        F.abs(taken - F.col("_target")).alias("off"), seed.alias("seed"))))
    chosen = tried.select(F.col("source").alias("_source"), best["seed"].alias("seed"))
    return materialise(rates.join(chosen, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"))


def with_copies(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``copies``, ``source_size`` and ``target``: how often the mix takes each document.

    Rows of a null source form a source of their own. Rows that share an id are
    taken equally often.
    """
    few = rates.select(F.col("source").alias("_source"), "source_size", "target", "rate", "seed")
    joined = docs.join(few, docs["source"].eqNullSafe(F.col("_source")), "left")
    return joined.withColumn("copies", copies(F.col("rate"), F.col("doc_id"), F.col("seed"))).drop(
        "_source", "rate", "seed")


def mix_documents(docs: DataFrame) -> DataFrame:
    """Every document as many times as the mix takes it; a document taken never is left out.

    Empty and null texts have size 0 and follow their source's rate. An empty
    table gives an empty one.
    """
    rates = seeded_rates(materialise(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))))
    taken = with_copies(docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "source"), rates)
    return (taken.where("copies > 0")
            .select("_row", F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).select("_row.*"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    sizes = materialise(documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size")))
    mixed = with_copies(sizes, seeded_rates(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
