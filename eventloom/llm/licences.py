"""Licence notices in documents, found by votes on the diagonals of word-gram matches and verified word by word."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.common import documents, let, materialise, once, row_key, running_sums

# Phrases that name a licence on their own, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Notices as the licences' publishers word them, with their labels.
TEMPLATES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                 "License at"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International "
                    "License"),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International "
                    "License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)

# ASCII characters other than digits and lower-case letters stand between words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LICENCE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3
NEAR = 2
MIN_COVER = 0.75
# Words that turn a licence into another one, as they read without the gaps between words.
QUALIFIERS = "noncommercial|noderiv|sharealike|(?:lesser|library|affero)general"


def phrase_places(lowered: Column, phrase: str, label: str) -> Column:
    """Word positions (array<struct<at, label>>) where the phrase's words stand one after the other."""
    words = phrase.split()
    run = SEPARATORS.join(words)
    whole = f"(?<!{LICENCE_WORD[:-1]}){run}(?!{LICENCE_WORD[:-1]})"

    def places(gaps: Column) -> Column:
        # A word position is the number of words before it: those in the gaps and in earlier phrases.
        between = F.transform(F.slice(gaps, 1, F.size(gaps) - 1), lambda g: F.regexp_count(g, F.lit(LICENCE_WORD)).cast("long"))
        return F.transform(running_sums(between), lambda n, k: F.struct(
            (n + k * len(words)).cast("long").alias("at"), F.lit(label).alias("label")))

    none = F.array().cast("array<struct<at:bigint,label:string>>")
    return F.when(lowered.rlike(run), let(F.split(lowered, whole, -1), lambda gaps: F.when(
        F.size(gaps) > 1, places(gaps)).otherwise(none))).otherwise(none)


def grams(words: Column) -> Column:
    """Hashes of every run of ``GRAM`` words, by the position of its first word."""
    return let(words, lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - (GRAM - 1), F.lit(0))),
                                            lambda first, i: F.xxhash64(first, *[F.get(w, i + k) for k in range(1, GRAM)])))


def lowered_words(lowered: Column) -> Column:
    return F.array_remove(F.split(lowered, SEPARATORS, -1), "")


def qualifiers(words: Column) -> Column:
    """The different ``QUALIFIERS`` among the words, in order of the alphabet."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.array_join(words, ""), F.lit(QUALIFIERS), F.lit(0))))


def version(words: Column) -> Column:
    """The first number among the words, as in ``version 3``, ``v3`` or ``gplv3``; empty if there is none."""
    return F.regexp_extract(F.array_join(words, " "), r"(?:^|\x20)[a-z]*([0-9]+)", 1)


def template_grams(spark: SparkSession, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """``(gram, template, label, at, grams, qualifiers, version)``: where each word gram of each template stands.

    ``version`` is null where the label names none, so that any version will do.
    """
    rows = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(text.lower()).alias("text"))
                     for i, (label, text) in enumerate(templates)])
    words = lowered_words(F.col("text"))
    number = F.when(F.col("label").rlike("[0-9]$") & (version(words) != ""), version(words))
    return (spark.range(1).select(F.inline(rows))
            .select("template", "label", grams(words).alias("g"), qualifiers(words).alias("qualifiers"), number.alias("version"))
            .select("template", "label", F.size("g").alias("grams"), "qualifiers", "version", F.posexplode("g").alias("at", "gram")))


def template_hits(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """``(key, at, gram, said)``: word grams of the texts that stand in a template, with the words from there on.

    ``said`` reaches to the end of the longest template, so spans are verified without
    reading the texts again. The templates are a fixed list, so their grams go to every task.
    """
    fixed = templates.select("gram", "grams").collect()
    known = list({r.gram for r in fixed})
    reach = max(r.grams for r in fixed) + GRAM + 3 * NEAR
    worded = once(docs.select("doc_id", "text"), {"key": row_key(F.col("doc_id"), F.col("text")),
                                                  "words": lowered_words(F.lower("text"))})
    places = F.filter(F.transform("grams", lambda g, i: F.when(g.isin(known), i)), lambda i: i.isNotNull())
    return once(worded, {"grams": grams(F.col("words"))}).select("key", F.inline(F.transform(places, lambda i: F.struct(
        i.alias("at"), F.get("grams", i).alias("gram"),
        F.transform(F.sequence(i, i + reach), lambda k: F.get("words", k)).alias("said")))))


def vote_diagonals(hits: DataFrame, templates: DataFrame, min_cover: float = MIN_COVER) -> DataFrame:
    """Licence notices from ``template_hits``: ``(key, label, cover, start, end)``, one row per span.

    Matches of one notice share the difference between text and template position.
    Each match also votes for the ``NEAR`` diagonals on either side, so a few added or
    missing words do not split a notice. A diagonal's span counts when its votes cover
    ``min_cover`` of the template and its words name the same licence: they hold the
    template's qualifiers and no others, and the version that the label names.
    """
    placed = hits.join(F.broadcast(templates.withColumnRenamed("at", "_t")), "gram")
    votes = placed.withColumn("diagonal", F.explode(
        F.sequence(F.col("at") - F.col("_t") - NEAR, F.col("at") - F.col("_t") + NEAR)))
    merged = votes.groupBy("key", "template", "label", "grams", "qualifiers", "version", "diagonal").agg(
        F.size(F.collect_set("_t")).alias("covered"), F.min("at").alias("start"), (F.max("at") + GRAM).alias("end"),
        F.max_by("_t", "at").alias("_t"), F.min_by("said", "at").alias("said"))
    # Where the template's last words are not matched, the words in their place belong to the notice.
    rest = F.col("grams") - 1 - F.col("_t")
    size = F.col("end") - F.col("start") + F.when(rest > 0, rest + NEAR).otherwise(0)
    spans = merged.withColumn("cover", F.col("covered") / F.col("grams")).where(F.col("cover") >= min_cover)
    read = once(spans, {"words": F.filter(F.slice("said", F.lit(1), size), lambda w: w.isNotNull())})
    same = (qualifiers(F.col("words")) == F.col("qualifiers")) & (F.col("version").isNull() | (version(F.col("words")) == F.col("version")))
    return read.where(same).select("key", "label", "cover", "start", "end")


def scan_licences(docs: DataFrame, min_cover: float = MIN_COVER) -> DataFrame:
    """``(key, labels, cover)`` of every row in which a notice is found; keys come from ``row_key``.

    Null and empty texts, and texts of fewer than three words, hold no notice. Repeated
    rows share a key and give one row.
    """
    templates = template_grams(docs.sparkSession)
    spans = vote_diagonals(template_hits(docs, templates), templates, min_cover)
    return spans.groupBy("key").agg(F.collect_set("label").alias("labels"), F.max("cover").alias("cover"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document, with word positions and labels."""
    docs = documents(spark, folder).select("doc_id", "text")
    phrases = reduce(F.concat, [phrase_places(F.col("low"), p, label) for p, label in PHRASES.items()])
    lowered = once(docs, {"low": F.lower(F.coalesce("text", F.lit("")))})
    based = once(lowered, {"places": phrases, "n_words": F.regexp_count("low", F.lit(LICENCE_WORD)).cast("long"),
                           "_key": row_key(F.col("doc_id"), F.col("text"))})
    found = materialise(scan_licences(docs)).withColumnRenamed("key", "_key")
    at = F.transform("places", lambda p: p["at"])
    labels = F.transform("places", lambda p: p["label"])
    none = F.array().cast("array<string>")
    return based.select("doc_id", "_key", "places", "n_words").join(found, "_key", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(labels, F.coalesce("labels", none))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("cover", F.lit(0.0))).alias("score"))
