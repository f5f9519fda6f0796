"""The other document operators against brute force on small rows, odd ones included. All texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from eventloom.llm import decontaminate, fingerprints, language, licences, mixing, personal, quality, rules, secrets, threads
from eventloom.llm.common import row_key
from eventloom.llm.components import connected

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of and harbour signal copper window garden letter engine market silver paper river stone".split()


def sentence(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n\t", "one", "a b c d", sentence(1), sentence(1) + " end", sentence(1).upper(), sentence(2),
             "x " * 3000, "same line here\nsame line here\n\nother", "under the MIT License. " + sentence(3),
             "Apache-License, version 2 cc by-nc " + sentence(4), "under the mit licenses", sentence(5, 20_000)]
    rows = [(i, t, "en", ("b", "a", None)[i % 3], 0) for i, t in enumerate(texts)]
    made = spark.createDataFrame(rows + [rows[5], rows[0], (None, sentence(6), None, "c", None)], SCHEMA).persist()
    yield made
    made.unpersist()


def test_rules_count_like_plain_python(docs):
    for r in rules.apply_rules(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_near_copies_match_all_pairs(docs):
    found = fingerprints.group_near_copies(docs.where("doc_id is not null")).collect()
    for r in found:
        text = {x.doc_id: x.text for x in docs.collect()}[r.doc_id]
        words = (text or "").lower().split()
        parts = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        assert r.fp % 2**64 == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    near = {a.doc_id: {b.doc_id for b in found if (a.fp ^ b.fp) % 2**64 == 0 or bin((a.fp ^ b.fp) % 2**64).count("1") <= 4}
            for a in found}
    for r in found:
        reached, queue = {r.doc_id}, [r.doc_id]
        while queue:
            queue += (new := near[queue.pop()] - reached)
            reached |= new
        assert r.component_id == min(reached)


@pytest.mark.parametrize("piece", [4, 1 << 20])
def test_links_keep_components_of_dense_groups(spark, piece):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 3)
    values = {int(b) ^ sum(1 << int(k) for k in rng.choice(62, 3, replace=False)) for b in base for _ in range(60)}
    df = spark.createDataFrame([(v,) for v in values], "fp long")
    roots = {r.a: r.b for r in connected(fingerprints.fingerprint_links(df, 4, piece)).collect()}
    groups = defaultdict(set)
    for v in values:
        groups[roots.get(v, v)].add(v)
    expected = []
    left = set(values)
    while left:
        group, queue = set(), [left.pop()]
        while queue:
            x = queue.pop()
            group.add(x)
            near = {y for y in left if bin(x ^ y).count("1") <= 4}
            left -= near
            queue += near
        expected.append(group)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected))


def test_benchmark_items_inside_documents(spark):
    item = sentence(11, 40)
    partial = " ".join(item.split()[:30])
    rows = [(1, f"{sentence(12)} {item.upper()}! {sentence(13, 5000)}"), (2, sentence(14)), (3, partial), (4, None), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)], "item_id long, text string")
    for pass_chars in (50, 10**6):
        found = decontaminate.find_items(docs, items, pass_chars).distinct().collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (None, 7)}


def test_mix_meets_targets_and_keeps_columns(spark, docs):
    sizes = {"a": 10, "b": 1000, None: 500}
    df = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes.items())], "doc_id long, source string, size long")
    rates = {r.source: r.target for r in mixing.source_rates(df).collect()}
    assert rates == pytest.approx({"a": 30.0, "b": 1480 * 2 / 5, None: 1480 * 3 / 5})
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_documents(docs).collect()))
    assert max(Counter(map(str, mixed.collect())).values()) <= 3 * 2


def test_licence_phrases_and_notices(spark, docs):
    found = {r.key: r for r in licences.scan_licences(docs.unionByName(spark.createDataFrame(
        [(50, "a b This work is licensed under the new GNU General Public License, version 3.", "", "", 0)], SCHEMA))).collect()}
    assert any(r.labels == ["gpl-3"] for r in found.values()) and any("mit" in r.labels for r in found.values()) is False
    places = docs.select("doc_id", licences.phrase_places(F.lower("text"), "under the mit license", "mit").alias("p")).collect()
    assert {r.doc_id for r in places if r.p} == {11}


def test_notices_that_differ_in_a_deciding_word(spark):
    cc, gpl = "This work is licensed under a Creative Commons Attribution{} International License.", "This work is licensed under the GNU {}"
    notices = {cc.format(" 4.0"): "cc-by", cc.format("-NonCommercial 4.0"): "cc-by-nc", cc.format("-Non-Commercial 4.0"): "cc-by-nc",
               cc.format("-ShareAlike 4.0"): "cc-by-sa", cc.format("-NoDerivatives 4.0"): "cc-by-nd",
               cc.format("-NonCommercial-ShareAlike 4.0"): "cc-by-nc-sa", cc.format("-NonCommercial-NoDerivatives 4.0"): "cc-by-nc-nd",
               gpl.format("General Public License, version 2"): "gpl-2", gpl.format("General Public License, version 3"): "gpl-3",
               gpl.format("General Public License (GPL) v3.0 only"): "gpl-3", gpl.format("General Public License, version 1"): None,
               gpl.format("Affero General Public License, version 3"): None,
               "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.": None}
    rows = [(i, f"In 2019 we wrote: {n} 7 more words") for i, n in enumerate(notices)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    keys = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"))
    found = {r.doc_id: r.labels for r in keys.join(licences.scan_licences(docs), "key").collect()}
    assert {n: found.get(i) for i, n in enumerate(notices)} == {n: label and [label] for n, label in notices.items()}


def test_languages_of_held_out_texts(spark):
    words = {"en": "the house and river with those things that were there".split(),
             "de": "das haus und der fluss mit jenen dingen die dort waren".split(),
             "fr": "la maison et le fleuve avec ces choses qui étaient là".split()}
    rows = [(i, lang, " ".join(random.Random(i).choices(words[lang], k=30))) for i, lang in enumerate(list(words) * 40)]
    model = language.train_languages(spark.createDataFrame(rows[:90] + [(999, None, "x")], "doc_id long, lang string, text string"))
    odd = [(200, None, None), (201, None, ""), (202, None, "12 34"), (203, None, "a")]
    test = spark.createDataFrame(rows[90:] + odd, "doc_id long, lang string, text string")
    found = test.withColumn("p", language.predict_language(F.col("text"), model)).collect()
    assert all(r.p.lang == (r.lang or "und") for r in found if r.doc_id != 203)
    assert all(0 <= r.p.score <= 1 for r in found)


def test_codewords_differ_enough():
    for n in (2, 4, 12, 60):
        codes = language.codewords(n)
        assert min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i]) >= (1 if n == 2 else 3)


def test_quality_of_held_out_texts(spark):
    rows = [(i, i % 2, sentence(i, 150) if i % 2 else sentence(i, 60) + " " + "### $$$ " * 90) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, quality int, text string")
    model = quality.train_quality(docs.select("doc_id", "text"), docs.where("doc_id < 150").select("doc_id", "quality"))
    scored = docs.where("doc_id >= 150").withColumn("s", quality.quality_score(F.col("text"), model)).collect()
    assert sum((r.s >= 0.7) == (r.quality == 1) for r in scored) >= 48
    odd = spark.createDataFrame([(None,), ("",), ("a",)], "text string").select(quality.quality_score(F.col("text"), model)).collect()
    assert odd[0][0] == odd[1][0] == 0.0 and 0 <= odd[2][0] <= 1


def test_threads_from_nested_quotes(spark):
    first, second = "Shall we move the meeting to Friday?", "Friday is fine, if the room is free then."
    rows = [(1, 1, first), (2, 2, f"> {first}\n{second}"), (3, 3, f"> > {first}\n> Friday is fine,  if the ROOM is free then\nIt is free."),
            (4, 4, "> a line that nobody wrote before\nHello"), (5, 5, None), (None, 6, "no id"), (5, 5, None)]
    found = threads.build_conversations(spark.createDataFrame(rows, "message_id long, sent_at long, text string")).collect()
    got = {r.message_id: (r.thread_id, r.turn, r.own_text) for r in found}
    assert len(found) == 7 and got == {1: (1, 0, first), 2: (1, 1, second), 3: (1, 2, "It is free."), 4: (4, 0, "Hello"),
                                       5: (5, 0, ""), None: (None, 0, "no id")}


def test_common_replies_stay_in_their_conversation(spark):
    # Made-up chat turns.
    one, two, same = "Can you send me the harbour plan?", "Is the engine repaired by now?", "Yes, of course, right away."
    rows = [(1, 1, one), (2, 2, f"> {one}\n{same}"), (3, 3, f"> > {one}\n> {same}\nThanks for the plan."),
            (11, 11, two), (12, 12, f"> {two}\n{same}"), (13, 13, f"> > {two}\n> {same}\nGood to hear that.")]
    found = threads.build_conversations(spark.createDataFrame(rows, "message_id long, sent_at long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {1: None, 2: 1, 3: 2, 11: None, 12: 11, 13: 12}


def test_short_answers_have_replies(spark):
    # Made-up chat turns.
    one, two = "Can you send me the harbour plan?", "Is the engine repaired by now?"
    rows = [(1, 1, one), (2, 2, f"> {one}\nYes."), (3, 3, f"> > {one}\n> Yes.\nThanks for the plan."),
            (11, 11, two), (12, 12, f"> {two}\nYes."), (13, 13, f"> > {two}\n> Yes.\nGood to hear that."),
            (21, 21, "Ahoy!"), (22, 22, "> Ahoy!\nWho is there?"), (23, 23, "> Yes.\nWhich of them is meant?")]
    found = threads.build_conversations(spark.createDataFrame(rows, "message_id long, sent_at long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {1: None, 2: 1, 3: 2, 11: None, 12: 11, 13: 12, 21: None, 22: 21, 23: None}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fingerprints.group_near_copies(empty).count() == 0
    assert mixing.mix_documents(empty).count() == 0 and licences.scan_licences(empty).count() == 0
    assert rules.apply_rules(empty).count() == 0
    assert decontaminate.find_items(empty, empty.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert empty.select(language.predict_language(F.col("text"), language.train_languages(empty))).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.train_quality(empty, labels) is None


def test_threads_end_where_ids_repeat_or_messages_quote_in_a_circle(spark):
    first, second = "the harbour signal was copper all along", "no window in that garden was ever open"
    rows = [(1, 1, first), (1, 5, f"> {first}\nyes indeed it was, I saw it"), (2, 2, f"> {first}\n{second}"),
            (1, 6, f"> {second}\nfair enough, it was closed"), (3, 3, "> " + second + "\n" + second), (4, None, "> " + first)]
    built = threads.build_conversations(spark.createDataFrame(rows, "message_id long, sent_at long, text string")).collect()
    assert len(built) == len(rows)
    parents = {r.message_id: r.parent_id for r in built}
    assert parents[1] is None and parents[2] == 1 and parents[3] == 2
    assert {r.message_id: r.thread_id for r in built if r.message_id < 4} == {1: 1, 2: 1, 3: 1}


@pytest.mark.parametrize("text", ["½ ²", "① ②", "12 + 3", "", None])
def test_texts_without_letters_have_no_language(spark, text):
    model = language.train_languages(spark.createDataFrame([(1, "en", "the old harbour"), (2, "de", "der alte Hafen")], "doc_id long, lang string, text string"))
    assert language.decode(model, text, 0.2)[0] == "und"


def test_row_keys_tell_missing_ids_from_text(spark):
    rows = spark.createDataFrame([(5, "abc"), (None, "5|abc"), (None, "abc")], "doc_id long, text string")
    assert rows.select(row_key(F.col("doc_id"), F.col("text"))).distinct().count() == 3


def test_short_benchmark_items_are_found_whole(spark):
    docs = spark.createDataFrame([(1, "We asked: who wrote Hamlet? Nobody knew."), (2, "who knows what Hamlet wrote"), (3, None), (4, "Osmium!")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "osmium"), (3, " ?"), (4, None), (5, "who wrote hamlet")], "item_id long, text string")
    assert sorted(tuple(r) for r in decontaminate.find_items(docs, items).collect()) == [(1, 1, 1.0), (1, 5, 1.0), (4, 2, 1.0)]


def test_columns_with_the_names_of_results_are_replaced(spark):
    docs = spark.createDataFrame([(1, "call the harbour now", 7)], "doc_id long, text string, mine int")
    taken = ["fixed_spans", "random_spans", "found_spans", "n_words", "stop_words", "passed", "lines", "turn", "_w", "_key", "key"]
    clashing = docs.select("*", *[F.lit("taken").alias(c) for c in taken])
    for found, made in ((secrets.find_secrets(clashing, [0.0] * 128 * 128), ["fixed_spans", "random_spans"]),
                        (personal.find_personal_data(clashing), ["fixed_spans", "found_spans"]),
                        (rules.apply_rules(clashing), ["n_words", "stop_words", "passed"]),
                        (threads.build_conversations(clashing.withColumnRenamed("doc_id", "message_id").withColumn("sent_at", F.lit(1))), ["turn"])):
        row = found.first().asDict()
        assert len(row) == len(found.columns) and row["mine"] == 7 and row["_key"] == "taken"
        assert all(row[c] != "taken" for c in made)
