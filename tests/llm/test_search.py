"""Hard negatives, nearest vectors and ranked word search against brute force. All rows are made up for the test."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from eventloom.llm import lexical, negatives, neighbours

VECTORS = "vec_id long, label int, embedding array<float>, score string, anchor_id int"


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(9, 12))
    rows = [(i, int(i % 4), [float(np.float32(x)) for x in centres[i % 9] + 0.3 * random.normal(size=12)], "clash", 1) for i in range(400)]
    same = rows[5][2]
    rows += [(1000 + i, i % 4, same, None, None) for i in range(60)]  # one vector on many rows
    rows += [(2000, 1, None, "x", 1), (2050, None, same, "x", 1), (2100, 1, [1.0, None], "x", 1), (2150, 2, [float("nan")] * 12, "x", 1),
             (2200, 2, [0.0] * 12, "x", 1), (2250, 3, [1.0, 0.5], "x", 1), (2300, 0, [], "x", 1), (None, 1, same, "x", 1)]
    return spark.createDataFrame(rows, VECTORS)


def usable(rows, width=12):
    kept = [r for r in rows if r.vec_id is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    return kept, np.array([list(r.embedding) + [0.0] * (width - len(r.embedding)) for r in kept])


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 33, 18), (64, 64, 64), (50, 7, 90)])
def test_recursive_product_is_exact(shape):
    random = np.random.default_rng(1)
    a, b = random.integers(-2**27, 2**27, shape[:2]), random.integers(-2**27, 2**27, shape[1:])
    assert (negatives.strassen(a, b) == a @ b).all()


@pytest.mark.parametrize("blocks", [(10_000, 10_000), (5, 90)])
def test_hard_negatives_match_brute_force(vectors, monkeypatch, blocks):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(negatives, "ROW_BLOCK", blocks[1])
    monkeypatch.setattr(negatives, "ROW_TILE", 64)
    got = negatives.mine_hard_negatives(vectors, vectors.where("vec_id % 25 = 0")).collect()
    rows, x = usable([r for r in vectors.collect() if r.label is not None])
    whole = np.floor(256 * x).astype(np.int64)
    want = []
    for i, anchor in enumerate(rows):
        if anchor.vec_id % 25 == 0:
            scored = sorted((-int(s), r.vec_id, r.label) for s, r in zip(whole @ whole[i], rows) if r.vec_id != anchor.vec_id)
            for p, positive, _ in [s for s in scored if s[2] == anchor.label][:5]:
                hard = [s for s in scored if s[2] != anchor.label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
                want += [(anchor.vec_id, positive, rank, n, -p, -s) for rank, (s, n, _) in enumerate(hard, 1)]
    assert sorted(map(tuple, got)) == sorted(want) != []


def test_nearest_vectors(vectors, monkeypatch):
    # Small leaves and few visits, so that the trees decide what is compared.
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 8)
    monkeypatch.setattr(neighbours, "VISITS", 24)
    monkeypatch.setattr(neighbours, "BLOCK", 30)
    found = neighbours.find_neighbours(vectors, vectors.where("vec_id % 5 = 0")).collect()
    rows, x = usable(vectors.collect())
    some = x.any(axis=1)
    rows, x = [r for r, s in zip(rows, some) if s], x[some]
    hits = total = 0
    for i, query in enumerate(rows):
        if query.vec_id % 5 == 0:
            far = {r.vec_id: d for r, d in zip(rows, np.sqrt(((x - x[i]) ** 2).sum(axis=1))) if r.vec_id != query.vec_id}
            near = sorted(far, key=lambda v: (far[v], v))[:10]
            mine = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query.vec_id)
            assert [m[0] for m in mine] == list(range(1, 11)) and all(abs(far[v] - s) < 1e-12 for _, v, s in mine)
            assert [m[1] for m in mine] == sorted((m[1] for m in mine), key=lambda v: (far[v], v))
            hits, total = hits + len(set(near) & {m[1] for m in mine}), total + 10
    assert len(found) == total and hits / total >= 0.9


def test_forest_stops_where_more_depth_would_lose_neighbours():
    random = np.random.default_rng(5)
    noise = random.normal(size=(2000, 64))
    grouped = random.normal(size=(200, 64))[np.arange(2000) % 200] + 0.01 * noise
    assert neighbours.fit_forest(grouped, 10**6, 5).depth > neighbours.fit_forest(noise, 10**6, 5).depth


@pytest.mark.parametrize("pass_chars", [10**6, 60])
def test_ranked_search_matches_brute_force(spark, pass_chars):
    words = "tree River stone ünder x1 the the the of GATE".split()
    random = np.random.default_rng(2)
    texts = ["-".join(random.choice(words, size=n)) for n in (3, 8, 8, 30, 200) for _ in range(12)]
    docs = [(i, t, "clash") for i, t in enumerate(texts + [None, "", "?!", texts[7], "the " * 5000])] + [(3, texts[3], "again")]
    items = [(1, "River tree, river!", 0), (2, "the ünder", 0), (3, None, 0), (4, "", 0), (5, "absent", 0), (6, "gate x1 of stone", 0)]
    got = lexical.rank_documents(spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(5),
                                 spark.createDataFrame(items, "item_id long, text string, rank int"), 20, pass_chars)

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(i, Counter(terms(t))) for i, t, _ in docs if terms(t)]
    whole, df = sum(sum(c.values()) for _, c in held), Counter(t for _, c in held for t in c)
    want = []
    for item, text, _ in items:
        scored = []
        for doc, own in held:
            length = 75 + 25 * sum(own.values()) * len(held) // whole
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * length))
                        for t in terms(text) if t in own)
            scored += [(-score, doc)] if score > 0 else []
        want += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scored)[:20], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want) != []


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], VECTORS)
    assert negatives.mine_hard_negatives(none, none).count() == neighbours.find_neighbours(none, none).count() == 0
    docs, items = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert lexical.rank_documents(docs, items).count() == 0
