"""Nearest vectors, conversation trie and manifest against direct calculations on made-up rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from layercake.llm import manifest, nearest, prefix_trie

VECTORS = "vec_id long, embedding array<float>, query_id string, leaf string"


def made_up_vectors(count, width=12):
    draw = np.random.default_rng(3)
    middle = draw.normal(size=(6, width)) * 2
    rows = [(i, (middle[i % 6] + draw.normal(size=width)).tolist(), "x", "y") for i in range(count)]
    rows += [(1000 + i, rows[5][1], "x", "y") for i in range(60)]  # many copies of one vector
    odd = [None, [], [0.0] * width, [None] + [1.0] * (width - 1), [float("nan")] * width, [float("inf")] * width]
    rows += [(2000 + i, v, None, None) for i, v in enumerate(odd)]
    return rows + [rows[7], (None, rows[3][1], "no id", "y"), (3000, [4.0, -2.0], "short", "y")]


def true_neighbours(rows, wanted, k):
    usable = {}
    for id_, v, *_ in rows:
        if id_ is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            padded = np.zeros(12)
            padded[: len(v)] = np.array(v, dtype=np.float32)
            usable[id_] = padded
    ids, x = np.array(sorted(usable)), np.array([usable[i] for i in sorted(usable)])
    for query in ids[wanted(ids)]:
        scores = (x * usable[query]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:k]
        yield int(query), [(int(ids[i]), float(scores[i])) for i in order]


def test_nearest_vectors_of_a_small_table_are_exact(spark):
    rows = made_up_vectors(200)
    vectors = spark.createDataFrame(rows, VECTORS)
    found = nearest.nearest_vectors(vectors, vectors.where("vec_id % 5 = 0"), k=7, recall=1.0).collect()
    got = {}
    for r in sorted(found):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    want = dict(true_neighbours(rows, lambda ids: ids % 5 == 0, 7))
    assert got.keys() == want.keys()
    for query, expected in want.items():
        assert [i for i, _ in got[query]] == [i for i, _ in expected]
        assert np.allclose([s for _, s in got[query]], [s for _, s in expected], atol=1e-12)


def test_tree_search_reaches_its_recall(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 16)  # leaves of several blocks
    seen = []
    calibrate = nearest._calibrate
    monkeypatch.setattr(nearest, "_calibrate", lambda *a: seen.append((a[1], calibrate(*a))) or seen[-1][1])
    rows = made_up_vectors(1500)
    vectors = spark.createDataFrame(rows, VECTORS)
    found = nearest.nearest_vectors(vectors, vectors.where("vec_id % 5 = 0"), k=10, recall=0.9, sample=400)
    got = {(r.query_id, r.vec_id) for r in found.collect()}
    want = {(q, i) for q, best in true_neighbours(rows, lambda ids: ids % 5 == 0, 10) for i, _ in best}
    tree, visits = seen[0]
    assert len(got) == len(want) and len(got & want) >= 0.85 * len(want)
    assert visits < sum(not c for c in tree.children)  # not every leaf was searched


def test_best_bin_first_opens_the_nearest_cluster():
    tree = nearest.grow_tree(np.random.default_rng(1).normal(size=(500, 5)), longest=9.0, leaf=20)
    leaves = {n for n, c in enumerate(tree.children) if not c}
    for order in tree.visits(np.random.default_rng(2).normal(size=(20, 5))):
        assert set(order) == leaves and len(order) == len(leaves)
    assert [o[:3] for o in tree.visits(np.eye(5))] == tree.visits(np.eye(5), most=3)


def test_nothing_to_search(spark):
    empty = spark.createDataFrame([], VECTORS)
    some = spark.createDataFrame(made_up_vectors(9), VECTORS)
    assert nearest.nearest_vectors(empty, empty).count() == 0
    assert nearest.nearest_vectors(empty, some).count() == 0
    assert nearest.nearest_vectors(some, empty).count() == 0


def made_up_chats():
    """Random chats over few sentences, invented for this test, with common starts and odd rows."""
    draw = random.Random(4)
    chats = {c: [(draw.choice("ua"), draw.choice(["hi", "yes", "no é"])) for _ in range(draw.randint(0, 6))]
             for c in range(120)}
    chats |= {c: [("u", "same"), ("a", "again")] for c in range(200, 260)}  # copies
    chats[300] = [("u", "on and on")] * 90
    rows = [(c, n if n else None, r, t, 1) for c, turns in chats.items() for n, (r, t) in enumerate(turns)]
    rows += [(c, None, None, None, 1) for c, turns in chats.items() if not turns]
    chats[301] = [("", "no role")]
    rows += [(301, 4, None, "no role", 1), (None, 1, "u", "no conversation", 1)]
    draw.shuffle(rows)
    return chats, rows


@pytest.mark.parametrize("size", [3, 50, 2048])
def test_trie_matches_a_direct_count(spark, monkeypatch, size):
    monkeypatch.setattr(prefix_trie, "CONVERSATIONS", size)
    chats, rows = made_up_chats()
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    found = Counter(map(tuple, prefix_trie.conversation_trie(turns).collect()))
    members = {}
    for c in sorted(chats):
        for depth in range(len(chats[c]) + 1):
            members.setdefault(tuple(chats[c][:depth]), []).append(c)
    want = Counter()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = ",".join(str(c) for c in convs if len(chats[c]) == len(path))
        want[
            convs[0],
            len(path),
            members[path[:-1]][0] if path else None,
            len(convs),
            sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q[:-1] == p for q in below if q) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest(),
        ] += 1
    assert found == want


def test_trie_of_nothing(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.conversation_trie(empty).count() == 0


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def direct_root(digests):
    while len(digests) > 1:
        digests = [sha(*digests[i : i + 8]) for i in range(0, len(digests), 8)]
    return digests[0]


def test_manifest_proves_every_row_and_no_altered_one(spark):
    rows = [(i, "en", f"text {i}", "a", "b") for i in range(130)] + [(5, "de", "ein", "a", "b")]
    rows += [(i, None, None, "a", "b") for i in range(9)] + [(None, "en", "", "a", "b"), (7, "en", "text 7", "a", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string, steps string")
    docs = docs.withColumn("leaf", manifest.leaf_digest(F.col("doc_id"), F.col("text")))
    proven = manifest.build(docs, columns=["text", "lang"])
    proven = proven.withColumn("folded", manifest.fold(F.col("leaf"), F.col("steps")))
    altered = manifest.leaf_digest(F.col("doc_id"), F.concat(F.coalesce("text", F.lit("")), F.lit("!")))
    got = proven.withColumn("other", manifest.fold(altered, F.col("steps"))).collect()

    def leaf(r):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[2])))

    trees = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault(r[1], []).append(leaf(r))
    subroots = {k: direct_root(v) for k, v in trees.items()}
    root = direct_root([subroots[k] for k in (None, "de", "en")])
    assert Counter((r.doc_id, r.lang, r.text) for r in got) == Counter(r[:3] for r in rows)
    assert all(r.leaf == leaf((r.doc_id, r.lang, r.text)) for r in got)
    assert all(r.subroot == subroots[r.lang] and r.root == r.folded == root != r.other for r in got)


def test_fields_cannot_run_into_each_other(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None)], "x string, y string")
    digests = {r[0] for r in rows.select(manifest.leaf_digest(F.col("x"), F.col("y"))).collect()}
    assert len(digests) == 4


def test_manifest_of_nothing_and_of_one_row(spark):
    docs = spark.createDataFrame([(1, None, "a")], "doc_id long, lang string, leaf string")
    assert manifest.build(docs.limit(0)).count() == 0
    [only] = manifest.build(docs).collect()
    assert only.root == only.subroot == only.leaf == "a" and only.steps == []
