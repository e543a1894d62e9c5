"""Centroid clusters, the compression classifier and the conversation tree against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealflow.llm import centroids, compression, conversation_trie


# Centroid clusters


def cluster_plainly(vectors, start, rounds):
    """(cluster, distance) of each vector, and the final centroids."""

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(start))

    for _ in range(rounds):
        members = defaultdict(list)
        for v in vectors:
            members[near(v)[1]].append(v)
        start = [tuple(sum(x) // len(members[k]) for x in zip(*members[k], strict=True)) if members[k] else c
                 for k, c in enumerate(start)]
    return [near(v)[::-1] for v in vectors], start


def test_clusters_match_plain_rounds(spark):
    rng = random.Random(4)
    made_up = [(k, [rng.uniform(-1, 1) for _ in range(4)]) for k in range(80)]
    made_up += [(80 + k, list(made_up[0][1])) for k in range(40)]  # copies
    unusable = [(200, None), (201, []), (202, [0.1] * 3), (203, [0.1, None, 0.2, 0.3]), (204, [0.1, math.nan, 0.2, 0.3]),
                (205, [0.1, 0.2, math.inf, 0.3]), (206, [0.1, 0.2, 0.3, -math.inf])]
    table = spark.createDataFrame(
        [(k, v, "x", 7) for k, v in made_up + unusable], "vec_id long, vector array<double>, v string, cluster int"
    )
    vectors = centroids.integer_vectors(table, "vec_id", "vector", 4, 100)
    whole = {k: tuple(math.floor(100 * x) for x in v) for k, v in made_up}
    assert {r["vec_id"]: tuple(r["v"]) for r in vectors.collect()} == whole
    start = centroids.first_centroids(vectors, "vec_id", 5, 9)
    drawn = sorted(whole, key=lambda k: hashlib.sha256(f"9:{k}".encode()).hexdigest())[:5]
    assert start == [whole[k] for k in drawn]
    start.append(start[0])  # never nearest: the smaller number wins ties
    found, final = centroids.cluster_vectors(vectors, "vec_id", start, 6)
    expected, moved = cluster_plainly(list(whole.values()), start, 6)
    assert final == moved
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == dict(zip(whole, expected, strict=True))


def test_clusters_of_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, vector array<float>")
    vectors = centroids.integer_vectors(table, "vec_id", "vector", 4, 100)
    found, final = centroids.cluster_vectors(vectors, "vec_id", centroids.first_centroids(vectors, "vec_id", 5, 9), 3)
    assert (found.columns, found.count(), final) == (["vec_id", "cluster", "distance"], 0, [])


# Compression classifier


def made_up_document(rng, good):
    words = "the of river stone walks under green morning light and carries small boats toward harbour".split()
    text = " ".join(rng.choices(words, k=rng.randint(5, 200)))
    return text if good else text.upper().replace(" ", "!! ")


def learned(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, good int, score double")
    return compression.learn_quality(table.select("doc_id", "text", "score"), table.select("doc_id", "good", "score"))


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = random.Random(5)
    made_up = [(k, made_up_document(rng, k % 4 > 0), int(k % 4 > 0), 0.5) for k in range(400)]
    made_up += [(400, None, 1, 0.5), (401, "unlabelled", None, 0.5), (402, "other label", 7, 0.5)]
    return learned(spark, made_up)


def test_held_out_texts_are_told_apart(spark, quality_model):
    rng = random.Random(6)
    truth = {k: k % 3 > 0 for k in range(300)}
    rows = [(k, made_up_document(rng, good), "x") for k, good in truth.items()]
    rows += [(300, None, "x"), (301, "", "x"), (302, made_up_document(rng, False) * 3000, "x"), rows[0], rows[0]]
    found = compression.score_quality(spark.createDataFrame(rows, "doc_id long, text string, score string"), quality_model)
    scores = defaultdict(list)
    for r in found.collect():
        scores[r["doc_id"]].append(r["score"])
    assert len(scores[0]) == 3 and len(set(scores[0])) == 1
    assert scores[300] == scores[301] and all(0 <= s <= 1 for own in scores.values() for s in own)
    assert scores[302][0] < 0.5
    assert np.mean([(scores[k][0] >= 0.5) == good for k, good in truth.items()]) > 0.97


def test_labels_of_one_kind_or_none(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    good = [(k, "good text " * 50, 1, 0.5) for k in range(60)]
    for labelled, low, high in (([], 0.5, 0.5), (good, 0.9, 1), ([(1, "bad", 0, 0.5)], 0, 0.5)):
        model = learned(spark, labelled)
        assert low <= compression.score_quality(documents, model).first()["score"] <= high


# Conversation tree


def rebuilt(conversations):
    """Each conversation with its first turns taken from the first of its five neighbours."""
    own = defaultdict(list)
    for conv_id, turn, role, text in conversations:
        own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(rows)] for c, rows in own.items()}
    taken = {c: zlib.crc32(str(c).encode()) % 9 for c in turns}
    return {c: turns.get(c - c % 5, [])[: taken[c]] + turns[c][taken[c] :] for c in turns}


def tree_plainly(sequences):
    members = defaultdict(list)
    for c, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(sequences[c]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
                 saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def tree(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string, depth int")
    turns = conversation_trie.conversation_turns(table)
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9
    found = conversation_trie.prefix_tree(conversation_trie.with_shared_openings(turns, 5, taken, 8))
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256"]
    return found.collect()


def test_tree_matches_all_openings(spark):
    # chat turns made up for this test
    rng = random.Random(8)
    rows = []
    for c in (*range(60), *range(9000, 9012)):
        if c % 15 != 10:  # some first neighbours are missing
            rows += [(c, k, rng.choice(["user", "assistant"]), rng.choice(["hé", "yes", "no"])) for k in range(rng.randint(1, 12))]
    rows += [(c, k, "user", "same") for c in range(100, 160) for k in range(12)]  # copies
    rows += [(200, None, None, None), (200, 3, "user", None), (200, 3, "user", ""), (203, 0, "user", "alone"), (207, 1, "", "x" * 9000)]
    found = tree(spark, [(*r, "x", 1) for r in rows])
    expected = tree_plainly(rebuilt(rows))
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_tree_without_turns(spark):
    assert tree(spark, []) == []
    empty = next(c for c in range(1, 99) if c % 5 and zlib.crc32(str(c).encode()) % 9 > 0)
    found = tree(spark, [(empty, 0, "user", "taken away", "x", 1)])
    assert [tuple(r) for r in found] == [(empty, 0, None, 1, 0, 1, 0, hashlib.sha256(str(empty).encode()).hexdigest())]
