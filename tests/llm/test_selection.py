"""Near-duplicates, source mix and packing against plain Python."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from corpus import SCHEMA, frame, made_up_text, rows
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dealflow.llm import components, mixing, packing, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fingerprint(text):
    words = WORD.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, most):
    """Smallest id reachable from each row, over links of at most ``most`` bits."""
    parent = {i: i for i, _ in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in prints:
        for j, b in prints:
            if (a ^ b).bit_count() <= most and root(i) != root(j):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return {i: root(i) for i in parent}


def test_fingerprints_and_groups(spark):
    rng = random.Random(2)
    made_up = rows()
    base = made_up_text(rng, 400).split(" ")
    for k in range(60):  # one chain of edits
        base[rng.randrange(len(base))] = "edit"
        made_up.append((500 + k, " ".join(base), "en", "s", 1, "", ""))
    got = simhash.near_duplicates(frame(spark, made_up)).collect()
    assert len(got) == len(made_up)
    expected = {r[0]: fingerprint(r[1]) for r in made_up}
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in got} == expected
    assert {r["doc_id"]: r["component_id"] for r in got} == groups(list(expected.items()), 4)


@pytest.mark.parametrize(("most", "segments"), [(0, 3), (3, 4), (4, 3), (5, 3), (4, 2)])
def test_every_close_pair_is_found(spark, most, segments):
    rng = random.Random(most)
    values = set()
    for _ in range(30):
        centre = rng.getrandbits(64)
        values |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(8)}
    signed = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint long")
    got = {frozenset((r["a"] % 2**64, r["b"] % 2**64)) for r in simhash.near_fingerprints(signed, most, segments).collect()}
    assert got == {frozenset((a, b)) for a in values for b in values if a < b and (a ^ b).bit_count() <= most}


def test_long_chains_take_few_rounds(spark, monkeypatch):
    """An ordered chain of 1,000 nodes, a star, a ring, a loop on one node and repeated links."""
    links = [(k, k + 1) for k in range(999)] + [(2000, 2001 + k) for k in range(300)]
    links += [(3000 + k, 3000 + (k + 1) % 50) for k in range(50)] + [(4000, 4000), (5, 6), (6, 5)]
    rounds, contraction = [], components.contraction
    monkeypatch.setattr(components, "contraction", lambda pairs, number: rounds.append(number) or contraction(pairs, number))
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rounds) <= 12
    members = defaultdict(set)
    for r in got:
        members[r["component"]].add(r["node"])
    assert len(got) == 1000 + 301 + 50 and all(c in m for c, m in members.items())
    assert sorted(map(sorted, members.values())) == [[*range(1000)], [*range(2000, 2301)], [*range(3000, 3050)]]


def test_one_document_of_each_group_stays(spark):
    documents = frame(spark)
    left = simhash.without_near_duplicates(documents)
    assert left.schema == documents.schema
    firsts = {r["component_id"] for r in simhash.near_duplicates(documents).collect()}
    assert {r["doc_id"] for r in left.collect()} == firsts


def test_targets_share_out_what_small_sources_cannot_give():
    assert mixing.source_targets([100, 100, 100]) == pytest.approx([200, 250 / 3, 500 / 3])
    sizes = [10, 1000, 500, 0]
    targets = mixing.source_targets(sizes)
    assert sum(targets) == pytest.approx(1.5 * sum(sizes))
    assert all(t <= 2 * s for t, s in zip(targets, sizes, strict=True)) and targets[0] == 20


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutation(size):
    index = np.arange(size)
    got = mixing.permuted(index, np.full(size, size), np.full(size, 5))
    assert sorted(got) == index.tolist()


@pytest.mark.parametrize(("block", "shard"), [(7, 5), (64, 4), (2048, 1024)])
def test_mix_meets_targets(spark, block, shard):
    documents = frame(spark)
    mix = mixing.mix_sources(documents, block_words=block, shard_blocks=shard)
    got = mixing.taken_words(mix).collect()
    sizes = {r[0]: len(WORD.findall(r[1] or "")) for r in rows()}
    assert len(got) == len(rows()) and {r["doc_id"]: r["size"] for r in got} == sizes
    assert all(r["taken"] <= 2 * r["size"] for r in got)
    source = {r[0]: r[3] for r in rows()}
    taken, target = Counter(), {}
    for r in got:
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    again = mixing.taken_words(mixing.mix_sources(documents.repartition(3), block_words=block, shard_blocks=shard))
    assert sorted(again.collect()) == sorted(got)
    shards = mix.pieces.groupBy("shard").agg(F.countDistinct("place").alias("n")).collect()
    assert all(r["n"] <= shard for r in shards)


def test_mixed_documents_hold_the_words_taken(spark):
    documents = frame(spark)
    got = mixing.mixed_documents(documents, block_words=50)
    assert got.schema == documents.schema
    words = Counter()
    texts = {r[0]: r[1] for r in rows()}
    for r in got.collect():
        assert r["text"] in texts[r["doc_id"]] and r["n_chars"] == len(r["text"])
        words[r["doc_id"]] += len(WORD.findall(r["text"]))
    taken = Counter()
    for r in mixing.taken_words(mixing.mix_sources(documents, block_words=50)).collect():
        taken[r["doc_id"]] += r["taken"]
    assert words == +taken


def test_packing_is_exact_and_dense(spark):
    documents = frame(spark).where("doc_id <> 2")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2] for r in rows()}
    pieces = packing.pack_documents(documents, window=256).collect()
    found, filled = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        piece = np.frombuffer(p["token_ids"], "<u4").tolist()
        assert len(piece) == p["length"] > 0 and p["doc_tokens"] == len(ids[p["doc_id"]])
        found[p["doc_id"]][p["start"]] = piece
        filled[p["sequence_id"]][p["offset"]] = p["length"]
    for doc_id in set(ids) - {2}:
        parts = [x for _, x in sorted(found[doc_id].items())]
        assert sum(parts, []) == ids[doc_id]
    for sequence, parts in filled.items():
        at = 0
        for offset, length in sorted(parts.items()):
            assert offset == at
            at += length
        assert at == 256 or sequence == max(filled)


def test_windows_hold_the_wanted_proportions(spark):
    made_up = [(k, "word " * (20 + k % 60), "en", "ab"[k % 3 == 0], 1, "", "") for k in range(3000)]
    pieces = packing.pack_documents(frame(spark, made_up), window=1024).collect()
    total, by_window = Counter(), defaultdict(Counter)
    for p in pieces:
        total[p["source"]] += p["length"]
        by_window[p["sequence_id"]][p["source"]] += p["length"]
    share = total["a"] / sum(total.values())
    full = [w for w in by_window.values() if sum(w.values()) == 1024]
    assert all(abs(w["a"] / 1024 - share) < 0.2 for w in full)


# made up to hold what a tokenizer treats in its own way
ODD = ["Don't, won't.", "A.B,C. d'll.", "x<|endoftext|>. y", "ñ.o p, q .", "J̌, İ. ́a", "3,4. 5.,", " ,lead", "\x85a\x1cb"]


def test_words_apart_encode_like_whole_texts():
    from dealflow.llm.tokens import WordTokenizer
    import pyarrow as pa

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, None, "", *[r[1] for r in rows()]]
    ids, lengths = WordTokenizer(path).encode(pa.array(texts, pa.string()), 2)
    whole = Tokenizer.from_file(path)
    expected = [[*whole.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    assert lengths.tolist() == [len(x) for x in expected]
    assert ids.tolist() == sum(expected, [])


@pytest.mark.parametrize("job", [
    simhash.near_duplicates, simhash.without_near_duplicates, lambda d: mixing.taken_words(mixing.mix_sources(d)),
    mixing.mixed_documents, packing.pack_documents,
])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).collect() == []
