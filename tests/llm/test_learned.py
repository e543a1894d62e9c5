"""Language prediction, masked likelihood, exact search and url filter."""

from __future__ import annotations

import collections
import dataclasses
import random

import numpy as np
import pyarrow as pa
import pytest
from corpus import SCHEMA, frame, made_up_text, rows

from dealflow.llm import cover_tree, language, masked_lm, url_filter


def longest_match_phrases(text, sample):
    """Phrases of greedy longest matches; a letter that no match can hold is one by itself."""
    count, at = 0, 0
    while at < len(text):
        end = at
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        count, at = count + 1, max(end, at + 1)
    return count


def test_phrases_are_longest_matches():
    rng = random.Random(1)
    samples = {k: "".join(rng.choices("abcd", weights=w, k=400)) for k, w in {"x": [5, 1, 1, 1], "y": [1, 1, 1, 5]}.items()}
    parser = language.CrossParser(samples)
    texts = ["".join(rng.choices("abcd", k=rng.randint(1, 300))) for _ in range(30)]
    found, sizes = parser.phrases(texts)
    assert sizes.tolist() == [len(t) for t in texts]
    assert found.tolist() == [[longest_match_phrases(t, samples[k]) for k in parser.languages] for t in texts]


def test_unseen_texts_get_their_language(spark):
    rng = random.Random(4)
    letters = {"aa": "abcde", "bb": "cdefg", "cc": "aegik"}
    made_up = [(k, made_up_text(rng, 60, letters[c]), c if k % 2 else None, "s", 1, "", "") for k in range(200) for c in [rng.choice([*letters])]]
    documents = frame(spark, made_up)
    truth = {k: min(letters, key=lambda c: len(set(filter(str.isalpha, t)) - set(letters[c]))) for k, t, *_ in made_up}
    got = language.predict_language(documents, language.labelled_sample(documents)).collect()
    unseen = [r for r in got if r["doc_id"] % 2 == 0]
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in unseen]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in got)


def test_language_of_odd_texts(spark):
    documents = frame(spark, [*rows(), (900, "123 !!", "en", "s", 1, "", ""), (901, "привет мир", None, "s", 1, "", "")])
    samples = language.labelled_sample(documents)
    got = {r["doc_id"]: r["lang_pred"] for r in language.predict_language(documents, samples).collect()}
    assert [got[k] for k in (60, 61, 62, 900)] == ["und"] * 4 and got[901] in samples
    kept = language.in_known_language(documents, samples, 0.0)
    assert kept.schema == documents.schema and kept.count() == len(rows()) + 2 - 4
    assert {r["lang_pred"] for r in language.predict_language(documents, {}).collect()} == {"und"}


def test_rare_labels_leave_other_languages_alone(spark):
    rng = random.Random(6)
    letters = {"aa": "abcde", "bb": "cdefg", "cc": "aegik"}
    # made up: many short texts, one label with a single short text, two with no letter at all
    made_up = [(k, made_up_text(rng, 12 if k % 2 else 60, letters[c]), c if k % 2 else None, "s", 1, "", "")
               for k in range(1200) for c in [[*letters][k // 2 % 3]]]
    made_up += [(5000, "xyz zyx", "rare", "s", 1, "", ""), (5001, "", "none", "s", 1, "", ""), (5002, "123", "digits", "s", 1, "", "")]
    documents = frame(spark, made_up)
    samples = language.labelled_sample(documents, 6000)
    assert sorted(samples) == ["aa", "bb", "cc", "rare"]
    assert all(6000 <= len(samples[k]) < 6500 for k in letters)  # more than 60 of the short texts hold
    got = {r["doc_id"]: r for r in language.predict_language(documents, {**samples, "digits": "123"}).collect()}
    unseen = [k for k in range(0, 1200, 2)]
    assert np.mean([got[k]["lang_pred"] == [*letters][k // 2 % 3] for k in unseen]) > 0.95
    assert np.mean([got[k]["score"] >= 0.02 for k in unseen]) > 0.95
    assert got[5000]["lang_pred"] == "rare"


def plain_log_probability(net, padded, at):
    """Of the word at one place, with every word's share worked out."""
    inner = sum(net.sides[n][padded[at + place]] for n, place in enumerate((-2, -1, 1, 2)))
    hidden = np.tanh(inner.astype(float))
    groups, size = np.exp(hidden @ net.top + net.top_bias), net.out.shape[2]
    shares = [g / groups.sum() * np.exp(hidden @ out + bias) / np.exp(hidden @ out + bias).sum()
              for g, out, bias in zip(groups, net.out, net.bias, strict=True)]
    assert np.concatenate(shares).sum() == pytest.approx(1)
    return np.log(shares[padded[at] // size][padded[at] % size])


def test_network_slopes():
    rng = np.random.default_rng(0)
    net = masked_lm.Network.new(np.array([5.0, 3.0, 2.0, 2.0, 0.0, 1.0]), group=2, hidden=4)
    net = masked_lm.Network(*[getattr(net, f.name).astype(float) for f in dataclasses.fields(net)])
    padded = np.array([6, 6, 0, 1, 2, 0, 1, 5, 3, 3, 0, 6, 6])
    at = np.arange(2, 11)

    def loss():
        return -np.mean([plain_log_probability(net, padded, k) for k in at])

    assert net.log_probabilities(padded, at) == pytest.approx([plain_log_probability(net, padded, k) for k in at], rel=1e-5)
    slopes = net.zeros()
    for where, name, slope in net.slopes(padded, at):
        getattr(slopes, name)[where] += slope
    for f in dataclasses.fields(net):
        values, step = getattr(net, f.name), 1e-6
        for place in np.ndindex(values.shape):
            values[place] += step
            above = loss()
            values[place] -= 2 * step
            below = loss()
            values[place] += step
            assert getattr(slopes, f.name)[place] == pytest.approx((above - below) / (2 * step), abs=1e-7)
    before, past = loss(), net.zeros()
    for _ in range(200):
        net.train(padded, rng.permutation(at), past)
    assert loss() < before / 3


def test_usual_order_scores_higher(spark):
    rng = random.Random(2)
    cycle = ["one", "two", "three", "four", "five", "six"]

    def text(shuffled):
        start = rng.randrange(6)
        words = [cycle[(start + k) % 6] for k in range(120)]
        if shuffled:
            rng.shuffle(words)
        return " ".join(words)

    documents = frame(spark, [*rows(n=5), *[(1000 + k, text(k >= 290), "en", "s", 1, "", "") for k in range(300)]])
    vocabulary, network = masked_lm.learn(documents)
    got = masked_lm.score_documents(documents, vocabulary, network).collect()
    assert len(got) == len(rows(n=5)) + 300
    score = {r["doc_id"]: r for r in got}
    usual, odd = [np.mean([score[1000 + k]["score"] for k in ks]) for ks in (range(290), range(290, 300))]
    assert usual > odd + 0.5
    assert [score[k]["n_words"] for k in (5, 6, 7)] == [0, 0, 0] and score[5]["score"] is None
    alone = masked_lm.score_documents(documents.where("doc_id = 1003"), vocabulary, network).first()
    assert alone["log_likelihood"] == pytest.approx(score[1003]["log_likelihood"], rel=1e-4)


def test_every_word_is_trained_on(spark):
    # made up: eight words in a fixed order, so that every eighth place holds the same word
    documents = frame(spark, [(k, "a b c d e f g h " * 40, "en", "s", 1, "", "") for k in range(40)])
    lexicon, network = masked_lm.learn(documents)
    padded, at = masked_lm.word_numbers(*masked_lm.split_words(pa.array(["a b c d e f g h " * 3])), lexicon.vocabulary)
    assert np.exp(network.log_probabilities(padded, at)[8:16]).min() > 0.5


def test_words_are_counted_as_they_are_looked_up(spark):
    # made up: a capital whose small form differs at a word's end, every kind of white space, texts without words
    texts = ["\u039b\u039f\u0393\u039f\u03a3 a", "\tA\x0b\u03bb\u03bf\u03b3\u03bf\u03c3\r\n", " ", "", None]
    lexicon, _ = masked_lm.learn(frame(spark, [(k, t, "el", "s", 1, "", "") for k, t in enumerate(texts)]))
    flat, _ = masked_lm.split_words(pa.array(texts))
    assert {r["w"]: r["n"] for r in lexicon.counts.collect()} == dict(collections.Counter(flat.to_pylist())) == {"a": 2, "\u03bb\u03bf\u03b3\u03bf\u03c3": 2}


@pytest.mark.parametrize("looked_up", [masked_lm.LOOKED_UP, 1])
def test_every_word_has_its_own_probability(spark, looked_up):
    # made up: as many frequent words as have their own number, and rarer ones with one ending that occur 9 times, once and never
    frequent = " ".join(f"w{k}" for k in range(masked_lm.FREQUENT_WORDS))
    made_up = [(k, frequent, "en", "s", 1, "", "") for k in range(20)] + [(100 + k, "often-xyz", "en", "s", 1, "", "") for k in range(9)]
    made_up += [(200, "once-xyz", "en", "s", 1, "", "")]
    lexicon, network = masked_lm.learn(frame(spark, made_up), looked_up)
    scored = frame(spark, [*made_up, (300, "never-xyz", "en", "s", 1, "", ""), (301, "once-xyz", "en", "s", 1, "", "")])
    got = {r["doc_id"]: r["log_likelihood"] for r in masked_lm.score_documents(scored, lexicon, network).collect()}
    assert len(got) == len(made_up) + 2
    assert got[100] - got[200] == pytest.approx(np.log(10 / 2), rel=1e-4)
    assert got[200] - got[300] == pytest.approx(np.log(2), rel=1e-4) and got[301] == pytest.approx(got[200])


@pytest.mark.parametrize("blocks", [(8192, 2048), (300, 7)])
def test_top_k_equals_brute_force(spark, blocks):
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 0.3, (12, 8))
    data = [(k, [float(x) for x in centres[k % 12] + rng.normal(0, 0.05, 8)]) for k in range(1500)]
    data += [(2000 + k, data[50][1]) for k in range(300)]  # many equal vectors
    odd = [(3000, None), (3050, [None] + [0.1] * 7), (3100, [float("nan")] * 8), (3150, [float("inf")] * 8)]
    frame_ = spark.createDataFrame([(*r, 1) for r in data + odd], "vec_id long, embedding array<float>, score int")
    vectors = cover_tree.scaled_vectors(frame_)
    got = cover_tree.exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), 5, candidate_block=blocks[0], query_block=blocks[1]).collect()
    whole = np.floor(np.array([r[1] for r in data], np.float32).astype(float) * 256)
    ids, expected = np.array([r[0] for r in data]), []
    for i in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        expected += [(ids[i], n, ids[j], scores[j]) for n, j in enumerate(order, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_top_k_of_few_and_none(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in cover_tree.exact_top_k(few, few.where("vec_id = 0"), 5).collect()] == [(0, 1, 1, 0)]
    assert cover_tree.exact_top_k(few.limit(0), few.limit(0), 5).collect() == []


def test_top_k_of_other_lengths_and_repeated_ids(spark):
    data = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (0, [9.0, 0.0]), (1, [3.0, 0.0]), (1, [3.0, 0.0]), (2, [0.0, 1.0]),
            (3, []), (4, []), (5, [7.0])]
    vectors = spark.createDataFrame(data, "vec_id long, vector array<double>")
    got = cover_tree.exact_top_k(vectors, vectors.where("vec_id in (0, 3, 5)"), 5).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 3), (0, 2, 2, 2), (3, 1, 4, 0)]


def page(k, url, *links):
    return k, url, "".join(f"<a href={x}>" for x in links), "x"


def test_rules_hosts_and_paths(spark):
    urls = {
        None: ("", "", None), "no scheme.net/": ("", "", None), "http://A.Net/x?y#z": ("a.net", "/x", "net/"),
        "https://m.example.net/en/1": ("m.example.net", "/en/1", "example.net/en/"), "http://x.net": ("x.net", "", None),
        "http://badexample.com/de/": ("badexample.com", "/de/", None), "http://example.com/de/#t": ("example.com", "/de/", "example.com/de/"),
        "a\nb://u.org/fr/x://y": ("u.org", "/fr/x://y", "org/fr/"), "http://h?q=/de/": ("h", "", None), "://": ("", "", None),
    }
    made_up = [page(k, url) for k, url in enumerate(urls)] * 2
    got = url_filter.judge_urls(spark.createDataFrame(made_up, "page_id long, url string, html string, host string")).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        host, path, rule = [*urls.values()][r["page_id"]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert rule is None or r["verdict"] == url_filter.RULES[rule]


def test_trust_follows_links_and_distrust_goes_against_them(spark):
    made_up = [
        page(0, "http://bad.net/a", "http://worse.net/"), page(1, "http://fan.test/a", "//bad.net/x", "'http://bad.net/y'"),
        page(2, "http://good.org/fr/a", "https://friend.test/"), page(3, "http://friend.test/b", "/own", "http://bad.net/"),
        page(4, "http://quiet.test/b"), (5, "http://quiet.test/c", None, "x"),
    ]
    got = {r["page_id"]: r for r in url_filter.judge_urls(spark.createDataFrame(made_up, "page_id long, url string, html string, host string")).collect()}
    assert {k: r["verdict"] for k, r in got.items()} == {0: "block", 1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow"}
    assert got[3]["trust"] == pytest.approx(0.85) and got[3]["distrust"] == pytest.approx(0.85 / 3)
    assert got[1]["distrust"] == pytest.approx(0.85 * 2 / 3)


def test_unlinked_hosts_do_not_stop_the_waves(spark):
    # made up: many blocked hosts without links; one blocked host that only one other links to; and an
    # allowed host whose trust is split over 200 hosts and meets again in one
    made_up = [page(k, f"http://h{k}.net/") for k in range(400)]
    made_up += [page(1000, "http://fan.test/", "http://bad.net/"), page(1001, "http://bad.net/")]
    made_up += [page(1002, "http://good.org/fr/", *[f"http://m{k}.test/" for k in range(200)])]
    made_up += [page(2000 + k, f"http://m{k}.test/", "http://hub.test/") for k in range(200)] + [page(3000, "http://hub.test/")]
    pages = spark.createDataFrame(made_up, "page_id long, url string, html string, host string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    assert got[1000]["distrust"] == pytest.approx(0.85) and got[1000]["verdict"] == "block"
    assert got[3000]["trust"] == pytest.approx(0.85**2)


def test_empty_tables(spark):
    documents = spark.createDataFrame([], SCHEMA)
    assert language.labelled_sample(documents) == {}
    assert language.in_known_language(documents, {}).collect() == []
    assert masked_lm.score_documents(documents, *masked_lm.learn(documents)).collect() == []
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
