"""Scores texts by masked pseudo-likelihood.

A small network predicts every word from the words on both sides of it, never
from itself. The sum of the conditional log-probabilities of all words scores the
text. Words are counted over the whole corpus: the network predicts frequent ones
themselves and of others the ending, and the counts tell how probable each word is
among those with its ending. The network is written in numpy. Each task trains a copy
on all words of its own documents, the copies are averaged in stages on the
executors, and only the average reaches the driver. Every word is counted
and trained on. As each input partition has its own copy, scores change a little when the
same documents are stored in other files.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.batches import bound_batches, small_batches
from dealflow.sources.storage import ensure_checkpoint_dir

#: Words are predicted in two steps, first the group and then the word in it.
GROUPS = 64
GROUP = 64
ENDINGS = 64
FREQUENT_WORDS = GROUPS * GROUP - ENDINGS
#: Words that are at least one in so many of the corpus are looked up where texts are scored; the
#: counts of rarer ones are joined.
LOOKED_UP = 500_000
REACH = 2
HIDDEN = 16
#: Places in one step of training; the first steps are smaller, so that short corpora get several.
BATCH = 4096
FIRST_BATCH = 128
RATE = 0.05
#: Copies of the network that one task averages.
AVERAGED = 16
CHUNK = 1 << 12


def _log_share(logits: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Log-probability of the word numbered ``right`` in each column; changes ``logits``.

    Each place is a column, as numpy goes through whole rows much faster than across many short ones."""
    logits -= logits.max(axis=0)
    found = logits[right, np.arange(len(right))]
    return found - np.log(np.exp(logits, out=logits).sum(axis=0))


def _errors(logits: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Slopes of the mean loss by the logits, where ``right`` are the words that were to be found; changes ``logits``."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / (len(right) * logits.sum(axis=0))
    logits[right, np.arange(len(right))] -= 1 / len(right)
    return logits


@dataclass
class Network:
    """``sides`` [place, word, hidden]: what a word at each place around the gap adds. ``top`` [hidden, group] and
    ``top_bias`` give the logits of the gap's group, ``out`` [group, hidden, place] and ``bias`` those of the word in it."""

    sides: np.ndarray
    top: np.ndarray
    top_bias: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, counts: np.ndarray, group: int = GROUP, hidden: int = HIDDEN, reach: int = REACH) -> Network:
        """Starts from the words' own frequencies. One more word stands beyond a text's ends."""
        rng = np.random.default_rng(7)
        shares = (counts + 1.0).reshape(-1, group)

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        logs = [np.log(x).astype(np.float32) for x in (shares.sum(axis=1) / shares.sum(), shares / shares.sum(axis=1, keepdims=True))]
        return cls(draw(2 * reach, len(counts) + 1, hidden), draw(hidden, len(shares)), logs[0], draw(len(shares), hidden, group), logs[1])

    def zeros(self) -> Network:
        return Network(*[np.zeros_like(getattr(self, f.name)) for f in fields(self)])

    @property
    def places(self) -> list[int]:
        reach = len(self.sides) // 2
        return [*range(-reach, 0), *range(1, reach + 1)]

    def hidden(self, padded: np.ndarray, at: np.ndarray) -> np.ndarray:
        """A row of hidden values for each place, and a last 1 that the biases are multiplied with."""
        found = np.ones((len(at), self.sides.shape[2] + 1), self.sides.dtype)
        near = [side.take(padded.take(at + place), axis=0) for side, place in zip(self.sides, self.places, strict=True)]
        np.tanh(sum(near[1:], near[0]), out=found[:, :-1])
        return found

    def _weights(self) -> tuple[np.ndarray, np.ndarray]:
        """``top`` and ``out`` with their biases as the last row."""
        return np.vstack([self.top, self.top_bias]), np.concatenate([self.out, self.bias[:, None]], axis=1)

    def _groups(self, words: np.ndarray) -> list[tuple[int, slice]]:
        """Where each group lies in sorted ``words``."""
        edges = np.searchsorted(words, np.arange(len(self.out) + 1) * self.out.shape[2]).tolist()
        return [(g, slice(a, b)) for g, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a]

    @staticmethod
    def _logits(hidden: np.ndarray, groups: list[tuple[int, slice]], out: np.ndarray) -> np.ndarray:
        """Of all words of each place's own group."""
        logits = np.empty((out.shape[2], len(hidden)), hidden.dtype)
        for g, part in groups:
            np.matmul(out[g].T, hidden[part].T, out=logits[:, part])
        return logits

    def log_probabilities(self, padded: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Of the words at places ``at`` of ``padded``, given the words around them."""
        found, size = np.empty(len(at), np.float32), self.out.shape[2]
        top, out = self._weights()
        for k in range(0, len(at), CHUNK):
            order = k + np.argsort(padded[at[k : k + CHUNK]], kind="stable")
            words, hidden = padded[at[order]], self.hidden(padded, at[order])
            group, place = np.divmod(words, size)
            inner = _log_share(self._logits(hidden, self._groups(words), out), place)
            found[order] = _log_share(top.T @ hidden.T, group) + inner
        return found

    def slopes(self, padded: np.ndarray, at: np.ndarray) -> list[tuple[np.ndarray | tuple, str, np.ndarray]]:
        """Which part of which array changes, and the slope there of the mean loss over places ``at``."""
        own = at[np.argsort(padded[at], kind="stable")]
        words, hidden = padded[own], self.hidden(padded, own)
        group, place = np.divmod(words, self.out.shape[2])
        top, out = self._weights()
        errors = _errors(top.T @ hidden.T, group)
        inner, slope = errors.T @ self.top.T, (errors @ hidden).T
        found = [(..., "top", slope[:-1]), (..., "top_bias", slope[-1])]
        groups = self._groups(words)
        errors = _errors(self._logits(hidden, groups, out), place)
        slope = np.zeros_like(out)
        for g, part in groups:
            inner[part] += errors[:, part].T @ self.out[g].T
            np.matmul(hidden[part].T, errors[:, part].T, out=slope[g])
        found += [(..., "out", slope[:, :-1]), (..., "bias", slope[:, -1])]
        inner *= 1 - hidden[:, :-1] ** 2
        for n, place in enumerate(self.places):
            near = padded[own + place]
            order = np.argsort(near, kind="stable")
            near = near[order]
            starts = np.flatnonzero(np.diff(near, prepend=-1))
            found.append(((n, near[starts]), "sides", np.add.reduceat(inner.take(order, axis=0), starts, axis=0)))
        return found

    def train(self, padded: np.ndarray, at: np.ndarray, past: Network) -> None:
        """One pass over the places in small batches, with steps scaled by past slopes."""
        done = 0
        while done < len(at):
            own = at[done : done + min(BATCH, FIRST_BATCH + done // 4)]
            part = len(own) / BATCH  # slopes of few places vary more
            for where, name, slope in self.slopes(padded, own):
                seen = getattr(past, name)[where] + part * slope**2
                getattr(past, name)[where] = seen
                getattr(self, name)[where] -= RATE * part**0.5 * slope / (np.sqrt(seen) + 1e-6)
            done += len(own)

    def to_bytes(self) -> bytes:
        return b"".join(getattr(self, f.name).tobytes() for f in fields(self))

    def from_bytes(self, data: bytes) -> Network:
        flat, out, at = np.frombuffer(data, np.float32), [], 0
        for f in fields(self):
            own = getattr(self, f.name)
            out.append(flat[at : at + own.size].reshape(own.shape).copy())
            at += own.size
        return Network(*out)


def last_bytes(words: pa.StringArray) -> np.ndarray:
    """Sum of each word's last three bytes."""
    _, edges, data = words.buffers()
    edges = np.frombuffer(edges, np.int32)[words.offset : words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int32)
    data = np.append(np.frombuffer(data or b"", np.uint8), np.uint8(0)).astype(int)  # the last one stands for a missing byte
    return sum(data[np.where(edges[1:] - k >= edges[:-1], edges[1:] - k, -1)] for k in (1, 2, 3))


@dataclass
class Vocabulary:
    """Frequent words by number; any other word has a number by its ending."""

    words: list[str]

    def numbers(self, tokens: pa.Array) -> np.ndarray:
        different = tokens.dictionary_encode()
        known = pc.index_in(different.dictionary, pa.array(self.words, pa.string()))
        rare = FREQUENT_WORDS + last_bytes(different.dictionary) % ENDINGS
        number = np.where(pc.is_valid(known).to_numpy(False), pc.fill_null(known, 0).to_numpy(), rare)
        return number.astype(np.int16)[different.indices.to_numpy()]


@dataclass
class WordShares:
    """How probable words are among all with their number. A word that was counted n times has n + 1
    parts of its number's ``parts``, one that was never seen has 1."""

    words: pa.Array
    logs: np.ndarray
    parts: np.ndarray

    def of(self, words: pa.Array, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each word, and whether log(n + 1) is still to be added to it."""
        ending = numbers >= FREQUENT_WORDS
        own, unknown = np.zeros(len(words)), np.zeros(len(words), bool)
        at = pc.fill_null(pc.index_in(words.filter(pa.array(ending)), self.words), len(self.logs)).to_numpy()
        own[ending] = np.append(self.logs, 0.0)[at] - np.log(self.parts)[numbers[ending]]
        unknown[ending] = at == len(self.logs)
        return own, unknown


@dataclass
class Lexicon:
    """``counts`` has every word ``w`` of the corpus and how often it occurs, ``n``."""

    vocabulary: Vocabulary
    shares: WordShares
    counts: DataFrame


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and the number of words of each text."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = split.flatten()
    empty = pc.equal(flat, "").to_numpy(False)
    if empty.any():  # a text without words splits into one empty word
        owner = np.repeat(np.arange(len(counts)), counts)
        counts = counts - np.bincount(owner[empty], minlength=len(counts))
        flat = flat.filter(pa.array(~empty))
    return flat, counts


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in each batch of texts, split as for training and scoring."""
    for batch in small_batches(batches, 0):
        found = pc.value_counts(split_words(batch.column(0))[0])
        yield pa.RecordBatch.from_arrays(found.flatten(), ["w", "n"])


def word_numbers(flat: pa.Array, counts: np.ndarray, vocabulary: Vocabulary, reach: int = REACH) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts with ``reach`` marks around each, and the places of the words."""
    mark = FREQUENT_WORDS + ENDINGS
    padded = np.full(counts.sum() + reach * (len(counts) + 1), mark, np.int16)  # sorts faster than wider numbers
    at = np.arange(counts.sum()) + reach * (np.repeat(np.arange(len(counts)), counts) + 1)
    padded[at] = vocabulary.numbers(flat) if len(flat) else 0
    return padded, at


def word_shares(counts: DataFrame, total: int, vocabulary: Vocabulary, looked_up: int = LOOKED_UP) -> WordShares:
    """At most ``looked_up`` words reach the driver."""
    size = FREQUENT_WORDS + ENDINGS

    def parts(batches):
        found = np.zeros(size, np.int64)
        for batch in batches:
            if batch.num_rows:
                np.add.at(found, vocabulary.numbers(batch.column(0)), batch.column(1).to_numpy() + 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(found)], ["number", "parts"])

    sums = counts.select("w", "n").mapInArrow(parts, "number int, parts long").groupBy("number").agg(F.sum("parts").alias("parts"))
    all_parts = np.ones(size)
    for r in sums.collect():
        all_parts[r["number"]] += r["parts"]
    often = counts.where(F.col("n") * looked_up >= total).select("w", "n").toArrow().combine_chunks()
    words = pa.array(often["w"].to_pylist(), pa.string())
    return WordShares(words, np.log1p(often["n"].to_numpy().astype(float)), all_parts)


def learn(documents: DataFrame, looked_up: int = LOOKED_UP) -> tuple[Lexicon, Network]:
    """Counts the words of all texts and trains the network on all of them."""
    ensure_checkpoint_dir(documents.sparkSession)
    bound_batches(documents.sparkSession)
    texts = documents.select(F.col("text").cast("string"))
    counts = texts.mapInArrow(count_words, "w string, n long").groupBy("w").agg(F.sum("n").alias("n")).checkpoint()
    common = counts.orderBy(F.desc("n"), "w").limit(FREQUENT_WORDS).collect()
    vocabulary = Vocabulary([r["w"] for r in common])
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rest = max(total - sum(r["n"] for r in common), 0) / ENDINGS
    unused = [0] * (FREQUENT_WORDS - len(common))
    start = Network.new(np.array([r["n"] for r in common] + unused + [rest] * ENDINGS, float))

    def train(batches):
        own, past = start.from_bytes(start.to_bytes()), start.zeros()
        places = 0
        for batch in small_batches(batches, 0):
            padded, at = word_numbers(*split_words(batch.column(0)), vocabulary)
            own.train(padded, np.random.default_rng(len(at)).permutation(at), past)
            places += len(at)
        if places:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "places": [places], "network": [own.to_bytes()]})

    def average(frame: pd.DataFrame) -> pd.DataFrame:
        weight = frame["places"].to_numpy(float)
        total = sum(np.frombuffer(b, np.float32) * np.float32(w / weight.sum()) for b, w in zip(frame["network"], weight, strict=True))
        return pd.DataFrame({"part": [frame["part"].iloc[0] // AVERAGED], "places": [int(weight.sum())], "network": [total.tobytes()]})

    schema = "part long, places long, network binary"
    copies = texts.mapInArrow(train, schema).checkpoint()
    most = copies.agg(F.max("part")).first()[0]
    while most:
        copies = copies.groupBy((F.col("part") / AVERAGED).cast("long").alias("g")).applyInPandas(average, schema)
        most //= AVERAGED
    trained = copies.collect()
    lexicon = Lexicon(vocabulary, word_shares(counts, total, vocabulary, looked_up), counts)
    return lexicon, start.from_bytes(trained[0]["network"]) if trained else start


def score_documents(documents: DataFrame, lexicon: Lexicon, network: Network) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (sum over all words of the whole text) and ``score``, its
    mean for each word; higher is more usual. Texts that are NULL or have no words have 0 words,
    likelihood 0 and a NULL score. Repeated rows score alike. Other columns are not read."""
    vocabulary, shares = lexicon.vocabulary, lexicon.shares

    def run(batches):
        for batch in small_batches(batches, 1):
            flat, counts = split_words(batch.column(1))
            padded, at = word_numbers(flat, counts, vocabulary)
            own, rare = shares.of(flat, padded[at])
            sums = np.concatenate([[0], np.cumsum(network.log_probabilities(padded, at) + own, dtype=np.float64)])
            ends = np.cumsum(counts)
            rare_ends = np.concatenate([[0], np.cumsum(rare)])[np.concatenate([[0], ends])]
            rare_words = pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), flat.filter(pa.array(rare)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), pa.array(sums[ends] - sums[ends - counts]), rare_words],
                ["doc_id", "n_words", "likelihood", "rare"],
            )

    ensure_checkpoint_dir(documents.sparkSession)
    bound_batches(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, n_words long, likelihood double, rare array<string>"
    ).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    # a word that was never seen would add log(1)
    rare = scored.select("row", F.explode("rare").alias("w")).join(lexicon.counts, "w").groupBy("row").agg(
        F.sum(F.log1p("n")).alias("more")
    )
    total = F.col("likelihood") + F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("score")
    )
