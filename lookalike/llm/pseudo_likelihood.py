"""Masked pseudo-likelihood of documents: how well both neighbours predict every word.

The probability of a word given its neighbours is that of its class, from a small
window network, times the word's share of its class.  A class is a short word's
hash or a longer word's ending, so it needs no table.  The network sees a word
only through its class and its neighbours' classes; the counts of all such triples
in all documents are therefore everything there is to train on, and they fit in a
table of fixed size.  Word shares are counted over all documents too.  A document
scores the sum of its words' log-probabilities.

Every word has its own count, however many there are: the most frequent ones
reach all tasks in a broadcast table, and the others are joined with their
occurrences.  A word that was never counted weighs as much as one seen once.
Words are lower-cased (A-Z) and end at white space.  A null or blank text has no
words and scores 0; repeated rows are scored each on its own; other columns are
not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .arrow_text import counts_between, mix, slices, span_hashes, text_bytes, word_bounds

CLASSES = 64
SIDES = CLASSES + 1  # the last stands for the edge of a text
HIDDEN = 32
FREQUENT_WORDS = 1 << 17  # looked up in the tasks; all others are joined

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass(frozen=True)
class WindowNetwork:
    """One hidden layer over an embedding of each neighbour's class."""

    left: np.ndarray
    right: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def log_probabilities(self) -> np.ndarray:
        """For every pair of neighbouring classes (row ``left * SIDES + right``), those of each class."""
        hidden = np.tanh(self.left[:, None, :] + self.right[None, :, :]).reshape(-1, HIDDEN)
        scores = hidden @ self.out + self.bias
        scores -= scores.max(1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def train_network(triples: np.ndarray, rounds: int = 250, rate: float = 0.03, seed: int = 7) -> WindowNetwork:
    """Fit by Adam to counts of (left, right, class), shaped ``SIDES * SIDES, CLASSES``."""
    rng = np.random.default_rng(seed)
    shapes = [(SIDES, HIDDEN), (SIDES, HIDDEN), (HIDDEN, CLASSES), (CLASSES,)]
    weights = [rng.normal(0, 0.1, shape) for shape in shapes]
    total = triples.sum()
    if not total:
        return WindowNetwork(*weights)
    target = triples / total
    of_pair = target.sum(1, keepdims=True)
    weights[3] = np.log(triples.sum(0) + 1.0)
    first, second = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    for k in range(1, rounds + 1):
        hidden = np.tanh(weights[0][:, None, :] + weights[1][None, :, :]).reshape(-1, HIDDEN)
        scores = hidden @ weights[2] + weights[3]
        chance = np.exp(scores - scores.max(1, keepdims=True))
        wrong = target - of_pair * chance / chance.sum(1, keepdims=True)
        back = ((wrong @ weights[2].T) * (1 - hidden**2)).reshape(SIDES, SIDES, HIDDEN)
        for i, g in enumerate((back.sum(1), back.sum(0), hidden.T @ wrong, wrong.sum(0))):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            weights[i] = weights[i] + rate * (first[i] / (1 - 0.9**k)) / (np.sqrt(second[i] / (1 - 0.999**k)) + 1e-9)
    return WindowNetwork(*weights)


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(word hashes, classes, neighbour pairs, words by text)`` of bounded slices."""
    for _, _, data, offsets in slices(*text_bytes(texts)):
        data = LOWER[data]
        starts, ends = word_bounds(data, offsets)
        hashes = span_hashes(data, starts, ends)
        n_words = counts_between(starts, offsets)
        ending = data[ends - 2].astype(np.uint64) << np.uint64(8) | data[ends - 1] if len(ends) else hashes
        half = np.uint64(CLASSES // 2)
        classes = np.where(ends - starts > 3, half + mix(ending + np.uint64(1)) % half, hashes % half).astype(np.int64)
        before, after = np.full(len(classes), CLASSES), np.full(len(classes), CLASSES)
        before[1:], after[:-1] = classes[:-1], classes[1:]
        full = n_words > 0
        last = np.cumsum(n_words)[full]
        before[last - n_words[full]], after[last - 1] = CLASSES, CLASSES
        yield hashes, classes, before * SIDES + after, n_words


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, triples = [np.zeros(0, np.uint64)], np.zeros(SIDES * SIDES * CLASSES, np.int64)
        for hashes, classes, pairs, _ in _words(batch.column(0)):
            words.append(hashes)
            triples += np.bincount(pairs * CLASSES + classes, minlength=len(triples))
        found, n = np.unique(np.concatenate(words), return_counts=True)
        held = np.flatnonzero(triples)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat([True, False], [len(found), len(held)])),
                pa.array(np.concatenate([found.view(np.int64), held])),
                pa.array(np.concatenate([n, triples[held]])),
            ],
            ["word", "key", "n"],
        )


@dataclass(frozen=True)
class WordModel:
    """What scoring needs: arrays for every task, and the table of all words."""

    by_pair: np.ndarray  # log-probability of each class for each pair of neighbours
    whole: np.ndarray  # log of each class's total count
    words: np.ndarray  # sorted hashes of the frequent words
    logs: np.ndarray  # log of each frequent word's count
    counts: DataFrame  # ``key, n``: the count of every word


def fit(docs: DataFrame, frequent_words: int = FREQUENT_WORDS) -> WordModel:
    """Count words and neighbours over all documents and train the network."""
    counts = materialize(
        docs.select("text").mapInArrow(_count, "word boolean, key long, n long").groupBy("word", "key").agg(F.sum("n").alias("n"))
    )
    triples = np.zeros(SIDES * SIDES * CLASSES)
    for row in counts.where("not word").collect():  # the cells of a table of fixed size
        triples[row["key"]] = row["n"]
    words = counts.where("word").select("key", "n")
    top = words.orderBy(F.desc("n"), "key").limit(frequent_words).toPandas()
    keys = top["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    triples = triples.reshape(-1, CLASSES)
    return WordModel(
        by_pair=train_network(triples).log_probabilities().astype(np.float32).ravel(),
        whole=np.log(triples.sum(0) + 1),  # one more for words that were never counted
        words=keys[order],
        logs=np.log(top["n"].to_numpy(float))[order],
        counts=words,
    )


def score_documents(docs: DataFrame, model: WordModel) -> DataFrame:
    """``doc_id, n_words, log_likelihood`` of each document."""
    # A few megabytes, whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast((model.by_pair, model.whole, model.words, model.logs))

    def score(texts: pa.Array) -> pa.Array:
        by_pair, whole, words, logs = shared.value
        counts, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
        others, n_others = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for hashes, classes, pairs, n_words in _words(texts):
            at = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
            known = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
            each = by_pair[pairs * CLASSES + classes] - whole[classes]
            each[known] += logs[at[known]]
            text = np.repeat(np.arange(len(n_words)), n_words)
            counts.append(n_words)
            sums.append(np.bincount(text, each, len(n_words)))
            others.append(hashes[~known])
            n_others.append(np.bincount(text[~known], minlength=len(n_words)))
        bounds = pa.array(np.cumsum(np.concatenate(n_others)).astype(np.int32))
        keys = pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(others).view(np.int64)))
        columns = [pa.array(np.concatenate(counts)), pa.array(np.concatenate(sums)), keys]
        return pa.StructArray.from_arrays(columns, ["n_words", "known", "others"])

    scored = F.arrow_udf(score, "struct<n_words: bigint, known: double, others: array<bigint>>")("text")
    rows = materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", scored.alias("s")).select("row", "doc_id", "s.*")
    )
    others = (
        rows.select("row", F.explode("others").alias("key"))
        .join(model.counts.where("n > 1"), "key")  # the log of 1 adds nothing
        .groupBy("row")
        .agg(F.sum(F.log("n")).alias("rest"))
    )
    return rows.join(others, "row", "left").select(
        "doc_id", "n_words", (F.col("known") + F.coalesce("rest", F.lit(0.0))).alias("log_likelihood")
    )


def likelihood_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pseudo-log-likelihood of every document, whole and by word."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_documents(docs, fit(docs))
    return scored.withColumn("per_word", F.col("log_likelihood") / F.nullif("n_words", F.lit(0)))
