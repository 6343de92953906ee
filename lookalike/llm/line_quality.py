"""Document quality: counting rules, then a line labeller that tells content from boilerplate.

A linear-chain conditional random field labels the lines of a document as
content or boilerplate.  It sees cheap surface features of each line (symbols,
capitals, repetition, separators) and what its neighbours look like.  A document
stays when at least half of its words lie in lines that Viterbi decoding calls
content.  Line labels for training come from document labels: the lines of a
poor document count as boilerplate, those of a good one as content.  The chain
is trained with numpy on all lines of a bounded sample of the labelled documents.

Defined results: a null or blank text has no words and fails the base rules;
a repeated row is judged once for each time it occurs; other columns of the
input are never looked at, so their names cannot clash.  Without labelled rows
of both kinds the labeller accepts every line and only the base rules decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .arrow_text import counts_between, slices, span_hashes, text_bytes, window_hashes, word_bounds

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
TRAINING_DOCUMENTS_PER_CLASS = 400
RUN_LINES = 24  # training cuts texts into runs, so one long text does not pad all others

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), np.arange(65, 91))
LETTER = UPPER | np.isin(np.arange(256), np.arange(97, 123))
DIGIT = np.isin(np.arange(256), np.arange(48, 58))
MARK = np.isin(np.arange(256), list(b"!?=_{}[]~^\\/"))
N_FEATURES = 10
GOOD_SHARE = 0.8  # of the training weight: a good document wrongly dropped costs more than a poor one kept

RESULT = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, "
    "base_failed: boolean, kept: boolean, n_content_words: bigint>"
)


@dataclass(frozen=True)
class LineChain:
    """Weights of the chain: state 1 is content; ``emit`` scores it against boilerplate."""

    emit: np.ndarray
    step: np.ndarray

    def decode(self, features: np.ndarray, n_lines: np.ndarray) -> np.ndarray:
        """The most likely label of every line; documents follow each other, ``n_lines`` long."""
        scores = (features @ self.emit).tolist()
        (bb, bc), (cb, cc) = self.step.tolist()
        labels = np.zeros(len(scores), bool)
        at = 0
        for n in n_lines.tolist():
            junk, content, back = 0.0, 0.0, []
            for i in range(at, at + n):
                to_junk, to_content = cb + content > bb + junk, cc + content >= bc + junk
                back.append((to_junk, to_content))
                junk, content = (
                    (cb + content if to_junk else bb + junk),
                    (cc + content if to_content else bc + junk) + scores[i],
                )
            state = content >= junk
            for i in range(at + n - 1, at - 1, -1):
                labels[i] = state
                state = back[i - at][state]
            at += n
        return labels


ACCEPT_ALL = LineChain(np.zeros(N_FEATURES), np.zeros((2, 2)))


def fit_chain(features: list[np.ndarray], good: np.ndarray, rounds: int = 150, rate: float = 0.2) -> LineChain:
    """Maximum likelihood with a small ridge, by Adam over forward-backward gradients.

    ``features`` has the lines of each text.  All of them count, in successive
    runs; each text of a kind weighs the same, however long it is.
    """
    if not len(features) or good.all() or not good.any():
        return ACCEPT_ALL
    weight = np.where(good, GOOD_SHARE / good.sum(), (1 - GOOD_SHARE) / (~good).sum())
    cuts = [(i, a) for i, f in enumerate(features) for a in range(0, len(f), RUN_LINES)]
    text = np.array([i for i, _ in cuts])
    runs = [features[i][a : a + RUN_LINES] for i, a in cuts]
    weight = weight[text] * [len(run) / len(features[i]) for run, i in zip(runs, text)]
    n, longest = len(runs), max(map(len, runs))
    x = np.zeros((n, longest, N_FEATURES))
    there = np.zeros((n, longest))
    for i, f in enumerate(runs):
        x[i, : len(f)], there[i, : len(f)] = f, 1
    label = good[text].astype(float)
    pairs = (weight * np.maximum(there.sum(1) - 1, 0)) / there.sum(1)
    emit, step = np.zeros(N_FEATURES), np.zeros((2, 2))
    moments = [np.zeros(N_FEATURES + 4), np.zeros(N_FEATURES + 4)]
    for k in range(1, rounds + 1):
        node = np.stack([np.zeros((n, longest)), x @ emit], 2) * there[:, :, None]
        ahead, behind = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        ahead[:, 0] = node[:, 0]
        for t in range(1, longest):
            on = np.logaddexp.reduce(ahead[:, t - 1, :, None] + step, axis=1) + node[:, t]
            ahead[:, t] = np.where(there[:, t, None] > 0, on, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            back = np.logaddexp.reduce(step + (node[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(there[:, t + 1, None] > 0, back, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        content = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * there
        share = weight / there.sum(1)
        g_emit = np.einsum("nt,ntf->f", (label[:, None] * there - content) * share[:, None], x)
        joint = ahead[:, :-1, :, None] + step + (node[:, 1:] + behind[:, 1:])[:, :, None, :]
        joint = np.exp(joint - total[:, None, None, None]) * there[:, 1:, None, None] * share[:, None, None, None]
        g_step = np.diag([(pairs * (1 - label)).sum(), (pairs * label).sum()]) - joint.sum((0, 1))
        g = np.concatenate([g_emit, g_step.ravel()]) - 1e-3 * np.concatenate([emit, step.ravel()])
        moments = [0.9 * moments[0] + 0.1 * g, 0.999 * moments[1] + 0.001 * g * g]
        move = rate * (moments[0] / (1 - 0.9**k)) / (np.sqrt(moments[1] / (1 - 0.999**k)) + 1e-8)
        emit, step = emit + move[:N_FEATURES], step + move[N_FEATURES:].reshape(2, 2)
    return LineChain(emit, step)


def _totals(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of flagged places before each bound."""
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds]


def repeated_words(words: np.ndarray, n_words: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """Which words lie in a window of ``size`` words found twice or more in their text."""
    hashes = window_hashes(words, size)
    text = np.repeat(np.arange(len(n_words)), n_words)
    inside = np.flatnonzero(text[: len(hashes)] == text[size - 1 :][: len(hashes)])
    keys = hashes[inside] + text[inside].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, inside[twice], 1)
    np.add.at(edges, inside[twice] + size, -1)
    return np.cumsum(edges[:-1]) > 0


def describe(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """``(counts by document, line features, words by line, lines by document)`` of a slice.

    Only lines that hold a word are lines here; the others carry nothing to judge.
    """
    starts, ends = word_bounds(data, offsets)
    n_words = counts_between(starts, offsets)
    hashes = span_hashes(data, starts, ends)
    repeated = repeated_words(hashes, n_words)
    echo = np.zeros(len(hashes), bool)
    echo[1:] = hashes[1:] == hashes[:-1]
    edges = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    by_line = np.searchsorted(starts, edges)
    full = np.flatnonzero(np.diff(by_line))
    first, last = edges[full], edges[full + 1]
    words = np.diff(by_line)[full]
    owner = np.searchsorted(offsets, first, "right") - 1
    raw = data.tobytes()
    seen: set[bytes] = set()
    dup, before = np.zeros(len(full), bool), -1
    for i, (doc, a, b) in enumerate(zip(owner.tolist(), first.tolist(), last.tolist())):
        if doc != before:
            seen, before = set(), doc
        line = raw[a : b - (raw[b - 1] == 10)]
        dup[i] = line in seen
        seen.add(line)
    rune = (data & 0xC0) != 0x80
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[starts] += 1
    np.subtract.at(in_word, ends, 1)
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    counts = {
        "n_words": n_words,
        "word_chars": np.diff(_totals(rune & in_word, offsets)),
        "n_symbols": np.diff(_totals(SYMBOLS[data], offsets)),
        "n_dup_lines": np.bincount(owner[dup], minlength=len(n_words)),
        "n_repeat_words": np.diff(_totals(repeated, np.searchsorted(starts, offsets))),
    }

    def per_line(table: np.ndarray) -> np.ndarray:
        sums = _totals(table[data], edges)
        return np.diff(sums)[full]

    size = np.maximum(last - first, 1)
    letters = per_line(LETTER)
    lone = _totals(((ends - starts) == 1) & SYMBOLS[data[starts]], by_line)
    features = np.stack(
        [
            np.ones(len(full)),
            np.log1p(words) / 5,
            10 * per_line(SYMBOLS) / size,
            per_line(UPPER) / np.maximum(letters, 1),
            10 * per_line(MARK) / size,
            np.diff(_totals(repeated, by_line))[full] / np.maximum(words, 1),
            np.diff(_totals(echo, by_line))[full] / np.maximum(words, 1),
            np.diff(lone)[full] / np.maximum(words, 1),
            per_line(DIGIT) / size,
            dup.astype(float),
        ],
        1,
    )
    return counts, features, words, np.bincount(owner, minlength=len(n_words))


def _judge(texts: pa.Array, chain: LineChain) -> pa.StructArray:
    parts: dict[str, list[np.ndarray]] = {}
    for _, _, data, offsets in slices(*text_bytes(texts)):
        counts, features, words, n_lines = describe(data, offsets)
        content = np.bincount(
            np.repeat(np.arange(len(n_lines)), n_lines), words * chain.decode(features, n_lines), len(n_lines)
        ).astype(np.int64)
        n = counts["n_words"]
        failed = (n < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n)
        counts |= {"base_failed": failed, "kept": ~failed & (2 * content >= n), "n_content_words": content}
        for name, values in counts.items():
            parts.setdefault(name, []).append(values)
    names = [field.split(":")[0].strip() for field in RESULT[7:-1].split(",")]
    kinds = [pa.bool_() if name in ("base_failed", "kept") else pa.int64() for name in names]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(parts[c]) if parts else [], k) for c, k in zip(names, kinds)], names
    )


def judge_text(text: Column | str, chain: LineChain) -> Column:
    """A struct column with the counts of a text and whether it stays."""

    def judge(texts: pa.Array) -> pa.Array:
        return _judge(texts, chain)

    return F.arrow_udf(judge, RESULT)(text)


def _line_features(texts: pa.Array) -> pa.Array:
    out = []
    for _, _, data, offsets in slices(*text_bytes(texts)):
        _, features, _, n_lines = describe(data, offsets)
        ends = np.cumsum(n_lines)
        out += [features[e - n : e].astype(np.float32).tobytes() for e, n in zip(ends, n_lines)]
    return pa.array(out, pa.binary())


def train_chain(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCUMENTS_PER_CLASS) -> LineChain:
    """Fit the labeller on at most ``per_class`` documents of each quality (0 and 1).

    The sample takes the smallest hashes of the ids, so it is the same on every
    run, and brings only the features of these documents' lines together.
    """
    known = labels.where(F.col("doc_id").isNotNull()).select("doc_id", "quality").distinct()
    picked = [
        known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for q in (0, 1)
    ]
    sample = F.broadcast(picked[0].unionByName(picked[1]))  # two limits bound it
    rows = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "quality", F.arrow_udf(_line_features, "binary")("text").alias("lines"))
        .orderBy("doc_id", "quality")
        .collect()
    )
    rows = [(np.frombuffer(r["lines"], np.float32).reshape(-1, N_FEATURES), r["quality"] == 1) for r in rows if r["lines"]]
    return fit_chain([f for f, _ in rows], np.array([good for _, good in rows], bool))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents")
    chain = train_chain(docs, read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", judge_text("text", chain).alias("judged")).select("doc_id", "judged.*")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    return docs.where(judge_text("text", train_chain(docs, labels))["kept"])
