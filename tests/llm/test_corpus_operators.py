"""The corpus operators against brute force on small rows, odd ones included.

All texts, ids and credentials here are made up for the tests.
"""

import collections
import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from lookalike.llm import (
    byte_bpe,
    credentials,
    licenses,
    line_dedup,
    line_quality,
    packing,
    projection_search,
    pseudo_likelihood,
    repeats,
    shingle_join,
    tokens,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RNG = np.random.default_rng(5)
BASE = " ".join(f"word{i}" for i in RNG.integers(0, 900, 150))
KEY = "AKIA" + "ABCD1234EFGH5678"
TEXTS = [
    (1, BASE),
    (2, BASE),  # an exact copy
    (2, BASE),  # a repeated row
    (3, BASE.replace("word7 ", "other ", 1) + " end"),
    (4, " ".join(f"far{i}" for i in range(130)) + " " + BASE[200:900]),
    (5, None),
    (6, ""),
    (7, " \n\t "),
    (None, "a row without an id"),
    (8, "éà ß 中文 😀  two  spaces\n\nßé"),
    (9, "same line of some words here\nsame line of some words here\nanother line"),
    (10, "x " * 3000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, n int").repartition(3)


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_repeated_strings_match_brute_force(docs):
    raw = [(i, (t or "").encode()) for i, t in TEXTS]
    seen = collections.Counter(t[p : p + 400] for _, t in raw for p in range(len(t) - 399))
    expected = []
    for i, t in raw:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 399):
            if seen[t[p : p + 400]] > 1:
                gone[p : p + 400] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected.append((i, len(t), int(gone.sum()), runs, kept))
    got = [(*r[:4], bytes(r[4])) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_near_duplicates_match_all_pairs(docs):
    def shingles(text):
        words = WORD.findall(text or "")
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [(i, shingles(t)) for i, t in TEXTS]
    least = {}
    for i, a in sets:
        near = [j for j, b in sets if a and j is not None and 100 * len(a & b) >= 80 * len(a | b)]
        least[i] = min(near, default=i if not a else None)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), least[i]) for i, s in sets}


def test_one_row_of_each_group_stays(docs):
    kept = shingle_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(1) == 1 and not {2, 3} & set(ids) and {4, 5, 6, 7, 8, 9, 10} <= set(ids)


def test_quality_counts_and_training(spark, docs, tiny):
    got = {r["doc_id"]: r["j"] for r in docs.select("doc_id", line_quality.judge_text("text", line_quality.ACCEPT_ALL).alias("j")).collect()}
    assert got[5]["n_words"] == 0 and got[5]["base_failed"] and not got[5]["kept"]
    assert got[10]["n_repeat_words"] == 3000 and got[10]["base_failed"]
    assert got[9]["n_dup_lines"] == 1
    assert got[1]["kept"]
    report = line_quality.quality_report(spark, tiny).join(spark.read.parquet(os.path.join(tiny, "labels.parquet")), "doc_id")
    clean = report.where("quality = 1 and not base_failed")
    assert clean.where("kept").count() >= 0.9 * clean.count()


def test_training_sees_the_end_of_long_texts(spark):
    # Made-up texts that differ only after their thirtieth line.
    start = "".join(f"line {i} has some plain words\n" for i in range(30))
    rows = [(i, start + ("# | * & menu\n" * 10 if i % 2 else "and ends well\n")) for i in range(8)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in rows], "doc_id long, quality int")
    chain = line_quality.train_chain(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    assert chain.emit[2] < -0.1  # the weight of symbols


def test_weak_secrets_need_company():
    weak = "k9" + "aB3" * 12
    alone, near = f"see {weak} there", f"id {KEY} and {weak} there"
    assert credentials.find_secrets(alone) == []
    assert [k for k, _, _ in credentials.find_secrets(near)] == [1, 3]
    assert [k for k, _, _ in credentials.find_secrets(f"id {KEY}\n\nand {weak} there")] == [1]


def test_settings_belong_together_over_blank_lines_and_distance():
    secret = "k9" + "aB3" * 12  # made up, like the identifier
    apart = f"Access key ID: {KEY}\n\nSecret access key: {secret}\n"
    far = f"id = {KEY}\n" + "colour = blue\n" * 40 + f"value = {secret}\n"
    for text in (apart, far):
        assert [text[a:b] for _, a, b in credentials.find_secrets(text)] == [KEY, secret]
    assert len(credentials.find_secrets(f"[one]\nid = {KEY}\n\n[two]\nvalue = {secret}\n")) == 1


def test_redaction_masks_only_secrets(spark):
    rows = [(1, f"é id {KEY} end"), (2, "clean text"), (3, None), (4, 'token = "0123456789abcdef0123"!')]
    got = dict(map(tuple, credentials.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert got == {1: "é id [secret] end", 2: "clean text", 3: None, 4: '[secret]"!'}


def test_neighbours_match_brute_force(spark):
    vectors = RNG.normal(size=(700, 12)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [None] * 12), (1004, [1.0])]
    found = projection_search.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = collections.defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    exact, hits = vectors.astype(float), 0
    for q in range(0, 700, 20):
        order = np.lexsort((np.arange(700), -(exact @ exact[q])))
        hits += len(set(order[order != q][:20].tolist()) & set(got[q]))
    assert set(got) == set(range(0, 700, 20)) and hits >= 0.9 * 20 * 35


def test_packing_is_whole_and_tight(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE)
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode_special_tokens = True
    packed = packing.pack_pieces(packing.token_pieces(docs, ranks)).toPandas()
    lengths = sorted(len(encoder.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in TEXTS)
    assert packed["length"].sum() == sum(lengths)
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= 1024
    assert packed["sequence_id"].nunique() <= -(-sum(lengths) // 1024) + 1


def test_word_order_raises_the_likelihood(spark):
    rows = [(i, " ".join(f"{a} {b}" for a, b in zip(["der", "die"] * 30, RNG.choice(["hausung", "baumheit"], 60)))) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    model = pseudo_likelihood.fit(frame)
    mixed = " ".join(sorted(rows[0][1].split()))
    pair = spark.createDataFrame([(1, rows[0][1]), (2, mixed), (3, None)], "doc_id long, text string")
    score = {r["doc_id"]: r["log_likelihood"] for r in pseudo_likelihood.score_documents(pair, model).collect()}
    assert score[1] > score[2] and score[3] == 0


def test_every_word_has_its_own_count(spark):
    # Made-up words of one class (same ending), all but one beyond the broadcast table.
    counts = {"topword": 50, "midword": 20, "lowword": 4, "oneword": 1}
    rows = [(i, w) for i, w in enumerate(w for w, n in counts.items() for _ in range(n))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    pair = spark.createDataFrame([(w, w) for w in [*counts, "newword"]], "doc_id string, text string")
    for frequent in (1, 100):
        model = pseudo_likelihood.fit(frame, frequent)
        score = {r["doc_id"]: r["log_likelihood"] for r in pseudo_likelihood.score_documents(pair, model).collect()}
        for word, n in (counts | {"newword": 1}).items():
            assert score[word] - score["oneword"] == pytest.approx(np.log(n))


def test_byte_pairs_round_trip(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    reference = tiktoken.Encoding("t", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=tokens.read_ranks(path), special_tokens={})
    rows = docs.select("text", byte_bpe.encode_text("text", path).alias("e"), byte_bpe.round_trip("text", path).alias("r"))
    for text, encoded, trip in rows.select("*", byte_bpe.decode_text("e.ids", path).alias("d")).drop("d").collect():
        assert encoded["ids"] == reference.encode_ordinary(text or "")
        assert trip["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
        assert all(0 <= s < len(text) for s in encoded["starts"])


def test_licence_names_and_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    rows = [(1, notice), (2, "Under the MIT License, CC-BY."), (3, None), (4, "permission to stay is granted")]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1]["labels"] == "mit" and got[1]["base_labels"] == ""
    assert (got[2]["labels"], got[2]["n_base"], got[2]["first_word"], got[2]["last_word"]) == ("cc-by,mit", 2, 2, 4)
    assert got[3]["n_words"] == 0 and got[4]["labels"] == ""


def test_a_file_with_two_notices_has_both_labels(spark):
    both = " ".join(notice for label, _, notice in licenses.NOTICES if label in ("mit", "bsd"))
    rows = [(1, both), *[(i, "some other text") for i in range(2, 9)]]
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == "bsd,mit" and got[2] == ""


def test_rarity_counts_every_document(spark):
    # Made up: "person" is an everyday word here, but only in texts without a word of licences.
    notice = next(n for label, _, n in licenses.NOTICES if label == "mit")
    rows = [(1, notice), (2, notice.replace("person", "being")), *[(i, "a person came") for i in range(3, 60)]]
    hits = licenses.word_hits(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    score = {r["row"]: r["score"] for r in licenses.notice_scores(hits).where("label = 'mit'").collect()}
    assert score[0] == 1 and score[1] > 0.99


def test_repeated_lines_go(docs):
    cut = line_dedup.drop_repeated_lines(docs)
    got = {r["doc_id"]: (r["n_dropped_lines"], r["text"]) for r in cut.collect()}
    assert cut.columns == [*docs.columns, "n_dropped_lines"]
    assert got[9] == (1, "same line of some words here\nanother line")
    assert got[1] == (0, BASE) and got[2] == (1, "") and got[3] == (1, "") and got[5] == (0, None)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for operator in (repeats.remove_repeats, shingle_join.near_duplicates, licenses.scan_licenses, line_dedup.drop_repeated_lines):
        assert operator(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert projection_search.nearest_neighbours(vectors).count() == 0


def test_pipeline_packs_what_it_keeps(spark, tiny):
    packed = corpus_pipeline.run(spark, tiny)
    assert packed.count() > 0 and packed.where("length > 1024").count() == 0
