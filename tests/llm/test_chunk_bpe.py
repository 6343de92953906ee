"""Encoding by shared chunks against the tokenizers library on whole texts.  All texts are made up."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lookalike.llm import arrow_text, chunk_bpe

PIECES = ["a", "b", " ", "  ", "\n", "\t", "é", "中", "文", "　", "\xa0", "'s", "1", "23", ".", "<|endoftext|>", "word ", "Ünd ", "😀", "\x1c"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], chunk_bpe.TOKENIZER_FILE)


def made_up_texts():
    rng = random.Random(1)
    words = ["".join(rng.choices(PIECES, k=rng.randint(1, 12))) for _ in range(300)]
    texts = ["".join(rng.choices(words, k=rng.randint(0, 400))) for _ in range(120)]
    texts += ["x" * 5000, "ab" * 4000, " " * 5000 + "a", "中文字" * 3000, "", None, "".join(rng.choices("abcdefgh", k=20_000))]
    return texts + ["".join(rng.choices("中文字学习人工", k=5000)) + " end of it"]


def test_ids_equal_those_of_whole_texts(spark, path):
    texts = made_up_texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts + texts[:20])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    library = Tokenizer.from_file(path)
    encoded = frame.select("text", chunk_bpe.encode_text("text", path).alias("found"), chunk_bpe.round_trip("text", path).alias("trip"))
    for text, ids, trip, back in encoded.select("*", chunk_bpe.decode_text("found", path).alias("back")).collect():
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids == expected
        assert back == library.decode(expected, skip_special_tokens=False) == (text or "")
        assert trip["ids_sha256"] == hashlib.sha256(",".join(map(str, expected)).encode()).hexdigest()
        assert trip["decoded_sha256"] == hashlib.sha256(back.encode()).hexdigest() and trip["n_tokens"] == len(expected)


def test_split_characters_decode_like_the_library(spark, path):
    library = Tokenizer.from_file(path)
    ids = library.encode("中文 😀", add_special_tokens=False).ids
    cut = [ids[1:], ids[:-1], [], None]
    frame = spark.createDataFrame([(x,) for x in cut], "ids array<int>").select(chunk_bpe.decode_text("ids", path).alias("t"))
    assert [r["t"] for r in frame.collect()] == [None if x is None else library.decode(x, skip_special_tokens=False) for x in cut]


def test_a_shared_passage_is_encoded_once(path):
    rng = random.Random(2)
    passage = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(4000))
    encoder = chunk_bpe.ChunkEncoder(path)
    list(chunk_bpe._encoded(pa.array([passage]), encoder))
    before = encoder.n_encoded
    again = [f"{i} new start. {passage} and end {i}" for i in range(30)]
    list(chunk_bpe._encoded(pa.array(again), encoder))
    assert before > 20 and encoder.n_encoded - before <= 5 * len(again)


def test_million_spaces_and_a_full_store(path):
    texts = [" " * 1_500_000, "word " * 1000, "other " * 1000]
    encoder = chunk_bpe.ChunkEncoder(path, kept_bytes=10)
    ids = [np.frombuffer(x, "<u4") for one in texts for x in chunk_bpe._encoded(pa.array([one]), encoder)]
    library = Tokenizer.from_file(path)
    assert [len(x) for x in ids] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_cuts_follow_the_content():
    data = np.random.default_rng(4).integers(97, 123, 60_000).astype(np.uint8)
    whole = chunk_bpe.content_cuts(data, np.array([0, len(data)]))
    later = chunk_bpe.content_cuts(data[5000:], np.array([0, len(data) - 5000]))
    assert len(whole) > 60 and (np.diff(whole) >= chunk_bpe.REACH).all()
    assert set((later + 5000).tolist()) <= set(whole.tolist()) and len(later) >= len(whole) * 0.8
    assert not len(chunk_bpe.content_cuts(*arrow_text.text_bytes(pa.array(["a b" * 30_000]))))
