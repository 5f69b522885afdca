"""BPE tokens against the tokenizers library, and decoded texts against the originals."""

from __future__ import annotations

import gc
import os
import random

import pytest
from tokenizers import Tokenizer

from cohortlens.llm import bpe


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return bpe.BytePairEncoder(tokenizer_file)


def texts():
    # Invented texts; odd spacing, quotes and rare characters are on purpose.
    draw = random.Random(7)
    fixed = [
        "it's we'll 'select'd  x 's\n's ''s don't  \n  y", "", None, "  ", "<|endoftext|>", "a<|endoftext|> b <|endoftext|><|endoftext|>",
        "'re'll'", "'", "a'", "é 　 x\t\ty 'S ½ 12٣ 中文 \U0001f44d\U0001f3fd", "\0 \0\0 a\0", "a" * 5000,
        "ab1x" * 3000 + "anonreti" * 4000,
    ]
    small = ["".join(draw.choices(" \n\t'strevldmabc12.,!é中", k=draw.randrange(40))) for _ in range(5000)]
    rare = ["".join(map(chr, draw.choices([*range(0xD800), *range(0xE000, 0x110000)], k=20))) for _ in range(3000)]
    joined = ["".join(draw.choices("aeinrst hold", k=60)) for _ in range(3000)]
    return fixed + small + rare + joined


def test_same_ids_as_the_library(encoder, tokenizer_file):
    given = texts()
    library = Tokenizer.from_file(tokenizer_file)
    ids, counts = encoder.encode(given)
    want = library.encode_batch([t or "" for t in given], add_special_tokens=False)
    ends = counts.cumsum()
    assert [ids[b - n : b].tolist() for b, n in zip(ends, counts)] == [w.ids for w in want]
    assert list(encoder.decode(ids, counts)) == [t or "" for t in given]


def test_both_exact_merges_agree(encoder):
    draw = random.Random(3)
    words = ["".join(draw.choices("aeinrstho", k=draw.randrange(1, 60))).encode() for _ in range(500)]
    assert [t.tolist() for t in encoder.merge_many(words)] == [encoder.merge_long(w).tolist() for w in words]


def test_bytes_that_are_no_text_decode_like_the_library(encoder, tokenizer_file):
    library, draw = Tokenizer.from_file(tokenizer_file), random.Random(5)
    runs = [draw.choices(range(50_257), k=30) for _ in range(300)]
    import numpy as np

    got = encoder.decode(np.concatenate(runs), np.full(300, 30))
    assert list(got) == [library.decode(r, skip_special_tokens=False) for r in runs]


def test_remembered_words_take_bounded_memory(encoder, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 100_000, raising=False)
    encoder.encode(["the same few words"])
    before = encoder.encode(["the same few words"])[0].tolist()
    for k in range(5):
        encoder.encode([f"{k}" + "ab" * 20_000])  # invented: single words of 40,000 letters
    assert sum(map(len, encoder.remembered)) <= 100_000
    assert encoder.encode(["the same few words"])[0].tolist() == before


def test_a_task_leaves_no_words_in_its_worker(spark, tokenizer_file):
    docs = spark.createDataFrame([(k, f"word{k} and more") for k in range(50)], "doc_id long, text string").coalesce(1)

    def words_left(batches):
        import pyarrow as pa

        for _ in batches:
            held = [len(x.remembered) for x in gc.get_objects() if isinstance(x, bpe.BytePairEncoder)]
            yield pa.RecordBatch.from_pydict({"n": pa.array([sum(held)], pa.int64())})

    assert bpe.encode_texts(docs, tokenizer_file).count() == 50
    bpe.encode_texts(docs, tokenizer_file).collect()
    assert all(r.n == 0 for r in spark.range(2).repartition(2).mapInArrow(words_left, "n long").collect())


def test_tables(spark, tokenizer_file):
    rows = [(1, "a b", 1), (1, "a b", 1), (2, None, 2), (None, "", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    found = bpe.encode_texts(docs, tokenizer_file)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, [64, 275], "a b")] * 2 + [(2, [], ""), (None, [], "")], key=str)
    assert [r.n_tokens for r in bpe.token_digests(docs, tokenizer_file).orderBy("doc_id").collect()] == [0, 2, 2, 0]
    assert bpe.encode_texts(docs.limit(0), tokenizer_file).count() == 0
