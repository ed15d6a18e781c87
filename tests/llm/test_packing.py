"""Sequences: exact token ids, every capacity kept, few sequences."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventide.llm.packing import Capacity, best_fit, pack
from eventide.llm.tokens import WordEncoder, tokenizer_file

PATH = tokenizer_file("word_bpe_49k.json")
TEXTS = [None, "", " ", "One two,  THREE\n\nfour's 'tis 42!", "été ÉTÉ été ΑΣ Σ x y\x1cz\tq", "<|endoftext|> a<|startoftext|>b.<|endoftext|><|endoftext|>, <|ENDOFTEXT|> <|endoftext |>", "a ́b", "x" * 300 + " it's" * 3,
         "words and more words " * 2500, "###$$$ \x85 İstanbul ǅ", "A., b.. .,. K. Å, I\u0307., 7., x\u0301., 's. n't,"]


ENCODER = WordEncoder(PATH)
PLAIN = Tokenizer.from_file(PATH)


def exact(text):
    return [*PLAIN.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("text", TEXTS)
def test_words_encode_like_whole_texts(text):
    encoder = WordEncoder(PATH)
    for _ in range(2):
        assert next(encoder.encode(pa.array([text], pa.string()))).tolist() == exact(text)[:-1]


def test_many_texts_at_once(monkeypatch):
    monkeypatch.setattr("eventide.llm.tokens.BYTES_AT_ONCE", 30)
    texts = pa.array(TEXTS * 3, pa.string())[2:]
    assert [x.tolist() for x in WordEncoder(PATH).encode(texts)] == [exact(t)[:-1] for t in texts.to_pylist()]


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=40))
def test_random_texts(text):
    assert next(ENCODER.encode(pa.array([text]))).tolist() == exact(text)[:-1]


def test_new_words_are_tokenized_together():
    """The words are made up for the test. Normalizing parts the last one into a letter and a mark."""
    words = ["".join("abcdefghij"[int(d)] for d in str(i)) + end for i in range(1000) for end in ("", "!!", ".%%%")]
    encoder, texts = WordEncoder(PATH), []
    tokenizer = encoder.tokenizer
    encoder.tokenizer = SimpleNamespace(encode_batch_fast=lambda batch, **how: texts.extend(batch) or tokenizer.encode_batch_fast(batch, **how))
    assert next(encoder.encode(pa.array([" ".join(words)]))).tolist() == exact(" ".join(words))[:-1]
    assert len(texts) < 10
    assert next(encoder.encode(pa.array(["new \ufb1d words"]))).tolist() == exact("new \ufb1d words")[:-1]


def test_best_fit_keeps_every_capacity():
    lengths = np.random.default_rng(3).integers(1, 101, 3000)
    for capacity in (Capacity(100, 100, 10_000), Capacity(100, 3, 10_000), Capacity(100, 100, 10_000 // 2 + 5000, (1, 1, 1)), Capacity(200, 5, 12_000, (1, .5, .5))):
        sequence = best_fit(lengths, capacity)
        assert np.bincount(sequence, lengths).max() <= capacity.tokens
        assert np.bincount(sequence).max() <= capacity.documents
        assert np.bincount(sequence, lengths**2).max() <= capacity.attention
        assert (np.bincount(sequence) > 0).all()
    assert len(np.unique(best_fit(lengths, Capacity(100, 100, 10_000)))) <= 1.01 * lengths.sum() / 100 + 1
    with pytest.raises(ValueError):
        best_fit(np.array([101]), Capacity(100, 100, 10_000))


def test_documents_sorted_by_length_fill_sequences(spark):
    df = spark.range(1400).selectExpr("id AS doc_id", "repeat('a ', IF(id < 700, 109, 89)) AS text").coalesce(1)
    got = pack(df, PATH, Capacity(204, 204, 204 * 204), window_tokens=20_000).select("length", "sequence_id").collect()
    assert {r.length for r in got} == {110, 90}
    assert len({r.sequence_id for r in got}) <= 1.03 * 700


@pytest.mark.parametrize("window", [1 << 22, 4000])
def test_pieces_rebuild_every_document(spark, window):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 3)] + [(None, "no id", "y"), (3, "same id", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, offset string").repartition(3)
    got = pack(df, PATH, Capacity(512, 512, 512 * 512), window_tokens=window).collect()
    sequences = {}
    for r in got:
        assert r.length == len(r.ids) // 4 <= 512 and r.start == 512 * r.piece
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
    for i, text, _ in rows[:len(TEXTS) * 3]:
        if i != 3:
            pieces = sorted((r.piece, bytes(r.ids)) for r in got if r.doc_id == i)
            assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == exact(text)
    assert sum(r.doc_id is None for r in got) == 1 and sum(r.doc_id == 3 for r in got) == 2
    assert pack(df.limit(0), PATH).count() == 0
