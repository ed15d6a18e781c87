"""The whole pipeline on a small corpus that is made up for the test."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from eventide.llm.tokens import tokenizer_file


@pytest.fixture
def corpus(spark, tmp_path):
    rng = random.Random(4)
    words = ["".join(rng.choices(["ba", "lo", "mi", "tar", "en", "su"], k=3)) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = {i: prose(rng.randrange(30, 200)) for i in range(120)}
    texts |= {i: texts[i] + " grumpf snarl grumpfen" for i in range(0, 60, 3)}  # toxic
    item = prose(15)
    texts |= {200: texts[61], 201: f"{texts[62]} {item} {texts[64]}", 202: None, 203: "12 !", 204: prose(3000)}
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 60 and i % 3 == 0)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), texts


def test_sequences_hold_the_clean_documents(spark, corpus):
    folder, texts = corpus
    rows = corpus_pipeline.run(spark, folder).collect()
    clean = {i for i in range(120) if i >= 60 or i % 3} | {204}
    assert {r.doc_id for r in rows} == clean
    plain = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for i in clean:
        ids = b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece))
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(texts[i], add_special_tokens=False).ids, 0]


def test_an_empty_corpus(spark, corpus, tmp_path):
    folder, _ = corpus
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/empty/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
