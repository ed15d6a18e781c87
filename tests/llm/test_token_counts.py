"""Context limits against sums over single documents."""

import random

from tokenizers import Tokenizer

from eventide.llm.token_counts import context_limits, document_token_counts, length_histogram
from eventide.llm.tokens import tokenizer_file


def check(rows, lengths):
    assert sorted(r.context_limit for r in rows) == sorted(set(lengths))
    for r in rows:
        limit = r.context_limit
        assert r.n_documents == lengths.count(limit) and r.n_longer == sum(x > limit for x in lengths)
        assert r.truncated_tokens == sum(min(x, limit) for x in lengths) and r.total_tokens == sum(lengths)
        assert abs(r.share_within - sum(x <= limit for x in lengths) / len(lengths)) < 1e-9


def test_limits(spark):
    pick = random.Random(2)
    lengths = [0, 0, 4095, 4096, 4097, 70_000] + [int(pick.expovariate(1 / 3000)) for _ in range(500)]
    df = spark.createDataFrame([(x,) for x in lengths], "length long").groupBy("length").count().withColumnRenamed("count", "n_documents")
    check(context_limits(df).collect(), lengths)
    assert context_limits(df.limit(0)).count() == 0


def test_documents(spark, data_root):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    check(document_token_counts(spark, f"{data_root}/sf0.001").collect(), [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts])
    odd = spark.createDataFrame([(None, 1), ("", 2), ("a b", 3)], "text string, n long")
    assert {(r.length, r.n_documents) for r in length_histogram(odd, tokenizer_file("word_bpe_49k.json")).collect()} == {(0, 2), (2, 1)}
