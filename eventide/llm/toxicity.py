"""Toxicity scores from the nearest labelled examples.

A document is compared with labelled examples by the cosine of their TF-IDF vectors, over the
words and word beginnings that set toxic examples apart. The nearest examples vote, each
with its similarity as weight, and are returned as evidence.

The examples are a bounded sample, so their inverted index is broadcast. It is cut into blocks of
examples, and keeps the largest weight of each term in each block: a search reads blocks in
the order of their upper bounds and stops when no other block can hold a nearer example,
which gives the exact nearest ones.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import ensure_checkpoint_folder

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (3, 4, 5, 6)
BLOCK = 64
NEIGHBOURS = 10


def word_terms(word: str) -> list[str]:
    """A word as a whole, marked by a final space, and its beginnings."""
    return [f"{word} ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


class Vectorizer:
    """Counts the chosen terms of a text. Most words have none, which their first letters tell."""

    def __init__(self, terms: Sequence[str]):
        self.number = {t: i for i, t in enumerate(terms)}
        self.starts = {t.rstrip()[:min(BEGINNINGS)] for t in terms}
        self.known: dict[str, list[int]] = {}

    def count(self, text: str | None) -> Counter:
        found: Counter = Counter()
        starts, n = self.starts, min(BEGINNINGS)
        for word in WORD.findall(text.lower()) if text else ():
            if word[:n] in starts:
                terms = self.known.get(word)
                if terms is None:
                    terms = [self.number[t] for t in word_terms(word) if t in self.number]
                    if len(self.known) < 100_000:
                        self.known[word] = terms
                found.update(terms)
        return found


def weigh(counts: Counter, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms and weights of a TF-IDF vector of length one; empty if no term counts."""
    terms = np.array(sorted(counts), np.int64)
    weights = (1 + np.log([counts[t] for t in terms.tolist()])) * idf[terms] if len(terms) else np.zeros(0)
    size = np.sqrt((weights**2).sum())
    return (terms, weights / size) if size else (terms[:0], weights[:0])


class BlockMaxIndex:
    """Exact search for the vectors with the largest dot products with a query."""

    def __init__(self, vectors: Sequence[tuple[np.ndarray, np.ndarray]], n_terms: int):
        rows = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        terms = np.concatenate([t for t, _ in vectors]) if vectors else np.zeros(0, np.int64)
        weights = np.concatenate([w for _, w in vectors]) if vectors else np.zeros(0)
        self.n_blocks, self.size = -(-len(vectors) // BLOCK), len(vectors)
        order = np.lexsort((rows, terms))
        self.rows, self.weights = rows[order], weights[order]
        #: where the postings of each term and block start
        self.starts = np.searchsorted(terms[order] * self.n_blocks + self.rows // BLOCK, np.arange(n_terms * self.n_blocks + 1)).reshape(-1)
        self.most = np.zeros((n_terms, self.n_blocks))
        np.maximum.at(self.most, (terms, rows // BLOCK), weights)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and dot products of the k nearest vectors that share a term with the query, nearest first."""
        bounds = weights @ self.most[terms] if len(terms) else np.zeros(self.n_blocks)
        order = np.argsort(-bounds, kind="stable")
        found, scores = np.zeros(0, np.int64), np.zeros(0)
        first, step = 0, 2
        while first < self.n_blocks:
            least = scores[-1] if len(scores) == k else 0.0
            blocks = order[first:first + step]
            blocks = blocks[bounds[blocks] > least]
            if not len(blocks):
                break
            rows, sums = self._products(terms, weights, blocks)
            better = sums > least
            found, scores = np.concatenate((found, rows[better])), np.concatenate((scores, sums[better]))
            best = np.argsort(-scores, kind="stable")[:k]
            found, scores = found[best], scores[best]
            first, step = first + step, step * 4
        return found, scores

    def _products(self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All vectors in ``blocks`` and their dot products with a query."""
        lists = (terms[:, None] * self.n_blocks + blocks).ravel()
        starts = self.starts[lists]
        sizes = self.starts[lists + 1] - starts
        ends = sizes.cumsum()
        postings = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])
        # vectors are numbered anew within the chosen blocks
        moved = np.tile((np.arange(len(blocks)) - blocks) * BLOCK, len(terms))
        sums = np.bincount(self.rows[postings] + np.repeat(moved, sizes), np.repeat(np.repeat(weights, len(blocks)), sizes) * self.weights[postings],
                           minlength=len(blocks) * BLOCK)
        return (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel(), sums


@dataclass
class ToxicityModel:
    vectorizer: Vectorizer
    idf: np.ndarray
    index: BlockMaxIndex
    ids: list
    toxic: np.ndarray
    share: float  # of toxic examples

    def score(self, text: str | None) -> tuple[float, list]:
        """The chance that a text is toxic, and the ids of the examples that say so or not, nearest first.

        A text without any of the terms has the share of toxic examples as its score, and no evidence.
        """
        near, similar = self.index.search(*weigh(self.vectorizer.count(text), self.idf), NEIGHBOURS)
        votes = (similar * self.toxic[near]).sum()
        # the share votes like one more example
        return float((votes + self.share) / (similar.sum() + 1)), [self.ids[i] for i in near.tolist()]


def _choose_terms(examples: DataFrame, share: float, least_examples: int = 3, by_chance: float = 1.0) -> list[str]:
    """All terms with more toxic examples than chance would give; of all terms together, it gives ``by_chance`` as many at most.

    The more terms a corpus has, the more of its rare ones stand in toxic examples only by chance, so the demands grow with their number.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                terms = {t for w in set(WORD.findall((text.as_py() or "").lower())) for t in word_terms(w)}
                total.update(terms)
                if label:
                    toxic.update(terms)
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64()), pa.array([toxic[t] for t in total], pa.int64())],
                                         names=["term", "n", "n_toxic"])

    ensure_checkpoint_folder(examples.sparkSession)
    counts = (examples.select("text", "toxic").mapInArrow(count, "term string, n long, n_toxic long")
              .groupBy("term").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")).where(F.col("n") >= least_examples).checkpoint())
    part, rest = F.col("n_toxic") / F.col("n"), 1 - F.col("n_toxic") / F.col("n")
    # Chernoff's bound: the logarithm of the chance that so many of n examples are toxic if the term has nothing to do with it
    evidence = F.col("n") * (part * F.ln(part / share) + F.when(rest > 0, rest * F.ln(rest / (1 - share))).otherwise(0))
    needed = math.log(max(1, counts.count()) / by_chance)
    return [r.term for r in counts.where((part > share) & (evidence >= needed)).orderBy(evidence.desc(), "term").collect()]


def train(df: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> ToxicityModel:
    """Learn from ``labels`` ``(doc_id, toxic)`` of the documents ``df`` ``(doc_id, text)``.

    About ``max_examples`` labelled documents are used, picked by a hash of their id; if there are fewer, all. Null
    labels don't count, and an id that is labelled twice is toxic if one label says so. Term frequencies
    for the IDF weights cover all documents.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    used = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < max_examples / max(1, labels.count()) * (1 << 30)
    examples = df.select("doc_id", "text").join(F.broadcast(labels.where(used)), "doc_id")
    n, n_toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
    share = (n_toxic or 0) / n if n else 0.0
    vectorizer = Vectorizer(_choose_terms(examples, share) if 0 < share < 1 else [])

    def frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(vectorizer.count(text.as_py()).keys())
            total[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int64()), pa.array(total.values(), pa.int64())], names=["term", "n"])

    counts = {r.term: r.n for r in df.select("text").mapInArrow(frequency, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents = counts.pop(-1, 0)
    idf = np.array([np.log((1 + documents) / (1 + counts.get(i, 0))) + 1 for i in range(len(vectorizer.number))])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [vectorizer.count(x.as_py()) for x in batch.column(1)]
            at = [i for i, x in enumerate(found) if x]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), batch.column(2).take(pa.array(at, pa.int64())),
                 pa.array([list(found[i].items()) for i in at], pa.map_(pa.int64(), pa.int64()))], names=["doc_id", "toxic", "counts"])

    doc_type, toxic_type = (examples.schema[c].dataType.simpleString() for c in ("doc_id", "toxic"))
    rows = examples.select("doc_id", "text", "toxic").mapInArrow(vectors, f"doc_id {doc_type}, toxic {toxic_type}, counts map<bigint,bigint>").collect()
    made = [(weigh(Counter(r.counts), idf), r) for r in rows]
    # examples with the same leading term stand together, so that few blocks matter to a query
    made.sort(key=lambda x: (int(x[0][0][x[0][1].argmax()]), zlib.crc32(str(x[1].doc_id).encode()), str(x[1].doc_id)))
    return ToxicityModel(vectorizer, idf, BlockMaxIndex([v for v, _ in made], len(idf)), [r.doc_id for _, r in made], np.array([float(r.toxic > 0) for _, r in made]), share)


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, predicted, evidence)`` of every row of ``df``; see ``ToxicityModel.score``.

    ``predicted`` is 1 from a score of 0.5. Null and empty texts get the score of a text without any of the terms.
    """
    shared, kind = df.sparkSession.sparkContext.broadcast(model), df.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, evidence = zip(*[shared.value.score(x.as_py()) for x in batch.column(1)]) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32()),
                                              pa.array(evidence, pa.list_(batch.column(0).type))], names=["doc_id", "score", "predicted", "evidence"])

    return df.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int, evidence array<{kind}>")


def drop_toxic(df: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``df`` that aren't predicted toxic, by examples from ``labels`` that aren't held out."""
    shared, at = df.sparkSession.sparkContext.broadcast(train(df, labels.where(~_held_out()))), df.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(x.as_py())[0] < 0.5 for x in batch.column(at)], pa.bool_()))

    return df.mapInArrow(clean, df.schema)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the four fifths of labels that aren't held out."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    scores = score_toxicity(docs, train(docs, labels.where(~_held_out())))
    return scores.select("doc_id", _held_out().alias("held_out"), "score", "predicted", "evidence")
