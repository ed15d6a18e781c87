"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is one matrix of log-probabilities, a row for each language and a column for
each hash bucket. Its size depends on those two numbers only, so it is broadcast, and
documents are scored in batches: every n-gram of the batch picks its column, and the
picked values are summed by document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Letters, and a few numerals that aren't decimal digits.
LETTER = re.compile(r"[^\W\d_]")
CHARS_AT_ONCE = 1 << 20
MULTIPLIER = 0x9E3779B1  # odd, near 2^32 divided by the golden ratio


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray  # languages x buckets
    sizes: tuple[int, ...]


def has_letter(text: str | None) -> bool:
    """Whether a text holds a letter. Numerals such as ², ½ and Ⅷ are none."""
    return any(found[0].isalpha() for found in LETTER.finditer(text or ""))


def _ngram_buckets(texts: Sequence[str], sizes: tuple[int, ...], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the bucket of every n-gram of the texts and where each text's begin.

    Texts are lower-cased and set between spaces; an n-gram never spans two texts.
    """
    padded = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), "<u4")
    starts = np.concatenate(([0], np.cumsum([len(t) for t in padded])[:-1]))
    rolling = np.zeros(len(codes), np.uint32)
    for n in range(1, max(sizes) + 1):
        rolling[:len(codes) - n + 1] = rolling[:len(codes) - n + 1] * np.uint32(MULTIPLIER) + codes[n - 1:] + np.uint32(1)
        if n in sizes:
            mixed = (rolling ^ rolling >> np.uint32(15)) * np.uint32(MULTIPLIER)
            found = (mixed >> np.uint32(8)) % np.uint32(buckets)
            for k in range(1, n):  # n-grams that would reach into the next text
                found[np.concatenate((starts[1:], [len(codes)])) - k] = buckets
            yield found, starts


def _parts(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about CHARS_AT_ONCE characters together."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= CHARS_AT_ONCE:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def train(df: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          sizes: tuple[int, ...] = (2, 3), buckets: int = 1 << 16, max_documents: int = 5000) -> LanguageModel:
    """Learn from the rows of ``df`` that have a text and a language.

    About ``max_documents`` rows of each language are used, picked by a hash of their id; of a
    language with fewer, all. The numbers of documents give the priors and cover all rows.
    """
    labelled = df.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes_by_language = {r[0]: r[1] for r in labelled.groupBy(F.col(lang_col)).count().collect()}
    languages = sorted(sizes_by_language)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, buckets + 1)), sizes)
    share = F.element_at(F.create_map(*[x for k in languages for x in (F.lit(k), F.lit(max_documents / sizes_by_language[k]))]), F.col(lang_col))
    sample = labelled.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) < share * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_language.setdefault(lang, []).append(text)
            for lang, texts in by_language.items():
                total = totals.setdefault(lang, np.zeros(buckets + 1, np.int64))
                for start, end in _parts(texts):
                    for found, _ in _ngram_buckets(texts[start:end], sizes, buckets):
                        total += np.bincount(found, minlength=buckets + 1)
        for lang, total in totals.items():
            at = np.flatnonzero(total[:buckets])
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(total[at])], names=["lang", "bucket", "n"])

    counted = (sample.select(F.col(text_col).cast("string"), F.col(lang_col).cast("string"))
               .mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros((len(languages), buckets))
    row = {str(k): i for i, k in enumerate(languages)}
    counts[[row[x] for x in counted["lang"].to_pylist()], counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    smoothed = counts + 0.5
    log_probability = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    number = np.array([sizes_by_language[k] for k in languages], float)
    # a last column of zeros takes the places where no n-gram starts
    return LanguageModel([str(k) for k in languages], np.log(number / number.sum()), np.column_stack((log_probability, np.zeros(len(languages)))), sizes)


def score(texts: Sequence[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability.

    ``und`` with probability 0 for null texts, texts without a letter, and a model without languages.
    """
    languages, certainty = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    use = [i for i, t in enumerate(texts) if has_letter(t)] if model.languages else []
    known, buckets = [texts[i] for i in use], model.log_probability.shape[1] - 1
    for start, end in _parts(known):
        total = np.repeat(model.log_prior[:, None], end - start, axis=1)
        for found, starts in _ngram_buckets(known[start:end], model.sizes, buckets):
            for k, weights in enumerate(model.log_probability):
                total[k] += np.add.reduceat(weights[found], starts)
        best = total.argmax(axis=0)
        posterior = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
        for i, k, p in zip(use[start:end], best.tolist(), posterior.tolist()):
            languages[i], certainty[i] = model.languages[k], p
    return languages, certainty


def identify(df: DataFrame, model: LanguageModel, text_col: str = "text", keep: Sequence[str | Column] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every row of ``df``, with its language ``lang_pred`` and ``score`` from 0 to 1.

    Whole texts are scored. See ``score`` for null texts and texts without letters.
    """
    kept, shared = df.select(*keep), df.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    names = [*kept.columns, "lang_pred", "score"]
    at, more = (kept.columns.index(text_col), []) if text_col in kept.columns else (-1, [text_col])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, certainty = score(batch.column(at if at >= 0 else batch.num_columns - 1).to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names) - 2], pa.array(languages, pa.string()), pa.array(certainty)], names=names)

    return df.select(*keep, *more).mapInArrow(predict, f"{schema}, lang_pred string, score double")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learnt from the three quarters of documents that aren't held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return identify(docs, train(docs.where(~_held_out())), keep=("doc_id", _held_out().alias("held_out")))


def drop_undetermined(df: DataFrame) -> DataFrame:
    """All documents but null texts and texts without a letter. Rows stay as they are.

    If no document is labelled there are no languages to choose from, and every text with a letter stays.
    """
    model = train(df.where(~_held_out()))
    if not model.languages:
        at = df.columns.index("text")

        def lettered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([has_letter(x.as_py()) for x in batch.column(at)], pa.bool_()))

        return df.mapInArrow(lettered, df.schema)
    rows = df.select(F.struct([F.col(c) for c in df.columns if c != "text"]).alias("row"), "text")
    found = identify(rows, model, keep=("row", "text")).where(F.col("lang_pred") != UNDETERMINED)
    return found.select([F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in df.columns])
