"""Collocations: phrases whose words stand together far more often than chance would have it.

Counting every phrase of a corpus by its text would move far more data than the corpus holds. Texts are therefore read
four times, and each time only phrases that can still be frequent take part, since all parts of a frequent phrase are frequent:

1. words, as fingerprints; 2. pairs of frequent words; 3. longer phrases, all of whose pairs are frequent;
4. the texts of frequent fingerprints only. Tasks hash all phrases with prefix polynomials and count them before the shuffle.

The last pass takes each phrase's text from one of its occurrences, having compared the words behind every
fingerprint letter by letter, and counts by text. So two phrases that share a fingerprint can't be taken for one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.fingerprint_set import collect_set, empty_set, holds, joined
from eventide.llm.words import Words, characters, find_words, run_fingerprints, text_groups, word_fingerprints, word_numbers
from eventide.session import ensure_checkpoint_folder

BREAKS = characters(".,;:!?\n\x0b\x0c\r")
SEPARATORS = characters(" \t") | BREAKS
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[ord("A"):ord("Z") + 1] += 32
LOWER_CASE[ord("\t")] = ord(" ")
COUNTED_AT_ONCE = 1 << 21
#: A task counts so many different phrases by text before it hands them over, which takes about 40 MB.
NAMED_AT_ONCE = 1 << 18
#: Leading bits that are counted. A sum over phrases that share them is never too low, and fewer bits make a smaller shuffle.
COUNTED_BITS = np.uint64(((1 << 40) - 1) << 24)
#: A ranking's share of each of these groups is found first, so that no task sorts all phrases of a language.
GROUPS = 64


class _Text:
    """Words of a group of texts, and the fingerprints of phrases, which differ between languages."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        self.words: Words = find_words(LOWER_CASE[data], offsets, SEPARATORS)
        self.piece = np.searchsorted(np.flatnonzero(BREAKS[data]), self.words.start) + self.words.text
        self.single = word_fingerprints(self.words)
        self.language = languages[self.words.text]

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each word, the fingerprint of the phrase that starts there, and whether it ends in the same piece of text."""
        found = run_fingerprints(self.single, length)
        return found ^ self.language[:len(found)], self.piece[length - 1:][:len(found)] == self.piece[:len(found)]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Text, list]]:
    for batch in batches:
        names = batch.column(1).to_pylist()
        hashed = {name: xxhash.xxh64_intdigest(name) for name in set(names)}
        languages = np.array([hashed[name] for name in names], np.uint64)
        for first, data, offsets in text_groups(batch.column(0)):
            count = len(offsets) - 1
            yield _Text(data, offsets, languages[first:first + count]), names[first:first + count]


def _counts(docs: DataFrame, known: Broadcast | None, lengths: range) -> DataFrame:
    """``(fingerprint, n)`` of phrases of these lengths. Their parts, words or else pairs of words, have to be ``known``."""
    part = min(2, lengths[0] - 1)

    def tally(held: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held) & COUNTED_BITS, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["fingerprint", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for text, _ in _texts(batches):
            if part:
                fingerprints, whole = text.phrases(part)
                possible = whole & holds(known, fingerprints)
            for length in lengths:
                fingerprints, whole = text.phrases(length)
                for i in range(length - part + 1 if part else 0):
                    whole = whole & possible[i:i + len(whole)]
                held.append(fingerprints[whole])
                size += len(held[-1])
            if size >= COUNTED_AT_ONCE:
                yield tally(held)
                held, size = [], 0
        if held:
            yield tally(held)

    return docs.mapInArrow(run, "fingerprint long, n long").groupBy("fingerprint").agg(F.sum("n").alias("n"))


def _named(docs: DataFrame, known: Broadcast, longest: int) -> DataFrame:
    """``(lang, phrase, size, n)`` of known phrases, once for each task or so. The row of size 0 counts all words of the language."""
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("n", pa.int64())])

    def handed_over(held: dict[tuple[str, int], dict[bytes, int]]) -> Iterator[pa.RecordBatch]:
        for (language, size), found in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(found.keys(), pa.binary()).cast(pa.string()),
                                              pa.array([size] * len(found), pa.int32()), pa.array(found.values(), pa.int64())], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, int], dict[bytes, int]] = {}
        for text, names in _texts(batches):
            languages = sorted(set(names))
            place = np.array([languages.index(name) for name in names], np.int64)[text.words.text]
            for language, n in zip(languages, np.bincount(place, minlength=len(languages)).tolist()):
                if n:
                    total = held.setdefault((language, 0), {})
                    total[b""] = total.get(b"", 0) + n
            words, data = word_numbers(text.words, text.single), text.words.data.tobytes()
            start, end = text.words.start, text.words.end
            letters = np.concatenate(([0], np.cumsum(end - start)))
            # two phrases get one number only if their languages and words are the same
            number, radix, left = place.copy(), np.int64(len(words) + 1), np.ones(len(words), bool)
            for size in range(1, longest + 1):
                fingerprints, whole = text.phrases(size)
                left = whole & left[:len(whole)] & holds(known, fingerprints)
                at = np.flatnonzero(left)
                _, first, same, counts = np.unique(number[at] * radix + words[at + size - 1], return_index=True, return_inverse=True, return_counts=True)
                number[at] = same
                at = at[first]
                begin, finish = start[at], end[at + size - 1]
                spaced = finish - begin != letters[at + size] - letters[at] + size - 1  # more than a blank between words
                found = [held.setdefault((language, size), {}) for language in languages]
                for i, s, e, wide, n in zip(place[at].tolist(), begin.tolist(), finish.tolist(), spaced.tolist(), counts.tolist()):
                    phrase = b" ".join(data[s:e].split()) if wide else data[s:e]
                    found[i][phrase] = found[i].get(phrase, 0) + n
            if sum(map(len, held.values())) >= NAMED_AT_ONCE:
                yield from handed_over(held)
                held = {}
        yield from handed_over(held)

    return docs.mapInArrow(run, "lang string, phrase string, size int, n long")


def frequent_phrases(df: DataFrame, least: int = 100, longest: int = 5, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, phrase, size, n)``: every phrase of up to ``longest`` words that occurs ``least`` times in its language, or more.

    ``size`` counts its words. A row with an empty phrase and size 0 counts all words of the language.

    Letters A-Z are lower-cased. Full stops, commas, colons, semicolons, exclamation and question marks and line ends part a text into
    pieces, blanks and tabs part these into words, and no phrase reaches over the end of a piece. Overlapping occurrences all count.
    A null language is ``und``, null and empty texts have no words, repeated rows count each time, and other columns are ignored.
    """
    spark = df.sparkSession
    docs = df.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))
    send = spark.sparkContext.broadcast
    known, part = empty_set(), None
    for lengths in (range(1, 2), range(2, 3), range(3, longest + 1)):
        lengths = range(lengths.start, min(lengths.stop, longest + 1))
        if lengths:
            frequent = collect_set(_counts(docs, part, lengths).where(F.col("n") >= least).select("fingerprint"))
            known, part = joined(known, frequent), send(frequent)
    # Most tasks meet most frequent phrases. With one task for each core, not for each piece of the input, fewer rows are handed over.
    dealt = docs.coalesce(spark.sparkContext.defaultParallelism)
    named = _named(dealt, send(known), longest).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    return named.where((F.col("n") >= least) | (F.col("size") == 0))


def collocations(phrases: DataFrame, top: int = 2000, covered_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language, from the result of ``frequent_phrases``: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase of ``a`` occurrences is cut in two where that makes it look least special; its parts occur ``l`` and ``r`` times among the
    language's ``n`` words. The score is 1000 times the ratio of ``a`` to the number expected if the parts met by chance, rounded down.
    Phrases are left out if a longer one that contains them has ``covered_percent`` of their occurrences or more. Equal
    scores are ranked by occurrences, then by phrase.
    """
    ensure_checkpoint_folder(phrases.sparkSession)
    phrases = phrases.checkpoint()
    totals = phrases.where("size = 0").select("lang", F.col("n").alias("total"))
    words = F.split("phrase", " ")
    found = phrases.where("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))
    cut = found.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"))
    part = lambda name, count: phrases.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    scored = cut.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang").withColumns(
        {"above": exact("a") * exact("total") * 1000, "below": exact("l") * exact("r")}).withColumn("score", F.expr("above div below"))
    least = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a", "total")).alias("cut")).select("lang", "phrase", "cut.*")

    inner = found.where("size > 2").select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")).select(
        "lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("first"))
    longer = inner.groupBy("lang", F.array_join(F.slice("words", F.col("first"), F.col("length")), " ").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = least.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(GROUPS))
    leading = kept.withColumn("group", group).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*best))).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language among phrases with 100 occurrences or more in the documents."""
    return collocations(frequent_phrases(spark.read.parquet(f"{base_dir}/documents.parquet")))
