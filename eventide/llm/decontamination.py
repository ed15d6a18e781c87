"""Finds benchmark items in training documents, also when they were edited or paraphrased.

A document is a candidate for an item where both share a seed, a run of three words that is
rare in the corpus. In scripts without spaces, every character counts as a word. Around the seeds, Smith-Waterman alignment compares the words of the item with
those of the document; its score says how much of the item survives there.

Benchmarks are small next to a corpus. They are sent to the tasks in blocks of a fixed number of items,
and documents are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space, control characters and punctuation part words.
APART = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
#: So do the wide punctuation marks of East Asian scripts.
WIDE_APART = r"\u3000-\u3004\u3008-\u3020\u3030\u303d\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65"
#: Scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese. Each character is a word.
UNSPACED = r"\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3021-\u302f\u3031-\u303c\u3040-\u312f\u31a0-\u31bf\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
WIDE_MARK, UNSPACED_CHARACTER = re.compile(f"[{WIDE_APART}]"), re.compile(f"[{UNSPACED}]")
WORD = re.compile(rf"[{UNSPACED}]|[^\x00-/:-@\[-`{{-\x7f{WIDE_APART}{UNSPACED}]+")
SEED_WORDS = 3
ITEMS_PER_BLOCK = 20_000
MATCH, MISMATCH, GAP = 2, -1, -1


def _words(text: str | None) -> list[bytes]:
    """The words of a text in lower case, as UTF-8."""
    text = (text or "").lower()
    if not text.isascii():
        text = UNSPACED_CHARACTER.sub(r" \g<0> ", WIDE_MARK.sub(" ", text))
    return text.encode("utf-8", "surrogatepass").translate(APART).split()


def _spans(text: str) -> list[tuple[int, int]]:
    """Where each of the ``_words`` stands in a text, as character positions."""
    return [m.span() for m in WORD.finditer(text.lower())]


@dataclass
class Items:
    """Benchmark items as word numbers, and where each seed occurs in them. Number 0 is any other word."""

    ids: list
    words: dict[bytes, int]
    texts: list[np.ndarray]
    seeds: np.ndarray  # sorted
    places: list[list[tuple[int, int]]]  # by seed: item and position

    def read(self, text: str | None) -> np.ndarray:
        words = _words(text)
        return np.fromiter(map(self.words.get, words, [0] * len(words)), np.int64, len(words))

    def seeds_in(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of seeds in a text, in ascending order for each length of seed, and which they are."""
        positions, seeds = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for length in sorted({min(len(t), SEED_WORDS) for t in self.texts} - {0}) if len(self.seeds) else ():
            codes = _codes(numbers, len(self.words) + 1, length)
            at = np.flatnonzero(codes)
            found = np.minimum(np.searchsorted(self.seeds, codes[at]), len(self.seeds) - 1)
            known = self.seeds[found] == codes[at]
            positions.append(at[known])
            seeds.append(found[known])
        return np.concatenate(positions), np.concatenate(seeds)


def _codes(numbers: np.ndarray, base: int, length: int) -> np.ndarray:
    """One number for each run of ``length`` words, which no run of another length has; 0 if it has an unknown word."""
    n = len(numbers) - length + 1
    if n < 1:
        return np.zeros(0, np.int64)
    code, known = np.zeros(n, np.int64), np.ones(n, bool)
    for i in range(length):
        part = numbers[i:n + i]
        code = code * base + part
        known &= part > 0
    return np.where(known, code, 0)


def index_items(ids: Sequence, texts: Sequence[str | None]) -> Items:
    """The seed of an item of fewer words than a seed is the whole item. Items without a word are never found."""
    words: dict[bytes, int] = {}
    numbers = [np.array([words.setdefault(w, len(words) + 1) for w in _words(t)], np.int64) for t in texts]
    places: dict[int, list[tuple[int, int]]] = {}
    for i, item in enumerate(numbers):
        for position, code in enumerate(_codes(item, len(words) + 1, min(len(item), SEED_WORDS)).tolist() if len(item) else ()):
            places.setdefault(code, []).append((i, position))
    seeds = sorted(places)
    return Items(list(ids), words, numbers, np.array(seeds, np.int64), [places[s] for s in seeds])


def keep_rare(items: Items, frequency: np.ndarray, documents: int, common_share: float = 1e-4, common_short_share: float = 0.01) -> Items:
    """Drops everyday phrases: seeds in more than ``common_share`` of the documents and in far more than their item's others.

    Copies of an item raise the frequency of all its seeds alike, so an item keeps them even if
    a large part of the corpus holds a copy. An item that is shorter than a seed has no others to compare with: it is
    an everyday phrase if more than ``common_short_share`` of the documents hold it.
    """
    keep = frequency <= max(2, common_share * documents)
    by_item: dict[int, list[int]] = {}
    for seed, places in enumerate(items.places):
        for item, _ in places:
            by_item.setdefault(item, []).append(seed)
    for item, seeds in by_item.items():
        short = len(items.texts[item]) < SEED_WORDS
        keep[seeds] |= frequency[seeds] <= (max(2, common_short_share * documents) if short else 4 * np.median(frequency[seeds]))
    return Items(items.ids, items.words, items.texts, items.seeds[keep], [p for p, k in zip(items.places, keep) if k])


def align(item: np.ndarray, text: np.ndarray, from_start: bool = False) -> tuple[int, int, int]:
    """Smith-Waterman: the best local score of two word sequences, and where it ends in ``text`` and in ``item``.

    Of equally good ends in ``text`` it is the middle one. With ``from_start``, only alignments that begin with the first
    words of both count, and it is the first end.
    """
    least = -MATCH * (len(item) + len(text) + 1) if from_start else 0
    best, end, item_end, steps = 0, 0, 0, -GAP * np.arange(1, len(text) + 1)
    above = np.full(len(text) + 1, least)
    above[0] = 0
    for row, word in enumerate(item):
        score = np.maximum(above[:-1] + np.where(text == word, MATCH, MISMATCH), above[1:] + GAP)
        score = np.maximum.accumulate(np.maximum(score, least) + steps) - steps  # gaps along the text
        top = int(score.max(initial=0))
        if top > best:
            ends = np.flatnonzero(score == top)
            best, end, item_end = top, int(ends[0 if from_start else len(ends) // 2]) + 1, row + 1
        above = np.concatenate(([least], score))
    return best, end, item_end


def _places(words: np.ndarray, text: np.ndarray, least: float) -> Iterator[tuple[int, int, int]]:
    """``(score, start, end)`` of an item's best alignment with a text, and of the best ones in what is left before and after it."""
    parts = [(0, len(text))]
    while parts:
        start, end = parts.pop()
        part = text[start:end]
        if MATCH * min(np.isin(part, words).sum(), np.isin(words, part).sum()) < least:
            continue  # no alignment can reach the score
        score, stop, item_stop = align(words, part)
        if score >= least:
            # gaps cost less than the matches give, so an alignment is shorter than three items
            _, back, _ = align(words[:item_stop][::-1], part[max(0, stop - 3 * len(words)):stop][::-1], from_start=True)
            yield score, start + stop - back, start + stop
            parts += [(start + stop, end), (start, start + stop - back)]


def find_items(numbers: np.ndarray, items: Items, least_score: float = 0.5) -> list[tuple[int, float, int, int]]:
    """``(item, score, first word, word after the last)`` for every place where an item survives.

    The score is the alignment's share of what an exact copy would get. Items shorter than a seed count only as exact copies.
    """
    near: dict[int, list[tuple[int, int]]] = {}
    for position, seed in zip(*(x.tolist() for x in items.seeds_in(numbers))):
        for item, offset in items.places[seed]:
            length = len(items.texts[item])
            near.setdefault(item, []).append((max(0, position - offset - length // 2), position - offset + length + length // 2))
    found = []
    for item, spans in near.items():
        regions: list[list[int]] = []
        for start, end in sorted(spans):
            if regions and start <= regions[-1][1]:
                regions[-1][1] = max(end, regions[-1][1])
            else:
                regions.append([start, end])
        words = items.texts[item]
        most = MATCH * len(words)
        least = most if len(words) < SEED_WORDS else least_score * most
        for start, end in regions:
            found += [(item, score / most, start + a, start + b) for score, a, b in _places(words, numbers[start:end], least)]
    return found


def _blocks(benchmark: DataFrame, df: DataFrame, id_col: str, text_col: str) -> Iterator[Items]:
    """The benchmark's items with rare seeds, a block at a time."""
    n = -(-benchmark.count() // ITEMS_PER_BLOCK)
    documents = df.count() if n else 0
    for block in range(n):
        rows = benchmark.where(F.pmod(F.xxhash64(id_col, text_col), F.lit(n)) == block).select(id_col, text_col).toArrow()
        items = index_items(rows[id_col].to_pylist(), rows[text_col].to_pylist())
        shared = df.sparkSession.sparkContext.broadcast(items)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value.seeds), np.int64)
            for batch in batches:
                for text in batch.column(0):
                    total[np.unique(shared.value.seeds_in(shared.value.read(text.as_py()))[1])] += 1
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["seed", "n"])

        counted = df.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).toArrow()
        frequency = np.zeros(len(items.seeds), np.int64)
        frequency[counted["seed"].to_numpy()] = counted["n"].to_numpy()
        yield keep_rare(items, frequency, documents)


def contaminated_passages(df: DataFrame, benchmark: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``(doc_id, item_id, score, start, end)``: where documents hold benchmark items, as character positions.

    ``df`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Null and empty texts hold nothing, repeated
    rows are reported as often as they occur, and an item found in several places has a row for each.
    """
    doc_type, item_type = df.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, item_id {item_type}, score double, start long, end long"
    out = df.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark, df, "item_id", "text"):
        shared = df.sparkSession.sparkContext.broadcast(items)

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for i, value in enumerate(batch.column(1)):
                    text = value.as_py()
                    if found := find_items(shared.value.read(text), shared.value, least_score):
                        spans = _spans(text)
                        rows += [(i, shared.value.ids[item], score, spans[a][0], spans[b - 1][1]) for item, score, a, b in found]
                if rows:
                    at, item, score, start, end = zip(*rows)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), *map(pa.array, (item, score, start, end))],
                                                     names=["doc_id", "item_id", "score", "start", "end"])

        out = out.unionByName(df.select("doc_id", "text").mapInArrow(find, schema))
    return out


def drop_contaminated(df: DataFrame, benchmark: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The rows of ``df`` whose ``text`` holds no benchmark item."""
    at = df.columns.index("text")
    for items in _blocks(benchmark, df, "item_id", "text"):
        shared = df.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not find_items(shared.value.read(x.as_py()), shared.value, least_score) for x in batch.column(at)], pa.bool_()))

        df = df.mapInArrow(clean, df.schema)
    return df


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passage of a document that copies a benchmark item, exactly or with edits."""
    return contaminated_passages(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
