"""Long passages that documents share word for word: find them, and keep each in one place.

A passage counts as repeated if it holds a window of ``window`` words that also starts earlier, in a document with a smaller id or
further up in the same one. Windows are found by seed and extend:

1. **Seed.** Of the short runs of words within a window, the one with the least hash is its anchor (winnowing). A
   window's anchor depends on its words alone, so equal windows have equal anchors, and neighbours mostly share one.
2. **Join.** Only anchors that occur twice or more can belong to repeated windows.
3. **Extend.** Such an anchor is extended both ways to the passage of all windows that it stands for. Of equal passages, all
   but the earliest are repeats as a whole, so the copies of a document cost one row for each anchor.
4. Where passages around one anchor differ, as at the edges of copied text, the earliest of each kind are compared window by window.

Overlapping repeated windows join into maximal spans. No step gathers the places of an anchor or a passage in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.fingerprint_set import collect_set, holds
from eventide.llm.words import characters, find_words, mix, run_fingerprints, text_groups, word_fingerprints
from eventide.sinks.tables import new_folder, written

SEPARATORS = characters(" \t\n\x0b\x0c\r")
SEED_WORDS = 8
#: Low bits of a hash give way to the word's number while anchors are chosen. No text has more words than they can count.
PLACE = np.uint64((1 << 30) - 1)
#: Bits of a hash that tell texts with one id apart; a word's number fits below them.
VERSION = (1 << 63) - (1 << 30)
ANCHORS_AT_ONCE = 1 << 20


class _Passages:
    """Passages of a group of texts: neighbouring windows with one anchor."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        words = find_words(data, offsets, SEPARATORS)
        self.words, self.window = word_fingerprints(words), window
        seed_words = min(SEED_WORDS, window)
        seeds = run_fingerprints(self.words, seed_words)
        count = max(0, len(self.words) - window + 1)
        anchor = _least(seeds, window - seed_words + 1)[:count]
        windows = np.flatnonzero(words.text[window - 1:] == words.text[:count])
        opens = np.ones(len(windows), bool)
        opens[1:] = (np.diff(windows) > 1) | (np.diff(anchor[windows]) != 0) | (np.diff(words.text[windows]) != 0)
        at = np.flatnonzero(opens)
        self.first = windows[at]
        self.length = np.diff(np.append(at, len(windows)))
        self.anchor, self.text = seeds[anchor[self.first]], words.text[self.first]
        self.start = self.first - np.searchsorted(words.text, self.text)

    def fingerprints(self, chosen: np.ndarray) -> np.ndarray:
        """Of the chosen passages, from the first to the last word of their windows."""
        found = np.empty(len(chosen), np.uint64)
        lengths = self.length[chosen]
        for length in np.unique(lengths).tolist():
            of = chosen[lengths == length]
            size = length + self.window - 1
            value = np.zeros(len(of), np.uint64)
            for i in range(size):
                value = value * np.uint64(0x9E3779B97F4A7C15) + self.words[self.first[of] + i]
            found[lengths == length] = mix(value + np.uint64(size))
        return found


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the least of ``width`` neighbouring values, for each first one; of equal ones, the last."""
    least, covered = (values & ~PLACE) | (PLACE - np.arange(len(values), dtype=np.uint64)), 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:len(least) - step], least[step:])
        covered += step
    return (PLACE - (least & PLACE)).astype(np.int64)


def _groups(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[_Passages, pa.RecordBatch]]:
    """Passages of some texts at a time, and the rows that these texts come from."""
    for batch in batches:
        for first, data, offsets in text_groups(batch.column("text")):
            yield _Passages(data, offsets, window), batch.slice(first, len(offsets) - 1)


def _repeated_anchors(docs: DataFrame, window: int) -> DataFrame:
    def tally(held: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["anchor", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for passages, _ in _groups(batches, window):
            held.append(passages.anchor)
            size += len(held[-1])
            if size >= ANCHORS_AT_ONCE:
                yield tally(held)
                held, size = [], 0
        if held:
            yield tally(held)

    return docs.select("text").mapInArrow(run, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")


def _located(docs: DataFrame, window: int, anchors: Broadcast, apart: Broadcast | None = None) -> DataFrame:
    """Passages with one of the ``anchors``, or the single windows of those in the set ``apart``.

    Columns: ``anchor``, ``content`` (a fingerprint of all words), ``id``, ``place`` (the version of the text and the number of the first
    window) and ``length`` in windows. The set names a passage by ``content ^ place``.
    """
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passages, rows in _groups(batches, window):
            chosen = np.flatnonzero(holds(anchors, passages.anchor))
            content, length = passages.fingerprints(chosen), passages.length[chosen]
            place = rows.column("version").to_numpy()[passages.text[chosen]] + passages.start[chosen]
            if apart is not None:
                among = holds(apart, content ^ place.view(np.uint64))
                chosen, place, length = chosen[among], place[among], length[among]
                step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                content = run_fingerprints(passages.words, window)[np.repeat(passages.first[chosen], length) + step]
                chosen, place, length = np.repeat(chosen, length), np.repeat(place, length) + step, np.ones(len(step), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(passages.anchor[chosen].view(np.int64)), pa.array(content.view(np.int64)), rows.column("id").take(pa.array(passages.text[chosen])),
                 pa.array(place), pa.array(length)], names=["anchor", "content", "id", "place", "length"])

    return docs.mapInArrow(run, f"anchor long, content long, id {kind}, place long, length long")


def _earliest(located: DataFrame) -> DataFrame:
    return located.groupBy("anchor", "content").agg(F.min(F.struct("id", "place")).alias("first"), F.count("*").alias("places"))


def _later(located: DataFrame, earliest: DataFrame) -> DataFrame:
    """Passages or windows whose words also stand further up."""
    again = earliest.where("places > 1").select("anchor", "content", "first")
    return located.join(again, ["anchor", "content"]).where(F.struct("id", "place") > F.col("first")).select("id", "place", "length")


def _stored(df: DataFrame) -> DataFrame:
    return written(df, new_folder(df.sparkSession, "passages"))


def _repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``(id, place, length)``: ranges of repeated windows, which may overlap."""
    send = docs.sparkSession.sparkContext.broadcast
    anchors = send(collect_set(_repeated_anchors(docs, window)))
    passages = _stored(_located(docs, window, anchors))
    earliest = _stored(_earliest(passages))
    several = earliest.groupBy("anchor").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low != high").select("anchor")
    apart = send(collect_set(earliest.join(several, "anchor", "left_semi").select(F.col("content").bitwiseXOR(F.col("first.place")).alias("passage"))))
    windows = _stored(_located(docs, window, anchors, apart))
    return _later(passages, earliest).unionByName(_later(windows, _earliest(windows)))


def keep_first(df: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without its repeated passages: ``(id_col, text, n_words, n_removed, spans)``.

    Words are parted by ASCII white space and compared as they are. ``text`` holds the words that are left, one blank apart; ``spans`` are
    the removed passages, as first word and word after the last, counted from 0 in the given text. What repeats is judged on
    the given texts, not on what is left of them. A null text has no words. Of rows that share an id, the texts' hashes decide which comes
    first; rows that are equal altogether count as one document and each get its result. A null id comes before all others. Other columns are left out.
    """
    if window < 1:
        raise ValueError("a window holds one word at least")
    version = F.xxhash64(id_col, text_col).bitwiseAND(VERSION)
    docs = df.select(F.col(id_col).alias("id"), version.alias("version"), F.col(text_col).alias("text"))
    start = F.col("place").bitwiseAND(int(PLACE))
    found = _repeated_windows(docs, window).groupBy("id", F.col("place").bitwiseAND(VERSION).alias("version")).agg(
        F.collect_list(F.struct(start.alias("start"), "length")).alias("ranges"))
    both = docs.join(found, docs["id"].eqNullSafe(found["id"]) & (docs["version"] == found["version"]), "left").select(docs["id"], "text", "ranges")
    result = pa.schema([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_without(text, ranges, window) for text, ranges in zip(batch.column("text").cast(pa.binary()), batch.column("ranges"))]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), result.types)] if rows else [pa.array([], t) for t in result.types]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", *result.names])

    schema = f"id {docs.schema['id'].dataType.simpleString()}, text string, n_words long, n_removed long, spans array<struct<first: long, end: long>>"
    return both.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _without(text: pa.Scalar, ranges: pa.Scalar, window: int) -> tuple[str, int, int, list[dict]]:
    words = (text.as_py() or b"").split()
    if not ranges.is_valid:
        return b" ".join(words).decode(), len(words), 0, []
    starts, lengths = (ranges.values.field(i).to_numpy() for i in range(2))
    change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + lengths + window - 1, minlength=len(words) + 1)
    gone = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
    kept, last, spans = [], 0, []
    for first, end in zip(edges[::2], edges[1::2]):
        kept += words[last:first]
        spans.append({"first": first, "end": end})
        last = end
    kept += words[last:]
    return b" ".join(kept).decode(), len(words), len(words) - len(kept), spans


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats passages of 20 words or more, and a checksum of what is left."""
    kept = keep_first(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
