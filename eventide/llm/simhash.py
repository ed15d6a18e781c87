"""Near-duplicate detection on 64-bit SimHash fingerprints with covering-code anchors.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles, so texts that share most shingles get fingerprints that differ in a
few bits. Pairs within ``max_bits`` (three at most) are found without comparing
everything with everything:

1. Two fingerprints that differ in at most three bits differ in at most one bit
   in one of their 32-bit halves.
2. The anchors of a half are the codewords of a covering code: the perfect
   Golay code on 23 of its bits next to the perfect Hamming code on 7 others.
   Every half lies within the covering radius of exactly one anchor, its home.
3. A fingerprint is sent to every anchor within the covering radius plus one bit
   (nine at most), and each anchor compares the fingerprints at home there with
   all those sent to it.

Only distinct fingerprints take part, so exact copies cost nothing. An anchor
that gets very many fingerprints is divided again by anchors of the other half,
so that no task compares a large group with itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.session import ensure_checkpoint_folder

SEED = 42
BITS_AT_ONCE = 1 << 16
COMPARED_AT_ONCE = 1 << 21
#: Anchors with more fingerprints than this are divided.
CROWDED = 1 << 17


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a text; 0 for a null text or one without words.

    Letters A-Z are lower-cased and words are separated by ASCII white space. A text
    of fewer words than a shingle counts as one shingle. Repeated shingles count each time.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in zip(starts, ends[width - 1:].tolist())), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BITS_AT_ONCE):
        part = hashes[i:i + BITS_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


class PerfectCode:
    """A cyclic perfect code: every word of ``length`` bits is within ``radius`` of exactly one codeword.

    ``generator`` is the generator polynomial, bit i standing for x^i.
    """

    def __init__(self, length: int, generator: int, radius: int):
        self.length, self.generator, self.check_bits = length, generator, generator.bit_length() - 1
        patterns = {w: np.array([sum(1 << i for i in at) for at in combinations(range(length), w)], np.int64) for w in range(radius + 2)}
        self.to_home = np.zeros(1 << self.check_bits, np.int64)
        for w in range(radius + 1):
            self.to_home[self._syndrome(patterns[w])] = patterns[w]
        beyond: dict[int, list[int]] = {}
        for syndrome, pattern in zip(self._syndrome(patterns[radius + 1]).tolist(), patterns[radius + 1].tolist()):
            beyond.setdefault(syndrome, []).append(pattern)
        self.to_next = np.full((1 << self.check_bits, max(map(len, beyond.values()))), -1, np.int64)
        for syndrome, found in beyond.items():
            self.to_next[syndrome, :len(found)] = found

    def _syndrome(self, words: np.ndarray) -> np.ndarray:
        for bit in range(self.length - 1, self.check_bits - 1, -1):
            words = words ^ ((words >> bit & 1) * (self.generator << (bit - self.check_bits)))
        return words

    def anchors(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word's home codeword, and of those one bit beyond the radius (-1: none)."""
        syndrome = self._syndrome(words)
        steps = self.to_next[syndrome]
        return (words ^ self.to_home[syndrome]) >> self.check_bits, np.where(steps < 0, -1, (words[:, None] ^ steps) >> self.check_bits)


@cache
def _codes() -> tuple[PerfectCode, PerfectCode, PerfectCode]:
    """Golay code on 23 bits; Hamming codes on 7 and on 15 bits."""
    return PerfectCode(23, 0b110001110101, 3), PerfectCode(7, 0b1011, 1), PerfectCode(15, 0b10011, 1)


def _half_anchors(halves: np.ndarray) -> np.ndarray:
    """Anchors of 32-bit values: column 0 is home, the others are one bit beyond it, -1 is none."""
    golay, hamming, _ = _codes()
    (a, a_next), (b, b_next) = golay.anchors(halves & 0x7FFFFF), hamming.anchors(halves >> 23 & 0x7F)
    return np.column_stack((a << 4 | b, np.where(a_next < 0, -1, a_next << 4 | b[:, None]), np.where(b_next < 0, -1, a[:, None] << 4 | b_next)))


def _quarter_anchors(quarters: np.ndarray) -> np.ndarray:
    """The same for 16-bit values."""
    home, beyond = _codes()[2].anchors(quarters & 0x7FFF)
    return np.column_stack((home, beyond))


def _emit(anchors: np.ndarray, fingerprints: np.ndarray, at_home: np.ndarray) -> pa.RecordBatch:
    """One row for each anchor of each fingerprint; ``at_home`` marks fingerprints that may compare at column 0."""
    row, column = np.nonzero(anchors >= 0)
    return pa.RecordBatch.from_arrays(
        [pa.array(anchors[row, column]), pa.array(fingerprints[row]), pa.array((column == 0) & at_home[row])],
        names=["anchor", "fingerprint", "home"])


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch.column(0).to_numpy(zero_copy_only=False)
        for half in (0, 1):
            anchors = _half_anchors(fingerprints >> 32 * half & 0xFFFFFFFF)
            yield _emit(np.where(anchors < 0, -1, anchors << 1 | half), fingerprints, np.ones(len(fingerprints), bool))


def _to_inner_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divides crowded anchors: the other half differs in three bits at most, so one of its quarters in one at most."""
    for batch in batches:
        outer, fingerprints, home = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        other = fingerprints >> 32 * (1 - (outer & 1)) & 0xFFFFFFFF
        for quarter in (0, 1):
            anchors = _quarter_anchors(other >> 16 * quarter & 0xFFFF)
            yield _emit(np.where(anchors < 0, -1, 1 << 40 | outer[:, None] << 12 | anchors << 1 | quarter), fingerprints, home)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The fingerprints and home marks of each anchor, from batches sorted by anchor."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    key = None
    for batch in batches:
        anchor, fingerprints, home = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(anchor)) + 1, [len(anchor)])).tolist()
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if held and anchor[start] != key:
                yield tuple(map(np.concatenate, zip(*held)))
                held = []
            key = anchor[start]
            held.append((fingerprints[start:end], home[start:end]))
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the sets that ``label`` describes (the smallest index of each) wherever a and b are linked."""
    while True:
        one, two = label[a], label[b]
        apart = one != two
        if not apart.any():
            return
        np.minimum.at(label, np.maximum(one, two)[apart], np.minimum(one, two)[apart])
        while not np.array_equal(label, label[label]):
            label[:] = label[label]


def _compare(max_bits: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fingerprints, home in _groups(batches):
            at_home = np.flatnonzero(home)
            if not len(at_home) or len(fingerprints) == 1:
                continue
            bits = fingerprints.view(np.uint64)  # of a negative number, numpy counts the bits of its absolute value
            label, step = np.arange(len(fingerprints)), max(1, COMPARED_AT_ONCE // len(fingerprints))
            for i in range(0, len(at_home), step):
                mine = at_home[i:i + step]
                near, other = np.nonzero(np.bitwise_count(bits[mine, None] ^ bits[None]) <= max_bits)
                _merge(label, mine[near], other)
            moved = np.flatnonzero(label != np.arange(len(label)))
            if len(moved):
                yield pa.RecordBatch.from_arrays([pa.array(fingerprints[moved]), pa.array(fingerprints[label[moved]])], names=["a", "b"])
    return links


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` of each other, directly or through others.

    ``fingerprints`` has one column of distinct 64-bit values, as signed longs. Each anchor returns
    a spanning forest of the links it finds, never all pairs of a group.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("anchors cover differences of 0 to 3 bits")
    schema = "anchor long, fingerprint long, home boolean"
    spread = fingerprints.mapInArrow(_to_anchors, schema)
    crowded = spread.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor")
    crowded = F.broadcast(crowded)  # at most one row for each of the 2^17 anchors
    inner = spread.join(crowded, "anchor", "left_semi").mapInArrow(_to_inner_anchors, schema)
    rows = spread.join(crowded, "anchor", "left_anti").unionByName(inner)
    n = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, "anchor").sortWithinPartitions("anchor").mapInArrow(_compare(max_bits), "a long, b long")


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(id_col, fingerprint)`` of every row, the fingerprint as a signed long."""
    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=[id_col, "fingerprint"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(of_texts, f"`{id_col}` {kind}, fingerprint long")


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``df``.

    Rows whose fingerprints differ in ``max_bits`` bits or fewer are linked; ``component_id`` is the
    smallest id that can be reached over links, the row's own included. Null texts and texts
    without words have fingerprint 0 and link like any other. A null id is never a component's id
    unless all of its rows lack one. An empty table gives an empty result. Other columns are ignored.
    """
    ensure_checkpoint_folder(df.sparkSession)
    rows = fingerprints(df, id_col, text_col, shingle_words).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    distinct = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = distinct.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_fingerprint = distinct.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(by_fingerprint, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``df`` whose id is the smallest of their group of near duplicates.

    Rows that share an id are one document and stay or go together; rows without an id count as one too.
    """
    found = near_duplicates(df, id_col, text_col, shingle_words, max_bits)
    kept = found.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("kept_id")).distinct()
    return df.join(kept, df[id_col].eqNullSafe(kept["kept_id"]), "left_semi")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
