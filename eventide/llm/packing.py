"""Packing tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost, which is the sum of
the squared lengths of its documents. Pieces are placed from the longest to the shortest;
among the open sequences that can take a piece under every capacity, it goes to the one
that is left with the smallest weighted residual norm.

Documents are spread over the tasks, and ordered within them, by a hash, so that long and short ones are mixed however
the table is sorted. Every task packs a window of some million tokens at a time, and carries the pieces of
badly filled sequences over to its next window. There are few tasks, so that few sequences stay open at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tokens import tokenizer_file, word_encoder

END_OF_DOCUMENT = np.array([0], "<u4").tobytes()


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold. The weights say how much each unused share counts."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """The sequence, from 0, of each piece; ``lengths`` are 1 to ``capacity.tokens``."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    if len(lengths) and (lengths.min() < 1 or lengths.max() > capacity.tokens or lengths.max() ** 2 > capacity.attention or capacity.documents < 1):
        raise ValueError("a piece exceeds a sequence's capacities")
    scale = np.sqrt(np.array(capacity.weights)) / limits
    sequence = np.empty(len(lengths), np.int64)
    left, number = np.empty((3, len(lengths))), np.empty(len(lengths), np.int64)  # of open sequences
    n_open = n_all = 0
    shortest = int(lengths.min()) if len(lengths) else 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        need = np.array([size, 1, size * size], float)
        rest = left[:, :n_open] - need[:, None]
        fits = np.flatnonzero((rest >= 0).all(axis=0))
        if len(fits):
            k = fits[((rest[:, fits] * scale[:, None]) ** 2).sum(axis=0).argmin()]
        else:
            k, n_open = n_open, n_open + 1
            left[:, k], number[k] = limits, n_all
            n_all += 1
        left[:, k] -= need
        sequence[i] = number[k]
        if left[0, k] < shortest or left[1, k] < 1 or left[2, k] < shortest * shortest:  # full: the last one takes its place
            n_open -= 1
            left[:, k], number[k] = left[:, n_open], number[n_open]
    return sequence


@dataclass
class _Piece:
    document: object
    number: int
    start: int
    ids: bytes


def _cut(document: object, ids: bytes, tokens: int) -> Iterator[_Piece]:
    for number, start in enumerate(range(0, len(ids) // 4, tokens)):
        yield _Piece(document, number, start, ids[4 * start:4 * (start + tokens)])


def _batches(pieces: list[_Piece], sequence: np.ndarray, first: int, kind: pa.DataType, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Output rows, sequence after sequence."""
    order = np.argsort(sequence, kind="stable")
    lengths = np.array([len(p.ids) // 4 for p in pieces])[order]
    ends, numbers = np.cumsum(lengths), sequence[order]
    opened = np.concatenate(([True], np.diff(numbers) > 0))
    offsets = ends - lengths - np.maximum.accumulate(np.where(opened, ends - lengths, 0))
    for i in range(0, len(order), rows):
        part = [pieces[k] for k in order[i:i + rows]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p.document for p in part], kind), pa.array([p.number for p in part], pa.int32()), pa.array([p.start for p in part], pa.int64()),
             pa.array(lengths[i:i + rows]), pa.array([p.ids for p in part], pa.binary()), pa.array(first + numbers[i:i + rows]), pa.array(offsets[i:i + rows])],
            names=["document", "piece", "start", "length", "ids", "sequence_id", "offset"])


def pack(df: DataFrame, tokenizer_path: str, capacity: Capacity = Capacity(), id_col: str = "doc_id", text_col: str = "text",
         window_tokens: int = 1 << 21, partition_bytes: int = 32 << 20) -> DataFrame:
    """One row for each piece of each document: ``(id_col, piece, start, length, ids, sequence_id, offset)``.

    A document is its token ids and an end mark, id 0; a null or empty text is the end mark alone.
    Only documents longer than a sequence are cut, into pieces of full length but for the last. ``ids`` are
    little-endian unsigned 32-bit numbers; ``offset`` is where the piece starts in its sequence. Repeated rows are
    packed as often as they occur, an empty table gives no rows, and other columns are ignored.
    """
    total = df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    kind = df.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, n_held, id_type = word_encoder(tokenizer_path), [], 0, None
        first = TaskContext.get().partitionId() << 40

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, n_held, first
            lengths = np.array([len(p.ids) // 4 for p in held], np.int64)
            sequence = best_fit(lengths, capacity)
            filled = np.bincount(sequence, lengths)
            # at least the better half leaves, also if nothing fills up under these capacities
            done = np.ones(len(held), bool) if last else filled[sequence] >= min(0.99 * capacity.tokens, np.median(filled))
            yield from _batches([p for p, d in zip(held, done) if d], sequence[done], first, id_type)
            first += len(filled)
            held = [p for p, d in zip(held, done) if not d]
            n_held = int(lengths[~done].sum())

        for batch in batches:
            id_type = batch.column(0).type
            for document, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids = ids.tobytes() + END_OF_DOCUMENT
                held.extend(_cut(document, ids, capacity.tokens))
                n_held += len(ids) // 4
                if n_held >= window_tokens:
                    yield from packed(last=False)
        if held:
            yield from packed(last=True)

    place = F.xxhash64(id_col, text_col)
    mixed = df.select(id_col, text_col, place.alias("place")).repartition(max(1, total // partition_bytes), "place").sortWithinPartitions("place")
    return mixed.select(id_col, text_col).mapInArrow(run, f"document {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long").withColumnRenamed("document", id_col)


def pack_documents(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Sequences of 2048 tokens from documents, in pieces; see ``pack``."""
    return pack(df, tokenizer_path or tokenizer_file("word_bpe_49k.json"))


def document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a CRC-32 of its ids."""
    packed = pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
