"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry in that part's codebook.

Codebooks are fitted with ball k-means. The parts nearest to an entry form a ball around it. An entry is a neighbour of a
ball if it is less than twice the ball's radius away; only neighbours can take parts from the ball. In each ball, parts nearer to their entry than
half the way to its nearest neighbour are its stable core and stay without another comparison. Around it lie rings:
between half the ways to the i-th and the next neighbour, only the first i neighbours are compared.

Everything is exact integer arithmetic, so the result doesn't depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import ensure_checkpoint_folder

PARTS = 16
ENTRIES = 64
#: Larger scaled components could pass 64 bits in a vector's squared distances.
LARGEST = 1 << 26


def nearest(points: np.ndarray, entries: np.ndarray, guess: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the first of equally near ones, and its squared distance.

    ``guess`` names an entry for each point. The better it is, the fewer comparisons are made; the result is always the same.
    """
    between = ((entries[:, None] - entries) ** 2).sum(axis=2)
    found, distance = guess.copy(), ((points - entries[guess]) ** 2).sum(axis=1)
    for ball in np.unique(guess).tolist():
        members = np.flatnonzero(guess == ball)
        away = 4 * distance[members]
        order = np.argsort(between[ball], kind="stable")
        order = order[order != ball]
        neighbours = order[between[ball][order] <= away.max()]
        # as far as the last neighbour that can be as near as the own entry: d(x, other) >= d(own, other) - d(x, own)
        rings = np.searchsorted(between[ball][neighbours], away, "right")
        for i, other in enumerate(neighbours.tolist()):
            ring = members[rings > i]
            to_other = ((points[ring] - entries[other]) ** 2).sum(axis=1)
            better = (to_other < distance[ring]) | ((to_other == distance[ring]) & (other < found[ring]))
            found[ring[better]], distance[ring[better]] = other, to_other[better]
    return found, distance


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    """``(row, part, component)`` of a column of equally long integer lists."""
    return column.flatten().to_numpy().reshape(len(column), PARTS, size // PARTS)


def _assigned(vectors: np.ndarray, codes: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, distance = np.empty_like(codes), np.empty(codes.shape, np.int64)
    for part in range(PARTS):
        found[:, part], distance[:, part] = nearest(vectors[:, part], codebooks[part], codes[:, part])
    return found, distance


def _codes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, PARTS).astype(np.int64)


def _reassign(state: DataFrame, codebooks: np.ndarray, size: int) -> DataFrame:
    """``state`` with the codes and errors under new codebooks; its old codes are the balls to start from."""
    sent, names = state.sparkSession.sparkContext.broadcast(codebooks), state.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes, distance = _assigned(_vectors(batch.column("vector"), size), _codes(batch.column("codes")), sent.value)
                coded = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), batch.column("vector"), coded, pa.array(distance.sum(axis=1))], names=names)

    return state.mapInArrow(run, state.schema)


def _moved(state: DataFrame, codebooks: np.ndarray, size: int) -> np.ndarray:
    """Every entry at the mean of its ball, rounded down. Each task sends one sum for each entry, whatever its number of rows."""
    entries = codebooks.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((PARTS * entries, size // PARTS), np.int64), np.zeros(PARTS * entries, np.int64)
        for batch in batches:
            if len(batch):
                at = (_codes(batch.column("codes")) + np.arange(PARTS) * entries).ravel()
                np.add.at(sums, at, _vectors(batch.column("vector"), size).reshape(len(at), -1))
                counts += np.bincount(at, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], names=["entry", "count", "sums"])

    partial = state.select("vector", "codes").mapInArrow(run, "entry long, count long, sums array<long>")
    totals = partial.select("entry", "count", F.posexplode("sums").alias("place", "part")).groupBy("entry", "place").agg(
        F.sum("part").alias("sum"), F.sum("count").alias("count")).toArrow()  # one row for each component of the codebooks
    moved = codebooks.reshape(PARTS * entries, -1).copy()
    if len(totals):
        entry, place, total, count = (totals[c].to_numpy() for c in ("entry", "place", "sum", "count"))
        moved[entry, place] = total // count
    return moved.reshape(codebooks.shape)


def encode(df: DataFrame, rounds: int = 2, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``(id_col, label_col, codes, error)`` of each vector, and the codebooks as ``(part, entry, component)``.

    Components are multiplied by ``scale`` and rounded down. ``codes`` has a byte for each of 16 parts: the number of the nearest
    entry. ``error`` is the squared distance to these entries. Codebooks start from the 64 vectors with the smallest ids; where there are fewer, from all.
    In each round, parts go to their nearest entries, and entries move to the means of their parts; entries without parts stay.

    Vectors that are null, or hold a null, NaN or infinite component, are left out, as are those that aren't as long as the one with the
    smallest id. Repeated rows count each time; rows with equal ids are ordered by their vectors. An empty table gives no rows and empty
    codebooks. Lengths that 16 doesn't divide, and components whose squares could pass 64 bits, are errors.
    """
    ensure_checkpoint_folder(df.sparkSession)
    usable = F.col("raw").isNotNull() & F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = df.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("raw")).where(F.coalesce(usable, F.lit(False)))
    first = rows.orderBy("id", "raw").select(F.size("raw").alias("size")).first()
    size = first.size if first else 0
    if size % PARTS:
        raise ValueError(f"vectors of {size} components have no {PARTS} equal parts")
    scaled = rows.where(F.size("raw") == size).select("id", "label", F.transform("raw", lambda x: F.floor(x * scale)).alias("vector"))
    if size and scaled.where(F.exists("vector", lambda x: F.abs(x) > LARGEST)).limit(1).count():
        raise ValueError(f"components beyond {LARGEST // scale} are too large for exact distances")
    start = [r.vector for r in scaled.orderBy("id", "vector").limit(ENTRIES).collect()]
    codebooks = np.array(start, np.int64).reshape(len(start), PARTS, -1 if start and size else 0).transpose(1, 0, 2)
    state = scaled.withColumns({"codes": F.lit(bytes(PARTS)), "error": F.lit(0).cast("long")})
    if start and size:
        for _ in range(rounds):
            state = _reassign(state, codebooks, size).checkpoint()
            codebooks = _moved(state, codebooks, size)
        state = _reassign(state, codebooks, size).checkpoint()
    return state.select(F.col("id").alias(id_col), F.col("label").alias(label_col), "codes", "error"), codebooks


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code of each embedding, its error and that of all vectors with its label, and a checksum of the codebooks."""
    codes, codebooks = encode(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    checksum = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
