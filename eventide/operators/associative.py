"""Functions of the caller's own that Spark can split: associative reduces along an order, and mergeable accumulators.

Nothing has to see a key's rows one after the other here. Tasks work on their own parts of a key, and only partial results meet.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eventide import ARRIVAL_ORDER
from eventide.operators.sequential import ROWS_AT_ONCE, per_key
from eventide.session import default_parallelism, ensure_checkpoint_folder

KEYS_AT_ONCE = 100_000


@dataclass(frozen=True)
class Associative:
    """``lift`` turns a row into a partial result, ``join`` combines those of two neighbouring stretches of rows.

    ``join`` has to be associative but needn't be commutative. ``result`` makes a value of ``type`` from a partial result.
    """

    name: str
    type: T.DataType
    lift: Callable
    join: Callable
    result: Callable = lambda partial: partial


def rows_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*some), schema.types)], schema=schema)


def running(df: DataFrame, by: Sequence[str], reduce: Associative, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Each row with ``reduce`` over its key's rows up to it, as a column named after it.

    Rows are dealt to tasks as ranges of key and order, so a hot key spreads over many. Each task first reduces its own
    stretch of the keys at its edges. From these results, two for each task, follows what each stretch has to start with.
    """
    ensure_checkpoint_folder(df.sparkSession)
    columns, places = df.columns, [df.columns.index(c) for c in by]
    dealt = df.repartitionByRange(default_parallelism(df.sparkSession), *by, *order).sortWithinPartitions(*by, *order)
    dealt = dealt.withColumn("_stretch", F.spark_partition_id()).checkpoint()

    def follow(rows: Iterator[tuple], carried: dict) -> Iterator[tuple[tuple, tuple, object]]:
        """Rows with their key and the result so far."""
        key = partial = None
        for row in rows:
            now, lifted = tuple(row[i] for i in places), reduce.lift(SimpleNamespace(**dict(zip(columns, row))))
            if key is None:
                partial = reduce.join(carried[row[-1]], lifted) if row[-1] in carried else lifted
            else:
                partial = reduce.join(partial, lifted) if now == key else lifted
            key = now
            yield row, key, partial

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for row, key, partial in follow(rows_in(batches), {}):
            first, last = key if last is None else first, (row[-1], key, partial)
        if last:
            yield pa.RecordBatch.from_pydict({"stretch": pa.array([last[0]], pa.int32()), "edge": [pickle.dumps((first, *last[1:]))]})

    carried, before = {}, None
    for row in sorted(dealt.mapInArrow(edges, "stretch int, edge binary").collect(), key=lambda r: r.stretch):
        first, last, partial = pickle.loads(row.edge)
        if before and before[0] == first:
            carried[row.stretch] = before[1]
            partial = reduce.join(before[1], partial) if last == first else partial
        before = last, partial
    sent = df.sparkSession.sparkContext.broadcast(carried)
    schema = T.StructType([*df.schema.fields, T.StructField(reduce.name, reduce.type)])

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((*row[:-1], reduce.result(partial)) for row, _, partial in follow(rows_in(batches), sent.value))
        yield from in_batches(rows, to_arrow_schema(schema))

    return dealt.mapInArrow(results, schema)


@dataclass(frozen=True)
class Accumulator:
    """``create()`` an empty one, ``add(accumulator, row)``, ``merge(one, other)`` and ``result(accumulator)``, a tuple of ``schema``.

    ``add`` and ``merge`` return an accumulator and may change the first one given. The order of rows has to make no difference.
    """

    schema: str
    create: Callable
    add: Callable
    merge: Callable
    result: Callable


def accumulate(df: DataFrame, by: Sequence[str], accumulator: Accumulator) -> DataFrame:
    """One row for each key with the accumulator's result. Only accumulators are shuffled, for a hot key one from each task."""
    columns, places = df.columns, [df.columns.index(c) for c in by]
    keys = T.StructType([df.schema[c] for c in by])
    partial = T.StructType([*keys.fields, T.StructField("_partial", T.BinaryType())])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, object] = {}

        def rows() -> Iterator[tuple]:
            for row in rows_in(batches):
                key = tuple(row[i] for i in places)
                held[key] = accumulator.add(held[key] if key in held else accumulator.create(), SimpleNamespace(**dict(zip(columns, row))))
                if len(held) > KEYS_AT_ONCE:
                    yield from ((*k, pickle.dumps(a)) for k, a in held.items())
                    held.clear()
            yield from ((*k, pickle.dumps(a)) for k, a in held.items())

        yield from in_batches(rows(), to_arrow_schema(partial))

    def merge(rows: Iterator[tuple]) -> Iterator[tuple]:
        total = None
        for *key, part in rows:
            part = pickle.loads(part)
            total = part if total is None else accumulator.merge(total, part)
        yield (*key, *accumulator.result(total))

    return per_key(df.mapInArrow(collect, partial), by, merge, T.StructType([*keys.fields, *T.StructType.fromDDL(accumulator.schema).fields]), order=[])
