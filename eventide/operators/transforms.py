"""Row transforms, routing and stream merging; all narrow (no shuffle)."""

from __future__ import annotations

from typing import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.text import split_tokens, upper_full


def map_upper(df: DataFrame, col: str = "line", out: str = "upper") -> DataFrame:
    """One row in, one out: the full Unicode upper case of ``col``."""
    return df.withColumn(out, upper_full(col))


def tag_with_shard(df: DataFrame, col: str = "line", shard_col: str = "shard",
                   out: str = "tagged") -> DataFrame:
    """Prefix the upper-cased value with the index of the shard that handled it.

    The shard comes from the data (the message's own source partition), so the
    result is reproducible however Spark schedules the tasks.
    """
    return df.withColumn(out, F.concat(F.col(shard_col).cast("string"), F.lit(":"), upper_full(col)))


def flat_map_tokens(df: DataFrame, col: str = "line", sep: str = " ", upper: bool = True,
                    pos: str = "pos", out: str = "word") -> DataFrame:
    """One row per token of ``col`` split on ``sep`` (trailing empty tokens removed)."""
    exploded = df.select("*", F.posexplode(split_tokens(col, sep)).alias(pos, out))
    if upper:
        exploded = exploded.withColumn(out, upper_full(out))
    return exploded


def filter_prefix(df: DataFrame, prefix: str, col: str = "line") -> DataFrame:
    """Keep rows whose ``col`` starts with ``prefix``, compared exactly."""
    return df.filter(F.col(col).startswith(prefix))


def project(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*cols)


def parity_tag(value) -> Column:
    """``EVEN`` for values divisible by 2 (zero and negative evens too), else ``ODD``."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.pmod(v, F.lit(2)) == 0, F.lit("EVEN")).otherwise(F.lit("ODD"))


def split_by_tags(df: DataFrame, tags: Column, out: str = "tags") -> DataFrame:
    """Give each row a list of route tags."""
    return df.withColumn(out, tags)


def select_tag(df: DataFrame, tag: str, tags_col: str = "tags") -> DataFrame:
    """The routed stream for one tag: rows whose tag list holds it."""
    return df.filter(F.array_contains(F.col(tags_col), tag))


def iterate_until_nonpositive(value) -> tuple[Column, Column]:
    """Closed form of the feedback loop ``n -> n - 1`` while ``n > 0``.

    Returns ``(result, rounds)``: a positive ``v`` goes round ``v`` times and
    ends at 0; ``v <= 0`` goes round once and ends at ``v - 1``.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("long")
    result = F.when(v >= 1, F.lit(0).cast("long")).otherwise(v - 1)
    rounds = F.when(v >= 1, v).otherwise(F.lit(1).cast("long"))
    return result, rounds


def iterate(df: DataFrame, step: Callable[[pd.Series], pd.Series], keep_going: Callable[[pd.Series], pd.Series],
            value: str = "value", out: str = "result", rounds: str = "rounds") -> DataFrame:
    """General feedback loop for a step with no closed form: rows go round until ``keep_going`` is false for them.

    Both functions take the values of all rows that are still going round, so each round is one vectorised call.
    A null goes round no further than once and stays null.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, times = batch[value].astype("Int64").copy(), pd.Series(0, index=batch.index, dtype="int64")
            left = batch.index
            while len(left):
                values[left] = step(values[left])
                times[left] += 1
                left = left[keep_going(values[left]).fillna(False).to_numpy(dtype=bool)]
            yield batch.assign(**{out: values, rounds: times})

    return df.mapInPandas(run, T.StructType([*df.schema.fields, T.StructField(out, T.LongType()), T.StructField(rounds, T.LongType())]))


def connect_co_map(left: DataFrame, right: DataFrame, left_fn: Callable[[DataFrame], DataFrame],
                   right_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Map two differently typed inputs to one schema, one function per side, then merge."""
    return left_fn(left).unionByName(right_fn(right))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Merge inputs of one schema, keeping every row (duplicates included)."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def select_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    return df.select(*fields)


def map_with_resources(df: DataFrame, open_fn: Callable[[], object], fn, schema,
                       close_fn: Callable[[object], None] | None = None) -> DataFrame:
    """Apply ``fn(resource, batch) -> batch`` to Arrow batches of pandas rows.

    ``open_fn`` runs once per task before the first batch (a connection, a
    model, a lookup table) and ``close_fn`` once after the last, even when a
    batch fails. Use it only for per-row work that has no built-in column
    expression: the rows cross into Python.
    """
    def run(batches):
        resource = open_fn()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            if close_fn is not None:
                close_fn(resource)

    return df.mapInPandas(run, schema)
