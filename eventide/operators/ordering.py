"""Distributed ordered scans: running aggregates along arrival order, optionally per key.

Stream semantics make many results depend on arrival order: the watermark in
force before a row is the running maximum of all earlier event times, a count
window numbers rows globally, a rolling aggregate emits the aggregate so far
for the row's key. ``Window.orderBy`` without ``partitionBy`` would send the
whole table to one task, and ``Window.partitionBy(key)`` sends a hot key to
one task. ``ordered_scan`` runs a segmented prefix scan instead:

1. **Bucket.** A sample of the sort key ``(*by, *order)`` gives ``B - 1``
   boundary values (at most ``SAMPLE_PER_BUCKET * B`` sampled keys are
   sorted, and only the ``B - 1`` boundaries reach the driver: a bound set by
   the bucket count, not the data). Each row's bucket is the number of
   boundaries at or below its key, found by a binary search in a JVM
   expression. Buckets are contiguous ranges of the full sort key, which is
   unique, so a key holding a third of all rows still spreads over about a
   third of the buckets.
2. **Scan in place.** Each bucket is one partition, and a window
   ``partitionBy(bucket, *by).orderBy(*order)`` computes each bucket's local
   running values (one shuffle, a codegen'd window that spills like any sort).
3. **Carry in.** Only a boundary's own key can have rows on both sides of it. For
   rows of these keys, a per-(bucket, key) partial aggregate (map-side combined)
   keeps only each bucket's first and last key, at most two rows per bucket;
   a window over that tiny table accumulates, for each bucket, what earlier
   buckets contribute to its first key. The result has at most one row per
   bucket and is broadcast.
4. **Combine** the carry with the local values, in JVM expressions.

Bucket ids are a pure function of the data and the literal boundaries, so the
result is the same however often Spark recomputes a part of the plan (after a
lost executor, say) and wherever the scan sits inside a larger query. When the
session names a ``spark.checkpoint.dir``, the input is checkpointed there
first, so sampling and scanning read one materialized copy instead of
recomputing its lineage; ``ordered_scan_steps`` runs several scans with the
same key and order on one bucketing and one shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide import ARRIVAL_ORDER
from eventide.session import checkpoint_folder, default_parallelism

KINDS = ("max", "min", "sum", "count", "first", "last", "collect")
SAMPLE_PER_BUCKET = 64
NESTED_SEARCH_LIMIT = 255


@dataclass(frozen=True)
class Scan:
    """One running aggregate.

    ``kind`` is one of ``max``, ``min``, ``sum``, ``count`` (non-null inputs),
    ``first`` / ``last`` (first or latest non-null input) and ``collect``
    (non-null inputs in order, as an array). ``inclusive=False`` gives the
    aggregate over strictly earlier rows of the key.
    """

    name: str
    kind: str
    expr: object = None
    inclusive: bool = True

    def column(self) -> Column:
        if self.expr is None:
            return F.lit(1)
        return F.col(self.expr) if isinstance(self.expr, str) else self.expr


def running_max(name, expr, inclusive=True):
    return Scan(name, "max", expr, inclusive)


def running_min(name, expr, inclusive=True):
    return Scan(name, "min", expr, inclusive)


def running_sum(name, expr, inclusive=True):
    return Scan(name, "sum", expr, inclusive)


def running_count(name, expr=None, inclusive=True):
    return Scan(name, "count", expr, inclusive)


def running_first(name, expr, inclusive=True):
    return Scan(name, "first", expr, inclusive)


def running_last(name, expr, inclusive=True):
    return Scan(name, "last", expr, inclusive)


def running_collect(name, expr, inclusive=True):
    return Scan(name, "collect", expr, inclusive)


# ---------------------------------------------------------------------------
# buckets


def _exact(c: str, t) -> Column:
    """Sort-key column in a form that survives a trip to the driver unchanged."""
    if isinstance(t, T.TimestampType):
        return F.unix_micros(F.col(c))
    if isinstance(t, T.TimestampNTZType):
        return F.unix_micros(F.col(c).cast("timestamp"))
    if isinstance(t, T.DateType):
        return F.unix_date(F.col(c))
    return F.col(c)


def _literal(v, t) -> Column:
    if v is None:
        return F.lit(None).cast(t)
    if isinstance(t, T.TimestampType):
        return F.timestamp_micros(F.lit(v))
    if isinstance(t, T.TimestampNTZType):
        return F.timestamp_micros(F.lit(v)).cast("timestamp_ntz")
    if isinstance(t, T.DateType):
        return F.date_from_unix_date(F.lit(v))
    return F.lit(v).cast(t)


def sample_boundaries(df: DataFrame, sort_cols: Sequence[str], buckets: int, seed: int = 7) -> list[tuple]:
    """Up to ``buckets - 1`` sort-key values splitting ``df`` into ranges of similar size.

    One pass counts the rows and one takes a Bernoulli sample of about
    ``SAMPLE_PER_BUCKET`` keys per bucket; the sample is ranked in Spark and
    only the chosen boundaries are collected. Times travel as epoch numbers,
    so the boundaries keep their exact order whatever the driver's zone.
    """
    if buckets <= 1:
        return []
    total = df.count()
    if total == 0:
        return []
    types = [df.schema[c].dataType for c in sort_cols]
    fraction = min(1.0, SAMPLE_PER_BUCKET * buckets / total)
    keys = df.select(*[_exact(c, t).alias(c) for c, t in zip(sort_cols, types)]).sample(False, fraction, seed)
    expected = max(1, int(total * fraction))
    step = max(1, expected // buckets)
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in sort_cols])
    picked = (keys.withColumn("_i", F.row_number().over(w))
              .filter((F.col("_i") % step) == 0).orderBy("_i").limit(buckets - 1))
    return [tuple(r[c] for c in sort_cols) for r in picked.collect()]


def bucket_of(sort_cols: Sequence[str], boundaries: list[tuple], types) -> Column:
    """Number of boundaries at or below the row's sort key (binary search, O(log B) per row)."""
    if not boundaries:
        return F.lit(0)
    key = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(sort_cols)])
    bounds = F.array(*[F.struct(*[_literal(v, t).alias(f"k{i}") for i, (v, t) in enumerate(zip(b, types))])
                       for b in boundaries])
    m = len(boundaries)
    if m <= NESTED_SEARCH_LIMIT:
        # A balanced tree of comparisons: whole-stage codegen compiles it.
        lits = [F.struct(*[_literal(v, t).alias(f"k{i}") for i, (v, t) in enumerate(zip(b, types))])
                for b in boundaries]

        def tree(lo, hi):
            if lo >= hi:
                return F.lit(lo)
            mid = (lo + hi + 1) // 2
            return F.when(lits[mid - 1] <= key, tree(mid, hi)).otherwise(tree(lo, mid - 1))

        return tree(0, m)
    init = F.struct(F.lit(0).alias("lo"), F.lit(m).alias("hi"))

    def step(acc, _):
        lo, hi = acc["lo"], acc["hi"]
        mid = ((lo + hi + 1) / 2).cast("int")
        go_up = F.element_at(bounds, F.greatest(mid, F.lit(1))) <= key
        return F.when(lo >= hi, acc).otherwise(
            F.when(go_up, F.struct(mid.alias("lo"), hi.alias("hi")))
            .otherwise(F.struct(lo.alias("lo"), (mid - 1).alias("hi"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(m.bit_length())), init, step)["lo"]


def across_boundaries(df: DataFrame, by: Sequence[str], boundaries: list[tuple], types) -> DataFrame:
    """The rows whose key may lie in several buckets: those that share the first key column with a boundary."""
    if not by:
        return df
    shared = F.col(by[0]).isin([_literal(v, types[0]) for v in {b[0] for b in boundaries} if v is not None])
    return df.where(shared | F.col(by[0]).isNull())


# ---------------------------------------------------------------------------
# aggregates


def _local(kind: str, c: Column, w) -> Column:
    if kind == "max":
        return F.max(c).over(w)
    if kind == "min":
        return F.min(c).over(w)
    if kind == "sum":
        return F.sum(c).over(w)
    if kind == "count":
        return F.count(c).over(w)
    if kind == "first":
        return F.first(c, ignorenulls=True).over(w)
    if kind == "last":
        return F.last(c, ignorenulls=True).over(w)
    if kind == "collect":
        return F.collect_list(c).over(w)
    raise ValueError(kind)


def _summary(kind: str, c: Column, order_struct: Column) -> Column:
    if kind == "max":
        return F.max(c)
    if kind == "min":
        return F.min(c)
    if kind == "sum":
        return F.sum(c)
    if kind == "count":
        return F.count(c)
    if kind == "first":
        return F.min_by(c, F.when(c.isNotNull(), order_struct))
    if kind == "last":
        return F.max_by(c, F.when(c.isNotNull(), order_struct))
    if kind == "collect":
        pairs = F.array_sort(F.collect_list(F.when(c.isNotNull(), F.struct(order_struct.alias("o"),
                                                                             c.alias("v")))))
        return F.transform(pairs, lambda x: x["v"])
    raise ValueError(kind)


def _carry(kind: str, c: Column, w) -> Column:
    if kind == "max":
        return F.max(c).over(w)
    if kind == "min":
        return F.min(c).over(w)
    if kind in ("sum", "count"):
        return F.sum(c).over(w)
    if kind == "first":
        return F.first(c, ignorenulls=True).over(w)
    if kind == "last":
        return F.last(c, ignorenulls=True).over(w)
    if kind == "collect":
        return F.flatten(F.collect_list(c).over(w))
    raise ValueError(kind)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "max":
        return F.greatest(carry, local)
    if kind == "min":
        return F.least(carry, local)
    if kind in ("sum", "count"):
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "first":
        return F.coalesce(carry, local)
    if kind == "last":
        return F.coalesce(local, carry)
    if kind == "collect":
        return F.concat(carry, local)
    raise ValueError(kind)


# ---------------------------------------------------------------------------
# the scan


def ordered_scan(df: DataFrame, scans: Sequence[Scan], by: Sequence[str] = (),
                 order: Sequence[str] = ARRIVAL_ORDER, buckets: int | None = None,
                 materialize: bool = True) -> DataFrame:
    """Add one column per ``Scan``: the running aggregate along ``order`` within ``by``.

    ``order`` must be unique within ``by`` for the result to be deterministic
    (ties are broken arbitrarily otherwise). Rows keep all their columns.
    Sampling the bucket boundaries runs two small jobs when this is called.
    """
    return ordered_scan_steps(df, [(None, scans)], by=by, order=order, buckets=buckets,
                              materialize=materialize)


def ordered_scan_steps(df: DataFrame, steps: Sequence[tuple[Callable[[DataFrame], DataFrame] | None,
                                                             Sequence[Scan]]],
                       by: Sequence[str] = (), order: Sequence[str] = ARRIVAL_ORDER,
                       buckets: int | None = None, materialize: bool = True) -> DataFrame:
    """Several scans in sequence over the same key and order, sharing one bucketing.

    Each step is ``(prepare, scans)``: ``prepare`` (row-wise, optional) adds
    columns from the previous steps' results, then ``scans`` run. All steps
    reuse the same boundaries and the same shuffle; only the tiny carry tables
    are computed per step.
    """
    for _, scans in steps:
        for s in scans:
            if s.kind not in KINDS:
                raise ValueError(f"unknown scan kind {s.kind!r}")
    n_buckets = buckets or default_parallelism(df.sparkSession)
    by, order = list(by), list(order)
    key_cols = by if by else ["_k"]
    sort_cols = key_cols + order
    base_cols = df.columns

    work = df if by else df.withColumn("_k", F.lit(0))
    types = [work.schema[c].dataType for c in sort_cols]
    if materialize and checkpoint_folder(df.sparkSession, required=False):
        # Sampling and the scan both read the input; write it once to the shared
        # checkpoint folder instead of recomputing its lineage (scans, shuffles) twice.
        work = work.checkpoint(eager=True)
    boundaries = sample_boundaries(work.select(*sort_cols), sort_cols, n_buckets)
    work = work.withColumn("_bucket", bucket_of(sort_cols, boundaries, types))
    added: list[str] = []
    current = None
    for n, (prepare, scans) in enumerate(steps):
        if n == 0:
            if prepare is not None:
                before = set(work.columns)
                work = prepare(work)
                added += [c for c in work.columns if c not in before]
            work = _with_inputs(work, scans)
            # One shuffle on the bucket; every step's windows run on this partitioning.
            # The first step's summaries come from the rows before that shuffle
            # (partial aggregation), so the full data crosses the network once.
            current = work.repartitionById(n_buckets, "_bucket")
            source = work
        else:
            if prepare is not None:
                before = set(current.columns)
                current = prepare(current)
                added += [c for c in current.columns if c not in before]
            current = _with_inputs(current, scans)
            source = current
        current = _scan_step(current, across_boundaries(source, by, boundaries, types), scans, key_cols, order)
        added += [s.name for s in scans]
    return current.select(*base_cols, *[c for c in dict.fromkeys(added) if c not in base_cols])


def _with_inputs(df: DataFrame, scans: Sequence[Scan]) -> DataFrame:
    return df.select("*", *[s.column().alias(f"_in{i}") for i, s in enumerate(scans)])


def _scan_step(current: DataFrame, source: DataFrame, scans: Sequence[Scan], key_cols: list[str],
               order: list[str]) -> DataFrame:
    inputs = {f"_in{i}" for i in range(len(scans))}
    keep = [c for c in current.columns if c not in inputs]

    # Carry-in per bucket: what earlier buckets hold for the bucket's first key.
    order_struct = F.struct(*[F.col(c) for c in order])
    runs = source.groupBy("_bucket", *key_cols).agg(
        *[_summary(s.kind, F.col(f"_in{i}"), order_struct).alias(f"_a{i}") for i, s in enumerate(scans)])
    wb = Window.partitionBy("_bucket")
    runs = (runs.withColumn("_kk", F.struct(*[F.col(c) for c in key_cols]))
            .withColumn("_is_first", F.col("_kk").eqNullSafe(F.min("_kk").over(wb)))
            .withColumn("_is_last", F.col("_kk").eqNullSafe(F.max("_kk").over(wb))))
    # Each bucket's last key is a tail (its aggregates feed later buckets) and its
    # first key a probe (it receives the carry); one pass emits both.
    n_aggs = len(scans)
    entries = F.array(
        F.struct(F.lit(1).alias("_tag"), F.col("_is_last").alias("_use"),
                 *[F.col(f"_a{i}").alias(f"_a{i}") for i in range(n_aggs)]),
        F.struct(F.lit(0).alias("_tag"), F.col("_is_first").alias("_use"),
                 *[F.lit(None).cast(runs.schema[f"_a{i}"].dataType).alias(f"_a{i}") for i in range(n_aggs)]))
    both = (runs.select("_bucket", *key_cols, F.explode(entries).alias("_e"))
            .filter(F.col("_e._use"))
            .select("_bucket", *key_cols, "_e._tag", *[F.col(f"_e._a{i}").alias(f"_a{i}") for i in range(n_aggs)]))
    wk = Window.partitionBy(*key_cols).orderBy("_bucket", "_tag").rowsBetween(Window.unboundedPreceding, -1)
    carry = both.select(
        "_bucket", *key_cols, "_tag", F.sum("_tag").over(wk).alias("_ntails"),
        *[_carry(s.kind, F.col(f"_a{i}"), wk).alias(f"_c{i}") for i, s in enumerate(scans)])
    # At most one row per bucket, so its size is bounded by the bucket count.
    carry = (carry.filter((F.col("_tag") == 0) & (F.col("_ntails") > 0))
             .select(F.col("_bucket").alias("_cb"), *[F.col(c).alias(f"_ck_{c}") for c in key_cols],
                     *[f"_c{i}" for i in range(len(scans))]))

    # Local running values: a window per (bucket, key) on the bucket partitioning.
    incl = Window.partitionBy("_bucket", *key_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    excl = Window.partitionBy("_bucket", *key_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = current.select("*", *[_local(s.kind, F.col(f"_in{i}"), incl if s.inclusive else excl)
                                  .alias(f"_l{i}") for i, s in enumerate(scans)])

    cond = F.col("_bucket") == F.col("_cb")
    for c in key_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_ck_{c}"))
    joined = local.join(F.broadcast(carry), cond, "left")
    out = []
    for i, s in enumerate(scans):
        carry_c = F.col(f"_c{i}")
        if s.kind == "collect":
            carry_c = F.coalesce(carry_c, F.array().cast(joined.schema[f"_l{i}"].dataType))
        col = _combine(s.kind, carry_c, F.col(f"_l{i}"))
        if s.kind in ("max", "min", "first", "last"):
            col = col.cast(joined.schema[f"_in{i}"].dataType)
        out.append(col.alias(s.name))
    return joined.select(*keep, *out)
