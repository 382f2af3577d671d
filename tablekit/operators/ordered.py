"""Order-dependent operators: row numbers, previous rows, positions, quantiles.

Spark frames have no row order, so every operator here takes explicit order
columns. A window partitioned by a key puts each key into one task, which fails
when one key holds a large share of all rows. The operators here therefore
work from a *global* order instead:

1. range-partition the rows by the order columns plus a unique tiebreak, so
   equal keys and even equal rows spread over many balanced tasks;
2. number rows inside each range, checkpoint the result to the shared
   checkpoint folder (so the numbering is fixed even if a task is re-run), and
3. add each range's row offset from a small table with one row per range.

On top of that numbering, the previous row of a key is found by a window over
the balanced ranges plus a fix-up for the first row of each range.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit import session as tk_session

_PART = "_tk_part"
_LOCAL = "_tk_local"
_TIE = "_tk_tie"
_MID = "_tk_mid"

SortKey = Column | str


def _as_col(c: SortKey) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ensure_checkpoint_dir(spark) -> str:
    """Shared folder for checkpoints: the cluster's ``spark.checkpoint.dir``, or,
    where it is unset, a folder under the shared output folder."""
    value = tk_session.checkpoint_dir(spark)
    if value:
        return value
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    value = f"{tk_session.output_dir(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(value)
    return value


RANGES_DATABASE = "tablekit_ranges"


def _materialise(df: DataFrame, bucket_col: str | None = None, buckets: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared checkpoint folder
    and read it back, cutting the lineage.

    With ``bucket_col`` the files are registered as a table bucketed by that
    column, so later work grouped by it (a window per range) reads the data
    already clustered and needs no shuffle. Each writing task holds a single
    range, so bucketing adds no shuffle to the write either.
    """
    spark = df.sparkSession
    token = uuid.uuid4().hex
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tablekit-{token}"
    if bucket_col is None:
        df.write.parquet(path)
        return spark.read.parquet(path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{RANGES_DATABASE}`")
    name = f"`{RANGES_DATABASE}`.`ranges_{token}`"
    df.write.format("parquet").option("path", path).bucketBy(buckets, bucket_col).saveAsTable(name)
    return spark.table(name)


def held_rows(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that later steps
    agree on its rows and do not compute them again."""
    return _materialise(df)


RANGE_BYTES_KEY = "tablekit.range.bytes"
DEFAULT_RANGE_BYTES = 256 * 1024 * 1024


def _estimated_bytes(df: DataFrame) -> int:
    """Size of ``df`` by the optimizer's statistics. A join's estimate is the product of its
    sides, so the sum of the inputs bounds it; inputs without statistics are counted."""
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    inputs = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    unknown = int(df.sparkSession.conf.get("spark.sql.defaultSizeInBytes", str(2 ** 63 - 1)))
    if any(size >= unknown for size in inputs):
        return df.count() * df._jdf.schema().defaultSize()
    return min(int(str(plan.stats().sizeInBytes())), sum(inputs))


def _partitions(df: DataFrame, partitions: int | None) -> int:
    """Number of ranges: enough that each holds about ``tablekit.range.bytes``
    (256 MB by default), and never fewer than the shuffle partitions."""
    if partitions:
        return partitions
    spark = df.sparkSession
    target = int(spark.conf.get(RANGE_BYTES_KEY, str(DEFAULT_RANGE_BYTES)))
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-_estimated_bytes(df) // target))


def with_row_no(df: DataFrame, order: Sequence[SortKey], name: str = "row_no",
                start: int = 0, partitions: int | None = None,
                keep_range: bool = False) -> DataFrame:
    """Add a dense row index ``start .. start+n-1`` in the given order.

    Rows that tie on every order column get consecutive numbers in an arbitrary
    order. The work is spread by range partitioning; only one row per range is
    gathered (the range sizes), and it is broadcast back.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [_as_col(c) for c in order]
    n = _partitions(df, partitions)
    # A unique tiebreak lets the range partitioner split runs of equal keys.
    tagged = df.withColumn(_TIE, F.monotonically_increasing_id())
    sort_keys = keys + [F.col(_TIE).asc()]
    ranged = (tagged.repartitionByRange(n, *sort_keys)
              .sortWithinPartitions(*sort_keys)
              .withColumn(_MID, F.monotonically_increasing_id()))
    ranged = (ranged.withColumn(_PART, F.shiftright(F.col(_MID), 33).cast("int"))
              .withColumn(_LOCAL, F.col(_MID).bitwiseAND(F.lit((1 << 33) - 1)))
              .drop(_MID, _TIE))
    # Fix the numbering by writing it out: a re-run task must not renumber rows,
    # and later passes read only the columns they need.
    fixed = _materialise(ranged, _PART if keep_range else None, n)
    sizes = fixed.groupBy(_PART).agg(F.count(F.lit(1)).alias("_tk_n"))
    offsets = sizes.select(
        _PART,
        F.coalesce(F.sum("_tk_n").over(
            Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_tk_offset"))
    out = (fixed.join(F.broadcast(offsets), _PART)
           .withColumn(name, (F.col("_tk_offset") + F.col(_LOCAL) + F.lit(start)).cast("long"))
           .drop("_tk_offset", _LOCAL))
    return out if keep_range else out.drop(_PART)


def with_previous(df: DataFrame, key: Sequence[str], order: Sequence[SortKey],
                  cols: Sequence[str], prefix: str = "prev_",
                  method: str = "ranges") -> DataFrame:
    """Attach, to every row, columns of the previous row of the same key.

    ``order`` sorts rows within a key. The first row of a key gets NULLs.
    ``method='ranges'`` is safe when one key holds most rows: the rows are
    numbered globally (see ``with_row_no``), a window runs over each balanced
    range, and the first row of a range takes the last row of the range before.
    ``method='window'`` is a plain ``lag`` over a window partitioned by key,
    cheaper when every key is known to be small.
    """
    return _neighbour(df, key, order, cols, prefix, method, step=-1)


def with_next(df: DataFrame, key: Sequence[str], order: Sequence[SortKey],
              cols: Sequence[str], prefix: str = "next_",
              method: str = "ranges") -> DataFrame:
    """Attach columns of the next row of the same key (``lead``); the last row
    of a key gets NULLs. See ``with_previous``."""
    return _neighbour(df, key, order, cols, prefix, method, step=1)


def _neighbour(df: DataFrame, key: Sequence[str], order: Sequence[SortKey],
               cols: Sequence[str], prefix: str, method: str, step: int) -> DataFrame:
    shift = F.lag if step < 0 else F.lead
    if method == "window":
        w = Window.partitionBy(*key).orderBy(*[_as_col(c) for c in order])
        return df.select("*", *[shift(c).over(w).alias(f"{prefix}{c}") for c in cols])
    row = "_tk_row"
    numbered = with_row_no(df, [F.col(k) for k in key] + list(order), name=row,
                           keep_range=True)
    w = Window.partitionBy(_PART).orderBy(row)
    shifted = numbered.select(
        "*",
        shift(row).over(w).alias("_tk_nrow"),
        *[shift(k).over(w).alias(f"_tk_wk_{i}") for i, k in enumerate(key)],
        *[shift(c).over(w).alias(f"_tk_wc_{i}") for i, c in enumerate(cols)])
    # Rows at the edge of a range find their neighbour in the adjacent range:
    # one boundary row per range, broadcast.
    pick = F.max_by if step < 0 else F.min_by
    boundary = (numbered.groupBy(_PART)
                .agg(pick(F.struct(F.col(row), *[F.col(k) for k in key], *[F.col(c) for c in cols]),
                          F.col(row)).alias("_tk_b"))
                .select((F.col(f"_tk_b.{row}") - F.lit(step)).alias(row),
                        *[F.col(f"_tk_b.{k}").alias(f"_tk_bk_{i}") for i, k in enumerate(key)],
                        *[F.col(f"_tk_b.{c}").alias(f"_tk_bc_{i}") for i, c in enumerate(cols)],
                        F.lit(True).alias("_tk_found")))
    joined = shifted.join(F.broadcast(boundary), row, "left")
    at_edge = F.col("_tk_nrow").isNull()
    exists = F.when(at_edge, F.col("_tk_found").isNotNull()).otherwise(F.lit(True))
    same_key = exists
    for i, k in enumerate(key):
        other = F.when(at_edge, F.col(f"_tk_bk_{i}")).otherwise(F.col(f"_tk_wk_{i}"))
        same_key = same_key & other.eqNullSafe(F.col(k))
    outs = []
    for i, c in enumerate(cols):
        other = F.when(at_edge, F.col(f"_tk_bc_{i}")).otherwise(F.col(f"_tk_wc_{i}"))
        outs.append(F.when(same_key, other).alias(f"{prefix}{c}"))
    return joined.select(*df.columns, *outs)


def with_position(df: DataFrame, order: Sequence[SortKey], name: str = "position",
                  bounded: bool = False) -> DataFrame:
    """1-based position in the given order.

    ``bounded=True`` is for results whose size is bounded by a small dimension
    (sectors, categories, days): a single ordered window is then cheapest.
    Otherwise the distributed numbering of ``with_row_no`` is used.
    """
    if bounded:
        return df.withColumn(name, F.row_number().over(
            Window.orderBy(*[_as_col(c) for c in order])).cast("long"))
    return with_row_no(df, order, name=name, start=1)


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                    method: str = "linear") -> DataFrame:
    """Exact quantiles of ``col`` (NULLs ignored) as one row ``q0, q1, ...``;
    see ``exact_quantiles_by``. Use the row as a scalar subquery."""
    grouped = df.select(F.lit(0).alias("_tk_g"), F.col(col).alias("_tk_v"))
    return exact_quantiles_by(grouped, "_tk_g", "_tk_v", probs, method).drop("_tk_g")


def with_running_totals(df: DataFrame, order: Sequence[SortKey], totals: Mapping[str, str]) -> DataFrame:
    """Add sums over all rows before this one: ``totals`` maps each new column to the
    column it adds up, where NULL counts as zero.

    ``order`` should be unique: rows that tie on all of it follow in an arbitrary order.
    Every range adds up its own rows, and the sum of the ranges before it comes from a
    small table, so the rows of one key may lie in many tasks.
    """
    numbered = with_row_no(df, order, name="_tk_at", keep_range=True)
    before = Window.partitionBy(_PART).orderBy("_tk_at").rowsBetween(Window.unboundedPreceding, -1)
    inside = numbered.select("*", *[F.sum(c).over(before).alias(f"_tk_in_{name}") for name, c in totals.items()])
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.groupBy(_PART).agg(*[F.sum(c).alias(f"_tk_sum_{name}") for name, c in totals.items()]).select(
        _PART, *[F.sum(f"_tk_sum_{name}").over(earlier).alias(f"_tk_off_{name}") for name in totals])
    zero = F.lit(0)
    return inside.join(F.broadcast(offsets), _PART).select(
        *[F.col(f"`{c}`") for c in df.columns if c not in totals],
        *[(F.coalesce(f"_tk_in_{name}", zero) + F.coalesce(f"_tk_off_{name}", zero)).alias(name) for name in totals])


def ranked_values(df: DataFrame, group: str, value: str) -> DataFrame:
    """Each different non-NULL ``value`` of each ``group`` with ``n``, its rows, ``below``,
    the group's rows with a smaller value, and ``total``, the group's rows.

    Rows are counted by value before anything is sorted, and the counts are added up over
    ranges of values.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("_tk_g"), F.col(value).alias("_tk_v"))
              .agg(F.count(F.lit(1)).alias("n")))
    running = with_running_totals(counts, ["_tk_g", "_tk_v"], {"_tk_below": "n"})
    groups = running.groupBy(F.col("_tk_g").alias("_tk_group")).agg(F.min("_tk_below").alias("_tk_first"),
                                                                   F.sum("n").alias("total"))
    return running.join(groups, F.col("_tk_g").eqNullSafe(F.col("_tk_group"))).select(
        F.col("_tk_g").alias(group), F.col("_tk_v").alias(value), "n", (F.col("_tk_below") - F.col("_tk_first")).alias("below"), "total")


def exact_quantiles_by(df: DataFrame, group: str, value: str, probs: Sequence[float],
                       method: str = "linear") -> DataFrame:
    """Exact quantiles of ``value`` per ``group`` (NULL values ignored), one row
    per group with columns ``q0, q1, ...``.

    ``linear`` interpolates at position p·(n−1) of the sorted values;
    ``lower`` takes the smallest value whose cumulative share is at least p.
    All groups are ranked in one distributed pass over their different values
    (see ``ranked_values``), of which the few at the wanted positions are kept.
    """
    def place(p: float, n: Column) -> Column:
        return F.lit(p) * (n - 1) if method == "linear" else F.greatest(F.ceil(F.lit(p) * n) - 1, F.lit(0))

    def value_at(position: Column) -> Column:
        here = (F.col("below") <= position) & (position < F.col("below") + F.col("n"))
        return F.max(F.when(here, F.col("_tk_v")))

    ranked = ranked_values(df.select(F.col(group).alias("_tk_g"), F.col(value).alias("_tk_v")), "_tk_g", "_tk_v")
    places = [place(p, F.col("total")) for p in probs]
    found = ranked.groupBy("_tk_g").agg(F.max("total").alias("total"), *[
        column for q, at in enumerate(places)
        for column in (value_at(F.floor(at)).alias(f"lo{q}"), value_at(F.ceil(at)).alias(f"hi{q}"))])
    if method == "linear":
        results = [F.col(f"lo{q}") + (F.col(f"hi{q}") - F.col(f"lo{q}")) * (at - F.floor(at)) for q, at in enumerate(places)]
    else:
        results = [F.col(f"lo{q}") for q in range(len(probs))]
    return found.select(F.col("_tk_g").alias(group), *[r.alias(f"q{q}") for q, r in enumerate(results)])


def with_scores(df: DataFrame, scores: Mapping[str, str], levels: int = 5) -> DataFrame:
    """Add scores from 1 to ``levels``: ``scores`` maps each new column to the number or
    date it ranks. A row scores ``1 + floor(levels * w / n)``, where ``w`` of all ``n`` rows
    with a value have a smaller one, so equal values score equally; NULL scores NULL.

    The values at which a score begins are read off ``ranked_values``; there are
    ``levels - 1`` for each score, so no rank is joined back to the rows.
    """
    def number(c: str) -> Column:
        return (F.unix_date(c) if df.schema[c].dataType.typeName() == "date" else F.col(c)).cast("double")

    values = df.select(F.explode(F.array(*[F.struct(F.lit(name).alias("name"), number(c).alias("value"))
                                           for name, c in scores.items()])).alias("x")).select("x.*")
    starts = {r.name: r[1:] for r in ranked_values(values, "name", "value").groupBy("name").agg(*[
        F.min(F.when(levels * F.col("below") >= level * F.col("total"), F.col("value"))).alias(f"from_{level}")
        for level in range(1, levels)]).collect()}
    return df.select("*", *[
        F.when(F.col(c).isNotNull(), sum(((number(c) >= F.lit(start)).cast("int") for start in starts.get(name, ()) if start is not None),
                                         F.lit(1))).cast("int").alias(name)
        for name, c in scores.items()])


def _carried(rows: DataFrame, key: Column, row: str, last: Column, combine) -> DataFrame:
    """For each range, ``first_key``, the key of its first row, and ``carry``: what the
    ranges before it know of that key, or NULL if the key begins here. ``last`` is what a
    range knows of its last key; ``combine`` puts that together over a window of ranges."""
    edges = rows.groupBy(_PART).agg(F.min_by(F.struct(key.alias("k")), F.col(row)).alias("first_key"),
                                    F.max_by(F.struct(key.alias("k")), F.col(row)).alias("last_key"), last.alias("last"))
    same = Window.partitionBy("last_key").orderBy(_PART).rowsBetween(Window.unboundedPreceding, 0)
    known = edges.select(_PART, "first_key", "last_key", combine("last", same).alias("known"))
    ranges = Window.orderBy(_PART)
    return known.select(_PART, "first_key", F.when(F.lag("last_key").over(ranges).eqNullSafe(F.col("first_key")),
                                                   F.lag("known").over(ranges)).alias("carry"))


def forward_fill(df: DataFrame, cols: Sequence[str], order: Sequence[SortKey], key: Sequence[str] = ()) -> DataFrame:
    """Carry each column's last non-NULL value down in ``order``, within the rows of one
    ``key`` if given; leading NULLs stay. Works over balanced ranges: each range fills from
    its own rows, and its first rows take the last value of earlier ranges from a small
    table, so a key may fill many tasks."""
    numbered = with_row_no(df, [*key, *order], name="_tk_ff", keep_range=True)
    inside = Window.partitionBy(_PART, *key).orderBy("_tk_ff").rowsBetween(Window.unboundedPreceding, 0)
    filled = numbered.select("*", *[F.last(c, ignorenulls=True).over(inside).alias(f"_tk_in_{i}") for i, c in enumerate(cols)])
    own_key = F.struct(F.lit(0).alias("_"), *[F.col(k) for k in key])
    values = F.struct(*[F.col(f"_tk_in_{i}").alias(f"v{i}") for i in range(len(cols))])
    carried = _carried(filled, own_key, "_tk_ff", F.max_by(values, F.col("_tk_ff")), lambda last, ranges: F.struct(
        *[F.last(F.col(last)[f"v{i}"], ignorenulls=True).over(ranges).alias(f"v{i}") for i in range(len(cols))]))
    joined = filled.join(F.broadcast(carried), _PART, "left")
    carry = F.when(F.struct(own_key.alias("k")).eqNullSafe(F.col("first_key")), F.col("carry"))
    return joined.select(*[F.coalesce(F.col(f"_tk_in_{cols.index(c)}"), carry[f"v{cols.index(c)}"]).alias(c)
                           if c in cols else F.col(f"`{c}`") for c in df.columns])


def sequence_in_group(df: DataFrame, key: Sequence[str], order: Sequence[SortKey],
                      name: str = "seq") -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` (NULL is a key of its own). Rows are
    numbered over balanced ranges; where a key goes on from the range before, the number of
    its first row comes from a table with one row per range. Rows are never shuffled by
    key, so a key with most of the rows is still spread over many tasks."""
    numbered = with_row_no(df, [*key, *order], name="_tk_seq", keep_range=True)
    own_key = F.struct(*[F.col(k) for k in key])
    started = numbered.withColumn("_tk_start", F.min("_tk_seq").over(Window.partitionBy(_PART, *key)))
    carried = _carried(started, own_key, "_tk_seq", F.max("_tk_start"), lambda last, ranges: F.min(last).over(ranges))
    joined = started.join(F.broadcast(carried), _PART, "left")
    carry = F.when(F.struct(own_key.alias("k")).eqNullSafe(F.col("first_key")), F.col("carry"))
    return joined.select(*[F.col(f"`{c}`") for c in df.columns if c != name],
                         (F.col("_tk_seq") - F.coalesce(carry, F.col("_tk_start")) + 1).alias(name))


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The whole last row of each key in ``order`` (later order columns break
    ties). An aggregate: partial results are combined before the shuffle."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return (df.groupBy(*key).agg(F.max_by(row, F.struct(*[F.col(c) for c in order])).alias("_tk_row"))
            .select(*[F.col(f"_tk_row.`{c}`").alias(c) for c in df.columns]))


def top_n_per_group(df: DataFrame, key: Sequence[str], order: Sequence[Column], n: int = 1,
                    name: str = "rank") -> DataFrame:
    """The best ``n`` rows of each group (ties are not all kept). Spark plans the
    rank filter as a group limit applied on every task before the shuffle, so a
    large group sends at most ``n`` rows per task."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def nth_in_group(df: DataFrame, key: Sequence[str], order: Sequence[SortKey], cols: Sequence[str],
                 n: int) -> DataFrame:
    """Columns of each key's ``n``-th row in ``order`` (1-based; negative counts
    from the end), one row per key that has one."""
    seq = sequence_in_group(df, key, order, "_tk_nth")
    if n < 0:
        sizes = seq.groupBy(*key).agg(F.max("_tk_nth").alias("_tk_size")) \
            .select(*[F.col(k).alias(f"_tk_k{i}") for i, k in enumerate(key)], "_tk_size")
        same = [F.col(k).eqNullSafe(F.col(f"_tk_k{i}")) for i, k in enumerate(key)]
        seq = seq.join(sizes, same).where(F.col("_tk_nth") == F.col("_tk_size") + n + 1)
    else:
        seq = seq.where(F.col("_tk_nth") == n)
    return seq.select(*key, *cols)
