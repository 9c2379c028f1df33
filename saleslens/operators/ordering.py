"""Positions, running sums and exact quantiles without a single-task sort.

A window with no PARTITION BY (or a PARTITION BY on a group that may hold a
third of all rows) sorts all of that in one task. Here rows of each group are
cut into ranges of the order value (range bounds from approximate quantiles
per group), each (group, range) is ordered in its own task, and every range
starts from the totals of the ranges before it, a table of at most
``buckets`` rows per group. Equal values always share a range, so ties are
ordered exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslens.operators.joins import bounded_broadcast


def _written(df: DataFrame) -> DataFrame:
    from saleslens.session import materialize
    return materialize(df, "groups")


def _small(df: DataFrame) -> DataFrame:
    """A per-group (or per-range) frame: written once, then broadcast if its row
    count is within the lookup bound. Writing first means neither the count nor
    the join recomputes the pass over the data that produced it."""
    return bounded_broadcast(_written(df))


def _with_range(df: DataFrame, partition: list[str], value: str, descending: bool,
                buckets: int) -> tuple[DataFrame, list[str]]:
    groups = list(partition) or ["_all"]
    data = df if partition else df.withColumn("_all", F.lit(0))
    key = F.col(value).cast("double")
    probs = [i / buckets for i in range(1, buckets)]
    bounds = data.groupBy(*groups).agg(F.percentile_approx(key, probs, 10_000).alias("_bounds"))
    # one row per group, broadcast after a size check, so a hot group is never shuffled to one task
    joined = data.join(_small(bounds), groups)
    if descending:
        rng = F.size(F.filter(F.col("_bounds"), lambda b: b > key))
    else:
        rng = F.size(F.filter(F.col("_bounds"), lambda b: b < key))
    rng = F.when(key.isNull(), F.lit(buckets)).otherwise(rng)
    return joined.withColumn("_range", rng).drop("_bounds"), groups


def ordered_running(df: DataFrame, value: str, ties: list[str] | None = None,
                    partition: list[str] | None = None, descending: bool = True,
                    sum_col: str | None = None, buckets: int = 64,
                    position_col: str = "_position", running_col: str = "_running") -> DataFrame:
    """Add, within each ``partition`` group, the 1-based position of each row in
    the order (value, *ties) and, when ``sum_col`` is given, the running sum of
    it up to and including the row. Null values order last.
    """
    ties = ties or []
    partition = partition or []
    ranged, groups = _with_range(df, partition, value, descending, buckets)
    weight = F.col(sum_col) if sum_col else F.lit(0)
    ranged = ranged.withColumn("_w", weight)
    per_range = ranged.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_n"),
                                                       F.sum("_w").alias("_s"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *groups, "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_before"))
    order_value = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    order = [order_value, *[F.col(t).asc_nulls_first() for t in ties]]
    within = Window.partitionBy(*groups, "_range").orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (ranged.join(_small(offsets), [*groups, "_range"])
                 .withColumn(position_col, F.col("_n_before") + F.row_number().over(within)))
    if sum_col:
        out = out.withColumn(running_col, F.col("_s_before") + F.sum("_w").over(running))
    drop = ["_range", "_w", "_n_before", "_s_before"] + ([] if partition else ["_all"])
    return out.drop(*drop)


def _positions_by_range(df: DataFrame, order: list[Column], position_col: str, sum_col: str | None = None,
                        running_col: str = "_running", partitions: int | None = None) -> DataFrame:
    """Position of every row in ``order``, and the running sum of ``sum_col`` if one is given.

    Rows are range-partitioned by all columns of the order, so rows of equal value are
    spread by their tie-breaks. Every partition starts after the rows and the sum of
    those before it. The partitioned frame is written first, so that the totals and the
    positions see the same partitions.
    """
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = _written(df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                        .withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()))
    weight = F.col(sum_col) if sum_col else F.lit(0)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: a bounded frame
    offsets = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"), F.sum(weight).alias("_sum")).select(
        "_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_s_before"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    out = staged.join(F.broadcast(offsets), "_pid").withColumn(position_col, F.col("_n_before") + local + 1)
    if sum_col:
        upto = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.withColumn(running_col, F.col("_s_before") + F.coalesce(F.sum(weight).over(upto), F.lit(0)))
    return out.drop("_pid", "_mid", "_n_before", "_s_before")


def global_positions(df: DataFrame, value: str, ties: list[str], descending: bool = True,
                     sum_col: str | None = None,
                     position_col: str = "_position", running_col: str = "_running",
                     single_task_rows: int | None = None) -> DataFrame:
    """Position of each row in one order (value, *ties) of the whole frame and, when
    ``sum_col`` is given, its running sum. Null values order last.

    With ``single_task_rows``, a frame proven to have at most that many rows
    is ordered by one window instead (fewer jobs for small frames).
    """
    order_value = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    order = [order_value, *[F.col(t).asc_nulls_first() for t in ties]]
    if single_task_rows is not None and df.limit(single_task_rows + 1).count() <= single_task_rows:
        out = df.withColumn(position_col, F.row_number().over(Window.orderBy(*order)))
        if sum_col:
            upto = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
            out = out.withColumn(running_col, F.sum(sum_col).over(upto))
        return out
    return _positions_by_range(df, order, position_col, sum_col, running_col)


# Rank error of the sketch that brackets a quantile, as a share of the rows.
_SKETCH = 10_000


def _value_counts(data: DataFrame, groups: list[str], columns: int, marks: DataFrame | None, probs: int) -> DataFrame:
    """Values of every column with their counts, one scan: only those near a quantile keep a row each.

    Whatever lies between two brackets shares a row (``value`` is its largest,
    ``_least`` its smallest), which still ranks it rightly.
    """
    if marks is not None:
        data = data.join(_small(marks), groups)

    def entry(i: int):
        x, inside, region = F.col(f"_x{i}"), F.lit(marks is None), F.lit(0)
        for k in range(probs if marks is not None else 0):
            low, high = F.get(f"_marks{i}", 2 * k), F.get(f"_marks{i}", 2 * k + 1)
            inside, region = inside | x.between(low, high), region + (x > high).cast("int")
        return F.struct(F.lit(i).alias("column"), x.alias("x"), F.when(inside, x).alias("own"), region.alias("region"))

    return (data.select(*groups, F.explode(F.array(*map(entry, range(columns)))).alias("e")).where("e.x IS NOT NULL")
                .groupBy(*groups, F.col("e.column").alias("_column"), "e.own", F.when(F.col("e.own").isNull(), F.col("e.region")).alias("_region"))
                .agg(F.count(F.lit(1)).alias("_c"), F.min("e.x").alias("_least"), F.max("e.x").alias("value")))


def _interpolated(counts: DataFrame, groups: list[str], probs: list[float], names: list[str]) -> DataFrame:
    """Quantiles of values with counts, and ``_exact``: whether each came from rows of a single value."""
    if counts.count() <= SINGLE_TASK_ROWS:
        whole = Window.partitionBy(*groups)
        ranked = counts.withColumn("_cum", F.sum("_c").over(whole.orderBy("value"))).withColumn("_n", F.sum("_c").over(whole))
    else:
        sizes = counts.groupBy(*groups).agg(F.sum("_c").alias("_n"))
        ranked = ordered_running(counts, "value", [], groups, descending=False, sum_col="_c",
                                 running_col="_cum").join(_small(sizes), groups)

    def at(rank):
        holds = (F.col("_cum") - F.col("_c") < rank) & (rank <= F.col("_cum"))
        return F.max(F.when(holds, F.col("value"))), F.coalesce(F.max(F.when(holds, F.col("_least") < F.col("value"))), F.lit(False))

    found, vague = [], []
    for p, name in zip(probs, names):
        place = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        (low, low_vague), (high, high_vague) = at(F.floor(place) + 1), at(F.ceil(place) + 1)
        found.append((low + F.max(place - F.floor(place)) * (high - low)).alias(name))
        vague += [low_vague, high_vague]
    return ranked.groupBy(*groups).agg(*found, (~reduce(or_, vague)).alias("_exact"))


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float], names: list[str], label: str = "column_name",
                     partition: list[str] | None = None, measures: dict[str, Callable[[Column], Column]] | None = None,
                     sketch: int = _SKETCH) -> DataFrame:
    """Exact quantiles of several columns at once, by linear interpolation at position (n - 1) * p.

    Two scans, whatever the number of columns: the first brackets every quantile
    with a sketch (and takes ``measures``, further aggregates of each column, on the
    way); the second counts what lies between the brackets and keeps only the values
    inside. Should a quantile still lie outside its bracket, the second scan is
    repeated with every value. One row per group and column with a non-null value:
    ``partition`` columns, ``label``, ``names`` (ascending ``probs``), measures.
    """
    groups, measures = list(partition or ["_all"]), measures or {}
    own = partition or [F.lit(0).alias("_all")]
    data = df.select(*own, *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(columns)])
    around = [min(max(p + side * 4 / sketch, 0.0), 1.0) for p in probs for side in (-1, 1)]
    first = _written(data.groupBy(*groups).agg(
        *[F.percentile_approx(f"_x{i}", around, sketch).alias(f"_marks{i}") for i in range(len(columns))],
        *[measure(F.col(f"_x{i}")).alias(f"{name}{i}") for i in range(len(columns)) for name, measure in measures.items()]))
    marks = first.select(*groups, *[f"_marks{i}" for i in range(len(columns))])
    keys = [*groups, "_column"]
    found = _written(_interpolated(_written(_value_counts(data, groups, len(columns), marks, len(probs))), keys, probs, names))
    if not found.where(~F.col("_exact")).isEmpty():
        found = _written(_interpolated(_written(_value_counts(data, groups, len(columns), None, len(probs))), keys, probs, names))
    if measures:
        each = F.explode(F.array(*[F.struct(F.lit(i).alias("_column"), *[F.col(f"{name}{i}").alias(name) for name in measures])
                                   for i in range(len(columns))])).alias("m")
        found = found.join(first.select(*groups, each).select(*groups, "m.*"), keys)
    named = F.get(F.array(*map(F.lit, columns)), F.col("_column")).alias(label)
    return found.select(*(partition or []), named, *names, *measures)


def exact_quantiles(df: DataFrame, value: str, probs: list[float], partition: list[str] | None = None,
                    names: list[str] | None = None) -> DataFrame:
    """Exact quantiles of one column: one row per group that has a non-null value."""
    names = names or [f"q{int(round(p * 100))}" for p in probs]
    return column_quantiles(df, [value], probs, names, "_name", partition).drop("_name")


# Frames with at most this many rows are numbered by one window in one task.
SINGLE_TASK_ROWS = 200_000


def surrogate_keys(df: DataFrame, order_cols: list[str], key_name: str, partitions: int | None = None,
                   single_task_rows: int = SINGLE_TASK_ROWS) -> DataFrame:
    """Number rows 1, 2, ... in ascending order of ``order_cols`` (nulls first,
    strings in byte order) without sorting everything in one task.

    A frame proven to have at most ``single_task_rows`` rows is numbered by one
    window instead.
    """
    from saleslens.session import materialize
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    # written first, so that counting and numbering do not each aggregate the lines
    frozen = materialize(df, "keys")
    if frozen.limit(single_task_rows + 1).count() <= single_task_rows:
        # proven small: one ordered window
        return frozen.withColumn(key_name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return _positions_by_range(frozen, order, key_name, partitions=partitions)
