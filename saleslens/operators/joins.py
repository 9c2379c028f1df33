"""Joins of per-key statistics back onto lines, safe for small sides and hot keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest number of rows a lookup table may have to be broadcast by hand.
LOOKUP_BROADCAST_ROWS = 100_000
# Largest estimated size (rows times schema row width) of a keyed statistics
# table that is broadcast instead of joined with a shuffle.
STATS_BROADCAST_BYTES = 64 * 1024 * 1024


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    Beyond the bound the frame is returned unmarked and Spark plans a shuffle
    join (AQE may still broadcast it when its measured size is small).
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def estimated_row_bytes(df: DataFrame) -> int:
    """Rough width of one row from the schema (text counted as 32 bytes)."""
    widths = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4,
              T.FloatType: 4, T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.DecimalType: 16}
    return 8 + sum(next((w for t, w in widths.items() if isinstance(f.dataType, t)), 32)
                   for f in df.schema.fields)


def _null_safe_on(left: DataFrame, right: DataFrame, keys, right_names) -> Column:
    conds = [left[k].eqNullSafe(right[r]) for k, r in zip(keys, right_names)]
    return reduce(lambda a, b: a & b, conds)


def attach_key_stats(lines: DataFrame, stats: DataFrame, keys: list[str],
                     count_col: str = "_rows", salt_source: str = "row_index",
                     how: str = "left", broadcast_bytes: int = STATS_BROADCAST_BYTES) -> DataFrame:
    """Join per-key statistics onto every line, spreading hot keys over several tasks.

    ``stats`` holds one row per key with ``count_col`` = lines of the key.
    When its estimated size is at most ``broadcast_bytes`` it is broadcast
    (checked bound, no shuffle of the lines). Otherwise:
    A key with more lines than a fair share of one shuffle partition is hot;
    there are at most as many hot keys as shuffle partitions, so their list
    is broadcast. Lines of a hot key get a salt from ``salt_source`` and the
    key's statistics row is repeated once per salt, so no single task joins
    all lines of a key that may hold a third of the table. Ordinary keys keep
    salt 0. The statistics of a partition are hashed, so that the lines, which may be
    wide, are not sorted. Keys compare null-safe. Result: every line once, with its stats.
    """
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = stats.agg(F.sum(count_col).alias("total"), F.count(F.lit(1)).alias("rows")).collect()[0]
    total, rows = sizes["total"] or 0, sizes["rows"]
    row_bytes = estimated_row_bytes(stats)
    if rows * row_bytes <= broadcast_bytes:
        # proven small: broadcast it; the lines are not shuffled, so no key can be hot
        stat_names = [f"_stat_{k}" for k in keys]
        small = F.broadcast(stats.select(*[F.col(k).alias(n) for k, n in zip(keys, stat_names)],
                                         *[c for c in stats.columns if c not in keys and c != count_col]))
        return lines.join(small, _null_safe_on(lines, small, keys, stat_names), how).drop(*stat_names)
    fair = F.lit(max(-(-total // parts), 1))
    salted = stats.withColumn(
        "_salts", F.when(F.col(count_col) > fair, F.ceil(F.col(count_col) / fair))
                   .otherwise(F.lit(1)).cast("int"))
    hot_names = [f"_hot_{k}" for k in keys]
    hot = salted.where(F.col("_salts") > 1).select(
        *[F.col(k).alias(h) for k, h in zip(keys, hot_names)], F.col("_salts").alias("_hot_salts"))
    tagged = lines.join(F.broadcast(hot), _null_safe_on(lines, hot, keys, hot_names), "left")
    tagged = (tagged.withColumn("_salt", F.pmod(F.xxhash64(salt_source),
                                                F.coalesce(F.col("_hot_salts"), F.lit(1))))
                    .drop(*hot_names, "_hot_salts"))
    stat_names = [f"_stat_{k}" for k in keys]
    exploded = salted.select(
        *[F.col(k).alias(s) for k, s in zip(keys, stat_names)],
        *[c for c in salted.columns if c not in keys and c not in ("_salts", count_col)],
        F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_stat_salt"))
    on = _null_safe_on(tagged, exploded, keys, stat_names) & (tagged["_salt"] == exploded["_stat_salt"])
    return tagged.join(exploded.hint("shuffle_hash"), on, how).drop(*stat_names, "_salt", "_stat_salt")


def attach_all_key_stats(lines: DataFrame, tables: list[tuple[DataFrame, list[str]]], line: str = "row_index",
                         broadcast_bytes: int = STATS_BROADCAST_BYTES) -> DataFrame:
    """Join several tables of per-key statistics, each with its keys, onto every line.

    Whole lines are shuffled once at most, however many tables are too large to be
    broadcast: those are looked up for the keys of the lines alone, and what was found
    is brought back to the lines by ``line``, which no two lines share.
    """
    small, large = [], []
    for stats, own in tables:
        fits = stats.count() * estimated_row_bytes(stats) <= broadcast_bytes
        (small if fits else large).append((stats, own))
    if len(large) > 1:
        keys = list(dict.fromkeys(k for _, own in large for k in own))
        found = lines.select(line, *keys)
        for stats, own in large:
            found = attach_key_stats(found, stats, own, salt_source=line, broadcast_bytes=broadcast_bytes)
        found = found.drop(*keys).withColumnRenamed(line, "_found_line")
        on = _null_safe_on(lines, found, [line], ["_found_line"])
        lines = lines.join(found.hint("shuffle_hash"), on, "left").drop("_found_line")
        large = []
    for stats, own in large + small:
        lines = attach_key_stats(lines, stats, own, salt_source=line, broadcast_bytes=broadcast_bytes)
    return lines


# A set of marks has 2 ** 27 bits (16 MB), however many codes it marks.
_MARK_BITS = 27


def with_marked_code(rows: DataFrame, code: Column, marked: DataFrame) -> DataFrame:
    """Rows whose 64-bit ``code`` is one of those in column ``code`` of ``marked``, without shuffling ``rows``.

    The codes become a bit map of fixed size that every task gets, in at most 4,096
    rows. Codes may share a bit, so a few other rows stay too: a filter before a
    costly exact step, never instead of it.
    """
    return flag_marked_code(rows, code, marked, "_marked").where("_marked").select(*rows.columns)


def flag_marked_code(rows: DataFrame, code: Column, marked: DataFrame, flag: str) -> DataFrame:
    """Every row, with ``flag`` true where ``with_marked_code`` would keep it."""
    def mark(column: Column) -> Column:
        return column.bitwiseAND(F.lit((1 << _MARK_BITS) - 1))

    part, place = F.shiftright(mark(code), 15).cast("int"), mark(code).bitwiseAND(F.lit(32767)).cast("int")
    own = F.col("code")
    bits = marked.groupBy(F.shiftright(mark(own), 15).cast("int").alias("_part")).agg(
        F.bitmap_construct_agg(mark(own).bitwiseAND(F.lit(32767))).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(F.col("_place"), 3) + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, F.col("_place").bitwiseAND(F.lit(7))) == 1
    return (rows.withColumn("_place", place).join(F.broadcast(bits), part == F.col("_part"), "left")
                .select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias(flag)))
