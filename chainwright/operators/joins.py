"""Skew-tolerant joins that avoid a per-key Cartesian product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainwright.functions.times import epoch_micros

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 1 << 20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame with many rows per key to a lookup table with one or a few rows per key.

    There is no broadcast hint, since every table grows with the fleet: Spark broadcasts
    ``lookup_df`` if it is small enough, and otherwise splits skewed partitions. Adaptive query
    execution only splits them if no other operator relies on the join's shuffles. Joining on a hash
    of the keys first gives the join its own shuffles, even next to an aggregation on the same keys,
    and lets it sort by a number instead of by strings with a long common prefix.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.xxhash64(*aliases) == F.xxhash64(*aliases.values()),
        *(F.col(key) == F.col(alias) for key, alias in aliases.items()),
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys_df`` on all of its columns."""
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "left_semi")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` and rows that definitely do not.

    ``df`` is not shuffled. Only a Bloom filter of bounded size is broadcast; its false positive
    rate rises as it fills up. The columns of ``keys_df`` must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys_df.columns)

    def bit_mask(shift: int) -> Column:
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    word_index = F.pmod(key_hash, FILTER_WORDS)
    mask = bit_mask(40).bitwiseOR(bit_mask(48)).bitwiseOR(bit_mask(56))
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).drop(*bloom_filter.columns), joined.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``. Only Bloom filter positives are shuffled."""
    candidates, unmatched = split_by_bloom_filter(df, keys_df)
    return unmatched.union(
        lookup_join(candidates, keys_df, keys_df.columns, "left_anti")
    )


def range_join(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    at: Column,
) -> DataFrame:
    """Join each interval to the points with the same key for which ``start <= at < end``.

    Time is binned at about 30 scales, each four times as wide as the previous one. An interval is
    assigned the finest scale whose bin width covers its length, so it overlaps at most two bins. A
    point is assigned one bin at each scale used by its key. An interval is therefore compared only
    with nearby points, whether it spans milliseconds or years, and the join becomes an equi-join
    that distributes a hot key across its bins.
    """
    first_micros = F.col("_first")
    last_micros = F.col("_last")
    scaled_intervals = (
        intervals.filter(start < end)
        .withColumns({"_first": epoch_micros(start), "_last": epoch_micros(end) - 1})
        .withColumn(
            "_scale", F.ceil(F.log(4.0, last_micros - first_micros + 1)).cast("int")
        )
    )
    scales_by_key = scaled_intervals.groupBy(*keys).agg(
        F.collect_set("_scale").alias("_scales")
    )

    def to_bin(micros: Column) -> Column:
        return F.call_function("shiftright", micros, 2 * F.col("_scale"))

    binned_intervals = scaled_intervals.withColumn(
        "_bin", F.explode(F.sequence(to_bin(first_micros), to_bin(last_micros)))
    )
    binned_points = (
        lookup_join(
            points.withColumn("_at", epoch_micros(at)), scales_by_key, keys, "inner"
        )
        .withColumn("_scale", F.explode("_scales"))
        .withColumn("_bin", to_bin(F.col("_at")))
    )
    return (
        binned_intervals.join(binned_points, ["_bin", "_scale", *keys])
        .filter(F.col("_at").between(first_micros, last_micros))
        .drop("_bin", "_scale", "_scales", "_first", "_last", "_at")
    )
