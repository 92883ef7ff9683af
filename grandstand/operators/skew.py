"""Detect hot keys and distribute their rows across tasks to mitigate data skew."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from grandstand.functions.columns import column

# The hot key list is embedded in the query plan, so cap its size on very large clusters.
_MAX_HOT_KEYS = 10_000

# With this many hash buckets per 1/N share of rows, rare values alone seldom reach the threshold.
_COUNTERS_PER_SHARE = 32

# A stream cannot be scanned for hot keys, so every key is salted into this many buckets.
_STREAM_SALTS = 16

TASK_ROWS_SETTING = "spark.grandstand.groupedRowsPerTask"
_DEFAULT_TASK_ROWS = 500_000


class Salt(NamedTuple):
    """An extra shuffle key that is 0 unless the original key is hot."""

    of_row: Column
    all_of_key: Column


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def may_be_frequent(df: DataFrame, value: Column, one_in: int) -> Column:
    """Return a predicate matching every value with a frequency of at least ``1 / one_in``.

    Values are hashed into a fixed number of buckets, as in one row of a count-min sketch, so a few
    false positives are possible. This takes one pass at the scan's own parallelism, and only bucket
    counts are shuffled and collected.
    """
    bucket = pmod(xxhash64(value), lit(max(one_in, 128) * _COUNTERS_PER_SHARE))
    counts = df.groupBy(bucket.alias("counter")).count()
    summary = counts.agg(
        collect_list(struct("*")).alias("counts"), F.sum("count").alias("all")
    )
    frequent_buckets = F.filter(
        "counts", lambda entry: entry["count"] * one_in >= col("all")
    )
    return bucket.isin(sorted(summary.select(frequent_buckets["counter"]).first()[0]))


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching every key with at least one shuffle partition's share of rows.

    A few false positives are possible.
    """
    schema = df.schema.toNullable()
    key = struct(*(column(name).cast(schema[name].dataType) for name in keys))
    return may_be_frequent(
        df, key, min(get_shuffle_partitions(df.sparkSession), _MAX_HOT_KEYS)
    )


def build_salt(df: DataFrame, keys: Sequence[str]) -> Salt:
    """Build salt expressions for keys with at least one shuffle partition's share of ``df``."""
    if df.isStreaming:
        num_salts, is_hot = _STREAM_SALTS, lit(True)
    else:
        num_salts = get_shuffle_partitions(df.sparkSession)
        is_hot = is_hot_key(df, keys)
    # The content hash spreads rows from the same partition, and the partition ID spreads identical
    # rows. Neither depends on row order, so a retried task assigns each row the same salt.
    hash_cols = [
        column(name)
        for name, dtype in df.dtypes
        if not re.search("map<|variant", dtype)
    ]
    salt = pmod(F.hash(*hash_cols).cast("long") + spark_partition_id(), lit(num_salts))
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return Salt(when(is_hot, salt.cast("int")).otherwise(0), all_salts)


def aggregate_in_bounded_partitions(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    is_hot: Column | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Compute a high-cardinality ``aggregate(df)``, which must group by at least ``keys``.

    With nearly as many groups as rows, map-side aggregation saves little and holds a whole split in
    memory. Rows are therefore repartitioned first, about ``spark.grandstand.groupedRowsPerTask``
    per task, and only hot keys are aggregated map-side. ``df`` is scanned several times; passing
    ``row_count``, or ``is_hot`` from ``is_hot_key``, saves one pass each.
    """
    spark = df.sparkSession
    is_hot = is_hot_key(df, keys) if is_hot is None else is_hot
    row_count = df.count() if row_count is None else row_count
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, -(-row_count // rows_per_task)
    )
    non_hot_rows = df.filter(~is_hot).repartition(num_partitions, *map(column, keys))
    return aggregate(non_hot_rows).union(aggregate(df.filter(is_hot)))
