"""Skew-tolerant window functions and aggregates for groups too large for one task.

A standard window sends an entire group to one task. These operators split each group into buckets,
process the buckets independently, and exchange only per-bucket summaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    count,
    lag,
    lead,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from grandstand.functions.columns import total
from grandstand.operators.skew import get_shuffle_partitions
from grandstand.sources.workspace import materialize


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``order_by`` columns as a struct; null for a group's first row.

    ``bucket`` splits the ordering into ranges, such as the hour of a timestamp. Only the first and
    last row of each bucket are compared across buckets. ``order_by`` must be unique within a group.
    """
    sort_key = struct(*order_by)
    window = Window.partitionBy(*keys, "_piece").orderBy(*order_by)
    lagged = df.withColumn("_piece", bucket).withColumns(
        {
            output_col: lag(sort_key).over(window),
            "_followed": lead(lit(True)).over(window),
        }
    )
    is_interior = col(output_col).isNotNull() & col("_followed").isNotNull()
    return (
        lagged.withColumn("_piece", when(is_interior, col("_piece")))
        .withColumn(output_col, coalesce(output_col, lag(sort_key).over(window)))
        .drop("_piece", "_followed")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, bucket: Column, amount: str
) -> DataFrame:
    """Add the group's cumulative sum of ``amount`` as ``running`` and its total as ``overall``.

    ``bucket`` splits the ordering into ranges, each offset by the sum of the preceding buckets.
    ``order_by`` must be non-null and unique within a group.
    """
    bucketed = df.withColumn("_piece", bucket)
    group_window = Window.partitionBy(*keys).orderBy("_piece")
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_sums = bucketed.groupBy(*keys, "_piece").agg(F.sum(amount).alias("_sum"))
    offsets = bucket_sums.select(
        *keys,
        "_piece",
        F.sum("_sum").over(preceding_frame).alias(amount),
        F.sum("_sum").over(full_frame).alias("overall"),
    )
    bucket_window = Window.partitionBy(*keys, "_piece").orderBy(
        asc_nulls_first(order_by)
    )
    running_frame = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {
        "running": F.sum(amount).over(running_frame),
        "overall": F.max("overall").over(running_frame),
    }
    with_totals = bucketed.unionByName(offsets, allowMissingColumns=True).withColumns(
        totals
    )
    return with_totals.filter(col(order_by).isNotNull()).drop("_piece")


def with_cumulative(
    df: DataFrame, keys: Sequence[str], order_by: Column, amount: Column
) -> DataFrame:
    """Add ``running``, like ``with_running_total``, for an ordering with no natural buckets.

    Rows are range-partitioned by ``keys`` and ``order_by``, and each partition is summed in its own
    task. The partitions are materialized because their sampled bounds may change on recomputation.
    """
    partitioned = df.withColumn("_order", order_by).repartitionByRange(*keys, "_order")
    bucketed = materialize(
        partitioned.withColumns({"_range": spark_partition_id(), "_amount": amount})
    )
    with_totals = with_running_total(bucketed, keys, "_order", col("_range"), "_amount")
    return with_totals.select(*df.columns, "running")


def with_rank(df: DataFrame, order_by: Column) -> DataFrame:
    """Add a 1-based global ``rank``. ``order_by`` must be non-null and unique."""
    return with_cumulative(df, [], order_by, lit(1)).withColumnRenamed(
        "running", "rank"
    )


def with_group_summary(df: DataFrame, key: str, member: str) -> DataFrame:
    """Add the group's minimum ``member`` as ``least`` and its row count as ``size``.

    Groups are bucketed by a hash of ``member``, both to aggregate and to join the summary back.
    Neither ``key`` nor ``member`` may be null.
    """
    bucketed = _with_hash_bucket(df, member)
    bucket_stats = bucketed.groupBy(key, "_piece").agg(
        F.min(member).alias("least"), count("*").alias("size")
    )
    group_window = Window.partitionBy(key)
    summary = bucket_stats.withColumns(
        {
            "least": F.min("least").over(group_window),
            "size": F.sum("size").over(group_window),
        }
    )
    return bucketed.join(summary, [key, "_piece"]).drop("_piece")


def with_share(df: DataFrame, key: str, member: str, amount: str) -> DataFrame:
    """Add ``share``, the row's ``amount`` divided by its group's total. Null keys form a group.

    Groups are bucketed by a hash of ``member``. Only the first row of each bucket is used to
    combine the subtotals and propagate the total back. Unlike a join to totals, this computes
    ``df`` once.
    """
    bucket_window = Window.partitionBy(key, "_piece")
    is_first = F.row_number().over(bucket_window.orderBy(member)) == 1
    with_subtotals = _with_hash_bucket(df, member).withColumns(
        {
            "_sum": F.sum(amount).over(bucket_window),
            "_stays_in": when(~is_first, col("_piece")),
        }
    )
    group_total = F.sum("_sum").over(Window.partitionBy(key, "_stays_in"))
    with_totals = with_subtotals.withColumn(
        "_overall", when(col("_stays_in").isNull(), group_total)
    )
    share = col(amount) / F.max("_overall").over(bucket_window)
    return with_totals.select(*df.columns, share.alias("share"))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies a limit on ``row_number`` before the shuffle, so each task emits at most
    ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def weighted_mode(value: str, frequency: str) -> Column:
    """Aggregate to the non-null value with the highest frequency; ties go to the smallest value."""
    sort_key = struct((-col(frequency)).alias("rarity"), col(value).alias("value"))
    return F.min(when(col(value).isNotNull(), sort_key))["value"]


def fingerprint(value: str) -> Column:
    """Aggregate the group's values, including duplicates, to an order-independent 128-bit hash."""
    hashes = (xxhash64(lit(seed), value).cast("decimal(19,0)") for seed in (1, 2))
    return concat_ws(":", *map(total, hashes))


def _with_hash_bucket(df: DataFrame, hash_col: str) -> DataFrame:
    num_buckets = get_shuffle_partitions(df.sparkSession)
    return df.withColumn("_piece", pmod(xxhash64(hash_col), lit(num_buckets)))
