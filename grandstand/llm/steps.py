"""Split large shuffles into materialized steps so executor disks hold only one step at a time."""

from collections.abc import Callable
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grandstand.operators.skew import get_shuffle_partitions
from grandstand.session import preferring
from grandstand.sources.workspace import BucketSpec, materialize, materialize_in_buckets

SHUFFLE_SETTING = "spark.grandstand.shuffleBytesPerCore"
_DEFAULT_SHUFFLE_BYTES = 4 * 2**30

# Upper bound on the average number of groups (shards or blocks) per bucket, and buckets per group.
_BUCKET_RATIO = 4

# Shuffle files aren't needed once a step is materialized, so clean them up before the next step.
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_PACKED_ROWS_CONF = {
    "spark.sql.parquet.compression.codec": "uncompressed",
    "parquet.enable.dictionary": "false",
    # Rows are megabytes each, and by default the writer buffers 100 before checking the page size.
    "parquet.page.size.row.check.min": "1",
}


def choose_buckets(spark: SparkSession, key: str, n_groups: int) -> BucketSpec:
    """Use one bucket per shuffle partition, clamped to avoid oversized or mostly empty buckets."""
    target_buckets = max(get_shuffle_partitions(spark), n_groups // _BUCKET_RATIO)
    return BucketSpec(key, min(target_buckets, n_groups * _BUCKET_RATIO))


def materialize_step(
    df: DataFrame,
    cleanup_stack: ExitStack | None = None,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Materialize a step whose shuffle is about as large as the corpus, or larger."""
    with preferring(df.sparkSession, _LOW_DISK_CONF):
        return (
            materialize_in_buckets(df, cleanup_stack, buckets)
            if buckets
            else materialize(df, cleanup_stack)
        )


def materialize_packed(
    df: DataFrame,
    cleanup_stack: ExitStack | None = None,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Like ``materialize_step``, for large, dense blobs that gain nothing from Parquet encoding."""
    with preferring(df.sparkSession, _PACKED_ROWS_CONF):
        return materialize_step(df, cleanup_stack, buckets)


def process_in_steps(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    partition_bytes: int,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to ``df`` in materialized steps and union the results.

    Values of ``partition_col`` must be in ``[0, n_partitions)``. Each step processes as many
    partitions as fit in ``spark.grandstand.shuffleBytesPerCore``, and at least one. If an executor
    is lost, only its share of the current step is recomputed.
    """
    spark = df.sparkSession
    bytes_per_core = int(spark.conf.get(SHUFFLE_SETTING, str(_DEFAULT_SHUFFLE_BYTES)))
    step_size = max(
        1,
        bytes_per_core
        * spark.sparkContext.defaultParallelism
        // max(partition_bytes, 1),
    )
    predicates = (
        col(partition_col).between(start, start + step_size - 1)
        for start in range(0, n_partitions, step_size)
    )
    return reduce(
        DataFrame.union,
        (materialize_step(transform(df.filter(predicate))) for predicate in predicates),
    )
