"""Peak concurrency and time coverage of overlapping intervals.

An interval is a row with ``start`` (inclusive) and ``end`` (exclusive) in whole seconds. Time is
bucketed into slots, so a group is distributed over as many tasks as it has slots, and after
aggregation each slot holds at most one row per second.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from grandstand.functions.times import DAY, HOUR, slot


def compute_peak_concurrency(
    intervals: DataFrame, keys: Sequence[str], slot_length: int = HOUR
) -> DataFrame:
    """Return each group's ``intervals`` count, ``peak`` concurrency and first peak ``second``."""
    start_event = struct(col("start").alias("second"), lit(1).alias("change"))
    end_event = struct(col("end").alias("second"), lit(-1).alias("change"))
    deltas = (
        intervals.select(*keys, inline(array(start_event, end_event)))
        .groupBy(*keys, "second")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("intervals"),
        )
        .withColumn("slot", slot("second", slot_length))
    )
    running_delta = F.sum("change").over(
        Window.partitionBy(*keys, "slot").orderBy("second")
    )
    earliest_peak = F.min(struct((-col("level")).alias("depth"), "second")).alias("top")
    slots = (
        deltas.withColumn("level", running_delta)
        .groupBy(*keys, "slot")
        .agg(
            earliest_peak,
            F.sum("change").alias("change"),
            F.sum("intervals").alias("intervals"),
        )
    )
    baseline = F.sum("change").over(Window.partitionBy(*keys).orderBy("slot")) - col(
        "change"
    )
    return (
        slots.withColumns(
            {"level": baseline - col("top.depth"), "second": col("top.second")}
        )
        .groupBy(*keys)
        .agg(F.sum("intervals").alias("intervals"), earliest_peak)
        .select(*keys, "intervals", (-col("top.depth")).alias("peak"), "top.second")
    )


def compute_interval_coverage(
    intervals: DataFrame, keys: Sequence[str], slot_length: int = DAY
) -> DataFrame:
    """Return each group's ``intervals`` count, ``gross`` and ``net`` seconds, and ``spells``.

    ``spells`` counts the contiguous periods left after merging overlapping or adjacent intervals.
    """
    start = col("start")
    end = col("end")
    slot_start = col("slot") * slot_length
    # An interval ending exactly on a slot boundary produces an empty segment in the next slot,
    # which marks a period starting there as a continuation.
    slots = explode(sequence(slot(start, slot_length), slot(end, slot_length)))
    started_earlier = start < slot_start
    segments = (
        intervals.withColumn("slot", slots)
        .groupBy(*keys, "slot", greatest(start, slot_start).alias("from"))
        .agg(
            F.max(least(end, slot_start + slot_length)).alias("to"),
            bool_or(started_earlier).alias("carried"),
            count_if(~started_earlier).alias("intervals"),
            F.sum(when(started_earlier, 0).otherwise(end - start)).alias("gross"),
        )
    )
    slot_window = Window.partitionBy(*keys, "slot").orderBy("from")
    max_prior_end = F.max("to").over(
        slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    net_seconds = greatest(col("to") - greatest("from", "reach"), lit(0))
    is_continuation = col("carried") | coalesce(col("from") <= col("reach"), lit(False))
    return (
        segments.withColumn("reach", max_prior_end)
        .groupBy(*keys)
        .agg(
            F.sum("intervals").alias("intervals"),
            F.sum("gross").alias("gross"),
            F.sum(net_seconds).alias("net"),
            count_if(~is_continuation).alias("spells"),
        )
    )
