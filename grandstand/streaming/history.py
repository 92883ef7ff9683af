"""Look up the stored rows that a batch can affect, without listing a table's full history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, date_add, explode

from grandstand.functions.times import day_of
from grandstand.operators.joins import lookup_join
from grandstand.sources.stored import KeyedTable
from grandstand.sources.workspace import materialize


def read_nearby_partitions(
    table: KeyedTable, batch_df: DataFrame, keys: Sequence[str], days_back: int = 1
) -> DataFrame:
    """Read stored rows that match the batch on ``keys``, from partitions near its event dates.

    ``table`` must be partitioned by date. The scan covers ``days_back`` days before each
    ``event_at`` through the day after it, plus the null partition.
    """
    event_date = day_of("event_at")
    nearby_dates = array(
        *(date_add(event_date, offset) for offset in range(-days_back, 2))
    )
    partition_dates = (
        batch_df.select(explode(nearby_dates).alias("day"))
        .distinct()
        .select(col("day").cast("string"))
    )
    stored_df = table.read(
        partitions=[None, *(row.day for row in partition_dates.collect())]
    )
    return lookup_join(
        stored_df, materialize(batch_df.select(*keys).distinct()), keys, "left_semi"
    )
