"""Data-quality counters that track dropped rows without an extra pass over the data."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, count_if, inline, lit, struct


class Counter(NamedTuple):
    """The namespaced identifier of a data-quality counter."""

    namespace: str
    name: str

    def __str__(self) -> str:
        return f"{self.namespace}/{self.name}"


INVALID_JSON = Counter("parse_json", "invalid")
BAD_CSV_WIDTH = Counter("parse_csv", "bad_row_len")
OTHER_DEVICE = Counter("filter", "device_other")

MetricTarget = Observation | Counter | None


def observe_row_count(
    df: DataFrame, condition: Column, metric: MetricTarget
) -> DataFrame:
    """Attach a metric counting the rows that match ``condition``, leaving the data unchanged.

    When the result is computed, the count is reported as ``rows``: to ``metric`` if it is an
    ``Observation``, or to Spark's query listeners under its name if it is a ``Counter``.
    """
    if metric is None:
        return df
    target = str(metric) if isinstance(metric, Counter) else metric
    return df.observe(target, count_if(condition).alias("rows"))


def drop_rows(
    df: DataFrame, condition: Column, metric: MetricTarget = None
) -> DataFrame:
    """Drop rows matching ``condition``, which must not be null, and count them in ``metric``."""
    return observe_row_count(df, condition, metric).filter(~condition)


def count_rows(df: DataFrame, conditions: dict[Counter, Column]) -> DataFrame:
    """Return one row of ``namespace``, ``name`` and ``value`` per counter, in a single pass."""
    counter_structs = [
        struct(
            lit(counter.namespace).alias("namespace"),
            lit(counter.name).alias("name"),
            count_if(condition).alias("value"),
        )
        for counter, condition in conditions.items()
    ]
    return df.agg(array(*counter_structs).alias("counters")).select(inline("counters"))
