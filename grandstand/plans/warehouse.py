"""A star schema of cleaned events, with surrogate keys that are stable across loads."""

from collections.abc import Sequence
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from grandstand.functions.text import trim
from grandstand.operators.groups import with_rank
from grandstand.operators.joins import lookup_join
from grandstand.plans.events import clean, build_country_lookup, known
from grandstand.plans.loads import split_by_delivery_cutoffs
from grandstand.schemas import LOCATION_COLUMNS
from grandstand.sources import files
from grandstand.sources.stored import AppendTable
from grandstand.sources.tables import read_tables
from grandstand.sources.workspace import materialize, new_scratch_path, scratch

# The columns of each dimension, with the natural key first.
DIMENSIONS = {
    "fan": ["fan_id"],
    "race": ["race"],
    "device": ["device"],
    "country": ["country_key", *LOCATION_COLUMNS],
}
_SURROGATE_KEYS = [f"{name}_no" for name in DIMENSIONS]
_MEASURES_SCHEMA = """
    event_time string, seconds_watched long, prediction_clicked boolean,
    merchandising_clicked boolean, delivered_at timestamp_ntz
"""


class StarSchema:
    """A ``facts`` table and its ``dimensions``. Surrogate keys start at 1; 0 represents null.

    Loads are idempotent: each table commits a load number only once, so an interrupted or
    completed load is safe to rerun.
    """

    def __init__(self, spark: SparkSession, path: str):
        def open_table(name: str, *columns: str) -> AppendTable:
            return AppendTable(spark, files.join(path, name), ", ".join(columns))

        self.facts = open_table(
            "facts", *(f"{key} long" for key in _SURROGATE_KEYS), _MEASURES_SCHEMA
        )
        self.dimensions = {
            name: open_table(
                name, f"{name}_no long", *(f"{column} string" for column in columns)
            )
            for name, columns in DIMENSIONS.items()
        }

    def load(self, events: DataFrame, countries: DataFrame, load_no: int) -> None:
        """Insert new dimension members, then append the cleaned events to the fact table.

        The events are scanned twice: once for all dimensions and once for the facts. They are not
        scanned at all if the load is already committed.
        """
        for table in (*self.dimensions.values(), self.facts):
            table.recover()
        if load_no in self.facts.commits():
            return
        enriched = lookup_join(
            clean(events), build_country_lookup(countries), ["country_key"]
        )
        matched_key = when(known("location"), col("country_key"))
        staged = enriched.withColumns(
            {"device": trim("device_type"), "country_key": matched_key}
        )
        facts = staged
        with scratch():
            batch_members = materialize(_get_distinct_members(staged))
            for name, table in self.dimensions.items():
                natural_key = DIMENSIONS[name][0]
                if load_no not in table.commits():
                    table.append(_build_new_members(table, batch_members), load_no)
                facts = lookup_join(
                    facts, table.read().select(natural_key, f"{name}_no"), [natural_key]
                )
            self.facts.append(facts.fillna(0, _SURROGATE_KEYS), load_no)

    def read(self) -> DataFrame:
        """Return the fact table joined to all of its dimensions."""
        joined = self.facts.read()
        for name, table in self.dimensions.items():
            joined = lookup_join(joined, table.read(), [f"{name}_no"])
        return joined


def load_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2026, 4, 21),),
) -> DataFrame:
    """Load the typed feed into a fact table and four dimensions, and return the denormalized rows.

    ``cutoffs`` splits the events into incremental loads by delivery date.
    """
    events, countries = read_tables(spark, data_dir, "fan_events", "countries")
    warehouse = StarSchema(spark, output_dir or new_scratch_path(spark, "warehouse"))
    for load_no, batch in enumerate(
        split_by_delivery_cutoffs(events, cutoffs), start=1
    ):
        warehouse.load(batch, countries, load_no)
    natural_keys = [columns[0] for columns in DIMENSIONS.values()]
    measures = warehouse.facts.schema.names[len(_SURROGATE_KEYS) :]
    return warehouse.read().select(
        *_SURROGATE_KEYS, *natural_keys, "continent", *measures
    )


def _get_distinct_members(df: DataFrame) -> DataFrame:
    """Return one row per distinct dimension member, with nulls in the other dimensions' columns."""
    grouping_sets = list(DIMENSIONS.values())
    return (
        df.select("*", "location.*")
        .groupingSets(grouping_sets, *chain(*grouping_sets))
        .count()
        .drop("count")
    )


def _build_new_members(dimension: AppendTable, batch_members: DataFrame) -> DataFrame:
    surrogate_key, natural_key, *attributes = dimension.schema.names
    existing = dimension.read()
    incoming = batch_members.filter(known(natural_key)).select(natural_key, *attributes)
    ranked = with_rank(
        incoming.join(existing, natural_key, "left_anti"), col(natural_key)
    )
    return ranked.withColumn(surrogate_key, col("rank") + existing.count())
