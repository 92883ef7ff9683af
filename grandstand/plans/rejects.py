"""Quarantine rejected lines for upstream producers and replay the recoverable events."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_remove, col, get, lit, size, when

from grandstand.functions.json_text import is_json
from grandstand.functions.text import is_blank, trim
from grandstand.operators.records import (
    csv_field_count,
    is_invalid_line,
    parse_json_lines,
    skip_header,
)
from grandstand.operators.repair import recover_json_objects, recover_csv_rows
from grandstand.plans import layers
from grandstand.plans.events import (
    EVENT_LAYOUT,
    serialize_records,
    is_excluded,
    with_event_fields,
)
from grandstand.schemas import COUNTRY_COLUMNS, EVENT_COLUMNS, EVENT_JSON_KEYS
from grandstand.sources import files
from grandstand.sources.shards import Batch, Writer, write_shards
from grandstand.sources.stored import save_version
from grandstand.sources.tables import read_table
from grandstand.sources.workspace import materialize, new_scratch_path

# The JSON keys that identify a view.
_IDENTIFYING_KEYS = [
    EVENT_JSON_KEYS[name] for name in ("fan_id", "race_id", "event_time")
]


def get_rejected_json_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines with a ``reason``: ``not_object`` (non-object JSON) or ``not_json``."""
    invalid = parse_json_lines(lines, EVENT_LAYOUT).filter(is_invalid_line())
    reason = when(is_json(trim("line_text")), "not_object").otherwise("not_json")
    return invalid.select("file_name", "line_no", reason.alias("reason"), "line_text")


def get_rejected_csv_lines(lines: DataFrame, num_fields: int) -> DataFrame:
    """Return the data lines that don't have exactly ``num_fields`` fields.

    ``reason`` is ``blank_line``, ``too_few_fields`` or ``too_many_fields``.
    """
    reason = (
        when(is_blank("line_text"), "blank_line")
        .when(csv_field_count() < num_fields, "too_few_fields")
        .otherwise("too_many_fields")
    )
    rejected = skip_header(lines).filter(csv_field_count() != num_fields)
    return rejected.select("file_name", "line_no", reason.alias("reason"), "line_text")


def quarantine_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the rejected lines of all three line tables, with source and reason."""

    def read_rejected_lines(table: str, num_fields: int | None) -> DataFrame:
        lines = read_table(spark, data_dir, table)
        rejected = (
            get_rejected_csv_lines(lines, num_fields)
            if num_fields
            else get_rejected_json_lines(lines)
        )
        return rejected.select(lit(table).alias("source_table"), "*")

    rejected_dfs = [
        read_rejected_lines("fan_lines", None),
        read_rejected_lines("fan_csv_lines", len(EVENT_COLUMNS)),
        read_rejected_lines("country_lines", len(COUNTRY_COLUMNS)),
    ]
    output_dir = output_dir or new_scratch_path(spark, "quarantine")
    return save_version(reduce(DataFrame.unionByName, rejected_dfs), output_dir)


def recover_events(rejected: DataFrame) -> DataFrame:
    """Recover raw event records from rejected JSON lines, with source position and repair type.

    An object counts as an event if it has a fan ID, race ID or timestamp; a truncated object must
    have all three. Log lines and other fragments stay in quarantine.
    """
    key_values = [EVENT_LAYOUT.value(col("members"), key) for key in _IDENTIFYING_KEYS]
    num_present = size(array_remove(array(key_values), ""))
    num_required = when(col("repair") == "cut_off", len(_IDENTIFYING_KEYS)).otherwise(1)
    events = layers.parse_event_records(recover_json_objects(rejected)).filter(
        num_present >= num_required
    )
    return events.select("file_name", "line_no", "part_no", "repair", "members")


def replay_records(
    records: DataFrame,
    layer_dirs: Mapping[layers.LayerDataset, str],
    batch_no: int,
    countries: DataFrame | None = None,
) -> None:
    """Write records from ``recover_events`` to the layers in ``layer_dirs``.

    The enriched layer requires the country rows in ``countries``. An event truncated before its
    device type is written only to the raw layer, since cleaning might have excluded that device.
    Rerunning a ``batch_no`` overwrites that replay, but never data written by a load or a stream.
    """
    if countries is None and layers.ENRICHED_EVENTS in layer_dirs:
        raise ValueError("replaying into the enriched layer needs the countries")
    for dataset, layer_dir in layer_dirs.items():
        if dataset != layers.RAW_COUNTRIES:
            eligible = (
                records
                if dataset == layers.RAW_EVENTS
                else records.filter(~_is_device_truncated())
            )
            transformed = layers.apply_stages(dataset, eligible, countries)
            write_shards(
                serialize_records(transformed),
                layer_dir,
                dataset.prefix,
                Batch(Writer.REPLAY, batch_no),
            )


def repair_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batch_no: int = 1
) -> DataFrame:
    """Recover events from rejected JSON lines and replay them into the raw and cleaned layers.

    Returns each recovered event with its source position, its ``repair`` type and a ``kept`` flag
    indicating whether it passed cleaning.
    """
    output_dir = output_dir or new_scratch_path(spark, "layers")
    rejected = get_rejected_json_lines(read_table(spark, data_dir, "fan_lines"))
    repairs_dir = files.join(output_dir, f"repairs-{batch_no:05d}")
    recovered = save_version(recover_events(rejected), repairs_dir)
    layer_dirs = layers.get_default_folders(
        output_dir, layers.RAW_EVENTS, layers.CLEANED_EVENTS
    )
    replay_records(recovered, layer_dirs, batch_no)
    flagged = with_event_fields(recovered).withColumn(
        "kept", ~is_excluded() & ~_is_device_truncated()
    )
    lineage_columns = recovered.drop("members").columns
    return serialize_records(flagged).select(
        *lineage_columns, *EVENT_COLUMNS, "kept", "record"
    )


def repair_rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows from rejected CSV lines as strings, with source position and ``repair`` type."""
    num_fields = len(EVENT_COLUMNS)
    rejected = get_rejected_csv_lines(
        read_table(spark, data_dir, "fan_csv_lines"), num_fields
    )
    columns = (
        get("fields", index).alias(name) for index, name in enumerate(EVENT_COLUMNS)
    )
    return (
        recover_csv_rows(materialize(rejected), num_fields)
        .select("*", *columns)
        .drop("fields")
    )


def _is_device_truncated() -> Column:
    device = EVENT_LAYOUT.value(col("members"), EVENT_JSON_KEYS["device_type"])
    return (col("repair") == "cut_off") & (device == "")
