"""The layer job: convert event and country files to raw, cleaned and enriched JSON Lines.

Events remain semi-structured throughout. Each stage rewrites one key and passes the rest through
unchanged, including undeclared keys. All event layers are written in a single pass. Events are not
cached, and are not shuffled as long as the country lookup is small enough to broadcast.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from grandstand.functions.json_text import encode
from grandstand.functions.text import standard_id
from grandstand.operators.counters import (
    BAD_CSV_WIDTH,
    INVALID_JSON,
    OTHER_DEVICE,
    Counter,
    MetricTarget,
    observe_row_count,
)
from grandstand.operators.records import (
    encode_jsonl,
    ingest_csv,
    parse_json_lines,
    skip_header,
    filter_valid_records,
)
from grandstand.plans.events import (
    EVENT_LAYOUT,
    serialize_records,
    build_edition_lookup,
    is_excluded,
    with_event_fields,
    with_location,
    with_value,
)
from grandstand.schemas import (
    COUNTRY_COLUMNS,
    COUNTRY_KEYS,
    EVENT_JSON_KEYS,
    LOCATION_COLUMNS,
    LOCATION_KEY,
)
from grandstand.sources import files
from grandstand.sources.lines import read_lines, read_numbered_lines
from grandstand.sources.resuming import write_unfinished
from grandstand.sources.shards import write_shards
from grandstand.sources.workspace import materialize

_LOG = logging.getLogger(__name__)


class LayerDataset(NamedTuple):
    """An output dataset of the layer job."""

    name: str
    stage: int
    folder: str
    prefix: str


# Downstream consumers depend on these folder names and file prefixes.
RAW_EVENTS = LayerDataset("raw_events", 1, "raw", "raw_interaccion_fans")
RAW_COUNTRIES = LayerDataset("raw_countries", 1, "raw", "raw_data_demografica_paises")
CLEANED_EVENTS = LayerDataset("cleaned_events", 2, "tratado", "fans_filtrado_y_tratado")
ENRICHED_EVENTS = LayerDataset(
    "enriched_events", 3, "enriquecido", "fans_enriquecido_con_locationdata"
)
DATASETS = (RAW_EVENTS, RAW_COUNTRIES, CLEANED_EVENTS, ENRICHED_EVENTS)


def get_default_folders(root: str, *datasets: LayerDataset) -> dict[LayerDataset, str]:
    """Map the given datasets, or all if none are given, to their default folders under ``root``."""
    return {
        dataset: files.join(root, dataset.folder) for dataset in datasets or DATASETS
    }


def parse_event_records(
    lines: DataFrame, invalid_metric: MetricTarget = None
) -> DataFrame:
    """Stage 1 for events: parse valid lines into ``members``, preserving all keys and values."""
    return filter_valid_records(parse_json_lines(lines, EVENT_LAYOUT), invalid_metric)


def country_rows(lines: DataFrame, bad_width_metric: MetricTarget = None) -> DataFrame:
    """Stage 1 for countries: parse numbered CSV lines into eleven string columns by position."""
    return ingest_csv(skip_header(lines), COUNTRY_COLUMNS, bad_width_metric)


def clean_records(records: DataFrame) -> DataFrame:
    """Stage 2: drop Other devices and standardize the race ID, adding it as null if absent."""
    return _standardize_records(records).filter("kept").select(records.columns)


def enrich_records(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Stage 3: set each record's location from ``country_rows``, or to null if unmatched.

    The location is also added as the struct column ``location``.
    """
    fields = [
        col("location")[name].alias(COUNTRY_KEYS[name]) for name in LOCATION_COLUMNS
    ]
    lookup = build_edition_lookup(countries).withColumn(
        "location_json", encode(struct(*fields))
    )
    joined = with_location(with_event_fields(records, "viewer_country"), lookup)
    location_json = coalesce("location_json", lit("null"))
    return with_value(joined, LOCATION_KEY, location_json).select(
        *records.columns, "location"
    )


def enrich_lines(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Run all stages in one pass to produce ``record`` and ``location``. Supports streaming."""
    return serialize_records(
        apply_stages(ENRICHED_EVENTS, parse_event_records(lines), countries)
    )


def enrich_lines_keep_dropped(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Like ``enrich_lines``, but retain dropped lines with null ``record`` and ``location``."""
    enriched = enrich_records(
        _standardize_records(parse_json_lines(lines, EVENT_LAYOUT)), countries
    )
    is_kept = col("members").isNotNull() & col("kept")
    record = when(is_kept, EVENT_LAYOUT.join(col("members"))).alias("record")
    return enriched.select(
        "file_name", record, when(is_kept, col("location")).alias("location")
    )


def run_layers(
    spark: SparkSession,
    events_glob: str,
    countries_path: str,
    raw_dir: str,
    cleaned_dir: str,
    enriched_dir: str,
    *,
    raw: bool = False,
    cleaned: bool = False,
    enriched: bool = False,
) -> dict[Counter, int]:
    """Write the selected stages, or all three if none is selected, and return the quality counters.

    A dataset's content never depends on which other stages run. The job is idempotent: rerunning
    into the same folders, even after an interruption, leaves the same records as one complete run.
    An event layer already completed from the same files is verified against them, not rewritten.
    """
    stages = {1: (raw, raw_dir), 2: (cleaned, cleaned_dir), 3: (enriched, enriched_dir)}
    run_all = not (raw or cleaned or enriched)
    selected = {
        stage: folder
        for stage, (enabled, folder) in stages.items()
        if enabled or run_all
    }
    folders = {
        dataset: selected[dataset.stage]
        for dataset in DATASETS
        if dataset.stage in selected
    }
    return write_datasets(spark, folders, events_glob, countries_path)


def write_datasets(
    spark: SparkSession,
    folders: Mapping[LayerDataset, str],
    events_glob: str | None = None,
    countries_path: str | None = None,
) -> dict[Counter, int]:
    """Write each dataset to its folder. Inputs that no dataset requires can be omitted.

    Each input is read and validated once, and rejected rows are counted in the same pass.
    """
    event_folders = {
        dataset: folder
        for dataset, folder in folders.items()
        if dataset != RAW_COUNTRIES
    }
    if countries_path is None and folders.keys() & {RAW_COUNTRIES, ENRICHED_EVENTS}:
        raise ValueError("the chosen datasets need country files")
    if events_glob is None and event_folders:
        raise ValueError("the chosen datasets need event files")

    # Listing the event files first makes a mistyped glob fail before anything is written.
    lines = read_lines(spark, events_glob) if event_folders else None
    counts, countries = (
        dict.fromkeys((INVALID_JSON, BAD_CSV_WIDTH, OTHER_DEVICE), 0),
        None,
    )
    if countries_path is not None:
        rejected = Observation()
        countries = materialize(
            country_rows(read_numbered_lines(spark, countries_path), rejected)
        )
        counts[BAD_CSV_WIDTH] = rejected.get["rows"]
    if RAW_COUNTRIES in folders:
        records = encode_jsonl(countries, COUNTRY_KEYS)
        write_shards(records, folders[RAW_COUNTRIES], RAW_COUNTRIES.prefix)
    if event_folders:
        input_globs = [
            glob for glob in (events_glob, countries_path) if glob is not None
        ]
        counts |= _write_event_datasets(lines, countries, event_folders, input_globs)
    _LOG.info(
        "dropped rows: %s", ", ".join(f"{counter}={n}" for counter, n in counts.items())
    )
    return counts


def apply_stages(
    dataset: LayerDataset, records: DataFrame, countries: DataFrame | None
) -> DataFrame:
    """Apply the stages up to and including ``dataset.stage`` to ``parse_event_records`` output."""
    if dataset.stage >= CLEANED_EVENTS.stage:
        records = clean_records(records)
    if dataset.stage >= ENRICHED_EVENTS.stage:
        records = enrich_records(records, countries)
    return records


def _standardize_records(records: DataFrame) -> DataFrame:
    """Standardize race IDs and add a ``kept`` flag for records that pass the device filter."""
    flagged = with_event_fields(records, "race_id", "device_type").withColumn(
        "kept", ~is_excluded()
    )
    race = encode(standard_id("race_id"))
    return with_value(flagged, EVENT_JSON_KEYS["race_id"], race).select(
        *records.columns, "kept"
    )


def _write_event_datasets(
    lines: DataFrame,
    countries: DataFrame | None,
    folders: Mapping[LayerDataset, str],
    input_globs: Sequence[str],
) -> dict[Counter, int]:
    # Observe metrics in the write tasks, where Spark counts them once even if a task is retried.
    observations = {INVALID_JSON: Observation()}
    if folders.keys() != {RAW_EVENTS}:
        observations[OTHER_DEVICE] = Observation()
    records = parse_event_records(lines, observations[INVALID_JSON])
    serialized = _serialize_layers(
        records, countries, folders, observations.get(OTHER_DEVICE)
    )
    write_unfinished(
        serialized,
        {dataset.prefix: folder for dataset, folder in folders.items()},
        input_globs,
    )
    return {
        counter: observation.get["rows"]
        for counter, observation in observations.items()
    }


def _serialize_layers(
    records: DataFrame,
    countries: DataFrame | None,
    datasets: Collection[LayerDataset],
    excluded_metric: MetricTarget,
) -> DataFrame:
    """Serialize records to one column per dataset prefix, null where cleaning drops the record."""
    record_json = EVENT_LAYOUT.join(col("members"))
    is_kept = col("kept")
    raw = records.withColumn(RAW_EVENTS.prefix, record_json)
    flagged = observe_row_count(_standardize_records(raw), ~is_kept, excluded_metric)
    serialized = flagged.withColumn(CLEANED_EVENTS.prefix, when(is_kept, record_json))
    if ENRICHED_EVENTS in datasets:
        enriched = enrich_records(serialized, countries)
        serialized = enriched.withColumn(
            ENRICHED_EVENTS.prefix, when(is_kept, record_json)
        )
    return serialized.select([dataset.prefix for dataset in datasets])
