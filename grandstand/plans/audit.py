"""Record-level reconciliation of a stored enriched layer against its sources."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    nullif,
    regexp_extract,
    sha2,
    sort_array,
    split,
    transform,
    unhex,
    when,
)

from grandstand.functions.columns import let, with_pushdown_barrier, total
from grandstand.functions.json_leaves import PLAIN_SCALAR, PLAIN_STRING, canonical
from grandstand.functions.json_text import STRING
from grandstand.operators.joins import lookup_join
from grandstand.operators.skew import aggregate_in_bounded_partitions, is_hot_key
from grandstand.plans import layers
from grandstand.plans.events import EVENT_LAYOUT, serialize_records, with_event_fields
from grandstand.schemas import EVENT_COLUMNS, LOCATION_KEY
from grandstand.sources.shards import read_shards
from grandstand.sources.workspace import materialize

_FINDING_COLUMNS = ("expected_copies", "stored_copies", "mislocated")

# Matches events already in canonical form: plain values and at most one undeclared key.
_SIMPLE_EVENT_PATTERN = (
    rf"\A(?:(?:{PLAIN_SCALAR})?+(?:\t|\z))*+(?:{PLAIN_STRING}:(?:{PLAIN_SCALAR}))?+\z"
)


def audit_layer(lines: DataFrame, countries: DataFrame, enriched_dir: str) -> DataFrame:
    """Find missing, duplicated or mislocated events in a layer, regardless of what wrote it.

    Events are compared without their location, ignoring key order, whitespace, escapes and number
    formatting. ``expected_copies`` counts an event's records after enriching ``lines`` with
    ``countries`` (from ``country_rows``), ``stored_copies`` those in the layer, and ``mislocated``
    the stored ones with an incorrect location. A malformed stored line appears as a missing event.
    The sources and layer are parsed once, and events are shuffled without their declared key names.
    """
    shards = read_shards(
        lines.sparkSession, enriched_dir, layers.ENRICHED_EVENTS.prefix
    )
    stored = layers.parse_event_records(shards.toDF("line_text"))
    expected = layers.apply_stages(
        layers.ENRICHED_EVENTS, layers.parse_event_records(lines), countries
    )
    combined = expected.select("members", lit(False).alias("is_stored")).union(
        stored.select("members", lit(True))
    )
    observation = Observation()
    events = materialize(
        _split_event_and_location(combined).observe(
            observation, count("*").alias("rows")
        )
    )
    # Location strings have low cardinality, so canonicalize each distinct value only once.
    location_hash = unhex(sha2(canonical(col("location")), 256))
    location_hashes = materialize(
        events.select("location").distinct().withColumn("meaning", location_hash)
    )
    joined = lookup_join(events, location_hashes, ["location"]).drop("location")
    # The join neither adds nor drops rows, so the row count and hot keys can be taken before it.
    is_hot = is_hot_key(events, ["event"])
    discrepancies = aggregate_in_bounded_partitions(
        joined, ["event"], _find_discrepancies, is_hot, observation.get["rows"]
    )

    examples = with_event_fields(
        discrepancies.withColumn("members", split("spelling", "\t"))
    )
    findings = examples.withColumn("key_count", EVENT_LAYOUT.key_count(col("members")))
    return serialize_records(findings).select(
        *EVENT_COLUMNS, "key_count", "record", *_FINDING_COLUMNS
    )


def _split_event_and_location(records: DataFrame) -> DataFrame:
    """Split each record into ``location`` and a canonical, tab-joined ``event`` of other members.

    ``spelling`` holds the original text of those members, or null if it is already canonical.
    """
    members = col("members")
    raw_event = col("written")
    event = col("event")
    declared_values = (
        lit("") if key == LOCATION_KEY else EVENT_LAYOUT.value(members, key)
        for key in EVENT_LAYOUT.keys
    )
    extracted = records.select(
        "is_stored",
        EVENT_LAYOUT.value(members, LOCATION_KEY).alias("location"),
        concat_ws("\t", *declared_values, EVENT_LAYOUT.others(members)).alias(
            "written"
        ),
    )
    canonical_event = when(raw_event.rlike(_SIMPLE_EVENT_PATTERN), raw_event).otherwise(
        _canonicalize_event(raw_event)
    )
    canonicalized = with_pushdown_barrier(
        extracted.withColumn("event", canonical_event), "event"
    )
    return canonicalized.withColumn("spelling", nullif(raw_event, event)).drop(
        "written"
    )


def _canonicalize_event(raw_event: Column) -> Column:
    def canonicalize_value(text: Column) -> Column:
        return when(text.rlike(rf"\A(?:{PLAIN_SCALAR})?+\z"), text).otherwise(
            canonical(text)
        )

    def canonicalize_pair(member: Column) -> Column:
        key_value = (
            regexp_extract(member, rf"(?s)\A({STRING}):(.*)", group) for group in (1, 2)
        )
        return array_join(transform(array(*key_value), canonicalize_value), ":")

    def canonicalize_members(members: Column) -> Column:
        declared = transform(
            F.slice(members, 1, len(EVENT_LAYOUT.keys)), canonicalize_value
        )
        undeclared = sort_array(
            transform(EVENT_LAYOUT.others(members), canonicalize_pair)
        )
        return concat_ws(
            "\t", array_join(declared, "\t", null_replacement="?"), undeclared
        )

    return let(split(raw_event, "\t"), canonicalize_members)


def _find_discrepancies(records: DataFrame) -> DataFrame:
    """Return the audit counts and minimum ``spelling`` for each event with a discrepancy."""
    expected, stored, mislocated = map(col, _FINDING_COLUMNS)
    per_location = records.groupBy("event", "meaning").agg(
        count_if(~col("is_stored")).alias("expected_copies"),
        count_if("is_stored").alias("stored_copies"),
        F.min(coalesce("spelling", "event")).alias("spelling"),
    )
    mislocated_count = when(
        total(expected) > 0, total(when(expected == 0, stored))
    ).otherwise(0)
    per_event = per_location.groupBy("event").agg(
        F.min("spelling"), total(expected), total(stored), mislocated_count
    )
    findings = per_event.toDF("event", "spelling", *_FINDING_COLUMNS)
    return findings.filter((expected != stored) | (mislocated > 0))
