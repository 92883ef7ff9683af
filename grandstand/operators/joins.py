"""Broadcast and salted joins that handle lookup tables of any size and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, octet_length, struct, to_json

from grandstand.functions.columns import column, total
from grandstand.operators.skew import Salt, build_salt

BROADCAST_SETTING = "spark.grandstand.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 64


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the summed row sizes fit within ``spark.grandstand.broadcastBytes``.

    A DataFrame whose source files exceed the threshold is treated as too large without being
    evaluated. Materialize a small aggregate of a large input to have it measured.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    if _estimate_scan_bytes(df) > threshold:
        return False
    return df.select(total(estimate_row_bytes("*"))).first()[0] <= threshold


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum total ``estimate_row_bytes`` of a broadcastable table."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(*col_names: str) -> Column:
    """Estimate the broadcast size in bytes of one row of the given columns."""
    return octet_length(to_json(struct(*col_names))) + _ROW_OVERHEAD_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. Intended for joins without hot keys."""
    return broadcast(df) if is_broadcastable(df) else df


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small, to avoid shuffling ``df``; else a salted join.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``condition`` is an additional
    join predicate. Materialize ``lookup`` if it has a large input; see ``is_broadcastable``.
    """
    if is_broadcastable(lookup):
        return _join(df, broadcast(lookup), on, how, condition)
    return salted_join(df, lookup, on, build_salt(df, on), how, condition)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt: Salt,
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Shuffle-join on salted keys to distribute each hot key of ``df`` across all tasks.

    Only the ``lookup`` rows with a hot key are replicated, once per salt value.
    """
    salted = df.withColumn("_salt", salt.of_row)
    replicated = lookup.withColumn("_salt", explode(salt.all_of_key))
    return _join(salted, replicated, [*on, "_salt"], how, condition).drop("_salt")


def _estimate_scan_bytes(df: DataFrame) -> int:
    """Estimate the total size of the DataFrame's source files from query plan statistics."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    scans = (source for source in sources if source.nodeName() == "LogicalRelation")
    return sum(scan.relation().sizeInBytes() for scan in scans)


def _join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    aliases = {name: f"_their_key_{i}" for i, name in enumerate(on)}
    conditions = [column(name) == col(alias) for name, alias in aliases.items()]
    if condition is not None:
        conditions.append(condition)
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
