"""Shared helpers for vector operators: validation, matrix conversion and bounded-size tiling."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from grandstand.llm.batches import Batches, flatten_lists
from grandstand.operators.joins import lookup_join
from grandstand.sources.workspace import materialize

TILE_ROWS = 4096

Comparison = Callable[[pa.RecordBatch, pa.RecordBatch], Batches]


def is_valid_vector(vector: Column) -> Column:
    """Return false (never null) for null or zero vectors and for null or non-finite elements."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce(all_finite & exists(vector, lambda x: x != 0), lit(False))


def to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Stack vectors as the rows of a float64 matrix, zero-padding shorter ones on the right."""
    values, lengths = flatten_lists(vectors)
    if len(values) == len(vectors) * dim:
        return values.astype(float).reshape(len(vectors), dim)
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def estimate_row_bytes(dim: int) -> int:
    """Estimate the shuffle size in bytes of a vector of doubles, including its keys."""
    return 8 * dim + 64


def compare_in_tiles(
    df: DataFrame,
    keys: Sequence[str],
    compare: Comparison,
    output_schema: str,
    tile_rows: int,
) -> DataFrame:
    """Call ``compare(queries, members)`` so that each query-member pair in a cell is compared once.

    ``df`` is read twice. It needs integer ``keys`` identifying the cell, a ``node`` that is unique
    within each side of a cell, and a boolean ``asks`` marking the query side. A side with more than
    ``tile_rows`` rows is hash-partitioned, and each pair of query and member partitions forms one
    tile. This spreads a skewed cell across many tasks without dropping any comparisons.
    """
    is_query = col("asks")
    query_parts = col("asker_parts")
    member_parts = col("member_parts")
    part_counts = df.groupBy(*keys).agg(
        ceil(count_if(is_query) / tile_rows).alias("asker_parts"),
        ceil(count_if(~is_query) / tile_rows).alias("member_parts"),
    )
    skewed_cells = materialize(
        part_counts.filter(greatest(query_parts, member_parts) > 1)
    )
    joined = lookup_join(df, skewed_cells, keys).fillna(
        1, ["asker_parts", "member_parts"]
    )
    bucket = pmod(xxhash64("node"), when(is_query, query_parts).otherwise(member_parts))
    row_tiles = sequence(bucket * member_parts, (bucket + 1) * member_parts - 1)
    column_tiles = sequence(bucket, query_parts * member_parts - 1, member_parts)
    tiled = joined.filter(query_parts * member_parts > 0).select(
        *df.columns,
        explode(when(is_query, row_tiles).otherwise(column_tiles)).alias("tile")
    )

    def compare_tiles(batches: Batches) -> Batches:
        for tile in _iter_key_groups(batches, [*keys, "tile"]):
            n_members = tile["asks"].false_count
            if 0 < n_members < len(tile):
                yield from compare(tile.slice(n_members), tile.slice(0, n_members))

    partitioned = tiled.repartition(*keys, "tile").sortWithinPartitions(
        *keys, "tile", "asks"
    )
    return partitioned.mapInArrow(compare_tiles, output_schema)


def _iter_key_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """Yield each run of rows with equal keys. Much cheaper than a grouped UDF for tiny groups."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        values = np.array([batch[key].to_numpy() for key in keys])
        starts = [
            0,
            *(
                np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
            ).tolist(),
        ]
        yield from (
            batch.slice(start, end - start) for start, end in zip(starts, starts[1:])
        )
        pending = [batch.slice(starts[-1])]
    yield from pending
