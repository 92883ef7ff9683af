"""Convert suffix tree counts and branches between plain tables and a few packed rows per shard.

Training writes the packed rows and scoring reads them, so Spark can move the model without
processing individual counts. The plain tables are used to save and inspect the model.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from grandstand.llm.batches import Batches, flatten_lists, to_list_array
from grandstand.llm.suffix_tree import lookup_indices

_BRANCH_PARTS = ("contexts", "followers", "rare_followers", "counts", "large_counts")
_SMALL_COUNTS = np.arange(255)

COUNTS_SCHEMA = "shard int, symbol long, node int, count long"
BRANCHES_SCHEMA = (
    "shard int, context long, total long, symbols array<long>, counts array<long>"
)
PACKED_COUNTS_SCHEMA = "shard int, known binary"
PACKED_BRANCHES_SCHEMA = ", ".join(
    ["shard int", *(f"{name} binary" for name in _BRANCH_PARTS)]
)


def pack(matrix: np.ndarray) -> bytes:
    """Compress a matrix with zstd and prefix it with its uncompressed size in bytes."""
    compressed = pa.Codec("zstd", 1).compress(matrix.tobytes(), asbytes=True)
    return matrix.nbytes.to_bytes(8, "little") + compressed


def unpack(packed: pa.Array | pa.ChunkedArray, n_rows: int, dtype: type) -> np.ndarray:
    """Decompress matrices serialized by ``pack`` and concatenate them horizontally."""
    matrices = []
    for data in filter(None, packed.to_pylist()):
        raw = pa.decompress(
            memoryview(data)[8:], int.from_bytes(data[:8], "little"), "zstd"
        )
        matrices.append(np.frombuffer(raw, dtype).reshape(n_rows, -1))
    return (
        matrices[0]
        if len(matrices) == 1
        else np.hstack([np.empty((n_rows, 0), dtype), *matrices])
    )


def iter_single_rows(batches: Batches) -> Batches:
    """Yield single-row batches so that only one row is unpacked at a time."""
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def dictionary_encode(symbols: np.ndarray, dictionary: np.ndarray) -> np.ndarray:
    """Encode each symbol as its index in ``dictionary``, or ``len(dictionary)`` if it is absent."""
    return lookup_indices(symbols, dictionary, len(dictionary)).astype(np.uint16)


def dictionary_decode(
    codes: np.ndarray, rare_values: np.ndarray, dictionary: np.ndarray
) -> np.ndarray:
    """Invert ``dictionary_encode``, given the out-of-dictionary ``rare_values`` in order."""
    values = np.append(dictionary, 0).take(codes)
    values[np.flatnonzero(codes == len(dictionary))] = rare_values
    return values


def pack_counts_row(shard: int, shard_counts: np.ndarray) -> pa.RecordBatch:
    """Pack a matrix with symbol, node and count rows into one ``PACKED_COUNTS_SCHEMA`` row."""
    return _row(shard, {"known": shard_counts})


def counts_in(packed: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Unpack the symbols, nodes and counts from ``PACKED_COUNTS_SCHEMA`` rows."""
    return unpack(packed["known"], 3, np.int64)


def pack_branches_row(
    shard: int, branches: pa.Table, common_symbols: np.ndarray
) -> pa.RecordBatch:
    """Build a ``PACKED_BRANCHES_SCHEMA`` row: two bytes per common symbol, one per small count."""
    symbols, sizes = flatten_lists(branches["symbols"].combine_chunks())
    counts, _ = flatten_lists(branches["counts"].combine_chunks())
    contexts = np.array(
        [branches["context"].to_numpy(), branches["total"].to_numpy(), sizes]
    )
    symbol_codes = dictionary_encode(symbols, common_symbols)
    count_codes = np.minimum(counts, len(_SMALL_COUNTS)).astype(np.uint8)
    rare_symbols = symbols[symbol_codes == len(common_symbols)]
    large_counts = counts[count_codes == len(_SMALL_COUNTS)]
    return _row(
        shard,
        dict(
            zip(
                _BRANCH_PARTS,
                [contexts, symbol_codes, rare_symbols, count_codes, large_counts],
            )
        ),
    )


def unpack_branch_arrays(
    packed: pa.Table | pa.RecordBatch, common_symbols: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the contexts, totals and numbers of successors, then each successor and its count."""

    def unpack_column(name: str, dtype: type = np.int64) -> np.ndarray:
        return unpack(packed[name], 1, dtype)[0]

    symbols = dictionary_decode(
        unpack_column("followers", np.uint16),
        unpack_column("rare_followers"),
        common_symbols,
    )
    counts = dictionary_decode(
        unpack_column("counts", np.uint8), unpack_column("large_counts"), _SMALL_COUNTS
    )
    return *unpack(packed["contexts"], 3, np.int64), symbols, counts


def pack_model_tables(
    counts: DataFrame, branches: DataFrame, common_symbols: np.ndarray
) -> DataFrame:
    """Convert a model's ``COUNTS_SCHEMA`` and ``BRANCHES_SCHEMA`` tables to packed rows."""

    def pack_counts(shard: int, rows: pa.Table) -> pa.RecordBatch:
        columns = [rows[name].to_numpy() for name in ("symbol", "node", "count")]
        return pack_counts_row(shard, np.array(columns))

    def pack_branches(shard: int, rows: pa.Table) -> pa.RecordBatch:
        return pack_branches_row(shard, rows, common_symbols)

    trunk_df = _pack_shards(counts, pack_counts, PACKED_COUNTS_SCHEMA)
    return trunk_df.unionByName(
        _pack_shards(branches, pack_branches, PACKED_BRANCHES_SCHEMA), True
    )


def unpack_counts_table(packed: DataFrame) -> DataFrame:
    """Expand packed rows into a ``COUNTS_SCHEMA`` table."""

    def unpack_batches(batches: Batches) -> Batches:
        for row in iter_single_rows(batches):
            symbols, nodes, counts = counts_in(row)
            yield _build_shard_batch(
                row, symbol=symbols, node=nodes.astype(np.int32), count=counts
            )

    return packed.filter(isnotnull("known")).mapInArrow(unpack_batches, COUNTS_SCHEMA)


def unpack_branches_table(packed: DataFrame, common_symbols: np.ndarray) -> DataFrame:
    """Expand packed rows into a ``BRANCHES_SCHEMA`` table."""

    def unpack_batches(batches: Batches) -> Batches:
        for row in iter_single_rows(batches):
            contexts, totals, sizes, *successor_arrays = unpack_branch_arrays(
                row, common_symbols
            )
            symbols, counts = (
                to_list_array(values, sizes) for values in successor_arrays
            )
            yield _build_shard_batch(
                row, context=contexts, total=totals, symbols=symbols, counts=counts
            )

    return packed.filter(isnotnull("contexts")).mapInArrow(
        unpack_batches, BRANCHES_SCHEMA
    )


def _pack_shards(
    df: DataFrame, pack_row: Callable[[int, pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    def pack_batches(batches: Batches) -> Batches:
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            for shard in np.unique(shard_ids):
                yield pack_row(shard, pa.table(batch.filter(shard_ids == shard)))

    return df.mapInArrow(pack_batches, schema)


def _row(shard: int, matrices: dict[str, np.ndarray]) -> pa.RecordBatch:
    packed = {name: [pack(matrix)] for name, matrix in matrices.items()}
    return pa.record_batch({"shard": pa.array([shard], pa.int32()), **packed})


def _build_shard_batch(
    row: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    batch = pa.record_batch(columns)
    return batch.add_column(0, "shard", pa.repeat(row["shard"][0], len(batch)))
