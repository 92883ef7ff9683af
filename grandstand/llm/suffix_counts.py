"""A suffix tree model with sharded counts, and the messages between text blocks and shards.

The trunk, a small set of the most frequent contexts, is sent to every task, and its next-symbol
counts are sharded by symbol. All other contexts are stored in a branches table that grows with the
corpus. Each text block sends one message per shard, as in Brants et al., "Large Language Models in
Machine Translation" (EMNLP 2007), which avoids shuffling one row per token.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from grandstand.llm.batches import (
    Batches,
    to_binary_array,
    flatten_lists,
    from_binary_array,
    iter_slices,
)
from grandstand.llm.steps import choose_buckets, materialize_packed
from grandstand.llm.suffix_packing import (
    counts_in,
    pack_model_tables,
    unpack_branches_table,
    unpack_counts_table,
)
from grandstand.llm.suffix_tree import SuffixTree, Tokens, pair_keys, tokenize
from grandstand.sources import files

BLOCK_TOKENS = 2**20
BYTES_PER_TOKEN = 6
MESSAGE_SCHEMA = "shard int, size long, symbols binary, nodes binary"
REPLY_SCHEMA = "block long, shard int, occurrences binary, chances binary"

_MAX_COMMON_SYMBOLS = 2**16 - 1
_MIN_COMMON_SHARE = 2**-21


class SuffixTreeModel(NamedTuple):
    """The trunk, plus ``packed`` rows holding its counts and all other retained contexts."""

    tree: SuffixTree
    packed: DataFrame
    common: np.ndarray
    shards: int

    @property
    def counts(self) -> DataFrame:
        """The ``count`` of each ``symbol`` after the root and each retained trunk ``node``."""
        return unpack_counts_table(self.packed)

    @property
    def branches(self) -> DataFrame:
        """One row per retained ``context`` outside the trunk, with the ``symbols`` following it."""
        return unpack_branches_table(self.packed, self.common)

    def save(self, path: str) -> None:
        """Write the model to a new directory so it persists after the application ends."""
        self.counts.write.parquet(files.join(path, "counts"))
        self.branches.write.parquet(files.join(path, "branches"))
        fields = self.tree._asdict() | {"shards": self.shards}
        row = pa.table({name: [np.ravel(value)] for name, value in fields.items()})
        self.counts.sparkSession.createDataFrame(row).write.parquet(
            files.join(path, "tree")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SuffixTreeModel":
        """Load a model written by ``save``, packing it once for all later scoring."""
        escaped_path = files.escape_glob(path)
        row = spark.read.parquet(files.join(escaped_path, "tree")).toArrow()
        *arrays, discount, n_shards = (
            flatten_lists(field.combine_chunks())[0] for field in row.columns
        )
        tree = SuffixTree(*arrays, discount.item())
        tree = tree._replace(suffixes=tree.suffixes.reshape(-1, len(tree.keys)))
        tables = (
            spark.read.parquet(files.join(escaped_path, name))
            for name in ("counts", "branches")
        )
        counts_df, branches_df = tables
        common_symbols = find_common_symbols(tree, counts_df)
        bucket_spec = choose_buckets(spark, "shard", n_shards.item())
        packed_df = materialize_packed(
            pack_model_tables(counts_df, branches_df, common_symbols),
            buckets=bucket_spec,
        )
        return cls(tree, packed_df, common_symbols, n_shards.item())


def iter_token_blocks(
    batches: Batches, block_tokens: int
) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    """Yield blocks of up to about ``block_tokens`` tokens, each with its tokenized ``text``."""
    for batch in batches:
        for block in iter_slices(batch, block_tokens * BYTES_PER_TOKEN):
            yield block, tokenize(block["text"])


def find_common_symbols(tree: SuffixTree, counts: DataFrame) -> np.ndarray:
    """Return the most frequent symbols, which messages encode in two bytes instead of ten."""
    is_frequent = (col("node") == 0) & (
        col("count") >= float(tree.counts[0] * _MIN_COMMON_SHARE)
    )
    top_df = counts.where(is_frequent).orderBy(desc("count")).limit(_MAX_COMMON_SYMBOLS)
    return pd.unique(top_df.select("symbol").toArrow()["symbol"].to_numpy())


def partition_by_shard(
    shard_ids: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort items by shard, the non-empty shard IDs, and their sizes.

    Items with the sentinel shard ID ``n_shards`` sort last and are not assigned to any shard.
    """
    order = np.argsort(shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable")
    sizes = np.bincount(shard_ids)[:n_shards]
    return order, np.flatnonzero(sizes).astype(np.int32), sizes[sizes > 0]


def encode_pair_messages(
    tree: SuffixTree,
    n_shards: int,
    vocabulary: np.ndarray,
    codes: np.ndarray,
    states: np.ndarray,
) -> tuple[pa.Table, np.ndarray]:
    """Encode the distinct (symbol, node) pairs as one ``MESSAGE_SCHEMA`` row per shard.

    Also returns the index of each token's pair. The whole vocabulary is paired with the root, so
    only tokens in other states need to be deduplicated.
    """
    non_root = np.flatnonzero(states > 0)
    non_root_pair_ids, unique_pairs = pd.factorize(
        states[non_root].astype(np.int64) << 32 | codes[non_root]
    )
    pair_ids = codes.astype(np.int64)
    pair_ids[non_root] = non_root_pair_ids + len(vocabulary)
    symbols = np.append(vocabulary, vocabulary[unique_pairs & 0xFFFFFFFF])
    nodes = np.append(np.zeros_like(vocabulary), unique_pairs >> 32)
    order, shard_ids, sizes = partition_by_shard(
        tree.shards(symbols, nodes, n_shards), n_shards
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    messages = {
        "shard": shard_ids,
        "size": sizes,
        "symbols": to_binary_array(symbols[order], sizes),
        "nodes": to_binary_array(nodes[order].astype(np.int32), sizes),
    }
    return pa.table(messages), ranks[pair_ids]


def decode_pair_messages(
    messages: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``MESSAGE_SCHEMA`` rows into concatenated symbol and node arrays."""
    nodes = from_binary_array(messages["nodes"], np.int32).astype(np.intp)
    return from_binary_array(messages["symbols"], np.int64), nodes


def cogroup_with_shards(
    requests: DataFrame,
    table: DataFrame,
    size_per_task: int,
    handler: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup ``requests`` and ``table`` by shard and apply ``handler`` to get ``schema`` rows.

    A table bucketed by shard is read without a shuffle. Only hot shards, whose total request size
    exceeds ``size_per_task``, are shuffled to extra replicas that share the load.
    """
    replicas = col("replicas")
    required_replicas = ceil(F.sum("size") / size_per_task)
    replica_counts_df = requests.groupBy("shard").agg(
        required_replicas.alias("replicas")
    )
    active_shards_df, hot_shards_df = (
        broadcast(replica_counts_df.where(replicas >= minimum)) for minimum in (1, 2)
    )
    replica = pmod(xxhash64("block"), replicas)
    extra_replicas = sequence(lit(1), replicas - 1)

    def apply_handler(
        requests_df: DataFrame, shards_df: DataFrame, *keys: str
    ) -> DataFrame:
        left, right = (
            df.drop("replicas").groupBy(*keys) for df in (requests_df, shards_df)
        )
        return left.cogroup(right).applyInArrow(handler, schema)

    primary_requests_df = requests.join(active_shards_df, "shard").where(replica == 0)
    replica_requests_df = (
        requests.join(hot_shards_df, "shard")
        .where(replica > 0)
        .withColumn("replica", replica)
    )
    replicas_df = table.join(hot_shards_df, "shard").withColumn(
        "replica", explode(extra_replicas)
    )
    primary_replies_df = apply_handler(
        primary_requests_df, table.join(active_shards_df, "shard"), "shard"
    )
    return primary_replies_df.union(
        apply_handler(replica_requests_df, replicas_df, "shard", "replica")
    )


def build_trunk_replies(
    tree: SuffixTree, requests: pa.Table, counts: pa.Table, left_out: int = 0
) -> pa.Table:
    """Return the symbol count and trunk probability for each pair requested by a ``block``."""
    (symbols, nodes), sizes = (
        decode_pair_messages(requests),
        requests["size"].to_numpy(),
    )
    suffix_counts = lookup_suffix_counts(tree, counts_in(counts), symbols, nodes)
    suffix_counts[0] = tree.occurrences(symbols, suffix_counts[0])
    probs = tree.probabilities(nodes, suffix_counts, left_out)
    payload = {
        "occurrences": to_binary_array(suffix_counts[0], sizes),
        "chances": to_binary_array(probs, sizes),
    }
    return pa.table({"block": requests["block"], "shard": requests["shard"], **payload})


def lookup_suffix_counts(
    tree: SuffixTree, shard_counts: np.ndarray, symbols: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Look up each symbol's count after every suffix of its node, with one output row per depth.

    ``shard_counts`` is one shard's matrix, whose rows are symbols, nodes and counts.
    """
    pair_index = pd.Index(pair_keys(shard_counts[1], shard_counts[0]))
    counts = np.append(shard_counts[2], 0)
    suffix_counts = np.zeros((len(tree.suffixes), len(nodes)), np.int64)
    for depth, suffixes in enumerate(tree.suffixes):
        indices = np.flatnonzero(tree.depths[nodes] >= depth)
        suffix_counts[depth, indices] = counts[
            pair_index.get_indexer(
                pair_keys(suffixes[nodes[indices]], symbols[indices])
            )
        ]
    return suffix_counts
