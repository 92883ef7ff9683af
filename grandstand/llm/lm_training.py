"""Fit a probabilistic suffix tree by counting, testing and pruning trunk and branch contexts."""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull

from grandstand.llm.batches import Batches, to_binary_array, from_binary_array
from grandstand.llm.columns import is_in_integers, null_to_empty
from grandstand.llm.steps import choose_buckets, materialize_packed
from grandstand.llm.suffix_branches import (
    GRAMS_SCHEMA,
    find_candidate_contexts,
    encode_gram_messages,
    decode_gram_messages,
    prune_contexts,
)
from grandstand.llm.suffix_counts import (
    BLOCK_TOKENS,
    MESSAGE_SCHEMA,
    REPLY_SCHEMA,
    SuffixTreeModel,
    iter_token_blocks,
    find_common_symbols,
    lookup_suffix_counts,
    encode_pair_messages,
    decode_pair_messages,
    build_trunk_replies,
    cogroup_with_shards,
)
from grandstand.llm.suffix_packing import (
    PACKED_BRANCHES_SCHEMA,
    PACKED_COUNTS_SCHEMA,
    pack_branches_row,
    counts_in,
    pack_counts_row,
    pack,
    unpack_counts_table,
    iter_single_rows,
    unpack,
)
from grandstand.llm.suffix_tree import (
    SuffixTree,
    Tokens,
    build_tree,
    iter_frequent_contexts,
    factorize_keys,
    pair_keys,
)
from grandstand.sources.workspace import materialize

# The n-grams shuffled to the branches are larger than the corpus, so they are processed in steps.
_MAX_STEPS = 3


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 5,
    min_divergence: float = 0.01,
    discount: float = 0.75,
    text: str = "text",
    block_tokens: int = BLOCK_TOKENS,
    hot_share: float = 1e-4,
) -> SuffixTreeModel:
    """Fit a model on all tokens. Null texts are treated as empty, and duplicate rows all count.

    Every context of up to ``max_depth`` tokens that occurs at least ``min_count`` times is tested.
    It is retained if its next-token distribution diverges by at least ``min_divergence`` nats from
    that of its longest retained suffix. The divergence is a leave-one-out estimate, since sparse
    counts would otherwise make every context look informative.

    ``block_tokens`` controls the work per task. A context whose count reaches both an eighth of
    that and about ``hot_share`` of all tokens goes into the trunk, whose counts are distributed
    across all shards. Neither setting affects which contexts are retained, or any probability.
    """
    if max_depth < 1 or min_count < 2 or not (0 < discount < 1 and 0 < hot_share < 1):
        raise ValueError(
            "need max_depth >= 1, min_count >= 2, 0 < discount < 1, 0 < hot_share < 1"
        )
    with ExitStack() as training_stack:
        blocks = materialize_packed(
            _tokenize_blocks(docs.select(null_to_empty(text)), block_tokens),
            training_stack,
        )
        hot_contexts, n_tokens = _find_hot_contexts(
            blocks, max_depth, hot_share, block_tokens
        )
        tree, shards = (
            build_tree(hot_contexts, max_depth, discount),
            n_tokens // block_tokens + 1,
        )
        counts = materialize_packed(
            _count_transitions(blocks, tree, shards), training_stack
        )
        tree = _prune_trunk(tree, counts, min_count, min_divergence)
        shard_buckets = choose_buckets(docs.sparkSession, "shard", shards)
        retained_counts = materialize_packed(
            _filter_retained_counts(tree, counts), training_stack, shard_buckets
        )

        common = find_common_symbols(tree, unpack_counts_table(retained_counts))
        branches, n_steps = [], min(shards, _MAX_STEPS)
        block_buckets = choose_buckets(
            docs.sparkSession, "block", shards // n_steps + 1
        )
        for step in range(n_steps):
            with ExitStack() as step_stack:
                candidates = _collect_branch_candidates(
                    blocks, tree, common, shards, min_count, step, n_steps
                )
                messages = materialize_packed(candidates, step_stack, block_buckets)
                retained_branches = _prune_branches(
                    messages,
                    tree,
                    retained_counts,
                    common,
                    min_divergence,
                    block_tokens,
                )
                branches.append(materialize_packed(retained_branches, training_stack))
        packed = retained_counts.unionByName(
            reduce(DataFrame.union, branches), allowMissingColumns=True
        )
        # Write a single table, since Spark would shuffle a union of bucketed tables.
        return SuffixTreeModel(
            tree, materialize_packed(packed, buckets=shard_buckets), common, shards
        )


def _tokenize_blocks(texts: DataFrame, block_tokens: int) -> DataFrame:
    """Return one row of packed ``Tokens`` per block, so later passes need not reread the texts."""

    def tokenize(batches: Batches) -> Batches:
        for _, tokens in iter_token_blocks(batches, block_tokens):
            yield pa.record_batch(
                [[pack(values)] for values in tokens], list(Tokens._fields)
            )

    schema = ", ".join(f"{name} binary" for name in Tokens._fields)
    return texts.toDF("text").mapInArrow(tokenize, schema)


def _unpack_tokens(batches: Batches) -> Iterator[Tokens]:
    for row in iter_single_rows(batches):
        typed_columns = zip(row.columns, [np.int64, np.int32, np.int64])
        yield Tokens(*(unpack(packed, 1, dtype)[0] for packed, dtype in typed_columns))


def _prune_trunk(
    tree: SuffixTree, counts: DataFrame, min_count: int, min_divergence: float
) -> SuffixTree:
    """Compute the trunk's totals and retain the contexts that pass the divergence test."""
    tree = _with_totals(tree, unpack_counts_table(counts))._replace(
        kept=np.zeros_like(tree.kept)
    )
    is_frequent = tree.counts >= min_count
    for depth in np.unique(tree.depths[is_frequent & (tree.depths > 0)]).tolist():
        is_candidate = is_frequent & (tree.depths == depth)
        gains = _compute_likelihood_gains(tree, is_candidate, counts)
        tree = tree._replace(
            kept=tree.kept | is_candidate & (gains >= min_divergence * tree.counts)
        )
    return tree


def _filter_retained_counts(tree: SuffixTree, counts: DataFrame) -> DataFrame:
    """Return the counts of the root and the retained nodes as ``PACKED_COUNTS_SCHEMA`` rows."""

    def filter_counts(batches: Batches) -> Batches:
        is_needed = tree.kept | (tree.depths == 0)
        for row in iter_single_rows(batches):
            shard_counts = counts_in(row)
            yield pack_counts_row(
                row["shard"][0].as_py(),
                shard_counts.compress(is_needed[shard_counts[1]], axis=1),
            )

    return counts.mapInArrow(filter_counts, PACKED_COUNTS_SCHEMA)


def _collect_branch_candidates(
    blocks: DataFrame,
    tree: SuffixTree,
    common: np.ndarray,
    shards: int,
    min_count: int,
    step: int,
    n_steps: int,
) -> DataFrame:
    """Return trunk requests and a row of candidates per shard in this step, keyed by ``block``."""

    def route_grams(batches: Batches) -> Batches:
        is_in_step = np.arange(shards) % n_steps == step
        for tokens in _unpack_tokens(batches):
            grams = tokens.grams(tree.max_depth)
            _, branches = tree.walk(tokens.vocabulary, grams)
            indices = np.flatnonzero(is_in_step[branches % shards])
            grams = grams.T.take(indices, axis=0).T
            messages, _ = encode_gram_messages(
                common, shards, tokens.vocabulary, grams, branches[indices]
            )
            yield from messages.to_batches()

    def build_candidates(messages: pa.Table) -> pa.Table:
        grams = decode_gram_messages(messages, common, tree.max_depth)
        contexts, longest_context = find_candidate_contexts(tree, grams, min_count)
        indices = np.flatnonzero(longest_context > 0)
        codes, vocabulary = factorize_keys(grams[0][indices])
        entries, counts = np.unique(
            longest_context[indices] << 32 | codes, return_counts=True
        )
        longest_context = entries >> 32
        codes = entries & 0xFFFFFFFF
        requests, pair_indices = encode_pair_messages(
            tree, shards, vocabulary, codes, contexts[0, longest_context]
        )
        candidates_row = {
            "symbols": [decode_pair_messages(requests)[0].tobytes()],
            "entries": [
                pack(np.array([pair_indices, counts, longest_context], np.int32))
            ],
            "contexts": [pack(contexts[1:])],
        }
        rows = pa.concat_tables(
            [requests, pa.table(candidates_row)], promote_options="default"
        )
        return rows.add_column(
            0, "block", pa.repeat(messages["shard"][0].as_py(), len(rows))
        )

    schema = f"block long, {MESSAGE_SCHEMA}, entries binary, contexts binary"
    return (
        blocks.mapInArrow(route_grams, GRAMS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(build_candidates, schema)
    )


def _prune_branches(
    messages: DataFrame,
    tree: SuffixTree,
    retained_counts: DataFrame,
    common: np.ndarray,
    min_divergence: float,
    block_tokens: int,
) -> DataFrame:
    """Return the retained non-trunk contexts as one ``PACKED_BRANCHES_SCHEMA`` row per shard."""

    def prune_shard(block: pa.Table, replies: pa.Table) -> pa.Table:
        pair_indices, counts, longest_context = unpack(block["entries"], 3, np.int32)
        contexts = unpack(block["contexts"], tree.max_depth, np.int64).take(
            longest_context, axis=1
        )
        entries = np.vstack(
            [
                from_binary_array(block["symbols"], np.int64)[pair_indices],
                counts,
                contexts,
            ]
        )
        probs = from_binary_array(replies.sort_by("shard")["chances"], np.float64)
        retained_contexts = prune_contexts(
            entries, probs[pair_indices], tree.discount, min_divergence
        )
        return pa.table(
            pack_branches_row(block["block"][0].as_py(), retained_contexts, common)
        )

    def build_replies(shard_requests: pa.Table, counts: pa.Table) -> pa.Table:
        return build_trunk_replies(tree, shard_requests, counts, left_out=1)

    requests = messages.where(isnotnull("shard")).drop("entries", "contexts")
    blocks = messages.where(isnull("shard")).select(
        "block", "symbols", "entries", "contexts"
    )
    replies = cogroup_with_shards(
        requests, retained_counts, block_tokens, build_replies, REPLY_SCHEMA
    )
    replies_by_block = replies.drop("occurrences").groupBy("block")
    return (
        blocks.groupBy("block")
        .cogroup(replies_by_block)
        .applyInArrow(prune_shard, PACKED_BRANCHES_SCHEMA)
    )


def _find_hot_contexts(
    blocks: DataFrame, max_depth: int, hot_share: float, block_tokens: int
) -> tuple[pa.Table, int]:
    """Return the few contexts frequent enough to skew a shard, and the total token count.

    Each block emits the contexts whose local share reaches half of ``hot_share``. The omitted counts
    total less than half that share, so a hot context's emitted counts still sum to at least half.
    """

    def count_frequent_contexts(batches: Batches) -> Batches:
        for tokens in _unpack_tokens(batches):
            block_size = len(tokens.codes)
            previous_keys = np.zeros(1, np.int64)
            yield pa.record_batch(
                {"key": [0], "parent": [0], "depth": [0], "count": [block_size]}
            )
            grams = tokens.vocabulary.take(tokens.grams(max_depth))
            for depth, level in enumerate(
                iter_frequent_contexts(grams, block_size * hot_share / 2), 1
            ):
                parents = previous_keys[level.parents]
                previous_keys = level.keys
                columns = [
                    level.keys,
                    parents,
                    np.full_like(parents, depth),
                    level.counts,
                ]
                yield pa.record_batch(columns, ["key", "parent", "depth", "count"])

    partial_counts = blocks.mapInArrow(
        count_frequent_contexts, "key long, parent long, depth long, count long"
    )
    totals = materialize(
        partial_counts.groupBy("key", "parent", "depth").agg(
            F.sum("count").alias("count")
        )
    )
    # The root context precedes every token, so the maximum count is the token count.
    n_tokens = totals.select(F.max("count")).first()[0] or 0
    is_hot = col("count") >= max(n_tokens * hot_share / 2, block_tokens / 8)
    return totals.where((col("depth") > 0) & is_hot).toArrow(), n_tokens


def _count_transitions(blocks: DataFrame, tree: SuffixTree, shards: int) -> DataFrame:
    """Count (node, next symbol) pairs, returning one ``PACKED_COUNTS_SCHEMA`` row per shard."""

    def count_pairs(batches: Batches) -> Batches:
        for tokens in _unpack_tokens(batches):
            states, _ = tree.walk(tokens.vocabulary, tokens.grams(tree.max_depth))
            messages, pair_indices = encode_pair_messages(
                tree, shards, tokens.vocabulary, tokens.codes, states
            )
            sizes = messages["size"].to_numpy()
            counts = to_binary_array(
                np.bincount(pair_indices, minlength=sizes.sum()).astype(np.int32), sizes
            )
            yield from messages.append_column("counts", counts).to_batches()

    def merge_partial_counts(batches: Batches) -> Batches:
        entries = np.zeros((3, 0), np.int64)
        for batch in batches:
            batch_entries = [
                *decode_pair_messages(batch),
                from_binary_array(batch["counts"], np.int32),
            ]
            entries = _merge_counts(np.hstack([entries, batch_entries]))
            shard = batch["shard"][0]
        yield pack_counts_row(shard.as_py(), _propagate_to_suffixes(tree, entries))

    partial_counts = blocks.mapInArrow(count_pairs, f"{MESSAGE_SCHEMA}, counts binary")
    return partial_counts.groupBy("shard").applyInArrow(
        merge_partial_counts, PACKED_COUNTS_SCHEMA
    )


def _merge_counts(entries: np.ndarray) -> np.ndarray:
    """Sum counts by (symbol, node) in an array whose rows are symbols, nodes and counts."""
    codes, unique_keys = pd.factorize(pair_keys(entries[1], entries[0]))
    merged = np.zeros((3, len(unique_keys)), np.int64)
    merged[0, codes], merged[1, codes] = entries[:2]
    np.add.at(merged[2], codes, entries[2])
    return merged


def _propagate_to_suffixes(tree: SuffixTree, entries: np.ndarray) -> np.ndarray:
    """Roll up counts from each token's longest context to all suffixes of that context."""
    counts_by_depth = []
    for depth, suffixes in enumerate(tree.suffixes):
        symbols, nodes, counts = entries[:, tree.depths[entries[1]] >= depth]
        counts_by_depth.append(
            _merge_counts(np.array([symbols, suffixes[nodes], counts]))
        )
    all_counts = np.hstack(counts_by_depth)
    return all_counts.take(np.argsort(all_counts[0]), axis=1)


def _to_node_arrays(tree: SuffixTree, node_stats: DataFrame) -> np.ndarray:
    """Collect the columns after ``node`` into dense arrays indexed by tree node."""
    nodes, *columns = (values.to_numpy() for values in node_stats.toArrow().columns)
    arrays = np.zeros((len(columns), len(tree.keys)), columns[0].dtype)
    arrays[:, nodes] = columns
    return arrays


def _with_totals(tree: SuffixTree, counts: DataFrame) -> SuffixTree:
    # A symbol that is itself a context has root rows in many shards, but counts as one follower.
    context_symbols = tree.keys[tree.depths == 1]
    has_one_row = (col("node") > 0) | ~is_in_integers("symbol", context_symbols)
    node_stats = counts.groupBy("node").agg(
        F.sum("count"), count_if(has_one_row).alias("followers")
    )
    totals, followers = _to_node_arrays(tree, node_stats)
    followers[0] += len(context_symbols)
    return tree._replace(counts=totals, followers=followers)


def _compute_likelihood_gains(
    tree: SuffixTree, is_candidate: np.ndarray, counts: DataFrame
) -> np.ndarray:
    """Return each candidate's leave-one-out log-likelihood gain. Candidates must share a depth."""
    candidate_tree = tree._replace(kept=tree.kept | is_candidate)

    def compute_partition_gains(batches: Batches) -> Batches:
        gains = np.zeros(len(tree.keys))
        for shard_counts in map(counts_in, iter_single_rows(batches)):
            symbols, nodes, pair_counts = shard_counts.compress(
                is_candidate[shard_counts[1]], axis=1
            )
            suffix_counts = lookup_suffix_counts(tree, shard_counts, symbols, nodes)
            suffix_counts[0] = tree.occurrences(symbols, suffix_counts[0])
            likelihood_ratios = candidate_tree.probabilities(
                nodes, suffix_counts, 1
            ) / tree.probabilities(nodes, suffix_counts, 1)
            np.add.at(gains, nodes, pair_counts * np.log(likelihood_ratios))
        yield pa.record_batch(
            {"node": np.flatnonzero(gains), "gain": gains[gains != 0]}
        )

    partial_sums = counts.mapInArrow(compute_partition_gains, "node long, gain double")
    return _to_node_arrays(tree, partial_sums.groupBy("node").sum("gain"))[0]
