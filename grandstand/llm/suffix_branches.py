"""Count, prune and score suffix tree branches: the unbounded set of contexts outside the trunk.

A branch is a context just outside the trunk plus all longer contexts that have it as a suffix.
Contexts are therefore sharded by their last token, or by their last two if that token is hot, and
so on. Each shard receives every occurrence of its contexts, so it can count and prune them locally.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from grandstand.llm.batches import to_binary_array, from_binary_array, to_list_array
from grandstand.llm.suffix_counts import partition_by_shard
from grandstand.llm.suffix_packing import (
    unpack_branch_arrays,
    dictionary_encode,
    dictionary_decode,
)
from grandstand.llm.suffix_tree import (
    SuffixTree,
    iter_context_keys,
    iter_frequent_contexts,
    lookup_indices,
    factorize_keys,
    pair_keys,
)

GRAMS_SCHEMA = "shard int, size long, grams binary, rare binary"


def encode_gram_messages(
    common_symbols: np.ndarray,
    n_shards: int,
    vocabulary: np.ndarray,
    grams: np.ndarray,
    branches: np.ndarray,
) -> tuple[pa.Table, np.ndarray]:
    """Encode a block's n-grams as one ``GRAMS_SCHEMA`` row per shard; also return the token order.

    Tokens without a branch sort last and are not sent. Symbols are dictionary-encoded against
    ``common_symbols`` or else sent in full, so the size per token is independent of the shard count.
    """
    order, shard_ids, sizes = partition_by_shard(
        np.where(branches == 0, n_shards, branches % n_shards), n_shards
    )
    codes = grams.T.take(order[: sizes.sum()], axis=0).ravel()
    encoded = dictionary_encode(vocabulary, common_symbols).take(codes)
    rare_indices = np.flatnonzero(encoded == len(common_symbols))
    rare_sizes = np.diff(
        np.searchsorted(rare_indices, np.cumsum(sizes) * len(grams)), prepend=0
    )
    messages = {
        "shard": shard_ids,
        "size": sizes,
        "grams": to_binary_array(encoded, sizes * len(grams)),
        "rare": to_binary_array(vocabulary.take(codes[rare_indices]), rare_sizes),
    }
    return pa.table(messages), order


def decode_gram_messages(
    messages: pa.Table, common_symbols: np.ndarray, max_depth: int
) -> np.ndarray:
    """Decode ``GRAMS_SCHEMA`` rows. Output row d holds the symbol d positions before each token."""
    codes = from_binary_array(messages["grams"], np.uint16)
    rare_symbols = from_binary_array(messages["rare"], np.int64)
    return (
        dictionary_decode(codes, rare_symbols, common_symbols)
        .reshape(-1, max_depth + 1)
        .T
    )


def find_candidate_contexts(
    tree: SuffixTree, grams: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find a shard's contexts seen at least ``min_count`` times and each token's longest candidate.

    Each context is a matrix column holding its trunk state, then its suffixes by depth, with 0 for
    suffixes in the trunk. Tokens with no candidate map to the first column, which is the root.
    """
    levels = [np.zeros((len(grams), 1), np.int64)]
    longest = np.zeros(grams.shape[1], np.int64)
    for depth, level in enumerate(iter_frequent_contexts(grams, min_count), 1):
        nodes = lookup_indices(level.keys, tree.keys, 0)
        contexts = levels[-1][:, level.parents]
        contexts[0] = np.where(tree.kept[nodes], nodes, contexts[0])
        contexts[depth] = np.where(nodes == 0, level.keys, 0)
        context_ids = np.arange(len(nodes)) + sum(
            previous.shape[1] for previous in levels
        )
        longest[level.tokens] = np.where(nodes == 0, context_ids, 0)[level.codes]
        levels.append(contexts)
    return np.hstack(levels), longest


def prune_contexts(
    entries: np.ndarray, probs: np.ndarray, discount: float, min_divergence: float
) -> pa.Table:
    """Return the contexts that pass the divergence test, with their totals and next-symbol counts.

    The rows of ``entries`` are symbols, counts, then contexts by depth. ``probs`` holds each
    entry's leave-one-out probability under the trunk.
    """
    probs, tables = probs.copy(), []
    for keys in entries[2:]:
        indices = np.flatnonzero(keys != 0)
        (symbols, counts), backoff_probs = (
            entries[:2].take(indices, axis=1),
            probs[indices],
        )
        nodes, contexts = factorize_keys(keys[indices])
        pair_ids, unique_indices = _group_keys(pair_keys(keys[indices], symbols))
        totals, pair_counts = (
            np.bincount(codes, counts).astype(np.int64) for codes in (nodes, pair_ids)
        )
        n_successors = np.bincount(nodes[unique_indices])
        leave_one_out_counts = pair_counts[pair_ids] - 1
        backoff_mass = discount * (n_successors[nodes] - (leave_one_out_counts == 0))
        context_probs = (
            np.maximum(leave_one_out_counts - discount, 0)
            + backoff_mass * backoff_probs
        ) / (totals[nodes] - 1)
        keep_mask = (
            np.bincount(nodes, counts * np.log(context_probs / backoff_probs))
            >= min_divergence * totals
        )
        probs[indices] = np.where(keep_mask[nodes], context_probs, backoff_probs)

        output_indices = unique_indices[keep_mask[nodes[unique_indices]]]
        output_indices = output_indices[
            np.argsort(nodes[output_indices], kind="stable")
        ]
        columns = {
            "context": contexts[keep_mask],
            "total": totals[keep_mask],
            "symbols": to_list_array(symbols[output_indices], n_successors[keep_mask]),
            "counts": to_list_array(
                pair_counts[pair_ids[output_indices]], n_successors[keep_mask]
            ),
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def refinements(
    branches: pa.Table, common_symbols: np.ndarray, grams: np.ndarray, discount: float
) -> np.ndarray:
    """Return the interpolation terms for each token as rows ``branch_probs`` and ``trunk_weights``.

    A token's probability is its branch probability + its trunk weight * its trunk probability.
    """
    contexts, totals, n_successors, symbols, counts = unpack_branch_arrays(
        branches, common_symbols
    )
    keys = np.array(list(iter_context_keys(grams)))
    levels = lookup_indices(keys.ravel(), contexts, -1).reshape(keys.shape)
    token_indices = [np.flatnonzero(level >= 0) for level in levels]
    lookup_keys = np.concatenate(
        [
            pair_keys(level[indices], grams[0][indices])
            for level, indices in zip(keys, token_indices)
        ]
    )
    pair_ids = lookup_indices(
        lookup_keys, pair_keys(np.repeat(contexts, n_successors), symbols), -1
    )
    counts_by_level = np.split(
        np.append(counts, 0)[pair_ids],
        np.cumsum([len(indices) for indices in token_indices]),
    )
    branch_probs = np.zeros(grams.shape[1])
    trunk_weights = np.ones(grams.shape[1])
    for level, indices, pair_counts in zip(levels, token_indices, counts_by_level):
        nodes = level[indices]
        backoff_mass = discount * n_successors[nodes]
        total = totals[nodes]
        branch_probs[indices] = (
            np.maximum(pair_counts - discount, 0) + backoff_mass * branch_probs[indices]
        ) / total
        trunk_weights[indices] *= backoff_mass / total
    return np.array([branch_probs, trunk_weights])


def _group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize ``keys`` into codes, and return those with one input index per distinct key."""
    codes, unique_keys = pd.factorize(keys)
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[codes] = np.arange(len(keys))
    return codes, unique_indices
