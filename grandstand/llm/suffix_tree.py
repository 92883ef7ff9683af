"""Context lookup and smoothed probabilities for a word-level probabilistic suffix tree.

See Ron, Singer and Tishby, "The Power of Amnesia" (Machine Learning, 1996). Each node represents a
context: the preceding few tokens. Its parent is the same context without the oldest token, and the
root (node 0) is the empty context. Tokens and contexts are identified by 64-bit hashes; a token's
hash is called its symbol.
"""

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from xxhash import xxh64_digest

from grandstand.llm.batches import lengths_to_offsets, split_words_with_eos

_ODD_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_FIRST_TABLE_SIZE = 2**15


class Tokens(NamedTuple):
    """Concatenated texts, encoded as indices into ``vocabulary``, with a token count per text."""

    vocabulary: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    def grams(self, max_depth: int) -> np.ndarray:
        """Return an n-gram matrix whose row d holds the codes at lag d, left-padded with EOS."""
        ngrams = np.empty((max_depth + 1, len(self.codes)), np.int32, order="F")
        ngrams[0], starts = self.codes, lengths_to_offsets(self.lengths)
        for prev_row, row in zip(ngrams, ngrams[1:]):
            row[1:] = prev_row[:-1]
            row[starts] = self.codes[-1]
        return ngrams


def tokenize(texts: pa.Array) -> Tokens:
    """Split each text into words, append an EOS token and dictionary-encode the result."""
    words = split_words_with_eos(texts)
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    vocabulary = np.frombuffer(b"".join(map(xxh64_digest, unique_words)), ">i8").astype(
        np.int64
    )
    lengths = words.value_lengths().to_numpy().astype(np.int64)
    return Tokens(vocabulary, encoded.indices.to_numpy(), lengths)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two values into one hash. At least one of them must already be a hash."""
    return first * _ODD_MULTIPLIER + second


def iter_context_keys(ngrams: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each token's context key at every depth from 1, given n-grams of symbols."""
    return accumulate(ngrams[1:], pair_keys)


class ContextLevel(NamedTuple):
    """The contexts at one depth, with their parent indices and a token-to-context mapping."""

    keys: np.ndarray
    parents: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray
    codes: np.ndarray


def iter_frequent_contexts(
    ngrams: np.ndarray, min_count: float
) -> Iterator[ContextLevel]:
    """Yield, by depth from 1, the contexts seen at least ``min_count`` times in symbol n-grams."""
    tokens = np.arange(ngrams.shape[1])
    keys = np.zeros(1, np.int64)
    codes = np.zeros_like(tokens)
    for depth, lagged_symbols in enumerate(ngrams[1:], 1):
        # A context is never more frequent than its suffix, so only extend the previous level.
        extended = pair_keys(keys[codes], lagged_symbols[tokens])
        if depth > 1:
            # Hash bucket counts are also an upper bound, which prunes most before grouping.
            slots = _hash_slots(
                extended, int(2 * len(extended) / max(min_count, 2)).bit_length()
            )
            idx = np.flatnonzero((np.bincount(slots) >= min_count)[slots])
            extended = extended[idx]
            tokens = tokens[idx]
            codes = codes[idx]
        extended, keys = factorize_keys(extended)
        counts = np.bincount(extended)
        parents = np.empty_like(keys)
        parents[extended], frequent = codes, counts >= min_count
        idx = np.flatnonzero(frequent[extended])
        keys = keys[frequent]
        tokens = tokens[idx]
        codes = (np.cumsum(frequent) - 1)[extended[idx]]
        yield ContextLevel(keys, parents[frequent], counts[frequent], tokens, codes)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes and the unique keys. Tuned for low-cardinality input."""
    return pd.factorize(keys, size_hint=min(len(keys), _FIRST_TABLE_SIZE))


def lookup_indices(values: np.ndarray, keys: np.ndarray, default: int) -> np.ndarray:
    """Return the index of each hash in the unique ``keys``, or ``default`` if it is absent.

    The larger array is prefiltered, which is much cheaper than passing it through a hash table.
    """
    if len(keys) > len(values):
        candidates = _prefilter_hashes(keys, values)
        return np.append(candidates, default)[
            pd.Index(keys[candidates]).get_indexer(values)
        ]
    candidates = _prefilter_hashes(values, keys)
    indices = np.full(len(values), default)
    matches = pd.Index(keys).get_indexer(values[candidates])
    indices[candidates] = np.where(matches < 0, default, matches)
    return indices


def _prefilter_hashes(hashes: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the indices of all hashes present in ``reference``, plus some false positives."""
    bits = max(4 * len(reference), _FIRST_TABLE_SIZE).bit_length()
    occupied = np.zeros(2**bits, bool)
    occupied[_hash_slots(reference, bits)] = True
    return np.flatnonzero(occupied.take(_hash_slots(hashes, bits)))


def _hash_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to a bucket using its leading bits."""
    return (hashes.view(np.uint64) >> np.uint64(64 - max(bits, 1))).view(np.int64)


class SuffixTree(NamedTuple):
    """The tree's trunk (the root and contexts too frequent for one shard) as node-indexed arrays.

    ``suffixes[d]`` is a node's suffix at depth d, or the root if it has none.
    ``counts`` holds each context's training frequency and ``followers`` its number of distinct
    next tokens. Only contexts flagged in ``kept`` are used for prediction.
    """

    keys: np.ndarray
    depths: np.ndarray
    suffixes: np.ndarray
    counts: np.ndarray
    followers: np.ndarray
    kept: np.ndarray
    discount: float

    @property
    def max_depth(self) -> int:
        """The maximum context length, in tokens."""
        return len(self.suffixes) - 1

    def walk(
        self, vocabulary: np.ndarray, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's longest unpruned trunk context and its branch key.

        The branch key identifies its shortest context outside the trunk, or is 0 if there is none.
        """
        prev_codes = ngrams[1].astype(np.intp)
        states = np.zeros(ngrams.shape[1], np.int32)
        branches = vocabulary.take(prev_codes)
        word_nodes = lookup_indices(vocabulary, self.keys, 0)
        active = np.flatnonzero((word_nodes > 0).take(prev_codes))
        nodes = word_nodes[prev_codes[active]]
        states[active] = nodes * self.kept[nodes]
        for lagged in ngrams[2:]:
            branches[active] = keys = pair_keys(
                self.keys[nodes], vocabulary.take(lagged[active])
            )
            nodes = lookup_indices(keys, self.keys, 0)
            in_trunk = np.flatnonzero(nodes > 0)
            active, nodes = active[in_trunk], nodes[in_trunk]
            states[active] = np.where(self.kept[nodes], nodes, states[active])
        branches[active] = 0
        return states, branches

    def shards(
        self, symbols: np.ndarray, nodes: np.ndarray, num_shards: int
    ) -> np.ndarray:
        """Return the shard that stores a symbol's counts after a node and all of its suffixes.

        A symbol frequent enough to be a context itself is salted with the preceding token.
        """
        salt = np.where(
            lookup_indices(symbols, self.keys, 0) > 0, self.suffixes[1][nodes], 0
        )
        return (pair_keys(salt, symbols) % num_shards).astype(np.int32)

    def occurrences(self, symbols: np.ndarray, shard_counts: np.ndarray) -> np.ndarray:
        """Return each symbol's training count, from its shard or, if salted, its context node."""
        symbol_nodes = lookup_indices(symbols, self.keys, 0)
        return np.where(symbol_nodes > 0, self.counts[symbol_nodes], shard_counts)

    def base(self, occurrences: np.ndarray, held_out: int = 0) -> np.ndarray:
        """Return add-one smoothed root probabilities, with one extra outcome for unseen words."""
        return (occurrences + 1 - held_out) / (
            self.counts[0] + self.followers[0] + 1 - held_out
        )

    def probabilities(
        self, nodes: np.ndarray, counts: np.ndarray, held_out: int = 0
    ) -> np.ndarray:
        """Return P(symbol | node), where ``counts[d]`` counts the symbol after the depth-d suffix.

        Uses interpolated absolute discounting: each unpruned suffix subtracts ``discount`` from its
        counts and redistributes that mass by the lower-order distribution. Set ``held_out`` to 1
        for leave-one-out estimates, which exclude the predicted occurrence from all counts.
        """
        probs = self.base(counts[0], held_out)
        for suffixes, suffix_counts in zip(self.suffixes[1:], counts[1:]):
            idx = np.flatnonzero(self.kept[suffixes[nodes]])
            context = suffixes[nodes[idx]]
            observed = suffix_counts[idx] - held_out
            backoff = self.discount * (
                self.followers[context] - held_out * (observed == 0)
            )
            discounted = np.maximum(observed - self.discount, 0)
            probs[idx] = (discounted + backoff * probs[idx]) / (
                self.counts[context] - held_out
            )
        return probs


def build_tree(contexts: pa.Table, max_depth: int, discount: float) -> SuffixTree:
    """Build an unpruned tree with zero counts from rows of ``key``, ``parent`` and ``depth``."""
    ordered = contexts.sort_by("key")
    keys, parents, depths = (
        np.append(0, ordered[name]) for name in ("key", "parent", "depth")
    )
    parent_nodes = lookup_indices(parents, keys, 0)
    nodes = np.arange(len(keys))
    suffixes = np.zeros((max_depth + 1, len(keys)), np.int64)
    for depth in range(max_depth, 0, -1):
        suffixes[depth] = np.where(depths >= depth, nodes, 0)
        nodes = np.where(depths >= depth, parent_nodes[nodes], nodes)
    return SuffixTree(
        keys,
        depths,
        suffixes,
        *np.zeros((2, len(keys)), np.int64),
        depths > 0,
        discount
    )
