"""Near-duplicate document detection with SimHash fingerprints and multi-index hashing.

The search follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index
Hashing" (CVPR 2012), and finds every pair of fingerprints within the given Hamming distance.
"""

from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    explode,
    inline,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from grandstand.functions.columns import column
from grandstand.llm.batches import (
    to_utf8_bytes,
    map_slices,
    places,
    lengths_to_offsets,
    split_words_with_eos,
)
from grandstand.llm.columns import array_literal, null_to_empty, packed, unpack_columns
from grandstand.operators.components import connected_components
from grandstand.operators.groups import top_per_group
from grandstand.operators.joins import lookup_join
from grandstand.sources.workspace import materialize

_BITS = 64
_SEED = 42


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: a bit is 1 if it is set in over half the shingle hashes.

    Words are split on ASCII whitespace and A to Z are lowercased. Shingles are hashed with XXH64,
    seed 42, and duplicates are counted. A text with fewer than ``shingle_words`` words forms one
    shingle. A text that is null or has no words gets fingerprint 0.
    """
    return map_slices(
        null_to_empty(text), partial(_compute_simhashes, shingle_words), "long"
    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, segments: int = 2
) -> DataFrame:
    """Find all pairs of different fingerprints within ``max_distance`` bits. Pairs may repeat.

    ``fingerprints`` must hold distinct values in ``node`` and is read several times. Any matching
    pair is within a smaller radius in at least one segment, so each fingerprint probes a small
    Hamming ball around each of its segments, then checks the full distance of the candidates.

    A bucket is hot if scanning it would cost more than probing a full 64-bit Hamming ball. Its
    members are excluded from the segment index and probe the full ball instead, which bounds the
    work per fingerprint without missing any pairs.
    """
    if segments not in (2, 4, 8):
        raise ValueError("a fingerprint is cut into 2, 4 or 8 segments")
    width = _BITS // segments
    node = col("node")
    neighbour = col("neighbour")
    # Pigeonhole principle: if every segment exceeds its radius, the total exceeds max_distance.
    radii = [(max_distance - segment) // segments for segment in range(segments)]
    all_probes = [
        (i, mask)
        for i, radius in enumerate(radii)
        for mask in _hamming_ball_masks(width, radius)
    ]

    def explode_buckets(df: DataFrame, probes: list[tuple[int, int]]) -> DataFrame:
        probe_structs = [{"part": segment, "mask": mask} for segment, mask in probes]
        probe_array = array_literal(probe_structs, "struct<part: int, mask: long>")
        shifted = call_function("shiftrightunsigned", node, col("part") * width)
        key = shifted.bitwiseAND(2**width - 1).bitwiseXOR(col("mask"))
        bucket = col("part").cast("long") * 2**width + key
        return df.select(node, inline(probe_array)).select(node, bucket.alias("bucket"))

    exact_probes = [probe for probe in all_probes if not probe[1]]
    entries_df = explode_buckets(fingerprints, exact_probes)
    ball_size = sum(comb(_BITS, distance) for distance in range(max_distance + 1))
    hot_buckets_df = materialize(
        entries_df.groupBy("bucket").count().filter(col("count") > ball_size)
    )
    hot_entries_df = lookup_join(entries_df, hot_buckets_df, ["bucket"], "left_semi")
    hot_nodes_df = materialize(hot_entries_df.select(node).distinct())
    cold_nodes_df = lookup_join(fingerprints, hot_nodes_df, ["node"], "left_anti")

    index_df = explode_buckets(cold_nodes_df, exact_probes).withColumnRenamed(
        "node", "neighbour"
    )
    is_match = (node > neighbour) & (
        bit_count(node.bitwiseXOR(neighbour)) <= max_distance
    )
    pairs_df = (
        explode_buckets(cold_nodes_df, all_probes)
        .join(index_df, "bucket")
        .filter(is_match)
        .select(node, neighbour)
    )
    if hot_nodes_df.isEmpty():
        return pairs_df
    masks_df = hot_nodes_df.select(
        node,
        explode(array_literal(_hamming_ball_masks(_BITS, max_distance)[1:], "long")),
    )
    candidates_df = masks_df.select(
        node, node.bitwiseXOR(col("col")).alias("neighbour")
    )
    return pairs_df.unionByName(
        candidates_df.join(fingerprints.toDF("neighbour"), "neighbour", "left_semi")
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its ID, ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest non-null ID in the connected component. Texts without words
    share fingerprint 0, so they are grouped together. Duplicate rows are all returned, and other
    columns are ignored.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words, doc_id, text)
    return _with_representatives(fingerprints_df, max_distance).select(
        col("identity.id").alias(doc_id),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group of near duplicates, with all its columns.

    The row with the smallest ID (nulls last) is kept, even if rows or IDs are duplicated.
    """
    members_df = _with_representatives(
        _compute_fingerprints(docs, shingle_words, doc_id, text), max_distance
    )
    is_representative = col("leads")
    grouped = members_df.groupBy(
        "identity", (col("identity") == col("leader")).alias("leads")
    )
    duplicate_keys_df = materialize(
        grouped.count().filter(~is_representative | (col("count") > 1)).drop("count")
    )
    keyed_df = packed(docs, identity=_document_key(doc_id, text))
    unique_df = unpack_columns(
        lookup_join(keyed_df, duplicate_keys_df, ["identity"], "left_anti")
    )
    if duplicate_keys_df.filter(is_representative).isEmpty():
        return unique_df
    tied_df = lookup_join(
        keyed_df, duplicate_keys_df.filter(is_representative), ["identity"], "left_semi"
    )
    return unique_df.union(
        unpack_columns(top_per_group(tied_df, ["identity"], [to_json("row")], 1))
    )


def _compute_simhashes(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words_with_eos(texts)
    data, byte_lengths = to_utf8_bytes(
        pc.binary_join_element_wise(words.flatten(), "", " ")
    )
    offsets = lengths_to_offsets(byte_lengths)
    buffer = data.tobytes()
    n_words = words.value_lengths().to_numpy().astype(np.int64) - 1
    shingle_sizes = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - shingle_sizes + 1, 0)
    starts = np.repeat(lengths_to_offsets(n_words + 1), n_shingles) + places(n_shingles)
    spans = zip(
        offsets[starts].tolist(),
        (offsets[starts + np.repeat(shingle_sizes, n_shingles)] - 1).tolist(),
    )
    hashes = [xxh64_intdigest(buffer[start:end], _SEED) for start, end in spans]
    return pa.array(
        _majority_bits(np.array(hashes, np.uint64).view(np.int64), n_shingles)
    )


def _majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    non_empty = np.flatnonzero(lengths)
    starts = lengths_to_offsets(lengths)[non_empty]
    result = np.zeros(len(lengths), np.int64)
    for bit in range(_BITS):
        votes = np.add.reduceat((hashes >> bit) & 1, starts)
        result[non_empty] |= (2 * votes > lengths[non_empty]).astype(np.int64) << bit
    return result


def _hamming_ball_masks(width: int, radius: int) -> list[int]:
    """Return all masks with at most ``radius`` of ``width`` bits set, as signed longs, 0 first."""
    bits = [2**bit if bit < _BITS - 1 else -(2**bit) for bit in range(width)]
    return [
        sum(set_bits)
        for count in range(radius + 1)
        for set_bits in combinations(bits, count)
    ]


def _document_key(doc_id: str, text: str) -> Column:
    """Build a key that sorts by ID and distinguishes documents with duplicate or null IDs."""
    id_col = column(doc_id)
    return struct(
        id_col.isNull().alias("missing"),
        id_col.alias("id"),
        xxhash64(column(text)).alias("digest"),
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, doc_id: str, text: str
) -> DataFrame:
    fingerprint_col = fingerprint(text, shingle_words).alias("fingerprint")
    return materialize(
        docs.select(_document_key(doc_id, text).alias("identity"), fingerprint_col)
    )


def _with_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``leader``, the component's smallest ``identity``. Equal fingerprints share one node."""
    nodes_df = fingerprints.groupBy(col("fingerprint").alias("node")).agg(
        F.min("identity").alias("first"), F.count("*").alias("copies")
    )
    nodes_df = materialize(nodes_df)
    components_df = connected_components(
        find_hamming_pairs(nodes_df.select("node"), max_distance)
    )
    duplicates_df = materialize(
        nodes_df.join(components_df, "node", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .withColumn("component", coalesce("component", "node"))
    )
    representatives_df = materialize(
        duplicates_df.groupBy("component").agg(F.min("first").alias("leader"))
    )
    mapping_df = lookup_join(duplicates_df, representatives_df, ["component"]).select(
        "node", "leader"
    )
    joined_df = lookup_join(
        fingerprints,
        materialize(mapping_df.toDF("fingerprint", "leader")),
        ["fingerprint"],
    )
    return joined_df.withColumn("leader", coalesce("leader", "identity"))
