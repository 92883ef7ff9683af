"""Test SimHash fingerprints, Hamming pairs and duplicate groups against brute-force references."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from grandstand.llm import jobs
from grandstand.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
    find_hamming_pairs,
)
from tests.comparing import assert_same_rows, evaluate_column_function
from tests.llm import samples
from tests.plain import components
from tests.samples import make_df


def reference_fingerprint(text):
    words = samples.split_words(text)
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in shingle_starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in bit_columns),
        2,
    )


def reference_links(fingerprints, max_distance):
    return {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    }


def collect_hamming_links(spark, fingerprints, *args):
    nodes = make_df(
        spark,
        [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints],
        "node long",
    )
    return {
        tuple(sorted(node % 2**64 for node in pair))
        for pair in find_hamming_pairs(nodes, *args).collect()
    }


def test_fingerprint_matches_reference_on_edge_case_and_long_texts(spark):
    texts = [
        *samples.EDGE_CASE_TEXTS,
        "a b c d",
        samples.prose(random.Random(0), 250_000),
    ]
    actual = [
        value % 2**64 for value in evaluate_column_function(spark, fingerprint, texts)
    ]
    assert actual == [reference_fingerprint(text) for text in texts]
    assert evaluate_column_function(spark, fingerprint, [None]) == [0]


@pytest.mark.parametrize("distance, segments", [(0, 2), (2, 2), (3, 2), (2, 4), (5, 4)])
def test_hamming_pairs_match_brute_force(spark, distance, segments):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for centre in centres * 40
    }
    assert collect_hamming_links(
        spark, fingerprints, distance, segments
    ) == reference_links(fingerprints, distance)


def test_finds_all_pairs_in_skewed_bucket(spark):
    rng = random.Random(4)
    hot_bucket = {high_bits << 50 | 7 for high_bits in rng.sample(range(2**14), 2300)}
    fingerprints = hot_bucket | {
        value ^ 1 << rng.randrange(32) for value in sorted(hot_bucket)[::9]
    }
    assert collect_hamming_links(spark, fingerprints, 2) == reference_links(
        fingerprints, 2
    )


def test_job_matches_brute_force(spark, corpus, corpus_dir):
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text) for row in corpus.collect()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() < 3
    ]
    roots = components(edges)
    expected = [
        (doc_id, f"{value:016x}", roots.get(doc_id, doc_id))
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(jobs.text_duplicates(spark, corpus_dir).collect(), expected)


def test_groups_near_duplicates_transitively(spark):
    words = samples.prose(random.Random(1), 2000).split()
    texts = [" ".join(words[start : start + 1900]) for start in range(60)][::-1]
    fingerprints = [reference_fingerprint(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    roots = components(
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() < 3
        ]
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 2
        for doc_id, root in roots.items()
    )
    groups = group_near_duplicates(samples.documents(spark, texts)).drop("fingerprint")
    assert dict(groups.collect()) == {
        doc_id: roots.get(doc_id, doc_id) for doc_id in range(len(texts))
    }


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark, no_broadcasts):
    rows = [
        (5, "a b c"),
        (3, "A  b C"),
        (3, "A  b C"),
        (None, "a b c"),
        (5, "other words"),
    ]
    rows += [(None, "no id"), (None, "no id"), (9, None), (8, " ")]
    docs = samples.with_colliding_columns(
        make_df(spark, rows, "doc_id long, text string"), "fingerprint"
    )
    groups = group_near_duplicates(docs).select("doc_id", "component_id").collect()
    assert_same_rows(
        groups, zip([row[0] for row in rows], [3, 3, 3, 3, 5, None, None, 8, 8])
    )
    deduped = drop_near_duplicates(docs).collect()
    assert_same_rows([row[:2] for row in deduped], [rows[1], rows[4], rows[5], rows[8]])
    samples.assert_colliding_columns_preserved(deduped)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(samples.documents(spark, [])).collect() == []
