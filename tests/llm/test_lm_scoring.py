"""Tests for suffix tree scoring against a pure-Python reference model and on held-out texts."""

import random
import re
from collections import Counter, defaultdict
from math import log, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from grandstand.llm import jobs
from grandstand.llm.lm_scoring import score_texts
from grandstand.llm.lm_training import fit_suffix_tree
from grandstand.llm.suffix_branches import encode_gram_messages, decode_gram_messages
from grandstand.llm.suffix_counts import SuffixTreeModel, cogroup_with_shards
from grandstand.llm.suffix_packing import unpack_branch_arrays, pack_branches_row
from grandstand.llm.suffix_tree import lookup_indices, tokenize
from grandstand.sources.workspace import BucketSpec, materialize, materialize_in_buckets
from tests.comparing import assert_same_rows
from tests.llm import samples
from tests.samples import make_df


def steps(text):
    tokens = ["", "", "", *samples.split_words(text), ""]
    return [(tuple(tokens[i - 3 : i]), tokens[i]) for i in range(3, len(tokens))]


class ReferenceTree:
    def __init__(self, texts):
        self.after = defaultdict(Counter)
        self.kept = set()
        for context, token in (ngram for text in texts for ngram in steps(text)):
            for start in range(4):
                self.after[context[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        for context in sorted(filter(None, self.after), key=len):
            if self.totals[context] >= 5:
                baseline = self.left_out_likelihood(context)
                self.kept.add(context)
                if (
                    self.left_out_likelihood(context) - baseline
                    < 0.01 * self.totals[context]
                ):
                    self.kept.remove(context)

    def left_out_likelihood(self, context):
        return sum(
            n * log(self.chance(context, token, 1))
            for token, n in self.after[context].items()
        )

    def chance(self, context, token, held_out=0):
        if not context:
            return (self.after[()][token] + 1 - held_out) / (
                self.totals[()] + len(self.after[()]) + 1 - held_out
            )
        backoff_prob = self.chance(context[1:], token, held_out)
        if context not in self.kept:
            return backoff_prob
        count = self.after[context][token] - held_out
        num_distinct = len(self.after[context]) - (held_out and not count)
        return (max(count - 0.75, 0) + 0.75 * num_distinct * backoff_prob) / (
            self.totals[context] - held_out
        )

    def row(self, text):
        ngrams = steps(text)
        base_score = sum(log10(self.chance((), token)) for _, token in ngrams)
        num_known = sum(token in self.after[()] for _, token in ngrams)
        return (
            len(ngrams),
            num_known,
            base_score,
            sum(log10(self.chance(*ngram)) for ngram in ngrams),
        )


def generate_phrases(rng, count):
    """Generate random phrases, some of which need a three-word context to predict the last word."""
    fixed_phrases = ["red of the apple", "blue of the sky", "New York"]
    return " ".join(
        rng.choice([*fixed_phrases, samples.prose(rng, 2, "xyz")]) for _ in range(count)
    )


@pytest.mark.parametrize("block_tokens", [300, 2**20])
def test_scores_match_reference_regardless_of_block_size(spark, block_tokens):
    rng = random.Random(11)
    training = [
        generate_phrases(rng, 20) for _ in range(80)
    ] + samples.EDGE_CASE_TEXTS * 2
    rows = list(
        enumerate(
            [
                *training[40:],
                *(generate_phrases(rng, 30) for _ in range(99)),
                "unseen words",
            ]
        )
    )
    rows += [rows[0], (None, "red of the sky"), (None, generate_phrases(rng, 20_000))]
    reference = ReferenceTree(training)
    assert {len(context) for context in reference.kept} >= {1, 3} and (
        "of",
        "the",
    ) not in reference.kept

    model = fit_suffix_tree(
        samples.documents(spark, training), block_tokens=block_tokens
    )
    assert model.tree.kept.sum() + model.branches.count() == len(reference.kept)
    docs = samples.with_colliding_columns(
        make_df(spark, rows, "doc_id long, text string"), "score"
    )
    scored = score_texts(docs, model, block_tokens=block_tokens // 3).collect()
    assert_same_rows(scored, [(doc_id, *reference.row(text)) for doc_id, text in rows])


@pytest.mark.parametrize("block_tokens", [2**14, 2**20])
def test_retains_rare_context_regardless_of_corpus_size(spark, block_tokens):
    rare_phrases = ["red of the apple", "blue of the sky"]
    training = (
        ["one of the many " * 100] * 250 + rare_phrases * 5 + ["green of the leaf"] * 4
    )
    reference = ReferenceTree(training)
    assert ("red", "of", "the") in reference.kept and (
        "green",
        "of",
        "the",
    ) not in reference.kept
    assert reference.totals["red", "of", "the"] < reference.totals[()] / 20_000

    model = fit_suffix_tree(
        samples.documents(spark, training), block_tokens=block_tokens
    )
    texts = [*rare_phrases, "red of the sky", "green of the leaf", training[0]]
    scored = score_texts(samples.documents(spark, texts), model).collect()
    assert_same_rows(
        scored, [(doc_id, *reference.row(text)) for doc_id, text in enumerate(texts)]
    )


def test_saved_model_matches_reference_after_task_retries(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    texts = {
        f"doc-{seed}": generate_phrases(random.Random(seed), 30) for seed in range(30)
    }
    docs = make_df(spark, texts.items(), "name string, text string")
    flaky_docs = docs.mapInArrow(fail_first_attempt, docs.schema)
    fit_suffix_tree(flaky_docs).save(str(tmp_path))
    scored = score_texts(
        flaky_docs, SuffixTreeModel.load(spark, str(tmp_path)), doc_id="name"
    )
    reference = ReferenceTree(texts.values())
    assert_same_rows(
        scored.collect(), [(name, *reference.row(text)) for name, text in texts.items()]
    )


@pytest.mark.parametrize("shards", [1, 255, 256, 70_000])
def test_encoded_token_size_is_independent_of_shard_count(shards):
    tokens = tokenize(
        pa.array([generate_phrases(random.Random(seed), 50) for seed in range(20)])
    )
    ngrams = tokens.grams(3)
    common_symbols = tokens.vocabulary[:12]
    symbols = tokens.vocabulary[ngrams]
    messages, order = encode_gram_messages(
        common_symbols, shards, tokens.vocabulary, ngrams, symbols[1]
    )
    assert np.array_equal(
        decode_gram_messages(messages, common_symbols, 3), symbols[:, order]
    )
    payload_bytes = sum(
        len(blob) for name in ("grams", "rare") for blob in messages[name].to_pylist()
    )
    assert payload_bytes == 2 * ngrams.size + 8 * np.count_nonzero(
        ngrams >= len(common_symbols)
    )


def test_materialized_tables_avoid_one_row_per_context_or_count(spark, monkeypatch):
    row_counts = []

    def spy_materialize(df, until):
        table = materialize(df, until)
        row_counts.append(table.count())
        return table

    def spy_materialize_in_buckets(df, until, buckets):
        table = materialize_in_buckets(df, until, buckets)
        row_counts.append(table.count())
        return table

    texts = [" ".join(f"word{i}" for i in range(300))] * 6
    docs = samples.documents(spark, texts)
    reference = ReferenceTree(texts)
    monkeypatch.setattr("grandstand.llm.steps.materialize", spy_materialize)
    monkeypatch.setattr(
        "grandstand.llm.steps.materialize_in_buckets", spy_materialize_in_buckets
    )
    model = fit_suffix_tree(docs)
    scored = score_texts(docs, model).collect()
    assert_same_rows(
        scored, [(doc_id, *reference.row(text)) for doc_id, text in enumerate(texts)]
    )
    assert model.branches.count() == len(reference.kept) > 300
    assert sorted(row["count"] for row in model.counts.collect()) == [6] * 301
    assert max(row_counts) <= 3 * len(texts)


def test_only_messages_and_replicas_are_shuffled(spark, written_plans):
    texts = [generate_phrases(random.Random(seed), 20) for seed in range(9)] + [
        None,
        "",
        " ",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, "red of the sky"), (None, None)]
    docs = make_df(spark, rows, "doc_id long, text string")
    scored = score_texts(docs, fit_suffix_tree(docs, block_tokens=400)).collect()
    reference = ReferenceTree([text for _, text in rows])
    assert_same_rows(scored, [(doc_id, *reference.row(text)) for doc_id, text in rows])

    exchange_inputs = re.findall(r"\) Exchange\nInput .*", "".join(written_plans))
    non_replica_inputs = "".join(
        line for line in exchange_inputs if "replica#" not in line
    )
    shuffled_cols = set(re.findall(r"(\w+)#", non_replica_inputs))
    assert {"grams", "chances"} <= shuffled_cols
    assert not shuffled_cols & {"known", "contexts", "entries", "layout"}


def test_cogroup_gives_each_request_its_full_shard_and_replicates_hot_shards(spark):
    def report_group_sizes(batch, shard_rows):
        sizes = {
            "together": [len(batch)] * len(batch),
            "held": [len(shard_rows)] * len(batch),
        }
        return pa.table({"block": batch["block"], "shard": batch["shard"], **sizes})

    rows = [(block, 0, 1) for block in range(80)] + [(0, 1, 1), (0, 3, 1)]
    requests = make_df(spark, rows, "block long, shard int, size long")
    shards_df = make_df(
        spark, [(0, "a"), (0, "b"), (1, "c"), (2, "d")], "shard int, value string"
    )
    table = materialize_in_buckets(shards_df, None, BucketSpec("shard", 4))
    schema = "block long, shard int, together long, held long"
    responses = cogroup_with_shards(
        requests, table, 10, report_group_sizes, schema
    ).collect()
    expected = [(block, shard, {0: 2, 1: 1, 3: 0}[shard]) for block, shard, _ in rows]
    assert_same_rows([(row.block, row.shard, row.held) for row in responses], expected)
    assert max(row.together for row in responses) <= 20
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_packed_branches_preserve_rare_symbols_and_large_counts():
    symbols = [[7, -8, 9], [-8, 2**62]]
    counts = [[1, 254, 255], [256, 2**40]]
    totals = list(map(sum, counts))
    branches = pa.table(
        {"context": [-1, 5], "total": totals, "symbols": symbols, "counts": counts}
    )
    common_symbols = np.array([9, 7])
    unpacked = [
        array.tolist()
        for array in unpack_branch_arrays(
            pack_branches_row(0, branches, common_symbols), common_symbols
        )
    ]
    assert unpacked == [[-1, 5], totals, [3, 2], sum(symbols, []), sum(counts, [])]


@pytest.mark.parametrize(
    "asked, held", [(0, 0), (0, 9), (9, 0), (300, 5000), (5000, 300)]
)
def test_lookup_distinguishes_hashes_with_same_leading_bits(asked, held):
    rng = np.random.default_rng(3)
    hashes = (rng.integers(-(2**63), 2**63 - 4, 2000)[:, None] + np.arange(4)).ravel()
    queries = rng.choice(hashes, asked)
    keys = rng.choice(hashes, held, replace=False)
    index_by_key = {key: i for i, key in enumerate(keys)}
    assert lookup_indices(queries, keys, -7).tolist() == [
        index_by_key.get(key, -7) for key in queries
    ]


def test_probabilities_sum_to_one_for_every_context():
    reference = ReferenceTree(
        [generate_phrases(random.Random(seed), 30) for seed in range(30)]
    )
    for context in [(), *reference.kept]:
        probs = [
            reference.chance(context, token)
            for token in [*reference.after[()], "unseen"]
        ]
        assert sum(probs) == pytest.approx(1)


def test_job_matches_sql_base_scores_and_improves_on_held_out_texts(spark, corpus_dir):
    result = jobs.text_likelihoods(spark, corpus_dir)
    samples.assert_matches_reference_sql(result, "base_scores", corpus_dir)
    gains = [row.score - row.base_score for row in result.filter("held_out").collect()]
    assert sum(gains) > 0 and sum(gain > 0 for gain in gains) > len(gains) / 2


def test_handles_empty_training_and_scoring_inputs(spark):
    docs = samples.documents(spark, ["two words"])
    model = fit_suffix_tree(docs.limit(0))
    assert_same_rows(score_texts(docs, model).collect(), [(0, 3, 0, 0.0, 0.0)])
    assert score_texts(docs.limit(0), model).collect() == []
