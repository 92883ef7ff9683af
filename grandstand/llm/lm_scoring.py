"""Score texts with a probabilistic suffix tree, using per-block lookups against model shards."""

from contextlib import ExitStack
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, octet_length, pmod, xxhash64

from grandstand.functions.columns import column
from grandstand.llm.batches import (
    Batches,
    to_binary_array,
    from_binary_array,
    to_list_array,
    parent_indices,
)
from grandstand.llm.columns import null_to_empty
from grandstand.llm.steps import choose_buckets, materialize_packed, materialize_step
from grandstand.llm.suffix_branches import (
    encode_gram_messages,
    decode_gram_messages,
    refinements,
)
from grandstand.llm.suffix_counts import (
    BLOCK_TOKENS,
    BYTES_PER_TOKEN,
    MESSAGE_SCHEMA,
    REPLY_SCHEMA,
    SuffixTreeModel,
    iter_token_blocks,
    encode_pair_messages,
    build_trunk_replies,
    cogroup_with_shards,
)
from grandstand.llm.suffix_packing import pack, unpack
from grandstand.llm.suffix_tree import SuffixTree
from grandstand.sources.workspace import BucketSpec

# Requests are larger than their source texts, so only one step's requests are on disk at a time.
# Each step rereads the model, so the step count is capped and larger corpora use larger steps.
_MAX_STEPS = 8
_MIN_BLOCKS_PER_STEP = 6


def score_texts(
    docs: DataFrame,
    model: SuffixTreeModel,
    doc_id: str = "doc_id",
    text: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return each text's ID, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Tokens are the words plus an end-of-text token, so a null or empty text has one token.
    ``n_known`` counts the tokens seen in training. ``score`` is the log10 probability of the whole
    text, with each token conditioned on its longest retained context; ``base_score`` uses only the
    root (unigram) distribution. Duplicate rows and null IDs are scored normally, and other columns
    are ignored. A model trained on an empty corpus scores every text as 0.
    ``docs`` is read several times and must be deterministic.
    """
    texts = docs.select(column(doc_id).alias("id"), null_to_empty(text).alias("text"))
    total_bytes = texts.select(F.sum(octet_length("text"))).first()[0] or 0
    n_blocks = total_bytes // (block_tokens * BYTES_PER_TOKEN)
    n_steps = min(_MAX_STEPS, n_blocks // _MIN_BLOCKS_PER_STEP + 1)
    block_buckets = choose_buckets(docs.sparkSession, "block", n_blocks // n_steps + 1)
    step_id = pmod(xxhash64("id", "text"), n_steps)
    step_dfs = (texts.filter(step_id == step) for step in range(n_steps))
    scores = [
        _score_step(model, block_tokens, step_df, block_buckets) for step_df in step_dfs
    ]
    return reduce(DataFrame.union, scores).withColumnRenamed("id", doc_id)


def _score_step(
    model: SuffixTreeModel,
    block_tokens: int,
    texts: DataFrame,
    block_buckets: BucketSpec,
) -> DataFrame:
    tree = model.tree
    common = model.common
    id_type = dict(texts.dtypes)["id"]
    build_requests = partial(_build_requests, tree, common, model.shards, block_tokens)
    metadata_schema = f"ids array<{id_type}>, layout binary"
    schema = (
        f"block long, {MESSAGE_SCHEMA}, grams binary, rare binary, {metadata_schema}"
    )

    def build_replies(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
        return _answer_requests(tree, common, shard_requests, shard)

    with ExitStack() as step_stack:
        # Materialize so that replies match their blocks even if a task retry splits them differently.
        messages = materialize_packed(
            texts.mapInArrow(build_requests, schema), step_stack, block_buckets
        )
        requests = messages.filter(isnotnull("shard")).drop("ids", "layout")
        blocks = messages.filter(isnull("shard")).select("block", "ids", "layout")
        replies = cogroup_with_shards(
            requests,
            model.packed,
            block_tokens,
            build_replies,
            f"{REPLY_SCHEMA}, refinements binary",
        )
        scores = (
            blocks.groupBy("block")
            .cogroup(replies.groupBy("block"))
            .applyInArrow(
                lambda block, replies: _aggregate_scores(tree, block, replies),
                f"id {id_type}, n_tokens long, n_known long, base_score double, score double",
            )
        )
        return materialize_step(scores)


def _build_requests(
    tree: SuffixTree,
    common: np.ndarray,
    shards: int,
    block_tokens: int,
    batches: Batches,
) -> Batches:
    """Yield each block's trunk and branch requests, plus a metadata row with its IDs and layout."""
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, (block, tokens) in enumerate(
        iter_token_blocks(batches, block_tokens), first_block_id
    ):
        grams = tokens.grams(tree.max_depth)
        states, branches = tree.walk(tokens.vocabulary, grams)
        trunk_requests, pair_indices = encode_pair_messages(
            tree, shards, tokens.vocabulary, tokens.codes, states
        )
        branch_requests, order = encode_gram_messages(
            common, shards, tokens.vocabulary, grams, branches
        )
        layout = pack(
            np.array(
                [parent_indices(tokens.lengths)[order], pair_indices[order]], np.int32
            )
        )
        metadata = pa.table(
            {"ids": to_list_array(block["id"], [len(block)]), "layout": [layout]}
        )
        rows = pa.concat_tables(
            [trunk_requests, branch_requests, metadata], promote_options="default"
        )
        yield from rows.add_column(
            0, "block", pa.repeat(block_id, len(rows))
        ).to_batches()


def _answer_requests(
    tree: SuffixTree, common: np.ndarray, requests: pa.Table, shard: pa.Table
) -> pa.Table:
    """Build one shard's replies to its trunk and branch requests."""
    trunk_requests, branch_requests = (
        requests.filter(requests[name].is_valid()) for name in ("nodes", "grams")
    )
    branch_refinements = refinements(
        shard,
        common,
        decode_gram_messages(branch_requests, common, tree.max_depth),
        tree.discount,
    )
    branch_replies = branch_requests.select(["block", "shard"]).append_column(
        "refinements",
        to_binary_array(branch_refinements.T, branch_requests["size"].to_numpy()),
    )
    trunk_replies = build_trunk_replies(tree, trunk_requests, shard)
    return pa.concat_tables([trunk_replies, branch_replies], promote_options="default")


def _aggregate_scores(tree: SuffixTree, block: pa.Table, replies: pa.Table) -> pa.Table:
    sorted_replies = replies.sort_by("shard")
    occurrences = from_binary_array(sorted_replies["occurrences"], np.int64)
    text_indices, pair_indices = unpack(block["layout"], 2, np.int32).astype(np.intp)
    probs = from_binary_array(sorted_replies["chances"], np.float64)[pair_indices]
    branch_probs, backoff_weights = (
        from_binary_array(sorted_replies["refinements"], np.float64).reshape(-1, 2).T
    )
    probs[: len(branch_probs)] = (
        branch_probs + backoff_weights * probs[: len(branch_probs)]
    )
    base_scores = np.bincount(
        text_indices, np.log10(tree.base(occurrences))[pair_indices]
    )
    n_tokens = np.bincount(text_indices)
    oov_text_indices = text_indices[(occurrences == 0)[pair_indices]]
    return pa.table(
        {
            "id": block["ids"][0].values,
            "n_tokens": n_tokens,
            "n_known": n_tokens
            - np.bincount(oov_text_indices, minlength=len(base_scores)),
            "base_score": base_scores,
            "score": np.bincount(text_indices, np.log10(probs)),
        }
    )
