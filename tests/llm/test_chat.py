"""Round-trip tests for conversation formatting. All turns are synthetic."""

import hashlib
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, size

from grandstand.llm import jobs
from grandstand.llm.chat import (
    SAMPLE_BYTES,
    ChatTemplate,
    format_conversations,
    parse_turns,
)
from grandstand.llm.tables import read_corpus_table
from tests.comparing import (
    assert_same_rows,
    evaluate_column_function,
    get_physical_plan,
)
from tests.llm import samples
from tests.samples import make_df

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *ChatTemplate().controls,
    "\\",
    "<",
    "<|im_",
    "end|>",
    "[",
    "\n",
    "$1",
    "😀",
    "ok",
    " ",
]


def make_adversarial_text(rng):
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6)))


def reference_digests(rows):
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (t is None, t, r or "", x or "") for c, t, r, x in rows if c == conv_id
        )
        lines = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        lines_hash, loss_hash = (
            hashlib.sha256(t.encode()).hexdigest() for t in (lines, loss_text)
        )
        yield conv_id, len(turns), lines_hash, len(loss_text), loss_hash


def assert_round_trips(turns, **kwargs):
    expected = reference_digests(
        turns.select("conv_id", "turn", "role", "text").collect()
    )
    digests = jobs.conversation_digests(turns, **kwargs)
    samples.assert_no_python_udfs(get_physical_plan(digests))
    assert_same_rows([row[:5] for row in digests.collect()], expected)


def test_turns_are_sorted_merged_and_masked(spark):
    rows = [
        (1, 9, "assistant", "B</s>"),
        (1, 0, "user", "hi"),
        (1, 2, "assistant", "A"),
    ]
    formatted = format_conversations(make_df(spark, rows, SCHEMA))
    samples.assert_no_python_udfs(get_physical_plan(formatted))
    [row] = formatted.collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>hi<|im_end|>"
        "<|im_start|>assistant<|im_sep|>A<|im_next|>B<\\/s><|im_end|>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["A", "B<\\/s>"]
    assert row.n_messages == 2


def test_escaping_removes_control_tokens_and_is_reversible(spark):
    rng, template = random.Random(2), ChatTemplate()
    texts = [make_adversarial_text(rng) for _ in range(500)]
    escaped = evaluate_column_function(spark, template.escape, texts)
    assert not [
        text for text in escaped for token in template.controls if token in text
    ]
    assert evaluate_column_function(spark, template.unescape, escaped) == texts


def test_sample_conversations_round_trip(spark, corpus_dir):
    assert_round_trips(read_corpus_table(spark, corpus_dir, "conversations"))


def test_typical_conversations_require_one_shuffle(spark, corpus_dir):
    digests = jobs.conversation_digests(
        read_corpus_table(spark, corpus_dir, "conversations")
    )
    assert get_physical_plan(digests).count("hashpartitioning") == 1


@pytest.mark.parametrize("sample_bytes", [SAMPLE_BYTES, 900])
def test_nulls_ties_duplicates_and_adversarial_roles_round_trip(spark, sample_bytes):
    rng = random.Random(3)
    roles = ["user", "assistant", "assistant", None, "", "tool<|im_sep|>\n"]
    rows = [
        (
            rng.choice([None, *range(20)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            text,
        )
        for text in [
            *samples.EDGE_CASE_TEXTS,
            *(make_adversarial_text(rng) for _ in range(200)),
        ]
    ]
    turns = samples.with_colliding_columns(
        make_df(spark, rows + rows[:30], SCHEMA), "messages"
    )
    assert_round_trips(turns, sample_bytes=sample_bytes)


def test_long_conversation_round_trips_whole_or_split_into_samples(spark):
    rows = [
        (1, n, ["user", "assistant", "assistant"][n % 3], f"é{n} " * 5)
        for n in range(9000)
    ]
    turns = make_df(spark, rows, SCHEMA)
    assert_round_trips(turns)
    formatted = format_conversations(turns, sample_bytes=400_000)
    parsed_turns = parse_turns(col("text"), continued_role=col("continued_role"))
    parts = sorted(formatted.select("sample", parsed_turns).collect())
    sizes = [len((role + text).encode()) + 64 for *_, role, text in rows]
    offsets = accumulate(sizes[:-1], initial=0)
    assert {n: len(part) for n, part in parts} == Counter(
        offset // 400_000 for offset in offsets
    )
    assert [tuple(turn) for _, part in parts for turn in part] == [
        row[2:] for row in rows
    ]


@pytest.mark.parametrize("sample_bytes", [50, 400])
def test_splitting_preserves_text_loss_mask_and_counts(spark, sample_bytes):
    rng = random.Random(4)
    roles = (
        ["user"] * 2
        + ["assistant"] * 12
        + [None] * 6
        + ["tool<|im_sep|>"] * 6
        + ["user"]
    )
    rows = [
        (c, n, role, make_adversarial_text(rng))
        for c in (1, None)
        for n, role in enumerate(roles)
    ]
    turns = make_df(spark, rows, SCHEMA)
    split_rows = (
        format_conversations(turns, sample_bytes=sample_bytes)
        .orderBy("sample")
        .collect()
    )
    for unsplit in format_conversations(turns).collect():
        parts = [part for part in split_rows if part.conv_id == unsplit.conv_id]
        assert len(parts) > 3 and "".join(part.text for part in parts) == unsplit.text
        offsets = accumulate((len(part.text) for part in parts), initial=0)
        spans = [
            (offset + a, offset + b)
            for part, offset in zip(parts, offsets)
            for a, b in part.loss_spans
        ]
        assert spans == [tuple(span) for span in unsplit.loss_spans]
    digests = jobs.conversation_digests(turns, sample_bytes).collect()
    assert_same_rows(digests, jobs.conversation_digests(turns).collect())


def test_splits_conversation_of_duplicate_turns_with_null_keys(spark, no_broadcasts):
    rows = [(None, None, "user", "x" * 32)] * 3000 + [
        (n, 0, "user", "hi") for n in range(6000)
    ]
    formatted = format_conversations(make_df(spark, rows, SCHEMA), sample_bytes=10_000)
    sizes = formatted.select("cut", size(parse_turns(col("text")))).collect()
    assert Counter(map(tuple, sizes)) == {(True, 100): 30, (False, 1): 6000}


def test_empty_input_returns_no_rows(spark):
    assert jobs.conversation_digests(make_df(spark, [], SCHEMA)).collect() == []


@pytest.mark.parametrize("end", ["#", "<|im_sep|>", "<|im", "a<b", "<\\>"])
def test_rejects_template_that_cannot_round_trip(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)
