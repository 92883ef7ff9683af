"""Test the allocation of tokens to sections against a brute-force, per-token reference."""

import random
from collections import Counter

import pytest

from grandstand.llm import jobs
from grandstand.llm.token_counts import (
    ALLOCATION_RULES,
    count_tokens,
    concat_fields_with_sections,
    line_sections,
    load_encoding,
)
from grandstand.llm.vocabularies import vocabulary_path
from tests.llm import samples
from tests.samples import make_df

SCHEMA = "text string, sections array<struct<name: string, start: int, end: int>>"


@pytest.fixture(scope="module")
def encoding():
    return load_encoding(vocabulary_path(jobs.RANK_FILE))


def reference_counts(encoding, text, sections, rule):
    byte_to_char = [pos for pos, char in enumerate(text) for _ in char.encode()]
    spans = [
        range(0) if None in (start, end) else range(start, end)
        for _, start, end, *_ in sections
    ]
    counts, n_crossing, offset = Counter(), 0, 0
    for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        positions, offset = set(
            byte_to_char[offset : offset + len(token)]
        ), offset + len(token)
        overlaps = {
            n: overlap
            for n, span in enumerate(spans)
            if (overlap := sum(pos in span for pos in positions))
        }
        key = {
            "majority": lambda n: -overlaps[n],
            "first": lambda n: n,
            "last": lambda n: -n,
        }[rule]
        counts[min(overlaps, key=key, default=None)] += 1
        n_crossing += len(overlaps) > 1
    return (
        counts.total(),
        n_crossing,
        counts[None],
        [counts[n] for n in range(len(sections))],
    )


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_sections_with_gaps_overlaps_and_nulls(spark, encoding, rule):
    rng = random.Random(10)
    offsets = [None, -3, 10**6, *range(40)]
    texts = [
        *samples.EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "understanding 漢字😀 international affairs",
    ] * 12
    rows = [
        (t, [("s", *rng.choices(offsets, k=2)) for _ in range(rng.randint(0, 6))])
        for t in texts
    ]
    rows += [("no sections", None), ("a null section", [None])]
    docs = samples.with_colliding_columns(make_df(spark, rows, SCHEMA), "n_tokens")
    results = count_tokens(docs, encoding, "sections", rule).collect()
    assert len(results) == len(rows) and any(row.n_crossing for row in results)
    samples.assert_colliding_columns_preserved(results)
    for row in results:
        actual = (
            row.n_tokens,
            row.n_crossing,
            row.n_outside,
            [s.n_tokens for s in row.sections],
        )
        assert actual == reference_counts(encoding, row.text or "", row.sections, rule)


@pytest.mark.parametrize(
    "rule, expected", [("majority", [1, 2, 0]), ("first", [2, 1, 0])]
)
def test_token_spanning_two_fields_is_counted_once(spark, encoding, rule, expected):
    docs = make_df(
        spark, [("the w", "orld turns", None)], "head string, body string, foot string"
    )
    text, sections = concat_fields_with_sections("head", "body", "foot", separator="")
    [row] = count_tokens(docs, encoding, sections, rule, text).collect()
    assert (row.n_tokens, row.n_crossing) == (3, 1)
    assert [section.n_tokens for section in row.sections] == expected


def test_line_sections_fully_cover_short_and_long_texts(spark, encoding):
    texts = ["Title\n\na | b\nlast", "a line\n" * 60_000, " " * 1_100_000 + "x", None]
    docs = samples.documents(spark, texts)
    short_doc, long_doc, padded_doc, null_doc = sorted(
        count_tokens(docs, encoding, line_sections("text")).collect()
    )
    lines = [
        (section.name, short_doc.text[section.start : section.end])
        for section in short_doc.sections
    ]
    assert lines == [
        ("title", "Title\n"),
        ("prose", "\n"),
        ("table", "a | b\n"),
        ("prose", "last"),
    ]
    assert Counter(section.n_tokens for section in long_doc.sections) == {3: 60_000}
    assert padded_doc.n_tokens == 1_100_000 and (
        null_doc.n_tokens,
        null_doc.sections,
    ) == (0, [])
    assert count_tokens(docs.limit(0), encoding, line_sections("text")).collect() == []


def test_job_allocates_every_token_to_a_section(spark, corpus, corpus_dir, encoding):
    rows = jobs.section_tokens(spark, corpus_dir).join(corpus, "doc_id").collect()
    assert len(rows) == corpus.count()
    for row in rows:
        n_allocated = row.title_tokens + row.prose_tokens + row.table_tokens
        assert row.n_tokens == n_allocated == len(encoding.encode_ordinary(row.text))
