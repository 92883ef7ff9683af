"""Test secret detection rules against Python regexes, and the Markov models on held-out strings.

All keys and passwords in this module are synthetic test data.
"""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import col

from grandstand.llm import jobs
from grandstand.llm.secret_scan import (
    bootstrap_samples,
    find_secrets,
    fit_markov_models,
    redact,
)
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm import samples
from tests.samples import make_df

ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 12),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]
IDENTIFIERS = """getUserAccountSettings MAX_CONNECTION_RETRIES internationalization
    AbstractSingletonProxyFactoryBean usr/local/share/applications spring-season-2026-results
    parse_json_lines_v2 Donaudampfschifffahrt XMLHttpRequestUpload ------------------------
    application/octet-stream report_final_2026_03""".split()


def reference_spans(text):
    matches = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


@pytest.fixture(scope="module")
def models(corpus):
    return fit_markov_models(bootstrap_samples(corpus))


def scan_texts(spark, models, texts):
    docs = samples.with_colliding_columns(samples.documents(spark, texts), "secrets")
    scanned_df = find_secrets(docs, models).withColumn(
        "clean", redact(col("text"), col("secrets"))
    )
    return sorted(scanned_df.collect())


def test_rule_spans_match_python_regex_code_point_offsets(spark, models):
    rng = random.Random(5)
    parts = [
        "ToKen",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "ABCDEFG",
        "😀",
        "\n",
        "abc123de",
    ]
    texts = ["".join(rng.choices(parts + parts[-1:] * 3, k=40)) for _ in range(400)]
    texts += [
        *samples.EDGE_CASE_TEXTS,
        "token=secret=:0123456789abc",
        "é 0123456789abcdef" * 30_000,
    ]
    rows = scan_texts(spark, models, texts + texts[:5])
    samples.assert_colliding_columns_preserved(rows)
    for row in rows:
        assert [tuple(s) for s in row.secrets if s.kind != "random"] == reference_spans(
            row.text
        )
    assert {"assign", "access", "hex"} <= {s.kind for row in rows for s in row.secrets}


def test_job_reports_rule_matches_without_false_positives(spark, corpus, corpus_dir):
    expected = []
    for row in corpus.collect():
        spans = reference_spans(row.text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        expected.append(
            (row.doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    result = jobs.document_secrets(spark, corpus_dir)
    samples.assert_no_python_udfs(get_physical_plan(result))
    rows = result.collect()
    assert_same_rows([row[:5] for row in rows], expected)
    for row in rows:
        # The only random strings in this corpus are the assigned keys, which are hexadecimal.
        spans = row.spans.split(",")
        assert {span.replace("random", "hex") for span in spans} <= set(spans)
    assert sum(row.n_random for row in rows) >= sum(row.n_assign for row in rows) > 0


def test_detects_random_strings_but_not_identifiers(spark, models):
    rng = random.Random(6)
    letters = string.ascii_letters
    digits = string.digits
    alphabets = [
        letters + digits,
        letters + digits + "+/",
        letters.upper() + digits * 2,
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 44)))
        for _ in range(300)
    ]
    rows = scan_texts(
        spark, models, [f"see {token} here" for token in keys + IDENTIFIERS]
    )
    assert sum(row.clean == "see [SECRET] here" for row in rows[:300]) >= 290
    assert not [row.text for row in rows[300:] if row.secrets]


def test_models_learn_from_training_labels(spark):
    training_rows = [
        ("zq" * 50, True),
        ("ab" * 50, False),
        (None, True),
        ("", False),
        ("zq", None),
    ]
    models = fit_markov_models(
        make_df(spark, training_rows, "sample string, is_random boolean")
    )
    assert [
        len(row.secrets)
        for row in scan_texts(spark, models, ["zq" * 10, "ab" * 7 + "xx"])
    ] == [1, 0]


def test_redact_merges_overlapping_secrets(spark, models):
    key = "0123456789abcdef"
    texts = [f'é token = "{key}" and {key}', f"AKIA{'Z' * 14}{key} x", "nothing", None]
    expected = ['é [SECRET]" and [SECRET]', "[SECRET] x", "nothing", None]
    assert [row.clean for row in scan_texts(spark, models, texts)] == expected


def test_only_rules_apply_without_training_samples(spark):
    models = fit_markov_models(bootstrap_samples(samples.documents(spark, [])))
    assert scan_texts(spark, models, []) == []
    [row] = scan_texts(spark, models, ["q8Zk2LwP0xVt7RmN4bYc " + "f" * 16])
    assert [secret.kind for secret in row.secrets] == ["hex"]
