"""Detect and redact secrets with regexes and character-level Markov models, in pure Spark SQL.

Regexes match secrets with known formats. A long token is also flagged if it is far more likely
under a Markov model of random strings than under a model of ordinary identifiers.
"""

import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_max,
    col,
    concat,
    concat_ws,
    elt,
    explode,
    flatten,
    greatest,
    initcap,
    inline,
    length,
    lit,
    lower,
    pmod,
    repeat,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from grandstand.functions.columns import column, let, offsets, exclusive_scan
from grandstand.llm.columns import (
    array_literal,
    matches,
    null_to_empty,
    span,
    substrings,
)


class Rule(NamedTuple):
    """A regex rule that flags matches whose ``group`` has at least ``min_length`` characters."""

    pattern: str
    group: int = 0
    min_length: int = 0


# Password and key assignments, cloud access key IDs, and long hexadecimal strings.
RULES = {
    "assign": Rule(
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    "access": Rule("AKIA[A-Z0-9]{14,}"),
    "hex": Rule("[0-9a-f]{16,}"),
}
RANDOM = "random"
KINDS = (*RULES, RANDOM)

_TOKEN = "[A-Za-z0-9+/_-]"
_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CLASSES)
_CODES = 128
# Characters used in separator lines and masked values.
_FILLERS = "-_+/xX0"

# Interpolation weight of the character-class model. It keeps the letter bigrams of an unseen
# language from being scored as random.
_CLASS_SHARE = 0.3


class MarkovModels(NamedTuple):
    """``log_ratios[128 * a + b]`` is log P(b after a | random) - log P(b after a | ordinary)."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of an ASCII token; positive if it looks random."""
        table = array_literal(self.log_ratios, "double")
        return aggregate(
            _transitions(token), lit(0.0), lambda acc, bigram: acc + table[bigram]
        )


def fit_markov_models(samples: DataFrame) -> MarkovModels:
    """Fit both first-order Markov models on ``sample`` strings labelled by ``is_random``.

    Duplicate rows are counted. Rows with a null are skipped, as are characters outside the token
    alphabet. If either label has no examples, all log ratios are zero and no token looks random.
    """
    transitions = flatten(transform(matches(col("sample"), f"{_TOKEN}+"), _transitions))
    labelled_df = samples.filter(col("is_random").isNotNull())
    transitions_df = labelled_df.select("is_random", explode(transitions).alias("step"))
    counts = np.zeros((2, _CODES, _CODES))
    # Safe to collect: at most one row per label and character bigram.
    for is_random, bigram, count in (
        transitions_df.groupBy("is_random", "step").count().collect()
    ):
        counts[int(is_random)][divmod(bigram, _CODES)] = count
    ratios = np.zeros((_CODES, _CODES))
    if counts[0].any() and counts[1].any():
        pairs = np.ix_(*[list(_ALPHABET.encode())] * 2)
        ratios[pairs] = np.log(
            _smooth_transitions(counts[1][pairs])
            / _smooth_transitions(counts[0][pairs])
        )
    return MarkovModels(tuple(ratios.round(6).ravel().tolist()))


def bootstrap_samples(
    docs: DataFrame, max_documents: int = 1000, seed: int = 0, text: str = "text"
) -> DataFrame:
    """Generate labelled samples from about ``max_documents`` texts of an unlabelled corpus.

    Ordinary samples are corpus words joined like identifiers and paths, plus runs of filler
    characters. Random samples are digests of those words in encodings commonly used for keys.
    """
    sample_modulus = max(1, -(-docs.count() // max_documents))
    texts_df = docs.select(column(text).alias("text"))
    sampled_df = texts_df.filter(
        pmod(xxhash64(lit(seed), "text"), lit(sample_modulus)) == 0
    )
    word_pairs = matches(col("text"), "(?<![A-Za-z])[A-Za-z]++ [A-Za-z]++")
    pair = col("pair")
    pair_hash = xxhash64(lit(seed), "pair")
    first, second = (substring_index(pair, " ", side) for side in (1, -1))
    digest = sha2(pair, 256)
    base64 = F.base64(unhex(digest))
    ordinary = [
        concat(first, second),
        concat(first, initcap(second)),
        concat(initcap(first), initcap(second)),
        upper(concat_ws("_", first, second)),
        concat_ws(
            "_", first, concat(second, pmod(F.hash(pair), lit(100)).cast("string"))
        ),
        concat_ws("-", first, pmod(F.hash(pair), lit(10_000)).cast("string"), second),
        *(concat_ws(separator, first, second) for separator in "_-/"),
        repeat(
            substring(lit(_FILLERS), pmod(F.hash(pair), lit(len(_FILLERS))) + 1, 1), 8
        ),
    ]
    random = [
        digest,
        base64,
        translate(base64, "+/", "-_"),
        translate(base64, "+/", ""),
        translate(upper(base64), "+/", ""),
        translate(lower(base64), "+/", ""),
    ]

    def pick_sample(variants: list[Column], is_random: bool) -> Column:
        sample = elt((pmod(pair_hash, lit(len(variants))) + 1).cast("int"), *variants)
        return struct(sample.alias("sample"), lit(is_random).alias("is_random"))

    pairs_df = sampled_df.select(explode(word_pairs).alias("pair")).distinct()
    return pairs_df.select(
        inline(array(pick_sample(ordinary, False), pick_sample(random, True)))
    )


def find_secrets(
    docs: DataFrame,
    models: MarkovModels,
    min_length: int = 16,
    min_log_ratio: float = 10.0,
    text: str = "text",
) -> DataFrame:
    """Add or replace ``secrets``: spans with a ``kind``, sorted by start, then ``KINDS`` order.

    Each rule yields its leftmost non-overlapping matches. A token of at least ``min_length``
    characters is flagged as ``random`` if its log-likelihood ratio reaches ``min_log_ratio``. Spans
    of different kinds can overlap. Each row is scanned whole and independently; a null text has no
    secrets.
    """
    text_col = null_to_empty(text)

    def apply_rule(kind: str, rule: Rule) -> Column:
        return _find_match_spans(
            text_col, kind, rule, lambda value: length(value) >= rule.min_length
        )

    token_rule = Rule(f"{_TOKEN}{{{min_length},}}={{0,2}}")
    random_spans = _find_match_spans(
        text_col,
        RANDOM,
        token_rule,
        lambda token: models.log_ratio(token) >= min_log_ratio,
    )
    spans = sort_array(
        concat(*(apply_rule(*item) for item in RULES.items()), random_spans)
    )
    secrets = transform(spans, lambda x: span(x["start"], x["end"], kind=x["kind"]))
    return docs.withColumn("secrets", secrets)


def redact(text: Column, secrets: Column, placeholder: str = "[SECRET]") -> Column:
    """Replace each run of overlapping secrets with one placeholder. Null text stays null."""

    def gap_before(secret: Column, prev_max_end: Column) -> Column:
        return when(
            secret["start"] >= prev_max_end, span(prev_max_end, secret["start"])
        )

    def replace_secrets(secrets: Column) -> Column:
        gaps = array_compact(
            zip_with(secrets, _preceding_max_ends(secrets), gap_before)
        )
        tail = span(array_max(secrets["end"]), length(text))
        redacted = array_join(substrings(text, concat(gaps, array(tail))), placeholder)
        return when(size(secrets) > 0, redacted).otherwise(text)

    return let(secrets, replace_secrets)


def _transitions(token: Column) -> Column:
    """Encode each pair of adjacent ASCII characters as a single integer."""

    def encode_bigrams(codes: Column) -> Column:
        next_codes = F.slice(codes, 2, size(codes))
        return transform(next_codes, lambda code, i: codes[i] * _CODES + code)

    return let(transform(split(token, ""), lambda char: F.ascii(char)), encode_bigrams)


def _smooth_transitions(counts: np.ndarray) -> np.ndarray:
    """Return character transition probabilities, interpolated with a character-class model."""
    membership = np.array(
        [[char in group for group in _CLASSES] for char in _ALPHABET], float
    )
    class_transitions = membership.T @ counts @ membership + 1
    class_transitions /= class_transitions.sum(axis=1, keepdims=True)
    class_probs = (
        membership @ class_transitions @ (membership / membership.sum(axis=0)).T
    )
    char_probs = (counts + class_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return _CLASS_SHARE * class_probs + (1 - _CLASS_SHARE) * char_probs


def _find_match_spans(
    text: Column, kind: str, rule: Rule, predicate: Callable[[Column], Column]
) -> Column:
    """Return spans of matches passing ``predicate``, using cumulative match and gap lengths."""

    def locate_matches(mask: Column) -> Column:
        def measure_segment(match: Column, gap: Column) -> Column:
            return struct(
                length(gap).alias("gap"), length(concat(gap, match)).alias("step")
            )

        def to_span(segment: Column, offset: Column) -> Column:
            order = lit(KINDS.index(kind)).alias("order")
            end = (offset + segment["step"]).alias("end")
            return struct(
                (offset + segment["gap"]).alias("start"),
                order,
                end,
                lit(kind).alias("kind"),
            )

        gaps = F.slice(split(text, rule.pattern), 1, size(mask))
        segments = zip_with(matches(text, rule.pattern), gaps, measure_segment)
        spans = let(
            segments,
            lambda segments: zip_with(segments, offsets(segments["step"]), to_span),
        )
        accepted = F.filter(spans, lambda _, i: mask[i])
        return when(array_contains(mask, True), accepted).otherwise(array())

    return let(
        transform(matches(text, rule.pattern, rule.group), predicate), locate_matches
    )


def _preceding_max_ends(spans: Column) -> Column:
    """For each span in a sorted array, return the maximum end offset of the preceding spans."""
    return exclusive_scan(spans["end"], lambda acc, end: greatest(acc, end))
