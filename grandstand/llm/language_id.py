"""Language identification with error-correcting output codes.

Each language gets a codeword, and one naive Bayes classifier over hashed character n-grams predicts
each bit. Decoding is loss-weighted, following Escalera, Pujol and Radeva, "On the Decoding Process
in Ternary Error-Correcting Output Codes" (TPAMI 2010): for each language, a bit is weighted by its
classifier's accuracy on that language's training texts.
"""

from collections.abc import Iterator
from itertools import product
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    create_map,
    greatest,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from grandstand.functions.columns import column
from grandstand.llm.batches import (
    Batches,
    to_list_array,
    map_slices,
    iter_slices,
    lengths_to_offsets,
    to_struct_array,
)
from grandstand.llm.columns import null_to_empty, packed, unpack_with_struct
from grandstand.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 16
# Zero-weight bucket for n-grams that would extend past the end of their text.
_NULL_BUCKET = 2**_BUCKET_BITS
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_SLICE_BYTES = 2**18

# Interpolation weight for smoothing each language's n-gram distribution towards the overall mean.
_SMOOTHING = 0.01
# Text length, in characters, at which margins shrink to half those of a long text.
_HALF_EVIDENCE = 5
# Inverse softmax temperature for decoding losses; a clean, long text scores about 0.99.
_SHARPNESS = 4.0


class LanguageModel(NamedTuple):
    """The ``codes`` and ``reliability`` per language and bit, and each bit's classifier weights."""

    languages: list[str]
    codes: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bit margins (near 1 or -1 if confident) and whether it has letters."""
        sums = np.zeros((len(self.weights), len(texts)))
        char_counts = np.zeros(len(texts))
        for ngrams, lengths in map(_hash_ngrams, _parts(texts)):
            char_counts += lengths - 1
            for bit_sums, weights in zip(sums, self.weights):
                bit_sums += np.add.reduceat(
                    weights.take(ngrams).sum(axis=0), lengths_to_offsets(lengths)
                )
        return (
            sums / (_MAX_NGRAM_ORDER * (char_counts + _HALF_EVIDENCE))
        ).T, char_counts > 0

    def scores(self, margins: np.ndarray) -> np.ndarray:
        """Score each language's codeword by weighted exponential loss; each row sums to 1."""
        pos_weights, neg_weights = (
            self.reliability * (self.codes == sign) for sign in (1, -1)
        )
        losses = (
            np.exp(-margins.clip(-20, 20)) @ pos_weights.T
            + np.exp(margins.clip(-20, 20)) @ neg_weights.T
        )
        raw_scores = np.exp(_SHARPNESS * (losses.min(axis=1, keepdims=True) - losses))
        return raw_scores / raw_scores.sum(axis=1, keepdims=True)


def build_codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Build one codeword of 1 and -1 values per language, well separated in Hamming distance.

    For up to six languages, use one bit per possible binary split. Otherwise, generate random
    balanced codes of ``10 log2 n`` bits and choose the one with the largest minimum distance.
    """
    if n_languages <= 6:
        splits = [(1, *rest) for rest in product((-1, 1), repeat=n_languages - 1)]
        return np.array(splits[:-1] or splits).T
    n_bits = ceil(10 * log2(n_languages))
    rng = np.random.default_rng(seed)
    balanced_code = np.tile(np.arange(n_languages) % 2 * 2 - 1, (n_bits, 1)).T
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def fit_language_model(
    labelled_docs: DataFrame,
    texts_per_language: int = 5000,
    seed: int = 0,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train on a seeded sample of up to roughly ``texts_per_language`` full texts per language.

    Rows with a null label or no letters are skipped, and texts are deduplicated. With no training
    data, the model predicts ``und`` for every text. More than ``MAX_LANGUAGES`` labels raise
    ``ValueError``; this limit keeps the model small enough to send to every task.
    """
    df = labelled_docs.select(
        column(lang).cast("string").alias("lang"), column(text).alias("text")
    )
    sample = materialize(
        _sample_per_language(
            df.filter(col("lang").isNotNull()), texts_per_language, seed
        )
    )
    partial_counts = sample.mapInArrow(
        _count_ngrams, "lang string, bucket long, count long"
    )
    bucket_counts = partial_counts.groupBy("lang", "bucket").agg(
        F.sum("count").alias("count")
    )
    profiles = bucket_counts.groupBy("lang").agg(
        collect_list(struct("bucket", "count")).alias("counts")
    )
    profiles = profiles.toArrow().sort_by("lang")
    languages = profiles["lang"].to_pylist() or [UNDETERMINED]
    counts = np.zeros((len(languages), _NULL_BUCKET))
    for row, profile in zip(counts, profiles["counts"]):
        row[profile.values.field("bucket")] = profile.values.field("count")

    codes = build_codewords(len(languages), seed)
    model = LanguageModel(
        languages, codes, np.ones(codes.shape), _fit_classifiers(counts, codes)
    )
    return model._replace(reliability=_estimate_reliability(model, sample))


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score_gap: float = 0.05,
    text: str = "text",
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns.

    A text is ambiguous if its top two scores differ by less than ``min_score_gap``; ties resolve
    to the first language in code point order. A text that is null or has no letters is labelled
    ``und``, scored 0 and flagged as ambiguous. Predictions use the full text and no other columns.
    """
    labels = pa.array([*model.languages, UNDETERMINED])
    is_trained = model.languages != [UNDETERMINED]

    def predict(texts: pa.Array) -> pa.Array:
        margins, has_letters = model.margins(texts)
        scores = model.scores(margins) * (has_letters & is_trained)[:, None]
        second_best, best = np.sort(np.pad(scores, [(0, 0), (0, 1)]))[:, -2:].T
        label_idx = np.where(has_letters, scores.argmax(axis=1), len(model.languages))
        return to_struct_array(
            lang_pred=labels.take(label_idx),
            score=best,
            ambiguous=best - second_best < min_score_gap,
        )

    schema = "lang_pred string, score double, ambiguous boolean"
    prediction = map_slices(col("text"), predict, schema, _SLICE_BYTES)
    return unpack_with_struct(packed(docs, text=null_to_empty(text)), prediction)


def _parts(texts: pa.Array) -> Iterator[list[str]]:
    """Yield successive chunks of the texts, one chunk per text at a time, to bound n-gram memory."""
    full_texts = texts.to_pylist()
    for start in range(0, max(map(len, full_texts)), _SLICE_BYTES):
        yield [text[start : start + _SLICE_BYTES] for text in full_texts]


def _hash_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets by order and position, and each text's normalized length.

    Texts are lowercased and padded with a space at both ends. Runs of non-letters become one space.
    """
    padded = [f" {text.lower()} " for text in texts]
    starts = lengths_to_offsets(np.array([len(text) for text in padded]))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    is_letter = np.char.isalpha(code_points.view("<U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts] = True
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_mask]
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)

    ngrams = np.empty((_MAX_NGRAM_ORDER, len(code_points)), np.intp)
    hashes = np.zeros_like(code_points)
    for order in range(_MAX_NGRAM_ORDER):
        hashes = (hashes + np.roll(code_points, -order)) * _GOLDEN_RATIO
        ngrams[order] = hashes >> (32 - _BUCKET_BITS)
    for end_offset in range(1, _MAX_NGRAM_ORDER):
        ngrams[end_offset:, np.cumsum(lengths) - np.minimum(end_offset, lengths)] = (
            _NULL_BUCKET
        )
    return ngrams, lengths


def _sample_per_language(
    df: DataFrame, texts_per_language: int, seed: int
) -> DataFrame:
    """Sample distinct texts containing letters, at a rate based on each language's text count."""
    text_hash = xxhash64(lit(seed), "text")
    has_letters = col("text").rlike(r"\p{L}")
    distinct_count = greatest(count_distinct(when(has_letters, text_hash)), lit(1))
    lang_counts = df.groupBy("lang").agg(distinct_count).take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} language labels")
    count_by_lang = create_map(
        *(lit(value) for row in lang_counts for value in row)
    ).cast("map<string,long>")
    sample_bucket = pmod(text_hash, count_by_lang[col("lang")])
    return df.filter((sample_bucket < texts_per_language) & has_letters).distinct()


def _count_ngrams(batches: Batches) -> Batches:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = batch["lang"].to_numpy(zero_copy_only=False)
        for label in set(labels):
            for texts in iter_slices(
                batch["text"].filter(labels == label), _SLICE_BYTES
            ):
                for ngrams, _ in map(_hash_ngrams, _parts(texts)):
                    counts = np.bincount(ngrams.ravel(), minlength=_NULL_BUCKET)[
                        :_NULL_BUCKET
                    ]
                    totals[label] = totals.get(label, 0) + counts
    for label, counts in totals.items():
        seen_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(label, len(seen_buckets)),
                "bucket": seen_buckets,
                "count": counts[seen_buckets],
            }
        )


def _fit_classifiers(counts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Fit each bit's log odds per bucket, scaled so the closest opposing languages score 1 and -1."""
    weights = np.zeros((codes.shape[1], _NULL_BUCKET + 1), np.float32)
    if len(counts) < 2:
        return weights
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    frequencies = counts[:, seen_buckets] / counts.sum(axis=1, keepdims=True)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING * frequencies.mean(axis=0)
    for bit, is_positive in enumerate(codes.T > 0):
        log_odds = np.log(
            smoothed[is_positive].mean(axis=0) / smoothed[~is_positive].mean(axis=0)
        )
        expected_log_odds = frequencies @ log_odds
        min_pos = expected_log_odds[is_positive].min()
        max_neg = expected_log_odds[~is_positive].max()
        weights[bit, seen_buckets] = (log_odds - (min_pos + max_neg) / 2) / max(
            (min_pos - max_neg) / 2, 0.05
        )
    return weights


def _estimate_reliability(model: LanguageModel, sample: DataFrame) -> np.ndarray:
    """Estimate each bit's accuracy for each language, normalized to sum to 1 per language."""

    def predict_bits(texts: pa.Array) -> pa.Array:
        bits = model.margins(texts)[0] > 0
        return to_list_array(pa.array(bits.ravel()), np.full(len(bits), bits.shape[1]))

    predicted_bits = posexplode(
        map_slices(col("text"), predict_bits, "array<boolean>", _SLICE_BYTES)
    )
    correct_counts = np.ones(model.codes.shape)
    outcomes = sample.select("lang", predicted_bits.alias("bit", "on")).groupBy(
        "lang", "bit", "on"
    )
    for lang, bit, is_positive, count in outcomes.count().collect():
        lang_idx = model.languages.index(lang)
        correct_counts[lang_idx, bit] += count * (
            is_positive == (model.codes[lang_idx, bit] > 0)
        )
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)
