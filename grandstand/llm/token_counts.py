"""Count tokens per document and attribute them to fields or sections by character offset.

Encoding sections separately would split tokens at section boundaries, so the counts would not sum
to what a model reads. Instead, each document is encoded once and its tokens are then allocated.
"""

import base64
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    length,
    lit,
    struct,
    transform,
    when,
    zip_with,
)
from tiktoken import Encoding

from grandstand.functions.columns import column, let, offsets, with_pushdown_barrier
from grandstand.llm.batches import (
    to_utf8_bytes,
    to_list_array,
    map_slices,
    parent_indices,
    places,
    lengths_to_offsets,
    to_struct_array,
)
from grandstand.llm.columns import (
    matches,
    null_to_empty,
    packed,
    span,
    unpack_with_struct,
)

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ALLOCATION_RULES = ("majority", "first", "last")

# The split pattern overflows the regex stack on a million consecutive whitespace characters.
_MAX_WHITESPACE_RUN = 2**19
_WHITESPACE_PATTERN = re.compile(r"\s+")

_RESULT_SCHEMA = """n_tokens long, n_crossing long, n_outside long,
    sections array<struct<name: string, start: long, end: long, n_tokens: long>>"""


def load_encoding(path: str | Path, pattern: str = SPLIT_PATTERN) -> Encoding:
    """Load a byte-level BPE encoding, without special tokens, from base64 tokens and ranks."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return Encoding(
        str(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def line_sections(text: str | Column) -> Column:
    """Return one section per line, newline included: ``title``, then ``table`` or ``prose``."""

    def classify_line(line: Column, index: Column) -> Column:
        name = (
            when(index == 0, "title")
            .when(line.contains(" | "), "table")
            .otherwise("prose")
        )
        return struct(name.alias("name"), length(line).alias("length"))

    return _build_consecutive_sections(
        transform(matches(null_to_empty(text), r"[^\n]++\n?|\n"), classify_line), gap=0
    )


def concat_fields_with_sections(
    *fields: str, separator: str = "\n\n"
) -> tuple[Column, Column]:
    """Return the concatenated fields and one section per field, treating nulls as empty."""
    texts = [null_to_empty(name) for name in fields]
    parts = [
        struct(lit(name).alias("name"), length(text).alias("length"))
        for name, text in zip(fields, texts)
    ]
    return concat_ws(separator, *texts), _build_consecutive_sections(
        array(*parts), gap=len(separator)
    )


def count_tokens(
    docs: DataFrame,
    encoding: Encoding,
    sections: str | Column,
    rule: str = "majority",
    text: str | Column = "text",
) -> DataFrame:
    """Add or replace ``n_tokens`` and ``sections``, with an ``n_tokens`` field in each section.

    ``sections`` is an array, in any order, of ``name``, ``start`` and ``end`` structs with offsets
    in code points. Each token is assigned to one overlapping section or counted in ``n_outside``.
    ``n_crossing`` counts tokens that overlap several sections; ``rule`` assigns them to the
    ``first`` listed, the ``last``, or the one with the ``majority`` of their characters, with ties
    going to the first. A token containing only some bytes of a character overlaps that character.

    Null text and null section arrays are treated as empty. Sections are clipped to the text, and
    those that are empty or have a null boundary get no tokens. Each row is encoded independently
    and in full; only whitespace runs of over half a million characters are encoded in chunks.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}")
    tokens = encoding.token_byte_values()
    byte_lengths = np.zeros(encoding.n_vocab, np.int64)
    byte_lengths[[encoding.encode_single_token(token) for token in tokens]] = list(
        map(len, tokens)
    )

    def count_batch(batch: pa.StructArray) -> pa.Array:
        texts, section_lists = batch.flatten()
        token_ids = [_encode(encoding, text) for text in texts.to_pylist()]
        n_tokens = np.array([len(ids) for ids in token_ids])
        token_spans = _character_spans(
            to_utf8_bytes(texts)[0], byte_lengths[np.concatenate(token_ids)]
        )

        n_sections, (names, *bounds) = (
            section_lists.value_lengths().to_numpy(),
            section_lists.flatten().flatten(),
        )
        lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        text_idx = parent_indices(n_sections)
        starts = bounds[0].fill_null(2**62).to_numpy().clip(0, lengths[text_idx])
        ends = bounds[1].fill_null(0).to_numpy().clip(0, lengths[text_idx])
        offset = lengths_to_offsets(lengths)[text_idx]
        assignments, n_overlaps = _assign_tokens_to_sections(
            *token_spans, starts + offset, ends + offset, rule
        )

        counts = np.bincount(assignments, minlength=len(names))
        section_stats = to_struct_array(
            name=names, start=bounds[0], end=bounds[1], n_tokens=counts
        )
        return to_struct_array(
            n_tokens=n_tokens,
            n_crossing=np.bincount(
                parent_indices(n_tokens)[n_overlaps > 1], minlength=len(batch)
            ),
            n_outside=np.bincount(
                parent_indices(n_tokens)[n_overlaps == 0], minlength=len(batch)
            ),
            sections=to_list_array(section_stats, n_sections),
        )

    def cast_section(section: Column) -> Column:
        start, end = (section[bound].cast("long") for bound in ("start", "end"))
        return span(start, end, name=section["name"].cast("string"))

    typed_sections = coalesce(transform(column(sections), cast_section), array())
    # Spark cannot plan a Python UDF whose argument contains nested lambdas, hence the barrier.
    packed_df = with_pushdown_barrier(
        packed(docs, text=null_to_empty(text), sections=typed_sections), "sections"
    )
    return unpack_with_struct(
        packed_df, map_slices(struct("text", "sections"), count_batch, _RESULT_SCHEMA)
    )


def _build_consecutive_sections(parts: Column, gap: int) -> Column:
    """Convert ``name`` and ``length`` structs to consecutive sections ``gap`` characters apart."""

    def to_sections(parts: Column) -> Column:
        starts = offsets(transform(parts, lambda part: part["length"] + gap))
        return zip_with(
            parts,
            starts,
            lambda part, pos: span(pos, pos + part["length"], name=part["name"]),
        )

    return let(parts, to_sections)


def _encode(encoding: Encoding, text: str) -> np.ndarray:
    runs = _WHITESPACE_PATTERN.finditer(text) if len(text) > _MAX_WHITESPACE_RUN else ()
    bounds = [
        0,
        *(pos for run in runs for pos in range(*run.span(), _MAX_WHITESPACE_RUN)[1:]),
        len(text),
    ]
    chunks = (text[start:end] for start, end in zip(bounds, bounds[1:]))
    return np.concatenate(
        [encoding.encode_to_numpy(chunk, disallowed_special=()) for chunk in chunks]
    )


def _character_spans(
    data: np.ndarray, byte_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the byte lengths of consecutive tokens in UTF-8 ``data`` to character spans."""
    char_count = np.cumsum(data >> 6 != 0b10)
    return (
        char_count[lengths_to_offsets(byte_lengths)] - 1,
        char_count[np.cumsum(byte_lengths) - 1],
    )


def _assign_tokens_to_sections(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the section of each matched token and the number of sections every token overlaps.

    This is an interval join: tokens are sorted, so two binary searches find each section's tokens.
    """
    first_token = np.searchsorted(token_ends, starts, "right")
    sizes = np.where(
        starts < ends, np.searchsorted(token_starts, ends) - first_token, 0
    )
    section = parent_indices(sizes)
    token = np.repeat(first_token, sizes) + places(sizes)
    n_overlaps = np.bincount(token, minlength=len(token_starts))
    is_crossing = n_overlaps[token] > 1
    unambiguous = section[~is_crossing]
    section = section[is_crossing]
    token = token[is_crossing]

    overlap = np.minimum(token_ends[token], ends[section])
    overlap -= np.maximum(token_starts[token], starts[section])
    order = np.lexsort(
        (
            section,
            {"majority": -overlap, "first": section, "last": -section}[rule],
            token,
        )
    )
    resolved = section[order][np.diff(token[order], prepend=-1) > 0]
    return np.concatenate([unambiguous, resolved]), n_overlaps
