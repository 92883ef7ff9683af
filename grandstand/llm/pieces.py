"""SentencePiece encoding with unigram Viterbi search, and lossless decoding.

See Kudo, "Subword Regularization" (ACL 2018). Texts are not normalized, so decoding reproduces the
original text exactly.
"""

from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when
from sentencepiece import SentencePieceProcessor

from grandstand.functions.columns import column
from grandstand.llm.batches import (
    to_utf8_bytes,
    flatten_lists,
    to_list_array,
    map_slices,
    parent_indices,
    places,
    iter_slices,
    lengths_to_offsets,
    to_struct_array,
)
from grandstand.llm.columns import null_to_empty, packed, unpack_with_struct
from grandstand.llm.trie import DoubleArrayTrie, build_trie

SPACE_MARKER = "▁"

# A character encoded with byte fallback scores this much lower than the rarest piece.
_FALLBACK_PENALTY = 10.0
# This byte never occurs in valid UTF-8, so no piece can match across it.
_SEPARATOR_BYTE = b"\xff"
# The lattice uses about 200 bytes of memory per input byte.
_SEARCH_BYTES = 2**19


class PieceModel(NamedTuple):
    """A vocabulary with decoded bytes and a log score per piece ID, and a fallback ID per byte."""

    surfaces: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: DoubleArrayTrie
    stays_in_words: bool

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the best-scoring piece IDs for each text, segmenting each distinct word once."""
        delimited = texts.cast(pa.binary())
        if self.stays_in_words:
            delimited = pc.replace_substring(delimited, b" ", _SEPARATOR_BYTE + b" ")
            delimited = pc.replace_substring(delimited, b" " + _SEPARATOR_BYTE, b" ")
        words = pc.split_pattern(delimited, _SEPARATOR_BYTE)
        dict_encoded = words.flatten().dictionary_encode()
        segmentations = [
            self._viterbi(chunk)
            for chunk in iter_slices(dict_encoded.dictionary, _SEARCH_BYTES)
        ]
        ids, pieces_per_word = flatten_lists(
            pa.concat_arrays(segmentations).take(dict_encoded.indices)
        )
        return to_list_array(
            ids, np.add.reduceat(pieces_per_word, words.offsets.to_numpy()[:-1])
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece IDs to text."""
        flat_ids, lengths = flatten_lists(ids)
        surface_indices = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.scores)), flat_ids, len(self.scores)
        )
        joined = pc.binary_join(
            to_list_array(self.surfaces.take(surface_indices.astype(int)), lengths), b""
        )
        texts = [
            text.removeprefix(b" ").decode(errors="replace")
            for text in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _viterbi(self, words: pa.Array) -> pa.ListArray:
        """Run Viterbi vectorized over segments: step n relaxes the pieces starting at byte offset n.

        A segment ends at any boundary that no piece spans, so even a text without spaces has many.
        """
        data, lengths = to_utf8_bytes(
            pc.binary_join_element_wise(words, b"", _SEPARATOR_BYTE)
        )
        starts, ends, ids, scores = self._lattice(data)
        max_ends = np.zeros(len(data) + 1, np.intp)
        np.maximum.at(max_ends, starts + 1, ends)
        boundaries = np.flatnonzero(
            np.maximum.accumulate(max_ends) <= np.arange(len(max_ends))
        )
        offset_in_segment = places(np.diff(boundaries))
        steps = offset_in_segment[starts].astype(
            np.min_scalar_type(offset_in_segment.max())
        )
        order = np.argsort(steps, kind="stable")
        step_sizes = np.bincount(steps)
        starts = starts[order]
        ends = ends[order]
        ids = ids[order]
        scores = scores[order]

        best_scores = np.full(len(data), -np.inf)
        backpointers = np.zeros(len(data), np.intp)
        for low, high in zip(
            lengths_to_offsets(step_sizes).tolist(), np.cumsum(step_sizes).tolist()
        ):
            path_scores = scores[low:high] + (
                best_scores[starts[low:high]] if low else 0
            )
            (improved,) = (path_scores > best_scores[ends[low:high]]).nonzero()
            improved_ends = ends[low + improved]
            best_scores[improved_ends], backpointers[improved_ends] = (
                path_scores[improved],
                low + improved,
            )

        on_best_path = (offset_in_segment == 0) & np.isfinite(best_scores)
        positions = starts[backpointers[on_best_path]]
        while len(positions := positions[offset_in_segment[positions] > 0]):
            on_best_path[positions] = True
            positions = starts[backpointers[positions]]
        pieces_per_word = np.bincount(
            parent_indices(lengths)[on_best_path], minlength=len(words)
        )
        return to_list_array(
            ids[backpointers[on_best_path]].astype(np.int32), pieces_per_word
        )

    def _lattice(self, data: np.ndarray) -> list[np.ndarray]:
        """Return the start, end, ID and score of every matching piece and byte fallback."""
        edges = [
            (starts, starts + size, ids, self.scores[ids])
            for size, starts, ids in self.trie.matches(data)
        ]
        needs_fallback = data != _SEPARATOR_BYTE[0]
        needs_fallback[edges[0][0]] = False
        starts = np.flatnonzero(needs_fallback)
        # Apply the fallback penalty once per character, on its leading byte.
        fallback_scores = np.where(
            data[starts] >> 6 == 0b10, 0.0, self.scores.min() - _FALLBACK_PENALTY
        )
        edges.append((starts, starts + 1, self.byte_ids[data[starts]], fallback_scores))
        return [np.concatenate(arrays) for arrays in zip(*edges)]


def build_piece_model(pieces: Sequence[tuple[str, float | None]]) -> PieceModel:
    """Build a model from (piece, log score) pairs in ID order.

    A piece without a score never matches text. It is either a byte piece (``<0x00>`` to ``<0xFF>``,
    all of which are required) or a control piece that decodes to the empty string.
    """
    unscored_ids = {
        piece: piece_id
        for piece_id, (piece, score) in enumerate(pieces)
        if score is None
    }
    byte_ids = [unscored_ids.get(f"<0x{byte:02X}>") for byte in range(256)]
    if None in byte_ids:
        raise ValueError("the vocabulary lacks pieces for byte fallback")
    surfaces = [
        b"" if score is None else piece.replace(SPACE_MARKER, " ").encode()
        for piece, score in pieces
    ]
    surface_to_id = {
        surface: piece_id for piece_id, surface in enumerate(surfaces) if surface
    }
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])
    return PieceModel(
        surfaces=pa.array(
            [*surfaces, "\N{REPLACEMENT CHARACTER}".encode()], pa.binary()
        ),
        scores=np.array([score or 0.0 for _, score in pieces]),
        byte_ids=np.array(byte_ids),
        trie=build_trie(surface_to_id),
        stays_in_words=not any(
            b" " in surface.lstrip(b" ") for surface in surface_to_id
        ),
    )


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a SentencePiece model file, which must have byte fallback.

    Unigram models provide log probabilities. BPE models score pieces by integer merge rank
    instead, so their pieces are assigned Zipfian log probabilities in ID order.
    """
    processor = SentencePieceProcessor(model_file=str(path))
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    ids = range(processor.get_piece_size())
    scores = {
        i: processor.get_score(i)
        for i in ids
        if not any(check(i) for check in special_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        zipf_weights = 1 / np.arange(1, len(scores) + 1)
        scores = dict(zip(scores, np.log(zipf_weights / zipf_weights.sum()).tolist()))
    return build_piece_model([(processor.id_to_piece(i), scores.get(i)) for i in ids])


def encode_pieces(
    docs: DataFrame, model: PieceModel, text: str = "text", output: str = "piece_ids"
) -> DataFrame:
    """Add or replace ``output`` with the piece IDs that maximize the total log score.

    Each text is prefixed with one space marker, except null or empty texts, which produce no pieces.
    Characters that no piece covers, including a literal U+2581, use byte fallback. Control piece
    names are treated as ordinary text. Ties go to the path with the longer last piece. Each row is
    encoded independently, without truncation.
    """
    return docs.withColumn(
        output,
        map_slices(_add_leading_space(null_to_empty(text)), model.encode, "array<int>"),
    )


def decode_pieces(
    docs: DataFrame, model: PieceModel, ids: str = "piece_ids", output: str = "decoded"
) -> DataFrame:
    """Add or replace ``output`` with the decoded text, restoring spaces and joining byte pieces.

    A null list decodes to the empty string, and control pieces are skipped. Null or unknown IDs
    and invalid UTF-8 bytes decode to U+FFFD.
    """
    return docs.withColumn(output, map_slices(column(ids), model.decode, "string"))


def encode_and_verify(
    docs: DataFrame, model: PieceModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``piece_ids``, as in ``encode_pieces``, and a ``round_trip`` flag.

    The flag is true if the IDs decode to the original text, treating null as empty. Calling
    ``decode_pieces`` afterwards would allow the same check, but needs a second Python worker per task.
    """

    def encode_and_verify_batch(prefixed_texts: pa.Array) -> pa.Array:
        ids = model.encode(prefixed_texts)
        is_lossless = pc.equal(
            model.decode(ids), pc.utf8_slice_codeunits(prefixed_texts, 1)
        )
        return to_struct_array(piece_ids=ids, round_trip=is_lossless)

    result = map_slices(
        col("text"), encode_and_verify_batch, "piece_ids array<int>, round_trip boolean"
    )
    return unpack_with_struct(
        packed(docs, text=_add_leading_space(null_to_empty(text))), result
    )


def _add_leading_space(text: Column) -> Column:
    return when(text == "", text).otherwise(concat(lit(" "), text))
