"""Test the trie and Viterbi search against brute-force references, and check lossless round trips."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from grandstand.llm import jobs
from grandstand.llm.pieces import (
    build_piece_model,
    decode_pieces,
    encode_and_verify,
    encode_pieces,
    load_piece_model,
)
from grandstand.llm.trie import build_trie
from grandstand.llm.vocabularies import vocabulary_path
from tests.llm import samples
from tests.samples import make_df

BYTE_PIECES = [(f"<0x{byte:02X}>", None) for byte in range(256)]
BYTES_STRATEGY = st.lists(st.sampled_from([0, 1, 97, 254]), min_size=1, max_size=6).map(
    bytes
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model(vocabulary_path(jobs.PIECE_FILE))


def reference_viterbi(pieces, text):
    vocab = {
        p.replace("▁", " "): (s, [n])
        for n, (p, s) in enumerate(pieces)
        if s is not None
    }
    fallback_score = min(score for score, _ in vocab.values()) - 10
    best_paths = [(0.0, [])]
    for end in range(1, len(text) + 1):
        candidates = []
        for start in range(max(0, end - 16), end):
            substring = text[start:end]
            if substring in vocab or len(substring) == 1:
                score, ids = vocab.get(
                    substring, (fallback_score, list(substring.encode()))
                )
                candidates.append(
                    (best_paths[start][0] + score, best_paths[start][1] + ids)
                )
        best_paths.append(max(candidates, key=lambda candidate: candidate[0]))
    return best_paths[-1][1]


@given(st.lists(BYTES_STRATEGY, unique=True), st.lists(BYTES_STRATEGY).map(b"".join))
@settings(deadline=None)
def test_trie_finds_all_key_occurrences(keys, data):
    trie = build_trie({key: index for index, key in enumerate(keys)})
    matches = trie.matches(np.frombuffer(data + b"\xff", np.uint8))
    actual = {
        (pos, size, value)
        for size, starts, values in matches
        for pos, value in zip(starts, values)
    }
    positions = range(len(data))
    assert actual == {
        (pos, len(k), n)
        for n, k in enumerate(keys)
        for pos in positions
        if data.startswith(k, pos)
    }


@pytest.mark.parametrize("across_words", [[], [("a▁b", -1.0), ("é▁", -2.0)]])
def test_viterbi_matches_reference_including_ties(across_words):
    rng = random.Random(8)
    piece_texts = {
        rng.choice(["", "▁", "▁▁"]) + "".join(rng.choices("abé", k=n % 4))
        for n in range(60)
    }
    pieces = BYTE_PIECES + [
        (p, -float(rng.randint(1, 6))) for p in sorted(piece_texts - {"", "é"})
    ]
    pieces += across_words
    texts = [
        "".join(rng.choices("aabbé  ▁漢\n", k=rng.randint(0, 30))) for _ in range(500)
    ]
    encoded = build_piece_model(pieces).encode(pa.array(texts)).to_pylist()
    assert encoded == [reference_viterbi(pieces, text) for text in texts]


def test_edge_case_and_long_texts_round_trip(spark, model):
    texts = [
        *samples.EDGE_CASE_TEXTS,
        "a▁b ▁",
        "<s></s><unk><0x41>",
        " " * 999,
        "ab" * 40_000,
        "one",
        "one",
    ]
    long_text = samples.prose(random.Random(9), 300_000)
    texts += [long_text, long_text.replace(" ", "漢")]
    docs = samples.with_colliding_columns(
        samples.documents(spark, texts), "piece_ids", "decoded"
    )
    rows = sorted(decode_pieces(encode_pieces(docs, model), model).collect())
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert rows[0].piece_ids == rows[1].piece_ids == []
    assert min(min(row.piece_ids) for row in rows[2:]) > 2
    samples.assert_colliding_columns_preserved(rows)
    assert encode_pieces(docs.limit(0), model).collect() == []


def test_sentencepiece_decodes_job_output(spark, corpus, corpus_dir, model):
    processor = SentencePieceProcessor(model_file=str(vocabulary_path(jobs.PIECE_FILE)))
    rows = jobs.piece_round_trip(spark, corpus_dir).join(corpus, "doc_id").collect()
    assert len(rows) == corpus.count()
    assert all(
        row.round_trip and processor.decode(row.piece_ids) == row.text for row in rows
    )
    for row in rows:
        viterbi_score, library_score = (
            model.scores[ids].sum()
            for ids in (row.piece_ids, processor.encode(row.text))
        )
        assert viterbi_score >= library_score - 1e-6


def test_verification_flags_round_trip_mismatch(spark):
    valid_model = build_piece_model([*BYTE_PIECES, ("Two", -1.0)])
    faulty_model = valid_model._replace(
        surfaces=build_piece_model([*BYTE_PIECES, ("2", -1.0)]).surfaces
    )
    docs = samples.with_colliding_columns(
        samples.documents(spark, samples.EDGE_CASE_TEXTS), "round_trip"
    )
    rows = encode_and_verify(docs, faulty_model).collect()
    assert [row.text for row in rows if not row.round_trip] == ["Two words"]
    samples.assert_colliding_columns_preserved(rows)


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    id_lists = [None, [], [1, 3 + 65, 2], [3 + 0xFF], [None, -1, 10**6]]
    decoded_df = decode_pieces(
        make_df(spark, enumerate(id_lists), "n int, piece_ids array<int>"), model
    )
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        "",
        "",
        "A",
        "�",
        "�" * 3,
    ]


def test_rejects_vocabulary_without_byte_pieces():
    with pytest.raises(ValueError):
        build_piece_model([("a", -1.0)])
