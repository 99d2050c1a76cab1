from __future__ import annotations

import math
import os
import random
import struct
from itertools import pairwise, product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    make_documents_df,
    random_text,
)
from tidemill.llm import plans
from tidemill.llm.merges import MergeOrder
from tidemill.llm.pieces import StreamingViterbi, Vocabulary, decode_ids, encode_texts
from tidemill.operators.frames import create_summary_df


def build_synthetic_model(scores: dict[str, float], is_bpe: bool) -> bytes:
    """Serialize a synthetic BPE or unigram model with byte fallback in SentencePiece's protobuf format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(token: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, token.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *[encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)],
    ]
    pieces += [
        encode_piece(token.replace(" ", "▁"), score, 1)
        for token, score in scores.items()
    ]
    model_type = b"\x18\x02" if is_bpe else b"\x18\x01"
    byte_fallback = b"\x98\x02\x01"
    normalizer_spec = encode_field(1, b"identity") + b"\x20\x00"
    return (
        b"".join(pieces)
        + encode_field(2, model_type + byte_fallback)
        + encode_field(3, normalizer_spec)
    )


def reference_bpe_encode(text: str, ranks: dict[str, int]) -> list[str]:
    symbols = list(text)
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


def reference_viterbi_score(text: str, scores: dict[str, int]) -> float:
    best_scores = [0.0]
    for stop in range(1, len(text) + 1):
        starts = range(max(stop - 4, 0), stop)
        best_scores.append(
            max(
                best_scores[start] + scores.get(text[start:stop], -math.inf)
                for start in starts
            )
        )
    return best_scores[-1]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.integers(-9, -1)),
    st.lists(st.text("ab", max_size=60)),
)
def test_streaming_finds_optimal_segmentation_for_any_chunking(scores, chunks):
    scores = {"a": -5, "b": -5} | scores
    tokens = list(scores)
    viterbi = StreamingViterbi(
        Vocabulary(
            {token: (i, scores[token]) for i, token in enumerate(tokens)}, (), (), False
        )
    )
    for chunk in chunks:
        viterbi.feed(chunk)
    segmentation = [tokens[token_id] for token_id in viterbi.result()]
    assert "".join(segmentation) == "".join(chunks)
    assert sum(scores[token] for token in segmentation) == reference_viterbi_score(
        "".join(chunks), scores
    )


# Ranks may tie, a piece may rank before its parts or be unreachable by merges, and "c" is out of vocabulary.
MERGE_RANKS = st.dictionaries(
    st.text("aabbc", min_size=2, max_size=4), st.integers(0, 6), min_size=8, max_size=40
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(MERGE_RANKS, st.lists(st.text("abc", max_size=60)))
def test_streaming_matches_reference_bpe_for_any_chunking(ranks, chunks):
    ranks = {"a": 9, "b": 9} | ranks
    tokens, chunks = [*ranks, "c"], [*chunks, *ranks]
    pieces = {token: (i, -ranks[token]) for i, token in enumerate(ranks)}
    viterbi = StreamingViterbi(
        Vocabulary(pieces, (len(ranks),) * 256, (), False, by_merges=True)
    )
    for chunk in chunks:
        viterbi.feed(chunk)
    assert [tokens[token_id] for token_id in viterbi.result()] == reference_bpe_encode(
        "".join(chunks), ranks
    )


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(MERGE_RANKS)
def test_allowed_token_pairs_match_reference_bpe_under_cache_eviction(ranks):
    merge_order = MergeOrder(ranks, remembered_pairs=3)
    reachable_tokens = [
        token
        for token in [*"abc", *ranks]
        if reference_bpe_encode(token, ranks) == [token]
    ]
    for left, right in product(reachable_tokens, [*"abc", *ranks]):
        assert merge_order.allows(left, right) == (
            reference_bpe_encode(left + right, ranks) == [left, right]
        )


@pytest.mark.parametrize(
    "text",
    [
        "a" * 5_000,
        " " * 5_000,
        "=" * 5_000,
        random_text(random.Random(0), 900).replace(" ", ""),
    ],
)
def test_streaming_buffer_stays_bounded(text):
    viterbi = StreamingViterbi(plans.read_vocabulary())
    buffer_sizes = []
    for character in text:
        viterbi.feed(character)
        buffer_sizes.append(viterbi.held)
    assert max(buffer_sizes) <= 5 * 16 and viterbi.committed


@pytest.mark.parametrize("across_words", [False, True])
@pytest.mark.parametrize("by_merges", [False, True])
def test_bpe_and_unigram_ids_match_sentencepiece(
    spark, tmp_path, across_words, by_merges
):
    rng = random.Random(7)
    tokens = {
        "".join(rng.choices("abcdé ", k=rng.randint(2, 5))) for _ in range(400)
    } | set("abcdé ")
    tokens = sorted(
        token
        for token in tokens
        if len(set(token)) == len(token) and (across_words or " " not in token[1:])
    )
    (tmp_path / "model").write_bytes(
        build_synthetic_model(
            {token: -rng.uniform(2, 9) for token in tokens}, by_merges
        )
    )
    texts = ["".join(rng.choices("abcdé 雾", k=rng.randrange(90))) for _ in range(200)]
    encoded_df = encode_texts(
        make_documents_df(spark, enumerate(texts)), Vocabulary.read(tmp_path / "model")
    )
    expected = SentencePieceProcessor(model_file=str(tmp_path / "model")).encode(texts)
    assert collect_and_check_passthrough(encoded_df, "doc_id", "ids") == list(
        enumerate(expected)
    )


def test_texts_round_trip_and_ids_match_sentencepiece(spark):
    vocabulary = plans.read_vocabulary()
    rng = random.Random(8)
    sentence = (
        "The quick brown fox jumps over the lazy dog, and then it sleeps for a while."
    )
    texts = [
        *EDGE_CASE_TEXTS,
        " lead",
        "trail  ",
        "a▁b ▁",
        "<s></s><0x41><unk>",
        "\r\n\tﬁ é",
        "x" * 100_000,
    ]
    texts += [
        "".join(f"{char * length}end" for char in " -=*.\n" for length in range(70))
    ]
    texts += [
        "".join(map(chr, rng.sample(range(1, 0xD000), 3_000))),
        random_text(rng, 100_000),
        sentence,
        sentence,
    ]
    decoded_df = decode_ids(
        encode_texts(make_documents_df(spark, enumerate(texts)), vocabulary), vocabulary
    )
    _, ids, decoded = zip(
        *collect_and_check_passthrough(decoded_df, "doc_id", "ids", "decoded")
    )
    assert list(decoded) == texts and ids[:2] == (None, [])
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], plans.VOCABULARY_FILE))
    )
    assert reference_tokenizer.decode(list(ids[-4:])) == texts[-4:]
    for actual_ids, text in zip(ids, texts):
        assert (
            text is None
            or "▁" in text
            or actual_ids == reference_tokenizer.encode(text)
        )
    assert (
        collect_and_check_passthrough(
            encode_texts(make_documents_df(spark, []), vocabulary), "ids"
        )
        == []
    )


def test_decoding_skips_control_and_invalid_ids_and_replaces_malformed_utf8(spark):
    vocabulary = plans.read_vocabulary()
    word_id = vocabulary.pieces[" the"][0]
    lead_byte_id = vocabulary.byte_ids[0xC3]
    df = create_summary_df(
        spark,
        [([1, word_id, None, -1, 10**6, word_id, 2],), ([lead_byte_id],), (None,)],
        "ids array<int>",
    )
    assert [row.decoded for row in decode_ids(df, vocabulary).collect()] == [
        "the the",
        "�",
        None,
    ]
