"""Test SentencePiece encoding, decoding and token counts against the ``sentencepiece`` package."""

from __future__ import annotations

import random
import struct
from itertools import product
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from kerbside.llm.piece_codec import decode, encode, round_trip
from kerbside.llm.pieces import Vocabulary
from kerbside.llm.queries import PIECE_MODEL
from kerbside.llm.token_counts import count_tokens
from kerbside.sources.tables import literal_df
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    tokenizer_file,
)

# Piece type enum values in the SentencePiece model protobuf.
NORMAL, UNKNOWN, BYTE = 1, 2, 6


def bpe_model():
    return Path(tokenizer_file(PIECE_MODEL)).read_bytes()


def unigram_model():
    """Build a synthetic model with byte fallback. Scores are integers, so paths often tie."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, piece_type, score=0):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    rng = random.Random(4)
    ngrams = [
        "".join(chars) for size in (2, 3, 4) for chars in product("▁aené", repeat=size)
    ]
    piece_texts = [*"▁aen", *rng.sample(ngrams, 200)]
    pieces = [
        encode_piece("<unk>", UNKNOWN),
        *(encode_piece(f"<0x{byte:02X}>", BYTE) for byte in range(256)),
    ]
    pieces += [encode_piece(text, NORMAL, -rng.randint(2, 9)) for text in piece_texts]
    unigram_byte_fallback_spec = b"\x18\x01\x98\x02\x01"
    keep_whitespace_spec = b"\x20\x00"
    return (
        b"".join(pieces)
        + encode_field(2, unigram_byte_fallback_spec)
        + encode_field(3, keep_whitespace_spec)
    )


@pytest.fixture(scope="module", params=[bpe_model, unigram_model])
def model(request):
    model_proto = request.param()
    return Vocabulary(model_proto), SentencePieceProcessor(model_proto=model_proto)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    alphabets = ["a ", "aené ", " \n\t-=*#", "the quick 0123 брю 的是🙂\U000e0041"]
    random_texts = [
        "".join(rng.choices(alphabets[n % 4], k=n % 90)) for n in range(400)
    ]
    char_runs = [char * count for char in " -a" for count in (2, 15, 16, 17, 33, 700)]
    return [*EDGE_CASE_TEXTS, *random_texts, *char_runs, random_text(1, 1000)]


def test_encode_and_decode_match_sentencepiece(spark, model, texts):
    vocabulary, processor = model
    docs_df = make_documents_df(spark, enumerate(texts), clashing=True)
    actual = docs_df.withColumn("ids", encode("text", vocabulary))
    actual = actual.withColumn("decoded", decode("ids", vocabulary)).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert row.ids == processor.encode(row.text or ""), row.text
        assert (
            row.decoded
            == processor.decode(row.ids)
            == (row.text or "").replace("▁", " ")
        )
    support.assert_input_columns_preserved(actual)


def test_token_counts_match_sentencepiece_and_reference_viterbi(spark, model, texts):
    vocabulary, processor = model
    piece_ids = (i for i, length in enumerate(vocabulary.lengths) if length)
    scores = {processor.id_to_piece(i): vocabulary.scores[i] for i in piece_ids}

    def run_viterbi(text):
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            pieces = (
                (start, text[start:end]) for start in range(max(end - 16, 0), end)
            )
            candidates = [
                (best[pos][0] + scores[p], best[pos][1] + 1)
                for pos, p in pieces
                if p in scores
            ]
            if text[end - 1] not in scores:
                penalty = vocabulary.scores[vocabulary.unknown]
                byte_count = len(text[end - 1].encode())
                candidates.append((best[-1][0] + penalty, best[-1][1] + byte_count))
            best.append(max(candidates, key=lambda candidate: candidate[0]))
        return best[-1]

    docs_df = make_documents_df(spark, enumerate(texts), clashing=True)
    actual = docs_df.withColumn("counts", count_tokens("text", vocabulary)).collect()
    assert len(actual) == len(texts)
    for row in actual:
        score, token_count = run_viterbi(processor.normalize(row.text or ""))
        assert row.counts == (
            len(processor.encode(row.text or "")),
            token_count,
            pytest.approx(score),
        )
    support.assert_input_columns_preserved(actual)


def test_decode_handles_null_empty_and_invalid_ids(spark, model):
    vocabulary, processor = model
    truncated_utf8_ids = [int(vocabulary.byte_ids[byte]) for byte in "€".encode()[:2]]
    rows = [
        (0, None),
        (1, []),
        (2, truncated_utf8_ids),
        (3, [None]),
        (4, [-1]),
        (5, [10**6]),
    ]
    ids_df = literal_df(spark, {"n": "int", "ids": "array<int>"}, rows)
    actual = [text for (text,) in ids_df.select(decode("ids", vocabulary)).collect()]
    assert actual == [
        "",
        "",
        processor.decode(truncated_utf8_ids),
        *[processor.decode([processor.unk_id()])] * 3,
    ]


def test_handles_long_texts_and_batches_of_only_empty_texts(spark):
    vocabulary = Vocabulary(bpe_model())
    processor = SentencePieceProcessor(model_proto=bpe_model())
    for texts in ([random_text(2, 200_000), "", "short", "short"], [None, "", None]):
        result_columns = round_trip("text", vocabulary), count_tokens(
            "text", vocabulary
        )
        result_df = make_documents_df(spark, ((None, text) for text in texts)).select(
            "text", *result_columns
        )
        assert len(rows := result_df.collect()) == len(texts)
        for text, (ids, decoded), counts in rows:
            assert (ids, decoded) == (processor.encode(text or ""), text or "")
            assert counts.n_tokens == len(ids)
