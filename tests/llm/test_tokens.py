"""Test that streaming Viterbi matches the SentencePiece encoder and that texts round-trip through decoding."""

import os
import struct
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.compare import get_query_plan
from tests.llm.corpus import (
    added,
    documents,
    create_numbered_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillwright.llm import queries, tokens, viterbi
from tillwright.llm.viterbi import StreamingViterbi
from tillwright.llm.viterbi_lanes import LANE_CHARACTERS, BatchedViterbi

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "\n\ttabs\r\n",
    "<s> </s> <unk> <0x41>",
    "naïve ﬁancé İ",
    "日本語のテキスト、𠮷野家 🙂",
    "\0 \x7f",
    " " * 75 + "x",
    "=" * 301,
    "a" * 1001,
    "ab" * 500,
    "3.14159 1,000,000",
    *(
        ("interesting" * 9)[:size]
        for size in range(LANE_CHARACTERS - 2, LANE_CHARACTERS + 2)
    ),
]

# Synthetic log probabilities, exactly representable in floating point so that rounding cannot affect ties.
UNIGRAM_SCORES = {
    "▁": -3.5,
    "a": -2,
    "b": -2.5,
    "aa": -3,
    "ab": -4.5,
    "ba": -3.25,
    "aab": -5,
    "▁ab": -4,
    "abab": -6,
}


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_MODEL)
    )


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a minimal SentencePiece model protobuf containing `<unk>` followed by the given pieces."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    return b"".join(
        encode_field(1, piece)
        for piece in [encode_field(1, b"<unk>") + b"\x18\x02", *pieces]
    )


def test_query_token_ids_match_sentencepiece(spark, medium_data, library):
    result_df = queries.document_tokens(spark, medium_data)
    assert get_query_plan(result_df).count("encode(") == 1
    texts = dict(read_parquet_rows(medium_data, "documents", "doc_id", "text"))
    rows = result_df.toArrow().to_pylist()
    assert {row["doc_id"]: row["ids"] for row in rows} == {
        doc_id: library.encode(text) for doc_id, text in texts.items()
    }
    assert all(row["lossless"] and row["n_tokens"] == len(row["ids"]) for row in rows)


def test_edge_case_and_long_texts_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 400_000), "x" * 200_000]
    model = tokens.load_model(spark)
    encoded_df = tokens.with_tokens(
        with_conflicting_columns(create_numbered_documents(spark, texts)), model
    )
    assert added(encoded_df, "tokens") == [
        {"ids": library.encode(text), "lossless": True} for text in texts
    ]
    assert (
        added(
            encoded_df.withColumn("back", tokens.decode(model, F.col("tokens.ids"))),
            "back",
        )
        == texts
    )


def test_nulls_duplicates_whitespace_marker_and_empty_input(spark, library):
    model = tokens.load_model(spark)
    docs = documents(spark, [(1, None), (2, "a▁b"), (3, "hi"), (3, "hi"), (None, "hi")])
    assert added(tokens.with_tokens(docs, model), "tokens") == [
        {"ids": None, "lossless": True},
        {"ids": library.encode("a b"), "lossless": False},
        *[{"ids": library.encode("hi"), "lossless": True}] * 3,
    ]
    assert (
        added(tokens.with_tokens(create_numbered_documents(spark, []), model), "tokens")
        == []
    )


def test_decode_handles_null_special_and_invalid_ids(spark, library):
    hello_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xE6>")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, 10**10],
        [lead_byte_id],
    ]
    ids_df = spark.createDataFrame(enumerate(id_lists), "doc_id long, ids array<long>")
    decoded_df = ids_df.withColumn(
        "text", tokens.decode(tokens.load_model(spark), F.col("ids"))
    )
    assert added(decoded_df, "text") == [None, "", "hello", "hello ⁇  ⁇ ", "\ufffd"]


def test_unigram_token_ids_match_sentencepiece(spark, tmp_path):
    (model_path := tmp_path / "small.model").write_bytes(
        build_unigram_model(UNIGRAM_SCORES)
    )
    texts = [
        "",
        "??",
        "? a??b ?",
        "a" * 41,
        *(generate_text(seed, 30, "a b ab ?") for seed in range(40)),
    ]
    encoded_df = tokens.with_tokens(
        create_numbered_documents(spark, texts),
        tokens.load_model(spark, str(model_path)),
    )
    assert [
        row["ids"] for row in added(encoded_df, "tokens")
    ] == SentencePieceProcessor(str(model_path)).encode(texts)


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=5), st.integers(-9, -1), max_size=15
    ),
    st.text("abc"),
)
def test_streaming_viterbi_finds_optimal_segmentation(scores, text):
    segmenter = StreamingViterbi(scores, merge_ranks=False)
    piece_scores = dict.fromkeys("abc", segmenter.unknown_score) | scores

    @cache
    def compute_best_score(suffix: str) -> float:
        return max(
            (
                score + compute_best_score(suffix[len(piece) :])
                for piece, score in piece_scores.items()
                if suffix.startswith(piece)
            ),
            default=0,
        )

    pieces = list(segmenter.segment(text))
    assert "".join(pieces) == text and sum(
        map(piece_scores.get, pieces)
    ) == compute_best_score(text)


def test_streaming_viterbi_emits_pieces_with_bounded_lookahead():
    text = generate_text(3, 5000, "a b ab").replace(" ", "")
    consumed_chars = []
    num_emitted_chars = 0
    for piece in StreamingViterbi(UNIGRAM_SCORES, merge_ranks=False).segment(
        consumed_chars.append(char) or char for char in text
    ):
        num_emitted_chars += len(piece)
        assert len(consumed_chars) - num_emitted_chars < 60
    assert num_emitted_chars == len(text)


def test_text_without_spaces_matches_sentencepiece_despite_pair_cache_eviction(
    library, monkeypatch
):
    monkeypatch.setattr(viterbi, "_REMEMBERED_PAIRS", 50)
    normal_piece_ids = range(library.piece_to_id("<0xFF>") + 1, len(library))
    segmenter = StreamingViterbi(
        {
            library.id_to_piece(piece_id): library.get_score(piece_id)
            for piece_id in normal_piece_ids
        },
        merge_ranks=True,
    )
    text = generate_text(4, 3000, "the in tion er al ing pro ment").replace(" ", "")
    assert list(segmenter.segment(library.normalize(text))) == library.encode(
        text, out_type=str
    )


def test_unigram_text_without_spaces_matches_sentencepiece():
    model = SentencePieceProcessor(model_proto=build_unigram_model(UNIGRAM_SCORES))
    text = generate_text(5, 2000, "a b ab aa").replace(" ", "")
    pieces = StreamingViterbi(UNIGRAM_SCORES, merge_ranks=False).segment(
        model.normalize(text)
    )
    assert list(pieces) == model.encode(text, out_type=str)


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-9, -1), max_size=25
    ),
    st.lists(st.text("abé", max_size=LANE_CHARACTERS), min_size=1),
    st.booleans(),
)
def test_batched_viterbi_matches_streaming_viterbi(scores, texts, merge_ranks):
    segmenter = StreamingViterbi({"abé": -5} | scores, merge_ranks)
    batched_segmenter = BatchedViterbi(segmenter)
    piece_ids, offsets = batched_segmenter.segment(pa.array(texts))
    actual = [
        [batched_segmenter.strings[piece_id] for piece_id in piece_ids[start:stop]]
        for start, stop in pairwise(offsets)
    ]
    assert actual == [list(segmenter.segment(text)) for text in texts]
