"""Encode text to SentencePiece token ids and decode it back.

The `sentencepiece` package loads the model and normalises the text, and `StreamingViterbi` selects the pieces.
All paths must converge between two characters that are never adjacent in any piece, so the text is split there. The
distinct spans, mostly words, are segmented in batches by `BatchedViterbi`. Long spans are streamed individually.
"""

import os
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillwright.llm.batches import (
    unflatten_bytes,
    slice_by_weight,
    flatten_bytes,
    chunk_texts,
)
from tillwright.llm.viterbi import StreamingViterbi
from tillwright.llm.viterbi_lanes import LANE_CHARACTERS, BatchedViterbi

DEFAULT_MODEL = "piece_bpe_32k.model"

# The model is broadcast to every worker. A model with 250,000 pieces takes about 5 MB.
MAX_MODEL_BYTES = 64 << 20

_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
_CHUNK_SIZE = 1 << 19
_LANE_BYTES_PER_BATCH = 1 << 18


def _concat_by_offsets(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, parts), pa.scalar(b"", parts.type)
    )


class _Codec:
    """Encoder and decoder for one model, holding its lookup tables and per-worker caches."""

    def __init__(self, model: bytes) -> None:
        self.model = model = SentencePieceProcessor(model_proto=model)
        self.ids = {}
        self.byte_ids = {}
        scores = {}
        decoded_pieces = []
        for token_id in range(len(model)):
            piece, packed_id = (
                model.id_to_piece(token_id),
                array("i", [token_id]).tobytes(),
            )
            if model.is_byte(token_id):
                decoded_pieces.append(bytes.fromhex(piece[3:5]))
                self.byte_ids[decoded_pieces[-1][0]] = packed_id
            elif model.is_unknown(token_id):
                decoded_pieces.append(_UNKNOWN_TEXT.encode())
                self.unknown = packed_id
            elif model.is_control(token_id) or model.is_unused(token_id):
                decoded_pieces.append(b"")
            else:
                decoded_pieces.append(piece.replace(_SPACE_MARK, " ").encode())
                self.ids[piece], scores[piece] = packed_id, model.get_score(token_id)
        self.spellings = pa.array(decoded_pieces, pa.large_binary())
        self.adds_space = model.normalize("a").startswith(_SPACE_MARK)
        self.neighbours = pa.array(
            {ord(a) << 21 | ord(b) for piece in scores for a, b in pairwise(piece)},
            pa.int64(),
        )
        # BPE scores are integer merge ranks, whereas unigram scores are log probabilities.
        self.viterbi = StreamingViterbi(
            scores, merge_ranks=all(score.is_integer() for score in scores.values())
        )
        self.lanes = BatchedViterbi(self.viterbi)
        self.lane_ids = pa.array(
            map(self._packed_ids, self.lanes.strings), pa.large_binary()
        )

    def _packed_ids(self, piece: str) -> bytes:
        if piece in self.ids:
            return self.ids[piece]
        return (
            b"".join(self.byte_ids[byte] for byte in piece.encode())
            if self.byte_ids
            else self.unknown
        )

    def _encode_alone(self, span: str) -> bytes:
        return b"".join(map(self._packed_ids, self.viterbi.segment(span)))

    def _encode_stretches(self, spans: pa.Array) -> pa.Array:
        """Return the packed token ids of each span. A character that occurs in no piece is always its own span."""
        lengths = pc.utf8_length(spans).to_numpy()
        is_batchable = (lengths > 1) & (lengths <= LANE_CHARACTERS)
        encoded = [
            pa.array(
                map(self._encode_alone, spans.filter(~is_batchable).to_pylist()),
                pa.large_binary(),
            )
        ]
        for chunk in chunk_texts(spans.filter(is_batchable), _LANE_BYTES_PER_BATCH):
            pieces, piece_offsets = self.lanes.segment(chunk)
            encoded.append(
                _concat_by_offsets(self.lane_ids.take(pieces), piece_offsets)
            )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_batchable, kind="stable"))
        )

    def _stretches(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split the texts at boundaries that no piece can cross. Return the spans and each text's offset into them."""
        data, offsets = flatten_bytes(pa.array(texts, pa.large_string()))
        joined_text = "".join(texts)
        is_char_start = data & 0xC0 != 0x80
        can_split = np.ones(len(joined_text), bool)
        for start in range(1, len(joined_text), _CHUNK_SIZE):
            code_points = np.frombuffer(
                joined_text[start - 1 : start + _CHUNK_SIZE].encode("utf-32-le"),
                np.uint32,
            )
            is_known_bigram = pc.is_in(
                code_points[:-1].astype(np.int64) << 21 | code_points[1:],
                self.neighbours,
            )
            can_split[start : start + _CHUNK_SIZE] = ~is_known_bigram.to_numpy(
                zero_copy_only=False
            )
        is_boundary = np.append(is_char_start, True)
        is_boundary[:-1][is_char_start] = can_split
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return unflatten_bytes(data, boundaries), np.searchsorted(boundaries, offsets)

    def encode(self, texts: pa.Array) -> pa.Array:
        spans, span_offsets = self._stretches(
            [self.model.normalize(text or "") for text in texts.to_pylist()]
        )
        spans = spans.dictionary_encode()
        encoded = self._encode_stretches(spans.dictionary.cast(pa.large_string()))
        data, offsets = flatten_bytes(encoded.take(spans.indices))
        ids = data.view(np.int32)
        offsets = offsets[span_offsets] // 4
        if not self.byte_ids:
            # Collapse consecutive unknown characters within a text into a single unknown id.
            is_unknown = ids == self.model.unk_id()
            repeated_unknowns = np.setdiff1d(
                np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
            )
            ids = np.delete(ids, repeated_unknowns)
            offsets = offsets - np.searchsorted(repeated_unknowns, offsets)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.spellings)), ids, self.model.unk_id()
        )
        end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        raw_texts = _concat_by_offsets(
            self.spellings.take(ids), np.append(0, end_offsets)
        ).to_pylist()
        texts = [
            text.removeprefix(b" " * self.adds_space).decode(errors="replace")
            for text in raw_texts
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _get_codec(model: Broadcast) -> _Codec:
    """Build the codec on first use and cache it in the worker's copy of the broadcast, for reuse by later tasks."""
    cache = model.value
    if "codec" not in cache:
        cache["codec"] = _Codec(cache["content"])
    return cache["codec"]


def load_model(spark: SparkSession, model_path: str | None = None) -> Broadcast:
    """Load and broadcast a unigram or BPE model. Defaults to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory.

    The file only needs to be readable on the driver. User-defined symbols are treated as ordinary pieces.
    """
    with open(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
    ) as file:
        content = file.read(MAX_MODEL_BYTES + 1)
    if len(content) > MAX_MODEL_BYTES:
        raise ValueError(f"{file.name} is too large to be a SentencePiece model.")
    return spark.sparkContext.broadcast({"content": content})


def _encode(model: Broadcast, text: Column) -> Column:
    @F.arrow_udf("ids array<int>, lossless boolean")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            chunk for batch in batches for chunk in chunk_texts(batch, _CHUNK_SIZE)
        ):
            ids = _get_codec(model).encode(texts)
            lossless = pc.equal(_get_codec(model).decode(ids), texts).fill_null(True)
            yield pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    return encode_udf(F.make_valid_utf8(text.cast("string")))


def with_tokens(docs: DataFrame, model: Broadcast) -> DataFrame:
    """Add `tokens`, a struct of the full text's token `ids` and `lossless`, which is true if the text round-trips.

    No BOS or EOS ids are added, and special token names are treated as ordinary text. Null text has null ids and empty
    text has an empty array; both are lossless. Encoding is lossy if the model's normalisation changes the text, if the
    text contains U+2581 (the model's space marker), or if it has unknown characters and the model has no byte fallback.
    Rows are encoded independently, including duplicates, without a shuffle.
    """
    return docs.withColumn("tokens", _encode(model, F.col("text")))


def decode(model: Broadcast, ids: Column) -> Column:
    """Decode an array of token ids to text. A null array decodes to null.

    Control ids are skipped, null and out-of-range ids decode to " ⁇ ", and invalid byte sequences become U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        chunks = slice_by_weight(
            id_lists.value_lengths().fill_null(0).to_numpy(), _CHUNK_SIZE
        )
        return pa.concat_arrays(
            [_get_codec(model).decode(id_lists[chunk]) for chunk in chunks]
        )

    return decode_udf(ids.cast("array<long>"))
