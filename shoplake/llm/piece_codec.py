"""Encode texts to SentencePiece ids and decode them, in a single pass with no shuffle.

Each task splits its texts into words, segments each distinct word once with a batched Viterbi
search, and gathers the ids. Unigram models use the most probable segmentation. BPE models use the
segmentation produced by their merges, so the ids match those the language model was trained on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8, size

from shoplake.llm.arrays import (
    counts_to_bounds,
    chunked_udf,
    unpack_code_points,
    make_list_array,
    get_offsets,
    pack_bytes,
    make_struct_array,
    unpack_bytes,
)
from shoplake.llm.corpus import valid_utf8_text, text_or_empty
from shoplake.llm.viterbi import NO_PIECE, ViterbiSegmenter
from shoplake.llm.vocabulary import Vocabulary, load_vocabulary, normalize_model_input

CHUNK_BYTES = 1 << 20
CHUNK_IDS = 1 << 18


def encode(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `token_ids` for each row, without BOS or EOS tokens.

    The ids are decoded in the same pass, and `round_trip` indicates whether the result equals the
    text. It is false for invalid UTF-8 and for U+2581, which SentencePiece treats as a space.
    Null and empty texts produce no tokens, and long texts are never truncated. Rows are encoded
    independently, so document ids may be null or duplicated. Other columns are ignored. Empty input
    returns no rows.
    """
    return_type = "struct<ids: array<int>, decoded: binary>"
    encode_udf = chunked_udf(
        _Encoder(load_vocabulary(model_path)), return_type, CHUNK_BYTES
    )
    encoded = documents.select(
        "doc_id",
        "text",
        encode_udf(normalize_model_input(valid_utf8_text())).alias("code"),
    )
    return encoded.select(
        "doc_id",
        size("code.ids").cast("long").alias("n_tokens"),
        col("code.ids").alias("token_ids"),
        (col("code.decoded") == text_or_empty().cast("binary")).alias("round_trip"),
    )


def decode(token_ids: Column, model_path: str | None = None) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string.

    BOS and EOS tokens, null ids and out-of-vocabulary ids are skipped. Byte tokens that do not
    form valid UTF-8 decode to U+FFFD.
    """
    decode_udf = chunked_udf(_Decoder(load_vocabulary(model_path)), "binary", CHUNK_IDS)
    decoded = decode_udf(coalesce(token_ids, array()).cast("array<long>"))
    return make_valid_utf8(decoded.cast("string"))


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self._segmenter = ViterbiSegmenter(vocabulary)
        self._decoder = _Decoder(vocabulary)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = self._vocabulary.split(texts)
        ids_by_word = self._encode_words(words.distinct).take(words.sequence)
        ids = make_list_array(
            ids_by_word.values, get_offsets(ids_by_word)[words.text_bounds]
        )
        return make_struct_array(ids=ids, decoded=self._decoder(ids))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Emit one id per piece, falling back to one id per byte for unknown characters."""
        data, bounds = unpack_bytes(words)
        is_char_start = data & 0xC0 != 0x80
        piece_ids = self._segmenter.segment(*unpack_code_points(words))[
            np.cumsum(is_char_start) - 1
        ]
        is_unknown = piece_ids == self._segmenter.table.unknown
        has_id = is_unknown | (is_char_start & (piece_ids != NO_PIECE))
        ids = np.where(is_unknown, self._byte_ids[data], piece_ids)
        return make_list_array(ids[has_id], counts_to_bounds(has_id)[bounds])


class _Decoder:
    def __init__(self, vocabulary: Vocabulary):
        self._surfaces = pa.array([b"", *vocabulary.surfaces, b""], pa.binary())

    def __call__(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        data, bounds = unpack_bytes(
            self._surfaces.take(ids.clip(-1, len(self._surfaces) - 2) + 1)
        )
        offsets = get_offsets(token_ids)
        texts = pack_bytes(data, bounds[offsets - offsets[0]], pa.binary())
        without_first_byte = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), without_first_byte, texts)
