"""SentencePiece vocabulary loading, and pre-tokenization at boundaries that no piece spans."""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, octet_length, replace, when
from sentencepiece import SentencePieceProcessor

from shoplake.llm.arrays import pack_bytes, unpack_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"


@dataclass(frozen=True)
class WordIndex:
    """Dictionary-encoded words of a batch of texts, so each distinct word is tokenized once."""

    distinct: pa.StringArray
    sequence: np.ndarray
    text_bounds: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A model's regular pieces (space markers replaced by spaces) and the bytes of every id.

    It is sent to every task. Its size is that of the model file, regardless of the corpus.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    joins_bytes: np.ndarray

    @property
    def is_byte_pair(self) -> bool:
        """Whether this is a BPE model: its scores are negated ranks, not unigram log probabilities."""
        return all(score.is_integer() for score in self.scores.values())

    @property
    def merge_ranks(self) -> dict[str, int]:
        """The merge rank of each multi-character piece. Lower ranks merge first; ties can occur."""
        return {
            piece: -int(score) for piece, score in self.scores.items() if len(piece) > 1
        }

    def split(self, texts: pa.Array) -> WordIndex:
        """Split `texts` between any two bytes that are adjacent in no piece, e.g. after a word."""
        data, text_offsets = unpack_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joins_bytes[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_bytes(data, word_offsets, pa.string()).dictionary_encode()
        return WordIndex(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(word_offsets, text_offsets),
        )


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model's vocabulary, by default from `$TOKENIZER_DIR/piece_bpe_32k.model`.

    The model must be lossless, like those of current language models: it must have byte fallback
    and leave text unchanged apart from a leading space. Otherwise a `ValueError` is raised.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=path)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    sample_text = "A  \ufb01\t"
    preserves_text = model.normalize(sample_text) == f" {sample_text}".replace(
        " ", SPACE_MARKER
    )
    if not preserves_text or not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{path} normalises its texts or has no byte fallback")

    ids, surfaces = {}, []
    for piece_id in range(len(model)):
        if model.is_byte(piece_id):
            surfaces.append(bytes([byte_ids.index(piece_id)]))
        elif model.is_control(piece_id) or model.is_unknown(piece_id):
            surfaces.append(model.decode([piece_id]).encode())
        else:
            piece = model.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            ids[piece] = piece_id
            surfaces.append(piece.encode())
    scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
    return Vocabulary(ids, scores, byte_ids, surfaces, _build_byte_pair_mask(list(ids)))


def _build_byte_pair_mask(pieces: list[str]) -> np.ndarray:
    mask = np.zeros((256, 256), bool)
    mask[:, 0x80:0xC0] = True
    for first, second in {
        pair for piece in pieces for pair in pairwise(piece.encode())
    }:
        mask[first, second] = True
    return mask.ravel()


def normalize_model_input(text: Column) -> Column:
    """Prefix non-empty text with a space and replace space markers with spaces, to match the model."""
    prefix = when(octet_length(text) > 0, " ").otherwise("")
    return concat(prefix, replace(text, lit(SPACE_MARKER), lit(" ")))
