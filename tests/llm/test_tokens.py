"""Tests for token counting, encoding and decoding against the SentencePiece library."""

import math
import os
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from shoplake.llm import queries
from shoplake.llm.piece_codec import decode, encode
from shoplake.llm.token_counts import count_bpe_tokens, count_tokens
from shoplake.llm.vocabulary import DEFAULT_MODEL, load_vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_corpus_rows
from tests.support.builders import create_df
from tests.support.compare import assert_rows_equal, plan_of, collect_rows

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(MODEL_PATH))


@pytest.fixture(scope="module")
def tricky_rows():
    """Character runs with tied merge ranks, randomly concatenated pieces, and very long words."""
    rng = random.Random(0)
    pieces = [*load_vocabulary().ids, *["\n", "\U0001f9ea", "▁", "  ", "𠀀"] * 300]
    char_runs = [
        f"{char * n}{suffix}"
        for char in " -=a."
        for n in range(40)
        for suffix in ("", "the", "\n")
    ]
    random_texts = [
        "".join(rng.choices(pieces[: rng.choice([900, None])], k=12))
        for _ in range(4_000)
    ]
    long_words = [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("a", " ", "acgt", "=-")
    ]
    return list(enumerate(char_runs + random_texts + long_words))


def write_modified_model(folder, modify):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = model_pb2.ModelProto.FromString(MODEL_PATH.read_bytes())
    modify(model)
    (folder / "altered.model").write_bytes(model.SerializeToString())
    return str(folder / "altered.model")


def test_bpe_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_bpe_tokens("abcd", {"ab": 1, "bc": 0, "cd": 2}) == 1
    assert count_bpe_tokens("abcd", {"ab": 0, "bc": 0, "cd": 2, "abcd": 3}) == 3
    assert count_bpe_tokens("", {}) == 0


@pytest.mark.parametrize("name", ["tricky", "odd", "empty"])
def test_token_counts_and_ids_match_sentencepiece(
    spark, library, tricky_rows, odd, name
):
    rows = {"tricky": tricky_rows, "odd": EDGE_CASE_ROWS, "empty": []}[name]
    df = odd if name == "odd" else documents(spark, rows)
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    expected_counts = [
        (doc_id, len(text.encode()), len(library.encode(text)))
        for doc_id, text in texts
    ]
    assert_rows_equal(count_tokens(df), expected_counts)
    expected_ids = [
        (doc_id, library.encode(text), "▁" not in text) for doc_id, text in texts
    ]
    assert_rows_equal(encode(df).drop("n_tokens"), expected_ids)


def test_encode_decode_round_trip(odd):
    decoded_df = encode(odd).select("doc_id", decode(col("token_ids")))
    assert_rows_equal(
        decoded_df, [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    )


def test_decode_skips_control_and_invalid_token_ids(spark, library):
    ids = library.encode("two words")
    rows = [
        ([1, *ids, 2],),
        ([-5, None, *ids, 10**9],),
        (None,),
        ([library.piece_to_id("<0xFF>")],),
    ]
    decoded_df = create_df(spark, "ids array<long>", rows).select(decode(col("ids")))
    assert_rows_equal(decoded_df, zip(["two words", "two words", "", "\ufffd"]))


def test_invalid_utf8_is_read_as_replacement_characters(spark, library):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    ids = library.encode("a\ufffdb")
    assert_rows_equal(count_tokens(invalid_utf8_df), [(1, 3, len(ids))])
    assert_rows_equal(encode(invalid_utf8_df), [(1, len(ids), ids, False)])


def test_unigram_model_yields_most_probable_segmentation(spark, tricky_rows, tmp_path):
    def convert_to_unigram(model):
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        for piece_id, piece in enumerate(model.pieces):
            piece.score = -math.log(piece_id + 2)

    path = write_modified_model(tmp_path, convert_to_unigram)
    unigram = SentencePieceProcessor(model_file=path)
    for doc_id, _, ids, _ in collect_rows(encode(documents(spark, tricky_rows), path)):
        reference_ids = unigram.encode(tricky_rows[doc_id][1])
        assert unigram.decode(ids) == unigram.decode(reference_ids)
        # SentencePiece sums scores in float32, so it can be slightly suboptimal on long words.
        assert (
            sum(map(unigram.get_score, ids))
            >= sum(map(unigram.get_score, reference_ids)) - 1e-6
        )
    with pytest.raises(ValueError, match="byte-pair"):
        count_tokens(documents(spark, []), path)


def test_rejects_model_that_normalizes_whitespace(tmp_path):
    def enable_whitespace_removal(model):
        model.normalizer_spec.remove_extra_whitespaces = True

    with pytest.raises(ValueError, match="normalises"):
        load_vocabulary(write_modified_model(tmp_path, enable_whitespace_removal))


def test_token_queries_match_sentencepiece_without_shuffle(spark, library, data_dir):
    rows = [
        (doc_id, text, library.encode(text))
        for doc_id, text, *_ in read_corpus_rows(data_dir)
    ]
    counts_df = queries.token_counts(spark, data_dir)
    encoded_df = queries.piece_encoding(spark, data_dir)
    assert_rows_equal(
        counts_df,
        [
            (doc_id, len(text.encode()), len(ids), len(ids) > 4096)
            for doc_id, text, ids in rows
        ],
    )
    assert_rows_equal(
        encoded_df, [(doc_id, len(ids), ids, True) for doc_id, _, ids in rows]
    )
    for plan in map(plan_of, (counts_df, encoded_df)):
        assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
