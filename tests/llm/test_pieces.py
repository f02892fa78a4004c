"""Tests for the subword encoder using SentencePiece parity, exhaustive search and round trips."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from cohortflow.llm import pieces, queries
from cohortflow.llm.automaton import NO_PATTERN, ROOT, Automaton
from cohortflow.llm.tables import get_sentencepiece_model_path
from cohortflow.sources.tables import from_records
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_documents_df,
    read_table_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    return pieces.load_piece_model(spark, get_sentencepiece_model_path())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=get_sentencepiece_model_path().removeprefix("file:")
    )


def serialize_unigram_model(scores):
    """Serialize a synthetic unigram model without byte-fallback pieces."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.pieces.add(piece="<unk>", type=proto.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        proto.pieces.add(piece=piece, score=score)
    return proto.SerializeToString()


def test_output_links_list_all_patterns_ending_at_each_position():
    patterns = ["he", "she", "his", "hers", "e", "ushe"]
    automaton = Automaton({pattern: n for n, pattern in enumerate(patterns)})
    state = ROOT
    for end, character in enumerate(text := "ushershishe", 1):
        batch_states = automaton.step_all(np.array([state]), np.array([ord(character)]))
        state = automaton.step(state, ord(character))
        pattern_ids = [automaton.longest[state]]
        while pattern_ids[-1] != NO_PATTERN:
            pattern_ids.append(automaton.shorter[pattern_ids[-1]])
        expected = sorted(
            (p for p in patterns if text[:end].endswith(p)), key=len, reverse=True
        )
        assert [patterns[n] for n in pattern_ids[:-1]] == expected and batch_states == [
            state
        ]


def test_unigram_encoding_matches_sentencepiece():
    rng = random.Random(0)
    vocabulary = {"".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60)}
    vocabulary |= {"a", "b", "c", "▁", "▁a", "▁bc"}
    model_bytes = serialize_unigram_model(
        {piece: -rng.randint(64, 640) / 64 for piece in sorted(vocabulary)}
    )
    texts = [
        "".join(rng.choices("aaabbbccc  ?", k=rng.randint(0, 40))) for _ in range(300)
    ]
    texts += ["".join(rng.choices("abc", k=500)), "??", "??"]
    encoded = pieces.encode_texts(pieces.PieceModel(model_bytes), pa.array(texts))
    assert encoded.to_pylist() == SentencePieceProcessor(
        model_proto=model_bytes
    ).encode(texts)


def test_rejects_character_model_type():
    proto = sentencepiece_model_pb2.ModelProto.FromString(
        serialize_unigram_model({"a": -1})
    )
    proto.trainer_spec.model_type = proto.trainer_spec.CHAR
    with pytest.raises(ValueError, match="unigram and BPE"):
        pieces.PieceModel(proto.SerializeToString())


@settings(deadline=None, max_examples=150, derandomize=True, database=None)
@given(
    st.lists(
        st.text() | st.text("the rsain=-*\r\n", max_size=200), min_size=1, max_size=8
    )
)
def test_arbitrary_text_encoding_matches_sentencepiece(model, library, texts):
    encoded = pieces.encode_texts(model, pa.array(texts))
    assert encoded.to_pylist() == library.encode(texts)
    assert pieces.decode_ids(model, encoded).to_pylist() == [
        t.replace("▁", " ") for t in texts
    ]


def test_repeated_character_encoding_matches_sentencepiece(model, library):
    texts = [
        f"a{char * n}b" for char in " =a-\n" for n in (*range(1, 40), 63, 64, 65, 333)
    ]
    assert pieces.encode_texts(model, pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_sample_corpus_encoding_matches_sentencepiece(spark, data_dir, library):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    rows = queries.piece_encodings(spark, data_dir).toArrow().to_pylist()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["token_ids"] == library.encode(texts[row["doc_id"]])
        assert row["round_trip"] and row["n_tokens"] == len(row["token_ids"])


def test_edge_case_rows_round_trip(spark, model):
    documents = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    encoded = pieces.encode_pieces(documents.selectExpr("*", "1 AS n_tokens"), model)
    decoded = pieces.decode_pieces(
        encoded.selectExpr("*", "text AS before"), model
    ).toArrow()
    assert_columns_preserved(decoded)
    assert len(decoded) == len(EDGE_CASE_ROWS)
    assert decoded["text"].to_pylist() == decoded["before"].fill_null("").to_pylist()
    assert pieces.encode_pieces(create_documents_df(spark, []), model).collect() == []


def test_decoding_handles_null_control_and_invalid_token_ids(spark, model, library):
    word_ids = library.encode("word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    token_id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None],
        [*word_ids, 99_999],
        [invalid_byte_id],
    ]
    encoded = from_records(
        spark, [(ids,) for ids in token_id_lists], "token_ids array<int>"
    )
    texts = [row.text for row in pieces.decode_pieces(encoded, model).collect()]
    assert texts == ["", "", "word", "word ⁇ ", "word ⁇ ", "�"]
