"""Token ids match the SentencePiece library and decode back to the original text."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from ledgerwatch.llm.piece_model import WORD_MARKER
from ledgerwatch.llm.pieces import (
    decode_tokens,
    default_model_path,
    encode_texts,
    load_tokenizer,
)
from tests.llm import corpus

FRAGMENTS = st.sampled_from(
    [
        " ",
        "    ",
        "the",
        "ing",
        "=",
        "--",
        "\n",
        "0",
        "é",
        "梦",
        WORD_MARKER,
        "<s>",
        "<0x41>",
    ]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=3), max_size=25).map("".join), max_size=5
)
SMALL_VOCABULARIES = st.dictionaries(
    st.text(f"ab{WORD_MARKER}", min_size=2, max_size=4), st.integers(-6, -1)
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(default_model_path()))


def build_tokenizer_model(
    model_type: int, scores: dict[str, int], collapse_spaces: bool = False
) -> ModelProto:
    model = ModelProto(
        trainer_spec={"model_type": model_type},
        normalizer_spec={"remove_extra_whitespaces": collapse_spaces},
    )
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in {"a": -3, "b": -3, WORD_MARKER: -3, **scores}.items():
        model.pieces.add(piece=piece, score=score)
    return model


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_encoding_matches_sentencepiece_and_round_trips(tokenizer, library, texts):
    tokens = tokenizer.encode([text.encode() for text in texts])
    assert tokens.to_arrow().to_pylist() == [library.encode(text) for text in texts]
    assert tokenizer.decode(tokens) == [
        text.replace(WORD_MARKER, " ").encode() for text in texts
    ]


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
@settings(max_examples=200, deadline=None)
@given(
    scores=SMALL_VOCABULARIES,
    texts=st.lists(st.text("aabb ?", max_size=30)),
    collapse_spaces=st.booleans(),
)
def test_unigram_and_bpe_tie_breaking_matches_sentencepiece(
    tmp_path_factory, kind, scores, texts, collapse_spaces
):
    path = tmp_path_factory.getbasetemp() / "hand_made.model"
    path.write_bytes(
        build_tokenizer_model(kind, scores, collapse_spaces).SerializeToString()
    )
    tokens = load_tokenizer(path).encode([text.encode() for text in texts])
    assert tokens.to_arrow().to_pylist() == list(
        map(SentencePieceProcessor(model_file=str(path)).encode, texts)
    )


def test_rejects_unsupported_model_type(tmp_path):
    (tmp_path / "words.model").write_bytes(
        build_tokenizer_model(TrainerSpec.WORD, {}).SerializeToString()
    )
    with pytest.raises(ValueError, match="not a unigram or byte-pair model"):
        load_tokenizer(tmp_path / "words.model")


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    rows = corpus.make_edge_case_rows(1)
    encoded_df = encode_texts(
        corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows)),
        tokenizer,
    )
    decoded_rows = decode_tokens(
        encoded_df.withColumnRenamed("text", "original"), tokenizer
    ).collect()
    assert Counter((row.doc_id, row.original) for row in decoded_rows) == Counter(rows)
    for row in decoded_rows:
        assert row.token_ids == library.encode(row.original or "")
        assert (row.text, row.n_tokens, row.round_trip) == (
            row.original or "",
            len(row.token_ids),
            True,
        )
    corpus.assert_other_columns_preserved(decoded_rows, "n_tokens")
    assert (
        encode_texts(corpus.create_documents_df(spark, []), tokenizer).collect() == []
    )


def test_decodes_invalid_and_control_token_ids_without_error(spark, tokenizer, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    sequences = [
        None,
        [1, *word_ids, 2],
        [*word_ids, lead_byte_id],
        [*word_ids, None],
        [*word_ids, 10**6],
        [*word_ids, -1],
    ]
    decoded_df = decode_tokens(
        spark.createDataFrame([(ids,) for ids in sequences], "token_ids array<int>"),
        tokenizer,
    )
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "word",
        "word�",
        *[library.decode([*word_ids, 0])] * 3,
    ]
