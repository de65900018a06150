import os
import random
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import sentencepiece_model_pb2

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    generate_text,
    table,
    with_conflicting_columns,
)
from wordprior.errors import UnusableModelError
from wordprior.llm.piece_coding import decode_ids, encode_texts, load_piece_model
from wordprior.llm.piece_model import BacktrackingEncoder, parse_model
from wordprior.llm.queries.tokens import MODEL_FILE

# Runs of spaces exercise tied piece scores; the other fragments force backtracking on long matches.
TEXT_FRAGMENTS = [
    " ",
    "  ",
    " " * 7,
    "\n",
    "\r",
    *"the re ing s tion = - é 中 𐍈 <s>".split(),
]


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@pytest.fixture(scope="module")
def model(path):
    return load_piece_model(path)


@pytest.fixture(scope="module")
def encoder(model):
    return BacktrackingEncoder(model)


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=str(path))


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), min_size=1
    ).map("".join)
)
def test_backtracking_encoder_matches_sentencepiece(encoder, library, text):
    assert list(encoder.encode(" " + text.replace("▁", " "))) == library.encode(text)


def test_encoding_of_pieces_and_piece_pairs_matches_sentencepiece(
    model, encoder, library
):
    pieces = list(model.ids)
    texts = pieces + [
        a + b for a, b in zip(pieces, random.Random(0).sample(pieces, 9000))
    ]
    assert [list(encoder.encode(" " + text)) for text in texts] == library.encode(texts)


def test_dataframe_round_trip_matches_sentencepiece(spark, model, library):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "▁mark ▁",
        "a" * 50_000,
        " " * 5001,
        generate_text(1, 400_000),
        "one",
    ]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(300)]
    result = decode_ids(encode_texts(table(spark, enumerate(texts)), model), model)
    ids = library.encode([text or "" for text in texts])
    assert_rows_equal(
        result.drop("text"), zip(range(len(texts)), ids, map(library.decode, ids))
    )


def test_decoding_of_control_unknown_and_invalid_byte_ids_matches_sentencepiece(
    spark, model, library
):
    rng = random.Random(0)
    candidate_ids = [
        0,
        1,
        2,
        *(model.byte_ids[b] for b in b" a\xc3\xa9\xe4\xb8\xad\xff"),
    ]
    candidate_ids += [model.ids[piece] for piece in (" ", "  ", " the", "re")]
    rows = [(i, rng.choices(candidate_ids, k=rng.randrange(6))) for i in range(3000)]
    decoded = decode_ids(table(spark, rows, "doc_id long, ids array<int>"), model)
    assert_rows_equal(decoded, [(i, ids, library.decode(ids)) for i, ids in rows])


def test_decoding_ignores_null_ids(spark, model):
    rows = [(1, None), (2, [None, model.ids[" the"]])]
    decoded = decode_ids(table(spark, rows, "doc_id long, ids array<int>"), model)
    assert_rows_equal(decoded.drop("ids"), [(1, ""), (2, "the")])


def test_invalid_bytes_are_encoded_as_replacement_characters(spark, model, library):
    # Deliberately malformed UTF-8.
    raw = b"caf\xc3 \xe4\xb8x\xff"
    docs = spark.range(1).select(lit(raw).cast("string").alias("text"))
    assert encode_texts(docs, model).select("ids").first().ids == library.encode(raw)


def test_handles_empty_input_and_conflicting_columns(spark, model):
    assert decode_ids(encode_texts(table(spark, []), model), model).count() == 0
    docs = with_conflicting_columns(
        table(spark, [(None, "a"), (None, "a")]), "IDS", "decoded", "other"
    )
    assert_columns_unchanged(decode_ids(encode_texts(docs, model), model), "other")


def test_rejects_unsupported_model_type(path):
    proto = sentencepiece_model_pb2.ModelProto.FromString(path.read_bytes())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    with pytest.raises(UnusableModelError, match="another type"):
        parse_model(proto.SerializeToString())
