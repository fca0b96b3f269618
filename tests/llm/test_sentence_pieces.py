"""Test that encoding and decoding exactly match the sentencepiece library."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fareloom.llm.queries import token_digests
from fareloom.llm.sentence_pieces import (
    PieceCodec,
    decode_documents,
    default_model_file,
    encode_documents,
)
from tests.llm.corpora import make_documents, generate_text, read_sample_table
from tests.support import assert_same_rows, collect_rows

TEXTS = (
    st.text() | st.text("aeinrst  ▁\n=-.0", max_size=200) | st.text("ant", min_size=60)
)
IDS = st.integers(0, 300) | st.integers(0, 31_999) | st.sampled_from([0, 1, 2, 28_705])


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model_file())


@pytest.fixture(scope="module")
def codec(library):
    return PieceCodec(library.serialized_model_proto())


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXTS, max_size=4))
@example(
    ["", " ", " " * 200 + "x ", "<s><0x41><unk>", "\x00�𐍈", "ab" * 3000, "end  ", "a"]
)
def test_encode_matches_sentencepiece(library, codec, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(IDS, max_size=8), max_size=4))
def test_decode_matches_sentencepiece(library, codec, ids):
    texts = codec.decode(pa.array(ids, pa.list_(pa.int32())))
    assert texts.to_pylist() == [library.decode(row) for row in ids]


def test_rejects_mismatched_results_and_out_of_vocabulary_ids(codec):
    with pytest.raises(ValueError, match="differs"):
        codec.check(
            pa.array(["one"]), codec.encode(pa.array(["two"])), pa.array(["one"])
        )
    with pytest.raises(ValueError, match="outside the vocabulary"):
        codec.decode(pa.array([[32_000]]))


def test_token_digests_match_sentencepiece_on_sample_data(spark, small_source, library):
    def compute_digests(text):
        ids = library.encode(text)
        digest_inputs = (",".join(map(str, ids)), library.decode(ids))
        return len(ids), *(
            sha256(value.encode()).hexdigest() for value in digest_inputs
        )

    documents = collect_rows(
        read_sample_table(small_source, "documents"), "doc_id", "text"
    )
    expected = [(doc_id, *compute_digests(text)) for doc_id, text in documents]
    assert_same_rows(collect_rows(token_digests(spark, small_source)), expected)


def test_documents_round_trip_through_token_ids(spark):
    documents = list(
        enumerate([generate_text(1, 300, "south"), "  two\n\tlines 😀 ", ""])
    )
    encoded_df = encode_documents(
        make_documents(spark, documents), check_every=1
    ).select("doc_id", "ids")
    decoded_df = decode_documents(encoded_df.union(spark.sql("SELECT 3, NULL")))
    assert_same_rows(collect_rows(decoded_df), [*documents, (3, "")])
