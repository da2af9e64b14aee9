"""Test per-word encoding and agenda-based BPE merging against the libraries' full-text output."""

import hashlib
import time
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from shelftime.llm import plans, vocabularies
from shelftime.llm.piece_codec import AgendaCodec, decode_documents, encode_documents
from shelftime.llm.vocabularies import (
    JsonEncoder,
    SentencePieceEncoder,
    TiktokenEncoder,
    Vocabulary,
)
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table_rows,
    get_tokenizer_path,
)

REFERENCE_ENCODERS = {
    (SentencePieceEncoder, plans.PIECE_MODEL): lambda library, text: library.encode(
        text
    ),
    (AgendaCodec, plans.PIECE_MODEL): lambda library, text: library.encode(text),
    (
        TiktokenEncoder,
        plans.MULTILINGUAL_RANKS,
    ): lambda library, text: library.encode_ordinary(text),
    (JsonEncoder, plans.WORD_MODEL): lambda library, text: library.encode(text).ids,
    (JsonEncoder, "byte_bpe_50k.json"): lambda library, text: library.encode(text).ids,
}
FRAGMENTS = st.sampled_from([*" \n\t▁'.,!sÉß ́ 語🙂1", "  ", "the", "ll", "Word"])
TEXTS = st.lists(FRAGMENTS | st.text(max_size=3), max_size=20).map("".join)


@cache
def load_encoder(encoder_cls, vocabulary_name):
    return encoder_cls(Vocabulary.read(vocabulary_name).content)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(plans.PIECE_MODEL)
    )


def assert_encoding_matches_library(encoder_cls, vocabulary_name, texts):
    encoder = load_encoder(encoder_cls, vocabulary_name)
    actual = [
        ids.tolist() for ids in encoder.encode(pa.array(["sliced off", *texts])[1:])
    ]
    assert actual == [
        REFERENCE_ENCODERS[encoder_cls, vocabulary_name](encoder.library, text)
        for text in texts
    ]


@pytest.mark.parametrize(("kind", "name"), REFERENCE_ENCODERS)
def test_encoding_matches_library_on_edge_case_texts(kind, name):
    assert_encoding_matches_library(kind, name, EDGE_CASE_TEXTS[1:])


@pytest.mark.parametrize(("kind", "name"), REFERENCE_ENCODERS)
@settings(deadline=None, max_examples=200, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_matches_library_on_arbitrary_texts(kind, name, texts):
    assert_encoding_matches_library(kind, name, texts)


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(vocabularies, "MEMO_BYTES", 2000)
    for seed in range(5):
        assert_encoding_matches_library(
            SentencePieceEncoder,
            plans.PIECE_MODEL,
            [generate_text(seed, 300), "x" * 5000],
        )


def test_encoder_is_cached_between_tasks_and_evicted_when_idle(monkeypatch):
    model = Vocabulary.read(plans.PIECE_MODEL)
    cached_encoder = model.encoder()
    monkeypatch.setattr(vocabularies, "IDLE_SECONDS", 0.5)
    assert Vocabulary.read(plans.PIECE_MODEL).encoder() is cached_encoder
    time.sleep(2)
    assert model.encoder() is not cached_encoder


def test_whitespace_run_that_overflows_tiktoken_is_encoded_losslessly():
    encoder = load_encoder(TiktokenEncoder, plans.MULTILINGUAL_RANKS)
    text = " " * 3_000_000 + "a"
    assert (
        encoder.library.decode(encoder.encode(pa.array([text])).values.tolist()) == text
    )


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.lists(st.integers(0, 280) | st.sampled_from([1, 2, 35, 28705]), max_size=8))
def test_decoding_matches_library_on_arbitrary_ids(ids):
    codec = load_encoder(AgendaCodec, plans.PIECE_MODEL)
    assert codec.decode(np.array(ids, np.int32)) == (codec.library.decode(ids) or "")


def test_batched_merge_of_short_words_matches_library(monkeypatch):
    codec = load_encoder(AgendaCodec, plans.PIECE_MODEL)
    rng = np.random.default_rng(0)
    words = [
        " " * rng.integers(1, 20) ** (i % 2)
        + "".join(rng.choice([*"aaeeinst==é中"], size))
        for i, size in enumerate(rng.integers(1, 40, 3000))
    ]
    monkeypatch.setattr(codec, "merge", None)
    assert codec.encode_words(words) == codec.library.encode(
        [word[1:] for word in words]
    )


def test_raises_when_merge_differs_from_library(monkeypatch):
    codec = load_encoder(AgendaCodec, plans.PIECE_MODEL)
    monkeypatch.setattr(codec, "merge", list)
    with pytest.raises(
        ValueError, match="library encodes ' unforeseeable' differently"
    ):
        codec.encode(pa.array(["unforeseeable"]))


@pytest.mark.parametrize(("check_every", "words"), [(1, []), (2, [["one", "two"]])])
def test_per_word_validation_runs_only_when_text_validation_is_sampled(
    monkeypatch, check_every, words
):
    codec = AgendaCodec(Vocabulary.read(plans.PIECE_MODEL).content)
    validated_inputs = []
    encode = codec.library.encode
    monkeypatch.setattr(
        codec.library,
        "encode",
        lambda texts, **kwargs: validated_inputs.append(texts)
        or encode(texts, **kwargs),
    )
    codec.encode_checked(pa.array(["one two"]), check_every)
    assert validated_inputs == [*words, "one two"]


@pytest.mark.parametrize("fault", ["encodes", "decodes"])
def test_raises_on_library_mismatch_anywhere_in_batch(spark, fault):
    # Inject a synthetic fault that corrupts one text in the batch.
    class FaultyCodec(AgendaCodec):
        def split(self, texts):
            if fault == "encodes":
                texts = pa.array(
                    [text.replace("second", "other") for text in texts.to_pylist()]
                )
            return super().split(texts)

        def decode(self, ids):
            return super().decode(ids).replace("second", "other")

    class FaultyModel(Vocabulary):
        def encoder(self, encoder_cls=None):
            return FaultyCodec(self.content)

    model = FaultyModel.read(plans.PIECE_MODEL)
    docs_df = create_documents_df(spark, [(1, "first"), (2, "second"), (3, "third")])
    docs_df = docs_df.coalesce(1).sortWithinPartitions("doc_id")
    with pytest.raises(PythonException, match=f"library {fault} .* differently"):
        encode_documents(docs_df, model, with_decoded=True).collect()


def test_edge_case_rows_round_trip_without_shuffle(spark, library):
    model = Vocabulary.read(plans.PIECE_MODEL)
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    encoded_df = encode_documents(docs_df, model, check_every=1)
    expected = [
        (doc_id, library.encode(text or "", add_eos=True))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(encoded_df.collect(), expected)
    decoded_df = decode_documents(encoded_df, model, check_every=1)
    assert get_physical_plan(decoded_df).count("Exchange") == get_physical_plan(
        docs_df
    ).count("Exchange")
    assert_same_rows(
        decoded_df.collect(),
        [(doc_id, library.decode(ids)) for doc_id, ids in expected],
    )


def test_handles_empty_input_null_ids_and_invalid_utf8(spark):
    model = Vocabulary.read(plans.PIECE_MODEL)
    assert (
        decode_documents(
            encode_documents(create_documents_df(spark, []), model), model
        ).collect()
        == []
    )
    null_ids_df = spark.createDataFrame(
        [(1, None), (2, [None, 264])], "doc_id int, ids array<long>"
    )
    assert_same_rows(
        decode_documents(null_ids_df, model).collect(), [(1, ""), (2, "a")]
    )
    invalid_utf8_df = (
        spark.range(1)
        .toDF("doc_id")
        .withColumn("text", F.unhex(F.lit("61FF")).cast("string"))
    )
    assert (
        encode_documents(invalid_utf8_df, model, with_decoded=True).first().decoded
        == "a�"
    )


@pytest.mark.market
def test_job_digests_match_library_output(spark, market_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = (
        (doc_id, library.encode(text, add_eos=True))
        for doc_id, text in read_table_rows(market_dir)
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert_same_rows(
        plans.sentencepiece_round_trip(spark, market_dir).collect(), expected
    )
