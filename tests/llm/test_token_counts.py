"""Tests that chunked, batched token counts match each tokenizer's count for the full text."""

import os
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm import queries
from eventlens.llm.token_counts import Vocabulary, count_batch, with_token_counts
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    create_edge_case_documents,
)
from tests.support import assert_same_rows, read_table_rows

TEXT_FRAGMENTS = [
    *" " * 5,
    *"\n\t\r\0\x85\xa0 　▁Ġaé́я語🙂1.'",
    "the",
    "'s",
    "<s>",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


@cache
def loaded(name):
    vocabulary = Vocabulary.load(name)
    return vocabulary.encoder(), vocabulary.lead


def expected_token_counts(rows):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    encode = sentencepiece.SentencePieceProcessor(model_file=model_path).encode
    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text, *_ in rows
    ]


@pytest.mark.parametrize(
    "name", [queries.TOKENIZER, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
@settings(deadline=None, max_examples=200)
@given(texts=TEXTS, batch_bytes=st.integers(1, 200))
def test_chunking_and_batching_preserve_token_counts(name, texts, batch_bytes):
    encode, prefix = loaded(name)
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    counts = count_batch(sliced, encode, prefix, batch_bytes)
    assert counts.tolist() == [encode([text or ""])[0] for text in texts]


def test_long_text_is_tokenized_in_bounded_chunks():
    (encode, prefix), batch_sizes = loaded(queries.TOKENIZER), []

    def spy_encode(texts):
        batch_sizes.append(sum(map(len, texts)))
        return encode(texts)

    counts = count_batch(pa.array([LONG_TEXT]), spy_encode, prefix, batch_bytes=10_000)
    assert counts.tolist() == encode([LONG_TEXT])
    assert max(batch_sizes) <= 10_000


def test_chunking_is_disabled_when_tokens_span_words(tmp_path):
    token_ids = {
        token: token_id for token_id, token in enumerate(["q", " ", "q ", "q q"])
    }
    model = tokenizers.models.BPE(token_ids, [("q", " "), ("q ", "q")])
    tokenizers.Tokenizer(model).save(str(tmp_path / "phrases.json"))
    assert Vocabulary.load("phrases.json", str(tmp_path)).lead is None


def test_query_matches_reference_tokenizer(spark, tables):
    expected = [
        (*row, row[2] > 4096)
        for row in expected_token_counts(read_table_rows(tables, "documents"))
    ]
    assert_same_rows(queries.document_token_counts(spark, tables), expected)


def test_handles_edge_case_rows_invalid_utf8_and_empty_input(spark):
    vocabulary = Vocabulary.load(queries.TOKENIZER)
    counts_df = with_token_counts(create_edge_case_documents(spark), vocabulary)
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens"),
        expected_token_counts(EDGE_CASE_ROWS),
    )
    assert_extra_columns_preserved(counts_df, "n_bytes", "n_tokens")
    # Synthetic text containing an invalid UTF-8 byte.
    invalid_utf8_df = with_token_counts(
        spark.sql("SELECT string(X'61FF') AS text"), vocabulary
    )
    assert invalid_utf8_df.first().n_tokens == expected_token_counts([(0, "a�")])[0][2]
    assert with_token_counts(documents(spark, []), vocabulary).collect() == []
