"""Test pre-tokenization and token counts against the reference tokenizer libraries."""

import json
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelftrail.llm.token_counts import count_tokens
from shelftrail.llm.tokenizer import ByteLevelBpe, broadcast_tokenizer
from tests.llm.support import (
    create_documents_df,
    library_ids,
    library_tokenizer,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows, session_settings

FRAGMENTS = [
    *"'stmdS \n\t\r\x1c\x85\xa0 ́.!<|1²é漢😀",
    "re",
    "ve",
    "ll",
    "  ",
    "<|endoftext|>",
    "word",
]
EXTENDED_FRAGMENTS = [
    *FRAGMENTS,
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "<s>",
    "<unk>",
    "\u2581",
    20 * " ",
    "İ",
    "Σ",
]


@pytest.fixture(scope="module")
def bpe():
    return ByteLevelBpe(library_tokenizer().to_str().encode())


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
    )
)
def test_token_ids_match_reference_library(bpe, texts):
    assert [ids.tolist() for ids in bpe.encode(pa.array(texts))] == list(
        map(library_ids, texts)
    )


@pytest.mark.parametrize("common_bytes", [0, 2_000, 10**7])
@pytest.mark.parametrize("with_odd_rows", [False, True])
def test_counts_are_independent_of_broadcast_size(spark, common_bytes, with_odd_rows):
    rng = random.Random(3)
    docs = [
        (i, "".join(rng.choices(FRAGMENTS, k=60)) + generate_text(i, i))
        for i in range(200)
    ]
    docs += make_edge_case_documents() if with_odd_rows else []
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in docs
    ]
    assert_rows_equal(
        count_tokens(create_documents_df(spark, docs), common_bytes=common_bytes),
        expected,
    )


def test_duplicate_rows_are_distributed_across_partitions(spark):
    docs_df = spark.range(3000, numPartitions=24).selectExpr(
        "7L AS doc_id", "'the same text' AS text"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual_rows = collect_sorted_rows(
            count_tokens(docs_df).selectExpr("*", "spark_partition_id()")
        )
    assert [row[:3] for row in actual_rows] == 3000 * [
        (7, 13, len(library_ids("the same text")))
    ]
    assert max(Counter(row[3] for row in actual_rows).values()) < 1500


def test_counts_handle_empty_input_and_null_or_empty_text(spark):
    assert count_tokens(create_documents_df(spark, [])).isEmpty()
    assert_rows_equal(
        count_tokens(create_documents_df(spark, [(1, None), (1, "")])), 2 * [(1, 0, 0)]
    )


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "piece_bpe_32k.model"])
def other(request, spark):
    """Return an alternative tokenizer's path, two-step implementation and reference encode function."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    tokenizer = broadcast_tokenizer(spark, path)()
    if path.endswith(".model"):
        return path, tokenizer, SentencePieceProcessor(model_file=path).encode
    reference_tokenizer = Tokenizer.from_file(path)
    return (
        path,
        tokenizer,
        lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids,
    )


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EXTENDED_FRAGMENTS) | st.characters(codec="utf-8")
        ).map("".join),
        min_size=1,
    )
)
def test_alternative_tokenizer_ids_match_reference_library(other, texts):
    _, tokenizer, reference_encode = other
    assert [ids.tolist() for ids in tokenizer.encode(pa.array(texts))] == list(
        map(reference_encode, texts)
    )


def test_alternative_tokenizer_counts_match_reference_library(spark, other):
    path, _, reference_encode = other
    rng = random.Random(4)
    docs = [
        *((i, "".join(rng.choices(EXTENDED_FRAGMENTS, k=80))) for i in range(300)),
        *make_edge_case_documents(),
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(reference_encode(text or "")))
        for doc_id, text in docs
    ]
    assert_rows_equal(
        count_tokens(create_documents_df(spark, docs), path, common_bytes=2_000),
        expected,
    )


@pytest.mark.parametrize(
    "cutting",
    [None, {"type": "Metaspace", "replacement": "_", "prepend_scheme": "first"}],
)
def test_rejects_tokenizers_without_independent_pre_tokens(spark, tmp_path, cutting):
    path = tmp_path / "tokenizer.json"
    path.write_text(
        json.dumps(
            json.loads(library_tokenizer().to_str()) | {"pre_tokenizer": cutting}
        )
    )
    with pytest.raises(ValueError, match="is not a"):
        count_tokens(create_documents_df(spark, []), str(path))
