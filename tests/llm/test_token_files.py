"""Tests that token IDs match the reference tokenizer and round-trip through the range coder and token files."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugehouse.llm.corpus import read_table
from gaugehouse.llm.queries import token_file_digests
from gaugehouse.llm.range_coder import (
    BLOCK_TOKENS,
    MAX_VOCABULARY,
    decode_blocks,
    encode_blocks,
)
from gaugehouse.llm.token_files import read_token_files, write_token_files
from gaugehouse.llm.tokenization import Vocabulary
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import to_sorted_tuples

FRAGMENTS = st.sampled_from(
    [
        *"aZÉßÿ×ª.,!'\"#1 \n\x1c\x85\xa0\u0301İΣ",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
)


def encode_texts(
    vocabulary: Vocabulary, texts: list[str], **options: int
) -> list[list[int]]:
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return [
        ids
        for _, batch_ids in vocabulary.encode_batches([batch], **options)
        for ids in batch_ids.to_pylist()
    ]


def round_trip(blocks: list[np.ndarray], vocab_size: int) -> list[bytes]:
    encoded_blocks = encode_blocks(blocks, vocab_size)
    assert all(
        map(
            np.array_equal,
            decode_blocks(encoded_blocks, [len(block) for block in blocks], vocab_size),
            blocks,
        )
    )
    return encoded_blocks


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(FRAGMENTS).map("".join) | st.text(), min_size=40, max_size=80))
def test_wordwise_encoding_matches_reference_tokenizer(vocabulary, plain_ids, texts):
    assert vocabulary.is_wordwise
    assert encode_texts(vocabulary, texts) == list(map(plain_ids, texts))


def test_all_latin1_character_pairs_match_reference_tokenizer(vocabulary, plain_ids):
    texts = [
        " ".join(chr(first) + chr(second) for second in range(256))
        for first in range(256)
    ]
    assert encode_texts(vocabulary, texts) == list(map(plain_ids, texts))


def test_run_bytes_does_not_affect_token_ids(vocabulary, plain_ids):
    texts = ["", *(generate_text(seed, 10 * seed) for seed in range(1, 30)), ""]
    assert encode_texts(vocabulary, texts, run_bytes=500) == list(map(plain_ids, texts))


def test_whitespace_preserving_vocabulary_encodes_whole_texts(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = (
        Tokenizer.from_file(path).encode("Two  Words\n", add_special_tokens=False).ids
    )
    assert encode_texts(
        Vocabulary.load(spark, path, end_id=50256), ["Two  Words\n", ""]
    ) == [[*expected, 50256], [50256]]


@pytest.mark.parametrize("size", [2, 300, 49_408, MAX_VOCABULARY])
def test_range_coder_round_trips_arbitrary_ids(size):
    rng = np.random.default_rng(size)
    random_blocks = [
        rng.integers(0, size, length) for length in (1, 2, 33, 1500, BLOCK_TOKENS)
    ]
    sparse_block = np.where(rng.random(BLOCK_TOKENS) < 0.01, random_blocks[-1], 0)
    round_trip(
        [
            *random_blocks,
            sparse_block,
            np.full(BLOCK_TOKENS, size - 1),
            np.arange(BLOCK_TOKENS) % size,
        ],
        size,
    )


def test_each_context_order_compresses_predictable_tokens():
    rng = np.random.default_rng(0)
    ids = rng.permutation(49_408)
    skewed_block = ids[rng.integers(0, 16, BLOCK_TOKENS)]
    order1_block = np.resize(ids[:50], BLOCK_TOKENS)
    # Every other ID is the same, so predicting its successor takes two tokens of context.
    order2_block = np.resize(np.insert(ids[:50], range(50), ids[-1]), BLOCK_TOKENS)
    encoded_blocks = round_trip(
        [ids[:BLOCK_TOKENS], skewed_block, order1_block, order2_block], 49_408
    )
    bits_per_token = [8 * len(encoded) / BLOCK_TOKENS for encoded in encoded_blocks]
    assert np.less(bits_per_token, [15.7, 4.4, 0.8, 0.9]).all(), bits_per_token


def test_blocks_are_encoded_independently():
    blocks = [
        np.random.default_rng(length).integers(0, 99, length)
        for length in (700, 40, 300)
    ]
    assert round_trip(blocks, 99) == [round_trip([block], 99)[0] for block in blocks]


def test_sample_corpus_round_trips_in_order(spark, sample_dir, plain_ids):
    rows = sorted(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    token_arrays = [np.array(plain_ids(text), "<u4") for _, text in rows]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (row.doc_id, offset, len(token_ids), zlib.crc32(token_ids))
        for row, offset, token_ids in zip(rows, offsets, token_arrays)
    ]
    assert to_sorted_tuples(token_file_digests(spark, sample_dir)) == expected


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_documents_round_trip_across_shards(
    spark, vocabulary, plain_ids, tmp_path
):
    write_token_files(
        create_documents_df(spark, make_edge_case_documents()[::-1]),
        path := str(tmp_path / "tokens"),
        vocabulary,
    )
    assert len(list(Path(path).glob("*.parquet"))) > 2
    rows = read_token_files(spark, path).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [
        doc_id for doc_id, _ in make_edge_case_documents()
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, plain_ids(text)) for doc_id, text in make_edge_case_documents()
    )


def test_corrupt_block_raises_on_read(spark, vocabulary, tmp_path):
    write_token_files(
        create_documents_df(spark, [(1, generate_text(1, 500))]),
        str(tmp_path / "whole"),
        vocabulary,
    )
    # Simulate corruption by overwriting two bytes of each encoded block.
    corrupt_blocks = F.transform(
        "blocks",
        lambda block: block.withField(
            "code", F.overlay(block.code, F.lit(b"\xff\xff"), 90)
        ),
    )
    spark.read.parquet(str(tmp_path / "whole")).withColumn(
        "blocks", corrupt_blocks
    ).write.parquet(str(tmp_path / "damaged"))
    with pytest.raises(PythonException, match="The block at token 0 is damaged"):
        read_token_files(spark, str(tmp_path / "damaged")).collect()


def test_empty_table_round_trips_and_is_not_overwritten(spark, vocabulary, tmp_path):
    write_token_files(
        create_documents_df(spark, []), path := str(tmp_path / "tokens"), vocabulary
    )
    assert read_token_files(spark, path).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(create_documents_df(spark, []), path, vocabulary)
