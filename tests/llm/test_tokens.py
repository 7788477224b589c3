"""Tests for tokenization, the wavelet matrix and token shards."""

import json
import shutil
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotledger.llm import queries, tokens
from lotledger.llm.tables import read_table
from lotledger.llm.token_shards import Shard, TokenShards
from lotledger.llm.tokens import resolve_tokenizer_path
from lotledger.llm.wavelet import WaveletMatrix
from tests.llm import corpus
from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    WORD_BPE,
    checksum,
    documents,
    reference_token_ids,
    generate_text,
)
from tests.support import to_multiset, collect_dicts, to_sorted_tuples

EDGE_CASE_CHARS = "ab'sdlS1.,<| \n\t\r\x1c\x85\xa0 　é̸́İΣ=日🙂"
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text("long", 30_000),
    *(generate_text(seed) for seed in range(30)),
    "same",
    "same",
]


def encode_to_lists(texts, tokenizer_path):
    token_ids, offsets = tokens.encode(
        pa.array(texts, pa.string()), tokenizer_path, end_id=7
    )
    return [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text(EDGE_CASE_CHARS, max_size=40) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_full_text_encoding(name, texts):
    assert encode_to_lists(texts, resolve_tokenizer_path(name)) == [
        reference_token_ids(text, name) + [7] for text in texts
    ]


def test_cache_overflow_does_not_change_token_ids(monkeypatch, tmp_path):
    for name, value in {
        "_CACHE_BITS": 6,
        "_CACHED_IDS": 50,
        "_PIECES_AT_ONCE": 16,
    }.items():
        monkeypatch.setattr(tokens, name, value)
    tokenizer_copy = shutil.copy(resolve_tokenizer_path(BYTE_BPE), tmp_path)
    texts = [generate_text(1, 500), *EDGE_CASE_TEXTS]
    assert encode_to_lists(texts, tokenizer_copy) == [
        reference_token_ids(text, BYTE_BPE) + [7] for text in texts
    ]


def test_text_is_not_split_when_tokenizer_merges_across_words(tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(BYTE_BPE)).read_text("utf-8"))
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(config))
    assert encode_to_lists(["a b"], str(path)) == [
        Tokenizer.from_file(str(path)).encode("c").ids + [7]
    ]


@pytest.mark.parametrize("size", [1, 511, 512, 513, 70_000])
@pytest.mark.parametrize("alphabet", [1, 2, 256, 257, 200_000])
def test_wavelet_matrix_queries_match_numpy_reference(size, alphabet):
    rng = np.random.default_rng(size)
    token_ids = rng.integers(alphabet, size=size).astype("<u4")
    matrix = WaveletMatrix.of(token_ids)
    positions = np.append(rng.integers(size, size=50), size)
    assert np.array_equal(matrix.decode(), token_ids)
    assert np.array_equal(matrix.access(positions[:-1]), token_ids[positions[:-1]])
    for token in (token_ids[0], token_ids[-1], alphabet):
        expected_positions = np.flatnonzero(token_ids == token)
        assert np.array_equal(matrix.occurrences(token), expected_positions)
        assert np.array_equal(
            matrix.rank(token, positions),
            np.searchsorted(expected_positions, positions),
        )


@pytest.fixture(scope="module")
def shards(spark, tmp_path_factory):
    doc_ids = [None, *range(1, len(TEXTS) - 1), len(TEXTS) - 2]
    docs = corpus.add_conflicting_columns(
        documents(spark, TEXTS, doc_id=doc_ids), "start", "tie", "ids"
    )
    path = str(tmp_path_factory.mktemp("shards") / "token ids")
    return (
        TokenShards.write(
            docs, path, resolve_tokenizer_path(BYTE_BPE), 0, shard_tokens=400
        ),
        path,
        doc_ids,
    )


def test_shards_store_all_documents_in_doc_id_order(shards):
    token_shards, path, doc_ids = shards
    expected = [reference_token_ids(text, BYTE_BPE) + [0] for text in TEXTS]
    rows = collect_dicts(token_shards.documents().sort("start"))
    assert [(row["doc_id"], row["ids"]) for row in rows] == list(zip(doc_ids, expected))
    assert [row["start"] for row in rows] == [0, *accumulate(map(len, expected))][:-1]
    files = list(Path(path).glob("*.wm"))
    assert len(files) > 10
    assert sum(file.stat().st_size for file in files) < 2 * sum(map(len, expected))


def test_tokens_are_accessed_counted_and_located_across_shards(shards):
    token_shards, _, doc_ids = shards
    token_stream = [
        (token, doc_id, offset)
        for doc_id, text in zip(doc_ids, TEXTS)
        for offset, token in enumerate(reference_token_ids(text, BYTE_BPE) + [0])
    ]
    start = len(token_stream) - 1500
    token_counts = Counter(token for token, *_ in token_stream)
    expected_tail = [
        (position, token_stream[position][0])
        for position in range(start, len(token_stream))
    ]
    assert to_sorted_tuples(token_shards.between(start, 10**9)) == expected_tail
    query_tokens = [0, token_stream[-50][0], 50_000]
    assert to_sorted_tuples(token_shards.counts(query_tokens)) == sorted(
        (token, token_counts[token]) for token in query_tokens
    )
    eos_occurrences = [
        (position, *doc_location)
        for position, (token, *doc_location) in enumerate(token_stream)
        if token == 0
    ]
    assert to_multiset(token_shards.occurrences(0)) == Counter(eos_occurrences)


def test_rejects_corrupt_shard_and_existing_output_directory(spark, shards, tmp_path):
    _, path, _ = shards
    # Flip one bit to simulate file corruption.
    content = bytearray(next(Path(path).glob("*.wm")).read_bytes())
    content[-6] ^= 1
    (tmp_path / "damaged.wm").write_bytes(content)
    with pytest.raises(zstandard.ZstdError):
        Shard.read(str(tmp_path / "damaged.wm"))
    with pytest.raises(FileExistsError):
        TokenShards.write(
            documents(spark, []), path, resolve_tokenizer_path(BYTE_BPE), 0
        )


def test_empty_input_produces_no_shards(spark, tmp_path):
    docs = documents(spark, [])
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE)
    assert (
        collect_dicts(
            TokenShards.write(
                docs, str(tmp_path / "ids"), tokenizer_path, 0
            ).documents()
        )
        == []
    )


def test_wavelet_token_shards_matches_reference_tokenizer(spark, small_dir):
    expected, start = [], 0
    for row in collect_dicts(read_table(spark, small_dir, "documents").sort("doc_id")):
        token_ids = reference_token_ids(row["text"], BYTE_BPE) + [0]
        expected.append((row["doc_id"], start, len(token_ids), checksum(token_ids)))
        start += len(token_ids)
    assert to_sorted_tuples(queries.wavelet_token_shards(spark, small_dir)) == expected
