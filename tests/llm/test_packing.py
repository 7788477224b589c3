"""Tests for building sequence-packing plans and applying them to document pieces."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.llm import packing, queries
from lotledger.llm.packing_plan import linear_groups, plan_packing, solve_configurations
from lotledger.llm.tables import read_table
from lotledger.llm.tokens import resolve_tokenizer_path
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_BPE,
    checksum,
    documents,
    reference_token_ids,
    generate_text,
)
from tests.support import to_multiset, collect_dicts, make_df, to_sorted_tuples


def count_sequences(placements, capacity):
    """Count the sequences in (sequence ID, offset, length) placements.

    Asserts that each sequence is contiguous and fits within the capacity.
    """
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return len(end_offsets)


def count_planned_sequences(histogram, capacity, n_groups, small_fraction):
    placements = []
    ranks_by_length = defaultdict(list)
    for entry in plan_packing(histogram, capacity, n_groups, small_fraction):
        for piece_index in range(entry.n_pieces):
            sequence_index, slot = divmod(piece_index, entry.each)
            offset = entry.first_offset + slot * entry.length
            placements.append(
                (entry.first_sequence + sequence_index, offset, entry.length)
            )
            ranks_by_length[entry.length].append(entry.first_rank + piece_index)
    assert ranks_by_length == {
        length: list(range(count)) for length, count in histogram.items()
    }
    return count_sequences(placements, capacity)


def best_fit_decreasing(histogram, capacity):
    remaining_capacities = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 30)), st.integers(1, 40))
def test_plan_places_each_piece_exactly_once(histogram, n_groups):
    count_planned_sequences(histogram, 60, n_groups, 0.1)
    assert count_planned_sequences(histogram, 60, n_groups, 1) == best_fit_decreasing(
        histogram, 60
    )


def test_groups_have_equal_cardinality_and_round_up():
    groups = linear_groups({90: 1, 80: 3, 70: 1, 60: 4}, groups=3)
    members = {size: list(queue) for size, queue in groups.items()}
    assert members == {
        90: [[90, 1], [80, 2]],
        80: [[80, 1], [70, 1], [60, 1]],
        60: [[60, 3]],
    }


def test_configurations_are_optimal_where_best_fit_is_not():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    configurations = solve_configurations(
        np.array([*histogram]), np.array([*histogram.values()]), 100
    )
    assert 896 <= sum(count for _, count in configurations) <= 900
    assert count_planned_sequences(histogram, 100, 5, 0.2) <= 901
    assert best_fit_decreasing(histogram, 100) == 1100


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    lengths = np.random.default_rng(1).lognormal(6.3, 1, 50_000).astype(int) % 4096 + 1
    histogram = {
        length: count * 10**6 for length, count in Counter(lengths.tolist()).items()
    }
    plan = plan_packing(histogram, 4096, 512, 0.25)
    n_sequences = max(
        entry.first_sequence + entry.n_pieces // entry.each for entry in plan
    )
    assert len(plan) < 20_000
    assert n_sequences < 1.003 * lengths.sum() * 10**6 / 4096


def test_sequences_preserve_token_ids_of_edge_case_and_duplicate_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(1, 2000),
        *["same text"] * 40,
    ]
    doc_ids = [None, *range(1, len(texts) - 40), *[99] * 40]
    docs = corpus.add_conflicting_columns(
        documents(spark, texts, doc_id=doc_ids), "length", "piece", "ids"
    )
    pieces_df = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(WORD_BPE), end_id=1, capacity=64
    )
    packed_df = packing.pack_pieces(
        corpus.add_conflicting_columns(pieces_df, "offset", "rank", "each", "row"), 64
    )
    count_sequences(to_sorted_tuples(packed_df, "sequence_id", "offset", "length"), 64)

    actual_pieces = Counter()
    for row in collect_dicts(packing.assemble_sequences(packed_df)):
        spans = zip(row["doc_ids"], row["offsets"], [*row["offsets"][1:], None])
        actual_pieces.update(
            (doc_id, tuple(row["ids"][start:end])) for doc_id, start, end in spans
        )
    tokenized_docs = [
        (doc_id, reference_token_ids(text, WORD_BPE) + [1])
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert actual_pieces == Counter(
        (doc_id, tuple(token_ids[start : start + 64]))
        for doc_id, token_ids in tokenized_docs
        for start in range(0, len(token_ids), 64)
    )


def test_training_pieces_reassemble_to_original_token_ids(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 6000), *[generate_text(2, 900)] * 5]
    packed_df = queries.build_training_pieces(documents(spark, texts))
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(packing.assemble_sequences(packed_df))
    }
    token_ids_by_doc = defaultdict(list)
    for row in collect_dicts(packed_df.sort("doc_id", "piece")):
        token_ids = sequences[row["sequence_id"]][row["offset"] :][: row["length"]]
        assert row["ids_crc32"] == checksum(token_ids)
        token_ids_by_doc[row["doc_id"]] += token_ids
    assert list(token_ids_by_doc.values()) == [
        reference_token_ids(text, WORD_BPE) + [1] for text in texts
    ]


def test_empty_input_returns_no_rows_and_oversized_pieces_raise(spark):
    assert collect_dicts(queries.build_training_pieces(documents(spark, []))) == []
    with pytest.raises(ValueError, match="no length"):
        packing.pack_pieces(
            make_df(spark, "doc_id long, piece int, length long", [(1, 0, 65)]), 64
        )


def test_packed_pieces_is_complete_and_near_optimal(spark, small_dir):
    packed_rows = collect_dicts(queries.packed_pieces(spark, small_dir))
    expected = Counter()
    for row in collect_dicts(read_table(spark, small_dir, "documents")):
        token_ids = reference_token_ids(row["text"], WORD_BPE) + [1]
        for piece_index, start in enumerate(range(0, len(token_ids), 4096)):
            piece = token_ids[start : start + 4096]
            expected[
                row["doc_id"], piece_index, start, len(piece), checksum(piece)
            ] += 1
    assert (
        to_multiset(packed_rows, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    min_sequences = math.ceil(sum(row["length"] for row in packed_rows) / 4096)
    assert (
        count_sequences(
            to_sorted_tuples(packed_rows, "sequence_id", "offset", "length"), 4096
        )
        <= min_sequences + 1
    )
