"""Tests for the data-mixture exponent solver and document sampling."""

import math
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotledger.llm import mixing, queries
from lotledger.llm.frames import running_total
from lotledger.llm.mixing import MixConfig, solve_exponent
from lotledger.sources.scratch import materialize_as_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_BPE,
    documents,
    reference_token_ids,
    add_conflicting_columns,
)
from tests.support import to_multiset, collect_dicts, make_df, to_sorted_tuples

TOKEN_COUNT_SCHEMA = "doc_id long, source string, n_tokens long"
SIZES = np.array([10.0, 100.0, 10_000.0])
COUNTS = np.array([5.0, 2.0, 1.0])
TOTAL = 10_250


def weights(exponent):
    powers = np.repeat(SIZES, COUNTS.astype(int)) ** exponent
    return powers / powers.sum()


@pytest.mark.parametrize("target", [0.3, 0.9, 1.0])
def test_exponent_achieves_target_entropy(target):
    source_weights = weights(
        solve_exponent(SIZES, COUNTS, TOTAL, MixConfig(target, max_epochs=math.inf))
    )
    assert -(source_weights * np.log(source_weights)).sum() == pytest.approx(
        target * math.log(8)
    )


def test_max_epochs_overrides_target_entropy_and_exponent_is_capped_at_one():
    source_weights = weights(
        solve_exponent(SIZES, COUNTS, TOTAL, MixConfig(entropy=1.0, max_epochs=3))
    )
    assert source_weights[0] * TOTAL / SIZES[0] == pytest.approx(3)
    assert solve_exponent(SIZES, COUNTS, TOTAL, MixConfig(entropy=0.01)) == 1
    with pytest.raises(ValueError, match="epochs"):
        solve_exponent(SIZES, COUNTS, 3 * TOTAL, MixConfig(max_epochs=2))


def test_samples_each_source_by_block_up_to_token_budget(spark):
    sources = ["web"] * 900 + ["books"] * 90 + [None] * 30
    rows = [(doc_id, source, 10 + doc_id % 90) for doc_id, source in enumerate(sources)]
    token_counts_df = make_df(
        spark, TOKEN_COUNT_SCHEMA, [*rows, (None, "blank", 0), (None, "blank", None)]
    )
    config = MixConfig(entropy=0.9, max_epochs=3.5, block_documents=100)
    sampled_rows = collect_dicts(
        mixing.sample_documents(
            add_conflicting_columns(token_counts_df, "epoch", "weight", "start"), config
        ).sort("start")
    )
    assert to_multiset(
        mixing.sample_documents(token_counts_df.repartition(5), config)
    ) == to_multiset(sampled_rows)

    rows_by_source = defaultdict(list)
    for row in sampled_rows:
        rows_by_source[row["source"]].append(row)
    assert sum(
        source_rows[0]["weight"] for source_rows in rows_by_source.values()
    ) == pytest.approx(1)
    # The sources have 49,050, 4,905 and 735 tokens. The smallest is capped at 3.5 epochs, which
    # makes the exponent 0.67 and gives the others 0.87 and 1.87 epochs.
    for source, expected_counts in {
        "web": {0, 1},
        "books": {1, 2},
        None: {3, 4},
    }.items():
        source_rows, cumulative_tokens = rows_by_source.pop(source), 0
        for row in source_rows:
            assert row["start"] == cumulative_tokens
            cumulative_tokens += row["n_tokens"]
        assert abs(cumulative_tokens - source_rows[0]["budget"]) <= 50
        sample_counts = Counter(row["doc_id"] for row in source_rows)
        assert {
            sample_counts[doc_id]
            for doc_id, doc_source, _ in rows
            if doc_source == source
        } == expected_counts
        block_order = [
            key
            for key, _ in groupby(source_rows, lambda row: (row["epoch"], row["block"]))
        ]
        assert len(block_order) == len(set(block_order)) and block_order != sorted(
            block_order
        )
    assert not rows_by_source


def test_single_source_with_edge_cases_and_duplicates_is_sampled_once(spark):
    texts = EDGE_CASE_TEXTS * 2
    sampled_df = queries.sample_training_mix(
        documents(spark, texts, doc_id=[None] * len(texts))
    )
    assert to_sorted_tuples(sampled_df, "n_tokens") == sorted(
        (len(reference_token_ids(text, WORD_BPE)) + 1,) for text in texts
    )


def test_empty_input_returns_no_samples(spark):
    assert collect_dicts(queries.sample_training_mix(documents(spark, []))) == []


def test_running_total_spans_range_partitions_with_tied_sort_keys(spark):
    df = materialize_as_parquet(
        spark.range(3000).selectExpr("IF(id < 10, 'few', NULL) AS key", "1 AS at")
    )
    totals_df = running_total(df, ["key"], ["at"], F.lit(2), "before")
    expected = [
        (key, 2 * rank) for key, n in (("few", 10), (None, 2990)) for rank in range(n)
    ]
    assert to_multiset(totals_df, "key", "before") == Counter(expected)
