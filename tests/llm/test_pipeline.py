"""Integration tests for the corpus pipeline and the output of each stage."""

from collections import Counter

import pytest

import corpus_pipeline as pipeline
from lotledger.llm.tables import read_table
from lotledger.sources.scratch import materialize_as_parquet
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_BPE,
    documents,
    replace_random_words,
    reference_token_ids,
    generate_text,
)
from tests.llm.test_jaccard import brute_force_components
from tests.llm.test_packing import count_sequences
from tests.support import to_multiset, collect_dicts, to_sorted_tuples


def test_pipeline_transforms_sample_into_packed_sequences(
    spark, small_dir, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, data_dir):
            assert docs.schema == read_table(spark, data_dir, "documents").schema
            stage_inputs.append(collect_dicts(docs.sort("doc_id")))
            return stage(spark, docs, data_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in pipeline.STAGES]
    monkeypatch.setattr(pipeline, "STAGES", stages)
    packed = collect_dicts(pipeline.run(spark, small_dir))
    raw, rule_filtered, classifier_filtered, deduplicated, mixed = stage_inputs

    assert (
        to_multiset(raw)
        > to_multiset(rule_filtered)
        >= to_multiset(classifier_filtered)
    )
    quality_by_doc = dict(
        to_sorted_tuples(read_table(spark, small_dir, "labels"), "doc_id", "quality")
    )
    counts_before, counts_after = (
        Counter(quality_by_doc.get(row["doc_id"]) for row in rows)
        for rows in (raw, classifier_filtered)
    )
    assert (
        counts_after[1] >= 0.85 * counts_before[1]
        and counts_after[0] <= 0.2 * counts_before[0]
    )
    components, _ = brute_force_components(
        [row["text"] for row in classifier_filtered], 5, 0.8
    )
    assert (
        deduplicated
        == [
            classifier_filtered[i]
            for i, _, component_id in components
            if i == component_id
        ]
        != classifier_filtered
    )
    assert set(to_multiset(mixed)) <= set(to_multiset(deduplicated))
    expected_tokens = sum(
        len(reference_token_ids(row["text"], WORD_BPE)) + 1 for row in mixed
    )
    assert sum(row["length"] for row in packed) == expected_tokens
    count_sequences(to_sorted_tuples(packed, "sequence_id", "offset", "length"), 4096)


def test_stages_handle_edge_case_rows_and_downsample_dominant_source(spark, small_dir):
    sample = collect_dicts(
        read_table(spark, small_dir, "documents").where("lang = 'en'").sort("doc_id")
    )
    texts = [row["text"] for row in sample]
    long_text = " ".join(texts[0].split()[::-1] + generate_text("long", 50_000).split())
    texts += [
        *texts[:20],
        replace_random_words(max(texts, key=len), 1, 2),
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    column_overrides = {
        "doc_id": [None, 1, 1],
        "lang": [None],
        "source": ["web"] * 7 + [None],
    }
    docs = documents(
        spark,
        texts,
        **{name: values * len(texts) for name, values in column_overrides.items()},
    )
    outputs = [collect_dicts(docs)]
    for _, stage in pipeline.STAGES:
        conflicting_df = corpus.add_conflicting_columns(
            docs, "kept", "score", "component_id", "n_tokens", "offset"
        )
        docs = materialize_as_parquet(stage(spark, conflicting_df, small_dir))
        outputs.append(collect_dicts(docs))
    raw, rule_filtered, classifier_filtered, deduplicated, mixed, packed = outputs

    assert (
        to_multiset(raw)
        > to_multiset(rule_filtered)
        >= to_multiset(classifier_filtered)
        > to_multiset(deduplicated)
    )
    assert set(to_multiset(deduplicated, "text").values()) == {1}
    counts_before = to_multiset(deduplicated, "source")
    counts_after = to_multiset(mixed, "source")
    assert (
        counts_after[(None,)] == 2 * counts_before[(None,)]
        and counts_after[("web",)] < counts_before[("web",)]
    )
    assert to_multiset(packed, "piece")[(0,)] == len(mixed)


@pytest.mark.parametrize(("name", "stage"), pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, small_dir, name, stage):
    assert collect_dicts(stage(spark, documents(spark, []), small_dir)) == []
