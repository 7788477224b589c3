"""Tests for the compression classifier on held-out labels and edge-case rows."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotledger.llm import compression_quality, queries
from lotledger.llm.compression_quality import CompressionClassifier
from lotledger.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_dicts, make_df, to_sorted_tuples


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    labels = read_table(spark, medium_dir, "labels")
    rows = collect_dicts(
        queries.compression_scores(spark, medium_dir).join(labels, "doc_id", "left")
    )
    assert len(rows) == read_table(spark, medium_dir, "documents").count()
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.3)
    held_out_rows = [
        row for row in rows if row["held_out"] and row["quality"] is not None
    ]
    y_true, scores = np.array(
        [(row["quality"], row["score"]) for row in held_out_rows]
    ).T
    assert np.mean((scores >= 0.3) == y_true) >= 0.93
    assert np.mean((scores - y_true) ** 2) < y_true.var() / 2


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    docs, labels = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped_quality = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    baseline_model = queries.quality_classifier(docs, small_dir)
    assert (
        queries.quality_classifier(docs.repartition(3), str(tmp_path)) == baseline_model
    )


def test_save_round_trips_and_rejects_existing_path(spark, tmp_path):
    model = CompressionClassifier(
        bytes(range(256)), b"", level=5, weights=[0.1, -2.0, 1 / 3]
    )
    model.save(spark, f"{tmp_path}/model")
    assert CompressionClassifier.load(spark, f"{tmp_path}/model") == model
    with pytest.raises(FileExistsError):
        model.save(spark, f"{tmp_path}/model")


def test_platt_scaling_recovers_known_coefficients():
    rng = np.random.default_rng(1)
    design_matrix = np.column_stack([rng.normal(size=20_000), np.ones(20_000)])
    labels = rng.random(20_000) < 1 / (1 + np.exp(-design_matrix @ [3.0, -1.0]))
    assert compression_quality._fit_platt_scaling(
        design_matrix, labels
    ) == pytest.approx([3, -1], abs=0.15)


def test_handles_edge_case_inputs_and_scores_full_text(spark):
    texts = [generate_text(seed, 200, "de" if seed % 2 else "en") for seed in range(80)]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(80)] * 2
    labels += [(0, 0), (1, None), (None, 1), (500, 1), (2, 7)]
    model = CompressionClassifier.fit(
        add_conflicting_columns(documents(spark, texts), "quality", "draw"),
        make_df(spark, SCHEMAS["labels"], labels),
        max_training_bytes=10_000,
    )
    assert 5000 < len(model.good) <= 10_020

    junk_with_good_prefix = (
        f"{generate_text('start', 300)} {generate_text('rest', 100_000, 'de')}"
    )
    unseen_texts = [
        generate_text("good", 200),
        generate_text("bad", 200, "de"),
        junk_with_good_prefix,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    scored_df = model.classify(
        add_conflicting_columns(documents(spark, unseen_texts), "score", "predicted")
    )
    scores = [score for _, score in to_sorted_tuples(scored_df, "doc_id", "score")]
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[2] < scores[0]
    assert scores[3] == scores[4] and scores[3:14] == scores[14:]
    assert all(0 <= score <= 1 for score in scores)


def test_long_text_is_classified_by_majority_content_not_prefix(spark):
    # The texts are synthetic; the second language represents low-quality content.
    docs = documents(
        spark,
        [generate_text(seed, 200, "de" if seed % 2 else "en") for seed in range(80)],
    )
    labels = make_df(
        spark, SCHEMAS["labels"], [(doc_id, 1 - doc_id % 2) for doc_id in range(80)]
    )
    short_good = generate_text("start", 3000)
    junk = generate_text("rest", 40_000, "de")
    long_good = generate_text("good", 60_000)
    texts = [
        f"{short_good} {junk}",
        f"{junk} {short_good}",
        long_good,
        f"{junk[:16_000]} {long_good}",
    ]
    scored_rows = collect_dicts(
        CompressionClassifier.fit(docs, labels).classify(documents(spark, texts))
    )
    assert to_sorted_tuples(scored_rows, "doc_id", "predicted") == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 1),
    ]
    (_, good_prefix_score), (_, good_suffix_score), *_ = to_sorted_tuples(
        scored_rows, "doc_id", "score"
    )
    assert good_prefix_score == pytest.approx(good_suffix_score, abs=0.05)


def test_scores_default_to_one_half_without_labels(spark):
    model = CompressionClassifier.fit(
        documents(spark, []), make_df(spark, SCHEMAS["labels"], [])
    )
    assert collect_dicts(model.classify(documents(spark, []))) == []
    assert (
        to_sorted_tuples(model.classify(documents(spark, ["text", None])), "score")
        == [(0.5,)] * 2
    )
