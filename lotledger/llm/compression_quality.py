"""Text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on good text and the other on bad. Texts are compressed in passages,
because in one long frame the text's own history would outweigh the dictionaries. A passage's margin
is the difference between its two compressed sizes divided by the square root of its length, since
random differences grow at that rate. A text's margin is the length-weighted mean over its passages.
Platt scaling, fitted on labelled texts held out from both dictionaries, converts the margin to the
probability that the text is good.

Purely repetitive text compresses well without a dictionary, so its margin is uninformative. The
calibration therefore lets the decision boundary depend on the compression ratio.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.frames import literal_table
from lotledger.llm.workers import create_output_folder, ship_package
from lotledger.sources.folders import Folder
from lotledger.sources.scratch import materialize_as_parquet

# Passage size for training and scoring, so that every part of a long text contributes.
_PASSAGE_BYTES = 4096
# Added to the uncompressed size so that frame overhead does not dominate a short text's ratio.
_DAMPING_BYTES = 200


@dataclass(frozen=True)
class CompressionClassifier:
    """Two zstandard dictionaries and the logistic weights for margin, ratio and intercept."""

    good: bytes
    bad: bytes
    level: int
    weights: Sequence[float] = (0.0, 0.0, 0.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        dictionary_bytes: int = 1 << 17,
        level: int = 3,
        max_examples: int = 20_000,
        max_training_bytes: int = 1 << 22,
    ) -> CompressionClassifier:
        """Train on each `doc_id` with a `text` in `docs` and a `quality` of 0 or 1 in `labels`.

        Up to `max_examples` ids are sampled by hash, and about half of their distinct texts are
        held out for calibration. From the rest, whole texts totalling up to `max_training_bytes`
        per label are collected to train the dictionaries. Ids with conflicting or missing labels
        are ignored. With no labelled texts, every score is 0.5.
        """
        ship_package(docs.sparkSession)
        examples = _sample_examples(docs, labels, max_examples)
        good_dict, bad_dict = (
            _train_dictionary(texts, dictionary_bytes, level)
            for texts in _collect_training_texts(
                examples.where("NOT calibrates"), max_training_bytes
            )
        )
        uncalibrated = cls(good_dict, bad_dict, level)
        holdout = examples.where("calibrates").select(
            "draw", "quality", uncalibrated._evidence("text")
        )
        _, labels, features = holdout.toArrow().sort_by("draw")
        design_matrix = np.reshape(
            features.to_pylist(), (-1, len(uncalibrated.weights))
        )
        return replace(
            uncalibrated, weights=_fit_platt_scaling(design_matrix, labels.to_numpy())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the zstandard-compatible dictionaries and the calibration to a new folder."""
        create_output_folder(spark, path)
        folder = Folder(spark, path)
        folder.write_file("good.dict", self.good)
        folder.write_file("bad.dict", self.bad)
        folder.write_note({"level": self.level, "weights": self.weights})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CompressionClassifier:
        folder = Folder(spark, path)
        good_dict = folder.read_file("good.dict")
        bad_dict = folder.read_file("bad.dict")
        return cls(good_dict, bad_dict, **folder.read_note())

    def classify(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add a `score` for each `text`, and `predicted` (1 if `score >= threshold`, else 0).

        Null text is treated as empty, and empty text scores like purely repetitive text. The row
        count is preserved, and existing `score` and `predicted` columns are overwritten.
        """
        ship_package(docs.sparkSession)
        terms = F.zip_with(
            self._evidence("text"), F.lit(list(self.weights)), lambda x, w: x * w
        )
        score = 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))
        )
        predicted = (F.col("score") >= threshold).cast("int")
        return docs.withColumn("score", score).withColumn("predicted", predicted)

    def _evidence(self, text_col: str) -> Column:
        """Return the feature vector `[margin, compression ratio, 1]`, averaged over passages."""

        def featurize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            good_compressor = _build_compressor(self.good, self.level)
            bad_compressor = _build_compressor(self.bad, self.level)

            def extract_features(text: bytes | None) -> list[float]:
                margin = ratio = 0.0
                for passage in _split_passages(text or b""):
                    good_size = len(good_compressor.compress(passage))
                    bad_size = len(bad_compressor.compress(passage))
                    weight = len(passage) / len(text)
                    margin += weight * (bad_size - good_size) / len(passage) ** 0.5
                    ratio += (
                        weight
                        * (good_size + bad_size)
                        / 2
                        / (len(passage) + _DAMPING_BYTES)
                    )
                return [margin, ratio, 1.0]

            for texts in batches:
                rows = [
                    extract_features(text.as_py())
                    for text in texts.cast(pa.large_binary())
                ]
                yield pa.array(rows, pa.list_(pa.float64()))

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each score filter.
        return F.arrow_udf(featurize_batches, "array<double>").asNondeterministic()(
            text_col
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled texts, deduplicated to prevent holdout leakage."""
    sampled_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("greatest"))
        .where(F.col("quality") == F.col("greatest"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labelled = labelled.join(F.broadcast(sampled_labels), "doc_id")
    hashed = labelled.select("text", "quality", F.xxhash64("text").alias("draw"))
    deduped = hashed.dropDuplicates(["draw", "quality"])
    return materialize_as_parquet(
        deduped.withColumn("calibrates", F.pmod("draw", F.lit(2)) == 0)
    )


def _collect_training_texts(
    examples: DataFrame, max_bytes: int
) -> Iterator[list[bytes]]:
    """Yield the good texts, then the bad, selected in hash order up to `max_bytes` per label."""
    sizes = sorted(examples.select("draw", "quality", F.octet_length("text")).collect())
    remaining_bytes = dict.fromkeys((0, 1), max_bytes)
    selected = []
    for text_hash, quality, size in sizes:
        if size <= remaining_bytes[quality]:
            remaining_bytes[quality] -= size
            selected.append((text_hash, quality))
    selected = literal_table(examples.sparkSession, selected, "draw long, quality int")
    rows = sorted(
        examples.join(F.broadcast(selected), selected.columns, "semi").collect()
    )
    for quality in (1, 0):
        yield [row.text.encode() for row in rows if row.quality == quality]


def _train_dictionary(texts: Sequence[bytes], dict_size: int, level: int) -> bytes:
    """Train a zstandard dictionary, or return the concatenated texts if they are small enough."""
    corpus = b"\n".join(texts)
    if len(corpus) <= max(dict_size, 16 * _PASSAGE_BYTES):
        return corpus
    return zstandard.train_dictionary(
        dict_size, _split_passages(corpus), k=200, d=8, level=level
    ).as_bytes()


def _split_passages(text: bytes) -> list[bytes]:
    return [
        text[start : start + _PASSAGE_BYTES]
        for start in range(0, len(text), _PASSAGE_BYTES)
    ]


def _build_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level, dict_data, write_content_size=False, write_dict_id=False
    )


def _fit_platt_scaling(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit logistic regression by Newton's method, smoothing the targets to tolerate label noise."""
    num_good = labels.sum()
    targets = np.where(
        labels == 1, (num_good + 1) / (num_good + 2), 1 / (len(labels) - num_good + 2)
    )
    weights, ridge = np.zeros(features.shape[1]), 1e-4

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (np.logaddexp(0, logits) - targets * logits).sum() + ridge * (
            weights @ weights
        ) / 2

    for _ in range(50):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (features.T * probs * (1 - probs)) @ features + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (probs - targets) + ridge * weights
        )
        weights = min(
            (weights - step / 4**backtracks for backtracks in range(6)),
            key=compute_loss,
        )
    return weights.tolist()
