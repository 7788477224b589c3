"""URL filtering with explicit allow/block rules, falling back to gradient-boosted trees.

The model uses only features derived from the URL string. It is trained with MLlib and compiled to
CASE expressions, so scoring is pure SQL and runs no Python on the executors.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.sources.folders import Folder
from lotledger.sources.scratch import new_folder, materialize_as_parquet

ALLOW, BLOCK = "allow", "block"

# Keywords that flag a host as gambling, pharmacy, adult, advertising or link spam.
ABUSE_WORDS = (
    *("casino", "poker", "bet", "bets", "pills", "viagra", "adult", "porn", "xxx"),
    *("ads", "adserver", "tracker", "spam", "payday", "warez"),
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Pseudo-count used to smooth each suffix's block rate toward the global rate.
_PRIOR_URLS = 20
_ROWS_PER_FITTING_TASK = 25_000


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; '' if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, up to `?` or `#`; '' if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def label_by_words(
    pages: DataFrame, keywords: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Weakly label an unlabelled crawl: a `url` is `blocked` if a word in its host is a keyword.

    The keywords are not model features, so the trees learn URL patterns rather than the list.
    """
    host_tokens = F.split(extract_host(F.col("url")), "[^a-z]+")
    return pages.select(
        "url", F.arrays_overlap(host_tokens, F.lit(list(keywords))).alias("blocked")
    )


def lexical_features(url: Column) -> dict[str, Column]:
    """Return numeric lexical features of a URL. Nulls are treated as empty strings."""
    url = F.coalesce(url, F.lit(""))
    host = extract_host(url)
    path = extract_path(url)
    query = _extract_url_part(url, 3)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "query_length": F.length(query),
        "suffix_length": F.length(_extract_tld(url)),
        "path_depth": count_matches(path, "[^/]+"),
        "host_depth": count_matches(host, "[^.]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": count_matches(url, "[0-9]")
        / F.greatest(F.length(url), F.lit(1)),
        "host_digit_ratio": count_matches(host, "[0-9]")
        / F.greatest(F.length(host), F.lit(1)),
        "entropy": _entropy(url),
        "parameters": count_matches(query, "[^&]+"),
    }


@dataclass(frozen=True)
class UrlModel:
    """URL classifier holding suffix (TLD) statistics and a SQL expression for block log odds."""

    suffixes: DataFrame
    block_rate: float
    log_odds: str

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        trees: int = 20,
        max_depth: int = 4,
        max_examples: int = 200_000,
    ) -> UrlModel:
        """Train on the `url` and `blocked` columns, ignoring rows with a null label.

        Suffix statistics use every row, while the trees train on a hash-based sample of at most
        `max_examples`. Unless both classes are present, no trees are fitted and every URL is
        scored with the global block rate.
        """
        label = F.col("blocked").cast("boolean").cast("double").alias("label")
        labelled = labelled.select("url", label).where(F.isnotnull("label"))
        by_suffix = labelled.groupBy(_extract_tld(F.col("url")).alias("suffix"))
        aggregates = F.count("*").alias("urls"), F.sum("label").alias("blocked")
        counts = materialize_as_parquet(by_suffix.agg(*aggregates))
        total, blocked = (
            n or 0 for n in counts.agg(F.sum("urls"), F.sum("blocked")).first()
        )
        prior_rate = (blocked + 1) / (total + 2)
        smoothed = (F.col("blocked") + _PRIOR_URLS * prior_rate) / (
            F.col("urls") + _PRIOR_URLS
        )
        share = F.col("urls") / max(total, 1)
        suffix_stats = counts.select(
            "suffix", smoothed.alias("rate"), share.alias("share")
        )
        baseline = cls(
            suffix_stats, prior_rate, f"{math.log(prior_rate / (1 - prior_rate))!r}D"
        )
        if blocked in (0, total):
            return baseline

        sample = (
            labelled.distinct()
            .orderBy(F.xxhash64("url"), "url", "label")
            .limit(max_examples)
        )
        num_partitions = math.ceil(min(total, max_examples) / _ROWS_PER_FITTING_TASK)
        examples = materialize_as_parquet(
            baseline._with_features(sample.repartition(num_partitions)).drop("url")
        )
        feature_names = examples.drop("label").columns
        vectors = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(examples)
        booster = GBTClassifier(
            maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=1
        ).fit(vectors)
        return cls(
            suffix_stats,
            prior_rate,
            _trees_to_sql(labelled.sparkSession, booster, feature_names),
        )

    def save(self, path: str) -> None:
        """Write the suffix statistics and the trees to a new folder."""
        self.suffixes.write.parquet(path)
        metadata = {"block_rate": self.block_rate, "log_odds": self.log_odds}
        Folder(self.suffixes.sparkSession, path).write_note(metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UrlModel:
        """Load a saved model. Its trees are executed as SQL, so only load from a trusted path."""
        return cls(spark.read.parquet(path), **Folder(spark, path).read_note())

    def judge(
        self, pages: DataFrame, rules: Sequence[UrlRule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Classify each `url`, adding `host`, `path`, `rule`, `block_score` and `verdict`.

        The longest matching rule applies, with block rules winning ties. If no rule matches,
        `rule` is null and the URL is blocked when its score exceeds `threshold`. Null URLs are
        treated as empty strings. The row count is preserved, and existing columns with the same
        names as the added ones are replaced.
        """
        passthrough = pages.drop("host", "path", "rule", "block_score", "verdict")
        nested = passthrough.select(F.struct("*").alias("page"), "url")
        scored = self._with_features(nested).select(
            "page",
            extract_host(F.col("url")).alias("host"),
            extract_path(F.col("url")).alias("path"),
            (1 / (1 + F.exp(-F.expr(self.log_odds)))).alias("block_score"),
        )
        model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
        verdict = F.coalesce("decided.verdict", model_verdict).alias("verdict")
        with_rule = scored.withColumn("decided", _longest_matching_rule(rules))
        return with_rule.select(
            "page.*", "host", "path", "decided.rule", verdict, "block_score"
        )

    def _with_features(self, df: DataFrame) -> DataFrame:
        """Add the lexical and suffix feature columns.

        Spark broadcasts the suffix table if its stored size allows, and otherwise splits skewed
        join partitions.
        """
        features = lexical_features(F.col("url")) | {
            "suffix_block_rate": F.coalesce("rate", F.lit(self.block_rate)),
            "suffix_share": F.coalesce("share", F.lit(0.0)),
        }
        keyed = df.withColumn("suffix", _extract_tld(F.col("url")))
        return keyed.join(self.suffixes, "suffix", "left").select(
            *df.columns,
            *(value.cast("double").alias(name) for name, value in features.items()),
        )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _extract_tld(url: Column) -> Column:
    return F.substring_index(
        F.regexp_replace(extract_host(url), r"\.?(:[0-9]*)?\z", ""), ".", -1
    )


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy in bits."""
    length = F.greatest(F.length(text), F.lit(1))
    probabilities = F.transform(
        F.array_distinct(F.split(text, "")),
        lambda character: 1 - F.length(F.replace(text, character)) / length,
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = F.col("host"), F.col("path")
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in ranked
    ]
    return F.coalesce(*matches, F.lit(None)).cast(
        "struct<rule: string, verdict: string>"
    )


def _trees_to_sql(
    spark: SparkSession, booster: GBTClassificationModel, feature_names: Sequence[str]
) -> str:
    """Compile the trees to a SQL log-odds expression, using the node table that MLlib saves."""
    folder = new_folder(spark, "trees")
    booster.save(folder)
    node_rows = spark.read.parquet(f"{folder}/data").collect()
    nodes = {(tree_id, node.id): node for tree_id, node in node_rows}

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{node.prediction!r}D"
        condition = f"`{feature_names[node.split.featureIndex]}` <= {node.split.leftCategoriesOrThreshold[0]!r}D"
        left = node_to_sql(tree_id, node.leftChild)
        right = node_to_sql(tree_id, node.rightChild)
        return f"CASE WHEN {condition} THEN {left} ELSE {right} END"

    # MLlib's margin is half the log odds.
    weights = enumerate(booster.treeWeights)
    return " + ".join(
        f"{2 * weight!r}D * {node_to_sql(tree_id, 0)}" for tree_id, weight in weights
    )
