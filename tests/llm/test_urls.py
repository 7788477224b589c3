"""Tests for URL rules, lexical features and the GBT classifier. All URLs are synthetic."""

import math
import random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lotledger.llm import queries, urls
from lotledger.llm.urls import UrlModel, label_by_words, lexical_features
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import to_multiset, collect_dicts, make_df, to_sorted_tuples

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    cases = {
        "https://A.Example.COM/en/x?q#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://net/es/\n://b.com/": ("net", "/es/\n://b.com/", "net/es/", "block"),
        "http://example.com?a=/en/": ("example.com", "", None, "allow"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        f"x://h/{'é' * 50_000}": ("h", f"/{'é' * 50_000}", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_df(spark, "url string", list(zip(cases)) * 2)
    pages_df = add_conflicting_columns(
        pages_df, "host", "verdict", "suffix", "rate", "length", "page"
    )
    model = UrlModel.fit(make_df(spark, LABELLED_URL_SCHEMA, []))
    verdicts_df = model.judge(pages_df, queries.URL_RULES)
    actual = to_multiset(verdicts_df, "url", "host", "path", "rule", "verdict", "rate")
    assert actual == {(url, *expected, "clash"): 2 for url, expected in cases.items()}
    assert collect_dicts(model.judge(pages_df.limit(0))) == []


def test_lexical_features_for_known_and_null_urls(spark):
    df = make_df(
        spark, "url string", [("ab://a-1.bb:1/a//b?a=1&b#1",), (None,), ("aabb",)]
    )
    url_row, null_row, uniform_row = collect_dicts(
        df.withColumns(lexical_features(F.col("url"))).drop("url")
    )
    probabilities = [count / 26 for count in (4, 5, 2, 5, 4, 1, 1, 1, 1, 1, 1)]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    assert list(url_row.values()) == pytest.approx(
        [26, 8, 5, 2, 2, 2, 1, 4 / 26, 2 / 8, entropy, 2]
    )
    assert set(null_row.values()) == {0} and uniform_row["entropy"] == 1


def test_model_learns_feature_interactions_from_noisy_labels(spark, tmp_path):
    rng, rows = random.Random(1), []
    for seed in range(3000):
        suffix = rng.choice(["com", "org", "top"])
        digits = rng.choice([0, 0, 6])
        depth = rng.randint(1, 6)
        num_params = rng.randint(0, 4)
        host = f"{generate_text(seed, 1)}{'7' * digits}.{suffix}"
        url = f"http://{host}/{generate_text(seed, depth).replace(' ', '/')}?{'&'.join('a' * num_params)}"
        rows.append(
            (url, (suffix == "top") != bool(digits) or (depth > 4 and num_params > 2))
        )
    noisy_rows = [
        (url, blocked != (rng.random() < 0.05)) for url, blocked in rows[500:]
    ]
    train_df = make_df(
        spark, LABELLED_URL_SCHEMA, [*noisy_rows, (None, True), ("http://a.com/", None)]
    )
    model = UrlModel.fit(train_df, trees=8, max_examples=2000)
    holdout_df = make_df(spark, LABELLED_URL_SCHEMA, rows[:500])
    confusion_matrix = to_multiset(model.judge(holdout_df), "blocked", "verdict")
    assert (
        confusion_matrix[True, "block"] + confusion_matrix[False, "allow"] >= 0.95 * 500
    )

    model.save(f"{tmp_path}/model")
    loaded_model = UrlModel.load(spark, f"{tmp_path}/model")
    assert to_sorted_tuples(loaded_model.judge(holdout_df)) == to_sorted_tuples(
        model.judge(holdout_df)
    )


def test_sql_case_expressions_match_fitted_model(spark):
    df = spark.range(500, numPartitions=1).select(
        F.rand(1).alias("a"), F.rand(2).alias("b")
    )
    df = df.withColumn("label", (F.col("a") * F.col("b") > 0.2).cast("double"))
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        df
    )
    gbt_model = GBTClassifier(maxIter=3, maxDepth=2).fit(features_df)
    score = 1 / (1 + F.exp(-F.expr(urls._trees_to_sql(spark, gbt_model, ["a", "b"]))))
    max_error = F.max(F.abs(vector_to_array("probability")[1] - score))
    assert gbt_model.transform(features_df).agg(max_error).first()[0] < 1e-12


def test_single_class_labels_give_constant_verdict(spark):
    model = UrlModel.fit(make_df(spark, LABELLED_URL_SCHEMA, [("http://a.com/", True)]))
    assert to_sorted_tuples(
        model.judge(make_df(spark, "url string", [("b",)])), "verdict"
    ) == [("block",)]


def test_query_blocks_abusive_hosts_without_python_udfs(spark, medium_dir, capsys):
    verdicts_df = queries.url_verdicts(spark, medium_dir)
    verdicts_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "UDF" not in plan
    predicted_df = verdicts_df.where("rule IS NULL").selectExpr(
        "concat('x://', host) AS url", "verdict"
    )
    confusion_matrix = to_multiset(
        predicted_df.join(label_by_words(predicted_df).distinct(), "url"),
        "blocked",
        "verdict",
    )
    assert confusion_matrix[True, "block"] and not confusion_matrix[True, "allow"]
    assert confusion_matrix[False, "block"] <= 0.05 * confusion_matrix[False, "allow"]
