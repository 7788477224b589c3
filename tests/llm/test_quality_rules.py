"""Tests for text counts, the Kneser-Ney model and per-language perplexity thresholds."""

import math
import random
import string
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.llm import kneser_ney, quality_rules, queries
from lotledger.llm.kneser_ney import KneserNeyModel
from lotledger.llm.quality_rules import COUNT_COLUMNS, text_counts
from lotledger.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, collect_dicts, to_sorted_tuples


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


class ReferenceKneserNeyModel:
    """Dictionary-based interpolated modified Kneser-Ney model, trained on deduplicated texts."""

    def __init__(self, texts, order):
        self.order = order
        self.discounts = {}
        self.following = defaultdict(dict)
        distinct_texts = {text or "" for text in texts}
        counts = Counter(ngram for text in distinct_texts for ngram in self.grams(text))
        for ngram_order in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            self.discounts[ngram_order] = [0] + [
                self.discount(count_of_counts, k) for k in (1, 2, 3)
            ]
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discount(count_of_counts, k):
        if count_of_counts[k] and count_of_counts[1]:
            estimate = (
                k
                - (k + 1)
                * count_of_counts[1]
                / (count_of_counts[1] + 2 * count_of_counts[2])
                * count_of_counts[k + 1]
                / count_of_counts[k]
            )
            if 0 < estimate < k:
                return estimate
        return k / 2

    def grams(self, text):
        symbols = ["start"] * (self.order - 1) + list((text or "").encode()) + ["end"]
        return list(zip(*(symbols[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / 255
        lower_order_prob = self.probability(ngram[1:])
        successor_counts = self.following.get(ngram[:-1])
        if not successor_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = successor_counts.get(ngram[-1], 0)
        discounted_mass = sum(
            discounts[min(frequency, 3)] for frequency in successor_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(successor_counts.values())

    def perplexity(self, text):
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab#é \n\r ", max_size=60), min_size=1, max_size=5))
def test_text_counts_match_reference(texts):
    counts = text_counts(pa.array(texts + EDGE_CASE_TEXTS, pa.string()))
    assert list(zip(*counts.values())) == [
        plain_counts(text) for text in texts + EDGE_CASE_TEXTS
    ]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel([generate_text(seed) for seed in range(5)], 3)
    for context in (b"th", b"zz", b" t"):
        total = sum(
            model.probability((*context, symbol)) for symbol in [*range(254), "end"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 4, 7])
def test_broadcast_and_sharded_perplexities_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "_SHARD_ENTRIES", 500)
    training_texts = {
        lang: [generate_text(seed, 60, lang) for seed in range(12)]
        for lang in ("en", "de")
    }
    training_texts[None] = EDGE_CASE_TEXTS
    rows = [(text, lang) for lang, texts in training_texts.items() for text in texts]
    model = KneserNeyModel.fit(
        documents(spark, [text for text, _ in rows], lang=[lang for _, lang in rows]),
        order,
    )

    rows += [
        (generate_text(99), "en"),
        (generate_text(99), "de"),
        (generate_text(99), "unknown"),
        ("?", "en"),
    ]
    docs = documents(spark, [text for text, _ in rows], lang=[lang for _, lang in rows])
    reference_models = {
        lang: ReferenceKneserNeyModel(training_texts.get(lang, []), order)
        for lang in dict(rows).values()
    }
    reference_models |= {
        lang: ReferenceKneserNeyModel(texts, order)
        for lang, texts in training_texts.items()
    }
    broadcast_scores = to_sorted_tuples(
        model.score(docs, ["doc_id"]), "doc_id", "perplexity"
    )
    expected = [reference_models[lang].perplexity(text) for text, lang in rows]
    assert [perplexity for _, perplexity in broadcast_scores] == pytest.approx(
        expected, rel=1e-5
    )
    sharded_scores_df = model.score(docs, ["doc_id"], broadcast_entries=0)
    assert (
        to_sorted_tuples(sharded_scores_df, "doc_id", "perplexity") == broadcast_scores
    )


def test_full_ngram_table_is_flushed_without_losing_counts(monkeypatch):
    monkeypatch.setattr(kneser_ney, "_SLOT_BITS", 8)
    monkeypatch.setattr(kneser_ney, "_STEP", 50)
    texts = [generate_text(seed) for seed in range(5)]
    batches = list(
        kneser_ney._count_ngrams([pa.record_batch({"seed": [7] * 5, "text": texts})], 4)
    )
    totals = (
        pa.Table.from_batches(batches).group_by("gram").aggregate([("count", "sum")])
    )
    expected = Counter(
        ngram for text in texts for ngram in ReferenceKneserNeyModel([], 4).grams(text)
    )
    assert len(batches) > 5
    assert sorted(totals["count_sum"].to_pylist()) == sorted(expected.values())


def test_save_and_load_preserves_scores(spark, tmp_path):
    docs = documents(spark, [generate_text(seed) for seed in range(5)])
    path = str(tmp_path / "model")
    model = KneserNeyModel.fit(docs)
    model.save(path)
    loaded_model = KneserNeyModel.load(spark, path)
    assert to_sorted_tuples(loaded_model.score(docs, ["doc_id"])) == to_sorted_tuples(
        model.score(docs, ["doc_id"])
    )


def test_rejects_high_and_low_perplexity_outliers_per_language(spark):
    rng = random.Random(1)
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(200)
    )
    low_entropy_text = " ".join(rng.choices(SYLLABLES["en"], k=200))
    texts = [gibberish, low_entropy_text, generate_text("misplaced", 200, "de")]
    texts += [
        generate_text(seed, 200, lang) for lang in ("en", "de") for seed in range(60)
    ]
    texts += [generate_text(0, 200)] * 60
    docs = documents(spark, texts, lang=["en"] * 63 + ["de"] * 60 + ["en"] * 60)
    results = collect_dicts(quality_rules.judge(docs).sort("doc_id"))
    assert not any(row["base_failed"] for row in results)
    assert [row["doc_id"] for row in results if not row["kept"]] == [0, 1, 2]
    bits_per_word = [row["bits_per_word"] for row in results]
    assert bits_per_word[1] < bits_per_word[3] < bits_per_word[0]


def test_heavy_duplication_does_not_change_scores_or_filter_results(spark):
    # The spam text is synthetic.
    rng = random.Random(1)
    symbol_runs = ("".join(rng.choices("#$*%", k=3)) for _ in range(120))
    spam = " ".join(
        f"{word} {symbols}"
        for word, symbols in zip(generate_text("spam").split(), symbol_runs)
    )
    texts = [spam, *(generate_text(seed, 200) for seed in range(60))]
    baseline_results = collect_dicts(quality_rules.judge(documents(spark, texts)))
    doc_ids = [*range(len(texts)), *[0, 1] * 58]
    duplicated_results = collect_dicts(
        quality_rules.judge(
            documents(spark, [texts[doc_id] for doc_id in doc_ids], doc_id=doc_ids)
        )
    )
    result_counts = to_multiset(duplicated_results, "doc_id", "base_failed", "kept")
    assert (
        result_counts[0, False, False]
        == result_counts[1, False, True]
        == len(doc_ids) / 3
    )
    assert set(to_multiset(duplicated_results)) == set(to_multiset(baseline_results))


def test_base_rules_handle_boundary_values_and_edge_case_rows(spark):
    words = [f"w{i}" for i in range(60)]
    half_repeated = words[:15] * 2 + words[15:45]
    texts = [
        " ".join(doc_words)
        for doc_words in (words[:49], words[:50], half_repeated, half_repeated[:-1])
    ]
    texts += [" ".join(map(str, range(200_000))), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    doc_ids = [0, 1, 2, 3, 4] + [None] * 2 * len(EDGE_CASE_TEXTS)
    docs = documents(
        spark, texts, doc_id=doc_ids, lang=["a", None, "b", "c", "d"] + [None] * 22
    )
    results = collect_dicts(
        quality_rules.judge(
            add_conflicting_columns(docs, "kept", "seed", "n_words", "bands")
        )
    )
    assert to_multiset(results, *COUNT_COLUMNS) == Counter(map(plain_counts, texts))
    assert to_multiset(results, "doc_id", "base_failed", "kept") == Counter(
        (doc_id, doc_id not in (1, 2, 4), doc_id in (1, 2, 4)) for doc_id in doc_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(quality_rules.judge(documents(spark, []))) == []


def test_perplexity_filter_keeps_high_quality_and_rejects_most_low_quality_documents(
    spark, medium_dir
):
    result_df = queries.perplexity_verdicts(spark, medium_dir).where("NOT base_failed")
    confusion_matrix = to_multiset(
        result_df.join(read_table(spark, medium_dir, "labels"), "doc_id"),
        "quality",
        "kept",
    )
    assert confusion_matrix[1, False] <= 0.03 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 2 * confusion_matrix[0, True]
