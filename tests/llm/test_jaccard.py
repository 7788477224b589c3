"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from lotledger.llm import queries, shingles
from lotledger.llm.jaccard import JaccardJoin
from lotledger.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, collect_dicts, to_sorted_tuples


def ngrams(text, width):
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    )


def brute_force_components(texts, width, threshold):
    """Return connected-component rows and links between classes, using list indices as doc IDs."""
    shingle_sets = [ngrams(text, width) - {()} for text in texts]
    class_ids = {
        shingle_set: shingle_sets.index(shingle_set)
        for shingle_set in set(shingle_sets)
        if shingle_set
    }
    links = {
        (
            *sorted((class_ids[left], class_ids[right])),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(class_ids, 2)
        if not left.isdisjoint(right)
        and Fraction(len(left & right), len(left | right)) >= Fraction(str(threshold))
    }
    labels = [
        class_ids.get(shingle_set, doc_id)
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    for left, right, _ in links:
        min_label, max_label = sorted((labels[left], labels[right]))
        labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_set), labels[doc_id])
        for doc_id, shingle_set in enumerate(shingle_sets)
    ], sorted(links)


def make_near_duplicate_texts():
    """Generate near-duplicate texts above and below the similarity threshold.

    Also includes a chain of overlapping texts, texts sharing a passage and two-word-vocabulary texts.
    """
    rng = random.Random(1)
    passage = generate_text("passage", 60)
    texts = [
        replace_random_words(generate_text(group, 90), variant, variant % 5)
        for group in range(6)
        for variant in range(25)
    ]
    texts += [
        " ".join(generate_text("chain", 400).split()[start : start + 100])
        for start in range(0, 200, 6)
    ]
    texts += [
        f"{generate_text(prefix_length, prefix_length)} {passage}"
        for prefix_length in range(30)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(80)]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        *[generate_text(0, 90).upper()] * 25,
        "ONE",
        "école",
        "École",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "fragments", "busy"),
    [(4, 0.85, 8, 1000), (5, 0.8, 1, 3), (1, 0.5, 3, 20)],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, width, threshold, fragments, busy
):
    monkeypatch.setattr(shingles, "_BUSY_POSTINGS", busy)
    texts = make_near_duplicate_texts()
    join = JaccardJoin.of(documents(spark, texts), width, threshold, fragments)
    expected_components, expected_links = brute_force_components(
        texts, width, threshold
    )
    assert to_sorted_tuples(join.links()) == expected_links
    assert to_sorted_tuples(join.components()) == expected_components


def test_threshold_is_inclusive_and_exact(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words[:20]), " ".join(words[:17]), " ".join(words[40:60])]
    texts.append(" ".join(words[40:56]))
    join = JaccardJoin.of(documents(spark, texts), width=1, threshold=0.85)
    assert to_sorted_tuples(join.components()) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 20, 2),
        (3, 16, 3),
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(
    spark, sliced, monkeypatch
):
    original_verify = JaccardJoin._verify
    pair_counts = []

    def verify_spy(join, pairs):
        pair_counts.append(
            pairs.select("one.set_id", "other.set_id").distinct().count()
        )
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    texts = [
        replace_random_words(generate_text(1, 200), variant, min(variant, 3))
        for variant in range(600)
    ]
    components_df = JaccardJoin.of(documents(spark, texts)).components()
    assert to_multiset(components_df, "component_id") == {(0,): 600}
    assert sum(pair_counts) < 10 * len(texts)


def test_templated_texts_just_below_threshold_are_pruned_before_join(
    spark, monkeypatch
):
    original_meet = JaccardJoin._meet
    join_row_counts = []

    def meet_spy(join, postings, other_postings):
        join_row_counts.append(
            postings.join(other_postings.select("term"), "term").count()
        )
        return original_meet(join, postings, other_postings)

    monkeypatch.setattr(JaccardJoin, "_meet", meet_spy)
    template = " ".join(f"t{i}" for i in range(100))
    suffix_lengths = [6, 8, 10, *[20] * 300]
    suffixes = (
        " ".join(f"d{doc_id}w{i}" for i in range(n))
        for doc_id, n in enumerate(suffix_lengths)
    )
    texts = [f"{template} {suffix}" for suffix in suffixes]
    join = JaccardJoin.of(documents(spark, texts), width=1)
    assert (
        to_sorted_tuples(join.components()),
        to_sorted_tuples(join.links()),
    ) == brute_force_components(texts, 1, 0.8)
    assert max(join_row_counts) < 20 * len(texts)


def test_handles_null_and_duplicate_ids_long_texts_and_conflicting_columns(spark):
    long_text = generate_text("long", 150_000)
    texts = [
        long_text,
        replace_random_words(long_text, 1, 50),
        "a b",
        "a b",
        "a b",
        "c",
        None,
        "d",
    ]
    docs = documents(spark, texts, doc_id=[8, 9, None, 5, 5, 5, None, None])
    join = JaccardJoin.of(
        add_conflicting_columns(docs, "size", "fingerprint", "component_id")
    )
    assert to_multiset(join.components(), "doc_id", "component_id") == Counter(
        [(8, 8), (9, 8), (None, 5), (5, 5), (5, 5), (5, 5), (None, None), (None, None)]
    )
    assert to_multiset(join.classes(), "class_id")[(9,)] == 1


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_input_without_shingles_produces_no_links(spark, texts):
    components_df = JaccardJoin.of(documents(spark, texts)).components()
    assert to_sorted_tuples(components_df) == [
        (doc_id, 0, doc_id) for doc_id in range(len(texts))
    ]


def test_near_duplicate_groups_matches_brute_force(spark, small_dir):
    texts = [
        row["text"]
        for row in collect_dicts(
            read_table(spark, small_dir, "documents").sort("doc_id")
        )
    ]
    assert (
        to_sorted_tuples(queries.near_duplicate_groups(spark, small_dir))
        == brute_force_components(texts, 4, 0.85)[0]
    )
