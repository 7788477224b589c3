"""Exact Jaccard self-join on word n-grams, using vertical partitioning (Rong et al., 2017).

The global n-gram order is split into fragments with equal occurrence counts, which splits every set
into segments. A pair's overlap is counted per fragment, and the partial overlaps are summed. No
task holds a whole fragment or needs both full sets of a pair.

Only candidate pairs that can reach the threshold are verified. They must pass the prefix and
positional filters (Xiao et al., 2008) and the bitmap filter (Sandes et al., 2020). These filters
produce no false negatives. N-grams are compared by hashes of at least 48 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm import arrays, shingles
from lotledger.llm.arrays import lengths_to_offsets, changes
from lotledger.llm.shingles import SET_KEY
from lotledger.operators.components import connected_components
from lotledger.operators.relational import salted_join
from lotledger.sources.scratch import materialize_as_parquet

_BITMAP_WORDS = 8
_SETS_SCHEMA = """
    size long, fingerprint long, shared long, prefix array<long>, bitmap array<long>,
    segments array<struct<fragment: long, terms: array<long>>>
"""


@dataclass(frozen=True)
class JaccardJoin:
    """Finds near-duplicate documents by the Jaccard similarity of their shingle sets.

    `members` maps each document to its set, and `sets` holds the sets that may have a match.

    A document's set contains its distinct word n-grams, with ASCII letters lowercased. A text
    shorter than the n-gram width forms a single n-gram. Null or wordless text has an empty set and
    never matches. Per-document results have one row per input row, regardless of its id. Columns
    other than `doc_id` and `text` are ignored.
    """

    members: DataFrame
    sets: DataFrame
    threshold: Fraction

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        num_fragments: int = 8,
    ) -> JaccardJoin:
        """Prepare a self-join of (`doc_id`, `text`) rows with similarity at least `threshold`."""
        if width < 1 or num_fragments < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width and fragments must be positive, and the threshold up to 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        fingerprints = shingles.fingerprint(docs, width)
        shared_terms = materialize_as_parquet(
            shingles.find_shared_terms(docs, fingerprints, width, exact_threshold)
        )
        pivots = _choose_pivots(shared_terms, num_fragments)
        sets = shared_terms.dropDuplicates(SET_KEY)
        sets = sets.mapInArrow(
            lambda batches: _partition(batches, pivots, exact_threshold), _SETS_SCHEMA
        )
        sets = materialize_as_parquet(
            sets.withColumn("set_id", F.monotonically_increasing_id())
        )
        return cls(fingerprints.select("doc_id", *SET_KEY), sets, exact_threshold)

    def classes(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `class_id`, the smallest id with an identical set."""
        return self._label_members(self._representatives(), "class_id")

    def links(self) -> DataFrame:
        """Return every matching pair of classes as `class_id`, `other_id` and `similarity`.

        The output is quadratic in the size of a cluster of distinct near-duplicates.
        """
        postings = self._postings(self.sets.withColumn("group", F.col("set_id")))
        # The smaller set of a matching pair has enough remaining terms to match a set of its size.
        index_postings = postings.where(self._reaches(F.col("one.size")))
        left_key, right_key = (
            F.struct(f"{side}.size", f"{side}.set_id") for side in ("one", "other")
        )
        candidates = self._meet(postings, index_postings).where(right_key < left_key)
        class_ids = self.sets.join(self._representatives(), SET_KEY).select(
            "set_id", "class_id"
        )
        matches = self._verify(candidates).join(class_ids.toDF("one", "a"), "one")
        id_cols = F.least("a", "b").alias("class_id"), F.greatest("a", "b").alias(
            "other_id"
        )
        return matches.join(class_ids.toDF("other", "b"), "other").select(
            *id_cols, "similarity"
        )

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id`, its connected component's lowest id."""
        groups = self.sets.join(self._groups(), "set_id").select(*SET_KEY, "group")
        classes = materialize_as_parquet(
            self._representatives().join(groups, SET_KEY, "left")
        )
        grouped = classes.where(F.isnotnull("group"))
        ungrouped = classes.where(F.isnull("group"))
        min_ids = grouped.groupBy("group").agg(F.min("class_id").alias("class_id"))
        relabelled = salted_join(
            grouped.drop("class_id"), min_ids, ["group"], spread_by=SET_KEY
        )
        return self._label_members(
            relabelled.unionByName(ungrouped).drop("group"), "component_id"
        )

    def _groups(self) -> DataFrame:
        """Map each `set_id` to its component (`group`), skipping pairs known to be connected.

        The first pass compares every set with one leader for each of its rare terms, which connects
        a large cluster of near-duplicates in linear time. The second pass checks all candidate
        pairs that span different groups.
        """
        postings = self._postings(self.sets.withColumn("group", F.col("set_id")))
        # The set where a term ranks earliest has the lowest share of rarer terms, making it the
        # most representative leader.
        leader_rank = F.struct(F.col("one.rest") / F.col("one.size"), "one")
        leader = F.when(F.count("*") > 1, F.max(leader_rank)["one"]).alias("one")
        leaders = materialize_as_parquet(
            postings.groupBy("term").agg(leader).where(F.isnotnull("one"))
        )
        initial_groups = _group_linked_sets(
            self._verify(self._meet(postings, leaders)).select("one", "other")
        )

        group_id = F.coalesce("group", "set_id")
        grouped_sets = self.sets.drop("segments").join(initial_groups, "set_id", "left")
        grouped_sets = materialize_as_parquet(
            grouped_sets.withColumn("group", group_id)
        )
        postings = self._postings(grouped_sets)
        edges = self._verify(self._meet(postings, self._outsiders(postings)))
        groups = grouped_sets.select("set_id", "group")
        edges = edges.join(groups.toDF("one", "a"), "one").join(
            groups.toDF("other", "b"), "other"
        )
        merged_groups = _group_linked_sets(edges.select("a", "b")).toDF(
            "group", "merged"
        )
        final_groups = salted_join(
            groups, merged_groups, ["group"], "left", spread_by=["set_id"]
        )
        return final_groups.select(
            "set_id", F.coalesce("merged", "group").alias("group")
        )

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Build an inverted index of prefix `term` to set (`one`), with remaining term counts."""
        exploded = sets.select("*", F.posexplode("prefix").alias("place", "term"))
        remaining = (F.col("shared") - F.col("place")).alias("rest")
        posting = F.struct("set_id", "group", "size", "shared", remaining, "bitmap")
        return exploded.select("term", posting.alias("one"))

    def _outsiders(self, postings: DataFrame) -> DataFrame:
        """Return postings outside their term's largest group that could match its smallest set.

        Every cross-group match involves at least one of these postings. Texts whose unique words
        keep them below the threshold are pruned, no matter how many share the same template.
        """
        count = F.count("*").alias("count")
        min_size = F.min("size").alias("size")
        group_stats = (
            postings.select("term", "one.*")
            .groupBy("term", "group")
            .agg(count, min_size)
        )
        largest_group = F.max(F.struct("count", "group"))["group"].alias("largest")
        cross_group_terms = (
            group_stats.groupBy("term")
            .agg(largest_group, count, min_size)
            .where("count > 1")
        )
        joined = salted_join(
            postings,
            materialize_as_parquet(cross_group_terms),
            ["term"],
            spread_by=["one.set_id"],
        )
        is_candidate = (F.col("one.group") != F.col("largest")) & self._reaches(
            F.col("size")
        )
        return materialize_as_parquet(joined.where(is_candidate).select("term", "one"))

    def _meet(self, postings: DataFrame, other_postings: DataFrame) -> DataFrame:
        """Generate cross-group candidate pairs (`one`, `other`) that pass the filters."""
        left, right = F.col("one"), F.col("other")
        word_pairs = zip(
            *(
                [side["bitmap"][i] for i in range(_BITMAP_WORDS)]
                for side in (left, right)
            )
        )
        hamming_distance = sum(F.bit_count(a.bitwiseXOR(b)) for a, b in word_pairs)
        bitmap_bound = F.shiftright(
            left["shared"] + right["shared"] - hamming_distance, 1
        )
        max_overlap = F.least(left["rest"], right["rest"], bitmap_bound)
        pairs = salted_join(
            postings,
            other_postings.toDF("term", "other"),
            ["term"],
            spread_by=["one.set_id"],
        )
        is_cross_group = left["group"] != right["group"]
        return pairs.where(
            is_cross_group & self._suffices(max_overlap, left["size"] + right["size"])
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and keep the pairs that meet the threshold."""
        set_ids = F.col("one.set_id"), F.col("other.set_id")
        pairs = pairs.select(
            F.least(*set_ids).alias("one"),
            F.greatest(*set_ids).alias("other"),
            (F.col("one.size") + F.col("other.size")).alias("sizes"),
        )
        segments = self.sets.select("set_id", F.inline("segments"))
        # Spark splits skewed partitions in these joins when one set has many candidates.
        partial_overlaps = (
            materialize_as_parquet(pairs.distinct())
            .join(segments.toDF("one", "fragment", "ours"), "one")
            .join(segments.toDF("other", "fragment", "theirs"), ["other", "fragment"])
            .withColumn("overlap", F.size(F.array_intersect("ours", "theirs")))
        )
        overlap = F.col("overlap")
        size_sum = F.col("sizes")
        return (
            partial_overlaps.groupBy("one", "other", "sizes")
            .agg(F.sum(overlap).alias("overlap"))
            .where(self._suffices(overlap, size_sum))
            .select(
                "one", "other", (overlap / (size_sum - overlap)).alias("similarity")
            )
        )

    def _reaches(self, other_size: Column) -> Column:
        """Check whether a posting has enough remaining terms to match a set of `other_size`."""
        return self._suffices(F.col("one.rest"), F.col("one.size") + other_size)

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )

    def _representatives(self) -> DataFrame:
        non_empty = self.members.where(F.col("size") > 0)
        return non_empty.groupBy(*SET_KEY).agg(F.min("doc_id").alias("class_id"))

    def _label_members(self, classes: DataFrame, output_col: str) -> DataFrame:
        labelled = salted_join(
            self.members, classes, SET_KEY, "left", spread_by=["doc_id"]
        )
        label = F.coalesce("class_id", "doc_id").alias(output_col)
        return labelled.select("doc_id", F.col("size").alias("n_shingles"), label)


def _group_linked_sets(edges: DataFrame) -> DataFrame:
    return connected_components(edges).toDF("set_id", "group")


def _choose_pivots(shared_terms: DataFrame, num_fragments: int) -> np.ndarray:
    """Choose the terms where fragments start. They affect load balancing only, never results."""
    sampled_term = F.get("terms", F.pmod("fingerprint", F.size("terms")).cast("int"))
    fractions = [i / num_fragments for i in range(num_fragments)]
    quantiles = (
        shared_terms.agg(F.percentile_approx(sampled_term, fractions, 1000)).first()[0]
        or []
    )
    return np.array(quantiles[1:], np.int64)


def _partition(
    batches: Iterable[pa.RecordBatch], pivots: np.ndarray, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Split each set's terms into segments, and compute its prefix and bitmap for filtering."""
    for batch in batches:
        terms = batch["terms"].flatten().to_numpy()
        sizes = batch["size"].to_numpy()
        shared_counts = batch["terms"].value_lengths().to_numpy().astype(np.int64)
        offsets = lengths_to_offsets(shared_counts)
        row_ids = arrays.offsets_to_run_ids(offsets)
        fragment_ids = np.searchsorted(pivots, terms, "right")

        # Prefix filter: the overlap required for a match guarantees a common term in this prefix.
        prefix_lengths = (
            shared_counts + (-sizes * threshold.numerator // threshold.denominator) + 1
        )
        prefixes = terms[arrays.concat_ranges(offsets[:-1], prefix_lengths)]
        # Each term flips one bit, so Hamming distance is a lower bound on the symmetric difference.
        bitmaps = np.zeros((len(batch), _BITMAP_WORDS), np.int64)
        np.bitwise_xor.at(
            bitmaps, (row_ids, (terms >> 6) % _BITMAP_WORDS), 1 << (terms & 63)
        )
        starts = np.flatnonzero(changes(row_ids) | changes(fragment_ids))
        segment_fields = [
            fragment_ids[starts],
            pa.ListArray.from_arrays(np.append(starts, len(terms)), terms),
        ]
        segments = pa.StructArray.from_arrays(segment_fields, ["fragment", "terms"])
        bitmap_offsets = _BITMAP_WORDS * np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "size": sizes,
                "fingerprint": batch["fingerprint"],
                "shared": shared_counts,
                "prefix": pa.ListArray.from_arrays(
                    lengths_to_offsets(prefix_lengths), prefixes
                ),
                "bitmap": pa.ListArray.from_arrays(bitmap_offsets, bitmaps.ravel()),
                "segments": pa.ListArray.from_arrays(
                    np.searchsorted(starts, offsets), segments
                ),
            }
        )
