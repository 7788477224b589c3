"""Temperature-based source mixing and document sampling.

A source with a fraction p of the tokens is weighted in proportion to p ** exponent. An exponent of
1 preserves the corpus distribution, and 0 weights all sources equally. Flatter distributions have
higher entropy but oversample small sources more.

Each source is then sampled in epochs until its token budget is exhausted. Documents are hashed into
blocks, and each epoch pseudo-randomly reshuffles the blocks and the documents within each block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.frames import running_total
from lotledger.operators.relational import explode_range
from lotledger.sources.scratch import materialize_as_parquet


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings. `max_epochs` takes precedence if it conflicts with `entropy`."""

    # Target entropy of the source weights, as a fraction of the entropy of uniform weights.
    entropy: float = 0.95
    # Maximum number of passes over any source.
    max_epochs: float = 2.0
    # Total tokens to sample; defaults to the corpus token count.
    budget: int | None = None
    block_documents: int = 1024
    seed: int = 0


def solve_exponent(
    sizes: np.ndarray, counts: np.ndarray, budget: int, config: MixConfig
) -> float:
    """Find the largest exponent that meets the entropy target, given `counts` sources per size.

    The exponent is increased further if needed to satisfy `max_epochs`. Entropy and repetition both
    decrease as the exponent grows, so each bound is found by bisection.
    """
    if budget > config.max_epochs * (sizes @ counts):
        raise ValueError(
            f"{budget} tokens need more than {config.max_epochs} epochs of all sources"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def exceeds_target_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ counts
        )
        return entropy > config.entropy * math.log(counts.sum())

    def exceeds_max_epochs(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() > config.max_epochs

    return (
        max(_bisect(exceeds_target_entropy), _bisect(exceeds_max_epochs))
        if len(sizes) > 1
        else 1.0
    )


def compute_source_weights(
    docs: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute each source's `tokens`, `weight` and token `budget` from `source` and `n_tokens`.

    Only the histogram of source sizes is collected to the driver. It has at most
    sqrt(2 * total tokens) rows, regardless of the source count. Sources with no tokens are dropped.
    """
    totals = docs.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    totals = materialize_as_parquet(totals.where(F.col("tokens") > 0))
    histogram = sorted(totals.groupBy("tokens").count().collect())
    budget = (
        sum(size * count for size, count in histogram)
        if config.budget is None
        else config.budget
    )
    sizes, counts = np.array(histogram, float).reshape(-1, 2).T
    exponent = solve_exponent(sizes, counts, budget, config) if histogram else 1.0
    weight = F.pow("tokens", exponent) / float(sizes**exponent @ counts)
    source_budget = F.least(
        F.round(weight * budget), F.col("tokens") * config.max_epochs
    ).cast("long")
    return totals.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": source_budget}
    )


def sample_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Sample rows of `doc_id`, `source` and `n_tokens`, returning one row per sampled occurrence.

    `start` is the document's token offset in its source's stream, and `progress` is the fraction of
    the budget used at that offset. Sorting by `progress` interleaves sources by weight. Documents
    are never truncated: one is included if its midpoint is within the budget, so each source is
    within half a document of its budget. Sample counts within a source differ by at most one.

    A null source is treated as its own source. Rows with zero or null `n_tokens` are never sampled.
    Duplicate rows are sampled separately. Other columns are ignored; empty input gives empty output.
    """
    docs = materialize_as_parquet(
        docs.select("doc_id", "source", "n_tokens").where(F.col("n_tokens") > 0)
    )
    n_blocks = max(math.ceil(docs.count() / config.block_documents), 1)
    source_weights = materialize_as_parquet(
        compute_source_weights(docs, config)
    ).withColumnRenamed("source", "weighed")
    weighted_docs = docs.join(
        source_weights, F.col("source").eqNullSafe(F.col("weighed"))
    ).drop("weighed")
    last_epoch = F.expr("(budget + tokens - 1) div tokens - 1")
    doc_epochs = explode_range(
        weighted_docs, "epoch", F.lit(0).cast("long"), last_epoch
    )

    def hash_with_seed(*columns: str) -> Column:
        return F.xxhash64(F.lit(config.seed), *columns)

    keyed_docs = doc_epochs.withColumn(
        "block", F.pmod(hash_with_seed("doc_id"), F.lit(n_blocks))
    ).withColumns(
        {
            "block_turn": hash_with_seed("source", "epoch", "block"),
            "turn": hash_with_seed("epoch", "doc_id"),
        }
    )
    sort_keys = ["epoch", "block_turn", "turn", "n_tokens"]
    docs_with_offsets = running_total(
        materialize_as_parquet(keyed_docs),
        ["source"],
        sort_keys,
        F.col("n_tokens"),
        "start",
    )
    return (
        docs_with_offsets.where(
            2 * F.col("start") + F.col("n_tokens") <= 2 * F.col("budget")
        )
        .withColumn("progress", F.col("start") / F.col("budget"))
        .select(
            *docs.columns, "epoch", "block", "start", "progress", "weight", "budget"
        )
    )


def _bisect(is_too_low: Callable[[float], bool]) -> float:
    """Return the smallest value in [0, 1] where `is_too_low` is false, or 1 if there is none."""
    low, high = 0.0, 1.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if is_too_low(mid) else (low, mid)
    return high
