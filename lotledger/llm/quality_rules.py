"""Quality filters for documents that are too short, too repetitive, or perplexity outliers.

Gibberish and text in the wrong language have higher perplexity than prose; templates and lists have
lower. Each language therefore gets an accepted perplexity band around its median. Both per-byte and
per-word bands apply, because padding words with predictable characters can leave either unchanged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm import arrays
from lotledger.llm.arrays import TextBuffer, byte_class, run_sums
from lotledger.llm.kneser_ney import KneserNeyModel
from lotledger.sources.scratch import materialize_as_parquet

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_REPEAT_WIDTH = 3
_SYMBOLS = byte_class(b"#*$%&|<>")
# UTF-8 leading bytes, excluding ASCII whitespace.
_WORD_CHARACTERS = byte_class({*range(0x80), *range(0xC0, 0x100)} - set(b" \t\n\v\f\r"))

# Compare log perplexities, which also stay finite for extremely long words.
_MEASURES = ("bits_per_byte", "bits_per_word")
# Relative width of the histogram bins used to compute bands. Binning bounds the rows per language.
_BIN_WIDTH = 0.0005
# Median absolute deviation (MAD) of a normal distribution, in standard deviations.
_MAD_OF_NORMAL = 0.6745
# Minimum spread as a fraction of the median, for languages with few or very similar texts.
_LEAST_SPREAD = {"bits_per_byte": 0.015, "bits_per_word": 0.03}


def judge(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    lower_sigmas: float = 6.0,
    upper_sigmas: float = 4.0,
) -> DataFrame:
    """Return text counts, perplexity and a `kept` flag for each (`doc_id`, `text`, `lang`) row.

    `base_failed` marks documents with under 50 words, or with over half of them in repeated
    trigrams. The remaining documents define their language's bands, from `lower_sigmas` robust
    standard deviations below the median log perplexity to `upper_sigmas` above it, and are kept if
    they fall within both bands.

    Exact duplicates count once in the model and the bands, so they do not affect filtering. Near
    duplicates lower the perplexity of good text under a model fitted to the same corpus, so the
    lower margin is wider.

    The model is fitted to `docs` unless one is given. A null text is treated as empty, and a null
    `lang` as a separate language. Each input row produces one output row, including duplicates.
    Other columns are ignored.
    """
    model = model or KneserNeyModel.fit(docs)
    log_perplexity = F.log2("perplexity")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    scored = materialize_as_parquet(
        model.score(docs, ["doc_id", "lang"], counts=text_counts).withColumns(
            {
                "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive,
                "bits_per_byte": log_perplexity,
                "bits_per_word": log_perplexity
                * F.col("n_predicted")
                / (F.col("n_words") + 1),
            }
        )
    )
    distinct_scores = (
        scored.where(~F.col("base_failed")).select("lang", *_MEASURES).distinct()
    )
    bands = materialize_as_parquet(
        compute_perplexity_bands(
            distinct_scores, lower_sigmas, upper_sigmas
        ).withColumnRenamed("lang", "band_lang")
    )
    same_language = F.col("lang").eqNullSafe(F.col("band_lang"))
    passes_filters = ~F.col("base_failed")
    for measure in _MEASURES:
        band = F.col("bands")[measure]
        passes_filters &= F.col(measure).between(band.lowest, band.highest)
    return scored.join(bands, same_language, "left").select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passes_filters.alias("kept"),
        "lang",
        "perplexity",
        *_MEASURES
    )


def compute_perplexity_bands(
    scored: DataFrame, lower_sigmas: float, upper_sigmas: float
) -> DataFrame:
    """Return a `bands` map per `lang`, from each measure to its `lowest` and `highest` bounds."""
    binned_bits = F.exp(
        F.round(F.ln(F.greatest("bits", F.lit(1e-6))) / _BIN_WIDTH) * _BIN_WIDTH
    )
    unpivoted = scored.unpivot("lang", list(_MEASURES), "measure", "bits")
    histogram = unpivoted.groupBy("lang", "measure", binned_bits.alias("bits")).count()

    def weighted_median(value: Column) -> Column:
        return F.percentile(value, 0.5, F.col("count"))

    median = F.col("centre")
    measure_window = Window.partitionBy("lang", "measure")
    min_spread_ratios = F.create_map(
        *(F.lit(item) for entry in _LEAST_SPREAD.items() for item in entry)
    )
    robust_stddev = weighted_median(F.abs(F.col("bits") - median)) / _MAD_OF_NORMAL
    spread = F.greatest("deviation", min_spread_ratios[F.col("measure")] * median)
    lower_bound = median - lower_sigmas * spread
    upper_bound = median + upper_sigmas * spread
    band = F.struct(
        "measure", F.struct(lower_bound.alias("lowest"), upper_bound.alias("highest"))
    )
    return (
        histogram.withColumn(
            "centre", weighted_median(F.col("bits")).over(measure_window)
        )
        .groupBy("lang", "measure", "centre")
        .agg(robust_stddev.alias("deviation"))
        .groupBy("lang")
        .agg(F.map_from_entries(F.collect_list(band)).alias("bands"))
    )


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `COUNT_COLUMNS` for each text, splitting words on ASCII whitespace.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts
    words covered by trigrams that occur more than once in the text, including the first occurrence.
    """
    texts = TextBuffer.of(column)
    words, word_offsets = texts.words()
    spans = zip(texts.bounds.tolist(), texts.bounds[1:].tolist())
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": run_sums(texts.matches(_WORD_CHARACTERS), texts.bounds),
        "n_symbols": run_sums(texts.matches(_SYMBOLS), texts.bounds),
        "n_dup_lines": np.int64(
            [_count_duplicate_lines(texts.data[start:end]) for start, end in spans]
        ),
        "n_repeat_words": run_sums(
            _repeated_window_mask(words, word_offsets), word_offsets
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    ngram_counts = np.maximum(np.diff(word_offsets) - _REPEAT_WIDTH + 1, 0)
    starts = arrays.concat_ranges(word_offsets[:-1], ngram_counts)
    # Salt each hash with its text's index so identical n-grams in different texts do not match.
    ngram_hashes = arrays.window_hashes(words, starts, _REPEAT_WIDTH)
    ngram_hashes += np.repeat(
        np.arange(len(ngram_counts), dtype=np.uint64), ngram_counts
    )
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(~arrays.changes(ngram_hashes[order]))
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
    ]
    mask = np.zeros(len(words), bool)
    mask[repeated_starts[:, None] + np.arange(_REPEAT_WIDTH)] = True
    return mask
