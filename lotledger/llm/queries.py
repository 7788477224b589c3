"""Queries that run each operator on its full input table, as functions of `(spark, data_dir)`."""

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import mixing, packing, quality_rules, warc
from lotledger.llm.compression_quality import CompressionClassifier
from lotledger.llm.jaccard import JaccardJoin
from lotledger.llm.neighbours import LearnedIndex
from lotledger.llm.sharding import assign_shards, write_shards
from lotledger.llm.tables import read_table
from lotledger.llm.token_shards import Shard, TokenShards
from lotledger.llm.tokens import count_tokens, resolve_tokenizer_path
from lotledger.llm.urls import ALLOW, BLOCK, UrlRule, UrlModel, label_by_words
from lotledger.sources.scratch import new_folder

SEQUENCE_TOKENS = 4096
# The vocabulary used to count and pack the training mix, and its end-of-document token id.
TRAINING_VOCABULARY = "word_bpe_49k.json"
TRAINING_END_ID = 1

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def is_held_out() -> Column:
    """Return whether a `doc_id` is in the 20% holdout split reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_classifier(docs: DataFrame, data_dir: str) -> CompressionClassifier:
    """Fit a classifier on `docs` using the labels in `data_dir`, excluding the holdout split."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return CompressionClassifier.fit(docs, labels.where(~is_held_out()))


def sample_training_mix(docs: DataFrame) -> DataFrame:
    """Sample documents for the default training mix."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_VOCABULARY)
    return mixing.sample_documents(
        count_tokens(docs, tokenizer_path, ["doc_id", "source"])
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Return each document piece with its token `ids` and position in the packed sequences."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_VOCABULARY)
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path, TRAINING_END_ID, SEQUENCE_TOKENS
    )
    return packing.with_checksums(packing.pack_pieces(pieces, SEQUENCE_TOKENS)).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized token budget at 95% of maximum entropy, capped at two epochs."""
    return sample_training_mix(read_table(spark, data_dir, "documents"))


def compression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by how well it compresses with high- and low-quality dictionaries."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_classifier(docs, data_dir).classify(docs.select("doc_id", "text"))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that pass the length, repetition and per-language perplexity filters."""
    return quality_rules.judge(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens, splitting only longer documents."""
    return build_training_pieces(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin.of(docs, width=4, threshold=0.85).components()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five approximate nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return LearnedIndex.build(vectors).search(vectors.where("vec_id % 50 = 0"), count=5)


def nearest_embeddings_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recall of `nearest_embeddings` against brute-force search."""
    vectors = read_table(spark, data_dir, "embeddings")
    return LearnedIndex.build(vectors).recall(vectors.where("vec_id % 50 = 0"), count=5)


def wavelet_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids as wavelet matrices, and read back each document's offset and checksum."""

    def compute_checksums(shard: Shard, shard_start: int) -> dict:
        doc_offsets = shard.bounds
        doc_tokens = np.split(shard.matrix.decode(), doc_offsets[1:-1])
        return {
            "doc_id": shard.doc_ids,
            "start": shard_start + doc_offsets[:-1],
            "n_tokens": np.diff(doc_offsets),
            "ids_crc32": [zlib.crc32(token_ids) for token_ids in doc_tokens],
        }

    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    shards = TokenShards.write(
        docs, new_folder(spark, "tokens"), tokenizer_path, end_id=0
    )
    return shards.scan(
        compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def normalized_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, make them seekable, and read every record by offset."""
    streams = warc.write_pages(
        read_table(spark, data_dir, "pages"), new_folder(spark, "streams")
    )
    archive_dir = new_folder(spark, "archives")
    warc.normalize_archives(streams, archive_dir)
    records = warc.read_records(warc.read_index(spark, archive_dir), archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to 40 shards whose row counts differ by at most one, and read them back.

    The shard key is a hash of the text, so identical texts are co-located unless their shard
    reaches capacity before all of them are placed.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").withColumn(
        "key", F.xxhash64(text_bytes)
    )
    assigned = assign_shards(docs, ["key"], shards=40).drop("key")
    output_dir = new_folder(spark, "shards")
    write_shards(assigned, output_dir)
    written = spark.read.schema(assigned.schema).parquet(output_dir)
    size = (F.length(text_bytes).cast("long") + 16).alias("size")
    checksum = F.crc32(text_bytes).alias("text_crc32")
    balance_metric = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return written.select(
        "doc_id", size, checksum, balance_metric, "shard", "slot", grown_shard, "hops"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by the longest matching rule, falling back to boosted trees."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return UrlModel.fit(label_by_words(pages)).judge(pages, URL_RULES).drop("url")
