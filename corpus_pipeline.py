"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
full output of the previous stage. All but the last return only the columns of `documents`.
Null text is treated as empty, and a null language or source forms its own group. Filter results
are keyed by row content as well as id, so ids may be null or duplicated. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import quality_rules, queries
from lotledger.llm.jaccard import JaccardJoin
from lotledger.llm.tables import read_table
from lotledger.sources.scratch import materialize_as_parquet

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, and those outside their language's perplexity range."""
    docs = _with_content_id(docs)
    passing_ids = quality_rules.judge(docs).where("kept").select("doc_id")
    return _restored(docs.join(passing_ids, "doc_id", "semi"))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a quality score below 0.3.

    The classifier is trained on the unfiltered `documents` table, since the quality rules leave
    few negative examples.
    """
    classifier = queries.quality_classifier(
        read_table(spark, sf_dir, "documents"), sf_dir
    )
    return (
        classifier.classify(docs.select(*COLUMNS))
        .where("predicted = 1")
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of near-duplicates.

    Clusters are connected components at a Jaccard threshold of 0.8 over five-word shingles.
    """
    docs = _with_content_id(docs)
    components = JaccardJoin.of(docs).components()
    return _select_by_ids(
        docs, components.where("doc_id = component_id").select("doc_id").distinct()
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by temperature sampling, returning each document zero, one or two times."""
    docs = _with_content_id(docs)
    return _select_by_ids(docs, queries.sample_training_mix(docs).select("doc_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every piece of every row, including duplicate rows, to a 4096-token sequence.

    Pieces include their token `ids`, so `packing.assemble_sequences` can build one row per sequence.
    """
    return queries.build_training_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def _with_content_id(docs: DataFrame) -> DataFrame:
    """Replace `doc_id` with an (id, row hash) struct, so that only identical rows share a key."""
    content_hash = F.xxhash64(*COLUMNS, *(F.isnull(name) for name in COLUMNS)).alias(
        "content"
    )
    return docs.select(*COLUMNS).withColumn("doc_id", F.struct("doc_id", content_hash))


def _restored(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", F.col("doc_id.doc_id")).select(*COLUMNS)


def _select_by_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return one document per row of `doc_ids`, with its original id restored."""
    return _restored(docs.dropDuplicates(["doc_id"]).join(doc_ids, "doc_id"))
