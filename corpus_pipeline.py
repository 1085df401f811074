"""A training corpus from raw documents: filtered, deduplicated, redacted and tokenised.

Each stage takes the session, the documents that the stage before kept, and the
folder of the corpus tables.  Its result is written as Parquet and read again
for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewise.llm import bpe, decontamination, near_duplicates, pii, toxicity
from pipewise.llm.tables import read, small_batches, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents with a toxicity score of 0.5 or more."""
    small_batches(spark)
    lexicon = toxicity.train_lexicon(spark, sf_dir)
    return docs.filter(toxicity.score(F.col("text"), lexicon) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    small_batches(spark)
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    return decontamination.without_benchmark_passages(docs, read(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in its place; ``n_chars`` follows the text."""
    small_batches(spark)
    return docs.withColumn("text", pii.redacted(F.col("text"), pii.train(docs))).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` (little-endian 32-bit integers) and ``n_tokens``; columns of these names are replaced."""
    small_batches(spark)
    ids = docs.withColumn("token_ids", bpe.encoded(F.col("text"), bpe.vocabulary(spark)))
    return ids.withColumn("n_tokens", F.floor(F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
