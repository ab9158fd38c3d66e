"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage works on what the one before it kept, and leaves its result in the
cluster's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.llm import decontaminate, near_duplicates, pieces, pii, quality_rules
from landfall.llm.common import documents, stage
from landfall.llm.queries import vocabulary_file
from landfall.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules."""
    return quality_rules.keep_good(docs)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return decontaminate.drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    return pii.redacted(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as ids of vocabulary pieces."""
    encoded = pieces.encode(docs.select("doc_id", "text"), vocabulary_file("piece_bpe_32k.model"))
    return encoded.select("row.doc_id", "ids", "score", "others", "exact")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = documents(spark, sf_dir)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
