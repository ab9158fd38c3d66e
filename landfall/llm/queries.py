"""The corpus operators over a folder of tables: one result per operator.

Each function takes the session and the folder that holds the tables, applies
its operator to the whole table and returns a row per document or page.
Vocabulary files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (
    byte_pairs,
    decontaminate,
    html_text,
    language_model,
    line_quality,
    near_duplicates,
    pieces,
    quality_rules,
    ranked_search,
    shards,
    token_files,
)
from landfall.llm.common import documents
from landfall.sources.storage import new_run_folder
from landfall.sources.tables import read_table

SHARDS = 8


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """A part of the documents, from 0 on, by a checksum of their id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def line_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality by its lines. A fifth of the documents is
    held out from learning."""
    docs = documents(spark, folder)
    held_out = _fold(5) == 0
    field = line_quality.learn(docs, read_table(spark, folder, "labels"), ~held_out)
    scored = line_quality.score(docs, field)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document; a seventh is held out from learning."""
    held_out = _fold(7) == 2
    scored = language_model.score(documents(spark, folder), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document, and where."""
    return decontaminate.leaks(documents(spark, folder), read_table(spark, folder, "benchmark")).drop("key")


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as ids of vocabulary pieces, with the next best segmentations."""
    found = pieces.encode(documents(spark, folder).select("doc_id", "text"), vocabulary_file("piece_bpe_32k.model"))
    return found.select("row.doc_id", F.size("ids").alias("n_ids"), "ids", "score", "others", "exact")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of equal and near-duplicate texts."""
    return near_duplicates.classes(documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.extract(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it; shards hold about equal bytes."""
    dealt = shards.assign(documents(spark, folder), SHARDS)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to Arrow files, and read them back."""
    files = token_files.write_tokens(
        documents(spark, folder), new_run_folder(spark, "token-sequences"), vocabulary_file("byte_bpe_50k.json")
    )
    return token_files.read_documents(files)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures, and whether the quality rules keep it."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    judged = quality_rules.judge(documents(spark, folder), carry=["doc_id"])
    return judged.select("row.doc_id", *(F.col(n).cast("long") if n[:2] == "n_" or n == "word_chars" else n for n in names))


def byte_pair_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary, and decode the ids again."""
    ranks = vocabulary_file("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode(documents(spark, folder).select("doc_id", "text"), ranks)
    return byte_pairs.decode(encoded, ranks).select(
        "row.doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(documents(spark, folder), read_table(spark, folder, "benchmark"))
