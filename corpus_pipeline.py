"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, sf_dir) and works on what the stage
before kept; its result is written as Parquet and read again, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm import exact_dedup, language_id, mixing, simhash_dedup
from loglens.llm.queries import placed_pieces
from loglens.session import read_table, stored

#: A language prediction below this probability is no language.
LEAST_CERTAIN = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is in a known language; texts without letters and undecided ones go.

    The model learns from the labelled documents at hand.  Without any, nothing can be identified
    and every document with text stays.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where("trim(text) != ''")
    found = language_id.identify_languages(docs, model)
    return found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_CERTAIN)).select(*docs.columns)


def _chosen(docs: DataFrame, kept: DataFrame, keys: list[str]) -> DataFrame:
    """One row of ``docs`` for each row of ``kept``, by ``keys`` (nulls match); of several, that with the smallest text."""
    # One column, in which nulls are equal, serves the join and the numbering: texts are shuffled once.
    key = F.struct(*keys).alias("_key")
    nth = F.row_number().over(Window.partitionBy("_key").orderBy(F.xxhash64("text"), "text"))
    same = docs.select("*", key).join(kept.select(key), "_key", "left_semi")
    return same.withColumn("_nth", nth).where("_nth = 1").drop("_nth", "_key")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document for each text (white space aside), the one with the smallest id."""
    kept = exact_dedup.exact_duplicates(docs).where("kept")
    marked = docs.withColumn("text_sha256", F.sha2(exact_dedup.normalised(F.col("text")), 256))
    return _chosen(marked, kept, ["doc_id", "text_sha256"]).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    kept = simhash_dedup.near_duplicates(docs).where("kept")
    marked = docs.withColumn("text_hash", simhash_dedup.text_hash(F.col("text")))
    return _chosen(marked, kept, ["doc_id", "text_hash"]).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that each source weighs the square root of its size, in random order."""
    return mixing.mix_sources(docs, mixing.repetition_rates(docs)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences; one row per piece."""
    return placed_pieces(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_identified),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
