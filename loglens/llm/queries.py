"""The corpus operators applied to a folder of tables, as functions of (spark, root).

Each query runs over whole tables and returns ids and digests, so results can be
compared without carrying texts around; the operators themselves return the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import byte_bpe, centroids, exact_dedup, language_id, lm_scoring, mixing, packing, repeated_text, simhash_dedup, url_filter
from loglens.session import read_table, stored


def score_against_good_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much each document reads like the ones labelled good and not toxic: doc_id, tokens, score (low is close)."""
    good = read_table(spark, root, "labels").where("quality = 1 AND toxic = 0")
    return lm_scoring.cross_entropy_difference(read_table(spark, root, "documents"), good)


def mix_document_sources(spark: SparkSession, root: str) -> DataFrame:
    """Documents repeated or left out so that each source weighs the square root of its size."""
    docs = read_table(spark, root, "documents")
    return mixing.mix_sources(docs, mixing.repetition_rates(docs))


#: Rules that people set for the crawl: host and path prefix.
BLOCKED_URLS = ["net/", "example.com/de/"]
ALLOWED_URLS = ["example.net/en/", "org/fr/"]


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its url: page_id, host, path, rule, verdict, mined_tokens, confidence.

    What the given rules agree on, such as a section that they block on several sites, is
    mined and applied to the urls that none of them fits.
    """
    pages = read_table(spark, root, "pages").select("page_id", "url")
    examples = url_filter.labelled_by_rules(pages, BLOCKED_URLS, ALLOWED_URLS)
    mined = url_filter.mine_url_rules(examples, min_support=0.01, min_confidence=0.95)
    return url_filter.judge_urls(pages, mined, BLOCKED_URLS, ALLOWED_URLS).drop("url")


def find_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for each text: doc_id, keep_id, group_size, kept, text_sha256."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with close SimHash fingerprints: doc_id, fingerprint (hex), component_id, kept."""
    found = simhash_dedup.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "kept")


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated strings of 100 bytes leaves: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    left = repeated_text.remove_repeated_text(read_table(spark, root, "documents"))
    return left.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    """
    return placed_pieces(read_table(spark, root, "documents"))


def placed_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` in their sequences, with a checksum in place of the token ids."""
    pieces = packing.token_pieces(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(pieces)


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document by a model that a third of the documents is held out from.

    Columns: doc_id, held_out, lang_pred, score.
    """
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds of k-means.

    Columns: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.
    """
    vectors = stored(centroids.integer_vectors(read_table(spark, root, "embeddings"), "embedding"), "integer-vectors")
    return centroids.cluster_vectors(vectors, centroids.starting_vectors(vectors, 8, seed=3), rounds=10)


def encode_and_decode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level token ids of every document, and the bytes that they give back.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids with spaces between them), decoded_sha256.
    """
    encoded = byte_bpe.encoded_documents(read_table(spark, root, "documents").select("doc_id", "text"), decoded=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
