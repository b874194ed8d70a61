"""The corpus operators as jobs: each reads whole tables of a source folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import exact_dedup, language_id, licenses, mixing, pii, sentencepiece, sharding, simhash, spelling, substring_dedup, topk, url_filter, whitening

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
URL_RULES = (
    url_filter.PrefixRule("allow", "org", "/"),
    url_filter.PrefixRule("block", "example.org", "/es/"),
    url_filter.PrefixRule("block", "example.org", "/en/1"),
    url_filter.PrefixRule("allow", "com", "/fr/"),
    url_filter.PrefixRule("block", "com", "/de/"),
)
SHARDS = 24
PIECE_MODEL = "piece_bpe_32k.model"


def load_pieces(folder: str | None = None) -> sentencepiece.Pieces:
    """The vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return sentencepiece.Pieces.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Documents without the passages of 50 words or more that earlier documents hold."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return substring_dedup.drop_repeated_passages(docs).withColumn("n_removed", F.size("removed"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """How often a training mix takes each document, for target weights per source."""
    return mixing.mix(read_table(spark, source, "documents"), SOURCE_WEIGHTS, MAX_EPOCHS) \
        .select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Each document's predicted language."""
    return language_id.identify(read_table(spark, source, "documents"), keep=["doc_id"]) \
        .select("doc_id", "held_out", "lang_pred", "score")


def document_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Each document's piece ids, and whether they decode to the same text."""
    return sentencepiece.encode(read_table(spark, source, "documents"), load_pieces())


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Which document stays for each text, white space aside."""
    return exact_dedup.exact_duplicates(read_table(spark, source, "documents")).withColumnRenamed("digest", "text_sha256")


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Which pages to crawl or keep, by URL."""
    return url_filter.filter_urls(read_table(spark, source, "pages"), URL_RULES)


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, source, "documents"))


def license_notices(spark: SparkSession, source: str) -> DataFrame:
    """Licence notices in each document."""
    return licenses.scan_licenses(read_table(spark, source, "documents"))


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Where each document holds personal data, with a digest of what the plain patterns find."""
    found = pii.find_personal_data(read_table(spark, source, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, source, "embeddings")
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """The shard of each document and its place there; shards have about equal bytes."""
    dealt = sharding.assign_shards(read_table(spark, source, "documents"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Which words of the documents are variants of a more frequent one, with some misspellings added."""
    return spelling.spelling_variants(spelling.word_counts(read_table(spark, source, "documents"), min_length=6, min_count=5, typo_rate=199))


def whitened_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Every vector along the 16 directions in which the vectors vary most, scaled to unit variance."""
    return whitening.whiten(read_table(spark, source, "embeddings"))
