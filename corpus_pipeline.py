"""From raw documents to token ids for language-model training.

Each stage takes what the one before kept, and is written before the next one
reads it, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import exact_dedup, jobs, language_id, mixing, sentencepiece, simhash
from starmart.sources.session import shared_dir
from starmart.sources.tables import read_table

# Below this, the network is not sure of any language.
MIN_LANGUAGE_CERTAINTY = 0.5


def known_language(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drops documents in no language that the labelled ones are in, and those without letters or with a NULL text.

    Documents in several such languages stay."""
    judged = language_id.identify(docs)
    return judged.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("lang_certainty") >= MIN_LANGUAGE_CERTAINTY)).select(docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keeps the longest of the documents whose texts are equal but for white space; NULL and blank texts count as one."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keeps the document with the smallest id of each group whose SimHash fingerprints are close."""
    return simhash.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Repeats or drops documents until the sources have their target shares."""
    return mixing.mixed_documents(docs, jobs.SOURCE_WEIGHTS, max_epochs=jobs.MAX_EPOCHS)


def token_ids(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Each document's piece ids; NULL for a NULL text."""
    return sentencepiece.encode(docs, jobs.load_pieces())


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed_sources),
    ("encoding", token_ids),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the last one's result."""
    folder = f"{shared_dir(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    docs = read_table(spark, source, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
