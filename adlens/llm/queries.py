"""The training-data operators applied to a folder of tables.

Each function takes a session and a folder that holds ``documents``,
``embeddings``, ``pages`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import (
    bpe, clusters, filter_audit, html, jaccard, language, mixing, passages, pii, quality, secret_scan, toxicity, vectors,
)
from adlens.session import table_path


def vocabulary_path() -> str:
    """The word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_vocabulary_path() -> str:
    """The piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out() -> Column:
    """Whether a document is kept out of every fit, for measuring accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link all embeddings with a cosine similarity of 0.9 or more and group them."""
    return vectors.near_duplicates(spark.read.parquet(table_path(sf_dir, "embeddings")))


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document with a model fitted to the documents not held out."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    model = language.fit(docs.where(~held_out()), language.read_pieces(piece_vocabulary_path()))
    return (language.identify(docs, model, ["doc_id"])
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is worth keeping."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return quality.assess(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                       "n_repeat_words", "base_failed", "kept")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts, spans and a digest of the basic kinds."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return pii.span_report(docs, ["doc_id"])


def near_duplicate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that share most of their five-word shingles."""
    return jaccard.near_duplicates(spark.read.parquet(table_path(sf_dir, "documents")))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document: token counts and digests of ids and decoded text."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return bpe.round_trip_digests(docs, bpe.read_tokenizer(vocabulary_path()), ["doc_id"])


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that a document with a smaller id has as well."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return passages.remove_repeats(docs, digest=True).withColumnRenamed("kept", "kept_sha256")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents to target sizes per source: the words taken from each."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return (mixing.mix(docs.select("doc_id", "text", "source"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken")))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity with a model fitted to the labels not held out."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = toxicity.fit(docs, labels.where(~held_out()))
    return (toxicity.score(docs, model, ["doc_id"])
            .select("doc_id", held_out().alias("held_out"), "score", "predicted"))


def page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and other boilerplate."""
    return html.extract(spark.read.parquet(table_path(sf_dir, "pages")), ["page_id", "url"])


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster all embeddings around centroids: each one's cluster and how close it is."""
    return clusters.cluster(spark.read.parquet(table_path(sf_dir, "embeddings")))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five document filters removes in every order, per language."""
    return filter_audit.audit(spark.read.parquet(table_path(sf_dir, "documents")),
                              spark.read.parquet(table_path(sf_dir, "labels")))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts, spans and a digest of the basic kinds."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return secret_scan.span_report(docs, "doc_id")
