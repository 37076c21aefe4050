"""From raw documents to token ids: the corpus pipeline.

Each stage is a function of (spark, docs, folder). Its result is written as
Parquet and read back as the documents of the next stage, so a lost executor
costs at most the stage it was working on. All stages but the last return the
columns of ``documents``.

No stage changes a column other than ``text`` and ``n_chars``, whatever further
columns the documents have. Rows without text stay (as do those without a
``doc_id``), since no stage finds fault with them; the mix takes them as size 0, so
it leaves them out. Equal rows become one among the near-duplicates; rows that
merely share a ``doc_id`` don't. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import bpe, jaccard, mixing, pii, toxicity
from adlens.llm.queries import held_out, vocabulary_path
from adlens.session import scratch_path, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out())
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return jaccard.keep_one(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count their characters again."""
    return pii.mask(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target weight."""
    return mixing.take(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into token ids, beside the text that these decode to."""
    return bpe.encode_and_decode(docs, bpe.read_tokenizer(vocabulary_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the last one's result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
