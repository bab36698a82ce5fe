"""Jobs over the tables of a folder, one for each operator.

Each takes a session and the folder that holds ``<table>.parquet``, applies its operator to
the whole table with production settings, and returns one row per document, place or
neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (bpe, exact_dedup, language_model, licenses, near_dedup, neighbors, packing, quality,
                            sharding, token_files, token_ids)
from marketlens.session import new_run_dir
from marketlens.sources.tables import read_table

KEEP_FROM = 0.3
SHARDS = [f"shard-{n:03d}" for n in range(64)]


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels of documents whose id, written in decimal, has a CRC-32 that five does not
    divide; the others are held out to measure the classifier."""
    return labels.where(~held_out("doc_id"))


def held_out(id_col: str) -> F.Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def nearest_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbors.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def license_notices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place in the documents that holds a known license notice."""
    return licenses.scan(read_table(spark, data_dir, "documents"))


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good, learned from labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    net = quality.fit(docs, training_labels(read_table(spark, data_dir, "labels")))
    return quality.score(docs, net).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def document_likelihood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's pseudo-likelihood under a word model of all documents."""
    return language_model.train_and_score(read_table(spark, data_dir, "documents"))


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of 4,096 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), token_ids.tokenizer_file(), text_bytes=8_000_000,
                        words=700_000)


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each set of equal texts."""
    return exact_dedup.mark_exact_copies(read_table(spark, data_dir, "documents"))


def subword_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's encoding and its decoding."""
    return bpe.digests(read_table(spark, data_dir, "documents"), token_ids.tokenizer_file())


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in few bits."""
    found = near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def shard_assignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among 64."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"), SHARDS)


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' tokens to searchable files; return each one's place as read back."""
    path = f"{new_run_dir(spark, 'token_files')}/shards"
    token_files.write_token_shards(read_table(spark, data_dir, "documents"), path, token_ids.tokenizer_file())
    return token_files.read_token_shards(spark, path)
