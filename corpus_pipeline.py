"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: junk goes, then exact copies, then near
copies, and the rest is tokenized and packed.  Stages hand over written tables, so a
lost executor costs a re-read of one table, not a rerun of the pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import exact_dedup, jobs, near_dedup, packing, quality, token_ids
from marketlens.session import new_run_dir
from marketlens.sources.sinks import materialize
from marketlens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    net = quality.fit(docs, jobs.training_labels(read_table(spark, sf_dir, "labels")))
    return quality.keep_good(docs, net, jobs.KEEP_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=3, radius=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the remaining documents, each with its place in a sequence."""
    return packing.pack(docs, token_ids.tokenizer_file())


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    at = new_run_dir(spark, "corpus_pipeline")
    for n, (_, stage) in enumerate(STAGES):
        docs = materialize(spark, stage(spark, docs, sf_dir), f"{at}/{n}")
    return docs
