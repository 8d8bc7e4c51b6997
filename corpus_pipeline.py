"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept.  ``run`` writes every stage's result as
Parquet and reads it again, so that a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.llm import classifier, mixing, packing, passages, similarity
from campuslens.llm.jobs import held_out, tokenizer_file
from campuslens.llm.shipping import ship_package
from campuslens.session import run_folder


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    ship_package(spark)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return classifier.keep_good(docs, classifier.train_classifier(docs, labels, usable=~held_out()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group with a similarity of 0.8 on 5-word shingles."""
    ship_package(spark)
    return similarity.drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document holds as well."""
    ship_package(spark)
    return (passages.drop_repeated_passages(docs)
            .withColumn("n_chars", F.char_length("text").cast("long")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes each document as often as its source's weight asks for."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the tokens of all documents into sequences of at most 1024."""
    ship_package(spark)
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicate documents", drop_near_duplicates),
    ("shared passages", remove_shared_passages),
    ("source mix", mix_sources),
    ("packed sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the packed sequences."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
