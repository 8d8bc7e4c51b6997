"""Each corpus operator over the tables of a folder, with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.llm import (classifier, extraction, languages, mixing, negatives, packing, passages,
                            phrases, rules, sharding, similarity, vectors, warc)
from campuslens.llm.shipping import ship_package
from campuslens.session import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of nearly equal bytes."""
    return (sharding.shard_by_bytes(_table(spark, data_dir, "documents"), 16)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.9 on 3-word shingles."""
    return similarity.similar_documents(_table(spark, data_dir, "documents"), words=3, threshold=0.9)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.mix_plan(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of at most 1024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file())


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All web pages written as WARC archives and read back, without their payloads."""
    archives = run_folder(spark, "archives")
    warc.write_warc(_table(spark, data_dir, "pages"), archives)
    return warc.read_warc(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules for every document, before and after the lines that its source repeats are removed."""
    return rules.check_quality(_table(spark, data_dir, "documents")).drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best inner products for every vector whose id is divisible by 50."""
    table = vectors.quantise(_table(spark, data_dir, "embeddings"))
    return vectors.top_k_search(table, table.where("vec_id % 50 = 0"), 5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, data_dir, "pages")
    return extraction.extract_text(pages, extraction.train_labeller(pages)).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def held_out(doc_id: str = "doc_id"):
    """A third of the documents, chosen by id, from which no label is learnt."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = classifier.train_classifier(docs, _table(spark, data_dir, "labels"),
                                        usable=~held_out())
    return classifier.score_texts(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = languages.train_identifier(docs.where(~held_out))
    return languages.identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For anchors and their 5 nearest rows of the same label, the 3 hardest other rows.

    Rows whose id is divisible by 7 first move to the next of 10 labels.
    """
    table = _table(spark, data_dir, "embeddings").withColumn(
        "label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return negatives.mine_negatives(table, F.col("vec_id") % 50 == 0)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
