"""The corpus operators applied to the tables of a data folder.

Each function takes the session and a folder with one Parquet table per input
and runs one operator over a whole table. Where a table is better summed up than
copied, the result has counts and checksums in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsage.llm import (
    lexical, licences, mixing, neardup, neighbours, packing, pagetext, passages, patternpacking, quality, quality_signals, toxicity, wordpieces,
)

#: Labels of documents with this remainder are never learned from, so that accuracy can be measured on them.
HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"
TOXIC_FROM = 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents and keep one of each group."""
    return neardup.near_duplicates(read(spark, folder, "documents"))


def _labels(found: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licence notices in each document.

    ``base_labels`` are those of fixed phrases, ``labels`` also those of licence
    texts found in part. ``score`` is the largest share of a notice found.
    """
    found = licences.find_licences(read(spark, folder, "documents"))
    starts = F.transform("phrases", lambda x: x["start"])
    both = F.concat(F.transform("phrases", lambda x: F.struct(x["label"])), F.transform("spans", lambda x: F.struct(x["label"])))
    covered = F.coalesce(F.array_max(F.transform("spans", lambda x: x["covered"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        _labels(F.col("phrases")).alias("base_labels"), _labels(both).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.least(covered, F.lit(1.0))).alias("score"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return pagetext.extract_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that gives sources their target shares,
    in total and in which output shards."""
    mixed = mixing.mix_sources(read(spark, folder, "documents").select("doc_id", "text", "source"))
    shards = F.transform("draws", lambda draw: F.struct(draw["shard"].alias("shard"), draw["words"].alias("words")))
    taken = F.aggregate("shards", F.lit(0).cast("long"), lambda total, part: total + part["words"])
    return mixed.withColumn("shards", shards).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "shards")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the quality of each document by weighed rules.

    ``base_failed`` marks documents of fewer than 20 words and those of which more
    than 30 per cent repeat; they are never kept.
    """
    judged = quality.judge_texts(quality_signals.measure_texts(read(spark, folder, "documents")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("is_good")).alias("kept"), "good_probability",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 50 = 0"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cut all tokenised documents into training sequences; ``ids_crc32`` sums up a piece's token ids."""
    packed = packing.pack_documents(read(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_word_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words and greedy word pieces of each document."""
    return wordpieces.count_pieces(read(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model learned from the labels that are not held out."""
    docs = read(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, read(spark, folder, "labels").filter(~F.expr(HELD_OUT)))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every passage of 200 bytes or more that occurs elsewhere too; a checksum stands for what remains."""
    removed = passages.remove_repeats(read(spark, folder, "documents"))
    total = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return removed.select(
        "doc_id", "n_bytes", total.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, weighed by how rare the shared terms are."""
    return lexical.rank_documents(read(spark, folder, "benchmark"), read(spark, folder, "documents"), k=50)


def tightly_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all tokenised documents into few sequences; ``ids_crc32`` sums up a piece's token ids."""
    packed = patternpacking.pack_documents(read(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
