"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes the session, the documents that the stage before it kept and
the folder of the input tables. It is written out before the next one starts,
so a lost executor costs one stage at most. All stages but the last return the
columns of the documents table.

Documents need ``doc_id``, ``text`` and ``source``; further columns may have any
name and are carried along. A null text counts as empty: it is never toxic, a
copy of another, or cut. Rows that share an id are copies of one document and
fare alike. An empty table passes through all stages. Texts are used whole.
"""

from __future__ import annotations

import gc
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tagsage.llm import mixing, neardup, packing, passages, queries, toxicity
from tagsage.sources.snapshots import work_root


def _whole(docs: DataFrame) -> DataFrame:
    """Each document whole in one column ``doc``, beside what the stages read, so that no further column can clash with theirs."""
    return docs.select("doc_id", "text", "source", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))


def _documents(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the text of ``rows`` and its character count."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*(new[c].alias(c) if c in new else F.col(f"doc.`{c}`") for c in docs.columns))


@F.pandas_udf(StringType())
def _readable(kept: pd.Series) -> pd.Series:
    """The text of some bytes, without parts of characters."""
    return kept.map(lambda raw: bytes(raw).decode("utf-8", "ignore"))


def _clear_finished(spark: SparkSession) -> None:
    """Have Spark delete what finished stages left on disk.

    It drops shuffle files and checkpoints once the driver has collected the
    objects they belong to as garbage, which may otherwise be long after.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are probably toxic."""
    labels = queries.read(spark, sf_dir, "labels").filter(~F.expr(queries.HELD_OUT))
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    toxic = scores.filter(F.col("score") >= queries.TOXIC_FROM).select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _clear_finished(spark)
    others = neardup.near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; documents of which nothing is left go.

    A cut may fall inside a character; what is left of such a character goes too.
    """
    _clear_finished(spark)
    cut = passages.remove_repeats(docs.select("doc_id", "text")).filter(F.size("spans") > 0)
    cut = cut.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("of"), _readable("kept").alias("rest"))
    joined = _whole(docs).join(cut, F.col("doc_id") == F.col("of"), "left")
    text = F.when(F.col("of").isNull(), F.col("text")).otherwise(F.col("rest"))
    return _documents(docs, joined.withColumn("text", text).filter(F.col("of").isNull() | (F.trim("text") != "")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that sources reach their target shares."""
    _clear_finished(spark)
    return _documents(docs, mixing.mixed_documents(mixing.mix_sources(_whole(docs)), ["doc", "text"]))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and cut them into training sequences."""
    return packing.pack_documents(docs, queries.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents in ``sf_dir`` and return the packed sequences.

    Stages are written to a new folder in the cluster's checkpoint folder.
    """
    docs = queries.read(spark, sf_dir, "documents")
    folder = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
