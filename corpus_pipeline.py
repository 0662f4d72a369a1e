"""From raw documents to token ids: the stages that prepare a training corpus.

`run` applies STAGES in order to the table `documents` of a folder.  Each stage
takes the session, the documents that the stages before it kept, and the folder
with the other tables; its result is written as Parquet and read back for the
next one.  All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.byte_pairs import decode_texts, encode_texts
from starmart.llm.decontamination import benchmark_leaks
from starmart.llm.groups import saved
from starmart.llm.language import UNDETERMINED, identify_languages, train_languages
from starmart.llm.near_documents import near_documents
from starmart.llm.queries import vocabulary
from starmart.llm.repeated_lines import drop_repeated_lines
from starmart.sources.tables import table_path

#: A document stays if its likeliest language has this probability.
LEAST_LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; texts without letters and unclear ones go."""
    # Other columns get names that the prediction's can't have.
    renamed = docs.toDF(*(x if x == "text" else f"docs_{x}" for x in docs.columns))
    found = identify_languages(renamed, train_languages(docs))
    found = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return found.select(*renamed.columns).toDF(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that others have too; one of which nothing but white space is left goes."""
    found = drop_repeated_lines(docs).where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates; of rows that repeat both doc_id and text, one."""
    groups = near_documents(docs)
    left = docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
    again = saved(groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"),
                  "repeated_ids")
    return left.join(again, "doc_id", "left_anti").unionByName(
        left.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the table `benchmark`."""
    leaks = benchmark_leaks(docs, spark.read.parquet(table_path(folder, "benchmark")))
    leaked = leaks.select(F.col("text_key").alias("__leaked")).distinct()
    return docs.join(leaked, F.md5("text") == F.col("__leaked"), "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed, with the text that they decode to."""
    # Stored in between, so that encoders and decoders don't need their memory at the same time.
    return decode_texts(saved(encode_texts(docs, vocabulary()), "encoded_texts"), vocabulary())


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents` of `folder`."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
