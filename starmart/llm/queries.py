"""The operators over whole tables of a folder, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.byte_pairs import decode_texts, encode_texts
from starmart.llm.decontamination import benchmark_leaks
from starmart.llm.fill_in_middle import fill_in_middle, original_text
from starmart.llm.language import identify_languages, train_languages
from starmart.llm.learning import held_out
from starmart.llm.main_text import extract_main_text
from starmart.llm.near_documents import near_documents
from starmart.llm.near_vectors import near_vectors
from starmart.llm.repeated_lines import drop_repeated_lines
from starmart.llm.secrets import BASE_RULES, find_secrets
from starmart.llm.toxicity import score_toxicity, train_toxicity
from starmart.llm.url_rules import judge_urls, rule_table
from starmart.sources.tables import table_path


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by sets of four successive words."""
    return near_documents(_read(spark, folder, "documents"), shingle=4)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels."""
    return near_vectors(_read(spark, folder, "embeddings"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    decoded = decode_texts(encode_texts(_read(spark, folder, "documents"), vocabulary()), vocabulary())
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("text", "utf-8"), 256).alias("decoded_sha256"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items contained in documents, with the share of the item that was found."""
    return benchmark_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark")).drop("text_key")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, rule and verdict under the site rules."""
    return judge_urls(_read(spark, folder, "pages"), rule_table(spark))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts and digest of the basic kinds, and all spans as text."""
    found = find_secrets(_read(spark, folder, "documents"))

    def of(*kinds: str):
        return F.filter("spans", lambda x: x.kind.isin(*kinds))

    def told(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return found.select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
                        F.sha2(told(of(*kinds)), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its number of characters."""
    return extract_main_text(_read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that repeat another document's or its own."""
    return drop_repeated_lines(_read(spark, folder, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language as predicted from its text."""
    docs = _read(spark, folder, "documents")
    found = identify_languages(docs.select("doc_id", "text"), train_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learnt from the labelled ones."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    return score_toxicity(docs, train_toxicity(docs, labels))


def rearranged_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its middle at the end: sizes of the parts, digests of the result and of the text put back."""
    made = fill_in_middle(_read(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
