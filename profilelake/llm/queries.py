"""Jobs over the corpus tables. Each takes (spark, folder), the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelake.llm.language import fit_language_model, predict_language
from profilelake.llm.licenses import scan_licenses
from profilelake.llm.main_text import extract_main_text
from profilelake.llm.mixing import mix_report
from profilelake.llm.near_duplicates import near_duplicates
from profilelake.llm.packing import pack_documents
from profilelake.llm.quality_rules import judge_documents
from profilelake.llm.repeats import remove_repeats
from profilelake.llm.top_k import scaled_weights, top_k
from profilelake.sources.tables import load


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated passages of 35 words or more are removed."""
    kept = remove_repeats(load(spark, folder, "documents").select("doc_id", "text"))
    # Kept words stand with one space between them, also where nothing was removed.
    spaced = F.btrim(F.regexp_replace(F.coalesce("kept", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode(spaced, "UTF-8"), 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product, for every 50th embedding."""
    vectors = load(spark, folder, "embeddings").select(
        "vec_id", scaled_weights(F.col("embedding")).alias("weights")
    )
    return top_k(vectors, is_query=F.col("vec_id") % 50 == 0)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(load(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document, and how many documents it is linked to."""
    return near_duplicates(load(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model fitted on two thirds of them.

    The third with crc32(doc_id) % 3 = 1 is held out, so that its predictions measure accuracy.
    """
    docs = load(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    rows = predict_language(docs.withColumn("held_out", held_out), model)
    return rows.select("doc_id", "held_out", "lang_pred", "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in every document."""
    return scan_licenses(load(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = extract_main_text(load(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    return mix_report(load(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the rules learned from the quality labels keep it."""
    labels = load(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    return judge_documents(load(spark, folder, "documents"), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
