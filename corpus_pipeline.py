"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps; its result is written
as Parquet and read again for the next one. The last stage returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelake.llm.language import UNDETERMINED, fit_language_model, predict_language
from profilelake.llm.mixing import mix_documents
from profilelake.llm.near_duplicates import one_of_each
from profilelake.llm.packing import pack_documents
from profilelake.llm.repeats import remove_repeats
from profilelake.session import fresh_path
from profilelake.sources.tables import load, read_table, write_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the corpus's languages; those whose language cannot be told go.

    Only a text without any letter has no language. `lang` becomes the predicted language; it stays
    null if no document has one to learn from.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = predict_language(docs, model).where(F.col("lang_pred") != UNDETERMINED)
    return judged.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest doc_id."""
    return one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that repeat across them; those with nothing left go."""
    kept = remove_repeats(docs).where("n_words > n_removed")
    return kept.withColumns({"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents of each source as often as its weight asks for."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The text of each piece of each document, and where it stands in the training sequences."""
    return pack_documents(docs, with_text=True)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents` of the folder."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"stage-{name.replace(' ', '-')}")
        write_table(stage(spark, docs, folder), path)
        docs = read_table(spark, path)
    return docs
