"""From raw documents to packed training sequences, in four stages.

Every stage is written as Parquet and read again as the documents of the next:
the first three return the rows they keep with all columns.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.llm import exact_dedup, language_id, queries, simhash
from featloom.llm.frames import saved
from featloom.session import read_table


LANGUAGES = ("en",)


def wanted_language(spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Collection[str] = LANGUAGES) -> DataFrame:
    """Keep the documents in one of ``languages``.

    Where no labelled document teaches one of these, every text with a letter
    is kept, as nothing tells them from others.
    """
    model = language_id.train(docs.where(~queries.held_out(F.col("doc_id"))))
    if not set(languages) & set(model.languages):
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_id.language(F.col("text"), model)["lang"].isin(*languages))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the largest doc_id."""
    return exact_dedup.drop_copies(docs, keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_copies(docs, words=3, distance=3)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return queries.packed(docs)


STAGES = [
    ("language", wanted_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
