"""The corpus operators applied to whole tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns one row per document,
page, piece or neighbour, with digests in place of large contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.llm import (byte_tokens, exact_dedup, language_id, license_scan, neighbours, packing, page_text, sharding,
                          simhash, token_files, url_filter, word_tokens)
from featloom.llm.frames import saved
from featloom.session import fresh_dir, read_table

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
SEQUENCE = 4096
SHARDS = 40
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))


def packed(docs: DataFrame) -> DataFrame:
    """Documents tokenised, ended by id 1 and packed into sequences of SEQUENCE tokens."""
    pieces = word_tokens.token_pieces(docs, word_tokens.tokenizer_file(WORD_VOCABULARY), end_id=1, longest=SEQUENCE)
    # Saved first, so that no task runs the token encoder and the packing in two Python processes at once.
    pieces = saved(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"), "pieces")
    return packing.pack(pieces, SEQUENCE)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packed(read_table(spark, data_dir, "documents"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of byte-equal documents; the one with the largest doc_id stays."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"), keep="largest")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written as token files, ended by id 2, and read back."""
    path = fresh_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, word_tokens.tokenizer_file(WORD_VOCABULARY), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL with the rule it comes from."""
    counts = url_filter.word_counts(read_table(spark, data_dir, "documents"))
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES, counts, url_filter.train())


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one by its id."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def byte_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level ids and of the text they decode to."""
    ranks = word_tokens.tokenizer_file(BYTE_RANKS)
    decoded = byte_tokens.decode(byte_tokens.encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page with its length."""
    return page_text.extract_pages(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by their id's checksum, that no language model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train(docs.where(~held_out(F.col("doc_id"))))
    guess = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_id.language(F.col("text"), model).alias("guess"))
    return guess.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document after a uniform shuffle to SHARDS shards of equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    placed = sharding.shuffle_to_shards(read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS)
    return placed.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
