"""The operators applied to the tables of a data folder with production settings.

Each function takes (spark, folder of Parquet tables) and returns the full result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.llm.byte_pairs import decode_tokens, encode_texts
from rowguard.llm.encoder import vocabulary_path
from rowguard.llm.exact_copies import exact_copies
from rowguard.llm.fill_in_middle import fill_in_middle, restored
from rowguard.llm.html_text import visible_text
from rowguard.llm.language import held_out, predict_languages, train_language_model
from rowguard.llm.near_copies import near_copies
from rowguard.llm.packing import pack_documents
from rowguard.llm.repeated_passages import remove_repeated_passages
from rowguard.llm.source_mix import mix_sources
from rowguard.llm.token_files import read_token_files, write_token_files
from rowguard.llm.url_filter import judge_urls
from rowguard.llm.vector_codes import compress_vectors, with_label_total
from rowguard.llm.vector_search import nearest_vectors
from rowguard.session import new_state_dir

# Host, path and verdict of each rule for web addresses.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files, read them back and fingerprint each document's ids."""
    folder = new_state_dir(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), folder, vocabulary_path("byte_bpe_50k.json"))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of all documents, packed into sequences of 4096 tokens."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), vocabulary_path("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the rule that fits its url and the verdict on it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, data_dir, "pages"), rules)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mix = mix_sources(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return visible_text(_table(spark, data_dir, "pages"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of documents that have the same text."""
    return exact_copies(spark, _table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out ones."""
    docs = _table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(_table(spark, data_dir, "embeddings"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words and more that an earlier one has."""
    kept = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id among those whose three-word sequences agree to nine tenths, directly or through others."""
    return near_copies(_table(spark, data_dir, "documents"), n_words=3, num=90, den=100)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as 8 codebook numbers, with what that loses of it and of all vectors of its label."""
    codes, books = compress_vectors(_table(spark, data_dir, "embeddings"))
    entries = ",".join(str(x) for book in books for x in book.entries.ravel().tolist())
    return with_label_total(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token ids and decoded again, with fingerprints of both."""
    path = vocabulary_path("byte_bpe_50k.json")
    both = decode_tokens(encode_texts(_table(spark, data_dir, "documents"), path), path)
    return both.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def documents_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with fingerprints of the output and of the text restored from it."""
    made = fill_in_middle(_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
