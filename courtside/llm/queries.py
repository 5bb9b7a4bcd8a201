"""The operators applied to a folder of tables: one function of (spark, folder) for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import (
    decontamination, language, passages, pieces, quality_rules, secrets, simhash, token_store, toxicity, vector_codes, wrappers)
from courtside.session import output_dir

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Count the secrets of each document and list their places."""
    found = secrets.with_secrets(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        listed("secrets").alias("spans"), count("guess").alias("n_guess"),
    )


def piece_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document into SentencePiece ids, decode them again, and return digests of both."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    encoded = pieces.with_ids(_table(spark, folder, "documents").select("doc_id", "text"), model).drop("text")
    return pieces.with_text(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Give every document its SimHash fingerprint and the smallest document id of its group."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each document lies inside passages of the benchmark."""
    hits = decontamination.find_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontamination.contaminated().alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and judge it by the base check and the learned decision list."""
    docs = _table(spark, folder, "documents")
    rules = quality_rules.learn_rules(docs, _table(spark, folder, "labels"))
    return quality_rules.judge(docs.select("doc_id", "text"), rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")


def stored_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to a store and report what is read back from it."""
    store = output_dir(spark, "tokens")
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    token_store.write(_table(spark, folder, "documents"), store, tokenizer)
    return token_store.read(spark, store).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the passages that a document with a smaller id already holds."""
    docs = passages.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model that has not seen a fifth of the labels."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return wrappers.with_main_text(_table(spark, folder, "pages")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def vector_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Code every vector with codebooks learned from all of them, and report how far the codes are off, also by label."""
    vectors = _table(spark, folder, "embeddings")
    books = vector_codes.train(vectors, "vec_id", "embedding")
    path = output_dir(spark, "vector_codes")
    vector_codes.with_codes(vectors, books, "embedding").select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error").write.parquet(path)
    digest = F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256)
    coded = spark.read.schema(f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, code string, error long").parquet(path)
    return vector_codes.with_group_total(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of every document with a model that has not seen a quarter of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    model = language.train(docs.where(~held_out))
    return language.with_language(docs.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")
