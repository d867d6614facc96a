"""The corpus operators applied to a folder of tables.

Each function takes (session, folder), reads ``<table>.parquet`` there and
returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlab.llm import (byte_pair_codec, compression_quality, decontamination, filter_audit,
                            language_model, line_dedup, mixing,
                            near_duplicates, periodic_runs, quality_rules, substring_dedup,
                            suffix_dedup, token_counts)
from transitlab.llm.texts import id_remainder, read_table, word_count

GOOD_FROM = 0.3
CONTEXT_TOKENS = 1024


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document. A fifth of the ids is held out: their
    labels take no part in the fit, so accuracy can be measured on them."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = id_remainder(F.col("doc_id")) == 0
    model = compression_quality.fit(docs, labels.where(~held_out))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        compression_quality.score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))


def document_tokens(spark: SparkSession, folder: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of
    1024 tokens. The vocabulary file is in ``tokenizer_dir``, by default the
    folder that TOKENIZER_DIR names."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = token_counts.read_vocabulary(path)
    tokens = token_counts.count_tokens(vocabulary, F.col("text"))
    return (read_table(spark, folder, "documents")
            .select("doc_id",
                    F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def encoded_texts(spark: SparkSession, folder: str,
                  tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, and what they decode to, as digests. The rank
    file is in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    ranks = byte_pair_codec.read_ranks(os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return (read_table(spark, folder, "documents")
            .select("doc_id", byte_pair_codec.round_trip(ranks, F.col("text")).alias("both"))
            .select("doc_id", byte_pair_codec.token_count(F.col("both.ids")).alias("n_tokens"),
                    F.sha2("both.ids", 256).alias("ids_sha256"),
                    F.sha2("both.decoded", 256).alias("decoded_sha256")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with half as many words again takes from every document,
    repeats counted, beside its source's size and target."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mix(docs, "size").select(
        F.col("_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "rate", "copies")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document and whether it is kept; the documents
    labelled good are the trusted text."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    trusted = labels.where("quality = 1").select(F.col("doc_id").alias("_id"))
    return quality_rules.judge(docs, quality_rules.cell_weights(docs, trusted)).select(
        "_row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "score")


def first_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 20-word windows that occurred earlier."""
    cut = substring_dedup.remove_repeated_windows(read_table(spark, folder, "documents"))
    return cut.select(F.col("_id").alias("doc_id"), "n_words", "n_removed",
                      F.sha2("kept", 256).alias("kept_sha256"), "starts", "ends")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words in every document; one in 20 makes it contaminated."""
    found = decontamination.find_items(read_table(spark, folder, "documents"),
                                       read_table(spark, folder, "benchmark"))
    return found.select(
        F.col("_id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"))


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document; its smallest id is kept."""
    found = near_duplicates.near_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("_id").alias("doc_id"), "n_shingles",
                        F.col("component").alias("component_id"), "kept")


def first_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that occurred before, exactly or nearly."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents")).select(
        F.col("_id").alias("doc_id"), "n_lines", "n_removed", F.col("kept").alias("text"))


def first_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-byte strings of documents with smaller ids."""
    cut = suffix_dedup.remove_repeated_strings(read_table(spark, folder, "documents"))
    return cut.select(F.col("_id").alias("doc_id"), "n_bytes", "n_removed",
                      F.coalesce(F.size("starts"), F.lit(0)).cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a fifth of the ids trains nothing."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(id_remainder(F.col("doc_id")) == 1, F.lit(False))
    model = language_model.fit(docs.where(~held_out))
    return language_model.score(model, docs).select(
        F.col("_id").alias("doc_id"), F.coalesce(id_remainder(F.col("_id")) == 1, F.lit(False)).alias("held_out"),
        "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Number of runs in every document, its greatest one, and digests of the list
    of runs and of the text with one period of each."""
    found = periodic_runs.find_runs(docs).withColumn("best", periodic_runs.greatest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    return found.select(
        F.col("_id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length",
        "best.period", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def filter_interactions(spark: SparkSession, folder: str, files_per_batch: int = 256) -> DataFrame:
    """Effects of five filters on every language, in every order of applying them."""
    docs = read_table(spark, folder, "documents")
    # as a pattern, the path may be one file or a folder of them
    stream = (spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(f"{folder.rstrip('/')}/documents.parque[t]"))
    buckets = max(256, docs.count() // 1000)
    return filter_audit.order_report(filter_audit.failure_counts(
        stream, read_table(spark, folder, "labels"), buckets=buckets))
