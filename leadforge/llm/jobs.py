"""The operators applied to a folder of corpus tables, with the parameters used in production.

Each function takes ``(spark, folder)`` and returns one row per document or per match.
``TOKENIZER_DIR`` names the folder of vocabulary files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.llm import (
    compression_quality,
    decontamination,
    jaccard_join,
    language_id,
    lexical_search,
    license_scan,
    packing,
    quality_rules,
    samples,
    sharding,
    simhash,
    token_alignment,
    token_counts,
    toxicity,
)
from leadforge.llm.tables import corpus_table, fold

SEQUENCE_TOKENS = 1024
TOKEN_LIMIT = 4096
#: Labelled texts per class, at most, on which a classifier is fitted.
TOXICITY_SAMPLE, QUALITY_SAMPLE, LANGUAGE_SAMPLE = 1500, 3000, 300


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash of 3-word shingles and its group of near-duplicates, at most 2 bits apart."""
    return simhash.near_duplicates(corpus_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts and whether the quality rules keep it."""
    return quality_rules.judged(corpus_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed_words"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least 80 % of a benchmark item's 5-word shingles."""
    return decontamination.contained_items(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024 tokens."""
    documents = corpus_table(spark, folder, "documents")
    return packing.packed_documents(documents, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=2)


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that documents state."""
    return license_scan.license_notices(corpus_table(spark, folder, "documents"))


def toxicity_model(spark: SparkSession, folder: str):
    """The toxicity model of a folder's labelled documents, without those whose fold of 5 is 0."""
    documents, labels = corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels")
    return toxicity.fit(samples.labelled_sample(documents, labels, "toxic", TOXICITY_SAMPLE, folds=5, held_out=0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic; documents with fold 0 of 5 were never learned from."""
    documents = corpus_table(spark, folder, "documents")
    scored = documents.select("doc_id", toxicity.score(documents, toxicity_model(spark, folder)).alias("score"))
    return _judged(scored, threshold=0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality; documents with fold 0 of 5 were never learned from."""
    documents, labels = corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels")
    model = compression_quality.fit(samples.labelled_sample(documents, labels, "quality", QUALITY_SAMPLE, folds=5, held_out=0))
    return _judged(documents.select("doc_id", compression_quality.score(documents, model).alias("score")), threshold=0.3)


def _judged(scored: DataFrame, threshold: float) -> DataFrame:
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from documents that name theirs and whose fold of 4 is not 2."""
    documents = corpus_table(spark, folder, "documents")
    model = language_id.fit(samples.labelled_sample(documents, documents, "lang", LANGUAGE_SAMPLE, folds=4, held_out=2))
    found = documents.select("doc_id", language_id.identify(documents, model).alias("found"))
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 40 shards of nearly equal bytes."""
    placed = sharding.sharded(corpus_table(spark, folder, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's bytes and tokens, and whether it exceeds the token limit."""
    counted = token_counts.with_token_counts(corpus_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counted.select("doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that rank highest for each benchmark item."""
    return lexical_search.search(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"), k=10)


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of documents that share at least 80 % of their 5-word shingles."""
    return jaccard_join.similar_documents(corpus_table(spark, folder, "documents"), percent=80, words=5)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary align in each document."""
    documents = corpus_table(spark, folder, "documents")
    return token_alignment.token_alignment(documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
