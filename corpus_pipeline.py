"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which ``run`` writes as Parquet and
reads again for the next stage. ``folder`` holds the tables that stages consult: ``labels`` and the
labelled ``documents``, and ``benchmark``. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.llm import decontamination, jobs, packing, quality_rules, simhash, toxicity
from leadforge.llm.tables import corpus_table
from leadforge.session import run_folder


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` in one, ``row``, so that none clashes with what a stage adds."""
    return F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, and cut lines that too many documents share from the rest.

    Null and empty texts have too few words to stay. Repeated rows are judged each. Only ``text``, and
    ``n_chars`` where there is one, change.
    """
    judged = quality_rules.judged(docs.select("text", "source", whole_row(docs))).where("kept")
    changed = {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
    return judged.select(*(changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Null texts are scored as empty ones, repeated rows each."""
    return docs.where(toxicity.score(docs, jobs.toxicity_model(spark, folder)) < 0.5)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """A written copy of ``docs``, each row as ``row`` with a unique ``key``, as ids may be missing or repeated."""
    copy = run_folder(spark, "rows")
    docs.select(F.monotonically_increasing_id().alias("key"), whole_row(docs)).write.parquet(copy)
    return spark.read.parquet(copy)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the smallest id, or without an id if none has one."""
    rows = with_row_keys(spark, docs)
    groups = simhash.near_duplicates(rows.select("key", "row.text"), shingle_words=3, max_bits=2, doc_id="key")
    members = groups.select(F.col("doc_id").alias("key"), "component_id").join(rows.select("key", "row.doc_id"), "key")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    return rows.join(first.select("first.key"), "key", "left_semi").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item of five words or more; shorter ones stand in clean documents too.

    Null and empty texts stay. Of rows that share an id, only those that hold an item go.
    """
    rows = with_row_keys(spark, docs)
    keyed = rows.select(F.col("key").alias("doc_id"), "row.text")
    leaks = decontamination.contained_items(keyed, corpus_table(spark, folder, "benchmark"), shortest=5)
    return rows.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every token of the documents in training sequences. A null or empty text is its end token alone."""
    return packing.packed_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"), jobs.SEQUENCE_TOKENS, end_id=2)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of ``folder``'s documents; each stage's result stays under the checkpoint folder."""
    docs, results = corpus_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{results}/{number}")
        docs = spark.read.parquet(f"{results}/{number}")
    return docs
