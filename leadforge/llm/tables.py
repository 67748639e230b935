"""The corpus tables and the rule that holds rows out of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, read by Spark alone, so any store that it knows will do."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column | str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds
