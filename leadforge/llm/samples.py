"""Bounded samples of labelled documents, on which the classifiers are fitted."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.llm.tables import fold
from leadforge.operators.selection import top_n_per_group


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, folds: int, held_out: int, max_chars: int = 50_000
) -> pd.DataFrame:
    """Up to ``per_class`` texts of each label, on the driver, with columns ``text`` and ``label``.

    Rows of fold ``held_out`` are never taken. The sample is the same for the same rows: it takes the
    ids with the lowest hashes. Texts over ``max_chars`` characters are not sampled, which with
    ``per_class`` bounds the sample's size; null texts, ids and labels aren't either.
    """
    ids = labels.select("doc_id", F.col(label).alias("label")).where("doc_id IS NOT NULL AND label IS NOT NULL")
    ids = ids.where(fold("doc_id", folds) != held_out).withColumn("rank", F.xxhash64("doc_id")).distinct()
    ids = top_n_per_group(ids, ["label"], [F.col("rank"), F.col("doc_id")], per_class, "place", salt_by="rank").drop("place")
    texts = docs.where(F.length("text") <= max_chars).select("doc_id", "text")
    sample = texts.join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id", "label"])
    return sample.select("text", "label", "rank", "doc_id").toPandas().sort_values(["rank", "doc_id", "label"], ignore_index=True)[["text", "label"]]
