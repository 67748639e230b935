from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_drop_what_they_should(spark, documents, prose, odd, tmp_path):
    item = prose(77, 30)
    rows = [(100 + k, prose(k, 120)) for k in range(30)]
    # Made up for the test: insults, a copy, a benchmark item and a text of one repeated phrase.
    toxic = [(200 + k, f"{prose(300 + k, 60)} you worthless pathetic clown {prose(400 + k, 10)}") for k in range(30)]
    extra = [(300, rows[0][1]), (301, f"{prose(55, 60)} {item} {prose(56, 60)}"), (302, "again and again " * 40)]
    documents(rows + toxic + extra + odd).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 0) for i, _ in rows] + [(i, 1) for i, _ in toxic]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in found.collect()} == {i for i, _ in rows}


def test_near_duplicates_are_rows_not_ids(spark, documents, prose):
    texts = [prose(k, 120) for k in range(5)]
    # Missing and repeated ids: copies without an id, and different texts under one id.
    docs = documents([(None, texts[0])] * 4 + [(None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[4]), (8, texts[4]), (None, texts[4])])
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in found.collect()) == sorted(zip((0, 0, 7, 7, 8), texts))


def test_a_leak_drops_its_own_row_only(spark, documents, prose, tmp_path):
    item, clean = prose(77, 30), [prose(k, 60) for k in range(3)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leaking = f"{prose(55, 60)} {item}"
    docs = documents([(None, leaking), (None, clean[0]), (7, leaking), (7, clean[1]), (8, clean[2])])
    found = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert found.columns == docs.columns and sorted(r.text for r in found.collect()) == sorted(clean)


def test_stages_return_columns_of_any_name_unchanged(spark, documents, prose, tmp_path):
    rows = [(k, prose(k, 120)) for k in range(40)]
    names = ["kept", "n_words", "_words", "_lines", "_text", "_host", "_removed", "_row", "row", "key", "clean_text", "a.b"]
    docs = documents(rows).select("doc_id", "text", "source", *(F.concat(F.lit(n), "doc_id").alias(n) for n in names))
    labels = [(k, k % 2) for k in range(40)]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(77, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns, name
        assert found.exceptAll(docs).isEmpty() and not found.isEmpty(), name
