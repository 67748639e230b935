import numpy as np
import pandas as pd

from leadforge.llm import compression_quality, language_id, samples, toxicity


def test_toxicity_ignores_whom_a_text_mentions(documents, prose, odd):
    # Made up for the test: texts that insult (label 1) name one group more often than neutral ones do.
    texts, labels = [], []
    for k in range(300):
        toxic, named = k % 2, k % 10 < (8 if k % 2 else 1)
        texts.append(f"{prose(k, 12)} {'my muslim neighbour' if named else 'someone'} {'you worthless clown' if toxic else 'waves'}. {prose(k + 900, 12)}")
        labels.append(toxic)
    sample = pd.DataFrame({"text": texts, "label": labels})
    gap = {}
    for fairness in (0.0, 100.0):
        weights, bias = toxicity.fit(sample, fairness=fairness)
        gap[fairness] = abs(weights[toxicity.word_features("muslim")].sum() - weights[toxicity.word_features("christian")].sum())
    assert gap[100.0] < 0.2 * gap[0.0]
    docs = documents([(10, prose(5, 30)), (11, f"{prose(6, 30)} worthless clown"), *odd])
    found = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.score(docs, (weights, bias)).alias("score")).collect()}
    assert found[10] < 0.5 < found[11] and all(0 <= s <= 1 for s in found.values())


def test_languages_are_told_apart(documents, prose, odd):
    words = {"aa": "kato mira solu", "bb": "schrank pflicht zwölf", "cc": "thing which through", "dd": "ñandú lluvia año"}
    sample = pd.DataFrame([(prose(k, 40, w), name) for name, w in words.items() for k in range(20)], columns=["text", "label"])
    model = language_id.fit(sample)
    docs = documents([*odd, *((100 + k, prose(100 + k, 15, w)) for k, w in enumerate(words.values()))])
    found = docs.select("doc_id", language_id.identify(docs, model).alias("x")).select("doc_id", "x.*").collect()
    assert [r.lang for r in found if (r.doc_id or 0) >= 100] == list(words)
    assert all(r.lang == "und" and r.score == 0 for r in found if r.doc_id in (1, 2, 3, 4))
    signs = documents([(1, "½ ②"), (2, "Ⅳ ³ 7 _"), (3, "½ a")])
    assert [r.x.lang == "und" for r in signs.select("doc_id", language_id.identify(signs, model).alias("x")).orderBy("doc_id").collect()] == [True, True, False]
    empty = language_id.fit(sample.head(0))
    assert {r.x.lang for r in docs.select(language_id.identify(docs, empty).alias("x")).collect()} == {"und"}
    for n in (2, 5, 40):
        assert len({tuple(c) for c in language_id.codewords(n).tolist()}) == n


def test_compression_tells_good_from_bad(documents, prose, odd):
    junk = lambda k: " ".join(w + "$$$" for w in prose(k, 80).split())
    sample = pd.DataFrame([(prose(k, 80), 1) for k in range(90)] + [(junk(k), 0) for k in range(90)], columns=["text", "label"])
    model = compression_quality.fit(sample)
    docs = documents([*odd, *((100 + k, prose(500 + k, 60)) for k in range(20)), *((200 + k, junk(700 + k)) for k in range(20))])
    found = docs.select("doc_id", compression_quality.score(docs, model).alias("score")).toPandas()
    assert found["score"].between(0, 1).all()
    right = np.where(found["doc_id"] >= 200, found["score"] < 0.5, found["score"] > 0.5)[found["doc_id"] >= 100]
    assert right.mean() > 0.9
    one_class = compression_quality.fit(sample.head(10))
    assert docs.select(compression_quality.score(docs, one_class).alias("s")).where("s < 0.9").count() == 0


def test_compression_judges_long_texts_like_short_ones(documents, prose):
    # Made up for the test: bad texts use other words than good ones, and few of them are labelled.
    bad = lambda k, words: prose(k, words, "winner casino bonus jackpot cheap pills click offer deal credit loan prize lucky spin")
    sample = pd.DataFrame([(prose(k, 80), 1) for k in range(240)] + [(bad(k, 80), 0) for k in range(60)], columns=["text", "label"])
    model = compression_quality.fit(sample)
    docs = documents([(k, bad(500 + k, 80 if k < 10 else 20_000)) for k in range(20)] + [(k, prose(500 + k, 20_000)) for k in range(20, 25)])
    found = {r.doc_id: r.s for r in docs.select("doc_id", compression_quality.score(docs, model).alias("s")).collect()}
    assert all((s < 0.3) == (k < 20) for k, s in found.items())


def test_samples_leave_out_the_held_out_fold(spark, documents):
    import zlib

    docs = documents([(k, str(k)) for k in range(200)] + [(7, "7"), (None, "x")])
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = samples.labelled_sample(docs, labels, "toxic", 40, folds=5, held_out=0)
    assert len(found) == 80 and all(zlib.crc32(t.encode()) % 5 for t in found["text"])
