import random

import pytest

#: Columns that clash with names that operators add or use inside.
SCHEMA = "doc_id long, text string, source string, lang string, n_words int, sequence_id string, node string, hash int, kept string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from (id, text) rows, with clashing extra columns."""

    def build(rows, source="site", lang=None):
        return spark.createDataFrame([(i, t, source, lang, -1, "x", None, 0, "?") for i, t in rows], SCHEMA)

    return build


@pytest.fixture(scope="session")
def prose():
    """Invented prose from a small vocabulary: ``prose(seed, words)``."""

    def text(seed, words, vocabulary="stone river green walk under seven bright table carry north window paper salt"):
        chance = random.Random(seed)
        made = [a + b for a in vocabulary.split() for b in ("", "s", "ing", "er", "ly", "ment", "ful")]
        return " ".join(chance.choice(made) for _ in range(words))

    return text


#: Rows that every operator must take: null and empty texts, no letters, repeated rows, no id, a very long text.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "12 !?"), (5, "same words here"), (5, "same words here"), (None, "same words here"), (6, "long \n" * 40_000)]


@pytest.fixture(scope="session")
def odd():
    return ODD
