import os
import random

from sentencepiece import SentencePieceProcessor

from leadforge.llm import sharding, token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_shards_are_even_and_slots_gapless(documents, prose, odd):
    rows = [r for r in odd if r[0] != 6] + [(k, prose(k, 1 + k % 90)) for k in range(100, 1500)] + [(9, "copy of a text")] * 600
    found = sharding.sharded(documents(rows), shards=7).toPandas()
    assert len(found) == len(rows) and set(found["shard"]) == set(range(7))
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() < 2 * found["size"].max()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard")["slot"])
    assert found[found["text_crc32"].isna()]["size"].tolist() == [16]
    assert sharding.sharded(documents([])).collect() == []


def test_counts_equal_the_library(documents, odd):
    library, counter = SentencePieceProcessor(model_file=FILE), token_counts.TokenTransducer(token_counts.vocabulary(FILE))
    chance = random.Random(4)
    letters = "aaeeinrst the ing     ,.\n\t\x00éß漢\U0001f600▁<s></s>"
    texts = ["".join(chance.choice(letters) for _ in range(chance.randrange(80))) for _ in range(1500)] + ["a" * 700, "   ", "▁"]
    for text, ids in zip(texts, library.encode(texts, num_threads=1)):
        assert counter.count(text) == counter.count(text, chunk_chars=5) == len(ids)
    found = token_counts.with_token_counts(documents(odd), FILE).select("text", "n_tokens").collect()
    assert len(found) == len(odd) and all(r.n_tokens == len(library.encode(r.text or "")) for r in found)
