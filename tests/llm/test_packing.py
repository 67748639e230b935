import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from leadforge.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_rebuild_every_document(documents, prose, odd):
    rows = [r for r in odd if r[0] != 5] + [(10 + k, prose(k, 37 * k)) for k in range(30)]
    rows += [(80, "a <|endoftext|> b"), (81, "tabs\t\tand   blanks \r\n 'll é漢字 \U0001f600")]
    tokenizer, capacity = Tokenizer.from_file(FILE), 100
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in rows}
    found = packing.packed_documents(documents(rows), FILE, capacity).toPandas()
    for doc_id, pieces in found.sort_values("piece").groupby("doc_id", dropna=False):
        whole = ids[None if doc_id != doc_id else int(doc_id)]
        assert list(pieces["piece"]) == list(range(len(pieces))) and pieces["length"].sum() == len(whole)
        assert (pieces["length"].iloc[1:] == capacity).all()
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(whole[p.start : p.start + p.length].tobytes())
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *np.cumsum(sequence["length"])[:-1]] and sequence["length"].sum() <= capacity


def test_exchanges_close_gaps_between_groups(spark):
    lengths = np.random.default_rng(1).integers(1, 70, 3000).tolist()
    pieces = spark.createDataFrame([(k, n) for k, n in enumerate(lengths)], "doc_id long, length long")
    found = packing.pack(pieces, 100, group_pieces=50).toPandas()
    assert sorted(found["doc_id"]) == list(range(3000)) and found.groupby("sequence_id")["length"].sum().max() <= 100
    assert found["sequence_id"].nunique() <= 1.01 * packing.fewest_sequences({n: lengths.count(n) for n in set(lengths)}, 100)


def test_groups_that_meet_their_bound_keep_their_full_sequences(spark):
    # Pairs fill a sequence, so every group meets its own bound; an odd group has half a sequence left.
    pieces = spark.createDataFrame([(k, 50) for k in range(1000)], "doc_id long, length long")
    found = packing.pack(pieces, 100, group_pieces=50).toPandas()
    assert found["sequence_id"].nunique() == 500
    exchanged = found[found["sequence_id"] >= 1 << 56]
    assert len(exchanged) <= 20  # at most one piece of each of the 20 groups


def test_bounds_and_empty_table(documents):
    assert packing.fewest_sequences({60: 5}, 100) == 5  # no two fit together
    assert packing.fewest_sequences({34: 6}, 100) == 3
    assert packing.packed_documents(documents([]), FILE).collect() == []
