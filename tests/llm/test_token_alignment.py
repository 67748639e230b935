import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leadforge.llm import token_alignment


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_groups(files):
    """The groups of a text, with whole texts tokenized by both libraries."""
    full, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    full.encode_special_tokens = True
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in prints)}

    def groups(text):
        if not text:
            return []
        a, b = full.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
        a_bytes = [bytes(byte_of[c] for c in full.id_to_token(i)) for i in a]
        names = [(i, pieces.id_to_piece(i)) for i in b]
        b_bytes = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in names]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            return []
        found, in_a, in_b, i, j, at_a, at_b = [], [], [], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at_a <= at_b:
                in_a.append(a[i])
                at_a, i = at_a + len(a_bytes[i]), i + 1
            else:
                in_b.append(b[j])
                at_b, j = at_b + len(b_bytes[j]), j + 1
            if at_a == at_b:
                found.append((in_a, in_b))
                in_a, in_b = [], []
        return found

    return groups


def plain_alignment(texts, groups):
    links = [[(a, b) for of_a, of_b in groups(t) for a in of_a for b in of_b] for t in texts]
    counts = Counter(pair for each in links for pair in set(each))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    rows = []
    for text, of_text in zip(texts, links):
        cut = groups(text)
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in cut)
        sha = hashlib.sha256(written.encode()).hexdigest() if cut else ""
        n_best = sum(counts[p] == best[p[0]] for p in of_text)
        rows.append((sum(len(a) for a, _ in cut), sum(len(b) for _, b in cut), len(cut), len(of_text), n_best, sum(counts[p] for p in of_text), sha))
    return rows


TEXTS = [
    "  two  spaces   inside, and at the end  ", " ", "   ", "tabs\tand\n\n new\n lines \n", "it's <|endoftext|> and <s> here</s>",
    "Übergrößenträger 東京都 の 天気 🙂🙂 é́", "a▁b c", "x" * 500 + " " + "-" * 300, "1234567890 12 ½ _a _", " nbsp  em \x1f sep\x00zero", "don't DON'T  'll 've",
]


@pytest.mark.parametrize("limit", [2_000_000, 40, 0])
def test_equals_both_libraries_on_whole_texts(documents, prose, odd, files, monkeypatch, limit):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", limit)
    docs = [(100 + k, t) for k, t in enumerate(TEXTS)] + [(200 + k, prose(k, 60)) for k in range(20)] + odd
    expected = sorted(zip((i or -1 for i, _ in docs), plain_alignment([t for _, t in docs], plain_groups(files))))
    found = token_alignment.token_alignment(documents(docs), *files).collect()
    assert sorted((r.doc_id or -1, tuple(r[1:])) for r in found) == expected


def test_large_groups_are_counted_by_distinct_ids(documents, files, monkeypatch):
    texts = [t for t in TEXTS if t]
    expected = sorted(plain_alignment(texts, plain_groups(files)))
    monkeypatch.setattr(token_alignment, "LISTED_LINKS", 0)
    token_alignment._segments.cache_clear()
    known = token_alignment.Segments(*files)
    rows = token_alignment._aligned(known, list(range(len(texts))), texts)
    assert sorted(rows["n_links"]) == sorted(r[3] for r in expected)
    assert all(token_alignment._unpacked(x)[1].sum() == n for x, n in zip(rows["links"], rows["n_links"]))


def test_empty_table(documents, files):
    assert token_alignment.token_alignment(documents([]), *files).collect() == []
