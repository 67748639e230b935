import re
from collections import Counter

from leadforge.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_base_counts_equal_a_plain_count(documents, prose, odd):
    texts = [prose(k, n) for k, n in enumerate((1, 3, 4, 49, 50, 400))]
    rows = odd + list(enumerate([*texts, "a a a a a", "a b c a b c", "x\ny\nx\n\n\nx ", "é# ñ| b <c>", " ".join(texts * 3)], 10))
    found = quality_rules.with_base_counts(documents(rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        counts = plain_counts(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])


def test_shared_lines_go_and_depleted_documents_are_rejected(documents, prose):
    notice = "Subscribe to our   letter"
    pages = [(k, f"{prose(k, 60)}\n{notice.upper() if k % 2 else notice}") for k in range(30)]
    menus = [(100 + k, f"{prose(900, 90)}\n{prose(100 + k, 10)}") for k in range(30)]
    copies = [(200 + k, prose(999, 80)) for k in range(40)]  # one document, however often it was fetched
    found = {r.doc_id: r for r in quality_rules.judged(documents(pages + menus + copies), min_documents=20).collect()}
    assert all(found[k].kept and found[k].clean_text == prose(k, 60) and found[k].n_removed_words == 4 for k in range(30))
    assert not any(found[k].kept for k, _ in menus)
    assert all(found[k].kept and found[k].clean_text == t for k, t in copies)
    assert quality_rules.judged(documents(pages, source=None), min_documents=30).where("kept").count() == 30


def test_a_notice_goes_on_large_hosts_too(documents, prose):
    pages = [(k, f"{prose(k, 60)}\nSubscribe to our letter") for k in range(25)]
    others = [(100 + k, f"page {k}") for k in range(15_000)]
    found = quality_rules.judged(documents(pages + others)).where("doc_id < 100").collect()
    assert len(found) == 25 and all(r.kept and r.clean_text == prose(r.doc_id, 60) for r in found)


def test_empty_table(documents):
    assert quality_rules.judged(documents([])).collect() == []
