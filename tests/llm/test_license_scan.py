from leadforge.llm import license_scan


def test_notices_are_found_anywhere(documents, prose, odd):
    mit = license_scan.NOTICES["MIT"][1]
    rows = odd + [
        (10, "Released under the MIT License."),
        (11, f"{prose(1, 20_000)} {mit.upper()}\n{prose(2, 20_000)}"),
        (12, f"{prose(3, 7)} licensed under the apache license version 2.0 {prose(4, 9)} Licensed under CC BY-NC 4.0."),
        (13, " ".join(mit.split()[:20]) + prose(5, 30)),  # less than 80 % of the notice
        (14, "the license of the MIT was released"),
        (15, prose(6, 500)),
    ]
    found = {(r.doc_id, r.license): r for r in license_scan.license_notices(documents(rows)).collect()}
    assert set(found) == {(10, "MIT"), (11, "MIT"), (12, "Apache-2.0"), (12, "CC-BY-NC-4.0")}
    assert found[11, "MIT"].first_word == 20_000 and found[11, "MIT"].containment == 1


def test_short_and_similar_notices_are_told_apart(documents, prose):
    notices = [(name, text) for name, texts in license_scan.NOTICES.items() for text in texts]
    rows = [(k, f"{prose(k, 40)}\n{text}\n{prose(k + 500, 40)}") for k, (_, text) in enumerate(notices)]
    found = license_scan.license_notices(documents(rows)).collect()
    assert sorted((r.doc_id, r.license, r.first_word) for r in found) == [(k, name, 40) for k, (name, _) in enumerate(notices)]
    assert {"All-Rights-Reserved", "GPL-2.0", "LGPL-3.0", "AGPL-3.0", "ISC", "CC0-1.0", "CC-BY-SA-4.0", "Unlicense"} <= {r.license for r in found}


def test_empty_table(documents):
    assert license_scan.license_notices(documents([])).collect() == []
