"""The current-details table: repeated, late and interrupted updates."""

import datetime as dt

import pytest

from leadforge import jobs
from leadforge.operators.details import current_contact_details, current_details_table, detail_states
from leadforge.sources.tables import SCHEMAS
from leadforge.streaming.jobs import run_contact_details_merge


@pytest.fixture
def table(spark, tmp_path):
    made = current_details_table(spark, str(tmp_path / "details"))
    made.buckets, made.max_deltas = 8, 3
    return made


def states(spark, rows):
    """Records made up for the test, from (contact, day of the fetch, street)."""
    blank = dict.fromkeys(SCHEMAS["contact_details"].names)
    records = [blank | {"contact_id": c, "fetched_at": dt.datetime(2022, 1, day), "street": street} for c, day, street in rows]
    return detail_states(spark.createDataFrame([tuple(r.values()) for r in records], SCHEMAS["contact_details"]))


def current(table):
    return {r.contact_id: (r.fetched_at.day, r.first_fetched_at.day, r.versions, r.street) for r in current_contact_details(table).collect()}


def test_newest_record_wins_and_repeats_change_nothing(spark, table):
    assert current(table) == {}
    first = states(spark, [(1, 5, "five"), (2, 5, "two"), (3, 1, None), (1, 5, "five")])
    table.update(first, merge=True)
    table.update(states(spark, [(1, 3, "three")]), merge=True)
    assert current(table) == {1: (5, 3, 2, "five"), 2: (5, 5, 1, "two"), 3: (1, 1, 1, None)}
    before = table.version()[1]
    table.update(first, merge=True)
    assert table.version()[1] == before
    table.update(states(spark, [(2, 9, "moved")]), merge=True)
    after = table.version()[1]["buckets"]
    assert sum(after[b] != folder for b, folder in before["buckets"].items()) == 1
    assert current(table)[2] == (9, 5, 2, "moved")


def test_many_updates_leave_few_folders_and_each_batch_counts_once(spark, table):
    for k in range(12):
        table.update(states(spark, [(k % 4, k + 1, f"street {k}")]), batch_id=k)
        table.update(states(spark, [(99, 1, "replayed")]), batch_id=k)
        assert len(table.version()[1]["deltas"]) <= 3
    assert current(table) == {k: (k + 9, k + 1, 3, f"street {k + 8}") for k in range(4)}


def test_a_stopped_merge_loses_nothing(spark, table, monkeypatch):
    table.update(states(spark, [(1, 1, "one")]), batch_id=0)
    switch = table._switch
    monkeypatch.setattr(table, "_switch", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.update(states(spark, [(1, 2, "two")]), batch_id=1, merge=True)
    assert current(table) == {1: (1, 1, 1, "one")}
    monkeypatch.setattr(table, "_switch", switch)
    table.update(states(spark, [(1, 2, "two")]), batch_id=1, merge=True)
    assert current(table) == {1: (2, 1, 2, "two")}
    number, content = table.version()
    with pytest.raises(RuntimeError):
        table._switch(number, content)


def test_stream_in_parts_equals_one_batch(spark, small, tmp_path):
    base = tmp_path / "tables"
    spark.read.parquet(f"{small}/contact_details.parquet").repartition(5).write.parquet(str(base / "contact_details.parquet"))
    for _ in range(2):  # the second run finds nothing new
        table = run_contact_details_merge(spark, str(base), str(tmp_path / "out"), files_per_trigger=1)
    assert table.version()[0] == 5
    assert sorted(current_contact_details(table).collect()) == sorted(jobs.current_contact_details(spark, small).collect())
