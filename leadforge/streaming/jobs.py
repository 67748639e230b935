"""Structured Streaming jobs: intent alerts, running signal counts, the current-details table,
response ingestion and request answering.

Every job reads its table as a file stream, keeps its progress (offsets and operator state) in a
checkpoint folder and writes through ``foreachBatch`` into a ``BatchLog``: each micro-batch goes
to its own ``batch_id=N`` folder, written with overwrite. A batch replayed after a failure
rewrites the same folder, so output is exactly-once across restarts. Keyed results are kept as
an upsert log: the current value of a key is its row from the highest batch. Contact details, which
never end, are merged into a versioned table instead.

``run_*`` functions take an ``out_root``: pass the same folder again to resume a stopped job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.operators.details import current_contact_details, current_details_table, detail_states
from leadforge.params import DEFAULT, Criteria
from leadforge.session import materialize, run_folder
from leadforge.sources import responses as resp
from leadforge.sources.tables import SCHEMAS, Tables, table_path
from leadforge.sources.versioned import VersionedTable


def stream_table(spark: SparkSession, base: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read an input table as a file stream with its declared schema.

    The path is given as a one-name glob so it may be a single Parquet file or a folder of files.
    """
    path = table_path(base, name)
    pattern = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(pattern)


class BatchLog:
    """Micro-batch outputs under ``root/<part>/batch_id=N``, each written idempotently."""

    def __init__(self, root: str):
        self.root = root

    def write(self, df: DataFrame, batch_id: int, part: str) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.root, part, f"batch_id={batch_id}"))

    def read(self, spark: SparkSession, part: str, schema) -> DataFrame:
        path = os.path.join(self.root, part)
        fields = schema.add("batch_id", "long") if "batch_id" not in schema.fieldNames() else schema
        try:
            return spark.read.schema(fields).option("basePath", path).parquet(os.path.join(path, "batch_id=*"))
        except Exception as exc:  # no batch has been written yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return spark.createDataFrame([], fields)
            raise

    def latest(self, spark: SparkSession, part: str, schema, keys: list[str]) -> DataFrame:
        """Current value of each key: its row from the highest batch."""
        rows = self.read(spark, part, schema)
        others = [c for c in rows.columns if c not in keys]
        agg = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("r"))
        return agg.select(*keys, *[F.col(f"r.{c}").alias(c) for c in others if c != "batch_id"])


def _run(stream: DataFrame, out_root: str, mode: str, handler) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", os.path.join(out_root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _folder(spark: SparkSession, out_root: str | None, name: str) -> str:
    return out_root or run_folder(spark, name)


# -- intent alerts ----------------------------------------------------------------------------


def _alert_state(key, batches, state):
    """Per (company, topic): keep the earliest qualifying signal and the ids seen; flag the row
    emitted when the key is seen for the first time, which is the alert."""
    import pandas as pd

    first_us, first_id, seen = state.get if state.exists else (None, None, [])
    is_new, seen = not state.exists, set(seen)
    for pdf in batches:
        seen.update(pdf.signal_id.tolist())
        best = pdf.sort_values(["received_us", "signal_id"]).iloc[0]
        cand = (int(best.received_us), int(best.signal_id))
        if first_us is None or cand < (first_us, first_id):
            first_us, first_id = cand
    state.update((first_us, first_id, sorted(seen)))
    yield pd.DataFrame(
        {
            "company_id": [key[0]],
            "topic": [key[1]],
            "first_signal_id": [first_id],
            "first_received_us": [first_us],
            "signals": [len(seen)],
            "is_new": [is_new],
        }
    )


def run_intent_alerts(
    spark: SparkSession,
    base: str,
    out_root: str | None = None,
    criteria: Criteria = DEFAULT,
    files_per_trigger: int | None = None,
) -> BatchLog:
    """Alert once per (company, topic) when it first shows qualified intent.

    Signals count however late they arrive, and repeated ones count once. The per-key state
    (earliest signal, ids seen) lives in the checkpointed state store, and the key's first update
    is flagged as its alert, so ``alerts`` gets each key once, in the batch where it first
    appeared, without reading earlier output; ``state`` is the upsert log of running values.
    """
    out = _folder(spark, out_root, "intent_alerts")
    log = BatchLog(out)
    companies = Tables(spark, base).companies.where(F.col("country") == criteria.country).select("company_id")
    topics = [t.strip().lower() for t in criteria.topics]
    cond = (
        F.lower(F.trim("topic")).isin(topics)
        & F.upper(F.trim("audience_strength")).isin(list(criteria.strengths))
        & (F.col("signal_score") >= criteria.min_signal_score)
        & F.col("signal_date").between(F.lit(criteria.signal_start), F.lit(criteria.signal_end))
    )
    signals = (
        stream_table(spark, base, "intent_signals", files_per_trigger)
        .where(F.coalesce(cond, F.lit(False)))
        .join(companies, "company_id", "left_semi")
    )
    keyed = signals.select(
        "company_id", F.lower(F.trim("topic")).alias("topic"), "signal_id", F.unix_micros("received_at").alias("received_us")
    )
    state = keyed.groupBy("company_id", "topic").applyInPandasWithState(
        _alert_state,
        "company_id long, topic string, first_signal_id long, first_received_us long, signals long, is_new boolean",
        "first_received_us long, first_signal_id long, seen array<long>",
        "update",
        "NoTimeout",
    ).select(
        "company_id",
        "topic",
        "first_signal_id",
        F.timestamp_micros("first_received_us").alias("first_received_at"),
        "signals",
        "is_new",
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        log.write(batch.drop("is_new"), batch_id, "state")
        log.write(batch.where("is_new").drop("is_new"), batch_id, "alerts")
        batch.unpersist()

    _run(state, out, "update", handle)
    return log


def intent_alert_stream(spark: SparkSession, base: str) -> DataFrame:
    """Final alert table of a full run: one row per (company, topic)."""
    log = run_intent_alerts(spark, base)
    schema = "company_id bigint, topic string, first_signal_id bigint, first_received_at timestamp, signals bigint"
    from pyspark.sql.types import _parse_datatype_string

    return log.latest(spark, "state", _parse_datatype_string(schema), ["company_id", "topic"])


# -- current contact details ------------------------------------------------------------------


def run_contact_details_merge(
    spark: SparkSession, base: str, out_root: str | None = None, files_per_trigger: int | None = None
) -> VersionedTable:
    """Merge streamed enrichment records into the current-details table, newest fetch winning.

    The table itself is the state: an older version that arrives late never replaces a newer one, and repeated
    records change nothing. The table remembers the last batch that it took, so a batch replayed after a
    failure is not applied twice.
    """
    out = _folder(spark, out_root, "contact_details")
    table = current_details_table(spark, os.path.join(out, "current"))
    rows = stream_table(spark, base, "contact_details", files_per_trigger)
    _run(rows, out, "append", lambda batch, batch_id: table.update(detail_states(batch), batch_id))
    return table


def contact_details_stream_merge(spark: SparkSession, base: str) -> DataFrame:
    """The current-details table after a full run of the stream."""
    fields = ["contact_id", "fetched_at", "versions", "street", "zip", "job_title", "email"]
    return current_contact_details(run_contact_details_merge(spark, base)).select(fields)


# -- response ingestion -----------------------------------------------------------------------


def run_response_ingest(spark: SparkSession, base: str, out_root: str | None = None) -> BatchLog:
    """Flatten arriving provider responses: hits to ``hits``, failures to ``failed`` and
    unparseable bodies to ``quarantine``."""
    out = _folder(spark, out_root, "responses")
    log = BatchLog(out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        log.write(resp.search_page_hits(batch), batch_id, "hits")
        log.write(resp.failed_responses(batch), batch_id, "failed")
        log.write(resp.quarantined_responses(batch), batch_id, "quarantine")
        batch.unpersist()

    _run(stream_table(spark, base, "api_responses"), out, "append", handle)
    return log


def response_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    log = run_response_ingest(spark, base)
    empty = spark.createDataFrame([], SCHEMAS["api_responses"])
    schema = resp.search_page_hits(empty).schema
    return log.read(spark, "hits", schema).drop("batch_id")


# -- daily signal counts ----------------------------------------------------------------------


def run_daily_signal_counts(spark: SparkSession, base: str, out_root: str | None = None, late_days: int = 45) -> BatchLog:
    """Running per-day, per-topic signal counts; late signals update their own day.

    The watermark on the signal date keeps each day's state ``late_days`` past the newest
    signal date seen, then lets it go, so state stays bounded on an endless stream.
    """
    out = _folder(spark, out_root, "daily_signal_counts")
    log = BatchLog(out)
    rows = (
        stream_table(spark, base, "intent_signals")
        .withColumn("day", F.col("signal_date").cast("timestamp"))
        .withWatermark("day", f"{late_days + 1} days")
        .dropDuplicatesWithinWatermark(["signal_id"])
    )
    counts = rows.groupBy("day", F.lower(F.trim("topic")).alias("topic")).agg(
        F.count(F.lit(1)).alias("signals"),
        F.size(F.collect_set("company_id")).alias("companies"),
        F.max("signal_score").alias("max_score"),
    ).select(
        F.col("day").cast("date").alias("signal_date"),
        "topic",
        F.col("signals").cast("long").alias("signals"),
        F.col("companies").cast("long").alias("companies"),
        F.col("max_score").cast("int").alias("max_score"),
    )
    _run(counts, out, "update", lambda batch, batch_id: log.write(batch, batch_id, "counts"))
    return log


def daily_signal_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    from pyspark.sql.types import _parse_datatype_string

    log = run_daily_signal_counts(spark, base)
    schema = _parse_datatype_string("signal_date date, topic string, signals bigint, companies bigint, max_score int")
    return log.latest(spark, "counts", schema, ["signal_date", "topic"])


# -- request answering ------------------------------------------------------------------------


def run_request_answers(spark: SparkSession, base: str, out_root: str | None = None, criteria: Criteria = DEFAULT) -> BatchLog:
    """Answer arriving lead requests against the static directory, each request exactly once.

    The contacts that can answer requests are found once and written to the shared checkpoint
    folder before the stream starts; every micro-batch of requests joins them.
    """
    from leadforge.plans.requests import lead_directory, request_leads

    out = _folder(spark, out_root, "request_answers")
    log = BatchLog(out)
    tables = Tables(spark, base)
    people = lead_directory(tables, criteria)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(request_leads(batch, people, tables.zip_centroids, criteria), batch_id, "leads")

    _run(stream_table(spark, base, "request_list"), out, "append", handle)
    return log


def request_stream_leads(spark: SparkSession, base: str) -> DataFrame:
    from pyspark.sql.types import _parse_datatype_string

    log = run_request_answers(spark, base)
    schema = _parse_datatype_string(
        "request_id bigint, contact_id bigint, company_id bigint, title_score int, street string, zip string"
    )
    return log.read(spark, "leads", schema).drop("batch_id")


# -- saved searches ---------------------------------------------------------------------------


def _first_matches(rows: DataFrame) -> DataFrame:
    """One row per ``pair`` of a request and a contact: that of the contact's earliest version that matched."""
    first = rows.groupBy("pair").agg(F.min(F.struct("updated_at", "title_score", "requested_by")).alias("m"))
    return first.select("pair", "m.*")


def run_saved_searches(
    spark: SparkSession, base: str, out_root: str | None = None, criteria: Criteria = DEFAULT, files_per_trigger: int | None = None
) -> tuple[VersionedTable, BatchLog]:
    """Hold arriving contacts against all requests, and report each contact that comes to match one.

    Returns the table of all matches so far and the log whose ``alerts`` hold each match once, in the batch
    that found it first. A batch's alerts are written before the table takes the batch, so a stop between the two
    repeats and loses none.
    """
    from leadforge.plans.requests import saved_search_matches

    out = _folder(spark, out_root, "saved_searches")
    schema = "pair struct<request_id: bigint, contact_id: bigint>, updated_at timestamp, title_score int, requested_by string"
    table, log, tables = VersionedTable(spark, os.path.join(out, "matches"), "pair", schema, _first_matches), BatchLog(out), Tables(spark, base)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= table.version()[1]["applied"]:
            return
        found = saved_search_matches(tables.request_list, batch, tables.companies, tables.zip_centroids, criteria)
        found = materialize(found.select(F.struct("request_id", "contact_id").alias("pair"), "updated_at", "title_score", "requested_by"))
        log.write(found.join(table.read().select("pair"), "pair", "left_anti"), batch_id, "alerts")
        table.update(found, batch_id)

    _run(stream_table(spark, base, "contacts", files_per_trigger), out, "append", handle)
    return table, log


def saved_search_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Every match of a full run: one row per request and contact."""
    matches = run_saved_searches(spark, base)[0].read()
    return matches.select("pair.*", "requested_by", "title_score", "updated_at")


# Plain-SQL statements of the final tables of full runs (DuckDB dialect, input tables as views).
INTENT_ALERT_STREAM_SQL = """
WITH s AS (
  SELECT DISTINCT s.signal_id, s.company_id, lower(trim(s.topic)) AS topic, s.received_at
  FROM intent_signals s JOIN companies c USING (company_id)
  WHERE lower(trim(s.topic)) IN ('integrated pest management', 'rodent exclusion services')
    AND upper(trim(s.audience_strength)) IN ('A', 'B') AND s.signal_score >= 80
    AND s.signal_date BETWEEN DATE '2022-08-21' AND DATE '2022-10-31' AND c.country = 'US'
), r AS (SELECT *, row_number() OVER (PARTITION BY company_id, topic ORDER BY received_at, signal_id) AS rn,
                count(*) OVER (PARTITION BY company_id, topic) AS signals FROM s)
SELECT company_id, topic, signal_id AS first_signal_id, received_at AS first_received_at, signals FROM r WHERE rn = 1
"""

DAILY_SIGNAL_COUNTS_STREAM_SQL = """
WITH s AS (SELECT DISTINCT signal_id, signal_date, lower(trim(topic)) AS topic, company_id, signal_score FROM intent_signals)
SELECT signal_date, topic, count(*) AS signals, count(DISTINCT company_id) AS companies, max(signal_score) AS max_score
FROM s GROUP BY 1, 2
"""
