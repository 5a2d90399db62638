"""Jobs for incrementally fetching remote data into the input tables and running the initial collection."""

from __future__ import annotations

import datetime
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.collection import fetching
from turnstile.collection.fetching import (
    DOCUMENT_TABLE_KEYS,
    VENDOR_LIST_KEYS,
    Endpoints,
)
from turnstile.operators.summaries import create_summary_df
from turnstile.plans.collection import collect_matches, plan_weather_requests
from turnstile.session import run_concurrently
from turnstile.sources import files
from turnstile.sources.remote import FetchClient, FetchLog
from turnstile.sources.scratch import materialize, materialized
from turnstile.sources.sinks import OutputFolder
from turnstile.sources.tables import SCHEMAS, read_table, read_tables, table_path

log = logging.getLogger(__name__)

FETCH_LOG_TABLE = "fetch_log"
REVISIONS_TABLE = "vendor_revisions"
FETCHED_TABLES_DIR = "tables"
MANUALLY_MAINTAINED_TABLES = ("leagues", "clubs", "venue_reference")


def fetch_sources(
    spark: SparkSession,
    data_dir: str,
    endpoints: Endpoints,
    output_dir: str | None = None,
    today: datetime.date | None = None,
    client: FetchClient = FetchClient(),
) -> DataFrame:
    """Fetch all sources into the tables in `data_dir` and return the outcomes per source.

    Only the manually maintained tables must exist; the others are append-only directories. Vendor
    lists are fetched first, followed by weather for all past game days missing from the cache in
    `output_dir`. Teams and venues revised by the vendor are written there for review. Each batch of
    responses is also checkpointed there, so an interrupted run resumes after its last saved batch.
    """
    output = OutputFolder(spark, output_dir)
    table_names = [*VENDOR_LIST_KEYS, *DOCUMENT_TABLE_KEYS]
    run_concurrently(
        spark,
        *(
            partial(_create_table_if_missing, spark, data_dir, name)
            for name in table_names
        ),
    )
    run_dir, first_id = _resume_or_create_run(data_dir, output)
    fetch_log = FetchLog(spark, output.path(run_dir), client)
    leagues, clubs = read_tables(spark, data_dir, "leagues", "clubs")

    progress = _fetch_vendor_lists(fetch_log, endpoints, leagues)
    run_concurrently(
        spark,
        *(
            partial(
                _store_vendor_records, fetch_log.responses(), name, data_dir, output
            )
            for name in VENDOR_LIST_KEYS
        ),
    )

    with materialized(
        plan_weather_requests(spark, data_dir, output.root, today), "windows"
    ) as date_ranges:
        fetch_log.fetch(
            fetching.build_document_requests(endpoints, clubs, date_ranges),
            ["source", "subject"],
        )
    documents_by_table = {
        name: fetching.documents(fetch_log.responses(), name, first_id)
        for name in DOCUMENT_TABLE_KEYS
    }
    run_concurrently(
        spark,
        *(
            partial(_append_new_rows, rows, name, data_dir)
            for name, rows in documents_by_table.items()
        ),
    )

    outcomes = materialize(
        fetching.outcomes(fetch_log.responses(), progress), "outcomes"
    )
    _log_fetch_failures(outcomes, fetch_log.stopped_sources())
    output.write_json(f"{run_dir}/run.json", {"first_id": first_id, "finished": True})
    return outcomes


def first_collection(
    spark: SparkSession,
    data_dir: str,
    endpoints: Endpoints,
    output_dir: str | None = None,
    today: datetime.date | None = None,
    client: FetchClient = FetchClient(),
) -> DataFrame:
    """Run the initial load: build raw match rows from the manually maintained tables and remote services.

    The manually maintained tables and all fetched data are written to `tables` under `output_dir`,
    which becomes the input directory for later runs. An interrupted run resumes from its checkpoint.
    """
    output = OutputFolder(spark, output_dir)
    tables_output = OutputFolder(spark, output.path(FETCHED_TABLES_DIR))
    checkpoint_file = "progress/first_collection.json"
    if output.read_json(checkpoint_file) != "fetched":
        for name in MANUALLY_MAINTAINED_TABLES:
            tables_output.write_table(
                f"{name}.parquet", read_table(spark, data_dir, name)
            )
        fetch_sources(spark, tables_output.root, endpoints, output.root, today, client)
        output.write_json(checkpoint_file, "fetched")
    matches_df = collect_matches(spark, tables_output.root, output.root)
    output.write_json(checkpoint_file, "collected")
    return matches_df


def _fetch_vendor_lists(
    fetch_log: FetchLog, endpoints: Endpoints, leagues: DataFrame
) -> DataFrame:
    """Page through all vendor lists and return the final pagination progress. Each page is summarized only once."""
    digests = fetching.page_digests(fetch_log.responses())
    while True:
        progress = materialize(
            fetching.compute_pagination_progress(leagues, digests), "lists"
        )
        if progress.filter("goes_on").isEmpty():
            return progress
        pages = fetch_log.fetch(
            fetching.build_next_page_requests(endpoints, progress),
            ["source", "league_id"],
        )
        digests = materialize(digests.union(fetching.page_digests(pages)), "digests")


def _create_table_if_missing(spark: SparkSession, data_dir: str, table: str) -> None:
    if not files.exists(spark, table_path(data_dir, table)):
        create_summary_df(spark, [], SCHEMAS[table]).write.parquet(
            table_path(data_dir, table)
        )


def _resume_or_create_run(data_dir: str, output: OutputFolder) -> tuple[str, int]:
    """Resume the unfinished run or create a new one, and return its directory and first document ID."""
    run_count = len(files.list_names(output.spark, output.path(FETCH_LOG_TABLE)))
    latest_run = output.read_json(f"{FETCH_LOG_TABLE}/{run_count:06d}/run.json")
    if latest_run and not latest_run["finished"]:
        return f"{FETCH_LOG_TABLE}/{run_count:06d}", latest_run["first_id"]
    max_id_queries = (
        read_table(output.spark, data_dir, name).agg(F.max(key)).first
        for name, key in DOCUMENT_TABLE_KEYS.items()
    )
    first_id = 1 + max(
        row[0] or 0 for row in run_concurrently(output.spark, *max_id_queries)
    )
    output.write_json(
        f"{FETCH_LOG_TABLE}/{run_count + 1:06d}/run.json",
        {"first_id": first_id, "finished": False},
    )
    return f"{FETCH_LOG_TABLE}/{run_count + 1:06d}", first_id


def _store_vendor_records(
    responses: DataFrame, table: str, data_dir: str, output: OutputFolder
) -> None:
    """Append new records, including new game versions. Save changed teams and venues for review instead of overwriting."""
    with materialized(fetching.records(responses, table), "records") as records:
        if table != "game_feed":
            existing_df = read_table(output.spark, data_dir, table)
            changed_df = records.subtract(existing_df).join(
                existing_df, VENDOR_LIST_KEYS[table], "left_semi"
            )
            if count := output.write_table(
                f"{REVISIONS_TABLE}/{table}", changed_df
            ).count():
                log.warning(
                    "The vendor has revised %d rows of %s; see %s.",
                    count,
                    table,
                    output.path(REVISIONS_TABLE),
                )
        _append_new_rows(records, table, data_dir)


def _append_new_rows(rows: DataFrame, table: str, data_dir: str) -> None:
    """Append only rows whose key (the first column) is not already in the table, making the write idempotent."""
    new_rows = rows.join(
        read_table(rows.sparkSession, data_dir, table), rows.columns[0], "left_anti"
    )
    new_rows.write.mode("append").parquet(table_path(data_dir, table))


def _log_fetch_failures(outcomes: DataFrame, stopped_sources: set[str]) -> None:
    for row in outcomes.collect():
        if row.incomplete_lists:
            log.warning(
                "%d lists of %s are incomplete.", row.incomplete_lists, row.source
            )
        if row.source in stopped_sources:
            log.warning(
                "%s was stopped after too many failures; %d requests were skipped.",
                row.source,
                row.skipped,
            )
