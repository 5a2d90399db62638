"""Serve what-if forecast requests from a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from turnstile.sources.keyed_table import KeyedTable
from turnstile.sources.scratch import materialized
from turnstile.sources.sinks import OutputFolder
from turnstile.streaming.batches import process_available_batches

RESPONSES_SCHEMA = """
    request_id bigint, status string, prediction double, lower_bound double, upper_bound double,
    ticket_price double, estimated_revenue double
"""


def serve_forecast_requests(
    requests: DataFrame, respond: Callable[[DataFrame], DataFrame], output: OutputFolder
) -> KeyedTable:
    """Store one response per request. Deduplication state retains every request ID, so replays are ignored."""
    responses = KeyedTable(
        output.spark, output.path("forecast_answers"), RESPONSES_SCHEMA, ["request_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df, "requests") as new_requests:
            responses.upsert(respond(new_requests), batch_id)

    process_available_batches(
        requests.dropDuplicates(["request_id"]),
        output.path("checkpoints/forecast_answers"),
        process_batch,
    )
    return responses
