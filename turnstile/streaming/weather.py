"""Incrementally update the weather cache from a stream of API responses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from turnstile.collection import weather
from turnstile.operators.summaries import count_by_label
from turnstile.session import run_concurrently, repartition_small_scan
from turnstile.sources.keyed_table import KeyedTable
from turnstile.sources.sinks import OutputFolder
from turnstile.streaming.batches import process_available_batches

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = """
    response_id bigint, latitude double, longitude double, http_status int, fetched_at timestamp,
    payload string, problem string
"""


class LiveWeatherCache:
    """Cache one reading per location and date in `entries`; quarantine failed or malformed responses in `set_aside`."""

    def __init__(self, output: OutputFolder) -> None:
        spark = output.spark
        schema = f"{weather.CACHE_SCHEMA}, response_id bigint"
        self.entries = KeyedTable(
            spark, output.path("live_weather"), schema, ["weather_key"], ["response_id"]
        )
        self.set_aside = KeyedTable(
            spark,
            output.path("failed_weather_answers"),
            QUARANTINE_SCHEMA,
            ["response_id"],
        )
        self._checkpoint = output.path("checkpoints/live_weather")

    def catch_up(self, responses_df: DataFrame, seed_df: DataFrame) -> None:
        """Upsert all available responses. A new cache starts from `seed_df`; incoming readings take precedence."""
        self.entries.replace(
            seed_df.selectExpr("*", "bigint(NULL) AS response_id"), commit=0
        )
        process_available_batches(responses_df, self._checkpoint, self._apply)
        log.info(
            "Weather answers set aside so far: %s",
            count_by_label(self.set_aside.read(), "problem"),
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = weather.parse_answers(repartition_small_scan(batch_df))
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.entries.upsert(
                weather.latest_readings(parsed_df), batch_id + 1
            ),
            lambda: self.set_aside.upsert(
                parsed_df.filter("problem IS NOT NULL").drop("daily").distinct(),
                batch_id,
            ),
        )
