"""Send DataFrames of requests to rate-limited services in checkpointed batches, called waves."""

from __future__ import annotations

import http.client
import json
import math
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import batched, groupby, takewhile
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    collect_set,
    current_timestamp,
    expr,
    lag,
    lit,
    max_by,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnstile.operators.numbering import with_row_number
from turnstile.sources import files
from turnstile.sources.scratch import materialized

Request = dict[str, Any]

OK, TOO_MANY_REQUESTS, SERVER_ERROR = 200, 429, 500
NO_RESPONSE_STATUS = 0
TIMEOUT_SECONDS = 30
MAX_BUFFERED_RESPONSES = 256
# Concurrent waves are checkpointed together, so this bounds the work lost when a run is interrupted.
WAVES_PER_CORE = 4
# Lower bound on the wave size when splitting requests across cores.
MIN_WAVE_REQUESTS = 1_000

JSON, HTML = "json", "html"
ANSWERED, FAILED, SKIPPED = "answered", "failed", "skipped"
RESPONSE_SCHEMA = """
    sequence bigint, source string, subject string, http_status int, payload string, outcome string,
    failures_in_a_row int
"""


def http_get(request: Request) -> tuple[int, str | None]:
    """Send a GET request to the row's `url` and return the status code and body."""
    http_request = urllib.request.Request(
        request["url"], headers={"User-Agent": "turnstile"}
    )
    try:
        with urllib.request.urlopen(http_request, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")


@dataclass(frozen=True)
class FetchClient:
    """Fetch settings. The cluster-wide rate limit per source is `connections / pause_seconds` requests per second.

    `prepare` can add request columns that `transport` needs. It is called once for all waves
    and its result is written to a scratch table, so keep secrets in `transport` itself.
    """

    connections: int = 4
    pause_seconds: float = 0.5
    attempts: int = 4
    retry_seconds: float = 2.0
    rate_limited_seconds: float = 20.0
    max_failures_in_a_row: int = 8
    wave_requests: int = 500
    transport: Callable[[Request], tuple[int, str | None]] = http_get
    prepare: Callable[[DataFrame], DataFrame] | None = None


class FetchLog:
    """A run's response log, checkpointed by wave. A restarted run sends only requests missing from the log.

    A request has a `source`, a `subject` unique within that source, a `url` and a response `format`.
    Only status 200 with a complete body counts as success. Each source has a circuit breaker: after too
    many consecutive failures, counted in request order across connections, waves and restarts, its
    remaining requests are skipped.

    With a rate limit, the service is the bottleneck: waves run sequentially with one task per source, and
    nothing is sent once the breaker trips. A client without a pause is unthrottled, so a source's waves
    run concurrently once it has responded successfully. The log is the same either way, but if the
    breaker trips, requests in the later in-flight waves are wasted.
    """

    def __init__(self, spark: SparkSession, folder: str, client: FetchClient) -> None:
        self._spark = spark
        self._folder = folder
        self._client = client
        wave_paths = (
            f"{folder}/{name}"
            for name in files.list_names(spark, folder)
            if name.startswith("wave-")
        )
        self._waves = [path for path in wave_paths if files.is_complete(spark, path)]

    def responses(self) -> DataFrame:
        """Return all logged responses, numbered by `sequence` in request order."""
        return self._read(self._waves)

    def stopped_sources(self) -> set[str]:
        """Return the sources that have reached the consecutive failure limit."""
        max_failures = self._client.max_failures_in_a_row
        return {
            source
            for source, failures in _get_consecutive_failures(self.responses()).items()
            if failures >= max_failures
        }

    def fetch(self, requests: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Send the requests that have no logged response, in the given order, and return their responses."""
        logged_df = self.responses()
        num_stored = len(self._waves)
        offset = logged_df.count()
        failures = _get_consecutive_failures(logged_df)
        pending_df = with_row_number(
            requests.join(logged_df, ["source", "subject"], "left_anti"),
            order_by,
            "sequence",
            offset,
        )
        prepared_df = (
            self._client.prepare(pending_df) if self._client.prepare else pending_df
        )
        wave_id = expr(f"(sequence - {offset}) div {self._wave_size(pending_df)}")
        waves = sorted(
            pending_df.groupBy(wave_id.alias("number"))
            .agg(collect_set("source").alias("sources"))
            .collect()
        )
        # An interrupted wave leaves its folder behind, so the next one needs a new name.
        folder_id = len(files.list_names(self._spark, self._folder))
        with materialized(
            prepared_df.withColumn("_wave", wave_id).repartition("_wave"),
            "requests",
            "_wave",
        ) as queued_df:
            while waves:
                wave_group = self._next_waves(waves, failures)
                failures |= self._send_waves(
                    queued_df,
                    wave_group,
                    wave_id,
                    failures,
                    f"{self._folder}/wave-{folder_id:08d}",
                )
                waves, folder_id = waves[len(wave_group) :], folder_id + 1
        return self._read(self._waves[num_stored:])

    def _wave_size(self, pending_df: DataFrame) -> int:
        if self._client.pause_seconds:
            return self._client.wave_requests
        requests_per_core = math.ceil(
            pending_df.count() / self._spark.sparkContext.defaultParallelism
        )
        return min(
            self._client.wave_requests, max(MIN_WAVE_REQUESTS, requests_per_core)
        )

    def _next_waves(
        self, waves: Sequence[Row], failures: Mapping[str, int]
    ) -> Sequence[Row]:
        """Return the next waves that can run concurrently. A wave with a new or failing source runs alone."""
        if self._client.pause_seconds:
            return waves[:1]
        stable_sources = {
            source
            for source, count in failures.items()
            if not 0 < count < self._client.max_failures_in_a_row
        }
        max_waves = WAVES_PER_CORE * self._spark.sparkContext.defaultParallelism
        return (
            list(
                takewhile(
                    lambda wave: stable_sources.issuperset(wave.sources),
                    waves[:max_waves],
                )
            )
            or waves[:1]
        )

    def _send_waves(
        self,
        queued_df: DataFrame,
        waves: Sequence[Row],
        wave_id: Column,
        failures: Mapping[str, int],
        path: str,
    ) -> dict[str, int]:
        """Send and checkpoint a range of waves, and return each source's final consecutive failure count."""
        first_id = waves[0].number
        sources = sorted({source for wave in waves for source in wave.sources})
        requests = queued_df.where(
            col("_wave").between(first_id, waves[-1].number)
        ).drop("_wave")
        if len(waves) == 1:
            return self._store(
                _send_requests(
                    _partition_by_source(requests, sources), self._client, failures
                ),
                sources,
                path,
            )
        partitioned_df = requests.repartitionById(
            len(waves), (wave_id - first_id).cast("int")
        )
        with materialized(
            _send_requests(partitioned_df, self._client, failures), "responses"
        ) as responses:
            return self._store(
                _carry_over_failure_counts(
                    responses, wave_id, self._client.max_failures_in_a_row
                ),
                sources,
                path,
            )

    def _store(
        self, responses: DataFrame, sources: Sequence[str], path: str
    ) -> dict[str, int]:
        source_sequences = (
            when(col("source") == source, col("sequence")) for source in sources
        )
        final_counts = array(
            *(max_by("failures_in_a_row", seq) for seq in source_sequences)
        )
        observation = Observation()
        observed_df = responses.observe(
            observation, to_json(final_counts).alias("ends")
        )
        observed_df.withColumn("fetched_at", current_timestamp()).write.parquet(path)
        self._waves.append(path)
        return dict(zip(sources, json.loads(observation.get["ends"])))

    def _read(self, wave_paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(
            f"{RESPONSE_SCHEMA}, fetched_at timestamp"
        ).parquet(*wave_paths)


def _get_consecutive_failures(responses: DataFrame) -> dict[str, int]:
    return dict(
        responses.groupBy("source")
        .agg(max_by("failures_in_a_row", "sequence"))
        .collect()
    )


def _carry_over_failure_counts(
    responses: DataFrame, wave_id: Column, max_failures: int
) -> DataFrame:
    """Adjust materialized waves that each counted failures from 0 to match a sequential run."""
    df = responses.withColumn("_wave", wave_id)
    keys = ["source", "_wave"]
    sequence = col("sequence")
    wave_stats = df.groupBy(*keys).agg(
        F.min(when(col("outcome") == ANSWERED, sequence)).alias("_first_answer"),
        max_by("failures_in_a_row", sequence).alias("_end"),
    )
    # Failures accumulate from the last wave with a successful response.
    source_window, streak_window = (
        Window.partitionBy("source", *extra_keys).orderBy("_wave")
        for extra_keys in ([], ["_run"])
    )
    wave_stats = wave_stats.withColumn(
        "_run", F.count("_first_answer").over(source_window)
    )
    wave_stats = wave_stats.withColumn("_end", F.sum("_end").over(streak_window))
    offsets = wave_stats.select(
        *keys, "_first_answer", lag("_end", 1, 0).over(source_window).alias("_carried")
    )

    carryover = when(sequence >= col("_first_answer"), 0).otherwise(col("_carried"))
    counted_df = df.join(broadcast(offsets), keys).withColumn(
        "_count", col("failures_in_a_row") + carryover
    )
    cutoffs = (
        counted_df.where(col("_count") >= max_failures)
        .groupBy("source")
        .agg(F.min(sequence).alias("_stop"))
    )
    within_cutoff = col("_stop").isNull() | (sequence <= col("_stop"))
    adjusted_cols = {
        "http_status": when(within_cutoff, col("http_status")),
        "payload": when(within_cutoff, col("payload")),
        "outcome": when(within_cutoff, col("outcome")).otherwise(SKIPPED),
        "failures_in_a_row": when(within_cutoff, col("_count"))
        .otherwise(max_failures)
        .cast("int"),
    }
    return (
        counted_df.join(broadcast(cutoffs), "source", "left")
        .withColumns(adjusted_cols)
        .select(*responses.columns)
    )


def _partition_by_source(requests: DataFrame, sources: Sequence[str]) -> DataFrame:
    if len(sources) == 1:
        return requests.coalesce(1)
    partition_id = array_position(lit(list(sources)), col("source")) - 1
    return requests.repartitionById(len(sources), partition_id.cast("int"))


def _send_requests(
    requests: DataFrame, client: FetchClient, failures: Mapping[str, int]
) -> DataFrame:
    client, schema = FetchClient(**vars(client) | {"prepare": None}), to_arrow_schema(
        StructType.fromDDL(RESPONSE_SCHEMA)
    )

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(client.connections) as pool:
            for source, source_requests in groupby(
                (row for batch in batches for row in batch.to_pylist()),
                itemgetter("source"),
            ):
                consecutive_failures = failures.get(source, 0)
                for chunk in batched(source_requests, MAX_BUFFERED_RESPONSES):
                    responses = _fetch_in_order(
                        chunk, client, consecutive_failures, pool
                    )
                    consecutive_failures = responses[-1]["failures_in_a_row"]
                    yield pa.RecordBatch.from_pylist(responses, schema)

    return requests.sortWithinPartitions("source", "sequence").mapInArrow(
        fetch_partition, RESPONSE_SCHEMA
    )


def _fetch_in_order(
    requests: Sequence[Request],
    client: FetchClient,
    failures: int,
    pool: ThreadPoolExecutor,
) -> list[Request]:
    """Send requests concurrently and return the responses in request order.

    In-flight requests are capped at the remaining failure budget, so none is sent after the limit is reached.
    Each worker claims the next request itself, which avoids a thread switch after a fast response.
    """
    responses, reorder_buffer, condition = [], {}, threading.Condition()
    num_sent, max_failures = 0, client.max_failures_in_a_row

    def should_stop() -> bool:
        return num_sent == len(requests) or failures >= max_failures

    def run_worker() -> None:
        nonlocal num_sent, failures
        try:
            while True:
                with condition:
                    condition.wait_for(
                        lambda: num_sent - len(responses) < max_failures - failures
                        or should_stop()
                    )
                    if should_stop():
                        return
                    index, num_sent = num_sent, num_sent + 1
                response = _request_with_retries(requests[index], client)
                with condition:
                    reorder_buffer[index] = response
                    while response := reorder_buffer.pop(len(responses), None):
                        failures = failures + 1 if response["outcome"] == FAILED else 0
                        responses.append(response | {"failures_in_a_row": failures})
                    condition.notify_all()
        finally:
            # A worker that raises must not leave the others blocked waiting for its response.
            with condition:
                num_sent = len(requests)
                condition.notify_all()

    for future in [pool.submit(run_worker) for _ in range(client.connections)]:
        future.result()
    skipped = {"outcome": SKIPPED, "failures_in_a_row": failures}
    return responses + [request | skipped for request in requests[len(responses) :]]


def _wait(seconds: float) -> None:
    if seconds:
        time.sleep(seconds)


def _request_with_retries(request: Request, client: FetchClient) -> Request:
    """Send a request, retrying only on connection errors, invalid bodies, rate limiting and server errors."""
    for attempt in range(1, client.attempts + 1):
        try:
            status, payload = client.transport(request)
        except (OSError, http.client.HTTPException):
            status, payload = NO_RESPONSE_STATUS, None
        _wait(client.pause_seconds)
        is_success = status == OK and _is_valid_body(payload or "", request["format"])
        is_retryable = (
            status in (OK, NO_RESPONSE_STATUS, TOO_MANY_REQUESTS)
            or status >= SERVER_ERROR
        )
        if is_success or not is_retryable or attempt == client.attempts:
            break
        _wait(
            attempt
            * (
                client.rate_limited_seconds
                if status == TOO_MANY_REQUESTS
                else client.retry_seconds
            )
        )
    return request | {
        "http_status": status,
        "payload": payload,
        "outcome": ANSWERED if is_success else FAILED,
    }


def _is_valid_body(body: str, body_format: str) -> bool:
    if body_format == HTML:
        return (
            "</html>" in body.lower()
            if "<html" in body.lower()
            else body.rstrip().endswith(">")
        )
    try:
        return isinstance(json.loads(body), (dict, list))
    except (ValueError, RecursionError):
        return False
