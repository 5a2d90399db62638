"""Build requests for the remote services and parse their responses into input table rows."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    format_string,
    get,
    json_array_length,
    lit,
    posexplode,
    regexp_extract,
    replace,
    schema_of_variant,
    split,
    substring_index,
    try_parse_json,
    try_variant_get,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from turnstile.functions.parsing import prevent_inlining, parse_strict_json
from turnstile.operators.keyed import get_top_n_per_key
from turnstile.session import task_count
from turnstile.sources.remote import ANSWERED, FAILED, HTML, JSON, SKIPPED
from turnstile.sources.tables import SCHEMAS

DAILY_WEATHER_VARIABLES = "temperature_2m_max,precipitation_sum,wind_speed_10m_max"
ALL_METROS_SUBJECT = "metros"

# Vendor lists are paginated per league, so response size stays bounded as the data grows.
PAGE_SIZE = 100
PAGES_PER_TASK = 2_000
# Vendor list -> required (non-null) fields. The first is the primary key.
VENDOR_LIST_KEYS = {
    "game_feed": ["feed_seq", "game_id", "home_team_id", "away_team_id"],
    "feed_teams": ["team_id"],
    "stadia": ["stadium_id"],
}
# Raw response table -> its increasing ID column (a higher ID means a later response).
DOCUMENT_TABLE_KEYS = {
    "stadium_pages": "fetch_id",
    "census_responses": "response_id",
    "weather_responses": "response_id",
}
# Column type -> the required type of the corresponding JSON field.
JSON_FIELD_TYPES = {
    "string": "STRING",
    "timestamp": "STRING",
    "int": "BIGINT",
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
}


@dataclass(frozen=True)
class Endpoints:
    """The base URL for each input table. League and page, page titles and weather parameters are appended."""

    game_feed: str
    feed_teams: str
    stadia: str
    census_responses: str
    stadium_pages: str
    weather_responses: str


def page_digests(responses: DataFrame) -> DataFrame:
    """Summarize each vendor list page: its league, outcome, record count (`size`) and payload hash (`content`)."""
    record_count = when(col("outcome") == ANSWERED, json_array_length("payload"))
    league_code = regexp_extract("subject", "(?s)^(.*)/", 1).alias("league_code")
    return responses.filter(col("source").isin(*VENDOR_LIST_KEYS)).select(
        "source",
        league_code,
        "outcome",
        record_count.alias("size"),
        xxhash64("payload").alias("content"),
    )


def compute_pagination_progress(leagues: DataFrame, digests_df: DataFrame) -> DataFrame:
    """Return per vendor list and league the `pages` requested, whether to continue (`goes_on`), and `is_complete`.

    Only a valid page with fewer than `PAGE_SIZE` records marks the end, so a failed page does not block later
    ones. Pagination is aborted when the source has been stopped, or when a page repeats, to avoid an infinite loop.
    """
    has_last_page = count_if(col("size") < PAGE_SIZE) > 0
    has_duplicate_page = count_distinct(
        when(col("size").isNotNull(), col("content"))
    ) < count("size")
    progress_df = digests_df.groupBy("source", "league_code").agg(
        count("*").alias("pages"),
        (
            ~(has_last_page | has_duplicate_page | bool_or(col("outcome") == SKIPPED))
        ).alias("goes_on"),
        (has_last_page & (count("size") == count("*"))).alias("is_complete"),
    )
    league_codes_df = leagues.groupBy("league_code").agg(
        F.min("league_id").alias("league_id")
    )
    vendor_lists_df = league_codes_df.withColumn(
        "source", explode(lit(list(VENDOR_LIST_KEYS)))
    )
    initial_state = {"pages": 0, "goes_on": True, "is_complete": False}
    return vendor_lists_df.join(progress_df, ["source", "league_code"], "left").fillna(
        initial_state
    )


def build_next_page_requests(endpoints: Endpoints, progress_df: DataFrame) -> DataFrame:
    """Build the next-page request for each list that `compute_pagination_progress` marks as `goes_on`."""
    next_page = col("pages") + 1
    subject, url_suffix = (
        concat_ws("/", code, next_page)
        for code in ("league_code", _url_encode("league_code"))
    )
    return _build_requests(
        progress_df.filter("goes_on"),
        endpoints,
        col("source"),
        subject,
        url_suffix,
        "league_id",
    )


def build_document_requests(
    endpoints: Endpoints, clubs: DataFrame, weather_windows: DataFrame
) -> DataFrame:
    """Build the requests for the census, each club's stadium page and each weather window.

    Weather subjects sort by date, so the most recent dates, which the archive may not have yet, are requested last.
    """
    titles_df = clubs.select("page_title").dropna().distinct()
    start_date, end_date = (
        col(name).cast("string") for name in ("start_date", "end_date")
    )
    query_string = format_string(
        f"?latitude=%s&longitude=%s&start_date=%s&end_date=%s&daily={DAILY_WEATHER_VARIABLES}&timezone=auto",
        *(substring_index("place", ",", index) for index in (1, -1)),
        start_date,
        end_date,
    )
    weather_subject = concat_ws(",", start_date, "place")
    return (
        _build_requests(
            clubs.sparkSession.range(1),
            endpoints,
            lit("census_responses"),
            lit(ALL_METROS_SUBJECT),
            lit(""),
        )
        .union(
            _build_requests(
                titles_df,
                endpoints,
                lit("stadium_pages"),
                col("page_title"),
                _url_encode("page_title"),
            )
        )
        .union(
            _build_requests(
                weather_windows,
                endpoints,
                lit("weather_responses"),
                weather_subject,
                query_string,
            )
        )
    )


def records(responses: DataFrame, table: str) -> DataFrame:
    """Parse a vendor list's pages into records, keeping the first per ID. Missing or mistyped fields become null."""
    exploded_records = posexplode(
        parse_strict_json(col("payload"), "array<string>")
    ).alias("place", "text")
    # Repartition: a single task wrote each batch of pages, and parsing them costs far more than shuffling them.
    pages_df = _filter_answered_responses(responses, table).select(
        "sequence", "payload"
    )
    num_partitions = task_count(
        pages_df.count(),
        PAGES_PER_TASK,
        pages_df.sparkSession.sparkContext.defaultParallelism,
    )
    exploded_df = pages_df.repartition(num_partitions, "sequence").select(
        "sequence", exploded_records
    )
    parsed_df = exploded_df.withColumn(
        "record", prevent_inlining(try_parse_json("text"))
    )
    schema = StructType.fromDDL(SCHEMAS[table])
    typed_df = parsed_df.select(
        "sequence", "place", *map(_extract_json_field, schema)
    ).dropna(subset=VENDOR_LIST_KEYS[table])
    return get_top_n_per_key(
        typed_df, VENDOR_LIST_KEYS[table][:1], ["sequence", "place"], 1
    ).select(*schema.names)


def documents(responses: DataFrame, table: str, first_id: int) -> DataFrame:
    """Convert successful responses to rows of a raw response table, with IDs that increase in request order."""
    latitude, longitude = (
        get(split("subject", ","), index).try_cast("double") for index in (1, 2)
    )
    columns = {
        "page_title": col("subject"),
        "html": col("payload"),
        "latitude": latitude,
        "longitude": longitude,
    }
    with_ids_df = _filter_answered_responses(responses, table).withColumn(
        DOCUMENT_TABLE_KEYS[table], col("sequence") + first_id
    )
    return with_ids_df.withColumns(columns).select(
        *StructType.fromDDL(SCHEMAS[table]).names
    )


def outcomes(responses: DataFrame, progress_df: DataFrame) -> DataFrame:
    """Count the answered, failed (after all retries) and skipped requests per source, and its incomplete lists."""
    outcome_counts = [
        count_if(col("outcome") == name).alias(name)
        for name in (ANSWERED, FAILED, SKIPPED)
    ]
    incomplete_counts_df = progress_df.groupBy("source").agg(
        count_if(~col("is_complete")).alias("incomplete_lists")
    )
    request_counts_df = responses.groupBy("source").agg(
        count("*").alias("requests"), *outcome_counts
    )
    return request_counts_df.join(incomplete_counts_df, "source", "left").fillna(
        {"incomplete_lists": 0}
    )


def _filter_answered_responses(responses: DataFrame, table: str) -> DataFrame:
    return responses.filter((col("source") == table) & (col("outcome") == ANSWERED))


def _extract_json_field(field: StructField) -> Column:
    value = try_variant_get("record", f"$.{field.name}", "variant")
    has_expected_type = (
        schema_of_variant(value) == JSON_FIELD_TYPES[field.dataType.simpleString()]
    )
    return when(has_expected_type, value.try_cast(field.dataType)).alias(field.name)


def _url_encode(column: str) -> Column:
    return replace(url_encode(column), lit("+"), lit("%20"))


def _build_requests(
    rows: DataFrame,
    endpoints: Endpoints,
    source: Column,
    subject: Column,
    url_suffix: Column,
    *kept: str,
) -> DataFrame:
    base_urls = create_map(
        *(lit(text) for entry in asdict(endpoints).items() for text in entry)
    )
    body_format = when(source == "stadium_pages", HTML).otherwise(JSON)
    request_columns = {
        "source": source,
        "subject": subject,
        "url": concat(base_urls[source], url_suffix),
        "format": body_format,
    }
    return rows.withColumns(request_columns).select(*request_columns, *kept)
