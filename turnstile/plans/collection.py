"""The collection job, the archive upsert, and standalone entry points for each of their steps."""

from __future__ import annotations

import datetime
import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from turnstile.collection import archive, games, market, matches, venues, weather
from turnstile.operators.summaries import count_by_label
from turnstile.plans import inputs
from turnstile.plans.inputs import COLLECTED_MATCHES, STADIUM_MARKET, TYPED_MATCHES
from turnstile.session import run_concurrently, repartition_small_scan
from turnstile.sources import match_csv
from turnstile.sources.keyed_table import KeyedTable
from turnstile.sources.scratch import materialize, materialized
from turnstile.sources.sinks import OutputFolder
from turnstile.sources.tables import read_optional_table, read_table, read_tables

log = logging.getLogger(__name__)

MARKET_PROVENANCE_TABLE = "stadium_market_provenance"
WEATHER_CACHE_TABLE = "weather_cache"
REFERENCE_GAPS_TABLE = "reference_gaps"
MATCH_ARCHIVE_TABLE = "match_archive"


def collect_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the collection job: write the market table, the weather cache and the raw match rows."""
    output = OutputFolder(spark, output_dir)
    clubs, games_df, weather_df = run_concurrently(
        spark,
        lambda: build_stadium_market(spark, data_dir, output.root),
        lambda: _load_games_with_venues(spark, data_dir),
        lambda: materialize(_load_merged_weather(spark, data_dir, output), "weather"),
    )
    matches_df = materialize(
        matches.attach_weather(matches.locate(games_df, clubs), weather_df), "collected"
    )
    written_df, *_ = run_concurrently(
        spark,
        lambda: output.write_table(
            COLLECTED_MATCHES, matches.raw_match_rows(matches_df)
        ),
        lambda: get_weather_cache_table(output).replace(
            weather.in_use(weather_df, matches_df)
        ),
        lambda: _log_reference_gaps(matches_df, output),
        lambda: _log_coverage(matches_df),
    )
    return written_df


def build_stadium_market(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the club market table, and export each club's data provenance as JSON Lines."""
    output = OutputFolder(spark, output_dir)
    market_df = output.write_table(STADIUM_MARKET, inputs.market(spark, data_dir))
    _, source_counts = run_concurrently(
        spark,
        lambda: output.write_json_lines(
            MARKET_PROVENANCE_TABLE,
            market_df.select("team_abbreviation", *market.PROVENANCE),
        ),
        market.clubs_by_source(market_df).collect,
    )
    log.info(
        "Clubs by source: %s",
        ", ".join(
            f"{row.attribute} {row.label}: {row.clubs}" for row in sorted(source_counts)
        ),
    )
    return market_df


def provenance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clubs by capacity source, population source and scrape error."""
    return market.clubs_by_source(inputs.market(spark, data_dir))


def refresh_weather_cache(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge fetched weather into the cache, prune it to game days and save it for the next run."""
    output = OutputFolder(spark, output_dir)
    refreshed_df = weather.in_use(
        _load_merged_weather(spark, data_dir, output),
        _load_games_with_locations(spark, data_dir),
    )
    refreshed_df = materialize(refreshed_df, "weather")
    get_weather_cache_table(output).replace(refreshed_df)
    return refreshed_df


def get_weather_cache_table(output: OutputFolder) -> KeyedTable:
    """Return the weather cache table shared by runs that use this output directory."""
    path = output.path(WEATHER_CACHE_TABLE)
    return KeyedTable(
        output.spark,
        path,
        weather.CACHE_SCHEMA,
        ["weather_key"],
        tolerate_corruption=True,
    )


def upsert_match_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each feed game into the archive, which is seeded from `matches_raw`."""
    path = OutputFolder(spark, output_dir).path(MATCH_ARCHIVE_TABLE)
    table = KeyedTable(spark, path, archive.ARCHIVE_SCHEMA, ["match_id"])
    table.replace(
        archive.initial_archive(read_table(spark, data_dir, "matches_raw")), commit=0
    )
    return upsert_matches(
        table,
        games.get_latest_games(
            *read_tables(spark, data_dir, "game_feed", "feed_teams", "clubs")
        ),
    )


def upsert_matches(table: KeyedTable, incoming_df: DataFrame) -> DataFrame:
    """Upsert new and more recent matches, and return the full archive with each match's `action`."""
    with materialized(incoming_df, "incoming") as staged_df:
        merged_df = materialize(
            archive.merge(table.read(matching=staged_df.select("match_id")), staged_df),
            "merged",
        )
    existing_df = table.read()
    action_counts, existing_count, _ = run_concurrently(
        table.spark,
        lambda: Counter(count_by_label(merged_df, "action")),
        existing_df.count,
        lambda: table.upsert(merged_df.filter(merged_df["action"] != archive.STALE)),
    )
    action_counts[archive.UNTOUCHED] = (
        existing_count - action_counts[archive.UPDATED] - action_counts[archive.STALE]
    )
    log.info("Matches by action: %s", dict(action_counts))
    return archive.with_untouched(merged_df, existing_df)


def ingest_match_csv(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read raw match CSV files and write all columns to a typed table that the cleaning job can use as input."""
    typed_df = match_csv.cast_and_count_unreadable(
        match_csv.read_raw_csv(spark, csv_dir, multi_line)
    )
    id_columns = ["row_id", "match_id", "home_team", "away_team", "stadium_name"]
    value_columns = [
        "season",
        "match_date",
        "attendance",
        "temperature_max",
        "precipitation_sum",
        "unreadable_fields",
    ]
    return (
        OutputFolder(spark, output_dir)
        .write_table(TYPED_MATCHES, typed_df)
        .select(*id_columns, *value_columns)
    )


def extract_stadium_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's scraped stadium capacity, or its fallback value with the scrape error."""
    clubs, pages = read_tables(spark, data_dir, "clubs", "stadium_pages")
    clubs = market.with_capacity(clubs, repartition_small_scan(pages))
    return clubs.select(
        "team_abbreviation",
        "scraped_capacity",
        "stadium_capacity",
        "capacity_source",
        "scrape_error",
    )


def parse_census_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse areas and their populations from the census responses."""
    return market.census_areas(read_table(spark, data_dir, "census_responses"))


def match_metro_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's metro population from the census, or its fallback value."""
    clubs = market.with_population(
        read_table(spark, data_dir, "clubs"), parse_census_responses(spark, data_dir)
    )
    return clubs.select("team_abbreviation", "metro_population", "population_source")


def conform_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendor game records enriched with club names, local date, season and stage."""
    return _load_games(spark, data_dir).drop("stadium_id", "last_updated_utc")


def conform_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendor venues with types cast, corrections applied and missing values filled."""
    return venues.conform_venues(
        *read_tables(spark, data_dir, "stadia", "venue_reference")
    )


def attach_match_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's venue, falling back to the home team's usual venue if the feed has none."""
    games_df = _load_games_with_venues(spark, data_dir)
    return games_df.select(
        "feed_seq",
        "home_team",
        "season",
        "stadium_id",
        "is_assumed",
        *venues.VENUE_COLUMNS,
    )


def reference_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find home teams missing from the clubs table and referenced venues with no capacity."""
    return matches.gaps(_load_games_with_locations(spark, data_dir))


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, venue coverage and weather coverage that a collection run would produce."""
    return matches.coverage(
        matches.attach_weather(
            _load_games_with_locations(spark, data_dir),
            _load_merged_weather(spark, data_dir),
        )
    )


def parse_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the weather responses and return the latest reading per location and date."""
    responses = repartition_small_scan(read_table(spark, data_dir, "weather_responses"))
    return weather.latest_readings(weather.parse_answers(responses))


def load_weather_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cached weather from the JSON shards, with one row per location and date."""
    return weather.cache_entries(
        repartition_small_scan(read_optional_table(spark, data_dir, "weather_cache"))
    )


def uncached_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: datetime.date | None = None,
) -> DataFrame:
    """Find locations and game dates before `today` with no cached weather, and the feed rows affected by each."""
    cached_df = _load_cached_weather(
        spark, data_dir, OutputFolder(spark, output_dir) if output_dir else None
    )
    return weather.uncached_days(
        _load_games_with_locations(spark, data_dir),
        cached_df,
        today or datetime.date.today(),
    )


def plan_weather_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: datetime.date | None = None,
) -> DataFrame:
    """Return the date ranges still to fetch per location, given the cache from earlier runs in `output_dir`."""
    return weather.request_windows(uncached_days(spark, data_dir, output_dir, today))


def _load_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.conform_games(
        *read_tables(spark, data_dir, "game_feed", "feed_teams", "clubs")
    )


def _load_games_with_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    return venues.attach_venues(
        materialize(_load_games(spark, data_dir), "games"),
        conform_venues(spark, data_dir),
    )


def _load_games_with_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.locate(
        _load_games_with_venues(spark, data_dir), read_table(spark, data_dir, "clubs")
    )


def _load_cached_weather(
    spark: SparkSession, data_dir: str, output: OutputFolder | None
) -> DataFrame:
    shards_df = load_weather_cache(spark, data_dir)
    if output is None or get_weather_cache_table(output).last_commit() is None:
        return shards_df
    return weather.overlay(shards_df, get_weather_cache_table(output).read())


def _load_merged_weather(
    spark: SparkSession, data_dir: str, output: OutputFolder | None = None
) -> DataFrame:
    return weather.overlay(
        _load_cached_weather(spark, data_dir, output),
        parse_weather_responses(spark, data_dir),
    )


def _log_reference_gaps(matches_df: DataFrame, output: OutputFolder) -> None:
    gaps_df = output.write_table(REFERENCE_GAPS_TABLE, matches.gaps(matches_df))
    for gap_type, count in count_by_label(gaps_df, "gap").items():
        log.warning(
            "%d names have the gap %s; they are listed in %s.",
            count,
            gap_type,
            output.path(REFERENCE_GAPS_TABLE),
        )


def _log_coverage(matches_df: DataFrame) -> None:
    summary = matches.coverage(matches_df).first()
    log.info("Collected matches: %s", summary.asDict())
    if not summary.weather_gate_passed:
        log.warning(
            "Only %d of %d matches have weather; do not rely on it.",
            summary.with_weather,
            summary.total_rows,
        )
