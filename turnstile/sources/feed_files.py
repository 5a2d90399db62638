"""Reader for vendor JSON exports. Each file is an array of games, and the schema has drifted over the years."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    explode,
    format_string,
    from_json,
    lit,
    map_keys,
    when,
)

from turnstile.functions.measures import flag
from turnstile.operators.keyed import join_lookup
from turnstile.operators.numbering import with_row_number
from turnstile.operators.summaries import count_by_label
from turnstile.sources.json_arrays import read_json_objects
from turnstile.sources.scratch import materialize

log = logging.getLogger(__name__)

SURROGATE_ID_FORMAT = "asa_%05d"

# Column -> (source field names, newest first; data type; default if the file's schema lacks the field).
FIELD_SPECS = {
    "feed_seq": (["feed_seq"], "bigint", None),
    "match_id": (["game_id"], "string", None),
    "kickoff_text": (["date_time_utc", "date"], "string", None),
    "matchweek": (["matchday", "matchweek"], "int", 0),
    "home_goals": (["home_score"], "int", 0),
    "away_goals": (["away_score"], "int", 0),
    "attendance": (["attendance"], "int", None),
    "knockout_game": (["knockout_game"], "boolean", None),
}


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files of any known schema version into a common schema, assigning surrogate IDs to games without an ID.

    A file's schema is the set of fields in its records. Records are parsed as maps because a fixed struct
    cannot distinguish a field missing from the file (which gets a default) from a null (which is preserved).
    """
    record = from_json("json", "map<string, string>", {"mode": "FAILFAST"})
    records = read_json_objects(spark, path).select("file", record.alias("record"))
    field_names = records.select("file", explode(map_keys("record")).alias("name"))
    known_fields = field_names.filter(
        col("name").isin(
            [alias for aliases, _, _ in FIELD_SPECS.values() for alias in aliases]
        )
    )
    fields_by_file = known_fields.groupBy("file").agg(
        collect_set("name").alias("fields")
    )
    games = join_lookup(records, fields_by_file, "file").select(
        when(array_contains("fields", "game_id"), "current")
        .otherwise("old")
        .alias("layout"),
        array_contains("fields", "knockout_game")
        .eqNullSafe(True)
        .alias("has_playoff_flag"),
        *(_read_field(*spec).alias(name) for name, spec in FIELD_SPECS.items()),
    )
    games = materialize(games, "feed-files")
    for layout, count in count_by_label(
        games.filter("NOT has_playoff_flag"), "layout"
    ).items():
        log.warning(
            "The %s layout has no playoff flag; its %d games count as regular season.",
            layout,
            count,
        )

    surrogate_id_games = with_row_number(
        games.filter("match_id IS NULL"), ["feed_seq"], "number"
    )
    surrogate_id_games = surrogate_id_games.withColumn(
        "match_id", format_string(SURROGATE_ID_FORMAT, "number")
    ).drop("number")
    detail_columns = [
        "kickoff_text",
        "matchweek",
        "home_goals",
        "away_goals",
        "attendance",
    ]
    is_playoff = flag(col("knockout_game")).alias("is_playoff")
    games_with_ids = games.filter("match_id IS NOT NULL").unionByName(
        surrogate_id_games
    )
    return games_with_ids.select(
        "feed_seq", "layout", "match_id", *detail_columns, is_playoff
    )


def _read_field(aliases: list[str], data_type: str, default: int | None) -> Column:
    value = coalesce(*(col("record")[alias] for alias in aliases)).try_cast(data_type)
    return when(arrays_overlap("fields", lit(aliases)), value).otherwise(default)
