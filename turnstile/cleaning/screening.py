"""Data quality rules for raw match rows.

A row's outcome is the first of these that applies:

duplicate_match_id    an earlier row has the same match_id, regardless of that row's outcome
covid_bubble_2020     the season played behind closed doors
missing_attendance    attendance is missing or unparseable; the label is never imputed
suspected_data_error  attendance is implausibly low
before_debut_season   the home team had not joined the league yet, which suggests a bad join
unknown_debut         the debut cannot be checked, in a dataset where some row fails that check
bad_date              the date or season is missing or unparseable
kept                  everything else, including attendance above capacity
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from turnstile.functions.parsing import (
    iso_date,
    nan_to_null,
    plain_decimal,
    whole_number,
)
from turnstile.operators.keyed import (
    join_lookup,
    split_unique_and_duplicates,
    get_top_n_per_key,
)
from turnstile.sources.scratch import COMPACT_CODEC, materialize

CLOSED_DOORS_SEASON = 2020
MIN_PLAUSIBLE_ATTENDANCE = 2000

HAS_VALID_ATTENDANCE = (
    f"season != {CLOSED_DOORS_SEASON} AND attendance >= {MIN_PLAUSIBLE_ATTENDANCE}"
)
PREDATES_DEBUT = "season < debut_season"

DUPLICATE = "duplicate_match_id"
CLOSED_DOORS = "covid_bubble_2020"
MISSING_ATTENDANCE = "missing_attendance"
IMPLAUSIBLE_ATTENDANCE = "suspected_data_error"
BEFORE_DEBUT = "before_debut_season"
UNKNOWN_DEBUT = "unknown_debut"
BAD_DATE = "bad_date"
KEPT = "kept"

QUARANTINE_OUTCOMES = (
    DUPLICATE,
    CLOSED_DOORS,
    MISSING_ATTENDANCE,
    IMPLAUSIBLE_ATTENDANCE,
    BEFORE_DEBUT,
)
OUTCOMES = (*QUARANTINE_OUTCOMES, UNKNOWN_DEBUT, BAD_DATE, KEPT)

# Columns that the archive stores as strings: name -> (parser, target type).
TEXT_COLUMN_PARSERS = {
    "season": (whole_number, "int"),
    "match_date": (iso_date, "date"),
    "attendance": (plain_decimal, "double"),
    "temperature_max": (plain_decimal, "double"),
}
NAN_PRONE_COLUMNS = ("avg_ticket_price_usd", "precipitation_sum", "windspeed_max")


def cast_raw_columns(raw_df: DataFrame) -> DataFrame:
    """Parse the string columns in place and replace NaN with null. Newly collected rows are already typed."""
    dtypes = dict(raw_df.dtypes)
    parsed_columns = {
        name: (
            parse(col(name)) if dtypes[name] == "string" else col(name).cast(data_type)
        )
        for name, (parse, data_type) in TEXT_COLUMN_PARSERS.items()
    }
    return raw_df.withColumns(
        parsed_columns | {name: nan_to_null(name) for name in NAN_PRONE_COLUMNS}
    )


def screen(raw_df: DataFrame) -> DataFrame:
    """Cast every raw row and add its `outcome`. Rejected rows keep their original values in the `raw` struct.

    Rows with a unique match_id are validated without being shuffled. The rest are materialized so
    that duplicate checks do not rescan the archive.
    """
    unique_df, duplicates_df = split_unique_and_duplicates(raw_df, ["match_id"])
    duplicates_df = materialize(duplicates_df, "deliveries", codec=COMPACT_CODEC)
    flagged_df = unique_df.withColumn("is_first", lit(True)).unionByName(
        mark_first_deliveries(duplicates_df)
    )
    typed_df = cast_raw_columns(flagged_df.withColumn("raw", struct(*raw_df.columns)))
    classified_df = typed_df.withColumn(
        "outcome",
        _classify_outcome(
            ~col("is_first"), _has_pre_debut_match(raw_df, duplicates_df)
        ),
    )
    return classified_df.withColumn(
        "raw", when(col("outcome") != KEPT, col("raw"))
    ).drop("is_first")


def row_level_outcome() -> Column:
    """Return a typed row's outcome using only row-level rules, skipping the duplicate and unknown-debut checks."""
    return _classify_outcome(lit(False), debut_must_be_known=False)


def kept(screened_df: DataFrame) -> DataFrame:
    """Filter the output of `screen` to the rows that passed every rule."""
    return screened_df.filter(col("outcome") == KEPT).drop("outcome", "raw")


def quarantine(screened_df: DataFrame) -> DataFrame:
    """Return the rows from `screen` that need manual review, with their original values and `removal_reason`."""
    return screened_df.filter(col("outcome").isin(*QUARANTINE_OUTCOMES)).selectExpr(
        "raw.*", "outcome AS removal_reason"
    )


def kept_matches(raw_df: DataFrame) -> DataFrame:
    """Return the same rows as `kept(screen(raw_df))`, with a single shuffle of only the columns that are used."""
    return _filter_valid_rows(deduplicate_matches(raw_df), raw_df)


def get_valid_wide_matches(raw_df: DataFrame) -> DataFrame:
    """Return the same rows as `kept_matches`, optimized for plans that use many columns."""
    return _filter_valid_rows(deduplicate_wide_matches(raw_df), raw_df)


def deduplicate_wide_matches(raw_df: DataFrame) -> DataFrame:
    """Deduplicate a wide persisted table like `deduplicate_matches`, without sorting or shuffling unique rows.

    An archive with too few partitions to use most cores is still fully shuffled, to parallelize the parsing.
    """
    if (
        2 * raw_df.rdd.getNumPartitions()
        <= raw_df.sparkSession.sparkContext.defaultParallelism
    ):
        return deduplicate_matches(raw_df)
    unique_df, duplicates_df = split_unique_and_duplicates(raw_df, ["match_id"])
    return unique_df.unionByName(deduplicate_matches(duplicates_df))


def deduplicate_matches(raw_df: DataFrame) -> DataFrame:
    """Keep the first row per match_id. Duplicates within a partition are dropped before the shuffle."""
    return get_top_n_per_key(raw_df, ["match_id"], ["row_id"], 1).drop("position")


def mark_first_deliveries(rows: DataFrame) -> DataFrame:
    """Add `is_first`, which is true for the rows that `deduplicate_matches` keeps.

    Duplicates are partially aggregated to their minimum `row_id` before the shuffle, and only the few
    duplicated keys are joined back, so the wide rows are not shuffled as long as those keys can be broadcast.
    """
    key_counts_df = rows.groupBy("match_id").agg(
        F.min("row_id").alias("first_row"), count("*").alias("copies")
    )
    joined_df = join_lookup(
        rows,
        materialize(key_counts_df.filter("copies > 1").drop("copies"), "repeated"),
        "match_id",
    )
    return joined_df.select(
        *rows.columns,
        (coalesce("first_row", "row_id") == col("row_id")).alias("is_first"),
    )


def _filter_valid_rows(deduplicated_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    # The generator blocks predicate pushdown, which would repeat the parsing in every condition that uses a column.
    validated_columns = "season, match_date, attendance"
    typed_df = cast_raw_columns(deduplicated_df).selectExpr(
        f"* EXCEPT ({validated_columns})", f"inline(array(struct({validated_columns})))"
    )
    passes_debut_check = (
        f"coalesce(NOT {PREDATES_DEBUT}, {not _has_pre_debut_match(raw_df)})"
    )
    return typed_df.filter(
        f"{HAS_VALID_ATTENDANCE} AND {passes_debut_check} AND match_date IS NOT NULL"
    )


def _classify_outcome(is_duplicate: Column, debut_must_be_known: bool) -> Column:
    season = col("season")
    attendance = col("attendance")
    predates_debut = expr(PREDATES_DEBUT)
    return (
        when(is_duplicate, DUPLICATE)
        .when(season == CLOSED_DOORS_SEASON, CLOSED_DOORS)
        .when(attendance.isNull(), MISSING_ATTENDANCE)
        .when(attendance < MIN_PLAUSIBLE_ATTENDANCE, IMPLAUSIBLE_ATTENDANCE)
        .when(predates_debut, BEFORE_DEBUT)
        .when(predates_debut.isNull() & debut_must_be_known, UNKNOWN_DEBUT)
        .when(col("match_date").isNull() | season.isNull(), BAD_DATE)
        .otherwise(KEPT)
    )


def _has_pre_debut_match(
    raw_df: DataFrame, duplicates_df: DataFrame | None = None
) -> bool:
    """Return whether any match's first row is rejected by the debut rule.

    A single violating row that is not a duplicate is enough, and finding one needs no shuffle. The
    full dataset is deduplicated and checked only if that row is a duplicate. Earlier rows are looked
    up in `duplicates_df`, if given, which must contain all rows of every duplicated match.
    """
    violation_condition = f"{PREDATES_DEBUT} AND {HAS_VALID_ATTENDANCE}"
    violating_row = (
        cast_raw_columns(raw_df)
        .filter(violation_condition)
        .select("match_id", "row_id")
        .first()
    )
    if violating_row is None:
        return False
    duplicates_df = raw_df if duplicates_df is None else duplicates_df
    earlier_rows_df = duplicates_df.filter(
        (col("match_id") == violating_row.match_id)
        & (col("row_id") < violating_row.row_id)
    )
    return (
        earlier_rows_df.isEmpty()
        or not cast_raw_columns(deduplicate_matches(raw_df))
        .filter(violation_condition)
        .isEmpty()
    )
