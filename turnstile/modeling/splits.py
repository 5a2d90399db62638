"""Time-based training, validation and test splits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, when, zeroifnull

from turnstile.functions.measures import flag
from turnstile.operators.numbering import with_row_number

log = logging.getLogger(__name__)

TRAIN, TEST, LATER = "train", "test", "later"

# SQL predicates for filtering the output of `with_split`.
IS_TRAIN = f"split = '{TRAIN}'"
IS_TEST = f"split = '{TEST}'"
IS_LATER = f"split = '{LATER}'"
IS_HELD_OUT = f"split != '{TRAIN}'"
ALL_MATCHES = "true"

POST_SEASON_MONTH = 11
NUM_FOLDS = 5


def has_playoffs(matches_df: DataFrame) -> bool:
    """Return whether any match is flagged as a playoff."""
    return bool(matches_df.agg(F.sum("is_playoff")).first()[0])


def repair_playoff_flag(matches_df: DataFrame, vendor_flags_df: DataFrame) -> DataFrame:
    """Backfill `is_playoff` from the vendor's `knockout_game` if no match has it set, and add `was_repaired`.

    In older datasets the flag is always zero, which would make every season look incomplete.
    `vendor_flags_df` has one row per match_id and is only scanned if the backfill is needed.
    """
    if "knockout_game" not in vendor_flags_df.columns or has_playoffs(matches_df):
        return matches_df.withColumn("was_repaired", lit(False))
    log.warning(
        "No match is marked as a playoff; the flag is rebuilt from knockout_game."
    )
    knockouts_df = vendor_flags_df.filter("knockout_game").select(
        "match_id", lit(True).alias("_knockout")
    )
    repaired_columns = {"is_playoff": flag(col("_knockout")), "was_repaired": lit(True)}
    return (
        matches_df.join(knockouts_df, "match_id", "left")
        .withColumns(repaired_columns)
        .drop("_knockout")
    )


def get_last_complete_season(matches_df: DataFrame) -> int | None:
    """Return the latest season if it has reached the playoffs or November, otherwise the previous one, if any."""
    is_complete = expr(
        f"bool_or(is_playoff = 1) OR month(max(match_date)) >= {POST_SEASON_MONTH}"
    ).alias("complete")
    latest_seasons = (
        matches_df.groupBy("season").agg(is_complete).orderBy(desc("season")).take(2)
    )
    complete_seasons = (
        latest_seasons
        if latest_seasons and latest_seasons[0].complete
        else latest_seasons[1:]
    )
    return complete_seasons[0].season if complete_seasons else None


def with_split(matches_df: DataFrame, test_season: int | None) -> DataFrame:
    """Add `test_season` and `split`: "train" before the test season, "test" during it and "later" after it."""
    season = col("season")
    test_season_col = lit(test_season).cast("int")
    split = (
        when(season < test_season_col, TRAIN)
        .when(season == test_season_col, TEST)
        .otherwise(LATER)
    )
    return matches_df.withColumns({"test_season": test_season_col, "split": split})


def with_folds(train_df: DataFrame) -> DataFrame:
    """Number matches chronologically and split the last five sixths into expanding-window validation folds.

    Fold k validates on the rows with `valid_fold` k and trains on all `fold_train_rows` preceding rows.
    Rows before the first validation fold are assigned fold 0 and are only used for training.
    """
    numbered_df = with_row_number(
        train_df, ["match_date", "match_id"], "position", start=1
    )
    row_count = numbered_df.count()
    fold_size = row_count // (NUM_FOLDS + 1)
    min_train_size = row_count - NUM_FOLDS * fold_size
    fold_index = expr(
        f"if(position > {min_train_size}, (position - {min_train_size} - 1) div {max(fold_size, 1)}, NULL)"
    )
    return numbered_df.withColumns(
        {
            "valid_fold": zeroifnull(fold_index + 1).cast("int"),
            "fold_train_rows": fold_index * fold_size + min_train_size,
        }
    )
