"""Read objects from JSON array files of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    regexp_replace,
    struct,
    zeroifnull,
)

from turnstile.operators.timeline import WindowSum, Timeline
from turnstile.sources.scratch import materialize, materialized

OBJECT_SEPARATOR_PATTERN = r"^(?:[\s\[,]|null)*+"

# Each fragment's contribution to the running quote count, brace depth and completed object count.
STRIP_ESCAPES_SQL = r"regexp_replace(value, r'\\.', '')"
QUOTE_COUNT_SQL = f"""regexp_count({STRIP_ESCAPES_SQL}, '"')"""
STRIP_STRINGS_SQL = f"""regexp_replace(if(quotes % 2 = 1, '"', '') || {STRIP_ESCAPES_SQL} || '}}', '"[^"]*+"?', '')"""
DEPTH_DELTA_SQL = f"regexp_count({STRIP_STRINGS_SQL}, '[{{]') - regexp_count({STRIP_STRINGS_SQL}, '[}}]')"
ENDS_OBJECT_SQL = f"int(zeroifnull(depth) + {DEPTH_DELTA_SQL} = 0)"


def read_json_objects(spark: SparkSession, path: str) -> DataFrame:
    """Read files containing one JSON array each into a (`file`, `json`) row per object. Raise on truncated files.

    Spark's JSON reader would load a whole array in one task. Instead, files are split at every closing
    brace, and the fragments are regrouped into objects using running counts of quotes and braces.
    """
    position_exprs = [
        "_metadata.file_path file",
        "_metadata.file_block_start block",
        "monotonically_increasing_id() at",
    ]
    raw_df = spark.read.text(path, lineSep="}").selectExpr(*position_exprs, "value")
    with materialized(raw_df, "json-fragments") as fragments:
        timeline = Timeline(fragments, ["file"], ["block", "at"])
        for name, expr in {
            "quotes": QUOTE_COUNT_SQL,
            "depth": DEPTH_DELTA_SQL,
            "object": ENDS_OBJECT_SQL,
        }.items():
            fragments = timeline.with_sums(
                fragments, {name: WindowSum(expr)}, source=fragments
            )
        object_text = array_join(
            array_sort(collect_list(struct("block", "at", "value")))["value"], "}"
        )
        objects = fragments.groupBy("file", zeroifnull("object")).agg(
            object_text.alias("text")
        )
        objects = materialize(
            objects.select(
                "file",
                regexp_replace("text", OBJECT_SEPARATOR_PATTERN, "").alias("text"),
            ),
            "json",
        )

    is_array_end = col("text").rlike(r"^\]\s*\z")
    if (
        malformed := objects.groupBy("file")
        .agg(count_if(is_array_end).alias("ends"))
        .filter("ends != 1")
        .first()
    ):
        raise ValueError(
            f"{malformed.file} does not hold one whole JSON array of objects."
        )
    return objects.filter(~is_array_end).select(
        "file", concat("text", lit("}")).alias("json")
    )
