"""Deduplicate repeated runs of lines across a corpus using a suffix array over line hashes.

Lines are split on line feeds and matched exactly. A run qualifies for removal if it has at least
`min_lines` lines and its duplicates total at least `min_chars` characters, counting one line feed per line.
A long paragraph therefore qualifies on its second occurrence and a short line only once it is frequent, so
coincidental matches of short lines are kept. Blank lines are treated as formatting and have zero weight in
runs shorter than `min_chars`. A line is removed if it belongs to a qualifying run that also starts earlier in
the corpus, ordered by `doc_id` (nulls last) and then line number. The first occurrence of every line is kept.
The implementation uses only built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    greatest,
    lead,
    least,
    length,
    lit,
    posexplode,
    row_number,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from turnstile.llm.documents import document_key, to_keyed_rows
from turnstile.llm.suffix_array import SuffixArray, suffix_position
from turnstile.operators.keyed import join_lookup
from turnstile.sources.scratch import materialize, materialized

MIN_CHARS = 100


def deduplicate_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_lines: int = 1
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, original `n_lines`, `n_removed` and `removed` runs.

    Null text stays null and has zero lines; text with all its lines removed becomes an empty string. Rows
    with the same id and text are treated as a single document, not as duplicates of each other.
    """
    removed_runs = coalesce("removed", array())
    return _with_removed_runs(docs, min_chars, min_lines).select(
        "row.doc_id",
        _build_deduplicated_text().alias("text"),
        coalesce(array_size("lines"), lit(0)).alias("n_lines"),
        _count_removed_lines().alias("n_removed"),
        removed_runs.alias("removed"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_lines: int = 1
) -> DataFrame:
    """Return `docs` with duplicate runs removed from `text`, dropping rows that become blank as a result."""
    deduplicated_df = _with_removed_runs(docs, min_chars, min_lines).withColumn(
        "text", _build_deduplicated_text()
    )
    filtered_df = deduplicated_df.filter(
        col("removed").isNull() | col("text").rlike(r"\S")
    )
    return filtered_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def find_repeated_runs(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_lines: int = 1
) -> DataFrame:
    """Return maximal spans of duplicate lines as `doc`, zero-based `first_line`, `n_lines` and `source_doc_id`.

    `source_doc_id` is the earliest document matched as the source of any part of the span.
    """
    if min(min_chars, min_lines) < 1:
        raise ValueError("min_chars and min_lines must be at least 1")
    with materialized(_hash_lines(docs), "lines") as lines_df:
        suffix_array = SuffixArray(
            _build_candidate_sequences(lines_df, min_chars, min_lines),
            carried=["shortest", "longest", "long", "weights"],
        )

    depth = col("depth")
    source = F.min("earliest")["doc"]["doc_id"].alias("source")
    is_frequent = get("weights", depth - 1) * (col("occurrences") - 1) >= min_chars
    runs_df = suffix_array.intervals(sequence("shortest", "longest")).filter(
        (depth >= col("long")) | is_frequent
    )
    # Among identical suffixes, the first is a duplicate only for the prefix it shares with an earlier suffix.
    first_depth = F.max(when(col("earliest") != col("first"), depth)).alias(
        "first_depth"
    )
    max_depths_df = runs_df.groupBy("rank", "first").agg(
        F.max(depth).alias("depth"), first_depth, source
    )
    duplicate_length = when(
        suffix_position() == col("first"), col("first_depth")
    ).otherwise(depth)
    matched_df = join_lookup(suffix_array.suffixes, max_depths_df, "rank", "inner")
    duplicates_df = matched_df.select(
        "doc", "at", (col("at") + duplicate_length).alias("stop"), "source"
    ).dropna(subset="stop")

    doc_window = Window.partitionBy("doc").orderBy("at")
    prev_max_stop = F.max("stop").over(
        doc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(col("at") > coalesce(prev_max_stop, lit(-1)), col("at"))
    return (
        duplicates_df.withColumn("opening", span_start)
        .withColumn("first_line", F.max("opening").over(doc_window))
        .groupBy("doc", "first_line")
        .agg(
            (F.max("stop") - col("first_line")).alias("n_lines"),
            F.min("source").alias("source_doc_id"),
        )
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each line's position, length, 128-bit hash and `weight` (its length, or 0 if blank)."""
    keyed_df = docs.select(document_key().alias("doc"), "text")
    lines_df = keyed_df.select(
        "doc", posexplode(split("text", "\n")).alias("at", "line")
    )
    line_hash = struct(
        xxhash64("line").alias("high"), xxhash64(lit(1), "line").alias("low")
    )
    lengths_df = lines_df.withColumn("chars", length("line") + 1)
    weight = when(col("line").rlike(r"(?U)\S"), col("chars")).otherwise(0)
    return lengths_df.select(
        "doc", "at", "chars", weight.alias("weight"), line_hash.alias("symbol")
    )


def _build_candidate_sequences(
    lines_df: DataFrame, min_chars: int, min_lines: int
) -> DataFrame:
    """Split documents into candidate sequences at unique lines, which no repeated run can cross.

    For each starting line, a run of at least `long` lines qualifies with a single duplicate, and `weights`
    holds the per-duplicate weight of each shorter run. Only runs of `shortest` to `longest` lines need to be
    checked: a shorter run cannot qualify even if it repeats as often as its first line, and a longer run is
    covered by these runs and those starting on the next line.
    """
    repeat_counts_df = (
        lines_df.groupBy("symbol")
        .agg((count("*") - 1).alias("repeats"))
        .filter("repeats > 0")
    )
    repeated_lines_df = (
        join_lookup(lines_df, repeat_counts_df, "symbol", "inner")
        .repartition("doc")
        .distinct()
    )
    doc_window = Window.partitionBy("doc").orderBy("at")
    offsets_df = repeated_lines_df.withColumns(
        {
            "stretch": col("at") - row_number().over(doc_window),
            "offset": F.sum("chars").over(doc_window) - col("chars"),
            "weight_so_far": F.sum("weight").over(doc_window),
        }
    )
    sequence_window = Window.partitionBy("doc", "stretch").orderBy("offset")
    full_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sequences_df = offsets_df.withColumns(
        {
            "start": F.min("at").over(full_window),
            "stop": F.max("at").over(full_window) + 1,
            "chars_left": F.max(col("offset") + col("chars")).over(full_window)
            - col("offset"),
            "ahead": collect_list("weight_so_far").over(
                sequence_window.rangeBetween(0, min_chars - 1)
            ),
        }
    )
    weights = transform(
        "ahead",
        lambda cumulative_weight: cumulative_weight
        - col("weight_so_far")
        + col("weight"),
    )
    remaining_lines = col("stop") - col("at")
    required_lines = greatest(array_size("ahead"), lit(min_lines))
    min_long_length = when(
        (col("chars_left") >= min_chars) & (required_lines <= remaining_lines),
        required_lines,
    )
    n_below_threshold = array_size(
        F.filter("weights", lambda weight: weight * col("repeats") < min_chars)
    )
    min_frequent_length = greatest(n_below_threshold + 1, lit(min_lines))
    shortest = least(
        "long", when(min_frequent_length <= array_size("weights"), min_frequent_length)
    )
    longest = greatest(
        "long", coalesce(lead("long").over(sequence_window), remaining_lines)
    )
    return (
        sequences_df.withColumns({"weights": weights, "long": min_long_length})
        .withColumn("shortest", shortest)
        .withColumns({"longest": longest, "runs": count("shortest").over(full_window)})
        .filter("runs > 0")
        .select(
            "doc",
            "at",
            "symbol",
            "start",
            "stop",
            "shortest",
            "longest",
            "long",
            "weights",
        )
    )


def _with_removed_runs(docs: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    sorted_runs = array_sort(
        collect_list(struct("first_line", "n_lines", "source_doc_id"))
    ).alias("removed")
    removed_df = materialize(
        find_repeated_runs(docs, min_chars, min_lines).groupBy("doc").agg(sorted_runs),
        "removed-runs",
    )
    # The runs table grows with the corpus, so never broadcast it. A shuffle hash join also avoids sorting the texts.
    joined_df = to_keyed_rows(docs).join(removed_df.hint("shuffle_hash"), "doc", "left")
    return joined_df.withColumn("lines", split("row.text", "\n"))


def _count_removed_lines() -> Column:
    return coalesce(
        aggregate("removed.n_lines", lit(0), lambda acc, n_lines: acc + n_lines), lit(0)
    )


def _build_deduplicated_text() -> Column:
    starts = array_prepend(
        transform("removed", lambda run: run.first_line + run.n_lines), 0
    )
    stops = array_append("removed.first_line", array_size("lines"))
    retained_slices = zip_with(
        starts, stops, lambda start, stop: F.slice("lines", start + 1, stop - start)
    )
    return when(col("removed").isNull(), col("row.text")).otherwise(
        array_join(flatten(retained_slices), "\n")
    )
