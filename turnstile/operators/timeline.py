"""Per-key window sums that handle skewed keys too large for a single task.

A standard window sends all rows of a key to one task. A `Timeline` splits skewed keys into contiguous
ranges of roughly equal size, called *lanes*, and evaluates the window within each. A few *context rows*
are shuffled with each lane and dropped afterwards: copies of the rows just before it, and a row holding
the totals of the other lanes. Results are identical to the standard window regardless of the range
boundaries, and if no key is skewed the query plan is that of a standard window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from turnstile.operators.keyed import get_top_n_per_key

MIN_LANE_ROWS = 25_000
RANGES_PER_PARTITION = 4
SAMPLES_PER_RANGE = 128
# A task holds several sort buffers at once. Above roughly this many wide rows, they would spill to disk.
MAX_PARTITION_ROWS = 300_000

PRECEDING_ROWS = (Window.unboundedPreceding, -1)
ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


def last(count: int) -> tuple[int, int]:
    """Return the window frame for the previous `count` rows, excluding the current row."""
    return -count, -1


class WindowSum(NamedTuple):
    """A per-key sum of a SQL expression over `PRECEDING_ROWS`, `last(n)` or `ALL_ROWS`. Null if the frame is empty.

    `within` adds partition columns to the window. A sum over `PRECEDING_ROWS` may specify a custom
    `order`, which must start with the timeline's `cut_by` columns.
    """

    value: str
    frame: tuple[int, int] = PRECEDING_ROWS
    within: tuple[str, ...] = ()
    order: tuple[str, ...] = ()


class Timeline:
    """A materialized DataFrame partitioned by `key` and sorted by `order`, which must be non-null and jointly unique.

    Methods accept the same rows, optionally with extra columns. Their output retains the lane column, so a
    `join` after `with_sums` needs no extra shuffle. `cut_by` is a prefix of `order`; rows with equal values
    in those columns stay in the same lane. Pass `row_count`, if known, to avoid counting the rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        lane_rows: int | None = None,
        cut_by: Sequence[str] = (),
        row_count: int | None = None,
    ) -> None:
        self._stored = rows
        self._key = list(key)
        self._order = list(order)
        self._cut_by = list(cut_by or order)
        self._lane = "_".join(["_lane", *key, *self._cut_by])
        total = rows.count() if row_count is None else row_count
        self._partitions = _required_partition_count(rows.sparkSession, total)
        lane_rows = lane_rows or _even_lane_size(rows.sparkSession, total)
        boundaries = self._choose_cuts(lane_rows) if total > lane_rows else None
        self._cuts = (
            broadcast(rows.sparkSession.createDataFrame(boundaries))
            if boundaries
            else None
        )
        self._search_steps = (
            max(map(len, boundaries["_cuts"])).bit_length() if boundaries else 0
        )
        self._lane_key = [*key, self._lane] if boundaries else list(key)

    @property
    def is_cut(self) -> bool:
        """Whether any key is split into multiple lanes."""
        return self._cuts is not None

    def with_sums(
        self,
        rows: DataFrame,
        sums: Mapping[str, WindowSum],
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Add a column for each window sum, using a single shuffle for all of them.

        Context rows come from the materialized DataFrame, or from `source` if the expressions need other columns.
        Only context rows are evaluated before the shuffle; input rows are evaluated after it.
        """
        values = {name: expr(spec.value) for name, spec in sums.items()}
        window_exprs = {
            name: F.sum(name).over(self._window(spec))
            for name, spec in sorted(sums.items(), key=lambda item: len(item[1].within))
        }
        rows = self._in_lanes(rows)
        if self._cuts is None:
            return self._spread(rows).withColumns(values).withColumns(window_exprs)

        skewed_df = self._in_lanes(
            self._stored if source is None else source, "inner"
        ).withColumns(values)
        rows = rows.withColumn("_is_real", lit(True))
        for context_df in (
            *self._totals_of_other_lanes(skewed_df, sums),
            *self._rows_before_lanes(skewed_df, sums),
        ):
            rows = rows.unionByName(context_df, allowMissingColumns=True)
        sum_inputs = {
            name: when(col("_is_real"), value).otherwise(col(name))
            for name, value in values.items()
        }
        return (
            self._spread(rows)
            .withColumns(sum_inputs)
            .withColumns(window_exprs)
            .filter("_is_real")
            .drop("_is_real")
        )

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, *extra_keys: str
    ) -> DataFrame:
        """Left join a lookup table that is unique on the key and `extra_keys`, using the lane as a salt."""
        if self._cuts is not None:
            lane_ids = explode(sequence(lit(0), coalesce(array_size("_cuts"), lit(0))))
            lookup_df = (
                lookup_df.join(self._cuts, self._key, "left")
                .withColumn(self._lane, lane_ids)
                .drop("_cuts")
            )
        return self._in_lanes(rows).join(
            lookup_df, [*self._lane_key, *extra_keys], "left"
        )

    def _window(self, spec: WindowSum) -> WindowSpec:
        order = list(spec.order or self._order)
        if order != self._order and (
            spec.frame != PRECEDING_ROWS or order[: len(self._cut_by)] != self._cut_by
        ):
            raise ValueError(
                f"A sum in its own order must cover all earlier rows and begin with {self._cut_by}."
            )
        return (
            Window.partitionBy(*self._lane_key, *spec.within)
            .orderBy(*order)
            .rowsBetween(*spec.frame)
        )

    def _spread(self, rows: DataFrame) -> DataFrame:
        count = [self._partitions] if self._partitions else []
        return rows.repartition(*count, *self._lane_key)

    def _totals_of_other_lanes(
        self, rows: DataFrame, sums: Mapping[str, WindowSum]
    ) -> Iterator[DataFrame]:
        """Yield context rows with the other lanes' totals for unbounded sums. Their null order columns sort first."""
        unbounded = {
            name: spec
            for name, spec in sums.items()
            if spec.frame in (PRECEDING_ROWS, ALL_ROWS)
        }
        for within in {spec.within for spec in unbounded.values()}:
            window = Window.partitionBy(*self._key, *within).orderBy(self._lane)
            totals = []
            for name, spec in unbounded.items():
                if spec.within == within:
                    lane_total = (
                        zeroifnull(F.sum(name)) if spec.frame == ALL_ROWS else 0
                    )
                    totals.append(
                        (
                            F.sum(F.sum(name)).over(window.rowsBetween(*spec.frame))
                            - lane_total
                        ).alias(name)
                    )
            yield rows.groupBy(*self._lane_key, *within).agg(*totals)

    def _rows_before_lanes(
        self, rows: DataFrame, sums: Mapping[str, WindowSum]
    ) -> Iterator[DataFrame]:
        """Yield the lookback rows each lane needs for its `last(n)` frames. These may span several short lanes."""
        bounded = {
            name: spec
            for name, spec in sums.items()
            if spec.frame not in (PRECEDING_ROWS, ALL_ROWS)
        }
        if not bounded:
            return
        lookback = max(-spec.frame[0] for spec in bounded.values())
        groupings = {spec.within for spec in bounded.values()}
        group_keys = sorted(set().union(*groupings))
        tail_df = get_top_n_per_key(
            rows,
            [*self._lane_key, *group_keys],
            [desc(name) for name in self._order],
            lookback,
            "_back",
        )
        record = struct(
            col(self._lane).alias("_origin"), *self._order, *group_keys, *bounded
        )
        windows = [
            Window.partitionBy(*self._key, *within).orderBy(*self._order)
            for within in groupings
        ]
        preceding = concat(
            *(
                collect_list(record).over(window.rowsBetween(*last(lookback)))
                for window in windows
            )
        )
        context_df = tail_df.withColumn("_nearest", preceding).select(
            *self._lane_key, inline("_nearest")
        )
        yield context_df.filter(col("_origin") < col(self._lane)).drop(
            "_origin"
        ).distinct()

    def _choose_cuts(self, lane_rows: int) -> pa.Table:
        """Return the sorted range boundaries for each skewed key. Each boundary starts a new lane.

        As in range partitioning, sampling only determines the boundaries; no rows are dropped. There are at most
        about `RANGES_PER_PARTITION` boundaries per shuffle partition at any data size, so they can be broadcast.
        """
        samples_per_lane = min(SAMPLES_PER_RANGE, lane_rows)
        sort_keys_df = self._stored.select(
            *self._key, struct(*self._cut_by).alias("_at")
        )
        rank = row_number().over(Window.partitionBy(*self._key).orderBy("_at"))
        sample_df = sort_keys_df.sample(
            samples_per_lane / lane_rows, seed=0
        ).withColumn("_rank", rank)
        boundaries_df = sample_df.filter(col("_rank") % samples_per_lane == 0)
        return (
            boundaries_df.groupBy(*self._key)
            .agg(sort_array(collect_list("_at")).alias("_cuts"))
            .toArrow()
        )

    def _in_lanes(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Add each row's lane ID: the number of boundaries at or before the row, found by binary search."""
        if self._cuts is None or self._lane in rows.columns:
            return rows
        rows = rows.join(self._cuts, self._key, how).withColumn(self._lane, lit(0))
        for stride in (2**step for step in reversed(range(self._search_steps))):
            reached_boundary = f"get(_cuts, {self._lane} + {stride - 1}) <= struct({', '.join(self._cut_by)})"
            rows = rows.withColumn(
                self._lane, expr(f"{self._lane} + if({reached_boundary}, {stride}, 0)")
            )
        return rows.drop("_cuts")


def _required_partition_count(spark: SparkSession, total: int) -> int | None:
    """Return the partition count needed for `total` rows, or None if the session's shuffle partitions suffice."""
    n_partitions = math.ceil(total / MAX_PARTITION_ROWS)
    return (
        n_partitions
        if n_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def _even_lane_size(spark: SparkSession, total: int) -> int:
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return max(
        MIN_LANE_ROWS,
        min(total // n_partitions, MAX_PARTITION_ROWS) // RANGES_PER_PARTITION,
    )
