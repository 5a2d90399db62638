"""Column statistics whose size depends on the column count, not the row count."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, posexplode

from turnstile.functions.vectors import from_matrix, to_matrix
from turnstile.operators.summaries import MAX_GROUPS, collect_bounded
from turnstile.session import run_concurrently

# Whole-stage codegen supports at most 100 aggregation buffer fields, and each column needs four.
COLUMNS_PER_SCAN = 12


def profile_columns(
    rows: DataFrame, columns: Sequence[str], by: str
) -> dict[Hashable, dict[str, Row]]:
    """Profile each column per group: non-null count (`values`), null count (`gaps`), `least`, `greatest` and `total`."""
    sql_template = """struct(
        count({0}) AS values, count(*) - count({0}) AS gaps, min({0}) AS least, max({0}) AS greatest,
        zeroifnull(sum({0})) AS total
    )"""

    def profile_batch(batch: Sequence[str]) -> list[Row]:
        stats_sql = ", ".join(
            sql_template.format(f"double(`{name}`)") for name in batch
        )
        return collect_bounded(
            rows.groupBy(by).agg(expr(f"array({stats_sql})")),
            MAX_GROUPS,
            f"values of {by}",
        )

    batches = list(batched(columns, COLUMNS_PER_SCAN))
    profiles = defaultdict(dict)
    for batch, results in zip(
        batches,
        run_concurrently(
            rows.sparkSession, *(partial(profile_batch, batch) for batch in batches)
        ),
    ):
        for group, column_stats in results:
            profiles[group].update(zip(batch, column_stats))
    return dict(profiles)


def compute_gram_matrices(
    rows: DataFrame, expressions: Sequence[str], by: str
) -> dict[Hashable, np.ndarray]:
    """Compute the Gram matrix X^T X per group, where X is an intercept column followed by the SQL expressions.

    The matrices are additive across groups and are sufficient for any least-squares fit among the columns.
    Center each expression on an integer near its mean first: this avoids catastrophic cancellation and
    keeps the sums of integer columns exact, so perfect collinearity can be detected.
    """
    collect_bounded(rows.select(by).distinct(), MAX_GROUPS, f"values of {by}")
    n_columns = len(expressions) + 1
    design_df = rows.selectExpr(
        by, f"array({', '.join(f'double({sql})' for sql in ['1', *expressions])}) AS x"
    )

    def compute_partial_grams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch[by].unique():
                group_batch = batch.filter(pc.equal(batch[by], group))
                matrix = to_matrix(group_batch["x"])
                flat_gram = from_matrix((matrix @ matrix.T).reshape(-1, 1))
                yield pa.RecordBatch.from_arrays(
                    [group_batch[by][:1], flat_gram], batch.schema.names
                )

    cells_df = design_df.mapInArrow(compute_partial_grams, design_df.schema).select(
        by, posexplode("x").alias("cell", "product")
    )
    totals_df = cells_df.groupBy(by, "cell").sum("product")
    gram_matrices = defaultdict(lambda: np.zeros((n_columns, n_columns)))
    for group, cell, total in totals_df.collect():
        gram_matrices[group].flat[cell] = total
    return dict(gram_matrices)


def compute_means_and_covariance(
    gram_matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Derive the column means and population covariance from a matrix returned by `compute_gram_matrices`."""
    count = gram_matrix[0, 0]
    means = gram_matrix[0, 1:] / count
    return means, gram_matrix[1:, 1:] / count - np.outer(means, means)
