"""Helpers for building small test corpora. All texts here are synthetic."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Extra columns whose names collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = (
    "doc",
    "row",
    "node",
    "rank",
    "key",
    "kept",
    "score",
    "count",
    "first",
    "lines",
    "removed",
    "fingerprint",
    "model",
    "toxic",
    "ids",
    "pool",
    "start",
    "length",
    "leaks",
    "weight",
    "host",
    "rule",
    "verdict",
    "a.b",
)


def words(seed, count, letters="abcdefghiklmnoprstu"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(seed, count, letters="abcdefghiklmnoprstu"):
    return " ".join(words(seed, count, letters))


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "\n".join(random_text(seed, 100) for seed in range(2000, 2600))),
    (9005, random_text("twice", 30)),
    (9005, random_text("twice", 30)),
    (9006, random_text("one id", 30)),
    (9006, random_text("two texts", 30)),
    (None, random_text("no id", 30)),
    (None, None),
    (-(2**63), "Ünï cödé 漢字 😀\x00\x01 <|endoftext|> 12"),
    (2**63 - 1, "1234 ..."),
]


def with_colliding_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def create_documents_df(spark, rows):
    """Create a three-partition DataFrame from (doc_id, text) pairs and add `COLLIDING_COLUMNS`."""
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]],
        pa.schema({"doc_id": "i8", "text": "str"}),
    )
    return with_colliding_columns(spark.createDataFrame(table).repartition(3))


def to_multiset(df, *columns):
    """Collect the given columns into a Counter of row tuples for order-independent comparison."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def read_sample_rows(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def run_sql(statement, data_dir, table):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir) / f"{table}.parquet")).create_view(
            table
        )
        return pa.table(connection.sql(statement))


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert not any(marker in plan for marker in ("Python", "Pandas", "Arrow"))
