"""Test helpers for building input tables from rows and comparing results."""

import datetime
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnstile.cleaning.screening import TEXT_COLUMN_PARSERS
from turnstile.modeling.settings import BoostingSettings
from turnstile.plans.statements import build_sql_statements
from turnstile.sources.tables import SCHEMAS

SQL_STATEMENTS = build_sql_statements()

# Snapshot date of the sample tables, which the SQL statements use as the current date.
TODAY = datetime.date(2026, 9, 28)

# For job integration tests, where model accuracy does not matter.
FAST_BOOSTING_SETTINGS = BoostingSettings(learning_rate=0.3, max_depth=2, n_trees=3)


def parse_utc(text):
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def raw_match(row_id, **values):
    """Build a raw match row whose defaults pass every quality rule, with `values` as overrides."""
    return {
        "row_id": row_id,
        "match_id": f"m{row_id:04d}",
        "season": "2023",
        "match_date": "2023-05-06",
        "home_team": "Alder",
        "away_team": "Birch",
        "attendance": "10000",
        "is_playoff": 0,
        "debut_season": 2000,
        "capacity_source": "match_venue",
        "weather_source": "missing",
    } | values


def make_feed_row(feed_seq, **values):
    """Build a feed row for a finished game, with `values` as overrides."""
    return {
        "feed_seq": feed_seq,
        "game_id": f"g{feed_seq:04d}",
        "date_time_utc": "2024-05-04 23:30:00 UTC",
        "home_team_id": "t0",
        "away_team_id": "t1",
        "game_status": "FullTime",
        "last_updated_utc": parse_utc("2024-05-05 12:00"),
    } | values


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def frame(spark, table_name, rows):
    """Create a DataFrame from dicts using an input table's schema. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def append_rows(data_dir, table_name, rows):
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_tables(data_dir, **rows_by_table):
    """Write every input table, empty unless its rows are given, and return the directory path."""
    for table_name in SCHEMAS:
        append_rows(data_dir, table_name, rows_by_table.get(table_name, []))
    return str(data_dir)


def run_plan_sql(plan_name, data_dir, archive=None):
    """Run a plan's SQL statement in DuckDB. If given, the Arrow table `archive` replaces `matches_raw`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        if archive is not None:
            varchar_casts = ", ".join(
                f"{column}::VARCHAR AS {column}" for column in TEXT_COLUMN_PARSERS
            )
            connection.from_arrow(archive).select(
                f"* REPLACE ({varchar_casts})"
            ).create_view("matches_raw")
        return pa.table(connection.sql(SQL_STATEMENTS[plan_name]))


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and floating-point summation error."""
    actual, expected = (
        rows if isinstance(rows, pa.Table) else rows.toArrow()
        for rows in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"(actual, expected): {mismatches} in {actual_row}"


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def collect_as_dict(df, key_column, value_column):
    """Collect a DataFrame into a dict mapping `key_column` to `value_column`."""
    return dict(df.select(key_column, value_column).collect())


@contextmanager
def session_settings(spark, settings):
    """Temporarily override the shared Spark session's configuration, restoring it on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
