"""Read and write named tables and documents in a job's output folder."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from turnstile.sources import files
from turnstile.sources.scratch import create_scratch_folder

# RFC 4180 options that preserve commas, quotes, line breaks and leading or trailing whitespace in values.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Cap the file size: multiline CSV is not splittable, so a single task reads each file.
CSV_FILE_ROWS = 200_000
# Tasks with fewer rows would produce small files in a partitioned table.
MIN_WRITER_ROWS = 50_000


class OutputFolder:
    """A job's output location. Writing to an existing name overwrites only that output.

    Without a path, outputs go to a scratch folder that is removed when the application ends.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else create_scratch_folder(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of a named output."""
        return f"{self.root}/{name}"

    def write_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        codec: str | None = None,
        row_count: int | None = None,
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it.

        Materialized input can be partitioned by `partition_by`. Each task writes one file per partition
        value, so the data is rebalanced first if tasks have few rows. Pass `row_count`, if known, to avoid
        an extra pass to count the rows.
        """
        if partition_by:
            row_count = df.count() if row_count is None else row_count
            if row_count < MIN_WRITER_ROWS * df.rdd.getNumPartitions():
                df = df.hint("rebalance", partition_by)
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.path(name), "overwrite", partition_by, codec)
        return self.read_table(name, df.schema).selectExpr(*df.columns)

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a Parquet table. Raise if it is missing or only partially written."""
        if not files.is_complete(self.spark, self.path(name)):
            raise FileNotFoundError(
                f"{self.path(name)} is missing or was not written to its end."
            )
        return self.spark.read.load(self.path(name), "parquet", schema)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write CSV files with a header and at most `CSV_FILE_ROWS` rows each."""
        df.write.mode("overwrite").options(
            **CSV_DIALECT, maxRecordsPerFile=CSV_FILE_ROWS
        ).csv(self.path(name))

    def write_json_lines(self, name: str, df: DataFrame) -> None:
        """Write one JSON object per row."""
        df.write.mode("overwrite").json(self.path(name))

    def write_text(self, name: str, text: str) -> None:
        """Write a small text document."""
        files.write_text(self.spark, self.path(name), text)

    def write_json(self, name: str, document: Any) -> None:
        """Write a small JSON document."""
        self.write_text(name, json.dumps(document, indent=2, ensure_ascii=False) + "\n")

    def read_json(self, name: str) -> Any:
        """Read a small JSON document, or return None if it is missing or truncated."""
        try:
            return json.loads(files.read_text(self.spark, self.path(name)) or "null")
        except ValueError:
            return None
