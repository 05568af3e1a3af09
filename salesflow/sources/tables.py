"""Source tables as the jobs receive them: one Parquet dataset per table.

``root`` is the folder that holds ``<table>.parquet`` for every table, for
example a nightly snapshot of the shop database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def stream_glob(path: str) -> str:
    """A glob naming exactly ``path``.

    The file stream source lists a directory or a glob; a single data file is
    turned into a one-match glob so it can be read as a stream too.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_csv(spark: SparkSession, path: str, schema, header: bool = True) -> DataFrame:
    """Read CSV files by position with a declared schema: a header line is
    skipped, quoted fields may span lines, and CRLF or LF endings are both
    accepted (a line break inside quotes is read as LF).  Records that do not
    fit the schema become NULL fields."""
    return (spark.read.schema(schema).option("header", str(header).lower())
            .option("multiLine", "true").option("escape", '"').csv(path))
