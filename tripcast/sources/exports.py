"""CSV exports: written from tables without loss, read back, and turned into the Parquet tables that every job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.sources.csv import QUOTING, csv_scan
from tripcast.sources.tables import SCHEMAS, nan_to_null, table_path


# Quoted fields can hold line breaks, so a file is read by one task; this bounds its rows.
ROWS_PER_FILE = 1_000_000


def export_csv(table: DataFrame, path: str, compression: str = "none") -> None:
    """Write a table as a folder of headed CSV files in which every value survives, NULL and empty text apart."""
    writer = table.write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxRecordsPerFile=ROWS_PER_FILE, compression=compression, **QUOTING)
    writer.csv(path)


def read_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The files that `export_csv` wrote for the table `name`, with its declared types."""
    return nan_to_null(csv_scan(spark, path, SCHEMAS[name], keep_empty=True))


def import_csv(spark: SparkSession, csv_dir: str, tables_dir: str, tables: list[str] | None = None, multi_line: bool = True) -> None:
    """Write `<table>.csv` of `csv_dir` as the table of that name in `tables_dir`, for all tables or those listed.

    Columns are matched by name and typed as declared; columns that no job knows
    are left out, and a missing one is an error.  Exports without row_id get one
    that rises with the lines of the file.  Files whose fields hold no line breaks
    can be split among tasks with `multi_line=False`.  The log with event times is only imported if listed.
    """
    for name in tables or [t for t in SCHEMAS if t != "timed_sessions"]:
        path = f"{csv_dir.rstrip('/')}/{name}.csv"
        header = spark.read.options(header=True, **QUOTING).csv(path).columns
        declared = {f.name: f for f in SCHEMAS[name]}
        missing = sorted(declared.keys() - {"row_id"} - set(header))
        if missing:
            raise ValueError(f"{path} has no column {', '.join(missing)}")
        table = csv_scan(spark, path, T.StructType([declared.get(c, T.StructField(c, T.StringType())) for c in header]), multi_line=multi_line)
        if "row_id" in declared and "row_id" not in header:
            table = table.withColumn("row_id", F.monotonically_increasing_id())
        table.select(*declared).write.parquet(table_path(tables_dir, name))
