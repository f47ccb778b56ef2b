"""Reading the retail input tables.

Tables live in one folder, one table per ``<name>.parquet`` (or
``<name>.csv``, a headed CSV file or folder). Columns are bound by name and
cast to their declared types; extra stored columns pass through untouched.
Of CSV files, empty cells and the usual marks for missing values are NULL.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast import schemas as S
from shelfcast.sources.csv_files import csv_columns, read_csv


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on whatever file system it names."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def table_location(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str] | None:
    """(path, format) of table ``name`` in ``tables_dir``, or None when absent."""
    base = tables_dir.rstrip("/")
    for fmt in ("parquet", "csv"):
        candidate = f"{base}/{name}.{fmt}"
        if path_exists(spark, candidate):
            return candidate, fmt
    return None


def _read_stored(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        # Text throughout, cast by name afterwards: the order of columns is free.
        return read_csv(spark, path)
    return spark.read.parquet(path)


def fingerprint(spark: SparkSession, tables_dir: str) -> str:
    """A digest of the names, sizes and times of all files of the input tables."""
    files = [tables_dir]
    for name in S.REQUIRED_TABLES:
        found = table_location(spark, tables_dir, name)
        if found:
            fs, hpath = _hadoop_path(spark, found[0])
            listed = fs.listFiles(hpath, True)
            while listed.hasNext():
                file = listed.next()
                files.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()[:16]


def _bind(df: DataFrame, name: str, columns: tuple[str, ...] | None) -> DataFrame:
    declared = S.DECLARED_TYPES.get(name, {})
    wanted = list(columns) if columns is not None else df.columns
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks required column(s): {', '.join(missing)}")
    out = []
    for c in wanted:
        dtype = declared.get(c)
        current = df.schema[c].dataType
        if dtype is None or current == dtype:
            out.append(F.col(c))
        elif isinstance(current, T.StringType):
            out.append(F.col(c).try_cast(dtype).alias(c))
        else:
            out.append(F.col(c).cast(dtype).alias(c))
    return df.select(*out)


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir``.

    With ``columns`` only those are returned (and each must exist);
    otherwise all stored columns are returned, declared ones cast to
    their declared types.
    """
    found = table_location(spark, tables_dir, name)
    if found is None:
        raise FileNotFoundError(f"missing input table: {name} in {tables_dir}")
    df = _read_stored(spark, *found)
    if columns is None:
        required = S.REQUIRED_COLUMNS.get(name, ())
        missing = [c for c in required if c not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks required column(s): {', '.join(missing)}")
    return _bind(df, name, columns)


def load_sales(spark: SparkSession, tables_dir: str, with_loaded_at: bool = False) -> DataFrame:
    """The sales fact: the ten columns the jobs use, values untouched.

    ``quantity`` stays text; nothing is trimmed, parsed, filled or dropped.
    With ``with_loaded_at`` the landing time is kept as an eleventh column.
    """
    cols = S.SALES_COLUMNS + (("loaded_at",) if with_loaded_at else ())
    return read_table(spark, tables_dir, S.SALES, cols)


def input_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per required input: present, stored row count, missing columns."""
    parts = []
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("missing_columns", T.ArrayType(T.StringType())),
    ])
    for name in S.REQUIRED_TABLES:
        required = list(S.REQUIRED_COLUMNS[name])
        found = table_location(spark, tables_dir, name)
        if found is None:
            parts.append(spark.createDataFrame([(name, False, None, required)], schema))
            continue
        stored = _read_stored(spark, *found)
        missing = [c for c in required if c not in stored.columns]
        counted = stored.select(F.lit(1).alias("one")).agg(F.count("*").alias("row_count"))
        parts.append(counted.select(
            F.lit(name).alias("table_name"),
            F.lit(True).alias("present"),
            F.col("row_count").cast("bigint").alias("row_count"),
            F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
        ))
    return reduce(DataFrame.unionByName, parts)


def require_inputs(spark: SparkSession, tables_dir: str) -> None:
    """Fail before any work, naming every absent table and missing column."""
    problems = []
    for name in S.REQUIRED_TABLES:
        found = table_location(spark, tables_dir, name)
        if found is None:
            problems.append(f"table {name} is missing")
            continue
        stored_cols = csv_columns(spark, found[0]) if found[1] == "csv" else spark.read.parquet(found[0]).columns
        missing = [c for c in S.REQUIRED_COLUMNS[name] if c not in stored_cols]
        if missing:
            problems.append(f"table {name} lacks column(s) {', '.join(missing)}")
    if problems:
        raise FileNotFoundError("input check failed: " + "; ".join(problems))
