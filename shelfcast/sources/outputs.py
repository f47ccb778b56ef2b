"""Writing and reading stage outputs.

Outputs are never overwritten in place and nothing is deleted. Each run of
a stage writes every output into a fresh attempt folder::

    <outputs_dir>/<run_id>/<output_name>/<attempt_id>/part-*.parquet

Spark's file committer drops a ``_SUCCESS`` marker into the attempt folder
only once every task has committed, so an attempt is either whole or
ignored. Readers take the newest whole attempt, which makes a rerun
replace earlier results without appending to them, and lets an
interrupted job resume by rewriting just the outputs that have no whole
attempt yet. Old attempts stay on storage until an operator's retention
policy removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.tables import _hadoop_path, path_exists

# Headed CSV, quotes escaped by doubling, whitespace kept as stored (keys
# with a trailing blank are distinct keys).
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def new_run_id() -> str:
    """A time-ordered, unique run identifier."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def _attempt_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"


RUN_DONE = "run_done"


def open_run(spark: SparkSession, outputs_dir: str, prefix: str = "") -> str:
    """The run to write to: the newest one under ``outputs_dir`` if it stopped before its end, else a new one."""
    runs = [run_id for run_id in list_dirs(spark, outputs_dir) if run_id.startswith(prefix)]
    if runs and not output_complete(spark, outputs_dir, runs[-1], RUN_DONE):
        return runs[-1]
    return prefix + new_run_id()


def close_run(spark: SparkSession, outputs_dir: str, run_id: str) -> None:
    """Mark a run as finished, so that the next one starts anew."""
    if not output_complete(spark, outputs_dir, run_id, RUN_DONE):
        write_output(spark.createDataFrame([(run_id,)], "run_id string"), outputs_dir, run_id, RUN_DONE)


def output_dir(outputs_dir: str, run_id: str, name: str) -> str:
    return f"{outputs_dir.rstrip('/')}/{run_id}/{name}"


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    if not path_exists(spark, path):
        return []
    fs, hpath = _hadoop_path(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def latest_whole_attempt(spark: SparkSession, outputs_dir: str, run_id: str, name: str) -> str | None:
    """Path of the newest attempt of an output that committed fully, if any."""
    base = output_dir(outputs_dir, run_id, name)
    for attempt in reversed(list_dirs(spark, base)):
        if path_exists(spark, f"{base}/{attempt}/_SUCCESS"):
            return f"{base}/{attempt}"
    return None


def output_complete(spark: SparkSession, outputs_dir: str, run_id: str, name: str) -> bool:
    return latest_whole_attempt(spark, outputs_dir, run_id, name) is not None


def write_output(df: DataFrame, outputs_dir: str, run_id: str, name: str,
                 fmt: str = "parquet", order_by: list | None = None) -> str:
    """Write ``df`` as a new attempt of output ``name``; returns its path.

    ``order_by`` sorts the written rows (a range-partitioned, distributed
    sort); part files then follow that order.
    """
    path = f"{output_dir(outputs_dir, run_id, name)}/{_attempt_id()}"
    if order_by:
        df = df.orderBy(*order_by)
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.parquet(path)
    return path


def read_output(spark: SparkSession, outputs_dir: str, run_id: str, name: str,
                fmt: str = "parquet", schema=None) -> DataFrame:
    """Read the newest whole attempt of an output."""
    path = latest_whole_attempt(spark, outputs_dir, run_id, name)
    if path is None:
        raise FileNotFoundError(f"output {name} of run {run_id} has no complete copy in {outputs_dir}")
    if fmt == "csv":
        # NULL is written as an empty unquoted field and empty text as "";
        # a null marker that never occurs keeps the two apart on reading.
        reader = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
                  .option("nullValue", "\u0000"))
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(path)
    return spark.read.parquet(path)


def latest_run_with(spark: SparkSession, outputs_dir: str, names: list[str]) -> str | None:
    """The newest run id under ``outputs_dir`` that holds whole copies of all ``names``."""
    for run_id in reversed(list_dirs(spark, outputs_dir)):
        if all(output_complete(spark, outputs_dir, run_id, n) for n in names):
            return run_id
    return None
