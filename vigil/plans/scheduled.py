"""Scheduled cleansing of daily files, with a register of what each run took.

Every run has its own folders below the workspace: the raw rows of its new files, the
cleansed rows, and last its entry in the register.  A run counts once that entry is
complete.  One that failed before is done again under the same number and replaces
what it left, so a schedule can start anew at any time in any process."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators import cleanse as cl
from vigil.schemas import SOURCE_FILE, TRANSACTION_SCHEMA
from vigil.sources.files import list_files, read_csv_typed
from vigil.sources.snapshots import read_snapshot, write_snapshot
from vigil.sources.tables import write_parquet

REGISTER = "new_files long, new_rows long, total_rows long, complete_rows long, clean_rows long, files array<string>"


def registered_runs(spark: SparkSession, workspace: str) -> DataFrame:
    """One row per complete run: ``run``, its counts and the ``files`` that it took."""
    complete = list_files(spark, f"{workspace}/register/run=*/_SUCCESS")
    if not complete:
        return spark.createDataFrame([], f"run int, {REGISTER}")
    rows = spark.read.schema(REGISTER).option("basePath", f"{workspace}/register").parquet(*(p.rsplit("/", 1)[0] for p in complete))
    return rows.select(F.col("run").cast("int"), *(c for c in rows.columns if c != "run"))


def cleansed_run(spark: SparkSession, workspace: str, run: int) -> DataFrame:
    """The cleansed rows that ``run`` stored."""
    return read_snapshot(spark, f"{workspace}/clean", str(run))


def cleanse_landed_files(spark: SparkSession, landing: str, workspace: str, rel_error: float = cl.IQR_REL_ERROR) -> int:
    """Take the CSV files in ``landing`` that no earlier run took, cleanse all rows taken so
    far, and store the result under this run's number, which is returned.

    Only file names reach the Spark driver.  Files are not read again after their run,
    so one that changes later must land under a new name."""
    runs = registered_runs(spark, workspace).select("run", "files").collect()
    run, taken = max((r.run for r in runs), default=0) + 1, {f for r in runs for f in r.files}
    new = {path.rsplit("/", 1)[1]: path for path in list_files(spark, f"{landing}/*.csv")}
    new = {name: path for name, path in new.items() if name not in taken}
    raw = (read_csv_typed(spark, list(new.values()), TRANSACTION_SCHEMA) if new
           else spark.createDataFrame([], T.StructType([*TRANSACTION_SCHEMA, T.StructField(SOURCE_FILE, T.StringType())])))
    write_parquet(raw, f"{workspace}/raw/run={run}", "overwrite")
    rows = spark.read.schema(raw.schema).parquet(*(f"{workspace}/raw/run={n}" for n in range(1, run + 1)))
    result = cl.cleanse_transactions(rows, rel_error=rel_error)
    write_snapshot(result.clean, f"{workspace}/clean", str(run))
    left = {r.step: r.rows_out for r in result.audit.collect()}
    result.release()
    counts = (len(new), spark.read.parquet(f"{workspace}/raw/run={run}").count(), left["input"], left["missing"],
              cleansed_run(spark, workspace, run).count())
    write_parquet(spark.createDataFrame([(*counts, sorted(new))], REGISTER).coalesce(1), f"{workspace}/register/run={run}", "overwrite")
    return run
