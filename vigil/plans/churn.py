"""Jobs over bank customers and churn scoring requests.

Cleansing reads the training extracts (source files named ``raw_data/train*``),
training fits preprocessing plus boosted trees under cross-validation, and
scoring applies the stored champion model to raw extracts or validated
requests.  The champion of a session is trained once and then loaded by path.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from vigil.operators import cleanse as cl
from vigil.operators import features as ft
from vigil.operators import models as md
from vigil.operators import profile as pr
from vigil.operators import sampling as sm
from vigil.operators import tuning as tu
from vigil.operators.ordered import running_sums
from vigil.operators.records import validate_records
from vigil.schemas import (CHURN_CATEGORICAL, CHURN_LABEL, CHURN_NUMERIC, CUSTOMER_COLUMNS,
                           REQUEST_DECIMAL_FIELDS, REQUEST_INTEGER_FIELDS, REQUEST_TEXT_FIELDS,
                           SOURCE_FILE)
from vigil.session import materialize, scratch_path
from vigil.sources.tables import read_table, write_parquet

RAW = "bank_customers_raw"
REQUESTS = "churn_requests"
# Extracts whose name starts with this prefix are training data.
TRAIN_PREFIX = "raw_data/train"
# Split, folds and search space of the churn model.
TEST_SIZE = 0.33
FOLDS = 5
SEED = 42
GRID_DEPTH = [10]
GRID_ROUNDS = [100]

_champions: dict[tuple, str] = {}


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW)


def training_extracts(raw: DataFrame, prefix: str = TRAIN_PREFIX) -> DataFrame:
    """Rows of the extracts whose file name starts with ``prefix``."""
    return raw.where(F.col(SOURCE_FILE).startswith(prefix))


def run_cleanse(spark: SparkSession, data_dir: str) -> cl.CleanseResult:
    return cl.cleanse_customers(training_extracts(raw_customers(spark, data_dir)))


def cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the training extracts and write the result as one Parquet
    table (replacing a previous one), with its audit of removed rows beside
    it; returns the written table."""
    path = scratch_path(spark, "cleansed_customers")
    result = run_cleanse(spark, data_dir)
    write_parquet(result.clean, path, mode="overwrite")
    write_parquet(result.audit, f"{path}_audit", mode="overwrite")
    result.release()
    return spark.read.parquet(path)


def cleanse_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansed(spark, data_dir)


def customer_cleansing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    result = run_cleanse(spark, data_dir)
    result.release()
    return result.audit


def zscore_filter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.filter_zscore(raw_customers(spark, data_dir), CHURN_NUMERIC, cl.ZSCORE_LIMIT)


def churn_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (extract, label) and their share of the extract's rows."""
    counts = pr.class_counts(raw_customers(spark, data_dir), [SOURCE_FILE, CHURN_LABEL])
    # The window spans one extract's label groups (a handful of rows).
    total = F.sum("rows").over(Window.partitionBy(SOURCE_FILE))
    return counts.select(SOURCE_FILE, CHURN_LABEL, "rows", (F.col("rows") / total).alias("share"))


def profile_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.column_profile(raw_customers(spark, data_dir))


def index_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    idx = ft.index_categories(raw_customers(spark, data_dir), "Geography")
    return idx.select(F.col("Geography").alias("geography"), "rows", "idx")


def category_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleansed(spark, data_dir)
    modes = ft.category_modes(clean, CHURN_CATEGORICAL)
    schema = T.StructType([T.StructField("column_name", T.StringType()),
                           T.StructField("mode", T.StringType()),
                           T.StructField("rows", T.LongType())])
    return spark.createDataFrame(
        [(c, None if m is None else str(m), int(n)) for c, (m, n) in modes.items()], schema)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleansed(spark, data_dir)
    return sm.train_test_split(clean, TEST_SIZE, SEED, CUSTOMER_COLUMNS)


def stratified_churn_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleansed(spark, data_dir)
    folds = sm.stratified_folds(clean, CHURN_LABEL, FOLDS, SEED, CUSTOMER_COLUMNS)
    return folds.select("CustomerId", CHURN_LABEL, "fold")


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_records(read_table(spark, data_dir, REQUESTS), REQUEST_INTEGER_FIELDS,
                            REQUEST_DECIMAL_FIELDS, REQUEST_TEXT_FIELDS, keep=["request_id"])


def validate_churn_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests with their bad fields; rejected requests are also
    written apart for follow-up."""
    checked = validated_requests(spark, data_dir)
    write_parquet(checked.where(~F.col("valid")).select("request_id", "bad_fields"),
                  scratch_path(spark, "rejected_churn_requests"))
    return checked


def churn_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the churn preprocessing on cleansed rows, save it, reload it and
    turn every raw customer row into its feature vector."""
    clean = cleansed(spark, data_dir)
    prep = md.fit(clean, ft.churn_preprocessing(CHURN_NUMERIC, CHURN_CATEGORICAL))
    path = scratch_path(spark, "churn_preprocessing")
    md.save_model(prep, path)
    out = md.load_model(path).transform(raw_customers(spark, data_dir))
    return out.select("CustomerId", SOURCE_FILE, vector_to_array("features").alias("features"))


def train_churn(clean: DataFrame, model_path: str, parallelism: int = FOLDS + 1) -> DataFrame:
    """Split 67/33, tune boosted trees by cross-validated ROC AUC over class-
    balanced folds of the train rows, refit, save, and report test accuracy."""
    split = sm.train_test_split(clean, TEST_SIZE, SEED, CUSTOMER_COLUMNS) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    train = sm.stratified_folds(train, CHURN_LABEL, FOLDS, SEED, CUSTOMER_COLUMNS)
    gbt = md.boosted_trees(CHURN_LABEL)
    params = tu.grid([(gbt.maxDepth, GRID_DEPTH), (gbt.maxIter, GRID_ROUNDS)])
    best, metrics = tu.tune_boosting(train, ft.churn_preprocessing(CHURN_NUMERIC, CHURN_CATEGORICAL),
                                     gbt, params, tu.roc_auc(CHURN_LABEL), "fold", FOLDS, parallelism)
    best_i = max(range(len(metrics)), key=lambda i: metrics[i])
    md.save_model(best, model_path)
    scored = best.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col(CHURN_LABEL)).cast("double")).alias("a"),
                     F.count(F.lit(1)).alias("n")).first()
    majority = md.majority_share(test, CHURN_LABEL).first()[0]
    n_train = train.count()
    p = params[best_i]
    row = (int(p[gbt.maxDepth]), int(p[gbt.maxIter]), float(metrics[best_i]), float(acc["a"]),
           float(majority), int(n_train), int(acc["n"]))
    schema = T.StructType([T.StructField("best_max_depth", T.IntegerType()),
                           T.StructField("best_rounds", T.IntegerType()),
                           T.StructField("cv_auc", T.DoubleType()),
                           T.StructField("test_accuracy", T.DoubleType()),
                           T.StructField("majority_accuracy", T.DoubleType()),
                           T.StructField("n_train", T.LongType()),
                           T.StructField("n_test", T.LongType())])
    split.unpersist()
    return clean.sparkSession.createDataFrame([row], schema)


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the churn model, store it as this session's champion and record
    its parameters and accuracy as a table next to it."""
    path = scratch_path(spark, "churn_model")
    report = train_churn(cleansed(spark, data_dir), f"{path}/model")
    write_parquet(report, f"{path}/report")
    _champions[(spark.sparkContext.applicationId, data_dir)] = f"{path}/model"
    return spark.read.parquet(f"{path}/report")


def champion_path(spark: SparkSession, data_dir: str) -> str:
    """Path of the session's champion churn model, training it if needed."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _champions:
        train_churn_model(spark, data_dir)
    return _champions[key]


def score_churn(raw: DataFrame, model_path: str) -> DataFrame:
    """Score raw customer rows with the model at ``model_path``; its own
    imputation handles missing values and unseen categories."""
    model = md.load_model(model_path)
    return model.transform(raw).select("CustomerId", SOURCE_FILE,
                                       F.col("prediction").cast("int").alias("prediction"))


def score_churn_files(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the training extracts with the stored model at ``model_path``, or with
    the session's champion, which is trained if there is none yet."""
    raw = training_extracts(raw_customers(spark, data_dir))
    return score_churn(raw, model_path or champion_path(spark, data_dir))


def score_requests(checked: DataFrame, model_path: str) -> DataFrame:
    """Score valid requests and attach running totals of all and zero answers
    in arrival order.

    Totals are running counts over (received_at, request_id).  They are
    computed as prefix sums over range partitions (see
    :func:`vigil.operators.ordered.running_sums`), not one global window.
    """
    model = md.load_model(model_path)
    valid = checked.where("valid")
    scored = model.transform(valid).select(
        "request_id", "received_at", F.col("prediction").cast("int").alias("pred"))
    scored = scored.withColumn("_one", F.lit(1)).withColumn("_zero", (F.col("pred") == 0).cast("int"))
    # Stored once: the running sums read their input several times.
    keyed = materialize(scored).withColumn("_g", F.lit(0))
    cum = running_sums(keyed, ["_g"], ["received_at", "request_id"], ["_one", "_zero"])
    return cum.select("request_id", "pred",
                      (F.col("before__one") + 1).cast("long").alias("all_count"),
                      (F.col("before__zero") + F.col("_zero")).cast("long").alias("zero_count"))


def score_churn_requests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Validate requests, write the rejects with their bad fields, score the
    valid ones with the stored model at ``model_path`` (without one, the session's
    champion), and publish the final totals."""
    reqs = read_table(spark, data_dir, REQUESTS)
    checked = validate_records(reqs, REQUEST_INTEGER_FIELDS, REQUEST_DECIMAL_FIELDS,
                               REQUEST_TEXT_FIELDS, keep=["request_id", "received_at"])
    root = scratch_path(spark, "churn_requests_scored")
    write_parquet(checked.where(~F.col("valid")).select("request_id", "bad_fields"),
                  f"{root}/rejected")
    write_parquet(score_requests(checked, model_path or champion_path(spark, data_dir)), f"{root}/scored")
    scored = spark.read.parquet(f"{root}/scored")
    write_parquet(scored.agg(F.count(F.lit(1)).alias("all_count"),
                             F.count_if(F.col("pred") == 0).alias("zero_count")), f"{root}/totals")
    return scored


# Oracle SQL (DuckDB dialect) for the jobs above, over the views
# ``bank_customers_raw`` and ``churn_requests``.

_CUSTOMER_DATA = ", ".join(CUSTOMER_COLUMNS)
_CUSTOMER_DOUBLES = ["Age", "Balance", "HasCrCard", "IsActiveMember", "EstimatedSalary"]
_CUSTOMER_COMPLETE = " AND ".join(
    [f"{c} IS NOT NULL" for c in CUSTOMER_COLUMNS] + [f"NOT isnan({c})" for c in _CUSTOMER_DOUBLES])


def _zscore_keep_sql(source: str) -> str:
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in CHURN_NUMERIC)
    keep = " AND ".join(f"(s_{c} = 0 OR abs({c} - m_{c}) / s_{c} < 3)" for c in CHURN_NUMERIC)
    return f"SELECT {source}.* FROM {source}, (SELECT {stats} FROM {source}) WHERE {keep}"


_CHURN_CHAIN = f"""
WITH r AS (SELECT {_CUSTOMER_DATA} FROM bank_customers_raw WHERE starts_with(source_file, 'raw_data/train')),
m AS (SELECT * FROM r WHERE {_CUSTOMER_COMPLETE}),
d AS (SELECT DISTINCT * FROM m),
z AS ({_zscore_keep_sql("d")})
"""

CLEANSE_CUSTOMERS_SQL = _CHURN_CHAIN + "SELECT * FROM z"

CUSTOMER_CLEANSING_AUDIT_SQL = _CHURN_CHAIN + """,
c AS (SELECT (SELECT count(*) FROM r) AS n0, (SELECT count(*) FROM m) AS n1,
             (SELECT count(*) FROM d) AS n2, (SELECT count(*) FROM z) AS n3)
SELECT 0 AS step_no, 'input' AS step, n0 AS rows_in, 0 AS removed, n0 AS rows_out FROM c
UNION ALL SELECT 1, 'missing', n0, n0 - n1, n1 FROM c
UNION ALL SELECT 2, 'duplicates', n1, n1 - n2, n2 FROM c
UNION ALL SELECT 3, 'zscore', n2, n2 - n3, n3 FROM c
"""

_SIX_PRESENT = " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in _CUSTOMER_DOUBLES else "")
    for c in CHURN_NUMERIC)
ZSCORE_FILTER_CUSTOMERS_SQL = (
    f"WITH b AS (SELECT * FROM bank_customers_raw WHERE {_SIX_PRESENT}) " + _zscore_keep_sql("b"))

CHURN_LABEL_COUNTS_SQL = """
SELECT source_file, Exited, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY source_file) AS share
FROM bank_customers_raw GROUP BY source_file, Exited
"""

INDEX_GEOGRAPHY_SQL = """
SELECT Geography AS geography, count(*) AS rows,
       (row_number() OVER (ORDER BY count(*) DESC, Geography) - 1)::INT AS idx
FROM bank_customers_raw WHERE Geography IS NOT NULL GROUP BY Geography
"""

PROFILE_RAW_CUSTOMERS_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS column_no, '{c}' AS column_name, "
    f"(SELECT count(*) FROM bank_customers_raw) AS rows, "
    f"(SELECT count(*) FROM bank_customers_raw) - (SELECT count(*) FROM "
    f"(SELECT DISTINCT * FROM bank_customers_raw)) AS duplicate_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in _CUSTOMER_DOUBLES else "")
    + (f" OR {c} = ''" if c in ("Surname", "Geography", "Gender", "source_file") else "")
    + f") AS missing, count(DISTINCT {c}) AS distinct_values FROM bank_customers_raw"
    for i, c in enumerate(CUSTOMER_COLUMNS + ["source_file"]))

CATEGORY_MODES_SQL = _CHURN_CHAIN + " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{c}' AS column_name, {c}::VARCHAR AS mode, count(*) AS rows FROM z "
    f"WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
    for c in CHURN_CATEGORICAL)

_TRIM = "regexp_replace({}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')"
_INT_OK = "CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"
_DEC_OK = ("CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
           "THEN TRY_CAST({t} AS DOUBLE) END")
_TYPED = ([(src, dst, _INT_OK.format(t=_TRIM.format(src))) for src, dst in REQUEST_INTEGER_FIELDS.items()]
          + [(src, dst, _DEC_OK.format(t=_TRIM.format(src))) for src, dst in REQUEST_DECIMAL_FIELDS.items()]
          + [(src, dst, src) for src, dst in REQUEST_TEXT_FIELDS.items()])
VALIDATE_CHURN_REQUESTS_SQL = f"""
SELECT request_id, len(bad_fields) = 0 AS valid, bad_fields, {", ".join(d for _, d, _ in _TYPED)}
FROM (SELECT request_id, {", ".join(f"{e} AS {d}" for _, d, e in _TYPED)},
             list_filter([{", ".join(f"CASE WHEN ({e}) IS NULL THEN '{s}' END" for s, _, e in _TYPED)}],
                         lambda x: x IS NOT NULL) AS bad_fields
      FROM churn_requests)
"""


def _numeric_slot(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}::DOUBLE) THEN 0.0 ELSE {c}::DOUBLE END"


def _category_present(c: str) -> str:
    return f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in _CUSTOMER_DOUBLES else "")


def _category_params(c: str) -> str:
    present = _category_present(c)
    return (f"(SELECT list(DISTINCT {c} ORDER BY {c}) FROM z WHERE {present}) AS lv_{c}, "
            f"(SELECT {c} FROM z WHERE {present} GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
            f" AS md_{c}")


def _category_block(c: str) -> str:
    value = f"CASE WHEN {_category_present(c)} THEN {c} ELSE md_{c} END"
    return f"list_transform(lv_{c}, lambda lv: (lv = {value})::DOUBLE)"


CHURN_FEATURE_MATRIX_SQL = _CHURN_CHAIN + f""",
p AS (SELECT {", ".join(_category_params(c) for c in CHURN_CATEGORICAL)})
SELECT CustomerId, source_file,
       list_concat([{", ".join(_numeric_slot(c) for c in CHURN_NUMERIC)}],
                   {", ".join(_category_block(c) for c in CHURN_CATEGORICAL)}) AS features
FROM bank_customers_raw, p
"""
