"""Feature construction: assembling, encoding and imputing model inputs.

Fitted preprocessing is made only of Spark ML's built-in stages
(``SQLTransformer``, ``StringIndexer``, ``OneHotEncoder``, ``VectorAssembler``),
so a saved pipeline reloads anywhere and also transforms streaming frames.
Imputation by the training mode is a small estimator whose fit computes the
modes with a distributed top-1 per column and returns a ``SQLTransformer``;
inside cross-validation it is refitted on every fold.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

IMPUTED = "_imp"


def assemble_array(columns: list[str]) -> Column:
    """The columns as one ``array<double>`` in the given order."""
    return F.array(*[F.col(c).cast(T.DoubleType()) for c in columns])


def assemble_features(columns: list[str], output: str = "features",
                      invalid: str = "skip") -> VectorAssembler:
    """Join numeric columns into one vector.  ``invalid='skip'`` silently drops
    rows with a null or NaN input; ``'error'`` raises, as the default does."""
    return VectorAssembler(inputCols=columns, outputCol=output, handleInvalid=invalid)


def _sql_literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(value))


def impute_constant(columns: list[str], value: float = 0.0, suffix: str = IMPUTED) -> SQLTransformer:
    """``<c>_imp`` = c as double, with null or NaN replaced by ``value``."""
    exprs = ", ".join(
        f"coalesce(nanvl(CAST(`{c}` AS DOUBLE), {float(value)!r}), {float(value)!r}) AS `{c}{suffix}`"
        for c in columns)
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def _present(df: DataFrame, c: str):
    x = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(x), x)
    return x


def mode_values(df: DataFrame, columns: list[str]) -> dict[str, object]:
    """Most frequent non-missing value of every column in one aggregation;
    ties go to the smallest value (text order for strings, numeric order for
    numbers) and NaN counts as missing.  Meant for categorical columns, whose
    distinct values are few."""
    row = df.agg(*[F.mode(_present(df, c), deterministic=True).alias(f"m{i}")
                   for i, c in enumerate(columns)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(columns)}


def category_modes(df: DataFrame, columns: list[str]) -> dict[str, tuple]:
    """(mode, rows holding it) per column: one pass for the modes, one for
    their counts."""
    modes = mode_values(df, columns)
    row = df.agg(*[F.count_if(F.col(c) == F.lit(modes[c])).alias(f"n{i}") if modes[c] is not None
                   else F.lit(0).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    return {c: (modes[c], row[f"n{i}"]) for i, c in enumerate(columns)}


class ModeImputer(Estimator):
    """Fills missing categories with the training mode.

    ``fit`` returns a ``SQLTransformer`` adding ``<c>_imp`` columns, so the
    fitted pipeline contains built-in stages only.
    """

    def __init__(self, columns: list[str], suffix: str = IMPUTED):
        super().__init__()
        self.columns = list(columns)
        self.suffix = suffix

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        modes = mode_values(dataset, self.columns)
        parts = []
        for c in self.columns:
            mode = modes[c]
            dt = dataset.schema[c].dataType
            lit = "NULL" if mode is None else _sql_literal(mode)
            if isinstance(dt, (T.DoubleType, T.FloatType)):
                parts.append(f"CASE WHEN `{c}` IS NULL OR isnan(`{c}`) THEN {lit} ELSE `{c}` END "
                             f"AS `{c}{self.suffix}`")
            else:
                parts.append(f"coalesce(`{c}`, {lit}) AS `{c}{self.suffix}`")
        return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")

    def copy(self, extra=None):
        return ModeImputer(self.columns, self.suffix)


def one_hot_stages(columns: list[str], style: str = "sorted") -> list:
    """Index then one-hot encode each column.

    ``style='sorted'``: one slot per training value in ascending order and all
    zeros for a value unseen in training (the index of unseen values is the one
    the encoder drops).  ``style='frequency'``: values indexed by falling
    frequency and the last slot dropped, the usual k - 1 encoding.
    """
    # Multi-column stages fit every column in one pass over the data.
    idx_cols, vec_cols = [f"{c}_idx" for c in columns], [f"{c}_vec" for c in columns]
    if style == "sorted":
        idx = StringIndexer(inputCols=list(columns), outputCols=idx_cols, handleInvalid="keep",
                            stringOrderType="alphabetAsc")
    else:
        idx = StringIndexer(inputCols=list(columns), outputCols=idx_cols,
                            stringOrderType="frequencyDesc")
    return [idx, OneHotEncoder(inputCols=idx_cols, outputCols=vec_cols)]


def index_categories(df: DataFrame, column: str) -> DataFrame:
    """Category index as ``StringIndexer`` assigns it: 0 for the most frequent
    value, ties in ascending code-point order; with each value's count."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    # One row per distinct category: the ordering window spans only those.
    w = Window.orderBy(F.col("rows").desc(), F.col(column).asc())
    return counts.select(column, "rows", (F.row_number().over(w) - 1).cast("int").alias("idx"))


def churn_preprocessing(numeric: list[str], categorical: list[str],
                        output: str = "features") -> list:
    """Numeric block (missing -> 0), then a sorted one-hot block per category
    (missing -> training mode, unseen -> all zeros), assembled in that order."""
    stages = [impute_constant(numeric), ModeImputer(categorical)]
    stages += one_hot_stages([f"{c}{IMPUTED}" for c in categorical], style="sorted")
    stages.append(VectorAssembler(
        inputCols=[f"{c}{IMPUTED}" for c in numeric] + [f"{c}{IMPUTED}_vec" for c in categorical],
        outputCol=output, handleInvalid="error"))
    return stages


def fraud_features(columns: list[str], output: str = "features") -> list:
    """Fraud inputs as numbers in one vector; rows with a missing one are skipped."""
    return [assemble_features(columns, output, invalid="skip")]


def feature_pipeline(stages: list, estimator=None) -> Pipeline:
    return Pipeline(stages=list(stages) + ([estimator] if estimator is not None else []))
