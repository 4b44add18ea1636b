"""Outcome model: predict a unit's cumulative deaths from its other cumulative
levels with gradient-boosted trees.

Rows are unit days of cumulative series split at random, so validation scores
show fit quality, not forecasting skill.  The split, the folds and the trees are
all seeded; the split and folds hash each row's (unit_id, obs_date).
"""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.models import (
    assemble_features, fit_gbt, fit_scaler, fit_tuned_pipeline, hash_fraction, land_rows,
    regression_metrics, save_load_model, score, split_train_validation,
)
from indicata.sinks.versioned import path_exists
from indicata.operators import drop_incomplete
from indicata.plans.health import outcome_training_table
from indicata.session import qualified, work_dir
from indicata.sources import literal_table, read_table

# Features in model order, the label, and every column that must be present.
FEATURES = ("cases", "hospitalizations", "vaccinations", "tests", "criticals")
LABEL = "deaths"
REQUIRED = ("cases", "tests", "vaccinations", "recoveries", "criticals", "hospitalizations",
            "deaths")
KEYS = ("unit_id", "obs_date")
SEED = 42
TRAIN_FRACTION = 0.75
FOLDS = 3
GRID = {"maxDepth": (2, 5), "maxIter": (10, 100)}
SINGLE_FIT = {"maxDepth": 5, "maxIter": 20}


def training_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Training table rows with every required value present (NaN is kept)."""
    return drop_incomplete(outcome_training_table(spark, tables), REQUIRED)


def split_rows(spark: SparkSession, tables: str) -> DataFrame:
    return split_train_validation(training_rows(spark, tables), TRAIN_FRACTION, SEED, KEYS)


def with_folds(df: DataFrame) -> DataFrame:
    """Seeded fold numbers 0..FOLDS-1 from the row key."""
    fold = F.floor(hash_fraction(KEYS, SEED + 1) * FOLDS).cast("int")
    return df.withColumn("fold", fold)


def model_path(spark: SparkSession, tables: str) -> str:
    """Where the model trained on ``tables`` is kept, under the shared work folder."""
    tag = hashlib.sha1(qualified(spark, tables).encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/outcome-model/{tag}"


# ------------------------------------------------------------------ query jobs

def split_train_validation_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Seeded, repeatable 75/25 split of the training rows."""
    return split_rows(spark, tables).select(*KEYS, "split")


def scale_features_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The five features divided by their sample standard deviations over all
    training rows, without centring; a constant feature scales to 0.0.

    The deviations are one aggregation, bound once per row as a scalar subquery (a
    fit pass and a transform pass, as any scaler needs); nothing is collected and
    no join is needed."""
    rows = training_rows(spark, tables)
    sd = rows.agg(F.struct(*[F.stddev_samp(c).alias(c) for c in FEATURES])).scalar()
    with_sd = rows.withColumn("__sd", sd)
    return with_sd.select(*KEYS, *[
        F.when(F.col("__sd")[c] == 0, F.lit(0.0)).otherwise(F.col(c) / F.col("__sd")[c])
         .alias(f"scaled_{c}") for c in FEATURES])


def fit_outcome_gbt(spark: SparkSession, tables: str) -> DataFrame:
    """One fit with fixed settings on the train rows, scoring every training row."""
    rows = land_rows(split_rows(spark, tables))
    scored = _fit_once(rows.where(F.col("split") == "train"), rows)
    return scored.select(*KEYS, "split", LABEL, "prediction")


def _fit_once(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` scored by one fit with fixed settings, scaled and fitted on ``train``."""
    assembled = assemble_features(train, FEATURES)
    scaler = fit_scaler(assembled)
    model = fit_gbt(scaler.transform(assembled), "scaled", LABEL, seed=SEED, **SINGLE_FIT)
    return model.transform(scaler.transform(assemble_features(rows, FEATURES)))


#: Quarters that are fitted side by side: a fit is a chain of small jobs.
BACKTESTS_AT_ONCE = 8


def backtest_outcome_model(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the model forecasts: for each quarter, a fit on earlier days only, and its
    error on the quarter beside that of carrying each unit's last known deaths forward
    (0 for a unit without any).

    The loop runs over calendar quarters; one row of metrics comes back from each."""
    rows = land_rows(training_rows(spark, tables))
    quarters = rows.select(F.trunc("obs_date", "quarter").alias("q")).distinct().orderBy("q").collect()
    first = rows.agg(F.min("obs_date")).first()[0]
    with ThreadPoolExecutor(BACKTESTS_AT_ONCE) as pool:
        found = list(pool.map(lambda cutoff: _backtest(rows, cutoff), [r.q for r in quarters if r.q > first]))
    return literal_table(spark, found, "cutoff date, n_fitted bigint, n_scored bigint, rmse double, naive_rmse double")


def _backtest(rows: DataFrame, cutoff: dt.date) -> tuple:
    fitted = rows.where(F.col("obs_date") < F.lit(cutoff))
    quarter = rows.where(F.trunc("obs_date", "quarter") == F.lit(cutoff))
    last = fitted.groupBy("unit_id").agg(F.max_by(LABEL, "obs_date").alias("carried"))
    scored = _fit_once(fitted, quarter).join(last, "unit_id", "left")

    def rmse(guess):
        return F.sqrt(F.avg((guess - F.col(LABEL)) ** 2))

    errors = scored.agg(F.count("*"), rmse(F.col("prediction")), rmse(F.coalesce("carried", F.lit(0.0)))).first()
    return cutoff, fitted.count(), *errors


def train_model(spark: SparkSession, tables: str, path: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """Clean, split, tune by cross-validation, refit on train, save (replacing an
    earlier model) and reload.  Returns the reloaded model and the split rows."""
    rows = land_rows(with_folds(split_rows(spark, tables)))
    return _fit_and_save(rows, path or model_path(spark, tables), FEATURES, LABEL, GRID), rows


def _fit_and_save(rows: DataFrame, path: str, features, label: str, grid) -> PipelineModel:
    train = rows.where(F.col("split") == "train")
    model, search = fit_tuned_pipeline(train, features, label, grid, "fold", FOLDS, SEED)
    model = save_load_model(model, path)
    save_search(rows.sparkSession, search, path)
    return model


def search_path(path: str) -> str:
    return f"{path.rstrip('/')}_search"


def save_search(spark: SparkSession, search, path: str) -> None:
    """Keep every grid setting's mean cross-validated RMSE beside the model
    (four rows of model metadata)."""
    rows = [(int(setting["maxDepth"]), int(setting["maxIter"]), float(rmse))
            for setting, rmse in search]
    (spark.createDataFrame(rows, "max_depth int, max_iter int, mean_cv_rmse double")
          .coalesce(1).write.mode("overwrite").parquet(search_path(path)))


def train_outcome_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save the model; per split: row count, RMSE and R²."""
    model, rows = train_model(spark, tables)
    return regression_metrics(score(model, rows), LABEL)


def tune_outcome_model(spark: SparkSession, tables: str) -> DataFrame:
    """Mean cross-validated RMSE for every grid point; ``chosen`` marks the lowest
    (ties: smaller depth, then fewer iterations).

    The search runs on the current training rows; the model it yields is saved for
    ``score_whatif_rows``."""
    path = model_path(spark, tables)
    train_model(spark, tables, path)
    points = [(r.max_depth, r.max_iter, r.mean_cv_rmse)
              for r in spark.read.parquet(search_path(path)).collect()]
    best = min(points, key=lambda p: (p[2], p[0], p[1]))
    # Four grid points: model metadata, not data rows.
    return spark.createDataFrame([(d, i, m, (d, i, m) == best) for d, i, m in sorted(points)],
                                 "max_depth int, max_iter int, mean_cv_rmse double, chosen boolean")


def outcome_model(table: DataFrame, path: str, features=FEATURES, label: str = LABEL,
                  grid=None, required=REQUIRED) -> tuple[PipelineModel, DataFrame]:
    """Clean (rows with every ``required`` column present), split, tune, evaluate,
    save and reload a model on any training table keyed by ``unit_id, obs_date``.
    Returns the reloaded model and the per-split metrics.  ``table`` is read several
    times, so it should be a landed one."""
    rows = drop_incomplete(table, list(dict.fromkeys([*required, *features, label])))
    rows = with_folds(split_train_validation(rows, TRAIN_FRACTION, SEED, KEYS))
    model = _fit_and_save(rows, path, features, label, grid or GRID)
    return model, regression_metrics(score(model, rows), label)


def load_or_train(spark: SparkSession, tables: str) -> PipelineModel:
    path = model_path(spark, tables)
    return PipelineModel.load(path) if path_exists(spark, path) else train_model(spark, tables, path)[0]


def scoreable_whatif(whatif: DataFrame) -> DataFrame:
    """What-if rows whose five features are all present and not NaN."""
    ok = F.lit(True)
    for c in FEATURES:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return whatif.where(ok)


def score_whatif_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted cumulative deaths for each scoreable what-if row, from the saved
    model (trained first when none is saved for these tables)."""
    model = load_or_train(spark, tables)
    whatif = scoreable_whatif(read_table(spark, tables, "whatif_rows"))
    return score(model, whatif).select("request_id", "prediction")
