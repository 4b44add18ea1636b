"""Gradient-boosted regression with Spark ML.

The split and the cross-validation folds come from a hash of each row's key and a
seed, so a row's assignment never depends on partitioning, row order or how many
executors ran the job.

Trees see each feature only through a few cut points.  Rows that lie between the same
cut points in every feature are the same to them, so each fit runs over such groups,
weighted by their rows: it grows the trees of all the rows at the cost of the groups,
whose number soon stops growing with the data.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Bucketizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.session import ensure_checkpoint_dir, work_dir

HASH_BUCKETS = 1_000_000
# Rows per partition of persisted training data: tree learning runs several small
# jobs per tree, so fewer, fuller partitions cut scheduling overhead while large
# tables still get many partitions.
ROWS_PER_PARTITION = 200_000
# Values by which a feature is told apart: as many bins as Spark's trees use.
FEATURE_LEVELS = 32
# Rows that are searched for those values; Spark's trees look at 10,000.
LEVEL_ROWS = 100_000


def land_rows(df: DataFrame) -> DataFrame:
    """Compute training rows once into a table of their own in the shared work folder.
    Each later pass reads only the columns it needs, and a lost executor costs no
    recomputation."""
    path = f"{work_dir(df.sparkSession)}/training-rows/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def persist_sized(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Materialize training data once, with a partition count sized to its row
    count, as a checkpoint in the shared work folder.

    The checkpoint cuts the lineage back to the raw documents: iterative fits
    read the files, a lost executor costs a re-read instead of a recomputation,
    and no cache is left behind when the caller returns a lazy result."""
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    n = cached.count()
    wanted = max(1, -(-n // rows_per_partition))
    sized = cached.coalesce(wanted) if wanted < cached.rdd.getNumPartitions() else cached
    out = sized.checkpoint(eager=True)
    cached.unpersist()
    return out


def hash_fraction(keys: Sequence[str], seed: int) -> Column:
    """A number in [0, 1) fixed by the key values and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return F.pmod(h, F.lit(HASH_BUCKETS)) / F.lit(float(HASH_BUCKETS))


def split_train_validation(df: DataFrame, fraction: float = 0.75, seed: int = 42,
                           keys: Sequence[str] = ("unit_id", "obs_date"),
                           out: str = "split") -> DataFrame:
    """Label each row ``train`` (about ``fraction`` of rows) or ``validation``."""
    return df.withColumn(out, F.when(hash_fraction(keys, seed) < fraction, F.lit("train"))
                              .otherwise(F.lit("validation")))


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Vector of the feature columns in the given order.  NaN values are kept
    (they are values); callers drop rows with NULL features beforehand."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def _scaler(col: str, out: str) -> StandardScaler:
    # Division by the sample standard deviation without centring; a constant
    # feature scales to 0.0.
    return StandardScaler(inputCol=col, outputCol=out, withMean=False, withStd=True)


def fit_scaler(df: DataFrame, col: str = "features", out: str = "scaled"):
    """Fit the scaler on ``df``; apply it to any table with ``transform``."""
    return _scaler(col, out).fit(df)


def scale_features(df: DataFrame, col: str = "features", out: str = "scaled") -> DataFrame:
    """Fit the scaler on ``df`` and apply it."""
    return fit_scaler(df, col, out).transform(df)


def _gbt(features: str, label: str, seed: int, **params) -> GBTRegressor:
    # Squared loss and step size 0.1 are the defaults; they are pinned here.
    return GBTRegressor(featuresCol=features, labelCol=label, lossType="squared",
                        stepSize=0.1, seed=seed, **params)


def _entries(df: DataFrame, features: str) -> list[Column]:
    values = vector_to_array(features)
    return [values[i] for i in range(len(df.select(features).first()[0]))]


def feature_levels(df: DataFrame, values: Sequence[Column]) -> list[list[float]]:
    """Up to ``FEATURE_LEVELS`` ascending values of each of ``values``: all that occur, or
    even quantiles with both ends.

    They are found in some ``LEVEL_ROWS`` rows, picked by a hash of the row, so they do
    not depend on partitioning."""
    plain = [name for name, kind in df.dtypes if kind != "vector"]
    part = df.count() // LEVEL_ROWS + 1
    picked = df.where(F.pmod(F.xxhash64(*plain), F.lit(part)) == 0)
    size = len(values)
    shares = F.array(*(F.lit(i / (FEATURE_LEVELS - 1)) for i in range(FEATURE_LEVELS)))
    found = picked.select(*(values[i].alias(f"f{i}") for i in range(size))).agg(*(
        F.when(F.size(F.collect_set(f"f{i}")) <= FEATURE_LEVELS, F.collect_set(f"f{i}"))
         .otherwise(F.percentile(f"f{i}", shares)) for i in range(size))).first()
    return [sorted({v for v in levels or () if not math.isnan(v)}) or [0.0] for levels in found]


def group_rows(df: DataFrame, features: str, label: str, by: Sequence[str] = (),
               values: Sequence[Column] | None = None) -> DataFrame:
    """Training rows as weighted groups, landed: ``by``, ``features``, the mean ``label``,
    ``weight`` (rows) and ``spread`` (variance of the label within the group).

    A row counts with the level nearest to it in every feature.  Trees cut half-way
    between neighbouring levels, so they send each row where they send its group; squared
    loss needs no more of a group than its mean and weight.

    ``values`` are the entries of ``features``, for rows without that vector: columns are
    read much faster than vectors."""
    values = values or _entries(df, features)
    levels = [found if len(found) > 1 else found * 2 for found in feature_levels(df, values)]
    names, bins = ([f"__{kind}{i}" for i in range(len(levels))] for kind in ("value", "bin"))
    # A value on a cut point belongs below it, as in trees.
    cuts = [[-math.inf, *(math.nextafter((a + b) / 2, math.inf) for a, b in zip(v, v[1:])), math.inf] for v in levels]
    rows = df.select(*by, label, *(values[i].alias(name) for i, name in enumerate(names)))
    binned = Bucketizer(inputCols=names, outputCols=bins, splitsArray=cuts, handleInvalid="keep").transform(rows)
    groups = binned.groupBy(*by, *bins).agg(F.avg(label).alias(label), F.count(F.lit(1)).cast("double").alias("weight"),
                                            F.var_pop(label).alias("spread"))
    # NaN has a bin of its own after the last level.
    level = [F.array(*map(F.lit, [*v, math.nan]))[F.col(b).cast("int")] for v, b in zip(levels, bins)]
    return persist_sized(groups.select(*by, array_to_vector(F.array(*level)).alias(features), label, "weight", "spread"))


def _for_groups(est: GBTRegressor, groups: DataFrame) -> GBTRegressor:
    # Cut points are looked for in maxBins^2 rows; all groups have to be among them.  A
    # feature still has no more bins than it has levels.
    return est.copy().setWeightCol("weight").setMaxBins(max(FEATURE_LEVELS, math.isqrt(groups.count()) + 1))


def fit_gbt(df: DataFrame, features: str, label: str, seed: int = 42, **params):
    """One gradient-boosted regression fit."""
    groups = group_rows(df, features, label)
    return _for_groups(_gbt(features, label, seed, **params), groups).fit(groups)


def _grid(est: GBTRegressor, grid: Mapping[str, Sequence]) -> list:
    b = ParamGridBuilder()
    for name, values in grid.items():
        b = b.addGrid(est.getParam(name), list(values))
    return b.build()


def first_trees(model: GBTRegressionModel, n: int) -> GBTRegressionModel:
    """The model as it was after its first ``n`` trees."""
    sc, java = SparkSession.active().sparkContext, model._java_obj
    regression = sc._jvm.org.apache.spark.ml.regression

    def first(kind, values):
        part = sc._gateway.new_array(kind, n)
        for i in range(n):
            part[i] = values[i]
        return part

    short = GBTRegressionModel(regression.GBTRegressionModel(
        model.uid, first(regression.DecisionTreeRegressionModel, java.trees()), first(sc._jvm.double, java.treeWeights())))
    return short.setFeaturesCol(model.getFeaturesCol()).setPredictionCol(model.getPredictionCol())


def merge_groups(groups: DataFrame, features: str, label: str) -> DataFrame:
    """Groups with equal ``features`` (see ``group_rows``) as one, for a fit."""
    rows = F.sum("weight")
    merged = groups.groupBy(features).agg((F.sum(F.col("weight") * F.col(label)) / rows).alias(label), rows.alias("weight"))
    return persist_sized(merged)


def cross_validate(groups: DataFrame, estimator: GBTRegressor, grid: Mapping[str, Sequence],
                   fold_col: str, folds: int, parallelism: int | None = None) -> tuple[list[tuple[dict, float]], list]:
    """Mean validation RMSE of every grid setting over ``folds`` folds given by the
    integer column ``fold_col`` of ``groups`` (see ``group_rows``), over all rows behind
    them: ``(setting, mean_rmse)`` in grid order.  With it come fits on all groups, as
    ``(setting, model)``.

    Boosting adds one tree after another, so a fit holds all shorter ones: of settings that
    differ in ``maxIter`` alone only the longest is fitted, and each length is scored in one
    pass.  Tree learning is a chain of small jobs, so all fits, those on all groups too, run
    side by side."""
    features, label = estimator.getFeaturesCol(), estimator.getLabelCol()
    settings = [{p.name: v for p, v in m.items()} for m in _grid(estimator, grid)]
    trees = [s.get("maxIter", estimator.getMaxIter()) for s in settings]
    others = [{name: v for name, v in s.items() if name != "maxIter"} for s in settings]
    longest = [{**o, "maxIter": max(n for n, same in zip(trees, others) if same == o)}
               for i, o in enumerate(others) if o not in others[:i]]
    error = F.col(estimator.getPredictionCol()) - F.col(label)
    mse = F.sum(F.col("weight") * (error * error + F.col("spread"))) / F.sum("weight")

    def run(part, setting):
        return estimator.copy({estimator.getParam(name): v for name, v in setting.items()}).fit(part)

    def errors(k, part, setting):
        model, left_out = run(part, setting), groups.where(F.col(fold_col) == k)
        return {n: math.sqrt(first_trees(model, n).transform(left_out).agg(mse).first()[0]) for n in sorted(set(trees))
                if n <= setting["maxIter"]}

    with ThreadPoolExecutor(parallelism or (folds + 1) * len(longest)) as pool:
        parts = list(pool.map(lambda k: merge_groups(groups.where(F.col(fold_col) != k), features, label), range(folds)))
        everything = merge_groups(groups, features, label)
        models = [pool.submit(run, everything, setting) for setting in longest]
        found = [[pool.submit(errors, k, part, setting) for k, part in enumerate(parts)] for setting in longest]
        curves = [[f.result() for f in of_folds] for of_folds in found]
        fitted = [(setting, m.result()) for setting, m in zip(longest, models)]
    kinds = [{name: v for name, v in s.items() if name != "maxIter"} for s in longest]
    results = [(s, sum(curve[n] for curve in curves[kinds.index(o)]) / folds)
               for s, n, o in zip(settings, trees, others)]
    return results, fitted


def fit_tuned_pipeline(train: DataFrame, features: Sequence[str], label: str,
                       grid: Mapping[str, Sequence], fold_col: str, folds: int = 3,
                       seed: int = 42) -> tuple[PipelineModel, list[tuple[dict, float]]]:
    """Assembler -> scaler -> gradient-boosted trees with the setting of lowest mean
    cross-validated RMSE (ties: earlier in ``grid`` order of values), refitted on all
    of ``train``.  The scaler is fitted on all of ``train`` before the folds are
    used.  Returns the pipeline model and every setting's mean RMSE."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features",
                                handleInvalid="keep")
    assembled = assembler.transform(train)
    scaler = fit_scaler(assembled)
    # What the scaler does to each row's vector, as columns.
    scaled = [F.col(c) * F.lit(1.0 / float(sd) if sd else 0.0) for c, sd in zip(features, scaler.std)]
    groups = group_rows(train, "scaled", label, [fold_col], scaled)
    est = _for_groups(_gbt("scaled", label, seed), groups)
    results, fitted = cross_validate(groups, est, grid, fold_col, folds)
    order = {name: list(values) for name, values in grid.items()}
    best = min(results, key=lambda r: (r[1], *[order[n].index(r[0][n]) for n in order]))
    model = next((m for setting, m in fitted if setting == best[0]), None)
    if model is None:  # a shorter one
        model = est.copy().setParams(**best[0]).fit(merge_groups(groups, "scaled", label))
    return PipelineModel(stages=[assembler, scaler, model]), results


def fit_pipeline(train: DataFrame, features: Sequence[str], label: str,
                 grid: Mapping[str, Sequence], folds: int = 3, seed: int = 42,
                 fold_col: str | None = None, parallelism: int | None = None) -> PipelineModel:
    """Assembler -> scaler -> cross-validated trees, fitted as one unit on ``train``.
    The scaler is fitted on all of ``train`` before the folds are drawn.

    Tree learning is a chain of small jobs per tree, so by default every grid
    point of a fold is fitted at the same time (``parallelism``)."""
    est = _gbt("scaled", label, seed)
    if parallelism is None:
        parallelism = max(1, len(_grid(est, grid)))
    cv = CrossValidator(estimator=est, estimatorParamMaps=_grid(est, grid),
                        evaluator=RegressionEvaluator(labelCol=label, metricName="rmse"),
                        numFolds=folds, seed=seed, parallelism=parallelism)
    if fold_col:
        cv = cv.setFoldCol(fold_col)
    stages = [VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep"),
              _scaler("features", "scaled"), cv]
    return Pipeline(stages=stages).fit(train)


def regression_metrics(scored: DataFrame, label: str, by: str = "split",
                       prediction: str = "prediction") -> DataFrame:
    """Per group: row count, RMSE and R² (1 - SSE / total sum of squares about the
    group's own mean), in one aggregation."""
    err = F.col(prediction) - F.col(label)
    out = scored.groupBy(by).agg(F.count(F.lit(1)).alias("n_rows"),
                                 F.avg(err * err).alias("mse"),
                                 F.var_pop(label).alias("var"))
    return out.select(by, "n_rows", F.sqrt("mse").alias("rmse"),
                      (F.lit(1.0) - F.try_divide(F.col("mse"), F.col("var"))).alias("r2"))


def save_load_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save (replacing what is there) and load back."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append ``prediction`` to any table with the feature columns."""
    return model.transform(df)
