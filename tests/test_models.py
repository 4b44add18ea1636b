import math

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from indicata.models import (
    assemble_features, cross_validate, fit_gbt, fit_pipeline, first_trees, group_rows, regression_metrics, save_load_model,
    score,
)
from indicata.plans import outcome


def mean_rmse(rows, train):
    mean = train.agg(F.avg(outcome.LABEL)).first()[0]
    return math.sqrt(rows.agg(F.avg((F.col(outcome.LABEL) - F.lit(mean)) ** 2)).first()[0])


def test_split_share_and_partition_independence(spark, sf001):
    split = outcome.split_train_validation_rows(spark, sf001)
    n = split.count()
    share = split.where("split = 'train'").count() / n
    assert n >= 2000 and abs(share - 0.75) <= 0.02
    again = outcome.split_train_validation(
        outcome.training_rows(spark, sf001).repartition(11), 0.75, outcome.SEED, outcome.KEYS)
    assert split.exceptAll(again.select(*outcome.KEYS, "split")).count() == 0


def test_single_fit_beats_mean(spark, tiny):
    scored = outcome.fit_outcome_gbt(spark, tiny).persist()
    train = scored.where("split = 'train'")
    rmse = math.sqrt(train.agg(F.avg((F.col("prediction") - F.col("deaths")) ** 2)).first()[0])
    assert rmse < mean_rmse(train, train)
    assert scored.count() == outcome.training_rows(spark, tiny).count()


def test_pipeline_reload_scores_identically(spark, tiny, tmp_path):
    rows = outcome.split_rows(spark, tiny).persist()
    train = rows.where("split = 'train'")
    model = fit_pipeline(train, outcome.FEATURES, outcome.LABEL,
                         {"maxDepth": (2,), "maxIter": (5,)}, folds=2, seed=1)
    reloaded = save_load_model(model, str(tmp_path / "m"))
    a = score(model, rows).select(*outcome.KEYS, F.col("prediction").alias("a"))
    b = score(reloaded, rows).select(*outcome.KEYS, F.col("prediction").alias("b"))
    assert a.join(b, list(outcome.KEYS)).where("a <> b").count() == 0
    m = {r.split: r for r in regression_metrics(score(model, rows), outcome.LABEL).collect()}
    assert set(m) == {"train", "validation"} and m["train"].n_rows + m["validation"].n_rows == rows.count()
    assert assemble_features(rows, outcome.FEATURES).select("features").first()[0].size == 5


def test_train_and_tune_and_score(spark, tiny):
    metrics = {r.split: r for r in outcome.train_outcome_model(spark, tiny).collect()}
    rows = outcome.split_rows(spark, tiny)
    train = rows.where("split = 'train'")
    for name, r in metrics.items():
        assert r.rmse < mean_rmse(rows.where(F.col("split") == name), train)
    tuned = outcome.tune_outcome_model(spark, tiny).collect()
    assert len(tuned) == 4 and sum(r.chosen for r in tuned) == 1
    best = min(tuned, key=lambda r: (r.mean_cv_rmse, r.max_depth, r.max_iter))
    assert best.chosen
    scores = outcome.score_whatif_rows(spark, tiny)
    whatif = outcome.read_table(spark, tiny, "whatif_rows")
    assert scores.count() == outcome.scoreable_whatif(whatif).count() < whatif.count()
    joined = scores.join(whatif, "request_id")
    per_features = joined.groupBy(*outcome.FEATURES).agg(F.count_distinct("prediction").alias("k"))
    assert per_features.where("k > 1").count() == 0


def test_trees_of_groups_are_those_of_all_rows(spark):
    mixed = F.pmod(F.xxhash64("id"), F.lit(1000))
    rows = assemble_features(spark.range(20_000).select(
        (mixed % 7).cast("double").alias("a"), (mixed % 30).cast("double").alias("b"),
        (mixed % 7 * 10 + F.sqrt(mixed % 30) + F.col("id") % 3).alias("y")), ["a", "b"]).persist()
    groups = group_rows(rows, "features", "y")
    assert groups.count() == rows.select("a", "b").distinct().count() == 210
    assert groups.agg(F.sum("weight")).first()[0] == 20_000
    settings = dict(maxDepth=3, maxIter=5, seed=1)
    plain = GBTRegressor(featuresCol="features", labelCol="y", **settings).fit(rows).transform(rows)
    error = F.col("prediction") - F.col("y")
    expected, found = (scored.agg(F.avg(error * error)).first()[0]
                       for scored in (plain, fit_gbt(rows, "features", "y", **settings).transform(rows)))
    assert math.isclose(expected, found, rel_tol=1e-6)


def test_groups_stop_growing_with_the_rows(spark):
    levels = [F.exp(F.col("id") % 5000 / 1000).alias("a"), (F.col("id") % 5000).cast("double").alias("b")]
    counts = [group_rows(assemble_features(spark.range(n).select(*levels, F.rand(1).alias("y")), ["a", "b"]), "features", "y").count()
              for n in (5000, 200_000)]
    assert counts[1] <= counts[0] + 2 and counts[0] < 100


def test_settings_share_the_trees_of_the_longest(spark):
    rows = assemble_features(spark.range(3000).select(
        (F.col("id") % 7).cast("double").alias("a"), (F.col("id") % 11).cast("double").alias("b"), (F.col("id") % 3).cast("int").alias("fold"),
        (F.col("id") % 7 * 10 + F.pmod(F.xxhash64("id"), F.lit(5))).cast("double").alias("y")), ["a", "b"]).persist()
    groups = group_rows(rows, "features", "y", ["fold"])
    gbt = GBTRegressor(featuresCol="features", labelCol="y", weightCol="weight", seed=1)
    found, fitted = cross_validate(groups, gbt, {"maxDepth": (1, 2), "maxIter": (2, 4)}, "fold", 3)
    assert [setting for setting, _ in fitted] == [{"maxDepth": 1, "maxIter": 4}, {"maxDepth": 2, "maxIter": 4}]
    assert [setting for setting, _ in found] == [{"maxDepth": d, "maxIter": n} for d in (1, 2) for n in (2, 4)]
    error = F.col("prediction") - F.col("y")
    for setting, rmse in found[1:3]:
        plain = GBTRegressor(featuresCol="features", labelCol="y", seed=1, **setting)
        each = [math.sqrt(plain.fit(rows.where(f"fold <> {k}")).transform(rows.where(f"fold = {k}")).agg(F.avg(error * error)).first()[0])
                for k in range(3)]
        assert math.isclose(rmse, sum(each) / 3, rel_tol=1e-6)


def test_first_trees_predict_like_a_shorter_fit(spark):
    rows = assemble_features(spark.range(500).select(
        (F.col("id") % 7).cast("double").alias("a"), (F.col("id") % 11).cast("double").alias("b"),
        (F.col("id") % 7 * 10 + F.col("id") % 5).cast("double").alias("y")), ["a", "b"]).persist()
    long, short = (GBTRegressor(featuresCol="features", labelCol="y", maxDepth=2, maxIter=n, seed=1).fit(rows) for n in (5, 2))
    found, expected = (model.transform(rows).select("a", "b", "prediction")
                       for model in (first_trees(long, 2), short))
    assert found.exceptAll(expected).count() == 0
    assert first_trees(long, 5).transform(rows).exceptAll(long.transform(rows)).count() == 0
