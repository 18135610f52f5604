import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fitserve.operators import metrics, models
from fitserve.operators.prepare import require_columns
from fitserve.plans import evaluation, mix, training
from fitserve.schema import MIX_FEATURES

SMALL_FOREST = {"numTrees": 10, "maxDepth": 5}


@pytest.fixture(scope="module")
def mix_tests(spark, sf01):
    return spark.read.parquet(f"{sf01}/mix_tests.parquet")


def test_missing_columns_are_all_named(spark, mix_tests):
    with pytest.raises(ValueError, match="Cement, Strength"):
        require_columns(mix_tests.drop("Cement", "Strength"), [*MIX_FEATURES, "Strength"])
    with pytest.raises(ValueError, match="strength"):
        training.train_regressor(mix_tests, "lr", None, target="strength")


def test_unknown_algorithm_fails(mix_tests):
    with pytest.raises(ValueError, match="unknown"):
        models.estimator("regression", "svm", "Strength")
    with pytest.raises(ValueError, match="unknown"):
        training.compare_regressors(mix_tests, ["lr", "nope"])


def test_linear_fit_matches_closed_form(spark, mix_tests, scratch_dir):
    result = training.train_linear_regressor(mix_tests, f"{scratch_dir}/lr")
    coef = {r.term: r.coefficient for r in result.summary.collect()}
    train = (mix.labelled(mix_tests).filter("side = 'train'")
             .select(*MIX_FEATURES, "Strength").toPandas())
    x = np.column_stack([train[list(MIX_FEATURES)].to_numpy(), np.ones(len(train))])
    beta, *_ = np.linalg.lstsq(x, train["Strength"].to_numpy(), rcond=None)
    for i, f in enumerate(MIX_FEATURES):
        assert coef[f] == pytest.approx(beta[i], rel=1e-6, abs=1e-9)
    assert coef["intercept"] == pytest.approx(beta[-1], rel=1e-6)
    r2 = result.extra["metrics"].first()["r2"]
    assert r2 >= 0.6


def test_forest_beats_mean_and_survives_reload(spark, mix_tests, scratch_dir):
    path = f"{scratch_dir}/rf"
    result = training.train_regressor(mix_tests, "rf", path, params=SMALL_FOREST)
    summary = result.summary.first()
    baseline = mix.mean_predictor_baseline(mix_tests).first()
    assert summary.r2 > 0.7 and summary.rmse < baseline.rmse
    assert summary.train_rows + summary.test_rows == summary.clean_rows <= summary.input_rows
    reloaded = models.load_model(path)
    test = mix.labelled(mix_tests).filter("side = 'test'")
    a = [r.prediction for r in result.model.transform(test).orderBy("sample_id").collect()]
    b = [r.prediction for r in reloaded.transform(test).orderBy("sample_id").collect()]
    assert a == b
    assert result.extra["preview"].count() == 10


def test_band_classifier_properties(spark, mix_tests, scratch_dir):
    path = f"{scratch_dir}/cls"
    result = training.train_band_classifier(mix_tests, "rf", path, params=SMALL_FOREST)
    summary = result.summary.first()
    majority = mix.majority_class_baseline(mix_tests).first()
    assert summary.accuracy > majority.accuracy
    assert summary.weighted_recall == pytest.approx(summary.accuracy)
    labels = result.extra["labels"]
    dictionary = [r.concrete_class for r in mix.label_dictionary(mix_tests)
                  .orderBy("label_index").collect()]
    assert labels == dictionary and summary.num_labels == len(labels)
    names = [c for c, _ in result.extra["class_distribution"]]
    assert names == sorted(names)
    model = models.load_model(path)
    assert models.pipeline_labels(model) == labels and models.has_decoder(model)
    scored = model.transform(mix.clean_mix(mix_tests)).select(
        "predicted_class", vector_to_array("probability").alias("p")).collect()
    for row in scored:
        assert len(row.p) == len(labels) + 1
        assert math.isclose(sum(row.p), 1.0, abs_tol=1e-9)
        assert row.predicted_class == labels[int(np.argmax(row.p))]


def test_logistic_classifier_beats_majority(mix_tests, scratch_dir):
    result = training.train_band_classifier(mix_tests, "lr", f"{scratch_dir}/lr_cls",
                                            params={"maxIter": 50})
    assert result.summary.first().accuracy > mix.majority_class_baseline(mix_tests).first().accuracy


def test_boosted_trees_fit(mix_tests):
    result = training.train_regressor(mix_tests, "gbt", None, params={"maxIter": 20})
    assert result.summary.first().r2 > 0.7


def test_news_regressor_split_and_log_space(spark, data_root, scratch_dir):
    news = spark.read.parquet(f"{data_root}/sf0.1/news_articles.parquet")
    result = training.train_news_regressor(news, f"{scratch_dir}/news", params=SMALL_FOREST)
    s = result.summary.first()
    assert s.rows == news.count() and s.train_rows + s.test_rows == s.rows
    assert abs(s.test_rows / s.rows - 0.2) < 0.06
    assert s.r2 > 0
    model = models.load_model(f"{scratch_dir}/news")
    assert models.pipeline_features(model) == result.extra["features"]
    assert len(result.extra["features"]) == 59


def test_news_null_feature_fails(spark, sf01):
    news = spark.read.parquet(f"{sf01}/news_articles.parquet")
    broken = news.withColumn("timedelta", F.when(F.col("shares") > 0, None).otherwise(F.col("timedelta")))
    with pytest.raises(Exception):
        training.train_news_regressor(broken, None, params=SMALL_FOREST)


def test_metrics_golden_case(spark):
    # Made-up (label, prediction) pairs with known metric values.
    pairs = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (2.0, 1.0), (1.0, 3.0)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    reg = metrics.regression_metrics(df).first()
    assert reg.rmse == pytest.approx(1.0) and reg.r2 == pytest.approx(-0.8)
    cls = metrics.classification_metrics(metrics.confusion_counts(df, "label", "prediction")).first()
    assert cls.accuracy == pytest.approx(0.5)
    assert cls.weighted_f1 == pytest.approx(0.533333, abs=1e-6)
    assert cls.weighted_precision == pytest.approx(0.611111, abs=1e-6)
    assert cls.weighted_recall == pytest.approx(0.5)
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
    for metric, value in [("f1", cls.weighted_f1), ("weightedPrecision", cls.weighted_precision),
                          ("accuracy", cls.accuracy)]:
        spark_value = MulticlassClassificationEvaluator(metricName=metric).evaluate(df)
        assert value == pytest.approx(spark_value)
    assert reg.r2 == pytest.approx(RegressionEvaluator(metricName="r2").evaluate(df))


def test_constant_label_r2_is_null(spark):
    df = spark.createDataFrame([(3.0, 2.0), (3.0, 4.0)], "label double, prediction double")
    assert metrics.regression_metrics(df).first().r2 is None


def test_partitions_follow_the_number_of_rows_alone(spark):
    assert [training.training_partitions(rows) for rows in (0, 15_000, 2_000_001, 10**9)] == [
        8, 8, 9, 4000]
    table = training.persisted(spark.range(20), 3_000_000)
    assert table.rdd.getNumPartitions() == 12 and table.count() == 20
    table.unpersist()


def test_only_forests_cache_the_nodes_of_rows(spark):
    cached = {name: models.estimator("regression", name, "y").getCacheNodeIds()
              for name in ("rf", "gbt", "gbt_alt")}
    assert cached == {"rf": True, "gbt": False, "gbt_alt": False}


def test_preview_scores_only_the_rows_it_shows(spark, sf001, scratch_dir):
    tests = spark.read.parquet(f"{sf001}/mix_tests.parquet")
    training.train_regressor(tests, "rf", f"{scratch_dir}/rf", params=SMALL_FOREST)
    shown = evaluation.preview_scored_test_rows(spark, sf001, f"{scratch_dir}/rf", ordered=True)
    side = mix.labelled(tests).where("side = 'test'").orderBy("sample_id").limit(10)
    scored = models.score(models.load_model(f"{scratch_dir}/rf"), side)
    assert shown.collect() == scored.select("sample_id", "Strength", "prediction").collect()
