from collections import Counter

import pytest

from fitserve.functions.bands import band
from fitserve.operators import models
from fitserve.plans import inspection, mix
from fitserve.schema import MIX_FEATURES


@pytest.fixture(scope="module")
def tests(spark, sf01):
    return spark.read.parquet(f"{sf01}/mix_tests.parquet")


def test_depth_is_chosen_on_training_rows(spark, tests, scratch_dir):
    def tuned(table, path):
        return inspection.tune_regressor(table, path, (8, 2), params={"numTrees": 10}).collect()

    shallow, deep = tuned(tests, f"{scratch_dir}/model")
    assert (shallow.max_depth, deep.max_depth) == (2, 8)
    assert deep.cv_rmse < shallow.cv_rmse and deep.chosen and not shallow.chosen
    assert shallow.test_r2 is None and deep.test_r2 > 0.75
    assert models.load_model(f"{scratch_dir}/model").stages[-1].getMaxDepth() == 8
    # Other strengths on the test side change nothing but the test error.
    train = mix.labelled(tests).where("side = 'train'").select("sample_id")
    changed = tests.join(train.distinct().withColumn("known", train.sample_id > 0), "sample_id", "left")
    changed = changed.selectExpr("sample_id", *MIX_FEATURES, "if(known, Strength, Strength + 50) Strength")
    again = tuned(changed, None)
    assert [r.cv_rmse for r in again] == pytest.approx([shallow.cv_rmse, deep.cv_rmse])
    assert again[1].test_rmse > deep.test_rmse + 30


def test_every_held_out_row_is_listed(spark, tests, scratch_dir):
    path = f"{scratch_dir}/model"
    rows = inspection.held_out_band_predictions(tests, path, {"numTrees": 5, "maxDepth": 4}).collect()
    expected = mix.labelled(tests).where("side = 'test'").select("sample_id", "Strength", band("Strength"))
    assert Counter(row[:3] for row in rows) == Counter(map(tuple, expected.collect()))
    labels = [row.concrete_class for row in
              spark.read.parquet(f"{path}_reports/labels").orderBy("label_index").collect()]
    assert labels == models.pipeline_labels(models.load_model(path))
    for row in rows:
        assert len(row.probability) == len(labels) + 1 and sum(row.probability) == pytest.approx(1)
        assert row.predicted_class == labels[row.probability.index(max(row.probability))]


@pytest.mark.parametrize("groups", [1, 3])
def test_exchanged_values_are_each_used_once(spark, groups):
    rows = spark.createDataFrame([(i, i if i else None, i % 3) for i in range(200)], "a int, b int, c int")
    changed = inspection.exchange_values(rows, "b", groups).collect()
    assert sorted((r.a, r.c) for r in changed) == [(i, i % 3) for i in range(200)]
    assert Counter(r.b for r in changed) == Counter([None, *range(1, 200)])
    assert sum(r.a == r.b for r in changed) < 10


def test_scrambling_a_strong_feature_hurts(tests):
    rows = {r.feature: r for r in
            inspection.feature_influence(tests, {"numTrees": 10, "maxDepth": 8}, 150).collect()}
    assert rows.keys() == set(MIX_FEATURES) and len({(r.test_rows, r.rmse) for r in rows.values()}) == 1
    assert all(rows[name].scrambled_rmse > 1.1 * rows[name].rmse for name in ("Cement", "Age"))
