import os

import pytest

from fitserve.operators import models
from fitserve.operators.registry import RegisteredModel
from fitserve.plans import mix, promotion
from fitserve.sources.tables import read_table

SMALL = {"rf": {"numTrees": 5, "maxDepth": 5}, "gbt": {"maxIter": 3}, "lr": {"maxIter": 20}}


def test_the_best_model_of_each_target_serves(spark, sf01, scratch_dir):
    found = {row.model_name: row for row in promotion.promote_registered_models(
        spark, sf01, scratch_dir, f"{scratch_dir}/registry", SMALL).collect()}
    before = {row.model_name: row for row in read_table(spark, sf01, "model_registry").collect()}
    after = {row.model_name: row for row in spark.read.parquet(f"{scratch_dir}/registry").collect()}
    assert found.keys() == before.keys() == after.keys()
    held_out = mix.labelled(mix.mix_tests(spark, sf01)).where("side = 'test'").count()
    for target in ("Strength", "concrete_class", "shares"):
        rivals = [row for row in found.values() if row.target == target and row.score is not None]
        pick = max if target == "concrete_class" else min
        assert [row.model_name for row in rivals if row.new_status == "serving"] == [
            pick(rivals, key=lambda row: row.score).model_name]
        assert len({row.test_rows for row in rivals}) == 1
        assert target == "shares" or rivals[0].test_rows == held_out
    for name, row in before.items():
        assert after[name].asDict() == {**row.asDict(), "status": found[name].new_status}
        assert found[name].status == row.status
        if row.status == "retired":
            assert found[name].new_status == "retired" and found[name].score is None
        else:
            model = models.load_model(os.path.join(scratch_dir, row.model_path))
            assert models.pipeline_features(model) == row.features


def test_every_missing_column_is_named_before_training(spark, sf01, scratch_dir):
    registry = read_table(spark, sf01, "model_registry")
    tests = read_table(spark, sf01, "mix_tests").drop("Water", "Strength")
    with pytest.raises(ValueError) as fault:
        promotion.promote_models(registry, {"Strength": tests, "concrete_class": tests}, scratch_dir,
                                 f"{scratch_dir}/registry")
    for name in ("concrete_strength_gbt_regression: missing columns Water, Strength",
                 "concrete_strength_lr_classification", "no table for target shares"):
        assert name in str(fault.value)
    assert not os.path.exists(f"{scratch_dir}/registry")


def test_of_equal_models_the_serving_one_stays():
    def model(name, status, task="regression"):
        return RegisteredModel(name, task, "rf", "t", (), status, None)

    rivals = [model("a", "staging"), model("b", "serving"), model("c", "staging")]
    assert promotion.best_model(rivals, {"a": 1.0, "b": 1.0, "c": 1.0}) == "b"
    assert promotion.best_model(rivals, {"a": 1.0, "b": 2.0, "c": 1.0}) == "a"
    assert promotion.best_model(rivals, {"a": None, "b": float("nan"), "c": 9.0}) == "c"
    classes = [model("a", "serving", "classification"), model("b", "staging", "classification")]
    assert promotion.best_model(classes, {"a": 0.5, "b": 0.6}) == "b"
