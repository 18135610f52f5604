import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor

from fitserve.operators import models
from fitserve.operators.forest import ForestGrower, _pruned, grow_tree


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    made = [(i, rng.random(), rng.choice([1.0, 2.0, float("nan")]), rng.random()) for i in range(400)]
    table = spark.createDataFrame([(i, a, b, c, 3 * a + (b if b == b else 5) + c / 9) for i, a, b, c in made],
                                  "id int, a double, b double, c double, y double")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features",
                           handleInvalid="keep").transform(table.repartition(2, "id")).cache()


def known(rows):
    """Forests are fitted on numbers only; NaN may be asked for later."""
    return rows.where("not isnan(b)")


def forest(**params):
    return RandomForestRegressor(labelCol="y", numTrees=7, maxDepth=6, seed=42, **params)


def predictions(model, rows):
    return {row.id: row.prediction for row in model.transform(rows).select("id", "prediction").collect()}


def test_predicts_what_the_grown_trees_predict(spark, rows):
    expected = predictions(forest().fit(known(rows)), rows)
    assert predictions(ForestGrower(forest()).fit(known(rows)), rows) == pytest.approx(expected, rel=1e-12)


def test_large_forests_grow_in_parts_and_have_all_trees(spark, rows, monkeypatch, scratch_dir):
    grown = []
    fit = RandomForestRegressor.fit
    monkeypatch.setattr(RandomForestRegressor, "fit",
                        lambda self, *args: grown.append(self.getNumTrees()) or fit(self, *args))
    model = ForestGrower(forest(), nodes_at_once=3 * 128).fit(known(rows))
    assert grown == [3, 3, 1]
    assert model.trees["tree"].to_pylist() == list(range(7))
    assert len({str(tree) for tree in model.trees["value"].to_pylist()}) == 7
    models.save_model(PipelineModel([model]), f"{scratch_dir}/model")
    assert predictions(models.load_model(f"{scratch_dir}/model"), rows) == predictions(model, rows)


def test_deep_forests_share_only_their_first_levels(spark, monkeypatch):
    rng = random.Random(5)
    made = [(i, rng.random(), rng.random(), rng.random()) for i in range(3000)]
    table = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(spark.createDataFrame(
        [(i, a, b, c, 9 * a + (5 if b > 0.3 else 0) + 3 * a * c) for i, a, b, c in made],
        "id int, a double, b double, c double, y double").repartition(3, "id")).cache()
    deep = RandomForestRegressor(labelCol="y", numTrees=12, maxDepth=10, subsamplingRate=0.8, seed=42)

    def error(found):
        return np.mean([(found[i] - 9 * a - (5 if b > 0.3 else 0) - 3 * a * c) ** 2 for i, a, b, c in made])

    expected = error(predictions(deep.fit(table), table))
    levels = []
    fit = RandomForestRegressor.fit
    monkeypatch.setattr(RandomForestRegressor, "fit",
                        lambda self, *args: levels.append(self.getMaxDepth()) or fit(self, *args))
    model = ForestGrower(deep, nodes_at_once=5000).fit(table)
    assert levels == [4]
    assert model.trees["tree"].to_pylist() == list(range(12))
    assert min(map(len, model.trees["value"].to_pylist())) > 2 ** 8
    assert error(predictions(model, table)) < 1.3 * expected
    assert ForestGrower(deep, nodes_at_once=5000).fit(table).trees == model.trees


def test_a_tree_takes_the_best_splits():
    rows = np.array([(1, 2, (0, 1)), (4, 1, (1, 1)), (9, 1, (2, 1)), (9, 3, (2, 0))],
                    [("y", "f8"), ("weight", "u1"), ("bins", "u1", (2,))])
    feature, value, left, right = grow_tree(rows, [np.array([0.5, 7.0]), np.array([3.0])], 5, 2, 1, 0.0,
                                            np.random.default_rng(0))
    assert value.tolist() == pytest.approx([7, 0.5, 9, 1, 4])
    assert feature[:2].tolist() == [0, 0]
    assert (left.tolist(), right.tolist()) == ([1, 3, 2, 3, 4], [2, 4, 2, 3, 4])


def test_searches_can_set_parameters_of_the_forest(rows):
    described = forest()
    grower = ForestGrower(described).copy({described.maxDepth: 2, described.numTrees: 3})
    model = grower.fit(known(rows))
    assert (model.getMaxDepth(), len(model.trees), described.getMaxDepth()) == (2, 3, 6)
    assert max(map(len, model.trees["value"].to_pylist())) <= 7


def shares(model, rows):
    found = model.transform(rows).select("id", "prediction", vector_to_array("probability"),
                                         vector_to_array("rawPrediction"))
    return {i: [own, *probability, *votes] for i, own, probability, votes in found.collect()}


def test_classification_forests_predict_what_their_trees_vote_for(rows):
    table = rows.selectExpr("*", "floor(y) % 3 + 0.0D as kind")
    small = RandomForestClassifier(labelCol="kind", numTrees=7, maxDepth=5, seed=42)
    expected, found = shares(small.fit(known(table)), table), shares(ForestGrower(small).fit(known(table)), table)
    assert all(found[i] == pytest.approx(own, rel=1e-12) for i, own in expected.items())


def test_deep_classification_forests_grow_in_tasks(spark, monkeypatch, scratch_dir):
    rng = random.Random(5)
    made = [(i, rng.random(), rng.random(), rng.choice([1.0, 3.0, 90.0])) for i in range(3000)]
    kinds = {i: float((a > 0.9) + 2 * (b * c > 1)) for i, a, b, c in made}
    table = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(spark.createDataFrame(
        [(*row, kinds[row[0]] if rng.random() < 0.9 else 1.0) for row in made],
        "id int, a double, b double, c double, kind double").repartition(3, "id")).cache()
    deep = RandomForestClassifier(labelCol="kind", numTrees=12, maxDepth=10, seed=42)

    def right(model):
        found = predictions(model, table)
        return sum(found[i] == kind for i, kind in kinds.items()) / len(kinds)

    expected = right(deep.fit(table))
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda *_: pytest.fail("grown on the driver"))
    model = ForestGrower(deep, nodes_at_once=5000).fit(table)
    assert model.trees["tree"].to_pylist() == list(range(12))
    assert right(model) > expected - 0.02
    assert ForestGrower(deep, nodes_at_once=5000).fit(table).trees == model.trees
    models.save_model(PipelineModel([model]), f"{scratch_dir}/model")
    assert shares(models.load_model(f"{scratch_dir}/model"), table) == shares(model, table)


def test_sides_with_the_same_most_frequent_class_are_joined():
    tree = [np.array([1, 2, 0, 0, 0]), np.array([0.5, 7.0, 0, 0, 0]), np.array([1, 3, 2, 3, 4]),
            np.array([2, 4, 2, 3, 4]), np.array([[0, 0], [0, 0], [1, 4], [3, 1], [3, 1.0]])]
    _, value, left, right, votes = _pruned(*tree)
    assert (value[0], left.tolist(), right.tolist()) == (0.5, [1, 1, 2], [2, 1, 2])
    assert votes.tolist() == [[0, 0], [0.75, 0.25], [0.2, 0.8]]
