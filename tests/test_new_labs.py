import statistics

from fitserve.plans.new_labs import errors_on_new_labs
from fitserve.schema import MIX_FEATURES, MIX_TARGET
from fitserve.sources.tables import read_table

SMALL = {"numTrees": 10, "maxDepth": 8}


def test_each_lab_is_tested_by_a_model_that_never_saw_it(spark, sf01):
    tests = read_table(spark, sf01, "mix_tests")
    found = {row.lab_code: row for row in errors_on_new_labs(tests, SMALL).collect()}
    strengths = {}
    for row in tests.select("lab_code", *MIX_FEATURES, MIX_TARGET).collect():
        if all(value is not None and value == value for value in row[1:]):
            strengths.setdefault(row.lab_code, []).append(row[MIX_TARGET])
    total = sum(map(len, strengths.values()))
    assert found.keys() == strengths.keys() - {None}
    for lab, row in found.items():
        assert (row.train_rows, row.test_rows) == (total - len(strengths[lab]), len(strengths[lab]))
        assert abs(row.bias) <= row.rmse
        if row.train_rows >= 1000 and row.test_rows >= 200:
            assert row.rmse < statistics.stdev(strengths[lab])


def test_a_lab_unlike_all_others_shows_its_bias(spark):
    # Made up for the test: the labs' strengths are constant, so every tree predicts the others' mean.
    rows = [(lab, *[1.0] * 8, strength) for lab, strength in
            [("A", 10.0)] * 20 + [("B", 30.0)] * 5 + [(None, 10.0)] * 20 + [("B", None)]]
    schema = "lab_code string, " + ", ".join(f"{name} double" for name in (*MIX_FEATURES, MIX_TARGET))
    table = spark.createDataFrame(rows, schema)
    found = {row.lab_code: row for row in errors_on_new_labs(table, SMALL).collect()}
    assert found.keys() == {"A", "B"}
    assert (found["B"].train_rows, found["B"].test_rows) == (40, 5)
    assert abs(found["B"].bias + 20) < 1e-9 and abs(found["B"].rmse - 20) < 1e-9
    assert 0 < found["A"].bias < 20


def test_the_only_lab_has_nothing_to_learn_from(spark, sf01):
    tests = read_table(spark, sf01, "mix_tests").where("lab_code = 'LAB-0075'")
    [row] = errors_on_new_labs(tests, SMALL).collect()
    assert row.train_rows == 0 < row.test_rows and row.rmse is None and row.bias is None
    assert errors_on_new_labs(tests.limit(0), SMALL).count() == 0
