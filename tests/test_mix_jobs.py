import pytest

from fitserve.plans import mix

CASES = [
    (mix.run_cleaning_report, "mix_cleaning_report"),
    (mix.run_class_distribution, "mix_class_distribution"),
    (mix.run_label_dictionary, "mix_label_dictionary"),
    (mix.run_decode_label_indexes, "mix_decoded_label_indexes"),
    (mix.run_assemble_features, "mix_feature_arrays"),
    (mix.run_label_mix_tests, "mix_labelled_training_table"),
    (mix.run_mean_predictor_baseline, "mix_mean_predictor_baseline"),
    (mix.run_majority_class_baseline, "mix_majority_class_baseline"),
    (mix.run_formula_regression_metrics, "formula_regression_metrics"),
    (mix.run_formula_confusion_counts, "formula_confusion_counts"),
    (mix.run_formula_per_class_scores, "formula_per_class_scores"),
    (mix.run_formula_classification_metrics, "formula_classification_metrics"),
]


def test_class_distribution_is_sorted_by_name(spark, sf01):
    names = [r.concrete_class for r in mix.run_class_distribution(spark, sf01).collect()]
    assert names == sorted(names)
    assert names[0] == "C100/115_plus" and names[-1] == "below_C12/15"


def test_equal_rows_are_split_one_by_one(spark, sf001):
    row = mix.clean_mix(mix.mix_tests(spark, sf001)).limit(1)
    copies = row.crossJoin(spark.range(10_000).drop("id"))
    sizes = {tuple(mix.random_split_sizes(copies.repartition(parts)).first()) for parts in (2, 8)}
    [(clean, train, test)] = sizes
    assert clean == train + test == 10_000 and abs(test - 2000) <= 4 * 40 + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_random_split_sizes(spark, data_root, folder):
    tests = mix.mix_tests(spark, f"{data_root}/{folder}")
    sizes = mix.random_split_sizes(tests).first()
    assert sizes.clean_rows == sizes.train_rows + sizes.test_rows == mix.clean_mix(tests).count()
    assert abs(sizes.test_rows - 0.2 * sizes.clean_rows) <= 4 * (0.16 * sizes.clean_rows) ** 0.5 + 1
    assert spark.createDataFrame([], tests.schema).transform(
        mix.random_split_sizes).first().clean_rows == 0
