from pyspark.sql import functions as F

from fitserve.plans import mix, ranges


def test_ranges_hold_nine_of_ten_held_out_strengths(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.1"
    found = ranges.predict_strength_ranges(spark, tables, scratch_dir,
                                           {"numTrees": 20, "maxDepth": 8}).cache()
    labelled = mix.labelled(mix.mix_tests(spark, tables))
    tests = labelled.where("side = 'test'").select("sample_id", "Strength")
    assert found.count() == tests.count() > 1000
    assert found.select("sample_id", "Strength").exceptAll(tests).count() == 0
    inside, width, ordered = found.agg(
        F.avg(F.col("Strength").between(F.col("lower"), F.col("upper")).cast("int")),
        F.avg(F.col("upper") - F.col("lower")),
        F.bool_and(F.col("prediction").between(F.col("lower"), F.col("upper")))).first()
    low, high = labelled.where("side = 'train'").agg(F.percentile("Strength", F.array(
        F.lit(0.05), F.lit(0.95)))).first()[0]
    assert 0.85 <= inside <= 0.95 and width < high - low and ordered

    # What was saved gives ranges for new mixes, which have no strength yet.
    new = mix.mix_tests(spark, tables).where("sample_id is not null").limit(5).drop("Strength")
    path = f"{scratch_dir}/{ranges.RANGES_MODEL_PATH}"
    assert all(row.lower < row.upper for row in ranges.predict_ranges(new, path).collect())
