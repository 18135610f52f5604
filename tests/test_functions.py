import math

import pytest
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fitserve.functions.bands import band, band_names
from fitserve.functions.split import is_train, split_bucket
from fitserve.operators.prepare import drop_incomplete, log_target
from fitserve.operators.protocol import admissible, decode_requests, encode_requests
from fitserve.plans import mix
from fitserve.schema import MIX_FEATURES


def test_band_edges(spark):
    values = [11.99, 12.0, 15.999, 100.0, 1e9, -5.0, float("inf"), float("-inf"), None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.c for r in df.select(band("x").alias("c")).collect()]
    assert got == ["below_C12/15", "C12/15", "C12/15", "C100/115_plus", "C100/115_plus",
                   "below_C12/15", "C100/115_plus", "below_C12/15", None, None]
    assert len(band_names()) == 16


def test_band_matches_bucketizer_edges(spark):
    from pyspark.ml.feature import Bucketizer

    edges = [-float("inf"), 12, 16, 20, 25, 30, 35, 40, 45, 50, 55, 60, 70, 80, 90, 100, float("inf")]
    values = [x / 4 for x in range(0, 480)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = Bucketizer(splits=edges, inputCol="x", outputCol="b").transform(df.withColumn("c", band("x")))
    names = band_names()
    assert all(names[int(r.b)] == r.c for r in out.collect())


def test_sort_is_binary(spark):
    df = spark.createDataFrame([(n,) for n in ["below_C12/15", "C12/15", "C100/115_plus", "C90/105"]], "c string")
    assert [r.c for r in df.orderBy("c").collect()] == ["C100/115_plus", "C12/15", "C90/105", "below_C12/15"]


def test_split_is_keyed_and_deterministic(spark):
    import hashlib

    ids = list(range(1, 400)) + [2 ** 62 + 7, 123456789012345]
    df = spark.createDataFrame([(i,) for i in ids], "sample_id long")
    got = {r.sample_id: r.b for r in df.select("sample_id", split_bucket("sample_id").alias("b")).collect()}
    for i in ids:
        want = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100
        assert got[i] == want
    two = df.select("sample_id", is_train("sample_id").alias("t")).repartition(7)
    assert {r.sample_id: r.t for r in two.collect()} == {i: got[i] < 80 for i in ids}


def test_log_target_and_cleaning(spark):
    df = spark.createDataFrame([(-2.0,), (-1.0,), (0.0,), (math.e - 1,)], "x double")
    assert [r.x for r in log_target(df, "x").collect()][:3] == [None, None, 0.0]
    vals = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (float("inf"),)], "x double")
    assert [r.x for r in drop_incomplete(vals, ["x"]).collect()] == [1.0, float("inf")]
    kept = vals.filter(F.col("x").isNotNull()).count()
    assert kept == 3


def test_assembled_array_equals_vector_assembler(spark, sf01):
    df = spark.read.parquet(f"{sf01}/mix_tests.parquet")
    ours = {r.sample_id: r.features for r in mix.assemble_features(df).collect()}
    theirs = (VectorAssembler(inputCols=list(MIX_FEATURES), outputCol="v", handleInvalid="keep")
              .transform(df.select("sample_id", *[F.col(c).cast("double") for c in MIX_FEATURES]))
              .select("sample_id", vector_to_array("v").alias("v")).collect())
    for r in theirs:
        a, b = ours[r.sample_id], r.v
        assert [("nan" if math.isnan(x) else x) for x in a] == [("nan" if math.isnan(x) else x) for x in b]


def test_label_indexer_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "c string")
    model = StringIndexer(inputCol="c", outputCol="i", handleInvalid="keep",
                          stringOrderType="frequencyDesc").fit(df)
    assert list(model.labels) == ["c", "a", "b"]
    unseen = spark.createDataFrame([("z",), (None,)], "c string")
    assert [r.i for r in model.transform(unseen).collect()] == [3.0, 3.0]


def test_encoded_requests_decode_back_exactly(spark, data_root):
    df = spark.read.parquet(f"{data_root}/odd/mix_tests.parquet")
    records = encode_requests(df, "m", MIX_FEATURES, id_col="sample_id").select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    decoded = decode_requests(records, MIX_FEATURES, keep_meta=())
    got = decoded.collect()
    want = df.select(F.col("sample_id").cast("string").alias("id"),
                     *[F.col(c).cast("double") for c in MIX_FEATURES]).collect()

    def key(values):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in values)

    assert sorted(key([r.request_id, *[r[c] for c in MIX_FEATURES]]) for r in got) == \
        sorted(key([r.id, *[r[c] for c in MIX_FEATURES]]) for r in want)
    assert all(r.model == "m" and r.record_key == r.request_id and r.parsed for r in got)


def test_finite_only_admission(spark):
    rows = [("a", 1.0), ("b", float("nan")), ("c", None), ("d", float("inf")), (None, 1.0)]
    df = spark.createDataFrame(rows, "request_id string, x double")
    assert [r.request_id for r in df.filter(admissible(["x"])).collect()] == ["a", "b", "d"]
    assert [r.request_id for r in df.filter(admissible(["x"], finite_only=True)).collect()] == ["a"]


@pytest.mark.parametrize("text,ok", [
    ('{"request_id": "x", "model": "m", "payload": {}}', True),
    ("not json", False),
])
def test_reply_roundtrip(spark, text, ok):
    from fitserve.functions.requests import parse_request

    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_request(F.col("v"), ["Cement"]).alias("r")).first().r.parsed is ok
