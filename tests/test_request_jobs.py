import math
from collections import Counter
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fitserve.functions.requests import parse_request
from fitserve.operators.protocol import decode_requests
from fitserve.plans import requests as jobs
from fitserve.schema import MIX_FEATURES
from tests import lenient_json

FOLDERS = ["sf0.001", "odd"]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _micros(time):
    return None if time is None else (time.replace(tzinfo=UTC) - datetime(1970, 1, 1, tzinfo=UTC)
                                      ) // timedelta(microseconds=1)


def _records(path):
    return pq.read_table(f"{path}/request_log.parquet").to_pylist()


def _serving(path):
    reg = pq.read_table(f"{path}/model_registry.parquet").to_pylist()
    return {r["model_name"]: list(r["features"]) for r in reg if r["status"] == "serving"}


def _outcome(rec, serving):
    feats = sorted({f for fs in serving.values() for f in fs})
    parsed, rid, model, values = lenient_json.decode(rec["value"], feats)
    if not parsed:
        return model, "unparsed", rid
    if model is None or model not in serving:
        return model, "unserved", rid
    if rid is None:
        return model, "no_id", rid
    if any(values[f] is None for f in serving[model]):
        return model, "missing_feature", rid
    return model, "answered", rid


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_request_records_matches_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = Counter(tuple(_norm(x) for x in r) for r in jobs.decode_request_records(spark, path).collect())
    want = Counter()
    for rec in _records(path):
        _, rid, model, values = lenient_json.decode(rec["value"], MIX_FEATURES)
        want[(rec["partition"], rec["offset"], lenient_json.record_key(rec["key"]), rid, model,
              *[_norm(values[f]) for f in MIX_FEATURES])] += 1
    assert sum(got.values()) == sum(want.values())
    assert got == want


# Made-up requests that repeat a field; the last value counts, whatever its kind.
REPEATED = [
    '{"payload":{"Cement":1,"Cement":"2"}}', '{"payload":{"Cement":"2","Cement":1}}',
    '{"payload":{"Cement":1},"payload":[1]}', '{"payload":{"Cement":1},"payload":5}',
    '{"payload":{"Cement":1},"payload":"{\\"Cement\\":3}"}', '{"payload":7,"payload":{"Cement":1}}',
    '{"payload":{"Cement":1},"payload":{"Water":2,"Age":"3"}}',
    '{"payload":{"Cement":1,"Cement":true}}', '{"payload":{"Cement":1,"Cement":{"a":1,"a":2}}}',
    '{"payload":{"Cement":1,"Cement":[2]}}', '{"payload":{"Cement":1,"Cement":null,"Age":"4"}}',
    '{"payload":{"Cement":1,"Cement":"NaN","Age":"4"}}', '{"payload":{"Cement":"x","Cement":1e999}}',
    "{'payload':{'Cement':1,'Cement':'2'}}", '{"payload":{"Cement":"-Infinity","Cement":2.5}} end',
    '{"payload":{"Cement":1,"Cement":"abc","Water":2}}', '{"payload":{"Cement":1},"payload":null}',
]


def test_the_last_value_of_a_repeated_field_counts(spark):
    table = spark.createDataFrame(list(enumerate(REPEATED)), "offset long, value string")
    features = ["Cement", "Water", "Age"]
    decoded = decode_requests(table.withColumn("key", F.lit("k")), features)
    parsed = table.select("offset", parse_request(F.col("value"), features)["payload"].alias("p"))
    expected = {at: tuple(_norm(v) for v in lenient_json.decode(text.encode(), features)[3].values())
                for at, text in enumerate(REPEATED)}
    assert {row.offset: tuple(_norm(row[f]) for f in features)
            for row in decoded.collect()} == expected
    assert {row.offset: tuple(_norm(v) for v in row.p) for row in parsed.collect()} == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_admission_report_matches_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    serving = _serving(path)
    want = Counter()
    for rec in _records(path):
        model, outcome, _ = _outcome(rec, serving)
        want[(model, outcome)] += 1
    got = {(r.model, r.outcome): r.records
           for r in jobs.request_admission_report(spark, path).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_route_and_ignored_partition_the_records(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    serving = _serving(path)
    routed_want, ignored_want = Counter(), Counter()
    for rec in _records(path):
        model, outcome, rid = _outcome(rec, serving)
        if outcome == "answered":
            routed_want[(rec["partition"], rec["offset"], rid, model)] += 1
        else:
            ignored_want[(rec["partition"], rec["offset"], model, outcome)] += 1
    routed = Counter(tuple(r) for r in jobs.route_requests(spark, path).collect())
    ignored = Counter((r.partition, r.offset, r.model, r.reason)
                      for r in jobs.ignored_request_records(spark, path).collect())
    assert routed == routed_want
    assert ignored == ignored_want


@pytest.mark.parametrize("folder", FOLDERS)
def test_requests_per_model_matches_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    groups = {}
    for rec in _records(path):
        _, rid, model, _ = lenient_json.decode(rec["value"], ())
        g = groups.setdefault(model, [0, set(), None, None])
        g[0] += 1
        if rid is not None:
            g[1].add(rid)
        ts = rec["timestamp"]
        if ts is not None:
            g[2] = ts if g[2] is None or ts < g[2] else g[2]
            g[3] = ts if g[3] is None or ts > g[3] else g[3]
    got = {r[0]: tuple(r[1:]) for r in jobs.requests_per_model(spark, path).selectExpr(
        "model", "records", "distinct_ids", "unix_micros(CAST(first_ts AS TIMESTAMP))",
        "unix_micros(CAST(last_ts AS TIMESTAMP))").collect()}
    assert got == {m: (g[0], len(g[1]), _micros(g[2]), _micros(g[3])) for m, g in groups.items()}


def test_edge_cases_of_the_lenient_reader(spark):
    # Made-up request texts covering each reading rule.
    cases = {
        '{"request_id":"a","model":"m","payload":{"Cement":540}}': (True, "a", 540.0),
        '{"request_id":7,"model":"m","payload":{"Cement":1.5}}': (True, "7", 1.5),
        "{'request_id':'a','model':'m','payload':{'Cement':1.5}}": (True, "a", 1.5),
        '{"request_id":"a","model":"m","payload":{"Cement":1.5}} trailing': (True, "a", 1.5),
        '{"request_id":"a","payload":{"Cement":1,"Cement":2}}': (True, "a", 2.0),
        '{"request_id":"a","payload":{"Cement":1,"Cement":"x"}}': (True, "a", None),
        '{"request_id":"a","payload":{"Cement":"x","Cement":1}}': (True, "a", 1.0),
        '{"request_id":"a","payload":{"Cement":1,"Water":"x"}}': (True, "a", 1.0),
        '{"request_id":"a","payload":{"Cement":"NaN"}}': (True, "a", "NaN"),
        '{"request_id":"a","payload":{"Cement":"-Infinity"}}': (True, "a", -math.inf),
        '{"request_id":"a","payload":{"Cement":1e999}}': (True, "a", math.inf),
        '{"request_id":"a","payload":{"Cement":"1.5"}}': (True, "a", None),
        '{"request_id":"a","payload":{"Cement":true}}': (True, "a", None),
        '{"request_id":"a","payload":{"cement":1.5}}': (True, "a", None),
        '{"request_id":"a","payload":[1,2]}': (True, "a", None),
        '[{"request_id":"a","payload":{"Cement":1.5}}]': (False, None, None),
        '{"request_id":"a","payl': (False, None, None),
        "Cement=1;Water=2": (False, None, None),
        "": (False, None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    out = df.select("v", parse_request(df.v, ["Cement"]).alias("r")).collect()
    for row in out:
        parsed, rid, cement = cases[row.v]
        assert row.r.parsed == parsed, row.v
        assert row.r.request_id == rid, row.v
        got = row.r.payload.Cement if row.r.payload is not None else None
        assert _norm(got) == _norm(cement), row.v


def test_encoded_news_requests_decode_back(spark, data_root, scratch_dir):
    path = f"{data_root}/odd"
    records = jobs.encode_news_requests(spark, path, folder=f"{scratch_dir}/news")
    news = spark.read.parquet(f"{path}/news_articles.parquet")
    features = jobs.news_features(news)
    decoded = {}
    for rec in records.collect():
        parsed, rid, model, values = lenient_json.decode(rec.value.encode(), features)
        assert parsed and model == "online_news_rf_regression" and rid == rec.key
        decoded.setdefault(rid, []).append(tuple(values[f] for f in features))
    want = {}
    for row in news.collect():
        want.setdefault(row.url, []).append(tuple(float(row[f]) for f in features))
    assert {k: sorted(v) for k, v in decoded.items()} == {k: sorted(v) for k, v in want.items()}
