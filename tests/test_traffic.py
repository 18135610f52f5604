import json
import math
from collections import defaultdict

import pytest

from fitserve.operators.quantiles import quantiles
from fitserve.operators.registry import RegisteredModel
from fitserve.plans import requests, traffic
from tests import lenient_json


def read(spark, tables, name):
    return spark.read.parquet(f"{tables}/{name}.parquet").collect()


def quantile(values, percent):
    """The least value that at least ``percent`` of the values do not exceed."""
    values = sorted(values)
    return values[-(-len(values) * percent // 100) - 1]


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_quantiles_equal_sorting(spark):
    inf, nan = math.inf, math.nan
    groups = {"a": [float(i % 37) for i in range(1000)], "same": [2.5] * 9, "one": [7.0],
              "wide": [-inf, inf, inf, 1e308, -1e308, 0.0, 1.0, 1.5, -3.0], "endless": [inf, -inf],
              "skewed": [1e9] + [i / 1000 for i in range(200)]}
    rows = [(name, value) for name, values in groups.items() for value in [*values, None, nan]]
    rows += [("none", None), ("none", nan)]
    for bins in (1, 7, 1000):
        found = {row.g: row for row in quantiles(
            spark.createDataFrame(rows, "g string, v double"), ["g"], "v", (1, 5, 50, 95), bins).collect()}
        assert found.keys() == groups.keys()
        for name, values in groups.items():
            assert (found[name].min, found[name].max) == (min(values), max(values))
            for percent in (1, 5, 50, 95):
                assert found[name][f"p{percent}"] == quantile(values, percent), (name, percent)


def test_unanswered_requests(spark, tables, scratch_dir):
    serving = {m.model_name: m.features for m in read(spark, tables, "model_registry")
               if m.status == "serving"}
    last = {}
    for reply in read(spark, tables, "reply_log"):
        key = lenient_json.decode(reply.value, ())[1:3]
        last[key] = max(last.get(key, reply.timestamp), reply.timestamp)
    expected = set()
    for r in read(spark, tables, "request_log"):
        _, request_id, model, _ = lenient_json.decode(r.value, ())
        if model in serving and request_id is not None:
            values = lenient_json.decode(r.value, serving[model])[3]
            if None not in values.values() and not (
                    (request_id, model) in last and last[request_id, model] >= r.timestamp):
                expected.add((r.topic, r.partition, r.offset, r.timestamp, request_id, model))
    rows = traffic.unanswered_requests(spark, tables, f"{scratch_dir}/unanswered").collect()
    assert expected and len(rows) == len(expected) and {tuple(row) for row in rows} == expected


def test_reply_latency(spark, tables):
    asked = defaultdict(list)
    for r in read(spark, tables, "request_log"):
        asked[lenient_json.decode(r.value, ())[1:3]].append(r.timestamp)
    delays, seen = defaultdict(list), set()
    for r in read(spark, tables, "reply_log"):
        _, request_id, model, _ = lenient_json.decode(r.value, ())
        if (r.partition, r.offset) in seen or request_id is None or model is None:
            continue
        seen.add((r.partition, r.offset))
        before = [time for time in asked[request_id, model] if time <= r.timestamp]
        delays[model].append((r.timestamp - max(before)).total_seconds() if before else None)
    rows = {row.model: row for row in traffic.reply_latency_profile(spark, tables).collect()}
    assert rows.keys() == delays.keys()
    for model, own in delays.items():
        matched = [delay for delay in own if delay is not None]
        row = rows[model]
        assert (row.replies, row.unmatched) == (len(own), len(own) - len(matched))
        assert [row.min_delay, row.median_delay, row.p95_delay, row.max_delay] == pytest.approx(
            [min(matched), quantile(matched, 50), quantile(matched, 95), max(matched)])


def test_serving_drift(spark, tables):
    serving = {m.model_name: m for m in read(spark, tables, "model_registry") if m.status == "serving"}
    mixes = read(spark, tables, "mix_tests")
    concrete = next(m.features for m in serving.values() if m.target != "shares")
    clean = [r for r in mixes if all(r[name] is not None and not math.isnan(r[name])
                                     for name in [*concrete, "Strength"])]
    news = read(spark, tables, "news_articles")
    asked = defaultdict(list)
    for r in read(spark, tables, "request_log"):
        model = lenient_json.decode(r.value, ())[2]
        if model in serving:
            for name, value in lenient_json.decode(r.value, serving[model].features)[3].items():
                if value is not None:
                    asked[model, r.timestamp.date(), name].append(value)
    rows = traffic.serving_drift_report(spark, tables).collect()
    assert len(rows) == len(asked) and {row[:3] for row in rows} == asked.keys()
    trained = {}
    for row in rows:
        if (row.model, row.feature) not in trained:
            source = news if serving[row.model].target == "shares" else clean
            trained[row.model, row.feature] = sorted(float(r[row.feature]) for r in source)
        own, known = asked[row[:3]], trained[row.model, row.feature]
        assert row.requests == len(own)
        assert row.outside == sum(not known[0] <= value <= known[-1] for value in own)
        own = [value for value in own if not math.isnan(value)]
        for values, found in ((own, row[5:10]), (known, row[10:15])):
            expected = (min(values), *(quantile(values, p) for p in (5, 50, 95)), max(values)
                        ) if values else (None,) * 5
            assert found == expected


def test_replies_decode_as_json_does(spark, tables):
    rows = requests.decode_response_records(spark, tables).collect()
    log = {(r.partition, r.offset): json.loads(r.value) for r in read(spark, tables, "reply_log")}
    assert len(rows) == len(read(spark, tables, "reply_log"))
    for row in rows:
        reply = log[row.partition, row.offset]
        assert (row.request_id, row.model, row.status, row.probability) == (
            reply["request_id"], reply["model"], reply["status"], reply.get("probability"))
        assert (row.prediction == reply["prediction"] if isinstance(reply["prediction"], str)
                else float(row.prediction) == reply["prediction"])


def test_drift_without_serving_models(spark, sf001):
    log = spark.read.parquet(f"{sf001}/request_log.parquet")
    nothing = traffic.input_drift(log, [], {})
    assert nothing.count() == 0
    assert nothing.dtypes == traffic.serving_drift_report(spark, sf001).dtypes


def test_serving_outages(spark, tables):
    serving = {m.model_name: m.features for m in read(spark, tables, "model_registry")
               if m.status == "serving"}
    replied = defaultdict(list)
    for reply in read(spark, tables, "reply_log"):
        replied[lenient_json.decode(reply.value, ())[1:3]].append(reply.timestamp)
    valid = defaultdict(set)
    for r in read(spark, tables, "request_log"):
        _, request_id, model, _ = lenient_json.decode(r.value, ())
        if model in serving and request_id is not None and None not in lenient_json.decode(
                r.value, serving[model])[3].values():
            valid[model].add((r.timestamp, r.topic, r.partition, r.offset, request_id))
    expected = []
    for model, records in valid.items():
        spell = []
        for time, *_, request_id in [*sorted(records), (None, None)]:
            waits = [(t - time).total_seconds() for t in replied[request_id, model] if t >= time
                     ] if time else [0]
            if waits and min(waits) <= 600:
                if len(spell) >= 5:
                    expected.append((model, spell[0][0], spell[-1][0], len(spell),
                                     sum(not answered for _, answered in spell)))
                spell = []
            else:
                spell.append((time, bool(waits)))
    found = traffic.find_serving_outages(spark, tables).collect()
    assert expected and sorted(map(tuple, found)) == sorted(expected)
