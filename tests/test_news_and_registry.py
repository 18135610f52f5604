import pytest
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array

from fitserve.plans import ingest, news, requests, sql_text
from tests.compare import assert_same_rows, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", [
    (news.news_feature_stddevs, "news_feature_stddevs"),
    (news.scale_news_features, "news_scaled_features"),
    (requests.request_fields_by_model, "registry_request_fields"),
    (requests.check_training_columns, "registry_training_columns"),
], ids=["stddevs", "scaled", "request_fields", "training_columns"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables), duck(tables), sql_text(sql))


@pytest.mark.parametrize("folder", FOLDERS)
def test_prepared_news_matches_sql(spark, data_root, folder, scratch_dir):
    tables = f"{data_root}/{folder}"
    out = ingest.prepare_news_training_table(spark, tables, f"{scratch_dir}/news")
    assert out.columns[0] == "timedelta" and out.columns[-1] == "shares" and len(out.columns) == 60
    assert_same_rows(out, duck(tables), sql_text("news_training_table"))


def test_stddev_edge_cases(spark):
    # Made-up columns: a varying one and a constant one; then a single row.
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, 5.0)], "a double, b double")
    rows = {r.feature: r for r in news.feature_stddevs(df, ["a", "b"]).collect()}
    assert rows["a"].stddev == pytest.approx(1.2909944487358056) and rows["b"].factor == 0.0
    one = {r.feature: r for r in news.feature_stddevs(df.limit(1), ["a", "b"]).collect()}
    assert one["a"].stddev == 0.0 and one["a"].factor == 0.0
    scaled = (StandardScaler(inputCol="v", outputCol="s", withMean=False, withStd=True)
              .fit(VectorAssembler(inputCols=["a", "b"], outputCol="v").transform(df)))
    got = [list(r.s) for r in scaled.transform(VectorAssembler(inputCols=["a", "b"], outputCol="v")
                                                .transform(df)).select(vector_to_array("s").alias("s")).collect()]
    assert [round(x[0], 6) for x in got] == [0.774597, 1.549193, 2.32379, 3.098387]
    assert all(x[1] == 0.0 for x in got)
