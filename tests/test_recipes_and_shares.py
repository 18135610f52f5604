import numpy as np
import pytest

from fitserve.plans import news, recipes, sql_text
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lean_mixes_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(recipes.find_lean_mixes(spark, tables), duck(tables), sql_text("lean_mixes"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_news_shares_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(news.news_shares_by_channel_and_weekday(spark, tables), duck(tables),
                     sql_text("news_shares_by_channel_and_weekday"))


def test_unbeaten_points_equal_comparing_all_pairs(monkeypatch):
    monkeypatch.setattr(recipes, "_AT_ONCE", 7)
    points = np.random.default_rng(1).integers(0, 9, (300, 3)).astype(float)
    distinct = np.unique(points, axis=0)
    expected = [p for p in distinct if not any((o <= p).all() and (o < p).any() for o in distinct)]
    assert recipes.unbeaten(points).tolist() == np.array(expected).tolist()
    assert recipes.unbeaten(points[:0]).shape == (0, 3)


def test_no_tests(spark, sf001):
    empty = spark.read.parquet(f"{sf001}/mix_tests.parquet").limit(0)
    assert recipes.lean_mixes(empty).count() == 0
