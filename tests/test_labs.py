import pytest

from fitserve.plans import sql_text
from fitserve.plans.labs import lab_strength_drift, replicate_specimen_agreement
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lab_drift_matches_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(lab_strength_drift(spark, tables), duck(tables), sql_text("lab_strength_drift"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replicates_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(replicate_specimen_agreement(spark, tables), duck(tables),
                     sql_text("replicate_strength_differences"))
