"""Starting points for new mixes, from those that were tested."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitserve.operators.prepare import is_finite
from fitserve.schema import MIX_FEATURES, MIX_KEY, MIX_TARGET
from fitserve.sources.tables import MIX_TESTS, read_table

_GOALS = ("Cement", "Age", MIX_TARGET)
_AT_ONCE = 1024


def unbeaten(points: np.ndarray) -> np.ndarray:
    """The distinct points that no other is at least as low as in every column."""
    # In this order only an earlier point can beat a later one.
    points = np.unique(points, axis=0)
    kept = points[:0]
    for start in range(0, len(points), _AT_ONCE):
        part = points[start:start + _AT_ONCE]
        for others in (kept, part):
            no_higher = np.ones((len(part), len(others)), dtype=bool)
            equal = no_higher.copy()
            for column in range(points.shape[1]):
                no_higher &= others[:, column] <= part[:, column, None]
                equal &= others[:, column] == part[:, column, None]
            part = part[~(no_higher & ~equal).any(axis=1)]
        kept = np.concatenate([kept, part])
    return kept


def _unbeaten_in_each_task(values: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.empty((0, len(_GOALS)))
        for batch in batches:
            best = unbeaten(np.concatenate([best, np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns])]))
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best.T], list(_GOALS))

    return values.mapInArrow(run, ", ".join(f"{name} double" for name in _GOALS))


def lean_mixes(tests: DataFrame) -> DataFrame:
    """The tested mixes that no other beats in cement, age and strength together: none has as
    little cement, as early, with as much strength.

    Rows with one id are one specimen; those with a missing, infinite or negative measure do not
    count. Specimens equal in all three values all stay. Each task passes on only the values that
    none of its own beats, so what meets in the last one is a small selection.
    """
    measures = [*MIX_FEATURES, MIX_TARGET]
    counted = is_finite(measures)
    for name in measures:
        counted = counted & (F.col(name) >= 0)
    specimens = tests.select(MIX_KEY, *measures).where(counted).dropDuplicates([MIX_KEY])
    # Most strength counts as least of its negative.
    values = specimens.select("Cement", F.col("Age").cast("double").alias("Age"),
                              (-F.col(MIX_TARGET)).alias(MIX_TARGET))
    best = _unbeaten_in_each_task(_unbeaten_in_each_task(values).coalesce(1)).select(
        F.col("Cement").alias("_cement"), F.col("Age").alias("_age"),
        (-F.col(MIX_TARGET)).alias("_strength"))
    same = ((F.col("Cement") == F.col("_cement")) & (F.col("Age") == F.col("_age"))
            & (F.col(MIX_TARGET) == F.col("_strength")))
    return specimens.join(best, same, "left_semi")


def find_lean_mixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`lean_mixes` of the whole ``mix_tests`` table."""
    return lean_mixes(read_table(spark, tables_dir, MIX_TESTS))
