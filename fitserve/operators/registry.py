"""The model registry: which models exist, what they need and where they live.

The registry is a configuration table (one row per model). Jobs read the rows they
serve once on the driver, where each needs a loaded pipeline anyway, and turn them
into per-model filters and scoring branches; request data never goes through the driver.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERVING = "serving"
STAGING = "staging"
RETIRED = "retired"

# Admission outcomes of a request record, in the order they are checked.
UNPARSED = "unparsed"
UNSERVED = "unserved"
NO_ID = "no_id"
MISSING_FEATURE = "missing_feature"
ANSWERED = "answered"


@dataclass(frozen=True)
class RegisteredModel:
    name: str
    task: str
    algorithm: str
    target: str
    features: tuple[str, ...]
    status: str
    model_path: str | None

    def location(self, model_root: str | None) -> str:
        """Where the fitted pipeline lives; relative paths resolve under ``model_root``."""
        if self.model_path is None:
            raise ValueError(f"model {self.name!r} has no stored pipeline")
        if model_root is None or os.path.isabs(self.model_path) or "://" in self.model_path:
            return self.model_path
        return os.path.join(model_root, self.model_path)


def registered_models(registry: DataFrame,
                      statuses: Sequence[str] | None = (SERVING,)) -> list[RegisteredModel]:
    """Registry rows with one of ``statuses`` (all rows when None), in name order."""
    rows = registry if statuses is None else registry.filter(F.col("status").isin(list(statuses)))
    return [RegisteredModel(r.model_name, r.task, r.algorithm, r.target,
                            tuple(r.features or ()), r.status, r.model_path)
            for r in rows.orderBy("model_name").collect()]


def all_features(models: Sequence[RegisteredModel]) -> list[str]:
    """Union of the models' features, first appearance first."""
    seen: dict[str, None] = {}
    for m in models:
        for f in m.features:
            seen.setdefault(f, None)
    return list(seen)


def _missing_any(features: Sequence[str]) -> Column:
    cond = F.lit(False)
    for f in features:
        cond = cond | F.col(f).isNull()
    return cond


def outcome(models: Sequence[RegisteredModel]) -> Column:
    """First matching outcome of a decoded request against the serving ``models``:
    unparsed, unserved, no_id, missing_feature, else answered."""
    names = [m.name for m in models]
    missing = F.lit(False)
    if models:
        missing = F.when(F.col("model") == F.lit(models[0].name), _missing_any(models[0].features))
        for m in models[1:]:
            missing = missing.when(F.col("model") == F.lit(m.name), _missing_any(m.features))
        missing = missing.otherwise(F.lit(False))
    served = F.col("model").isin(names) if names else F.lit(False)
    return (F.when(~F.col("parsed"), F.lit(UNPARSED))
            .when(F.col("model").isNull() | ~served, F.lit(UNSERVED))
            .when(F.col("request_id").isNull(), F.lit(NO_ID))
            .when(missing, F.lit(MISSING_FEATURE))
            .otherwise(F.lit(ANSWERED)))


def request_fields(registry: DataFrame, statuses: Sequence[str] = (SERVING, STAGING)) -> DataFrame:
    """The serving schema: model_name, position, field, field_type per required payload field."""
    return (registry.filter(F.col("status").isin(list(statuses)))
            .select("model_name", F.posexplode("features").alias("position", "field"))
            .select("model_name", F.col("position").cast("int"), "field",
                    F.lit("double").alias("field_type")))


def training_column_check(registry: DataFrame, target_table: dict[str, str],
                          table_columns: dict[str, Sequence[str]],
                          derived_targets: dict[str, str] | None = None) -> DataFrame:
    """Per registry row, one row per listed feature and one for the target:
    model_name, column, present.

    ``target_table`` names the training table of each target, ``table_columns``
    lists each table's exact (case-sensitive, untrimmed) column names, and
    ``derived_targets`` maps a derived target to the column it is computed from,
    which is the one checked. Rows whose target has no known table check against
    no columns, so they come out absent.
    """
    derived_targets = derived_targets or {}
    checked_target = F.col("target")
    for derived, base in derived_targets.items():
        checked_target = F.when(F.col("target") == F.lit(derived), F.lit(base)).otherwise(checked_target)
    wanted = registry.select(
        "model_name", "target",
        F.explode(F.concat(F.col("features"), F.array(checked_target))).alias("column"))
    present = F.lit(False)
    for target, table in target_table.items():
        cols = list(table_columns.get(table, ()))
        col_array = F.array(*[F.lit(c) for c in cols]) if cols else F.array().cast("array<string>")
        present = F.when(F.col("target") == F.lit(target),
                         F.array_contains(col_array, F.col("column"))).otherwise(present)
    return wanted.select("model_name", "column", present.alias("present"))
