"""Table preparation: column checks, casts, cleaning, targets and splits.

Every operator is a lazy DataFrame -> DataFrame step (or a check on the schema),
so Catalyst collapses them into one projection and pushes the null filters into
the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitserve.functions.split import row_side
from fitserve.schema import SPLIT_SEED, TRAIN_PERCENT


def strip_names(df: DataFrame) -> DataFrame:
    """Trim whitespace around every column name."""
    return df.toDF(*[c.strip() for c in df.columns])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove non-feature columns that are present."""
    return df.drop(*[c for c in cols if c in df.columns])


def missing_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """Listed columns the table lacks; exact, case-sensitive names."""
    present = set(df.columns)
    return [c for c in cols if c not in present]


def require_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fail, naming every missing column, unless the table has all of ``cols``."""
    missing = missing_columns(df, cols)
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df


def select_features(df: DataFrame, label: str, features: Sequence[str] | None = None,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Keep ``keep`` columns, the features (all other columns if none are given), then the label."""
    if features is None:
        features = [c for c in df.columns if c != label and c not in keep]
    return df.select(*keep, *features, label)


def cast_double(df: DataFrame, cols: Sequence[str], lenient: bool = False) -> DataFrame:
    """Cast columns to double in place in one projection.

    By default an unparsable value fails the job (ANSI casts); ``lenient`` turns
    it into null instead.
    """
    cast = (lambda c: F.try_cast(F.col(c), "double")) if lenient else (
        lambda c: F.col(c).cast("double"))
    return df.withColumns({c: cast(c) for c in cols})


def is_complete(cols: Sequence[str]) -> Column:
    """True when no listed column is null or NaN (infinity counts as a value)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def is_finite(cols: Sequence[str]) -> Column:
    """True when every listed column is a finite number."""
    inf = float("inf")
    cond = F.lit(True)
    for c in cols:
        x = F.col(c)
        cond = cond & x.isNotNull() & ~F.isnan(x) & (x != F.lit(inf)) & (x != F.lit(-inf))
    return cond


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any listed column; repeated rows each stay."""
    return df.filter(is_complete(cols))


def clean(df: DataFrame, features: Sequence[str], target: str, keep: Sequence[str] = (),
          lenient: bool = False) -> DataFrame:
    """The training table: ``keep`` columns, features and target as double, complete rows only."""
    require_columns(df, [*keep, *features, target])
    cols = [*features, target]
    return drop_incomplete(cast_double(select_features(df, target, features, keep), cols, lenient), cols)


def log_target(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) ``ln(1 + x)``; null for x <= -1."""
    x = F.col(col).cast("double")
    return df.withColumn(out or col, F.when(x > F.lit(-1.0), F.log1p(x)))


def numbered_copies(df: DataFrame, out: str = "_copy", at_once: int = 4096) -> DataFrame:
    """Every row with its number among equal rows, from 0, whatever the partitions.

    Equal rows are counted where they lie and made again from their count, at most ``at_once``
    from one place, so a row that makes up much of the table is never gathered in one task.
    """
    last = F.col("_rows") - 1
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
    parts = counted.withColumn("_from", F.explode(
        F.sequence(F.lit(0).cast("long"), last, F.lit(at_once).cast("long"))))
    numbers = F.sequence("_from", F.least(last, F.col("_from") + at_once - 1))
    return (parts.repartition("_from", *df.columns)
            .select(*df.columns, F.explode(numbers).alias(out)))


def random_side(df: DataFrame, train_share: float = TRAIN_PERCENT / 100, seed: int = SPLIT_SEED,
                out: str = "side") -> DataFrame:
    """Draw 'train' or 'test' for every row of a table without a key, equal rows one by one.

    The same rows and seed give the same sides on any cluster. The column ``_copy``, which tells
    equal rows apart, is kept.
    """
    return numbered_copies(df).withColumn(
        out, row_side([*df.columns, "_copy"], train_share, seed))


def class_distribution(df: DataFrame, col: str, out: str = "rows") -> DataFrame:
    """Rows per class, classes sorted by name (binary order); empty classes absent."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(out)).orderBy(F.col(col).asc())


def preview(df: DataFrame, cols: Sequence[str], n: int = 10,
            order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows of ``cols``; in key order when ``order_by`` is given."""
    out = df.select(*cols)
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)
