"""Strength classes: map a compressive strength to its named band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# EN 206 strength classes by inclusive lower edge in MPa, lowest first.
STRENGTH_BANDS = (
    (12.0, "C12/15"),
    (16.0, "C16/20"),
    (20.0, "C20/25"),
    (25.0, "C25/30"),
    (30.0, "C30/37"),
    (35.0, "C35/45"),
    (40.0, "C40/50"),
    (45.0, "C45/55"),
    (50.0, "C50/60"),
    (55.0, "C55/67"),
    (60.0, "C60/75"),
    (70.0, "C70/85"),
    (80.0, "C80/95"),
    (90.0, "C90/105"),
    (100.0, "C100/115_plus"),
)
# Class of a strength below the lowest edge.
BELOW_LOWEST_BAND = "below_C12/15"


def band_names(bands=STRENGTH_BANDS, below=BELOW_LOWEST_BAND) -> list[str]:
    """All class names, the below-lowest class first."""
    return [below] + [name for _, name in bands]


def band(value: Column | str, bands=STRENGTH_BANDS, below=BELOW_LOWEST_BAND) -> Column:
    """Name of the left-closed band holding ``value``.

    One CASE expression, so it stays inside whole-stage code generation.
    Null and NaN have no band and give null; infinities fall in the outer bands.
    """
    c = F.col(value) if isinstance(value, str) else value
    ordered = sorted(bands, key=lambda edge_name: edge_name[0], reverse=True)
    expr = F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string"))
    for edge, name in ordered:
        expr = expr.when(c >= F.lit(float(edge)), F.lit(name))
    return expr.otherwise(F.lit(below))

