"""CSV files with a header, read as the training jobs' raw input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fitserve.operators.prepare import strip_names


def read_csv(spark: SparkSession, path: str, trim: bool = False,
             schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header.

    Types are inferred (one extra pass over the files) unless ``schema`` is given,
    which is the faster choice for large inputs. ``trim`` ignores whitespace around
    fields and header names, for exports padded as ``a, b, c``.
    """
    reader = spark.read.option("header", "true")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    if trim:
        reader = (reader.option("ignoreLeadingWhiteSpace", "true")
                  .option("ignoreTrailingWhiteSpace", "true"))
    df = reader.csv(path)
    return strip_names(df) if trim else df


def write_csv(df: DataFrame, path: str, padded: bool = False) -> None:
    """Write a table as CSV files with a header into a new folder.

    ``padded`` puts a space after every comma, header included, as some exports do.
    """
    from pyspark.sql import functions as F

    out = df
    if padded:
        first, *rest = df.columns
        out = df.select(F.col(first).cast("string").alias(first),
                        *[F.concat(F.lit(" "), F.col(c).cast("string")).alias(f" {c}") for c in rest])
    (out.write.mode("errorifexists").option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
