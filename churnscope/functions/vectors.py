"""Conversions between ML vectors and plain arrays of doubles."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame


def features_to_vector(df: DataFrame, column: str = "features") -> DataFrame:
    """Turn an array-of-doubles column into an ML vector column (JVM-side, no Python UDF)."""
    return df.withColumn(column, array_to_vector(column))


def vectors_to_arrays(df: DataFrame) -> DataFrame:
    """Turn every ML vector column, dense or sparse, into an array of doubles.

    Sparse vectors (many zero features) become full-length arrays too.
    """
    for field in df.schema.fields:
        if isinstance(field.dataType, VectorUDT):
            df = df.withColumn(field.name, vector_to_array(field.name))
    return df
