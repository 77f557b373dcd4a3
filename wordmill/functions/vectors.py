"""Array and sparse-vector arithmetic as Spark SQL expressions (JVM side)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, even where ``use`` reads it for every array element."""
    return F.transform(F.array(value), use)[0]


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two equally wide numeric arrays, in double."""
    return F.aggregate(F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, x: acc + x)


def norm(a: str | Column) -> Column:
    """Euclidean length of a numeric array, in double."""
    return F.sqrt(F.aggregate(_c(a), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def cosine(dot_ab: Column, norm_a: Column, norm_b: Column) -> Column:
    """dot / (|a| |b|), and 0.0 when either norm is zero."""
    return F.when((norm_a == 0) | (norm_b == 0), F.lit(0.0)).otherwise(dot_ab / (norm_a * norm_b))


def scale_to_unit(a: str | Column, norm_a: Column) -> Column:
    """Divide every element by the norm; an all-zero vector stays all zeros."""
    return once(norm_a, lambda n: F.when(n == 0, F.transform(_c(a), lambda x: x.cast("double") * 0.0)).otherwise(
        F.transform(_c(a), lambda x: x.cast("double") / n)))


def sparse_indices(vec: str | Column) -> Column:
    return F.unwrap_udt(_c(vec)).getField("indices")


def sparse_values(vec: str | Column) -> Column:
    return F.unwrap_udt(_c(vec)).getField("values")
