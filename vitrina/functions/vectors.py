"""Array<float> vector expressions: dot product, norm, normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrina.functions.text import _col

NORM_FLOOR = 1e-8


def dot(a, b) -> Column:
    """Dot product of two equally long numeric arrays, in double precision."""
    products = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def norm(a) -> Column:
    return F.sqrt(F.aggregate(_col(a), F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def normalise(a) -> Column:
    """Divide by max(Euclidean norm, 1e-8); an all-zero vector stays zero."""
    n = F.greatest(norm(a), F.lit(NORM_FLOOR))
    return F.transform(_col(a), lambda x: (x.cast("double") / n).cast("float"))


def average(a, b) -> Column:
    return F.zip_with(_col(a), _col(b), lambda x, y: (x.cast("double") + y.cast("double")) / 2)
