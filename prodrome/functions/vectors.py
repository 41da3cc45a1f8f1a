"""Build and read Spark ML vectors without densifying them."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from prodrome.functions.numeric import finite_sum, scaled_product

_SPARSE_VECTOR_TYPE = 0
_VECTOR_WRAPPER_SCHEMA = StructType([StructField("vector", VectorUDT())])


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a sparse vector from ascending indices and their values.

    Spark has a built-in constructor only for dense vectors, but its JSON reader accepts the
    underlying struct of a sparse vector, and doubles round-trip through JSON exactly.
    """
    vector_struct = F.struct(
        F.lit(_SPARSE_VECTOR_TYPE).alias("type"),
        size.alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return F.from_json(
        F.to_json(F.struct(vector_struct.alias("vector"))), _VECTOR_WRAPPER_SCHEMA
    )["vector"]


def vector_size(vector: Column | str) -> Column:
    """Return the dimension of a sparse or dense vector."""
    vector_struct = F.unwrap_udt(vector)
    return F.coalesce(vector_struct["size"], F.size(vector_struct["values"]))


def vector_entries(vector: Column | str) -> tuple[Column, Column]:
    """Return the indices and values of the active entries of a sparse or dense vector."""
    vector_struct = F.unwrap_udt(vector)
    values = vector_struct["values"]
    return (
        F.coalesce(vector_struct["indices"], F.sequence(F.lit(0), F.size(values) - 1)),
        values,
    )


def dot(indices: Column, values: Column, weights: Column) -> Column:
    """Compute the dot product of sparse entries and a dense weight array. The result is never NaN or infinite."""
    terms = F.zip_with(indices, values, lambda index, value: weights[index] * value)
    scaled_terms = F.zip_with(
        indices, values, lambda index, value: scaled_product(weights[index], value)
    )
    scaled_sum = F.aggregate(scaled_terms, F.lit(0.0), lambda acc, term: acc + term)
    return F.aggregate(
        terms,
        F.lit(0.0),
        lambda acc, term: acc + term,
        lambda acc: finite_sum(acc, scaled_sum),
    )


def fingerprint(vector: Column | str) -> Column:
    """Hash a vector's non-zero entries, so equal vectors match whether their zeros are explicit or implicit."""
    indices, values = vector_entries(vector)
    nonzero_entries = F.filter(
        F.arrays_zip(indices.alias("i"), values.alias("v")),
        lambda entry: entry["v"] != 0,
    )
    return F.sha2(F.to_json(nonzero_entries), 256)
