"""Base classes and helpers for the package's Spark ML stages."""

import warnings
from abc import abstractmethod
from collections.abc import Callable
from typing import Any, ClassVar, NamedTuple

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def declare_param(name: str, doc: str, type_converter: Callable[[Any], Any]) -> Param:
    """Declare a class-level ``Param``, which Spark ML binds to each instance."""
    return Param(Params._dummy(), name, doc, type_converter)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for pipeline stages that take their params as keyword arguments and support save and load."""

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(**self.defaults)
        self.setParams(**params)

    def setParams(self, **params: Any):
        return self._set(**params)

    def __getattr__(self, name: str) -> Callable[[Any], "Stage"]:
        """Provide a standard Spark ML setter, such as ``setNumTrees``, for every param."""
        param_name = name[3:4].lower() + name[4:]
        if name.startswith("set") and isinstance(
            getattr(type(self), param_name, None), Param
        ):
            return lambda value: self.setParams(**{param_name: value})
        raise AttributeError(f"{type(self).__name__} has no attribute {name!r}")


class ClassifierColumns(
    HasFeaturesCol,
    HasLabelCol,
    HasRawPredictionCol,
    HasProbabilityCol,
    HasPredictionCol,
):
    """Mixin for the standard Spark ML classifier column params. An output column set to ``''`` is omitted."""


class Outputs(NamedTuple):
    raw: tuple[Column, Column]
    probability: Column
    prediction: Column


class BinaryModel(Stage, Model, ClassifierColumns):
    """Base class for binary classification models that score with column expressions."""

    @abstractmethod
    def _evidence(self, features: Column) -> Column:
        """Return the ensemble's intermediate output, such as margins or a vote count. Computed once per row."""

    @abstractmethod
    def _outputs(self, ensemble_output: Column) -> Outputs:
        """Return the raw scores of both classes, the probability of class 1, and the 0/1 prediction."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        raw_scores, probability, prediction = self._outputs(F.col(self.uid))
        output_cols = {
            self.getRawPredictionCol(): array_to_vector(F.array(*raw_scores)),
            self.getProbabilityCol(): array_to_vector(
                F.array(1.0 - probability, probability)
            ),
            self.getPredictionCol(): prediction.cast("double"),
        }
        output_cols.pop("", None)
        if not output_cols:
            warnings.warn(
                "Nothing was scored, since every output column is switched off.",
                stacklevel=3,
            )
            return dataset
        ensemble_output = self._evidence(F.col(self.getFeaturesCol()))
        return (
            dataset.withColumn(self.uid, ensemble_output)
            .withColumns(output_cols)
            .drop(self.uid)
        )
