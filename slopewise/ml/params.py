"""Shared support for ML stages: keyword parameters and their JSON persistence, including fitted values."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


def param(name: str, doc: str, type_converter: Callable[[Any], Any]) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for pipeline stages that store all their state in parameters."""

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._set(**params)

    def setParams(self, **params: Any) -> Stage:
        return self._set(**params)


class HasDegree(Params):
    degree = param(
        "degree", "the most factors that a monomial has", TypeConverters.toInt
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(degree=2)

    def getDegree(self) -> int:
        degree = self.getOrDefault(self.degree)
        if degree < 1:
            raise ValueError(f"A degree is at least 1, not {degree}.")
        return degree
