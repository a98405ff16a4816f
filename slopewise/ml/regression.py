"""Polynomial expansion, least squares and a mean baseline as Spark ML stages."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark import ml
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCol,
    HasInputCols,
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, when

from slopewise.functions.aggregates import is_constant
from slopewise.functions.columns import quoted
from slopewise.functions.numeric import is_finite
from slopewise.ml.params import HasDegree, Stage, param
from slopewise.ml.vectors import naming, unpack, get_value_names
from slopewise.model import Model, Term, monomials
from slopewise.operators.least_squares import Design, Factor, Score
from slopewise.operators.order_statistics import RowSets
from slopewise.operators.predict import predict
from slopewise.operators.summaries import Summarizer

# Metadata key under which an expanded vector records its degree and the column holding the original features.
_EXPANSION_METADATA_KEY = "expands"


def _expansion_order(n_features: int, degree: int) -> list[tuple[int, ...]]:
    """Return the monomials as tuples of feature indices, in the order used by Spark's `PolynomialExpansion`."""
    return sorted(monomials(range(n_features), degree), key=lambda term: term[::-1])


class MonomialExpander(Stage, ml.Transformer, HasInputCol, HasOutputCol, HasDegree):
    """Expands a vector into all monomials up to a given degree, with names such as `age*bmi*bmi`.

    The original features are kept in `<outputCol>_factors`. `LeastSquares` reads that column instead, so Spark prunes
    the expanded column (285 values for ten features at degree 3) unless something else uses it.
    """

    stage_name = "poly"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_col = self.getInputCol()
        output_col = self.getOutputCol()
        degree = self.getDegree()
        names = get_value_names(dataset, input_col)
        factors_col = f"{output_col}_factors"
        terms = [
            "*".join(names[index] for index in term)
            for term in _expansion_order(len(names), degree)
        ]
        expanded_df = PolynomialExpansion(
            degree=degree, inputCol=input_col, outputCol=output_col
        ).transform(dataset)
        annotated_df = expanded_df.withMetadata(
            output_col,
            naming(terms)
            | {_EXPANSION_METADATA_KEY: {"column": factors_col, "degree": degree}},
        )
        return annotated_df.withColumn(factors_col, col(quoted(input_col)))


@dataclass(frozen=True)
class _Inputs:
    """A DataFrame with scalar feature `columns`, and the monomial of those columns for each vector element."""

    frame: DataFrame
    columns: tuple[str, ...]
    degree: int

    @staticmethod
    def of(df: DataFrame, vector_col: str) -> _Inputs:
        expansion = df.schema[vector_col].metadata.get(_EXPANSION_METADATA_KEY, {})
        if expansion.get("column") in df.columns:
            return _Inputs(*unpack(df, expansion["column"]), expansion["degree"])
        return _Inputs(*unpack(df, vector_col), 1)

    @property
    def terms(self) -> list[Term]:
        term_indices = _expansion_order(len(self.columns), self.degree)
        return [tuple(self.columns[index] for index in term) for term in term_indices]


def _drop_incomplete_rows(block: np.ndarray) -> np.ndarray:
    finite_mask = np.isfinite(block).all(axis=0)
    return block if finite_mask.all() else block.compress(finite_mask, axis=1)


class _RegressionParams(Stage, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    stage_name = "regresion"


class LeastSquares(_RegressionParams, ml.Estimator):
    """Least squares with an intercept, fitted in one pass without shuffling rows. Incomplete rows are skipped.

    Unlike `LinearRegression`, it returns the minimum-norm solution when features are linearly dependent.
    """

    # Precomputed summaries of additional rows, merged into every fit.
    _counted: tuple[Factor, ...] = ()

    def started_on(self, dataset: DataFrame, row_sets: RowSets) -> list[LeastSquares]:
        """Return one copy per row set, preloaded with summaries of that set's rows in `dataset`. Uses a single pass."""
        inputs = _Inputs.of(dataset, self.getFeaturesCol())
        summaries = self._summarizer(inputs).collect(inputs.frame, expr(row_sets.piece))
        estimators = [self.copy() for _ in row_sets.members]
        for estimator, group_keys in zip(estimators, row_sets.members):
            estimator._counted += tuple(
                summaries[key] for key in group_keys if key in summaries
            )
        return estimators

    def _summarizer(self, inputs: _Inputs) -> Summarizer[Factor]:
        design = Design(inputs.columns, self.getLabelCol(), inputs.degree)
        return replace(
            design.summarizer,
            summarize=lambda block: design.factor(_drop_incomplete_rows(block)),
        )

    def _fit(self, dataset: DataFrame) -> LeastSquaresModel:
        inputs = _Inputs.of(dataset, self.getFeaturesCol())
        factor = Factor.merge(
            [*self._counted, self._summarizer(inputs).total(inputs.frame)]
        )
        solution = factor.fit()
        model = LeastSquaresModel(
            intercept=solution.intercept,
            coefficients=[solution.coefficients[term] for term in inputs.terms],
            terms=get_value_names(dataset, self.getFeaturesCol()),
            numRows=solution.n_train,
        )
        model.training_score = factor.score(solution)
        return self._copyValues(model)


class LeastSquaresModel(_RegressionParams, ml.Model):
    """Model fitted by `LeastSquares`. Predicts null for rows with a missing feature."""

    intercept = param(
        "intercept", "the prediction where all values are zero", TypeConverters.toFloat
    )
    coefficients = param(
        "coefficients", "one for each value of the features", TypeConverters.toListFloat
    )
    terms = param(
        "terms", "the names of the values of the features", TypeConverters.toListString
    )
    numRows = param("numRows", "how many rows were fitted", TypeConverters.toInt)

    # Score on the training data. Like Spark's own training summaries, it is not saved with the model.
    training_score: Score | None = None

    def as_model(self) -> Model:
        """Return a `Model` keyed by feature name. A `ModelStore` can serve it if no earlier stage alters the inputs."""
        return self._over(
            [tuple(name.split("*")) for name in self.getOrDefault(self.terms)]
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs = _Inputs.of(dataset, self.getFeaturesCol())
        return predict(
            inputs.frame, self._over(inputs.terms), self.getPredictionCol()
        ).drop(*inputs.columns)

    def _over(self, terms: list[Term]) -> Model:
        coefficients = dict(
            zip(terms, self.getOrDefault(self.coefficients), strict=True)
        )
        return Model(
            self.getOrDefault(self.intercept),
            coefficients,
            self.getOrDefault(self.numRows),
        )


class PolynomialRegression(
    Stage, ml.Estimator, HasInputCols, HasLabelCol, HasPredictionCol, HasDegree
):
    """Polynomial regression on scalar columns. Fitting returns a `PipelineModel` without mutating the estimator."""

    def getStages(self) -> list[ml.Transformer | ml.Estimator]:
        """Build new stages from the current parameters: an assembler, an expander if degree > 1, and the regressor.

        Intermediate columns are prefixed with this estimator's `uid` to avoid name collisions with other stages.
        """
        features_col = f"{self.uid}_features"
        terms_col = f"{self.uid}_terms"
        stages = [
            VectorAssembler(
                inputCols=self.getInputCols(),
                outputCol=features_col,
                handleInvalid="keep",
            )
        ]
        if self.getDegree() > 1:
            stages.append(
                MonomialExpander(
                    inputCol=features_col, outputCol=terms_col, degree=self.getDegree()
                )
            )
        return [
            *stages,
            self._copyValues(LeastSquares(featuresCol=stages[-1].getOutputCol())),
        ]

    def _fit(self, dataset: DataFrame) -> ml.PipelineModel:
        return ml.Pipeline(stages=self.getStages()).fit(dataset)


class _MeanRegressorParams(Stage, HasLabelCol, HasPredictionCol):
    stage_name = "mean"


class MeanRegressor(_MeanRegressorParams, ml.Estimator):
    """Baseline regressor that predicts the mean of the finite labels."""

    def _fit(self, dataset: DataFrame) -> MeanRegressorModel:
        label = quoted(self.getLabelCol())
        mean = when(is_constant(label), F.min(label)).otherwise(avg(label))
        (value,) = dataset.filter(is_finite(self.getLabelCol())).agg(mean).first()
        if value is None:
            raise ValueError("There are no labelled rows to take the mean of.")
        return self._copyValues(MeanRegressorModel(mean=float(value)))


class MeanRegressorModel(_MeanRegressorParams, ml.Model):
    mean = param("mean", "the prediction for every row", TypeConverters.toFloat)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getPredictionCol(), lit(self.getOrDefault(self.mean))
        )
