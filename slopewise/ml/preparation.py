"""Feature preprocessing stages. In a pipeline, they are fitted on the training rows only."""

from __future__ import annotations

import sys

from pyspark import ml
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasLabelCol, HasOutputCol
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slopewise.functions.columns import quoted
from slopewise.functions.numeric import clamped
from slopewise.ml.params import Stage, param
from slopewise.ml.vectors import pack, unpack, get_value_names
from slopewise.operators.correlation import TOP_N_STRONGEST, Correlations
from slopewise.operators.order_statistics import ALL_ROWS, RowSets, column_quantiles
from slopewise.operators.profile import IQR_MULTIPLIER


class NumericAssembler(Stage, ml.Transformer, HasInputCols, HasOutputCol):
    """Assembles numeric columns into a vector like `VectorAssembler`, converting nulls to NaN.

    This library's stages can read the features without materializing the vector.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = self.getInputCols()
        values = (
            expr(f"coalesce(double({quoted(name)}), double('NaN'))") for name in names
        )
        return pack(dataset, self.getOutputCol(), values, names)


class _SelectorParams(Stage, HasInputCol, HasOutputCol):
    stage_name = "select"


class CorrelationSelector(_SelectorParams, ml.Estimator, HasLabelCol):
    """Selects the top features by absolute label correlation. Undefined ones rank last; ties keep input order."""

    numFeatures = param("numFeatures", "how many values to keep", TypeConverters.toInt)

    def __init__(self, **params: object) -> None:
        super().__init__(**params)
        self._setDefault(numFeatures=TOP_N_STRONGEST)

    def _fit(self, dataset: DataFrame) -> CorrelationSelectorModel:
        features_df, columns = unpack(dataset, self.getInputCol())
        strongest = Correlations.of(
            features_df, columns, self.getLabelCol(), target_only=True
        ).strongest()
        ranked = list(dict.fromkeys([*(pair.col_a for pair in strongest), *columns]))
        indices = sorted(
            map(columns.index, ranked[: self.getOrDefault(self.numFeatures)])
        )
        return self._copyValues(CorrelationSelectorModel(indices=indices))


class CorrelationSelectorModel(_SelectorParams, ml.Model):
    indices = param(
        "indices", "the places of the values that are kept", TypeConverters.toListInt
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_df, columns = unpack(dataset, self.getInputCol())
        names = get_value_names(dataset, self.getInputCol())
        indices = self.getOrDefault(self.indices)
        assembled_df = pack(
            features_df,
            self.getOutputCol(),
            (columns[i] for i in indices),
            [names[i] for i in indices],
        )
        return assembled_df.drop(*columns)


class _ClipperParams(Stage, HasInputCol, HasOutputCol):
    stage_name = "clip"


class IQRClipper(_ClipperParams, ml.Estimator):
    """Clips each feature to IQR bounds from exact quartiles, so that outliers cannot dominate high-degree terms."""

    reach = param(
        "reach",
        "how many interquartile ranges a fence lies beyond its quartile",
        TypeConverters.toFloat,
    )

    def __init__(self, **params: object) -> None:
        super().__init__(**params)
        self._setDefault(reach=IQR_MULTIPLIER)

    def fit_sets(self, dataset: DataFrame, row_sets: RowSets) -> list[IQRClipperModel]:
        """Fit one model per row set, using only that set's rows. All sets share the same passes over the data."""
        features_df, columns = unpack(dataset, self.getInputCol())
        quartiles = column_quantiles(features_df, columns, [0.25, 0.75], row_sets)
        n_features = len(columns)
        return [
            self._model(quartiles[i * n_features : (i + 1) * n_features])
            for i in range(len(row_sets.members))
        ]

    def _fit(self, dataset: DataFrame) -> IQRClipperModel:
        return self.fit_sets(dataset, ALL_ROWS)[0]

    def _model(self, column_quartiles: list[list[float]]) -> IQRClipperModel:
        lows = [-sys.float_info.max] * len(column_quartiles)
        highs = [sys.float_info.max] * len(column_quartiles)
        for index, quartiles in enumerate(column_quartiles):
            if quartiles:
                margin = self.getOrDefault(self.reach) * (quartiles[1] - quartiles[0])
                lows[index], highs[index] = quartiles[0] - margin, quartiles[1] + margin
        return self._copyValues(IQRClipperModel(lows=lows, highs=highs))


class IQRClipperModel(_ClipperParams, ml.Model):
    """Clips features to the fitted bounds, leaving missing values unchanged."""

    lows = param("lows", "the lower fence of each value", TypeConverters.toListFloat)
    highs = param("highs", "the upper fence of each value", TypeConverters.toListFloat)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_df, columns = unpack(dataset, self.getInputCol())
        column_bounds = zip(
            columns,
            self.getOrDefault(self.lows),
            self.getOrDefault(self.highs),
            strict=True,
        )
        clipped = (
            expr(f"if(abs({name}) < double('inf'), {clamped(name, *bounds)}, {name})")
            for name, *bounds in column_bounds
        )
        return pack(
            features_df,
            self.getOutputCol(),
            clipped,
            get_value_names(dataset, self.getInputCol()),
        ).drop(*columns)
