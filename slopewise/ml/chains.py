"""Helpers to save fitted pipelines alongside a job's outputs and to describe their stages."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from slopewise.ml.preparation import NumericAssembler
from slopewise.ml.vectors import get_value_names
from slopewise.sources.reports import reserve_output_path

_INPUT_PARAMS = ("inputCols", "inputCol", "featuresCol")
_OUTPUT_PARAMS = ("outputCols", "outputCol", "predictionCol")


class StageInfo(NamedTuple):
    """A stage's name and its number of input and output values per row, excluding the label."""

    name: str
    n_inputs: int
    n_outputs: int


def save_pipeline(
    spark: SparkSession, output_dir: str, name: str, pipeline: PipelineModel
) -> PipelineModel:
    """Save a pipeline with all its stages and parameters to `output_dir/name`, and return the reloaded model."""
    path = reserve_output_path(spark, output_dir, name)
    pipeline.write().session(spark).overwrite().save(path)
    return PipelineModel.read().session(spark).load(path)


def describe_pipeline(pipeline: PipelineModel, df: DataFrame) -> list[StageInfo]:
    """Describe each stage in order as applied to `df`, skipping vector assemblers.

    A stage without a `stage_name` is reported under its class name.
    """
    stage_infos = []
    for stage in _flatten_stages(pipeline):
        n_inputs = _count_values(stage, _INPUT_PARAMS, df)
        df = stage.transform(df)
        if not isinstance(stage, (VectorAssembler, NumericAssembler)):
            name = getattr(stage, "stage_name", type(stage).__name__)
            stage_infos.append(
                StageInfo(name, n_inputs, _count_values(stage, _OUTPUT_PARAMS, df))
            )
    return stage_infos


def _flatten_stages(pipeline: PipelineModel) -> Iterator[Transformer]:
    for stage in pipeline.stages:
        yield from (
            _flatten_stages(stage) if isinstance(stage, PipelineModel) else [stage]
        )


def _count_values(stage: Transformer, params: tuple[str, ...], df: DataFrame) -> int:
    """Count the values per row in the columns named by the first of `params` that the stage defines."""
    columns = next(
        (
            stage.getOrDefault(name)
            for name in params
            if stage.hasParam(name) and stage.isDefined(name)
        ),
        [],
    )
    return sum(
        len(get_value_names(df, column))
        for column in ([columns] if isinstance(columns, str) else columns)
    )
