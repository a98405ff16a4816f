"""A Parquet-backed model registry shared by training and serving, with one row per model."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    col,
    desc,
    flatten,
    lit,
    size,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from slopewise.functions.columns import constant_array
from slopewise.model import Model
from slopewise.sources.files import RemotePath
from slopewise.sources.reports import reserve_output_path
from slopewise.sources.tables import conform_to_schema, local_table

logger = logging.getLogger(__name__)

REGISTRY_COLUMNS = (
    "model_id bigint, saved_at timestamp, n_train bigint, intercept double, "
    "terms array<struct<factors: array<string>, coefficient: double>>"
)

# Models are serialized with the tasks that apply them; a batch of this many cubic models is about 2 MB.
MODELS_PER_PASS = 200


def _to_model(row: Row) -> Model:
    return Model(
        row.intercept,
        {tuple(term.factors): term.coefficient for term in row.terms},
        row.n_train,
    )


def get_latest_models(registry_df: DataFrame, count: int) -> list[Model]:
    """Return the latest `count` models in descending id order."""
    rows = registry_df.orderBy(desc("model_id")).limit(count).collect()
    if len(rows) < count:
        raise LookupError(
            f"The registry holds {len(rows)} models, but {count} are needed."
        )
    return [_to_model(row) for row in rows]


def get_served_model(registry_df: DataFrame) -> Model:
    """Return the served model, which is the one with the highest id."""
    return get_latest_models(registry_df, 1)[0]


@dataclass(frozen=True)
class SavedModel:
    """A registry entry; `saved_at` is in microseconds since the Unix epoch."""

    model_id: int
    saved_at: int
    model: Model


def get_served_entry(registry_df: DataFrame) -> SavedModel:
    """Return the served model's registry entry, so results can be attributed to its id."""
    return next(iter_model_history(registry_df.orderBy(desc("model_id")).limit(1)))[0]


def iter_model_history(registry_df: DataFrame) -> Iterator[list[SavedModel]]:
    """Yield all models in chronological order, in batches small enough to apply in a single pass over the data."""
    history_df = registry_df.withColumn("saved_at", unix_micros("saved_at")).orderBy(
        "saved_at", "model_id"
    )
    head = history_df.take(MODELS_PER_PASS + 1)
    if not head:
        raise LookupError("The registry holds no model.")
    rows = iter(head) if len(head) <= MODELS_PER_PASS else history_df.toLocalIterator()
    while batch := list(islice(rows, MODELS_PER_PASS)):
        yield [SavedModel(row.model_id, row.saved_at, _to_model(row)) for row in batch]


def describe_models(
    registry_df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Return each model's type, degree, features and size, and flag the served model."""
    factors = col("terms.factors")
    degree = array_max(transform(factors, lambda names: size(names)))
    used_features = F.filter(
        constant_array(features), lambda name: array_contains(flatten(factors), name)
    )
    return registry_df.select(
        "model_id",
        when(degree == 1, "linear").otherwise("polynomial").alias("kind"),
        degree.alias("degree"),
        array_join(used_features, ",").alias("features"),
        lit(target).alias("target_name"),
        "n_train",
        size("terms").alias("n_terms"),
        (col("model_id") == registry_df.agg(F.max("model_id")).scalar()).alias(
            "is_served"
        ),
    )


def _get_max_model_id(registry_df: DataFrame) -> int | None:
    return registry_df.agg(F.max("model_id")).first()[0]


@dataclass(frozen=True)
class ModelStore:
    """Persists the served model, and optionally earlier versions, in the `model` registry table under `folder`."""

    spark: SparkSession
    folder: str

    def save(self, model: Model, history_df: DataFrame | None = None) -> None:
        """Save the model with the next id, retaining the models in `history_df` if provided.

        The existing registry is overwritten, but remains readable until the new file is complete.
        """
        reserve_output_path(self.spark, self.folder, "model")
        model_id = (
            (self.newest_id() if history_df is None else _get_max_model_id(history_df))
            or 0
        ) + 1
        terms = [
            {"factors": list(term), "coefficient": value}
            for term, value in model.coefficients.items()
        ]
        row = (
            model_id,
            datetime.now(timezone.utc),
            model.n_train,
            model.intercept,
            terms,
        )
        new_model_df = local_table(self.spark, [row], REGISTRY_COLUMNS)
        self.replace(
            new_model_df if history_df is None else history_df.unionByName(new_model_df)
        )
        logger.info(
            "Saved model %d, of degree %d, in %s", model_id, model.degree, self.folder
        )

    def replace(self, registry_df: DataFrame) -> None:
        """Overwrite the stored registry by staging a new file and committing it with a single rename."""
        table_path = reserve_output_path(self.spark, self.folder, "model")
        staging_path = f"{table_path}/_incoming"
        registry_df.coalesce(1).write.parquet(staging_path, mode="overwrite")
        (part_file,) = RemotePath(self.spark, staging_path).visible_names()
        RemotePath(self.spark, f"{staging_path}/{part_file}").move_onto(
            RemotePath(self.spark, f"{table_path}/model.parquet")
        )

    def is_empty(self) -> bool:
        return not RemotePath(self.spark, f"{self.folder}/model").visible_names()

    def registry(self) -> DataFrame:
        return conform_to_schema(
            self.spark.read.parquet(f"{self.folder}/model"),
            StructType.fromDDL(REGISTRY_COLUMNS),
        )

    def newest_id(self) -> int | None:
        return None if self.is_empty() else _get_max_model_id(self.registry())

    def load(self) -> Model:
        return get_served_model(self.registry())

    @contextmanager
    def release(
        self, train: Callable[[], Model], *, keep_earlier: bool = False
    ) -> Iterator[None]:
        """Train and save a model for the `with` block, or reuse the one saved by an interrupted release.

        The starting model id is written to a marker file first, so a changed id is enough to detect a completed save.
        """
        marker = RemotePath(self.spark, f"{self.folder}/_release_from")
        latest_id = str(self.newest_id())
        if marker.read_text() in (None, "", latest_id):
            marker.replace_text(latest_id)
            self.save(train(), self.registry() if keep_earlier else None)
        yield
        marker.replace_text("")

    def load_or_train(
        self, train: Callable[[], Model], *, save: bool = True
    ) -> tuple[Model, str]:
        """Return the stored model and 'loaded', or a new model and 'trained' if the store is empty.

        An unreadable stored model raises an error, because replacing it would silently change predictions.
        """
        if not self.is_empty():
            return self.load(), "loaded"
        logger.info("No model is stored in %s; training a fallback", self.folder)
        model = train()
        if save:
            self.save(model)
        return model, "trained"
