"""Column expressions for model predictions.

Models are evaluated in Horner form, which takes one multiplication per term. Small models use native
expressions. Large models use NumPy in an Arrow UDF, because their generated method would be too large
for the JVM to JIT-compile and would run five times slower than the UDF. Both paths perform the same
operations in the same order and return bit-identical results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, expr, get

from slopewise.functions.blocks import to_numpy_block, to_double_array
from slopewise.functions.columns import literal, quoted
from slopewise.model import Model, Term

MAX_NATIVE_TERMS = 100

# Horner form: a constant and a mapping from each feature to the nested polynomial it multiplies.
_Nested = tuple[float, dict[str, "_Nested"]]


def _to_horner_form(constant: float, coefficients: Mapping[Term, float]) -> _Nested:
    by_first_factor: dict[str, dict[Term, float]] = defaultdict(dict)
    for term, coefficient in sorted(coefficients.items()):
        by_first_factor[term[0]][term[1:]] = coefficient
    return float(constant), {
        name: _to_horner_form(subterms.pop((), 0.0), subterms)
        for name, subterms in by_first_factor.items()
    }


def _horner_to_sql(horner_form: _Nested) -> str:
    """Render a Horner form as SQL. Coalescing nulls to NaN avoids per-operation null checks and halves the generated code."""
    constant, children = horner_form
    products = (
        f"coalesce({quoted(name)}, double('NaN')) * ({_horner_to_sql(child)})"
        for name, child in children.items()
    )
    return " + ".join([literal(constant), *products])


def _evaluate_horner(
    horner_form: _Nested, values: Mapping[str, np.ndarray | float]
) -> np.ndarray | float:
    total, children = horner_form
    for name, child in children.items():
        total = total + values[name] * _evaluate_horner(child, values)
    return total


def _within_native_term_limit(models: Sequence[Model]) -> bool:
    return sum(len(model.coefficients) for model in models) <= MAX_NATIVE_TERMS


def _arrow_column(
    batch_fn: Callable[[dict[str, np.ndarray]], pa.Array],
    return_type: str,
    models: Sequence[Model],
    *extra_cols: str,
) -> Column:
    """Apply `batch_fn` to the models' features and `extra_cols` in an Arrow UDF, passing nulls as NaN."""
    col_names = [
        *sorted({name for model in models for name in model.features}),
        *extra_cols,
    ]

    @arrow_udf(return_type)
    def predict(batch: pa.Array) -> pa.Array:
        with np.errstate(invalid="ignore", over="ignore"):
            return batch_fn(dict(zip(col_names, to_numpy_block(batch, len(col_names)))))

    return predict(to_double_array(col_names))


def evaluate(
    model: Model, values: Mapping[str, np.ndarray | float]
) -> np.ndarray | float:
    """Evaluate the model on in-memory feature values."""
    return _evaluate_horner(
        _to_horner_form(model.intercept, model.coefficients), values
    )


def prediction_sql(model: Model) -> str:
    """Build SQL for the model's prediction, which is null if any feature it uses is null."""
    return f"nanvl({_horner_to_sql(_to_horner_form(model.intercept, model.coefficients))}, NULL)"


def predictions(models: Sequence[Model]) -> Column:
    """Return an array with one prediction per model. An element is null if any feature its model uses is null."""
    if _within_native_term_limit(models):
        return array(*(expr(prediction_sql(model)) for model in models))

    def predict_all(values: dict[str, np.ndarray]) -> pa.Array:
        result = np.column_stack(
            np.broadcast_arrays(*(evaluate(model, values) for model in models))
        )
        offsets = np.arange(0, result.size + 1, len(models), dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.array(result.ravel(), from_pandas=True)
        )

    return _arrow_column(predict_all, "array<double>", models)


def prediction(model: Model) -> Column:
    """Return the model's raw prediction, without rounding or clamping."""
    return predictions([model])[0]


def predict_with_selected_model(models: Sequence[Model], index_col: str) -> Column:
    """Score each row with the model at the index in `index_col`, returning null if there is no such model."""
    if _within_native_term_limit(models):
        return get(predictions(models), index_col)

    def predict_selected(values: dict[str, np.ndarray]) -> pa.Array:
        result = np.full(len(values[index_col]), np.nan)
        for index, model in enumerate(models):
            if (mask := values[index_col] == index).any():
                result[mask] = evaluate(
                    model, {name: column[mask] for name, column in values.items()}
                )
        return pa.array(result, from_pandas=True)

    return _arrow_column(predict_selected, "double", models, index_col)


def term_values(terms: Sequence[Term]) -> Column:
    """Return an array with the value of each monomial for the row."""
    return expr(
        "array(" + ", ".join(" * ".join(map(quoted, term)) for term in terms) + ")"
    )
