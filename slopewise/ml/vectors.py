"""Convert between ML vector columns and scalar columns, storing element names in the column metadata.

Packing and unpacking a vector costs more than most pipeline stages, so a vector packed here also stores its values
in the companion struct `_<column>_values`. Unpacking reads from that struct, which lets Spark prune the vector column
unless something else needs it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct

from slopewise.functions.columns import quoted

# Metadata key linking a packed vector to its struct. Holds the struct's name and an ID unique to the pair.
_SOURCE_COLUMNS_KEY = "packed_from"


def get_value_names(df: DataFrame, column: str) -> list[str]:
    """Return a column's element names. A vector's size is inferred from the first non-null row if not in its metadata."""
    field = df.schema[column]
    if not isinstance(field.dataType, VectorUDT):
        return [column]
    ml_attr = field.metadata.get("ml_attr", {})
    size = ml_attr.get("num_attrs") or sum(
        len(row[0]) for row in df.select(quoted(column)).dropna().take(1)
    )
    names = {
        attr["idx"]: attr.get("name")
        for attrs in ml_attr.get("attrs", {}).values()
        for attr in attrs
    }
    return [names.get(index) or f"{column}_{index}" for index in range(size)]


def naming(names: Sequence[str]) -> dict:
    """Build the Spark ML attribute metadata for a vector's size and element names."""
    attrs = [{"idx": index, "name": name} for index, name in enumerate(names)]
    return {"ml_attr": {"num_attrs": len(names), "attrs": {"numeric": attrs}}}


def unpack(df: DataFrame, column: str) -> tuple[DataFrame, tuple[str, ...]]:
    """Add a temporary column for each vector element, and return the DataFrame and the new column names."""
    value_cols = tuple(
        f"_value_{index}" for index in range(len(get_value_names(df, column)))
    )
    source = df.schema[column].metadata.get(_SOURCE_COLUMNS_KEY)
    if (
        source
        and source["column"] in df.columns
        and df.schema[source["column"]].metadata == {_SOURCE_COLUMNS_KEY: source}
    ):
        field_exprs = (
            f"{quoted(source['column'])}._{index} AS {name}"
            for index, name in enumerate(value_cols)
        )
        return df.selectExpr("*", *field_exprs), value_cols
    array_df = df.withColumn("_values", vector_to_array(col(quoted(column))))
    unpacked_df = array_df.selectExpr(
        "*", *(f"_values[{index}] AS {name}" for index, name in enumerate(value_cols))
    )
    return unpacked_df.drop("_values"), value_cols


def pack(
    df: DataFrame, column: str, values: Iterable[Column | str], names: Sequence[str]
) -> DataFrame:
    """Add a vector column with named elements. The values must be non-null doubles."""
    values, struct_name = [
        col(value) if isinstance(value, str) else value for value in values
    ], f"_{column}_values"
    source_metadata = {
        _SOURCE_COLUMNS_KEY: {"column": struct_name, "mark": uuid.uuid4().hex}
    }
    struct_col = struct(
        *(value.alias(f"_{index}") for index, value in enumerate(values))
    )
    new_cols = {
        struct_name: struct_col.alias(struct_name, metadata=source_metadata),
        column: array_to_vector(array(*values)).alias(
            column, metadata=naming(names) | source_metadata
        ),
    }
    return df.select(*({name: quoted(name) for name in df.columns} | new_cols).values())
