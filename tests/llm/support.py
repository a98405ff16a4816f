"""Synthetic text and small DataFrames for the corpus tests."""

import random
import string

from slopewise.sources.tables import local_table

DOCUMENTS_SCHEMA = "doc_id long, text string"


def frame(spark, rows, schema=DOCUMENTS_SCHEMA):
    return local_table(spark, rows, schema).coalesce(3)


def with_conflicting_columns(df, *names):
    """Add string columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'own {name}' AS `{name}`" for name in names))


def words(seed, count):
    """Generate random words that share no n-grams with those from other seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def random_text(seed, count):
    return " ".join(words(seed, count))


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)
