"""The fitted model: an intercept and one coefficient per monomial of named features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

# A monomial repeats a feature name once per power: ("bmi", "bmi", "s5") is bmi² * s5.
Term = tuple[str, ...]

INTERCEPT = "intercept"


def monomials(features: Sequence[str], degree: int) -> tuple[Term, ...]:
    """Return all monomials of degree 1 to `degree`, ordered by degree and then by feature position."""
    return tuple(
        term
        for size in range(1, degree + 1)
        for term in combinations_with_replacement(features, size)
    )


@dataclass(frozen=True)
class Model:
    """A polynomial regression model. Features are resolved by name, so column order does not matter."""

    intercept: float
    coefficients: Mapping[Term, float]
    n_train: int = 0

    @property
    def degree(self) -> int:
        return max(map(len, self.coefficients), default=0)

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(name for term in self.coefficients for name in term))

    def share_of(self, feature: str) -> Model:
        """Return a model of the feature's contribution: its Shapley value against an all-zero baseline.

        Each term is split equally among its distinct features, so contributions and intercept sum to the prediction.
        """
        terms = self.coefficients.items()
        return Model(
            0.0,
            {term: coef / len(set(term)) for term, coef in terms if feature in term},
        )

    def named_coefficients(self) -> list[tuple[str, float]]:
        """Return the intercept followed by every coefficient, with names such as `age*bmi*bmi`."""
        return [
            (INTERCEPT, self.intercept),
            *(("*".join(term), coef) for term, coef in self.coefficients.items()),
        ]
