"""Least squares from mergeable triangular factors (tall-skinny QR; Demmel et al., 2012).

For rows `A = [1, terms..., target]`, the triangular `R` of `A = QR` is a fixed-size matrix with the
same inner products as `A`. Each task factorises its own rows, and partial factors are merged by
stacking and factorising them again. A single pass over a table therefore yields every lower-degree,
penalised or cross-validated fit, and the squared error of any model.

MLlib's solvers are not used because polynomial terms of a binary feature are linearly dependent.
MLlib then falls back to an iterative method that stops far from the minimum-norm solution.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np

from slopewise.model import Model, Term, monomials
from slopewise.operators.summaries import Summarizer, iter_slices

# Singular values below this fraction of the largest are treated as zero.
RANK_CUTOFF = 1e-12

# Centring a column introduces rounding error of up to this fraction of its mean.
_CENTRING_NOISE = 1e-14

# Values up to this magnitude can be squared and summed over any number of rows without overflow. QR needs no squaring.
_MAX_SAFE_TO_SQUARE = 1e140

# Blocks whose row-to-column ratio exceeds this are reduced via their Gram matrix.
_TALL_RATIO = 6

# Gram matrix eigenvalues below this fraction of the largest have lost too much precision to be used.
_SMALL_EIGENVALUE_THRESHOLD = 1e-5

# With fewer terms than this, one full matrix product is faster than many smaller ones that skip duplicate entries.
_MANY_TERMS_THRESHOLD = 200


@dataclass(frozen=True)
class Score:
    """Evaluation metrics over `n` rows. `r2` is None for fewer than two rows, and 1 or 0 for a constant target."""

    n: int
    sse: float
    r2: float | None

    @property
    def rmse(self) -> float | None:
        return math.sqrt(self.sse / self.n) if self.n else None


@dataclass(frozen=True, eq=False)
class Factor:
    """A QR summary of `n` rows. `r` has one column each for the intercept, every term and the target.

    Only the first row of `r` involves the intercept, so the remaining rows describe the centred columns.
    `ranges` holds the minimum and maximum of each feature and of the target.
    """

    terms: tuple[Term, ...]
    target: str
    n: int
    r: np.ndarray
    ranges: dict[str, tuple[float, float]]

    @staticmethod
    def merge(factors: Sequence[Factor]) -> Factor:
        if len(factors) == 1:
            return factors[0]
        ranges = {
            name: (
                min(factor.ranges[name][0] for factor in factors),
                max(factor.ranges[name][1] for factor in factors),
            )
            for name in factors[0].ranges
        }
        r = np.linalg.qr(np.vstack([factor.r for factor in factors]), mode="r")
        return replace(
            factors[0], n=sum(factor.n for factor in factors), r=r, ranges=ranges
        )

    def pack(self) -> tuple:
        """Serialise the factor to a tuple, storing only the upper triangle of `r`."""
        upper = self.r[_upper_triangle_mask(self.r.shape)]
        return self.terms, self.target, self.n, self.r.shape, upper, self.ranges

    @staticmethod
    def unpack(packed: tuple) -> Factor:
        terms, target, n, shape, upper, ranges = packed
        r = np.zeros(shape)
        r[_upper_triangle_mask(shape)] = upper
        return Factor(terms, target, n, r, ranges)

    def __reduce__(self) -> tuple:
        return Factor.unpack, (self.pack(),)

    def is_constant(self, name: str) -> bool:
        low, high = self.ranges[name]
        return low >= high

    def mean(self, feature: str) -> float:
        return float(self.r[0, self._columns([(feature,)])[0]] / self.r[0, 0])

    def fit(
        self, terms: Sequence[Term] | None = None, *, unit_free: bool = False
    ) -> Model:
        """Return the minimum-norm least-squares fit on `terms` (default: all).

        With `unit_free`, every term is first scaled to the same norm, so that none is treated as zero
        because of its units. Use it when the features are not on a common scale.
        """
        return self.fit_ridge([0.0], terms, unit_free=unit_free)[0]

    def fit_ridge(
        self,
        penalties: Sequence[float],
        terms: Sequence[Term] | None = None,
        *,
        unit_free: bool = False,
    ) -> list[Model]:
        """Fit one ridge model per penalty, minimising mean squared error + penalty * squared coefficient norm."""
        if self.n == 0:
            raise ValueError("There are no complete training rows to fit a model on.")
        terms = self.terms if terms is None else terms
        left, singular, right = self._decompose(terms, unit_free)
        projected_target = left.T @ self.r[1:, -1]
        means = self.r[0] / self.r[0, 0]
        target_mean = means[-1]
        if self.is_constant(self.target):
            projected_target = np.zeros_like(projected_target)
            target_mean = self.ranges[self.target][0]
        models = []
        for penalty in penalties:
            coefficients = right @ (
                projected_target / (singular + self.n * penalty / singular)
            )
            intercept = target_mean - means[self._columns(terms)] @ coefficients
            models.append(
                Model(float(intercept), dict(zip(terms, coefficients.tolist())), self.n)
            )
        return models

    def rank(self, terms: Sequence[Term], *, unit_free: bool = False) -> int:
        """Return the numerical rank of the centred terms."""
        return len(self._decompose(terms, unit_free)[1])

    @property
    def has_full_rank(self) -> bool:
        """Whether the terms and the target are all non-constant and linearly independent."""
        columns = (*self.terms, (self.target,))
        return replace(self, terms=columns).rank(columns, unit_free=True) == len(
            columns
        )

    def orthonormal_basis(self, *, unit_free: bool = False) -> np.ndarray:
        """Return the weights that map `[1, terms...]` to an orthonormal basis of its column space."""
        _, singular, right = self._decompose(self.terms, unit_free)
        slopes = np.column_stack([np.zeros(len(self.terms)), right / singular])
        offsets = -self.r[0, 1:-1] @ slopes
        offsets[0] = 1.0
        return np.vstack([offsets / self.r[0, 0], slopes])

    def score(self, model: Model) -> Score:
        """Evaluate the model on the summarised rows. An error within rounding tolerance is treated as zero."""
        weights = np.zeros(self.r.shape[1])
        weights[[0, *self._columns(model.coefficients), -1]] = [
            model.intercept,
            *model.coefficients.values(),
            -1.0,
        ]
        error = float(_column_norms(self.r @ weights))
        if error <= RANK_CUTOFF * _column_norms(self.r[:, -1]):
            error = 0.0
        sse = error * error
        if self.n < 2:
            return Score(self.n, sse, None)
        if self.is_constant(self.target):
            return Score(self.n, sse, float(sse == 0))
        return Score(
            self.n, sse, float(1 - (error / _column_norms(self.r[1:, -1])) ** 2)
        )

    def centred(self) -> Factor:
        """Return the factor of the mean-centred rows. `ranges` is unchanged and still identifies constant columns."""
        r = self.r.copy()
        r[:1, 1:] = 0.0
        return replace(self, r=r)

    def explaining(self, name: str) -> Factor:
        """Return this linear factor rearranged with column `name` as the target and all other columns as terms."""
        names = [*(term[0] for term in self.terms), self.target]
        predictors = [column for column in names if column != name]
        indices = [0, *(1 + names.index(column) for column in [*predictors, name])]
        return replace(
            self,
            terms=monomials(predictors, 1),
            target=name,
            r=np.linalg.qr(self.r[:, indices], mode="r"),
        )

    def _columns(self, terms: Sequence[Term]) -> list[int]:
        index_by_term = {term: index for index, term in enumerate(self.terms, start=1)}
        return [index_by_term[term] for term in terms]

    def _decompose(
        self, terms: Sequence[Term], unit_free: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the truncated SVD of the centred terms, dropping negligible singular values."""
        columns = self.r[:, self._columns(terms)]
        scale = np.array(
            [0.0 if all(map(self.is_constant, term)) else 1.0 for term in terms]
        )
        if unit_free:
            scale /= _nonzero_scale(_column_norms(columns[1:]))
        left, singular, right = np.linalg.svd(columns[1:] * scale, full_matrices=False)
        noise = _CENTRING_NOISE * _column_norms(
            (right * _column_norms(columns[:1]) * scale).T
        )
        above_cutoff = singular > np.maximum(
            RANK_CUTOFF * singular.max(initial=0.0), noise
        )
        return (
            left[:, above_cutoff],
            singular[above_cutoff],
            right[above_cutoff].T * scale[:, None],
        )


@dataclass(frozen=True)
class Design:
    """A regression of `target` on all monomials of `features` up to `degree`, with an intercept."""

    features: tuple[str, ...]
    target: str
    degree: int = 1

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.features, self.target)

    @property
    def degrees(self) -> range:
        return range(1, self.degree + 1)

    @cached_property
    def terms(self) -> tuple[Term, ...]:
        return monomials(self.features, self.degree)

    @property
    def summarizer(self) -> Summarizer[Factor]:
        """The aggregator that reduces rows with finite features and target to a factor."""
        return Summarizer(self.columns, self.factor, Factor)

    def model(self, weights: np.ndarray, n_train: int = 0) -> Model:
        """Build a model from `weights`: the intercept followed by the coefficients in term order."""
        return Model(
            float(weights[0]), dict(zip(self.terms, weights[1:].tolist())), n_train
        )

    def factor(self, block: np.ndarray) -> Factor:
        """Compute the factor of a block that has one array row per feature, followed by one for the target."""
        mins = block.min(axis=1, initial=np.inf)
        maxs = block.max(axis=1, initial=-np.inf)
        n = block.shape[1]
        magnitudes = np.maximum(-mins, maxs).clip(min=0.0)
        with np.errstate(over="ignore"):
            max_magnitude = np.append(
                magnitudes[:-1] ** self.degree, magnitudes[-1]
            ).max()
        if not np.isfinite(max_magnitude):
            raise ValueError(
                "Rows to fit on must hold finite values whose powers do not overflow."
            )
        if max_magnitude > _MAX_SAFE_TO_SQUARE:
            rows = np.vstack(
                [np.linalg.qr(chunk.T, mode="r") for chunk in self._slabs(block)]
            )
        else:
            rows = (
                self._condense(block)
                if n > _TALL_RATIO * (len(self.terms) + 2)
                else self.expand(block).T
            )
        ranges = zip(mins.tolist(), maxs.tolist())
        return Factor(
            self.terms,
            self.target,
            n,
            np.linalg.qr(rows, mode="r"),
            dict(zip(self.columns, ranges)),
        )

    def expand(self, block: np.ndarray) -> np.ndarray:
        """Return the polynomial expansion, with one array row each for the intercept, every term and the target.

        Terms that start with a feature are computed as that feature times the trailing terms of the previous degree.
        """
        n_features = len(self.features)
        expanded = np.empty((len(self.terms) + 2, block.shape[1]))
        expanded[0], expanded[-1] = 1.0, block[-1]
        offset = 1
        for lower_degree in range(self.degree):
            lower_terms = expanded[:offset]
            for feature_index in range(n_features):
                count = math.comb(
                    n_features - feature_index + lower_degree - 1, lower_degree
                )
                np.multiply(
                    block[feature_index],
                    lower_terms[-count:],
                    out=expanded[offset : offset + count],
                )
                offset += count
        return expanded

    def _slabs(self, block: np.ndarray) -> Iterator[np.ndarray]:
        return map(self.expand, iter_slices(block))

    @cached_property
    def _factors(self) -> np.ndarray:
        """The sorted, 1-based feature indices of the intercept and of each term, left-padded with zeros."""
        size = len(self.features) + 1
        return np.array(
            list(combinations_with_replacement(range(size), self.degree)),
            np.min_scalar_type(size),
        )

    @cached_property
    def _halves(self) -> tuple[np.ndarray, ...]:
        """For each pair of `_factors` rows, the row indices of the first and second half of their sorted factors."""
        count = len(self._factors)
        products = np.sort(
            np.hstack(
                [
                    self._factors.repeat(count, axis=0),
                    np.tile(self._factors, (count, 1)),
                ]
            )
        )
        # Encoding the rows as big-endian bytes preserves their sort order.
        codes, *halves = (
            part.astype(">u2").view(f"S{2 * self.degree}").ravel()
            for part in (self._factors, *np.hsplit(products, 2))
        )
        return tuple(
            codes.searchsorted(half)
            .astype(np.min_scalar_type(count))
            .reshape(count, -1)
            for half in halves
        )

    def _gram(self, block: np.ndarray) -> np.ndarray:
        """Compute the Gram matrix of the expanded block.

        Many pairs of terms have the same product, such as `ab * cd` and `ac * bd`. Only the pair whose factors are in
        sorted order is summed over the rows, which leaves a fifth of the pairs for ten features at degree 3.
        """
        if self.degree == 1 or len(self.terms) < _MANY_TERMS_THRESHOLD:
            return sum(chunk @ chunk.T for chunk in self._slabs(block))
        firsts = self._factors[:, 0]
        lasts = self._factors[:, -1]
        pair_groups = [
            (np.flatnonzero(lasts == factor), firsts.searchsorted(factor))
            for factor in np.unique(lasts)
        ]
        gram = np.zeros((len(self.terms) + 2,) * 2)
        for chunk in self._slabs(block):
            for row_indices, start in pair_groups:
                gram[row_indices, start:] += chunk[row_indices] @ chunk[start:].T
            gram[-1, -1] += chunk[-1] @ chunk[-1]
        gram[:-1, :-1] = gram[self._halves]
        gram[-1] = gram[:, -1]
        return gram

    def _condense(self, block: np.ndarray) -> np.ndarray:
        """Reduce the expanded block to a square matrix with the same inner products, much faster than QR.

        A Gram matrix is cheap but squares the condition number, so it cannot distinguish near from exact
        linear dependence. The few directions with small eigenvalues are recomputed from the original rows,
        which restores the accuracy of QR (Stathopoulos and Wu, 2002).
        """
        gram = self._gram(block)
        scale, eigvals, eigvecs = _scaled_eigenpairs(gram, gram.diagonal())
        is_small = eigvals < _SMALL_EIGENVALUE_THRESHOLD * eigvals[-1]
        norms = np.sqrt(eigvals[~is_small])
        large_projection = eigvecs[:, ~is_small].T / scale
        small_projection = eigvecs[:, is_small].T / scale
        dominant_rows = norms[:, None] * eigvecs[:, ~is_small].T
        if not is_small.any():
            return dominant_rows * scale
        small_gram, cross_products = 0.0, 0.0
        for chunk in self._slabs(block):
            projected = small_projection @ chunk
            small_gram = small_gram + projected @ projected.T
            cross_products = cross_products + chunk @ projected.T
        overlap = large_projection @ cross_products / norms[:, None]
        resid_scale, resid_vals, resid_vecs = _scaled_eigenpairs(
            small_gram - overlap.T @ overlap, small_gram.diagonal()
        )
        resid = np.sqrt(resid_vals.clip(min=0))[:, None] * resid_vecs.T * resid_scale
        return (
            np.vstack(
                [
                    dominant_rows + overlap @ eigvecs[:, is_small].T,
                    resid @ eigvecs[:, is_small].T,
                ]
            )
            * scale
        )


def _upper_triangle_mask(shape: tuple[int, int]) -> np.ndarray:
    return ~np.tri(*shape, k=-1, dtype=bool)


def _column_norms(columns: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each column without squaring its entries, which could overflow."""
    return np.hypot.reduce(columns, axis=0, initial=0.0)


def _nonzero_scale(scale: np.ndarray) -> np.ndarray:
    return np.where(scale > 0, scale, 1.0)


def _scaled_eigenpairs(
    gram: np.ndarray, squared_scale: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the column scales, and the eigenvalues (ascending) and eigenvectors of the normalised Gram matrix."""
    scale = _nonzero_scale(np.sqrt(squared_scale))
    return scale, *np.linalg.eigh(gram / np.outer(scale, scale))
