"""In-memory reference implementations of the statistics, independent of the library under test."""

import hashlib
import math
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pandas as pd

from tests.support.odd_tables import FEATURES

DEGREES = (1, 2, 3)


def read(data_dir, table_name):
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def finite_rows(df, columns):
    return df[np.isfinite(df[columns]).all(axis=1)]


def expand(x, degree):
    terms = [
        term
        for size in range(1, degree + 1)
        for term in combinations_with_replacement(range(x.shape[1]), size)
    ]
    return np.column_stack([x[:, term].prod(axis=1) for term in terms])


@dataclass
class Fit:
    degree: int
    intercept: float
    coefficients: np.ndarray
    rank: int

    def predict(self, x):
        return self.intercept + expand(x, self.degree) @ self.coefficients

    @property
    def weights(self):
        return [self.intercept, *self.coefficients]


def fit(x, y, degree=1, penalty=0.0):
    terms = expand(x, degree)
    shifted = terms - terms[0]
    centred = shifted - shifted.mean(axis=0)
    target = y - y.mean()
    if penalty:
        centred = np.vstack(
            [centred, math.sqrt(penalty * len(y)) * np.eye(terms.shape[1])]
        )
        target = np.concatenate([target, np.zeros(terms.shape[1])])
    coefficients, _, rank, _ = np.linalg.lstsq(centred, target, rcond=1e-12)
    return Fit(
        degree, y.mean() - terms.mean(axis=0) @ coefficients, coefficients, int(rank)
    )


def r2(y, predicted):
    return 1 - ((y - predicted) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def rmse(y, predicted):
    return math.sqrt(((y - predicted) ** 2).mean())


def mae(y, predicted):
    return np.abs(y - predicted).mean()


class Split:
    """Train/test split that sorts complete rows by key hash and holds out the first 20% for testing."""

    def __init__(self, df, key, features=FEATURES):
        complete_df = finite_rows(df, [*features, "target"])
        order = np.argsort(
            [
                hashlib.md5(f"42:{value}".encode()).hexdigest()
                for value in complete_df[key]
            ]
        )
        self.rows = complete_df.iloc[order]
        n_test = -(-len(complete_df) // 5)
        self.test, self.train = self.rows.iloc[:n_test], self.rows.iloc[n_test:]
        self.x, self.y = (
            self.train[features].to_numpy(),
            self.train["target"].to_numpy(),
        )
        self.x_test, self.y_test = (
            self.test[features].to_numpy(),
            self.test["target"].to_numpy(),
        )
        indices = np.arange(len(self.y))
        self.folds = [
            (np.setdiff1d(indices, val_idx), val_idx)
            for val_idx in np.array_split(indices, 5)
        ]

    @cached_property
    def fits(self):
        return {degree: fit(self.x, self.y, degree) for degree in DEGREES}

    @cached_property
    def best_degree(self):
        return max(DEGREES, key=lambda degree: self.scores(degree, r2)[1])

    def scores(self, degree, *metrics):
        """Return the training and test scores for each metric."""
        datasets = [(self.x, self.y), (self.x_test, self.y_test)]
        return [
            metric(y, self.fits[degree].predict(x))
            for metric in metrics
            for x, y in datasets
        ]

    def fold_scores(self, degree, penalty=0.0):
        x, y = self.x, self.y
        fits = [
            (fit(x[train_idx], y[train_idx], degree, penalty), val_idx)
            for train_idx, val_idx in self.folds
        ]
        return np.array(
            [r2(y[val_idx], model.predict(x[val_idx])) for model, val_idx in fits]
        )

    def predictions(self, degree):
        return self.fits[degree].predict(self.x_test)

    def residuals(self, degree):
        return self.y_test - self.predictions(degree)


@cache
def cohort_split(data_dir):
    return Split(read(data_dir, "cohort"), "row_id")


def normal_quantiles(probabilities):
    return np.array([NormalDist().inv_cdf(p) for p in probabilities])


def filliben_quantiles(n):
    medians = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    medians[0], medians[-1] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
    return normal_quantiles(medians)


def shapiro_wilk(values):
    """Return the W statistic and p-value using Royston's full weight vector. Requires at least 12 values."""
    x, n = np.sort(values), len(values)
    m = normal_quantiles((np.arange(1, n + 1) - 0.375) / (n + 0.25))
    a_n = np.polyval(
        [
            -2.706056,
            4.434685,
            -2.071190,
            -0.147981,
            0.221157,
            m[-1] / np.linalg.norm(m),
        ],
        n**-0.5,
    )
    a_n_minus_1 = np.polyval(
        [
            -3.582633,
            5.682633,
            -1.752461,
            -0.293762,
            0.042981,
            m[-2] / np.linalg.norm(m),
        ],
        n**-0.5,
    )
    a_inner = (
        m[2:-2]
        / np.linalg.norm(m[2:-2])
        * math.sqrt(1 - 2 * a_n**2 - 2 * a_n_minus_1**2)
    )
    w = np.corrcoef([-a_n, -a_n_minus_1, *a_inner, a_n_minus_1, a_n], x)[0, 1] ** 2
    mean = np.polyval([0.0038915, -0.083751, -0.31082, -1.5861], math.log(n))
    std = math.exp(np.polyval([0.0030302, -0.082676, -0.4803], math.log(n)))
    return w, 1 - NormalDist(mean, std).cdf(math.log(1 - w))


def fit_huber_irls(x, y, delta):
    """Return Huber regression coefficients using iteratively reweighted least squares, run well past convergence."""
    design = np.column_stack([np.ones(len(y)), x])
    weights = np.ones(len(y))
    for _ in range(500):
        solution = np.linalg.lstsq(design * weights[:, None], y * weights)[0]
        weights = np.sqrt(delta / np.maximum(np.abs(y - design @ solution), delta))
    return solution
