"""Model selection using ridge regularisation or forward feature selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slopewise.model import Model, monomials
from slopewise.operators.evaluation import fold_scores, mean_and_std
from slopewise.operators.least_squares import Factor
from slopewise.operators.study import Study
from slopewise.sources.tables import local_table

# Relative tolerance within which sums of squared errors are treated as tied.
_TIE_TOLERANCE = 1e-12


def ridge_sweep(study: Study, exponents: Sequence[int]) -> DataFrame:
    """Evaluate the study's largest model with each ridge penalty `10 ** exponent`.

    The best penalty is chosen by cross-validation to avoid test set leakage. Ties go to the largest penalty.
    """

    def fit_ridge_models(factor: Factor) -> dict[int, Model]:
        return dict(
            zip(exponents, factor.fit_ridge([10.0**exponent for exponent in exponents]))
        )

    cv_means = {
        exponent: mean_and_std(scores)[0]
        for exponent, scores in fold_scores(study, fit_ridge_models, exponents).items()
    }
    best_exponent = (
        None
        if None in cv_means.values()
        else max(exponents, key=lambda exponent: (cv_means[exponent], exponent))
    )
    rows = [
        (
            exponent,
            cv_means[exponent],
            study.train.score(model).r2,
            study.test.score(model).r2,
            exponent == best_exponent,
        )
        for exponent, model in fit_ridge_models(study.train).items()
    ]
    schema = "log10_penalty int, cv_mean double, r2_train double, r2_test double, is_best boolean"
    return local_table(study.spark, rows, schema)


def forward_selection(study: Study) -> DataFrame:
    """Add features greedily, selecting the one that most reduces the training error at each step."""
    selected: list[str] = []
    rows = []
    while remaining := [name for name in study.design.features if name not in selected]:
        models = {
            name: study.train.fit(monomials([*selected, name], 1)) for name in remaining
        }
        errors = {name: study.train.score(model).sse for name, model in models.items()}
        best_feature = next(
            name
            for name in remaining
            if errors[name] <= min(errors.values()) * (1 + _TIE_TOLERANCE)
        )
        selected.append(best_feature)
        rows.append(
            (
                len(selected),
                best_feature,
                study.train.score(models[best_feature]).r2,
                study.test.score(models[best_feature]).r2,
            )
        )
    return local_table(
        study.spark, rows, "step int, feature string, r2_train double, r2_test double"
    )
