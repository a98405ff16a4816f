"""Test the Spark ML stages against NumPy, after save and load, and alongside built-in and custom stages."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slopewise.ml.chains import describe_pipeline, save_pipeline
from slopewise.ml.preparation import CorrelationSelector, IQRClipper, NumericAssembler
from slopewise.ml.regression import (
    LeastSquares,
    MeanRegressor,
    MonomialExpander,
    PolynomialRegression,
)
from slopewise.ml.trials import Experiment
from slopewise.ml.vectors import unpack, get_value_names
from slopewise.operators.predict import predict
from slopewise.operators.summaries import Summarizer
from slopewise.plans import training
from tests.support import odd_tables
from tests.support.brute_force import Split, cohort_split, fit, r2, rmse
from tests.support.compare import assert_same_rows
from tests.test_passes import counted

NAMES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.standard_t(4, (300, 3)), columns=NAMES)
    return pdf.assign(
        target=3 + pdf.a * pdf.c - 2 * pdf.c + pdf.a + rng.normal(size=300),
        id=range(300),
    )


@pytest.fixture(scope="module")
def rows(spark, table):
    return spark.createDataFrame(table).coalesce(2).checkpoint()


def make_assembler():
    return VectorAssembler(inputCols=NAMES, outputCol="x", handleInvalid="keep")


def predictions(model, df):
    return [
        row.prediction
        for row in model.transform(df)
        .select("id", "prediction")
        .orderBy("id")
        .collect()
    ]


def mean_by_hand(x, y):
    return lambda x_new: np.full(len(x_new), y.mean())


def selected_by_hand(x, y, count=6, degree=2):
    selected = np.sort(
        np.argsort(
            [-abs(np.corrcoef(column, y)[0, 1]) for column in x.T], kind="stable"
        )[:count]
    )
    return lambda x_new: fit(x[:, selected], y, degree).predict(x_new[:, selected])


def iqr_fences(x):
    q1, q3 = np.quantile(x, [0.25, 0.75], axis=0)
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def clipped_by_hand(x, y):
    return lambda x_new: fit(x.clip(*iqr_fences(x)), y, 3).predict(
        x_new.clip(*iqr_fences(x))
    )


def reference_learning_curve(split, fit_fn, n_points):
    for step in range(1, n_points + 1):
        size = step * len(split.folds[0][0]) // n_points
        fits = [
            (fit_fn(split.x[train[:size]], split.y[train[:size]]), train[:size], val)
            for train, val in split.folds
        ]
        scores = np.array(
            [
                [r2(split.y[idx], model(split.x[idx])) for idx in subsets]
                for model, *subsets in fits
            ]
        )
        yield size, *(
            stat(fold_scores) for fold_scores in scores.T for stat in (np.mean, np.std)
        )


def test_monomial_names_are_unique_and_match_values(rows, table):
    expanded = MonomialExpander(inputCol="x", outputCol="terms", degree=3).transform(
        make_assembler().transform(rows)
    )
    expected = [
        table.loc[0, name.split("*")].prod()
        for name in get_value_names(expanded, "terms")
    ]
    assert (
        list(expanded.where("id = 0").first().terms) == pytest.approx(expected)
        and len(set(expected)) == 19
    )


def test_polynomial_regression_is_reusable_and_prunes_expanded_terms(rows, table):
    estimator = PolynomialRegression(inputCols=NAMES, labelCol="target", degree=1)
    cubic = estimator.fit(rows, {estimator.degree: 3})
    linear = estimator.fit(rows)
    x = table[NAMES].to_numpy()
    y = table.target.to_numpy()
    assert predictions(cubic, rows) == pytest.approx(fit(x, y, 3).predict(x))
    assert predictions(linear, rows) == pytest.approx(fit(x, y, 1).predict(x))
    assert (
        "terms"
        not in cubic.transform(rows)
        .select("prediction")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    scored_df = predict(rows, cubic.stages[-1].as_model()).orderBy("id")
    assert [row.prediction for row in scored_df.collect()] == pytest.approx(
        predictions(cubic, rows)
    )


def test_stages_pass_values_without_materializing_vectors(rows, table):
    stages = [
        NumericAssembler(inputCols=NAMES, outputCol="x"),
        IQRClipper(inputCol="x", outputCol="clipped"),
        MonomialExpander(inputCol="clipped", outputCol="features", degree=3),
        LeastSquares(labelCol="target"),
    ]
    model = Pipeline(stages=stages).fit(rows)
    x = table[NAMES].to_numpy()
    assert predictions(model, rows) == pytest.approx(
        clipped_by_hand(x, table.target.to_numpy())(x)
    )
    plan = (
        model.transform(rows)
        .select("prediction")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert "UDF" not in plan and "vector" not in plan.lower()
    assert [stage.name for stage in describe_pipeline(model, rows)] == [
        "clip",
        "poly",
        "regresion",
    ]


def test_numeric_assembler_matches_vector_assembler(spark):
    df = spark.sql("SELECT 1 AS a, double(NULL) AS b, 2.5D AS c")
    actual, expected = (
        stage.transform(df)
        for stage in (
            NumericAssembler(inputCols=NAMES, outputCol="x"),
            make_assembler(),
        )
    )
    np.testing.assert_array_equal(
        actual.first().x.toArray(), expected.first().x.toArray()
    )
    assert get_value_names(actual, "x") == get_value_names(expected, "x")


def test_unpack_falls_back_to_vector_when_value_columns_are_dropped_or_replaced(
    rows, table
):
    assembled = (
        NumericAssembler(inputCols=NAMES, outputCol="x")
        .transform(rows)
        .withColumnRenamed("x", "first")
    )
    for df in (
        assembled.select("id", "first"),
        NumericAssembler(inputCols=["c"], outputCol="x").transform(assembled),
    ):
        unpacked, columns = unpack(df, "first")
        assert (
            list(unpacked.where("id = 0").select(*columns).first())
            == table.loc[0, NAMES].tolist()
        )


def test_stages_compose_with_builtin_and_custom_stages(rows, table):
    class Shift(Transformer):
        def _transform(self, dataset):
            return dataset.withColumn("a", col("a") + 1)

    feature_stages = [
        Shift(),
        make_assembler(),
        MonomialExpander(inputCol="x", outputCol="terms"),
    ]
    scaled_stages = [
        StandardScaler(inputCol="terms", outputCol="features"),
        LeastSquares(labelCol="target"),
    ]
    x = table[NAMES].to_numpy()
    y = table.target.to_numpy()
    for regression_stages in (
        [LinearRegression(featuresCol="terms", labelCol="target")],
        scaled_stages,
    ):
        model = Pipeline(stages=feature_stages + regression_stages).fit(rows)
        assert predictions(model, rows) == pytest.approx(fit(x, y, 2).predict(x))
    expected = [
        ("Shift", 0, 0),
        ("poly", 3, 9),
        ("StandardScalerModel", 9, 9),
        ("regresion", 9, 1),
    ]
    assert describe_pipeline(model, rows) == expected


def test_polynomial_regression_avoids_collisions_with_upstream_column_names(
    rows, table
):
    base = PolynomialRegression(
        inputCols=["features"], labelCol="target", predictionCol="terms"
    )
    stacked = PolynomialRegression(inputCols=["terms"], labelCol="target", degree=3)
    model = Pipeline(
        stages=[
            make_assembler(),
            StandardScaler(inputCol="x", outputCol="features"),
            base,
            stacked,
        ]
    ).fit(rows)
    x = table[NAMES].to_numpy()
    y = table.target.to_numpy()
    base_predictions = fit(x, y, 2).predict(x)[:, None]
    assert predictions(model, rows) == pytest.approx(
        fit(base_predictions, y, 3).predict(base_predictions)
    )


def test_train_validation_split_tunes_degree(rows):
    estimator = PolynomialRegression(inputCols=NAMES, labelCol="target")
    grid = ParamGridBuilder().addGrid(estimator.degree, [1, 2]).build()
    evaluator = RegressionEvaluator(labelCol="target")
    tuned = TrainValidationSplit(
        estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator, seed=1
    ).fit(rows)
    assert tuned.bestModel.stages[-1].as_model().degree == 2


def test_fitted_preprocessing_round_trips_and_skips_missing_values(
    spark, rows, table, tmp_path
):
    stages = [
        make_assembler(),
        IQRClipper(inputCol="x", outputCol="clipped"),
        CorrelationSelector(
            inputCol="clipped", outputCol="chosen", labelCol="target", numFeatures=2
        ),
        MonomialExpander(inputCol="chosen", outputCol="features"),
        LeastSquares(labelCol="target"),
    ]
    Pipeline(stages=stages).save(str(tmp_path / "declared"))
    dirty_df = rows.union(
        spark.sql("SELECT double('inf'), double('nan'), NULL, 1D, 300L")
    )
    fitted = Pipeline.load(str(tmp_path / "declared")).fit(dirty_df)
    loaded = save_pipeline(spark, str(tmp_path), "fitted", fitted)
    x = table[NAMES].to_numpy().clip(*iqr_fences(table[NAMES].to_numpy()))
    expected = selected_by_hand(x, table.target.to_numpy(), count=2)(x)
    assert (
        predictions(loaded, dirty_df)
        == predictions(fitted, dirty_df)
        == pytest.approx([*expected, None])
    )


@pytest.mark.parametrize(
    "declared",
    [MeanRegressor, lambda **kwargs: PolynomialRegression(inputCols=NAMES, **kwargs)],
)
def test_fit_raises_on_empty_input(rows, declared):
    with pytest.raises(ValueError, match="no .* rows"):
        declared(labelCol="target").fit(rows.limit(0))


def test_experiment_accepts_builtin_estimator(rows, table):
    pipeline = Pipeline(
        stages=[make_assembler(), LinearRegression(featuresCol="x", labelCol="target")]
    )
    actual = Experiment(rows, "id", NAMES, "target", curve_points=2).learning_curves(
        {"linear": pipeline}
    )
    assert_same_rows(
        actual.drop("estimator"),
        reference_learning_curve(
            Split(table, "id", NAMES), lambda *xy: fit(*xy).predict, 2
        ),
    )


@pytest.fixture
def small_cache_batches(spark):
    config_key = "spark.sql.inMemoryColumnarStorage.batchSize"
    spark.conf.set(config_key, "16")
    yield
    spark.conf.unset(config_key)


def test_experiment_fits_each_distinct_subset_once_from_cache_then_unpersists(
    rows, table, small_cache_batches
):
    plans = []

    class PlanRecordingRegressor(MeanRegressor):
        def _fit(self, dataset):
            plans.append(dataset._jdf.queryExecution().optimizedPlan().toString())
            return super()._fit(dataset)

    experiment = Experiment(rows, "id", NAMES, "target", curve_points=2)
    actual = experiment.learning_curves(
        {"mean": PlanRecordingRegressor(labelCol="target")}
    )
    assert_same_rows(
        actual.drop("estimator"),
        reference_learning_curve(Split(table, "id", NAMES), mean_by_hand, 2),
    )
    assert len(plans) == 8 and all("InMemoryRelation" in plan for plan in plans)
    assert not experiment._rows.storageLevel.useMemory


def make_clipping_pipeline(input_cols=NAMES):
    stages = [
        NumericAssembler(inputCols=input_cols, outputCol="x"),
        IQRClipper(inputCol="x", outputCol="clipped"),
        MonomialExpander(inputCol="clipped", outputCol="features", degree=3),
        LeastSquares(labelCol="target"),
    ]
    return Pipeline(stages=stages)


def test_experiment_scans_input_once_and_predicts_only_evaluated_rows(spark, rows):
    rows_read = spark.sparkContext.accumulator(0)
    rows_predicted = spark.sparkContext.accumulator(0)

    class RowCounter(Transformer):
        def _transform(self, dataset):
            return counted(dataset, rows_predicted)

    experiment = Experiment(counted(rows, rows_read), "id", NAMES, "target")
    with experiment.cached():
        experiment.compare(
            {"mean": Pipeline(stages=[MeanRegressor(labelCol="target"), RowCounter()])}
        )
        assert experiment._rows.storageLevel.useMemory
    assert not experiment._rows.storageLevel.useMemory
    assert (rows_read.value, rows_predicted.value) == (
        300,
        300 + experiment.holdout.n_train,
    )


def test_refits_share_quartile_scans_and_unclipped_rows(rows, table, monkeypatch):
    scans, original_collect = [], Summarizer.collect

    def spy_collect(summarizer, df, key):
        scans.append(("target" in summarizer.columns, df.count()))
        return original_collect(summarizer, df, key)

    monkeypatch.setattr(Summarizer, "collect", spy_collect)
    actual = Experiment(rows, "id", NAMES, "target", curve_points=2).learning_curves(
        {"clipped": make_clipping_pipeline()}
    )
    assert_same_rows(
        actual.drop("estimator"),
        reference_learning_curve(Split(table, "id", NAMES), clipped_by_hand, 2),
        1e-7,
    )
    assert [n for is_fit, n in scans if not is_fit] == [240]
    # The eight training subsets contain 1,248 rows in total.
    assert sum(n for is_fit, n in scans if is_fit) < 600


def test_shared_fits_match_independent_fits_with_missing_values_and_ties(rows):
    class UnsharedPipeline(Pipeline):
        """Pipeline subclass that is treated as a custom estimator, so it is refitted from scratch on every subset."""

    column_exprs = {
        "a": "CASE id % 40 WHEN 0 THEN NULL WHEN 1 THEN double('nan') WHEN 2 THEN double('inf') ELSE a END",
        "b": "if(id % 4 = 0, 1, 0)",
        "spare": "if(id = 7, NULL, c * c)",
    }
    dirty_df = rows.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    pipelines = {
        "complete": make_clipping_pipeline(),
        "with a gap": make_clipping_pipeline(["a", "spare"]),
    }
    unshared_pipelines = {
        name: UnsharedPipeline(stages=pipeline.getStages())
        for name, pipeline in pipelines.items()
    }
    experiment = Experiment(dirty_df, "id", NAMES, "target", folds=2)
    for shared, unshared in zip(
        experiment.compare(pipelines), experiment.compare(unshared_pipelines)
    ):
        assert_same_rows(shared, unshared, 1e-9)


@pytest.mark.parametrize(
    ("key", "complaint"), [("nullif(id, 7)", "holds nulls"), ("id % 2", "not unique")]
)
def test_experiment_rejects_null_and_duplicate_keys(rows, key, complaint):
    with pytest.raises(ValueError, match=complaint):
        Experiment(rows.withColumn("id", F.expr(key)), "id", NAMES, "target")


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT *, if(abs(guess - target) < 1, guess, NULL) AS prediction FROM __THIS__",
        "SELECT *, guess AS prediction FROM __THIS__ WHERE abs(guess - target) < 1",
    ],
)
def test_estimator_with_missing_predictions_is_not_selected_as_best(rows, statement):
    baseline = PolynomialRegression(inputCols=NAMES, labelCol="target", degree=1)
    filtered = Pipeline(
        stages=[
            baseline.copy({baseline.predictionCol: "guess"}),
            SQLTransformer(statement=statement),
        ]
    )
    scores = (
        Experiment(rows, "id", NAMES, "target", folds=2)
        .compare({"choosy": filtered, "whole": baseline})
        .scores.collect()
    )
    assert [(row.estimator, row.is_best) for row in scores] == [
        ("choosy", False),
        ("whole", True),
    ]
    assert scores[0][1:6] == (None,) * 5 and None not in scores[1]


def test_reloaded_pipelines_match_reference_models(spark, odd_dir, tmp_path):
    for _ in range(2):
        stages = training.fit_and_reload_model_chains(spark, odd_dir, str(tmp_path))
    split = cohort_split(odd_dir)
    description = "poly → regresion"
    expected = [(1, 0, "regresion", 10, 1, "regresion")]
    for degree, n_terms in ((2, 65), (3, 285)):
        expected += [
            (degree, 0, "poly", 10, n_terms, description),
            (degree, 1, "regresion", n_terms, 1, description),
        ]
    assert_same_rows(
        stages,
        [
            (*row, len(split.y), *split.scores(row[0], r2, rmse)[1::2])
            for row in expected
        ],
        1e-7,
    )
    coefficients = spark.read.parquet(str(tmp_path / "coefficients")).where(
        "degree > 1"
    )
    assert_same_rows(
        coefficients, training.fit_polynomial(spark, odd_dir).drop("design_rank"), 1e-6
    )
    assert PipelineModel.load(str(tmp_path / "chain_3")).stages[1].getDegree() == 3


def test_custom_estimators_fit_on_training_rows_only(spark, odd_dir, tmp_path):
    split, expected = cohort_split(odd_dir), []
    fit_fns = {
        "mean": mean_by_hand,
        "selected_quadratic": selected_by_hand,
        "clipped_cubic": clipped_by_hand,
    }
    for name, fit_fn in fit_fns.items():
        model = fit_fn(split.x, split.y)
        r2_train = r2(split.y, model(split.x))
        r2_test = r2(split.y_test, model(split.x_test))
        r2_cv = [
            r2(split.y[val], fit_fn(split.x[train], split.y[train])(split.x[val]))
            for train, val in split.folds
        ]
        rmse_test = rmse(split.y_test, model(split.x_test))
        expected.append(
            (
                name,
                r2_train,
                r2_test,
                rmse_test,
                np.mean(r2_cv),
                np.std(r2_cv),
                r2_train - r2_test > 0.1,
            )
        )
    best = max(expected, key=lambda row: row[2])[0]
    actual = training.compare_custom_estimators(spark, odd_dir, str(tmp_path))
    assert_same_rows(actual, [(*row, row[0] == best) for row in expected], 1e-6)
    curve = spark.read.parquet(str(tmp_path / "learning_curve"))
    assert_same_rows(
        curve,
        [(best, *row) for row in reference_learning_curve(split, fit_fns[best], 10)],
        1e-6,
    )
    assert spark.read.parquet(str(tmp_path / "fold_scores")).count() == 15


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (training.fit_and_reload_model_chains, 1),
        (training.compare_custom_estimators, 12),
    ],
)
def test_too_few_training_rows_returns_empty_result(spark, tmp_path, job, n_rows):
    data_dir = odd_tables.write_all(
        tmp_path, cohort=odd_tables.generate_all_rows()["cohort"][1 : 1 + n_rows]
    )
    assert job(spark, data_dir).collect() == []
