import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from slopewise.llm import quality
from slopewise.llm.quality import drop_low_quality, fit_quality, score_quality
from slopewise.llm.rule_ensemble import RuleEnsemble, fit_lasso_logistic
from tests.llm.support import frame, random_text, with_conflicting_columns, words

LABELS_SCHEMA = "doc_id long, quality int"


def made_up_text(number):
    """Generate synthetic text that is clean if `number` is odd and corrupted in one of three ways otherwise."""
    tokens = words(number, 30 + number % 50)
    corrupted_texts = [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:1] * len(tokens)) + ".",
    ]
    return (
        " ".join(tokens).capitalize() + "."
        if number % 2
        else corrupted_texts[number % 3]
    )


@pytest.fixture(scope="module")
def rules(spark):
    docs = [(doc_id, made_up_text(doc_id)) for doc_id in range(300)] + [
        (1, made_up_text(1)),
        (None, "x"),
        (900, None),
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)] + [
        (1, 1),
        (201, None),
        (203, 7),
        (None, 0),
        (999, 0),
    ]
    return fit_quality(
        with_conflicting_columns(frame(spark, docs), "label"),
        frame(spark, labels, LABELS_SCHEMA),
        sample_rows=150,
    )


def test_classifies_held_out_texts_with_few_rules(spark, rules):
    docs_df = frame(
        spark, [(doc_id, made_up_text(doc_id)) for doc_id in range(200, 300)]
    )
    assert 0 < len(rules.weights) <= 20
    assert sorted(
        row.doc_id for row in drop_low_quality(docs_df, rules, 0.3).collect()
    ) == list(range(201, 300, 2))


def test_edge_case_rows(spark, rules):
    text_with_clean_prefix = (
        f"{random_text(1, 1_000)} {'!! '.join(words(2, 100_000)).upper()}"
    )
    docs = [
        (1, None),
        (2, ""),
        (3, text_with_clean_prefix),
        (None, made_up_text(1)),
        (None, made_up_text(1)),
    ]
    scored_df = score_quality(
        with_conflicting_columns(
            frame(spark, docs), "n_words", "row", "score", "words"
        ),
        rules,
    )
    assert scored_df.columns == ["doc_id", "text", "n_words", "row", "words", "score"]
    null_score, empty_score, corrupted_score, clean_score, duplicate_score = (
        row.score for row in scored_df.collect()
    )
    assert (
        0 <= null_score == empty_score <= 1
        and corrupted_score < 0.3 < clean_score == duplicate_score
    )


def test_empty_tables(spark, rules):
    empty_model = fit_quality(frame(spark, []), frame(spark, [], LABELS_SCHEMA))
    assert score_quality(frame(spark, [(1, "text")]), empty_model).first().score == 0.5
    assert score_quality(frame(spark, []), rules).collect() == []


def test_single_class_labels_or_constant_features_yield_no_rules():
    assert RuleEnsemble.fit({"x": np.arange(8.0)}, np.ones(8)) == RuleEnsemble(
        np.log(9), {}
    )
    assert RuleEnsemble.fit({"x": np.zeros(8)}, np.arange(8) % 2) == RuleEnsemble(
        0.0, {}
    )


def test_compiled_expression_matches_rules_and_recovers_conjunction(spark):
    features = dict(zip("abc", np.random.default_rng(1).random((3, 500))))
    labels = ((features["a"] > 0.5) & (features["b"] <= 0.4)).astype(int)
    model = RuleEnsemble.fit(features, labels)
    log_odds = model.intercept + sum(
        weight
        * np.all(
            [
                (features[column] > threshold) == is_above
                for column, is_above, threshold in rule
            ],
            axis=0,
        )
        for rule, weight in model.weights.items()
    )
    features_df = frame(spark, zip(*features.values()), "a double, b double, c double")
    scores = np.array(
        [row[0] for row in features_df.select(model.probability()).collect()]
    )
    assert scores == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert ((scores > 0.5) == labels).mean() > 0.99


def test_lasso_solution_satisfies_optimality_conditions():
    rng, penalty = np.random.default_rng(2), 0.01
    features = rng.random((2_000, 12)) < 0.4
    labels = (
        rng.random(2_000)
        < 1 / (1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1]))
    ).astype(int)
    intercept, weights = fit_lasso_logistic(features, labels, penalty)
    residuals = labels - 1 / (1 + np.exp(-intercept - features @ weights))
    gradient = residuals @ features / len(labels)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert residuals.mean() == pytest.approx(0, abs=1e-5)
    assert (
        gradient[:2] == pytest.approx([penalty, -penalty], abs=1e-5)
        and np.abs(gradient[2:]).max() <= penalty
    )


def test_text_statistics_match_python_reference(spark):
    def reference_statistics(text):
        tokens = text.split()
        lines = [line for line in text.replace("\r", "").split("\n") if line]
        char_predicates = (
            str.isupper,
            str.isdigit,
            ".,".__contains__,
            "!?".__contains__,
            "#|€".__contains__,
        )
        ratios = [
            *[
                (len(text), len(tokens)),
                (len(tokens), len(lines)),
                (len(set(tokens)), len(tokens)),
            ],
            *[
                (sum(map(str.__eq__, tokens, tokens[1:])), len(tokens)),
                (len(set(lines)), len(lines)),
            ],
            (sum(line.endswith((".", "?")) for line in lines), len(lines)),
            *((sum(map(predicate, text)), len(text)) for predicate in char_predicates),
        ]
        return [
            len(tokens),
            *(numerator / max(denominator, 1) for numerator, denominator in ratios),
        ]

    texts = [
        "",
        "Él él él, 12 €?\r\n\nSame\tline.\nSame\tline.\n# end!",
        *map(made_up_text, range(6)),
    ]
    statistics_df = quality._with_statistics(
        frame(spark, enumerate(texts)), struct("doc_id"), col("text")
    )
    assert np.allclose(
        [row[1:] for row in sorted(statistics_df.collect())],
        list(map(reference_statistics, texts)),
    )
