"""Tests for the quality, toxicity and language models: held-out accuracy and edge-case predictions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from crashlake.datasets import read_input
from crashlake.llm import jobs
from crashlake.llm.boosting import BoostingParams, fit_forest
from crashlake.llm.language_id import (
    LanguageSettings,
    drop_unidentified,
    fit_language_model,
    identify_languages,
    compute_rejection_threshold,
)
from crashlake.llm.quality import (
    STATISTICS,
    compute_document_statistics,
    fit_quality,
    score_quality,
)
from crashlake.llm.text_arrays import TextArray, sigmoid
from crashlake.llm.toxicity import (
    FtrlSettings,
    fit_toxicity,
    ftrl_proximal,
    score_toxicity,
)
from tests.llm.corpus import documents, make_labelled_df, random_text
from tests.support.compare import collect_sorted

EDGE_CASE_ROWS = [(-1, None), (-2, ""), (-3, "?!"), (-3, "?!"), (None, "?!")]
ALPHABETS = {"north": "aeklmnst", "south": "oubdgrzñ"}


@pytest.mark.parametrize(
    ("job", "label", "least"),
    [(jobs.quality_scores, "quality", 0.98), (jobs.toxicity_scores, "toxic", 0.9)],
)
def test_held_out_recall_meets_minimum_for_each_class(
    spark, large_sample, job, label, least
):
    scores = job(spark, large_sample)
    assert scores.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    held_out_df = scores.filter("held_out").join(
        read_input(spark, large_sample, "labels"), "doc_id"
    )
    recalls = held_out_df.groupBy(label).agg(
        avg((col("predicted") == col(label)).cast("int"))
    )
    assert [recall >= least for _, recall in collect_sorted(recalls)] == [True, True]


def test_held_out_language_predictions_are_accurate_and_calibrated(spark, large_sample):
    held_out_df = jobs.document_languages(spark, large_sample).filter("held_out")
    held_out_df = held_out_df.join(
        read_input(spark, large_sample, "documents"), "doc_id"
    )
    metrics = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)", "avg(int(rejected))"
    )
    accuracy, mean_score, rejection_rate = metrics.first()
    assert accuracy > 0.99
    assert mean_score == pytest.approx(accuracy, abs=0.01)
    assert rejection_rate < 0.005


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
def test_edge_case_rows_score_one_half_without_labels(spark, fit, score):
    docs = documents(spark, EDGE_CASE_ROWS)
    empty_df = documents(spark, [])
    model = fit(docs, make_labelled_df(spark, [(-1, None), (None, 1), (77, 1)]))
    assert collect_sorted(score(docs, model)) == [
        (None, 0.5),
        (-3, 0.5),
        (-3, 0.5),
        (-2, 0.5),
        (-1, 0.5),
    ]
    assert score(empty_df, fit(empty_df, make_labelled_df(spark, []))).isEmpty()
    single_class_model = fit(
        docs, make_labelled_df(spark, [(-1, 1), (-2, 1), (-3, 1), (-3, 1)])
    )
    assert all(
        0.5 < row.score <= 1 for row in score(docs, single_class_model).collect()
    )


def test_computes_statistics_for_empty_and_short_texts():
    statistics = compute_document_statistics(TextArray(["", "Go go!\n7 #"]))
    empty_stats, short_stats = (
        dict(zip(STATISTICS, row, strict=True)) for row in statistics
    )
    assert not any(empty_stats.values())
    expected = {
        "characters": 10,
        "words": 3,
        "words_per_line": 1.5,
        "upper_case_share": 0.1,
        "symbol_share": 0.1,
    }
    expected |= {
        "finished_line_share": 0.5,
        "distinct_word_share": 2 / 3,
        "top_word_share": 2 / 3,
    }
    expected |= {"top_pair_share": 0.5}
    assert {name: short_stats[name] for name in expected} == pytest.approx(expected)


def test_flat_trees_learn_interaction_and_match_recursive_traversal():
    rows = np.random.default_rng(1).normal(size=(3000, 3))
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.2)
    forest = fit_forest(
        rows[:2000], labels[:2000].astype(int), BoostingParams(depth=3, feature_share=1)
    )
    assert np.mean((forest.predict(rows[2000:]) > 0.5) == labels[2000:]) > 0.97

    def traverse(row, tree, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        return traverse(
            row,
            tree,
            2 * node
            + 1
            + int(row[forest.features[tree, node]] > forest.thresholds[tree, node]),
        )

    margins = [
        forest.prior + sum(traverse(row, tree) for tree in range(60))
        for row in rows[:20]
    ]
    assert forest.predict(rows[:20]) == pytest.approx(sigmoid(np.array(margins)))


def test_quality_score_accounts_for_end_of_long_text(spark):
    rows = [
        (doc_id, random_text(doc_id, 40) + " $$$" * 200 * (doc_id % 2))
        for doc_id in range(60)
    ]
    model = fit_quality(
        documents(spark, rows),
        make_labelled_df(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(60)]),
    )
    long_text = random_text(99, 40_000)
    scores = collect_sorted(
        score_quality(
            documents(spark, [(1, long_text), (2, long_text + " $$$" * 200_000)]), model
        )
    )
    assert scores[0][1] > 0.5 > scores[1][1]


def test_l1_penalty_zeroes_uninformative_weights():
    feature_matrix = np.random.default_rng(2).random((2000, 200)) < 0.01
    feature_matrix[::5, 0] = True
    examples = [np.flatnonzero(row) for row in feature_matrix]
    settings = FtrlSettings(l1=5, epochs=2)
    weights, intercept = ftrl_proximal(
        examples, feature_matrix[:, 0] * 1, np.ones(200), settings
    )
    assert np.flatnonzero(weights).tolist() == [0]
    assert intercept < -2 < 2 < intercept + weights[0]


def test_toxicity_model_learns_nearby_word_pairs(spark):
    # "blorp ... snarg" is an insult made up for the test.
    def make_text(seed, gap):
        return f"{random_text(seed, 20)} blorp {random_text(-seed, gap, 'vwxyz')} snarg"

    rows = [
        (doc_id, make_text(doc_id, 1 if doc_id % 3 == 0 else 6))
        for doc_id in range(1, 150)
    ]
    labels = make_labelled_df(
        spark, [(doc_id, int(doc_id % 3 == 0)) for doc_id, _ in rows]
    )
    model = fit_toxicity(documents(spark, rows), labels)
    assert len(model.features) == 1
    test_rows = [
        (1, make_text(500, 1).upper()),
        (2, make_text(501, 6)),
        (3, f"{random_text(7, 80_000)} {make_text(502, 1)}"),
        (4, None),
    ]
    scores = collect_sorted(score_toxicity(documents(spark, test_rows), model))
    assert [score >= 0.3 for _, score in scores] == [True, False, True, False]


def test_feature_selection_prefers_rare_toxic_word_over_frequent_neutral_words(spark):
    # "snarg" is an insult made up for the test.
    rows = [
        (
            doc_id,
            f"{random_text(0, 40)} {random_text(doc_id, 3)}"
            + " snarg" * (doc_id % 6 == 0),
        )
        for doc_id in range(1, 121)
    ]
    docs = documents(spark, rows)
    labels = make_labelled_df(
        spark, [(doc_id, int(doc_id % 3 == 0)) for doc_id, _ in rows]
    )
    model = fit_toxicity(docs, labels, settings=FtrlSettings(max_features=20))
    assert model.features.tolist() == fit_toxicity(docs, labels).features.tolist()
    scores = collect_sorted(
        score_toxicity(
            documents(spark, [(1, "you snarg"), (2, random_text(0, 40))]), model
        )
    )
    assert scores[0][1] > 0.9 > 0.3 > scores[1][1]


def test_language_identification_handles_edge_case_rows(spark):
    training_rows = [
        (doc_id, random_text(doc_id, 30, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for doc_id in range(40)
    ]
    invalid_rows = [(99, None, "void"), (98, "123", "void"), (97, "abc", None)]
    model = fit_language_model(
        documents(spark, [*training_rows, *invalid_rows], "lang")
    )
    assert model.languages == ("north", "south")

    mostly_south = f"{random_text(1, 10_000, ALPHABETS['north'])} {random_text(2, 50_000, ALPHABETS['south'])}"
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, random_text(100, 8, ALPHABETS["north"]).upper()),
            (2, mostly_south),
        ],
    )
    predictions = identify_languages(docs, model).selectExpr(
        "doc_id", "lang_pred", "score > 0.5", "rejected"
    )
    undetermined = [(doc_id, "und", False, True) for doc_id in (None, -3, -3, -2, -1)]
    assert collect_sorted(predictions) == [
        *undetermined,
        (1, "north", True, False),
        (2, "south", True, False),
    ]
    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns
    assert collect_sorted(identified_df.select("doc_id")) == [(1,), (2,)]


def test_unknown_script_is_rejected(spark, small_sample):
    model = fit_language_model(read_input(spark, small_sample, "documents"))
    (greek_prediction,) = identify_languages(
        documents(spark, [(1, random_text(1, 200, "αβγδεζηθικλμνξοπ"))]), model
    ).collect()
    assert greek_prediction.rejected
    assert greek_prediction.lang_pred in model.languages


def test_text_mixing_two_known_languages_is_accepted(spark, small_sample):
    docs = read_input(spark, small_sample, "documents")
    english_text, german_text = (
        docs.filter(f"lang = '{lang}' AND n_chars > 1500").first().text
        for lang in ("en", "de")
    )
    mixed_docs = documents(
        spark,
        [
            (offset, f"{english_text[:offset]} {german_text[offset:1500]}")
            for offset in range(0, 1500, 10)
        ],
    )
    assert drop_unidentified(mixed_docs, fit_language_model(docs)).count() == 150


def test_empty_language_model_rejects_only_texts_without_letters(spark):
    model = fit_language_model(documents(spark, [], "lang"))
    predictions = identify_languages(documents(spark, [(1, "words"), (2, "42")]), model)
    assert collect_sorted(predictions.drop("row_key")) == [
        (1, "und", 0.0, False),
        (2, "und", 0.0, True),
    ]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_rejection_threshold_increases_to_meet_target_precision():
    scores = np.array([0.9, 0.8, 0.7, 0.6, 0.55, 0.3])
    settings = LanguageSettings(precision=0.95, min_score=0.5)
    assert (
        compute_rejection_threshold(scores, np.array([1, 1, 1, 0, 1, 0]), settings)
        == 0.7
    )
    assert (
        compute_rejection_threshold(scores, np.array([1, 1, 1, 1, 1, 0]), settings)
        == 0.5
    )
