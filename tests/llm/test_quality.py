import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from matinee.llm.corpus import read_table
from matinee.llm.fitting import minimise
from matinee.llm.jobs import check_quality_rules, grade_quality
from matinee.llm.quality_grades import grade_documents, train_grade_model
from matinee.llm.quality_rules import (
    STATISTICS,
    apply_quality_rules,
    train_quality_model,
)
from matinee.session import create_small_df
from tests.compare import assert_rows
from tests.llm.corpora import (
    assert_preserves_columns,
    make_documents,
    junk,
    make_edge_case_documents,
    prose,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def expected_statistics(doc_id, text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        n_repeated,
        len(words) < 50 or 100 * n_repeated > 50 * len(words),
    )


def labels(spark, values, label_col="quality"):
    return create_small_df(spark, enumerate(values), f"doc_id long, {label_col} int")


def test_statistics_match_reference_implementation(spark, corpus, texts):
    result = check_quality_rules(spark, corpus).toArrow()
    assert_rows(
        result.select(["doc_id", *STATISTICS, "base_failed"]),
        [expected_statistics(*row) for row in texts],
    )
    for row in result.to_pylist():
        assert row["kept"] == (
            not row["base_failed"] and row["quality_probability"] >= 0.5
        )


def test_repetition_and_threshold_edge_cases(spark):
    phrase = prose(1, 15)
    texts = [
        "a a a a",
        "a b",
        "c a b",
        "c",
        "x\n\n \nx\nx\r\n \n",
        prose(2, 49),
        prose(2, 50),
    ]
    texts += [f"{phrase} {prose(3, 30)} {phrase}", f"{phrase} {prose(3, 29)} {phrase}"]
    docs = make_documents(spark, texts * 10)
    scored = apply_quality_rules(docs, train_quality_model(docs, labels(spark, [])))
    expected = [
        (*row, not row[-1]) for row in map(expected_statistics, range(90), texts * 10)
    ]
    assert_rows(scored.select("doc_id", *STATISTICS, "base_failed", "kept"), expected)


def test_rules_are_accurate_on_held_out_documents(spark, given):
    docs = read_table(spark, given, "documents")
    labels_df = read_table(spark, given, "labels")
    model = train_quality_model(docs, labels_df.where("doc_id % 2 = 0"))
    scored = apply_quality_rules(
        docs.join(labels_df.where("doc_id % 2 = 1"), "doc_id"), model
    ).where("NOT base_failed")
    class_accuracy = scored.groupBy("quality").agg(
        avg((col("kept").cast("int") == col("quality")).cast("int"))
    )
    assert [accuracy > 0.9 for _, accuracy in class_accuracy.collect()] == [True, True]


def test_probabilities_are_calibrated_to_noisy_labels(spark, reported):
    # Flip 20% of the labels in each class.
    docs = make_documents(spark, [(junk, prose)[seed % 2](seed) for seed in range(800)])
    model = train_quality_model(
        docs, labels(spark, [(i % 2) ^ (i % 10 < 2) for i in range(700)]), max_rows=600
    )
    held_out = apply_quality_rules(docs.where("doc_id >= 700"), model)
    means = dict(
        held_out.groupBy(col("doc_id") % 2).avg("quality_probability").collect()
    )
    assert means == pytest.approx({0: 0.2, 1: 0.8}, abs=0.08)
    assert reported("quality model")["rows"] == 600


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_set_gives_constant_prediction(spark, label):
    docs = make_documents(spark, map(prose, range(4)))
    scored = apply_quality_rules(
        docs, train_quality_model(docs, labels(spark, [label] * 3))
    )
    assert {row.kept for row in scored.collect()} == {bool(label)}


def test_every_document_gets_grade_within_range(spark, corpus, texts):
    rows = grade_quality(spark, corpus).collect()
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, _ in texts)
    assert all(
        0 <= row.expected_grade <= 2 and row.kept == (row.tail_probability >= 0.5)
        for row in rows
    )
    unscored = [(row.expected_grade, row.kept) for row in rows if row.score is None]
    assert unscored == [(0, False)] * sum(
        not re.search(WORD_PATTERN, text) for _, text in texts
    )


def test_predicts_grades_of_held_out_documents(spark):
    # Texts with more words corrupted by symbols get lower grades.
    grades = [1, 2, 4, 8]
    docs = make_documents(
        spark,
        [
            prose(seed).replace(" ", "### ", [110, 50, 15, 0][seed % 4])
            for seed in range(500)
        ],
    )
    model = train_grade_model(docs, labels(spark, grades * 100, "grade"))
    assert model.grades.tolist() == grades and (np.diff(model.thresholds) > 0).all()
    rows = grade_documents(docs.where("doc_id >= 400"), model, min_grade=3).collect()
    assert (
        np.mean([abs(row.expected_grade - grades[row.doc_id % 4]) for row in rows])
        < 0.3
    )
    assert all(row.kept == (grades[row.doc_id % 4] >= 3) for row in rows)
    for grade, probability in [(1, 1.0), (9, 0.0)]:
        assert (
            grade_documents(docs, model, min_grade=grade).first().tail_probability
            == probability
        )


def test_rejects_low_quality_and_toxic_documents_and_keeps_clean_ones(spark):
    # At smaller scale factors, most toxic words in the rarer languages never appear in a labelled document.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality * (2 - toxic) AS grade"
    )
    model = train_grade_model(docs, labels_df.where("doc_id % 5 > 0"))
    graded = grade_documents(
        docs.join(labels_df.where("doc_id % 5 = 0"), "doc_id"), model
    )
    keep_rates = dict(
        graded.groupBy("grade").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[0] < 0.05 and keep_rates[1] < 0.1 and keep_rates[2] > 0.98


def test_grading_generalises_to_unseen_form_of_predictive_word(spark):
    # The toxic stem and its suffixes are made up for the test.
    train_texts = [
        prose(seed, 40) + f" quorgix{prose(seed, 1)}" * (seed % 2 == 0)
        for seed in range(200)
    ]
    unseen_texts = [f'"QUORGIXUM," {prose(200, 40)}', f'"WALTHEM," {prose(201, 40)}']
    docs = make_documents(spark, [*train_texts, *unseen_texts])
    model = train_grade_model(docs, labels(spark, [0, 1] * 100, "grade"))
    graded = grade_documents(docs.where("doc_id >= 200"), model)
    assert {row.doc_id: row.kept for row in graded.collect()} == {200: False, 201: True}


def test_single_grade_training_set_gives_constant_prediction(spark):
    docs = make_documents(spark, map(prose, range(3)))
    graded = grade_documents(
        docs, train_grade_model(docs, labels(spark, [3, 3], "grade"))
    )
    assert {(row.expected_grade, row.kept) for row in graded.collect()} == {(3.0, True)}


def test_preserves_input_columns(spark):
    docs = make_edge_case_documents(spark)
    labels_df = labels(spark, [0, 0, 0, 1, 1, 1])
    scored = apply_quality_rules(docs, train_quality_model(docs, labels_df))
    assert_preserves_columns(
        scored, *STATISTICS, "quality_probability", "base_failed", "kept"
    )
    graded = grade_documents(docs, train_grade_model(docs, labels_df, grade="quality"))
    assert_preserves_columns(
        graded, "score", "expected_grade", "tail_probability", "kept"
    )


def test_optimiser_minimises_ill_conditioned_quadratic():
    coefficients = np.array([1.0, 30.0, 900.0])
    optimum = np.array([3.0, -2.0, 0.5])

    def loss_and_gradient(point):
        return 1 + coefficients @ (point - optimum) ** 2, 2 * coefficients * (
            point - optimum
        )

    assert minimise(loss_and_gradient, np.zeros(3), tolerance=1e-12) == pytest.approx(
        optimum, abs=1e-4
    )
