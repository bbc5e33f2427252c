import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from matinee import limits
from matinee.llm.jobs import mix_sources
from matinee.llm.mixing import (
    Margin,
    FixedShares,
    TemperedShares,
    calibrate,
    mix_to_targets,
    with_words_and_topic,
)
from tests.compare import assert_rows, to_sorted_rows
from tests.llm.corpora import (
    assert_preserves_columns,
    make_documents,
    make_edge_case_documents,
)

ROWS = np.array([0, 0, 1, 1])
COLUMNS = np.array([0, 1, 0, 1])
UNIFORM_WEIGHTS = np.ones(2)


@pytest.fixture
def skewed(spark):
    """Return a corpus in which one source has half the rows and is skewed towards one language."""
    return spark.range(40_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 2 = 0 THEN 'web' WHEN id % 10 = 1 THEN NULL ELSE concat('site', id % 10) END AS source",
        "if(pmod(hash(id), 10) < if(id % 2 = 0, 8, 5), 'en', 'fr') AS lang",
        "pmod(hash(id, 1), 3) AS topic",
        "10 + pmod(hash(id, 2), 90) AS n_tokens",
    )


def compute_token_shares(df, group_column, weight_column):
    token_totals = dict(
        df.groupBy(group_column)
        .agg(F.sum(col("n_tokens") * col(weight_column).cast("double")))
        .collect()
    )
    return {
        value: n_tokens / sum(token_totals.values())
        for value, n_tokens in token_totals.items()
        if n_tokens
    }


def test_every_document_gets_token_count_and_sampling_probability(spark, corpus, texts):
    result = mix_sources(spark, corpus).toArrow()
    expected_counts = [
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text))) for doc_id, text in texts
    ]
    assert_rows(result.select(["doc_id", "n_tokens"]), expected_counts)
    assert all(
        0 <= row["probability"] <= 1 and row["selected"] is not None
        for row in result.to_pylist()
    )


def test_samples_requested_fraction_of_generated_corpus(spark, given, reported):
    mix_sources(spark, given)
    assert reported("mixing")["share_kept"] == pytest.approx(0.7, abs=0.01)
    assert reported("mixing")["greatest_gap"] <= 1e-3


def test_meets_all_marginal_targets_simultaneously(skewed):
    targets = {
        "source": {"web": 0.5, None: 0.2, "site3": 0.3},
        "lang": {"en": 0.45, "fr": 0.55},
        "topic": {0: 0.2, 1: 0.3, 2: 0.5},
    }
    targets_with_missing_lang = targets | {"lang": targets["lang"] | {"xx": 1}}
    mixed_df = mix_to_targets(
        skewed,
        {
            column: FixedShares(weights)
            for column, weights in targets_with_missing_lang.items()
        },
    )
    for column, weights in targets.items():
        assert compute_token_shares(mixed_df, column, "probability") == pytest.approx(
            weights, rel=3e-3
        )
        assert compute_token_shares(mixed_df, column, "selected") == pytest.approx(
            weights, abs=0.02
        )


@pytest.mark.parametrize(
    ("target", "expected"),
    [
        (TemperedShares(0), [1 / 6] * 6),
        (FixedShares({"web": 1, None: 1}, others=1), [1 / 12] * 4 + [1 / 3] * 2),
    ],
)
def test_tempered_shares_balance_sources_and_fixed_shares_pool_unlisted_sources(
    skewed, target, expected
):
    mixed_df = mix_to_targets(skewed, {"source": target}, keep=0.2)
    assert sorted(
        compute_token_shares(mixed_df, "source", "probability").values()
    ) == pytest.approx(expected, abs=0.005)
    repartitioned_df = mix_to_targets(
        skewed.repartition(3), {"source": target}, keep=0.2
    )
    assert to_sorted_rows(
        mixed_df.where("selected").select("doc_id")
    ) == to_sorted_rows(repartitioned_df.where("selected").select("doc_id"))


@pytest.mark.parametrize("numbers", [limits.BROADCAST_ELEMENTS.default, 100])
def test_tempered_shares_apply_per_source_at_high_cardinality(
    spark, as_if_large, configure, numbers
):
    configure(limits.BROADCAST_ELEMENTS.setting, numbers)
    docs_df = spark.range(1, 10_001).selectExpr(
        "id AS doc_id", "'' AS text", "id AS source", "1000000 div id AS n_tokens"
    )
    result = (
        mix_to_targets(docs_df, {"source": TemperedShares()})
        .toArrow()
        .sort_by("source")
    )
    token_counts = result["n_tokens"].to_numpy()
    rates = result["probability"].to_numpy()
    assert rates == pytest.approx(
        np.minimum(rates[0] * (token_counts[0] / token_counts) ** 0.3, 1), rel=1e-3
    )
    assert token_counts @ rates == pytest.approx(0.7 * token_counts.sum(), rel=1e-3)


@pytest.mark.parametrize(
    ("targets", "keep"),
    [
        ({"lang": TemperedShares(), "source": TemperedShares(0.5)}, 0.5),
        ({"source": FixedShares({"web": 1, None: 1, "absent": 1})}, 0.7),
    ],
)
def test_distributed_raking_matches_in_memory_probabilities(
    skewed, configure, targets, keep
):
    def compute_probabilities():
        return (
            mix_to_targets(skewed, targets, keep=keep)
            .toArrow()
            .sort_by("doc_id")["probability"]
            .to_numpy()
        )

    in_memory_probabilities = compute_probabilities()
    configure(limits.BROADCAST_ELEMENTS.setting, 0)
    np.testing.assert_allclose(
        compute_probabilities(), in_memory_probabilities, rtol=1e-9
    )


def test_raking_preserves_cell_odds_ratio():
    rates = calibrate(
        np.array([400.0, 100, 200, 300]),
        [Margin(ROWS, UNIFORM_WEIGHTS), Margin(COLUMNS, UNIFORM_WEIGHTS)],
        0.1,
        1e-9,
    )
    assert rates[0] * rates[3] == pytest.approx(rates[1] * rates[2])


def test_rare_value_limits_fixed_shares_but_not_tempered_shares():
    token_counts = np.array([10.0, 990])
    assert calibrate(
        token_counts, [Margin(np.arange(2), UNIFORM_WEIGHTS)], 0.5, 1e-3
    ) == pytest.approx([1, 10 / 990], rel=0.01)
    assert calibrate(
        token_counts, [Margin(np.arange(2), UNIFORM_WEIGHTS, True)], 0.5, 1e-3
    ) == pytest.approx([1, 490 / 990])


def test_reports_conflicting_targets(reported):
    margins = [
        Margin(np.arange(2), np.array([9.0, 1])),
        Margin(np.arange(2), UNIFORM_WEIGHTS),
    ]
    assert calibrate(np.array([100.0, 100]), margins, 0.5, 1e-3) == pytest.approx(
        [0.5, 0.5]
    )
    assert reported("mixing")["greatest_gap"] > 1


def test_texts_with_same_keyword_share_topic(spark):
    texts = [
        "the harbour and the harbour master",
        "harbour lights, harbour nights",
        "no long word",
        None,
    ]
    topics = [
        row.topic
        for row in with_words_and_topic(make_documents(spark, texts), topics=999)
        .sort("doc_id")
        .collect()
    ]
    assert (
        topics[0] == topics[1] and topics[0] is not None and topics[2:] == [None, None]
    )


@pytest.mark.parametrize("numbers", [limits.BROADCAST_ELEMENTS.default, 0])
def test_selects_all_documents_when_corpus_has_no_tokens(spark, configure, numbers):
    configure(limits.BROADCAST_ELEMENTS.setting, numbers)
    docs_df = make_edge_case_documents(spark).withColumn("n_chars", lit(0))
    mixed_df = mix_to_targets(docs_df, {"source": TemperedShares()}, tokens="n_chars")
    assert_preserves_columns(mixed_df.where("selected"), "probability", "selected")


def test_preserves_other_columns(spark):
    mixed_df = mix_to_targets(
        make_edge_case_documents(spark),
        {"source": TemperedShares(), "lang": TemperedShares()},
        tokens="n_chars",
    )
    assert_preserves_columns(mixed_df, "probability", "selected")
