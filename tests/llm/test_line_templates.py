"""Tests for template-based line deduplication. All names, dates and notices are synthetic."""

import random
import re
from collections import defaultdict
from operator import eq

import pytest

from matinee.llm.jobs import deduplicate_lines
from matinee.llm.line_templates import drop_recurring_lines
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpora import (
    assert_preserves_columns,
    make_documents,
    make_edge_case_documents,
    prose,
)


def clean_texts(spark, texts, **options):
    return [
        row.text
        for row in drop_recurring_lines(make_documents(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    ]


def replace_tokens(line, positions, replacement="changed"):
    return " ".join(
        replacement if position in positions else token
        for position, token in enumerate(line.split())
    )


def tokens_of(line):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", line)
    masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
    return tuple(masked if 2 * masked.count("<*>") <= len(tokens) else tokens)


def brute_force_templates(tokenized_lines):
    """Assign templates by comparing each line with all earlier lines in its leaf (same length and first two tokens)."""
    leaves, templates = defaultdict(list), {}
    for tokens in dict.fromkeys(tokenized_lines):
        candidates = leaves[len(tokens), tokens[:2]]
        matches = (
            candidate
            for candidate in candidates
            if sum(map(eq, tokens, candidate)) >= max(4, 0.6 * len(tokens))
        )
        templates[tokens] = templates.get(next(matches, None), tokens)
        candidates.append(tokens)
    return templates


def test_matches_reference_implementation(spark, corpus, texts):
    sorted_docs = sorted(texts, key=lambda doc: (doc[0] is None, doc[0] or 0))
    templates = brute_force_templates(
        tokens_of(line) for _, text in sorted_docs for line in text.split("\n")
    )
    first_doc_by_template, expected = {}, []
    for doc in sorted_docs:
        lines = list(enumerate(doc[1].split("\n")))
        tokens = [tokens_of(line) for _, line in lines]
        dropped_indices = [
            i
            for i, _ in lines
            if tokens[i]
            and first_doc_by_template.setdefault(templates[tokens[i]], doc) != doc
        ]
        expected.append(
            (
                doc[0],
                "\n".join(line for i, line in lines if i not in dropped_indices),
                len(dropped_indices),
                dropped_indices,
            )
        )
    result_df = deduplicate_lines(spark, corpus).fillna({"text": ""})
    assert_rows(result_df, expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_drops_templates_with_variable_fields_from_skewed_leaf(spark, as_if_large):
    bodies = [prose(seed, 20) for seed in range(2000)]
    texts = [
        f"Posted by {prose(i, 1)} in the forum on 2024-01-{i}\n{body}"
        for i, body in enumerate(bodies)
    ]
    assert clean_texts(spark, texts) == [texts[0], *bodies[1:]]


def test_masks_numbers_unless_line_is_mostly_numeric(spark):
    texts = [
        "Page 1 of 9\n10 20 30\nof the sea",
        "Page  2 of\t9\r\n11 21 31\nof the sky",
    ]
    assert clean_texts(spark, texts) == [texts[0], "11 21 31\nof the sky"]


def test_compares_long_lines_in_full(spark):
    words = prose(1, 100, 100).split()
    near_duplicate = " ".join([*words[:70], "changed", *words[71:]])
    diverging_line = " ".join(words[:40] + prose(2, 60).split())
    texts = [
        " ".join(words),
        f"one\n\n{' '.join(words)}\n",
        near_duplicate,
        diverging_line,
    ]
    assert clean_texts(spark, texts) == [texts[0], "one\n\n", "", diverging_line]


def test_scattered_edits_count_as_one_token_each(spark):
    line = prose(1, 200, 200)
    assert clean_texts(spark, [line, replace_tokens(line, range(10, 190, 30))]) == [
        line,
        "",
    ]


def test_similarity_threshold_is_exact_for_long_lines(spark):
    line_a = prose(1, 100, 100)
    line_b = prose(2, 100, 100)
    texts = [
        line_a,
        replace_tokens(line_a, range(2, 82, 2)),
        line_b,
        replace_tokens(line_b, range(2, 84, 2)),
    ]
    assert clean_texts(spark, texts) == [line_a, "", *texts[2:]]


@pytest.mark.parametrize("copies", [2, 90])
def test_near_duplicates_edited_at_different_positions_share_template(spark, copies):
    line = prose(1, 100, 100)
    variants = [replace_tokens(line, [2 + 41 * i % 98]) for i in range(copies)]
    assert clean_texts(spark, [line, *variants]) == [line, *[""] * copies]


def test_large_leaf_with_many_templates_matches_reference_implementation(
    spark, as_if_large
):
    rng = random.Random(1)
    texts = [" ".join(["of", "the", *rng.choices("abcde", k=10)]) for _ in range(300)]
    templates = brute_force_templates(map(tokens_of, texts))
    assigned_templates = [templates[tokens_of(text)] for text in texts]
    expected = [
        "" if assigned_templates.count(template) >= 4 else text
        for text, template in zip(texts, assigned_templates)
    ]
    assert 50 < expected.count("") < 250
    assert clean_texts(spark, texts, min_documents=4, keep_first=False) == expected


def test_drops_only_templates_that_reach_min_documents(spark):
    texts = ["twice\nthrice\nalone\nalone\nalone", "thrice\ntwice", "thrice"]
    assert clean_texts(spark, texts, min_documents=3, keep_first=False) == [
        "twice\nalone\nalone\nalone",
        "twice",
        "",
    ]


def test_preserves_other_columns(spark):
    result_df = drop_recurring_lines(make_edge_case_documents(spark))
    assert_preserves_columns(result_df, "dropped_lines")
    assert result_df.where("text IS NULL").count() == 2
