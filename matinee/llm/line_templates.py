"""Line deduplication by log template, using a DataFrame version of Drain's fixed-depth tree (He et al., 2017).

Drain processes lines sequentially. Here the tree is a group-by, so the result does not depend on input order:

1. Tokens containing a digit are masked, unless they make up most of the line.
2. Each line is assigned to a leaf by its token count and leading tokens.
3. The remaining tokens become its fields, one per position, regardless of line length.
4. Two lines in the same leaf are similar if enough of their fields match.
5. Each line takes the template of the earliest similar line in the corpus, or starts a new template.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    first,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from matinee.llm.arrays import let
from matinee.llm.components import connected_components
from matinee.llm.corpus import (
    document_key,
    repartition_if_small,
    unique_column_name,
    join_document_results,
)
from matinee.operators.joins import join_dimension
from matinee.sources.scratch import materialize, materialize_with_metrics

_TOKEN = r"[^\x20\x09-\x0D]+"
_MASK = "<*>"

# Performance tuning for the similarity search. These do not affect which lines match.
_SMALL_LEAF_LINES = 32
_FIRST_CANDIDATES = 2
_CANDIDATE_GROWTH = 8


def drop_recurring_lines(
    docs: DataFrame,
    *,
    min_documents: int = 2,
    keep_first: bool = True,
    depth: int = 2,
    similarity: float = 0.6,
    min_constant_tokens: int = 4,
) -> DataFrame:
    """Remove lines from ``text`` whose template occurs in at least ``min_documents`` documents.

    Adds ``dropped_lines`` with their zero-based line numbers. With ``keep_first``, each template is kept in the
    lowest-id document containing it, so one copy of a fully duplicated text is retained.

    The first ``depth`` tokens determine the leaf, and all remaining tokens are compared by position. Two lines are
    similar if at least a ``similarity`` fraction of their tokens match, and no fewer than ``min_constant_tokens``.
    Lines are compared by 64-bit hash and individual tokens by 32-bit hash, ignoring the amount of whitespace.

    Every row is returned, even if all its lines are dropped. Blank lines and null or empty texts are preserved. Rows
    with the same id and text count as one document and get the same result. Null ids sort last.
    """
    lines = materialize(
        _parse_lines(repartition_if_small(docs).select("doc_id", "text"), depth)
    )
    line_templates = _assign_templates(lines, depth, similarity, min_constant_tokens)
    occurrences = join_dimension(
        lines.select("key", "number", "line"), line_templates, "line", "left"
    )
    occurrences = materialize(
        occurrences.select(
            "key", "number", coalesce("template", "line").alias("template")
        )
    )

    docs_by_template = (
        occurrences.select("template", "key").distinct().groupBy("template")
    )
    template_stats = docs_by_template.agg(
        count("*").alias("documents"), F.min("key").alias("first")
    )
    dropped = join_dimension(
        occurrences, template_stats.where(col("documents") >= min_documents), "template"
    )
    if keep_first:
        dropped = dropped.where(col("key") != col("first"))
    dropped_by_doc = dropped.groupBy("key").agg(
        sort_array(collect_set("number")).alias("found")
    )

    temp_col = unique_column_name(docs, "numbers")
    line_numbers = col(temp_col)
    text = when(line_numbers.isNull(), col("text")).otherwise(
        _remove_lines(col("text"), line_numbers)
    )
    output_cols = {"text": text, "dropped_lines": coalesce(line_numbers, array())}
    return (
        join_document_results(docs, materialize(dropped_by_doc), temp_col)
        .withColumns(output_cols)
        .drop(temp_col)
    )


def _parse_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Return each non-blank line's document ``key``, line ``number``, and ``line``, ``leaf`` and ``fields`` hashes."""

    def mask_tokens(tokens: Column) -> Column:
        masked = transform(
            tokens, lambda token: when(token.rlike("[0-9]"), _MASK).otherwise(token)
        )
        return let(
            masked,
            lambda m: when(2 * size(array_remove(m, _MASK)) >= size(m), m).otherwise(
                tokens
            ),
        )

    def hash_tokens(tokens: Column) -> Column:
        n_tokens = size(tokens)
        fields = transform(
            F.slice(tokens, depth + 1, n_tokens), lambda token: F.hash(token)
        )
        parsed = struct(
            xxhash64(tokens).alias("line"),
            xxhash64(n_tokens, F.slice(tokens, 1, depth)).alias("leaf"),
            n_tokens.alias("n_tokens"),
            fields.alias("fields"),
        )
        return when(n_tokens > 0, array(parsed))

    content = col("content")
    raw_tokens = regexp_extract_all(content, lit(_TOKEN), 0)
    tokens = let(
        raw_tokens,
        lambda raw: when(content.rlike("[0-9]"), mask_tokens(raw)).otherwise(raw),
    )
    keyed = docs.select(document_key().alias("key"), "text")
    lines = keyed.select(
        "key", posexplode(split("text", "\n")).alias("number", "content")
    )
    return lines.select("key", "number", inline(let(tokens, hash_tokens)))


def _assign_templates(
    lines: DataFrame, depth: int, similarity: float, min_constant_tokens: int
) -> DataFrame:
    """Map each distinct ``line`` to its ``template``, the representative of its cluster. Representatives are omitted."""
    min_matches = (
        greatest(ceil(similarity * col("n_tokens")), lit(min_constant_tokens)) - depth
    )
    lines = lines.withColumn("needed", min_matches.cast("int")).where(
        col("needed") < col("n_tokens") - depth
    )
    leaf_stats = lines.groupBy("leaf").agg(
        count("*").alias("size"), (F.min("line") != F.max("line")).alias("forks")
    )
    large_leaves = materialize(
        leaf_stats.where(col("size") > _SMALL_LEAF_LINES).drop("size")
    )
    lines = lines.select(
        "leaf",
        "line",
        struct("key", "number", "line").alias("place"),
        "needed",
        "fields",
    )
    small_leaf_lines = join_dimension(
        lines, large_leaves.select("leaf"), "leaf", "left_anti"
    )
    large_leaf_lines = join_dimension(
        lines, large_leaves.where("forks").select("leaf"), "leaf", "left_semi"
    )

    edges = _match_pairwise(small_leaf_lines).union(
        _match_by_rare_fields(large_leaf_lines)
    )
    endpoints = greatest("line", "earliest").alias("high"), least(
        "line", "earliest"
    ).alias("low")
    return connected_components(edges.select(*endpoints)).toDF("line", "template")


def _is_similar(fields: Column, other_fields: Column, min_matches: Column) -> Column:
    return (
        size(array_remove(zip_with(fields, other_fields, lambda x, y: x == y), False))
        >= min_matches
    )


def _match_pairwise(lines: DataFrame) -> DataFrame:
    """Match each ``line`` to its ``earliest`` similar predecessor, for leaves small enough to collect into one row."""

    def build_edges(members: Column) -> Column:
        def build_edge(current: Column, index: Column) -> Column:
            similar = F.filter(
                F.slice(members, 1, index),
                lambda other: _is_similar(current.fields, other.fields, current.needed),
            )
            return struct(
                current.line.alias("line"), get(similar, 0).line.alias("earliest")
            )

        return transform(members, build_edge)

    members_agg = collect_list(struct("place", "line", "needed", "fields")).alias(
        "members"
    )
    leaves = lines.groupBy("leaf").agg(members_agg).where(size("members") > 1)
    edges = leaves.select(inline(let(sort_array("members"), build_edges)))
    return edges.where(col("line") != col("earliest"))


def _match_by_rare_fields(lines: DataFrame) -> DataFrame:
    """Match each ``line`` to its ``earliest`` similar predecessor, for leaves of any size.

    Each line is compared with the first few lines containing each of its rare fields, and the candidate limit grows
    until no earlier match is possible. Variants of one line thus match it immediately, avoiding all-pairs comparison.
    """
    line = col("line")
    position = col("place")
    candidate = col("candidate")
    distinct_lines = materialize(
        lines.groupBy("line", "leaf", "needed").agg(
            F.min("place").alias("place"), first("fields").alias("fields")
        )
    )
    postings = materialize(_select_rare_fields(distinct_lines))
    line_fields = distinct_lines.select("line", "needed", "fields")
    candidate_fields = distinct_lines.select(
        line.alias("other"), col("fields").alias("other_fields")
    )
    rank = row_number().over(Window.partitionBy("field").orderBy("place"))

    edges = None
    unresolved = postings
    max_candidates = _FIRST_CANDIDATES
    while True:
        candidates = postings.select(
            "field", position.alias("candidate"), rank.alias("turn")
        ).where(col("turn") <= max_candidates)
        pairs = join_dimension(unresolved, materialize(candidates), "field").where(
            candidate < position
        )
        pairs = (
            pairs.groupBy("line", "candidate")
            .agg(F.max("turn").alias("turn"))
            .withColumn("other", candidate.line)
        )
        pairs_with_fields = join_dimension(
            pairs, candidate_fields, "other", costly=True
        ).join(line_fields, "line")
        results = pairs_with_fields.groupBy("line").agg(
            F.min(
                when(
                    _is_similar(col("fields"), col("other_fields"), col("needed")),
                    candidate,
                )
            ).alias("match"),
            F.min(when(col("turn") == max_candidates, candidate)).alias("horizon"),
        )
        # All candidates up to the position in "horizon" have been compared. If it is null, no candidates remain.
        is_resolved = coalesce(col("match") <= col("horizon"), col("horizon").isNull())
        results = results.select(
            "line", col("match.line").alias("earliest"), is_resolved.alias("settled")
        )
        results, metrics = materialize_with_metrics(
            results, unsettled=count_if(~col("settled"))
        )
        new_edges = results.where(col("settled") & col("earliest").isNotNull()).drop(
            "settled"
        )
        edges = new_edges if edges is None else edges.union(new_edges)
        if not metrics["unsettled"]:
            return edges
        unresolved = materialize(
            unresolved.join(results.where(~col("settled")), "line", "left_semi")
        )
        max_candidates *= _CANDIDATE_GROWTH


def _select_rare_fields(distinct_lines: DataFrame) -> DataFrame:
    """Return each line's ``place`` with enough of its rarest fields that any two similar lines share a ``field``.

    This is prefix filtering (Chaudhuri et al., 2006). The leaf counts as an extra field shared by all its lines.
    """
    fields = distinct_lines.select(
        "line",
        "leaf",
        "needed",
        posexplode(array_prepend("fields", 0)).alias("at", "value"),
    )
    fields = fields.select(
        "line", "needed", xxhash64("leaf", "at", "value").alias("field")
    )
    shared_fields = materialize(
        fields.groupBy("field")
        .agg(count("*").alias("support"))
        .where(col("support") > 1)
    )
    by_frequency = sort_array(collect_list(struct("support", "field")))["field"]
    per_line = (
        join_dimension(fields, shared_fields, "field")
        .groupBy("line", "needed")
        .agg(by_frequency.alias("shared"))
    )
    prefix_length = size("shared") - col("needed")
    prefixes = per_line.where(prefix_length > 0).select(
        "line", F.slice("shared", 1, prefix_length).alias("rare")
    )
    return prefixes.join(distinct_lines.select("line", "place"), "line").select(
        "line", "place", explode("rare").alias("field")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from ``text``. ``line_numbers`` must be zero-based and sorted in ascending order."""

    def join_remaining_lines(lines: Column) -> Column:
        lower_bounds = array_prepend(line_numbers, -1)
        upper_bounds = array_append(line_numbers, size(lines))
        segments = zip_with(
            lower_bounds,
            upper_bounds,
            lambda low, high: F.slice(lines, low + 2, high - low - 1),
        )
        return array_join(flatten(segments), "\n")

    return let(split(text, "\n"), join_remaining_lines)
