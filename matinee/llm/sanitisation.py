"""Information-theoretic PII sanitisation (Sánchez and Batet, 2016), using only built-in DataFrame functions.

Redacting an address is not enough if the surrounding words occur nowhere else. Such words are identified from corpus
statistics. Given N documents, of which n(e) mention an entity, n(t) contain a term and n(e, t) contain both,

    disclosure(t, e) = PMI(e; t) / IC(e) = log(N n(e, t) / (n(e) n(t))) / log(N / n(e))

is the fraction of the entity's information content that the term discloses.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_sort,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from matinee.llm.arrays import let, find_match_spans, replace_spans, prefix_scan
from matinee.llm.corpus import (
    document_key,
    repartition_if_small,
    unique_column_name,
    text_or_empty,
    join_document_results,
)
from matinee.operators.joins import join_dimension
from matinee.sources.scratch import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
GENERALISED = "generalised"
REMOVED = "removed"

_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, replacement: string>>"


class EntityKind(NamedTuple):
    """A type of protected entity, detected as the matches of ``pattern`` that pass the ``valid`` check.

    Matches with the same ``identity`` are one entity. ``clue`` is a cheap prefilter regex that occurs in every match.
    """

    name: str
    pattern: str
    clue: str = ""
    valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(regexp_extract_all(reverse(match), lit("[0-9]"), 0), luhn_value)
    checksum = aggregate(values, lit(0), lambda total, value: total + value)
    return length(_extract_digits(match)).between(16, 19) & (checksum % 10 == 0)


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(8, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear and avoid stack
# overflows on long runs of letters or digits.
PERSONAL_DATA = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityKind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]", _is_ip_address),
    EntityKind("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card, _extract_digits),
    EntityKind(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _is_phone, _extract_digits
    ),
)


def word_stem(term: Column) -> Column:
    """Return the term's first three characters followed by ``*``. This is the default generalisation."""
    return concat(substring(term, 1, 3), lit("*"))


def sanitise(
    docs: DataFrame,
    *,
    kinds: Sequence[EntityKind] = PERSONAL_DATA,
    generalise: Callable[[Column], Column] = word_stem,
    max_disclosure: float = 0.9,
    min_support: int = 2,
) -> DataFrame:
    """Add ``spans`` (start, end, kind, replacement) and ``sanitised_text`` to every document.

    Each entity mention is replaced with the name of its kind. A term anywhere in the same document discloses the
    entity if its disclosure exceeds ``max_disclosure`` and the two co-occur in at least ``min_support`` documents.
    Such a term is replaced throughout the document: with its generalisation if that discloses none of those
    entities, and otherwise with a placeholder. Terms are compared in lowercase.

    Spans use code point offsets, are end-exclusive and are sorted by start; spans of different kinds may overlap.
    Documents without mentions, including null and empty texts, are unchanged. Every row is returned and counted as
    a document, even if its id is null or duplicated. An entity mentioned in every document has no disclosing terms.
    """
    text = text_or_empty()
    mentions_by_kind = [_find_mentions(text, kind) for kind in kinds]
    has_mentions = reduce(
        or_, (size(kind_mentions) > 0 for kind_mentions in mentions_by_kind)
    )
    mentions = sort_array(concat(*mentions_by_kind))

    texts = repartition_if_small(docs).select("doc_id", "text")
    n_documents = texts.count()

    def exceeds_max_disclosure(n_both: Column) -> Column:
        information_content = log2(n_documents / col("n_entity"))
        pmi = information_content + log2(n_both / col("n_form"))
        return (
            (n_both >= min_support)
            & (information_content > 0)
            & (pmi > max_disclosure * information_content)
        )

    doc_contents = materialize(
        _extract_entities_and_terms(
            texts.where(has_mentions), _tokenise(text, mentions)
        )
    )
    entities = materialize(_frequent_entities(doc_contents, min_support))
    forms = _explode_term_forms(
        doc_contents.join(entities, "key", "left_semi"), generalise
    )
    forms = join_dimension(
        forms, _count_term_forms(texts, generalise, min_support), "form", costly=True
    )
    # Prune only the pairs that stay within the threshold even at their maximum possible co-occurrence count.
    candidate_pairs = forms.join(entities, "key").where(
        exceeds_max_disclosure(least("n_entity", "n_form"))
    )
    cooccurrences = materialize(
        candidate_pairs.withColumn("pair", xxhash64("entity", "form"))
    )
    pair_counts = cooccurrences.groupBy("pair", "n_entity", "n_form").agg(
        F.sum("copies").alias("n_both")
    )
    disclosing_pairs = materialize(
        pair_counts.where(exceeds_max_disclosure(col("n_both"))).select("pair")
    )

    mentions_col = unique_column_name(docs, "mentions")
    replacements_col = unique_column_name(docs, "verdicts")
    pii_docs = docs.where(has_mentions).withColumn(mentions_col, mentions)
    pii_docs = join_document_results(
        pii_docs,
        materialize(_choose_replacements(cooccurrences, disclosing_pairs, generalise)),
        replacements_col,
    )
    spans = _redaction_spans(
        col(mentions_col), _tokenise(text, col(mentions_col)), col(replacements_col)
    )
    pii_docs = pii_docs.withColumn("spans", spans).drop(mentions_col, replacements_col)
    pii_docs = pii_docs.withColumn("sanitised_text", replace_spans(text, col("spans")))
    clean_docs = docs.where(~has_mentions).withColumns(
        {"spans": array().cast(_SPANS_TYPE), "sanitised_text": col("text")}
    )
    return pii_docs.union(clean_docs)


def _token_struct(match: Column, kind: str | None, value: Column) -> Column:
    kind_column = lit(kind).cast("string").alias("kind")
    return struct(
        match.start.alias("start"),
        match.end.alias("end"),
        kind_column,
        value.alias("value"),
    )


def _find_mentions(text: Column, kind: EntityKind) -> Column:
    matches = F.filter(
        find_match_spans(text, kind.pattern), lambda match: kind.valid(match.value)
    )
    mentions = transform(
        matches,
        lambda match: _token_struct(match, kind.name, kind.identity(match.value)),
    )
    return when(text.rlike(kind.clue), mentions).otherwise(array())


def _tokenise(text: Column, mentions: Column) -> Column:
    """Return the mentions and the terms outside them, sorted by start offset. Terms have a null ``kind``."""

    def drop_terms_in_mentions(tokens: Column) -> Column:
        mention_ends = transform(
            tokens, lambda token: when(token.kind.isNull(), 0).otherwise(token.end)
        )
        tokens_or_null = zip_with(
            tokens,
            prefix_scan(mention_ends, greatest),
            lambda token, max_end: when(
                token.kind.isNotNull() | (token.start >= max_end), token
            ),
        )
        return F.filter(tokens_or_null, lambda token: token.isNotNull())

    terms = transform(
        find_match_spans(text, TERM_PATTERN),
        lambda match: _token_struct(match, None, lower(match.value)),
    )
    # The sort is stable, so a mention precedes a term with the same start offset.
    sorted_tokens = array_sort(concat(mentions, terms), lambda a, b: a.start - b.start)
    return let(sorted_tokens, drop_terms_in_mentions)


def _extract_entities_and_terms(docs: DataFrame, tokens: Column) -> DataFrame:
    """Return the row count (``copies``) and the distinct ``entities`` and ``terms`` for each document ``key``."""

    def deduplicate_tokens(doc_tokens: Column) -> Column:
        mentions = F.filter(doc_tokens, lambda token: token.kind.isNotNull())
        entities = transform(
            mentions, lambda mention: xxhash64(mention.kind, mention.value)
        )
        terms = F.filter(doc_tokens, lambda token: token.kind.isNull())["value"]
        return array(
            struct(
                array_distinct(entities).alias("entities"),
                array_distinct(terms).alias("terms"),
            )
        )

    extracted = docs.select(document_key().alias("key"), "text").select(
        "key", inline(let(tokens, deduplicate_tokens))
    )
    agg_exprs = (first(name).alias(name) for name in ("entities", "terms"))
    return extracted.groupBy("key").agg(count("*").alias("copies"), *agg_exprs)


def _frequent_entities(doc_contents: DataFrame, min_support: int) -> DataFrame:
    """Return one row per document and ``entity`` whose document frequency (``n_entity``) meets ``min_support``.

    Entities that occur in exactly the same documents are disclosed by the same terms, so they are merged. This
    keeps a duplicated contact directory from producing a row for every combination of address and name.
    """
    doc_entities = doc_contents.select(
        "key", "copies", explode("entities").alias("identity")
    )
    entity_counts = doc_entities.groupBy("identity").agg(
        F.sum("copies").alias("n_entity"), bit_xor(xxhash64("key")).alias("entity")
    )
    frequent_entities = entity_counts.where(col("n_entity") >= min_support)
    return (
        join_dimension(doc_entities, frequent_entities, "identity")
        .drop("identity")
        .distinct()
    )


def _explode_term_forms(
    doc_contents: DataFrame, generalise: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per document and ``form``: an original term (``written`` is true) or a generalisation."""
    terms = col("terms")
    generalisations = array_except(
        transform(terms, lambda term: generalise(term)), terms
    )
    forms = doc_contents.select(
        "key",
        size(terms).alias("n_terms"),
        concat(terms, generalisations).alias("forms"),
    )
    forms = forms.select("key", "n_terms", posexplode("forms").alias("place", "form"))
    return forms.select("key", "form", (col("place") < col("n_terms")).alias("written"))


def _count_term_forms(
    docs: DataFrame, generalise: Callable[[Column], Column], min_support: int
) -> DataFrame:
    """Return each term or generalisation (``form``) whose document frequency (``n_form``) meets ``min_support``."""
    raw_terms = array_distinct(regexp_extract_all("text", lit(TERM_PATTERN), 0))
    forms = let(
        transform(raw_terms, lambda term: lower(term)),
        lambda terms: array_union(
            terms, transform(terms, lambda term: generalise(term))
        ),
    )
    form_counts = (
        docs.select(explode(forms).alias("form"))
        .groupBy("form")
        .agg(count("*").alias("n_form"))
    )
    return form_counts.where(col("n_form") >= min_support)


def _choose_replacements(
    cooccurrences: DataFrame,
    disclosing_pairs: DataFrame,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Collect each document's disclosing terms with their safe generalisation, or null where there is none."""
    terms = cooccurrences.where("written").select(
        "key", "entity", "pair", col("form").alias("term")
    )
    terms = terms.withColumn("general", generalise(col("term")))
    disclosing_terms = join_dimension(
        terms, disclosing_pairs, "pair", "left_semi"
    ).withColumn("pair", xxhash64("entity", "general"))
    flagged_terms = join_dimension(
        disclosing_terms,
        disclosing_pairs.withColumn("still_reveals", lit(True)),
        "pair",
        "left",
        costly=True,
    )
    safe_form = when(count("still_reveals") == 0, first("general"))
    replacements = flagged_terms.groupBy("key", "term").agg(safe_form.alias("general"))
    return replacements.groupBy("key").agg(
        collect_list(struct("term", "general")).alias("found")
    )


def _span_struct(token: Column, kind: Column, replacement: Column) -> Column:
    replacement_text = coalesce(replacement, concat(lit("["), upper(kind), lit("]")))
    return struct(
        token.start.alias("start"),
        token.end.alias("end"),
        kind.alias("kind"),
        replacement_text.alias("replacement"),
    )


def _redaction_spans(mentions: Column, tokens: Column, replacements: Column) -> Column:
    mention_spans = transform(
        mentions, lambda mention: _span_struct(mention, mention.kind, lit(None))
    )
    term_spans = _term_spans(
        F.filter(tokens, lambda token: token.kind.isNull()), replacements
    )
    return when(replacements.isNull(), mention_spans).otherwise(
        sort_array(concat(mention_spans, term_spans))
    )


def _term_spans(terms: Column, replacements: Column) -> Column:
    """Return the spans of terms with a replacement rule. Sorting puts each rule just before its term's occurrences."""

    def make_entry(
        term: Column, start: Column, end: Column, generalisation: Column
    ) -> Column:
        return struct(
            term.alias("term"),
            start.alias("start"),
            end.alias("end"),
            generalisation.alias("general"),
        )

    def apply_rules(entries: Column) -> Column:
        def to_span(entry: Column, rule_position: Column) -> Column:
            rule = get(entries, rule_position - 1)
            kind = when(rule.general.isNull(), REMOVED).otherwise(GENERALISED)
            return when(
                (entry.start >= 0) & (rule.term == entry.term),
                _span_struct(entry, kind, rule.general),
            )

        rule_positions = transform(
            entries, lambda entry, index: when(entry.start < 0, index + 1).otherwise(0)
        )
        return F.filter(
            zip_with(entries, prefix_scan(rule_positions, greatest), to_span),
            lambda span: span.isNotNull(),
        )

    rules = transform(
        replacements, lambda rule: make_entry(rule.term, lit(-1), lit(-1), rule.general)
    )
    occurrences = transform(
        terms,
        lambda token: make_entry(
            token.value, token.start, token.end, lit(None).cast("string")
        ),
    )
    return let(sort_array(concat(rules, occurrences)), apply_rules)
