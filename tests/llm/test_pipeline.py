from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from matinee.llm.corpus import DOCUMENT_COLUMNS
from matinee.session import create_small_df
from matinee.sources.scratch import materialize
from tests.llm.corpora import (
    LABELS_SCHEMA,
    make_documents,
    junk,
    make_edge_case_documents,
    prose,
)

PACKED_COLUMNS = [
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
]


def test_pipeline_packs_subset_of_input_documents(spark, corpus, texts):
    packed = corpus_pipeline.run(spark, corpus)
    ids = {row.doc_id for row in packed.collect()}
    assert (
        packed.columns == PACKED_COLUMNS
        and ids <= {doc_id for doc_id, _ in texts}
        and bool(ids) == bool(texts)
    )


def test_each_stage_applies_its_transformation(spark, store):
    long_text = prose(100, 2000)
    edge_cases = [
        junk(101),
        "too short",
        long_text,
        long_text.replace("\n", " ") + " more",
    ]
    good_texts = [
        f"{prose(seed)}\nShare page {seed} with a friend" for seed in range(40)
    ]
    docs = make_documents(
        spark, [*good_texts, *edge_cases, *map(junk, range(200, 230))]
    )
    labels = create_small_df(
        spark,
        [(i, int(i < 40), 0) for i in [*range(30), *range(44, 74)]],
        LABELS_SCHEMA,
    )
    data_dir = store(documents=docs, labels=labels)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs.append({row.doc_id: row for row in docs.collect()})
    filtered, cleaned, deduplicated, mixed, packed = stage_outputs
    assert set(filtered) == set(cleaned) == {*range(40), 42, 43}
    assert [cleaned[seed].text for seed in range(40)] == [
        good_texts[0],
        *map(prose, range(1, 40)),
    ]
    assert all(row.n_chars == len(row.text) for row in cleaned.values())
    assert set(deduplicated) == {*range(40), 42}
    assert set(packed) == set(mixed) < set(deduplicated)


def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, odd_corpus
):
    docs = make_edge_case_documents(spark).withColumn(
        "n_tokens", create_map(lit(1), lit(2))
    )
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, odd_corpus).toArrow()
        assert len(result) and result.column_names == (
            PACKED_COLUMNS if "packing" in name else list(DOCUMENT_COLUMNS)
        )
