"""Tests that each corpus pipeline stage correctly transforms the output of the previous stage."""

import pytest

import corpus_pipeline
from feedmart.frames import create_df_from_records
from feedmart.llm.inputs import TEXT_TABLE_SCHEMAS
from feedmart.storage import scratch_table
from tests.llm.conftest import FOOTER, QUESTION
from tests.llm.support import (
    assert_clashing_columns_survive,
    collect_column_by_id,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import values


def test_each_stage_removes_its_target_defect(spark, odd_texts_dir):
    texts = {
        1: generate_random_text(1, 100),
        2: "buy now " * 50,
        3: None,
        **{
            doc_id: f"{generate_random_text(doc_id, 40)}\n{FOOTER}"
            for doc_id in (4, 5, 6)
        },
        7: generate_random_text(7, 200),
        8: generate_random_text(7, 198),
        9: f"{generate_random_text(9, 40)} {QUESTION}",
        10: f"{FOOTER}\ntoo short",
    }
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*texts.items(), (1, texts[1])]
    ]
    docs_df = create_df_from_records(spark, rows, TEXT_TABLE_SCHEMAS["documents"])
    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = scratch_table(stage(spark, docs_df, odd_texts_dir))
        assert docs_df.dtypes == input_dtypes
        ids_by_stage[name] = values(docs_df, "doc_id")

    assert ids_by_stage == {
        "quality_rules": [1, 1, 4, 5, 6, 7, 8, 9],
        "line_dedup": [1, 1, 4, 5, 6, 7, 8, 9],
        "near_duplicates": [1, 4, 5, 6, 7, 9],
        "decontamination": [1, 4, 5, 6, 7],
    }
    final_texts = collect_column_by_id(docs_df, "text")
    assert final_texts == {
        1: texts[1],
        4: generate_random_text(4, 40),
        5: generate_random_text(5, 40),
        6: texts[6],
        7: texts[7],
    }
    assert collect_column_by_id(docs_df, "n_chars") == {
        doc_id: len(text) for doc_id, text in final_texts.items()
    }


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [3, 3, None]),
        ("line_dedup", [1, 2, 3, 3, None]),
        ("near_duplicates", [1, 2, 3, None]),
        ("decontamination", [1, 2, 3, 3, None]),
        ("packing", [1, 2, 3, 3, None]),
    ],
)
def test_stage_handles_nulls_duplicate_rows_and_clashing_columns(
    spark, odd_texts_dir, name, kept_ids
):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_random_text(1, 30)),
        (3, generate_random_text(1, 30)),
        (None, generate_random_text(2, 30)),
    ]
    docs_df = create_df_from_records(
        spark,
        ({"doc_id": doc_id, "text": text} for doc_id, text in rows),
        TEXT_TABLE_SCHEMAS["documents"],
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, with_clashing_columns(docs_df), odd_texts_dir
    )
    assert values(result, "doc_id") == kept_ids
    if name != "packing":
        assert_clashing_columns_survive(result)


def test_end_to_end_on_edge_case_documents(spark, odd_texts_dir):
    assert set(values(corpus_pipeline.run(spark, odd_texts_dir), "doc_id")) == {
        17,
        20,
        23,
        26,
        29,
        32,
        41,
        50,
    }


def test_empty_input_produces_empty_output(spark, no_texts_dir):
    assert corpus_pipeline.run(spark, no_texts_dir).collect() == []
