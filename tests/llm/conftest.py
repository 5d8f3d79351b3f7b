"""Fixtures providing dataset directories of edge-case and empty text tables."""

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmart.llm.inputs import TEXT_TABLE_SCHEMAS
from tests.llm.support import generate_random_text

FOOTER = "Subscribe to our Newsletter today"
QUESTION = "What is the capital of the country that lies north of the Lake Émeraude?"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "\n\n",
    "one",
    "no break space \x00 \x1c control",
    "😀 " * 40,
    "a " * 9,
    f"{generate_random_text(1, 30)}\n{FOOTER}\n{FOOTER}",
    f"  {FOOTER.upper()}\r\n{generate_random_text(2, 30)} | <b> #tag",
    f"{generate_random_text(3, 30)}\n\v{FOOTER}\n",
    *[
        f"{prefix}TÉ à la plage, toujours\n{generate_random_text(seed, 25)}"
        for seed, prefix in enumerate("ÉÉé", 4)
    ],
    f"{generate_random_text(7, 25)} {QUESTION.upper().replace('É', 'é')} {generate_random_text(8, 25)}",
    f"{generate_random_text(9, 25)} {QUESTION.replace(' ', ', ')} two-words {generate_random_text(10, 25)}",
    *[generate_random_text(11, 300)] * 2,
    generate_random_text(11, 300) + " end",
    generate_random_text(12, 30_000) + " " + generate_random_text(12, 50),
]
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": 3 * index - 7, "text": text}
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ],
    "benchmark": [
        {"item_id": item_id, "text": text}
        for item_id, text in [
            (9, QUESTION),
            (10, f"So: {QUESTION}"),
            (9, QUESTION),
            (2, "Two words"),
            (3, None),
            (4, "?!"),
        ]
    ],
    "conversations": [
        {"conv_id": 1, "turn": None, "role": None, "text": None},
        *[{"conv_id": 2, "turn": 5, "role": "user", "text": ""}] * 2,
    ],
}


def _write_text_tables(output_dir, rows_by_table):
    for name, schema in TEXT_TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        parquet.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_texts_dir(spark, tmp_path_factory):
    return _write_text_tables(tmp_path_factory.mktemp("odd-texts"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_texts_dir(spark, tmp_path_factory):
    return _write_text_tables(tmp_path_factory.mktemp("no-texts"), {})
