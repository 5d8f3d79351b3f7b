"""Test data builders and shared assertions for the document operators."""

import random

from feedmart.frames import create_df_from_records
from feedmart.plain_sql import load_plain_sql
from tests.support import assert_same_rows, connect_duckdb, collect_tuples

# Column names that collide with the operators' temporary columns or require quoting.
CLASHING_COLUMNS = "key row keep position line digest size node found serial kind split piece pool length count first a.b `q`".split()


def documents(spark, texts, ids=None):
    """Create a documents DataFrame from `texts`, with ids starting at 0 unless `ids` is given."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_df_from_records(
        spark,
        ({"doc_id": doc_id, "text": text} for doc_id, text in rows),
        "doc_id bigint, text string",
    )


def with_clashing_columns(df):
    literals = [
        f"'extra' AS `{name.replace('`', '``')}`"
        for name in CLASHING_COLUMNS
        if name not in df.columns
    ]
    return df.selectExpr("*", *literals)


def assert_clashing_columns_survive(result_df):
    rows = result_df.toArrow().to_pylist()
    assert rows and all(
        row[name] == "extra" for row in rows for name in CLASHING_COLUMNS
    )


def generate_random_text(seed, n_words):
    """Generate random words whose n-grams are effectively unique, both within a text and across seeds."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**7)}" for _ in range(n_words))


def collect_column_by_id(df, column):
    return dict(collect_tuples(df, "doc_id", column))


def assert_matches_text_sql(df, data_dir, query_name):
    """Assert that `df` matches the named SQL query's DuckDB result, comparing only the query's columns."""
    expected = connect_duckdb(data_dir).sql(load_plain_sql(query_name))
    assert_same_rows(collect_tuples(df, *expected.columns), expected.fetchall())
