"""Smoke test for the example in the feedmart.llm README."""

import re
from pathlib import Path

import feedmart.llm


def test_readme_example_writes_full_sequences(spark, data_root, tmp_path):
    readme = (
        Path(feedmart.llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    )
    example = re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1]
    exec(
        example.replace('"dataset/', f'"{data_root}/sf0.001/').replace(
            '"sequences"', f'"{tmp_path}/out"'
        ),
        {},
    )
    sequences_df = spark.read.parquet(f"{tmp_path}/out")
    assert sequences_df.selectExpr(
        "max(length(ids)) = 4096 AND avg(n_tokens) > 1000"
    ).first()[0]
