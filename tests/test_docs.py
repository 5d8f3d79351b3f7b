"""Tests that the documentation stays in sync with the code."""

import json
import re
from pathlib import Path

from feedmart.ready_made import discover_queries

REPO_ROOT = Path(__file__).parents[1]


def test_all_predefined_queries_are_documented():
    queries_doc = (REPO_ROOT / "docs/queries.md").read_text(encoding="utf-8")
    assert [
        name for name in discover_queries() if f"| `{name}` |" not in queries_doc
    ] == []


def test_readme_library_example_runs(spark, tmp_path, capsys):
    snapshot_path = tmp_path / "lake/messages/2025-03-09/alpha.json"
    snapshot_path.parent.mkdir(parents=True)
    snapshot_path.write_text(
        json.dumps([{"id": 1, "date": None, "message": "night cream"}])
    )
    example = re.search(
        r"```python\n(.*?)```",
        (REPO_ROOT / "README.md").read_text(encoding="utf-8"),
        re.DOTALL,
    )[1]
    exec(re.sub(r'"(tables|lake/messages)"', rf'"{tmp_path}/\1"', example), {})
    assert "night cream" in capsys.readouterr().out
