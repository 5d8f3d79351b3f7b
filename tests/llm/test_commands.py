"""CLI tests, from raw documents to packed sequences. The credential, email address and chat are synthetic."""

import json
import os

import numpy as np
import pytest

from feedmart.llm.cli import main
from feedmart.llm.inputs import TEXT_TABLE_SCHEMAS, TOKENIZER_FILE
from tests.llm.conftest import FOOTER, QUESTION
from tests.llm.support import collect_column_by_id, documents, generate_random_text
from tests.support import values


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands '@' to `tmp_path` and returns the JSON output or a non-zero exit code."""

    def run_command(command):
        exit_code = main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return exit_code or json.loads(capsys.readouterr().out)

    return run_command


def test_document_commands_end_to_end(spark, run, tmp_path, odd_texts_dir):
    texts = [
        "too short",
        f"{generate_random_text(1, 30)} password=madeupmadeup someone@example.org\n{FOOTER}",
        f"{generate_random_text(2, 30)} {QUESTION}\n{FOOTER}",
        generate_random_text(3, 40),
        generate_random_text(3, 30),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/raw")
    (tmp_path / "key").write_text("not a real secret\n")
    assert run("drop-repetitive @raw --out @sound") == {"rows": 4}
    assert run("drop-lines @sound --min-documents 2 --out @trimmed") == {"rows": 4}
    assert run("drop-copies @trimmed --threshold 0.7 --out @distinct") == {"rows": 3}
    assert run(
        f"decontaminate @distinct --benchmark {odd_texts_dir}/benchmark.parquet --out @clean"
    ) == {"rows": 2}
    assert run("redact-secrets @clean --out @redacted") == {"rows": 2}
    assert run("pseudonymise @redacted --secret-file @key --out @safe") == {"rows": 2}
    sanitised_texts = collect_column_by_id(
        spark.read.parquet(f"{tmp_path}/safe"), "text"
    )
    prefix, email = sanitised_texts[1].rsplit(" ", 1)
    assert (prefix, sanitised_texts[3]) == (
        f"{generate_random_text(1, 30)} [SECRET]",
        texts[3],
    )
    assert email.endswith(".org") and email != "someone@example.org"

    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    assert (
        run(
            f"pack @safe --tokenizer {tokenizer_path} --end-id 0 --capacity 100 --out @packed"
        )["rows"]
        > 1
    )
    assert max(values(spark.read.parquet(f"{tmp_path}/packed"), "n_tokens")) == 100


def test_chat_licence_and_token_commands(spark, run, tmp_path):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello")]
    spark.createDataFrame(turns, TEXT_TABLE_SCHEMAS["conversations"]).write.parquet(
        f"{tmp_path}/turns"
    )
    assert run("format-chats @turns --out @chats") == {"rows": 1}

    files = [("tools", "LICENSE", "MIT License"), ("tools", "src/main.c", "")]
    spark.createDataFrame(files, "repo string, path string, text string").write.parquet(
        f"{tmp_path}/files"
    )
    assert run("scan-licences @files --out @licences") == {"rows": 2}
    assert values(spark.read.parquet(f"{tmp_path}/licences"), "licence") == [
        "MIT",
        "MIT",
    ]

    (tmp_path / "tokens").mkdir()
    np.array([1, 2, 9, 3, 9], "<u4").tofile(tmp_path / "tokens/first.bin")
    assert run("count-tokens @tokens --end-id 9 --id-type <u4 --out @counts") == {
        "rows": 2
    }
    assert values(spark.read.parquet(f"{tmp_path}/counts"), "n_tokens") == [1, 2]


def test_invalid_arguments_write_nothing(run, tmp_path):
    assert run("drop-repetitive @raw --out @") == 2
    assert run("drop-copies @raw --threshold 2 --out @result") == 2
    assert run("pseudonymise @raw --secret-file @missing --out @result") == 2
    assert list(tmp_path.iterdir()) == []
