"""Run one training data preparation step: read a Parquet table, write a new one and print its row count as JSON.

The output directory must not already exist. Exits with status 2 on an invalid argument.
"""

from __future__ import annotations

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedmart.llm import (
    chats,
    decontamination,
    jaccard_join,
    licences,
    lines,
    packing,
    repetition,
    secret_scan,
    surrogates,
    token_files,
)
from feedmart.llm.tokens import TokenizerConfig
from feedmart.session import start_session
from feedmart.storage import exists, scratch_scope

_OPTIONS: dict[str, dict[str, Any]] = {
    "source": {"help": "path of the input"},
    "--out": {"required": True, "help": "new folder for the result"},
    "--min-documents": {
        "type": int,
        "default": lines.LineDedupRules.min_documents,
        "help": "from how many a line recurs",
    },
    "--threshold": {
        "type": float,
        "default": jaccard_join.SimilarityConfig.threshold,
        "help": "least Jaccard similarity",
    },
    "--benchmark": {"required": True, "help": "Parquet table of item_id and text"},
    "--cut": {
        "action": "store_true",
        "help": "remove only the passages and keep their documents",
    },
    "--secret-file": {
        "required": True,
        "type": Path,
        "help": "local file with the key of the surrogates",
    },
    "--tokenizer": {
        "required": True,
        "type": Path,
        "help": "local file of the tokenizers library",
    },
    "--end-id": {
        "required": True,
        "type": int,
        "help": "the id that follows every document",
    },
    "--capacity": {
        "type": int,
        "default": packing.SEQUENCE_TOKENS,
        "help": "tokens per sequence",
    },
    "--id-type": {
        "default": token_files.TokenFormat.id_type,
        "help": "NumPy type of the ids in the files",
    },
}


def _drop_repetitive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop documents that are too short or repetitive."""
    return repetition.drop_repetitive(spark.read.parquet(args.source))


def _deduplicate_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate lines across documents, keeping each recurring line in only one document."""
    rules = lines.LineDedupRules(min_documents=args.min_documents)
    return lines.drop_recurring_lines(spark.read.parquet(args.source), rules)


def _deduplicate_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    similarity_config = jaccard_join.SimilarityConfig(threshold=args.threshold)
    return jaccard_join.drop_near_duplicates(
        spark.read.parquet(args.source), similarity_config
    )


def _decontaminate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    decontaminate = (
        decontamination.cut_contamination
        if args.cut
        else decontamination.drop_contaminated
    )
    return decontaminate(
        spark.read.parquet(args.source), spark.read.parquet(args.benchmark)
    )


def _redact_secrets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace credentials, including encoded ones, with a redaction marker."""
    return secret_scan.redact_secrets(spark.read.parquet(args.source))


def _pseudonymise(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace PII with surrogate values of the same type."""
    secret = args.secret_file.read_text(encoding="utf-8").strip()
    return surrogates.with_surrogates(spark.read.parquet(args.source), secret)


def _scan_licences(spark: SparkSession, args: Namespace) -> DataFrame:
    """Detect the licence of each file in a table of repo, path and text."""
    return licences.detect_file_licences(spark.read.parquet(args.source))


def _format_chats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Render conversations that are not a prefix of another, from a table of conv_id, turn, role and text."""
    return chats.format_chats(spark.read.parquet(args.source))


def _pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tokenise documents and pack them into training sequences."""
    tokenizer_config = TokenizerConfig.from_file(
        args.tokenizer.name, args.end_id, str(args.tokenizer.parent)
    )
    pieces = packing.split_documents(
        spark.read.parquet(args.source), tokenizer_config, args.capacity
    )
    return packing.assemble_sequences(
        packing.pack_pieces(pieces, args.capacity), args.capacity
    )


def _count_tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the tokens of each document in a directory of flat .bin token files."""
    return token_files.read_document_lengths(
        spark, args.source, token_files.TokenFormat(args.end_id, args.id_type)
    )


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], DataFrame], Sequence[str]]
] = {
    "drop-repetitive": (_drop_repetitive, ()),
    "drop-lines": (_deduplicate_lines, ("--min-documents",)),
    "drop-copies": (_deduplicate_documents, ("--threshold",)),
    "decontaminate": (_decontaminate, ("--benchmark", "--cut")),
    "redact-secrets": (_redact_secrets, ()),
    "pseudonymise": (_pseudonymise, ("--secret-file",)),
    "scan-licences": (_scan_licences, ()),
    "format-chats": (_format_chats, ()),
    "pack": (_pack, ("--tokenizer", "--end-id", "--capacity")),
    "count-tokens": (_count_tokens, ("--end-id", "--id-type")),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m feedmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in ("source", "--out", *options):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, clean up its scratch space and return its exit status."""
    args = _build_parser().parse_args(argv)
    spark = start_session()
    try:
        # Fail fast: operators do most of their work before the write would detect an existing output path.
        if exists(spark, args.out):
            raise ValueError(f"{args.out} exists already")
        with scratch_scope(spark):
            args.handler(spark, args).write.parquet(args.out)
    except (ValueError, FileNotFoundError) as error:
        print(f"feedmart.llm: {error}", file=sys.stderr)
        return 2
    print(json.dumps({"rows": spark.read.parquet(args.out).count()}))
    return 0
