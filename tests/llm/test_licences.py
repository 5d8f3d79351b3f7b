"""Tests for text-based licence detection and inheritance from the nearest ancestor directory. All files are synthetic."""

import math
import textwrap
from collections import Counter
from importlib import resources

import pytest

from feedmart.frames import create_df_from_records
from feedmart.llm.licence_templates import ALL_RIGHTS_RESERVED, load_builtin_templates
from feedmart.llm.licences import detect_file_licences
from feedmart.llm.tfidf import find_nearest_templates
from tests.llm.support import (
    assert_clashing_columns_survive,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, large_data_paths, collect_tuples

GPL_HEADER = """/* Copyright (C) 2020 Somebody. All rights reserved.
 *
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the Licence, or (at your option) any later version.
 */
int main() { return 0; }"""

MIT_TERMS = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""
BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

{}THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
BSD_THIRD_CLAUSE = """3. Neither the name of Somebody Inc. nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.

"""
GNU_TERMS = """This program is free software; you can redistribute it and/or
modify it under the terms of the GNU {}General Public
License as published by the Free Software Foundation; either
version {} of the License, or (at your option) any later version."""


def files(spark, rows):
    records = (
        {"repo": repo, "path": path, "text": text} for repo, path, text, *_ in rows
    )
    return create_df_from_records(
        spark, records, "repo string, path string, text string"
    )


def detect_licences(spark, texts, path):
    rows = [(name, path, text) for name, text in texts.items()]
    return dict(
        collect_tuples(detect_file_licences(files(spark, rows)), "repo", "licence")
    )


def read_licence_text(licence):
    return (
        resources.files("feedmart.llm") / "licence_texts" / f"{licence}.txt"
    ).read_text(encoding="utf-8")


def test_cosine_similarity_matches_reference_implementation(spark):
    templates = {"a": "red fish blue fish", "b": "one red boat", "c": "blue boat"}
    passages = {1: "red fish", 2: "blue boat blue boat and more", 3: "nothing shared"}

    def count_terms(text):
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    def vectorize(text):
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(n)) * (math.log(4 / (1 + doc_freq[term])) + 1)
            for term, n in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    def find_nearest(text):
        weights = vectorize(text).items()
        similarities = {
            label: sum(w * vectorize(template)[term] for term, w in weights)
            for label, template in templates.items()
        }
        return max(similarities, key=similarities.get), pytest.approx(
            max(similarities.values())
        )

    result = find_nearest_templates(
        spark.createDataFrame(passages.items(), "passage int, text string"),
        spark.createDataFrame(templates.items(), "label string, text string"),
    )
    assert sorted(collect_tuples(result)) == [
        (1, *find_nearest(passages[1])),
        (2, *find_nearest(passages[2])),
    ]


def test_detects_every_template_in_licence_file_with_copyright_line(spark):
    templates = collect_tuples(load_builtin_templates(spark))
    copyright_line = "Copyright (c). All rights reserved.\n\n"
    rows = [
        (licence, f"{i}/COPYING", copyright_line + text)
        for i, (licence, text) in enumerate(templates)
    ]
    assert [
        row
        for row in collect_tuples(
            detect_file_licences(files(spark, rows)), "repo", "licence"
        )
        if row[0] != row[1]
    ] == []


def test_detects_headers_at_any_position_and_ignores_unrelated_text(spark):
    expected = {
        GPL_HEADER: "GPL-2.0",
        "# SPDX-License-Identifier: BSD-3-Clause\nimport os": "BSD-3-Clause",
        f"{generate_random_text(1, 300_000)}. Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Some words. Released under the MIT License. More words.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Some words.\nAll rights reserved.": ALL_RIGHTS_RESERVED,
        "She lost her driving licence and asked for permission to walk.": None,
        "Licensed under the Frobnicator Community License.": None,
    }
    rows = [(text, "file.txt", text) for text in expected]
    assert (
        dict(
            collect_tuples(detect_file_licences(files(spark, rows)), "repo", "licence")
        )
        == expected
    )


def test_detects_multiline_header_in_long_file(spark):
    notices = {
        "MIT": MIT_TERMS,
        "BSD-2-Clause": BSD_TERMS.format(""),
        "BSD-3-Clause": BSD_TERMS.format(BSD_THIRD_CLAUSE),
        "GPL-2.0": GNU_TERMS.format("", 2),
    }
    body = "\n".join(
        f"check(version, software, conditions, '{generate_random_text(seed, 6)}')"
        for seed in range(300)
    )
    texts = {}
    for licence, notice in notices.items():
        paragraphs = [
            "Copyright 2020 Somebody. All rights reserved.",
            *notice.split("\n\n"),
        ]
        wrapped = "\n\n".join(textwrap.fill(paragraph, 60) for paragraph in paragraphs)
        for comment_prefix in ("", "# ", "// ", " * "):
            header = "\n".join(comment_prefix + line for line in wrapped.split("\n"))
            texts[f"{licence} {comment_prefix}on top"] = f"{header}\n\n{body}"
            texts[f"{licence} {comment_prefix}amid code"] = (
                f"{body}\n{header}\n{body}".replace("\n", "\r\n")
            )
    assert detect_licences(spark, texts, "file.c") == {
        name: name.split()[0] for name in texts
    }


def test_full_licence_texts_are_not_misclassified_as_licences_they_cite(spark):
    names = "Apache-2.0 CC0-1.0 EPL-2.0 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 MPL-1.1 MPL-2.0".split()
    texts = {name: read_licence_text(name) for name in names}
    texts |= {
        f"{name} with a preface": f"Copyright Somebody\n\n{generate_random_text(1, 40)}\n\n{texts[name]}"
        for name in names
    }
    texts |= {
        f"{name} without appendix": texts[name].split("END OF TERMS")[0]
        for name in ("Apache-2.0", "GPL-3.0")
    }
    texts["Apache-2.0 before a bundled one"] = (
        f"{texts['Apache-2.0']}\n\n{generate_random_text(2, 2000)}\n\n{MIT_TERMS}"
    )
    assert detect_licences(spark, texts, "LICENSE") == {
        name: name.split()[0] for name in texts
    }


@pytest.mark.parametrize("path", ["LICENSE", "file.c"])
def test_prefers_clearly_higher_similarity_over_longer_passage(spark, path):
    text = "It was formerly under the GNU Lesser General Public License, version 2.1.\n\nSPDX-License-Identifier: MIT"
    assert detect_licences(spark, {"changed": text}, path) == {"changed": "MIT"}


def test_detection_is_independent_of_line_wrapping(spark):
    texts = {}
    for licence, variant in {
        "LGPL-3.0": "Lesser ",
        "AGPL-3.0": "Affero ",
        "GPL-3.0": "",
    }.items():
        header = textwrap.indent(GNU_TERMS.format(variant, 3), " * ")
        texts[f"{licence} on top"] = f"/*\n{header}\n */\nint main();"
        texts[f"{licence} amid words"] = (
            f"{generate_random_text(1, 300)}\n{header}\n{generate_random_text(2, 300)}"
        )
    notices = {
        "LGPL-3.0": "This file is made available under the GNU Lesser General Public License, version 3.",
        "CC-BY-NC-4.0": "Licensed under the Creative Commons Attribution NonCommercial 4.0 International terms.",
    }
    for licence, notice in notices.items():
        for pos in (pos for pos, character in enumerate(notice) if character == " "):
            texts[f"{licence} wrapped at {pos}"] = (
                f"{generate_random_text(3, 300)}.\n{notice[:pos]}\n{notice[pos + 1 :]}"
            )
    assert detect_licences(spark, texts, "file.c") == {
        name: name.split()[0] for name in texts
    }


def test_inherits_licence_from_nearest_ancestor_including_edge_cases(spark):
    rows = [
        ("r", "LICENSE", "MIT License", "MIT", "licence_file", "LICENSE"),
        ("r", "a/b/c/deep.py", None, "MIT", "inherited", "LICENSE"),
        ("r", "a/b/c/deep.py", None, "MIT", "inherited", "LICENSE"),
        ("r", "a/own.c", GPL_HEADER, "GPL-2.0", "header", "a/own.c"),
        ("r", "a/reserved.c", "// All rights reserved.", "MIT", "inherited", "LICENSE"),
        ("r", "a/license.py", "", "MIT", "inherited", "LICENSE"),
        (
            "r",
            "lib/LICENSE-APACHE",
            "Apache License, Version 2.0",
            "Apache-2.0",
            "licence_file",
            "lib/LICENSE-APACHE",
        ),
        ("r", "lib/Licence.md", "ISC License", "ISC", "licence_file", "lib/Licence.md"),
        (
            "r",
            "./lib//x/y.rs",
            "",
            "Apache-2.0 AND ISC",
            "inherited",
            "lib/LICENSE-APACHE",
        ),
        ("r", "library/z.rs", "", "MIT", "inherited", "LICENSE"),
        ("r", "vendor/COPYING", None, "NOASSERTION", "licence_file", "vendor/COPYING"),
        ("r", "vendor/v.c", "", "NOASSERTION", "inherited", "vendor/COPYING"),
        ("r", None, "", None, "none", None),
        ("other", "lib/x.rs", "", None, "none", None),
        (None, "LICENSE", "ISC License", "ISC", "licence_file", "LICENSE"),
        (None, "n.c", "", "ISC", "inherited", "LICENSE"),
    ]
    with large_data_paths(spark):
        result = detect_file_licences(
            with_clashing_columns(files(spark, rows)).selectExpr(
                "*", "1 AS licence", "2 AS folder"
            )
        )
        assert_same_rows(
            collect_tuples(result, "repo", "path", "licence", "basis", "stated_in"),
            [r[:2] + r[3:] for r in rows],
        )
        assert_clashing_columns_survive(result)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert detect_file_licences(files(spark, [])).collect() == []
