"""Detect the licence of every file in a collection of repositories, using only built-in Spark functions.

Headers and licence files are matched to templates by TF-IDF cosine similarity. Headers are deduplicated first, so each
is scored once. A file without a header inherits from the nearest ancestor folder that has a licence file. Inheritance
is resolved once per folder, by joining its ancestor paths to the folders that have a licence file.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    max_by,
    min_by,
    nullif,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from feedmart.functions.lambdas import let
from feedmart.llm.columns import null_to_empty, text_digest
from feedmart.llm.licence_templates import ALL_RIGHTS_RESERVED, load_builtin_templates
from feedmart.llm.tfidf import find_nearest_templates
from feedmart.storage import scratch_table

# The SPDX value for a licence that is present but could not be identified.
UNRECOGNISED_LICENCE = "NOASSERTION"

_LICENCE_FILE_PATTERN = (
    r"(?i)(^|/)((mit-|un)?licen[cs]e|copying)([-_][a-z0-9-]+(\.\d+)?|\.(lesser|lib|mit|bsd|apache))?"
    r"(\.(txt|md|rst))?\z"
)
# A header must contain a header keyword. The broader legal keywords identify its other lines and sentences.
_HEADER_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|public domain|permission|redistribut|creative commons|cc[ -]by"
_LEGAL_KEYWORD_PATTERN = rf"{_HEADER_KEYWORD_PATTERN}|distribut|warrant|software|conditions|version|endorse|disclaim"
# A notice continues while these keywords recur. Generic words like "version" would extend it into the file body.
_NOTICE_KEYWORD_PATTERN = rf"{_HEADER_KEYWORD_PATTERN}|warrant|endorse|disclaim"
# Marks the end of one licence in a file that bundles several.
_LAST_CLAUSE_PATTERN = r"IN\W+NO\W+EVENT\W+SHALL|END OF TERMS AND CONDITIONS"
_SYMBOL_ONLY_LINE_PATTERN = r"(?md)^[^\p{L}\p{N}\n]++$"
_PARAGRAPH_BREAK_PATTERN = r"\n\s*\n"
_SENTENCE_BREAK_PATTERN = rf"[.!?]\s++(?![0-9])|{_PARAGRAPH_BREAK_PATTERN}"
# Never split inside a GNU licence name, because its suffix can be the name of a different licence.
_LINE_BREAK_PATTERN = (
    _SENTENCE_BREAK_PATTERN
    + r"|\n(?<!(?i:gnu|lesser|library|affero|general|public)\W{0,80}\n)"
)

# A passage is discarded if another passage's cosine similarity is higher by more than this margin.
_MIN_SCORE_MARGIN = 0.1


def detect_file_licences(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.5
) -> DataFrame:
    """Detect the licence of each file, given its `repo`, `path` and `text`.

    Returns the input columns except `text`, followed by `licence`, `basis`, `cosine` and `stated_in`.

    `templates` has `licence` and `text` columns and defaults to the built-in templates. `basis` is one of:

    - `licence_file`: the file has a name like LICENSE or COPYING. It is matched as a whole, by section, by runs of
      paragraphs and by single paragraph. The first match within 0.1 of the best cosine is selected, since bundled
      licences follow a project's own. The licence is `NOASSERTION` if no match reaches `min_cosine`.
    - `header`: detected from sentences with legal keywords, anywhere in a text of any length. They are matched both
      together and individually, regardless of line wrapping, as is every paragraph and every run of paragraphs or
      sentences that contains a notice. If none of these match, as in code without sentence punctuation, lines and
      runs of lines are the fallback. The longest match within 0.1 of the best cosine is selected, with ties broken
      by licence name.
    - `inherited`: taken from the nearest folder that has licence files. Distinct licences are joined with `AND`.
      An inherited licence takes precedence over a header that only reserves all rights.
    - `none`: no licence was found, and the other three columns are null.

    `stated_in` is the path of the file that declares the licence. Paths are split on slashes, ignoring empty and `.`
    segments. A null text is treated as empty, a null repo is treated like any other repo, and a null path inherits
    nothing. Duplicate rows all get the same result. Empty input gives empty output.
    """
    templates = (
        load_builtin_templates(files.sparkSession) if templates is None else templates
    )
    is_licence_file = null_to_empty("path").rlike(_LICENCE_FILE_PATTERN)
    passages_digest = text_digest(to_json(struct("is_licence_file", "passages")))
    scanned_files = scratch_table(
        files.select(
            struct("*")
            .dropFields("text", "licence", "basis", "cosine", "stated_in")
            .alias("row"),
            struct("repo", _parent_folder(col("path")).alias("parts")).alias("folder"),
            is_licence_file.alias("is_licence_file"),
            _extract_passages(null_to_empty("text"), is_licence_file).alias("passages"),
        ).withColumn("wording", when(col("passages").isNotNull(), passages_digest))
    )
    matches = _match_templates(scanned_files, templates, min_cosine)
    scored_files = scanned_files.filter(col("wording").isNotNull()).join(
        matches, "wording", "left"
    )
    all_files = scored_files.unionByName(
        scanned_files.filter(col("wording").isNull()), allowMissingColumns=True
    )
    inherited = _resolve_inherited_licences(
        scanned_files.select("folder").distinct(),
        _get_declared_licences(scored_files.filter("is_licence_file")),
    )

    def build_direct_result(basis: str) -> Column:
        return _result_struct(
            coalesce("licence", lit(UNRECOGNISED_LICENCE)),
            basis,
            col("cosine"),
            col("row.path"),
        )

    result = coalesce(
        when(col("is_licence_file"), build_direct_result("licence_file")),
        when(col("licence") != ALL_RIGHTS_RESERVED, build_direct_result("header")),
        col("inherited"),
        when(col("licence").isNotNull(), build_direct_result("header")),
        _result_struct(lit(None), "none", lit(None), lit(None)),
    )
    return (
        all_files.join(inherited, "folder", "left")
        .select("row", result.alias("result"))
        .select("row.*", "result.*")
    )


def _result_struct(
    licence: Column, basis: str, cosine: Column, stated_in: Column
) -> Column:
    fields = {
        "licence": licence,
        "basis": lit(basis),
        "cosine": cosine,
        "stated_in": stated_in,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _parent_folder(path: Column) -> Column:
    parts = F.filter(split(path, "/"), lambda part: ~part.isin("", "."))
    return let(
        parts,
        lambda segments: F.slice(segments, 1, greatest(size(segments) - 1, lit(0))),
    )


def _extract_passages(text: Column, is_licence_file: Column) -> Column:
    """Return candidate passages in priority tiers, or null if the file has no legal text.

    Only the first tier with a match is used.
    """
    # Treat a line containing only comment markers as a blank line, so that it separates paragraphs.
    normalised = regexp_replace(
        regexp_replace(text, r"\r\n?", "\n"), _SYMBOL_ONLY_LINE_PATTERN, ""
    )
    header_passages = when(
        text.rlike(_HEADER_KEYWORD_PATTERN), let(normalised, _extract_header_passages)
    )
    return when(
        is_licence_file, let(normalised, _extract_licence_file_passages)
    ).otherwise(header_passages)


def _extract_licence_file_passages(text: Column) -> Column:
    def mark_section_end(paragraph: Column) -> Column:
        return concat(
            paragraph, when(paragraph.rlike(_LAST_CLAUSE_PATTERN), "\n").otherwise("")
        )

    def expand_section(section: Column) -> Column:
        return let(
            _split_non_blank(section, _PARAGRAPH_BREAK_PATTERN),
            lambda paragraphs: concat(
                array(section), _merge_notice_runs(paragraphs, gap=0), paragraphs
            ),
        )

    sections = _split_non_blank(
        array_join(
            transform(
                _split_non_blank(text, _PARAGRAPH_BREAK_PATTERN), mark_section_end
            ),
            "\n\n",
        ),
        r"\n{3,}",
    )
    return array(
        array_distinct(
            array_prepend(flatten(transform(sections, expand_section)), text)
        )
    )


def _extract_header_passages(text: Column) -> Column:
    paragraphs, sentences, lines = (
        _split_non_blank(text, separator)
        for separator in (
            _PARAGRAPH_BREAK_PATTERN,
            _SENTENCE_BREAK_PATTERN,
            _LINE_BREAK_PATTERN,
        )
    )
    primary_tier = concat(
        let(
            _filter_by_pattern(sentences, _LEGAL_KEYWORD_PATTERN), _prepend_joined_text
        ),
        _filter_by_pattern(paragraphs, _HEADER_KEYWORD_PATTERN),
        _merge_notice_runs(paragraphs, gap=0),
        _merge_notice_runs(sentences, gap=1),
    )
    fallback_tier = concat(
        let(_filter_by_pattern(lines, _LEGAL_KEYWORD_PATTERN), _prepend_joined_text),
        _merge_notice_runs(lines, gap=3),
    )
    return let(
        primary_tier,
        lambda primary: array(
            array_distinct(primary), array_except(fallback_tier, primary)
        ),
    )


def _split_non_blank(text: Column, separator: str) -> Column:
    return _filter_by_pattern(split(text, separator), r"\S")


def _filter_by_pattern(parts: Column, pattern: str) -> Column:
    return F.filter(parts, lambda part: part.rlike(pattern))


def _prepend_joined_text(parts: Column) -> Column:
    return array_prepend(parts, array_join(parts, "\n"))


def _merge_notice_runs(parts: Column, gap: int) -> Column:
    """Merge each run of parts with notice keywords into one text, bridging up to `gap` parts without keywords."""

    def mask_outside_runs(items: Column, is_notice: Column) -> Column:
        def has_nearby_notice(index: Column, direction: int) -> Column:
            return array_contains(
                array(
                    *(
                        get(is_notice, index + direction * offset)
                        for offset in range(gap + 1)
                    )
                ),
                True,
            )

        return transform(
            items,
            lambda part, i: when(
                has_nearby_notice(i, -1) & has_nearby_notice(i, 1), part
            ).otherwise(""),
        )

    def keep_notice_runs(items: Column) -> Column:
        return let(
            transform(items, lambda part: part.rlike(_NOTICE_KEYWORD_PATTERN)),
            partial(mask_outside_runs, items),
        )

    return _filter_by_pattern(
        split(
            btrim(array_join(let(parts, keep_notice_runs), "\n"), lit("\n")), r"\n{2,}"
        ),
        _HEADER_KEYWORD_PATTERN,
    )


def _match_templates(
    scanned_files: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the `licence` and `cosine` of each distinct `wording` digest whose passages match a template."""
    files_with_passages = scanned_files.filter(col("wording").isNotNull())
    passage_sets = files_with_passages.select(
        "wording", "is_licence_file", "passages"
    ).dropDuplicates(["wording"])
    tiers = passage_sets.select(
        "wording", "is_licence_file", posexplode("passages").alias("tier", "texts")
    )
    exploded = tiers.select(
        "wording",
        "is_licence_file",
        "tier",
        posexplode("texts").alias("position", "text"),
    )
    rank = when(col("is_licence_file"), col("position")).otherwise(-length("text"))
    passages = scratch_table(
        exploded.withColumns({"passage": text_digest("text"), "rank": rank})
    )
    matches = find_nearest_templates(
        passages.select("passage", "text").dropDuplicates(["passage"]),
        templates.select(col("licence").alias("label"), "text"),
    )
    matched_passages = passages.join(
        scratch_table(matches.filter(col("cosine") >= min_cosine)), "passage"
    )
    priority = struct(col("label") == ALL_RIGHTS_RESERVED, "tier")
    score_gap = F.max("cosine").over(Window.partitionBy("wording", priority)) - col(
        "cosine"
    )
    candidates = matched_passages.withColumn("lead", score_gap).filter(
        col("lead") <= _MIN_SCORE_MARGIN
    )
    best_matches = candidates.groupBy("wording").agg(
        F.min(struct(priority, "rank", "label", "cosine")).alias("best")
    )
    return scratch_table(
        best_matches.select(
            "wording", col("best.label").alias("licence"), "best.cosine"
        )
    )


def _get_declared_licences(licence_files: DataFrame) -> DataFrame:
    """Aggregate the licence files of each `ancestor` folder into the result that its descendants inherit.

    Unrecognised licence files are used only if the folder has no recognised one.
    """
    combined_licence = nullif(
        array_join(sort_array(collect_set("licence")), " AND "), lit("")
    )
    stated_in = min_by("row.path", struct(col("licence").isNull(), "row.path"))
    inherited_result = _result_struct(
        coalesce(combined_licence, lit(UNRECOGNISED_LICENCE)),
        "inherited",
        F.min("cosine"),
        stated_in,
    )
    return scratch_table(
        licence_files.groupBy(col("folder").alias("ancestor")).agg(
            inherited_result.alias("inherited")
        )
    )


def _resolve_inherited_licences(
    folders: DataFrame, declared_licences: DataFrame
) -> DataFrame:
    """Return each `folder` with the result `inherited` from itself or its nearest ancestor with a licence file."""
    parts = col("folder.parts")
    depths = folders.filter(parts.isNotNull()).withColumn(
        "depth", explode(sequence(lit(0), size(parts)))
    )
    ancestors = depths.withColumn(
        "ancestor", col("folder").withField("parts", F.slice(parts, 1, col("depth")))
    )
    nearest = (
        ancestors.join(declared_licences, "ancestor")
        .groupBy("folder")
        .agg(max_by("inherited", "depth"))
    )
    return scratch_table(nearest.toDF("folder", "inherited"))
