"""Detect the licenses declared in a text by sentence matching.

Follows German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification
of Source Code Files" (2010). Sentences containing a legal term are normalised and mapped to the ids
of known license sentences. Rules are then applied in order to that sequence of ids, each one
consuming the sentences it matches.

Uses only column expressions, in a single scan with no shuffle. Licenses are reported as lowercase
SPDX identifiers, omitting the version if the text does not specify one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.columns import any_of

UNKNOWN = "unknown"

# Prefilter: sentences without any of these terms are skipped. This is only an optimisation, so
# every known or reportable sentence must contain one, in every spelling that normalisation accepts.
LEGAL_TERMS = (
    "(c)",
    "acknowledg",
    "apache",
    "artistic",
    "bsd",
    "bsl",
    "cc",
    "cddl",
    "commons",
    "copyleft",
    "copyright",
    "endorse",
    "epl",
    "eupl",
    "gfdl",
    "governed",
    "gpl",
    "licen",
    "misrepresent",
    "mpl",
    "permission",
    "public",
    "redistribut",
    "reserved",
    "subject",
    "terms",
    "under",
    "warrant",
    "©",
)

# Unrecognised sentences that pass the prefilter are reported as unknown if they match this.
_LICENSE_HINT_PATTERN = r"\b(?:licen[sc]|copyleft|redistribut|public domain)"

_SENTENCE_END = r"(?<=[.!?])(?<!\bv\.)(?<!\bver\.)\s+|\n[ \t\r]*\n"
_VERSIONED_LICENSES = (
    r"[al]?gpl|gfdl|apache|mpl|epl|eupl|cddl|bsl|artistic|cc0|cc by(?: nc)?(?: sa| nd)?"
)

# Regex replacements applied in order to a lowercase sentence: symbols, spellings, names, versions.
_NORMALISATION_RULES = (
    (r"©|\(c\)(?=\s*\d{4})", " copyright "),
    (r"(?<=\d)\+", " or later "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
    (r"licenc", "licens"),
    (r"n t\b", " not"),
    (r"(?:gnu )?affero general public license", "agpl"),
    (r"(?:gnu )?(?:lesser|library) general public license", "lgpl"),
    (r"(?:gnu )?general public license", "gpl"),
    (r"gnu free documentation license", "gfdl"),
    (r"\bgnu (?=[al]?gpl)", ""),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (r"european union public license", "eupl"),
    (r"common development and distribution license", "cddl"),
    (r"boost software license", "bsl"),
    (r"apache software license", "apache"),
    (r"\b([234]) clause bsd", "bsd $1 clause"),
    (r"creativecommons org licenses|creative commons", "cc"),
    (r"\bcc (?:zero|cc0)|creativecommons org publicdomain zero", "cc0"),
    (r"\bcc (?:attribution|cc by)", "cc by"),
    (r"\bnon ?commercial", "nc"),
    (r"\bshare ?alike", "sa"),
    (r"\bno ?deriv\w*(?: works)?", "nd"),
    (r" as published by the free software foundation(?: either)?", ""),
    (r"(?<=gpl)v?(?=\d)", " "),
    (r"\b(?:version|ver|v) ?(?=\d)", ""),
    (r"\b([\d.]{1,3}) of the ([al]?gpl)", "$2 $1"),
    (rf"\b({_VERSIONED_LICENSES})(?: \1)?(?: license)? (?=\d)", "$1 "),
    (rf"\b((?:{_VERSIONED_LICENSES}) \d)(?![\d.])", "$1.0"),
    (
        r"(?: of the license)? or (?:at your option )?(?:any )?later(?: version)?",
        " or later",
    ),
)

_LICENSE_NAME = rf"((?:{_VERSIONED_LICENSES})(?: \d\.\d(?: or later)?)?|bsd(?: \d clause)?|mit|isc|zlib|unlicense)\b"
_NOT_NEGATED = r"\b(?<!not )(?<!not be )(?<!never )(?<!longer )"

# Avoid false positives on ambiguous names: "published by MIT Press" is not a license grant.
_ATTRIBUTION = (
    r"(?:released|distributed|published|available|provided|modify it|this file to you) (?:to|by) "
    r"(?:either )?(?:the |an? )?(?:mit|isc|zlib|artistic(?! \d\.\d))\b(?! license\b)"
)

# Maps each sentence id to a regex for its normalised key phrase. $1 is the captured license name.
SENTENCE_PATTERNS = {
    "spdx:$1": rf"\bspdx license identifier {_LICENSE_NAME}",
    "grant:$1": (
        rf"{_NOT_NEGATED}(?!{_ATTRIBUTION})(?:licensed|released|distributed|published|available|provided"
        rf"|modify it|this file to you|is subject|is governed) (?:under|to|by) (?:the terms of )?"
        rf"(?:either )?(?:the |an? )?{_LICENSE_NAME}(?: license\b)?"
    ),
    "title:$1": rf"^(?=.*\blicense\b)(?:the |license )?{_LICENSE_NAME}(?: license)?$",
    "also:$1": rf"\G(?: license)? (?:or|and)(?: under)?(?: the)? {_LICENSE_NAME}",
    "mit-grant": r"\bpermission is hereby granted free of charge to any person obtaining a copy",
    "boost-grant": r"\bpermission is hereby granted free of charge to any person or organization",
    "mit-notice": r"\bthe above copyright notice and this permission notice shall be included",
    "isc-grant": r"\bpermission to use copy modify and (?:or )?distribute this software for any",
    "isc-notice": r"\bprovided that the above copyright notice and this permission notice appear",
    "bsd-grant": r"\bredistribution and use in source and binary forms with or without",
    "bsd-source": r"\bredistributions of source code must retain",
    "bsd-binary": r"\bredistributions in binary form must reproduce",
    "bsd-advertising": r"\bmust display the following acknowledge?ment",
    "bsd-endorsement": r"\bbe used to endorse or promote products derived from this software",
    "zlib-grant": r"\bpermission is granted to anyone to use this software for any purpose",
    "zlib-origin": r"\bthe origin of this software must not be misrepresented",
    "unencumbered": r"\bthis is free and unencumbered software released into the public domain",
    "public-domain": rf"{_NOT_NEGATED}(?:is|placed|released|dedicated) (?:in|to)+ the public domain",
    "compliance": r"\byou may not use this file except in compliance with the license",
    "license-copy": r"\byou (?:may obtain|should have received) a copy of the (?:license|[al]?gpl)",
    "see-license": r"\bsee the (?:license|[al]?gpl) for",
    "no-warranty": r"\bwithout (?:any )?(?:express or implied )?warrant(?:y|ies)",
    "copyright": r"\bcopyright (?:copyright )?\d{4}",
    "all-rights-reserved": r"\ball rights reserved",
}


class Rule(NamedTuple):
    """A license and the regex over space-separated sentence ids that identifies it.

    A ``fallback`` rule applies only if no earlier rule matched.
    """

    license: str
    sentences: str
    fallback: bool = False


RULES = (
    Rule(
        "bsd-4-clause",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement",
    ),
    Rule("bsd-3-clause", "bsd-grant bsd-source bsd-binary bsd-endorsement"),
    Rule("bsd-2-clause", "bsd-grant bsd-source bsd-binary"),
    Rule("mit", "mit-grant mit-notice"),
    Rule("mit-0", "mit-grant no-warranty"),
    Rule("isc", "isc-grant isc-notice"),
    Rule("0bsd", "isc-grant"),
    Rule("bsl-1.0", "boost-grant"),
    Rule("zlib", "zlib-grant zlib-origin"),
    Rule("unlicense", "unencumbered"),
    Rule("$1", r"(?:spdx|grant|title|also):(\S+)"),
    Rule("public-domain", "public-domain", fallback=True),
    Rule("all-rights-reserved", "all-rights-reserved", fallback=True),
)


def scan_licenses(
    documents: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
    legal_terms: Sequence[str] = LEGAL_TERMS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, sorted distinct ``licenses`` and ``sentence_ids``.

    Sentence ids are in document order. Unrecognised licensing sentences get the id 'unknown', which
    the rules ignore. Texts are never truncated. Texts that are null, empty or have no licensing
    sentences produce two empty arrays. Duplicate rows are preserved and other columns are ignored.
    """

    def has_legal_term(text: Column) -> Column:
        return any_of(text.contains(term) for term in legal_terms)

    candidates = F.filter(F.split("text", _SENTENCE_END), has_legal_term)
    matches = F.transform(
        F.transform(candidates, _normalise_sentence),
        lambda s: _match_sentence_ids(s, sentences),
    )
    empty_array = F.array().cast("array<string>")
    sentence_ids = F.when(has_legal_term(F.col("text")), F.flatten(matches)).otherwise(
        empty_array
    )
    licenses = F.when(
        F.size("sentence_ids") > 0, _apply_rules(F.col("sentence_ids"), rules)
    )
    return (
        documents.select(
            F.col(id_column).alias("doc_id"), F.lower(text_column).alias("text")
        )
        .select("doc_id", sentence_ids.alias("sentence_ids"))
        .select(
            "doc_id", licenses.otherwise(empty_array).alias("licenses"), "sentence_ids"
        )
    )


def _normalise_sentence(sentence: Column) -> Column:
    return F.trim(
        reduce(
            lambda text, rule: F.regexp_replace(text, *rule),
            _NORMALISATION_RULES,
            sentence,
        )
    )


def _match_sentence_ids(sentence: Column, sentences: Mapping[str, str]) -> Column:
    """Return the ids matched in a normalised sentence. Missing punctuation can produce several."""

    def to_sentence_id(phrase: Column) -> Column:
        anchored_patterns = {
            name: f"^(?:{pattern})$" for name, pattern in sentences.items()
        }
        cases = (
            F.when(phrase.rlike(pattern), F.regexp_replace(phrase, pattern, name))
            for name, pattern in anchored_patterns.items()
        )
        return F.translate(F.coalesce(*cases), " ", "-")

    combined_pattern = "|".join(f"(?:{pattern})" for pattern in sentences.values())
    known_ids = F.transform(
        F.regexp_extract_all(sentence, F.lit(combined_pattern), 0), to_sentence_id
    )
    is_unknown = sentence.rlike(_LICENSE_HINT_PATTERN) & ~sentence.rlike(
        combined_pattern
    )
    return F.when(is_unknown, F.array(F.lit(UNKNOWN))).otherwise(known_ids)


def _apply_rules(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    def apply_rule(state: Column, rule: Column) -> Column:
        matches = F.regexp_extract_all(state.rest, rule.pattern, 0)
        licenses = F.transform(
            matches, lambda ids: F.regexp_replace(ids, rule.pattern, rule.license)
        )
        next_state = F.struct(
            F.regexp_replace(state.rest, rule.pattern, F.lit("used")).alias("rest"),
            F.concat(state.found, licenses).alias("found"),
        )
        return F.when(rule.fallback & (F.size(state.found) > 0), state).otherwise(
            next_state
        )

    rule_structs = (
        F.struct(
            F.lit(rule.license).alias("license"),
            F.lit(rf"(?<!\S)(?:{rule.sentences})(?!\S)").alias("pattern"),
            F.lit(rule.fallback).alias("fallback"),
        )
        for rule in rules
    )
    initial_state = F.struct(
        F.array_join(F.array_remove(sentence_ids, UNKNOWN), " ").alias("rest"),
        F.array().cast("array<string>").alias("found"),
    )
    return F.sort_array(
        F.array_distinct(
            F.aggregate(F.array(*rule_structs), initial_state, apply_rule).found
        )
    )
