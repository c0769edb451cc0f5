"""Detect licenses by sentence matching (German, Manabe and Inoue, 2010), using only built-in DataFrame functions.

Text is split into sentences, and those containing a legal keyword are normalized and mapped to known sentence IDs.
Ordered rules then match consecutive IDs. An unknown legal sentence breaks the sequence, so a license with an added
clause is not mistaken for the standard one. Each row is processed independently.
"""

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import let
from tillhouse.llm.license_rules import (
    COPYRIGHT_HEADER,
    LEGAL_KEYWORDS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LICENSE_CATEGORIES,
    LicenseRule,
)

UNKNOWN = "unknown"
# A sentence ends at terminal punctuation (except in "v. 2.0") or at a line that is blank apart from comment markers.
# Single line breaks are treated as line wrapping.
_SENTENCE_END = r"[.!?](?<![ ,][vV]\.)\s|\n[ \t\r#*/;-]*+\n"


def scan_licenses(
    documents: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
    legal_words: Sequence[str] = LEGAL_KEYWORDS,
) -> DataFrame:
    """Add the ``license_sentences``, ``licenses`` and ``license_terms`` columns.

    These hold the ordered IDs of the legal sentences (``unknown`` where no pattern matches), the distinct licenses
    detected, and the most restrictive of their ``LICENSE_CATEGORIES``, or null if there is no license. If two rules
    match the same sentence, the earlier rule takes precedence.

    Texts are scanned in full, and each row independently of its ID. Null or empty text produces empty arrays. Empty
    input produces empty output. Existing columns with the same name as an output column are replaced.
    """
    sentence_ids = _classify_sentences(F.col("text"), sentences, legal_words)
    return (
        documents.withColumn("license_sentences", sentence_ids)
        .withColumn("licenses", _match_rules(F.col("license_sentences"), rules))
        .withColumn("license_terms", _strictest_terms(F.col("licenses"), rules))
    )


def normalised(sentence: Column) -> Column:
    """Standardize the spelling of a lowercase sentence and strip punctuation, comment markers and line breaks."""
    replacements = {
        "licenc": "licens",
        "©": " copyright ",
        r"(?<=[0-9])\+": " or later",
        "[^a-z0-9]+": " ",
    }
    return F.trim(
        reduce(
            lambda text, replacement: F.regexp_replace(text, *replacement),
            replacements.items(),
            sentence,
        )
    )


def _classify_sentences(
    text: Column, sentence_patterns: Mapping[str, str], legal_words: Sequence[str]
) -> Column:
    def has_legal_keyword(passage: Column) -> Column:
        return reduce(operator.or_, map(passage.contains, legal_words))

    def match_sentence_ids(sentence: Column) -> Column:
        """Return all matching IDs in order. Lists and headings lack periods, so one sentence may match several."""
        positions = [
            F.struct(
                F.regexp_instr(sentence, F.lit(pattern)).alias("place"),
                F.lit(name).alias("name"),
            )
            for name, pattern in sentence_patterns.items()
        ]
        matched_ids = F.sort_array(
            F.filter(F.array(*positions), lambda match: match["place"] > 0)
        )["name"]
        return let(
            matched_ids,
            lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.array(F.lit(UNKNOWN))),
        )

    def classify_text(lowercase_text: Column) -> Column:
        legal_sentences = F.transform(
            F.filter(F.split(lowercase_text, _SENTENCE_END), has_legal_keyword),
            normalised,
        )
        return F.when(
            has_legal_keyword(lowercase_text),
            F.flatten(F.transform(legal_sentences, match_sentence_ids)),
        ).otherwise(F.array())

    return let(F.lower(text), classify_text)


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Find licenses by encoding the IDs as ``<a><b>`` and replacing each rule's matches with ``[license]`` in turn."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    for rule in rules:
        sequence = F.regexp_replace(
            sequence,
            f"(?:{_build_sequence_pattern(COPYRIGHT_HEADER)})?{_build_sequence_pattern(rule.sentences)}",
            f"[{rule.name}]",
        )
    names = F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[(.+?)\]")))
    return F.when(F.size(sentence_ids) > 0, names).otherwise(F.array())


def _build_sequence_pattern(sentences: str) -> str:
    return "".join(
        f"(?:<{re.escape(name.rstrip('?'))}>){'?' * name.endswith('?')}"
        for name in sentences.split()
    )


def _strictest_terms(licenses: Column, rules: Sequence[LicenseRule]) -> Column:
    names = {
        category: [rule.name for rule in rules if rule.terms == category]
        for category in reversed(LICENSE_CATEGORIES)
    }
    return F.coalesce(
        *[
            F.when(F.arrays_overlap(licenses, F.lit(names[category])), category)
            for category in names
        ]
    )
