"""Detect secrets by linking credential parts, using only built-in DataFrame functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are reported wherever
they match. Weak patterns, such as a username, an address or a random-looking token, are common in harmless text.
They are reported only if an interval join finds a complementary part nearby in the same scope. A scope is a
paragraph, or a ``[section]`` of a configuration file.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import let, wrap_in_struct
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize, temporary_scratch

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialRule:
    """Detection rule for one ``kind`` of credential part. Matches are leftmost and non-overlapping."""

    kind: str
    role: str
    pattern: str
    strong: bool = False
    value_group: int = 0
    """Capture group containing the sensitive value. It must extend to the end of the match."""
    value_check: str = ""
    """Regex that must occur in the value. A match that fails this check is dropped but still consumes its text."""
    hints: Sequence[str] = ("",)
    """Substring prefilter, much cheaper than the regex. Every match must contain one of these strings."""

    def occurs_in(self, text: Column) -> Column:
        return reduce(operator.or_, map(text.contains, self.hints)) & text.rlike(
            self.pattern
        )


def _assignment_rule(
    kind: str, role: str, key_pattern: str, value_pattern: str, **options
) -> CredentialRule:
    pattern = rf"""(?i){key_pattern}["']?\x20*[:=]\x20*["']?({value_pattern})"""
    return CredentialRule(
        kind, role, pattern, value_group=1, hints=(":", "="), **options
    )


# Default detection rules: strong patterns first, then weak ones.
CREDENTIAL_RULES = (
    _assignment_rule(
        "assign",
        SECRET,
        "(?:password|passwd|secret|token|api_?key)",
        "[A-Za-z0-9+/_.=-]+",
        value_check=".{6}",
        strong=True,
    ),
    CredentialRule(
        "access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", hints=("AKIA",), strong=True
    ),
    CredentialRule("hex", SECRET, "[0-9a-f]{24,}", strong=True),
    CredentialRule(
        "opaque",
        SECRET,
        "[A-Za-z0-9+/_-]{32,}={0,2}",
        value_check="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    _assignment_rule(
        "passphrase",
        SECRET,
        "(?<![a-z])(?:pwd|pass(?:phrase)?|(?:access|secret)_?key)",
        r"""[^\s"',;]+""",
    ),
    CredentialRule(
        "url_login",
        SECRET,
        r"(?<=://)[^\s:/@]+:([^\s/@]+)(?=@)",
        value_group=1,
        hints=("://",),
    ),
    _assignment_rule(
        "account",
        IDENTIFIER,
        "(?<![a-z])(?:user(?:_?name)?|uid|login|(?:account|client|key|tenant|user)_?id)",
        "[A-Za-z0-9@_.-]+",
    ),
    CredentialRule("session_access", IDENTIFIER, "ASIA[A-Z0-9]{16,}", hints=("ASIA",)),
    CredentialRule(
        "url_host",
        ENDPOINT,
        r"(?<=://|@)[A-Za-z0-9.-]++(?::[0-9]++)?+(?![:@])",
        hints=("://",),
    ),
    _assignment_rule(
        "host",
        ENDPOINT,
        "(?<![a-z])(?:host(?:name)?|server|endpoint)",
        "[A-Za-z0-9.-]++(?!://)(?::[0-9]+)?",
    ),
)
_SCOPE_BREAK = CredentialRule(
    "scope_break", "scope_break", r"\n[ \t\r]*+(?=\n|\[[^\[\]\n]++\][ \t\r]*+\n)"
)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[CredentialRule] = CREDENTIAL_RULES,
    reach: int = 200,
) -> DataFrame:
    """Add a ``secrets`` column with each document's findings, sorted by start offset and then by rule order.

    A finding has a ``kind``, a ``role``, the ``start`` and ``end`` of its match, and the ``value_start`` of the
    sensitive value. Offsets are zero-based, end-exclusive and counted in code points. A weak secret requires an
    identifier or endpoint, and a weak identifier or endpoint requires a secret. The two parts must be in the same
    scope, non-overlapping, and at most ``reach`` characters apart.

    Texts are scanned in full. Null or empty text has no findings. Each row gets the findings for its own text, even
    if its ID is null or duplicated. Empty input produces empty output. An existing ``secrets`` column is replaced.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    with temporary_scratch(documents.sparkSession) as scratch:
        parts = scratch.store(
            _extract_credential_parts(
                documents.select(join_key.alias("origin"), "text"), rules
            )
        )
        reported_parts = parts.where("strong").unionByName(
            _link_weak_parts(parts, reach)
        )
        finding = F.struct(
            "start",
            "rule",
            F.struct("kind", "role", "start", "end", "value_start").alias("finding"),
        )
        sorted_findings = F.sort_array(F.collect_list(finding))["finding"]
        findings_df = materialize(
            reported_parts.groupBy("origin").agg(sorted_findings.alias("secrets"))
        )
    joined_df = lookup(
        wrap_in_struct(documents, ["secrets"], origin=join_key), findings_df, ["origin"]
    )
    return joined_df.select("row.*", F.coalesce("secrets", F.array()).alias("secrets"))


def redact_secrets(
    documents: DataFrame, mask: str = "<SECRET>", **options
) -> DataFrame:
    """Run ``find_secrets`` and replace each contiguous span of sensitive values with a single ``mask``.

    Keys such as ``token =`` are preserved, and null text stays null. Finding offsets refer to the original text.
    """
    return find_secrets(documents, **options).withColumn(
        "text", _mask_secrets(F.col("text"), F.col("secrets"), mask)
    )


def _mask_secrets(text: Column, secrets: Column, mask: str) -> Column:
    # With starts and ends sorted independently, each unmasked gap runs exactly from the n-th end to the next start.
    starts = F.concat(F.sort_array(secrets["value_start"]), F.array(F.length(text)))
    ends = F.concat(F.array(F.lit(0)), F.sort_array(secrets["end"]))

    def apply_mask(characters: Column) -> Column:
        gaps = F.zip_with(
            ends,
            starts,
            lambda end, start: F.struct(end.alias("at"), (start - end).alias("length")),
        )
        retained_gaps = F.filter(
            gaps,
            lambda gap, index: (gap["length"] > 0)
            | (index == 0)
            | (index == F.size(secrets)),
        )
        segments = F.transform(
            retained_gaps,
            lambda gap: F.array_join(
                F.slice(characters, gap["at"] + 1, gap["length"]), ""
            ),
        )
        return F.array_join(segments, mask)

    return F.when(F.size(secrets) > 0, let(F.split(text, ""), apply_mask)).otherwise(
        text
    )


def _extract_credential_parts(
    texts: DataFrame, rules: Sequence[CredentialRule]
) -> DataFrame:
    """Return one row per match with its offsets and ``scope``, skipping texts that cannot contain a finding."""
    text = F.col("text")
    is_candidate = reduce(
        operator.or_,
        [rule.occurs_in(text) for rule in rules if rule.strong or rule.role == SECRET],
    )
    matches_per_rule = [
        _find_rule_matches(text, rule, rule_index)
        for rule_index, rule in enumerate([*rules, _SCOPE_BREAK])
    ]
    matches = (
        texts.where(is_candidate)
        .select("origin", F.inline(F.concat(*matches_per_rule)))
        .distinct()
        .repartition("origin")
    )

    # Spark does not return match offsets, so derive each end offset from a running sum of gap and match lengths.
    end = (
        F.sum("advance")
        .over(Window.partitionBy("origin", "rule").orderBy("index"))
        .cast("int")
    )
    is_break = F.col("kind") == _SCOPE_BREAK.kind
    return (
        matches.withColumn("end", end)
        .withColumns(
            {
                "start": F.col("end") - F.col("length"),
                "value_start": F.col("end") - F.col("value_length"),
            }
        )
        .withColumn(
            "scope",
            F.count_if(is_break).over(Window.partitionBy("origin").orderBy("start")),
        )
        .where(F.col("valid") & ~is_break)
        .select(
            "origin",
            "scope",
            "rule",
            "kind",
            "role",
            "strong",
            "start",
            "end",
            "value_start",
        )
    )


def _find_rule_matches(text: Column, rule: CredentialRule, rule_index: int) -> Column:
    pattern = F.lit(rule.pattern)

    def build_match_struct(segment: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule_index).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.role).alias("role"),
            F.lit(rule.strong).alias("strong"),
            index.alias("index"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("advance"),
            F.length(segment["match"]).alias("length"),
            F.length(segment["value"]).alias("value_length"),
            segment["value"].rlike(rule.value_check).alias("valid"),
        )

    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.value_group).alias("value"),
    )
    matches = F.transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        build_match_struct,
    )
    return F.when(rule.occurs_in(text), matches).otherwise(F.array())


def _link_weak_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Return the weak parts that have a complementary part within ``reach`` characters.

    This is a binned range join: offsets are grouped into bins of ``reach`` characters, and parts are compared only
    in the bins around their start and end. Each bin holds a bounded number of these offsets, so the join stays
    linear even for a document full of credentials.
    """

    def explode_bins(df: DataFrame, *bin_offsets: int) -> DataFrame:
        bins = [
            F.floor(F.col(boundary) / reach) + offset
            for boundary in ("start", "end")
            for offset in bin_offsets
        ]
        return df.withColumn("bin", F.explode(F.array_distinct(F.array(*bins))))

    weak = explode_bins(parts.where(~F.col("strong")), 0).alias("weak")
    other = explode_bins(parts, -1, 0, 1).alias("other")
    gap = F.greatest(
        F.col("weak.start") - F.col("other.end"),
        F.col("other.start") - F.col("weak.end"),
    )
    is_complementary = (F.col("weak.role") == SECRET) != (F.col("other.role") == SECRET)
    key_conditions = [
        F.col(f"weak.{key}") == F.col(f"other.{key}")
        for key in ("origin", "scope", "bin")
    ]
    return (
        weak.join(
            other, [*key_conditions, is_complementary, gap.between(0, reach)], "semi"
        )
        .drop("bin")
        .distinct()
    )
