"""Classify URLs with allow/block rules, falling back to a tree of path templates learned for each host.

The tree is built level by level. Numbers and long hexadecimal ids are normalised to ``{n}`` and ``{id}``. When a
template has many rare child segments, they collapse into ``*``. A branch is merged with a sibling ``x`` as ``{~x}``
if that sibling has more labels and their label distributions do not differ significantly. A template is blocked if
its *purity*, the smoothed fraction of bad labels, is high. Uses only built-in Spark expressions, joins and aggregates.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.columns import named, row_hash, text_of
from tallystar.operators.joins import lookup
from tallystar.runtime import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = r"(?i)(?<![0-9a-z])[0-9a-f]{8}[0-9a-f-]{8,}+(?![0-9a-z])"
_COUNT_COLUMNS = ("urls", "labelled", "bad")


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for learning and scoring path templates.

    A segment with fewer than ``min_urls`` URLs is rare, and ``min_variants`` rare siblings collapse into a wildcard.
    Branches with at least ``min_labels`` labels merge if their two-proportion z-score is within ``merge_z``.
    Segments from level ``levels`` onward form a single final branch. A template's labels are smoothed with a
    pseudocount of ``prior_labels``, and it is blocked if its purity is at least ``min_purity``.
    """

    min_urls: int = 5
    min_variants: int = 8
    min_labels: int = 5
    merge_z: float = 1.96
    levels: int = 6
    base_rate: float = 0.3
    prior_labels: float = 4.0
    min_purity: float = 0.8


def parse_host_and_path(url_col: str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if the URL is null or has no ``://``."""
    host, path = (
        F.regexp_extract(text_of(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _match_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority rule for each matched address as ``(host, path, rule, rule_verdict)``."""
    rule_host = F.translate(
        "host", string.ascii_uppercase, string.ascii_lowercase
    ).alias("domain")
    rules = materialize(
        rules.select(rule_host, F.col("path").alias("prefix"), "verdict").dropna()
    )
    # A domain can have any number of rules, so join on path prefixes, generating only the lengths its rules use.
    prefix_lengths = materialize(
        rules.groupBy("domain").agg(F.collect_set(F.length("prefix")).alias("lengths"))
    )
    max_domain_depth = prefix_lengths.selectExpr(
        "coalesce(max(size(split(domain, '[.]'))), 1)"
    ).first()[0]
    domain_depths = f"sequence(1, least(size(split(host, '[.]')), {max_domain_depth}))"
    domains = addresses.selectExpr(
        "host", "path", f"explode({domain_depths}) AS labels"
    ).selectExpr(
        "host",
        "path",
        "substring_index(host, '.', -labels) AS domain",
        "xxhash64(host, path) AS address",
    )
    prefixes = (
        lookup(domains, prefix_lengths, ["domain"], salt_by="address")
        .selectExpr("host", "path", "domain", "explode(lengths) AS length")
        .selectExpr(
            "host",
            "path",
            "domain",
            "left(path, length) AS prefix",
            "xxhash64(host, path) AS address",
        )
    )
    matches = lookup(prefixes, rules, ["domain", "prefix"], salt_by="address")
    best_rule_sql = "max(struct(length(domain || prefix), length(domain), verdict, domain || prefix AS rule)) AS best"
    best_matches = matches.groupBy("host", "path").agg(F.expr(best_rule_sql))
    return best_matches.selectExpr(
        "host", "path", "best.rule", "best.verdict AS rule_verdict"
    )


def _normalize_path(path_col: str) -> Column:
    """Replace ids and numbers with placeholders and remove leading, trailing and repeated slashes."""
    normalized = F.regexp_replace(
        F.regexp_replace(path_col, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return F.btrim(F.regexp_replace(normalized, "/+", "/"), F.lit("/"))


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _extend_templates(
    leaves: DataFrame, level: int, settings: TemplateSettings
) -> DataFrame:
    """Extend each leaf's ``template`` and ``shape`` by one level. The shape has the same wildcards but no merges."""
    segment = F.get(F.split("outline", "/", settings.levels), level)
    leaves = leaves.withColumn("segment", F.coalesce(segment, F.lit("")))
    branches = materialize(
        _sum_counts(leaves.filter("segment <> ''"), "host", "template", "segment")
    )
    is_rare = f"urls < {settings.min_urls}"
    has_min_labels = f"labelled >= {settings.min_labels}"
    is_mostly_bad = "2 * bad > labelled"
    # Siblings form two groups: mostly bad and the rest. In a group with several members, the one with the most
    # labels is the merge target ("trunk").
    merge_target_sql = "if(count_if({0}) > 1, max(struct(labelled, bad, segment)) FILTER (WHERE {0}), NULL) AS {1}"
    parents = branches.groupBy("host", "template").agg(
        F.expr(f"count_if({is_rare}) AS variants"),
        F.expr(
            merge_target_sql.format(
                f"{has_min_labels} AND {is_mostly_bad}", "bad_trunk"
            )
        ),
        F.expr(
            merge_target_sql.format(
                f"{has_min_labels} AND NOT {is_mostly_bad}", "good_trunk"
            )
        ),
    )
    pooled_rate = "((bad + trunk.bad) / (labelled + trunk.labelled))"
    variance = (
        f"{pooled_rate} * (1 - {pooled_rate}) * (1 / labelled + 1 / trunk.labelled)"
    )
    can_merge = f"abs(bad / labelled - trunk.bad / trunk.labelled) <= {settings.merge_z} * sqrt({variance})"
    name_sql = f"""CASE WHEN {is_rare} AND variants >= {settings.min_variants} THEN '*'
                    WHEN labelled = 0 OR NOT {has_min_labels} THEN NULL
                    WHEN {can_merge} THEN '{{~' || trunk.segment || '}}' END"""
    renamed = (
        lookup(branches, materialize(parents), ["host", "template"], salt_by="segment")
        .withColumn("trunk", F.expr(f"if({is_mostly_bad}, bad_trunk, good_trunk)"))
        .selectExpr("host", "template", "segment", f"{name_sql} AS name")
        .dropna()
    )
    joined = lookup(
        leaves,
        materialize(renamed),
        ["host", "template", "segment"],
        salt_by="outline",
        how="left",
    )
    return materialize(
        joined.selectExpr(
            "host",
            "outline",
            *_COUNT_COLUMNS,
            "if(segment = '', template, template || '/' || coalesce(name, segment)) AS template",
            "if(segment = '', shape, shape || '/' || if(name <=> '*', name, segment)) AS shape",
        )
    )


def learn_templates(
    addresses: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Learn ``(host, outline, template, purity)`` from per-address counts ``(host, outline, urls, labelled, bad)``.

    A template's prior combines the labels of its host with those of its shapes across all hosts, assuming the two
    are independent. A template with no labels of its own is scored by this prior alone.
    """
    root_cols = {"template": F.lit(""), "shape": F.lit("")}
    leaves = materialize(
        _sum_counts(addresses, "host", "outline").withColumns(root_cols)
    )
    depth = leaves.select(
        F.max(F.size(F.split("outline", "/", settings.levels)))
    ).first()[0]
    for level in range(depth or 0):
        leaves = _extend_templates(leaves, level, settings)

    base_rate = settings.base_rate
    weight = settings.prior_labels
    odds = (F.col("bad") + weight * base_rate) / (
        F.col("labelled") - F.col("bad") + weight * (1 - base_rate)
    )
    leaf_odds = leaves
    for key, salt in (("host", "outline"), ("shape", "leaf")):
        key_odds = materialize(
            _sum_counts(leaves, key).select(key, odds.alias(f"{key}_odds"))
        )
        leaf_odds = lookup(
            leaf_odds.withColumn("leaf", F.xxhash64("host", "outline")),
            key_odds,
            [key],
            salt_by=salt,
        )
    prior = 1 - 1 / (
        1 + F.col("host_odds") * F.col("shape_odds") * (1 - base_rate) / base_rate
    )
    purity = (F.sum("bad") + weight * F.sum(prior * F.col("urls")) / F.sum("urls")) / (
        F.sum("labelled") + weight
    )
    templates = materialize(
        leaf_odds.groupBy("host", "template").agg(F.round(purity, 9).alias("purity"))
    )
    scored = lookup(
        leaves.select("host", "outline", "template"),
        templates,
        ["host", "template"],
        salt_by="outline",
    )
    return materialize(
        scored.withColumn("template", F.expr("if(template = '', '/', template)"))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    label: str | None = None,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` columns.

    ``rules`` has the columns ``(host, path, verdict)``. A rule matches URLs on its host or any subdomain by path
    prefix. The longest rule takes precedence, then the longest host, then ``block``; rules with nulls are ignored.
    ``label`` names a boolean column that is true for bad pages and null if unknown. Unlabelled pages inherit the
    label of their matching rule, so the tree generalises the rules to unmatched addresses. With no labels at all,
    every URL is allowed. Null or malformed URLs get an empty host and path. Duplicate rows are counted separately.
    """
    host, path = parse_host_and_path(url_col)
    input_label = named(label).cast("boolean") if label else F.lit(None).cast("boolean")
    row = F.struct(*map(named, pages.columns)).alias("row")
    digest = row_hash(pages).alias("digest")
    parsed = pages.select(
        row, digest, host.alias("host"), path.alias("path"), input_label.alias("given")
    )
    counts = [
        F.count("*").alias("urls"),
        F.count("given").alias("labelled"),
        F.count_if("given").alias("bad"),
    ]
    addresses = materialize(parsed.groupBy("host", "path").agg(*counts))
    addresses = materialize(
        addresses.join(
            _match_best_rules(addresses, rules), ["host", "path"], "left"
        ).withColumns(
            {
                "outline": _normalize_path("path"),
                "labelled": F.expr("if(rule IS NULL, labelled, urls)"),
                "bad": F.expr(
                    f"bad + if(rule_verdict <=> '{BLOCK}', urls - labelled, 0)"
                ),
            }
        )
    )
    learned_verdict = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    added_cols = ["host", "path", "rule", "verdict", "template", "purity"]
    verdicts = lookup(
        addresses,
        learn_templates(addresses, settings),
        ["host", "outline"],
        salt_by="path",
    )
    verdicts = materialize(
        verdicts.withColumn(
            "verdict", F.coalesce("rule_verdict", learned_verdict)
        ).select(*added_cols)
    )
    classified = lookup(parsed, verdicts, ["host", "path"], salt_by="digest")
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_cols
    ]
    return classified.select(*passthrough_cols, *added_cols)
