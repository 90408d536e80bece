"""Filter URLs using manual rules and a tree of path templates learned for each host.

Unwanted pages tend to cluster under a few paths of a site, such as tag lists or user profiles, so a few
labels can classify many URLs. The tree is built from each host's root, one path segment at a time:

1. Variable segments are replaced with wildcards: ``{n}`` for numbers, ``{id}`` for long hexadecimal ids,
   and ``*`` for segments below the minimum support.
2. Sibling branches and their subtrees are merged if their labels are statistically similar. Those that
   do not differ significantly from the other siblings in a two-proportion z-test form one branch, and
   outliers are merged with other outliers that have a similar unwanted rate.
3. A branch's purity is its fraction of unwanted labels, smoothed towards the purity of the rest of its
   parent, so each label counts once regardless of depth. Templates that reach the purity threshold are blocked.

Every step is an aggregation or a skew-safe join over distinct path shapes, so no host has to fit in a single task.
Path depth is unlimited. Each pass advances a node to its next fork, however many levels down that is.
Unlabelled subtrees never fork, so an unlabelled crawler trap needs no extra passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.words import ascii_lower, or_empty
from reelkin.operators.joins import skew_join
from reelkin.runtime.scratch import materialize

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_HEX_ID = r"(?i)\b[0-9a-f]{8}(?:(?:-[0-9a-f]{4}){4}[0-9a-f]{8}|[0-9a-f]{8,}+)\b"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_unwanted")
_ORIGIN_KEY = ("host", "origin")
_LEVEL_KEY = (*_ORIGIN_KEY, "at")
_RARE, _TYPICAL = -2, -1


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTree:
    """Settings for learning and classifying path templates.

    Attributes:
        min_support: segments shared by fewer URLs than this under the same parent become wildcards.
        critical_z: z-score above which a branch is an outlier among its siblings.
        rate_step: outlier branches are merged if their unwanted rates round to the same multiple of this.
        prior: purity that each host is smoothed towards, and the default for hosts without labels.
        smoothing: weight of a branch's prior purity, as a pseudocount of labels.
        reject_from: purity threshold at or above which a template is blocked.
    """

    min_support: int = 5
    critical_z: float = 2.58
    rate_step: float = 0.25
    prior: float = 0.25
    smoothing: float = 4.0
    reject_from: float = 0.7

    def __post_init__(self):
        if self.smoothing <= 0 or self.rate_step <= 0:
            raise ValueError("smoothing and rate_step must be positive")


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _smoothed_rate(
    n_unwanted: Column, n_labelled: Column, prior: Column, tree: TemplateTree
) -> Column:
    return (n_unwanted + tree.smoothing * prior) / (n_labelled + tree.smoothing)


def _branch_key(tree: TemplateTree) -> Column:
    """Return the grouping key for merging siblings. The ``level`` column holds the total counts across all siblings."""
    parent = F.col("level")
    n_labelled = F.col("n_labelled")
    n_unwanted = F.col("n_unwanted")
    rate = F.try_divide(n_unwanted, n_labelled)
    pooled_rate = F.try_divide(parent.n_unwanted, parent.n_labelled)
    n_sibling_labels = parent.n_labelled - n_labelled
    sibling_rate = F.try_divide(parent.n_unwanted - n_unwanted, n_sibling_labels)
    variance = F.try_divide(
        pooled_rate * (1 - pooled_rate) * parent.n_labelled,
        n_labelled.cast("double") * n_sibling_labels,
    )
    rate_bucket = (
        F.when(parent.n_labelled == 0, _TYPICAL)
        .when(F.col("n_urls") < tree.min_support, _RARE)
        .when(
            F.abs(rate - sibling_rate) > tree.critical_z * F.sqrt(variance),
            F.round(rate / tree.rate_step),
        )
        .otherwise(_TYPICAL)
    )
    return F.xxhash64("origin", "at", F.col("segment").endswith("/"), rate_bucket)


def _merge_siblings(children: DataFrame, tree: TemplateTree) -> DataFrame:
    """Aggregate children into branches with counts, ``is_folder`` and a ``step`` (level, name and sibling label counts)."""
    first_segment = F.min("segment")
    trailing_slash = F.when(first_segment.endswith("/"), "/").otherwise("")
    branch_name = (
        F.when(F.max("n_urls") < tree.min_support, F.concat(F.lit("*"), trailing_slash))
        .when(
            F.count("*") > 1,
            F.format_string(
                "{%s|…}%s", F.rtrim(first_segment, F.lit("/")), trailing_slash
            ),
        )
        .otherwise(first_segment)
    )
    sibling_counts = [
        (F.first(f"level.{name}") - F.sum(name)).alias(name)
        for name in ("n_unwanted", "n_labelled")
    ]
    step = F.struct("at", branch_name.alias("label"), *sibling_counts).alias("step")
    return children.groupBy(*_LEVEL_KEY, "branch").agg(
        step, first_segment.endswith("/").alias("is_folder"), *_sum_counts()
    )


def _descend(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Advance each shape from its ``origin`` node to its leaf or past the next fork, consuming segments from ``rest``.

    All levels below a node are evaluated at once, assuming its folders stay in one branch. This holds down to the
    first level where they diverge, the ``fork``. Folder segments keep their trailing slash, so pages are always leaves.
    """
    segments = shapes.select(
        *_ORIGIN_KEY, *_COUNT_COLUMNS, F.posexplode("rest").alias("at", "segment")
    )
    segment_counts = materialize(
        segments.groupBy(*_LEVEL_KEY, "segment").agg(*_sum_counts())
    )
    level_counts = segment_counts.groupBy(*_LEVEL_KEY).agg(
        F.struct(*_sum_counts()).alias("level")
    )
    children = materialize(
        skew_join(segment_counts, level_counts, _LEVEL_KEY).withColumn(
            "branch", _branch_key(tree)
        )
    )
    branches = materialize(_merge_siblings(children, tree))

    # The collected trunk array has one step per level, so its size is bounded by the node's deepest URL.
    folders = (
        branches.filter("is_folder")
        .groupBy(*_LEVEL_KEY)
        .agg(F.min("step").alias("step"), F.count("*").alias("n"))
    )
    fork_level = F.min(F.when(F.col("n") > 1, F.col("at"))).alias("fork")
    trunks = materialize(
        folders.groupBy(*_ORIGIN_KEY).agg(
            fork_level, F.sort_array(F.collect_list("step")).alias("trunk")
        )
    )
    forks = trunks.drop("trunk")
    is_terminal = F.when(
        F.col("at") >= F.col("fork"), F.col("at") == F.col("fork")
    ).otherwise(~F.col("is_folder"))
    terminal_branches = skew_join(
        skew_join(branches, forks, _ORIGIN_KEY, "left").filter(is_terminal),
        trunks.drop("fork"),
        _ORIGIN_KEY,
        "left",
    )
    path_steps = F.array_append(
        F.coalesce(F.slice("trunk", 1, F.col("at")), F.array()), F.col("step")
    ).alias("way")
    nodes = terminal_branches.select(
        "host", "branch", path_steps, F.struct(*_COUNT_COLUMNS).alias("node")
    )
    target_nodes = skew_join(
        children.select(*_LEVEL_KEY, "segment", "branch"), nodes, ["host", "branch"]
    )

    def update_prior(prior: Column, step: Column) -> Column:
        return _smoothed_rate(step.n_unwanted, step.n_labelled, prior, tree)

    keyed_shapes = (
        skew_join(shapes.drop("node"), forks, _ORIGIN_KEY, "left")
        .withColumn("at", F.least("fork", F.size("rest") - 1))
        .withColumn("segment", F.get("rest", "at"))
    )
    return materialize(
        skew_join(keyed_shapes, target_nodes, [*_LEVEL_KEY, "segment"]).select(
            "host",
            "shape",
            *_COUNT_COLUMNS,
            "node",
            F.col("branch").alias("origin"),
            F.concat_ws("", "template", "way.label").alias("template"),
            F.aggregate("way", "prior", update_prior).alias("prior"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
        )
    )


def parse_urls(pages: DataFrame) -> DataFrame:
    """Parse ``url`` into a lowercase ``host``, ``path`` and wildcarded ``shape``, keeping ``page_id`` and ``unwanted``."""
    host, path = (
        F.regexp_extract(or_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    shape = F.regexp_replace(F.regexp_replace("path", _HEX_ID, "{id}"), "[0-9]+", "{n}")
    url_parts = pages.select(
        "page_id", "unwanted", host.alias("host"), path.alias("path")
    )
    return url_parts.withColumns({"host": ascii_lower(F.col("host")), "shape": shape})


def learn_templates(
    parsed_urls: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Map each ``host`` and ``shape`` from ``parse_urls`` to a learned ``template`` with its ``purity`` and counts."""
    counts = [F.count("*"), F.count("unwanted"), F.count_if("unwanted")]
    shapes = materialize(
        parsed_urls.groupBy("host", "shape").agg(
            *[count.alias(name) for count, name in zip(counts, _COUNT_COLUMNS)]
        )
    )
    segments = F.split(F.substr("shape", F.lit(2)), "(?<=/)")
    root_columns = {
        "origin": F.xxhash64("host"),
        "template": F.lit("/"),
        "prior": F.lit(float(tree.prior)),
        "rest": segments,
    }
    pending_shapes = shapes.withColumns(root_columns)
    completed_shapes = []
    while not (completed_shapes and pending_shapes.isEmpty()):
        updated_shapes = _descend(pending_shapes, tree)
        completed_shapes.append(updated_shapes.filter(F.size("rest") == 0))
        pending_shapes = updated_shapes.filter(F.size("rest") > 0)
    purity = _smoothed_rate(
        F.col("node.n_unwanted"), F.col("node.n_labelled"), F.col("prior"), tree
    ).alias("purity")
    return reduce(DataFrame.union, completed_shapes).select(
        "host", "shape", "template", purity, "node.*"
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Block rules take precedence on ties."""
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``pages`` must contain ``page_id``, ``url`` and the ``unwanted`` label, which is null for most pages. The
    verdict (``allow`` or ``block``) comes from the matching rule, falling back to the learned template.

    Null URLs and URLs without ``://`` get an empty host and path, and an empty path is treated as ``/`` when
    learning templates. Duplicate rows are each counted and returned. Without labels, no template is blocked.
    URLs are never truncated before parsing, other columns are ignored, and empty input returns no rows.
    """
    parsed_urls = parse_urls(pages)
    templates = learn_templates(parsed_urls, tree).select(
        "host", "shape", "template", "purity"
    )
    rule = _longest_matching_rule(rules)
    template_verdict = F.when(F.col("purity") >= tree.reject_from, "block").otherwise(
        "allow"
    )
    verdict = F.coalesce(rule["verdict"], template_verdict).alias("verdict")
    scored_urls = skew_join(parsed_urls, templates, ["host", "shape"])
    return scored_urls.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict,
        "template",
        "purity",
    )
