"""Top-k neighbour search among users who share only hubs, for any number of hubs.

Almost every pair of users shares a popular movie, so enumerating these pairs is infeasible. Their similarity is
the cosine of their deviations on the shared hubs, so a nearest-neighbour search can find the top matches instead.

* A user's ``base`` is the set of *leading* hubs they have rated. Leading hubs are rated so widely that there
  are only a few distinct bases.
* A pair's ``core`` is its shared leading hubs plus up to two other shared hubs: those where the query user has
  the largest absolute deviation. A *bucket* holds the users with a given base who have rated every hub in a
  given core. Each pair belongs to exactly one bucket.
* Within a bucket, users who are equivalent for every query form a *tie group* (the ``spoke`` column). Only its
  highest ids are indexed in the bucket's pivot tree; the rest are scanned by descending id when a query has to
  skip an indexed user.
* Pairs with a single-hub core all tie at 1 or -1. Their bucket has two tie groups, which are only scanned by id.

The result is exact. The cost per user is quadratic in their number of non-leading hubs, and pruning is less
effective when pairs share many of those, since the tree indexes only two of them.
"""

from __future__ import annotations

from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.vectors import length, unit
from reelkin.operators.hubs import deviation_on, ids
from reelkin.operators.joins import count_up, skew_join
from reelkin.operators.kernels import best_on_hubs
from reelkin.operators.partners import EDGE_COLUMNS, EDGES_SCHEMA, rank_partners
from reelkin.operators.pivot_tree import PivotTree
from reelkin.operators.ranking import add_row_numbers, get_top_n_per_group
from reelkin.runtime.concurrency import run_in_parallel
from reelkin.runtime.limits import estimate_partition_count
from reelkin.runtime.scratch import materialize, materialize_with_metrics
from reelkin.settings import NeighbourRule

_MAX_LEADING_HUBS = 12
_LEADING_SHARE = 1 / 3
# Limits fan-out: each user probes buckets once per distinct base.
_MAX_BASES = 16
_EPSILON = 1e-9


def _deviations(hubs: Column | str) -> Column:
    return F.transform(hubs, lambda hub: deviation_on(hub))


def _bucket_key(base: Column | str) -> Column:
    return F.xxhash64("scope", F.xxhash64(base), "core")


class _HubBucketing:
    """Assigns users to buckets using the leading hubs and distinct bases found in ``others``."""

    def __init__(self, others: DataFrame, hubs: list[int]):
        top_hubs = hubs[:_MAX_LEADING_HUBS]
        shares = [
            F.avg(F.array_contains("leaning.hubs", hub).cast("int")) for hub in top_hubs
        ]
        base_counts = [
            F.approx_count_distinct(F.xxhash64(self._among(top_hubs[: i + 1])))
            for i in range(len(top_hubs))
        ]
        leading_expr = F.array(
            *[
                (share >= _LEADING_SHARE) & (n <= _MAX_BASES)
                for share, n in zip(shares, base_counts)
            ]
        )
        n_hubs = F.size("leaning.hubs")
        self.others, (is_leading, n_cores) = materialize_with_metrics(
            others, leads=leading_expr, n=F.sum(n_hubs * n_hubs)
        )
        self._leading = top_hubs[: len(list(takewhile(bool, is_leading)))]
        bases = [
            base
            for (base,) in self.others.select(self._among(self._leading))
            .distinct()
            .collect()
        ]
        self._bases = F.array(*map(ids, bases or [[]]))
        self._tasks = estimate_partition_count(
            others.sparkSession, len(bases) * (n_cores or 0)
        )

    @staticmethod
    def _among(hub_ids: list[int], hubs: Column | str = "leaning.hubs") -> Column:
        return F.array_intersect(ids(hub_ids), hubs)

    def _cores(self, df: DataFrame, other_bases: Column) -> DataFrame:
        """Explode each row into one row per ``core`` it can have with a user whose base is in ``other_bases``.

        That user may also share the hubs in ``weaker``, but none of those in ``barred``.
        """

        def hubs_after(index: Column) -> Column:
            return F.slice("rest", index + 2, F.size("rest"))

        def posexplode_with_null(hubs: Column) -> Column:
            return F.posexplode(F.concat(hubs, ids([None])))

        selected = F.array_compact(F.array("first", "second"))
        weaker = hubs_after(F.col("at") + F.col("skipped") + 1)
        return (
            df.repartition(self._tasks, *df.drop("leaning").columns)
            .withColumn("base", self._among(self._leading))
            .withColumn("rest", F.array_except("leaning.hubs", "base"))
            .withColumn("faced", F.explode(other_bases))
            .select("*", posexplode_with_null(F.col("rest")).alias("at", "first"))
            .select(
                "*",
                posexplode_with_null(hubs_after(F.col("at"))).alias(
                    "skipped", "second"
                ),
            )
            .withColumn(
                "core",
                F.explode(
                    F.array(
                        F.sort_array(
                            F.concat(F.array_intersect("base", "faced"), selected)
                        )
                    )
                ),
            )
            .withColumns(
                {
                    "weaker": weaker,
                    "barred": F.array_except("rest", F.concat(selected, weaker)),
                }
            )
        )

    @staticmethod
    def _aimed(df: DataFrame, grouping_hubs: Column) -> DataFrame:
        """Add the core's unit ``vector`` and the tie group key ``spoke``. Drop rows that are zero on all ``grouping_hubs``."""
        max_abs = F.greatest(F.array_max("values"), -F.array_min("values"))
        non_leading_hubs = F.when(F.size("core") > 1, F.sort_array("rest"))
        return (
            df.withColumn("values", F.explode(F.array(_deviations(grouping_hubs))))
            .filter(max_abs > 0)
            .withColumn(
                "spoke",
                F.xxhash64(
                    "node",
                    F.transform("values", lambda value: value / max_abs),
                    non_leading_hubs,
                ),
            )
            .withColumn("vector", _deviations("core"))
            .withColumn("vector", unit("vector"))
        )

    def visits(self, queries: DataFrame, min_common: int) -> DataFrame:
        """Return one probe row per query user and bucket (``node``) that could contain a neighbour.

        ``stretch`` is an upper bound on the ratio of the user's deviation norm on all shared hubs to that on the core.
        """
        cores = self._cores(queries, self._bases).filter(
            F.size("core") + F.size("weaker") >= min_common
        )
        norm_ratio = length(_deviations(F.concat("core", "weaker"))) / length(
            _deviations("core")
        )
        probes = self._aimed(
            cores.withColumn("node", _bucket_key("faced")), F.col("core")
        ).withColumn("stretch", norm_ratio)
        return probes.select(
            "user_id",
            "node",
            "spoke",
            "vector",
            "leaning",
            "barred",
            "least",
            "stretch",
        )

    def members(self, probes: DataFrame) -> DataFrame:
        """Return the candidates in each probed bucket, with their ``position`` in their tie group by descending id."""
        shared_bases = F.array_distinct(
            F.transform(self._bases, lambda base: F.array_intersect("base", base))
        )
        cores = self._cores(self.others, shared_bases).withColumn(
            "node", _bucket_key("base")
        )
        grouping_hubs = F.when(F.col("second").isNull(), F.col("core")).otherwise(
            F.sort_array(F.array_union("core", "rest"))
        )
        probed = skew_join(cores, probes.select("node").distinct(), "node", "left_semi")
        candidates = self._aimed(probed, grouping_hubs).select(
            "node", "spoke", "other_id", "vector", "leaning"
        )
        return add_row_numbers(materialize(candidates), ["spoke"], [F.desc("other_id")])

    def shelves_of(self, pairs: DataFrame) -> DataFrame:
        """Add the ``core`` and bucket (``node``) to ``pairs``, which holds the query user's columns and an ``other_id``."""
        candidates = self.others.withColumnRenamed("leaning", "other_leaning")
        shared_hubs = F.array_intersect("leaning.hubs", "other_leaning.hubs")
        selected = F.slice(F.array_except(shared_hubs, ids(self._leading)), 1, 2)
        return (
            skew_join(pairs, candidates, ["other_id", "scope"])
            .withColumn(
                "core",
                F.sort_array(
                    F.concat(self._among(self._leading, shared_hubs), selected)
                ),
            )
            .withColumn(
                "node", _bucket_key(self._among(self._leading, "other_leaning.hubs"))
            )
        )


def _raise_thresholds(
    df: DataFrame, edges: DataFrame, rule: NeighbourRule
) -> DataFrame:
    """Raise the ``least`` threshold to the user's k-th best similarity, if ``edges`` already gives them k neighbours."""
    if rule.k is None:
        return df
    kth_best = (
        rank_partners(edges, rule)
        .filter(F.col("rank") == rule.k)
        .select("user_id", "similarity")
    )
    updated = df.join(kth_best, "user_id", "left").withColumn(
        "least", F.greatest("least", "similarity")
    )
    return updated.select(df.columns)


def _scan_top_ids(
    probes: DataFrame, members: DataFrame, taken: DataFrame, n: int
) -> DataFrame:
    """Scan tie groups for the ``n`` highest ids per user and similarity, skipping ``taken`` and barred candidates.

    The first page holds ``n`` rows plus the user's count in ``taken``. Further pages are read only while they
    could still contain a top id.
    """
    scan_keys = ["user_id", "spoke"]
    tie_keys = ["user_id", "similarity"]
    single_hub_scans = probes.filter(F.size("vector") == 1).selectExpr(
        *scan_keys, "barred", "1L AS n_common", "1d AS similarity"
    )
    taken_stats = taken.groupBy(scan_keys).agg(
        F.count("*").alias("n_taken"),
        F.bool_or(
            (F.col("n_common") > 1)
            & (F.col("position") <= n)
            & (F.col("group_size") > n)
        ).alias("has_more"),
        *[F.max(name).alias(name) for name in ("n_common", "similarity")],
    )
    fallback_scans = (
        taken_stats.filter("has_more").drop("has_more").withColumn("barred", ids([]))
    )
    cursors = single_hub_scans.join(
        taken_stats.select(*scan_keys, "n_taken"), scan_keys, "left"
    ).unionByName(fallback_scans)
    cursors = cursors.withColumns(
        {"read": F.lit(0).cast("long"), "stride": F.coalesce("n_taken", F.lit(0)) + n}
    )
    entries = members.select(
        "spoke", "position", "group_size", "other_id", "leaning.hubs"
    )
    top_n = None
    while True:
        positions = count_up(cursors, F.col("stride"), "step").withColumn(
            "position", F.col("read") + F.col("step")
        )
        is_barred = F.arrays_overlap("barred", "hubs").alias("is_barred")
        page, (n_barred,) = materialize_with_metrics(
            skew_join(positions, entries, ["spoke", "position"])
            .select("*", is_barred)
            .drop("hubs"),
            n_barred=F.count_if("is_barred"),
        )
        eligible = (
            page.filter(~F.col("is_barred"))
            .join(taken, ["user_id", "other_id"], "left_anti")
            .select(EDGE_COLUMNS)
        )
        top_n = get_top_n_per_group(
            eligible if top_n is None else eligible.union(top_n.drop("rank")),
            tie_keys,
            [F.desc("other_id")],
            n,
        )
        # The page size covers the top n plus all taken candidates, so only barred candidates can cause a shortfall.
        if not n_barred:
            return top_n.select(EDGE_COLUMNS)
        top_n = materialize(top_n)
        cutoffs = top_n.filter(F.col("rank") == n).select(
            *tie_keys, F.col("other_id").alias("lowest")
        )
        page_ends = page.filter(
            (F.col("step") == F.col("stride"))
            & (F.col("position") < F.col("group_size"))
        )
        pending = page_ends.join(cutoffs, tie_keys, "left").filter(
            F.isnull("lowest") | (F.col("other_id") > F.col("lowest"))
        )
        next_cursors = pending.withColumns(
            {"read": F.col("position"), "stride": 7 * F.col("position")}
        )
        cursors, (n_cursors,) = materialize_with_metrics(
            next_cursors.select(cursors.columns), n_readers=F.count("*")
        )
        if not n_cursors:
            return top_n.select(EDGE_COLUMNS)


def _search_by_direction(
    probes: DataFrame, members: DataFrame, taken: DataFrame, rule: NeighbourRule
) -> DataFrame:
    """Find the nearest neighbours among the highest ids of each tie group using a pivot tree.

    Search the nearest leaf of each bucket first, then any leaf that could improve the result.

    Pruning is safe because dropping hubs cannot increase a vector's distance from a line. A neighbour within some
    angle on all shared hubs is therefore, on the core, within the angle whose sine is ``stretch`` times as large.
    """
    is_indexed = F.col("position") <= rule.tie_winners
    multi_hub_probes = probes.filter(F.size("vector") > 1).drop("spoke")
    entries = members.filter(is_indexed & (F.size("vector") > 1))
    tree = PivotTree(
        entries.select(
            "node", "spoke", F.col("other_id").alias("item_id"), "vector", "leaning"
        )
    )
    leaf_entries = tree.leaves.select(
        "node", "spoke", F.col("item_id").alias("other_id")
    )
    taken_entries = skew_join(
        taken.filter(is_indexed), leaf_entries, ["spoke", "other_id"]
    )
    exclusions = taken_entries.groupBy("user_id", "node").agg(
        F.collect_list("other_id").alias("taken")
    )
    kernel = partial(
        best_on_hubs, k=rule.k, min_common=rule.min_common, keep_ties=rule.keep_ties
    )

    def search_leaves(leaf_probes: DataFrame) -> DataFrame:
        queries = leaf_probes.select("user_id", "node", "leaning", "barred", "least")
        return tree.search(
            materialize(queries.join(exclusions, ["user_id", "node"], "left")),
            kernel,
            EDGES_SCHEMA,
        )

    if not tree.depth:
        return search_leaves(multi_hub_probes)
    first_pass = tree.homes(
        multi_hub_probes.withColumns(
            {"shelf": F.col("node"), "query_id": F.col("user_id")}
        ),
        rule.k or 1,
    )
    initial_edges = materialize(search_leaves(first_pass))
    second_pass = (
        first_pass.filter(F.col("node") != F.col("shelf"))
        .withColumnRenamed("node", "home")
        .drop("query_id")
    )
    cosine = F.greatest(F.col("least") - _EPSILON, F.lit(0.0))
    squared_sine = (1 - cosine * cosine) * F.col("stretch") * F.col("stretch")
    lower_bound = F.when(squared_sine < 1, F.sqrt(1 - squared_sine)).otherwise(-1.0)
    bounded = _raise_thresholds(
        second_pass.withColumnRenamed("shelf", "node"), initial_edges, rule
    ).withColumn("floor", lower_bound)
    return initial_edges.union(
        search_leaves(tree.visits(bounded).filter(F.col("node") != F.col("home")))
    )


def hub_partners(
    queries: DataFrame,
    others: DataFrame,
    scored_pairs: DataFrame,
    hubs: list[int],
    rule: NeighbourRule,
) -> DataFrame:
    """Return edges that include every neighbour who shares only hubs with a query user.

    The result has the ``EDGE_COLUMNS`` and may contain duplicates.

    Args:
        queries: query users, with ``user_id``, ``scope``, ``leaning``, and their own id in ``others`` as ``other_id``.
        others: candidates, with ``other_id``, ``scope`` and ``leaning``. Users are matched on ``scope``, and a
            pair shares at most one scope.
        scored_pairs: pairs keyed by query user, including at least every pair that shares both a hub and a
            non-hub. Has the ``EDGE_COLUMNS``, ``n_hubs`` and ``hub_similarity``.
        rule: a rule that bounds the number of neighbours kept per similarity value.
    """
    spark = queries.sparkSession
    bucketing, bounded = run_in_parallel(
        spark,
        lambda: _HubBucketing(others, hubs),
        lambda: materialize(
            _raise_thresholds(
                queries.withColumn("least", F.lit(0.0)), scored_pairs, rule
            )
        ),
    )
    probes = materialize(bucketing.visits(bounded, rule.min_common))
    members, (max_dims,) = materialize_with_metrics(
        bucketing.members(probes), widest=F.max(F.size("vector"))
    )

    hub_edges = scored_pairs.selectExpr(
        "user_id", "other_id", "n_hubs AS n_common", "hub_similarity AS similarity"
    )
    self_edges = bounded.withColumns(
        {"n_common": F.size("leaning.hubs").cast("long"), "similarity": F.lit(1.0)}
    )
    excluded = skew_join(
        hub_edges.filter(F.col("similarity") > 0), bounded.drop("other_id"), "user_id"
    ).unionByName(self_edges)
    bucketed = bucketing.shelves_of(
        excluded.filter(F.col("similarity") >= F.col("least"))
    ).select(*EDGE_COLUMNS, "node")
    taken = materialize(
        skew_join(
            bucketed, members.drop("vector", "leaning"), ["node", "other_id"]
        ).drop("node")
    )

    scan_by_id = partial(_scan_top_ids, probes, members, taken, rule.tie_winners)
    if (max_dims or 0) < 2:
        return scan_by_id()
    return DataFrame.union(
        *run_in_parallel(
            spark,
            scan_by_id,
            partial(_search_by_direction, probes, members, taken, rule),
        )
    )
