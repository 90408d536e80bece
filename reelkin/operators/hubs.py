"""Hubs: the few movies (or users) that link so many pairs that those pairs are better not formed.

An entity's cells on the hubs are its *leaning*, a struct of ``hubs`` and ``deviations`` that lists just the
hubs which it has, the strongest deviation first. What two entities owe to the hubs follows from their leanings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelkin.functions.ratings import cosine_from_sums
from reelkin.functions.rounding import round9
from reelkin.runtime.limits import HUB_PAIRS_PER_RATING

PAIR_SUMS = ("n_common", "products", "own_squares", "other_squares")

# A hub forms at least one in this many of the pairs that the busier ones leave.
_MAX_HUBS = 1_024
# Looking up an entity's partners costs about the square of its number of hubs, and never less than this.
_MIN_LOOKUP_COST = 16


def choose_hubs(audiences: DataFrame, totals: Row) -> list[int]:
    """The links to set aside, busiest first, or none if together they do not dwarf the matrix.

    The list ends where a link's share of the remaining pairs is too small to matter, or where the lookups
    would cost its entities more than their pairs do. It shapes the plan only, and never a result.

    Args:
        audiences: each ``link`` with its ``audience`` and the ``n_pairs`` that it would form.
        totals: the numbers of ``cells``, ``entities`` and ``pairs``, and the ``largest_audience``.
    """
    per_cell = HUB_PAIRS_PER_RATING.of(audiences.sparkSession)
    least_audience = 2 * per_cell * _MIN_LOOKUP_COST
    affordable = per_cell * totals.cells
    if totals.largest_audience < least_audience or totals.pairs <= affordable:
        return []
    busy = audiences.filter(
        (F.col("audience") >= least_audience) & (F.col("n_pairs") > 0)
    )
    hubs, cells, pairs = {}, 0, 0
    for row in busy.orderBy(F.desc("n_pairs"), "link").take(_MAX_HUBS):
        cells += row.audience
        lookup_cost = (cells / totals.entities) ** 2
        if (
            row.n_pairs * _MAX_HUBS < totals.pairs - pairs
            or row.audience < 2 * per_cell * lookup_cost
        ):
            break
        hubs[row.link], pairs = None, pairs + row.n_pairs
    return list(hubs) if pairs > affordable else []


def ids(values: list) -> Column:
    """A constant array of 64-bit ids."""
    return F.lit(values).cast("array<long>")


def leaning() -> Column:
    """The aggregate of an entity's ``link`` and ``value`` on the hubs. It has at most ``_MOST_HUBS`` entries."""
    cells = F.sort_array(
        F.collect_list(
            F.struct(-F.abs("value"), F.col("link").cast("long").alias("link"), "value")
        )
    )
    return F.struct(
        cells["link"].alias("hubs"), cells["value"].alias("deviations")
    ).alias("leaning")


def deviation_on(hub: Column, of: str = "leaning") -> Column:
    """A leaning's deviation on one of its hubs."""
    return F.element_at(
        f"{of}.deviations", F.array_position(f"{of}.hubs", hub).cast("int")
    )


def with_hub_sums(pairs: DataFrame) -> DataFrame:
    """Complete the ``PAIR_SUMS`` over the other links by ``leaning`` and ``other_leaning``, which may be null.

    ``n_hubs`` and ``hub_similarity`` are what the pair would have if it shared nothing but hubs.
    """

    def sums(*values: Column) -> Column:
        return F.struct(*[value.alias(name) for value, name in zip(values, PAIR_SUMS)])

    def add(so_far: Column, hub: Column) -> Column:
        x = deviation_on(hub)
        y = deviation_on(hub, "other_leaning")
        return sums(
            *[
                so_far[name] + term
                for name, term in zip(PAIR_SUMS, (1, x * y, x * x, y * y))
            ]
        )

    zeros = sums(F.lit(0).cast("long"), *[F.lit(0.0)] * 3)
    summed = F.aggregate(
        F.array_intersect("leaning.hubs", "other_leaning.hubs"), zeros, add
    )
    # Behind a generator the sums are computed once, however many columns and filters use them.
    pairs = pairs.withColumn("on_hubs", F.explode(F.array(F.coalesce(summed, zeros))))
    on_hubs = F.col("on_hubs")
    completed = {name: F.coalesce(name, F.lit(0)) + on_hubs[name] for name in PAIR_SUMS}
    alone = round9(cosine_from_sums(*[on_hubs[name] for name in PAIR_SUMS[1:]]))
    figures = {**completed, "n_hubs": on_hubs.n_common, "hub_similarity": alone}
    return pairs.withColumns(figures).drop("leaning", "other_leaning", "on_hubs")
