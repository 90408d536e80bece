"""Build a Merkle manifest of a corpus: one root digest, plus a short inclusion proof for each document.

A document's *leaf* is the SHA-256 of its fields. Each source's leaves are sorted by id and hashed in groups
of sixteen, level by level, up to its *subroot*. The subroots are sorted by source and hashed the same way
to produce the *root*. Digests are lowercase hex strings, including when used as hash input.

Digests are shuffled instead of document text. To handle sources of any size, leaves are numbered in slices
and audited in tiles of 4,096. Each tile gets its own copy of its few ancestor nodes, which ``midstates``
uses to recompute the root from each leaf.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from reelkin.llm.midstates import (
    TOP_TREE_LEVEL_OFFSET,
    PROOF_SCHEMA,
    PASSTHROUGH_COLUMNS,
    fold_leaves,
)
from reelkin.operators.joins import count_up, skew_join
from reelkin.operators.ranking import add_row_numbers
from reelkin.runtime.limits import estimate_partition_count
from reelkin.runtime.scratch import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A parent has up to 2 ** 4 children.
_BITS = 4
_MAX_LEVELS = 15
_TILE_LEVELS = 3
_NODE_KEY = ["tree", "level", "index"]
# Source trees are named "+<source>", or "" for a null source, so tree names sort in source order.
_TOP = "top"
# Hashing one leaf up to the root and writing its proof costs about as much as this many ordinary rows.
_ROWS_PER_FOLD = 25


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash the fields, encoding each as ``<UTF-8 byte length>:<text>``, or as ``-`` if it is null."""
    values = [F.col(name).cast("string") for name in fields]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(
        F.concat(*[F.coalesce(field, F.lit("-")) for field in length_prefixed]), 256
    )


def _ancestor_index(index: Column | str, levels: Column | int) -> Column:
    return F.call_function("shiftright", index, F.lit(levels) * _BITS)


def _first_descendant_index(index: Column | str, levels: Column | int) -> Column:
    return F.call_function("shiftleft", index, F.lit(levels) * _BITS)


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _build_trees(leaves: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Build all nodes of each ``tree`` from its leaves' ``digest``. ``width`` is the node count of a level."""
    numbered = add_row_numbers(leaves, ["tree"], order_by).withColumnsRenamed(
        {"group_size": "width"}
    )
    leaf_cols = {
        "level": F.lit(0),
        "index": F.col("position") - 1,
        "children": F.lit(None).cast("array<string>"),
    }
    levels = [materialize(numbered.withColumns(leaf_cols).drop("position"))]
    (max_width,) = levels[0].agg(F.max("width")).first()
    children = F.sort_array(F.collect_list(F.struct("index", "digest")))[
        "digest"
    ].alias("children")
    while (max_width or 0) > 1 << _BITS * (len(levels) - 1):
        parent_key = (
            "tree",
            _ancestor_index("index", 1).alias("index"),
            (_ancestor_index(F.col("width") - 1, 1) + 1).alias("width"),
        )
        parents = (
            levels[-1].where(F.col("width") > 1).groupBy(*parent_key).agg(children)
        )
        digest = F.sha2(F.concat_ws("", "children"), 256)
        levels.append(
            materialize(
                parents.withColumns({"level": F.lit(len(levels)), "digest": digest})
            )
        )
    return _union_all(*levels)


def build_manifest(docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS) -> DataFrame:
    """Build a self-contained table of all tree nodes for ``get_root_digest`` and ``audit``. It can be stored as is.

    Every row becomes a leaf, including duplicates. Null ids and the null source sort first, and ties on id
    are broken by leaf digest. Null and empty text hash differently, text is hashed in full regardless of
    length, and other columns are ignored. A source's only leaf is also its subroot; empty input has no nodes.
    """
    tree = F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("")
    ).alias("tree")
    # The tiebreaker only lets large groups of duplicates be split across tasks. Their order cannot affect the result.
    tiebreaker = F.monotonically_increasing_id().alias("serial")
    leaves = materialize(
        docs.select(tree, "doc_id", leaf_digest(fields).alias("digest"), tiebreaker)
    )
    source_trees = _build_trees(leaves, ["doc_id", "digest", "serial"]).drop("serial")
    subroots = source_trees.where(F.col("width") == 1).select(
        F.col("tree").alias("subtree"), "digest"
    )
    return _union_all(
        source_trees,
        _build_trees(subroots.withColumn("tree", F.lit(_TOP)), ["subtree"]),
    )


def get_root_digest(manifest: DataFrame) -> str | None:
    """Return the root digest to publish, or ``None`` for an empty corpus."""
    root_row = manifest.where((F.col("tree") == _TOP) & (F.col("width") == 1)).first()
    return root_row and root_row.digest


def _with_current_leaves(
    leaves: DataFrame, docs: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Add ``found``, each leaf's current digest in ``docs``: an exact match if any, else the smallest for its id."""
    join_key = F.struct("doc_id").alias("identity")
    doc_digests = materialize(
        docs.select(join_key, leaf_digest(fields).alias("digest")).distinct()
    )
    matched = skew_join(
        leaves,
        doc_digests.select("digest", F.col("digest").alias("same")).distinct(),
        "digest",
        "left",
    )
    min_digests = doc_digests.groupBy("identity").agg(F.min("digest").alias("smallest"))
    matched = skew_join(
        matched.select("*", join_key),
        min_digests,
        "identity",
        "left",
        skew_of=leaves.select(join_key),
    )
    return matched.select(
        *leaves.columns, F.coalesce("same", "smallest").alias("found")
    )


def _parents_by_tile(manifest: DataFrame) -> DataFrame:
    """Replicate each parent node once per ``tile`` it covers.

    Leaf index ``first`` of the tile's source falls under the parent's child at ``slot``, and each subsequent
    slot covers ``span`` leaves.
    """
    level = F.col("level")
    is_top = F.col("tree") == _TOP
    parents = manifest.where(level > 0).select(*_NODE_KEY, "digest", "children")
    leaves = manifest.where(level == 0)
    sizes = leaves.where(~is_top & (F.col("index") == 0)).selectExpr(
        "tree AS subtree", "width AS size"
    )
    ranks = leaves.where(is_top).selectExpr(
        "subtree", "index AS rank", "width AS n_sources"
    )
    tiles = count_up(
        sizes.join(ranks, "subtree"),
        _ancestor_index(F.col("size") - 1, _TILE_LEVELS) + 1,
        "tile",
    )
    tile_levels = tiles.withColumn("tile", F.col("tile") - 1).withColumn(
        "level", F.explode(F.sequence(F.lit(1), F.lit(_MAX_LEVELS)))
    )

    def build_node_key(exists: Column, tree: Column, index: Column) -> Column:
        return F.when(exists, F.struct(tree.alias("tree"), index.alias("index")))

    span = _first_descendant_index(F.lit(1).cast("long"), level - 1)
    levels_above = level - _TILE_LEVELS
    source_key = build_node_key(
        (levels_above > 0) & (span < F.col("size")),
        F.col("subtree"),
        _ancestor_index("tile", levels_above),
    )
    top_key = build_node_key(
        span < F.col("n_sources"), F.lit(_TOP), _ancestor_index("rank", level)
    )
    shared_parents = skew_join(
        tile_levels.select(
            "*", F.inline(F.array_compact(F.array(source_key, top_key)))
        ),
        parents,
        _NODE_KEY,
    )
    local_parents = parents.where(~is_top & (level <= _TILE_LEVELS)).withColumn(
        "tile", _ancestor_index("index", _TILE_LEVELS - level)
    )
    return _union_all(shared_parents, local_parents).select(
        F.coalesce("subtree", "tree").alias("tree"),
        "tile",
        F.when(is_top, 0)
        .otherwise(_first_descendant_index("index", level))
        .alias("first"),
        F.when(is_top, TOP_TREE_LEVEL_OFFSET + level).otherwise(level).alias("height"),
        F.when(is_top, F.col("size")).otherwise(span).alias("span"),
        F.when(
            is_top,
            _ancestor_index("rank", level - 1) - _first_descendant_index("index", 1),
        )
        .otherwise(0)
        .alias("slot"),
        "digest",
        "children",
    )


def audit(
    manifest: DataFrame, docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Verify a copy of the corpus against its manifest, returning one row per leaf.

    ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` come from the manifest. The proof lists the
    ``left`` and ``right`` siblings at each level, from the leaf up; see ``root_from_proof``. ``folded_root`` is the
    root recomputed with that leaf taken from ``docs``, and ``verified`` is true when it equals ``root``.

    Documents are matched by id with null-safe equality. If several share an id, an exact digest match is preferred,
    then the smallest digest. A missing document has a null ``folded_root`` and fails verification.
    Documents absent from the manifest are ignored, as are other columns. An empty manifest returns no rows.
    """
    leaves = manifest.where((F.col("level") == 0) & (F.col("tree") != _TOP)).select(
        *PASSTHROUGH_COLUMNS, "index"
    )
    position_cols = {
        "tile": _ancestor_index("index", _TILE_LEVELS),
        "first": F.col("index"),
        "height": F.lit(0),
    }
    sorted_nodes = (
        _union_all(
            _with_current_leaves(leaves, docs, fields)
            .withColumns(position_cols)
            .drop("index"),
            _parents_by_tile(manifest),
        )
        .repartition(
            estimate_partition_count(
                docs.sparkSession, _ROWS_PER_FOLD * leaves.count()
            ),
            "tree",
            "tile",
        )
        .sortWithinPartitions("tree", "tile", "first", F.desc("height"))
    )
    schema = StructType(
        [
            *sorted_nodes.select(PASSTHROUGH_COLUMNS).schema,
            *from_arrow_schema(PROOF_SCHEMA),
        ]
    )
    return sorted_nodes.mapInArrow(fold_leaves, schema).select(
        "doc_id",
        F.when(F.col("tree") != "", F.substr("tree", F.lit(2))).alias("source"),
        F.col("digest").alias("leaf"),
        *PROOF_SCHEMA.names,
        F.col("folded_root").eqNullSafe(F.col("root")).alias("verified"),
    )


def root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root from a leaf and its proof, so a single document can be verified without the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )
