"""Connected components of a similarity relation within candidate groups, without materialising all pairs.

Each group is split into tiles of bounded size. A task merges the members of a tile, skipping pairs that are already
connected, so a group of duplicates costs about one comparison per member. A few anchor members are replicated to all
tiles of a group to connect them. Only members still outside the group's largest component are then compared against
its other tiles, so no link is missed.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.llm.blocks import map_blocks
from spendmart.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    run_starts,
)
from spendmart.operators.graph import connected_components
from spendmart.operators.joins import broadcast_if_small, lookup, union_by_name
from spendmart.storage.scratch import Workspace

# Takes the members of a batch of tiles and two index arrays into them, and returns whether each pair is similar.
SimilarityPredicate = Callable[[pa.StructArray, np.ndarray, np.ndarray], np.ndarray]

TILE_WEIGHT = 512
NUM_ANCHORS = 16
BLOCK_MEMBERS = 1 << 17


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    is_similar: SimilarityPredicate,
    workspace: Workspace,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Link similar members of each group and map each `id` to `root`, the minimum id in its connected component.

    Only ids connected to a smaller id are returned. `members` has the `id`s of each `group`, each with a `weight` of
    at least 1 for the tile capacity it uses. `payloads` has the columns that `is_similar` reads, keyed by `id`. Both
    DataFrames are read more than once.
    """
    group_sizes = (
        members.groupBy("group")
        .agg(F.sum("weight").alias("total"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    sized_df = lookup(members, group_sizes, ["group"], "inner").withColumn(
        "tiles", F.ceil(F.col("total") / tile_weight)
    )
    sized_df = workspace.stage(sized_df)

    is_anchor = F.pmod(F.xxhash64("id", "group"), "size") < F.least(
        F.lit(NUM_ANCHORS), F.col("size") / F.col("tiles")
    )
    assigned_tile = F.pmod(F.xxhash64("id"), "tiles")
    tiled_df = payloads.join(broadcast_if_small(sized_df), "id").select(
        "group",
        F.explode(
            F.when(is_anchor, _index_range("tiles")).otherwise(F.array(assigned_tile))
        ).alias("tile"),
        _build_member_struct(payloads, F.col("id"), probes=True, probed=True),
    )
    roots = _find_component_roots(
        workspace.stage(_merge_tiles(tiled_df, ["group", "tile"], is_similar))
    )

    multi_tile_df = sized_df.filter("tiles > 1")
    if multi_tile_df.isEmpty():
        return roots
    labelled_df = workspace.stage(
        multi_tile_df.join(roots, "id", "left").withColumn(
            "root", F.coalesce("root", "id")
        )
    )
    extra_edges = workspace.stage(
        _link_remaining_members(labelled_df, payloads, is_similar, tile_weight)
    )
    return (
        roots
        if extra_edges.isEmpty()
        else _find_component_roots(
            union_by_name([extra_edges, roots.toDF("node", "other")])
        )
    )


def _link_remaining_members(
    labelled_df: DataFrame,
    payloads: DataFrame,
    is_similar: SimilarityPredicate,
    tile_weight: int,
) -> DataFrame:
    """Compare members outside their group's largest component (by weight) against every tile of the group."""
    components = labelled_df.groupBy("group", "root").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = components.groupBy("group").agg(
        F.max(F.struct("weight", "root"))["root"].alias("main"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_weight).alias("stray_tiles"),
    )
    unresolved_df = lookup(
        labelled_df, group_stats.filter("stray_tiles > 0"), ["group"], "inner"
    ).join(payloads, "id")
    probe_df = unresolved_df.filter("root <> main").select(
        "group",
        F.pmod(F.xxhash64("id"), "stray_tiles").alias("stray_tile"),
        F.explode(_index_range("tiles")).alias("tile"),
        _build_member_struct(payloads, F.col("root"), probes=True, probed=False),
    )
    target_df = unresolved_df.select(
        "group",
        F.explode(_index_range("stray_tiles")).alias("stray_tile"),
        F.pmod(F.xxhash64("id"), "tiles").alias("tile"),
        _build_member_struct(payloads, F.col("root"), probes=False, probed=True),
    )
    return _merge_tiles(
        union_by_name([probe_df, target_df]),
        ["group", "stray_tile", "tile"],
        is_similar,
    )


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(count_col) - 1)


def _build_member_struct(
    payloads: DataFrame, label: Column, probes: bool, probed: bool
) -> Column:
    probe_flags = F.lit(probes).alias("probes"), F.lit(probed).alias("probed")
    return F.struct(
        label.alias("label"), *probe_flags, *payloads.drop("id").columns
    ).alias("member")


def _find_component_roots(edges: DataFrame) -> DataFrame:
    return connected_components(edges).withColumnRenamed("node", "id")


def _merge_tiles(
    tiled_df: DataFrame, keys: list[str], is_similar: SimilarityPredicate
) -> DataFrame:
    """Return edges (`node`, `other`) between labels that span the connected components of each tile."""
    tiles = (
        tiled_df.repartition(*keys)
        .groupBy(*keys)
        .agg(F.collect_list("member").alias("members"))
        .select("members")
    )
    schema = "node bigint, other bigint"
    return map_blocks(
        tiles,
        lambda block: _spanning_edges(block["members"], is_similar),
        schema,
        "members",
        BLOCK_MEMBERS,
    )


def _spanning_edges(
    tiles: pa.ListArray, is_similar: SimilarityPredicate
) -> list[np.ndarray]:
    """Compute the spanning edges of all tiles at once.

    In step s, each tile's s-th member is compared with the later members it is not yet connected to.
    """
    members, offsets = from_lists(tiles)
    tile_ids = row_indices(offsets)
    member_labels, probes, probed = (
        np.asarray(members.field(name)) for name in ("label", "probes", "probed")
    )

    label_order = np.lexsort((member_labels, tile_ids))
    is_first = run_starts(tile_ids[label_order], member_labels[label_order])
    labels = member_labels[label_order][is_first]
    initial_components = np.empty(len(member_labels), np.int64)
    initial_components[label_order] = np.cumsum(is_first) - 1

    probe_order = np.lexsort((~probes, tile_ids))
    components = initial_components.copy()
    merged_into = np.arange(len(labels))
    starts, sizes = offsets[:-1], np.diff(offsets)
    probe_counts = np.add.reduceat(probes, starts, dtype=np.int64)
    step = 0
    while len(starts):
        positions = concat_ranges(starts, sizes)
        pivot_positions = np.repeat(starts + step, sizes)
        targets = probe_order[positions]
        pivots = probe_order[pivot_positions]
        should_compare = (
            (positions > pivot_positions)
            & probed[targets]
            & (components[targets] != components[pivots])
        )
        left = pivots[should_compare]
        right = targets[should_compare]
        is_match = is_similar(members, left, right)
        merged_into[components[right[is_match]]] = components[left[is_match]]
        components[targets] = merged_into[components[targets]]

        step += 1
        is_disconnected = np.logical_or.reduceat(
            components[targets] != components[pivots], lengths_to_offsets(sizes)[:-1]
        )
        is_active = is_disconnected & (probe_counts > step)
        starts = starts[is_active]
        sizes = sizes[is_active]
        probe_counts = probe_counts[is_active]

    min_labels = np.full(len(labels), np.iinfo(np.int64).max)
    np.minimum.at(min_labels, components, member_labels)
    roots = min_labels[components[label_order[is_first]]]
    return [labels[labels != roots], roots[labels != roots]]
