"""Neighbourhood operators on an integer grid that avoid pairwise joins between rows in dense areas."""

import math
from collections.abc import Sequence
from itertools import pairwise, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmart.functions.geo import (
    CELLS_PER_DEGREE,
    EARTH_RADIUS_KM,
    cell_index,
    great_circle_km,
)
from spendmart.functions.numbers import floor_divide
from spendmart.operators.graph import connected_components
from spendmart.operators.joins import lookup, null_safe_semi_join, union_by_name
from spendmart.operators.ranking import top_n_per_key
from spendmart.operators.sequences import running_total
from spendmart.storage.scratch import checkpoint

NEIGHBOUR_TILE_SIZE = 4
BLOCKS_PER_SLOT = 1024

# Tile widths in cells, from the whole globe down to a single cell.
SEARCH_TILE_SIZES = (2**16, 2**12, 2**9, 2**6, 2**4, 2**2, 1)
CELL_DIAGONAL_KM = math.radians(1 / CELLS_PER_DEGREE) * EARTH_RADIUS_KM * math.sqrt(2)


def label_connected_cells(cells: DataFrame, tile: int = 256) -> DataFrame:
    """Label each distinct cell (`x`, `y`) with `island`, the minimum cell in its 8-connected component.

    Each task flood-fills tiles of bounded size. Tiles overlap by one cell, and only labels that share an overlapping
    cell go through the distributed connected components step.
    """
    tiled_cells = cells.select("x", "y")
    for axis in ("x", "y"):
        tile_indices = F.sequence(
            floor_divide(axis, tile), floor_divide(F.col(axis) + 1, tile)
        )
        tiled_cells = tiled_cells.withColumn(f"tile_{axis}", F.explode(tile_indices))
    local_labels = tiled_cells.groupBy("tile_x", "tile_y").applyInArrow(
        _flood_fill, "x bigint, y bigint, label struct<x: bigint, y: bigint>"
    )
    labels = checkpoint(
        local_labels.groupBy("x", "y").agg(
            F.min("label").alias("node"), F.collect_set("label").alias("all")
        )
    )
    roots = connected_components(labels.select("node", F.explode("all").alias("other")))
    components = lookup(labels, roots, ["node"]).select(
        "x", "y", F.coalesce("root", "node").alias("island")
    )
    return cells.join(components, ["x", "y"])


def count_neighbours(
    points: DataFrame,
    keys: Sequence[str],
    axes: Sequence[str],
    time_col: str,
    reach: int,
) -> DataFrame:
    """Count the `neighbours` of each distinct key, location and time in `points`, including its own points.

    Neighbours have the same `keys` and differ by at most 1 on each of `axes` and by at most `reach` in `time_col`. None
    of these columns may be null.

    Time is bucketed into slots of length `reach` and treated as another axis. For each occupied cell around it, a point
    emits events at the start and end of its time window, and a running total over these events gives the counts. The
    cost is linear in the number of points, regardless of how many are neighbours.
    """
    point_counts = points.groupBy(*keys, *axes, time_col).count()
    point_counts = point_counts.withColumns(
        {"_slot": floor_divide(time_col, reach), "_time": F.col(time_col)}
    )
    # The slot comes first because Spark sorts fastest on a high-cardinality numeric leading column.
    cell_cols = ["_slot", *axes]
    point_time = F.col("_time")
    min_time = F.col("_first")
    max_time = F.col("_last")
    weight = F.col("count")
    is_own_cell = F.struct(*cell_cols) == F.col("_cell")

    def event(
        time: Column, delta: Column | int, is_query: Column | bool = False
    ) -> Column:
        return F.struct(
            F.greatest(time, min_time).alias(time_col),
            F.lit(delta).alias("_change"),
            F.lit(is_query).alias("_asks"),
        )

    # Counts are only queried between a cell's first and last point, so earlier events are clamped to the first.
    events = F.array(
        event(point_time - reach, weight),
        event(point_time + reach + 1, -weight),
        event(point_time, 0, is_query=is_own_cell),
    )
    timeline = checkpoint(
        _join_adjacent_cells(point_counts, keys, cell_cols)
        .select(*keys, "_cell.*", min_time, max_time, F.inline(events))
        .filter(
            (F.col(time_col) <= max_time) & (F.col("_asks") | (F.col("_change") != 0))
        )
        .groupBy(*cell_cols, *keys, time_col, (min_time == max_time).alias("_single"))
        .agg(F.sum("_change").alias("_change"), F.max("_asks").alias("_asks"))
    )
    # Most cells have a single timestamp, so their sum is already the count and needs no running total.
    single_time_counts = timeline.filter("_single").withColumnRenamed(
        "_change", "neighbours"
    )
    block_id = floor_divide(time_col, max(reach // BLOCKS_PER_SLOT, 1))
    running_counts = running_total(
        timeline.filter("NOT _single"),
        [*cell_cols, *keys],
        [time_col],
        "_change",
        "neighbours",
        block_id,
    )
    return (
        union_by_name([single_time_counts, running_counts])
        .filter("_asks")
        .select(*keys, *axes, time_col, "neighbours")
    )


def with_nearest_distance_km(
    probes: DataFrame,
    targets: DataFrame,
    key: str,
    output_col: str,
    brute_force_limit: int = 16,
) -> DataFrame:
    """Add `output_col` to `probes`: the distance from `position` to the nearest of `targets` with the same `key`.

    Probes without a position or a target are dropped. Keys with at most `brute_force_limit` targets have them collected
    into an array and compared directly; other keys use an exact search over progressively finer map tiles.
    """
    probes = probes.dropna(subset="position")
    target_positions = (
        targets.select(key, "position").dropna(subset="position").distinct()
    )
    capped_positions = top_n_per_key(
        target_positions, [key], ["position"], brute_force_limit + 1, "_rank"
    )
    targets_by_key = checkpoint(
        capped_positions.groupBy(key).agg(F.collect_list("position").alias("_places"))
    )
    distances = F.transform(
        "_places", lambda target: great_circle_km("position", target)
    )
    direct_matches = lookup(
        probes,
        targets_by_key.filter(F.size("_places") <= brute_force_limit).hint("merge"),
        [key],
        "inner",
    )
    direct_matches = direct_matches.withColumn(output_col, F.array_min(distances)).drop(
        "_places"
    )

    hot_keys = targets_by_key.filter(F.size("_places") > brute_force_limit)
    if hot_keys.isEmpty():
        return direct_matches
    probe_positions = (
        null_safe_semi_join(probes, hot_keys, [key]).select(key, "position").distinct()
    )
    tile_matches = _search_tiles(
        probe_positions,
        checkpoint(null_safe_semi_join(target_positions, hot_keys, [key])),
        key,
        output_col,
    )
    return union_by_name(
        [direct_matches, lookup(probes, tile_matches, [key, "position"], "inner")]
    )


def _join_adjacent_cells(
    points: DataFrame, keys: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    """Join each point to its own `_cell` and every occupied adjacent one: at most 3 per axis, regardless of density.

    Each cell includes its `_first` and `_last` time. Joining on coarse tiles replicates each cell only a few times
    instead of once per direction.
    """
    cells = points.groupBy(*keys, *axes).agg(
        F.min("_time").alias("_first"), F.max("_time").alias("_last")
    )
    cells = cells.withColumn("_cell", F.struct(*axes)).drop(*axes)
    for axis in axes:
        coord = F.col("_cell")[axis]
        tile_indices = F.sequence(
            floor_divide(coord - 1, NEIGHBOUR_TILE_SIZE),
            floor_divide(coord + 1, NEIGHBOUR_TILE_SIZE),
        )
        cells = cells.withColumn(f"_tile_{axis}", F.explode(tile_indices))
    tile_cols = {
        f"_tile_{axis}": floor_divide(axis, NEIGHBOUR_TILE_SIZE) for axis in axes
    }
    is_adjacent = " AND ".join(f"abs({axis} - _cell.{axis}) <= 1" for axis in axes)
    return (
        points.withColumns(tile_cols)
        .join(cells.hint("merge"), [*tile_cols, *keys])
        .filter(is_adjacent)
    )


def _search_tiles(
    probes: DataFrame, targets: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Find nearest distances by branch and bound, pruning tiles that cannot improve on the best distance so far."""

    def tile_id(width: int) -> Column:
        cell_indices = (
            cell_index(F.col("position")[axis] + 180)
            for axis in ("latitude", "longitude")
        )
        return F.array(*(floor_divide(index, width) for index in cell_indices))

    candidates = probes.withColumn("_tile", tile_id(SEARCH_TILE_SIZES[0]))
    for coarse, fine in pairwise(SEARCH_TILE_SIZES):
        subtiles = targets.groupBy(
            key, tile_id(coarse).alias("_tile"), tile_id(fine).alias("_part")
        )
        distances = candidates.join(
            subtiles.agg(F.min("position").alias("_place")), [key, "_tile"]
        )
        distances = distances.withColumn("_km", great_circle_km("position", "_place"))
        candidates = (
            distances.withColumn(
                output_col, F.min("_km").over(Window.partitionBy(key, "position"))
            )
            .filter(F.col("_km") - (fine - 1) * CELL_DIAGONAL_KM <= F.col(output_col))
            .select(key, "position", F.col("_part").alias("_tile"), output_col)
        )
    return candidates.drop("_tile").distinct()


def _flood_fill(tile: pa.Table) -> pa.Table:
    """Label each cell of a tile with the minimum cell of its connected component within that tile."""
    unlabelled = set(zip(tile["x"].to_pylist(), tile["y"].to_pylist()))
    labelled = []
    for seed in sorted(unlabelled):
        stack = [seed]
        while stack:
            cell = stack.pop()
            if cell in unlabelled:
                unlabelled.remove(cell)
                x, y = cell
                labelled.append({"x": x, "y": y, "label": {"x": seed[0], "y": seed[1]}})
                stack.extend(product((x - 1, x, x + 1), (y - 1, y, y + 1)))
    return pa.Table.from_pylist(labelled)
