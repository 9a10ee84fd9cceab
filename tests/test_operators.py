import random
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from spendmart.functions.geo import great_circle_km, position
from spendmart.operators import gates, graph, grid, ranking, sequences
from spendmart.operators.joins import lookup
from spendmart.operators.merge import Upsert
from spendmart.session import create_small_df
from spendmart.storage.warehouse import Table
from tests.support.compare import assert_same_rows, collect_sorted

VERSIONED_TABLE = Table(
    "versioned", "key int, version int, month int", {"month": "month"}
)


def test_lookup_uses_null_safe_join_keys(spark):
    df = create_small_df(spark, [("",), (None,), ("b",)], "key string")
    lookup_df = create_small_df(spark, [("", 1), (None, 2)], "key string, value int")
    assert collect_sorted(lookup(df, lookup_df, ["key"])) == [
        ("", 1),
        ("b", None),
        (None, 2),
    ]


def test_deduplicate_by_key_keeps_smallest_row_with_nulls_last(spark):
    rows = [(1, None, 0), (1, 2, 9), (1, 3, 1), (None, 5, 5), (None, 4, None)]
    df = create_small_df(spark, rows, "k int, a int, b int")
    assert collect_sorted(ranking.deduplicate_by_key(df, ["k"])) == [
        (1, 2, 9),
        (None, 4, None),
    ]


def test_exact_percentiles_use_nearest_rank(spark):
    df = create_small_df(
        spark, [("a", value) for value in [1, 1, 2, 10, None]], "key string, value int"
    )
    percentiles_df = ranking.exact_percentiles(
        df, ["key"], "value", {"p50": 50, "p51": 51, "p100": 100}
    )
    assert collect_sorted(percentiles_df) == [("a", 4, 1, 2, 10)]


@pytest.mark.parametrize(("partial", "copies"), [(False, 1), (True, 2)])
def test_upsert_is_idempotent_unless_batch_is_partial(spark, partial, copies):
    rows = [(1, 5, 1), (None, 5, 1)]
    df = create_small_df(spark, rows, VERSIONED_TABLE.columns)
    assert_same_rows(Upsert(["key"], ["version"], partial).merge(df, df), rows * copies)


@pytest.mark.parametrize("broadcast_limit", [0, 2**20], ids=["shuffled", "broadcast"])
def test_upsert_rewrites_only_changed_partitions(spark, warehouse, broadcast_limit):
    existing_rows = [
        (1, None, 1),
        (2, None, 2),
        (3, 9, 3),
        (None, None, 3),
        (5, None, 5),
    ]
    incoming_rows = [
        (2, 1, 4),
        (2, 2, None),
        (2, 2, None),
        (3, 2, 3),
        (None, 1, 3),
        (4, 1, 5),
    ]
    with warehouse.transaction() as transaction:
        transaction.replace(
            VERSIONED_TABLE,
            create_small_df(spark, existing_rows, VERSIONED_TABLE.columns),
        )
        unchanged_folders = transaction.folders(VERSIONED_TABLE, {(1,), (5,)})
        batch_df = create_small_df(spark, incoming_rows, VERSIONED_TABLE.columns)
        affected_partitions = Upsert(
            ["key"], ["version"], broadcast_limit=broadcast_limit
        ).apply(transaction, VERSIONED_TABLE, batch_df)

    assert affected_partitions == {(2,), (3,), (4,), (5,), (None,)}
    assert set(unchanged_folders) < set(warehouse.snapshot().folders(VERSIONED_TABLE))
    assert warehouse.snapshot().partitions(VERSIONED_TABLE) == {
        (1,),
        (3,),
        (5,),
        (None,),
    }
    superseded_rows = [(2, None, 2), (2, 1, 4), (3, 2, 3)]
    assert_same_rows(
        warehouse.read(VERSIONED_TABLE),
        [row for row in existing_rows + incoming_rows if row not in superseded_rows],
    )


@pytest.mark.parametrize("block", [None, "at div 7"])
def test_running_totals_carry_over_between_blocks(spark, many_partitions, block):
    values = random.Random(1).choices(range(-5, 9), k=200)
    rows = [
        (key, index, value) for key in ("a", None) for index, value in enumerate(values)
    ]
    df = create_small_df(spark, rows, "key string, at int, value int")
    result_df = sequences.running_total(
        df, ["key"], ["at"], "value", "sum", block and F.expr(block)
    )
    expected_totals = list(accumulate(values))
    assert_same_rows(result_df, [(*row, expected_totals[row[1]]) for row in rows])


def test_repeat_rows_numbers_copies_across_chunks(spark):
    df = create_small_df(spark, [(0,), (3,), (7,), (None,)], "times int")
    repeated_df = sequences.repeat_rows(df, F.col("times"), "nth", chunk_size=3)
    assert collect_sorted(repeated_df) == [
        (times, nth) for times in (3, 7) for nth in range(1, times + 1)
    ]


def test_transitive_closure_of_long_cycle(spark):
    size = 40
    edges_df = create_small_df(
        spark,
        [(n, (n + 1) % size) for n in range(size)] + [(0, 0)],
        "ancestor int, descendant int",
    )
    expected = [
        (a, b, (b - a) % size) for a, b in product(range(size), repeat=2) if a != b
    ]
    assert_same_rows(graph.transitive_closure(edges_df), expected)


def test_transitive_closure_of_star_graph(spark):
    spokes = range(1, 30)
    edges_df = create_small_df(
        spark,
        [(0, n) for n in spokes] + [(n, 0) for n in spokes],
        "ancestor int, descendant int",
    )
    expected = [
        (a, b, 1 if 0 in (a, b) else 2)
        for a, b in product(range(30), repeat=2)
        if a != b
    ]
    assert_same_rows(graph.transitive_closure(edges_df, free_candidates=0), expected)


def test_transitive_closure_of_deep_dense_graph(spark):
    nodes = range(200)
    edges = [(a, b) for a, b in product(nodes, nodes) if b // 5 - a // 5 == 1]
    expected = [
        (a, b, b // 5 - a // 5) for a, b in product(nodes, nodes) if b // 5 > a // 5
    ]
    assert_same_rows(
        graph.transitive_closure(
            create_small_df(spark, edges, "ancestor int, descendant int")
        ),
        expected,
    )


def test_labels_connected_components_across_tiles(spark):
    rng = random.Random(2)
    cells = [cell for cell in product(range(-12, 12), repeat=2) if rng.random() < 0.38]
    labels = {cell: cell for cell in cells}
    for _ in cells:
        for x, y in cells:
            labels[x, y] = min(
                labels.get(neighbour, labels[x, y])
                for neighbour in product((x - 1, x, x + 1), (y - 1, y, y + 1))
            )
    components_df = grid.label_connected_cells(
        create_small_df(spark, cells, "x bigint, y bigint"), tile=4
    )
    assert_same_rows(components_df, [(*cell, label) for cell, label in labels.items()])


def test_neighbour_counts_match_brute_force(spark):
    rng = random.Random(3)
    points = [
        (rng.choice("ab"), rng.randint(-5, 5), rng.randint(-2, 2), rng.randint(-40, 40))
        for _ in range(400)
    ]
    points += points[:50]

    def count_by_brute_force(key, x, y, time):
        return sum(
            key == k and abs(x - u) <= 1 and abs(y - v) <= 1 and abs(time - t) <= 10
            for k, u, v, t in points
        )

    points_df = create_small_df(
        spark, points, "key string, x bigint, y bigint, time bigint"
    )
    counts_df = grid.count_neighbours(points_df, ["key"], ["x", "y"], "time", reach=10)
    assert_same_rows(
        counts_df, [(*point, count_by_brute_force(*point)) for point in set(points)]
    )


def test_dense_neighbours_are_counted_without_pairwise_join(spark):
    dense_points_df = spark.range(200_000).selectExpr(
        "'a' AS key", "id % 2 AS x", "id AS time"
    )
    counts_df = grid.count_neighbours(
        dense_points_df, ["key"], ["x"], "time", reach=10**6
    )
    assert collect_sorted(counts_df.groupBy("neighbours").count()) == [
        (200_000, 200_000)
    ]


def test_nearest_neighbour_distances_match_brute_force(spark):
    rng = random.Random(4)

    def generate_positions(counts: dict[str, int]):
        rows = [
            (key, rng.randint(-span, span), rng.randint(-2 * span, 2 * span))
            for key, count in counts.items()
            for span in rng.choices([20, 9000], k=count)
        ]
        df = create_small_df(spark, rows, "key string, y int, x int")
        return df.select(
            "key", position(F.expr("y * 0.01"), F.expr("x * 0.01")).alias("position")
        ).distinct()

    probes_df = generate_positions({"crowded": 80, "few": 10, "none": 3})
    targets_df = generate_positions({"crowded": 300, "few": 16})
    pairs_df = probes_df.join(targets_df.withColumnRenamed("position", "target"), "key")
    expected_df = pairs_df.groupBy("key", "position").agg(
        F.min(great_circle_km("position", "target"))
    )
    assert_same_rows(
        grid.with_nearest_distance_km(probes_df, targets_df, "key", "km"),
        expected_df.collect(),
    )


@pytest.mark.parametrize(
    ("ids", "passed"),
    [
        ([], True),
        (["a", "A"], True),
        (["a", "a"], False),
        (["a", None], False),
        ([None], False),
    ],
)
def test_unique_key_check_rejects_duplicates_and_nulls(spark, ids, passed):
    assert (
        gates.check_unique_key(
            "t", create_small_df(spark, zip(ids), "code string"), "code"
        ).passed
        is passed
    )


def test_enforce_checks_raises_on_failed_check(spark):
    checks = [
        gates.check_not_empty("t", df) for df in (spark.range(1), spark.range(0), None)
    ]
    assert [(check.row_count, check.passed) for check in checks] == [
        (1, True),
        (0, False),
        (None, False),
    ]
    gates.enforce_checks(checks[0])
    with pytest.raises(gates.DataQualityError) as exc_info:
        gates.enforce_checks(*checks)
    assert exc_info.value.checks == checks


def test_unique_key_check_distinguishes_keys_that_decode_to_same_bytes(spark):
    keys_df = create_small_df(
        spark, zip(["61", "a", "0a", "0A", "A", "", "zz", "zz", None]), "id string"
    )
    check = gates.check_unique_key("keys", keys_df)
    assert (check.row_count, check.distinct_keys, check.null_keys) == (9, 7, 1)
