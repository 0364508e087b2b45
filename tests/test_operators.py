"""Test that generic operators match naive implementations and balance partitions under skew."""

from __future__ import annotations

from itertools import combinations, pairwise, product
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, spark_partition_id, when

from balancete.operators import edit_distance, graph, hierarchy, merge
from balancete.operators.lookup import LookupTable
from balancete.operators.neighbours import nearest_in_leaf, nearest_neighbours
from balancete.operators.ordered import OrderedRows, with_serial_ids
from balancete.operators.pattern_join import count_matches
from balancete.operators.ranking import first_per_group
from tests import brute_force
from tests.helpers import assert_same_rows, get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 1000)
    return spark.range(0, 24_000, numPartitions=16).withColumn("key", key)


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, skewed, how):
    table = spark.range(1200).select(
        (col("id") % 800).alias("key"), col("id").alias("label")
    )
    lookup = LookupTable(table, "key")
    assert not lookup.is_small
    assert_same_rows(lookup.attach(skewed, how), skewed.join(table, "key", how))


def test_salted_lookup_distributes_hot_and_null_keys(spark, as_if_large, skewed):
    table = spark.range(800).select(col("id").alias("key"))
    assert max_partition_fraction(skewed.join(table, "key", "left")) > 0.33
    assert max_partition_fraction(LookupTable(table, "key").attach(skewed)) < 0.2


def test_small_lookup_avoids_shuffle(spark, skewed):
    joined = LookupTable(spark.range(800).toDF("key"), "key").attach(skewed)
    assert "hashpartitioning" not in get_executed_plan(joined)


def test_first_per_group_limits_before_shuffle(skewed):
    before_shuffle = get_executed_plan(
        first_per_group(skewed, ["key"], ["id"])
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in before_shuffle


def test_ordered_rows_match_window_functions(as_if_large, skewed):
    df = skewed.dropna()
    value = when(col("id") % 5 > 1, col("id"))
    ordered = OrderedRows.of(df, order=["id"], keys=["key"])
    assert ordered.sliced.where("key = 0").select("_slice").distinct().count() >= 3
    actual = ordered.with_running_sums(total=col("id")).with_previous("before", value)
    window = Window.partitionBy("key").orderBy("id")
    assert_same_rows(
        actual.with_next("after", value).rows.select("id", "total", "before", "after"),
        df.select(
            "id", *(f.over(window) for f in (F.sum("id"), lag(value), lead(value)))
        ),
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_serial_ids_do_not_depend_on_partitioning(spark, as_if_large, partitions):
    df = spark.range(0, 3000, 3).toDF("seq").repartition(partitions)
    actual = with_serial_ids(df, ["seq"], after=2**40)
    assert_same_rows(actual, [(3 * n, 2**40 + n + 1) for n in range(1000)])


def test_upsert_and_insert_if_absent(spark):
    target = spark.createDataFrame(
        [(1, "x", "p"), (2, "y", "q")], "id int, a string, b string"
    )
    batch = spark.createDataFrame(
        [(1, 2, "z"), (2, 2, None), (3, 3, "w"), (4, 3, "v")],
        "seq int, id int, a string",
    )
    latest = first_per_group(batch, ["id"], [desc("seq")]).drop("seq")
    assert_same_rows(
        merge.upsert(target, latest, ["id"]),
        [(1, "x", "p"), (2, None, "q"), (3, "v", None)],
    )
    assert_same_rows(
        merge.get_rows_to_insert(batch, target, ["id"], ["seq"]), [(3, 3, "w")]
    )


def test_hierarchy_skips_missing_levels_and_isolates_scopes(spark):
    codes = [
        ("a", "4"),
        ("a", "411"),
        ("a", "41199"),
        ("a", "42"),
        ("b", "41"),
        ("b", "5"),
        ("c", "4"),
    ]
    rows = [(*code, 10**n) for n, code in enumerate([*codes, ("c", "41199")])]
    df = spark.createDataFrame(rows, "scope string, code string, value long")
    tree = hierarchy.CodeTree(df, "code")
    parents = df.join(tree.inner_codes(df, ["scope"]), ["scope", "code"])
    assert_same_rows(parents, [("a", "4", 1), ("a", "411", 10), ("c", "4", 10**6)])
    assert_same_rows(
        tree.child_totals(df, ["scope"], "value"),
        [("a", "4", 1, 2, 1010), ("a", "411", 10, 1, 100), ("c", "4", 10**6, 1, 10**7)],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, as_if_large):
    rng = Random(1)
    edges = [
        *pairwise(range(1000)),
        *((3000, leaf) for leaf in range(2000, 3000)),
        (9000, 9000),
    ]
    edges += [
        (rng.randrange(4000, 4600), rng.randrange(4000, 4600)) for _ in range(300)
    ]
    groups = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = graph.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_same_rows(
        actual, [(node, min(group), len(group)) for node, group in groups.items()]
    )


def test_hop_distances_on_long_chain_with_cycles_shortcuts_and_dangling_edges(
    spark, as_if_large
):
    adjacency = {n: [n + 1, 0, n] for n in range(2000)} | {5000: [1500], 6000: [0]}
    nodes = [
        (f"{n:04d}", [f"{t:04d}" for t in targets], n in (0, 5000))
        for n, targets in adjacency.items()
    ]
    df = spark.createDataFrame(
        nodes, "node string, targets array<string>, is_start boolean"
    )
    depths = {n: n if n < 1500 else n - 1499 for n in range(2000)} | {
        5000: 0,
        6000: None,
    }
    assert_same_rows(
        graph.compute_hop_distances(df), [(f"{n:04d}", d) for n, d in depths.items()]
    )


def test_hop_distances_write_adjacency_lists_once_across_iterations(spark, as_if_large):
    names = [str(name) for name in Random(1).sample(range(100), 12)]
    nodes = [(name, names[i + 1 : i + 2], i == 0) for i, name in enumerate(names)]
    df = spark.createDataFrame(
        nodes, "node string, targets array<string>, is_start boolean"
    )
    write = DataFrameWriter.parquet
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=write
    ) as spy:
        assert_same_rows(graph.compute_hop_distances(df), zip(names, range(12)))
    assert (
        sum("targets" in call.args[0]._df.columns for call in spy.call_args_list) == 1
    )


def test_count_matches_agrees_with_brute_force(spark):
    rng = Random(4)

    def random_text(max_length: int) -> str:
        return "".join(rng.choices("aab%_\\\n😀", k=rng.randint(1, max_length)))

    rows = [
        (row_id, random_text(9), rng.choice([None, "", random_text(3)]))
        for row_id in range(200)
    ]
    terms = sorted({random_text(6) for _ in range(600)})
    matches = {
        term: [
            n
            for n, *texts in rows
            if any(t and brute_force.like(t, term) for t in texts)
        ]
        for term in terms
    }
    actual = count_matches(
        spark.createDataFrame(zip(terms), "term string"),
        spark.createDataFrame(rows, "id long, a string, b string"),
        ["a", "b"],
    )
    assert_same_rows(
        actual, [(term, len(ids), ids[0]) for term, ids in matches.items() if ids]
    )


def generate_near_duplicates(seed: int) -> list[str]:
    rng = Random(seed)
    infixes = ("".join(rng.choices("ab😀", k=rng.randrange(7))) for _ in range(220))
    return sorted(
        {
            rng.choice(["", "X"]) + infix + rng.choice(["", "SAUDELTDA"])
            for infix in infixes
        }
    )


@pytest.mark.parametrize(("max_edits", "block_size"), [(1, 2), (2, 8), (2, 1000)])
def test_fuzzy_self_join_finds_all_pairs_regardless_of_block_size(
    spark, max_edits, block_size
):
    texts = generate_near_duplicates(1)
    expected = [
        (a, b, distance)
        for a, b in combinations(texts, 2)
        if (distance := brute_force.edit_distance(a, b)) <= max_edits
    ]
    df = spark.createDataFrame(zip(texts), "text string")
    assert_same_rows(edit_distance.fuzzy_self_join(df, max_edits, block_size), expected)


def test_fuzzy_self_join_strips_common_prefix_and_suffix_in_one_pass(spark):
    infixes = ["00000000", *(f"{number:03d}" * 3 for number in range(300))]
    distances = (brute_force.edit_distance(a, b) for a, b in combinations(infixes, 2))
    df = spark.createDataFrame(
        [("A" * 51 + infix + "Z" * 30,) for infix in infixes], "text string"
    )
    strip = edit_distance._without_common_edges
    with mock.patch.object(
        edit_distance, "_without_common_edges", side_effect=strip
    ) as spy:
        pairs = edit_distance.fuzzy_self_join(df, 2)
    assert_same_rows(pairs.select("distance"), [(d,) for d in distances if d <= 2])
    assert spy.call_count == 1


def test_fuzzy_join_matches_longer_and_shorter_entries(spark):
    texts = generate_near_duplicates(2)
    dictionary = generate_near_duplicates(3)
    expected = [
        (text, match, distance)
        for text, match in product(texts, dictionary)
        if (distance := brute_force.edit_distance(text, match)) <= 2
    ]
    input_dfs = (
        spark.createDataFrame(zip(side), "text string") for side in (texts, dictionary)
    )
    assert_same_rows(edit_distance.fuzzy_join(*input_dfs, 2, block_size=8), expected)


def make_sparse_vector_table(points: np.ndarray) -> pa.Table:
    vectors = [
        [{"index": i, "value": v} for i, v in enumerate(p) if v]
        for p in points.tolist()
    ]
    return pa.table({"id": range(len(points)), "vector": vectors})


@pytest.mark.parametrize("n_points", [1, 4, 2500])
def test_single_leaf_knn_is_exact_with_duplicate_points(spark, n_points):
    points = np.random.default_rng(1).random((n_points, 4))
    points[::3] = points[0]
    expected = []
    for idx, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        nearest = [
            int(i) for i in np.argsort(distances, kind="stable")[:6] if i != idx
        ][:5]
        expected += [
            (idx, n, other, float(distances[other]))
            for n, other in enumerate(nearest, 1)
        ]
    assert_same_rows(
        nearest_neighbours(spark.createDataFrame(make_sparse_vector_table(points)), 5),
        expected,
    )


def test_deep_tree_knn_has_high_recall_and_exact_distances(spark):
    points = np.maximum(np.random.default_rng(1).normal(size=(4000, 10)), 0)
    points[::3], points[:, 0] = points[0], 1
    result = nearest_neighbours(
        spark.createDataFrame(make_sparse_vector_table(points)), 5, cell_size=100
    ).toPandas()
    assert (result.groupby("id").neighbour.nunique() == 5).sum() == len(points)
    exact = np.linalg.norm(points[result.id] - points[result.neighbour], axis=1)
    kth_distance = np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[5] for point in points]
    )
    assert (
        np.allclose(result.distance, exact)
        and np.mean(exact <= kth_distance[result.id]) >= 0.9
    )


def test_nearest_in_leaf_distinguishes_nearly_identical_points():
    points = 0.5 + 1e-9 * np.random.default_rng(2).random((500, 4))
    actual = nearest_in_leaf(make_sparse_vector_table(points), 3)["best"].to_pylist()
    expected = np.argsort(np.linalg.norm(points[:, None] - points, axis=2), axis=1)[
        :, :3
    ]
    assert [
        [neighbour["id"] for neighbour in top_k] for top_k in actual
    ] == expected.tolist()
