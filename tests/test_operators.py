"""Tests comparing the operators with brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc

from kinseg.operators.centres import (
    assign_nearest,
    compute_segment_centres,
    with_nearest_centres,
)
from kinseg.operators.components import find_component_roots
from kinseg.operators.kmeans import (
    sample_candidate_centres,
    fit_until_converged,
    init_centres,
)
from kinseg.operators.local import collect_bounded, build_double_schema, create_local_df
from kinseg.operators.medians import compute_geometric_medians
from kinseg.operators.neighbour_map import build_neighbour_map
from kinseg.operators.neighbours import SearchConfig, find_nearest_neighbours
from kinseg.operators.overlaps import BlockingConfig, count_shared_owners
from kinseg.operators.points import cached_points
from kinseg.operators.projection import compute_principal_axes
from kinseg.operators.ranks import (
    compute_exact_median,
    compute_quantile_edges,
    compute_value_ranks,
)
from kinseg.operators.reach import compute_customer_reach
from kinseg.operators.relational import drop_incomplete, get_latest_per_key
from kinseg.operators.sampling import seeded_sample
from kinseg.operators.scaling import compute_feature_stats
from kinseg.operators.silhouette import compute_silhouette_scores
from tests.support import pairwise_distances, to_sorted_rows

optional_digits = st.none() | st.integers(0, 3)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(optional_digits, optional_digits, optional_digits), max_size=30),
    st.booleans(),
)
def test_latest_per_key_returns_highest_ranked_row(spark, rows, null_is_latest):
    def sort_key(row):
        return [
            null_is_latest and row[1] is None,
            *[-1 if value is None else value for value in row[1:]],
        ]

    df = create_local_df(spark, rows, "key int, stamp int, value int")
    latest_df = get_latest_per_key(df, ["key"], "stamp", null_stamp_wins=null_is_latest)
    assert Counter(to_sorted_rows(latest_df)) == Counter(
        {row[0]: row for row in sorted(rows, key=sort_key)}.values()
    )


def test_drop_incomplete_removes_rows_with_null_or_nan(spark):
    df = create_local_df(
        spark,
        [("", 0.0), (None, 1.0), ("NaN", math.inf), ("x", math.nan)],
        "name string, x double",
    )
    assert to_sorted_rows(drop_incomplete(df)) == [("", 0.0), ("NaN", math.inf)]
    assert drop_incomplete(df, ["name"]).count() == 3


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(5), 5, "labels")) == 5
    with pytest.raises(ValueError, match="more than 4 labels"):
        collect_bounded(spark.range(5), 4, "labels")


def test_seeded_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    df = spark.range(40_000)
    sample = to_sorted_rows(seeded_sample(df, 2000, 42, ["id"]))
    assert sample == to_sorted_rows(
        seeded_sample(
            df.repartition(3).sortWithinPartitions(desc("id")), 2000, 42, ["id"]
        )
    )
    assert sample != to_sorted_rows(seeded_sample(df, 2000, 43, ["id"]))
    assert sorted(rank for _, rank in sample) == list(range(1, 2001))
    assert all(
        abs(count / 2000 - 0.25) < 0.04
        for count in Counter(row_id // 10_000 for row_id, _ in sample).values()
    )


def test_sample_size_above_row_count_requires_allow_fewer(spark):
    assert seeded_sample(spark.range(5), 5, 1, ["id"]).count() == 5
    assert seeded_sample(spark.range(5), 6, 1, ["id"], allow_fewer=True).count() == 5
    with pytest.raises(ValueError, match="cannot draw 6 rows from 5"):
        seeded_sample(spark.range(5), 6, 1, ["id"])


def test_stddev_is_exact_for_constants_and_stable_for_large_values(spark):
    df = spark.range(0, 3000, 1, 7).selectExpr(
        "0.1D AS flat", "1e12 + id % 2 AS far", "double(NULL) AS absent"
    )
    stats = {
        row.feature: row for row in compute_feature_stats(df, df.columns).collect()
    }
    assert stats["flat"][1:] == (3000, 0, 0.1, 0.0, 1.0)
    assert stats["absent"][1:] == (0, 3000, None, None, 1.0)
    assert stats["far"].sd == pytest.approx(0.5, rel=1e-4)


@pytest.fixture
def centres(spark):
    """Return centres (0, 0) and (2, 0), plus one with a null y whose label sorts between theirs."""
    labelled = [
        (10, 2.0, 0.0),
        (10, math.nan, 0.0),
        (2, 0.0, 0.0),
        (5, 1.0, None),
        (None, 50.0, 50.0),
    ]
    return compute_segment_centres(
        create_local_df(spark, labelled, "label int, x double, y double"),
        "label",
        ["x", "y"],
    )


def test_assign_nearest_breaks_ties_by_lowest_index_and_skips_incomplete_centres(
    spark, centres
):
    df = create_local_df(
        spark, [(1, 1.0, 0.0), (2, 5.0, 4.0)], "id int, x double, y double"
    )
    assert to_sorted_rows(assign_nearest(df, centres).drop("x", "y")) == [
        (1, 0, 2, 1.0),
        (2, 2, 10, 5.0),
    ]
    assert to_sorted_rows(
        assign_nearest(df, centres, scales=(0.5, 0.5)).select("distance")
    ) == [(2.0,), (10.0,)]
    ranked_df = with_nearest_centres(df, centres, "nearest", count=3)
    assert to_sorted_rows(ranked_df.select("id", "nearest.cluster")) == [
        (1, [0, 2]),
        (2, [2, 0]),
    ]


def test_assign_nearest_skips_keeps_or_raises_on_missing_features(spark, centres):
    df = create_local_df(
        spark,
        [(1, None, 0.0), (2, 2.0, 0.0), (3, math.inf, 0.0)],
        "id int, x double, y double",
    )
    df = df.repartition(1)
    assert to_sorted_rows(
        assign_nearest(df, centres, invalid="skip").select("id", "cluster")
    ) == [(2, 2)]
    assigned_df = assign_nearest(df, centres, invalid="keep")
    assert to_sorted_rows(assigned_df.select("id", "cluster")) == [
        (1, None),
        (2, 2),
        (3, None),
    ]
    with pytest.raises(PySparkException, match="missing feature"):
        assign_nearest(df, centres).collect()


def test_principal_axis_sign_uses_first_loading_on_tie(spark):
    anticorrelated_df = create_local_df(
        spark, [(1.0, -1.0), (-1.0, 1.0)], "a double, b double"
    )
    assert compute_principal_axes(anticorrelated_df, ["a", "b"], 2) * math.sqrt(
        2
    ) == pytest.approx(np.array([[1, -1], [1, 1]]))


@pytest.mark.parametrize(
    "labels", [[1, 1, 1], [1, 1, 2, 2]], ids=["one label", "all rows equal"]
)
def test_silhouette_is_zero_for_degenerate_clusters(spark, labels):
    df = create_local_df(
        spark, [(label, 0.1) for label in labels], "label int, x double"
    )
    assert {
        row.silhouette
        for row in compute_silhouette_scores(df, "label", ["x"]).collect()
    } == {0.0}


def test_ranks_are_exact_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    groups = {
        "hot": [7] * 400 + [rng.randrange(-200, 200) for _ in range(800)],
        "pair": [1, 4],
        "single": [3],
    }
    df = create_local_df(
        spark,
        [(g, v) for g, values in groups.items() for v in (*values, None)],
        "g string, v int",
    )
    assert to_sorted_rows(compute_value_ranks(df, ["g"], "v")) == [
        (
            group,
            value,
            values.count(value),
            sum(other < value for other in values),
            len(values),
        )
        for group, values in groups.items()
        for value in sorted(set(values))
    ]
    assert to_sorted_rows(compute_exact_median(df, ["g"], "v", "m")) == [
        (g, np.median(values)) for g, values in groups.items()
    ]
    assert to_sorted_rows(compute_quantile_edges(df, ["g"], "v", 10)) == [
        (
            group,
            [
                sorted(values)[-(-len(values) * decile // 10) - 1]
                for decile in range(1, 10)
            ],
        )
        for group, values in groups.items()
    ]


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    rng = random.Random(2)
    shuffled = rng.sample(range(1000, 1300), 300)
    components = [list(range(500)), shuffled, [2000, 2001, 2002, 2000]]
    edges = [pair for nodes in components for pair in zip(nodes, nodes[1:])] + [
        (3999, leaf) for leaf in range(3000, 3400)
    ]
    edges += [(5000, 5000), (5001, None)]
    roots = dict(
        to_sorted_rows(
            find_component_roots(
                create_local_df(spark, edges, "a int, b int"), "a", "b"
            )
        )
    )
    components.append([3999, *range(3000, 3400)])
    assert roots == {
        node: min(nodes) for nodes in components for node in nodes if node != min(nodes)
    }


@pytest.mark.parametrize(
    "blocking",
    [BlockingConfig(), BlockingConfig(40, 100), BlockingConfig(200, 100, fan_in=2)],
)
def test_shared_owner_counts_are_exact_for_any_blocking_config(spark, blocking):
    rng = random.Random(3)
    baskets = {
        f"o{owner}": rng.sample(range(200), rng.randrange(1, 25))
        for owner in range(150)
    }
    baskets |= {"everything": range(400), "nearly everything": range(5, 300)}
    baskets |= {f"fan {owner}": [1, 2] for owner in range(300)}
    rows = [(owner, f"i{item}") for owner, items in baskets.items() for item in items]
    ownership_df = create_local_df(spark, rows, "owner string, item string")
    owner_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in permutations(items, 2)
    )
    expected = sorted(
        (f"i{item_a}", owner_counts[item_a], f"i{item_b}", n)
        for (item_a, item_b), n in pair_counts.items()
        if n >= 3
    )
    assert to_sorted_rows(count_shared_owners(ownership_df, 3, blocking)) == expected


def test_reach_deduplicates_customers_across_logins(spark):
    rng = random.Random(4)
    usage = {
        (rng.choice([0, 0, rng.randrange(40)]), rng.randrange(60)) for _ in range(200)
    }
    owners = {
        (rng.choice([0, 1, rng.randrange(40)]), customer, customer % 3)
        for customer in [*range(50)] * 3
    }
    expected_customers = defaultdict(set)
    for login, customer, segment in owners:
        for item in (item for user, item in usage if user == login):
            expected_customers[segment, item].add(customer)
    owners_df = create_local_df(spark, owners, "login int, customer int, segment int")
    reach_df = compute_customer_reach(
        create_local_df(spark, usage, "login int, item int"),
        owners_df,
        "segment",
        ["item"],
    )
    assert to_sorted_rows(reach_df) == sorted(
        (*key, len(customers)) for key, customers in expected_customers.items()
    )


def test_neighbour_search_handles_multilevel_cells_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(5).normal(size=(4500, 5))
    vectors[:1500] = vectors[0]
    rows = [(f"{i:04}", list(vector)) for i, vector in enumerate(vectors)]
    points_df = create_local_df(spark, rows, "id string, vector array<double>")
    search_config = SearchConfig(
        probes=12, cell_size=16, max_cell_size=128, fan_out=16, rows_per_group=500
    )
    result_pdf = (
        find_nearest_neighbours(points_df, 10, search_config)
        .orderBy("id", "rank")
        .toPandas()
    )

    neighbours = result_pdf.neighbour.astype(int).to_numpy().reshape(4500, 10)
    actual_distances = result_pdf.distance.to_numpy().reshape(4500, 10)
    distances = pairwise_distances(vectors, vectors)
    np.fill_diagonal(distances, np.inf)
    assert np.allclose(
        actual_distances, np.take_along_axis(distances, neighbours, axis=1)
    )
    assert (
        all(len(set(row)) == 10 for row in neighbours)
        and (np.diff(actual_distances) >= 0).all()
    )
    assert (actual_distances <= np.sort(distances)[:, 9:10] + 1e-12)[
        1500:
    ].mean() > 0.95
    assert list(neighbours[700]) == list(range(10))


def test_neighbour_search_returns_all_other_points_when_fewer_than_k(spark):
    points_df = create_local_df(
        spark,
        [("", [0.0]), ("b", [3.0]), ("c", [-3.0])],
        "id string, vector array<double>",
    )
    assert to_sorted_rows(find_nearest_neighbours(points_df, 10))[:3] == [
        ("", 1, "b", 3.0),
        ("", 2, "c", 3.0),
        ("b", 1, "", 3.0),
    ]
    assert find_nearest_neighbours(points_df.limit(1), 10).isEmpty()


def test_kmeans_initialises_from_all_rows_and_raises_if_not_converged(spark):
    df = spark.range(30_000).selectExpr("if(id = 12345, 1e9, id) AS x")
    with cached_points(df, ["x"]) as points:
        candidates, weights = sample_candidate_centres(points, 2, seed=1)
        assert weights.sum() == 30_000 and 1e9 in init_centres(
            candidates, weights, 2, np.random.default_rng(0)
        )
        with pytest.raises(ArithmeticError, match="not settled"):
            fit_until_converged(
                points, [np.array([[0.0], [1.0], [1e9]])], 1e-6, max_passes=2
            )


@pytest.mark.parametrize("n_rows", [2000, 20_000])
def test_neighbour_map_preserves_neighbours_at_scale(spark, n_rows):
    points = np.random.default_rng(3).normal(size=(n_rows, 5))
    df = create_local_df(
        spark,
        [(n, *row) for n, row in enumerate(points)],
        "n int, " + build_double_schema("abcde"),
    )
    positions = np.array(to_sorted_rows(build_neighbour_map(df, list("abcde"))))[:, 1:]
    true_neighbours, embedded_neighbours = (
        pairwise_distances(coords[:200], coords).argsort(axis=1)[:, 1:11]
        for coords in (points, positions)
    )
    assert (
        np.mean(
            [
                len(set(expected) & set(actual)) / 10
                for expected, actual in zip(
                    true_neighbours, embedded_neighbours, strict=True
                )
            ]
        )
        > 0.35
    )


def test_geometric_medians_match_known_solutions(spark):
    line = [(float(i**3), 0.0) for i in range(101)]
    cases = {
        1: ([(0.1, 0.7)] * 7, 0.0),
        2: ([(0.0, 0.0), (6.0, 8.0)], 10.0),
        3: (
            [(0.0, 0.0)] * 5 + [(1e6, 0.0), (0.0, 1e6), (6e5, 8e5), (3.0, 4.0)],
            3e6 + 5,
        ),
        4: (line, sum(abs(x - 50**3) for x, _ in line)),
        5: ([(0.0, 0.0), (1.0, 0.0), (0.0, 1.0)], math.sqrt(2 + math.sqrt(3))),
        6: ([(0.0, 0.0)] * 501 + [(1.0, 1.0)] * 499, 499 * math.sqrt(2)),
    }
    rows = [(label, *point) for label, (points, _) in cases.items() for point in points]
    medians = compute_geometric_medians(
        create_local_df(spark, rows, "label int, x double, y double"),
        "label",
        ["x", "y"],
        1e-4,
    )
    assert [median.label for median in medians] == list(cases)
    assert list(medians[0].point) == [0.1, 0.7]
    for median, (points, min_total_distance) in zip(
        medians, cases.values(), strict=True
    ):
        assert median.total_distance == pytest.approx(
            np.linalg.norm(points - median.point, axis=1).sum()
        )
        assert median.total_distance <= min_total_distance * (1 + 1e-4)
