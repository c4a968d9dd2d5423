import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from demarca.operators.geometry import search, topology, units
from demarca.operators.geometry.adjacency import compute_adjacency
from demarca.operators.geometry.cleanup import clean_polygons, dropped_rings
from demarca.operators.geometry.copies import find_duplicate_outlines
from demarca.operators.geometry.rings import well_formed_rings
from demarca.operators.geometry.tiles import (
    TILE_POINTS,
    split_into_runs,
    split_into_tiles,
    tile,
)
from demarca.operators.geometry.validity import with_verdict
from demarca.plans.geometry import profiles
from demarca.sources.tables import Tables
from demarca.workspace import scratch_table
from tests import shapes
from tests.support import (
    assert_rows_equal,
    collect_rows,
    query_relation,
    collect_sorted_tuples,
)


@pytest.fixture
def features(spark, make_tables):
    """Return a factory that builds a DataFrame from ``boundary_features`` rows."""
    return lambda rows: Tables(spark, make_tables(boundary_features=rows))[
        "boundary_features"
    ]


def make_polygon_features(
    all_coords, file_path="r/ADM1/AAA_ADM1.zip", first_id=0
) -> list[tuple]:
    return [
        (feature_id, "r", file_path, None, None, "MultiPolygon", coords)
        for feature_id, coords in enumerate(all_coords, first_id)
    ]


def test_known_validity_cases(features):
    validated_df = with_verdict(features(shapes.validity_case_features()))
    assert dict(collect_sorted_tuples(validated_df, "unit_name", "verdict")) == {
        row[0]: row[3] for row in shapes.VALIDITY_CASES
    }


def test_known_self_intersections(features):
    rings = [
        shapes.SQUARE,
        shapes.BOW_TIE,
        shapes.SELF_TOUCHING_RING,
        shapes.SPIKED_RING,
    ]
    intersections_df = topology.self_intersections(
        features(make_polygon_features([[ring]] for ring in rings))
    )
    assert collect_sorted_tuples(
        intersections_df, "feature_id", "n_pairs", "n_spikes"
    ) == [
        (0, 0, 0),
        (1, 1, 0),
        (2, 4, 0),
        (3, 3, 1),
    ]


def test_validity_ignores_winding_start_vertex_order_and_affine_transform(features):
    rng = random.Random(2)
    originals = [shapes.random_shape(rng) for _ in range(1500)]

    def transform_geometry(coords: list) -> list:
        reordered = shapes.map_rings(coords, lambda ring: [*ring[1:], ring[1]][::-1])
        transformed = shapes.map_rings(
            reordered, lambda ring: [(y * 1e8 - 5, 7 - x * 3e7) for x, y in ring]
        )
        return [[shell, *holes[::-1]] for shell, *holes in transformed][::-1]

    validated_df = with_verdict(
        features(
            make_polygon_features([*originals, *map(transform_geometry, originals)])
        )
    )
    verdicts = [
        verdict
        for _, verdict in collect_sorted_tuples(validated_df, "feature_id", "verdict")
    ]
    assert verdicts[:1500] == verdicts[1500:]
    assert min(map(verdicts.count, ("valid", "repairable", "fatal"))) > 300


@pytest.mark.parametrize(
    ("operator", "statement"),
    [
        (topology.self_intersections, "ring_self_intersections"),
        (topology.ring_contacts, "ring_pair_contacts"),
        (topology.hole_placement, "hole_containment"),
        (topology.polygon_conflicts, "multipolygon_conflicts"),
        (with_verdict, "feature_validity"),
        (units.border_crossings, "neighbour_border_crossings"),
        (units.parent_units, "unit_parent_containment"),
    ],
)
def test_small_tile_capacity_does_not_change_results(
    spark, awkward_dir, operator, statement
):
    expected = query_relation(awkward_dir, statement)
    result_df = operator(Tables(spark, awkward_dir)["boundary_features"], capacity=10)
    assert_rows_equal(result_df.select(*expected[0]), expected)


def test_self_intersections_of_ring_spanning_multiple_tiles(features):
    n_points = 60_000
    angles = [2 * math.pi * i / n_points for i in range(n_points)]
    circle = [(80 * math.cos(angle), 80 * math.sin(angle)) for angle in angles]
    self_intersecting = [*circle[:100], (0, 0), (81, 0.5), (82, 3), *circle[100:]]
    rows = make_polygon_features(
        [[[*ring, ring[0]]]] for ring in (circle, self_intersecting)
    )
    intersections_df = topology.self_intersections(features(rows), capacity=5000)
    assert collect_sorted_tuples(intersections_df, "n_segments", "n_pairs") == [
        (n_points, 0),
        (n_points + 3, 1),
    ]


def comb(n_points: int) -> list[tuple]:
    """Build a valid comb-shaped ring of long diagonal segments with overlapping bounding boxes."""
    zigzag = [(i / 1e5 + 50 * (i % 2), 50 * (i % 2)) for i in range(n_points - 3)]
    return [*zigzag, (zigzag[-1][0], -1), (0, -1), zigzag[0]]


@pytest.mark.parametrize("for_rays", [False, True])
def test_tile_size_is_bounded_for_dense_ring(features, for_rays):
    tiles_df = split_into_tiles(
        features(make_polygon_features([[[comb(400_000)]]])), for_rays, TILE_POINTS
    )
    sizes = collect_sorted_tuples(
        tiles_df, F.expr("aggregate(runs, 0, (n, run) -> n + size(run.points))")
    )
    assert max(sizes) <= (TILE_POINTS,)


def test_segment_pairs_of_small_dense_feature_are_distributed_across_tasks(
    features, monkeypatch
):
    def scratch_table_spy(df):
        materialized_df = scratch_table(df)
        partition_counts.append(df.rdd.getNumPartitions())
        return materialized_df

    partition_counts = []
    hole = shapes.box(0.001, -0.6, 0.002, -0.4)
    rows = make_polygon_features(
        [[[comb(3000), hole]], [[comb(3000), shapes.box(20, 20, 21, 20.1)]]]
    )
    monkeypatch.setattr(search, "scratch_table", scratch_table_spy)
    validated_df = with_verdict(features(rows), capacity=4000)
    assert collect_sorted_tuples(validated_df, "feature_id", "fault") == [
        (0, None),
        (1, "rings_cross"),
    ]
    assert partition_counts[:2] == [1, 8]


def test_tile_size_is_bounded_for_clustered_units(features):
    dense_grid = [
        shapes.box(x / 1e4, y / 1e4, (x + 1) / 1e4, (y + 1) / 1e4)
        for x in range(60)
        for y in range(60)
    ]
    sparse_strip = [shapes.box(x, 80, x + 1, 81) for x in range(2000)]
    runs_df = split_into_runs(
        well_formed_rings(
            features(
                make_polygon_features([[ring]] for ring in dense_grid + sparse_strip)
            )
        )
    )
    sizes = [
        size
        for (size,) in collect_sorted_tuples(
            tile(runs_df, "file_path", capacity=1000), F.size("runs")
        )
    ]
    assert 5 * max(sizes) <= 1000
    assert sum(sizes) < 2 * len(dense_grid + sparse_strip)


def test_tile_size_is_bounded_for_overlapping_units(features):
    overlapping_rows = make_polygon_features(
        [[shapes.box(0, 0, 9 + i / 1000, 9)]] for i in range(1000)
    )
    runs_df = split_into_runs(well_formed_rings(features(overlapping_rows))).selectExpr(
        "*", "feature_id < 2 AS coarse"
    )
    tiles_df = tile(runs_df, "file_path", capacity=500, target_flag="coarse")
    sizes = [size for (size,) in collect_sorted_tuples(tiles_df, F.size("runs"))]
    assert 5 * max(sizes) < 2 * 500
    assert sum(sizes) == 998 + 2 * len(sizes)


def test_duplicate_geometries_avoid_pairwise_comparison(features):
    """Parents are exact duplicates; children differ by less than the rounding precision."""
    n_copies = 30_000
    parents = make_polygon_features(
        [[[shapes.SQUARE]]] * n_copies, "r/ADM0/AAA_ADM0.zip"
    )
    jittered = ([[shapes.box(5 + i / 1e12, 5, 12, 8)]] for i in range(n_copies))
    children = make_polygon_features(jittered, first_id=n_copies)
    duplicates_df = features(parents + children)
    assert units.border_crossings(duplicates_df).isEmpty()
    match_counts_df = (
        units.parent_units(duplicates_df).groupBy("parent_id", "n_outside").count()
    )
    assert collect_sorted_tuples(match_counts_df) == [(0, 2, n_copies)]
    assert collect_sorted_tuples(
        compute_adjacency(duplicates_df).drop("feature_id").distinct()
    ) == [
        (n_copies - 1, 0, n_copies),
        (n_copies - 1, n_copies, n_copies),
    ]


def test_segment_shared_by_all_features_avoids_pairwise_comparison(features):
    """All rings share a base segment, and each shares its side segments with up to two others."""
    n_rings = 20_000
    rings = [
        shapes.ring(0, 0, 1, 0, 1, (i + 2) // 3 + 1, 0, i // 3 + 1)
        for i in range(n_rings)
    ]
    adjacency_df = compute_adjacency(
        features(make_polygon_features([[ring]] for ring in rings))
    )
    assert collect_sorted_tuples(adjacency_df.drop("feature_id").distinct()) == [
        (n_rings - 1, 0, n_rings)
    ]


def test_detects_duplicate_outlines_regardless_of_representation(features):
    hole = shapes.box(2, 2, 4, 4)
    island = shapes.box(20, 20, 21, 21)
    equivalent_square = shapes.ring(10, 10, 10, 10, 10, 0, 0, 0, 0, 10.0000001)
    rows = make_polygon_features(
        [
            [[shapes.SQUARE, hole], [island]],
            [[island[::-1]], [equivalent_square, hole, None]],
            [[shapes.SQUARE, hole]],
            None,
            None,
        ]
    )
    other_file_rows = make_polygon_features(
        [[[shapes.SQUARE, hole]]], "r/other.zip", first_id=9
    )
    duplicates_df = find_duplicate_outlines(features(rows + other_file_rows))
    assert collect_sorted_tuples(
        duplicates_df, "feature_id", "original_id", "n_alike"
    ) == [(1, 0, 2)]


def test_statistics_of_shapes_with_known_size(spark, make_tables):
    km_per_degree = 111.19508
    earth_area_km2 = 510_065_881
    octant = shapes.box(0, 0, 90, 90)
    small_box = shapes.box(10, 0, 10.01, 0.01)
    invalid_shapes = [
        [[shapes.box(0, 0, 999, 9)]],
        [[shapes.SQUARE[:-1]]],
        [None],
        None,
    ]
    rows = make_polygon_features(
        [[[octant[::-1], small_box]], [[small_box]], *invalid_shapes]
    )
    (stats,) = collect_rows(
        profiles.boundary_statistics(spark, make_tables(boundary_features=rows))
    )
    outline_km = (3 * 90 + 8 * 0.01) * km_per_degree
    small_box_km2 = (0.01 * km_per_degree) ** 2
    assert stats == pytest.approx(
        {
            "file_path": rows[0][2],
            "n_units": 2,
            "area_km2": earth_area_km2 / 8,
            "smallest_km2": small_box_km2,
            "largest_km2": earth_area_km2 / 8 - small_box_km2,
            "outline_km": outline_km,
            "mean_segment_m": 1000 * outline_km / 12,
        }
    )
    assert stats["area_km2"] == pytest.approx(earth_area_km2 / 8, abs=0.1)


def test_clean_polygons_is_idempotent(spark, awkward_dir):
    first_pass_df = clean_polygons(
        Tables(spark, awkward_dir)["boundary_features"]
    ).drop("origins", "dropped")
    second_pass_df = clean_polygons(first_pass_df)
    assert collect_sorted_tuples(
        second_pass_df.select(first_pass_df.columns)
    ) == collect_sorted_tuples(first_pass_df)
    assert dropped_rings(second_pass_df).isEmpty()


def test_dropped_rings_have_a_reason(features):
    null_coord_ring = shapes.ring(0, 0, None, 1, 2, 2)
    collapsed_ring = shapes.ring(0, 0, 1, 1)
    dropped_df = dropped_rings(
        clean_polygons(
            features(
                make_polygon_features(
                    [
                        [
                            [shapes.SQUARE, collapsed_ring, None],
                            [null_coord_ring, shapes.SQUARE],
                        ]
                    ]
                )
            )
        )
    )
    assert collect_sorted_tuples(dropped_df, "poly_no", "ring_no", "reason") == [
        (0, 1, "collapsed"),
        (0, 2, "collapsed"),
        (1, 0, "bad_point"),
        (1, 1, "shell_dropped"),
    ]


def assert_quantile(estimate: float, quantile: float, values: list) -> None:
    values = sorted(values)
    lower_rank = bisect_left(values, estimate * (1 - 1e-9))
    upper_rank = bisect_right(values, estimate * (1 + 1e-9))
    assert lower_rank < upper_rank, "the estimate should be a value that occurs"
    assert lower_rank <= (quantile + 0.01) * len(values) and upper_rank >= (
        quantile - 0.01
    ) * len(values)


def test_feature_size_quantiles(spark, data_dir):
    paths = {
        row["feature_id"]: row["file_path"]
        for row in query_relation(data_dir, "boundary_features")
    }
    sizes_by_level = defaultdict(list)
    for row in query_relation(data_dir, "feature_bounds"):
        sizes_by_level[(paths[row["feature_id"]] + "/").split("/")[1]].append(
            row["n_points"]
        )
    for row in collect_rows(profiles.approx_feature_size_quantiles(spark, data_dir)):
        sizes = sizes_by_level.pop(row["level_folder"])
        assert (row["n_features"], row["max_points"]) == (len(sizes), max(sizes))
        for percentile in (50, 90, 99):
            assert_quantile(row[f"p{percentile}"], percentile / 100, sizes)
    assert not sizes_by_level


def test_segment_length_quantiles(spark, data_dir):
    lengths_by_file = defaultdict(list)
    for row in query_relation(data_dir, "sound_segments"):
        lengths_by_file[row["file_path"]].append(
            math.hypot(row["x2"] - row["x1"], row["y2"] - row["y1"]) / 1e6
        )
    for row in collect_rows(profiles.approx_segment_lengths(spark, data_dir)):
        lengths = lengths_by_file.pop(row["file_path"])
        assert row["n_segments"] == len(lengths)
        assert_quantile(row["median_length"], 0.5, lengths)
        assert_quantile(row["p95_length"], 0.95, lengths)
    assert not lengths_by_file


def test_distinct_vertex_estimates(spark, data_dir):
    points_by_code = defaultdict(list)
    for row in query_relation(data_dir, "feature_vertices"):
        if row["xi"] is not None:
            for code in (row["file_path"].split("/")[-1][:3], "(all)"):
                points_by_code[code].append((row["xi"], row["yi"]))
    for row in collect_rows(profiles.approx_distinct_vertices(spark, data_dir)):
        points = points_by_code.pop(row["code"])
        assert row["n_points"] == len(points)
        assert row["approx_distinct"] == pytest.approx(
            len(set(points)), rel=0.05, abs=2
        )
    assert not points_by_code
