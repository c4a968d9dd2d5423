import random
from itertools import pairwise

import pytest

from demarca import workspace
from demarca.operators.geometry.repair import trace_rings, zero_buffer
from demarca.plans.geometry.mending import zero_buffer_repair
from demarca.sources.store import StoredTable
from demarca.sources.tables import Tables
from tests import shapes
from tests.support import assert_rows_equal, collect_rows, query_relation


@pytest.fixture(scope="module")
def repair(spark, awkward_dir, tmp_path_factory):
    """Return the repair report and the repaired coordinates, both keyed by feature ID."""
    out_dir = str(tmp_path_factory.mktemp("repair"))
    report = collect_rows(zero_buffer_repair(spark, awkward_dir, out_dir))
    repaired_rows = StoredTable(spark, f"{out_dir}/repaired_features").read().collect()
    coords_by_id = {row.feature_id: row.coords for row in repaired_rows}
    return {row["feature_id"]: row for row in report}, coords_by_id


@pytest.mark.parametrize(
    ("name", "outcome", "n_polygons", "n_rings", "area"),
    [
        ("bow tie", "repaired", 1, 1, 25),
        ("pinched", "repaired", 2, 2, 50),
        ("spiked", "repaired", 1, 1, 100),
        ("hole outside", "repaired", 1, 1, 100),
        ("hole in a hole", "repaired", 1, 2, 64),
        ("hole along the shell", "repaired", 1, 1, 92),
        ("hole touching twice", "repaired", 2, 2, 90),
        ("overlapping", "repaired", 1, 1, 175),
        ("side by side", "repaired", 1, 1, 200),
        ("nested", "repaired", 1, 1, 100),
        ("open", "repaired", 1, 1, 100),
        ("flat", "emptied", 0, 0, 0),
        ("hole around", "emptied", 0, 0, 0),
        ("not a number", "still_invalid", None, None, None),
        ("line in one place", "still_invalid", None, None, None),
        ("no shape", "still_invalid", None, None, None),
    ],
)
def test_zero_buffer_repair_matches_known_results(
    repair, name, outcome, n_polygons, n_rings, area
):
    row = repair[0][[case[0] for case in shapes.VALIDITY_CASES].index(name)]
    assert (row["outcome"], row["n_polygons"], row["n_rings"]) == (
        outcome,
        n_polygons,
        n_rings,
    )
    assert row["new_area2"] == (area and 2 * area * 10**12)


def test_reports_invalid_features_and_fixes_repairable_ones(repair, awkward_dir):
    report, repaired_coords = repair
    verdicts = {
        row["feature_id"]: row["verdict"]
        for row in query_relation(awkward_dir, "feature_validity")
    }
    assert set(report) == {
        feature_id for feature_id, verdict in verdicts.items() if verdict != "valid"
    }
    assert set(repaired_coords) >= {
        feature_id
        for feature_id, verdict in verdicts.items()
        if verdict == "repairable"
    }

    rows = [
        (feature_id, "", str(feature_id), None, None, "MultiPolygon", coords)
        for feature_id, coords in repaired_coords.items()
    ]
    revalidated_rows = query_relation(
        awkward_dir, "feature_validity", boundary_features=rows
    )
    assert {row["verdict"] for row in revalidated_rows} == {"valid"}


def winding(coords: list, x: float, y: float) -> int:
    """Return the winding number at (x, y), with shells counterclockwise and holes clockwise."""
    total = 0
    for polygon in coords:
        for ring_index, ring in enumerate(polygon if len(set(polygon[0])) > 2 else []):
            scaled_ring = [(round(px * 1e6), round(py * 1e6)) for px, py in ring]
            signed_area2 = sum(
                x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in pairwise(scaled_ring)
            )
            sign = -1 if (signed_area2 > 0 if ring_index else signed_area2 < 0) else 1
            for (x1, y1), (x2, y2) in pairwise(ring):
                if (y1 > y) != (y2 > y) and x < x1 + (y - y1) / (y2 - y1) * (x2 - x1):
                    total += sign if y2 > y1 else -sign
    return total


def test_zero_buffer_covers_points_with_positive_winding_number(repair):
    rng = random.Random(3)
    original_coords = {row[0]: row[-1] for row in shapes.random_features(600, seed=1)}
    common_ids = original_coords.keys() & repair[1].keys()
    assert len(common_ids) > 300
    for feature_id in common_ids:
        xs, ys = zip(
            *(
                point
                for polygon in original_coords[feature_id]
                for ring in polygon
                for point in ring
            )
        )
        for _ in range(40):
            point = rng.uniform(min(xs), max(xs)), rng.uniform(min(ys), max(ys))
            assert winding(repair[1][feature_id], *point) == (
                winding(original_coords[feature_id], *point) > 0
            )


def test_hole_touching_shell_is_traced_as_separate_ring(spark):
    shell = shapes.ring(0, 0, 9, 0, 9, 9, 0, 9)
    hole = shapes.ring(0, 0, 2, 5, 5, 2)
    edges = [(*start, *end) for ring in (shell, hole) for start, end in pairwise(ring)]
    edges_df = spark.createDataFrame(
        [(7, *(int(value * 10**6) for value in edge)) for edge in edges],
        "feature_id BIGINT, x1 BIGINT, y1 BIGINT, x2 BIGINT, y2 BIGINT",
    )
    assert trace_rings(edges_df).first().coords == [[hole], [shell]]


def test_repairs_self_intersecting_slivers_and_tiny_rings(spark, make_tables):
    """Rounding moves nearly every self-intersection of these rings to the wrong side of an edge."""
    rng = random.Random(5)

    def make_sliver(n_points: int) -> list[tuple]:
        xs = [rng.randrange(10**6) for _ in range(n_points)]
        return [(x / 1e6, (int(0.37 * x) + rng.randint(0, 4)) / 1e6) for x in xs]

    def make_tiny_ring(offset: float) -> list[tuple]:
        return [
            (offset + rng.randrange(9) / 1e6, rng.randrange(-4, 5) / 1e6)
            for _ in range(12)
        ]

    rings = [
        *map(make_sliver, (30, 35, 40, 50, 60)),
        *map(make_tiny_ring, [0, -170, 2e7] * 50),
    ]
    rows = [
        (n, "r", "r/a.zip", None, None, "Polygon", [[r + r[:1]]])
        for n, r in enumerate(rings)
    ]
    report = collect_rows(
        zero_buffer_repair(spark, make_tables(boundary_features=rows))
    )
    assert len(report) == len(rings)
    assert {row["outcome"] for row in report if row["feature_id"] < 5} == {"repaired"}
    assert "still_invalid" not in {row["outcome"] for row in report}


def test_zero_buffer_is_independent_of_tile_capacity(spark, awkward_dir):
    features_df = Tables(spark, awkward_dir)["boundary_features"].filter(
        "feature_id < 100"
    )
    assert_rows_equal(
        zero_buffer(features_df, capacity=12).selectExpr(
            "feature_id", "string(coords)"
        ),
        collect_rows(
            zero_buffer(features_df).selectExpr("feature_id", "string(coords)")
        ),
    )


def test_long_ring_with_one_spike_is_not_materialized_per_edge(
    spark, make_tables, monkeypatch
):
    n_points = 6_000
    zigzag = [(float(x), float(x % 2)) for x in range(n_points)]
    valid_ring = [*zigzag, (float(n_points), 9.0), (0.0, 9.0), zigzag[0]]
    spiked_ring = [*valid_ring[:-1], (0.0, 20.0), *valid_ring[-2:]]
    data_dir = make_tables(
        boundary_features=[(1, "r", "a", None, None, "Polygon", [[spiked_ring]])]
    )
    original_write_table = workspace.write_table
    written_tables = []

    def record_write(df, path):
        written_tables.append(original_write_table(df, path))
        return written_tables[-1]

    monkeypatch.setattr(workspace, "write_table", record_write)
    assert zero_buffer(Tables(spark, data_dir)["boundary_features"]).first().coords == [
        [valid_ring]
    ]
    assert max(table.count() for table in written_tables) < n_points / 10


def test_edge_chains_and_single_edges_produce_same_buffer(spark, make_tables):
    """A duplicated feature encloses the same area but is split entirely into single edges."""
    rng = random.Random(8)

    def make_random_ring(max_step: int, y_divisor: int) -> list[tuple]:
        points = [(0, 0)]
        for _ in range(rng.randint(3, 25)):
            points.append(
                tuple(coord + rng.randint(-max_step, max_step) for coord in points[-1])
            )
        return [
            (x / 1e6, (x // 3 + y // y_divisor) / 1e6) for x, y in [*points, points[0]]
        ]

    ring_params = [(3, 1), (12, 1), (60, 1), (500, 50), (10**5, 10**4), (10**5, 1)] * 50
    polygons = [
        [make_random_ring(*params) for _ in range(rng.randint(1, 2))]
        for params in ring_params
    ]
    rows = [
        (sign * feature_id, "r", "a", None, None, "Polygon", [polygon])
        for feature_id, polygon in enumerate(polygons, 1)
        for sign in (1, -1, -1)
    ]
    features_df = Tables(spark, make_tables(boundary_features=rows))[
        "boundary_features"
    ]
    buffers = dict(zero_buffer(features_df).select("feature_id", "coords").collect())
    assert len(buffers) == 2 * len(polygons)
    assert [
        feature_id
        for feature_id in buffers
        if buffers[feature_id] != buffers[-feature_id]
    ] == []
