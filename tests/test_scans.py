"""Tests for how many times the jobs scan their input and intermediate tables."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from demarca.operators.drive import FOLDER_MIME_TYPE, walk_releases
from demarca.operators.geometry.copies import deduplicate_outlines
from demarca.operators.geometry.units import FILE_TILE_POINTS, parent_units
from demarca.operators.geometry.validity import with_verdict
from demarca.sources.tables import Tables
from demarca.workspace import scratch_table
from tests.shapes import BOW_TIE, SQUARE, box, validity_case_features
from tests.support import at, scanned_tables, collect_sorted_tuples

COUNTRY, STATES, TOWNS = (f"r/ADM{level}/AAA_ADM{level}.zip" for level in range(3))


@pytest.fixture
def scans(spark, monkeypatch) -> Counter:
    """Count scans per table in subsequent Parquet writes and ``isEmpty``/``first`` actions."""
    scan_counts = Counter()

    def instrument_action(cls: type, action: str, get_df=lambda df: df) -> None:
        original_action = getattr(cls, action)

        def count_scans(self, *args, **kwargs):
            scan_counts.update(scanned_tables(get_df(self)))
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, count_scans)

    instrument_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    for action_name in ("isEmpty", "first"):
        instrument_action(type(spark.range(0)), action_name)
    return scan_counts


@pytest.fixture
def features(spark, make_tables):
    """Return a factory that builds a ``boundary_features`` DataFrame from rows."""
    return lambda rows: Tables(spark, make_tables(boundary_features=rows))[
        "boundary_features"
    ]


def unit(feature_id: int | None, file_path: str | None, *rings: list | None) -> tuple:
    return (
        feature_id,
        "r",
        file_path,
        None,
        None,
        "Polygon",
        [list(rings)] if rings else None,
    )


def test_validation_scans_input_once_and_intermediates_at_most_three_times(
    features, scans
):
    scratch_table(with_verdict(features(validity_case_features())))
    assert scans["boundary_features.parquet"] == 1
    assert max(scans.values()) <= 3


def test_validation_handles_duplicates_nulls_and_empty_input(features):
    rows = [
        unit(1, "a", SQUARE),
        unit(1, "a", SQUARE),
        unit(2, None, BOW_TIE),
        unit(3, "a"),
    ]
    rows += [unit(2, "a", SQUARE), unit(4, "a", None), unit(None, "a", SQUARE)]
    assert collect_sorted_tuples(
        with_verdict(features(rows)), "feature_id", "fault"
    ) == [
        (1, None),
        (1, None),
        (2, "ring_meets_itself"),
        (2, "ring_meets_itself"),
        (3, "no_shape"),
        (4, "unsound_ring"),
    ]
    assert with_verdict(features([])).isEmpty()
    assert with_verdict(features(rows).limit(0)).isEmpty()


def test_walk_releases_scans_listing_once_each_for_folders_and_files(
    spark, awkward_dir, scans
):
    tables = Tables(spark, awkward_dir)
    scratch_table(walk_releases(tables["releases"], tables["drive_entries"]))
    assert scans["drive_entries.parquet"] == 2


def test_walk_releases_handles_duplicates_null_parents_and_empty_input(
    spark, make_tables
):
    entries = [
        ("top", None, "r", FOLDER_MIME_TYPE, True, None, at(0)),
        ("sub", ["top", None, "top"], "ADM1", FOLDER_MIME_TYPE, False, None, at(0)),
        ("bin", ["top"], "old", FOLDER_MIME_TYPE, True, None, at(0)),
        ("zip", ["sub", "bin"], "a.zip", "application/zip", False, 1, at(0)),
    ]
    tables = Tables(
        spark, make_tables(releases=[("r",), (None,)], drive_entries=entries * 2)
    )
    releases_df = tables["releases"]
    entries_df = tables["drive_entries"]
    assert collect_sorted_tuples(
        walk_releases(releases_df, entries_df), "path", "depth"
    ) == [
        ("r", 0),
        ("r/ADM1", 1),
        ("r/ADM1/a.zip", 2),
    ]
    assert walk_releases(releases_df, entries_df.limit(0)).isEmpty()


def test_file_pair_over_tile_capacity_needs_no_extra_scan(features, scans):
    states = [unit(x, STATES, box(x, 1, x + 1, 2)) for x in range(1, 11)]
    matches_df = parent_units(
        features([unit(0, COUNTRY, SQUARE), *states]), capacity=50
    )
    assert collect_sorted_tuples(scratch_table(matches_df)) == [
        (x, 4, 0, 2 * (x == 10)) for x in range(1, 11)
    ]
    assert scans["boundary_features.parquet"] == 4


def test_deduplication_does_not_rescan_full_feature_mapping(features):
    distinct_df, originals_df = deduplicate_outlines(
        features([unit(n, STATES, SQUARE) for n in (1, 2)])
    )
    assert collect_sorted_tuples(distinct_df, "feature_id") == [(1,)]
    assert not set(scanned_tables(distinct_df)) & set(scanned_tables(originals_df))


@pytest.mark.parametrize("capacity", [20, FILE_TILE_POINTS])
def test_parent_units_handles_duplicates_nulls_and_malformed_rings(features, capacity):
    inner_ring = box(1, 1, 2, 2)
    crossing_ring = box(9, 1, 11, 2)
    rows = [
        unit(0, COUNTRY, SQUARE),
        *[unit(1, STATES, inner_ring)] * 2,
        unit(2, STATES, crossing_ring, None, inner_ring[:2]),
        unit(3, STATES, crossing_ring[::-1]),
        unit(4, STATES),
        unit(5, None, inner_ring),
        unit(None, STATES, box(3, 3, 4, 4)),
        unit(6, TOWNS, box(50, 50, 51, 51)),
        unit(7, "r/ADM0/BBB_ADM0.zip", inner_ring[:2]),
        unit(8, "r/ADM1/BBB_ADM1.zip", inner_ring),
    ]
    assert collect_sorted_tuples(parent_units(features(rows), capacity)) == [
        (1, 4, 0, 0),
        (1, 4, 0, 0),
        (2, 4, 0, 2),
        (3, 4, 0, 2),
        (6, 4, None, 4),
        (8, 4, None, 4),
    ]


def test_parent_units_handles_empty_input(features):
    assert parent_units(features([])).isEmpty()
