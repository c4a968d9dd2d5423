"""Test geometries with known validity, plus dense random ones covering all intersection types."""

import math
import random


def ring(*coords: float) -> list[tuple]:
    """Build a closed ring from flat coordinates x, y, x, y, ..."""
    points = list(zip(coords[::2], coords[1::2]))
    return [*points, points[0]]


def box(west: float, south: float, east: float, north: float) -> list[tuple]:
    return ring(west, south, east, south, east, north, west, north)


SQUARE = box(0, 0, 10, 10)
BOW_TIE = ring(0, 0, 10, 10, 10, 0, 0, 10)
SELF_TOUCHING_RING = ring(0, 0, 10, 0, 5, 5, 10, 10, 0, 10, 5, 5)
SPIKED_RING = ring(0, 0, 10, 0, 10, 10, 10, 14, 10, 10, 0, 10)

# Each case is (name, geometry type, coordinates, expected validity status).
VALIDITY_CASES = [
    ("square", "Polygon", [[SQUARE]], "valid"),
    (
        "repeated point",
        "Polygon",
        [[ring(0, 0, 0, 0, 9, 0, 9, 0.0000004, 9, 9)]],
        "valid",
    ),
    (
        "comb",
        "Polygon",
        [[ring(0, 0, 12, 0, 12, 5, 8, 5, 8, 2, 4, 2, 4, 5, 0, 5)]],
        "valid",
    ),
    ("hole", "Polygon", [[SQUARE, box(2, 2, 4, 4)]], "valid"),
    ("hole touching once", "Polygon", [[SQUARE, ring(0, 5, 4, 4, 4, 6)]], "valid"),
    (
        "three rings in a point",
        "Polygon",
        [[SQUARE, ring(0, 5, 3, 1, 3, 3), ring(0, 5, 3, 7, 3, 9)]],
        "valid",
    ),
    (
        "island in a hole",
        "MultiPolygon",
        [[SQUARE, box(2, 2, 8, 8)], [box(4, 4, 6, 6)]],
        "valid",
    ),
    (
        "island spanning a hole",
        "MultiPolygon",
        [[SQUARE, box(2, 2, 8, 8)], [ring(2, 5, 5, 2, 8, 5)]],
        "valid",
    ),
    ("corner to corner", "MultiPolygon", [[SQUARE], [box(10, 10, 12, 12)]], "valid"),
    ("on the date line", "Polygon", [[box(-180 - 1e-12, 0, -179, 90)]], "valid"),
    ("past the date line", "Polygon", [[box(-180 - 1e-11, 0, -179, 1)]], "valid"),
    ("vast sliver", "Polygon", [[ring(-1e9, -1e9, 1e9, 1e9, 0, 0.000001)]], "valid"),
    ("empty", "MultiPolygon", [], "valid"),
    ("crossing line", "LineString", [[BOW_TIE]], "valid"),
    ("points", "MultiPoint", [[[(1, 1)]], [[(1, 1)]]], "valid"),
    ("bow tie", "Polygon", [[BOW_TIE]], "repairable"),
    ("pinched", "Polygon", [[SELF_TOUCHING_RING]], "repairable"),
    ("spiked", "Polygon", [[SPIKED_RING]], "repairable"),
    ("flat", "Polygon", [[ring(0, 0, 5, 0, 9, 0)]], "repairable"),
    ("there and back", "Polygon", [[ring(0, 0, 5, 0, 0, 0, 0, 5)]], "repairable"),
    ("hole outside", "Polygon", [[SQUARE, box(12, 2, 14, 4)]], "repairable"),
    ("hole around", "Polygon", [[box(2, 2, 4, 4), SQUARE]], "repairable"),
    (
        "hole in a hole",
        "Polygon",
        [[SQUARE, box(4, 4, 5, 5), box(2, 2, 8, 8)]],
        "repairable",
    ),
    ("hole along the shell", "Polygon", [[SQUARE, box(0, 2, 4, 4)]], "repairable"),
    (
        "hole touching twice",
        "Polygon",
        [[SQUARE, ring(0, 5, 5, 4, 10, 5, 5, 6)]],
        "repairable",
    ),
    (
        "chain of holes",
        "Polygon",
        [[SQUARE, ring(0, 5, 3, 3, 5, 5), ring(5, 5, 7, 7, 10, 5)]],
        "repairable",
    ),
    ("overlapping", "MultiPolygon", [[SQUARE], [box(5, 5, 15, 15)]], "repairable"),
    ("side by side", "MultiPolygon", [[SQUARE], [box(10, 0, 20, 10)]], "repairable"),
    ("nested", "MultiPolygon", [[SQUARE], [box(4, 4, 6, 6)]], "repairable"),
    ("inscribed", "MultiPolygon", [[SQUARE], [ring(0, 5, 5, 0, 10, 5)]], "repairable"),
    (
        "crossing at corners",
        "MultiPolygon",
        [[SQUARE], [ring(-5, -5, 15, 15, 30, -20)]],
        "repairable",
    ),
    ("open", "Polygon", [[SQUARE[:-1]]], "fatal"),
    ("two places", "Polygon", [[ring(0, 0, 5, 5, 0, 0, 5, 5)]], "fatal"),
    ("not a number", "Polygon", [[ring(0, 0, math.nan, 0, 5, 5, 0, 5)]], "fatal"),
    ("too far", "Polygon", [[ring(0, 0, 2e9, 0, 2e9, 0, math.inf, 5)]], "fatal"),
    (
        "null point",
        "Polygon",
        [[[(0, 0), None, (None, 1), (5, 5), (0, 5), (0, 0)], BOW_TIE]],
        "fatal",
    ),
    ("null ring", "Polygon", [[SQUARE, None, [], box(2, 2, 4, 4)]], "fatal"),
    ("null polygon", "MultiPolygon", [None, [], [BOW_TIE], [SQUARE]], "fatal"),
    ("line in one place", "LineString", [[[(1, 1), (1.0000001, 1)]]], "fatal"),
    ("line without points", "MultiLineString", [[[]]], "fatal"),
    ("no shape", "Polygon", None, "unreadable"),
    ("no type", None, [[SQUARE]], "unreadable"),
    ("unknown type", "polygon", [[SQUARE]], "unreadable"),
]


def validity_case_features(file_path: str = "r1/known.zip") -> list[tuple]:
    return [
        (feature_id, "r1", file_path, "epsg:4326", name, geom_type, coords)
        for feature_id, (name, geom_type, coords, _) in enumerate(VALIDITY_CASES)
    ]


def random_shape(rng: random.Random) -> list:
    """Generate one or two polygons on a coarse grid, so vertices often lie on other rings."""

    def make_small_ring() -> list[tuple]:
        x, y = rng.randint(0, 6), rng.randint(0, 6)
        vertices = [
            (x + rng.randint(0, 2), y + rng.randint(0, 2))
            for _ in range(rng.choice((3, 3, 4)))
        ]
        return [*vertices, vertices[0]]

    def make_arbitrary_ring() -> list[tuple]:
        return ring(*(rng.randint(0, 8) for _ in range(2 * rng.randint(3, 9))))

    shell = rng.choice(
        (
            lambda: box(0, 0, 8, 8),
            lambda: box(0, 0, 8, 8)[::-1],
            make_small_ring,
            make_arbitrary_ring,
        )
    )()
    polygons = [
        [shell, *(make_small_ring() for _ in range(rng.choice((0, 0, 1, 2, 3))))]
    ]
    return polygons + [
        [rng.choice((make_small_ring, make_small_ring, make_arbitrary_ring))()]
    ] * rng.choice((0, 0, 1))


def map_rings(coords: list, transform) -> list:
    """Apply a function to each ring of a geometry."""
    return [[transform(points) for points in polygon] for polygon in coords]


def random_features(n_features: int, seed: int, first_id: int = 1000) -> list[tuple]:
    """Generate random features assigned to small files across three admin levels.

    Every third country has very large coordinates.
    """
    rng = random.Random(seed)
    features = []
    for i in range(n_features):
        country = i // 12
        level = (0, 0, 1, 1, 1, 3)[i % 12 // 2]
        scale = 99_999_999.999999 if country % 3 == 2 else 1
        dx, dy = rng.choice((-8, 0, 0, 1)), rng.choice((-8, 0, 0))
        coords = [
            [
                [((x + dx) * scale, (y + dy) * scale) for x, y in points]
                for points in polygon
            ]
            for polygon in random_shape(rng)
        ]
        release = f"r{country % 2 + 1}"
        code = "Q" + chr(65 + country // 52) + chr(65 + country // 2 % 26)
        path = f"{release}/ADM{level}/{code}_ADM{level}.zip"
        name = rng.choice(("North", "South", "East", None))
        features.append(
            (first_id + i, release, path, "epsg:4326", name, "MultiPolygon", coords)
        )
    return features
