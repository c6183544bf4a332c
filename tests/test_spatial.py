"""Point-in-polygon assignment against an exact rational-arithmetic brute force."""

import json
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from geoledger.operators import spatial
from geoledger.operators.joins import left_join_keyed_rows


def on_segment(px, py, x1, y1, x2, y2):
    cross = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
    return cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)


def part_contains(rings, px, py):
    px, py = Fraction(px), Fraction(py)
    crossings = 0
    for ring in rings:
        n = len(ring)
        for k in range(n):
            x1, y1 = map(Fraction, ring[k])
            x2, y2 = map(Fraction, ring[(k + 1) % n])
            if on_segment(px, py, x1, y1, x2, y2):
                return True
            if (y1 > py) != (y2 > py):
                x_cross = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
                if px < x_cross:
                    crossings += 1
    return crossings % 2 == 1


def brute_force(shapes, points):
    out = {}
    for pid, lon, lat in points:
        if lon is None or lat is None or not math.isfinite(lon) or not math.isfinite(lat):
            out[pid] = (None, 0)
            continue
        codes = {code for code, parts in shapes for rings in parts if part_contains(rings, lon, lat)}
        out[pid] = (next(iter(codes)) if len(codes) == 1 else None, len(codes))
    return out


def geometry(parts):
    if len(parts) == 1:
        return json.dumps({"type": "Polygon", "coordinates": parts[0]})
    return json.dumps({"type": "MultiPolygon", "coordinates": parts})


def run(spark, shapes, points, grid=0.5):
    shape_df = spark.createDataFrame([(code, geometry(parts)) for code, parts in shapes],
                                     "psgc_code string, geometry_json string")
    parts = spatial.polygon_parts(shape_df)
    pts = spark.createDataFrame(points, "contract_id string, longitude double, latitude double")
    got = spatial.assign_places_to_points(pts, parts, grid).collect()
    assert len(got) == len(points)
    return {r.contract_id: (r.psgc_code, r.place_match_count) for r in got}


def star(cx, cy, radius, n, rng):
    pts = []
    for k in range(n):
        angle = 2 * math.pi * k / n
        r = radius * (0.4 + 0.6 * rng.random())
        pts.append([round((cx + r * math.cos(angle)) * 8) / 8, round((cy + r * math.sin(angle)) * 8) / 8])
    return pts + [pts[0]]


def test_hand_picked_cases(spark):
    square = [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [1, 3], [3, 3], [3, 1], [1, 1]]]
    neighbour = [[[4, 0], [6, 0], [6, 4], [4, 4], [4, 0]]]
    concave = [[[10, 0], [14, 0], [14, 4], [12, 2], [10, 4], [10, 0]]]
    islands = [[[[20, 0], [21, 0], [21, 1], [20, 1], [20, 0]]], [[[22, 0], [23, 0], [23, 1], [22, 1], [22, 0]]]]
    bow_tie = [[[30, 0], [32, 2], [32, 0], [30, 2], [30, 0]]]
    shapes = [("A", [square]), ("B", [neighbour]), ("C", [concave]), ("D", islands), ("E", [bow_tie])]
    points = [
        ("inside", 0.5, 0.5), ("in_hole", 2.0, 2.0), ("hole_edge", 1.0, 2.0), ("outer_edge", 0.0, 2.0),
        ("shared_edge", 4.0, 2.0), ("shared_vertex", 4.0, 4.0), ("outside", -1.0, 0.5),
        ("ray_through_vertex", 11.0, 2.0), ("concave_notch", 12.0, 3.0), ("second_island", 22.5, 0.5),
        ("between_islands", 21.5, 0.5), ("bow_tie_left", 30.5, 1.0), ("bow_tie_centre", 31.0, 1.0),
        ("null", None, 1.0), ("nan", float("nan"), 1.0), ("inf", float("inf"), 1.0),
    ]
    got = run(spark, shapes, points)
    assert got == brute_force(shapes, points)
    assert got["shared_edge"] == (None, 2) and got["in_hole"] == (None, 0) and got["hole_edge"] == ("A", 1)
    assert got["second_island"] == ("D", 1) and got["nan"] == (None, 0)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_stars_match_brute_force(spark, seed):
    rng = random.Random(seed)
    shapes = []
    for i in range(6):
        cx, cy = rng.uniform(116, 120), rng.uniform(5, 9)
        parts = [[star(cx, cy, rng.uniform(0.5, 2.0), rng.randint(5, 30), rng)]]
        if rng.random() < 0.4:
            parts.append([star(cx + 3, cy, 0.7, 8, rng)])
        shapes.append((f"S{i}", parts))
    points = []
    for j in range(400):
        points.append((f"p{j}", round(rng.uniform(114, 124) * 8) / 8, round(rng.uniform(3, 12) * 8) / 8))
    for code, parts in shapes[:3]:
        for v in parts[0][0][:5]:
            points.append((f"v{code}{v}", float(v[0]), float(v[1])))
    got = run(spark, shapes, points, grid=0.25)
    assert got == brute_force(shapes, points)


def test_results_do_not_depend_on_grid(spark):
    rng = random.Random(7)
    shapes = [("S", [[star(118, 7, 1.5, 20, rng)]])]
    points = [(f"p{j}", round(rng.uniform(116, 120) * 8) / 8, round(rng.uniform(5, 9) * 8) / 8) for j in range(200)]
    assert run(spark, shapes, points, grid=0.125) == run(spark, shapes, points, grid=2.0)


def test_shapes_in_metres_beside_shapes_in_degrees(spark):
    rng = random.Random(11)
    shapes = [
        ("degrees", [[star(118, 7, 1.5, 20, rng)]]),
        ("metres", [[star(500_000, 900_000, 400_000, 30, rng)]]),
        ("around", [[[[0, 0], [1024, 0], [1024, 1024], [0, 1024], [0, 0]]]]),
    ]
    points = [(f"d{j}", round(rng.uniform(116, 120) * 8) / 8, round(rng.uniform(5, 9) * 8) / 8) for j in range(100)]
    points += [(f"m{j}", float(rng.randint(50_000, 950_000)), float(rng.randint(450_000, 1_350_000))) for j in range(100)]
    got = run(spark, shapes, points, grid=0.125)
    assert got == brute_force(shapes, points)
    assert {count for _, count in got.values()} == {0, 1, 2}


def test_rows_without_a_key_are_spread_and_kept(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (None, "c"), (3, "d")], "k long, name string")
    right = spark.createDataFrame([(1, "one"), (3, "three")], "k int, word string")
    joined = left_join_keyed_rows(left, right, ["k"], F.col("k") != 3)
    assert joined.columns == ["k", "name", "word"]
    found = sorted((tuple(row) for row in joined.collect()), key=str)
    assert found == sorted([(1, "a", "one"), (2, "b", None), (None, "c", None), (None, "c", None), (3, "d", None)], key=str)


def test_parts_drop_unusable_shapes(spark):
    shapes = spark.createDataFrame([
        ("A", '{"type":"Polygon","coordinates":[]}'),
        ("B", '{"type":"Point","coordinates":[1,2]}'),
        ("C", "not json"),
        ("D", '{"type":"MultiPolygon","coordinates":[[[[0,0],[1,0],[1,1],[0,0]]],[[]]]}'),
        ("", '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}'),
    ], "psgc_code string, geometry_json string")
    rows = spatial.polygon_parts(shapes).collect()
    assert [(r.psgc_code, r.part_index, r.ring_count, r.vertex_count, r.max_lon) for r in rows] == [("D", 0, 1, 4, 1.0)]


def test_no_shape_is_an_error(spark):
    empty = spatial.polygon_parts(spark.createDataFrame([], "psgc_code string, geometry_json string"))
    pts = spark.createDataFrame([("a", 1.0, 1.0)], "contract_id string, longitude double, latitude double")
    with pytest.raises(spatial.NoMatchableShapes):
        spatial.assign_places_to_points(pts, empty)


def test_matchable_levels_are_substrings_of_the_master_level(spark):
    b = spark.createDataFrame([
        ("1", "city", "g", "MATCHED"), ("2", "mun", "g", "MATCHED"), ("3", "municipality", "g", "MATCHED"),
        ("4", "component city", "g", "NOT_IN_CURRENT_PSGC"), ("5", "Town", "g", "MATCHED"),
    ], "psgc_code string, administrative_level string, geometry_json string, psgc_match_status string")
    assert sorted(r.psgc_code for r in spatial.matchable_boundaries(b).collect()) == ["1", "3", "5"]
