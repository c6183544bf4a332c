"""Point-in-polygon place assignment as a grid-cell equi-join.

Shapes are GeoJSON text with planar [longitude, latitude] coordinates. There is no
geometry library: each shape is lifted to MultiPolygon parts, and every part's edges
are indexed by a regular grid.

* An edge belongs to every grid **band** (row of cells) its y-range touches.
* A cell (i, j) of a part keeps the band-j edges whose right end reaches column i or
  beyond. A horizontal ray cast to +x from any point of the cell can only cross, or
  touch, those edges, so the point test needs nothing else. Cells left with no edge
  are outside the part and are dropped.
* All parts covering a cell are folded into **one row per cell**, so the join of points
  to cells never multiplies points: it is a left join on the cell key that preserves the
  point rows exactly, with no aggregation or join back afterwards.

Cells start at ``grid`` and double in size, level by level, until a part spans about
``PART_CELLS`` of them at most, so a shape in projected metres costs no more than one in
degrees. Points look up their cell once for every level in use.

Cell keys of points and edges use the same ``floor(v / size)`` formula. Division by a
positive constant is monotone, so a point whose coordinate lies within an edge's range
always lands in a band and column that edge was indexed under.

A point matches a part when it lies on an edge of any ring (exact zero cross product
within the edge's box; vertices and hole edges included) or when a ray crosses the
part's rings an odd number of times (half-open in y). Cross-product signs are compared
instead of dividing. Invalid shapes are used as they are.

The cell table grows with the boundary data, not with the projects. It is measured
before the join: below ``broadcast_bytes`` it is broadcast (no shuffle of the points
at all); above, both sides shuffle on the cell key and adaptive execution splits any
hot cell of the point side. Points without usable coordinates never enter the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger import settings
from geoledger.operators.joins import left_join_keyed_rows
from geoledger.session import ensure_checkpoint_dir

POLYGON = "struct<type:string, coordinates:array<array<array<double>>>>"
MULTIPOLYGON = "struct<type:string, coordinates:array<array<array<array<double>>>>>"
# Approximate bytes per indexed edge in the cell table (five numbers plus struct overhead).
EDGE_BYTES = 64
# Cells that a part spans in either direction before larger ones are used.
PART_CELLS = 64
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024


class NoMatchableShapes(ValueError):
    """Place assignment needs at least one usable shape."""


def matchable_boundaries(
    boundaries: DataFrame, levels: tuple[str, ...] = settings.DEFAULT_RULES.matchable_levels
) -> DataFrame:
    """Matched shapes whose lower-cased level contains any of ``levels`` as a substring."""
    level = F.lower(F.col("administrative_level"))
    wanted = F.lit(False)
    for name in levels:
        wanted = wanted | level.contains(name.lower())
    return boundaries.where((F.col("psgc_match_status") == "MATCHED") & F.coalesce(wanted, F.lit(False))).select(
        "psgc_code", "administrative_level", "geometry_json"
    )


def polygon_parts(shapes: DataFrame) -> DataFrame:
    """One row per polygon part with its rings and bounding box.

    A Polygon is part 0; a MultiPolygon gives one part per member. Parts without rings or
    with an empty exterior ring, other geometry types and unparseable text are dropped.
    """
    kind = F.get_json_object(F.col("geometry_json"), "$.type")
    parts = (
        F.when(kind == "Polygon", F.array(F.from_json("geometry_json", POLYGON).getField("coordinates")))
        .when(kind == "MultiPolygon", F.from_json("geometry_json", MULTIPOLYGON).getField("coordinates"))
    )
    usable = shapes.where(
        F.col("psgc_code").isNotNull() & (F.trim("psgc_code") != "")
        & F.col("geometry_json").isNotNull() & (F.trim("geometry_json") != "")
    )
    exploded = usable.select("psgc_code", F.posexplode(parts).alias("part_index", "rings")).where(
        F.col("rings").isNotNull() & (F.size("rings") > 0) & (F.coalesce(F.size(F.get(F.col("rings"), 0)), F.lit(0)) > 0)
    )
    vertices = F.flatten("rings")
    xs = F.transform(vertices, lambda v: F.get(v, 0))
    ys = F.transform(vertices, lambda v: F.get(v, 1))
    return exploded.select(
        "psgc_code",
        F.col("part_index").cast("int"),
        F.size("rings").cast("int").alias("ring_count"),
        F.aggregate("rings", F.lit(0), lambda acc, r: acc + F.size(r)).cast("int").alias("vertex_count"),
        F.array_min(xs).alias("min_lon"),
        F.array_min(ys).alias("min_lat"),
        F.array_max(xs).alias("max_lon"),
        F.array_max(ys).alias("max_lat"),
        "rings",
    )


def _cell(v, size: Column | float):
    return F.floor(v / F.lit(size))


def _cell_size(level, grid: float) -> Column:
    return F.lit(float(grid)) * F.pow(F.lit(2.0), level)


def cell_index(parts: DataFrame, grid: float = settings.DEFAULT_RULES.grid_size) -> DataFrame:
    """One row per level and grid cell: every part covering it, with the edges a point there may need."""
    extent = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"))
    level = F.greatest(F.ceil(F.log2(extent / (PART_CELLS * grid))), F.lit(0)).cast("int")
    size = _cell_size(F.col("level"), grid)
    rings = parts.withColumn("level", F.coalesce(level, F.lit(0))).select(
        "psgc_code", "part_index", "level", "min_lon", "min_lat", "max_lon", "max_lat", F.explode("rings").alias("ring")
    )
    n = F.size("ring")
    edges = rings.select(
        "psgc_code", "part_index", "level", "min_lon", "min_lat", "max_lon", "max_lat",
        F.explode(F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda k: F.struct(
                F.get(F.get(F.col("ring"), k), 0).alias("x1"),
                F.get(F.get(F.col("ring"), k), 1).alias("y1"),
                F.get(F.get(F.col("ring"), F.pmod(k + 1, n)), 0).alias("x2"),
                F.get(F.get(F.col("ring"), F.pmod(k + 1, n)), 1).alias("y2"),
            ),
        )).alias("e"),
    ).select("psgc_code", "part_index", "level", "min_lon", "min_lat", "max_lon", "max_lat", "e.*")
    finite = F.lit(True)
    for c in ("x1", "y1", "x2", "y2"):
        finite = finite & F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    banded = edges.where(finite).select(
        "psgc_code", "part_index", "level", "min_lon", "min_lat", "max_lon", "max_lat",
        F.struct("x1", "y1", "x2", "y2", _cell(F.greatest("x1", "x2"), size).alias("reach")).alias("edge"),
        F.explode(F.sequence(_cell(F.least("y1", "y2"), size), _cell(F.greatest("y1", "y2"), size))).alias("j"),
    )
    bands = banded.groupBy("psgc_code", "part_index", "level", "j").agg(
        F.first("min_lon").alias("min_lon"), F.first("min_lat").alias("min_lat"),
        F.first("max_lon").alias("max_lon"), F.first("max_lat").alias("max_lat"),
        F.collect_list("edge").alias("edges"),
    )
    per_cell = bands.select(
        "psgc_code", "part_index", "level", "j", "min_lon", "min_lat", "max_lon", "max_lat", "edges",
        F.explode(F.sequence(_cell(F.col("min_lon"), size), _cell(F.col("max_lon"), size))).alias("i"),
    ).select(
        "level", "i", "j",
        F.struct(
            "psgc_code", "min_lon", "min_lat", "max_lon", "max_lat",
            F.transform(
                F.filter("edges", lambda e: e["reach"] >= F.col("i")),
                lambda e: F.struct(e["x1"].alias("x1"), e["y1"].alias("y1"), e["x2"].alias("x2"), e["y2"].alias("y2")),
            ).alias("edges"),
        ).alias("part"),
    ).where(F.size("part.edges") > 0)
    return per_cell.groupBy("level", "i", "j").agg(F.collect_list("part").alias("parts"))


# A point (px, py) against one edge e. d is the cross product of (e2 - e1) and (p - e1).
_CROSS = "((e.x2 - e.x1) * (py - e.y1) - (px - e.x1) * (e.y2 - e.y1))"
_ON_EDGE = (
    f"({_CROSS} = 0 AND px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) "
    "AND py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))"
)
_CROSSES = (
    f"((e.y1 > py) != (e.y2 > py) AND ((e.y2 > e.y1 AND {_CROSS} > 0) OR (e.y2 < e.y1 AND {_CROSS} < 0)))"
)
_MATCHED_CODES = (
    "array_distinct(transform(filter(parts, p -> "
    "px BETWEEN p.min_lon AND p.max_lon AND py BETWEEN p.min_lat AND p.max_lat AND ("
    f"exists(p.edges, e -> {_ON_EDGE}) OR "
    f"aggregate(p.edges, 0, (acc, e) -> acc + CASE WHEN {_CROSSES} THEN 1 ELSE 0 END) % 2 = 1"
    ")), p -> p.psgc_code))"
)


def assign_places_to_points(
    points: DataFrame,
    parts: DataFrame,
    grid: float = settings.DEFAULT_RULES.grid_size,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``psgc_code`` (when exactly one place contains the point) and ``place_match_count``.

    ``points`` needs ``latitude`` and ``longitude``; every other column is carried through and
    no row is dropped or added. NULL, NaN or infinite coordinates give (NULL, 0).
    """
    ensure_checkpoint_dir(points.sparkSession)
    cells = cell_index(parts, grid).checkpoint(eager=True)
    stats = cells.agg(
        F.count(F.lit(1)).alias("cells"),
        F.coalesce(F.sum(F.aggregate("parts", F.lit(0), lambda acc, p: acc + F.size(p["edges"]))), F.lit(0)).alias("edges"),
    ).first()
    if not stats or stats["cells"] == 0:
        raise NoMatchableShapes("no matchable boundary shape to assign places from")
    small = stats["edges"] * EDGE_BYTES + stats["cells"] * EDGE_BYTES <= broadcast_bytes

    lon, lat = F.col("longitude"), F.col("latitude")
    usable = lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat) \
        & (F.abs(lon) < F.lit(float("inf"))) & (F.abs(lat) < F.lit(float("inf")))
    joined, found = points, []
    for level in sorted(row["level"] for row in cells.select("level").distinct().collect()):
        size = _cell_size(F.lit(level), grid)
        keyed = joined.withColumns({
            "_cell_i": F.when(usable, _cell(lon, size)),
            "_cell_j": F.when(usable, _cell(lat, size)),
        })
        found.append(f"_parts_{level}")
        indexed = cells.where(F.col("level") == level).select(
            F.col("i").alias("_cell_i"), F.col("j").alias("_cell_j"), F.col("parts").alias(found[-1])
        )
        joined = left_join_keyed_rows(keyed, F.broadcast(indexed) if small else indexed, ["_cell_i", "_cell_j"], usable)
        joined = joined.drop("_cell_i", "_cell_j")
    parts_there = F.flatten(F.array_compact(F.array(*found))) if len(found) > 1 else F.col(found[0])
    joined = joined.withColumn("parts", parts_there).drop(*found)
    codes = F.expr(_MATCHED_CODES.replace("px", "longitude").replace("py", "latitude"))
    out = joined.withColumn("_codes", F.when(usable & F.col("parts").isNotNull(), codes))
    count = F.coalesce(F.size("_codes"), F.lit(0)).cast("int")
    return out.withColumns({
        "psgc_code": F.when(count == 1, F.get(F.col("_codes"), 0)),
        "place_match_count": count,
    }).drop("parts", "_codes")
