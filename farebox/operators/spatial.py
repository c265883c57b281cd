"""Planar polygon overlay as Spark jobs: zone area inside the congestion boundary.

The method is a vertical-slab decomposition. Every ring becomes straight edges
carrying a winding weight (+1 for a shell, -1 for a hole, whatever direction the
ring was stored in). For each group of edges -- one taxi zone together with the
boundary edges over its x-range -- the x axis is cut at every vertex and at
every point where two edges cross. Inside a slab no edges cross, so sorting the
edges by their height at the slab's middle and taking running sums of the
weights gives, for every gap between neighbouring edges, how many zone parts and
how many boundary features cover it. A gap counts toward the zone's area when
the zone winding is positive, and toward the overlap when the boundary winding
is positive as well; testing the summed boundary winding for a positive value is
exactly the union (dissolve) of overlapping features. Lengths vary linearly
across a slab, so width times the gap at the middle is the exact area.

Everything is joins, explodes, windows and aggregates:

* pairing zones with boundary edges is an equi-join on coarse x strips,
* crossing detection is a self-join of edges on fine x strips inside each
  group (only edges that share a strip are paired, never all pairs of a group),
* slabs come from a ``dense_rank`` of cut positions and ``lead``,
* windings are running ``sum`` windows per (group, slab).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.projection import LambertConic
from farebox.session import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write a small intermediate table to the shared checkpoint folder and cut its lineage.

    Geometry intermediates are reused by several branches of the overlay plan;
    checkpointing them once keeps every branch from recomputing the parsing,
    projection and edge explosion, and survives the loss of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

#: Edges that one sweep over the dissolved boundary takes, on average.
EDGES_PER_STRIP = 4096
EDGE_KEY_COLUMNS = ("gkey", "eid", "lx", "ly", "rx", "ry", "c1", "c2")


# ---------------------------------------------------------------------------
# Rings, vertices and edges


def ring_rows(polygons: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ring: ``keys``, ``part`` (0-based polygon), ``ring`` (0 = shell), ``points``."""
    return (
        polygons.select(*keys, F.posexplode("polygons").alias("part", "rings"))
        .select(*keys, "part", F.posexplode("rings").alias("ring", "points"))
    )


def project_points(points: Column, projection: LambertConic | None) -> Column:
    """Project an array of [longitude, latitude] points; ``None`` keeps them as they are."""
    if projection is None:
        return points
    return F.transform(points, lambda p: F.array(*projection.project(p[0], p[1])))


def vertex_rows(rings: DataFrame, keys: list[str]) -> DataFrame:
    """One row per stored vertex (closing vertex included): ``vertex``, ``x``, ``y``."""
    return rings.select(*keys, "part", "ring", F.posexplode("points").alias("vertex", "pt")).select(
        *keys, "part", "ring", "vertex", F.col("pt")[0].alias("x"), F.col("pt")[1].alias("y")
    )


def _closed(points: Column) -> Column:
    first, last = F.element_at(points, 1), F.element_at(points, -1)
    return F.when(first == last, points).otherwise(F.concat(points, F.array(first)))


EDGE_STRUCT = "array<struct<x1:double,y1:double,x2:double,y2:double>>"


def _ring_edges(pts: Column) -> Column:
    """Edges of a closed ring as structs (x1, y1, x2, y2); empty for degenerate rings."""
    n = F.size(pts)
    edges = F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.named_struct(
            F.lit("x1"), F.get(F.get(pts, i), 0),
            F.lit("y1"), F.get(F.get(pts, i), 1),
            F.lit("x2"), F.get(F.get(pts, i + 1), 0),
            F.lit("y2"), F.get(F.get(pts, i + 1), 1),
        ),
    )
    return F.when(n >= 4, edges).otherwise(F.array().cast(EDGE_STRUCT))


def _signed_area(pts: Column) -> Column:
    """Shoelace area of a closed ring, positive when counter-clockwise, taken about its first vertex."""
    n = F.size(pts)
    x0 = F.get(F.get(pts, 0), 0)
    y0 = F.get(F.get(pts, 0), 1)

    def term(acc: Column, i: Column) -> Column:
        xa, ya = F.get(F.get(pts, i), 0) - x0, F.get(F.get(pts, i), 1) - y0
        xb, yb = F.get(F.get(pts, i + 1), 0) - x0, F.get(F.get(pts, i + 1), 1) - y0
        return acc + xa * yb - xb * ya

    twice = F.aggregate(F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))), F.lit(0.0), term)
    return F.when(n >= 4, twice / 2).otherwise(F.lit(0.0))


def ring_areas(rings: DataFrame, keys: list[str]) -> DataFrame:
    """Per ring: ``signed_area`` and the ring's contribution to its polygon's area (holes negative)."""
    return (
        rings.withColumn("pts", _closed(F.col("points")))
        .withColumn("signed_area", _signed_area(F.col("pts")))
        .withColumn(
            "area_contribution",
            F.when(F.col("ring") == 0, F.abs("signed_area")).otherwise(-F.abs("signed_area")),
        )
        .select(*keys, "part", "ring", "signed_area", "area_contribution")
    )


def edge_rows(rings: DataFrame, keys: list[str], tag: str) -> DataFrame:
    """Non-vertical edges, left end first, with a winding weight ``c``.

    ``c`` is +1 where crossing the edge upward enters the polygon and -1 where
    it leaves it: shells count +1 inside and holes -1, whatever the stored ring
    direction. ``eid`` identifies the edge uniquely within the input.
    """
    with_pts = rings.withColumn("pts", _closed(F.col("points")))
    orient = F.signum(_signed_area(F.col("pts"))) * F.when(F.col("ring") == 0, 1.0).otherwise(-1.0)
    exploded = with_pts.select(
        *keys, "part", "ring", orient.alias("orient"), F.posexplode(_ring_edges(F.col("pts"))).alias("idx", "e")
    ).select(*keys, "part", "ring", "orient", "idx", "e.*")
    forward = F.col("x2") > F.col("x1")
    eid = F.concat_ws(":", F.lit(tag), *[F.col(k).cast("string") for k in keys], "part", "ring", "idx")
    return exploded.filter(F.col("x1") != F.col("x2")).select(
        *keys,
        eid.alias("eid"),
        F.when(forward, F.col("x1")).otherwise(F.col("x2")).alias("lx"),
        F.when(forward, F.col("y1")).otherwise(F.col("y2")).alias("ly"),
        F.when(forward, F.col("x2")).otherwise(F.col("x1")).alias("rx"),
        F.when(forward, F.col("y2")).otherwise(F.col("y1")).alias("ry"),
        (F.col("orient") * F.when(forward, 1.0).otherwise(-1.0)).alias("c"),
    )


# ---------------------------------------------------------------------------
# Slab decomposition


def _y_at(x: Column, lx: Column, ly: Column, rx: Column, ry: Column) -> Column:
    """Height of the edge at ``x``, exact at the stored end points."""
    return (
        F.when(x == lx, ly)
        .when(x == rx, ry)
        .otherwise(ly + (ry - ly) * (x - lx) / (rx - lx))
    )


def _crossings(edges: DataFrame, max_strips: int) -> DataFrame:
    """x of every proper crossing between two edges of the same group.

    Each group's x-range is cut into strips, about one per two edges; an edge
    joins the strips it spans, edges meet only inside shared strips, and a
    crossing is kept by the one strip that contains it.
    """
    stats = edges.groupBy("gkey").agg(
        F.min("lx").alias("gx0"),
        F.max("rx").alias("gx1"),
        F.count(F.lit(1)).alias("n"),
    ).withColumn("strips", F.greatest(F.lit(1), F.least(F.lit(max_strips), F.ceil(F.col("n") / 2))).cast("int"))
    width = (F.col("gx1") - F.col("gx0")) / F.col("strips")

    def strip_of(x: Column) -> Column:
        raw = F.coalesce(F.floor(F.try_divide(x - F.col("gx0"), width)), F.lit(0)).cast("int")
        return F.least(F.greatest(raw, F.lit(0)), F.col("strips") - 1)

    placed = (
        edges.join(stats, "gkey")
        .withColumn("s0", strip_of(F.col("lx")))
        .withColumn("s1", strip_of(F.col("rx")))
        .select("gkey", "eid", "lx", "ly", "rx", "ry", "gx0", "gx1", "strips",
                F.explode(F.sequence("s0", "s1")).alias("strip"))
    )
    a = placed.alias("a")
    b = placed.select("gkey", "strip", "eid", "lx", "ly", "rx", "ry").alias("b")
    pairs = a.join(b, (F.col("a.gkey") == F.col("b.gkey")) & (F.col("a.strip") == F.col("b.strip"))
                   & (F.col("a.eid") < F.col("b.eid")))
    d1x = F.col("a.rx") - F.col("a.lx")
    d1y = F.col("a.ry") - F.col("a.ly")
    d2x = F.col("b.rx") - F.col("b.lx")
    d2y = F.col("b.ry") - F.col("b.ly")
    ex = F.col("b.lx") - F.col("a.lx")
    ey = F.col("b.ly") - F.col("a.ly")
    denom = d1x * d2y - d1y * d2x
    t = F.try_divide(ex * d2y - ey * d2x, denom)
    u = F.try_divide(ex * d1y - ey * d1x, denom)
    px = F.col("a.lx") + t * d1x
    found = pairs.filter(denom != 0).select(
        F.col("a.gkey").alias("gkey"), F.col("a.strip").alias("strip"), "a.gx0", "a.gx1", "a.strips",
        t.alias("t"), u.alias("u"), px.alias("x"),
    ).filter((F.col("t") > 0) & (F.col("t") < 1) & (F.col("u") > 0) & (F.col("u") < 1))
    return found.filter(F.col("strip") == strip_of(F.col("x"))).select("gkey", "x")


def layered_areas(edges: DataFrame, max_strips: int = 65536) -> DataFrame:
    """Per group: ``area1`` (winding c1 > 0) and ``area12`` (c1 > 0 and c2 > 0).

    ``edges`` has ``gkey, eid, lx, ly, rx, ry, c1, c2`` with ``lx < rx``.
    """
    edges = materialize(edges.select(*EDGE_KEY_COLUMNS))
    cuts = (
        edges.select("gkey", F.col("lx").alias("x"))
        .unionByName(edges.select("gkey", F.col("rx").alias("x")))
        .unionByName(_crossings(edges, max_strips))
        .distinct()
    )
    by_x = Window.partitionBy("gkey").orderBy("x")
    ranked = materialize(cuts.withColumns({"idx": F.dense_rank().over(by_x), "xb": F.lead("x").over(by_x)}))
    slabs = ranked.filter(F.col("xb").isNotNull()).select("gkey", "idx", F.col("x").alias("xa"), "xb")
    left = ranked.select("gkey", F.col("x").alias("lx"), F.col("idx").alias("i0"))
    right = ranked.select("gkey", F.col("x").alias("rx"), F.col("idx").alias("i1"))
    spans = (
        edges.join(left, ["gkey", "lx"]).join(right, ["gkey", "rx"])
        .select("gkey", "eid", "lx", "ly", "rx", "ry", "c1", "c2",
                F.explode(F.sequence("i0", F.col("i1") - 1)).alias("idx"))
        .join(slabs, ["gkey", "idx"])
    )
    mid = (F.col("xa") + F.col("xb")) / 2
    pieces = spans.select(
        "gkey", "idx", (F.col("xb") - F.col("xa")).alias("width"),
        _y_at(mid, F.col("lx"), F.col("ly"), F.col("rx"), F.col("ry")).alias("ym"),
        "c1", "c2", "eid",
    )
    in_slab = Window.partitionBy("gkey", "idx").orderBy("ym", "eid")
    running = in_slab.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gaps = pieces.select(
        "gkey", "width",
        (F.lead("ym").over(in_slab) - F.col("ym")).alias("gap"),
        F.sum("c1").over(running).alias("w1"),
        F.sum("c2").over(running).alias("w2"),
    ).filter(F.col("gap").isNotNull())
    inside1 = F.col("w1") > 0.5
    inside2 = F.col("w2") > 0.5
    piece = F.col("width") * F.col("gap")
    return gaps.groupBy("gkey").agg(
        F.coalesce(F.sum(F.when(inside1, piece)), F.lit(0.0)).alias("area1"),
        F.coalesce(F.sum(F.when(inside1 & inside2, piece)), F.lit(0.0)).alias("area12"),
    )


# ---------------------------------------------------------------------------
# Zone and boundary overlay


def boundary_rings(boundary: DataFrame, projection: LambertConic | None) -> DataFrame:
    """Boundary rings (``feature_id, part, ring, points``) projected into the zones' plane."""
    rings = ring_rows(boundary.select(F.col("shape_id").alias("feature_id"), "polygons"), ["feature_id"])
    return rings.withColumn("points", project_points(F.col("points"), projection))


def reproject_vertices(boundary: DataFrame, projection: LambertConic | None) -> DataFrame:
    """One row per boundary vertex in planar feet: ``feature_id, part, ring, vertex, x, y``."""
    return vertex_rows(boundary_rings(boundary, projection), ["feature_id"]).select(
        F.col("feature_id").cast("long"), F.col("part").cast("int"), F.col("ring").cast("int"),
        F.col("vertex").cast("int"), "x", "y",
    )


def in_strips(edges: DataFrame, edges_per_strip: int = EDGES_PER_STRIP) -> DataFrame:
    """Cut ``edges`` at evenly spaced x, with the strip as ``gkey``, so that no task sweeps all of them.

    The sweep runs along y within one range of x at a time, so the areas of the
    strips add up to that of the whole.
    """
    n, low, high = edges.agg(F.count("*"), F.min("lx"), F.max("rx")).first()
    strips = -(-n // edges_per_strip)
    width = (high - low) / strips if strips else 0.0
    if width <= 0:
        return edges.withColumn("gkey", F.lit(0).cast("long"))
    # Neighbours compute the cut between them alike, from its number.
    cut = lambda number: F.lit(low) + number * F.lit(width)
    nearby = F.sequence(F.floor((F.col("lx") - low) / width) - 1, F.floor((F.col("rx") - low) / width) + 1)
    cut_up = edges.withColumn("gkey", F.explode(nearby)).withColumns({
        "x0": F.greatest("lx", cut(F.col("gkey"))), "x1": F.least("rx", cut(F.col("gkey") + 1)),
    }).filter("x0 < x1")
    y = lambda x: _y_at(F.col(x), F.col("lx"), F.col("ly"), F.col("rx"), F.col("ry"))
    return cut_up.withColumns({"y0": y("x0"), "y1": y("x1")}).select(
        "gkey", "eid", F.col("x0").alias("lx"), F.col("y0").alias("ly"), F.col("x1").alias("rx"), F.col("y1").alias("ry"), "c1", "c2",
    )


def dissolve_boundary(boundary: DataFrame, projection: LambertConic | None, edges_per_strip: int = EDGES_PER_STRIP) -> DataFrame:
    """One row: feature count, the sum of each feature's own area and the area of their union."""
    rings = boundary_rings(boundary, projection)
    own = ring_areas(rings, ["feature_id"]).agg(
        F.count_distinct("feature_id").alias("features"),
        F.coalesce(F.sum("area_contribution"), F.lit(0.0)).alias("feature_area_sum"),
    )
    edges = edge_rows(rings, ["feature_id"], "b").select(
        "eid", "lx", "ly", "rx", "ry", F.col("c").alias("c1"), F.col("c").alias("c2"),
    )
    union = layered_areas(in_strips(edges, edges_per_strip)).agg(F.sum("area1").alias("boundary_area"))
    counted = own.withColumn("gkey", F.lit(0))
    return counted.join(union.withColumn("gkey", F.lit(0)), "gkey", "left").select(
        F.col("features").cast("long"),
        "feature_area_sum",
        F.coalesce("boundary_area", F.lit(0.0)).alias("boundary_area"),
    )


def _relevant_boundary_edges(zone_edges: DataFrame, boundary_edges: DataFrame, strip_width: float) -> DataFrame:
    """Boundary edges whose x-range overlaps a zone's, clipped to that range, one row per (zone, edge).

    The pairing is an equi-join on coarse x strips, so zones never meet
    boundary edges far away from them.
    """
    zones = zone_edges.groupBy("gkey").agg(F.min("lx").alias("zx0"), F.max("rx").alias("zx1"))
    s = F.lit(float(strip_width))
    zone_strips = zones.select("gkey", "zx0", "zx1", F.explode(
        F.sequence(F.floor(F.col("zx0") / s), F.floor(F.col("zx1") / s))).alias("strip"))
    edge_strips = boundary_edges.select("eid", "lx", "ly", "rx", "ry", "c", F.explode(
        F.sequence(F.floor(F.col("lx") / s), F.floor(F.col("rx") / s))).alias("strip"))
    # a (zone, edge) pair meets in every strip both span; keep it only in the
    # strip where their shared x-range starts, so no de-duplication shuffle is needed
    first_shared = F.floor(F.greatest(F.col("zx0"), F.col("lx")) / s)
    pairs = (
        zone_strips.join(edge_strips, "strip")
        .filter((F.col("lx") < F.col("zx1")) & (F.col("rx") > F.col("zx0")))
        .filter(F.col("strip") == first_shared)
    )
    clx = F.greatest(F.col("lx"), F.col("zx0"))
    crx = F.least(F.col("rx"), F.col("zx1"))
    return pairs.select(
        "gkey", "eid",
        clx.alias("nlx"), _y_at(clx, F.col("lx"), F.col("ly"), F.col("rx"), F.col("ry")).alias("nly"),
        crx.alias("nrx"), _y_at(crx, F.col("lx"), F.col("ly"), F.col("rx"), F.col("ry")).alias("nry"),
        "c",
    ).select(
        "gkey", "eid", F.col("nlx").alias("lx"), F.col("nly").alias("ly"),
        F.col("nrx").alias("rx"), F.col("nry").alias("ry"),
        F.lit(0.0).alias("c1"), F.col("c").alias("c2"),
    )


def zone_overlap_fraction(zones: DataFrame, boundary: DataFrame, projection: LambertConic | None) -> DataFrame:
    """Per distinct zone id: ``zone_area``, ``overlap_area`` and ``crz_overlap_fraction``.

    ``zones`` has ``LocationID`` and ``polygons`` (planar); every row with the
    same id is one region. ``boundary`` has ``shape_id`` and ``polygons`` in
    longitude and latitude, projected with ``projection`` (``None`` when it is
    already planar).
    """
    zone_rings = ring_rows(zones.select("LocationID", "shape_id", "polygons"), ["LocationID", "shape_id"])
    zone_edges = edge_rows(zone_rings, ["LocationID", "shape_id"], "z").select(
        F.col("LocationID").alias("gkey"), "eid", "lx", "ly", "rx", "ry",
        F.col("c").alias("c1"), F.lit(0.0).alias("c2"),
    )
    boundary_edges = edge_rows(boundary_rings(boundary, projection), ["feature_id"], "b")
    width = zone_edges.groupBy("gkey").agg((F.max("rx") - F.min("lx")).alias("w")).agg(F.avg("w")).first()[0]
    strip_width = float(width) if width and width > 0 else 1.0
    relevant = _relevant_boundary_edges(zone_edges, boundary_edges, strip_width)
    areas = layered_areas(zone_edges.unionByName(relevant))
    ids = zones.select(F.col("LocationID").cast("long").alias("gkey")).distinct()
    fraction = F.try_divide(F.col("overlap_area"), F.col("zone_area"))
    return (
        ids.join(areas, "gkey", "left")
        .select(
            F.col("gkey").alias("PULocationID"),
            F.coalesce("area1", F.lit(0.0)).alias("zone_area"),
            F.coalesce("area12", F.lit(0.0)).alias("overlap_area"),
        )
        .withColumn("crz_overlap_fraction",
                    F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(fraction, F.lit(0.0)))))
    )


def crz_zone_flags(fractions: DataFrame, threshold: float = 0.5, decimals: int = 9) -> DataFrame:
    """``is_crz_zone`` when the fraction, rounded to ``decimals`` places, is above ``threshold``."""
    return fractions.select(
        "PULocationID",
        "crz_overlap_fraction",
        (F.round("crz_overlap_fraction", decimals) > F.lit(threshold)).alias("is_crz_zone"),
    )


def boundary_zones(fractions: DataFrame, threshold: float = 0.5, decimals: int = 9) -> DataFrame:
    """Zones overlapping the boundary partly: ``0 < rounded fraction <= threshold``."""
    rounded = F.round("crz_overlap_fraction", decimals)
    return fractions.filter((rounded > 0) & (rounded <= F.lit(threshold))).select(
        "PULocationID", "crz_overlap_fraction"
    )
