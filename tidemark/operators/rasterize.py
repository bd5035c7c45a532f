"""Reservoir outlines to analysis cell grids.

Each reservoir gets a square grid in a local equirectangular projection about
the middle latitude of its outline. The cell size is the analysis pixel size
(``analysis_scale`` of the outline's area), and the grid covers the outline's
box widened by the buffer distance. A cell is ``inside`` when its centre lies
inside the outline by the even-odd rule (holes and several parts included),
and ``in_buffer`` when it is inside or its centre lies within the buffer
distance of an edge.

Nothing tests every cell against every edge. Both kinds of cells are found as
spans, the first and last cell of a run within one grid row. Inside spans come
from a scanline: each edge is exploded into the rows whose centre line it
crosses, the crossings of a (reservoir, row) are sorted, and consecutive pairs
bound the spans. What lies within the buffer distance of an edge is convex, so
each edge gives one span in each row near it. Only spans are shuffled; they
explode into cells last. Work follows the outline's length and the cells found,
and a large reservoir is spread over its rows and edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.geometry import METRES_PER_DEGREE, all_rings, analysis_scale, area_m2, bounds
from tidemark.operators.quantiles import join_per_key
from tidemark.session import materialize, spread_by

BUFFER_M = 150.0


def grid_frames(reservoirs: DataFrame, buffer_m: float = BUFFER_M) -> DataFrame:
    """Per reservoir: fid, lon0, lat0 (grid origin), kx, ky (metres per degree),
    scale (cell size, m), nx, ny (grid size) and area (m2)."""
    xmin, xmax, ymin, ymax = bounds("geometry")
    framed = (reservoirs.filter(F.size(all_rings("geometry")) > 0)
              .select("fid", "geometry", xmin.alias("_xmin"), xmax.alias("_xmax"),
                      ymin.alias("_ymin"), ymax.alias("_ymax")))
    framed = framed.select("*", ((F.col("_ymin") + F.col("_ymax")) / 2).alias("_phi0"))
    framed = framed.select(
        "*", area_m2("geometry", F.col("_phi0")).alias("area"),
        (F.lit(METRES_PER_DEGREE) * F.cos(F.radians("_phi0"))).alias("kx"),
        F.lit(METRES_PER_DEGREE).alias("ky"))
    framed = framed.select("*", analysis_scale(F.col("area")).alias("scale"))
    lon0 = F.col("_xmin") - buffer_m / F.col("kx")
    lat0 = F.col("_ymin") - buffer_m / F.col("ky")
    nx = F.ceil(((F.col("_xmax") - F.col("_xmin")) * F.col("kx") + 2 * buffer_m) / F.col("scale"))
    ny = F.ceil(((F.col("_ymax") - F.col("_ymin")) * F.col("ky") + 2 * buffer_m) / F.col("scale"))
    return framed.select("fid", "geometry", lon0.alias("lon0"), lat0.alias("lat0"), "kx", "ky", "scale",
                         F.greatest(nx, F.lit(1)).cast("int").alias("nx"),
                         F.greatest(ny, F.lit(1)).cast("int").alias("ny"), "area")


def outline_edges(frames: DataFrame) -> DataFrame:
    """Every edge of every ring in cell units: fid, ua, va, ub, vb."""
    rings = frames.select("fid", "lon0", "lat0", "kx", "ky", "scale",
                          F.explode(all_rings("geometry")).alias("ring"))

    def cell_u(p) -> Column:
        return (p["lon"] - F.col("lon0")) * F.col("kx") / F.col("scale")

    def cell_v(p) -> Column:
        return (p["lat"] - F.col("lat0")) * F.col("ky") / F.col("scale")

    n = F.size("ring")
    ring = F.col("ring")
    edges = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
        cell_u(ring[i]).alias("ua"), cell_v(ring[i]).alias("va"),
        cell_u(ring[F.pmod(i + 1, n)]).alias("ub"), cell_v(ring[F.pmod(i + 1, n)]).alias("vb")))
    return rings.filter(n >= 2).select("fid", F.inline(edges))


def _int_range(lo: Column, hi: Column) -> Column:
    """Integers lo..hi ascending, empty when lo > hi."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


def inside_spans(edges: DataFrame, frames: DataFrame) -> DataFrame:
    """(fid, y, first, last): cells whose centre is inside the outline (even-odd)."""
    lo, hi = F.least("va", "vb"), F.greatest("va", "vb")
    # Rows whose centre line v = y + 0.5 satisfies lo <= v < hi.
    rows = edges.select("*", F.explode(_int_range(F.ceil(lo - 0.5).cast("int"),
                                                  (F.ceil(hi - 0.5) - 1).cast("int"))).alias("y"))
    v = F.col("y") + 0.5
    cross = rows.select("fid", "y", ((F.col("ub") - F.col("ua")) * (v - F.col("va"))
                                     / (F.col("vb") - F.col("va")) + F.col("ua")).alias("u"))
    w = Window.partitionBy("fid", "y").orderBy("u")
    spans = (cross.select("*", F.row_number().over(w).alias("_k"), F.lead("u").over(w).alias("_u2"))
             .filter((F.col("_k") % 2 == 1) & F.col("_u2").isNotNull()))
    spans = join_per_key(spans, frames.select("fid", "nx"), ["fid"])
    return spans.select("fid", "y", F.greatest(F.ceil(F.col("u") - 0.5), F.lit(0)).cast("int").alias("first"),
                        F.least(F.ceil(F.col("_u2") - 0.5) - 1, F.col("nx") - 1).cast("int").alias("last"))


def buffer_spans(edges: DataFrame, frames: DataFrame, buffer_m: float = BUFFER_M) -> DataFrame:
    """(fid, y, first, last): cells whose centre is within ``buffer_m`` of an edge; spans may overlap."""
    ua, va, ub, vb, d, du, dv, v = (F.col(c) for c in ("ua", "va", "ub", "vb", "_d", "_du", "_dv", "_v"))
    e = join_per_key(edges, frames.select("fid", "scale", "nx", "ny"), ["fid"]).select(
        "*", (F.lit(buffer_m) / F.col("scale")).alias("_d"), (ub - ua).alias("_du"), (vb - va).alias("_dv"))
    part = d / F.nullif(F.sqrt(du * du + dv * dv), F.lit(0.0))
    near = e.select("*", (part * dv).alias("_su"), (part * du).alias("_sv"), F.explode(_int_range(
        F.greatest(F.ceil(F.least(va, vb) - d - 0.5), F.lit(0)).cast("int"),
        F.least(F.floor(F.greatest(va, vb) + d - 0.5), F.col("ny") - 1).cast("int"))).alias("y"))
    near = near.withColumn("_v", F.col("y") + 0.5)
    # Where the row's centre line meets the circles around both ends, and the lines beside the edge.
    near = near.withColumns({
        "_a": F.when(F.abs(v - va) <= d, F.sqrt(d * d - (v - va) * (v - va))),
        "_b": F.when(F.abs(v - vb) <= d, F.sqrt(d * d - (v - vb) * (v - vb))),
        "_t": (v - va - F.col("_sv")) / F.nullif(dv, F.lit(0.0)), "_s": (v - va + F.col("_sv")) / F.nullif(dv, F.lit(0.0))})
    near = near.withColumns({"_t": F.when(F.col("_t").between(0, 1), ua + F.col("_t") * du - F.col("_su")),
                             "_s": F.when(F.col("_s").between(0, 1), ua + F.col("_s") * du + F.col("_su"))})
    # A row that only rounding lets in meets nothing and gets an empty span.
    low = F.least(ua - F.col("_a"), ub - F.col("_b"), "_t", "_s", F.col("nx").cast("double"))
    high = F.greatest(ua + F.col("_a"), ub + F.col("_b"), "_t", "_s", F.lit(-1.0))
    return near.select("fid", "y", F.greatest(F.ceil(low - 0.5), F.lit(0)).cast("int").alias("first"),
                       F.least(F.floor(high - 0.5), F.col("nx") - 1).cast("int").alias("last"))


def row_spans(inside: DataFrame, near: DataFrame) -> DataFrame:
    """(fid, y, inside, near): the spans of each grid row, those of ``near`` cut so that none overlap."""
    spans = inside.withColumn("_in", F.lit(True)).unionByName(near.withColumn("_in", F.lit(False)))
    spans = spread_by(spans, "fid", "y")  # few bytes, but many cells
    earlier = Window.partitionBy("fid", "y").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.max(F.when(~F.col("_in"), F.col("last"))).over(earlier)
    cut = spans.select("fid", "y", "_in", "last", F.when(F.col("_in"), F.col("first")).otherwise(
        F.greatest("first", covered + 1)).alias("first")).filter(F.col("first") <= F.col("last"))
    span = F.struct("first", "last")
    return cut.groupBy("fid", "y").agg(F.collect_list(F.when(F.col("_in"), span)).alias("inside"),
                                       F.collect_list(F.when(~F.col("_in"), span)).alias("near"))


def _cells(spans: str) -> Column:
    return F.flatten(F.transform(spans, lambda span: F.sequence(span["first"], span["last"])))


def rasterize(reservoirs: DataFrame, buffer_m: float = BUFFER_M) -> DataFrame:
    """Cells of each reservoir's grid inside its outline or its buffer:
    fid, x, y, inside, in_buffer, pixel_area (m2), lon, lat (cell centre)."""
    framed = grid_frames(reservoirs, buffer_m)
    edges = outline_edges(framed)
    # One small row per reservoir, used by three joins: computed once.
    frames = materialize(framed.drop("geometry"))
    rows = row_spans(inside_spans(edges, frames), buffer_spans(edges, frames, buffer_m))
    rows = join_per_key(rows, frames.select("fid", "lon0", "lat0", "kx", "ky", "scale"), ["fid"])
    rows = rows.withColumns({"inside": _cells("inside"), "near": _cells("near")})
    cells = rows.select("fid", "y", "lon0", "lat0", "kx", "ky", "scale", F.inline(F.array(
        F.struct(F.lit(True).alias("inside"), F.col("inside").alias("xs")),
        F.struct(F.lit(False).alias("inside"), F.array_except("near", "inside").alias("xs")))))
    cells = cells.withColumn("x", F.explode("xs"))
    return cells.select(
        "fid", "x", "y", "inside", F.lit(True).alias("in_buffer"),
        (F.col("scale") * F.col("scale")).alias("pixel_area"),
        (F.col("lon0") + (F.col("x") + 0.5) * F.col("scale") / F.col("kx")).alias("lon"),
        (F.col("lat0") + (F.col("y") + 0.5) * F.col("scale") / F.col("ky")).alias("lat"))
