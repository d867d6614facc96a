"""Spatial enrichment of stops: nearest postcode, nearby shops, density.

Distance predicates are turned into equi-joins on grid cells
(``transitlab.functions.geo``): each candidate point is keyed by the one cell
holding it, and each probe point is exploded to the few cells its search
circle can touch. The shuffle is then an ordinary hash join on the cell key,
followed by an exact distance filter. A dense town centre makes one cell
heavy; adaptive execution splits such skewed join partitions, and the
aggregations after the join (count, arg-min) combine partially before their
shuffle. No cross join and no all-pairs comparison is ever formed.

These joins ask for a merge join. The planner estimates a table by the size of its
compressed file and doesn't see how many cells a row becomes, so it would send
millions of rows through the driver to every executor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlab.functions.geo import (cell_size_deg, haversine_m, point_cell,
                                      radius_probe_cells, with_british_grid)

NEAREST_POSTCODE_RADIUS_M = 2000.0
SHOP_RADIUS_M = 500.0

#: Widths of the rings searched for the nearest postcode: each a quarter of the last.
RINGS, RING_STEP = 5, 4
#: Cells along a search radius when points are counted.
CELLS_PER_RADIUS = 4


def stop_points(stops: DataFrame) -> DataFrame:
    """One row per stop id. Rows of one id that disagree resolve to the
    smallest (coordinates missing, stop_lat, stop_lon, stop_name), so a
    located row is preferred and the pick is deterministic."""
    order = F.struct((F.col("stop_lat").isNull() | F.col("stop_lon").isNull()).alias("m"),
                     "stop_lat", "stop_lon", "stop_name")
    return (stops.where(F.col("stop_id").isNotNull())
            .groupBy("stop_id")
            .agg(F.min(order).alias("p"))
            .select("stop_id", F.col("p.stop_lat").alias("stop_lat"),
                    F.col("p.stop_lon").alias("stop_lon"),
                    F.col("p.stop_name").alias("stop_name")))


def _probe(points: DataFrame, key: list[str], lat: str, lon: str,
           radius_m: float) -> DataFrame:
    located = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    return located.select(
        *key, F.col(lat).alias("_plat"), F.col(lon).alias("_plon"),
        F.explode(radius_probe_cells(F.col(lat), F.col(lon), radius_m)).alias("_cell"))


def _candidates(cands: DataFrame, lat: str, lon: str, keep: list[str],
                radius_m: float) -> DataFrame:
    located = cands.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    return located.select(*keep, F.col(lat).alias("_clat"), F.col(lon).alias("_clon"),
                          point_cell(F.col(lat), F.col(lon), radius_m).alias("_cell"))


def pairs_within(points: DataFrame, key: list[str], lat: str, lon: str,
                 cands: DataFrame, cand_lat: str, cand_lon: str, keep: list[str],
                 radius_m: float) -> DataFrame:
    """All (point, candidate) pairs with haversine distance <= radius_m,
    with the distance in metres as ``distance_m``."""
    probe = _probe(points, key, lat, lon, radius_m)
    cand = _candidates(cands, cand_lat, cand_lon, keep, radius_m)
    joined = probe.hint("merge").join(cand, "_cell")
    dist = haversine_m("_plat", "_plon", "_clat", "_clon")
    return (joined.select(*key, *keep, dist.alias("distance_m"))
            .where(F.col("distance_m") <= radius_m))


def nearest_postcode(stops: DataFrame, postcode_points: DataFrame,
                     radius_m: float = NEAREST_POSTCODE_RADIUS_M) -> DataFrame:
    """Nearest postcode point within ``radius_m`` of every stop, else NULL.

    Ties in distance go to the smaller postcode text. Every stop id is kept.
    """
    pts = stop_points(stops)
    best = nearest_point(pts, ["stop_id"], "stop_lat", "stop_lon", postcode_points, radius_m)
    return pts.select("stop_id").join(best, "stop_id", "left")


def _rings(radius_m: float) -> list[float]:
    return [radius_m / RING_STEP ** i for i in range(RINGS)]


def _ring_cells(lat: str, lon: str, radius_m: float) -> Column:
    """A point's cell in the grid of every ring."""
    return F.explode(F.array(*(
        F.struct(F.lit(i).alias("ring"), point_cell(lat, lon, r).alias("cell"))
        for i, r in enumerate(_rings(radius_m))))).alias("_at")


def ring_pairs(points: DataFrame, key: list[str], lat: str, lon: str,
               postcode_points: DataFrame, radius_m: float) -> DataFrame:
    """Pairs of a point and a postcode among which its nearest one is, if that is
    within ``radius_m``: (key, distance_m, postcode).

    Grids of several sizes tell how far a point has to look. One postcode stands for
    each occupied cell, and the one in the point's own cell of the finest grid that
    has any bounds the distance to the nearest. Only the ring of that width is then
    searched. So a point meets about as many postcodes in a town as in the country.
    """
    located = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        *key, F.col(lat).alias("_plat"), F.col(lon).alias("_plon"))
    codes = postcode_points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "postcode", F.col("lat").alias("_clat"), F.col("lon").alias("_clon"), _ring_cells("lat", "lon", radius_m))
    distance = haversine_m("_plat", "_plon", "_clat", "_clon")
    examples = codes.groupBy("_at").agg(F.min(F.struct("_clat", "_clon")).alias("_one")).select("_at", "_one.*")
    bounds = (located.select(*key, "_plat", "_plon", _ring_cells("_plat", "_plon", radius_m))
              .join(examples.hint("merge"), "_at", "left").groupBy(*key, "_plat", "_plon").agg(F.min(distance).alias("_bound")))
    # the first test that fails ends the search for the narrowest ring
    ring, cells = F.lit(0), radius_probe_cells("_plat", "_plon", radius_m)
    for i, r in enumerate(_rings(radius_m)[1:], 1):
        near = F.col("_bound") * 1.000001 <= r
        ring = F.when(near, i).otherwise(ring)
        cells = F.when(near, radius_probe_cells("_plat", "_plon", r)).otherwise(cells)
    probes = bounds.select(*key, "_plat", "_plon", ring.alias("_ring"), F.explode(cells).alias("_cell")).select(
        *key, "_plat", "_plon", F.struct(F.col("_ring").alias("ring"), F.col("_cell").alias("cell")).alias("_at"))
    return probes.hint("merge").join(codes, "_at").select(*key, distance.alias("distance_m"), "postcode")


def nearest_point(points: DataFrame, key: list[str], lat: str, lon: str,
                  postcode_points: DataFrame, radius_m: float) -> DataFrame:
    """Arg-min of distance per point key over postcode points in range."""
    pairs = ring_pairs(points, key, lat, lon, postcode_points, radius_m).where(
        F.col("distance_m") <= radius_m)
    best = pairs.groupBy(*key).agg(F.min(F.struct("distance_m", "postcode")).alias("b"))
    return best.select(*key, F.col("b.postcode").alias("postcode"),
                       F.col("b.distance_m").alias("distance_m"))


def _small_cell(lat: Column, lon: Column, radius_m: float) -> tuple[Column, Column, float, float, int]:
    """Row and column of a fine grid, its steps in degrees and its columns."""
    lat_step = cell_size_deg(radius_m) / CELLS_PER_RADIUS
    columns = int(360 / (2 * lat_step))
    lon_step = 360 / columns
    return F.floor(lat / lat_step), F.floor((lon + 180) / lon_step), lat_step, lon_step, columns


def _circle_cells(points: DataFrame, key: list[str], radius_m: float) -> DataFrame:
    """Fine cells that the circles around ``points`` (_plat, _plon) touch, and
    whether each lies wholly ``inside``.

    The farthest place of a cell is a corner and the nearest one has the point's own
    latitude or longitude, both to within centimetres away from the poles. Cells
    that close to the circle count as touched, not as inside.
    """
    lat, lon = F.col("_plat"), F.col("_plon")
    row, column, lat_step, lon_step, columns = _small_cell(lat, lon, radius_m)
    reach = F.ceil(F.lit(cell_size_deg(radius_m) / lon_step) / F.cos(F.radians(lat))) + 1
    south, west = F.col("row") * lat_step, F.col("_column") * lon_step - 180
    north, east = south + lat_step, west + lon_step
    far = F.when(lon - west > east - lon, west).otherwise(east)
    most = F.greatest(haversine_m(lat, lon, south, far), haversine_m(lat, lon, north, far))
    least = haversine_m(lat, lon, F.greatest(south, F.least(north, lat)), F.greatest(west, F.least(east, lon)))
    return (points.select(*key, "_plat", "_plon", column.alias("_own"), reach.alias("_reach"), F.explode(F.sequence(
                row - CELLS_PER_RADIUS - 1, row + CELLS_PER_RADIUS + 1)).alias("row"))
            .select(*key, "_plat", "_plon", "row", F.explode(F.sequence(
                F.col("_own") - F.col("_reach"), F.col("_own") + F.col("_reach"))).alias("_column"))
            .where(least <= radius_m + 1)
            .select(*key, "_plat", "_plon", "row", F.pmod("_column", F.lit(columns)).alias("column"),
                    (most < radius_m - 1).alias("inside")))


def count_shops_near(points: DataFrame, key: list[str], lat: str, lon: str,
                     pois: DataFrame, radius_m: float = SHOP_RADIUS_M) -> DataFrame:
    """Per point key, the number of features with a shop tag within range; keys
    without any are left out.

    Cells inside the circle add their totals, so that distances are measured to the
    shops of the cells on its edge only. Near the poles, where cells are too narrow,
    distances to all shops nearby are measured.
    """
    shops = pois.where(F.col("shop").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "poi_id", "lat", "lon")
    row, column, _, _, columns = _small_cell(F.col("lat"), F.col("lon"), radius_m)
    placed = shops.select(F.col("lat").alias("_clat"), F.col("lon").alias("_clon"), row.alias("row"),
                          F.pmod(column, F.lit(columns)).alias("column"))
    totals = placed.groupBy("row", "column").agg(F.count("*").alias("n"))
    polar = F.abs(F.col(lat)) > 80
    probes = _circle_cells(points.where(~polar & F.col(lon).isNotNull()).select(
        *key, F.col(lat).alias("_plat"), F.col(lon).alias("_plon")), key, radius_m)
    inside = probes.where("inside").hint("merge").join(totals, ["row", "column"]).select(*key, "n")
    edge = (probes.where("NOT inside").hint("merge").join(placed, ["row", "column"])
            .where(haversine_m("_plat", "_plon", "_clat", "_clon") <= radius_m))
    far = pairs_within(points.where(polar), key, lat, lon, shops, "lat", "lon", ["poi_id"], radius_m)
    one = F.lit(1).cast("long").alias("n")
    return (inside.union(edge.select(*key, one)).union(far.select(*key, one))
            .groupBy(*key).agg(F.sum("n").cast("int").alias("shops_nearby_count")))


def shops_within_radius(stops: DataFrame, pois: DataFrame,
                        radius_m: float = SHOP_RADIUS_M) -> DataFrame:
    """Shop-tagged map features within ``radius_m`` of every stop; 0 if none."""
    pts = stop_points(stops)
    counts = count_shops_near(pts, ["stop_id"], "stop_lat", "stop_lon", pois, radius_m)
    return (pts.select("stop_id").join(counts, "stop_id", "left")
            .select("stop_id", F.coalesce("shops_nearby_count", F.lit(0))
                    .alias("shops_nearby_count")))


# ---------------------------------------------------------------- raster

@dataclass(frozen=True)
class RasterGrid:
    """A north-up raster on a projected grid: origin at the top-left corner."""

    left: float = 410000.0
    top: float = 480000.0
    cell: float = 250.0
    n_cols: int = 440
    n_rows: int = 360
    nodata: float = -9999.0

    @property
    def n_cells(self) -> int:
        return self.n_cols * self.n_rows


POPULATION_GRID = RasterGrid()

# A raster of at most this many cells (about 32 MB of row, col and value)
# is broadcast to the point side; a larger one is joined by shuffle.
BROADCAST_CELL_LIMIT = 2_000_000


def density_grid_cells(cells: DataFrame, grid: RasterGrid = POPULATION_GRID) -> DataFrame:
    """Cell table with cell bounds; nodata, NaN and NULL values become NULL."""
    v = F.col("value")
    return cells.select(
        "row", "col",
        (F.lit(grid.left) + F.col("col") * grid.cell).cast("double").alias("left_e"),
        (F.lit(grid.top) - F.col("row") * grid.cell).cast("double").alias("top_n"),
        F.when(v.isNull() | F.isnan(v) | (v == grid.nodata), F.lit(None).cast("double"))
        .otherwise(v).alias("value"))


def project_points(stops: DataFrame) -> DataFrame:
    """British National Grid easting and northing of every located stop row."""
    located = stops.where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull())
    return with_british_grid(located.select("stop_id", "stop_lat", "stop_lon"),
                             "stop_lat", "stop_lon").select("stop_id", "easting", "northing")


def sample_cells(points: DataFrame, key: list[str], lat: str, lon: str, cells: DataFrame,
                 grid: RasterGrid = POPULATION_GRID, out: str = "population_density"
                 ) -> DataFrame:
    """Raster value under every point; outside, missing or nodata gives 0.0.

    Cells are half-open: col = floor((E - left) / size), row = floor((top -
    N) / size). Repeated cell rows are copies, so one per cell is kept.
    """
    projected = with_british_grid(points.select(*key, lat, lon), lat, lon)
    located = projected.select(
        *key,
        F.floor((F.col("easting") - grid.left) / grid.cell).alias("col"),
        F.floor((grid.top - F.col("northing")) / grid.cell).alias("row"))
    inside = ((F.col("col") >= 0) & (F.col("col") < grid.n_cols)
              & (F.col("row") >= 0) & (F.col("row") < grid.n_rows))
    located = located.select(*key, F.when(inside, F.col("row")).cast("int").alias("row"),
                             F.when(inside, F.col("col")).cast("int").alias("col"))
    values = (density_grid_cells(cells, grid).where(F.col("value").isNotNull())
              .groupBy("row", "col").agg(F.max("value").alias("value")))
    if grid.n_cells <= BROADCAST_CELL_LIMIT:
        values = F.broadcast(values)
    return (located.join(values, ["row", "col"], "left")
            .select(*key, F.coalesce(F.col("value"), F.lit(0.0)).alias(out)))


def sample_density(stops: DataFrame, cells: DataFrame,
                   grid: RasterGrid = POPULATION_GRID) -> DataFrame:
    """Population density of the raster cell under each stop; 0.0 if missing."""
    return sample_cells(stop_points(stops), ["stop_id"], "stop_lat", "stop_lon", cells, grid)
