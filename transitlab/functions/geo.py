"""Geodesy as Spark column expressions.

* ``haversine_m`` / ``haversine_km``: great-circle distance on a sphere of
  radius 6,371 km, the rule used for radius searches and drawn routes.
* ``with_geodesic_km``: shortest distance on the WGS84 ellipsoid by
  Vincenty's inverse method, unrolled into a fixed number of staged
  ``select`` steps so the iteration stays inside whole-stage code
  generation instead of a Python UDF.
* ``with_british_grid``: WGS84 latitude/longitude to British National Grid
  easting and northing (seven-parameter Helmert shift to OSGB36, then the
  national transverse Mercator projection), also as staged steps.
* ``radius_probe_cells`` / ``point_cell``: grid cells that turn a distance
  predicate into an equi-join (see ``transitlab.operators.spatial``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_M = EARTH_RADIUS_KM * 1000.0

# WGS84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)

# Airy 1830 ellipsoid of the OSGB36 datum: semi-major and semi-minor axes (m).
AIRY_A = 6377563.396
AIRY_B = 6356256.909

# WGS84 -> OSGB36 seven-parameter Helmert transformation: translations (m),
# scale (parts per million) and rotations (arc seconds).
HELMERT_TX, HELMERT_TY, HELMERT_TZ = -446.448, 125.157, -542.060
HELMERT_S_PPM = 20.4894
HELMERT_RX, HELMERT_RY, HELMERT_RZ = -0.1502, -0.2470, -0.8421

# National Grid projection: central meridian scale factor, true origin
# (49 N, 2 W) and false origin easting / northing (m).
GRID_F0 = 0.9996012717
GRID_LAT0 = 49.0
GRID_LON0 = -2.0
GRID_E0 = 400000.0
GRID_N0 = -100000.0


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # Clamp rounding overshoot; ``least`` would turn a NULL input into 1.
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.when(h > 1.0, F.lit(1.0)).otherwise(h)))


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    return haversine_km(lat1, lon1, lat2, lon2) * 1000.0


# ---------------------------------------------------------------- grid cells

def cell_size_deg(radius_m: float) -> float:
    """Latitude band height: the angular radius in degrees, so any point within
    ``radius_m`` lies in the same or a neighbouring band."""
    return math.degrees(radius_m / EARTH_RADIUS_M)


def _lon_grid(radius_m: float, lon_step_deg: float | None) -> tuple[float, int]:
    """Longitude step that divides 360 exactly (so cells wrap cleanly at the
    date line) and the number of cells around a band."""
    wanted = lon_step_deg or 2 * cell_size_deg(radius_m)
    n = max(1, int(math.floor(360.0 / wanted)))
    return 360.0 / n, n


def point_cell(lat, lon, radius_m: float, lon_step_deg: float | None = None) -> Column:
    """The single cell ``struct(band, lon_cell)`` holding a point."""
    band_deg = cell_size_deg(radius_m)
    lon_step, n_lon = _lon_grid(radius_m, lon_step_deg)
    return F.struct(
        F.floor(_c(lat) / band_deg).alias("band"),
        F.pmod(F.floor((_c(lon) + 180.0) / lon_step), F.lit(n_lon)).alias("lon_cell"))


def radius_probe_cells(lat, lon, radius_m: float, lon_step_deg: float | None = None) -> Column:
    """Every cell that can hold a point within ``radius_m`` of (lat, lon).

    Bands cover lat +- the angular radius. Within them the longitude reach of
    the spherical cap is asin(sin(d) / cos(lat)); near a pole, where the cap
    covers every longitude, all cells of the band are taken. Longitude cells
    wrap at +-180 degrees and are de-duplicated, so each candidate point is
    met in exactly one probe cell and no pair repeats.
    """
    band_deg = cell_size_deg(radius_m)
    lon_step, n_lon = _lon_grid(radius_m, lon_step_deg)
    delta = radius_m / EARTH_RADIUS_M
    la, lo = _c(lat), _c(lon)
    cos_lat = F.cos(F.radians(la))
    reach = F.when(cos_lat <= math.sin(delta) * 1.000001, F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(delta)) / cos_lat))) * 1.000001)
    bands = F.sequence(F.floor((la - band_deg * 1.000001) / band_deg),
                       F.floor((la + band_deg * 1.000001) / band_deg))
    lo_cell = F.floor((lo + 180.0 - reach) / lon_step)
    hi_cell = F.floor((lo + 180.0 + reach) / lon_step)
    lon_cells = F.when(hi_cell - lo_cell + 1 >= n_lon,
                       F.sequence(F.lit(0).cast("bigint"), F.lit(n_lon - 1).cast("bigint"))
                       ).otherwise(
        F.array_distinct(F.transform(F.sequence(lo_cell, hi_cell),
                                     lambda c: F.pmod(c, F.lit(n_lon)))))
    return F.flatten(F.transform(
        bands, lambda b: F.transform(
            lon_cells, lambda c: F.struct(b.alias("band"), c.alias("lon_cell")))))


# ------------------------------------------------------ ellipsoidal distance

def with_geodesic_km(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                     out: str = "geodesic_km", iterations: int = 8) -> DataFrame:
    """Add the WGS84 ellipsoidal distance (km) between two points.

    Vincenty's inverse formula; each iteration of the longitude on the
    auxiliary sphere is one projection step. Coincident points give 0 and a
    NULL coordinate gives NULL. Nearly antipodal pairs, which Vincenty's
    method cannot resolve, do not occur between neighbouring route points.
    """
    a, b, f = WGS84_A, WGS84_B, WGS84_F
    tmp = "__g_"
    cols = df.columns
    s = df.select(
        "*",
        (F.radians(F.col(lon2)) - F.radians(F.col(lon1))).alias(tmp + "L"),
        F.atan((1 - f) * F.tan(F.radians(F.col(lat1)))).alias(tmp + "U1"),
        F.atan((1 - f) * F.tan(F.radians(F.col(lat2)))).alias(tmp + "U2"))
    s = s.select(
        "*",
        F.sin(F.col(tmp + "U1")).alias(tmp + "sU1"), F.cos(F.col(tmp + "U1")).alias(tmp + "cU1"),
        F.sin(F.col(tmp + "U2")).alias(tmp + "sU2"), F.cos(F.col(tmp + "U2")).alias(tmp + "cU2"),
        F.col(tmp + "L").alias(tmp + "lam"))
    sU1, cU1, sU2, cU2 = (F.col(tmp + k) for k in ("sU1", "cU1", "sU2", "cU2"))
    L = F.col(tmp + "L")

    def sphere_terms(lam: Column) -> dict[str, Column]:
        sin_l, cos_l = F.sin(lam), F.cos(lam)
        sin_sigma = F.sqrt(F.pow(cU2 * sin_l, 2) + F.pow(cU1 * sU2 - sU1 * cU2 * cos_l, 2))
        cos_sigma = sU1 * sU2 + cU1 * cU2 * cos_l
        return {"sin_l": sin_l, "sin_sigma": sin_sigma, "cos_sigma": cos_sigma}

    for _ in range(iterations):
        lam = F.col(tmp + "lam")
        t = sphere_terms(lam)
        s = s.select("*", t["sin_sigma"].alias(tmp + "ss"), t["cos_sigma"].alias(tmp + "cs"),
                     t["sin_l"].alias(tmp + "sl"))
        ss, cs, sl = F.col(tmp + "ss"), F.col(tmp + "cs"), F.col(tmp + "sl")
        sigma = F.atan2(ss, cs)
        sin_alpha = F.when(ss == 0, F.lit(0.0)).otherwise(cU1 * cU2 * sl / ss)
        s = s.select("*", sin_alpha.alias(tmp + "sa"), sigma.alias(tmp + "sig"))
        sa, sig = F.col(tmp + "sa"), F.col(tmp + "sig")
        cos2a = 1 - sa * sa
        cos2sm = F.when(cos2a == 0, F.lit(0.0)).otherwise(cs - 2 * sU1 * sU2 / cos2a)
        C = f / 16 * cos2a * (4 + f * (4 - 3 * cos2a))
        new_lam = L + (1 - C) * f * sa * (
            sig + C * ss * (cos2sm + C * cs * (-1 + 2 * cos2sm * cos2sm)))
        keep = [c for c in s.columns if c not in (tmp + "lam", tmp + "ss", tmp + "cs",
                                                    tmp + "sl", tmp + "sa", tmp + "sig")]
        s = s.select(*keep, new_lam.alias(tmp + "lam"))

    lam = F.col(tmp + "lam")
    t = sphere_terms(lam)
    s = s.select("*", t["sin_sigma"].alias(tmp + "ss"), t["cos_sigma"].alias(tmp + "cs"),
                 t["sin_l"].alias(tmp + "sl"))
    ss, cs, sl = F.col(tmp + "ss"), F.col(tmp + "cs"), F.col(tmp + "sl")
    sigma = F.atan2(ss, cs)
    sa = F.when(ss == 0, F.lit(0.0)).otherwise(cU1 * cU2 * sl / ss)
    s = s.select("*", sigma.alias(tmp + "sig"), sa.alias(tmp + "sa"))
    sig, sa = F.col(tmp + "sig"), F.col(tmp + "sa")
    cos2a = 1 - sa * sa
    cos2sm = F.when(cos2a == 0, F.lit(0.0)).otherwise(cs - 2 * sU1 * sU2 / cos2a)
    u2 = cos2a * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    s = s.select("*", cos2sm.alias(tmp + "c2m"), A.alias(tmp + "A"), B.alias(tmp + "B"))
    c2m, A, B = F.col(tmp + "c2m"), F.col(tmp + "A"), F.col(tmp + "B")
    d_sigma = B * ss * (c2m + B / 4 * (cs * (-1 + 2 * c2m * c2m)
                                       - B / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    dist = F.when(ss == 0, F.lit(0.0)).otherwise(b * A * (sig - d_sigma) / 1000.0)
    return s.select(*cols, dist.alias(out))


# ------------------------------------------------------ British National Grid

def _helmert_to_osgb36(df: DataFrame, lat: str, lon: str, tmp: str) -> DataFrame:
    a, b = WGS84_A, WGS84_B
    e2 = (a * a - b * b) / (a * a)
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    nu = a / F.sqrt(1 - e2 * F.pow(F.sin(phi), 2))
    df = df.select("*", (nu * F.cos(phi) * F.cos(lam)).alias(tmp + "x"),
                   (nu * F.cos(phi) * F.sin(lam)).alias(tmp + "y"),
                   ((1 - e2) * nu * F.sin(phi)).alias(tmp + "z"))
    x, y, z = F.col(tmp + "x"), F.col(tmp + "y"), F.col(tmp + "z")
    s = HELMERT_S_PPM * 1e-6
    rx, ry, rz = (math.radians(v / 3600.0) for v in (HELMERT_RX, HELMERT_RY, HELMERT_RZ))
    return df.select(
        "*",
        (HELMERT_TX + (1 + s) * x - rz * y + ry * z).alias(tmp + "x2"),
        (HELMERT_TY + rz * x + (1 + s) * y - rx * z).alias(tmp + "y2"),
        (HELMERT_TZ - ry * x + rx * y + (1 + s) * z).alias(tmp + "z2"))


def _cartesian_to_airy(df: DataFrame, tmp: str, iterations: int = 5) -> DataFrame:
    a, b = AIRY_A, AIRY_B
    e2 = (a * a - b * b) / (a * a)
    x, y, z = F.col(tmp + "x2"), F.col(tmp + "y2"), F.col(tmp + "z2")
    df = df.select("*", F.sqrt(x * x + y * y).alias(tmp + "p"), F.atan2(y, x).alias(tmp + "lam"))
    p = F.col(tmp + "p")
    df = df.select("*", F.atan2(z, p * (1 - e2)).alias(tmp + "phi"))
    for _ in range(iterations):
        phi = F.col(tmp + "phi")
        nu = a / F.sqrt(1 - e2 * F.pow(F.sin(phi), 2))
        nxt = F.atan2(z + e2 * nu * F.sin(phi), p)
        keep = [c for c in df.columns if c != tmp + "phi"]
        df = df.select(*keep, nxt.alias(tmp + "phi"))
    return df


def _airy_to_grid(df: DataFrame, phi_col: str, lam_col: str, tmp: str) -> DataFrame:
    """National Grid transverse Mercator for OSGB36 latitude/longitude in radians."""
    a, b, f0 = AIRY_A, AIRY_B, GRID_F0
    e2 = (a * a - b * b) / (a * a)
    n = (a - b) / (a + b)
    phi0, lam0 = math.radians(GRID_LAT0), math.radians(GRID_LON0)
    phi, lam = F.col(phi_col), F.col(lam_col)
    sphi, cphi = F.sin(phi), F.cos(phi)
    df = df.select(
        "*",
        (a * f0 / F.sqrt(1 - e2 * sphi * sphi)).alias(tmp + "nu"),
        (a * f0 * (1 - e2) / F.pow(1 - e2 * sphi * sphi, 1.5)).alias(tmp + "rho"),
        (lam - lam0).alias(tmp + "dl"))
    nu, rho, dl = F.col(tmp + "nu"), F.col(tmp + "rho"), F.col(tmp + "dl")
    eta2 = nu / rho - 1
    dp, sp = phi - phi0, phi + phi0
    M = b * f0 * ((1 + n + 5 / 4 * n ** 2 + 5 / 4 * n ** 3) * dp
                  - (3 * n + 3 * n ** 2 + 21 / 8 * n ** 3) * F.sin(dp) * F.cos(sp)
                  + (15 / 8 * n ** 2 + 15 / 8 * n ** 3) * F.sin(2 * dp) * F.cos(2 * sp)
                  - 35 / 24 * n ** 3 * F.sin(3 * dp) * F.cos(3 * sp))
    tan2 = F.pow(F.tan(phi), 2)
    c3, c5 = F.pow(cphi, 3), F.pow(cphi, 5)
    I_ = M + GRID_N0
    II = nu / 2 * sphi * cphi
    III = nu / 24 * sphi * c3 * (5 - tan2 + 9 * eta2)
    IIIA = nu / 720 * sphi * c5 * (61 - 58 * tan2 + tan2 * tan2)
    IV = nu * cphi
    V = nu / 6 * c3 * (nu / rho - tan2)
    VI = nu / 120 * c5 * (5 - 18 * tan2 + tan2 * tan2 + 14 * eta2 - 58 * tan2 * eta2)
    northing = I_ + II * F.pow(dl, 2) + III * F.pow(dl, 4) + IIIA * F.pow(dl, 6)
    easting = GRID_E0 + IV * dl + V * F.pow(dl, 3) + VI * F.pow(dl, 5)
    return df.select("*", easting.alias(tmp + "E"), northing.alias(tmp + "N"))


def with_grid_from_osgb36(df: DataFrame, lat: str, lon: str,
                          easting: str = "easting", northing: str = "northing") -> DataFrame:
    """National Grid coordinates of points already on the OSGB36 datum."""
    tmp = "__b_"
    cols = df.columns
    s = df.select("*", F.radians(F.col(lat)).alias(tmp + "phi"),
                  F.radians(F.col(lon)).alias(tmp + "lam"))
    s = _airy_to_grid(s, tmp + "phi", tmp + "lam", tmp)
    return s.select(*cols, F.col(tmp + "E").alias(easting), F.col(tmp + "N").alias(northing))


def with_british_grid(df: DataFrame, lat: str, lon: str,
                      easting: str = "easting", northing: str = "northing") -> DataFrame:
    """Add British National Grid easting and northing (m) for WGS84 points.

    Helmert datum shift to OSGB36 (accurate to a few metres against the
    national grid-based transformation), then the transverse Mercator
    projection. NULL coordinates give NULL.
    """
    tmp = "__b_"
    cols = df.columns
    s = _helmert_to_osgb36(df, lat, lon, tmp)
    s = _cartesian_to_airy(s, tmp)
    s = _airy_to_grid(s, tmp + "phi", tmp + "lam", tmp)
    return s.select(*cols, F.col(tmp + "E").alias(easting), F.col(tmp + "N").alias(northing))
