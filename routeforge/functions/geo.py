"""Hong Kong 1980 Grid (EPSG:2326) to WGS 84 latitude and longitude.

Spark has no coordinate-transform function, so the standard transformation
is written out as column arithmetic in three steps, each its own
``select`` so that generated expressions stay small:

1. inverse transverse Mercator on the International 1924 ellipsoid
   (series of Snyder, *Map Projections: A Working Manual*, 1987);
2. a seven-parameter position-vector Helmert shift of geocentric
   coordinates (Hong Kong 1980 to WGS 84);
3. geocentric to geodetic on WGS 84 by Bowring's formula.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hong Kong 1980 Grid: International 1924 ellipsoid and projection origin.
HK80_A = 6378388.0
HK80_INV_F = 297.0
HK80_LAT0 = 22 + 18 / 60 + 43.68 / 3600  # 22°18'43.68" N
HK80_LON0 = 114 + 10 / 60 + 42.80 / 3600  # 114°10'42.80" E
HK80_K0 = 1.0
HK80_FALSE_EASTING = 836694.05
HK80_FALSE_NORTHING = 819069.80

# Position-vector shift to WGS 84: translations (m), rotations (arc-seconds), scale (ppm).
HELMERT_T = (-162.619, -276.959, -161.764)
HELMERT_R = (0.067753, -2.243649, -1.158827)
HELMERT_S_PPM = -1.094246

# WGS 84 ellipsoid.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563


def _meridian_arc(a: float, e2: float, phi: float) -> float:
    e4, e6 = e2 * e2, e2 * e2 * e2
    return a * (
        (1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256) * phi
        - (3 * e2 / 8 + 3 * e4 / 32 + 45 * e6 / 1024) * math.sin(2 * phi)
        + (15 * e4 / 256 + 45 * e6 / 1024) * math.sin(4 * phi)
        - (35 * e6 / 3072) * math.sin(6 * phi)
    )


def add_wgs84(df: DataFrame, x: str, y: str, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add ``lat``/``lon`` (degrees) computed from grid ``x``/``y`` (metres).

    NULL input or a non-finite result gives NULL.
    """
    a, f = HK80_A, 1 / HK80_INV_F
    e2 = 2 * f - f * f
    ep2 = e2 / (1 - e2)
    lat0, lon0 = math.radians(HK80_LAT0), math.radians(HK80_LON0)
    m0 = _meridian_arc(a, e2, lat0)
    e1 = (1 - math.sqrt(1 - e2)) / (1 + math.sqrt(1 - e2))
    mu_div = a * (1 - e2 / 4 - 3 * e2**2 / 64 - 5 * e2**3 / 256)

    cols = df.columns
    tmp = [c for c in ("_mu", "_phi1", "_d", "_phi", "_lam", "_gx", "_gy", "_gz", "_wx", "_wy", "_wz") if c not in cols]
    assert len(tmp) == 11, "input uses reserved column names"

    # Step 1: inverse transverse Mercator.
    out = df.withColumn(
        "_mu", (F.lit(m0) + (F.col(y).cast("double") - HK80_FALSE_NORTHING) / HK80_K0) / mu_div
    )
    mu = F.col("_mu")
    out = out.withColumn(
        "_phi1",
        mu
        + (3 * e1 / 2 - 27 * e1**3 / 32) * F.sin(2 * mu)
        + (21 * e1**2 / 16 - 55 * e1**4 / 32) * F.sin(4 * mu)
        + (151 * e1**3 / 96) * F.sin(6 * mu)
        + (1097 * e1**4 / 512) * F.sin(8 * mu),
    )
    phi1 = F.col("_phi1")
    sin1 = F.sin(phi1)
    n1 = a / F.sqrt(1 - e2 * sin1 * sin1)
    out = out.withColumn("_d", (F.col(x).cast("double") - HK80_FALSE_EASTING) / (n1 * HK80_K0))
    d = F.col("_d")
    c1 = ep2 * F.cos(phi1) * F.cos(phi1)
    t1 = F.tan(phi1) * F.tan(phi1)
    r1 = a * (1 - e2) / F.pow(1 - e2 * sin1 * sin1, 1.5)
    out = out.withColumn(
        "_phi",
        phi1
        - (n1 * F.tan(phi1) / r1)
        * (
            d * d / 2
            - (5 + 3 * t1 + 10 * c1 - 4 * c1 * c1 - 9 * ep2) * F.pow(d, 4) / 24
            + (61 + 90 * t1 + 298 * c1 + 45 * t1 * t1 - 252 * ep2 - 3 * c1 * c1) * F.pow(d, 6) / 720
        ),
    ).withColumn(
        "_lam",
        F.lit(lon0)
        + (
            d
            - (1 + 2 * t1 + c1) * F.pow(d, 3) / 6
            + (5 - 2 * c1 + 28 * t1 - 3 * c1 * c1 + 8 * ep2 + 24 * t1 * t1) * F.pow(d, 5) / 120
        )
        / F.cos(phi1),
    )

    # Step 2: geocentric coordinates, then the position-vector Helmert shift.
    phi, lam = F.col("_phi"), F.col("_lam")
    nn = a / F.sqrt(1 - e2 * F.sin(phi) * F.sin(phi))
    out = (
        out.withColumn("_gx", nn * F.cos(phi) * F.cos(lam))
        .withColumn("_gy", nn * F.cos(phi) * F.sin(lam))
        .withColumn("_gz", nn * (1 - e2) * F.sin(phi))
    )
    arcsec = math.pi / (180 * 3600)
    rx, ry, rz = (r * arcsec for r in HELMERT_R)
    tx, ty, tz = HELMERT_T
    s = 1 + HELMERT_S_PPM * 1e-6
    gx, gy, gz = F.col("_gx"), F.col("_gy"), F.col("_gz")
    out = (
        out.withColumn("_wx", tx + s * (gx - rz * gy + ry * gz))
        .withColumn("_wy", ty + s * (rz * gx + gy - rx * gz))
        .withColumn("_wz", tz + s * (-ry * gx + rx * gy + gz))
    )

    # Step 3: geodetic latitude and longitude on WGS 84 (Bowring).
    wa, wf = WGS84_A, 1 / WGS84_INV_F
    wb = wa * (1 - wf)
    we2 = 2 * wf - wf * wf
    wep2 = we2 / (1 - we2)
    wx, wy, wz = F.col("_wx"), F.col("_wy"), F.col("_wz")
    p = F.sqrt(wx * wx + wy * wy)
    theta = F.atan2(wz * wa, p * wb)
    lat_rad = F.atan2(
        wz + wep2 * wb * F.pow(F.sin(theta), 3), p - we2 * wa * F.pow(F.cos(theta), 3)
    )
    lon_rad = F.atan2(wy, wx)

    def finite(c):
        return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)

    null_in = F.col(x).isNull() | F.col(y).isNull()
    out = out.withColumn(lat, F.when(~null_in, finite(F.degrees(lat_rad)))).withColumn(
        lon, F.when(~null_in, finite(F.degrees(lon_rad)))
    )
    return out.drop(*tmp)
