"""Distance on the WGS84 ellipsoid and the grid used for the geofence join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)

# Grid cell edge in degrees for the spatial equi-join (about 1.1 km north-south).
CELL_DEGREES = 0.01
# Shortest metres per degree of latitude and per degree of longitude at the
# equator; dividing a radius by them bounds the circle's extent in degrees.
METRES_PER_DEG_LAT_MIN = 110574.0
METRES_PER_DEG_LON_EQUATOR = 111320.0
# Relative padding of each circle's bounding box.
BBOX_PAD = 0.05


def ellipsoid_distance(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Metres between two WGS84 points, valid for the short distances of a fence.

    Uses the meridional (M) and prime-vertical (N) radii of curvature at the
    mean latitude: d = hypot(M * dphi, N * cos(phi) * dlambda). Over a few
    kilometres it stays within a millimetre of the geodesic distance.
    """
    phi = F.radians((lat1 + lat2) / 2)
    sin_phi = F.sin(phi)
    w = F.lit(1.0) - F.lit(WGS84_E2) * sin_phi * sin_phi
    m = F.lit(WGS84_A * (1 - WGS84_E2)) / F.pow(w, 1.5)
    n = F.lit(WGS84_A) / F.sqrt(w)
    d_phi = F.radians(lat2 - lat1)
    d_lambda = F.radians(lon2 - lon1)
    return F.hypot(m * d_phi, n * F.cos(phi) * d_lambda)


def cell_of(deg: Column) -> Column:
    """Grid cell index of a coordinate in degrees."""
    return F.floor(deg / F.lit(CELL_DEGREES)).cast("long")


def circle_cells(lon: Column, lat: Column, radio: Column) -> tuple[Column, Column]:
    """Arrays of the longitude and latitude cells a circle's bounding box touches."""
    d_lat = radio / F.lit(METRES_PER_DEG_LAT_MIN) * F.lit(1 + BBOX_PAD)
    d_lon = radio / (F.lit(METRES_PER_DEG_LON_EQUATOR) * F.cos(F.radians(lat))) * F.lit(1 + BBOX_PAD)
    lon_cells = F.sequence(cell_of(lon - d_lon), cell_of(lon + d_lon))
    lat_cells = F.sequence(cell_of(lat - d_lat), cell_of(lat + d_lat))
    return lon_cells, lat_cells


def local_metres(lon: Column, lat: Column, lon0: Column, lat0: Column) -> tuple[Column, Column]:
    """Metres east and north of (lon0, lat0) on the plane that touches the ellipsoid there.

    Geodesics a few kilometres long are straight lines on it to within a centimetre.
    """
    phi = F.radians(lat0)
    sin_phi, cos_phi = F.sin(phi), F.cos(phi)
    w = F.lit(1.0) - F.lit(WGS84_E2) * sin_phi * sin_phi
    n = F.lit(WGS84_A) / F.sqrt(w)
    m = F.lit(WGS84_A * (1 - WGS84_E2)) / F.pow(w, 1.5)
    d_phi = F.radians(lat - lat0)
    d_lambda = F.radians(lon - lon0)
    east = n * d_lambda * (cos_phi - sin_phi * d_phi)
    north = m * d_phi + n * sin_phi * cos_phi * d_lambda * d_lambda / 2
    return east, north


def distance_to_segment(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Distance of the plane's origin from the segment between two points."""
    dx, dy = x2 - x1, y2 - y1
    length2 = dx * dx + dy * dy
    along = F.when(length2 > 0, -(x1 * dx + y1 * dy) / length2).otherwise(0.0)
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.hypot(x1 + along * dx, y1 + along * dy)
