"""Distances, a grid of cells around the globe, and retrieval of reports by position and time."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dronewatch.functions.rules import position_in_range
from dronewatch.schemas import REPORT_COLUMNS

EARTH_RADIUS_KM = 6371.0
#: Height and width of the cells that name the folders of a lake laid out by day and cell.
CELL_DEGREES = 10


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM):
    """Great-circle distance in km between two positions given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


@dataclass(frozen=True)
class CellGrid:
    """Cells at least `radius_km` high and wide, so that a circle of that radius meets few of them.

    Bands of equal height run along the parallels; each is cut in equal columns, fewer towards the poles.
    Columns are counted around the globe, so the 180th meridian is a border like any other, and near a pole a
    circle takes in all columns of the bands around it.
    """

    radius_km: float

    @property
    def degrees(self) -> float:
        """The radius as an angle, a little enlarged against rounding."""
        return math.degrees(self.radius_km / EARTH_RADIUS_KM) * (1 + 1e-9) + 1e-9

    def _columns(self, band: Column) -> Column:
        """How many columns a band has."""
        edge = F.greatest(F.abs(band * self.degrees - 90), F.abs((band + 1) * self.degrees - 90))
        return F.greatest(F.lit(1), F.floor(360 / self.degrees * F.cos(F.radians(F.least(edge, F.lit(90.0))))))

    def _band(self, latitude: Column) -> Column:
        return F.floor((latitude + 90) / self.degrees)

    @staticmethod
    def _cell(band: Column, column: Column, columns: Column) -> Column:
        return F.shiftleft(band.cast("long"), 32) + F.pmod(column, columns)

    def cell(self, latitude: Column, longitude: Column) -> Column:
        """The cell of a position in range."""
        band = self._band(latitude)
        columns = self._columns(band)
        return self._cell(band, F.floor((longitude + 180) / 360 * columns), columns)

    def cells_around(self, latitude: Column, longitude: Column) -> Column:
        """Every cell that holds a position within the radius of this one, once."""
        reach = F.when(F.abs(latitude) + self.degrees >= 90, F.lit(180.0)).otherwise(F.degrees(F.asin(F.least(
            F.lit(1.0), F.lit(math.sin(math.radians(self.degrees))) / F.cos(F.radians(latitude))))) * (1 + 1e-9) + 1e-9)

        def in_band(band: Column) -> Column:
            columns = self._columns(band)
            first, last = (F.floor((longitude + side + 180) / 360 * columns) for side in (-reach, reach))
            return F.transform(F.sequence(first, F.least(last, first + columns - 1)), lambda c: self._cell(band, c, columns))

        bands = F.sequence(self._band(F.greatest(latitude - self.degrees, F.lit(-90.0))),
                           self._band(F.least(latitude + self.degrees, F.lit(90.0))))
        return F.flatten(F.transform(bands, in_band))


def _folders(reports: DataFrame, latitudes: tuple[float, float] | None = None, longitudes: tuple[float, float] | None = None,
             times: tuple[Column, Column] | None = None) -> Column:
    """In a lake laid out by day and cell, the folders that can hold a range of places and times; true for any other."""
    wanted = F.lit(True)
    if not {"day", "cell_lat", "cell_lon"} <= set(reports.columns):
        return wanted
    for cell, degrees in (("cell_lat", latitudes), ("cell_lon", longitudes)):
        if degrees:
            wanted = wanted & F.col(cell).between(*(math.floor(d / CELL_DEGREES) * CELL_DEGREES for d in degrees))
    return wanted & F.col("day").between(*(F.to_date(t) for t in times)) if times else wanted


def reports_near(reports: DataFrame, lat: float, lon: float, radius_km: float) -> DataFrame:
    """Reports within radius_km of (lat, lon), nearest first.

    A latitude band and, away from the poles, a longitude band that contain
    the circle are applied first as plain range filters, which reach the
    Parquet scan and skip row groups; the exact distance is then computed
    only for rows inside the bands. Of a lake laid out by day and cell, only
    the folders of these bands are read.
    """
    dlat = math.degrees(radius_km / EARTH_RADIUS_KM)
    cond = position_in_range() & F.col("latitude").between(lat - dlat, lat + dlat) & _folders(reports, (lat - dlat, lat + dlat))
    if abs(lat) + dlat < 89.0:
        dlon = math.degrees(radius_km / (EARTH_RADIUS_KM * math.cos(math.radians(abs(lat) + dlat))))
        if dlon < 180.0 and lon - dlon >= -180.0 and lon + dlon <= 180.0:
            cond = cond & F.col("longitude").between(lon - dlon, lon + dlon) & _folders(reports, None, (lon - dlon, lon + dlon))
    d = haversine_km(F.lit(float(lat)), F.lit(float(lon)), F.col("latitude").cast("double"),
                     F.col("longitude").cast("double"))
    return (reports.filter(cond).select(*REPORT_COLUMNS, d.alias("distance_km"))
            .filter(F.col("distance_km") <= radius_km)
            .orderBy("distance_km", "id", "created"))


def reports_in_box(reports: DataFrame, lat_min: float, lat_max: float, lon_min: float, lon_max: float,
                   t_from: str, t_to: str) -> DataFrame:
    """Reports inside an inclusive lat/lon box with created in [t_from, t_to).

    Of a lake laid out by day and cell, only the folders of the box and the time range are read.
    """
    tf = F.lit(t_from).cast("timestamp_ntz")
    tt = F.lit(t_to).cast("timestamp_ntz")
    return reports.filter(
        _folders(reports, (lat_min, lat_max), (lon_min, lon_max), (tf, tt))
        & F.col("latitude").between(lat_min, lat_max) & F.col("longitude").between(lon_min, lon_max)
        & ~F.isnan("latitude") & ~F.isnan("longitude")
        & (F.col("created") >= tf) & (F.col("created") < tt)).select(*REPORT_COLUMNS)
