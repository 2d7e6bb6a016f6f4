"""Waypost: Spark jobs that build geospatial data marts and reports from a data lake of geotagged social events."""

__version__ = "0.1.0"
