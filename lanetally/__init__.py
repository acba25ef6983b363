"""Spark jobs that turn landed traffic-camera reports into keyed tables and analyses."""

__version__ = "0.1.0"
