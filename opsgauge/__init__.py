"""Operational and workforce analytics on Apache Spark."""

from opsgauge.settings import Settings

__all__ = ["Settings"]
