"""County power-outage analytics on Spark: from raw CSV files to risk scores and dashboards."""

from darkhours.session import build_session
from darkhours.settings import Settings

__all__ = ["Settings", "build_session"]
