"""Skyledger: an aviation data warehouse on PySpark.

Three raw JSON feeds (flight schedules, aircraft states and airport weather) are loaded into a star schema
and a nested snapshot archive, which are then validated, maintained and analysed. See README.md for an overview.
"""

from skyledger.session import build_session
from skyledger.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
