"""Schemas, readers, the table store and exports."""

from clickweave.sources.readers import (
    Tables,
    read_daily_revenue_export,
    read_events,
    read_weekly_revenue_export,
)
from clickweave.sources.store import Workspace, checkpoint_root

__all__ = [
    "Tables",
    "Workspace",
    "checkpoint_root",
    "read_daily_revenue_export",
    "read_events",
    "read_weekly_revenue_export",
]
