"""Structured Streaming over landing folders: ingest into the raw layer, and price-move alerts."""

from pregao.streaming.alerts import move_alerts, start_move_alerts
from pregao.streaming.ingest import start_indicator_ingest, start_price_ingest

__all__ = ["move_alerts", "start_indicator_ingest", "start_move_alerts", "start_price_ingest"]
