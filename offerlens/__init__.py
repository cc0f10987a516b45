"""Offerlens: promotion analytics on Spark, from an event log to attributed offers and customer segments."""

from offerlens.plans.campaign import Campaign
from offerlens.session import build_session

__all__ = ["Campaign", "build_session"]
