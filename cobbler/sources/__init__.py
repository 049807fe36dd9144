"""Feeds, their schemas and rules, and the readers for landed data."""

from cobbler.sources.feeds import FEEDS, Feed
from cobbler.sources.landed import Landed

__all__ = ["FEEDS", "Feed", "Landed"]
