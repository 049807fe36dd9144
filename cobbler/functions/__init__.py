"""Column-level building blocks: strict date parsing, named rules and row ordering."""

from cobbler.functions.ordering import greatest_row, latest_by
from cobbler.functions.rules import Rule, passes
from cobbler.functions.timeparse import parse_iso_date, parse_iso_timestamp

__all__ = [
    "Rule", "greatest_row", "latest_by", "parse_iso_date", "parse_iso_timestamp", "passes",
]
