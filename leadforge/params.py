"""Campaign parameters. The defaults are the monthly campaign's fixed search criteria."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Keys of one campaign target: a plan row of a branch's region.
TARGET = ["region_id", "branch_id", "plan_row"]


@dataclass(frozen=True)
class Criteria:
    month: str = "2022-11"
    budget: int = 2000
    radius_miles: float = 50.0
    title_threshold: int = 75
    address_threshold: int = 75
    # Address lists that suppress contacts; without any, every enriched contact stays.
    suppress: tuple[str, ...] = ("prospect", "service", "billing")
    department: str = "Operations"
    country: str = "US"
    # Management levels searched by the campaign, compared trimmed and case-insensitively.
    levels: tuple[str, ...] = ("manager", "director", "VP Level Exec")
    min_accuracy: int = 85
    min_revenue: int = 1_000_000
    # Buying-intent topics of the pest-control campaign and its signal window (inclusive).
    topics: tuple[str, ...] = ("Integrated Pest Management", "Rodent Exclusion Services")
    signal_start: dt.date = dt.date(2022, 8, 21)
    signal_end: dt.date = dt.date(2022, 10, 31)
    min_signal_score: int = 80
    strengths: tuple[str, ...] = ("A", "B")
    max_signals: int = 250
    page_size: int = 50
    max_pages: int = 31


DEFAULT = Criteria()
