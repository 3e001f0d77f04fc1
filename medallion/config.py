"""Settings shared by the jobs: quality thresholds, run clock and defaults."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone


@dataclass(frozen=True)
class Thresholds:
    """Pass marks of the quality dimensions.

    ``report`` is the mark a quality report compares its overall score with;
    ``gate`` is the mark a publishing job requires before it writes.
    """

    completeness: float = 0.90
    uniqueness: float = 0.95
    validity: float = 0.90
    consistency: float = 0.85
    report: float = 0.90
    gate: float = 0.85


# Weights of the overall quality score: completeness, uniqueness, validity.
SCORE_WEIGHTS = (0.3, 0.3, 0.4)

# Values written into the audit columns of every silver row.
DATA_SOURCE = "bronze_layer"
ETL_VERSION = "1.0"

# NULL replacements applied when cleaning bronze rows.
DEFAULT_FILLS = {
    "status": "unknown",
    "category": "other",
    "amount": 0.0,
    "description": "not_provided",
}


@dataclass(frozen=True)
class RunClock:
    """One fixed processing instant for a whole run.

    Every audit and partition column derives from this single value, so the
    rows that are scored are the rows that are written.
    """

    run_ts: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def __post_init__(self) -> None:
        if self.run_ts.tzinfo is None:
            object.__setattr__(self, "run_ts", self.run_ts.replace(tzinfo=timezone.utc))

    @property
    def utc(self) -> datetime:
        return self.run_ts.astimezone(timezone.utc)

    @property
    def run_date(self) -> date:
        return self.utc.date()


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    """A UTC instant from calendar fields."""
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


# Columns of the raw record feed, in table order, with their Spark types.
RAW_RECORD_COLUMNS = (
    ("id", "bigint"), ("timestamp", "timestamp_ntz"), ("user_id", "bigint"), ("status", "string"),
    ("category", "string"), ("amount", "double"), ("description", "string"), ("date", "string"),
    ("region", "string"), ("attrs", "string"), ("source_file", "string"), ("ingested_at", "timestamp_ntz"),
)
