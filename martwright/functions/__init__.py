"""Column expressions shared by the models: money, statuses, snapshot keys, CSV lines."""

from martwright.functions.money import cents_to_units
from martwright.functions.snapshot import run_date_key, snapshot_key
from martwright.functions.status import normalize_status, stage_rank, utc_date

__all__ = [
    "cents_to_units",
    "normalize_status",
    "run_date_key",
    "snapshot_key",
    "stage_rank",
    "utc_date",
]
