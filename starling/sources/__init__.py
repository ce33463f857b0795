"""Sources: archive files, archive lines held in tables, and stored daily tables."""
from starling.sources.daily_store import read_daily
from starling.sources.landing import list_landing
from starling.sources.lines import decode_lines, is_blank

__all__ = [
    "decode_lines",
    "is_blank",
    "list_landing",
    "read_daily",
]
