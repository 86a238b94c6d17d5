"""Column expressions shared by eltkit jobs."""

from eltkit.functions.ip import ip_join_key, ip_to_int
from eltkit.functions.times import (
    dow_name,
    minute_index,
    load_time,
    minutes_between,
    parse_ctime,
    parse_day_first,
    parse_iso_ntz,
    parse_plain_ntz,
    parse_zulu_ntz,
    run_folder_name,
    to_local_time,
)

__all__ = [
    "dow_name", "minute_index", "ip_join_key", "ip_to_int", "load_time", "minutes_between",
    "parse_ctime", "parse_day_first", "parse_iso_ntz", "parse_plain_ntz", "parse_zulu_ntz",
    "run_folder_name", "to_local_time",
]
