"""Column expressions: every function returns a Spark Column."""

from flightmart.functions.arithmetic import (
    haversine_distance,
    safe_add,
    safe_divide,
    safe_subtract,
    width_bucket,
)
from flightmart.functions.flights import (
    airtime_minutes,
    clean_text,
    clock_hour,
    clock_parts_valid,
    clock_minute,
    delay_status,
    flight_date,
    flight_month,
    format_hhmm,
    local_datetime,
    parse_number,
    round_to_long,
    valid_clock,
)
from flightmart.functions.keys import generate_surrogate_key
from flightmart.functions.web import get_url_host, get_url_parameter, get_url_path

__all__ = [
    "airtime_minutes", "clean_text", "clock_hour", "clock_parts_valid", "clock_minute", "delay_status", "flight_date",
    "flight_month", "format_hhmm", "generate_surrogate_key", "get_url_host", "get_url_parameter",
    "get_url_path", "haversine_distance", "local_datetime", "parse_number", "round_to_long",
    "safe_add", "safe_divide", "safe_subtract", "valid_clock", "width_bucket",
]
