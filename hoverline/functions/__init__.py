"""Column expressions shared by the operators; all run inside the JVM."""

from hoverline.functions.columns import (
    csv_fields,
    epoch_seconds,
    flight_log_name,
    is_number,
    mean,
    nan_to_null,
    parse_iso_instant,
    planar_speed,
    read_number,
    resolved_flow,
    sample_variance,
    sql_mean,
    sql_sample_variance,
    utc_date,
    valid_height,
)

__all__ = [
    "csv_fields", "epoch_seconds", "flight_log_name", "is_number", "nan_to_null", "parse_iso_instant",
    "planar_speed", "read_number", "resolved_flow", "utc_date", "valid_height", "mean", "sql_mean",
    "sample_variance", "sql_sample_variance",
]
