"""Column layouts of the telemetry tables, files and messages."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, StructField, StructType

# The current 22-column flight-log layout, in file order.
LOG_COLUMNS = (
    "ts_iso", "elapsed_s", "state", "battery_percent", "height_cm",
    "bottom_range_cm", "front_range_cm", "flow_vx_cms", "flow_vy_cms",
    "speed_cms", "angle_roll_deg", "angle_pitch_deg", "angle_yaw_deg",
    "rel_x", "rel_y", "rel_z", "accel_x", "accel_y", "accel_z",
    "color_front", "color_back", "temp_c",
)

# Log columns that hold text; every other log column is a double.
LOG_TEXT_COLUMNS = ("ts_iso", "state", "color_front", "color_back")

# Older logger versions name two columns differently: ``front_range`` holds the
# front range reading and ``colors`` holds both colours as a list text.
LEGACY_FRONT_RANGE = "front_range"
LEGACY_COLORS = "colors"

# The six fields of a telemetry message, in payload order.
MESSAGE_FIELDS = ("timestamp", "height", "pitch", "roll", "yaw", "battery")
MESSAGE_SCHEMA = StructType([StructField(name, DoubleType()) for name in MESSAGE_FIELDS])

# Sensor-poll column feeding each message field.
MESSAGE_SOURCES = {
    "height": "height_cm",
    "pitch": "angle_pitch_deg",
    "roll": "angle_roll_deg",
    "yaw": "angle_yaw_deg",
    "battery": "battery_percent",
}

# Window-average columns, the message field each averages, and the axis label
# of its plotted series.
WINDOW_METRICS = (
    ("avg_height", "height", "Height (cm)"),
    ("avg_battery", "battery", "Battery (%)"),
    ("avg_pitch", "pitch", "Pitch (deg)"),
    ("avg_roll", "roll", "Roll (deg)"),
    ("avg_yaw", "yaw", "Yaw (deg)"),
)

# Height readings the sensor reports when it has no valid measurement.
HEIGHT_ERROR_CODES = (-100.0, 999.9)

# Every column of a sensor poll.
POLL_COLUMNS = (
    "flight_id", "drone_id", "polled_at", "received_at", "mono_s", "state",
    "battery_percent", "height_cm", "bottom_range_cm", "front_range_cm",
    "flow_vx_cms", "flow_vy_cms", "flow_x_legacy_cms", "flow_y_legacy_cms",
    "angle_roll_deg", "angle_pitch_deg", "angle_yaw_deg", "rel_x", "rel_y",
    "rel_z", "accel_x", "accel_y", "accel_z", "color_front", "color_back",
    "temp_c",
)
