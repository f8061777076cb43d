"""Spark jobs for drone flight telemetry.

The library turns a fleet's raw telemetry (sensor polls, flight-log CSV files,
JSON messages on a topic and replay exports) into cleaned readings, flight
rules such as landing detection, summary statistics and event-time window
averages. Every operator is a plain ``DataFrame -> DataFrame`` function, so the
same logic serves batch jobs and Structured Streaming queries.
"""

__version__ = "0.1.0"
