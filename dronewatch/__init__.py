"""dronewatch: Spark jobs for a drone disaster-report system.

Drones publish JSON reports to a report topic. The jobs here decode those
messages into typed rows, archive them in a Parquet lake, raise alerts for
dangerous reports, turn alerts into a notification outbox and compute the
statistics a rescue team reads. Every operator is a DataFrame -> DataFrame
function built from Spark's own expressions, so the same code runs in batch
and in Structured Streaming.
"""

__version__ = "0.1.0"
