"""stratus: hourly weather ingest and reporting on Apache Spark.

The package turns landed weather-service responses into a staged table of
hourly readings and publishes reports over that table.  Every step is a
function from DataFrame to DataFrame so that Catalyst sees one declarative
plan; I/O happens only in :mod:`stratus.sources` and :mod:`stratus.sinks`.

Subpackages
-----------
functions   Column expressions (time, numbers, text, geometry, JSON payloads).
sources     Table readers, the HTTP fetcher, the geocoder and the text loader.
sinks       Table creation, append, atomic replace and text export.
operators   DataFrame operators: validation, flattening, keys, reports, climate
            statistics, time series, spatial work, estimates and models.
plans       End-to-end jobs that read a folder of tables and return a result.
streaming   Structured Streaming versions of the ingest and monitoring jobs.
"""

__version__ = "0.1.0"
