"""fleetlabel: Spark jobs that label truck telemetry heartbeats and build the engine master table.

The package is organised by layer:

* ``functions``  -- ``Column -> Column`` rules (grid keys, terrain, climate, dates, engine names).
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks (signal decoding, grid joins,
  VIN decoding, de-duplication, top-k, sampling, connected components, trips).
* ``plans``      -- end-to-end jobs that read named tables from a folder and return a DataFrame.
* ``sources`` / ``sinks`` -- readers and writers (Parquet, ORC, CSV, text, catalog, JDBC).
* ``streaming``  -- Structured Streaming versions of the daily counters and the de-duplicator.
"""

__version__ = "0.1.0"
