"""lakesmith: lakehouse data-engineering jobs expressed as Spark DataFrame and Structured Streaming plans.

Subpackages:
    sources    -- reading tables, landed files, CSV and XML
    functions  -- column-level helpers (time conversion, JSON paths, name normalisation)
    operators  -- DataFrame-to-DataFrame operators (de-duplication, merge/CDC, layout, joins, ranking)
    streaming  -- incremental ingestion, stateful streams, routing and progress tracking
    plans      -- end-to-end jobs over the telemetry, registry and operational-log tables
"""

__version__ = "0.1.0"
