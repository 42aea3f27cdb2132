"""tracemill: telemetry preparation jobs on Apache Spark.

Turns web access logs, exported service metrics, exported distributed traces and
raw scraped samples into minute-level modelling tables (service features and
caller-to-callee edges), load schedules and data-quality reports.

Layout:

* ``sources``   -- readers for the input tables and writers for the outputs.
* ``functions`` -- reusable Column expressions (labels, time parsing, suffixes).
* ``operators`` -- DataFrame -> DataFrame jobs, one module per area.
* ``plans``     -- end-to-end jobs of the form ``job(spark, root) -> DataFrame``
                   that read the input tables under ``root`` and run the operators.
* ``streaming`` -- Structured Streaming variants of the incremental jobs.
"""

__version__ = "0.1.0"
