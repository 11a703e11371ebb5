"""myolake: Spark jobs for prosthesis muscle-signal telemetry and patient CRM records.

The library is a set of ``DataFrame -> DataFrame`` transforms (``operators``, ``functions``),
readers and writers (``sources``), batch jobs that read tables and write results (``plans``)
and Structured Streaming jobs (``streaming``). Transforms never collect to the driver, so the
same code serves a laptop and a large cluster.
"""

DEFAULT_AS_OF = "2024-04-01 00:00:00"
