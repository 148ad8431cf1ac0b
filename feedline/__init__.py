"""feedline: streaming ingestion and SQL reporting over delimited approval records.

The library turns delimited text (export files or topic messages) into typed
records with Spark column expressions, appends accepted records to a stored
table while keeping rejected ones with a reason, and runs the configured
reports over the stored table. Every transform is a DataFrame-to-DataFrame
function, so the same code serves batch tables and Structured Streaming.

Sub-packages:

* ``functions``  -- column expressions (quote removal, splitting, strict ints,
  JSON string encoding and decoding, literal-escape repair).
* ``operators``  -- record parsing and validation, reports, topic audits,
  distributed ranking.
* ``sources``    -- export lines, topics, stored tables and CSV exports.
* ``streaming``  -- checkpointed ingest streams and live reports.
* ``plans``      -- the named jobs, each a function of ``(spark, data_dir)``.
"""

__all__ = ["layouts", "workspace"]
