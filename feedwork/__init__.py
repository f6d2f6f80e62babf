"""feedwork: order extracts, line feeds, word counts, routing, running totals
and event-time window minimums, written as Spark DataFrame and Structured
Streaming jobs.

The package is laid out by layer:

* ``functions``  column expressions (line parsing, tokenizing, case-blind
  matching, NaN-aware minimum) that stay inside Spark's code generation;
* ``operators``  DataFrame -> DataFrame building blocks (skew-safe running
  aggregates, tumbling windows, routing, order records);
* ``sources`` / ``sinks``  table, text-file, JDBC and landing-folder readers
  and the labelled writers;
* ``streaming``  Structured Streaming jobs with checkpointed, exactly-once
  outputs;
* ``plans``  one function per job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
