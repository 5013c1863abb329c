"""keyedflow: keyed record streams and the tables derived from them, on Spark.

The library turns logs of keyed records (free text, CSV lines, rating
events, user change logs) into words, running counts, latest-value tables
and enriched streams.  Every operator is a plain ``DataFrame -> DataFrame``
function that works on batch and streaming input alike; the streaming jobs
in :mod:`keyedflow.streaming` wrap them with durable state, checkpoints and
sinks.

Package layout
--------------
``sources``    table schemas, batch and stream readers, CSV parsing, Avro
``functions``  column expressions: tokenizing, keys, record rendering
``operators``  the data work: words, counts, tables, joins, sketches, model
``streaming``  long-running jobs: sinks, state reads, replay, as-of state
``plans``      named queries over a folder of tables, one function each
"""

__version__ = "0.1.0"
