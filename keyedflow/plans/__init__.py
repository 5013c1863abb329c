"""Named queries over a folder of tables, one function per query.

Every function takes a session and the folder and returns a DataFrame:
``text`` (words, counts, lookups, sketches), ``movies``, ``users``,
``ratings``, ``joins`` (user and movie enrichment, as-of joins), ``model``
(rating prediction) and ``streams`` (the streaming jobs run over the logs,
their sinks and state).  DuckDB statements that state the same results sit
beside the queries as ``*_SQL`` constants.
"""
