"""Turn captured back-office web pages into typed, redacted, incrementally maintained tables.

The input is a table (or stream) of landed HTTP responses, ``captures``.  Every job in this
package is a DataFrame transformation: sources and sinks live in ``bopages.sources``, column
expressions in ``bopages.functions``, per-page extractors and table operators in
``bopages.operators``, whole jobs that read a folder of tables in ``bopages.plans`` and the
continuous versions in ``bopages.streaming``.
"""

__all__ = ["session"]
