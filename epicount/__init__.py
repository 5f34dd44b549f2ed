"""epicount: daily per-location epidemic counts, analysed with Spark DataFrames.

The package turns landed report feeds (typed or raw text) and a population
dimension into per-location totals, date-range totals and per-million rates,
plus the audits, series, landing jobs and streaming jobs built on the same
rules. Everything is a plain function from DataFrame to DataFrame made of
Spark's built-in expressions, so Catalyst plans, prunes and pushes down the
whole pipeline.

Subpackages:

* ``functions``  - Column expressions: typing text fields on use, rates.
* ``sources``    - reading the typed tables and splitting raw text lines.
* ``operators``  - filters, the population winner and lookup, sums, order.
* ``plans``      - the queries and whole jobs built from the operators.
* ``sinks``      - text writers and atomically published tables.
* ``streaming``  - Structured Streaming versions of the totals and landing.
"""

__version__ = "0.1.0"
