"""hirelake: job-market analytics on Spark.

The package turns paged job-search API captures into landed JSON envelopes, loads those
envelopes into a checked raw snapshot, models the snapshot as a star schema (role,
location, date and company dimensions around a postings fact) and reports on salaries,
remote work and hiring trends.

Layout:

* ``schemas``    - declared Spark schemas for every JSON boundary and stored table.
* ``functions``  - column expressions (location split, salary midpoints, keyword flags, dates).
* ``sources``    - readers: input tables, captured API pages, landed envelopes.
* ``sinks``      - writers: the table store with write-check-swap, envelope landing.
* ``operators``  - reusable DataFrame operators (first-per-key, ordered surrogate keys,
                   page planning, key checks, sketches, history versioning).
* ``plans``      - the models and reports themselves, as DataFrame -> DataFrame functions.
* ``streaming``  - Structured Streaming versions of landing, counting and upserting.
* ``jobs``       - entry points taking ``(spark, data_dir)`` that read the input tables and
                   run one plan each.
"""

__version__ = "0.1.0"
