"""careledger: a hospital-records warehouse built on Spark DataFrames.

Raw, all-text exports of patients, providers, visits, diagnoses, claims and
claim ledger lines are typed and cleaned into two dimensions and four facts,
checked by distributed key and reference rules, and reported on through
DataFrame views and measures.

Sub-packages:

* ``sources``    - readers and writers: raw tables, CSV exports, catalog layers.
* ``functions``  - ``Column`` builders for casts, decodes and name cleaning.
* ``operators``  - reusable DataFrame operators (semi-join chains, ranks,
                   integrity checks, skew-safe ordered scans, sketches, graphs).
* ``plans``      - the warehouse builds, report views, measures and analyses.
* ``streaming``  - Structured Streaming and incremental-merge jobs.
* ``jobs``       - one ``(spark, raw_dir)`` entry point per named query.
"""

__all__ = ["schemas", "jobs"]
