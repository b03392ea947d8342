"""oblivio: privacy requests (erasure and pseudonymisation) over customer tables, on Spark.

The library reads subscription tables (CSV files, landed line tables or any DataFrame), checks that
a requested customer id names exactly one record, then erases that record or replaces its personal
columns with MD5 digests, and writes the result to a new location or safely in place. It also
audits the table and the request log, applies whole request batches, and runs the same work as
Structured Streaming jobs. Everything is expressed with the DataFrame API and built-in functions.

Modules:

- ``functions``: column expressions (key parsing, digests, dates, path text).
- ``sources``: declared schemas, CSV file scans and the landed-line record parser.
- ``operators``: DataFrame-to-DataFrame steps (typed view, subject checks, transforms, audits,
  sketches, sinks).
- ``plans``: whole jobs (single requests, in-place rewrites, request batches, landing ingest).
- ``streaming``: the request log and landed files as streams.
"""

__version__ = "0.1.0"
