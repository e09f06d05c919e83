"""Roaming usage intake and contract settlement on Spark DataFrames.

The package turns operator usage reports (wide CSV files landed as bytes) into
one row per charged service, finds the contract that governs each operator
pair, tags every usage row with the contract terms that apply, keeps monthly
fact tables up to date and reports volumes and attainment per contract.

Layout:

- ``sources``: landed-file intake (discovery, fingerprints, dedup, ledger) and
  the CSV report scanner.
- ``functions``: reusable column expressions (lenient numbers, month parsing,
  stable identifiers, header and label normalisation).
- ``operators``: usage reshaping, deal parsing and validation, term matching,
  monthly storage, volume reports and contract attainment.
- ``plans``: end-to-end batch jobs that chain the operators and write tables.
- ``streaming``: the same ingest as a checkpointed Structured Streaming job.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
