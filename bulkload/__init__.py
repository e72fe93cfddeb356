"""bulkload: validated, repeatable bulk loads of access grants on Spark.

Batch files (CSV uploads landed as tables) are typed, deduplicated, matched
against the grant store, validated against lookups and appended, with counts that
account for every input row. See README.md for the jobs and how to run them.
"""
