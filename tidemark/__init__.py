"""tidemark: promote CMS environments between databases with Spark.

The package snapshots and diffs schemas, conforms rows to a new schema,
refreshes or replaces content tables while leaving a target's protected
tables alone, scrubs environment-specific user references, quarantines
duplicate and invalid rows, audits references, and backs up and restores
targets. Every operator is a DataFrame-to-DataFrame function over the
whole fleet, so one Spark job serves every project and environment.
"""

__version__ = "0.1.0"
