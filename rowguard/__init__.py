"""rowguard: row-level access policies as Spark DataFrame jobs.

Access rules (one row per AND-clause for one grantee on one table) are
compiled into one boolean row filter per (table, grantee), installed into a
policy catalog, recorded in an append-only audit log with a fingerprint per
policy, compared batch against batch, and applied to protected tables as
ordinary Catalyst filters.
"""

__version__ = "0.1.0"
