"""Column names, schemas and status values shared by every job.

Stored column names and status values are Spanish because they are the data
contract of the rule files, the audit log and the change report.
"""

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Three-part table key and the four-part (table, grantee) policy key.
KEY3 = ["proyecto", "dataset", "tabla"]
KEY4 = KEY3 + ["usuario"]

# Rule columns as they appear in rule files, in positional order.
RULE_KEY = ["Proyecto", "Dataset", "Tabla", "Usuario"]
RULE_TEXT = RULE_KEY + ["Dimension_1", "Condicion_1", "Dimension_2", "Condicion_2"]

# Grantee prefix added to bare user names.
USER_PREFIX = "user:"

# Audit status values: the latest batch is current, older ones superseded.
CURRENT = "VIGENTE"
SUPERSEDED = "DEPRECADO"

# Change report status values.
NEW = "NUEVA"
REMOVED = "ELIMINADA"
UNCHANGED = "EXISTENTE"

RULES = StructType([StructField("rule_seq", LongType())] + [StructField(c, StringType()) for c in RULE_TEXT])

POLICIES = StructType([StructField(c, StringType()) for c in KEY4 + ["policy_name", "condiciones"]])

# The installed catalog: policies with when they were created and last replaced.
CATALOG = StructType(
    POLICIES.fields + [StructField("creation_time", TimestampType()), StructField("last_modified_time", TimestampType())]
)

AUDIT_COLUMNS = KEY4 + ["policy_name", "condiciones", "fecha", "batch_id", "hash_id", "estado"]
AUDIT = StructType(
    [StructField(c, StringType()) for c in KEY4 + ["policy_name", "condiciones"]]
    + [
        StructField("fecha", TimestampType()),
        StructField("batch_id", LongType()),
        StructField("hash_id", StringType()),
        StructField("estado", StringType()),
    ]
)

CHANGE_COLUMNS = [
    "batch_id", "hash_id", "estado", "fecha",
    "proyecto", "dataset", "tabla", "usuario", "policy_name", "condiciones",
]
CHANGES = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("hash_id", StringType()),
        StructField("estado", StringType()),
        StructField("fecha", TimestampType()),
    ]
    + [StructField(c, StringType()) for c in KEY4 + ["policy_name", "condiciones"]]
)

# The seven columns of one audit batch that the change report compares.
SNAPSHOT_COLUMNS = ["hash_id", "proyecto", "dataset", "tabla", "usuario", "policy_name", "condiciones"]
