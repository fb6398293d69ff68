"""Column expressions built from Spark built-ins (JVM side, codegen friendly)."""

from rowguard.functions.identifiers import (
    fingerprint,
    grantee,
    present,
    python_list_text,
    sanitize_identifier,
)

__all__ = ["fingerprint", "grantee", "present", "python_list_text", "sanitize_identifier"]
