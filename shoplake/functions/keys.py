"""Global keys that make tenant-local ids unique across tenants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, instr, substr, substring_index

from shoplake.layout import SOURCE_SYSTEM, TENANT_COLUMN


def global_key(id_column: str) -> Column:
    """Build the `global_<id_column>` column by joining the tenant and the raw id with `_`.

    A null id yields just the tenant, so all of a tenant's rows with null ids share one key. If
    null ids must not match, join on tenant and id instead of this key.
    """
    return concat_ws("_", TENANT_COLUMN, id_column).alias(f"global_{id_column}")


def source_system() -> Column:
    """Alias the tenant column to the name used in gold and downstream tables."""
    return col(TENANT_COLUMN).alias(SOURCE_SYSTEM)


def tenant_of(key: Column | str) -> Column:
    """Extract the tenant from a global key. Tenants are all digits, so split on the first `_`."""
    return substring_index(key, "_", 1)


def local_id(key: Column | str) -> Column:
    """Extract the tenant-local id from a global key."""
    return substr(key, instr(key, "_") + 1)
