"""Schema evolution helpers for adding missing columns and merging column aliases.

Column names are matched case-insensitively. All functions are idempotent.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Append missing schema fields as typed nulls. Existing columns keep their types and values."""
    existing_names = {name.lower() for name in df.columns}
    missing_fields = [
        field for field in schema if field.name.lower() not in existing_names
    ]
    return df.selectExpr(
        "*",
        *(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in missing_fields
        ),
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns in schema order, filling missing columns with nulls."""
    return add_missing_columns(df, schema).select(*schema.names)


def normalize_aliases(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename aliased columns to their canonical names, coalescing duplicates into one column.

    If both an alias and the canonical column exist, the alias only fills nulls in the canonical column.
    """
    canonical_names = {name: aliases.get(name.lower(), name) for name in df.columns}
    column_groups: dict[str, list[str]] = {}
    for name, canonical_name in canonical_names.items():
        column_groups.setdefault(canonical_name.lower(), []).append(name)
    ordered_groups = (
        sorted(group, key=lambda name: name != canonical_names[name])
        for group in column_groups.values()
    )
    return df.select(
        *(
            F.coalesce(*group).alias(canonical_names[group[0]])
            for group in ordered_groups
        )
    )
