"""Row-level warehouse constraints: NOT NULL checks and lossless casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, NumericType, StructField, StructType

from basketry.errors import SchemaMismatchError


def has_required_values(schema: StructType) -> Column:
    """Return whether a row has a value in every non-nullable column of the schema."""
    required = [field.name for field in schema if not field.nullable]
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in required) or "true")


def build_lossless_casts(
    source_schema: StructType, target_schema: StructType
) -> list[str]:
    """Build SQL expressions that select the target columns by name and cast them losslessly.

    A missing column or an incompatible type raises immediately. Numeric casts are checked at
    runtime: the expression fails the job on the first value that would change, such as 1.5 in an
    integer column, which a plain cast would truncate to 1.
    """
    missing = [name for name in target_schema.names if name not in source_schema.names]
    if missing:
        raise SchemaMismatchError(f"missing columns: {', '.join(missing)}")
    return [
        f"{_build_lossless_cast(field, source_schema[field.name].dataType)} AS {field.name}"
        for field in target_schema
    ]


def _build_lossless_cast(field: StructField, source_type: DataType) -> str:
    name = field.name
    source = source_type.simpleString()
    target = field.dataType.simpleString()
    if source_type in (field.dataType, NullType()):
        return f"CAST({name} AS {target})"
    if not (
        isinstance(source_type, NumericType) and isinstance(field.dataType, NumericType)
    ):
        raise SchemaMismatchError(f"{name} is {source} but must be {target}")
    cast_expr = f"try_cast({name} AS {target})"
    error_message = f"concat('{name} cannot hold ', {name}, ' as {target}')"
    is_lossless = f"try_cast({cast_expr} AS {source}) <=> {name}"
    return f"if({is_lossless}, {cast_expr}, raise_error({error_message}))"
