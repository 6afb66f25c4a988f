"""Schema evolution for incremental loads whose batch schema differs from the stored table's."""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loanloom.functions.sql import quoted


class SchemaPolicy(str, Enum):
    """How to handle a batch whose schema differs from the stored table's."""

    IGNORE = "ignore"
    APPEND_NEW_COLUMNS = "append_new_columns"
    SYNC_ALL_COLUMNS = "sync_all_columns"
    FAIL = "fail"


@dataclass(frozen=True)
class SchemaDifference:
    """The columns that were added, were removed or changed type in a batch."""

    added: tuple[str, ...]
    removed: tuple[str, ...]
    retyped: tuple[str, ...]

    def __bool__(self) -> bool:
        return bool(self.added or self.removed or self.retyped)

    def __str__(self) -> str:
        return "; ".join(
            f"{change_type}: {', '.join(columns)}"
            for change_type, columns in vars(self).items()
            if columns
        )


class SchemaChangeError(ValueError):
    """Raised when a batch is rejected because its schema differs from the stored table's."""

    def __init__(self, difference: SchemaDifference):
        super().__init__(
            f"the batch's columns differ from the stored table's ({difference})"
        )
        self.difference = difference


def _types_by_column(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def diff_schemas(
    stored_schema: StructType, batch_schema: StructType
) -> SchemaDifference:
    """Compare two schemas by column name and type, ignoring column order and nullability."""
    old_types = _types_by_column(stored_schema)
    new_types = _types_by_column(batch_schema)
    return SchemaDifference(
        added=tuple(name for name in new_types if name not in old_types),
        removed=tuple(name for name in old_types if name not in new_types),
        retyped=tuple(
            name
            for name in old_types
            if new_types.get(name, old_types[name]) != old_types[name]
        ),
    )


def evolve_schema(
    stored_schema: StructType, batch_schema: StructType, policy: SchemaPolicy | str
) -> StructType:
    """Return the table schema after applying ``policy``. Stored columns keep their order; new ones are appended."""
    policy = SchemaPolicy(policy)
    difference = diff_schemas(stored_schema, batch_schema)
    if not difference or policy is SchemaPolicy.IGNORE:
        return stored_schema
    if policy is SchemaPolicy.FAIL:
        raise SchemaChangeError(difference)
    retained_fields = stored_schema.fields
    if policy is SchemaPolicy.SYNC_ALL_COLUMNS:
        retained_fields = [
            batch_schema[name]
            for name in stored_schema.names
            if name not in difference.removed
        ]
    return StructType(
        [*retained_fields, *(batch_schema[name] for name in difference.added)]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the DataFrame to the schema, dropping extra columns and filling missing ones with null."""
    if not diff_schemas(schema, df.schema):
        return df
    return df.selectExpr(
        *(
            f"cast({quoted(name) if name in df.columns else 'NULL'} AS {data_type}) AS {quoted(name)}"
            for name, data_type in _types_by_column(schema).items()
        )
    )
