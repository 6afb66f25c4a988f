"""Registration of warehouse tables in the Spark catalog, for SQL users and BI tools."""

from loanloom.functions.sql import column_list, quoted, text
from loanloom.storage.table import Table
from loanloom.storage.warehouse import NAMESPACES, Warehouse


def register_views(warehouse: Warehouse, database_prefix: str = "") -> None:
    """Create a database per namespace if needed, and a view with comments over each table's current version.

    Call this again after each load. Until then, the views still point to the previously registered versions.
    """
    for namespace in NAMESPACES:
        database = quoted(database_prefix + namespace)
        warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for table in warehouse.tables(namespace):
            warehouse.spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{quoted(table.name)} {_view_definition_sql(table)}"
            )


def _view_definition_sql(table: Table) -> str:
    version = table.version()
    column_descriptions = version.properties.get("column_descriptions", {})
    columns = ", ".join(
        quoted(name) + _comment_clause(column_descriptions.get(name))
        for name in version.schema.names
    )
    # The zero-row SELECT gives the view its column types even if the table is empty.
    typed_nulls = ", ".join(
        f"cast(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
        for f in version.schema
    )
    selects = [f"SELECT {typed_nulls} WHERE false"] + [
        f"SELECT {column_list(version.schema.names)} FROM parquet.{quoted(folder)}"
        for folder in table.folders()
    ]
    return f"({columns}){_comment_clause(version.properties.get('description'))} AS {' UNION ALL '.join(selects)}"


def _comment_clause(description: str | None) -> str:
    return f" COMMENT {text(description)}" if description else ""
