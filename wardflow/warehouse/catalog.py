"""Publish models to the Spark catalog, with one namespace per layer."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.catalog import Column

from wardflow.storage.table import Table
from wardflow.warehouse.models import MODELS, RAW, Model

_LAYERS = (RAW, *dict.fromkeys(model.layer for model in MODELS))
_LASTING = "A layer of a warehouse."
_TEMPORARY = "A trial build that goes with its application."


@dataclass(frozen=True)
class Catalog:
    """Manages catalog entries. Each references one table version, so publishing is a pointer swap.

    ``prefix`` is prepended to each layer name so that environments can share a metastore. A
    ``temporary`` catalog has application-scoped files and never modifies a persistent namespace.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    temporary: bool = False

    def has_lasting_names(self) -> bool:
        """Return whether any of this catalog's namespaces exists and is not marked temporary."""
        return any(map(self._is_lasting, _LAYERS))

    def read(self, model: Model) -> DataFrame:
        return self.spark.table(self._name(model))

    def columns(self, model: Model) -> list[Column]:
        """Return a model's column metadata from the catalog."""
        return self.spark.catalog.listColumns(self._name(model))

    def publish_raw(self, raw: Table) -> None:
        """Publish the current raw table version as the ``raw.ed`` view, if any data is loaded."""
        by_filesystem = groupby(
            sorted(raw.version().folders), key=lambda path: urlsplit(path)[:2]
        )
        columns = ", ".join(raw.declared_schema.names)
        scans = (
            f"SELECT {columns} FROM {_build_file_relation(list(paths))}"
            for _, paths in by_filesystem
        )
        if query := " UNION ALL ".join(scans):
            self._create_namespace(RAW)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self._namespace(RAW)}.ed AS {query}"
            )

    def publish_view(self, model: Model, staged: Table) -> None:
        query = model.select.format(
            staged=_build_file_relation(staged.version().folders)
        )
        self._create_namespace(model.layer)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._name(model)} "
            f"COMMENT {_quote_literal(model.description)} AS {query}"
        )

    def publish_table(self, model: Model, table: Table) -> None:
        """Point the entry at the current version, recreating it on schema or comment changes."""
        (path,) = table.version().folders
        name = self._name(model)
        location = _quote_literal(path)
        columns = [
            (column, dtype, model.describe(column))
            for column, dtype in table.read().dtypes
        ]
        self._create_namespace(model.layer)
        if self.spark.catalog.tableExists(name):
            entry = self.spark.catalog.getTable(name)
            if entry.tableType != "EXTERNAL":
                # Dropping a managed table would delete its files.
                raise FileExistsError(f"{name} exists and was not published by a build")
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            existing_columns = [
                (
                    field.name,
                    field.dataType.simpleString(),
                    field.metadata.get("comment"),
                )
                for field in self.read(model).schema
            ]
            if (entry.description, existing_columns) == (model.description, columns):
                return
            self.spark.sql(f"DROP TABLE {name}")
        column_defs = (
            f"{column} {dtype} COMMENT {_quote_literal(comment)}"
            for column, dtype, comment in columns
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({', '.join(column_defs)}) USING parquet "
            f"COMMENT {_quote_literal(model.description)} LOCATION {location}"
        )

    def _namespace(self, layer: str) -> str:
        return _quote_identifier(self.prefix + layer)

    def _name(self, model: Model) -> str:
        return f"{self._namespace(model.layer)}.{model.name}"

    def _is_lasting(self, layer: str) -> bool:
        catalog = self.spark.catalog
        name = self._namespace(layer)
        return (
            catalog.databaseExists(name)
            and catalog.getDatabase(name).description != _TEMPORARY
        )

    def _create_namespace(self, layer: str) -> None:
        name = self._namespace(layer)
        location = _quote_literal(f"{self.root}/{layer}")
        comment = _quote_literal(_TEMPORARY if self.temporary else _LASTING)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {name} COMMENT {comment} LOCATION {location}"
        )
        is_persistent = self._is_lasting(layer)
        if self.temporary and is_persistent:
            raise FileExistsError(
                f"{name} belongs to a lasting warehouse; give another prefix"
            )
        if not (self.temporary or is_persistent):
            self.spark.sql(f"COMMENT ON SCHEMA {name} IS {comment}")


def _build_file_relation(paths: Sequence[str]) -> str:
    """Build a single SQL relation over Parquet directories on the same filesystem."""
    parent = commonprefix(paths).rpartition("/")[0]
    children = ",".join(
        path.removeprefix(f"{parent}/").replace(",", r"\,") for path in paths
    )
    pattern = f"{parent}/{{{children}}}" if len(paths) > 1 else paths[0]
    return f"parquet.{_quote_identifier(pattern)}"


def _quote_identifier(text: str) -> str:
    return "`" + text.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
