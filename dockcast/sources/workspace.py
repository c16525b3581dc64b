"""Table storage layout: a workspace has one store (a catalog schema and its directory) per environment."""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from dockcast.session import new_scratch_path
from dockcast.sources.tables import Table, TableSpec

ENVIRONMENTS = ("dev", "acc", "prod")


@dataclass(frozen=True)
class Store:
    """A catalog schema, given as a SQL identifier, and the directory that holds its tables' files.

    Jobs resolve tables by path, so they need no metastore. :meth:`Table.create` registers one for SQL in a new session.
    """

    spark: SparkSession
    schema: str
    location: str

    @property
    def managed(self) -> str:
        """The location used when creating the schema, which keeps other users' managed tables separate."""
        return f"{self.location}/_managed"

    def table(self, spec: TableSpec) -> Table:
        return Table(self, spec)


@dataclass(frozen=True)
class Workspace:
    """A deployment's root directory and name.

    Each environment uses the schema ``<name>_<environment>`` in the current catalog, unless ``schemas`` overrides
    it, as in ``{"prod": "main.inbound"}``.
    """

    spark: SparkSession
    root: str
    name: str = "planning"
    schemas: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", self.name, re.ASCII):
            raise ValueError(
                f"A workspace name consists of letters, digits and underscores: {self.name!r}"
            )
        # The catalog and the file writer would resolve a relative path against different directories.
        if not re.match(r"/|[\w+.-]+:/", self.root):
            raise ValueError(
                f"A workspace root is an absolute path or a URI: {self.root!r}"
            )

    @classmethod
    def fresh(cls, spark: SparkSession, **schemas: str) -> "Workspace":
        """Create an empty workspace in the shared scratch directory, to isolate a run from deployed tables."""
        return cls(
            spark,
            new_scratch_path(spark, "workspace"),
            f"planning_{uuid.uuid4().hex[:12]}",
            schemas,
        )

    def store(self, environment: str = "dev") -> Store:
        if environment not in ENVIRONMENTS:
            raise ValueError(
                f"Unknown environment {environment!r}; choose from {', '.join(ENVIRONMENTS)}."
            )
        default_schema = f"{self.name}_{environment}"
        return Store(
            self.spark,
            self.schemas.get(environment, default_schema),
            f"{self.root}/{default_schema}",
        )
