"""The fleet: every environment's tables, stored side by side.

A fleet root holds one Parquet dataset per table. The content and system
tables of all environments share a dataset and are told apart by
``(project_id, env)``; an environment is the set of rows with that pair.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Logical table of an environment -> dataset holding it for the whole fleet.
STORED_TABLES = {
    "posts": "cms_posts",
    "posts_translations": "cms_post_translations",
    "sys_users": "cms_users",
    "sys_settings": "cms_settings",
    "sys_files": "cms_files",
}

# Columns that locate a row's environment.
ENV_COLUMNS = ("project_id", "env")


@dataclass(frozen=True)
class Fleet:
    """Lazy access to a fleet root; nothing is read until a job runs."""

    spark: SparkSession
    root: str
    _read: dict[str, DataFrame] = field(default_factory=dict, repr=False, compare=False)

    def dataset(self, name: str) -> DataFrame:
        if name not in self._read:
            self._read[name] = self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")
        return self._read[name]

    def stored(self, table_name: str) -> DataFrame:
        """The fleet-wide rows of one logical table, e.g. ``posts``."""
        return self.dataset(STORED_TABLES[table_name])

    @property
    def registry(self) -> DataFrame:
        return self.dataset("env_registry")

    @property
    def requests(self) -> DataFrame:
        return self.dataset("migration_requests")

    @property
    def snapshots(self) -> DataFrame:
        return self.dataset("schema_snapshots")

    @property
    def load_log(self) -> DataFrame:
        return self.dataset("load_log")

    @property
    def archive_listing(self) -> DataFrame:
        return self.dataset("archive_listing")

    @property
    def posts(self) -> DataFrame:
        return self.stored("posts")

    @property
    def translations(self) -> DataFrame:
        return self.stored("posts_translations")

    @property
    def users(self) -> DataFrame:
        return self.stored("sys_users")

    @property
    def settings(self) -> DataFrame:
        return self.stored("sys_settings")

    @property
    def files(self) -> DataFrame:
        return self.stored("sys_files")

    def stored_tables(self) -> dict[str, DataFrame]:
        return {name: self.stored(name) for name in STORED_TABLES}



@dataclass(frozen=True)
class CatalogFleet(Fleet):
    """The fleet's tables as named tables of one catalog database; ``root`` is the database's name."""

    def table_name(self, name: str) -> str:
        return f"`{self.root}`.`{name}`"

    def dataset(self, name: str) -> DataFrame:
        if name not in self._read:
            self._read[name] = self.spark.table(self.table_name(name))
        return self._read[name]
