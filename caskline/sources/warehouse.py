"""The tables of a pipeline, stored under a single root directory."""

import re
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from caskline import schema
from caskline.sources.bookmark import Bookmark
from caskline.sources.feed import ChangeFeed
from caskline.sources.folder import Folder
from caskline.sources.table import Table


class Warehouse:
    """The tables under ``root``. All state is persisted, so a new instance resumes where another stopped."""

    def __init__(self, spark: SparkSession, root: str, pinned: bool = False):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._pinned = pinned
        self._tables: dict[tuple[str, StructType], Table] = {}
        self._bookmarks: dict[str, Bookmark] = {}
        self._adopted = self.bookmark("adopted").load()

    @classmethod
    def adopt(
        cls,
        spark: SparkSession,
        root: str,
        source_dir: str,
        exclude: Collection[str] = (),
    ) -> "Warehouse":
        """Create a warehouse from each ``<table>.parquet`` in ``source_dir``, reading the data in place.

        Tables named in ``exclude`` start empty. Changes are only written under ``root``.
        """
        if Folder(spark, root).glob("*"):
            raise FileExistsError(f"{root} is not empty")
        source = Folder(spark, source_dir)
        paths = {
            name.removesuffix(".parquet"): f"{source.uri}/{name}"
            for name in source.glob("*.parquet")
        }
        if not paths:
            raise FileNotFoundError(f"{source_dir} holds no Parquet tables")
        adopted = {table: path for table, path in paths.items() if table not in exclude}
        cls(spark, root).bookmark("adopted").save(**adopted)
        return cls(spark, root)

    def pinned(self) -> "Warehouse":
        """Return a warehouse for a single run, which caches each directory listing on first use."""
        return self if self._pinned else Warehouse(self.spark, self.root, pinned=True)

    def table(self, name: str, table_schema: StructType) -> Table:
        """Return the named table. A table that has never been written reads as empty."""
        if (name, table_schema) not in self._tables:
            path = f"{self.root}/{name}"
            adopted = self._adopted.get(name)
            self._tables[name, table_schema] = Table(
                self.spark, path, table_schema, adopted, self._pinned
            )
        return self._tables[name, table_schema]

    def year_table(self, year: int) -> Table:
        """Return the table holding a snapshot of one year's totals per store name."""
        return self.table(f"sales_{year:d}", schema.STORE_TOTALS_SCHEMA)

    def bookmark(self, name: str) -> Bookmark:
        """Return the bookmark that tracks the named job's progress."""
        if name not in self._bookmarks:
            self._bookmarks[name] = Bookmark(
                self.spark, f"{self.root}/_bookmarks/{name}", self._pinned
            )
        return self._bookmarks[name]

    def create_views(self) -> None:
        """Register the current snapshot of each pipeline table as a temporary view of the same name."""
        sales_tables = (
            self.landing,
            self.changes,
            self.target,
            self.archive,
            self.revenue,
        )
        log_tables = (
            self.history,
            self.quarantine,
            self.refused_entries,
            self.outbox,
            self.run_log,
        )
        table_names = Folder(self.spark, self.root).glob("[a-z]*")
        year_tables = (
            self.year_table(int(name[-4:]))
            for name in table_names
            if re.fullmatch("sales_[0-9]{4}", name)
        )
        published_tables = (
            self.table(name, table_schema)
            for name, table_schema in schema.PUBLISHED_SCHEMAS.items()
            if name in table_names
        )
        for table in (*sales_tables, *log_tables, *year_tables, *published_tables):
            table.read().createOrReplaceTempView(table.name)
        self.feed.pending().createOrReplaceTempView("pending_changes")

    def superseded(self) -> list[str]:
        """Return all paths no longer read by any table or job. Deleting them is left to a retention job.

        Writes whose label is still in a bookmark are retained, or an interrupted job would repeat them.
        """
        root = Folder(self.spark, self.root)
        tables = [self.table(name, StructType()) for name in root.glob("[a-z]*")]
        bookmarks = [
            Bookmark(self.spark, f"{self.root}/{name}")
            for name in root.glob("_bookmarks/*")
        ]
        bookmarked_labels = {bookmark.load().get("label") for bookmark in bookmarks}
        paths = [
            path for resource in tables + bookmarks for path in resource.superseded()
        ]
        return [
            path for path in paths if path.rsplit(".", 1)[-1] not in bookmarked_labels
        ]

    @cached_property
    def landing(self) -> Table:
        """All accepted rows that have not been deleted."""
        return self.table("liquor_landing", schema.LANDING_SCHEMA)

    @cached_property
    def changes(self) -> Table:
        """The change log of inserts and deletes on the landing table."""
        return self.table("landing_changes", schema.CHANGES_SCHEMA)

    @cached_property
    def feed(self) -> ChangeFeed:
        """The feed of changes that have not been archived."""
        return ChangeFeed(self.changes, self.bookmark("feed"))

    @cached_property
    def sync_feed(self) -> ChangeFeed:
        """The feed of changes that have not been synced to the target."""
        return ChangeFeed(self.changes, self.bookmark("sync"))

    @cached_property
    def target(self) -> Table:
        """The merged invoice lines that revenue is computed from."""
        return self.table("liquor_target", schema.TARGET_SCHEMA)

    @cached_property
    def archive(self) -> Table:
        """The sale columns of every consumed change."""
        return self.table("liquor_archive", schema.SALE_SCHEMA)

    @cached_property
    def revenue(self) -> Table:
        """Revenue per year, store name and city."""
        return self.table("sales_final", schema.REVENUE_SCHEMA)

    @cached_property
    def history(self) -> Table:
        """The landing load history, with one row per file read."""
        return self.table("copy_history", schema.LOAD_HISTORY_SCHEMA)

    @cached_property
    def quarantine(self) -> Table:
        """Input lines rejected during loads into the landing table."""
        return self.table("rejected_lines", schema.QUARANTINE_SCHEMA)

    @cached_property
    def refused_entries(self) -> Table:
        """Manual entries that could not be inserted."""
        return self.table("refused_entries", schema.REJECTED_ENTRIES_SCHEMA)

    @cached_property
    def outbox(self) -> Table:
        """Messages queued for email delivery."""
        return self.table("outbox", schema.OUTBOX_SCHEMA)

    @cached_property
    def run_log(self) -> Table:
        """One row per completed run."""
        return self.table("cycle_runs", schema.RUN_LOG_SCHEMA)
