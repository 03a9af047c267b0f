"""The common interface that jobs use to read from and write to a target."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence, Set
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from telemill.errors import CommandError, LoadError, UnknownTableError
from telemill.functions.naming import NAME_LIMIT
from telemill.functions.sql import literal, quote_identifier
from telemill.layouts import OTHER, TARGET_TABLE, Layout
from telemill.sources.landing import empty_frame
from telemill.table_names import TableNames

# High-water marks committed atomically with the data. Each writer records its last batch ID under
# its own name, so it can skip batches that are already loaded after a restart.
Marks = Mapping[str, int]

# Days since the Unix epoch, in UTC.
Days = Set[int] | range


@dataclass(frozen=True)
class Selection:
    """A SQL filter on stored rows. Matches all rows if there is no condition.

    `parameters` are bound to the condition's `?` placeholders. `days` lets a target prune files;
    the caller must guarantee that no row outside those days matches.
    """

    condition: str | None = None
    parameters: tuple[str | int | datetime, ...] = ()
    days: Days | None = None


@dataclass(frozen=True)
class Load:
    """A batch of rows to insert, each routed to the table named in its `TARGET_TABLE` column.

    Every table in `layouts` is created or has its schema evolved (columns added or widened), even
    if it receives no rows. Existing rows that match `replaces` are deleted in the same commit.
    """

    rows: DataFrame
    layouts: Mapping[str, Layout]
    replaces: Selection | None = None

    def __post_init__(self) -> None:
        if self.replaces is not None and len(self.layouts) != 1:
            raise ValueError("rows can be replaced in only one table per load")

    @property
    def joint_layout(self) -> Layout:
        """The first table's layout, extended with any additional columns from the other tables."""
        return reduce(Layout.evolved_for, self.layouts.values())

    def fitted(self) -> DataFrame:
        """Project the rows to the target tables' columns plus `TARGET_TABLE`."""
        return self.joint_layout.fit(self.rows, TARGET_TABLE)

    @classmethod
    def into(
        cls,
        table: str,
        layout: Layout,
        df: DataFrame,
        replaces: Selection | None = None,
    ) -> Load:
        """Create a load for a single table."""
        return cls(df.withColumn(TARGET_TABLE, lit(table)), {table: layout}, replaces)

    @classmethod
    def of(cls, table: str, df: DataFrame, time: str | None = None) -> Load:
        """Create a load for a single table, inferring the layout from `df`."""
        return cls.into(table, Layout.like(df, time), df)

    @classmethod
    def overwriting(cls, table: str, layout: Layout, df: DataFrame) -> Load:
        """Create a load that overwrites the whole table. `df` may read from the same table."""
        return cls.into(table, layout, df, Selection())


def require_same_family(table: str, existing: Layout, incoming: Layout) -> None:
    """Reject a misrouted load, e.g. one that would add event columns to a metric table."""
    if incoming.family != OTHER and existing.family != incoming.family:
        raise LoadError(f"{table!r} exists, but not as a {incoming.family} table")


class Target(ABC):
    """A set of tables that are created on first write. Every change is atomic."""

    # Whether search result values are stored as raw text because the target has no column types.
    keeps_cells_as_text = False
    # Whether table names must be valid SQL identifiers.
    checks_table_names = False

    def __init__(
        self,
        spark: SparkSession,
        names: TableNames = TableNames(),
        name_limit: int | None = None,
    ):
        """`name_limit` is the maximum length of generated search table and column names."""
        self.spark = spark
        self.names = names
        self.name_limit = name_limit or NAME_LIMIT

    @abstractmethod
    def table_names(self) -> list[str]:
        """Return the names of all tables, sorted."""

    @abstractmethod
    def layout(self, table: str) -> Layout:
        """Return the current layout of a table."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the committed rows of a table."""

    @abstractmethod
    def marks(self) -> Marks:
        """Return the latest committed value of every high-water mark."""

    @abstractmethod
    def commit(self, *loads: Load, marks: Marks | None = None) -> dict[str, int]:
        """Commit loads and marks atomically and return the number of rows written per table."""

    @abstractmethod
    def delete(self, table: str, selection: Selection) -> int:
        """Delete matching rows and return the deleted row count."""

    @abstractmethod
    def update(
        self, table: str, selection: Selection, assignments: Mapping[str, str]
    ) -> int:
        """Set columns of matching rows to SQL expressions and return the updated row count."""

    @abstractmethod
    def drop(self, table: str) -> None:
        """Drop a table."""

    def layouts(self) -> dict[str, Layout]:
        """Return the layouts of all tables."""
        return {table: self.layout(table) for table in self.table_names()}

    def read_together(self, tables: Sequence[str], layout: Layout) -> DataFrame:
        """Union the tables' `layout` columns, adding `TARGET_TABLE`. Missing columns are null."""
        union_df = empty_frame(self.spark, f"{layout.ddl}, {TARGET_TABLE} string")
        for table in tables:
            table_df = self.read(table)
            columns = [
                quote_identifier(name)
                for name in layout.names
                if name in table_df.columns
            ]
            projected_df = table_df.selectExpr(
                *columns, f"{literal(table)} AS {TARGET_TABLE}"
            )
            union_df = union_df.unionByName(projected_df, allowMissingColumns=True)
        return union_df

    def vacuum(self) -> None:
        """Reclaim space from deleted and replaced rows, unless the target does so automatically."""

    def tidy(self) -> None:
        """Compact data fragmented by many small loads, unless the target does so automatically."""

    def exists(self, table: str) -> bool:
        return table in self.table_names()

    def find(self, name: str) -> str:
        """Resolve a user-supplied table name, falling back to a case-insensitive match."""
        names = self.table_names()
        matches = (
            [name] if name in names else [n for n in names if n.lower() == name.lower()]
        )
        if not matches:
            raise UnknownTableError(f"there is no table {name!r}")
        if len(matches) > 1:
            raise CommandError(f"{name!r} could mean any of {matches}")
        return matches[0]

    def has_reached(self, marks: Marks) -> bool:
        """Return whether every mark has been committed at or above the given value."""
        committed = self.marks()
        return all(
            name in committed and committed[name] >= mark
            for name, mark in marks.items()
        )
