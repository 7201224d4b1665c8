"""Shared building blocks of the named jobs.

``RosterContext`` reads a table folder and builds the derived tables (clean
roster, assignments, datasets) once per job, lazily: a job that needs only
the alias table never touches the sheet exports, and one that needs both the
clean roster and the assignments plans a single scan of the exports.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow.operators import domains, identity, roster
from rotaflow.sinks import writers
from rotaflow.sources.sheets import current_exports
from rotaflow.sources.tables import Tables


class RosterContext:
    """Derived roster tables over one folder of source tables.

    ``exports`` names the table of sheet exports. ``aliases`` takes the place of the folder's alias sheet.
    With ``dates`` only the roster rows of these dates are used. Tables read several times are stored in the
    shared folder (``spark.checkpoint.dir``). ``keep=False`` is for jobs that read the
    tables once: nothing is stored, and columns that a job doesn't use are never computed.
    """

    def __init__(self, spark: SparkSession, base_dir: str, exports: str = "sheet_rows", aliases: DataFrame | None = None,
                 dates: list | None = None, keep: bool = True):
        self.spark = spark
        self.base_dir = base_dir
        self.t = Tables(spark, base_dir)
        self.sheet_rows = getattr(self.t, exports)
        self._aliases = aliases
        self._dates = dates
        self._keep = keep

    def _kept(self, table: DataFrame) -> DataFrame:
        """``table``, stored in the shared folder if it is to be kept.

        A table takes less room than Spark's cache, as rows repeat their slots,
        and leaves the memory to joins and sorts, which then needn't spill.
        """
        if not self._keep:
            return table
        path = writers.write_snapshot(table, writers.new_run_dir(self.spark, "kept"))
        return self.spark.read.schema(table.schema).parquet(path)

    @property
    def aliases(self) -> DataFrame:
        return self.t.alias_rows if self._aliases is None else self._aliases

    @cached_property
    def current(self) -> DataFrame:
        """Current export per sheet: sheet_id, snapshot_id, exported_at."""
        return current_exports(self.sheet_rows)

    @cached_property
    def sheets(self) -> DataFrame:
        """Sheets with a current export."""
        return self.current.select("sheet_id")

    @cached_property
    def rows(self) -> DataFrame:
        """Decoded roster rows of the current exports.

        Kept because the clean roster, the assignments and every derived
        branch read them.
        """
        rows = roster.roster_rows(self.sheet_rows, self.t.sheet_registry, self.t.header_map)
        return self._kept(rows if self._dates is None else rows.where(F.col("service_date").isin(self._dates)))

    @cached_property
    def clean(self) -> DataFrame:
        return roster.clean_roster(self.rows)

    @cached_property
    def assignments(self) -> DataFrame:
        """The assignment fact table, kept like ``rows``: most jobs read it in
        several branches (per-role and per-person aggregates, joins back)."""
        return self._kept(roster.assignments(self.rows, self.aliases))

    def assigned(self, *slots: str) -> DataFrame:
        """The assignments of a few slots, for jobs that need no others: only these names are looked up."""
        return self.assignments if "assignments" in self.__dict__ else roster.assignments(self.rows, self.aliases, slots)

    @cached_property
    def persons(self) -> DataFrame:
        return identity.distinct_persons(self.aliases)

    @cached_property
    def sermons(self) -> DataFrame:
        return domains.sermon_domain(self.clean, self.assigned(*domains.SERMON_SLOTS))

    @cached_property
    def volunteers(self) -> DataFrame:
        return domains.volunteer_domain(self.clean, self.assignments)

    @cached_property
    def worship(self) -> DataFrame:
        return domains.worship_domain(self.clean, self.assignments, self.aliases)

    def domain(self, name: str) -> DataFrame:
        """One of the datasets, for jobs that read several: all are made from one assignment table."""
        self.assignments
        return {"sermon": lambda: self.sermons, "volunteer": lambda: self.volunteers,
                "worship": lambda: self.worship}[name]()


def dated(df: DataFrame) -> DataFrame:
    return df.filter(F.col("service_date").isNotNull())
