"""Incrementally update baseball tables from streams of records and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pennant.baseball.corrections import (
    RECORD_KEY,
    rejected_changes,
    get_latest_changes,
)
from pennant.baseball.teams import TEAM_YEAR_KEYS, compute_efficiency_metrics
from pennant.functions.batting import HITTING_COUNTS, sum_counts
from pennant.operators.joins import union_by_name
from pennant.quality.gate import drop_null_keys
from pennant.sources.datasets import BATTING
from pennant.sources.folders import join_path
from pennant.sources.tables import overwrite
from pennant.streaming.job import UpsertJob


class NewestCorrections(UpsertJob):
    """Upserts the latest correction for each batting record into a table partitioned by year.

    An existing row is replaced only by one with a higher `change_id`, so duplicate and stale changes
    have no effect, regardless of arrival order.
    """

    SCHEMA = f"change_id bigint, batch_date date, {BATTING.ddl}"
    INPUTS = {"batting_changes": SCHEMA}
    KEYS = RECORD_KEY
    PARTITION_COLUMN = "yearid"

    def writers(self, changes: DataFrame) -> list[DataStreamWriter]:
        """Build the stream writer that merges changes into the table."""
        return [self._writer(changes, "table").foreachBatch(self._merge)]

    def rejected(self) -> DataFrame:
        """Read the changes quarantined for a missing player, year or team."""
        return self._stored(join_path(self.folder, "rejected"), self.SCHEMA)

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        overwrite(
            rejected_changes(batch),
            join_path(self.folder, "rejected", f"batch={batch_id}"),
        )
        self._table().merge(
            drop_null_keys(batch),
            lambda existing, changes: get_latest_changes(existing.unionByName(changes)),
        )


class TeamEfficiency(UpsertJob):
    """Maintains team efficiency metrics from separate batting and salary streams that arrive in any order.

    The streams are unioned and aggregated to avoid a stream-stream join. State is then one row of totals
    per team and year, instead of every row that could still match.
    """

    INPUTS = {
        "batting": "playerid string, yearid int, teamid string, ab int, h int, doubles int, triples int, hr int",
        "salaries": "playerid string, yearid int, teamid string, salary double",
    }
    SCHEMA = (
        "teamid string, yearid int, total_payroll double, ab bigint, h bigint, hr bigint, "
        "ba double, slg double, hr_per_million double"
    )
    KEYS = TEAM_YEAR_KEYS
    PARTITION_COLUMN = "yearid"

    def writers(
        self, batting: DataFrame, salaries: DataFrame
    ) -> list[DataStreamWriter]:
        """Build the stream writer for the batting and salary streams."""
        facts = [
            drop_null_keys(batting).select(
                *TEAM_YEAR_KEYS, *HITTING_COUNTS, F.lit(True).alias("is_batting")
            ),
            drop_null_keys(salaries).select(*TEAM_YEAR_KEYS, "salary"),
        ]
        totals = (
            union_by_name(facts)
            .groupBy(*TEAM_YEAR_KEYS)
            .agg(
                *sum_counts(*HITTING_COUNTS),
                F.sum("salary").alias("total_payroll"),
                F.count("is_batting").alias("rows"),
            )
        )
        return [
            self._upserting(
                compute_efficiency_metrics(totals.filter(F.col("rows") > 0))
            )
        ]
