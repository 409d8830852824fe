"""Daily spend and budget alerts from the stream of billing lines, which arrive in `exported_at` order."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from pennant.costs.budgets import DEFAULT_BUDGET, Budget
from pennant.costs.lines import (
    TAG_COLUMNS,
    filter_dated_lines,
    filter_budget_lines,
    aggregate_spend,
    usage_month,
)
from pennant.functions import all_of
from pennant.functions.dates import date_of
from pennant.functions.fields import AMOUNT_TYPE
from pennant.functions.money import MONEY_TYPE, spend
from pennant.functions.text import has_text
from pennant.operators.joins import union_by_name
from pennant.operators.running import with_running_aggregates
from pennant.session import run_concurrently
from pennant.sources.datasets import BILLING
from pennant.sources.folders import join_path
from pennant.sources.partitioned import PartitionedTable, touched_by
from pennant.sources.tables import overwrite, replace_partitions
from pennant.sources.workspace import cached, load_or_compute
from pennant.streaming.job import AppendJob, UpsertJob

_DAILY_SUMS = ("n_lines", "amount", "untagged_amount", "late_lines")
_BUDGET_KEY = ("app", "usage_month")
_ALERT_SCHEMA = f"app string, usage_month date, alerted_at timestamp_ntz, amount_at_alert {MONEY_TYPE}"
_BALANCE_SCHEMA = (
    f"{_ALERT_SCHEMA}, alert_batch bigint, balance {MONEY_TYPE}, "
    f"open_at timestamp_ntz, open_amount {MONEY_TYPE}, is_due boolean, batch bigint"
)


@dataclass(frozen=True)
class DailySpend(UpsertJob):
    """Maintains total and untagged spend per day and service, quarantining lines more than `max_delay_days` late.

    Lateness is measured from each line's usage date to its export date. A watermark would make it depend
    on other records and on batch boundaries, and would drop late lines instead of retaining them.

    Each line is read once for both tables. Batch aggregates are added to the affected months, and the result
    is staged under `totals` before overwriting those partitions, so a replayed batch is not double-counted.
    """

    INPUTS = {"billing_lines": f"{BILLING.ddl}, exported_at timestamp_ntz"}
    SCHEMA = (
        f"usage_date date, service string, n_lines bigint, amount {MONEY_TYPE}, untagged_amount {MONEY_TYPE}, "
        "late_lines bigint, usage_month date"
    )
    KEYS = ("usage_date", "service")
    PARTITION_COLUMN = "usage_month"

    max_delay_days: int = 35

    @property
    def late_lines_path(self) -> str:
        """The path where late billing lines are quarantined."""
        return join_path(self.folder, "late_lines")

    def writers(self, lines: DataFrame) -> list[DataStreamWriter]:
        """Build the stream writer that aggregates billing lines into daily spend."""
        return [
            self._writer(filter_dated_lines(lines), "table").foreachBatch(self._apply)
        ]

    def read(self) -> DataFrame:
        """Read the daily spend table as of the latest batch."""
        return super().read().drop(self.PARTITION_COLUMN)

    def late_lines(self) -> DataFrame:
        """Read all billing lines quarantined for arriving late."""
        return self._stored(self.late_lines_path, self.INPUTS["billing_lines"])

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        is_late = F.datediff(date_of("exported_at"), "usage_date") > self.max_delay_days
        is_fully_tagged = all_of(has_text(column) for column in TAG_COLUMNS.values())
        daily_spend = batch.groupBy(*self.KEYS).agg(
            F.count_if(~is_late).alias("n_lines"),
            spend(where=~is_late).alias("amount"),
            spend(where=~is_late & ~is_fully_tagged).alias("untagged_amount"),
            F.count_if(is_late).alias("late_lines"),
        )
        with cached(batch), cached(
            daily_spend.select("*", usage_month())
        ) as batch_totals:
            # Collecting the months populates both caches before the two concurrent writes read them.
            partition_filter = touched_by(batch_totals, self.PARTITION_COLUMN)
            writes = [
                lambda: overwrite(
                    batch.filter(is_late),
                    join_path(self.late_lines_path, f"batch={batch_id}"),
                ),
                lambda: self._add_once(batch_totals, partition_filter, batch_id),
            ]
            run_concurrently(self.spark, writes)

    def _add_once(
        self, batch_totals: DataFrame, partition_filter: Column, batch_id: int
    ) -> None:
        def compute_totals() -> DataFrame:
            combined = union_by_name(
                [
                    self._stored(self.table_path, self.SCHEMA).filter(partition_filter),
                    batch_totals,
                ]
            )
            aggregates = [
                F.sum(name).cast(batch_totals.schema[name].dataType).alias(name)
                for name in _DAILY_SUMS
            ]
            return combined.groupBy(*self.KEYS, self.PARTITION_COLUMN).agg(*aggregates)

        totals = load_or_compute(
            self.spark, join_path(self.folder, "totals", str(batch_id)), compute_totals
        )
        replace_partitions(totals, self.table_path, [self.PARTITION_COLUMN])


@dataclass(frozen=True)
class BudgetAlerts(AppendJob):
    """Emits one alert per app and month, at the first export where cumulative spend crosses the threshold.

    Lines from the same export are evaluated together. The latest export may be incomplete, so it is evaluated
    only after a later one arrives. If exports arrive atomically, set `whole_exports` to evaluate it immediately.

    State is a balances table partitioned by month, with one row per app and month. Each batch overwrites
    only the months present in the batch and those with an alert pending on an incomplete export.
    """

    INPUTS = {
        "billing_lines": f"app string, usage_date date, amount {AMOUNT_TYPE}, exported_at timestamp_ntz"
    }

    budget: Budget = DEFAULT_BUDGET
    whole_exports: bool = False

    def writers(self, lines: DataFrame) -> list[DataStreamWriter]:
        """Build the stream writer that checks billing lines against the budget."""
        return [
            self._writer(filter_budget_lines(lines), "table").foreachBatch(self._apply)
        ]

    def read(self) -> DataFrame:
        """Read all alerts, with the time the threshold was crossed and the month's spend at that time."""
        return self._stored(self.table_path, _ALERT_SCHEMA)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self._require_open()
        table = PartitionedTable(
            self.spark,
            join_path(self.folder, "balances"),
            StructType.fromDDL(_BALANCE_SCHEMA),
            "usage_month",
        )
        table.recover()
        balances = self._balances()
        # After recovery, a batch has been applied to either all of its partitions or none.
        if balances.filter(F.col("batch") == batch_id).isEmpty():
            with cached(
                aggregate_spend(batch, "app", usage_month(), "exported_at")
            ) as exports:
                changes = union_by_name([exports, balances.filter("is_due")])
                table.merge(
                    changes,
                    lambda existing, _: self._settled(existing, exports, batch_id),
                )
        alerts = self._balances().filter(F.col("alert_batch") == batch_id)
        overwrite(
            alerts.select(StructType.fromDDL(_ALERT_SCHEMA).names),
            self._batch_path(batch_id),
        )

    def _held_back(self) -> DataFrame:
        amount_expr = f"CAST(balance + open_amount AS {MONEY_TYPE}) AS amount_at_alert"
        return (
            self._balances()
            .filter("is_due")
            .selectExpr(*_BUDGET_KEY, "open_at AS alerted_at", amount_expr)
        )

    def _balances(self) -> DataFrame:
        return self._stored(join_path(self.folder, "balances"), _BALANCE_SCHEMA)

    def _settled(
        self, balances: DataFrame, exports: DataFrame, batch_id: int
    ) -> DataFrame:
        """Apply new exports to the balances. Each item is an export total or, with no timestamp, the prior balance."""
        exported_at = F.col("exported_at")
        prior_balances = balances.selectExpr(
            *_BUDGET_KEY,
            "balance AS amount",
            "alerted_at",
            "amount_at_alert",
            "alert_batch",
        )
        open_exports = balances.filter("open_at IS NOT NULL").selectExpr(
            *_BUDGET_KEY, "open_at AS exported_at", "open_amount AS amount"
        )
        exports = aggregate_spend(
            union_by_name([open_exports, exports]), *_BUDGET_KEY, exported_at
        )
        is_open = (
            F.lit(False)
            if self.whole_exports
            else (exported_at == exports.agg(F.max(exported_at)).scalar()).eqNullSafe(
                True
            )
        )
        items = with_running_aggregates(
            union_by_name([prior_balances, exports]),
            _BUDGET_KEY,
            [exported_at],
            sums={"before": "amount"},
        )
        items = items.withColumns(
            {"is_open": is_open, "running": F.expr("before + amount").cast(MONEY_TYPE)}
        )

        exceeded_at = F.when(
            ~F.col("is_open") & self.budget.alerts_on(F.col("running")), exported_at
        )
        alerted_at = F.coalesce(F.max("alerted_at"), F.min(exceeded_at))
        return items.groupBy(*_BUDGET_KEY).agg(
            alerted_at.alias("alerted_at"),
            F.coalesce(
                F.max("amount_at_alert"), F.min_by("running", exceeded_at)
            ).alias("amount_at_alert"),
            F.coalesce(
                F.max("alert_batch"), F.when(alerted_at.isNotNull(), batch_id)
            ).alias("alert_batch"),
            spend(where=~F.col("is_open")).alias("balance"),
            F.max(F.when(F.col("is_open"), exported_at)).alias("open_at"),
            spend(where=F.col("is_open")).alias("open_amount"),
            (alerted_at.isNull() & self.budget.alerts_on(spend())).alias("is_due"),
            F.lit(batch_id).cast("long").alias("batch"),
        )
