"""Test cost reports on synthetic billing data small enough to verify by hand."""

from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest

from pennant.costs import budgets, chargeback, queries, savings, spending, tags
from pennant.costs.categories import ChargeFilter, CostRule
from pennant.costs.lines import build_usage_label, parse_usage_label
from pennant.plans.billing import InvalidAmountError, write_cost_report
from pennant.sources.datasets import BILLING
from tests.helpers import assert_same_rows, make_dataset_df, rows_of, table, write_lines

BILLING_CSV_LINES = (
    "service,usage_type,amount,App,Owner",
    "Keys,Requests,12.5,web,",
    "Compute,a|b,100.00,web,ann",
    "Compute,a|b,-12.50,web,\t",
    "Compute,a|b,,web,ann",
)


def test_text_report(spark, tmp_path):
    write_lines(tmp_path / "costs.csv", *BILLING_CSV_LINES)
    write_cost_report(spark, str(tmp_path / "costs.csv"), str(tmp_path / "report"))
    text = "".join(part.read_text() for part in sorted(tmp_path.glob("report/part-*")))
    assert text.splitlines() == [
        "Compute                  a|b                                        $87.50            2 lines    87.5%",
        "Keys                     Requests                                   $12.50            1 lines    12.5%",
        "TOTAL                                                              $100.00            3 lines",
        "Tagged with App                                                                       3 lines     100%",
        "Tagged with Env                                                                       0 lines       0%",
        "Tagged with Owner                                                                     1 lines      33%",
        "Tagged with CostCenter                                                                0 lines       0%",
        "REJECTED                                                                              1 lines",
    ]


def test_strict_report_raises_on_blank_amount(spark, tmp_path):
    write_lines(tmp_path / "costs.csv", *BILLING_CSV_LINES)
    with pytest.raises(InvalidAmountError, match="costs.csv"):
        write_cost_report(
            spark, str(tmp_path / "costs.csv"), str(tmp_path / "report"), strict=True
        )
    assert not (tmp_path / "report").exists()


def test_percentages_are_null_when_total_is_zero(spark):
    billing_df = make_dataset_df(
        spark, BILLING, "service amount", [("a", "10"), ("b", "-10")]
    )
    result_df = spending.cost_drivers(billing_df).select(
        "spend_rank", "pct", "running_amount"
    )
    assert rows_of(result_df) == [(1, None, 10), (2, None, 0)]


def test_coverage_rounds_half_to_even_and_treats_missing_column_as_untagged(spark):
    billing_df = table(spark, "App string", zip(["x"] * 5 + [None, "", " "]))
    assert rows_of(tags.compute_coverage(billing_df, {"App": "app", "Env": "env"})) == [
        ("App", 5, 8, 62),
        ("Env", 0, 8, 0),
    ]


def test_budget_alerts_only_above_threshold_and_records_first_breach_date(spark):
    charges = [
        ("at", "2025-01-05", "400.00"),
        ("above", "2025-01-05", "400.00"),
        ("above", "2025-01-06", "0.01"),
        ("refunded", "2025-01-07", "450.00"),
        ("refunded", "2025-01-08", "-100.00"),
    ]
    alerts_df = budgets.compute_actual_alerts(
        make_dataset_df(spark, BILLING, "app usage_date amount", charges)
    )
    assert rows_of(alerts_df.select("app", "alert", "first_date")) == [
        ("above", True, date(2025, 1, 6)),
        ("at", False, None),
        ("refunded", False, date(2025, 1, 7)),
    ]


def test_forecast_accounts_for_leap_day_with_custom_budget(spark):
    charges = [("web", "2024-02-14", "500"), ("web", "2025-02-14", "500")]
    billing_df = make_dataset_df(spark, BILLING, "app usage_date amount", charges)
    result_df = budgets.compute_forecast_alerts(
        billing_df, budgets.Budget(limit=Decimal(1000))
    ).select("alert", "forecast")
    assert_same_rows(rows_of(result_df), [(False, 1000.0), (True, 500 * 29 / 14)])


def test_categories_and_savings_levers_are_provider_agnostic(spark):
    charges = [
        ("2025-01-05", "VM", "Hourly:s", "600"),
        ("2025-02-05", "VM", "Hourly:l", "390"),
    ]
    charges.append(("2025-02-06", "VM", "Address", "10"))
    billing_df = make_dataset_df(
        spark, BILLING, "usage_date service usage_type amount", charges
    )
    hourly_filter = ChargeFilter(("VM",), "Hourly:")

    by_category_df = spending.aggregate_by_category(
        billing_df, [CostRule("hourly", hourly_filter)]
    )
    assert rows_of(by_category_df) == [("hourly", 2, 990, 99), ("other", 1, 10, 1)]
    result_df = savings.estimate_savings(
        billing_df,
        [
            savings.SavingsLever("spot", hourly_filter, rate=0.6),
            savings.SavingsLever("idle", flat=100.0),
        ],
    )
    expected = [
        ("spot", 495.0, 297.0, 3564.0),
        ("idle", None, 100.0, 1200.0),
        ("total", None, 397.0, 4764.0),
    ]
    assert_same_rows(rows_of(result_df), expected)


@pytest.mark.parametrize("discount", [Decimal("0.28"), Decimal("0.5")], ids=str)
def test_optimal_commitment_is_smallest_that_minimizes_cost(spark, discount):
    demand = Random(1).choices(range(1, 200), k=80) + [0] * 10
    daily_spend = [
        (date(2025, 1, 1) + timedelta(days=n), str(amount))
        for n, amount in enumerate(demand)
        if amount
    ]
    charges = [(*row, "Compute", "OnDemand:m5.large", "prod") for row in daily_spend]
    billing_df = make_dataset_df(
        spark, BILLING, "usage_date amount service usage_type env", charges
    )

    cost, commitment = min(
        (sum((1 - discount) * c + max(d - c, 0) for d in demand), c) for c in range(200)
    )
    plan = savings.find_optimal_commitment(billing_df, discount).first()
    assert (plan.commitment, plan.saving) == (
        commitment,
        pytest.approx(float(sum(demand) - cost)),
    )


def test_allocation_distributes_cents_by_largest_remainder(spark):
    charges = [("even", center, "1.00") for center in "abc"] + [
        ("even", " ", "-0.05"),
        ("even", "credit", "-9.00"),
    ]
    charges += [
        ("uneven", "a", "1.00"),
        ("uneven", "b", "2.00"),
        ("uneven", None, "0.01"),
        ("unused", None, "7.00"),
    ]
    billing_df = make_dataset_df(
        spark,
        BILLING,
        "service costcenter amount usage_date",
        [(*row, "2025-01-05") for row in charges],
    )
    allocated_df = chargeback.allocate_untagged(billing_df).selectExpr(
        "service", "costcenter", "string(allocated)"
    )
    assert rows_of(allocated_df) == [
        ("even", "a", "-0.02"),
        ("even", "b", "-0.02"),
        ("even", "c", "-0.01"),
        ("even", "credit", "0.00"),
        ("uneven", "a", "0.00"),
        ("uneven", "b", "0.01"),
        ("unused", None, "7.00"),
    ]


def test_anomaly_requires_four_weeks_of_history_and_excess_above_minimum(spark):
    def make_spike(app, n_days, spike_amount):
        amounts = ["10.00"] * n_days + [spike_amount]
        return [
            (app, date(2025, 1, 1) + timedelta(days=n), amount)
            for n, amount in enumerate(amounts)
        ]

    charges = (
        make_spike("young", 27, "999")
        + make_spike("at", 28, "30.00")
        + make_spike("above", 40, "30.01")
    )
    anomalies_df = spending.detect_anomalies(
        make_dataset_df(spark, BILLING, "app usage_date amount", charges)
    )
    assert rows_of(anomalies_df) == [
        ("above", date(2025, 2, 10), Decimal("30.01"), 10.0, 0.0)
    ]


def test_spend_is_sorted_descending_with_ties_broken_by_name(spark, tmp_path):
    rows = [
        ("B", "x", "5"),
        ("C", "x", "9"),
        ("A", "y", "5"),
        ("A", "x", "-1"),
        ("A", None, "5"),
    ]
    billing_df = table(
        spark, "service string, usage_type string, amount decimal(18,2)", rows
    )
    billing_df.write.parquet(str(tmp_path / "billing_lines.parquet"))
    actual = [row[:2] for row in queries.sort_by_spend(spark, str(tmp_path)).collect()]
    assert actual == [("C", "x"), ("A", None), ("A", "y"), ("B", "x"), ("A", "x")]


def test_usage_label_round_trips_special_characters(spark):
    parts = ["", "a", "|", "a|b", "\\", "\\|", "a\nb"]
    usage_df = table(
        spark,
        "service string, usage_type string",
        [(service, usage) for service in parts for usage in parts],
    )
    assert rows_of(
        usage_df.select(build_usage_label()).select(*parse_usage_label("label"))
    ) == rows_of(usage_df)
