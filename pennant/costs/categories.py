"""Classify charges by service and usage type prefix."""

import json
from collections.abc import Sequence
from importlib import resources
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class ChargeFilter(NamedTuple):
    """A filter on billing lines by service and, optionally, usage type prefix."""

    services: tuple[str, ...]
    usage_prefix: str = ""

    def matches(self) -> Column:
        """Return whether a billing line matches this filter."""
        in_services = F.col("service").isin(*self.services)
        return (
            in_services & F.col("usage_type").startswith(self.usage_prefix)
            if self.usage_prefix
            else in_services
        )

    def detail(self) -> Column:
        """Return the usage type without its prefix for matching lines, and null otherwise."""
        return F.when(
            self.matches(), F.substr("usage_type", F.lit(len(self.usage_prefix) + 1))
        )


COMPUTE = ChargeFilter(("Compute",))
ON_DEMAND = ChargeFilter(("Compute",), "OnDemand:")
SPOT = ChargeFilter(("Compute",), "Spot:")
STORED_OBJECTS = ChargeFilter(("ObjectStore",), "Stored:")

# Default rules for reports. The file also serves as an example of the format.
DEFAULT_RULES_FILE = resources.files(__package__) / "cost_rules.json"
DEFAULT_CATEGORY = "other"


class CostRule(NamedTuple):
    """A rule that assigns a category and a potential savings rate to matching charges."""

    category: str
    charge: ChargeFilter
    saving_rate: float = 0.0


def read_rules(path: str | Path = DEFAULT_RULES_FILE) -> list[CostRule]:
    """Read a JSON list of rules, each with `category`, `services`, and optional `usage_prefix` and `saving_rate`."""

    def parse_rule(
        category: str,
        services: list[str],
        usage_prefix: str = "",
        saving_rate: float = 0.0,
    ) -> CostRule:
        if isinstance(services, str) or not services or not 0 <= saving_rate <= 1:
            raise ValueError(
                f"The rule for {category} needs a list of services and a saving rate from 0 to 1."
            )
        return CostRule(
            category, ChargeFilter(tuple(services), usage_prefix), float(saving_rate)
        )

    rules_file = Path(path) if isinstance(path, str) else path
    return [
        parse_rule(**entry)
        for entry in json.loads(rules_file.read_text(encoding="utf-8"))
    ]


def match_first_rule(rules: Sequence[CostRule]) -> Column:
    """Return a struct of the first matching rule's `category` and `saving_rate`, defaulting to 'other' and 0."""

    def build_rule_struct(category: str, saving_rate: float) -> Column:
        return F.struct(
            F.lit(category).alias("category"), F.lit(saving_rate).alias("saving_rate")
        )

    matches = [
        F.when(
            rule.charge.matches(), build_rule_struct(rule.category, rule.saving_rate)
        )
        for rule in rules
    ]
    return F.coalesce(*matches, build_rule_struct(DEFAULT_CATEGORY, 0.0))
