"""Row-level data quality rules, declared once for both valid and quarantined rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON_SEPARATOR = " | "

# Always true, but blocks predicate pushdown. A filter on `is_valid` would otherwise be pushed
# below the parsing that the rules depend on, and every value would be parsed twice.
_PUSHDOWN_BARRIER = "spark_partition_id() >= 0"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that every valid row must satisfy. A null result counts as a failure."""

    code: str
    label: str
    condition: str
    checks_code_list: bool = False

    @classmethod
    def code_list(
        cls, code: str, label: str, column: str, accepted_values: Sequence[str]
    ) -> "Rule":
        """Create a rule requiring a column to contain one of the accepted codes."""
        values = ", ".join(f"'{value}'" for value in accepted_values)
        return cls(code, label, f"{column} IN ({values})", checks_code_list=True)

    @property
    def failure_text(self) -> str:
        return f"{self.code}:{self.label}"

    def is_broken(self, lenient: bool) -> Column:
        """Return a condition for reportable violations. Lenient mode does not report null codes."""
        outcome = "FALSE" if lenient and self.checks_code_list else "NOT TRUE"
        return F.expr(f"({self.condition}) IS {outcome}")


def failure_reason(rules: Sequence[Rule], lenient: bool = False) -> Column:
    """Concatenate the messages of all failed rules in order, or return null if there are none."""
    messages = (F.when(rule.is_broken(lenient), rule.failure_text) for rule in rules)
    return F.nullif(F.concat_ws(REASON_SEPARATOR, *messages), F.lit(""))


def apply_rules(
    df: DataFrame, rules: Sequence[Rule], lenient: bool = False
) -> DataFrame:
    """Add `is_valid` and `quarantine_reason` to every row."""
    valid_condition = " AND ".join(
        [*(f"({rule.condition}) IS TRUE" for rule in rules), _PUSHDOWN_BARRIER]
    )
    return df.withColumns(
        {
            "is_valid": F.expr(valid_condition),
            "quarantine_reason": failure_reason(rules, lenient),
        }
    )
