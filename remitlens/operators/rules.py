"""Rules for classifying denials by root cause.

A rule is a predicate on one *evidence* row: a staged claim with ``dx_pair_valid``,
``is_resubmission`` and the remit's ``carc_code`` (null until the payer responds). Payers often
send a generic or incorrect code, so the standard rules check the claim itself.
"""

import tomllib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitlens.functions.columns import is_true


@dataclass(frozen=True, eq=False)
class Rule:
    """A rule that detects one preventable denial cause.

    ``condition`` is a Column or a SQL expression, and ``explanation`` is the message shown to a biller.
    Deadline rules can set ``days_over`` to a SQL expression for the number of days past the deadline.
    """

    cause: str
    condition: Column | str
    explanation: str = ""
    days_over: str = "NULL"

    def holds(self) -> Column:
        """Return a boolean column indicating whether the rule matches. Null is treated as false."""
        return is_true(
            F.expr(self.condition)
            if isinstance(self.condition, str)
            else self.condition
        )


Rules = Sequence[Rule]

# In order of precedence: a denial is assigned the cause of the first matching rule.
STANDARD_RULES: Rules = (
    Rule(
        "duplicate_claim",
        "is_resubmission OR carc_code = '18'",
        "The visit had already been billed to this payer, by our records or by the payer's reason code 18.",
    ),
    Rule(
        "coverage_termed",
        "service_date > coverage_end_date",
        "The patient's insurance had ended before the day of care.",
        days_over="datediff(service_date, coverage_end_date)",
    ),
    Rule(
        "timely_filing",
        "submission_lag_days > filing_limit_days",
        "The claim was sent more days after the care than this payer allows.",
        days_over="submission_lag_days - filing_limit_days",
    ),
    Rule(
        "missing_auth",
        "auth_required AND auth_number IS NULL",
        "Care in this department needs the payer's approval, and the claim cites none.",
    ),
    Rule(
        "invalid_dx_pair",
        "NOT dx_pair_valid",
        "The claim gives no diagnosis that is allowed for its procedure.",
    ),
    Rule(
        "missing_modifier",
        "modifier_required AND modifier IS NULL",
        "This procedure code must be qualified by a modifier, and the claim has none.",
    ),
)

CAUSES = tuple(rule.cause for rule in STANDARD_RULES)

# The claim adjustment reason code (CARC) specific to each cause.
PRIMARY_CODES = {
    "duplicate_claim": "18",
    "coverage_termed": "27",
    "timely_filing": "29",
    "missing_auth": "197",
    "invalid_dx_pair": "11",
    "missing_modifier": "4",
}

# The less specific code that payers sometimes send for each cause instead.
GENERIC_CODES = {
    "duplicate_claim": "18",
    "coverage_termed": "26",
    "timely_filing": "29",
    "missing_auth": "16",
    "invalid_dx_pair": "16",
    "missing_modifier": "16",
}

# Alternative rule set that classifies by the payer's reason code alone.
CODE_RULES: Rules = tuple(
    Rule(cause, f"carc_code = '{code}'", f"The payer answered with reason code {code}.")
    for cause, code in PRIMARY_CODES.items()
)


def parse_rules(text: str) -> list[Rule]:
    """Parse rules from a TOML document in which each ``[[rule]]`` table has the fields of a :class:`Rule`."""
    document = tomllib.loads(text)
    if document.keys() != {"rule"}:
        raise ValueError("expected one or more [[rule]] tables and nothing else")
    try:
        return [Rule(**fields) for fields in document["rule"]]
    except TypeError as error:
        raise ValueError(f"not a valid rule: {error}") from error


def first_match(rules: Rules, value_fn: Callable[[Rule], Column | str]) -> Column:
    """Return ``value_fn(rule)`` for the first matching rule, or null if none matches."""
    case_expr = F.when(F.lit(False), None)
    for rule in rules:
        case_expr = case_expr.when(rule.holds(), value_fn(rule))
    return case_expr


def first_cause(rules: Rules = STANDARD_RULES) -> Column:
    """Return the cause of the first matching rule, or null if none matches."""
    return first_match(rules, lambda rule: rule.cause).cast("string")


def cause_flags(rules: Rules = STANDARD_RULES) -> dict[str, Column]:
    """Map each cause, in order of precedence, to a column that is true if any of its rules matches."""
    flags: dict[str, Column] = {}
    for rule in rules:
        flags[rule.cause] = (
            flags[rule.cause] | rule.holds() if rule.cause in flags else rule.holds()
        )
    return flags


def distinct_causes(rules: Rules) -> list[str]:
    """Return the distinct causes in ``rules``, in order of precedence."""
    return list(dict.fromkeys(rule.cause for rule in rules))


def rule_set_variants(rules: Rules = STANDARD_RULES) -> dict[str, Rules]:
    """Return named variants of ``rules``: standard, reversed, one ablation per cause, and reason codes only."""
    ablations = {
        f"without_{cause}": [r for r in rules if r.cause != cause]
        for cause in distinct_causes(rules)
    }
    return {
        "standard": rules,
        "reversed": rules[::-1],
        **ablations,
        "codes_only": CODE_RULES,
    }
