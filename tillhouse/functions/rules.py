"""Build column expressions from declarative validation rules."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import Rule


def violates_any_rule(*rules: Rule) -> Column:
    """Return a filter for rows that violate any of the rules, suitable for predicate pushdown."""
    return F.expr(" OR ".join(rule.broken() for rule in rules) or "false")


def passes_all_rules(*rules: Rule) -> Column:
    """Return true if the row violates none of the rules. The result is never null."""
    return ~violates_any_rule(*rules).eqNullSafe(True)


def first_violated_rule(rules: Iterable[Rule], **substitutions: str) -> Column:
    """Return the name of the first rule the row violates, or null if there is none.

    ``substitutions`` maps column names to SQL expressions to evaluate in their place.
    """
    when_clauses = [
        f"WHEN {rule.broken(**substitutions)} THEN '{rule.name}'" for rule in rules
    ]
    return F.expr(
        f"CASE {' '.join(when_clauses)} END" if when_clauses else "cast(NULL AS string)"
    )
