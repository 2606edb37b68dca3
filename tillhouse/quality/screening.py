"""Validate a batch of new rows before it is written to a table."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.rules import first_violated_rule
from tillhouse.operators.joins import flag_matches
from tillhouse.operators.merge import find_new_rows
from tillhouse.parallel import map_in_parallel
from tillhouse.schema import Table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Tables


def validate_batch(
    tables: Tables, table: Table, df: DataFrame, waived: Collection[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split rows that have no primary key yet into valid rows and rejected rows with a ``reject_reason``.

    The reason is the first violated rule that is not ``waived``, or ``unknown_<parent>``. Only the batch's
    distinct foreign keys are joined to a parent table. The batch itself is joined only to the unmatched keys,
    which Spark broadcasts if there are few, so hot keys are not shuffled regardless of batch size.
    """

    def find_unmatched_keys(parent: Table) -> DataFrame:
        return materialize(
            find_new_rows(
                df.select(parent.key).distinct(), tables[parent.name], [parent.key]
            )
        )

    rules = [
        rule
        for rule in table.rules
        if table.key not in rule.columns and rule.name not in waived
    ]
    flagged_df = df
    reasons = [first_violated_rule(rules)]
    for parent, unmatched_df in zip(
        table.parents,
        map_in_parallel(df.sparkSession, find_unmatched_keys, table.parents),
    ):
        reason = f"unknown_{parent.name}"
        flagged_df = flag_matches(
            flagged_df, unmatched_df, [parent.key], reason, distinct=True
        )
        reasons.append(F.when(F.col(reason) | F.isnull(parent.key), reason))
    checked_df = materialize(
        flagged_df.select(*df.columns, F.coalesce(*reasons).alias("reject_reason"))
    )
    valid_df = checked_df.where("reject_reason IS NULL").drop("reject_reason")
    return valid_df, checked_df.where("reject_reason IS NOT NULL")
