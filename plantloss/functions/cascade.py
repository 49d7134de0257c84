"""Indirect loss: the downstream cost of a run's downtime, rejects and overtime."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantloss.config import CascadeModel


def indirect_loss(model: CascadeModel) -> Column:
    """Return the total cost of all cascade rule effects for a run.

    A rule applies only if its effect column is greater than 0. The sum is null if
    any rule's cause is null, and 0 for a model without rules.
    """
    terms = [
        f"{rule.cause} * IF({rule.effect} > 0, {rule.coefficient * model.unit_cost(rule.effect)}D, 0D)"
        for rule in model.rules
    ]
    return F.expr(" + ".join(["0D", *terms]))
