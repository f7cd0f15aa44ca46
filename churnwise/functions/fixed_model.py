"""A fixed logistic churn model with literal coefficients.

It stands in for a fitted linear model wherever a job needs scores that any
engine can reproduce exactly: batch and stream scoring, attributions, partial
dependence and importance. In log-odds::

    z = -1.5 + 1.2 [Contract = 'Month-to-month'] + 0.8 [InternetService = 'Fiber optic']
        - 0.03 tenure + 0.01 MonthlyCharges
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwise.functions.columns import col, sigmoid

INTERCEPT = -1.5
# Coefficients of the four inputs, in log-odds per unit.
COEFFICIENTS = {
    "contract_month_to_month": 1.2,
    "fiber_optic": 0.8,
    "tenure": -0.03,
    "MonthlyCharges": 0.01,
}
# Raw columns the model reads.
REQUIRED_COLUMNS = ("Contract", "InternetService", "tenure", "MonthlyCharges")
MODEL_NAME = "telco-churn"
MODEL_VERSION = "fixed-1"


def month_to_month(contract: str | Column = "Contract") -> Column:
    """1.0 when the contract is exactly ``Month-to-month``, else 0.0 (null gives 0)."""
    return F.when(col(contract) == F.lit("Month-to-month"), 1.0).otherwise(0.0)


def fiber_optic(internet: str | Column = "InternetService") -> Column:
    """1.0 when internet service is exactly ``Fiber optic``, else 0.0 (null gives 0)."""
    return F.when(col(internet) == F.lit("Fiber optic"), 1.0).otherwise(0.0)


def log_odds_from_inputs(a: Column, b: Column, tenure: Column, charges: Column) -> Column:
    """z from the already-encoded inputs."""
    return (
        F.lit(INTERCEPT)
        + F.lit(COEFFICIENTS["contract_month_to_month"]) * a
        + F.lit(COEFFICIENTS["fiber_optic"]) * b
        + F.lit(COEFFICIENTS["tenure"]) * tenure.cast("double")
        + F.lit(COEFFICIENTS["MonthlyCharges"]) * charges.cast("double")
    )


def log_odds(
    contract: str | Column = "Contract",
    internet: str | Column = "InternetService",
    tenure: str | Column = "tenure",
    charges: str | Column = "MonthlyCharges",
) -> Column:
    return log_odds_from_inputs(month_to_month(contract), fiber_optic(internet), col(tenure), col(charges))


def probability(
    contract: str | Column = "Contract",
    internet: str | Column = "InternetService",
    tenure: str | Column = "tenure",
    charges: str | Column = "MonthlyCharges",
) -> Column:
    return sigmoid(log_odds(contract, internet, tenure, charges))
