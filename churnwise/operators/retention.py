"""Retention decisions: risk ranks, contact lists, campaign value and risk tiers.

The budget is a share of customers, not money: with n customers a budget b
contacts k = max(1, floor(n b)) of them, highest predicted risk first, ties by
customer key. Everything is an aggregate or a running sum over the ranked
rows, computed by ``ordering.ranked``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import join_on_groups
from churnwise.operators.ordering import ranked

P = "predicted_churn_probability"
KEY = "customerID"


@dataclass(frozen=True)
class Assumptions:
    """Business assumptions of a retention campaign (fixed inputs, not measured)."""

    save_rate: float = 0.25
    customer_value: float = 200.0
    contact_cost: float = 5.0


# Action tiers by predicted risk: lower bound of p, tier name, suggested action.
TIERS = (
    (0.50, "Immediate intervention", "High-touch retention offer or priority call"),
    (0.30, "Nurture sequence", "Targeted message, service review, or incentive test"),
    (None, "Monitor", "Standard service and drift monitoring"),
)


def rank_by_risk(scored: DataFrame, by: Sequence[str], key: str = KEY, p: str = P, cumulative: bool = False,
                 group_rows: int | None = None) -> DataFrame:
    """Add ``risk_rank`` (1 = highest p, ties by key) and, optionally, ``cumulative_risk``.

    ``group_rows`` is a known bound on the rows of one group (it saves a count).
    """
    running = {"cumulative_risk": F.col(p)} if cumulative else None
    return ranked(scored, by, [F.col(p).desc(), F.col(key).asc()], rank_col="risk_rank", running=running, total_rows=group_rows)


def budget_k(n: F.Column, budget: F.Column | float) -> F.Column:
    """k = max(1, floor(n x budget)) in double precision."""
    b = F.lit(float(budget)) if not isinstance(budget, F.Column) else budget
    return F.greatest(F.lit(1), F.floor(n.cast("double") * b).cast("long")).cast("long")


def expected_value(scored: DataFrame, a: Assumptions = Assumptions(), p: str = P) -> DataFrame:
    """Per customer: p x save rate x customer value - contact cost."""
    return scored.withColumn("expected_value", F.col(p) * F.lit(a.save_rate) * F.lit(a.customer_value) - F.lit(a.contact_cost))


def group_sizes(scored: DataFrame, by: Sequence[str], p: str = P) -> DataFrame:
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sum(p).alias("total_risk"))


def contact_list(scored: DataFrame, by: Sequence[str], budget: float = 0.20, key: str = KEY, p: str = P,
                 group_rows: int | None = None) -> DataFrame:
    """The first k customers by risk per group."""
    sizes = group_sizes(scored, by, p)
    r = rank_by_risk(scored, by, key, p, group_rows=group_rows)
    # One row per group: broadcast.
    r = join_on_groups(r, F.broadcast(sizes), by)
    return r.where(F.col("risk_rank") <= budget_k(F.col("n"), budget)).select(*by, key, p, "risk_rank")


def budget_curve(scored: DataFrame, by: Sequence[str], percents: Sequence[int] = tuple(range(1, 81)),
                 a: Assumptions = Assumptions(), key: str = KEY, p: str = P, group_rows: int | None = None) -> DataFrame:
    """Campaign value at each budget ``i / 100``.

    The ranked rows carry the running risk sum; the grid of (group, budget)
    rows asks for rank k, an equi-join against a small broadcast table.
    """
    spark = scored.sparkSession
    sizes = group_sizes(scored, by, p)
    grid = spark.createDataFrame([(int(i),) for i in percents], "budget_percent int")
    wanted = sizes.crossJoin(grid).withColumn(
        "risk_rank", budget_k(F.col("n"), F.col("budget_percent") / F.lit(100.0))
    )
    r = rank_by_risk(scored, by, key, p, cumulative=True, group_rows=group_rows)
    hit = join_on_groups(r, F.broadcast(wanted.select(*by, "budget_percent", "risk_rank")), [*by, "risk_rank"])
    s = F.col("cumulative_risk")
    return hit.select(
        *by,
        F.col("budget_percent").cast("int").alias("budget_percent"),
        F.col("risk_rank").alias("targeted_customers"),
        (s * F.lit(a.save_rate)).alias("expected_saved_customers"),
        (F.col("risk_rank") * F.lit(a.contact_cost)).cast("double").alias("contact_cost"),
        (F.lit(a.save_rate) * F.lit(a.customer_value) * s).alias("protected_value"),
        (F.lit(a.save_rate) * F.lit(a.customer_value) * s - F.col("risk_rank") * F.lit(a.contact_cost)).alias("expected_net_value"),
    )


def campaign_value(scored: DataFrame, by: Sequence[str], budget: float = 0.20, a: Assumptions = Assumptions(),
                   key: str = KEY, p: str = P, group_rows: int | None = None) -> DataFrame:
    """n, k, coverage, expected saves, contact cost, protected and net value, assumptions."""
    listed = contact_list(scored, by, budget, key, p, group_rows)
    sizes = group_sizes(scored, by, p)
    s = listed.groupBy(*by).agg(F.count(F.lit(1)).alias("targeted"), F.sum(p).alias("_s"))
    out = join_on_groups(sizes, s, by)
    return out.select(
        *by,
        F.col("n").alias("test_customers"),
        F.col("targeted"),
        (F.col("targeted") / F.col("n")).alias("coverage"),
        (F.col("_s") * F.lit(a.save_rate)).alias("expected_saved_customers"),
        (F.col("targeted") * F.lit(a.contact_cost)).cast("double").alias("contact_cost"),
        (F.col("_s") * F.lit(a.save_rate) * F.lit(a.customer_value)).alias("protected_value"),
        (F.col("_s") * F.lit(a.save_rate) * F.lit(a.customer_value) - F.col("targeted") * F.lit(a.contact_cost)).alias("expected_net_value"),
        F.lit(a.save_rate).alias("save_rate"),
        F.lit(a.customer_value).alias("customer_value"),
        F.lit(a.contact_cost).alias("contact_cost_per_customer"),
    )


def risk_concentration(scored: DataFrame, by: Sequence[str], key: str = KEY, p: str = P,
                       group_rows: int | None = None) -> DataFrame:
    """Cumulative risk and its share of the total against the share of customers contacted."""
    sizes = group_sizes(scored, by, p)
    r = join_on_groups(rank_by_risk(scored, by, key, p, cumulative=True, group_rows=group_rows), F.broadcast(sizes), by)
    return r.select(
        *by,
        "risk_rank",
        (F.col("risk_rank") / F.col("n")).alias("contacted_share"),
        "cumulative_risk",
        F.try_divide(F.col("cumulative_risk"), F.when(F.col("total_risk") != 0, F.col("total_risk"))).alias("cumulative_risk_share"),
    )


def tier_of(p: str = P) -> tuple[F.Column, F.Column]:
    """Tier name and suggested action of a probability."""
    x = F.col(p)
    name, action = None, None
    for lo, tier, act in TIERS:
        if lo is None:
            name, action = name.otherwise(F.lit(tier)), action.otherwise(F.lit(act))
        elif name is None:
            name, action = F.when(x >= lo, F.lit(tier)), F.when(x >= lo, F.lit(act))
        else:
            name, action = name.when(x >= lo, F.lit(tier)), action.when(x >= lo, F.lit(act))
    return name, action


def risk_tiers(scored: DataFrame, by: Sequence[str], p: str = P) -> DataFrame:
    """Customers per tier and group, with every tier present even when empty."""
    spark = scored.sparkSession
    name, _ = tier_of(p)
    counts = scored.groupBy(*by, name.alias("tier")).agg(F.count(F.lit(1)).alias("customers"))
    tiers = spark.createDataFrame([(t, a) for _, t, a in TIERS], "tier string, suggested_action string")
    groups = scored.select(*by).distinct()
    full = groups.crossJoin(F.broadcast(tiers))
    return join_on_groups(full, counts, [*by, "tier"], "left").select(
        *by, "tier", "suggested_action", F.coalesce("customers", F.lit(0)).cast("long").alias("customers")
    )


def lift_by_decile(scored: DataFrame, by: Sequence[str], y: str = "actual_churn", key: str = KEY, p: str = P,
                   group_rows: int | None = None, buckets: int = 10) -> DataFrame:
    """Churn rate, lift and cumulative capture per risk decile.

    Customers are ranked by p (highest first, ties by key); rank r of n falls
    in decile ceil(10 r / n). Lift is the decile's churn rate over the group's;
    captured_share is the share of all churners found up to that decile.
    """
    sizes = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(y)).alias("_churners"))
    r = join_on_groups(rank_by_risk(scored, by, key, p, group_rows=group_rows), F.broadcast(sizes), by)
    r = r.withColumn("decile", F.ceil(F.lit(float(buckets)) * F.col("risk_rank") / F.col("_n")).cast("int"))
    per = r.groupBy(*by, "decile").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col(y)).cast("long").alias("churners"),
        F.first("_n").alias("_n"),
        F.first("_churners").alias("_all"),
    )
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # At most ten rows per group: a per-group window over deciles.
    rate = F.col("churners") / F.col("customers")
    overall = F.col("_all") / F.col("_n")
    return per.select(
        *by, "decile", "customers", "churners", rate.alias("churn_rate"),
        F.try_divide(rate, F.when(overall != 0, overall)).alias("lift"),
        F.try_divide(F.sum("churners").over(w).cast("double"), F.when(F.col("_all") != 0, F.col("_all")).cast("double")).alias("captured_share"),
    )


def campaign_effect(campaign: DataFrame, by: Sequence[str], customer_value: float = 200.0, contact_cost: float = 5.0) -> DataFrame:
    """What contacting customers achieved, per group and risk tier, measured against customers left alone.

    ``campaign`` has one row per customer with ``tier``, ``contacted`` (true, or false for the control group) and ``left`` (0 or 1). The
    difference of the two churn rates comes with its 95% interval, as the share of would-be leavers saved and as net value per contact.
    Every tier has a row; what needs the rate of an empty group is null.
    """
    tiers = campaign.sparkSession.createDataFrame([(t,) for _, t, _ in TIERS], "tier string")
    groups = campaign.select(*by).distinct().crossJoin(F.broadcast(tiers))
    counts = campaign.groupBy(*by, "tier").agg(
        F.count_if("contacted").alias("contacted"), F.count_if(~F.col("contacted")).alias("controls"),
        F.avg(F.when(F.col("contacted"), F.col("left"))).alias("contacted_churn_rate"),
        F.avg(F.when(~F.col("contacted"), F.col("left"))).alias("control_churn_rate"),
    )
    a, b, difference = F.col("contacted_churn_rate"), F.col("control_churn_rate"), F.col("rate_difference")
    margin = 1.96 * F.sqrt(a * (1 - a) / F.col("contacted") + b * (1 - b) / F.col("controls"))
    full = join_on_groups(groups, counts, [*by, "tier"], "left").fillna(0, ["contacted", "controls"]).withColumn("rate_difference", b - a)
    return full.select(
        *by, "tier", "contacted", "controls", "contacted_churn_rate", "control_churn_rate", "rate_difference",
        F.when(difference.isNotNull(), difference - margin).alias("difference_low"),
        F.when(difference.isNotNull(), difference + margin).alias("difference_high"),
        F.try_divide(difference, b).alias("save_rate"),
        (customer_value * difference - contact_cost).alias("net_value_per_contact"),
    )
