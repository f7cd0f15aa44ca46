"""Feature engineering for the telco customer table.

Row-wise encoders are plain column expressions. The few steps that need a
statistic of the whole table (a quantile, the category levels) compute it in
one aggregate, collect only that small result, and apply it as a literal.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import col
from churnwise.operators.clean import coerce_numeric, normalize_label
from churnwise.operators.ordering import exact_quantiles

# Largest number of levels a categorical column may have before dummy coding
# refuses it; levels are collected to the driver.
MAX_LEVELS = 1000

YES_NO = ("Partner", "Dependents", "PhoneService", "PaperlessBilling")
# Add-on columns whose "No internet service" / "No phone service" mean No.
ADD_ONS = ("OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "MultipleLines")
NO_SERVICE = ("No internet service", "No phone service")
CONTRACT_LEVELS = {"Month-to-month": 0, "One year": 1, "Two year": 2}
SERVICE_COLUMNS = ("PhoneService", "MultipleLines", "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies")
# Right-closed tenure bins (-1,6], (6,12], (12,24], (24,36], (36,1000] numbered 0..4.
TENURE_EDGES = (-1, 6, 12, 24, 36, 1000)

# The 32 engineered predictors, in table order.
CUSTOMER_PREDICTORS = (
    "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService", "MultipleLines", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
    "PaperlessBilling", "MonthlyCharges", "TotalCharges", "gender_Male", "InternetService_Fiber",
    "InternetService_None", "PaymentMethod_Credit card (automatic)", "PaymentMethod_Electronic check",
    "PaymentMethod_Mailed check", "AutoPay", "NumServices", "TenureBin", "HighChargeFlag",
    "Contract_x_Charge", "Fiber_x_Charge", "ChargesPerTenure", "LogMonthlyCharges", "LogTotalCharges",
    "IsNewCustomer",
)


def _fail(column: str, value: Column, what: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"unexpected {what} in {column}: '"), F.coalesce(value.cast("string"), F.lit("NULL")), F.lit("'")))


def yes_no(c: str | Column, as_no: Sequence[str] = ()) -> Column:
    """``Yes`` -> 1, ``No`` (or any of ``as_no``) -> 0; any other value fails."""
    name = c if isinstance(c, str) else "column"
    x = col(c)
    return (
        F.when(x == "Yes", F.lit(1))
        .when((x == "No") | x.isin(*as_no), F.lit(0))
        .otherwise(_fail(name, x, "yes/no value"))
        .cast("int")
    )


def encode_yes_no(df: DataFrame, cols: Iterable[str], as_no: Sequence[str] = ()) -> DataFrame:
    return df.withColumns({c: yes_no(c, as_no) for c in cols})


def encode_ordinal(df: DataFrame, column: str, levels: dict[str, int]) -> DataFrame:
    """Map each known level to its integer; other values fail."""
    x = F.col(column)
    expr = None
    for level, code in levels.items():
        expr = (F.when(x == level, F.lit(code)) if expr is None else expr.when(x == level, F.lit(code)))
    expr = expr.otherwise(_fail(column, x, "level")).cast("int")
    return df.withColumn(column, expr)


def indicator(c: str | Column, value) -> Column:
    """1 when equal to ``value``, else 0; null gives 0."""
    return col(c).eqNullSafe(F.lit(value)).cast("int")


def guard_levels(df: DataFrame, cols: Sequence[str], max_levels: int = MAX_LEVELS) -> None:
    """Fail before collecting levels of a column that is not really categorical.

    A HyperLogLog count is cheap and bounded in memory, unlike collecting the
    distinct values themselves.
    """
    approx = df.agg(*[F.approx_count_distinct(c).alias(c) for c in cols]).first().asDict()
    wide = [c for c, n in approx.items() if n > max_levels]
    if wide:
        raise ValueError(f"too many levels to dummy-code: {', '.join(wide)}")


def category_levels(df: DataFrame, cols: Sequence[str], max_levels: int = MAX_LEVELS) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each categorical column, guarded by ``guard_levels``."""
    if not cols:
        return {}
    guard_levels(df, cols, max_levels)
    row = df.agg(*[F.array_sort(F.collect_set(F.col(c).cast("string"))).alias(c) for c in cols]).first()
    return {c: list(row[c]) for c in cols}


PAYMENT_LEVELS = ["Bank transfer (automatic)", "Credit card (automatic)", "Electronic check", "Mailed check"]


def dummies(df: DataFrame, cols: Sequence[str], drop_first: bool = False, dummy_na: bool = False,
            levels: dict[str, list[str]] | None = None) -> DataFrame:
    """One ``<col>_<level>`` 0/1 column per sorted level, replacing ``col``.

    ``drop_first`` leaves out the first level; ``dummy_na`` adds ``<col>_nan``
    for nulls.
    """
    levels = levels or category_levels(df, cols)
    out = df
    for c in cols:
        names = levels[c][1:] if drop_first else levels[c]
        exprs = {f"{c}_{v}": indicator(F.col(c), v) for v in names}
        if dummy_na:
            exprs[f"{c}_nan"] = F.col(c).isNull().cast("int")
        out = out.withColumns(exprs).drop(c)
    return out


def auto_pay(credit_card: str = "PaymentMethod_Credit card (automatic)", e_check: str = "PaymentMethod_Electronic check",
             mailed: str = "PaymentMethod_Mailed check") -> Column:
    """1 for automatic credit card, or when neither check type is used."""
    return ((F.col(credit_card) == 1) | ((F.col(e_check) == 0) & (F.col(mailed) == 0))).cast("int")


def count_flags(cols: Sequence[str]) -> Column:
    return sum((F.col(c) for c in cols[1:]), F.col(cols[0])).cast("int")


def bin_right_closed(c: str | Column, edges: Sequence[float]) -> Column:
    """Index of the right-closed bin ``(edges[i], edges[i+1]]``; values outside fail."""
    x = col(c)
    expr = None
    for i in range(len(edges) - 1):
        cond = (x > edges[i]) & (x <= edges[i + 1])
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    name = c if isinstance(c, str) else "value"
    return expr.otherwise(_fail(name, x, "value outside the bins")).cast("int")


def above_quantile(df: DataFrame, column: str, q: float, name: str) -> DataFrame:
    """``name`` = 1 when ``column`` is strictly above its interpolated ``q`` quantile.

    The quantile is exact (``ordering.exact_quantiles``) and is applied as a
    literal.
    """
    row = exact_quantiles(df, [], column, [q]).first()
    cut = None if row is None else row["value"]
    return df.withColumn(name, (F.col(column) > F.lit(cut).cast("double")).cast("int"))


def customer_features(raw: DataFrame) -> DataFrame:
    """The engineered telco table: ``customerID``, 32 numeric predictors and 0/1 ``Churn``.

    Blank total charges become 0 here (they belong to customers with zero
    tenure). Unexpected category values fail the job.
    """
    df = normalize_label(raw, "Churn", fallback="")
    df = coerce_numeric(df, ["TotalCharges"], on_error="zero")
    df = encode_yes_no(df, YES_NO)
    df = encode_yes_no(df, ADD_ONS, as_no=NO_SERVICE)
    df = encode_ordinal(df, "Contract", CONTRACT_LEVELS)
    df = df.withColumns({
        "gender_Male": indicator("gender", "Male"),
        "InternetService_Fiber": indicator("InternetService", "Fiber optic"),
        "InternetService_None": indicator("InternetService", "No"),
    })
    df = dummies(df, ["PaymentMethod"], drop_first=True, levels={"PaymentMethod": PAYMENT_LEVELS})
    df = df.withColumns({
        "AutoPay": auto_pay(),
        "NumServices": count_flags(SERVICE_COLUMNS),
        "TenureBin": bin_right_closed("tenure", TENURE_EDGES),
    })
    df = above_quantile(df, "MonthlyCharges", 0.75, "HighChargeFlag")
    df = df.withColumns({
        "Contract_x_Charge": F.col("Contract") * F.col("MonthlyCharges"),
        "Fiber_x_Charge": F.col("InternetService_Fiber") * F.col("MonthlyCharges"),
        "ChargesPerTenure": F.try_divide(F.col("TotalCharges"), (F.col("tenure") + 1).cast("double")),
        "LogMonthlyCharges": F.log1p("MonthlyCharges"),
        "LogTotalCharges": F.log1p("TotalCharges"),
        "IsNewCustomer": (F.col("tenure") <= 6).cast("int"),
    })
    return df.select("customerID", *[F.col(f"`{c}`") for c in CUSTOMER_PREDICTORS], "Churn")


# ---------------------------------------------------------------------------
# Preprocessing fitted on training rows: median / mode filling, standardising
# and one-hot coding. Statistics come from two aggregates over the training
# rows; applying them is a single projection.


@dataclass
class Preprocessor:
    """Fitted preprocessing: numerics filled and standardised, categoricals one-hot coded."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    levels: dict[str, list[str]] = field(default_factory=dict)
    scale_numeric: bool = True

    @property
    def numeric_kept(self) -> list[str]:
        """Numeric inputs with at least one training value; all-null columns are dropped."""
        return [c for c in self.numeric if self.medians.get(c) is not None]

    @property
    def feature_names(self) -> list[str]:
        names = [f"num__{c}" for c in self.numeric_kept]
        for c in self.categorical:
            names += [f"cat__{c}_{v}" for v in self.levels[c]]
        return names

    def feature_columns(self) -> list[Column]:
        """One numeric column per feature, in ``feature_names`` order."""
        cols = []
        for c in self.numeric_kept:
            x = F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c]))
            if self.scale_numeric:
                x = (x - F.lit(self.means[c])) / F.lit(self.scales[c])
            cols.append(x.alias(f"num__{c}"))
        for c in self.categorical:
            filled = F.coalesce(F.col(c).cast("string"), F.lit(self.modes[c]))
            for v in self.levels[c]:
                cols.append(F.when(filled == F.lit(v), 1.0).otherwise(0.0).alias(f"cat__{c}_{v}"))
        return cols

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        return df.select(*[F.col(c) for c in keep], *self.feature_columns())

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @classmethod
    def from_json(cls, text: str) -> Preprocessor:
        return cls(**json.loads(text))


def fit_preprocessor(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str], scale_numeric: bool = True) -> Preprocessor:
    """Fit median/mode filling, population standardising and one-hot levels on ``train``.

    A standard deviation of 0 scales by 1. Ties for the most frequent level go
    to the smallest text. Levels are sorted in byte order.
    """
    numeric, categorical = list(numeric), list(categorical)
    if categorical:
        guard_levels(train, categorical)
    first = train.agg(
        *[F.mode(F.col(c).cast("string"), True).alias(f"mode_{i}") for i, c in enumerate(categorical)],
        *[F.array_sort(F.collect_set(F.col(c).cast("string"))).alias(f"lev_{i}") for i, c in enumerate(categorical)],
        F.count(F.lit(1)).alias("_rows"),
    ).first()
    medians = column_medians(train, numeric)
    modes = {c: first[f"mode_{i}"] for i, c in enumerate(categorical)}
    levels = {c: list(first[f"lev_{i}"] or []) for i, c in enumerate(categorical)}
    kept = [c for c in numeric if medians[c] is not None]
    means, scales = {}, {}
    if kept:
        filled = [F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) for c in kept]
        spread = {r["_c"]: r for r in _stacked(train, filled).groupBy("_c").agg(F.avg("_v").alias("mean"), F.stddev_pop("_v").alias("scale")).collect()}
        for i, c in enumerate(kept):
            means[c] = float(spread[i]["mean"])
            s = float(spread[i]["scale"] or 0.0)
            scales[c] = s if s > 0 else 1.0
    return Preprocessor(numeric, categorical, medians, means, scales, modes, levels, scale_numeric)


def long_design(df: DataFrame, key: str, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """(key, feature, feature_index, value): the features of :func:`fit_preprocessor`, one row each for every row of ``df``.

    Levels are a table of their own that each text value is joined with, so a column may have any number of them.
    """
    prep = fit_preprocessor(df, numeric, [])
    none = df.sparkSession.createDataFrame([], f"{key} string, feature string, feature_index int, value double")
    entries = [F.struct(F.lit(n).alias("feature"), F.lit(i).alias("feature_index"), c.alias("value")) for i, (n, c) in enumerate(zip(prep.feature_names, prep.feature_columns()))]
    numbers = df.select(key, F.inline(F.array(*entries))) if entries else none
    if not categorical:
        return numbers
    modes = df.agg(*[F.mode(F.col(c).cast("string"), True).alias(f"m{i}") for i, c in enumerate(categorical)]).first()
    cells = df.select(key, F.inline(F.array(*[
        F.struct(F.lit(i).alias("_column"), F.coalesce(F.col(c).cast("string"), F.lit(modes[f"m{i}"])).alias("_value")) for i, c in enumerate(categorical)
    ])))
    # A null only fills up with a level that the column has, so these are the levels of the column itself.
    levels = cells.where(F.col("_value").isNotNull()).select("_column", F.col("_value").alias("_level")).distinct()
    names = F.array(*[F.lit(f"cat__{c}_") for c in categorical])
    counts = levels.groupBy("_column").agg(F.count(F.lit(1)).alias("_levels"))
    first = Window.orderBy("_column").rowsBetween(Window.unboundedPreceding, -1)  # one row per column
    offsets = counts.select("_column", (F.coalesce(F.sum("_levels").over(first), F.lit(0)) + len(entries)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_column").orderBy("_level")) - 1
    levels = levels.withColumn("_place", place).join(offsets, "_column")
    return numbers.unionByName(cells.join(levels, "_column").select(
        key, F.concat(names[F.col("_column")], "_level").alias("feature"), (F.col("_offset") + F.col("_place")).cast("int").alias("feature_index"),
        F.coalesce((F.col("_value") == F.col("_level")).cast("double"), F.lit(0.0)).alias("value"),
    ))


def _stacked(df: DataFrame, values: Sequence[Column]) -> DataFrame:
    """(_c, _v): the values of every row below each other, numbered by their place in ``values``.

    One grouped pass over them costs far less than an aggregate with a function per column.
    """
    return df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("_c"), v.alias("_v")) for i, v in enumerate(values)])))


def column_medians(train: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column (mean of the two middle values when even), None when all null.

    The columns are stacked into (column, value) rows so all medians come from
    one grouped quantile pass.
    """
    if not cols:
        return {}
    stacked = _stacked(train, [F.col(f"`{c}`").cast("double") for c in cols])
    found = {r["_c"]: r["value"] for r in exact_quantiles(stacked, ["_c"], "_v", [0.5]).collect()}
    return {c: found.get(i) for i, c in enumerate(cols)}


def impute_median(train: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    return column_medians(train, cols)


def impute_mode(train: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    row = train.agg(*[F.mode(F.col(c).cast("string"), True).alias(c) for c in cols]).first()
    return row.asDict()
