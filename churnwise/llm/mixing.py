"""Mix sources to target weights for training.

A source's weight is its share of all tokens raised to an exponent between 0 (all
sources equal) and 1 (as they come), then normalised. Bisection finds the exponent
that meets a target entropy, or the smallest one with which no source is repeated
more than a limit. Each source's rows are put in a random order and laid along
the token budget at its weight, again and again until its quota is used, so that
every block of the budget holds the sources in the wanted proportions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from churnwise.session import freeze

SLICES = 1024
BLOCK_TOKENS = 100_000
MAX_REPEATS = 2.0
STEPS = 50

ENTROPY = """
log(aggregate(shares, 0D, (z, p) -> z + pow(p, {a})))
  - {a} * aggregate(shares, 0D, (z, p) -> z + pow(p, {a}) * log(p)) / aggregate(shares, 0D, (z, p) -> z + pow(p, {a}))
"""
# Times that the smallest source is read when the budget is :budget times all tokens, or,
# without a budget, when the largest source is read once.
REPEATS_OF_BUDGET = "{budget} * pow(array_min(shares), {a} - 1) / aggregate(shares, 0D, (z, p) -> z + pow(p, {a}))"
REPEATS_OF_COVER = "pow(array_min(shares) / array_max(shares), {a} - 1)"


class Mixture(NamedTuple):
    exponent: float
    total: int  # tokens of all sources
    norm: float  # sum of the sources' shares raised to the exponent
    budget: float  # tokens of the whole mixture

    def weight(self, tokens: Column) -> Column:
        """Weight of a source with so many tokens."""
        return F.pow(tokens / self.total, F.lit(self.exponent)) / self.norm


def fit_mixture(tokens: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None, budget: float | None = None) -> Mixture | None:
    """Exponent and budget for ``tokens`` (source, tokens), or None without sources.

    With ``entropy`` (in nats) the exponent is the one whose weights have it, or the
    nearest possible; else the smallest with which no source is read more than
    ``max_repeats`` times. ``budget`` is in tokens; without it, it is just enough to
    read every source at least once.
    """
    all_tokens = F.sum("tokens")
    row = tokens.agg(all_tokens.alias("total"), F.transform(F.array_sort(F.collect_list("tokens")), lambda t: t.cast("double")).alias("counts"))
    row = row.where(F.size("counts") > 0).select("total", F.transform("counts", lambda t: t / F.col("total")).alias("shares"))
    middle = "(range.low + range.high) / 2"
    if entropy is not None:
        too_low = f"{ENTROPY.format(a=middle)} > {float(entropy)}D"
    else:
        repeats = REPEATS_OF_COVER.format(a=middle) if budget is None else REPEATS_OF_BUDGET.format(a=middle, budget=f"({float(budget)}D / total)")
        too_low = f"{repeats} > {float(max_repeats)}D"
    # transform(array(x), name -> ...) works ``x`` out once and names it.
    search = f"""transform(array(shares), shares -> aggregate(sequence(1, {STEPS}), named_struct('low', 0D, 'high', 1D), (range, step) ->
        if({too_low}, named_struct('low', {middle}, 'high', range.high), named_struct('low', range.low, 'high', {middle}))).high)[0]"""
    norm = f"transform(array({search}), a -> named_struct('a', a, 'z', aggregate(shares, 0D, (z, p) -> z + pow(p, a)), 'least', pow(array_max(shares), a - 1)))[0]"
    found = row.select("total", F.expr(norm).alias("found")).select("total", "found.*").first()
    if found is None:
        return None
    return Mixture(found.a, found.total, found.z, float(budget) if budget is not None else found.total * found.z / found.least)


def mix_sources(docs: DataFrame, source: Column, tokens: Column, order: Column, seed: int = 0, block_tokens: int = BLOCK_TOKENS, **targets) -> DataFrame:
    """The rows of ``docs`` as often as their source's weight asks for.

    Adds ``source_weight``, ``epoch`` (which pass over the source the row belongs to,
    from 0), ``block`` (which run of ``block_tokens`` tokens of the mixture) and
    ``slot`` (place in the block's random order); columns with these names are
    replaced. ``targets`` are those of :func:`fit_mixture`; by default every row is
    kept at least once and none more than ``ceil(max_repeats)`` times. Rows without a
    source are one source. A row without tokens counts as one token. ``order`` names
    a row in the random order; rows that are equal in it follow each other.
    """
    added = {"source_weight", "epoch", "block", "slot"}
    keep = [c for c in docs.columns if c.lower() not in added]
    size = F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(1)).cast("long")
    # A key that is never null, so that the join and the running sums share one partitioning.
    key = F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))
    place = F.xxhash64(F.lit(seed), order)
    own = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("_own")
    rows = docs.select(own, key.alias("_source"), F.shiftrightunsigned(place, 54).cast("int").alias("_slice"), place.alias("_place"), size.alias("_tokens"))
    slices = freeze(rows.groupBy("_source", "_slice").agg(F.sum("_tokens").alias("_sum")))
    mixture = fit_mixture(slices.groupBy(F.col("_source").alias("source")).agg(F.sum("_sum").alias("tokens")), **targets)
    if mixture is None:
        mixture = Mixture(1.0, 1, 1.0, 1.0)
    by_source = W.partitionBy("_source")
    before = by_source.orderBy("_slice").rowsBetween(W.unboundedPreceding, -1)
    offsets = slices.select(
        "_source", "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"), F.sum("_sum").over(by_source).alias("_total")
    )
    inside = W.partitionBy("_source", "_slice").orderBy("_place").rowsBetween(W.unboundedPreceding, -1)
    placed = rows.join(offsets, ["_source", "_slice"]).withColumns({
        "source_weight": mixture.weight(F.col("_total")),
        "_begin": F.col("_before") + F.coalesce(F.sum("_tokens").over(inside), F.lit(0)),
    })
    quota = F.round(F.col("source_weight") * mixture.budget)  # whole tokens, so that one pass is not a little more
    passes = F.ceil((quota - F.col("_begin")) / F.col("_total")).cast("int")
    drawn = placed.where(passes > 0).withColumn("epoch", F.explode(F.sequence(F.lit(0), passes - 1)))
    along = (F.col("_begin") + F.col("epoch") * F.col("_total")) / F.col("source_weight")
    drawn = drawn.withColumn("block", F.floor(along / block_tokens).cast("long"))
    shuffled = W.partitionBy("block").orderBy(F.xxhash64("_place", "epoch"), "_place")
    return drawn.withColumn("slot", F.row_number().over(shuffled) - 1).select(*[F.col("_own")[c].alias(c) for c in keep], *sorted(added))
