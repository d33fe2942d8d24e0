"""Exact quota allocation across shards by multivariate hypergeometric sampling, using only DataFrame functions.

If the blocks of all sources were shuffled and split into equal shards, the per-source block counts in the first half
would be multivariate hypergeometric, and likewise within each half. Sampling these counts down a binary tree gives
each shard the same source distribution as a global shuffle, in log2(shards) steps and without reading any blocks.

Random values are hashes of the seed and the position in the tree, so task retries are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.columns import alias_columns
from marginbook.llm.columns import let

# Sample within this many standard deviations of the mean, plus as many extra outcomes. The tail mass is below 1e-20.
_MAX_STD_DEVS = 12
# Number of tree levels between repartitions, which spread the nodes across all tasks.
_LEVELS_PER_STAGE = 6


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split (`source_no`, `quota`) rows across shards so that shard totals differ by at most one.

    Returns `shard`, `source_no`, `first_draw` and `draws`: the range of the source's draws assigned to the shard.
    Each source's ranges are disjoint and cover [0, quota). Empty ranges are dropped.
    """
    sorted_quotas = F.sort_array(F.collect_list(F.struct("source_no", "quota")))
    ranges = F.transform(
        sorted_quotas, lambda source: _range_struct(source, F.lit(0), source.quota)
    )
    nodes = quotas.agg(
        *alias_columns(
            ranges=ranges, total=F.sum("quota"), low=F.lit(0), high=F.lit(num_shards)
        )
    )
    low, high = F.col("low"), F.col("high")
    middle = F.shiftright(low + high + 1, 1)

    def get_block_offset(shard: Column) -> Column:
        return F.call_function(
            "div", F.col("total").cast("decimal(20,0)") * shard, F.lit(num_shards)
        )

    for level in range((num_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions")), "low"
            )
        left_size = get_block_offset(middle) - get_block_offset(low)
        node_seed = F.xxhash64(F.lit(seed), low, high)
        left_counts = draw_multivariate(F.col("ranges.draws"), left_size, node_seed)
        children = let(
            left_counts,
            lambda counts: _split_node(F.col("ranges"), counts, low, middle, high),
        )
        nodes = nodes.select("total", F.inline(children)).filter(low < high)
    return nodes.select(low.alias("shard"), F.inline("ranges")).filter(
        F.col("draws") > 0
    )


def draw_multivariate(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample per-category counts for `draws` draws without replacement, one category at a time."""

    def sample_category(acc: Column, count: Column) -> Column:
        sampled_count = draw(
            acc.population, count, acc.draws, F.xxhash64(seed, F.size(acc.drawn))
        )
        return let(
            sampled_count,
            lambda n: _urn_state(
                F.array_append(acc.drawn, n), acc.population - count, acc.draws - n
            ),
        )

    population = F.aggregate(
        counts, F.lit(0).cast("bigint"), lambda total, count: total + count
    )
    initial_state = _urn_state(
        F.array().cast("array<bigint>"), population, draws.cast("bigint")
    )
    return F.aggregate(counts, initial_state, sample_category, lambda acc: acc.drawn)


def draw(population: Column, successes: Column, draws: Column, seed: Column) -> Column:
    """Sample the number of successes in `draws` draws without replacement (hypergeometric distribution).

    Uses the Gumbel-max trick: add Gumbel noise to each outcome's log weight and take the argmax. Log weights are
    accumulated from the ratios of successive probabilities, which avoids factorials.
    """
    p = successes / F.greatest(population, F.lit(1))
    mean = draws * p
    radius = _MAX_STD_DEVS * (
        F.sqrt(
            mean * (1 - p) * (population - draws) / F.greatest(population - 1, F.lit(1))
        )
        + 1
    )
    lower_bound = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - radius)
    )
    upper_bound = F.least(draws, successes, F.ceil(mean + radius))

    def update_argmax(acc: Column, outcome: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, outcome), 12) + 0.5) / 2.0**52
        score = acc.log_weight - F.log(-F.log(uniform))
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (population - successes - draws + outcome + 1)
        )
        choice = F.when(score > acc.best, outcome).otherwise(acc.choice)
        return _walk_state(
            acc.log_weight + F.log(pmf_ratio), F.greatest(score, acc.best), choice
        )

    initial_state = _walk_state(
        F.lit(0.0), F.lit(float("-inf")), F.lit(0).cast("bigint")
    )
    return F.aggregate(
        F.sequence(lower_bound, upper_bound),
        initial_state,
        update_argmax,
        lambda acc: acc.choice,
    )


def _split_node(
    ranges: Column, left_counts: Column, low: Column, middle: Column, high: Column
) -> Column:
    left = F.zip_with(
        ranges,
        left_counts,
        lambda parent, n: _range_struct(parent, parent.first_draw, n),
    )
    right = F.zip_with(
        ranges,
        left_counts,
        lambda parent, n: _range_struct(
            parent, parent.first_draw + n, parent.draws - n
        ),
    )
    return F.array(
        F.struct(*alias_columns(ranges=left, low=low, high=middle)),
        F.struct(*alias_columns(ranges=right, low=middle, high=high)),
    )


def _range_struct(source: Column, start: Column, draws: Column) -> Column:
    return F.struct(
        *alias_columns(
            source_no=source.source_no,
            first_draw=start.cast("bigint"),
            draws=draws.cast("bigint"),
        )
    )


def _urn_state(drawn: Column, population: Column, draws: Column) -> Column:
    return F.struct(*alias_columns(drawn=drawn, population=population, draws=draws))


def _walk_state(log_weight: Column, best_score: Column, choice: Column) -> Column:
    return F.struct(
        *alias_columns(log_weight=log_weight, best=best_score, choice=choice)
    )
