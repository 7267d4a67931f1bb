"""Assign blocks from multiple sources to output shards using a tree of hypergeometric draws.

The root holds every source's block quota. Each node samples without replacement enough blocks to
fill its left child's shards and passes the rest to its right child. The result is equivalent to a
global random shuffle and meets the quotas exactly, but only counts are processed: each node is a
single row, regardless of how many blocks it represents.

A row holds at most ``RANGE_MEMBERS`` quotas. With more sources, they are grouped recursively into
ranges until the top level fits in the root. A tree of the same kind then assigns each range's
members to the individual draws allocated to that range. Shuffling the ranges and then the members
within each range is equivalent to shuffling all blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelab.llm.columns import let
from zonelab.runtime import materialize, materialize_with_metrics

RANGE_MEMBERS = 512

# Outcomes this many standard deviations from the mean are negligible at double precision.
TAIL_DEVIATIONS = 12

# Tree levels between repartitions, after which there are enough new nodes to redistribute.
LEVELS_PER_STAGE = 6

# A prime larger than any quota, so multiplying by it modulo the quota is a permutation.
PERMUTING_PRIME = 2**61 - 1


def assign_blocks_to_shards(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Return one row of ``source_rank``, ``block`` and ``shard`` for each block of each source.

    ``quotas`` has a ``quota`` for each zero-based ``source_rank``. Blocks are numbered from zero
    within their source, and each shard gets a disjoint slice of a permutation of these numbers.
    Shard sizes differ by at most one block.
    """
    sources = quotas.where("quota > 0").selectExpr("source_rank AS member", "quota")
    (max_rank,) = sources.selectExpr("nvl(max(member), 0)").first()
    permutation_sql = (
        f"draw::DECIMAL(18) * {PERMUTING_PRIME} + xxhash64({seed}, member)"
    )
    return _assign_draws_to_shards(sources, max_rank + 1, num_shards, seed).selectExpr(
        "member AS source_rank",
        f"pmod({permutation_sql}, quota)::LONG AS block",
        "shard",
    )


def _assign_draws_to_shards(
    members: DataFrame, num_members: int, num_shards: int, seed: int, depth: int = 0
) -> DataFrame:
    """Return the ``shard`` for each ``draw`` of each ``member``, with the member's ``quota``."""
    full_allocation = F.expr("struct(member, quota, 0L AS first, quota AS blocks)")
    roots = members.groupBy(F.expr(f"member div {RANGE_MEMBERS} AS tree")).agg(
        F.sort_array(F.collect_list(full_allocation)).alias("stock"),
        F.sum("quota").alias("shards"),
    )
    key = F.xxhash64(F.lit(seed), F.lit(depth), "tree", "shard", "shards")
    if num_members <= RANGE_MEMBERS:
        return _expand_trees(
            roots.withColumn("shards", F.lit(num_shards).cast("long")),
            1,
            num_shards,
            key,
        )

    roots, metrics = materialize_with_metrics(
        roots, trees="count(*)", widest="max(shards)"
    )
    ranges = roots.selectExpr("tree AS member", "shards AS quota")
    range_draws = _assign_draws_to_shards(
        ranges, -(-num_members // RANGE_MEMBERS), num_shards, seed, depth + 1
    )
    slots = materialize(
        range_draws.selectExpr("member AS tree", "draw AS slot", "shard")
    )
    member_draws = _expand_trees(
        roots, metrics["trees"], metrics["widest"], key
    ).withColumnRenamed("shard", "slot")
    return materialize(member_draws.join(slots.hint("merge"), ["tree", "slot"]))


def _expand_trees(
    roots: DataFrame, num_trees: int, max_shards: int, key: Column
) -> DataFrame:
    """Expand trees of up to ``max_shards`` shards to their leaves and return one row per draw."""
    max_partitions = int(roots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = roots.selectExpr("tree", "0L AS shard", "shards", "stock")
    for level in range((max_shards - 1).bit_length()):
        if level % LEVELS_PER_STAGE == 0 and num_trees << level > 1:
            nodes = nodes.repartition(
                min(num_trees << level, max_partitions), "tree", "shard"
            )
        nodes = _split_nodes(nodes, key)
    return nodes.selectExpr("tree", "shard", "inline(stock)").selectExpr(
        "tree",
        "shard",
        "member",
        "quota",
        "explode(sequence(first, first + blocks - 1)) AS draw",
    )


def hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample a success count from the hypergeometric distribution, seeded by ``key``.

    Uses single-pass weighted reservoir sampling: each outcome replaces the current selection
    according to its share of the cumulative probability. This needs only the ratios of consecutive
    probabilities, and no factorials.
    """
    mean = successes / population * draws
    max_deviation = TAIL_DEVIATIONS * (F.sqrt(mean * (1 - draws / population)) + 1)
    lower_bound = F.greatest(
        F.lit(0), draws - (population - successes), F.floor(mean - max_deviation)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + max_deviation))

    def update_reservoir(state: Column, outcome: Column) -> Column:
        partial_ratio = (
            outcome
            / (successes - outcome + 1)
            * (population - successes - draws + outcome)
        )
        relative_mass = 1 + state["mass"] * partial_ratio / (draws - outcome + 1)
        uniform = F.shiftrightunsigned(F.xxhash64(key, outcome), 11) / 2.0**53
        selected = F.when(uniform * relative_mass < 1, outcome).otherwise(state["kept"])
        return F.struct(relative_mass.alias("mass"), selected.alias("kept"))

    initial_state = F.struct(F.lit(0.0).alias("mass"), lower_bound.alias("kept"))
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_reservoir
    )["kept"]


def _split_nodes(nodes: DataFrame, key: Column) -> DataFrame:
    """Split each node into its two children. Single-shard nodes pass through unchanged."""

    def sample_source(state: Column, source: Column) -> Column:
        source_seed = F.xxhash64(key, source["member"])
        return let(
            hypergeometric(
                state["pool"], source["blocks"], state["wanted"], source_seed
            ),
            lambda num_drawn: F.struct(
                (state["pool"] - source["blocks"]).alias("pool"),
                (state["wanted"] - num_drawn).alias("wanted"),
                F.array_append(state["drawn"], num_drawn).alias("drawn"),
            ),
        )

    def build_child_sql(
        shard: str, num_shards: str, first_draw: str, num_blocks: str
    ) -> str:
        member_sql = (
            f"struct(s.member, s.quota, {first_draw} AS first, {num_blocks} AS blocks)"
        )
        allocations_sql = f"filter(zip_with(stock, drawn, (s, got) -> {member_sql}), s -> s.blocks > 0)"
        return f"struct({shard} AS shard, {num_shards} AS shards, {allocations_sql} AS stock)"

    initial_state = (
        "struct(pool, pool * half div shards AS wanted, array()::ARRAY<LONG> AS drawn)"
    )
    left = build_child_sql("shard", "half", "s.first", "got")
    right = build_child_sql(
        "shard + half", "shards - half", "s.first + got", "s.blocks - got"
    )
    return (
        nodes.selectExpr(
            "*",
            "shards div 2 AS half",
            "aggregate(stock, 0L, (n, s) -> n + s.blocks) AS pool",
        )
        .withColumn(
            "drawn", F.aggregate("stock", F.expr(initial_state), sample_source)["drawn"]
        )
        .selectExpr("tree", f"inline(array({left}, {right}))")
        .where("shards > 0")
    )
