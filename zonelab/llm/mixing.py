"""Mix data sources to target weights using only DataFrame operations.

Each source's documents are put in a seeded random order, repeated as needed to reach its target,
and split into blocks. A splitting tree assigns exactly these blocks to the output shards, and each
shard shuffles its own documents. Planning uses only keys and sizes; document text is not moved
until ``mixed_documents`` fetches it.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelab.llm.columns import fetch_rows, row_key, sanitize_text
from zonelab.llm.splitting_tree import assign_blocks_to_shards
from zonelab.operators.joins import NARROW_ROW_BYTES, join_lookup
from zonelab.runtime import materialize, materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A source's bucket size is the square root of its row count, with this lower bound.
MIN_BUCKET_ROWS = 128

# After this many greedy passes, a source's shortfall is usually less than one short document.
FILL_PASSES = 3

# Duplicate rows are counted, then re-expanded in runs of this size that are spread across tasks.
RUN_ROWS = 1024

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    block_words: int = 2048,
    shard_blocks: int = 1024,
    min_shards: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Plan how many copies of each document to sample and which shards they go to.

    A document's size is its word count, splitting on ASCII whitespace. The budget, ``budget_share``
    of the total word count, is divided among sources by weight. ``weights`` is either a mapping
    from source to weight (unlisted sources get zero) or a sequence cycled over the sources in code
    point order, nulls last. Each target is capped at ``max_repeats`` times the source's size, and
    the excess is redistributed to the other sources by weight.

    Documents are never split, copy counts within a source differ by at most one, and each source
    is within half a document of its target. The plan is deterministic for the same rows and seed,
    regardless of partitioning. It has one row per sampled copy, plus one row with a null ``shard``
    per excluded document. Pass it to ``mixed_documents`` or ``mix_report``.

    Any number of sources is supported, and null counts as its own source. Null, empty or blank
    texts have size zero and are excluded. Very long texts are counted and sampled whole, and go to
    the shard of the block they start in. Ties are broken by the seeded order. Every row counts as
    a document, including duplicates and rows with a null id, and any number of duplicates is spread
    across tasks and shards. Other columns are only used to identify rows with a null id. Empty
    input produces an empty plan.
    """
    text = sanitize_text(text_column)
    source = F.col(source_column).cast("string")
    raw_sizes = docs.select(
        row_key(id_column).alias("row_key"),
        F.struct(source.isNull().alias("unnamed"), source.alias("name")).alias(
            "source"
        ),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column), text).alias("chance"),
    )
    doc_sizes = materialize(_disambiguate_duplicates(raw_sizes))
    sources, metrics = materialize_with_metrics(
        _source_targets(doc_sizes, weights, budget_share, max_repeats).selectExpr(
            "*", f"ceil(target / {block_words}) AS quota"
        ),
        blocks="coalesce(sum(quota), 0)",
        bytes=f"{NARROW_ROW_BYTES} * count(*) + coalesce(sum(octet_length(source.name)), 0)",
    )
    num_shards = max(math.ceil(metrics["blocks"] / shard_blocks), min_shards)

    doc_offsets = _with_start_offsets(
        join_lookup(doc_sizes, sources, ["source"], lookup_bytes=metrics["bytes"])
    )
    copies = _count_copies(doc_offsets).selectExpr(
        "*", "explode(sequence(0, greatest(copies - 1, 0))) AS copy"
    )
    # Excluded documents get negative block numbers, which match nothing and avoid join skew.
    block_expr = f"""if(copies > 0, least((copy * source_size + start) div {block_words}, quota - 1),
                   -1 - bucket)"""
    return (
        copies.selectExpr("*", f"{block_expr} AS block")
        .join(
            assign_blocks_to_shards(sources, num_shards, seed).hint("merge"),
            ["source_rank", "block"],
            "left",
        )
        .selectExpr(
            "row_key",
            "struct(source_rank, bucket, place) AS position",
            "source.name AS source",
            "size",
            "source_size",
            "target",
            "shard",
            "xxhash64(chance, copy) AS shard_order",
        )
    )


def mixed_documents(
    docs: DataFrame,
    plan: DataFrame,
    id_column: str = "doc_id",
    shard_column: str | None = "shard",
) -> DataFrame:
    """Apply a mix plan, returning one row per document copy, shuffled within each shard.

    Adds ``shard_column`` unless it is ``None``, replacing any column of the same name. Each row is
    sent to each of its shards only once, regardless of how many copies that shard needs.
    """
    selected = (
        plan.where("shard IS NOT NULL")
        .groupBy("row_key", "shard")
        .agg(F.collect_list("shard_order").alias("orders"))
    )
    fetched = fetch_rows(docs, selected, id_column)
    if shard_column is not None:
        fetched = fetched.withColumn(
            "row", F.col("row").withField(shard_column, F.col("shard"))
        )

    # Spark cannot prune struct fields through an explode, so flatten them into numbered columns.
    plan_cols = ["shard", "orders", "row_key"]
    doc_cols = fetched.schema["row"].dataType.names
    aliases = [f"column_{i}" for i in range(len(doc_cols))]
    sharded = (
        fetched.select(*plan_cols, "row.*")
        .toDF(*plan_cols, *aliases)
        .repartition("shard")
    )
    copies = sharded.withColumn("orders", F.explode("orders"))
    return copies.sortWithinPartitions(*plan_cols).select(*aliases).toDF(*doc_cols)


def repeated_documents(
    docs: DataFrame, plan: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return the rows of ``mixed_documents`` unordered, for a downstream step that sorts them.

    Text is shuffled once instead of twice, and is only replicated after the shuffle.
    """
    selected = (
        plan.where("shard IS NOT NULL")
        .groupBy("row_key")
        .agg(F.count("*").alias("copies"))
    )
    fetched = fetch_rows(docs, selected.hint("merge"), id_column)
    aliases = [f"column_{i}" for i in range(len(docs.columns))]
    return (
        fetched.select("copies", "row.*")
        .toDF("copies", *aliases)
        .selectExpr("*", f"explode(sequence(1, copies, {RUN_ROWS})) AS run")
        .selectExpr(
            *aliases, f"explode(sequence(run, least(run + {RUN_ROWS - 1}, copies)))"
        )
        .select(*aliases)
        .toDF(*docs.columns)
    )


def mix_report(plan: DataFrame) -> DataFrame:
    """Summarize a plan per document: its size, its source's size and target, the words sampled
    across all copies (``taken``), and the ``shards`` those copies are assigned to."""
    return (
        plan.groupBy("position", "row_key", "source", "size", "source_size", "target")
        .agg(F.sort_array(F.collect_list("shard")).alias("shards"))
        .selectExpr(
            "row_key.id AS doc_id",
            "size",
            "source_size",
            "target",
            "size * size(shards) AS taken",
            "source",
            "shards",
        )
    )


def _disambiguate_duplicates(doc_sizes: DataFrame) -> DataFrame:
    """Salt the ``chance`` hash so that each duplicate and each row with a null id gets its own.

    Duplicates are interchangeable, so they can be numbered from their count alone.
    """
    salts = "if(row_key.unnamed, row_key.digest, NULL), nullif(repeat, 0)"
    return (
        doc_sizes.groupBy(*doc_sizes.columns)
        .agg(F.count("*").alias("n"))
        .selectExpr("*", f"explode(sequence(0, n - 1, {RUN_ROWS})) AS run")
        .repartition("row_key", "run")
        .selectExpr(
            "*", f"explode(sequence(run, least(run + {RUN_ROWS}, n) - 1)) AS repeat"
        )
        .withColumn(
            "chance",
            F.expr(f"nvl2(coalesce({salts}), xxhash64(chance, {salts}), chance)"),
        )
        .select(*doc_sizes.columns)
    )


def _source_targets(
    doc_sizes: DataFrame, weights: Weights, budget_share: float, max_repeats: int
) -> DataFrame:
    """Return one row per source with its rank, bucket count, size and target.

    Each target is the source's weight times a shared scale factor, capped at its ceiling. The scale
    is raised until no more sources hit their cap (water-filling), which takes a few aggregations
    over the per-source table.
    """
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.expr("count(*) n")
    )
    weighted = _with_source_rank(sources).withColumn("weight", _source_weight(weights))
    ceiling = F.when(
        F.col("weight") > 0, int(max_repeats) * F.col("source_size")
    ).otherwise(0)
    weighted = weighted.withColumn("ceiling", ceiling)

    scale = 0.0
    while True:
        # Sum weights as decimals so the result does not depend on row order.
        total_words, capped_words, uncapped_weight = weighted.selectExpr(
            "sum(source_size)",
            f"sum(if(ceiling <= weight * {scale}D, ceiling, 0))",
            f"sum(if(ceiling <= weight * {scale}D, 0, weight)::DECIMAL(38, 18))",
        ).first()
        if not uncapped_weight:
            break
        if (
            new_scale := (budget_share * total_words - capped_words)
            / float(uncapped_weight)
        ) <= scale:
            break
        scale = new_scale
    return weighted.selectExpr(
        "source",
        "source_rank",
        "source_size",
        f"least(ceiling, weight * {scale}D) AS target",
        f"ceil(n / greatest(sqrt(n), {MIN_BUCKET_ROWS})) AS buckets",
    )


def _with_source_rank(sources: DataFrame) -> DataFrame:
    """Add ``source_rank``, the zero-based rank by name, without a single-partition sort."""
    partitioned = sources.repartitionByRange("source").selectExpr(
        "*", "spark_partition_id() AS part"
    )
    partitioned = materialize(partitioned)
    sizes = dict(partitioned.groupBy("part").count().collect())
    offsets = accumulate(
        (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=0
    )
    offset = F.from_json(F.lit(str(list(offsets))), "array<long>")[F.col("part")]
    local_rank = F.row_number().over(Window.partitionBy("part").orderBy("source")) - 1
    return materialize(
        partitioned.withColumn("source_rank", offset + local_rank).drop("part")
    )


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError(
            "Give at least one weight, and only finite ones that are not negative"
        )
    lookup = F.lit([float(value) for value in values])
    if not isinstance(weights, Mapping):
        return lookup[(F.col("source_rank") % len(values)).cast("int")]
    names = F.lit(list(weights)).cast("array<string>")
    matches = F.transform(names, lambda name: name.eqNullSafe(F.col("source.name")))
    return F.coalesce(
        F.get(lookup, (F.array_position(matches, True) - 1).cast("int")), F.lit(0.0)
    )


def _with_start_offsets(doc_sizes: DataFrame) -> DataFrame:
    """Add ``start``, the document's word offset within its source in the seeded order.

    The running total is computed in two levels, so no window partition holds more than one bucket
    of documents or one source's bucket totals.
    """
    keys = ["source_rank", "bucket"]
    bucketed = doc_sizes.selectExpr("*", "pmod(chance, buckets) AS bucket")
    source_window = Window.partitionBy("source_rank").orderBy("bucket")
    bucket_starts = (
        bucketed.groupBy(*keys)
        .agg(F.sum("size").alias("words"))
        .select(
            *keys,
            (F.sum("words").over(source_window) - F.col("words")).alias("bucket_start"),
        )
    )
    bucket_window = Window.partitionBy(*keys).orderBy("chance", "row_key")
    running_total = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed.join(bucket_starts.hint("merge"), keys).withColumns(
        {
            "start": F.col("bucket_start") + running_total - F.col("size"),
            "place": F.row_number().over(bucket_window),
        }
    )


def _count_copies(doc_offsets: DataFrame) -> DataFrame:
    """Add ``copies``: one per full pass over the source, plus one if selected in the partial pass.

    The partial pass selects documents while they fit. In the bucket where it stops, a few greedy
    passes add smaller documents, then the closest match to the remaining gap is added if that
    brings the total closer to the target.
    """
    by_bucket = "PARTITION BY source_rank, bucket"
    gap = F.expr(f"room - sum(if(taken, size, 0)) OVER ({by_bucket})")
    candidate_total = (
        f"sum(if(taken OR size > gap, 0, size)) OVER ({by_bucket} ORDER BY place)"
    )
    is_best_match = (
        f"row_number() OVER ({by_bucket} ORDER BY taken, abs(size - gap), place) = 1"
    )

    df = doc_offsets.selectExpr(
        "*",
        "coalesce(floor(try_divide(target, source_size)), 0) AS passes",
        "false AS taken",
    ).selectExpr("*", "target - passes * source_size - bucket_start AS room")
    for _ in range(FILL_PASSES):
        df = df.withColumn("gap", gap)
        df = df.withColumn(
            "taken", F.expr(f"taken OR greatest(size, {candidate_total}) <= gap")
        )
    return (
        df.withColumn("gap", gap)
        .selectExpr("*", f"{is_best_match} AND abs(size - gap) < gap AS fills")
        .selectExpr("*", "if(size > 0, passes + int(taken OR fills), 0) AS copies")
    )
