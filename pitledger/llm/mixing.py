"""Mix sources to target weights, using only built-in DataFrame functions.

Each source's documents are ordered pseudo-randomly by hash, with a running total of their sizes.
Totals are computed over range partitions, so a large source spans many tasks. A source
contributes as many full epochs as fit its budget, then a partial epoch cut at the exact word.

A document's size is its word count; null and empty texts contribute nothing. A null source is
treated like any other. Every row is a document, even if its ``doc_id`` is null or duplicated.
Only duplicate rows tie in the sort order, so results are deterministic under any partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.llm import documents
from pitledger.operators.joins import lookup_join
from pitledger.operators.running import add_running_total
from pitledger.storage.scratch import materialise, releasing_steps

WEIGHT_CYCLE = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` in source order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = add_running_total(sources, [], [F.asc_nulls_last("source")], F.lit(1))
    cycle_index = ((F.col("running") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.lit(list(map(float, cycle)))[cycle_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = BUDGET_RATIO,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each document contributes to the mix.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.

    A budget of ``share`` times the total word count is split across sources by ``weight``. Each
    ``target`` is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    to the other sources. A source without a positive weight contributes nothing. ``taken`` counts
    a document's words in the mix across all epochs, and sums to the source's rounded target.
    Extra columns in ``docs`` are ignored.
    """
    return _build_plan(docs, weights, share, max_epochs, seed).drop(
        *documents.KEY_COLUMNS
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = BUDGET_RATIO,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the documents selected by :func:`plan_mix`, one row per epoch, with all columns.

    In each source, the row that exhausts the budget has its ``text`` truncated to fit.
    """
    allocations = (
        _build_plan(docs, weights, share, max_epochs, seed)
        .where("taken > 0")
        .groupBy(*documents.KEY_COLUMNS)
        .agg(F.sum("taken").alias("taken"), F.max("size").alias("size"))
    )
    remaining_words = F.explode(F.sequence("taken", F.lit(1), -F.col("size")))
    truncated_row = F.col("row").withField(
        "text", documents.first_words("row.text", F.col("left"))
    )
    return (
        documents.to_keyed_rows(docs, "source")
        .join(allocations, list(documents.KEY_COLUMNS))
        .dropDuplicates(list(documents.KEY_COLUMNS))
        .withColumn("left", remaining_words)
        .select(
            F.when(F.col("left") < F.col("size"), truncated_row)
            .otherwise(F.col("row"))
            .alias("row")
        )
        .select("row.*")
    )


@releasing_steps
def _build_plan(
    docs: DataFrame, weights: DataFrame, share: float, max_epochs: int, seed: int
) -> DataFrame:
    size = documents.word_count("text").alias("size")
    doc_sizes = materialise(
        docs.select("doc_id", "source", size, *documents.key("source"))
    )
    sort_keys = [
        F.xxhash64(F.lit(seed), *documents.KEY_COLUMNS),
        *documents.KEY_COLUMNS,
    ]
    running_totals = add_running_total(doc_sizes, ["source"], sort_keys, "size")

    budget = F.round("target").cast("bigint")
    epoch_size = F.greatest("source_size", F.lit(1))
    remaining_budget = budget % epoch_size - (F.col("running") - F.col("size"))
    partial_epoch_words = F.greatest(F.least(remaining_budget, "size"), F.lit(0))
    allocated_words = (
        F.call_function("div", budget, epoch_size) * F.col("size") + partial_epoch_words
    )
    return lookup_join(
        running_totals,
        _compute_source_targets(doc_sizes, weights, share, max_epochs),
        ["source"],
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        allocated_words.alias("taken"),
        "source",
        *documents.KEY_COLUMNS
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: ``min(cap, level * weight)``, summing to the total budget.

    Sources reach their caps in order of ``cap / weight``. Assuming that only the sources before a
    given one are capped never overestimates the level, and is exact for one source. The level is
    therefore the maximum of these estimates, so redistribution needs no iteration.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight_sum = F.sum(F.col("weight").cast("decimal(28, 12)")).alias("weight")
    source_weights = weights.groupBy("source").agg(weight_sum).where("weight > 0")
    sources = materialise(
        lookup_join(source_sizes, source_weights, ["source"], "left").withColumn(
            "cap", F.col("source_size") * max_epochs
        )
    )

    sort_keys = [F.col("cap") / F.col("weight").cast("double"), "source"]
    running_totals = add_running_total(
        sources.where("weight > 0"), [], sort_keys, "cap"
    ).selectExpr("source", "cap", "weight", "running - cap AS capped_before")
    running_totals = add_running_total(running_totals, [], sort_keys, "weight")
    total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    uncapped_weight = (F.col("total") - F.col("running") + F.col("weight")).cast(
        "double"
    )
    level_estimate = (share * total_words - F.col("capped_before")) / uncapped_weight
    level = running_totals.agg(F.max(level_estimate)).first()[0] or 0.0
    target = F.least(
        F.col("cap").cast("double"), level * F.zeroifnull("weight").cast("double")
    )
    return sources.select("source", "source_size", target.alias("target"))
