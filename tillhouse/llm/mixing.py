"""Mixes sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import hash_to_uniform, unwrap_rows, wrap_rows
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import (
    agg_preceding,
    agg_following,
    prepare_ordered_groups,
    with_running_aggregates,
)
from tillhouse.operators.scratch import materialize


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def word_counts(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source`` and ``size`` in words, so the texts are read only once."""
    return materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )


def compute_source_targets(
    doc_sizes: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float,
    max_rate: float,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Return one row per ``source`` with its ``source_size``, ``weight``, ``target``, sampling ``rate`` and ``seed``.

    ``doc_sizes`` has each document's ``doc_id``, ``source`` and ``size``, and is read more than once.

    A total of ``budget`` times the corpus size is allocated to the sources by weight. Each target is capped at
    ``max_rate`` times its source's size. The excess is redistributed by weight, or unused if all sources are capped.

    ``weights`` is either a mapping by source, which excludes unlisted sources, or a sequence that is cycled over the
    sources in code point order. The null source is treated like any other and sorts last. A null size counts as 0,
    and a source of size 0 has target and rate 0.

    Independent sampling can miss the target by a wide margin for a source with few documents, so each source uses
    whichever of the ``seeds`` comes closest. With a single seed, there is no such correction.
    """
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(
            F.coalesce(F.sum("size"), F.lit(0)).alias("source_size")
        )
    )
    weighted = _with_weights(
        source_sizes.withColumns({"name": _source_key(), "corpus": F.lit(0)}), weights
    )
    capacity = F.col("source_size") * float(max_rate)
    sources = materialize(
        weighted.withColumns(
            {"capacity": capacity, "full_at": F.try_divide(capacity, "weight")}
        )
    )

    # Water-filling: sources reach their cap in order of capacity per weight. For each source, compute the allocation
    # per unit of weight assuming only the preceding sources are capped. The actual level is the maximum of these.
    order_by = ["full_at", "name"]
    aggregates = {
        "spent": agg_preceding(F.sum, "capacity"),
        "later_weight": agg_following(F.sum, "weight"),
    }
    running_totals = with_running_aggregates(
        prepare_ordered_groups(sources.filter("weight > 0"), ["corpus"], order_by),
        ["corpus"],
        order_by,
        aggregates,
    )
    total_budget = (source_sizes.agg(F.sum("source_size")).first()[0] or 0) * float(
        budget
    )
    level = running_totals.agg(
        F.max(
            (total_budget - F.col("spent")) / (F.col("weight") + F.col("later_weight"))
        )
    ).first()[0]

    target = F.least("capacity", F.col("weight") * (level or 0.0))
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    targets = sources.select(
        "name",
        "source",
        "source_size",
        "weight",
        target.alias("target"),
        rate.alias("rate"),
    )
    return materialize(_with_best_seed(doc_sizes, targets, seeds))


def with_copy_counts(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the ``source_size`` and ``target`` of each row's source, and the row's number of ``copies`` in the mix.

    ``copies`` is the integer part of the source's rate, plus one with probability equal to the fractional part.
    Sampling hashes ``doc_id`` with the source's seed, so it is consistent across runs and across rows with equal or
    null ids. Sources missing from ``targets`` get 0 copies. Existing columns with the added names are overwritten.
    """
    rates = targets.select(
        _source_key().alias("name"), "source_size", "target", "rate", "seed"
    )
    with_rates = lookup(
        wrap_rows(docs, name=_source_key(), doc_id=F.col("doc_id")), rates, ["name"]
    )
    copies = F.coalesce(_copy_count(F.col("seed")), F.lit(0))
    return unwrap_rows(
        with_rates.withColumn("copies", copies), "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged according to its count from ``with_copy_counts``."""
    with_counts = with_copy_counts(
        wrap_rows(docs, doc_id=F.col("doc_id"), source=F.col("source")), targets
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return unwrap_rows(with_counts.select("row", repeats))


def _copy_count(seed: Column) -> Column:
    base_copies = F.floor("rate")
    return base_copies + (
        hash_to_uniform("doc_id", seed.cast("long")) < F.col("rate") - base_copies
    ).cast("long")


def _with_best_seed(
    doc_sizes: DataFrame, targets: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    def score_seed(seed: int) -> Column:
        abs_error = F.abs(
            F.sum(F.col("size") * _copy_count(F.lit(seed))) - F.col("target")
        )
        return F.struct(abs_error.alias("miss"), F.lit(seed).cast("long").alias("seed"))

    with_rates = lookup(
        doc_sizes.select("doc_id", "size", _source_key().alias("name")),
        targets,
        ["name"],
    ).drop("name")
    best_seed = F.array_min(F.array(*map(score_seed, seeds)))["seed"]
    return with_rates.groupBy(targets.drop("name").columns).agg(best_seed.alias("seed"))


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key that sorts the null source last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    rank = {"rank": agg_preceding(F.sum, F.lit(1))}
    ranked = with_running_aggregates(
        prepare_ordered_groups(sources, ["corpus"], ["name"]),
        ["corpus"],
        ["name"],
        rank,
    )
    weight = F.lit([float(weight) for weight in weights])[F.col("rank") % len(weights)]
    return ranked.select(*sources.columns, weight.alias("weight"))
