"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size gives every document twice. The other 0.4 is a sample without
replacement, in which each document has an inclusion probability of its own. Those that reach 1 are certain. The
others are ranked by random odds divided by inclusion odds, and as many are taken as their probabilities add up to.

No source is sorted: a histogram finds the rank at which each sample ends. Only the table of sources, one row for
each, passes through a single task. Texts are shuffled only if that table is too large to broadcast, and those of a
large source are then scattered over many tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.rows import unused_column_name, hash_to_uniform
from riskloom.operators.joins import can_broadcast, join_lookup, build_salt_columns
from riskloom.sources.scratch import materialize

Weights = Callable[[Column], Column]
"""Gives the weight of each source, from the column of distinct source names."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BINS_PER_LOG_UNIT = 2
_STABLE_SAMPLE_SIZE = 256


@dataclass(frozen=True)
class MixSettings:
    """What to take, in words.

    The mix has ``share`` times the size of the corpus, and no source more than ``max_epochs`` times its own size.
    Inclusion probabilities follow a document's size to the power ``size_power``; 0 makes them equal. A sample of
    fixed count still varies in words, so each source keeps the nearest of ``draws`` independent samples. Samples of
    only a few documents vary more, and get correspondingly more draws.
    """

    share: float = 1.0
    max_epochs: int = 3
    size_power: float = 0.5
    draws: int = 16
    seed: int = 42


def fixed_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Weights by source name."""

    def weigh(source: Column) -> Column:
        named = (
            F.when(source.eqNullSafe(F.lit(name)), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*named, F.lit(default))

    return weigh


def round_robin_weights(cycle: Sequence[float]) -> Weights:
    """Weights dealt out in turn to the sources in code point order, null last."""

    def weigh(source: Column) -> Column:
        place = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit([float(weight) for weight in cycle])[place % len(cycle)]

    return weigh


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    settings: MixSettings = MixSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Per input row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words), ``source`` and ``copies``.

    What a source cannot supply goes to the others by weight. Null is a source like any other, and a source without
    a positive weight gets nothing. A null or blank text has size 0 and only its source's whole copies. Chance depends
    on the seed and id alone, so reruns agree, and rows alike in id (null too), source and size share one outcome.
    """
    sized = materialize(
        docs.select(
            _document_struct(id_column, text_column, source_column).alias("doc")
        )
    )
    planned = _join_source_plan(
        sized, F.col("doc"), _plan_sources(sized, weights, settings), "plan"
    )
    return planned.withColumn(
        "copies", _copy_count(F.col("doc"), F.col("plan"), settings)
    ).select(
        "doc.doc_id",
        "doc.size",
        "plan.source_size",
        "plan.target",
        (F.col("copies") * F.col("doc.size")).alias("taken"),
        "doc.source",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    settings: MixSettings = MixSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The mix itself: every row, unchanged, as many times as ``plan_mix`` says."""
    document = _document_struct(id_column, text_column, source_column)
    plans = _plan_sources(
        materialize(docs.select(document.alias("doc"))), weights, settings
    )
    doc, plan, copy = (
        unused_column_name(docs, stem) for stem in ("doc", "plan", "copy")
    )
    planned = _join_source_plan(docs, document, plans, plan)
    # As a generator's output the word count is not copied into every expression that uses it.
    planned = planned.withColumn(doc, F.explode(F.array(document)))
    repeats = F.array_repeat(F.lit(0), _copy_count(F.col(doc), F.col(plan), settings))
    return planned.withColumn(copy, F.explode(repeats)).drop(doc, plan, copy)


def _document_struct(id_column: str, text_column: str, source_column: str) -> Column:
    size = F.coalesce(F.regexp_count(text_column, F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return F.struct(
        F.col(id_column).alias("doc_id"),
        F.col(source_column).alias("source"),
        size.alias("size"),
    )


def _join_source_plan(
    rows: DataFrame, doc: Column, plans: DataFrame, name: str
) -> DataFrame:
    """Attach the stored plan of each document's source as one struct column."""
    packed = plans.select(F.struct("*").alias(name))
    planned_source = F.col(name)["source"]
    same_source = doc["source"].eqNullSafe(planned_source)
    if can_broadcast(plans):
        return rows.join(F.broadcast(packed), same_source, "left")
    salt, every_salt = build_salt_columns(
        rows, doc["source"], planned_source, doc["doc_id"]
    )
    spare = unused_column_name(rows, "salt")
    return rows.join(
        packed.withColumn(spare, every_salt),
        same_source & (salt == F.col(spare)),
        "left",
    ).drop(spare)


def _copy_count(doc: Column, plan: Column, settings: MixSettings) -> Column:
    drawn = F.coalesce(
        _log_odds_ratio(doc, plan, plan["draw"], settings) <= plan["cutoff"],
        F.lit(False),
    )
    certain = _inclusion_probability(doc["size"], plan["scale"], settings) >= 1
    return plan["whole_copies"] + (certain | drawn).cast("int")


def _inclusion_probability(
    size: Column, scale: Column, settings: MixSettings
) -> Column:
    return F.when(
        size > 0, F.least(scale * F.pow(size, settings.size_power), F.lit(1.0))
    ).otherwise(0.0)


def _log_odds_ratio(
    doc: Column, plan: Column, draw: Column, settings: MixSettings
) -> Column:
    """The logarithm of the Pareto rank; null for a document whose outcome is certain."""
    chance = hash_to_uniform(F.lit(settings.seed), draw, doc["doc_id"])
    inclusion = _inclusion_probability(doc["size"], plan["scale"], settings)
    return F.log(F.try_divide(chance * (1 - inclusion), (1 - chance) * inclusion))


def _plan_sources(
    sized: DataFrame, weights: Weights, settings: MixSettings
) -> DataFrame:
    """One stored row per source, from which each of its documents can work out its own copies."""
    by_size = materialize(
        sized.groupBy("doc.source", "doc.size").agg(F.count("*").alias("n"))
    )
    designs = materialize(
        _design_samples(
            by_size, _compute_source_targets(by_size, weights, settings), settings
        )
    )
    return materialize(
        join_lookup(
            designs, _compute_rank_cutoffs(sized, designs, settings), ["source"]
        )
    )


def _water_filling_level(
    by: Sequence[str], weight: Column, capacity: Column, total: Column
) -> Column:
    """The level at which ``least(level * weight, capacity)`` sums to ``total`` in each group, if anything does.

    Rows fill up in order of capacity per weight. Supposing that the rows before any one of them are full gives a
    level that is right or too low, so the highest of those is the answer.
    """
    order = Window.partitionBy(*by).orderBy(F.try_divide(capacity, weight))
    group = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    open_weight = F.sum(weight).over(group) - F.coalesce(
        F.sum(weight).over(earlier), F.lit(0)
    )
    level = F.try_divide(
        total - F.coalesce(F.sum(capacity).over(earlier), F.lit(0)), open_weight
    )
    return F.coalesce(F.max(level).over(group), F.lit(0.0))


def _compute_source_targets(
    by_size: DataFrame, weights: Weights, settings: MixSettings
) -> DataFrame:
    size = F.col("source_size")
    weight = F.col("weight")
    target = F.col("target")
    sources = by_size.groupBy("source").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size")
    )
    sources = sources.withColumns(
        {
            "weight": F.greatest(weights(F.col("source")), F.lit(0.0)),
            "total": F.sum(size).over(Window.partitionBy()) * settings.share,
        }
    )
    capacity = F.when(weight > 0, size * float(settings.max_epochs)).otherwise(0.0)
    level = _water_filling_level([], weight, capacity, F.col("total"))
    whole_copies = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0)).cast("int")
    return sources.select(
        "source", size, F.least(level * weight, capacity).alias("target")
    ).withColumns(
        {
            "whole_copies": whole_copies,
            "remainder": F.greatest(target - whole_copies * size, F.lit(0.0)),
        }
    )


def _design_samples(
    by_size: DataFrame, targets: DataFrame, settings: MixSettings
) -> DataFrame:
    """Scale each source's probabilities to yield its remainder on average, and fix its sample's count."""
    size = F.col("size")
    words = F.col("n") * F.col("size")
    weight = F.when(size > 0, words * F.pow(size, settings.size_power)).otherwise(0.0)
    scale = _water_filling_level(["source"], weight, words, F.col("remainder"))
    inclusion = _inclusion_probability(size, F.col("scale"), settings)
    expected = F.when(inclusion < 1, F.col("n") * inclusion)
    scaled = join_lookup(by_size, targets, ["source"]).withColumn("scale", scale)
    return scaled.groupBy(*targets.columns, "scale").agg(
        F.round(F.sum(expected)).cast("long").alias("sample_size"),
        F.round(F.sum(expected * size)).cast("long").alias("sample_words"),
    )


def _compute_rank_cutoffs(
    sized: DataFrame, designs: DataFrame, settings: MixSettings
) -> DataFrame:
    """For each source with a sample: the ``draw`` that comes nearest in words, and the last rank that it takes."""
    doc, plan, rank, n, words = (
        F.col(name) for name in ("doc", "plan", "rank", "n", "words")
    )
    sample = ["source", "draw"]
    # A sample ends close to log odds ratio 0. Bins widen geometrically from there, so they are few, and the one in
    # which it ends holds about the square root of its count.
    bin_no = F.floor(_BINS_PER_LOG_UNIT * F.asinh(rank * F.col("sample_size")))
    spread = F.sqrt(
        F.greatest(
            F.try_divide(F.lit(_STABLE_SAMPLE_SIZE), plan["sample_size"]), F.lit(1.0)
        )
    )
    ranked = (
        _join_source_plan(sized, doc, designs, "plan")
        .withColumn(
            "draw",
            F.explode(
                F.sequence(F.lit(1), F.ceil(settings.draws * spread).cast("int"))
            ),
        )
        .withColumn("rank", _log_odds_ratio(doc, plan, F.col("draw"), settings))
        .select(
            "doc.source",
            "doc.size",
            "plan.sample_size",
            "plan.sample_words",
            "draw",
            "rank",
        )
        .filter(rank.isNotNull() & (F.col("sample_size") > 0))
        .withColumn("bin_no", bin_no)
    )
    totals = [F.count("*").alias("n"), F.sum("size").alias("words")]

    so_far = Window.partitionBy(*sample).orderBy("bin_no")
    last_bins = (
        ranked.groupBy(*sample, "bin_no", "sample_size", "sample_words")
        .agg(*totals)
        .withColumn("n_wanted", F.col("sample_size") - (F.sum(n).over(so_far) - n))
        .withColumn(
            "words_wanted", F.col("sample_words") - (F.sum(words).over(so_far) - words)
        )
        .filter(F.col("n_wanted").between(1, n))
        .select(*sample, "bin_no", "n_wanted", "words_wanted")
    )

    so_far = Window.partitionBy(*sample).orderBy(rank)
    ends = (
        join_lookup(ranked, last_bins, [*sample, "bin_no"], salt_by=rank)
        .filter(F.col("n_wanted").isNotNull())
        .groupBy(*sample, "rank", "n_wanted", "words_wanted")
        .agg(*totals)
        .withColumn("n_left", F.col("n_wanted") - (F.sum(n).over(so_far) - n))
        .withColumn("miss", F.abs(F.col("words_wanted") - F.sum(words).over(so_far)))
        .filter(F.col("n_left").between(1, n))
    )
    nearest = ends.groupBy("source").agg(
        F.min(F.struct("miss", "draw", rank.alias("cutoff"))).alias("nearest")
    )
    return nearest.select("source", "nearest.draw", "nearest.cutoff")
