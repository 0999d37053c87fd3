"""Mix the sources of a corpus to target weights by Pareto order sampling.

A source's target is a number of words. Every document first gets the whole copies that are
certain (target / source size, rounded down). The rest is a sample without replacement of
fixed size in words. Each document has its own chance to be in it, in proportion to a preference
and at most 1, and the chances are scaled so that the words expected are the words wanted. Documents
are ranked by random odds divided by inclusion odds, lowest first, and taken until the target is
met. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm.common import broadcast_if_small, materialize

SLICES = 4096  # parts of each source's ranking, so that no task ranks a whole source


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], share: float, most: float
) -> DataFrame:
    """Each source's target, from its total size: (source, source_size, target).

    Sources in code-point order, null last, take the weights in turn and divide `share` of all
    sizes. A target stops at `most` times its source's size, and the excess goes to the others
    by weight until none is above. That is a common level per unit of weight, found by sorting
    the sources by the level at which each one is full. One row per source takes part.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    full = Window.orderBy("level", F.col("source").isNull(), "source")
    below = full.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    turn = (F.row_number().over(order) - 1) % len(weights)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(every) * F.lit(float(share)))
        .withColumn("left", F.col("budget") - F.coalesce(F.sum("cap").over(below), F.lit(0.0)))
        .withColumn(
            "open", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(below), F.lit(0))
        )
        # The first source that isn't full at the level then reached sets it for all.
        .withColumn(
            "common",
            F.min_by(
                F.col("left") / F.col("open"),
                F.when(F.col("left") <= F.col("level") * F.col("open"), F.col("level")),
            ).over(every),
        )
        .select(
            "source",
            "source_size",
            F.least(
                "cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))
            ).alias("target"),
        )
    )


def preference_steps(preference: Column) -> Column:
    """Preferences rounded to eighth powers of two, so that a source has few different ones.

    Those that are null, not a number, or outside 1e-100 to 1e100 count as 1.
    """
    usable = F.when(preference.between(1e-100, 1e100), preference)
    return F.pow(F.lit(2.0), F.round(F.log2(F.coalesce(usable, F.lit(1.0))) * 8) / 8)


def chance_factors(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """What turns preferences into chances: (factor_of, factor), one row per source with words.

    `sizes` has one row per source and preference `like`. A document's chance is
    least(1, factor * like), and these chances, weighted by size, add up to the source's `extra`
    words. Going from the highest preference down, the first one that stays at or below 1 when
    all lower ones share what is left sets the factor.
    """
    down = Window.partitionBy("of").orderBy(F.desc("like"))
    higher = F.coalesce(F.sum("size").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("size") * F.col("like")).over(down.rowsBetween(0, Window.unboundedFollowing))
    shared = sizes.where("size > 0").join(targets, F.col("source").eqNullSafe(F.col("of")))
    shared = shared.withColumn("factor", (F.col("extra") - higher) / rest)
    fits = F.when(F.col("factor") * F.col("like") <= 1, -F.col("like"))
    return shared.groupBy(F.col("of").alias("factor_of")).agg(F.min_by("factor", fits).alias("factor"))


def mix_sources(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    most: float = 2.0,
    preference: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Copies of each document in the mix: its columns plus size, source_size, target, copies.

    `preference` names a column of positive numbers to which a document's chance of an extra
    copy is proportional, see `preference_steps`. By default it is the square root of the document's
    size: long texts are repeated, or kept in a part of a source, more often than short ones. The random numbers depend only on seed, id and text, so
    reruns agree and a document keeps its rank when others come or go. Copies never exceed
    `most` rounded up. A source's words miss its target by at most half of one document
    (with its repeats: rows of equal id and text go together).
    Null and blank texts have size 0; null sources form one source; ids may repeat. The added
    columns replace columns of those names.
    """
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    size = word_count(F.col(text))
    like = F.col(preference).cast("double") if preference else F.sqrt(size)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id, text), 12) + 0.5
    rows = docs.select(
        F.struct(*kept).alias("doc"),
        F.col(source).alias("source"),
        size.alias("size"),
        (draw / 2.0**52).alias("u"),
        preference_steps(like).alias("like"),
    )
    slim = materialize(rows.drop("doc"))
    sizes = materialize(slim.groupBy("source", "like").agg(F.sum("size").alias("size")))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (
        source_targets(totals, weights, share, most)
        .withColumn("certain", F.floor(rate))
        .withColumn("extra", F.col("target") - F.col("certain") * F.col("source_size"))
        .withColumnRenamed("source", "of")
    )
    targets = materialize(targets)
    factors = chance_factors(sizes, targets)
    targets = targets.join(factors, F.col("of").eqNullSafe(F.col("factor_of")), "left").drop("factor_of")
    targets = broadcast_if_small(materialize(targets))
    same_source = F.col("source").eqNullSafe(F.col("of"))
    # Random odds over inclusion odds, as odds / (1 + odds): the same order, within 0 to 1.
    chance = F.least(F.lit(1.0), F.coalesce("factor", F.lit(0.0)) * F.col("like"))
    against = F.col("u") * (1 - chance)
    rank = against / (against + (1 - F.col("u")) * chance)
    cuts = _cuts(slim.join(targets, same_source).withColumn("rank", rank))
    targets = broadcast_if_small(materialize(targets.join(cuts, F.col("of").eqNullSafe(cuts.cut_of), "left")))
    extra = F.when(rank <= F.col("cut"), 1).otherwise(0)
    return rows.join(targets, same_source).select(
        "doc.*", "size", "source_size", "target", (F.col("certain") + extra).cast("int").alias("copies")
    )


def _cuts(ranked: DataFrame) -> DataFrame:
    """The highest rank that each source takes: (cut_of, cut); no row where it takes none.

    Sums over slices of the ranking find the slice in which the target is met. Only its rows
    are then put in order, so a source with most of the corpus still spreads over all tasks.
    """
    ranked = ranked.withColumn("slice", F.floor(F.col("rank") * SLICES))
    earlier = Window.partitionBy("of").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranked.groupBy("of", "slice").agg(
        F.sum("size").alias("size"), F.first("extra").alias("extra"), F.max("rank").alias("top")
    )
    sums = sums.withColumn(
        "start", F.coalesce(F.sum("size").over(earlier.orderBy("slice")), F.lit(0))
    )
    sums = materialize(sums.where(F.col("start") <= F.col("extra")))
    last = sums.where(F.col("start") + F.col("size") > F.col("extra")).select(
        F.col("of").alias("last_of"), F.col("slice").alias("last"), "start"
    )
    in_last = F.col("of").eqNullSafe(F.col("last_of")) & (F.col("slice") == F.col("last"))
    rows = ranked.join(broadcast_if_small(last), in_last).groupBy("of", "rank", "start")
    rows = rows.agg(F.sum("size").alias("size"), F.first("extra").alias("extra"))
    before = F.coalesce(F.sum("size").over(earlier.orderBy("rank")), F.lit(0))
    middle = F.col("start") + F.col("before") + F.col("size") / 2
    partly = rows.withColumn("before", before).where(middle <= F.col("extra"))
    wholly = sums.where(F.col("start") + F.col("size") <= F.col("extra"))
    return (
        partly.select("of", F.col("rank").alias("cut"))
        .union(wholly.select("of", "top"))
        .groupBy(F.col("of").alias("cut_of"))
        .agg(F.max("cut").alias("cut"))
    )


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: each document as many times as it has copies, columns as given."""
    marked = mix_sources(docs.select(F.struct("*").alias("doc"), "doc_id", "text", "source"), **options)
    return (
        marked.where("copies > 0")
        .withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc.*")
    )
