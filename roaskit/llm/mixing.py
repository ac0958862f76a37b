"""Mix sources to target weights by Pareto order sampling.

A source's target over its size says how many copies of each document the mix
needs on average. The whole part is certain: every document is taken that often.
The rest is a sample in which longer documents are likelier to be, since they leave
the model more context for the same number of words: each document draws random odds,
which are divided by the odds of its own inclusion, and the lowest-ranked documents
are taken until the source's remaining words are reached. Everything runs as DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roaskit.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Slices that a source's ranking is summed by, so that only one slice of each is ranked row by row.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space (long); 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_copies: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    Sources in code point order, null last, take ``weights`` in turn and divide
    ``share`` times the total size by them. No target exceeds ``most_copies``
    times its source's size; what is over goes to the other sources by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turns = F.array(*map(F.lit, weights))
    weighed = sizes.withColumn("weight", F.element_at(
        turns, (F.row_number().over(ordered) - 1) % len(weights) + 1).cast("double"))
    # sources reach their ceiling in the order of ceiling over weight; find the common level of those that don't
    by_ceiling = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_ceiling.rowsBetween(Window.unboundedPreceding, -1), by_ceiling.rowsBetween(0, Window.unboundedFollowing)
    levels = (
        weighed.withColumn("ceiling", most_copies * F.col("source_size"))
        .withColumn("level", (share * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0)))
                    / F.sum("weight").over(after))
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("ceiling"), F.struct(
            F.col("ceiling") / F.col("weight"), F.col("level").alias("level")))).over(Window.partitionBy())["level"])
    )
    return levels.select("source", "source_size", F.when(
        F.col("level").isNull(), F.col("ceiling")).otherwise(F.least("ceiling", F.col("level") * F.col("weight"))).alias("target"))


def inclusion_chances(rows: DataFrame, needs: DataFrame) -> DataFrame:
    """(of_source, of_class, chance) for the size classes of each source, from (source, size) and (of_source, words).

    A document's class is the number of binary digits of its size. The chance doubles
    with every four classes, is at most 1, and is such that a source's expected sample
    has ``words`` words.
    """
    classes = rows.groupBy("source", size_class().alias("class")).agg(F.sum("size").alias("size")).join(
        needs, F.col("source").eqNullSafe(F.col("of_source")))
    larger = Window.partitionBy("of_source").orderBy(F.desc("class"))
    weight = F.pow(F.lit(2.0), F.col("class") / 4)
    certain = F.coalesce(F.sum("size").over(larger.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # with all larger classes taken for certain, this factor gives the others their chances
    factor = (F.col("words") - certain) / F.sum(F.greatest("size", F.lit(1)) * weight).over(larger.rowsBetween(0, Window.unboundedFollowing))
    chosen = F.max(F.when(F.col("factor") * weight <= 1, F.struct("class", "factor"))).over(Window.partitionBy("of_source"))
    return classes.withColumn("factor", factor).withColumn("factor", chosen["factor"]).select(
        "of_source", F.col("class").alias("of_class"), F.least(F.lit(1.0), F.col("factor") * weight).alias("chance"))


def size_class() -> Column:
    return F.length(F.bin("size"))


def mixed_copies(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                 most_copies: float = 2.0, large: float = 0.01, seed: int = 7) -> DataFrame:
    """(doc_id, text_hash, size, source_size, target, copies) for each row of ``documents``.

    ``documents`` has doc_id, text and source; size counts words. Over a source,
    copies times size add up to its target, to within half of one document.
    Documents over ``large`` of their source's size are sampled first and the
    others fill up to the target, so that a small one decides the last step.
    Repeated rows are sampled one by one, null texts have size 0, and the same
    table always gives the same mix. Sources whose target is a whole number of
    copies need no sample, so their rows are not ranked.
    """
    checkpoint_dir(documents.sparkSession)
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "source",
                            word_count(F.col("text")).alias("size")).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sizes, weights, share, most_copies).select(
        F.col("source").alias("of_source"), "source_size", "target", F.floor(each).alias("certain"),
        (each - F.floor(each)).alias("part"), ((each - F.floor(each)) * F.col("source_size")).alias("words")).checkpoint()
    chances = inclusion_chances(rows, targets.where(F.col("words") > 0).select("of_source", "words")).withColumnRenamed("of_source", "chance_source")
    draw = (F.xxhash64(F.lit(seed), "doc_id", "text_hash").bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    chance = F.col("chance")
    odds = draw / (1 - draw) / (chance / (1 - chance))
    ranked = (
        rows.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("source")
        .join(chances, F.col("of_source").eqNullSafe(F.col("chance_source")) & (size_class() == F.col("of_class")), "left")
        # the source's own odds spread the ranks about evenly between 0 and 1, however small its sample is
        .withColumn("odds", F.when(chance < 1, odds * F.col("part") / (1 - F.col("part"))).otherwise(0.0))
        .withColumn("rank", F.col("odds") / (1 + F.col("odds")))
        .withColumn("slice", F.floor(F.col("rank") * SLICES))
    )
    in_order = Window.partitionBy("of_source").orderBy("rank", "doc_id", "text_hash")
    middle = F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    is_large = chance.isNotNull() & (F.col("size") > large * F.col("source_size"))

    expected = F.sum(chance * F.col("size")).over(Window.partitionBy("of_source"))
    big = ranked.where(is_large).withColumn("expected", expected)
    # never beyond the source's remaining words, since small documents can only add to them
    big = big.withColumn("sampled", (middle <= F.col("expected")) & (middle + F.col("size") / 2 <= F.col("words")))
    taken = big.groupBy(F.col("of_source").alias("large_source")).agg(
        F.sum(F.when(F.col("sampled"), F.col("size")).otherwise(0)).alias("taken"))
    needs = targets.join(taken, F.col("of_source").eqNullSafe(F.col("large_source")), "left").select(
        F.col("of_source").alias("need_source"), (F.col("words") - F.coalesce("taken", F.lit(0))).alias("need"))

    small = ranked.where(~is_large)
    slices = small.where(chance.isNotNull()).groupBy("of_source", "slice").agg(F.sum("size").alias("in_slice"))
    before = F.sum("in_slice").over(Window.partitionBy("of_source").orderBy("slice")) - F.col("in_slice")
    cuts = (
        slices.withColumn("before", before)
        .join(needs, F.col("of_source").eqNullSafe(F.col("need_source"))).where(F.col("before") <= F.col("need"))
        .groupBy(F.col("of_source").alias("cut_source"))
        .agg(F.max("slice").alias("cut"), F.max("before").alias("before"), F.first("need").alias("need")).checkpoint()
    )
    small = small.join(cuts, F.col("of_source").eqNullSafe(F.col("cut_source")), "left")
    at_cut = chance.isNotNull() & F.coalesce(F.col("slice") == F.col("cut"), F.lit(False))
    outside = small.where(~at_cut).withColumn("sampled", chance.isNotNull() & F.coalesce(F.col("slice") < F.col("cut"), F.lit(False)))
    inside = small.where(at_cut).withColumn("sampled", F.col("before") + middle <= F.col("need"))
    result = ["doc_id", "text_hash", "size", "source_size", "target",
              (F.col("certain") + F.when(F.col("sampled"), 1).otherwise(0)).alias("copies")]
    return big.select(*result).unionByName(outside.select(*result)).unionByName(inside.select(*result))


def mix(documents: DataFrame, **options) -> DataFrame:
    """The rows of ``documents`` as often as the mix takes them, all columns as they were.

    ``options`` are those of ``mixed_copies``. Of rows repeating an id and text,
    as many stay as their copies add up to.
    """
    copies = mixed_copies(documents, **options).groupBy("doc_id", "text_hash").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("rows")).where(F.col("copies") > 0).select(
        F.col("doc_id").alias("mix_id"), F.col("text_hash").alias("mix_hash"), "copies", "rows")
    joined = documents.alias("d").join(copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.mix_id"))
                                       & (F.xxhash64("d.text") == F.col("c.mix_hash")))
    repeated = Window.partitionBy("c.mix_id", "c.mix_hash").orderBy("c.mix_hash")
    own = F.floor(F.col("c.copies") / F.col("c.rows")) + F.when(
        F.row_number().over(repeated) <= F.col("c.copies") % F.col("c.rows"), 1).otherwise(0)
    times = joined.select("d.*", F.array_repeat(F.lit(0), own.cast("int")).alias("_times"))
    return times.select(*(times[c] for c in documents.columns), F.explode("_times").alias("_time")).drop("_time")
