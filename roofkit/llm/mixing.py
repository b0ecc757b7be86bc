"""A training mix that draws each source up to a target number of words.

Targets share out the words of all documents by source weight; none exceeds
``max_repeats`` times its source, and what is above is shared among the others
(``source_targets``).  A source whose target is beyond its size is taken whole
as often as it fits; the rest is drawn by Efraimidis and Spirakis's weighted
sampling: each document gets the key u^(1/weight) from a hash of its id, and
those with the largest keys are taken until the next one would exceed the
budget.  Of the others, the one nearest in size to what is left fills the gap.

The keys are not sorted as a whole.  Sizes are summed by source and key range
first; only the documents of the one range in which a source's budget ends are
sorted and prefix-summed, so a source with a third of all rows needs no large
sort.

Defined cases: a null or empty text has no words and is never taken; a null
source is a source of its own, ordered last; repeated rows are separate
documents that share a key; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roofkit.llm.texts import WORD_PATTERN, documents, stored

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
KEY_RANGES = 65536


def word_count(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(f"`{text_col}`", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source ``(source, source_size)``.

    Weights repeat over the sources in code-point order.  With level L, a source
    gets min(limit, L * weight); L is the one at which the targets add up to the
    size of all.  A source is at its limit if raising the level to its own
    limit / weight still leaves the sum within that size.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    by_level = Window.partitionBy(F.lit(1)).orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    limit, none = F.col("limit"), F.lit(0.0)
    table = (sizes.withColumn("weight", weight)
             .withColumn("limit", F.col("source_size") * float(max_repeats))
             .withColumn("full_at", limit / F.col("weight"))
             .withColumn("all_words", F.sum("source_size").over(everything))
             .withColumn("open_weight", F.sum("weight").over(everything)
                         - F.coalesce(F.sum("weight").over(before), none))
             .withColumn("full", F.coalesce(F.sum("limit").over(before), none)
                         + F.col("full_at") * F.col("open_weight") <= F.col("all_words")))
    level = ((F.col("all_words") - F.sum(F.when(F.col("full"), limit).otherwise(none)).over(everything))
             / F.nullif(F.sum(F.when(F.col("full"), none).otherwise(F.col("weight"))).over(everything), none))
    return table.select("source", "source_size",
                        F.when(F.col("full"), limit).otherwise(F.least(limit, level * F.col("weight")))
                        .alias("target"))


def _mixed(docs: DataFrame, max_repeats: int, seed: int) -> DataFrame:
    """Add ``source_size, target, copies`` to ``(row, doc_id, source, size, weight)``."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5) / float(2 ** 52)
    keyed = (docs.withColumn("key", F.pow(u, 1 / F.col("weight")))
             .withColumn("range", F.least(F.floor(F.col("key") * KEY_RANGES), F.lit(KEY_RANGES - 1))))

    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    budgets = (source_targets(sizes, max_repeats=max_repeats)
               .withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))),
                                                F.lit(0)))
               .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")))
    running = Window.partitionBy("r.source").orderBy(F.col("range").desc())
    same = F.col("r.source").eqNullSafe(F.col("b.source"))
    cut = (ranges.alias("r").join(budgets.alias("b"), same)
           .withColumn("upto", F.sum("range_size").over(running))
           .where(F.col("upto") > F.col("budget"))
           .groupBy("b.source").agg(F.max_by(F.struct("range", (F.col("upto") - F.col("range_size"))
                                                      .alias("before")), "range").alias("cut")))
    plan = (budgets.alias("b").join(cut.alias("c"), F.col("b.source").eqNullSafe(F.col("c.source")), "left")
            .select("b.*", F.coalesce("cut.range", F.lit(-1)).alias("cut_range"),
                    F.coalesce("cut.before", F.lit(0)).alias("cut_before")))
    planned = (keyed.alias("d").join(plan.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")))
               .select("d.*", *[F.col(f"b.{c}") for c in plan.columns if c != "source"]))

    # rows alike in all of these are peers in the window and are drawn together
    in_order = Window.partitionBy("source").orderBy(F.col("key").desc(), "doc_id", "size", "tie")
    upto = F.col("cut_before") + F.sum("size").over(in_order)
    drawn = stored(
        planned.where("range <> cut_range").withColumn("drawn", F.col("range") > F.col("cut_range"))
        .unionByName(planned.where("range = cut_range").withColumn("drawn", upto <= F.col("budget"))),
        "drawn-documents")

    # one more document of each source fills the gap that the first one too large has left
    filled = drawn.groupBy("source").agg(
        (F.max("budget") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))).alias("gap"))
    with_gap = (drawn.where("NOT drawn AND size > 0").alias("d")
                .join(filled.alias("f"), F.col("d.source").eqNullSafe(F.col("f.source"))))
    off = F.abs(F.col("size") - F.col("gap"))
    filler = (with_gap.where(off < F.col("gap")).groupBy("d.source")
              .agg(F.min_by(F.struct("doc_id", "tie"), F.struct(off, -F.col("key"), "doc_id", "tie")).alias("filler")))
    return (drawn.alias("d").join(filler.alias("f"), F.col("d.source").eqNullSafe(F.col("f.source")), "left")
            .select("d.*", F.coalesce(~F.col("drawn") & F.struct("doc_id", "tie").eqNullSafe(F.col("filler")),
                                      F.lit(False)).alias("fills"))
            .withColumn("copies", F.when(F.col("size") > 0, F.col("epochs") + (F.col("drawn") | F.col("fills"))
                                         .cast("int")).otherwise(0)))


def mix_report(docs: DataFrame, quality: DataFrame | None = None, id_col: str = "doc_id",
               text_col: str = "text", source_col: str = "source",
               max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """Per document its size, its source's size and target, and the words the mix takes of it.

    ``quality(doc_id, weight)`` gives documents more (above 1) or less weight;
    those without a row weigh 1.
    """
    measured = documents(docs, id_col, text_col, source_col).select(
        "doc_id", F.col(source_col).alias("source"), word_count("text").alias("size"),
        F.xxhash64("text").alias("tie"))
    mixed = _mixed(stored(_weighted(measured, quality), "document-sizes"), max_repeats, seed)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, quality: DataFrame | None = None, id_col: str = "doc_id",
                    text_col: str = "text", source_col: str = "source",
                    max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """The mix itself: each row of ``docs``, all columns unchanged, as often as the mix takes it."""
    tie = F.xxhash64(f"`{text_col}`")
    measured = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{source_col}`").alias("source"),
                           word_count(text_col).alias("size"), tie.alias("tie"))
    copies = (_mixed(stored(_weighted(measured, quality), "document-sizes"), max_repeats, seed)
              .where("copies > 0").groupBy("doc_id", "tie", "source")
              .agg(F.max("copies").cast("int").alias("copies")))
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{id_col}`").alias("d"), tie.alias("t"),
                       F.col(f"`{source_col}`").alias("s"))
    return (rows.join(copies, F.col("d").eqNullSafe(F.col("doc_id")) & F.col("t").eqNullSafe(F.col("tie"))
                      & F.col("s").eqNullSafe(F.col("source")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*"))


def _weighted(measured: DataFrame, quality: DataFrame | None) -> DataFrame:
    if quality is None:
        return measured.withColumn("weight", F.lit(1.0))
    weights = quality.groupBy(F.col("doc_id").alias("_id")).agg(F.avg("weight").alias("weight"))
    return (measured.join(weights, F.col("doc_id") == F.col("_id"), "left").drop("_id")
            .withColumn("weight", F.greatest(F.coalesce("weight", F.lit(1.0)), F.lit(1e-3))))


def quality_weights(labels: DataFrame) -> DataFrame:
    """Weights from quality labels: good documents twice, bad ones half as likely as unlabelled ones."""
    return labels.select("doc_id", F.when(F.col("quality") > 0, 2.0).otherwise(0.5).alias("weight"))
