"""Mix sources to target weights by repeating or thinning out their documents.

The words of each source are summed up, the total is shared out by weight, and
a source's target over its size is the rate at which its documents repeat:
each document comes floor(rate) times, and once more with a probability equal
to the fraction. Whether it does is decided by a hash of the document, so
reruns agree and no row needs to meet another.

Such draws miss the target of a small source by some luck. Therefore SEEDS hash
seeds are tried for every source in one aggregation, and the one that comes
nearest to the target is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultkit.llm.storage import global_positions, settled

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SEEDS = 32


def word_count(text: str = "text") -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.when(F.col(text).isNull(), 0).otherwise(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def _extra_copy(seed, fraction: Column) -> Column:
    draw = F.pmod(F.xxhash64("doc_id", "size", seed), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (draw < fraction).cast("long")


def _targets(sources: DataFrame, most_repeats: int) -> DataFrame:
    """Share the total by weight; what is above a source's limit is shared out again among the others."""
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    limit, share, full = F.col("source_size") * most_repeats, 0.0, -1
    while True:
        above = F.col("weight") * F.lit(share) >= limit
        row = sources.agg(F.count_if(above), F.coalesce(F.sum(F.when(above, limit)), F.lit(0)),
                          F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0))).first()
        if row[0] == full or not row[2]:
            break
        full, share = row[0], (total - row[1]) / row[2]
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(float(share)), limit.cast("double")))


def mixing_plan(sizes: DataFrame, weights: tuple = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per source from rows (doc_id, source, size): source_size, target, whole, fraction and seed.

    Sources take the weights in turn, in code point order with null last.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = global_positions(sources, "place", F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights)).cast("int") + 1)
    sources = _targets(sources.withColumn("weight", turn), most_repeats)
    rate = F.when(F.col("source_size") > 0, F.least(F.try_divide("target", "source_size"), F.lit(float(most_repeats)))).otherwise(0.0)
    sources = settled(sources.select("source", "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("fraction")), "targets")
    tried = with_plan(sizes, sources).groupBy("source").agg(
        *(F.sum(F.col("size") * (F.col("whole") + _extra_copy(F.lit(k), F.col("fraction")))).alias(f"taken{k}") for k in range(SEEDS)),
        F.first("target").alias("aim"))
    misses = F.array(*(F.struct(F.abs(F.col(f"taken{k}") - F.col("aim")), F.lit(k).alias("seed")) for k in range(SEEDS)))
    return with_plan(sources, tried.select("source", F.array_min(misses)["seed"].alias("seed")))


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "plan_source")
    return rows.join(plan, rows["source"].eqNullSafe(plan["plan_source"])).drop("plan_source")


def _copies() -> Column:
    return F.col("whole") + _extra_copy(F.col("seed"), F.col("fraction"))


def mixing_report(docs: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken (words the mix takes of the document, repeats counted).

    Documents without words take nothing; repeated rows fare alike.
    """
    sizes = settled(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count().alias("size")), "sizes")
    return with_plan(sizes, settled(mixing_plan(sizes), "mixing-plan")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as its source's rate says, with the columns it came with.

    Texts are not shuffled: the plan has one row per source, and each row decides for itself.
    """
    sizes = settled(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count().alias("size")), "sizes")
    plan = settled(mixing_plan(sizes), "mixing-plan")
    whole_rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"),
                             F.col("doc_id").cast("long").alias("doc_id"), "source", word_count().alias("size"))
    copies = F.explode(F.array_repeat(F.lit(0), _copies().cast("int"))).alias("copy")
    return with_plan(whole_rows, plan).select("document", copies).select("document.*")
