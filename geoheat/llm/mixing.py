"""Mix sources of text to target weights with hash thresholds, without sorting documents.

Each document has a fixed hash.  A source gives every document as often as its target
allows in whole, and once more those whose hash is below the source's threshold, so a
larger budget always holds what a smaller one held.  The threshold is read off a
histogram of sizes by source and hash bucket; only the bucket where the budget ends is
looked at hash by hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoheat.session import checkpointed

#: The highest 16 bits of a hash are its bucket.
BUCKET_SHIFT = 48


def n_words(text: Column) -> Column:
    """Words of a text, parted by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _hash(doc_id: Column) -> dict[str, Column]:
    h = F.xxhash64(doc_id, F.lit("mix"))
    return {
        "bucket": F.shiftrightunsigned(h, BUCKET_SHIFT),
        "rest": h.bitwiseAND(F.lit((1 << BUCKET_SHIFT) - 1)),
    }


def sized(documents: DataFrame) -> DataFrame:
    """(doc_id, source, size, bucket, rest) of each document, written once."""
    columns = {"size": n_words(F.col("text")), **_hash(F.col("doc_id"))}
    rows = documents.select("doc_id", "source", *[v.alias(k) for k, v in columns.items()])
    return checkpointed(rows, "document-sizes")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Size and target of each source.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all sizes by weight.  A target stops at ``most`` times its source's
    size, and what is over goes to the others by weight.
    """
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    total = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cap, zero = F.col("source_size") * most, F.lit(0.0)
    # One row per source from here on.  Sources fill up in the order of cap / weight.
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "weight",
            F.element_at(
                F.array(*[F.lit(float(w)) for w in weights]),
                ((F.row_number().over(ranked) - 1) % len(weights) + 1).cast("int"),
            ),
        )
        .withColumn("full_at", cap / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(total) * share - F.coalesce(F.sum(cap).over(before), zero))
        .withColumn("open", F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), zero))
        .withColumn("level", F.col("left") / F.col("open"))
        .withColumn("full", F.col("full_at") <= F.col("level"))
    )
    level = F.min(F.when(~F.col("full"), F.struct("full_at", F.col("source").isNull(), "source", "level")))
    return sources.withColumn("at", level.over(total)["level"]).select(
        "source",
        "source_size",
        F.when(F.col("full"), cap).otherwise(F.least(cap, F.col("weight") * F.col("at"))).alias("target"),
    )


def mixing_plan(sizes: DataFrame, **targets) -> DataFrame:
    """Per source: its target, how often each document is taken, and the threshold for once more."""
    goal = (
        source_targets(sizes, **targets)
        .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    goal = checkpointed(goal, "source-targets")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    upto = Window.partitionBy("source").orderBy("bucket")
    filled = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    filled = filled.withColumn("upto", F.sum("size").over(upto))
    last = (
        filled.join(goal.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .where("upto > extra")
        .groupBy("source", "extra")
        .agg(F.min_by(F.struct("bucket", (F.col("upto") - F.col("size")).alias("before")), "bucket").alias("cut"))
        .select("source", "extra", "cut.*")
    )
    last = checkpointed(last, "boundary-buckets")
    at, inside = last.select(F.col("source").alias("of"), F.col("bucket").alias("in"), "extra", "before"), sizes
    hashes = (
        inside.join(at, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))
        .groupBy("source", "extra", "before", "rest")
        .agg(F.sum("size").alias("size"))
        .withColumn("upto", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rest")))
        .where(F.col("upto") - F.col("size") / 2 <= F.col("extra"))
        .groupBy("source")
        .agg(F.max("rest").alias("rest"))
    )
    plan = goal.join(last.select("source", "bucket"), same(goal, last), "left").drop(last["source"])
    plan = plan.join(hashes, same(plan, hashes), "left").drop(hashes["source"])
    return checkpointed(
        plan.select("source", "source_size", "target", "whole", F.col("bucket").alias("cut_bucket"),
                    F.coalesce("rest", F.lit(-1)).alias("cut_rest")),
        "mixing-plan",
    )


def copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with source, bucket and rest joined with their source's plan, and ``copies`` taken."""
    once_more = (F.col("bucket") < F.col("cut_bucket")) | (
        (F.col("bucket") == F.col("cut_bucket")) & (F.col("rest") <= F.col("cut_rest"))
    )
    plan = plan.withColumnRenamed("source", "of")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "copies", F.col("whole").cast("int") + F.coalesce(once_more, F.lit(False)).cast("int")
    )


def mix(documents: DataFrame, **targets) -> DataFrame:
    """How many words of each document the mix takes: doc_id, size, source_size, target, taken.

    A document is taken whole, up to twice.  Null texts have size 0, a null source is a
    source, documents with one id are taken together, and other columns are ignored.
    """
    sizes = sized(documents)
    return copies(sizes, mixing_plan(sizes, **targets)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(documents: DataFrame, **targets) -> DataFrame:
    """The documents of the mix, with all their columns; those taken twice appear twice."""
    plan = mixing_plan(sized(documents), **targets)
    columns = {"source": F.col("source"), **_hash(F.col("doc_id"))}
    rows = documents.select(F.struct("*").alias("document"), *[v.alias(k) for k, v in columns.items()])
    # A document without words may stand before the cut and would come a third time.
    taken = copies(rows, plan).withColumn("copies", F.least("copies", F.lit(2))).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
