"""Drop lines that repeat across documents up to their variable fields, by a template tree.

Lines are parsed as log messages are (He and others, "Drain", 2017): the first level of
the tree is the number of tokens, the next ones the leading tokens.  Tokens that hold digits
are variable fields, and so is a leading token that few documents have under its parent.
Within a leaf, a token that few documents have at its place is a variable field too; what is
left is the line's template.

Longer lines that stand word for word in several documents stay only in the first of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.session import checkpointed

#: Leading tokens on the way to a leaf.
DEPTH = 3
#: Documents with a template, or with a token at its place, that make it recur.
MIN_DOCUMENTS = 20
#: Share of a template's tokens that must be fixed.
FIXED = 0.5
#: Fixed words, longer than a letter, that tell a template with a variable word in front from chance ("Then the").
TELLING = 3
#: Words from which on a line repeated word for word in two documents is no coincidence.
LONG_LINE = 8


def _repeated_lines(documents: DataFrame) -> DataFrame:
    """Hashes of the long lines of each document that a document with a smaller id has too."""
    lines = documents.where("doc_id is not null").select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    long = F.size(F.split(F.trim("line"), r"\s+")) >= LONG_LINE
    lines = checkpointed(lines.where(long).select("doc_id", F.xxhash64(F.trim("line")).alias("line")), "long-lines")
    first = lines.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    first = checkpointed(first.where("first < last").select("line", "first"), "repeated-lines")
    later = lines.join(first, "line").where("doc_id != first")
    return later.groupBy("doc_id").agg(F.collect_set("line").alias("repeated"))


def _with_leaves(lines: DataFrame, field: Column, min_documents: int) -> DataFrame:
    """The lines with their leaf: length and leading tokens, rare ones (``varies``) as a variable field."""
    lines = lines.withColumns({"leaf": F.xxhash64("n"), "varies": F.lit(False)})
    for level in range(DEPTH):
        token = F.coalesce(F.get("leading", F.lit(level)), field)
        lines = lines.withColumn("child", F.xxhash64("leaf", token))
        common = lines.select("child", "doc_id").distinct().groupBy("child").count()
        common = common.where(F.col("count") >= min_documents).select("child", F.lit(True).alias("common"))
        lines = lines.join(checkpointed(common, "common-leading-tokens"), "child", "left").withColumns({
            "leaf": F.when(F.col("common"), F.col("child")).otherwise(F.xxhash64("leaf", field)),
            "varies": F.col("varies") | (F.col("common").isNull() & (token != field)),
        })
        lines = lines.drop("child", "common")
    return lines


def without_recurring_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """One row per document: doc_id, text without recurring lines, n_lines and n_dropped.

    Lines end at a newline; blank lines are never dropped.  A null text stays null with no
    lines.  Rows that share an id count as one document, and a null id never makes a line
    recur; its own lines stay.  The document with the smallest id keeps a long line that
    only recurs word for word in fewer than ``min_documents``.  Other columns are ignored.
    """
    field = F.lit("<*>")
    masked = lambda line: F.split(F.trim(F.regexp_replace(line, r"\S*\d\S*", "<*>")), r"\s+")
    full = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    lines = documents.where("doc_id is not null").select(
        "doc_id", F.explode(F.array_distinct(F.transform(full, masked))).alias("tokens")
    )
    lines = lines.select(
        "doc_id",
        F.monotonically_increasing_id().alias("line"),
        F.xxhash64("tokens").alias("shape"),
        F.size("tokens").alias("n"),
        F.slice("tokens", 1, DEPTH).alias("leading"),
        "tokens",
    )
    lines = checkpointed(lines, "masked-lines")
    placed = (
        _with_leaves(lines, field, min_documents)
        .select("line", "leaf", "varies", F.posexplode("tokens").alias("place", "token"))
        .where(F.col("token") != field)
        .select("line", "varies", (F.length("token") > 1).alias("word"), F.xxhash64("leaf", "place", "token").alias("at"))
    )
    fixed = placed.groupBy("at").count().where(F.col("count") >= min_documents).select("at")
    fixed = checkpointed(fixed, "fixed-tokens")
    # The fixed tokens of a line differ in their places, so their hashes tell the template.
    templates = (
        placed.join(fixed, "at")
        .groupBy("line", "varies")
        .agg(F.bit_xor("at").alias("template"), F.count("*").alias("fixed"), F.count_if("word").alias("words"))
        .where(~F.col("varies") | (F.col("words") >= TELLING))
    )
    templates = (
        lines.select("line", "doc_id", "shape", "n")
        .join(templates, "line")
        .where(F.col("fixed") >= FIXED * F.col("n"))
        .select("doc_id", "shape", "template")
    )
    templates = checkpointed(templates, "line-templates")
    recurring = templates.select("template", "doc_id").distinct().groupBy("template").count()
    recurring = checkpointed(recurring.where(F.col("count") >= min_documents).select("template"), "recurring-templates")
    dropped = templates.join(recurring, "template").groupBy("doc_id").agg(F.collect_set("shape").alias("shapes"))
    stays = lambda line: ~F.coalesce(F.array_contains("shapes", F.xxhash64(masked(line))), F.lit(False)) & ~F.coalesce(
        F.array_contains("repeated", F.xxhash64(F.trim(line))), F.lit(False)
    )
    kept = F.filter("lines", lambda line: (F.trim(line) == "") | stays(line))
    return (
        documents.select("doc_id", F.split("text", "\n").alias("lines"))
        .join(dropped, "doc_id", "left")
        .join(_repeated_lines(documents), "doc_id", "left")
        .withColumn("kept", F.when(F.coalesce("shapes", "repeated").isNull(), F.col("lines")).otherwise(kept))
        .select(
            "doc_id",
            F.when(F.col("lines").isNotNull(), F.array_join("kept", "\n")).alias("text"),
            F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
            F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("n_dropped"),
        )
    )
