"""What quality filters do to each other: the effect of every filter in every order they can run in.

Documents are first reduced to cells: how many of a part fail exactly the same filters.  A cell is then
folded through each order, which tells at which step its documents leave, and the steps of all cells
are added up.  The texts are read once, however many orders there are.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
_SPACE = r"[\x20\x09-\x0D]+"


def failed_checks(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, part (its source, or an empty text) and one boolean per failed check.

    ``A`` under 200 words, ``B`` fewer than half of the words distinct, ``C`` over 2% capitals from A to Z,
    ``D`` holds one of ``#$%&*|``, ``E`` the text of a row with a smaller doc_id again.  A null text counts
    as empty.  A null doc_id is never larger than another, so its row is no copy.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"), F.split(text, _SPACE).alias("words"))
    # White space at an end of the text leaves an empty word there.
    counted = read.withColumn("words", F.filter("words", lambda w: w != ""))
    checked = materialize(counted.select(
        "doc_id", "part", F.sha2("text", 256).alias("digest"),
        (F.size("words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")).cast("long") > 2 * F.length("text")).alias("C"),
        F.col("text").rlike(r"[#$%&*|]").alias("D"),
    ))
    # Matching on doc_id as well spreads the copies of one text over all tasks.
    first = checked.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copies = checked.join(first, ["digest", "doc_id"], "left")
    return copies.select("doc_id", "part", "A", "B", "C", "D", (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("E"))


def _steps(cell: Column, orders: Column) -> Column:
    """The counts of one cell at every step of every order, one struct each."""

    def through(order: Column) -> Column:
        # Below zero: steps survived so far; above: the step that removed the documents.
        leaves = F.aggregate(order, F.lit(0), lambda at, bit: F.when(at > 0, at).when(cell["failed"].bitwiseAND(bit) != 0, 1 - at).otherwise(at - 1))

        def counts(bit: Column, before: Column) -> Column:
            here, fails = leaves == before + 1, cell["failed"].bitwiseAND(bit) != 0
            weigh = lambda condition, column="n": F.when(condition, cell[column]).otherwise(F.lit(0).cast("long"))
            return F.struct(
                weigh((leaves <= 0) | (leaves > before + 1)).alias("kept"),
                weigh(here).alias("removed"),
                weigh(fails & (leaves <= before)).alias("redundant"),
                weigh(cell["failed"] == bit).alias("unique_fails"),
                weigh(here, "good").alias("good_lost"),
                weigh(here, "toxic").alias("toxic_lost"),
            )

        return F.transform(order, counts)

    return F.flatten(F.transform(orders, through))


def filter_interactions(checked: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Counts for every part, every order of the filters and every step of that order.

    ``checked`` has part, good, toxic and, under each filter's letter, whether the row fails it; a null
    counts as false.  Columns of the result: part, filter_order, step (from 1), then numbers of rows of the
    part: kept after the step, removed by it, redundant (it would remove them, an earlier step did),
    unique_fails (no other filter would), good_lost and toxic_lost (of those removed), and shapley, what the
    step's filter removes in all orders together.  All steps are listed, with zeros where nothing happens.
    """
    names = ["".join(p) for p in permutations(filters)]
    orders = F.array(*[F.array(*[F.lit(1 << filters.index(f)) for f in name]) for name in names])
    failed = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    cells = checked.groupBy("part", failed.alias("failed")).agg(
        F.count("*").alias("n"), F.count_if(F.col("good")).alias("good"), F.count_if(F.col("toxic")).alias("toxic")
    )
    nothing = F.array_repeat(F.struct(*[F.lit(0).cast("long").alias(c) for c in COUNTS]), len(names) * len(filters))
    add = lambda a, b: F.struct(*[(a[c] + b[c]).alias(c) for c in COUNTS])
    # A part has at most one cell for each set of filters.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
    steps = parts.select("part", F.posexplode(F.aggregate("cells", nothing, lambda total, cell: F.zip_with(total, _steps(cell, orders), add))).alias("at", "counts"))
    order = F.array(*map(F.lit, names))[F.floor(F.col("at") / len(filters)).cast("int")]
    named = steps.select("part", order.alias("filter_order"), (F.col("at") % len(filters) + 1).alias("step"), "counts.*")
    same_filter = Window.partitionBy("part", F.expr("substring(filter_order, step, 1)"))
    return named.withColumn("shapley", F.sum("removed").over(same_filter))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``filter_interactions`` of the checks above, on documents and their labels (doc_id, quality, toxic).

    A document is good or toxic if any label row of its doc_id says 1; without labels it is neither.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    return filter_interactions(failed_checks(docs).join(marks, "doc_id", "left"))
