"""How quality filters interact: what each removes first, again, alone, or at the cost of good text.

Every document is put in one cell of a table by which of five filters it
fails.  These 2x2x2x2x2 counts, kept for each part of the corpus, answer for
every order of the filters: a contraction selects "passes", "fails" or "either"
along each axis, so no order needs another pass over the texts.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"  # short, repetitive, upper case, symbols, seen before
PASS, FAIL, EITHER = (1, 0), (0, 1), (1, 1)

AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails the four filters that look at nothing but the text."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * capitals.cast("long") > 10 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, cell, documents, good, toxic): documents by part and set of failed filters.

    Filter k, counted from 0, adds 16 >> k to the cell when it fails.  A text
    was seen before if a smaller id has it too.  Copies of a text are first
    merged to one row for each part, label and cell, so none is ever joined
    or sorted with the others, however often it occurs.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    text = F.coalesce("text", F.lit(""))
    cell = sum((F.when(fails, 16 >> k).otherwise(0) for k, fails in enumerate(text_failures(text))), F.lit(0))
    found = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("text_key"), cell.alias("cell")
    ).join(marks, "doc_id", "left")
    kind = ["text_key", "part", "cell", "good", "toxic"]
    by_id = found.fillna(0, ["good", "toxic"]).groupBy("doc_id", *kind).agg(F.count("*").alias("rows"))
    unnamed = F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(0)
    by_kind = by_id.groupBy(*kind).agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "rows"))).alias("first"), F.sum("rows").alias("rows"), F.sum(unnamed).alias("unnamed")
    )
    least = F.min("first.doc_id").over(Window.partitionBy("text_key"))
    new = F.col("unnamed") + F.when(F.col("first.doc_id") == F.col("least"), F.col("first.rows")).otherwise(0)
    split = by_kind.withColumn("least", least).select("part", "cell", "good", "toxic", "rows", new.alias("new"))
    cells = F.inline(F.array(F.struct("cell", F.col("new").alias("n")), F.struct((F.col("cell") + 1).alias("cell"), (F.col("rows") - F.col("new")).alias("n"))))
    return (
        split.select("part", "good", "toxic", cells)
        .groupBy("part", "cell")
        .agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    )


def select(counts: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Sums of ``counts`` (kind, five axes) by (kind, order, step), each axis weighted as chosen."""
    return np.einsum("vabcde,ska,skb,skc,skd,ske->vsk", counts, *np.moveaxis(choices, 2, 0), optimize=True)


def interactions(counts: np.ndarray) -> pd.DataFrame:
    """Every order and step for one part; ``counts`` holds documents, good and toxic ones by cell."""
    counts = counts.reshape(-1, 2, 2, 2, 2, 2)
    orders = np.array(list(permutations(range(5))))
    place = np.argsort(orders, axis=1)[:, None, :]  # (order, -, filter)
    step = np.arange(5)[None, :, None]
    chosen = lambda before, own, after: np.where(
        (place < step)[..., None], before, np.where((place == step)[..., None], own, after)
    ).astype(np.int64)
    removed = select(counts, chosen(PASS, FAIL, EITHER))
    failing = select(counts, chosen(EITHER, FAIL, EITHER))
    total = np.zeros(5, np.int64)
    np.add.at(total, orders, removed[0])
    columns = {
        "filter_order": np.repeat(["".join(FILTERS[k] for k in order) for order in orders], 5),
        "step": np.tile(np.arange(1, 6), len(orders)),
        "kept": select(counts, chosen(PASS, PASS, EITHER))[0],
        "removed": removed[0],
        "redundant": failing[0] - removed[0],
        "unique_fails": select(counts, chosen(PASS, FAIL, PASS))[0],
        "good_lost": removed[1],
        "toxic_lost": removed[2],
        "shapley": total[orders],
    }
    return pd.DataFrame({name: values.ravel() for name, values in columns.items()})


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part (language), order of the five filters and step, zeros included.

    ``kept`` documents remain after the step and ``removed`` ones go in it;
    ``redundant`` ones fail its filter but went earlier, ``unique_fails`` fail
    no other filter, ``good_lost`` and ``toxic_lost`` are labelled so and
    removed here, and ``shapley`` sums what the filter removes in all orders.
    Null texts count as empty and a null language as an empty name.  Repeated
    rows all count, and neither they nor rows without an id make one another
    fail as seen before.  An empty table gives no rows.
    """

    def audit(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((3, 32), np.int64)
        counts[:, cells["cell"]] = cells[["documents", "good", "toxic"]].to_numpy().T
        return interactions(counts).assign(part=key[0])[[field.split()[0] for field in AUDIT.split(", ")]]

    return failure_counts(docs, labels).groupBy("part").applyInPandas(audit, AUDIT)
