"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its text to its share of
the mix.  A document is repeated as often as a Poisson distribution with that
mean gives for a number hashed from the document, so rates between whole
numbers hold on average, every copy count can be reproduced, and no source
has to be counted out row by row.  The copies are then shuffled globally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockbook.llm.frames import free_name
from stockbook.plans.workspace import stored

# Without given weights, a source weighs its characters to this power: small sources are seen more often.
SMOOTHING = 0.7


def poisson_steps(mean: float) -> tuple[int, np.ndarray]:
    """The least number of copies that a mean makes likely at all, and P(X <= k) from there on."""
    if mean <= 0:
        return 0, np.ones(1)
    spread = 12 * math.sqrt(mean) + 20
    first = max(0, math.floor(mean - spread))
    later = np.arange(first + 1, math.ceil(mean + spread) + 1)
    log_p = first * math.log(mean) - mean - math.lgamma(first + 1) + np.concatenate([[0], np.cumsum(math.log(mean) - np.log(later))])
    total = np.cumsum(np.exp(log_p))
    return first, total / total[-1]


def poisson_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(source, first, steps) for each source's rate; a source without text keeps its documents single."""
    for batch in batches:
        source, characters, rates = (column.to_pylist() for column in batch.columns)
        found = [poisson_steps(rate) if n else (1, np.ones(1)) for n, rate in zip(characters, rates)]
        steps = pa.array([s for _, s in found], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(source, pa.string()), pa.array([f for f, _ in found], pa.int64()), steps], names=["source", "first", "steps"])


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, volume: float = 1.0) -> DataFrame:
    """Mean number of copies of a document, by source: (source, characters, rate).

    The mix is to hold ``volume`` times the corpus's characters, shared out by
    ``weights``; sources missing there weigh nothing, so nothing is left if
    no source has a weight.  Documents without a source are a source of their
    own (None in ``weights``).  A source that holds no text can't reach any
    share; its documents stay single.
    """
    sizes = docs.groupBy("source").agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("characters"))
    if weights is None:
        weight = F.pow(F.col("characters").cast("double"), F.lit(SMOOTHING))
    else:
        weight = F.lit(float(weights.get(None, 0)))
        for name, value in weights.items():
            if name is not None:
                weight = F.when(F.col("source") == name, float(value)).otherwise(weight)
    every = Window.partitionBy()
    share = F.col("weight") / F.nullif(F.sum("weight").over(every), F.lit(0.0))
    rate = share * volume * F.sum("characters").over(every) / F.col("characters")
    return sizes.withColumn("weight", weight).select(
        "source", "characters", F.when(F.col("characters") > 0, F.coalesce(rate, F.lit(0.0))).otherwise(1.0).alias("rate")
    )


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, volume: float = 1.0, seed: int = 0, copy: str | None = None
) -> DataFrame:
    """``docs`` repeated to the target weights, in random order, with the same columns.

    ``copy`` names a further column that numbers a document's copies from 1.
    Rows equal in id and text are repeated equally often.  Null texts count
    as empty, and an empty table stays empty.
    """
    names = {k: free_name(docs, k) for k in ("mix_source", "mix_first", "mix_steps", "mix_copy")}
    rates = repetition_rates(docs, weights, volume)
    # Stored, so that the planner knows their size before it decides to shuffle the texts.
    tables = rates.select(F.col("source").cast("string"), "characters", "rate").mapInArrow(poisson_tables, "source string, first long, steps array<double>")
    steps = stored(tables.toDF(names["mix_source"], names["mix_first"], names["mix_steps"]), "mix_rates")
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    copies = F.col(names["mix_first"]) + F.size(F.filter(names["mix_steps"], lambda p: p <= drawn))
    repeated = (
        docs.join(steps, F.col("source").eqNullSafe(F.col(names["mix_source"])))
        .withColumn(names["mix_copy"], copies)
        .filter(F.col(names["mix_copy"]) > 0)
        .withColumn(names["mix_copy"], F.explode(F.sequence(F.lit(1), F.col(names["mix_copy"]).cast("int"))))
    )
    place = F.xxhash64(F.lit(seed + 1), "doc_id", names["mix_copy"], F.crc32("text"))
    shuffled = repeated.repartition(place).sortWithinPartitions(F.xxhash64(place))
    kept = [F.col(f"`{c}`") for c in docs.columns]
    return shuffled.select(*kept, *([F.col(names["mix_copy"]).alias(copy)] if copy else []))
