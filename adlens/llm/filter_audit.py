"""How document filters interact: what each one removes in every possible order.

Each document fails some of the filters. Counting documents by the set of
filters that they fail gives a game: a coalition of filters removes whatever
fails at least one of them. What a filter removes at a step is the difference
between two coalitions. Its share over all orders is its Shapley value, which
is the potential of the whole game less the potential of the game without that
filter (Hart and Mas-Colell, 1989); potentials build on those of smaller games.

Only counts per part and set of failed filters reach the audit, so its work
does not grow with the corpus. A null text counts as empty, and a null part is
called ``''``. Repeated rows count as often as they occur; rows with the same
``doc_id`` and text are not copies of an earlier document, and neither is a row
without ``doc_id``. Only ``doc_id``, ``text`` and the part's column are read.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.columns import count_of, let, words_of
from adlens.session import saved

MIN_WORDS = 100
MIN_DISTINCT = 80  # per cent of the words
MAX_CAPITALS = 10  # per cent of the characters
MARKS = "#$%&*|"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

FILTERS = "ABCDE"
AUDIT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> Column:
    """The filters that a text fails by itself, as bits: short, repetitive, shouting, marked up."""
    def judge(words: Column) -> Column:
        count = F.size(words).cast("long")
        checks = [count < MIN_WORDS,
                  100 * F.size(F.array_distinct(words)).cast("long") < MIN_DISTINCT * count,
                  100 * count_of(text, CAPITALS).cast("long") > MAX_CAPITALS * F.length(text).cast("long"),
                  count_of(text, MARKS) > 0]
        return sum((F.when(check, 1 << bit).otherwise(0) for bit, check in enumerate(checks)), F.lit(0))

    return let(words_of(text), judge)


def failures(docs: DataFrame, part: str) -> DataFrame:
    """``doc_id``, ``part`` and ``failed``, the bits of the filters that each document fails.

    The last filter rejects texts that a document with a smaller ``doc_id`` has
    as well. Only digests of texts are compared, and the key of that join holds
    the ``doc_id``, so a text with very many copies is no hot spot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    outlines = saved(docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                                 F.unhex(F.sha2(text, 256)).alias("digest"),
                                 text_failures(text).alias("failed")), "text-outlines")
    first = (outlines.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
             .where("doc_id is not null").withColumn("is_first", F.lit(True)))
    copied = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return (outlines.join(first, ["digest", "doc_id"], "left")
            .select("doc_id", "part", (F.col("failed") + F.when(copied, 16).otherwise(0)).alias("failed")))


def removed_by(counts: np.ndarray) -> np.ndarray:
    """How many documents each coalition removes, from counts by the set of failed filters."""
    sets = np.arange(len(counts))
    return ((sets[:, None] & sets) != 0) @ counts


def potentials(game: np.ndarray) -> list[int]:
    """The potential of each coalition's game, times the number of orders, which makes it whole."""
    filters = len(game).bit_length() - 1
    found = [0] * len(game)
    for coalition in range(1, len(game)):
        smaller = [found[coalition ^ 1 << i] for i in range(filters) if coalition >> i & 1]
        found[coalition] = (factorial(filters) * int(game[coalition]) + sum(smaller)) // len(smaller)
    return found


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """Every step of every order of the filters, for one part's counts by ``failed``."""
    table = np.zeros((3, 1 << len(FILTERS)), np.int64)
    table[:, counts.failed] = counts[["documents", "good", "toxic"]].to_numpy().T
    lost, good, toxic = map(removed_by, table)
    whole = len(lost) - 1
    potential = potentials(lost)
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed = lost[after] - lost[before]
            rows.append((counts.part.iloc[0], "".join(FILTERS[j] for j in order), step,
                         table[0].sum() - lost[after], removed, lost[1 << i] - removed,
                         lost[whole] - lost[whole ^ 1 << i], good[after] - good[before],
                         toxic[after] - toxic[before], potential[whole] - potential[whole ^ 1 << i]))
            before = after
    return pd.DataFrame(rows, columns=[field.split()[0] for field in AUDIT_SCHEMA.split(", ")])


def audit(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each filter removes at each step of each order, per value of the column ``part``.

    ``labels`` marks documents as good (``quality`` 1) and toxic (``toxic`` 1); of
    several labels for a document any will do. ``shapley`` is summed over all orders.
    """
    marks = (labels.where("doc_id is not null").groupBy("doc_id")
             .agg(*(F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(c) for c in ("quality", "toxic"))))
    counts = (failures(docs, part).join(marks, "doc_id", "left").groupBy("part", "failed")
              .agg(F.count("*").alias("documents"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good"),
                   F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    return counts.groupBy("part").applyInPandas(audit_part, AUDIT_SCHEMA)
