"""Connected components and the identity graph of device identifiers.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
written as DataFrame aggregations and joins. Plain label propagation needs
one round per hop of the longest path; star contraction needs a logarithmic
number of rounds. Each round is written as a table under the shared
checkpoint folder, which cuts the lineage and lets a lost executor's work be
recomputed from the last round only; the round also counts what was still
unfinished in its input, so convergence needs no separate pass.

Edges are kept oriented from the larger to the smaller endpoint. The graph is
finished when it is a forest of stars whose centres are their smallest
members: every node then points at its component label. A node shared by
very many others (a placeholder identifier, say) only ever appears as a join
key with one row on the other side. In a large graph that side is a written
table, so adaptive execution splits the join when it is skewed. Joins are
sort-merge joins: tables sent to every task would pass through the driver in
each round. No step collects a neighbourhood into one task.

In a large graph of texts, numbers stand for them in the rounds. They follow the
order of the texts, so the smallest number names the smallest text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adlens.functions.arrays import explode_rows
from adlens.operators.identity import with_all_ids
from adlens.session import saved, scratch_path

# From so many vertices on, a round writes the tables that it joins. Below that
# they are small, and writing them would take longer than computing them again.
WRITTEN_FROM = 2_000_000


class ComponentsDidNotConverge(RuntimeError):
    """Raised when the star contraction has not finished within the round limit."""


def _oriented(edges: DataFrame) -> DataFrame:
    return (edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
            .where(F.col("src") != F.col("dst"))
            .distinct())


def _small_star(e: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    # Each node u links itself and its smaller neighbours to the smallest of them.
    low = write(e.groupBy("src").agg(F.min("dst").alias("m")), "smallest")
    spokes = (e.join(low.hint("merge"), "src")
              .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
              .where(F.col("src") != F.col("dst")))
    return spokes.unionByName(low.select("src", F.col("m").alias("dst"))).distinct()


def _round(e: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """One large-star and small-star round, with a count of what was still unfinished.

    Large-star links every larger neighbour of a node to the smallest of the
    node and its neighbours. The same aggregation and join tell whether the
    input was already a forest of stars centred on their smallest members: no
    node may have two smaller neighbours, and no node that points at a
    smaller one may itself be pointed at. The output holds the new edges plus
    one marker row whose ``_pending`` counts those violations, so the check
    costs no shuffle of its own.

    ``write`` stores a table, or leaves it as it is in a small graph. The smallest neighbours are stored before they
    are joined: a join of two plain tables is split where a key is hot, a join
    with an aggregate on the same key is not.
    """
    low = write(e.groupBy("src").agg(F.min("dst").alias("m"), F.count(F.lit(1)).alias("n_out")), "low")
    joined = e.join(low.select(F.col("src").alias("dst"), "m").hint("merge"), "dst", "left")
    joined = write(joined.select("src", "dst", "m"), "large")
    large = joined.select("src", F.coalesce("m", "dst").alias("dst"))
    violations = (joined.where(F.col("m").isNotNull()).select(F.lit(1).alias("v"))
                  .unionByName(low.where(F.col("n_out") > 1).select(F.lit(1).alias("v"))))
    marker = violations.agg(F.count(F.lit(1)).alias("_pending")).select(
        F.lit(None).cast(e.schema["src"].dataType).alias("src"),
        F.lit(None).cast(e.schema["dst"].dataType).alias("dst"), "_pending")
    edges = _small_star(large, write).withColumn("_pending", F.lit(None).cast("bigint"))
    return edges.unionByName(marker)


def _numbered(links: DataFrame, numbers: DataFrame) -> DataFrame:
    """``links`` between different vertices, by the vertices' ``number`` instead of their ``id``."""
    for end in ("src", "dst"):
        known = numbers.select(F.col("id").alias(end), F.col("number").alias(f"{end}_number"))
        links = links.join(known.hint("merge"), end).drop(end)
    return links.select(F.col("src_number").alias("src"), F.col("dst_number").alias("dst"))


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         max_rounds: int = 60) -> DataFrame:
    """Label every vertex with the smallest vertex of its undirected component.

    ``edges`` has columns ``src`` and ``dst``; repeats and self-loops change
    nothing. ``vertices`` (column ``id``) adds isolated vertices. Returns
    ``(id, component)``. Raises :class:`ComponentsDidNotConverge` after
    ``max_rounds`` rounds.
    """
    spark = edges.sparkSession
    work = scratch_path(spark, "components")

    def materialize(df: DataFrame, name: str) -> DataFrame:
        # A written table cuts the lineage in one job; a lost executor then
        # costs at most the current round.
        path = f"{work}/{name}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    # The input is read once; vertices and round 0 both come from this copy.
    links = materialize(edges.select("src", "dst").distinct(), "edges")
    ids = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id")))
    if vertices is not None:
        ids = ids.unionByName(vertices.select("id"))
    every_id = materialize(ids.distinct(), "vertices")
    large = every_id.count() >= WRITTEN_FROM
    numbers = None
    if large and isinstance(every_id.schema["id"].dataType, StringType):
        numbers = materialize(every_id.orderBy("id").withColumn("number", F.monotonically_increasing_id()), "numbers")
        links = _numbered(links.where(F.col("src") != F.col("dst")), numbers)
    current = materialize(_oriented(links), "round-000")
    for step in range(1, max_rounds + 1):
        def write(df: DataFrame, name: str, step: int = step) -> DataFrame:
            return materialize(df, f"{name}-{step:03d}") if large else df

        out = materialize(_round(current, write), f"round-{step:03d}")
        pending = out.where(F.col("_pending").isNotNull()).select("_pending").first()[0]
        if pending == 0:
            # The input of this round was already finished.
            break
        current = out.where(F.col("_pending").isNull()).select("src", "dst")
    else:
        raise ComponentsDidNotConverge(
            f"connected components did not converge within {max_rounds} rounds")
    pointers = current.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    if numbers is not None:
        names = numbers.select(F.col("number").alias("component"), F.col("id").alias("name"))
        named = pointers.join(names.hint("merge"), "component").select(F.col("id").alias("number"), "name")
        return (numbers.join(named.hint("merge"), "number", "left")
                .select("id", F.coalesce("name", "id").alias("component")))
    return (every_id.join(pointers.hint("merge"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def component_members(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Attributes of each component's member nodes, sorted by id.

    Vertices seen only in edges are not members, but may give the component
    its label. Each output row holds a whole component.
    """
    attrs = [c for c in nodes.columns if c != "id"]
    return (nodes.join(labels.hint("merge"), "id")
            .groupBy("component")
            .agg(F.sort_array(F.collect_list(F.struct("id", *attrs))).alias("members")))


def identity_edges(df: DataFrame) -> DataFrame:
    """``(src, dst)``: each event's first identifier linked to all its identifiers."""
    ids = with_all_ids(df)
    firsts = ids.select(F.col("user_ids")[0].alias("src"), "user_ids")
    return explode_rows(firsts, ["src"], F.col("user_ids"), "dst").distinct()


def identity_components(df: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(id, component)`` over the identity graph of ``df``'s events."""
    return connected_components(identity_edges(df), max_rounds=max_rounds)


def component_sizes(df: DataFrame, components: DataFrame) -> DataFrame:
    """Vertices and events per identity component.

    Events are counted per first identifier before the join, so a giant
    component costs one row per identifier, not per event.
    """
    firsts = (with_all_ids(df).groupBy(F.col("user_ids")[0].alias("id"))
              .agg(F.count(F.lit(1)).alias("events")))
    per_vertex = components.join(firsts, "id", "left")
    return (per_vertex.groupBy("component")
            .agg(F.count(F.lit(1)).alias("ids"),
                 F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events")))


def identity_hubs(df: DataFrame, limit: int, hubs: DataFrame | None = None) -> DataFrame:
    """Placeholder identifiers and, without them, the person behind every other identifier.

    A real device has one or two identifiers of each kind. ``partners`` is the
    largest number of distinct identifiers of any one other kind that occur
    together with ``id``; with more than ``limit`` it is a hub. Hubs link nothing
    and have no ``person``. All others of an event belong to one person, who is
    named by the smallest identifier that chains of such events lead to. Identifiers
    in ``hubs`` (column ``id``) are hubs however few partners they have.
    """
    path = scratch_path(df.sparkSession, "identifier-lists")
    # Each distinct list counts once, however many events carry it.
    (with_all_ids(df).select(F.array_distinct("user_ids").alias("ids")).distinct()
     .withColumn("list", F.monotonically_increasing_id()).write.parquet(path))
    lists = df.sparkSession.read.parquet(path)

    def kind(name: str) -> Column:
        return F.substring_index(name, ":", 1)

    together = (lists.select(F.explode("ids").alias("id"), "ids").select("id", F.explode("ids").alias("other"))
                .where(kind("id") != kind("other")).distinct())
    partners = (together.groupBy("id", kind("other").alias("kind")).agg(F.count("*").alias("partners"))
                .groupBy("id").agg(F.max("partners").alias("partners")))
    members = lists.select("list", F.explode("ids").alias("id"))
    path = scratch_path(df.sparkSession, "identifier-partners")
    counted = (members.select("id").distinct().join(partners, "id", "left")
               .select("id", F.coalesce("partners", F.lit(0)).cast("bigint").alias("partners"))
               .withColumn("hub", F.col("partners") > limit))
    if hubs is not None:
        counted = (counted.join(hubs.select("id", F.lit(True).alias("given")).distinct(), "id", "left")
                   .select("id", "partners", (F.col("hub") | F.col("given").isNotNull()).alias("hub")))
    counted.write.parquet(path)
    known = df.sparkSession.read.parquet(path)

    # Placeholders are few: stored apart, they can go to every task, and lists without one stay in place.
    placeholders = saved(known.where("hub").select("id"), "placeholders")
    shared = members.join(placeholders, "id", "left_semi").groupBy("list").agg(F.collect_list("id").alias("shared"))
    left = (lists.join(shared, "list", "left")
            .select(F.when(F.col("shared").isNull(), F.col("ids"))
                    .otherwise(F.array_except("ids", "shared")).alias("left")).where(F.size("left") > 0))
    people = connected_components(left.select(F.col("left")[0].alias("src"), F.explode("left").alias("dst")))
    return (known.join(people.withColumnRenamed("component", "person"), "id", "left")
            .select("id", "partners", "hub", "person"))
