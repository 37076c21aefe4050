"""Named queries over the identity graph, the person graph and unified profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from adlens.operators import graph, profiles
from adlens.plans import tables
from adlens.plans.profiles import cached_areas


def identity_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links from each event's first identifier to all its identifiers."""
    return graph.identity_edges(tables.events(spark, base_dir))


def identity_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of the identity graph, labelled by their smallest identifier."""
    return graph.identity_components(tables.events(spark, base_dir))


def identity_hubs(spark: SparkSession, base_dir: str, limit: int = 4) -> DataFrame:
    """Placeholder identifiers, and the person behind every other identifier."""
    return graph.identity_hubs(tables.events(spark, base_dir), limit)


def component_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identifiers and events per identity component."""
    ev = tables.events(spark, base_dir)
    return graph.component_sizes(ev, graph.identity_components(ev))


def unified_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles merged across linked identifiers: tag weights per identity component."""
    ev = tables.events(spark, base_dir)
    return profiles.unified_profiles(ev, graph.identity_components(ev),
                                     tables.stop_words(spark, base_dir), cached_areas(spark, base_dir))


def unified_profiles_preview(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` unified profile rows in (component, tag) order."""
    order = [F.asc("component"), F.asc("tag")]
    top = unified_profiles(spark, base_dir).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("pos"),
                      "component", "tag", "weight")


def _person_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    nodes = tables.table(spark, base_dir, "person_nodes")
    links = tables.table(spark, base_dir, "person_links")
    return graph.connected_components(links.select("src", "dst"), nodes.select("id"))


def person_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of the person graph, labelled by their smallest id."""
    return _person_labels(spark, base_dir)


def person_component_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """The (id, name, age) of each component's member nodes, sorted by id."""
    nodes = tables.table(spark, base_dir, "person_nodes")
    return graph.component_members(nodes.select("id", "name", "age"),
                                   _person_labels(spark, base_dir))
