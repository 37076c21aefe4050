"""Near-duplicate texts: the exact join on the Jaccard similarity of word shingles.

Two texts link when their shingle sets have a similarity of at least
``SIMILAR``. The join works in the metric space of Jaccard distances:

1. Texts with equal sets form a class, and only classes go on.
2. A class that shares too few shingles with any other lies beyond the distance
   limit of all of them. A fixed part of the shingle space is enough to prove
   that for most classes, which drop out.
3. The first pivots are single shingles, rare ones before common ones. A text
   belongs to the region of its first shingle in that order, and the distance
   limit sets how far up the order its partners' first shared shingle can lie and
   how much their sizes can differ; the text is copied to those regions as well,
   so that linked texts always meet. Regions with the same smallest text are one.
4. In each region the part of the shingle space from step 2 is compared, which
   rules out most links there. Texts that may still link, directly or through
   others, form a smaller region, and only those get their full sets, each once.
5. Inside such a region texts become pivots in turn. The triangle inequality on the
   distances to earlier pivots rules most other texts out, and so does being
   connected already. Large regions are compared in blocks. Each text found is
   reported with one link.
6. Links and classes are closed into components.

Shingles and sets are compared by hashes. A text without words, or a null text,
links with nothing. Rows that share a ``doc_id`` are texts of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.shingles import mix, shingle_sets
from adlens.llm.texts import map_texts, slices, split_words
from adlens.operators.graph import connected_components
from adlens.session import saved

SHINGLE_WORDS = 5
SIMILAR = 80  # per cent
# The part of all shingles that is searched for shared ones. It must exceed the
# part by which linked texts may differ; more lets fewer texts through.
SEARCHED = 0.28
# Regions with more texts than this are compared block by block.
BLOCK = 4096
PIVOTS_KEPT = 8
# A text is first held against so many texts next to it in size.
NEXT = 16
# A shingle in this many texts makes a bad pivot. At most so many of them are told to every task.
COMMON_TEXTS = 1000
COMMON_KEPT = 1 << 16
# Bits of the filter that goes to every task (2 MB).
FILTER_BITS = 1 << 24
# Tables of ids up to this many rows (some 30 MB) go to every task, so that texts and sets stay in place.
SENT_ROWS = 1_000_000


def _sets(texts: pa.Array) -> list[np.ndarray]:
    return shingle_sets(split_words(texts, lower=True), SHINGLE_WORDS)


def _outlines(texts: pa.Array) -> list[pa.Array]:
    """The size of each set and two sums that together tell sets apart."""
    sets = _sets(texts)
    return [pa.array(map(len, sets), pa.int64()),
            *(pa.array([set_sum(s, salt) if len(s) else None for s in sets], pa.int64()) for salt in (1, 2))]


def set_sum(shingles: np.ndarray, salt: int = 1) -> int:
    """A hash of a set. The first one names the class of all texts with that set."""
    return int(mix(shingles + np.uint64(salt)).sum(dtype=np.uint64).view(np.int64))


def searched(shingles: np.ndarray) -> np.ndarray:
    """The part of a sorted set that is searched for shared shingles."""
    return shingles[:np.searchsorted(shingles, np.uint64(SEARCHED * 2 ** 64))]


def short(shingles: np.ndarray) -> np.ndarray:
    """Half a hash of each shingle: a chance match only keeps a text in the race."""
    return mix(shingles).astype(np.uint32)


def _sent(ids: DataFrame) -> DataFrame:
    """A written table of ids for a join: sent to every task if it is small, else left to Spark."""
    return F.broadcast(ids) if ids.count() <= SENT_ROWS else ids


def _spread(groups: DataFrame) -> DataFrame:
    """Deal groups to all tasks: they take long for their bytes, so partitions must not be merged by size."""
    tasks = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return groups.repartition(tasks, "region", "a", "b")


def _pack(arrays: list[np.ndarray]) -> list[bytes]:
    return [a.tobytes() for a in arrays]


def pack_set(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each shingle, which tell the shingles of two texts apart just as well."""
    return np.ascontiguousarray(shingles.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpack_set(packed: bytes) -> np.ndarray:
    shingles = np.zeros((len(packed) // 6, 8), np.uint8)
    shingles[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return shingles.view("<u8").ravel()


def _deal_shingles(docs: DataFrame, buckets: int) -> DataFrame:
    """Deal the searched shingles of all texts to buckets, packed into one row per task and bucket."""
    flush_at = 4_000_000

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def dealt() -> pa.RecordBatch:
            shingles = np.concatenate([h for h, _ in held] or [np.zeros(0, np.uint64)])
            owners = np.concatenate([o for _, o in held] or [np.zeros(0, np.int64)])
            held.clear()
            place = (shingles >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(place, kind="stable")
            bounds = np.searchsorted(place[order], np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(bounds))
            shingles, owners = shingles[order].astype(np.uint32), owners[order]  # see short()
            return pa.RecordBatch.from_arrays([
                pa.array(full.astype(np.int32)),
                pa.array(_pack([shingles[bounds[b]:bounds[b + 1]] for b in full]), pa.binary()),
                pa.array(_pack([owners[bounds[b]:bounds[b + 1]] for b in full]), pa.binary()),
            ], names=["bucket", "shingles", "owners"])

        waiting = 0
        for batch in batches:
            for part in slices(batch, "text"):
                for shingles in _sets(part.column("text")):
                    chosen = searched(shingles)
                    held.append((mix(chosen), np.full(len(chosen), set_sum(shingles))))
                    waiting += len(chosen)
                if waiting > flush_at:
                    yield dealt()
                    waiting = 0
        yield dealt()

    return docs.select("text").mapInArrow(run, "bucket int, shingles binary, owners binary")


def _counted(dealt: DataFrame, buckets: int) -> tuple[DataFrame, np.ndarray]:
    """Per class, how many of its searched shingles no other class has; and the common shingles."""
    def count(table: pa.Table) -> pa.Table:
        shingles = np.frombuffer(b"".join(table.column("shingles").to_pylist()), np.uint32)
        owners = np.frombuffer(b"".join(table.column("owners").to_pylist()), np.int64)
        order = np.lexsort((owners, shingles))
        shingles, owners = shingles[order], owners[order]
        fresh = np.append(True, (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1]))[:len(shingles)]
        shingles, owners = shingles[fresh], owners[fresh]  # the copies of a class count as one
        same = shingles[1:] == shingles[:-1]
        single = (np.append(True, ~same) & np.append(~same, True))[:len(shingles)]
        keys, counts = np.unique(owners[single], return_counts=True)
        place = mix(keys.astype(np.uint64)) % np.uint64(buckets)
        order = np.argsort(place, kind="stable")
        bounds = np.searchsorted(place[order], np.arange(buckets + 1))
        full = np.flatnonzero(np.diff(bounds))
        keys, counts = keys[order], counts[order]
        common, texts = np.unique(shingles, return_counts=True)
        common, texts = common[texts >= COMMON_TEXTS], texts[texts >= COMMON_TEXTS]
        return pa.table([  # the last row, without a place, lists the common shingles
            pa.array([*full.tolist(), None], pa.int32()),
            pa.array([*_pack([keys[bounds[b]:bounds[b + 1]] for b in full]), common.tobytes()], pa.binary()),
            pa.array([*_pack([counts[bounds[b]:bounds[b + 1]].astype(np.int32) for b in full]),
                      texts.astype(np.int32).tobytes()], pa.binary()),
        ], names=["place", "keys", "counts"])

    def total(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.int64)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int32)
        found, of = np.unique(keys, return_inverse=True)
        return pa.table([pa.array(found), pa.array(np.bincount(of, counts, len(found)).astype(np.int64))],
                        names=["key", "alone"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(keys, np.uint32).astype(np.int64)), pa.array(np.frombuffer(counts, np.int32))],
                    names=["shingle", "texts"])

    counted = saved(dealt.groupBy("bucket").applyInArrow(count, "place int, keys binary, counts binary"), "shingle-counts")
    most = (counted.where("place is null").mapInArrow(unpack, "shingle long, texts int")
            .orderBy(F.desc("texts"), "shingle").limit(COMMON_KEPT).toArrow().column("shingle").to_numpy())
    return (counted.where("place is not null").groupBy("place").applyInArrow(total, "key long, alone long"),
            np.sort(most.astype(np.uint32)))


def pivots_of(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The regions of a text: the first of its shingles, rare ones before common ones, by size class.

    Linked texts share so many shingles that they share one of the first of the
    others, whatever the order. Size classes double; a text whose partners can
    reach the next one is in both.
    """
    size = len(shingles)
    shared = -(-SIMILAR * size // 100)
    rare = ~np.isin(short(shingles), common)
    first = np.concatenate([shingles[rare], shingles[~rare]])[:size - shared + 1]
    classes = {size.bit_length(), (100 * size // SIMILAR).bit_length()}
    return np.concatenate([mix(first + np.uint64(c)) for c in sorted(classes)]).view(np.int64)


def _regions(sets: DataFrame, common: np.ndarray) -> DataFrame:
    """Copy texts to the regions of the single shingles where linked texts can meet."""
    def pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [pivots_of(unpack_set(packed), common) for packed in batch.column("shingles").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("key").to_numpy(), list(map(len, near)))),
                 pa.array(np.concatenate([*near, np.zeros(0, np.int64)]))], names=["key", "pivot"])

    near = saved(sets.select("key", "shingles").mapInArrow(pivots, "key long, pivot long"), "shingle-pivots")
    # Regions with the same smallest text overlap so much that they count as one.
    first = saved(near.groupBy("pivot").agg(F.min("key").alias("region"), F.max("key").alias("last"))
                  .where("region < last").select("pivot", "region"), "shingle-regions")
    return saved(near.join(first, "pivot").select("region", "key").distinct(), "regions")


def _groups(codes: np.ndarray, held: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Number the sets so that those that may be linked share a number, by one quick look at all.

    Sets that lack few of each other's shingles share one of their rarest. Sets
    with so few searched shingles that they need not share any count as one.
    """
    of = np.repeat(np.arange(len(held)), held)
    counts = np.bincount(codes, minlength=1)
    order = np.lexsort((codes, counts[codes], of))
    place = np.arange(len(codes)) - np.repeat(np.cumsum(held) - held, held)
    lacking = (100 - SIMILAR) * sizes // 100
    first = place <= lacking[of]
    few = np.flatnonzero(held <= lacking)
    of, codes = np.append(of[first], few), np.append(codes[order][first], np.full(len(few), len(counts)))
    group = np.arange(len(held))
    while True:
        smallest = np.full(len(counts) + 1, len(held))
        np.minimum.at(smallest, codes, group[of])
        joined = group.copy()
        np.minimum.at(joined, of, smallest[codes])
        joined = joined[joined]
        if np.array_equal(joined, group):
            return group
        group = joined


def possibly_linked(parts: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Number the sets so that those that may be connected by links share a number.

    Only the searched part of each set is known. Linked sets differ in few
    shingles, and so do their searched parts.
    """
    held = np.array([len(p) for p in parts])
    _, codes = np.unique(np.concatenate(parts), return_inverse=True)
    group = _groups(codes, held, sizes)
    order = np.lexsort((sizes, group))
    starts = np.append(0, np.cumsum(held))
    codes = np.concatenate([codes[starts[i]:starts[i + 1]] for i in order])
    sizes, held, group = sizes[order], held[order], group[order]
    starts = np.append(0, np.cumsum(held))
    marked = np.zeros(len(codes) + 1, bool)
    component = np.arange(len(sizes))

    def near(i: int, low: int) -> np.ndarray:
        """The components of the sets from ``low`` to ``i`` that may be linked with set ``i``."""
        others = low + np.flatnonzero(component[low:i] != component[i])
        if 4 * len(others) > i - low:
            others = np.arange(low, i)
            inside = codes[starts[low]:starts[i]]
        else:
            inside = codes[np.repeat(starts[others] - np.cumsum(held[others]) + held[others], held[others])
                           + np.arange(held[others].sum())]
        so_far = np.append(0, np.cumsum(marked[inside]))
        shared = np.diff(so_far[np.append(0, np.cumsum(held[others]))])
        needed = -(-SIMILAR * (sizes[others] + sizes[i]) // (100 + SIMILAR))
        return component[others[(held[i] - shared <= sizes[i] - needed) & (held[others] - shared <= sizes[others] - needed)]]

    # Linked sets have similar sizes.
    begins = np.searchsorted(group, group)
    for begin in np.unique(begins).tolist():
        end = begin + np.count_nonzero(begins == begin)
        lowest = begin + np.searchsorted(100 * sizes[begin:end], SIMILAR * sizes[begin:end])
        for i, low in zip(range(begin, end), lowest.tolist(), strict=True):
            own = codes[starts[i]:starts[i + 1]]
            marked[own] = True
            # Among near copies the next ones in size connect a set, which leaves few others to look at.
            for first in sorted({low, max(low, i - NEXT)}, reverse=True):
                if (component[first:i] != component[i]).any():
                    found = np.unique(near(i, first))
                    if (found != component[i]).any():
                        component[np.isin(component, np.append(found, component[i]))] = found[0]
            marked[own] = False
    result = np.empty_like(component)
    result[order] = component
    return result


def _screened(regions: DataFrame, sets: DataFrame) -> DataFrame:
    """Smaller regions of the texts that may link, each text in one of them.

    Of a large region, each pair of blocks is looked at by itself.
    """
    def screen(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(p, np.uint32) for p in table.column("part").to_pylist()]
        keys = table.column("key").to_numpy()
        _, first, of = np.unique(possibly_linked(parts, table.column("size").to_numpy()),
                                 return_index=True, return_inverse=True)
        other = keys[first][of]
        return pa.table([pa.array(keys[keys != other]), pa.array(other[keys != other])], names=["src", "dst"])

    blocks = saved(regions.groupBy("region").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "screened-blocks")
    pairs = (regions.join(blocks, "region").withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
             .select("region", "key", "blocks", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .where("blocks = 1 or own <> other")
             .select("region", "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")))
    links = (_spread(pairs.join(sets.select("key", "size", "part"), "key")).groupBy("region", "a", "b")
             .applyInArrow(screen, "src long, dst long"))
    return saved(connected_components(links).select(F.col("component").alias("region"), F.col("id").alias("key")),
                 "screened-regions")


def linked(sets: list[np.ndarray], known: np.ndarray) -> np.ndarray:
    """Number the sets so that those connected by links between them share a number.

    Sets that share a number in ``known`` are connected already.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.append(0, np.cumsum(sizes))
    component = np.unique(known, return_inverse=True)[1]
    distances: list[np.ndarray] = []
    limit = 1 - SIMILAR / 100
    marked = np.zeros(codes.max() + 1, bool)
    for i in range(len(sets)):
        window = component != component[i]
        window &= 100 * np.minimum(sizes, sizes[i]) >= SIMILAR * np.maximum(sizes, sizes[i])
        for known in distances:  # |d(i, pivot) - d(j, pivot)| <= d(i, j)
            window &= np.abs(known - known[i]) <= limit + 1e-9
        if not window.any():
            continue
        own = codes[starts[i]:starts[i + 1]]
        marked[own] = True
        if len(distances) < PIVOTS_KEPT or 4 * np.count_nonzero(window) > len(sets):
            others = np.arange(len(sets))
            shared = np.add.reduceat(marked[codes], starts[:-1], dtype=np.int64)
            if len(distances) < PIVOTS_KEPT:
                distances.append(1 - shared / (sizes + sizes[i] - shared))
        else:
            others = np.flatnonzero(window)
            shared = np.array([np.count_nonzero(marked[codes[starts[j]:starts[j + 1]]]) for j in others])
        marked[own] = False
        near = others[100 * shared >= SIMILAR * (sizes[others] + sizes[i] - shared)]
        joined = np.unique(np.append(component[near], component[i]))
        component[np.isin(component, joined)] = joined[0]
    return component


def _compare(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare the texts of each (``region``, ``a``, ``b``) and link each to the smallest it connects with."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        docs = table.column("key").to_numpy()
        found = linked([unpack_set(s) for s in table.column("shingles").to_pylist()],
                       table.column("known").to_numpy())
        _, first, of = np.unique(found, return_index=True, return_inverse=True)
        other = docs[first][of]
        return pa.table([pa.array(docs[docs != other]), pa.array(other[docs != other])], names=["src", "dst"])

    groups = _sent(saved(groups, "compared-texts"))
    return saved(_spread(sets.select("key", "shingles").join(groups, "key")).groupBy("region", "a", "b")
                 .applyInArrow(compare, "src long, dst long").distinct(), "text-links")


def _components(regions: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare the texts of each region and close the links into components.

    A large region is first compared block by block, each together with the
    region's smallest text. Usually that connects it; pairs of blocks are only
    compared where a region is still in several parts.
    """
    sizes = regions.groupBy("region").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = saved(regions.join(saved(sizes, "region-sizes"), "region")
                  .withColumn("a", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")), "blocks")
    everywhere = F.when(F.col("key") == F.col("region"), F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = dealt.select("region", "key", F.col("key").alias("known"),
                          F.explode(F.coalesce(everywhere, F.array("a"))).alias("a"))
    links = _compare(blocks.withColumn("b", F.col("a")), sets)
    labels = connected_components(links)
    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return labels
    parts = saved(large.join(labels, large["key"] == labels["id"], "left")
                  .withColumn("known", F.coalesce("component", "key")).drop("id", "component"), "region-parts")
    open_regions = saved(parts.groupBy("region").agg(F.min("known").alias("low"), F.max("known").alias("high"))
                         .where("low < high").select("region"), "open-regions")
    if open_regions.isEmpty():
        return labels
    pairs = (parts.join(open_regions, "region")
             .select("region", "key", "known", "a", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("region", "key", "known", F.least("a", "other").alias("a"), F.greatest("a", "other").alias("b"))
             .where("a < b"))
    return connected_components(links.unionByName(_compare(pairs, sets)))


def _sets_of(docs: DataFrame, near: DataFrame) -> DataFrame:
    """``key``, ``size``, the full set and its searched part for the classes in ``near`` (``key``, ``first``).

    A bitmap of hashed ids, whose size is fixed, goes to every task and sorts
    out most other texts where they lie. The join afterwards sorts out the rest.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)  # Spark's bitmap functions number places from 1
    for row in (near.withColumnRenamed("first", "doc_id").select((place + 1).alias("at"))
                .groupBy(F.bitmap_bucket_number("at").alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect()):
        part = np.frombuffer(row.bits, np.uint8)
        start = (row.bucket - 1) * len(part)
        bitmap[start:start + len(part)] = part[:len(bitmap) - start]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("at").to_numpy()
            batch = batch.filter(pa.array((bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))
            for part in slices(batch, "text"):
                sets = [s for s in _sets(part.column("text")) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(set_sum, sets), pa.int64()), pa.array(map(len, sets), pa.int64()),
                     pa.array(map(pack_set, sets), pa.binary()),
                     pa.array([short(searched(s)).tobytes() for s in sets], pa.binary())],
                    names=["key", "size", "shingles", "part"])

    return (docs.select("text", place.alias("at"))
            .mapInArrow(run, "key long, size long, shingles binary, part binary").join(_sent(near.select("key")), "key", "left_semi"))


def _labelled(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id`` and ``content`` (a hash of its text) with ``n_shingles``, ``label`` and ``component_id``.

    ``label`` names the component of linked texts; it is null for a text without words.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    same_set = ["n_shingles", "sum1", "sum2"]
    outlines = saved(map_texts(docs, "n_shingles long, sum1 long, sum2 long", _outlines, ["doc_id", "content"]),
                     "outlines")
    classes = saved(outlines.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first")), "classes")

    alone, common = _counted(_deal_shingles(docs, buckets), buckets)
    near = saved(classes.withColumnRenamed("sum1", "key").join(saved(alone, "lonely-counts"), "key", "left")
                 .where(100 * F.coalesce("alone", F.lit(0)) <= (100 - SIMILAR) * F.col("n_shingles"))
                 .select("key", "first"), "near-texts")
    sets = saved(_sets_of(docs, near), "shingle-sets")

    labels = saved(_components(_screened(_regions(sets, common), sets), sets), "text-components")
    named = saved(classes.join(labels, classes["sum1"] == labels["id"], "left")
                  .select(*same_set, "first", F.coalesce("component", "sum1").alias("label")), "named-classes")
    smallest = saved(named.groupBy("label").agg(F.min("first").alias("component_id")), "component-ids")
    return (outlines.join(named.join(smallest, "label").drop("first"), same_set, "left")
            .select("doc_id", "content", "n_shingles", "label",
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to.
    """
    return _labelled(docs).select("doc_id", "n_shingles", "component_id")


def keep_one(docs: DataFrame) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest ``doc_id``.

    Rows are told apart by ``doc_id`` and text, and of equal ones one stays. Rows
    without words or without a ``doc_id`` all stay.
    """
    found = saved(_labelled(docs).where("label is not null and doc_id is not null")
                  .select("label", F.struct("doc_id", "content").alias("row")), "near-duplicates")
    groups = saved(found.groupBy("label").agg(F.min("row").alias("kept"), F.count("*").alias("rows"))
                   .where("rows > 1").select("label", "kept"), "groups")
    grouped = saved(found.join(groups, "label").groupBy("row").agg(F.count("*").alias("rows"), F.min("kept").alias("kept")),
                    "grouped-rows")
    content = F.xxhash64("text")

    def among(rows: DataFrame):
        return (docs["doc_id"] == rows["row.doc_id"]) & (content == rows["row.content"])

    lost = _sent(saved(grouped.where("row <> kept").select("row"), "lost-rows"))
    left = docs.join(lost, among(lost), "left_anti")
    again = saved(grouped.where("row = kept and rows > 1").select("row"), "repeated-rows")
    if not again.isEmpty():
        copies = left.join(again, among(again), "left_semi")
        left = left.join(again, among(again), "left_anti").unionByName(
            copies.withColumn("_content", content).dropDuplicates(["doc_id", "_content"]).select(*docs.columns))
    return left
