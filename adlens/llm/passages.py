"""Removal of passages that an earlier document has word for word.

A passage is a window of ``WINDOW`` words. Of each set of equal windows, those
in the document with the smallest ``doc_id`` stay; the words under all others
are removed. Windows are judged on the input, not on what is left.

1. The lowest hash of the word groups in a window is its anchor. Equal windows
   have equal anchors, so windows whose anchor one document alone has are done.
2. Neighbouring windows with one anchor form a piece. Equal pieces count once,
   with the smallest document that has them.
3. Pieces are dealt to shards by anchor. Each shard indexes its pieces in a
   compressed full-text index and matches them backwards against it, which
   reports the runs of ``WINDOW`` or more words that a smaller document has.
4. Anchors of very many documents are not left to one shard: their windows
   become pieces of their own, which counting equal pieces settles.

Words are compared by hashes. A null text has no words. Rows without a
``doc_id`` keep their words and remove none. Rows that share a ``doc_id`` are
one document. Results keep one row for each row of the input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.fm_index import FMIndex
from adlens.llm.shingles import mix, word_hashes
from adlens.llm.texts import slices, split_words
from adlens.session import saved

WINDOW = 50
GROUP = 8
# Windows in a piece at most, and pieces in a shard on average.
PIECE_WINDOWS = 64
SHARD_PIECES = 8000
# Anchors that more documents have are settled window by window.
COMMON = 5000


def _join_runs(hashes: np.ndarray, size: int, to: int) -> np.ndarray:
    """Hashes of runs of ``to`` words from those of ``size``, by joining overlapping pairs."""
    while size < to:
        step = min(size, to - size)
        hashes = mix(hashes[:-step] * np.uint64(3) + hashes[step:]) if len(hashes) > step else hashes[:0]
        size += step
    return hashes


class Windows:
    """All windows of some texts, in order.

    ``text`` and ``start`` tell where each begins, ``anchor`` is the least of
    the hashes of its word groups and ``whole`` the hash of all its words.
    """

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        self.hashes = word_hashes(words)
        self.starts = words.starts
        groups = _join_runs(self.hashes, 1, GROUP)
        wholes = _join_runs(groups, GROUP, WINDOW)
        least, size, count = groups, 1, WINDOW - GROUP + 1
        while size < count and len(least):
            step = min(size, count - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        text = np.repeat(np.arange(len(texts)), np.diff(words.starts))[:len(wholes)]
        inside = np.flatnonzero(np.arange(len(wholes)) + WINDOW <= words.starts[text + 1])
        self.text, self.at = text[inside], inside
        self.start = inside - words.starts[self.text]
        self.anchor, self.whole = least[inside].view(np.int64), wholes[inside]


def _shared_anchors(docs: DataFrame) -> DataFrame:
    """Per row, the anchors that other documents have too, and which of them very many have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                windows = Windows(part.column("text"))
                order = np.lexsort((windows.anchor, windows.text))
                text, anchor = windows.text[order], windows.anchor[order]
                new = np.append(True, (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1]))[:len(text)]
                of = pa.array(text[new])
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").take(of), part.column("doc_id").take(of), pa.array(anchor[new])],
                    names=["row", "doc_id", "anchor"])

    seen = saved(docs.where("doc_id is not null").mapInArrow(run, "row long, doc_id long, anchor long"), "anchors")
    shared = saved(seen.groupBy("anchor")
                   .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("texts"))
                   .where("first < last").select("anchor", (F.col("texts") > COMMON).alias("common")), "shared-anchors")
    return (seen.join(shared, "anchor").groupBy("row")
            .agg(F.collect_set("anchor").alias("shared"),
                 F.collect_set(F.when(F.col("common"), F.col("anchor"))).alias("common")))


def _pieces(suspects: DataFrame, with_words: bool) -> DataFrame:
    """The pieces of each text around shared anchors, with their words or with their places."""
    def anchors_in(part: pa.RecordBatch, column: str) -> np.ndarray:
        return np.unique(part.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                windows = Windows(part.column("text"))
                text, anchor = windows.text, windows.anchor
                single = np.isin(anchor, anchors_in(part, "common"))
                # A piece ends where the text or the anchor changes, or when it is long enough.
                new = np.append(True, (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1]))[:len(text)]
                begins = np.flatnonzero(new)
                within = np.arange(len(text)) - np.repeat(begins, np.diff(np.append(begins, len(text))))
                begins = np.flatnonzero(within % np.where(single, 1, PIECE_WINDOWS) == 0)
                ends = np.append(begins[1:], len(text))
                chosen = np.isin(anchor[begins], anchors_in(part, "shared"))
                begins, last = begins[chosen], ends[chosen] - 1
                size = last - begins + WINDOW
                # Three windows reach over every word of the longest piece.
                middle = np.minimum(begins + WINDOW, last)
                digest = mix(mix(mix(windows.whole[begins] + size.astype(np.uint64)) + windows.whole[middle])
                             + windows.whole[last])
                of = pa.array(text[begins])
                columns = {"row": part.column("row").take(of), "doc_id": part.column("doc_id").take(of),
                           "anchor": pa.array(anchor[begins]), "digest": pa.array(digest.view(np.int64)),
                           "start": pa.array(windows.start[begins]), "size": pa.array(size)}
                if with_words:
                    short = windows.hashes.astype(np.uint32)
                    columns["words"] = pa.array(
                        [None if alone else short[at:at + n].tobytes() for alone, at, n in zip(
                            single[begins].tolist(), windows.at[begins].tolist(), size.tolist(), strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([columns[c] for c in names], names=names)

    schema = ("doc_id long, anchor long, digest long, words binary" if with_words
              else "row long, doc_id long, anchor long, digest long, start long, size long")
    names = [field.split()[0] for field in schema.split(", ")]
    return suspects.select("row", "doc_id", "text", "shared", "common").mapInArrow(run, schema)


def _match(table: pa.Table) -> pa.Table:
    """Which words of each piece lie in a window that a smaller document has."""
    texts = [np.frombuffer(words, np.uint32) for words in table.column("words").to_pylist()]
    owners = table.column("first").to_numpy()
    index = FMIndex(texts, owners)
    covered = index.covered(owners, WINDOW)
    masks = [covered[end - len(text):end] for text, end in zip(texts, index.ends.tolist(), strict=True)]
    return pa.table([table.column("anchor"), table.column("digest"),
                     pa.array([np.packbits(m).tobytes() if m.any() else None for m in masks], pa.binary())],
                    names=["anchor", "digest", "covered"])


def _keep_words(texts: pa.Array, found: list[list[dict] | None]) -> Iterator[tuple[int, int, str]]:
    words = split_words(texts)
    values = words.values.to_numpy(zero_copy_only=False)
    for start, end, pieces in zip(words.starts[:-1].tolist(), words.starts[1:].tolist(), found, strict=True):
        removed = np.zeros(end - start, bool)
        for piece in pieces or []:
            at = slice(piece["start"], piece["start"] + piece["size"])
            removed[at] |= True if piece["covered"] is None else np.unpackbits(
                np.frombuffer(piece["covered"], np.uint8), count=piece["size"]).astype(bool)
        yield end - start, int(removed.sum()), " ".join(values[words.codes[start:end][~removed]])


def _rewrite(docs: DataFrame, digest: bool) -> DataFrame:
    """Replace ``text`` and the ``removals`` in it by counts and by the words kept, or their digest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = list(_keep_words(part.column("text"), part.column("removals").to_pylist()))
                texts = [hashlib.sha256(t.encode()).hexdigest() if digest else t for *_, t in rows]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)),
                     pa.array(texts, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return docs.select("doc_id", "text", "removals").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept string")


def remove_repeats(docs: DataFrame, digest: bool = False) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.

    With ``digest``, ``kept`` is the SHA-256 of that text instead.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    with_shared = docs.join(saved(_shared_anchors(docs), "anchors-by-text"), "row", "left")
    none = F.lit(None).cast("array<struct<start:long,size:long,covered:binary>>")
    # Texts without any shared anchor are finished here; only the others are stored.
    suspects = saved(with_shared.where("shared is not null"), "suspect-texts")
    clean = _rewrite(with_shared.where("shared is null").withColumn("removals", none), digest)

    distinct = saved(_pieces(suspects, True).groupBy("anchor", "digest", "words")
                     .agg(F.min("doc_id").alias("first")), "distinct-pieces")
    # A piece that is alone with its anchor is equal in all documents that have the anchor.
    several = saved(distinct.where("words is not null").groupBy("anchor").count().where("count > 1")
                    .select("anchor", "count"), "anchors-with-several-pieces")
    shards = 1 + (several.agg(F.sum("count")).first()[0] or 0) // SHARD_PIECES
    matched = (distinct.where("words is not null").join(several, "anchor", "left_semi")
               .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
               .applyInArrow(_match, "anchor long, digest long, covered binary"))
    known = saved(distinct.drop("words").join(matched, ["anchor", "digest"], "left"), "matched-pieces")
    removals = (_pieces(suspects, False).join(known, ["anchor", "digest"])
                .where("doc_id > first or covered is not null")
                .groupBy("row").agg(F.collect_set(F.struct(
                    "start", "size", F.when(F.col("doc_id") == F.col("first"), F.col("covered")).alias("covered")))
                    .alias("removals")))
    return clean.unionByName(_rewrite(suspects.join(saved(removals, "removals"), "row", "left"), digest))
