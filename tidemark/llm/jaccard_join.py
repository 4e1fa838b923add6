"""Similarity join of texts by the Jaccard similarity of their word shingles.

How a pair is found without comparing all pairs, and without losing one:

1. **Tiles.** Documents are banded by the size of their shingle set, since only
   sets of similar size can be similar. Two similar sets of a band differ in at
   most ``d`` shingles, so when the hash range is cut into more than ``d``
   segments, at least one segment holds exactly the same shingles in both. A
   document joins one tile per segment, named by the segment's content.
2. **Bitmaps.** Every set has a bitmap of hashed shingles. A bit that only one
   of two sets has proves a shingle that the other lacks, which bounds the
   overlap from above and drops most false candidates cheaply. All nodes of a
   tile meet by short bitmaps of one length; the pairs left over are tried once
   more by bitmaps that grow with the set, which tell long texts apart.
3. **Exact intersection** of the remaining pairs' shingle arrays.

Copies collapse first: documents with equal sets are one node, and tiles with
equal members are one tile. Within a tile every node is compared with one pivot,
which joins most groups of near copies at a cost in proportion to their size.
Where this leaves a tile's nodes in different components, each node proposes the
few nodes of other components that are nearest by bitmap. Links found among
these merge components, and the search repeats in the tiles where some node has
left out a possible partner, until there are none. So no link between components
is missed, while a large group needs far fewer exact intersections than it has
pairs. Only the shingle arrays of nodes that some pair names are ever shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.words import mix, shingle_sets, split_words, text_runs
from tidemark.session import stage

#: Length of a bitmap; sets of some thousand shingles still leave bits free.
_BITMAP_LONGS = 64

#: Nodes of a tile that one task compares with as many others.
CELL_NODES = 4096

#: Partners that a node proposes per cell at first; more once these give no link.
NEAREST = 2

#: Up to this many ids or tiles are broadcast to pick their rows; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


#: What is known of a tile's members besides the smallest.
_PART = pa.struct([(name, pa.int64()) for name in ("last", "nodes", "digest", "total")])


class Bands:
    """Set-size bands and, per band, how far apart similar sets can be."""

    def __init__(self, similar: int, of: int):
        ratio = max(1.5, of / similar)
        low = [1]
        while low[-1] < 1 << 40:
            low.append(max(low[-1] + 1, math.ceil(low[-1] * ratio)))
        self.low = np.array(low)
        top = self.low[1:] - 1
        self.differ = 2 * (of - similar) * top // (of + similar)
        self.segments = np.where(self.differ == 0, 1, self.differ + 3 + self.differ // 8)
        #: the smallest set of the band below that a set of this band can be similar to
        self.reach = -(-similar * self.low // of)


def _tiles(sets: np.ndarray, at: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Tile names of each set, and where each set's begin."""
    size = np.diff(at)
    own = np.searchsorted(bands.low, size, "right") - 1
    filled = np.flatnonzero(size > 0)
    names, owners = [], []
    content = mix(sets)
    for up in (0, 1):
        members = filled if not up else filled[size[filled] >= bands.reach[own[filled] + 1]]
        if not len(members):
            continue
        band, count = own[members] + up, size[members]
        begin = np.concatenate(([0], np.cumsum(count)))
        place = np.arange(begin[-1]) + np.repeat(at[members] - begin[:-1], count)
        parts = np.repeat(bands.segments[band], count).astype(np.uint64)
        segment = ((sets[place] >> np.uint64(32)) * parts) >> np.uint64(32)
        edge = np.ones(len(segment), bool)
        edge[1:] = segment[1:] != segment[:-1]
        edge[begin[:-1]] = True
        cut = np.flatnonzero(edge)
        owner = np.searchsorted(begin, cut, "right") - 1
        salt = mix((band[owner].astype(np.uint64) << np.uint64(40)) + segment[cut])
        names.append(mix(np.add.reduceat(content[place], cut) ^ salt))
        owners.append(members[owner])
        # A set whose filled segments could all differ also joins tiles of its empty segments.
        held = np.bincount(owner, minlength=len(members))
        for i in np.flatnonzero((held <= bands.differ[band]) & (bands.segments[band] > 1)):
            empty = np.setdiff1d(np.arange(bands.segments[band[i]], dtype=np.uint64),
                                 segment[begin[i]:begin[i + 1]])
            names.append(mix(mix((np.uint64(band[i]) << np.uint64(40)) + empty)))
            owners.append(np.full(len(empty), members[i]))
    if not names:
        return np.zeros(0, np.uint64), np.zeros(len(size) + 1, np.int64)
    name, owner = np.concatenate(names), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return name[order], np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(size)))))


def _bitmaps(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of longs per set; a shingle's highest bits choose its bit."""
    out = np.zeros((len(at) - 1, _BITMAP_LONGS), np.uint64)
    if len(sets):
        owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
        width = _BITMAP_LONGS.bit_length() - 1
        column = (sets >> np.uint64(64 - width)).astype(np.int64)
        cell = owner * _BITMAP_LONGS + column
        cut = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
        bit = np.uint64(1) << ((sets >> np.uint64(58 - width)) & np.uint64(63))
        out.reshape(-1)[cell[cut]] = np.bitwise_or.reduceat(bit, cut)
    return out


def _wide_bitmaps(sets: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps with two to four bits per shingle, a power of two of longs each, and where each begins."""
    size = np.diff(at)
    power = np.ceil(np.log2(np.maximum(size / 32, 1))).astype(np.uint64)
    begin = np.concatenate(([0], np.cumsum(1 << power.astype(np.int64))))
    out = np.zeros(begin[-1], np.uint64)
    if len(sets):
        # A shingle's highest bits choose its long, so neighbouring longs merge into those of a bitmap half as long.
        column = (sets >> np.uint64(1)) >> (np.uint64(63) - np.repeat(power, size))
        cell = np.repeat(begin[:-1], size) + column.astype(np.int64)
        cut = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
        out[cell[cut]] = np.bitwise_or.reduceat(np.uint64(1) << (sets & np.uint64(63)), cut)
    return out, begin


def _nodes(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A digest of each whole set; documents with equal sets share it."""
    total = np.concatenate(([np.uint64(0)], np.cumsum(mix(sets ^ np.uint64(0xC0FFEE)))))[at]
    return mix(total[1:] - total[:-1] + np.diff(at).astype(np.uint64)).view(np.int64)


def _lists(values: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values.view(np.int64)))


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_runs(batch["text"]):
                words = split_words(data, offsets)
                sets, at = shingle_sets(words, words.hashes(lower=True), size)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(a, b - a), pa.array(np.diff(at)), pa.array(_nodes(sets, at))], ["id", "size", "node"])
    return run


def _tile_rows(size: int, bands: Bands):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_runs(batch["text"]):
                words = split_words(data, offsets)
                sets, at = shingle_sets(words, words.hashes(lower=True), size)
                names, begin = _tiles(sets, at, bands)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(_nodes(sets, at), np.diff(begin))), pa.array(names.view(np.int64))], ["node", "tile"])
    return run


def _tile_parts(size: int, bands: Bands):
    """Tile rows with the members of each run of texts combined, so that a tile shared by many takes few rows.

    A tile with one member in the run, as most have, is only named with its node.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _tile_rows(size, bands)(batches):
            node, tile = rows["node"].to_numpy(), rows["tile"].to_numpy()
            if not len(tile):
                continue
            order = np.argsort(tile, kind="stable")
            cut = np.flatnonzero(np.concatenate(([True], np.diff(tile[order]) != 0)))
            count = np.diff(np.append(cut, len(tile)))
            lone = np.sort(order[cut[count == 1]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(tile[lone]), pa.array(node[lone]), pa.nulls(len(lone), _PART)], ["tile", "node", "part"])
            ordered, several = node[order], count > 1
            part = [np.maximum.reduceat(ordered, cut), count, np.bitwise_xor.reduceat(ordered, cut),
                    np.add.reduceat((ordered.view(np.uint64) >> np.uint64(32)).view(np.int64), cut)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(tile[order[cut]][several]), pa.array(np.minimum.reduceat(ordered, cut)[several]),
                 pa.StructArray.from_arrays([pa.array(c[several]) for c in part], fields=list(_PART))], ["tile", "node", "part"])
    return run


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_runs(batch["text"]):
                words = split_words(data, offsets)
                sets, at = shingle_sets(words, words.hashes(lower=True), size)
                bits = _bitmaps(sets, at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_nodes(sets, at)), pa.array(np.diff(at)),
                     _lists(bits.reshape(-1), np.arange(len(bits) + 1) * _BITMAP_LONGS), _lists(*_wide_bitmaps(sets, at))],
                    ["node", "size", "bits", "wide_bits"])
    return run


def _shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_runs(batch["text"]):
                words = split_words(data, offsets)
                sets, at = shingle_sets(words, words.hashes(lower=True), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_nodes(sets, at)), pa.array(np.diff(at)), _lists(sets, at)], ["node", "size", "shingles"])
    return run


def _halved(bits: Column) -> Column:
    """A wide bitmap with neighbouring longs merged."""
    return F.zip_with(F.filter(bits, lambda x, i: i % 2 == 0), F.filter(bits, lambda x, i: i % 2 == 1), lambda x, y: x.bitwiseOR(y))


def _could_link_wide(similar: int, of: int) -> Column:
    """The same by wide bitmaps; sides whose lengths differ by more than one halving are left to the exact test."""
    a, b = F.col("a_wide_bits"), F.col("b_wide_bits")
    return F.coalesce(_could_link(similar, of, F.when(F.size(a) > F.size(b), _halved(a)).otherwise(a),
                                  F.when(F.size(b) > F.size(a), _halved(b)).otherwise(b)), F.lit(True))


def _could_link(similar: int, of: int, a_bits: Column | str = "a_bits", b_bits: Column | str = "b_bits") -> Column:
    """Whether bitmaps leave room for a link between sides a and b."""
    apart = F.zip_with(a_bits, b_bits, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    differ = F.aggregate(apart, F.lit(0), lambda total, n: total + n)
    return (of + similar) * differ <= (of - similar) * (F.col("a_size") + F.col("b_size"))


def _meetings(similar: int, of: int, nearest: int):
    """A task function that compares all nodes of a cell by bitmap.

    It gives each node's ``nearest`` partners among those of other components
    that could link, and the tile if there were more. Rows come sorted by cell; a
    cell has one block of nodes or two.
    """
    def compare(tile: np.ndarray, block: np.ndarray, node: np.ndarray, component: np.ndarray, size: np.ndarray, bits: np.ndarray):
        left = np.flatnonzero(block == block.min())
        right = np.flatnonzero(block == block.max())
        for k in range(0, len(left), 256):
            some = left[k:k + 256]
            differ = np.zeros((len(some), len(right)), np.int64)
            for c in range(_BITMAP_LONGS):
                differ += np.bitwise_count(bits[some, c][:, None] ^ bits[right, c])
            room = (of + similar) * differ <= (of - similar) * (size[some][:, None] + size[right])
            room &= component[some][:, None] != component[right]
            more = room.sum(axis=1) > nearest
            if more.any():
                differ[~room] = 64 * _BITMAP_LONGS + 1
                near = np.argpartition(differ[more], nearest - 1, axis=1)[:, :nearest]
                room[more] = False
                room[np.flatnonzero(more)[:, None], near] = True
            i, j = np.nonzero(room)
            yield node[some[i]], node[right[j]], tile[some[i]], more[i]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None

        def cells(columns: list[np.ndarray], cuts: list[int]) -> Iterator[pa.RecordBatch]:
            found = [pair for x, y in zip(cuts[:-1], cuts[1:]) if y - x > 1 for pair in compare(*(c[x:y] for c in columns[1:]))]
            if found:
                a, b, tile, more = (np.concatenate(side) for side in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(tile, mask=~more)], ["a", "b", "unfinished"])

        for batch in batches:
            # Bits are counted on unsigned numbers: numpy counts those of a negative number's absolute value.
            rows = [batch[c].to_numpy() for c in ("cell", "tile", "block", "node", "component", "size")]
            rows.append(batch["bits"].flatten().to_numpy().view(np.uint64).reshape(-1, _BITMAP_LONGS))
            if held is not None:
                rows = [np.concatenate(pair) for pair in zip(held, rows)]
            cuts = [0, *(np.flatnonzero(np.diff(rows[0])) + 1).tolist()]
            yield from cells(rows, cuts)
            held = [c[cuts[-1]:] for c in rows]
        if held is not None:
            yield from cells(held, [0, len(held[0])])
    return run


def _links(overlap, similar: int, of: int):
    return of * overlap >= similar * (F.col("a_size") + F.col("b_size") - overlap)


def _meet(members: DataFrame, facts: DataFrame, found: DataFrame, similar: int, of: int, nearest: int) -> DataFrame:
    """Pairs (a, b) that share a tile, lie in different components and could link.

    ``unfinished`` names the tile where a node has more such partners than these.
    """
    placed = (members.select("tile", "node").join(found, "node", "left")
              .select("tile", "node", F.coalesce("component", "node").alias("component")))
    open_tiles = placed.groupBy("tile").agg(
        F.count("*").alias("nodes"), F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    # Large tiles are cut into blocks, and each pair of blocks makes a cell of bounded size.
    blocks = F.ceil(F.col("nodes") / CELL_NODES).cast("int")
    cells = (placed.join(open_tiles.select("tile", blocks.alias("blocks")), "tile")
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("cell", F.xxhash64("tile", F.least("block", "other"), F.greatest("block", "other")))
             .join(facts, "node").select("cell", "tile", "block", "node", "component", "size", "bits"))
    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_meetings(similar, of, nearest), "a long, b long, unfinished long"))


def _merged(found: DataFrame, links: DataFrame) -> DataFrame:
    """``found`` with the components joined that ``links`` connect."""
    for end in ("a", "b"):
        links = (links.join(found.withColumnsRenamed({"node": end, "component": f"{end}_component"}), end, "left")
                 .withColumn(f"{end}_component", F.coalesce(f"{end}_component", end)))
    joined = connected_components(links, "a_component", "b_component").select(
        F.col("node").alias("component"), F.col("component").alias("into"))
    known = found.join(joined, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
    # Nodes that had no link so far are their own component.
    fresh = joined.join(found.select(F.col("node").alias("component")), "component", "left_anti")
    return known.union(fresh.select("component", "into"))


def similar_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                       shingle_words: int = 5, similar: int = 80, of: int = 100) -> DataFrame:
    """``(id, n_shingles, component_id)`` per document.

    Two documents link when ``of * |A and B| >= similar * |A or B|`` for their
    sets of distinct ``shingle_words``-word shingles, with A-Z lower-cased.
    ``component_id`` is the smallest id reachable by links. A text with fewer
    words is one shingle; a null text or one without words links with nothing
    and is its own component. Rows with a null id keep a null component unless
    they are copies of, or similar to, a document with an id. Repeated rows stay.
    """
    spark = docs.sparkSession
    bands = Bands(similar, of)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    sets = stage(spark, source.mapInArrow(
        _sketch(shingle_words), f"id {kind}, size long, node long"), "shingle-sets")

    # One document stands for each node, and one tile for all tiles with the same members.
    distinct = stage(spark, sets.where("size > 0").groupBy("node").agg(F.min("id").alias("id")), "distinct-sets")

    def texts_of(some: DataFrame) -> DataFrame:
        chosen = some.select(F.col("id").alias("chosen")).distinct()
        if some.count() <= BROADCAST_IDS:
            chosen = F.broadcast(chosen)
        return source.join(chosen, F.col("id").eqNullSafe(F.col("chosen")), "left_semi").select("text")

    # Tiles are computed anew for each of their two uses: they take more room than the texts.
    # Repeated texts do no harm there, so texts are never shuffled to be rid of them.
    few = distinct.count() <= BROADCAST_IDS
    texts = texts_of(distinct) if few else source.select("text")
    rows = texts.mapInArrow(_tile_rows(shingle_words, bands), "node long, tile long")
    # Parts are combined by run already, so an aggregate before the shuffle would find little and spill.
    parts = texts.mapInArrow(_tile_parts(shingle_words, bands),
                             "tile long, node long, part struct<last: long, nodes: long, digest: long, total: long>").repartition("tile")
    shared = parts.groupBy("tile").agg(
        F.min("node").alias("pivot"), F.max(F.coalesce("part.last", "node")).alias("last"),
        F.sum(F.coalesce("part.nodes", F.lit(1))).alias("nodes"), F.bit_xor(F.coalesce("part.digest", "node")).alias("digest"),
        F.sum(F.coalesce("part.total", F.shiftrightunsigned("node", 32))).alias("total")).where("pivot < last")
    kept = stage(spark, shared.groupBy("pivot", "last", "nodes", "digest", "total").agg(F.min("tile").alias("tile"))
                 .select("tile", "pivot"), "kept-tiles")
    # Most tiles have one member. Where the others are few, their rows are picked without a shuffle of all rows.
    kept = F.broadcast(kept) if kept.count() <= BROADCAST_IDS else kept.hint("shuffle_hash")
    members = stage(spark, rows.join(kept, "tile").distinct(), "tiles")
    nodes = stage(spark, distinct.join(members.select("node").distinct(), "node", "left_semi"), "nodes")
    signatures = stage(spark, texts_of(nodes).mapInArrow(
        _signatures(shingle_words), "node long, size long, bits array<long>, wide_bits array<long>"), "signatures")
    # Where ids are repeated, some texts were read for several nodes.
    repeated = signatures.count() > nodes.count()
    if repeated:
        signatures = stage(spark, signatures.dropDuplicates(["node"]), "signatures")

    def arrays_of(named: DataFrame) -> DataFrame:
        """Shingle arrays of some nodes, made from their texts: stored for all nodes they would take more room than the texts."""
        arrays = texts_of(nodes.join(named, "node", "left_semi")).mapInArrow(
            _shingles(shingle_words), "node long, size long, shingles array<long>")
        return arrays.dropDuplicates(["node"]) if repeated else arrays

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(*(F.col(c).alias(name if c == "node" else f"{name}_{c}") for c in table.columns))

    def compared(pairs: DataFrame, facts_of, holds: Column) -> DataFrame:
        """The pairs (a, b) for which ``holds``, given facts of both sides; only those of nodes in pairs are shuffled."""
        pairs = stage(spark, pairs, "candidates")
        named = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        if pairs.count() <= BROADCAST_IDS // 2:
            named = F.broadcast(named)
        facts = facts_of(named)
        return pairs.join(side(facts, "a"), "a").join(side(facts, "b"), "b").where(holds).select("a", "b")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that link, by exact intersection of those that wide bitmaps leave."""
        possible = compared(pairs, lambda named: signatures.select("node", "size", "wide_bits").join(named, "node", "left_semi"),
                            _could_link_wide(similar, of))
        return compared(possible, arrays_of, _links(F.size(F.array_intersect("a_shingles", "b_shingles")), similar, of))

    facts = signatures.select("node", "size", "bits")
    near = members.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    near = (near.join(side(facts, "a"), "a").join(side(facts, "b"), "b")
            .where(_could_link(similar, of)).select("a", "b"))
    links = stage(spark, verified(near), "links")
    found = stage(spark, connected_components(links, "a", "b"), "linked")

    # Nodes of one tile that are still in different components meet each other.
    nearest = NEAREST
    while True:
        met = stage(spark, _meet(members, facts, found, similar, of, nearest), "meetings")
        more = stage(spark, verified(met.select("a", "b").distinct()), "links")
        joined = not more.isEmpty()
        if joined:
            found = stage(spark, _merged(found, more), "linked")
        unfinished = met.select(F.col("unfinished").alias("tile")).dropna().distinct()
        if unfinished.isEmpty():
            break
        members = stage(spark, members.join(unfinished, "tile", "left_semi"), "tiles")
        if not joined:
            nearest *= 64

    grouped = sets.where("size > 0").groupBy("node").agg(F.min("id").alias("first"))
    group = grouped.join(found, "node", "left").select(
        "node", "first", F.coalesce("component", "node").alias("component"))
    least = group.groupBy("component").agg(F.min("first").alias("component_id"))
    named = group.join(least, "component").select("node", "component_id")
    return sets.join(named, (sets["node"] == named["node"]) & (sets["size"] > 0), "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))
