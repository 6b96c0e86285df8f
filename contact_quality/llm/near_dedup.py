"""Near-duplicate documents by exact n-gram Jaccard similarity.

Two documents link when the Jaccard similarity of their word-shingle sets
reaches the threshold.  No link between different sets is lost:

1. **Frequencies.** A fixed-size table of hashed counts tells which shingles
   are common.  It only orders parts of sets, so its collisions cost no link.
2. **Parts.** Each set is cut by hash into more parts than a similar set can
   have different shingles, so similar sets have equal parts.  At least one of
   these is among the few parts that come first in an order that all sets agree
   on: large ones with rare shingles.  One shingle is often shared by chance, the
   more so the more documents there are; a whole part is not.
3. **Tiles.** Sets that share such a part and are of fitting sizes are
   compared: a few sets pair by pair; families of many sets are merged first
   and cut into blocks of neighbouring sizes, so that each pair of blocks is
   one tile, whichever and however many shingles its sets share.
4. **Bitmaps.** In a tile, hashed bitmaps bound each overlap from above:
   every bit that only one of two sets has stands for a shingle that the other
   lacks.  Pairs that can still reach the threshold, and aren't linked through
   others yet, are settled by intersecting the sorted sets.
5. **Components.** Links are merged to connected components.

Equal sets count once: a task names the parts of a set only the first time, and where
parts meet, what several tasks said of one set is merged.  So groups of copies cost nothing.

Defined results: a null or blank text has no shingles and links with nothing;
a text of fewer words than a shingle is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from contact_quality.llm.text_bytes import mix, shingle_sets
from contact_quality.operators.clusters import connected_components
from contact_quality.session import new_run_dir, shared_dir

WORDS, PERCENT = 4, 85

#: Cells of the table of hashed counts, and the parts in which it is summed.
CELLS, PARTS = 1 << 20, 16
#: Up to so many sets that share a part are compared pair by pair.
FEW = 16
#: Sets in a block of a larger family.
BLOCK = 512
#: One set in so many is looked at for very common parts, how often these occur there, and
#: how many of them are dealt with as such at most.
SAMPLE, COMMON, MOST_COMMON = 64, 32, 10_000
#: Texts that more than one document in so many has are joined without a shuffle.
HOT = 1000
#: Bits of a part's name.  Unrelated parts with equal names cost a comparison, but no link.
NAME_BITS = 44
#: Stands for a null doc_id in joins; it comes last, as null does in a minimum.
NO_ID = (1 << 63) - 1

_U = np.uint64


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """In how many documents the shingles of each hash cell occur, as a power of two.

    Cells that are no fuller than others by chance are on one level.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            waiting, size = [], 0
            for shingles in shingle_sets(batch.column(0), words):
                waiting.append(shingles)
                size += len(shingles)
                if size > CELLS:
                    total += np.bincount(_cells(np.concatenate(waiting)), minlength=CELLS)
                    waiting, size = [], 0
            if waiting:
                total += np.bincount(_cells(np.concatenate(waiting)), minlength=CELLS)
        yield pa.RecordBatch.from_pydict(
            {
                "part": np.arange(PARTS, dtype=np.int32),
                "counts": pa.array([x.tobytes() for x in np.split(total, PARTS)], pa.binary()),
            }
        )

    def add(
        key: tuple[pa.Scalar, ...], rows: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS // PARTS, np.int64)
        for batch in rows:
            for counts in batch.column(1):
                total += np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([key[0].as_py()], pa.int32()), "counts": [total.tobytes()]}
        )

    schema = "part int, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema)
    found = {row.part: np.frombuffer(row.counts, np.int64) for row in parts.collect()}
    empty = np.zeros(CELLS // PARTS, np.int64)
    total = np.concatenate([found.get(part, empty) for part in range(PARTS)])
    return np.ceil(np.log2(np.maximum(total + 1, 4 * total.mean()))).astype(np.uint8)


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> _U(44)).astype(np.int64)


def most_different(size: int, other: int, percent: int) -> int:
    """How many shingles only one of two linked sets of up to these sizes can have."""
    return (100 - percent) * (size + other) // (100 + percent)


def part_names(shingles: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts of a sorted set, one of which every linked set has too.

    With up to ``d`` different shingles, all but ``d`` parts of two sets are equal.  The first
    of the equal ones in the common order is among the first ``d + 1`` parts of either set.
    The number of parts depends on the size's power of two; a set that can link with
    smaller ones below that power is cut in their way too.
    """
    size, mixed, level = len(shingles), mix(shingles), levels[_cells(shingles)]
    power = 1 << (size.bit_length() - 1)
    ways = [(2 * power - 1, 100 * size // percent)]
    if percent * size <= 100 * (power - 1):
        ways.append((power - 1, power - 1))
    names = []
    for largest, other in ways:
        most = most_different(largest, 100 * largest // percent, percent)
        parts = most + most // 3 + 1
        wanted = min(most_different(size, other, percent) + 1, parts)
        place = ((shingles >> _U(32)) * _U(parts)) >> _U(32)
        starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        way = _U(parts << 32)
        name = mix(np.add.reduceat(mixed, starts) + mix(place[starts] + way))
        if len(name) > wanted:
            length = np.minimum(np.diff(starts, append=size), 255).astype(np.uint64)
            rarest = np.minimum.reduceat(level, starts).astype(np.uint64)
            # A shingle more is worth as much as one that is four times as rare.
            rarest += _U(2) * (_U(4) - np.minimum(length, _U(4)))
            rank = (rarest << _U(56)) | ((_U(255) - length) << _U(48)) | (name >> _U(16))
            name = name[np.argpartition(rank, wanted - 1)[:wanted]]
        elif len(name) < wanted:  # empty parts come last
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), place[starts])
            name = np.append(name, mix(mix(empty[: wanted - len(name)] + way)))
        names.append(name)
    return np.concatenate(names) >> _U(64 - NAME_BITS)


def document_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_id and the names of the first parts of each document's shingle set.

    Equal sets have equal ids; a document without shingles has no set id.  Of equal sets in
    one task only the first has names.
    """
    levels = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, words))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = {None}
        for batch in batches:
            sizes, ids, parts = [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                size = len(shingles)
                sizes.append(size)
                ids.append(set_id(shingles) if size else None)
                fresh = ids[-1] not in named
                named.add(ids[-1])
                parts.append(_signed(part_names(shingles, levels.value, percent) if fresh else shingles[:0]))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_id": pa.array(ids, pa.int64()),
                    "rare": pa.array(parts, pa.list_(pa.int64())),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_id long, rare array<long>"
    )


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit digest of a set, whatever the order."""
    return int(_signed(mix(np.array([mix(shingles).sum() + _U(len(shingles))], np.uint64)))[0])


def dealt_ends(sets: DataFrame) -> DataFrame:
    """(shingle, n_shingles, set_id, common) of all sets' parts, equal parts together.

    Only the most common parts are spread over all tasks.  These are told
    by a sample; one that it misses is gathered like the others, and no link is lost.
    """
    sampled = sets.where(F.pmod(F.xxhash64("set_id"), F.lit(SAMPLE)) == 0)
    common = (
        sampled.select(F.explode("rare").alias("shingle"), "set_id")
        .distinct()
        .groupBy("shingle")
        .count()
        .where(F.col("count") >= COMMON)
        .orderBy(F.desc("count"), "shingle")
        .limit(MOST_COMMON)
        .select("shingle", F.lit(True).alias("common"))
        .checkpoint()
    )
    ends = sets.select(F.explode("rare").alias("shingle"), "n_shingles", "set_id")
    ends = ends.join(F.broadcast(common), "shingle", "left")
    ends = ends.withColumn("common", F.coalesce("common", F.lit(False)))
    return ends.repartition("shingle", F.when(F.col("common"), F.col("set_id")))


def shared_ends(sets: DataFrame, percent: int) -> DataFrame:
    """(tile, set_id, n_shingles, many): the sets that share a part.

    Up to ``FEW`` sets come as tiles of two; of more, ``many`` is true and the
    tile is the part.  Sizes too far apart are not brought together, but for
    very common parts, whose sets are passed on without being gathered.
    """

    def bring(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 3
        for batch in _with_end(batches):
            columns = rest
            if batch is not None:
                passed = batch.filter(batch.column(3))
                if passed.num_rows:
                    key, size, name = map(np.asarray, passed.columns[:3])
                    yield _members(key, np.arange(len(key)), name, size, many=True)
                    batch = batch.filter(pc.invert(batch.column(3)))
                columns = [
                    np.concatenate([old, np.asarray(new)])
                    for old, new in zip(rest, batch.columns[:3], strict=True)
                ]
            key, size, name = columns
            if not len(key):
                continue
            # Sets that several tasks named are next to each other.
            fresh = np.append(True, (key[1:] != key[:-1]) | (name[1:] != name[:-1]))
            key, size, name = columns = [column[fresh] for column in columns]
            # A size that no smaller one reaches begins a new band.
            cut = (key[1:] != key[:-1]) | (percent * size[1:] > 100 * size[:-1])
            bounds = np.concatenate([[0], np.flatnonzero(cut) + 1, [len(key)]])
            if batch is not None:  # the last band may go on in the next batch
                rest = [column[bounds[-2] :] for column in columns]
                bounds = bounds[:-1]
            else:
                rest = [column[:0] for column in columns]
            yield from _tiles(key, size, name, bounds, percent)

    return (
        dealt_ends(sets)
        .sortWithinPartitions("common", "shingle", "n_shingles", "set_id")
        .mapInArrow(bring, "tile long, set_id long, n_shingles long, many boolean")
        .distinct()
    )


def _with_end(batches: Iterable) -> Iterator:
    yield from batches
    yield None


def _tiles(key, size, name, bounds, percent) -> Iterator[pa.RecordBatch]:
    lengths = np.diff(bounds)
    firsts, seconds = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for length in range(2, FEW + 1):
        starts = bounds[:-1][lengths == length]
        for a in range(length - 1) if len(starts) else ():
            for b in range(a + 1, length):
                fits = percent * size[starts + b] <= 100 * size[starts + a]
                firsts.append(starts[fits] + a)
                seconds.append(starts[fits] + b)
    first, second = np.concatenate(firsts), np.concatenate(seconds)
    if len(first):
        pairs = np.sort(np.stack([name[first], name[second]], 1), 1).view(np.uint64)
        tile = mix(mix(pairs[:, 0]) + pairs[:, 1])
        _, once = np.unique(tile, return_index=True)
        first, second, tile = first[once], second[once], _signed(tile[once])
        yield _members(
            np.repeat(tile, 2), np.stack([first, second], 1).ravel(), name, size, many=False
        )
    for at in np.flatnonzero(lengths > FEW):
        rows = np.arange(bounds[at], bounds[at + 1])
        yield _members(key[rows], rows, name, size, many=True)


def _members(tile, rows, name, size, many: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {
            "tile": tile,
            "set_id": name[rows],
            "n_shingles": size[rows],
            "many": np.full(len(rows), many),
        }
    )


def family_tiles(shared: DataFrame, percent: int) -> DataFrame:
    """(tile, set_id) of large families: blocks by size, and a tile per pair of blocks.

    Only the counts of each size are put in order.  A hash spreads the sets of one
    size over the places that these have in the order, so no family is sorted whole.
    """
    members = shared.select(F.col("set_id").alias("person_id"), F.col("tile").alias("key"))
    sizes = shared.select("set_id", "n_shingles").distinct()
    families = connected_components(members.select("person_id").distinct(), members)
    members = sizes.join(families.withColumnRenamed("person_id", "set_id"), "set_id")
    smaller = (
        Window.partitionBy("label")
        .orderBy("n_shingles")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = members.groupBy("label", "n_shingles").agg(F.count(F.lit(1)).alias("sets"))
    counts = counts.withColumn("before", F.coalesce(F.sum("sets").over(smaller), F.lit(0)))
    share = F.pmod(F.xxhash64("set_id"), F.lit(1 << 30)) / (1 << 30)
    placed = members.join(counts, ["label", "n_shingles"]).select(
        "label",
        "set_id",
        "n_shingles",
        F.floor((F.col("before") + F.floor(share * F.col("sets"))) / BLOCK).alias("block"),
    )
    blocks = placed.groupBy("label", "block").agg(
        F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high")
    )
    other = blocks.select(
        "label", F.col("block").alias("next"), F.col("low").alias("next_low")
    )
    pairs = blocks.join(other, "label").where(
        (F.col("next") >= F.col("block")) & (percent * F.col("next_low") <= 100 * F.col("high"))
    )
    tiles = pairs.select(
        "label",
        F.xxhash64("label", "block", "next").alias("tile"),
        F.explode(F.array_distinct(F.array("block", "next"))).alias("block"),
    )
    return placed.join(tiles, ["label", "block"]).select("tile", "set_id")


def shingle_bitmaps(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """set_id, doc_id, the sorted shingles and their hashed bitmap of the wanted doc_ids.

    A fixed-size table of hashed ids picks the texts, so they aren't shuffled.
    Other documents slip through, the more the fuller the table is; a join by
    set_id and doc_id leaves them out.
    """
    name = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    cell = F.pmod(F.xxhash64(name), F.lit(CELLS)).cast("int").alias("cell")
    table = np.zeros(CELLS, bool)
    table[wanted.select(cell).distinct().toArrow().column(0).to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(table))

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(shared.value).astype(bool)
        smallest = {}  # of each set the least doc_id so far: a later, larger one isn't wanted
        for batch in batches:
            picked = batch.filter(pa.array(table[batch.column(0).to_numpy()]))
            for at in range(0, picked.num_rows, 500):
                part = picked.slice(at, 500)
                names, ids, sets = [], [], []
                found = shingle_sets(part.column(2), words)
                for doc, shingles in zip(part.column(1).to_pylist(), found, strict=True):
                    key = set_id(shingles) if len(shingles) else None
                    if key is not None and (key not in smallest or doc < smallest[key]):
                        smallest[key] = doc
                        names.append(doc)
                        ids.append(key)
                        sets.append(shingles)
                yield pa.RecordBatch.from_pydict(
                    {
                        "set_id": pa.array(ids, pa.int64()),
                        "doc_id": pa.array(names, pa.int64()),
                        "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                        "shingles": pa.array([x.tobytes() for x in sets], pa.binary()),
                        "bitmap": pa.array([bitmap(x).tobytes() for x in sets], pa.binary()),
                    }
                )

    return docs.select(cell, name, "text").mapInArrow(
        build, "set_id long, doc_id long, n_shingles long, shingles binary, bitmap binary"
    )


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Bits set by the shingles' low bits, 2 to 4 for each shingle, in 64-bit words."""
    width = max(64, 2 << int(len(shingles)).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(shingles & _U(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.uint64)


def fold(bits: np.ndarray, width: int) -> np.ndarray:
    """A wider bitmap as one of ``width`` words: equal low bits meet."""
    return np.bitwise_or.reduce(bits.reshape(-1, width), axis=0)


def possible(size: np.ndarray, bits: np.ndarray, a: int, percent: int) -> np.ndarray:
    """The later sets of a tile whose bitmaps allow a link with the ``a``-th."""
    later = slice(a + 1, len(size))
    only_a = np.bitwise_count(bits[a] & ~bits[later]).sum(axis=1, dtype=np.int64)
    only_b = np.bitwise_count(bits[later] & ~bits[a]).sum(axis=1, dtype=np.int64)
    most = np.minimum(size[a] - only_a, size[later] - only_b)
    return np.flatnonzero(100 * most >= percent * (size[a] + size[later] - most)) + a + 1


def aligned(bitmaps: list[np.ndarray]) -> np.ndarray:
    """The bitmaps of a tile as rows of equal width."""
    width = min(len(x) for x in bitmaps)
    return np.stack([fold(x, width) for x in bitmaps])


def linked(sets: list[np.ndarray], bitmaps: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of a tile the first set of its component in the tile."""
    root, bits = np.arange(len(sets)), aligned(bitmaps)
    size = np.array([len(x) for x in sets])
    for a in range(len(sets) - 1):
        for b in possible(size, bits, a, percent):
            if root[a] != root[b]:
                both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * both >= percent * (size[a] + size[b] - both):
                    low, high = sorted((root[a], root[b]))
                    root[root == high] = low
    return root


def by_tile(rows: DataFrame, settle, schema: str) -> DataFrame:
    """Apply ``settle(tile, rows)`` to the rows of each tile; it returns pairs.

    Tiles come one after the other, so only one tile's rows are held at a time,
    and of rows with the same set (a repeated doc_id) only one.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, rows, held = None, [], set()
        for batch in _with_end(batches):
            names = [None] if batch is None else batch.column(0).to_pylist()
            sets = [None] if batch is None else batch.column(1).to_pylist()
            out = []
            for at, name in enumerate(names):
                if name != tile:
                    out += settle(tile, rows) if len(rows) > 1 else []
                    tile, rows, held = name, [], set()
                if batch is not None and sets[at] not in held:
                    held.add(sets[at])
                    rows.append([column[at] for column in batch.columns[1:]])
            first, second = zip(*out, strict=True) if out else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(first, pa.int64()), pa.array(second, pa.int64())], schema.split()[::2]
            )
            # Rows that wait for the next batch must not hold on to this one.
            rows = [[pa.scalar(x.as_py(), x.type) for x in row] for row in rows]

    return (
        rows.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(run, schema.replace(" long ", " long, "))
    )


def possible_pairs(pairs: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """The tiles of two sets whose bitmaps allow a link."""

    def settle(tile, rows) -> list[tuple[int, int]]:
        size = np.array([row[1].as_py() for row in rows])
        bits = aligned([np.frombuffer(row[2].as_buffer(), np.uint64) for row in rows])
        if not any(len(possible(size, bits, a, percent)) for a in range(len(rows) - 1)):
            return []
        return [(tile, row[0].as_py()) for row in rows]

    rows = pairs.join(bitmaps, ["set_id", "doc_id"])
    rows = rows.select("tile", "set_id", "n_shingles", "bitmap")
    return by_tile(rows, settle, "tile long set_id long")


def tile_links(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(set_id, link): sets with the same link belong together."""

    def settle(tile, rows) -> list[tuple[int, int]]:
        names = np.array([row[0].as_py() for row in rows])
        shingles = [np.frombuffer(row[1].as_buffer(), np.uint64) for row in rows]
        bitmaps = [np.frombuffer(row[2].as_buffer(), np.uint64) for row in rows]
        root = linked(shingles, bitmaps, percent)
        link = _signed(mix(np.uint64(tile & 0xFFFFFFFFFFFFFFFF) + mix(root.astype(np.uint64))))
        joined = np.bincount(root, minlength=len(root))[root] > 1
        return list(zip(names[joined].tolist(), link[joined].tolist(), strict=True))

    rows = tiles.join(sets, ["set_id", "doc_id"])
    rows = rows.select("tile", "set_id", "shingles", "bitmap")
    return by_tile(rows, settle, "set_id long link long")


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links."""
    spark = docs.sparkSession
    shared_dir(spark)
    folder = new_run_dir(spark, "near-duplicates")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    described = saved(document_sets(docs, words, percent), "documents")
    sets = (
        described.where(F.col("set_id").isNotNull())
        .groupBy("set_id")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.first("n_shingles").alias("n_shingles"),
            F.count(F.lit(1)).alias("copies"),
        )
    )
    shared = saved(shared_ends(described, percent), "shared")

    def owned(members: DataFrame) -> DataFrame:
        """With the one document whose text stands for the set."""
        owner = F.coalesce("first_id", F.lit(NO_ID)).alias("doc_id")
        return members.join(sets.select("set_id", owner), "set_id")

    # Whole sets are gathered only for pairs that their bitmaps leave open.
    pairs = owned(shared.where(~F.col("many")).select("tile", "set_id"))
    pairs = possible_pairs(pairs, shingle_bitmaps(docs, pairs, words).drop("shingles"), percent)
    tiles = saved(pairs, "pairs")
    large = shared.where("many")
    if not large.isEmpty():
        tiles = tiles.unionByName(saved(family_tiles(large, percent), "families"))
    tiles = owned(tiles)
    links = saved(tile_links(tiles, shingle_bitmaps(docs, tiles, words), percent), "links")

    names = sets.select("set_id", "first_id", "copies")
    members = links.select(F.col("set_id").alias("person_id"), F.col("link").alias("key"))
    labels = connected_components(members.select("person_id").distinct(), members)
    joined = names.join(labels.withColumnRenamed("person_id", "set_id"), "set_id")
    # The hash as a second key lets Spark split the rows of a very large component.
    joined = joined.withColumn("hash", F.xxhash64("label"))
    first = joined.groupBy("label").agg(F.min("first_id").alias("component_id"))
    first = first.withColumn("hash", F.xxhash64("label"))
    components = names.join(
        joined.join(first, ["label", "hash"]).select("set_id", "component_id"), "set_id", "left"
    ).select("set_id", "copies", F.coalesce("component_id", "first_id").alias("component_id"))
    components = saved(components, "components")
    # Fewer than HOT texts have so many copies.  Those and blank texts stay out of the shuffle.
    hot = components.where(F.col("copies") * HOT > described.count())
    hot = hot.select("set_id", F.struct("component_id").alias("hot"))
    rows = described.select("doc_id", "n_shingles", "set_id").join(F.broadcast(hot), "set_id", "left")
    blank = F.col("set_id").isNull()
    settled = rows.where(blank | F.col("hot").isNotNull()).select(
        "doc_id", "n_shingles", F.when(blank, F.col("doc_id")).otherwise(F.col("hot.component_id")).alias("component_id")
    )
    others = rows.where(~blank & F.col("hot").isNull()).join(components, "set_id")
    return settled.unionByName(others.select("doc_id", "n_shingles", "component_id"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the component of near-duplicates that it belongs to."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
