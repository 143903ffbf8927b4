"""Exact similarity join of documents by the Jaccard distance of their word shingles.

Jaccard distance is a metric, so documents can be joined region by region:

1. Every single shingle is a pivot, and a document lies nearest to the shingles it holds. Two
   documents within the threshold differ in so few shingles that they share several of their first
   ones in any fixed order of all shingles (``_shared_least``). Frequent shingles come last in that
   order, so a passage that many documents quote does not draw them together.
2. The few documents around a rare shingle become neighbours when they share enough such regions.
   Around a shingle with more than ``REGION_ROWS`` documents, one of them is the pivot of all.
3. Neighbours compare sketches of ``SKETCH_BITS`` bits instead of texts. Sketches never differ in more
   bits than the sets do in shingles, so a pair whose sketches differ too much is not linked. What
   remains connected is a cell; each document is in at most one, and its text moves there once.
4. A cell with more than ``CELL_ROWS`` documents chooses further pivots among its own. Each document
   goes to the nearest one and, by the triangle inequality, also to every pivot at most twice the
   threshold distance farther away, so no linked pair is parted. This repeats while it helps. In a
   cloud that lies too close together to be parted, all documents linked with the pivot that has most
   links are one group already; only the others are compared, with each other and with the group.
5. Small cells are compared exactly, by counting shared shingles, inside one task each.

Documents with the same shingle set are one node from the start: copies are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakebatch.llm.hashing import mix, ngram_hashes, text_chunks, word_hashes
from lakebatch.llm.links import component_labels
from lakebatch.llm.words import let
from lakebatch.operators.graph import connected_components
from lakebatch.session import checkpoint_dir

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
# For every so many shingles, linked documents have to share one more of their first ones.
SHARED_PART = 40
# Documents around one shingle that are paired directly.
REGION_ROWS = 32
# Documents, and their shingles in total, compared at once in a task; pivots a larger cell is split around.
CELL_ROWS = 2048
CELL_SHINGLES = 1 << 22
PIVOTS = 8
SKETCH_BITS = 4096
# Shingle frequencies are counted in this many hash buckets: a fixed size for any corpus.
BUCKETS = 1 << 18
# Texts to compare are marked in this many hash buckets, so that most others need not be shuffled.
MARKS = 1 << 20

_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[[9, 10, 11, 12, 13, 32]] = False


def _shingle_lists(column: pa.Array) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """For runs of rows: every row's shingle hashes in text order, repeats included."""
    for start, end, data, offsets in text_chunks(column):
        words, first = word_hashes(data, offsets, _WORD_BYTES)
        grams = ngram_hashes(words, SHINGLE_WORDS)
        rows = []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            rows.append(ngram_hashes(words[a:b], b - a) if b - a < SHINGLE_WORDS else grams[a:b - SHINGLE_WORDS + 1])
        yield start, end, rows


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, rows in _shingle_lists(batch.column(0)):
            counts += np.bincount((np.concatenate(rows) % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["bucket", "n"])


def shingle_frequencies(texts: DataFrame) -> np.ndarray:
    """How far above the mean each bucket of shingles is, as a power of two (0: at most twice)."""
    counted = texts.mapInArrow(_count_buckets, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS)
    counts[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return np.log2(np.maximum(counts / max(counts.mean(), 1), 1)).astype(np.uint8)


def _shared_least(n: int) -> int:
    """How many of their first shingles two linked documents share at least, whatever the other one's size."""
    return 1 + n // SHARED_PART


def _needed(a: Column, b: Column, percent: int) -> Column:
    """How many of their first shingles two linked sets of ``a`` and ``b`` shingles share at least.

    Linked sets have ``common`` shingles in common. The first k common ones, in the order of all
    shingles, are among the first ``size - common + k`` of either set.
    """
    common = F.ceil(percent * (a + b) / (100 + percent) - 1e-9)
    return F.least(*[common - F.ceil(percent * n / 100 - 1e-9) + 1 + F.floor(n / SHARED_PART) for n in (a, b)]).cast("int")


def _node(row: np.ndarray) -> int | None:
    """A key of a set of shingles; none for the empty set."""
    return int(mix(np.array([row.sum(dtype=np.uint64) + np.uint64(len(row))], np.uint64)).view(np.int64)[0]) if len(row) else None


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's number of different shingles and the key of their set."""
    for batch in batches:
        for start, end, rows in _shingle_lists(batch.column("text")):
            rows = [np.unique(row) for row in rows]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(name).slice(start, end - start) for name in ("id", "text_key")),
                pa.array([len(row) for row in rows], pa.int64()), pa.array([_node(row) for row in rows], pa.int64()),
            ], ["id", "text_key", "n_shingles", "node"])


def _prefixes(frequency: np.ndarray, percent: int):
    """The first shingles of each set in the order of all shingles; sets a task has seen are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = {None}
        for batch in batches:
            for _, _, rows in _shingle_lists(batch.column("text")):
                sizes, nodes, prefixes = [], [], []
                for row in rows:
                    row = np.unique(row)
                    n, node = len(row), _node(row)
                    if node not in seen:
                        seen.add(node)
                        order = np.argsort(frequency[(row % np.uint64(BUCKETS)).astype(np.int64)], kind="stable")
                        prefixes.append(row[order[:n - -(-percent * n // 100) + _shared_least(n)]].view(np.int64))
                        sizes.append(n)
                        nodes.append(node)
                lengths = np.cumsum([0, *map(len, prefixes)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()),
                    pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *prefixes]))),
                ], ["node", "n", "prefix"])
    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, rows in _shingle_lists(batch.column("text")):
            rows = [np.unique(row) for row in rows]
            lengths = np.cumsum([0, *map(len, rows)])
            yield pa.RecordBatch.from_arrays([
                batch.column("node").slice(start, end - start),
                pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate(rows).view(np.int64), pa.int64())),
            ], ["node", "shingles"])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each set: how often shingles fall on each of ``SKETCH_BITS`` places, odd or even."""
    seen: set[int | None] = {None}
    for batch in batches:
        for _, _, rows in _shingle_lists(batch.column("text")):
            nodes, sizes, sketches = [], [], []
            for row in rows:
                row = np.unique(row)
                node = _node(row)
                if node not in seen:
                    seen.add(node)
                    odd = np.bincount((row % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
                    nodes.append(node)
                    sizes.append(len(row))
                    sketches.append(np.packbits(odd.astype(np.uint8)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), pa.array(sketches, pa.binary())], ["node", "n", "sketch"]
            )


def _tree(nodes: np.ndarray, linked: np.ndarray) -> pa.Table:
    """A link from each node to the first one of its component in the matrix ``linked``."""
    label = component_labels(linked)
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return pa.table({"src": pa.array(nodes[moved], pa.int64()), "dst": pa.array(nodes[label[moved]], pa.int64())})


def _compare_sketches(percent: int):
    """Join the nodes of a neighbourhood whose sketches allow a link."""
    def run(table: pa.Table) -> pa.Table:
        nodes, kept = np.unique(table["node"].to_numpy(), return_index=True)
        sizes = table["n"].to_numpy()[kept].astype(np.float32)
        packed = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH_BITS // 8)[kept]
        signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
        differing = (SKETCH_BITS - signs @ signs.T) / 2
        total = sizes[:, None] + sizes[None, :]
        near = differing <= total * np.float32((100 - percent) / (100 + percent)) + np.float32(0.01)
        near &= 100 * np.minimum(sizes[:, None], sizes[None, :]) >= percent * np.maximum(sizes[:, None], sizes[None, :])
        return _tree(nodes, near)
    return run


def _link_cell(percent: int):
    """Compare all documents of one cell exactly; return a tree of links for each component."""
    def run(table: pa.Table) -> pa.Table:
        nodes, kept = np.unique(table["node"].to_numpy(), return_index=True)
        texts = table["text"].combine_chunks().take(pa.array(kept))
        sets = [np.unique(row) for _, _, rows in _shingle_lists(texts) for row in rows]
        lengths = np.array([len(row) for row in sets])
        tokens, columns, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(nodes)), lengths)
        shared = uses > 1
        place = np.cumsum(shared) - 1
        owner, columns = owner[shared[columns]], place[columns[shared[columns]]]
        order = np.argsort(columns, kind="stable")
        owner, columns = owner[order], columns[order]
        # counts stay exact in single precision: a set has far fewer than 2**24 shingles
        overlap = np.zeros((len(nodes), len(nodes)), np.float32)
        step = 4096
        for low in range(0, int(shared.sum()), step):
            a, b = np.searchsorted(columns, (low, low + step))
            held = np.zeros((len(nodes), min(step, int(shared.sum()) - low)), np.float32)
            held[owner[a:b], columns[a:b] - low] = 1
            overlap += held @ held.T
        union = lengths[:, None] + lengths[None, :] - overlap
        return _tree(nodes, 100.0 * overlap >= percent * union)
    return run


def _neighbourhoods(prefixes: DataFrame, percent: int) -> DataFrame:
    """(cell, node) so that every linked pair of nodes meets in a cell."""
    # one shuffle serves both the choice of pivots and the join with them
    held = prefixes.select("node", "n", F.explode("prefix").alias("shingle")).repartition("shingle")
    regions = held.groupBy("shingle").agg(
        F.min("node").alias("cell"), F.max("node").alias("last"), F.count("*").alias("size"), F.min("n").alias("least"), F.max("n").alias("most")
    )
    # two sets of too different sizes cannot be linked
    regions = regions.where((F.col("cell") != F.col("last")) & ((F.col("size") > 2) | (100 * F.col("least") >= percent * F.col("most"))))
    members = held.join(regions.select("shingle", "cell", "size"), "shingle").select("shingle", "cell", "size", "node", "n").checkpoint()

    def later(rows: Column, a: Column, i: Column) -> Column:
        fitting = F.filter(F.slice(rows, i + 2, REGION_ROWS), lambda b: 100 * F.least(a["n"], b["n"]) >= percent * F.greatest(a["n"], b["n"]))
        return F.transform(fitting, lambda b: F.struct(
            a["node"].alias("cell"), b["node"].alias("node"), _needed(a["n"], b["n"], percent).alias("needed")
        ))

    few = members.where(F.col("size") <= REGION_ROWS).groupBy("shingle").agg(F.array_sort(F.collect_set(F.struct("node", "n"))).alias("rows"))
    pairs = few.select(F.explode(let(F.col("rows"), lambda rows: F.flatten(F.transform(rows, lambda a, i: later(rows, a, i))))).alias("pair"))
    pairs = pairs.groupBy("pair.cell", "pair.node", "pair.needed").agg(F.count("*").alias("shared")).where("shared >= needed")
    edges = pairs.select("cell", "node").unionByName(
        members.where((F.col("size") > REGION_ROWS) & (F.col("cell") != F.col("node"))).select("cell", "node")
    ).distinct().checkpoint()
    merged = connected_components(edges, "cell", "node")
    small = merged.groupBy("component").agg(F.count("*").alias("size")).where(F.col("size") <= CELL_ROWS).select("component")
    merged = merged.join(small, "component").select(F.col("component").alias("cell"), "node").checkpoint()
    single = edges.join(merged.select("node"), "node", "left_anti")
    return merged.unionByName(single).unionByName(single.select("cell", F.col("cell").alias("node")).distinct()).checkpoint()


def _blocks(rows: Column) -> Column:
    """How many blocks that many documents make, two of which are compared at once."""
    return F.greatest(F.lit(1), F.ceil(rows * 2 / CELL_ROWS)).cast("int")


def _draw(node: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(node, F.lit("block")), blocks).cast("int")


def _refine(neighbourhoods: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """(cell, node): documents still connected after comparing sketches, each in one cell."""
    sizes = neighbourhoods.groupBy("cell").agg(F.count("*").alias("size"))
    # a neighbourhood too large for a task is compared two blocks at a time
    blocks = F.when(F.col("size") <= CELL_ROWS, 1).otherwise(_blocks(F.col("size")))
    mine = _draw(F.col("node"), F.col("blocks"))
    parts = (
        neighbourhoods.join(sizes, "cell").withColumn("blocks", blocks).withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cell", F.struct(F.least("mine", "other").alias("a"), F.greatest("mine", "other").alias("b")).alias("part"), "node")
    )
    near = parts.join(sketches, "node").select("cell", "part", "node", "n", "sketch").groupBy("cell", "part").applyInArrow(
        _compare_sketches(percent), "src long, dst long"
    )
    return connected_components(near).select(F.col("component").alias("cell"), "node").checkpoint()


def _split_cells(cells: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame | None]:
    """Divide large cells around pivots.

    Takes (cell, node, n) and returns (cell, part, node) groups small enough to compare, and the links
    found on the way, if any cell was large.
    """
    window = 2 * (1 - percent / 100) + 1e-9
    done, links, depth = [], [], 0
    while True:
        sizes = cells.groupBy("cell").agg(F.count("*").alias("size"), F.sum("n").alias("shingles"))
        large = sizes.where((F.col("size") > CELL_ROWS) | ((F.col("size") > 2) & (F.col("shingles") > CELL_SHINGLES))).checkpoint()
        done.append(cells.join(large, "cell", "left_anti").select("cell", F.struct(F.lit(0).alias("a"), F.lit(0).alias("b")).alias("part"), "node"))
        if large.isEmpty():
            break
        wanted = sets.join(cells.join(large, "cell", "left_semi").select("node").distinct(), "node").checkpoint()
        # the members with the smallest hashes are the pivots
        ranked = cells.join(large, "cell").select("cell", "node", F.xxhash64("node", F.lit(depth)).alias("draw"))
        drawn = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy("draw", "node")))
        drawn = drawn.where(F.col("rank") <= PIVOTS).checkpoint()
        pivots = drawn.join(wanted, "node").groupBy("cell").agg(F.collect_list(F.struct("rank", "shingles")).alias("pivots"))

        def distance(p: Column) -> Column:
            common = F.size(F.array_intersect("shingles", p["shingles"]))
            return let(F.struct(common.alias("common"), (F.size("shingles") + F.size(p["shingles"]) - common).alias("all")), lambda c: F.struct(
                (1 - c["common"] / c["all"]).alias("d"), (100 * c["common"] >= percent * c["all"]).alias("linked"), p["rank"].alias("rank")
            ))

        near = (
            cells.join(large.withColumnRenamed("shingles", "weight"), "cell").join(wanted, "node").join(pivots, "cell")
            .select("cell", "size", "weight", "node", "n", F.transform("pivots", distance).alias("near")).checkpoint()
        )
        placed = (
            near.select("cell", "size", "node", "n", F.explode(F.filter("near", lambda p: p["d"] <= F.array_min("near")["d"] + window)).alias("home"))
            .select("cell", "size", "node", "n", F.xxhash64("cell", "home.rank", F.lit(depth)).alias("child")).checkpoint()
        )
        parted = (
            placed.groupBy("cell", "size", "child").agg(F.count("*").alias("rows"))
            .groupBy("cell", "size").agg(F.sum("rows").alias("rows"), F.max("rows").alias("most"))
            .select("cell", ((F.col("rows") <= 2 * F.col("size")) & (F.col("most") <= 0.75 * F.col("size"))).alias("helps")).checkpoint()
        )
        found, rest = _settle(near.join(parted.where("not helps"), "cell"), drawn)
        links.append(found)
        done.append(rest)
        cells = placed.join(parted.where("helps").select("cell"), "cell").select(F.col("child").alias("cell"), "node", "n")
        depth += 1
    return reduce(DataFrame.unionByName, done), reduce(DataFrame.unionByName, links) if links else None


def _settle(clouds: DataFrame, pivots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join each cloud around the pivot with most links; returns those links and what is left to compare.

    Members linked with the pivot are one group and need no comparison with each other. Blocks of the
    others meet every block of the cloud.
    """
    linked = clouds.select("cell", F.explode(F.filter("near", lambda p: p["linked"])["rank"]).alias("rank"))
    centre = linked.groupBy("cell", "rank").agg(F.count("*").alias("links")).groupBy("cell").agg(F.max_by("rank", F.struct("links", "rank")).alias("centre"))
    placed = clouds.join(centre, "cell").withColumn(
        "loose", ~F.exists("near", lambda p: p["linked"] & (p["rank"] == F.col("centre")))
    ).checkpoint()
    heart = pivots.select("cell", F.col("rank").alias("centre"), F.col("node").alias("dst"))
    links = placed.where("not loose").join(heart, ["cell", "centre"]).select(F.col("node").alias("src"), "dst")
    counts = placed.where("loose").groupBy("cell").agg(F.count("*").alias("others"), F.sum("n").alias("other_weight"))
    blocks = lambda rows, weight: F.greatest(_blocks(F.col(rows)), F.ceil(F.col(weight) * 2 / CELL_SHINGLES).cast("int"))
    left = placed.join(counts, "cell").select(
        "cell", "node", "loose", blocks("size", "weight").alias("all_blocks"), blocks("others", "other_weight").alias("loose_blocks")
    )
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    part = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    met = F.transform(every("loose_blocks"), lambda a: part(a, _draw(F.col("node"), F.col("all_blocks"))))
    meets = F.transform(every("all_blocks"), lambda b: part(_draw(F.col("node"), F.col("loose_blocks")), b))
    rest = left.select("cell", F.explode(F.when(F.col("loose"), F.array_union(met, meets)).otherwise(met)).alias("part"), "node")
    return links, rest


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are runs of characters other than space and tab to carriage return, with A-Z in lower
    case. A text of fewer words is one shingle. Null and empty texts, and texts of white space,
    have no shingles and are linked with nothing.

    Returns one row per input row, repeated rows included: (``id``, ``text_key`` a hash of the text,
    ``n_shingles``, ``grp`` a key of the group or null without shingles, ``component_id`` the smallest
    non-null id in the group). A row without shingles has its own id as ``component_id``.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = texts.mapInArrow(_nodes, f"id {id_type}, text_key long, n_shingles long, node long").checkpoint()
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.min("id").alias("first_id"), F.min("text_key").alias("text_key"), F.any_value("n_shingles").alias("n_shingles")
    ).checkpoint()
    frequency = shingle_frequencies(texts.select("text"))
    cells = _neighbourhoods(texts.select("text").mapInArrow(_prefixes(frequency, percent), "node long, n int, prefix array<long>"), percent)

    def texts_of(keys: DataFrame) -> DataFrame:
        """The texts with the given keys and few others, marked so that most need not be shuffled."""
        mark = F.pmod("text_key", F.lit(MARKS)).cast("int").alias("mark")
        return texts.select("text_key", "text", mark).join(F.broadcast(keys.select(mark).distinct()), "mark", "left_semi")

    keys = nodes.select("node", "text_key", F.col("n_shingles").alias("n"))
    close = keys.join(cells.select("node").distinct(), "node").checkpoint()
    sketches = texts_of(close).select("text").mapInArrow(_sketches, "node long, n int, sketch binary").dropDuplicates(["node"])
    cells = _refine(cells, sketches, percent).join(keys, "node").checkpoint()

    # copies are merged before the shuffle, so a text that fills the corpus moves once per task
    distinct_texts = texts_of(cells).groupBy("text_key").agg(F.any_value("text").alias("text"))
    keys = cells.select("node", "text_key")
    sets = distinct_texts.join(keys, "text_key").select("node", "text").mapInArrow(_sets, "node long, shingles array<long>")
    groups, found = _split_cells(cells.select("cell", "node", "n"), sets, percent)
    links = groups.join(keys, "node").join(distinct_texts, "text_key").select("cell", "part", "node", "text").groupBy("cell", "part").applyInArrow(
        _link_cell(percent), "src long, dst long"
    )
    if found is not None:
        links = links.unionByName(found)
    components = connected_components(links)
    labelled = nodes.select("node", "first_id").join(components, "node")
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labelled = labelled.join(smallest, "component").select("node", "component", "component_id")
    alone = nodes.select("node", "first_id")
    named = alone.join(labelled, "node", "left").select(
        "node", F.coalesce("component", "node").alias("grp"), F.coalesce("component_id", "first_id").alias("component_id")
    )
    return rows.join(named, "node", "left").select(
        "id", "text_key", "n_shingles", "grp",
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """The input without near copies: of each group the row with the smallest id stays.

    Among equal ids the smallest text hash decides; of wholly repeated (id, text) rows one stays.
    Rows without shingles all stay. Null ids come last. All columns are kept as they are.
    """
    groups = near_copy_groups(docs, id_col, text_col, percent)
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")
    kept = groups.where("grp is not null").groupBy("grp").agg(F.min(order).alias("row"))
    counted = groups.where("grp is not null").groupBy("id", "text_key").agg((F.count("*") > 1).alias("repeated"))
    kept = kept.select("row.id", "row.text_key").join(
        counted.select(F.col("id").alias("i"), F.col("text_key").alias("k"), "repeated"),
        F.col("id").eqNullSafe(F.col("i")) & (F.col("text_key") == F.col("k")),
    ).select("i", "k", "repeated")
    empty = groups.where("grp is null").select(F.col("id").alias("i"), F.col("text_key").alias("k"), F.lit(False).alias("repeated")).distinct()
    marked = docs.alias("d").join(
        kept.unionByName(empty).alias("kept"),
        F.col(f"d.{id_col}").eqNullSafe(F.col("kept.i"))
        & (F.xxhash64(F.coalesce(F.col(f"d.{text_col}"), F.lit(""))) == F.col("kept.k")),
    )
    once = marked.where("not kept.repeated").select("d.*")
    return once.unionByName(marked.where("kept.repeated").select("d.*").dropDuplicates([id_col, text_col]))
