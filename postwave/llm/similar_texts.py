"""Exact Jaccard similarity join of texts, and the groups its links form.

The distance ``1 - |A & B| / |A | B|`` of two shingle sets is a metric, and the
join partitions by pivots in two levels.

1. The first pivots are single shingles.  A text is equally near to each of its
   own shingles and at distance one from all others, so ties are broken by one
   global order, and a text's Voronoi region is that of its first shingle.  A
   linked text can lack only a bounded number of them, so a window of that many
   further regions also gets the text; every link has both ends in one region.
   The order puts shingles that many texts share last, which keeps regions small.
   Each text also has a histogram of its shingles' hashes.  Two histograms differ
   by no more than their sets do, so most pairs that share a passage but little
   else part here, and what is left of a region falls into smaller ones.
2. Regions that share texts are joined in one task as long as they are small.
   There, pivots are texts: a text is compared only where the distances to the
   pivots differ by no more than the threshold, and not within a group that
   already holds both.  Larger regions are cut into blocks that all hold one
   common pivot; only texts not joined to it meet the other blocks.

Equal shingle sets count as one text throughout, so copies cost nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.llm.words import distinct, mix, shingles, slices, word_hashes
from postwave.operators.graph import component_labels
from postwave.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# So many of the most shared shingles are ranked last; any number gives the same links.
RANKED_LAST = 200_000
# Texts of one first region whose histograms are compared; a larger region stays whole for the second level.
REGION_TEXTS = 4_000
# Shingles that one task compares at once; larger regions are cut into blocks.
BLOCK_SHINGLES = 1_500_000


def _count_shared(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Shingles found three times or more within one slice of texts, with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = np.sort(shingles(*word_hashes(part.column("text")), n)[0])
                start = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, np.int64)
                count = np.diff(start, append=len(found))
                often = count >= 3
                yield pa.record_batch({"shingle": found[start[often]].view(np.int64), "n": count[often]})
    return run


def _regions(n: int, percent: int, last: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text: the size, digest and histogram of its shingle set, and its window of pivots."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, rows = distinct(*shingles(*word_hashes(part.column("text")), n))
                size = np.bincount(rows, minlength=len(part)).astype(np.int64)
                end = np.cumsum(size)
                node = np.zeros(len(part), np.uint64)
                full = np.flatnonzero(size)
                if len(full):
                    at = end[full] - size[full]
                    node[full] = mix(np.add.reduceat(mix(found), at) ^ mix(np.bitwise_xor.reduceat(mix(found + np.uint64(1)), at)))
                window = size - -(-percent * size // 100) + (size > 0)
                # Copies within the slice need no regions of their own.
                _, first = np.unique(node, return_index=True)
                again = np.ones(len(part), bool)
                again[first] = False
                window[again] = 0
                all_found, all_rows = found, rows
                if len(found):
                    place = np.minimum(np.searchsorted(last, found), max(0, len(last) - 1))
                    shared = last[place] == found if len(last) else np.zeros(len(found), bool)
                    # Within a text: shingles of the common list last, the others by hash.
                    order = np.argsort(rows * 2 + shared, kind="stable")
                    found, rows = found[order], rows[order]
                    chosen = np.arange(len(found)) - (end - size)[rows] < window[rows]
                    found = found[chosen]
                # One bin for each eight shingles or fewer, as a power of two.
                bins = np.maximum(32, 1 << np.ceil(np.log2(np.maximum(1, size / 8))).astype(np.int64))
                base = np.cumsum(bins) - bins
                place = base[all_rows] + (mix(all_found) & (bins[all_rows] - 1).astype(np.uint64)).astype(np.int64)
                counts = np.minimum(255, np.bincount(place, minlength=int(bins.sum()))).astype(np.uint8)
                histogram = [counts[b : b + k].tobytes() if w else None for b, k, w in zip(base, bins, window, strict=True)]
                pivots = pa.ListArray.from_arrays(np.append(0, np.cumsum(window)).astype(np.int32), pa.array(found.view(np.int64)))
                yield pa.record_batch({
                    "id": part.column("id"), "text_hash": part.column("text_hash"), "n": size, "node": pa.array(node.view(np.int64), mask=size == 0),
                    "histogram": pa.array(histogram, pa.binary()), "pivots": pivots})
    return run


def _sets(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The sorted shingle set of each text as bytes, with its block key; copies within a task give one row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            new = [x not in seen and not seen.add(x) for x in batch.column("node").to_pylist()]
            for part in slices(batch.filter(pa.array(new, pa.bool_())), "text"):
                found, rows = distinct(*shingles(*word_hashes(part.column("text")), n))
                size = np.bincount(rows, minlength=len(part))
                cuts = np.split(found, np.cumsum(size)[:-1])
                yield pa.record_batch({
                    "region": part.column("region"), "blocks": part.column("blocks"), "pivot": part.column("pivot"), "node": part.column("node"),
                    "shingles": pa.array([c.tobytes() for c in cuts], pa.binary())})
    return run


def linked_groups(sets: list[np.ndarray], percent: int, queries: np.ndarray | None = None) -> np.ndarray:
    """The group of each set, as the index of one member, under all links between the sets.

    With ``queries`` (a mask), only links with such a set at one end count.
    """
    m = len(sets)
    group = np.arange(m)
    size = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    ids = np.unique(flat, return_inverse=True)[1]
    start = np.append(0, np.cumsum(size))
    mark = np.zeros(ids.max() + 1, bool)
    far = 1 - percent / 100 + 1e-9
    distances: list[np.ndarray] = []
    for i in range(m) if queries is None else np.flatnonzero(queries):
        others = (group != group[i]) & (100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i]))
        for d in distances:
            others &= np.abs(d - d[i]) <= far
        if not others.any():
            continue
        mark[ids[start[i] : start[i + 1]]] = True
        # A pivot's distances serve all later texts; beyond the first few, only the needed ones are measured.
        if len(distances) < 8:
            both = np.add.reduceat(mark[ids], start[:-1], dtype=np.int64)
            distances.append(1 - both / (size + size[i] - both))
        else:
            both = np.zeros(m, np.int64)
            for j in np.flatnonzero(others):
                both[j] = np.count_nonzero(mark[ids[start[j] : start[j + 1]]])
        mark[ids[start[i] : start[i + 1]]] = False
        hit = others & (100 * both >= percent * (size + size[i] - both))
        if hit.any():
            joined = np.isin(group, group[hit])
            group[joined] = group[i]
    return group


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys from sorted batches, whole also where a run spans batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if len(batch) == 0:
            continue
        k = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in keys])
        cuts = np.append(np.flatnonzero((k[:, 1:] != k[:, :-1]).any(axis=0)) + 1, len(batch))
        if held and any(held[-1].column(c)[-1] != batch.column(c)[0] for c in keys):
            yield pa.Table.from_batches(held)
            held = []
        at = 0
        for to in cuts:
            held.append(batch.slice(at, to - at))
            if to < len(batch):
                yield pa.Table.from_batches(held)
                held = []
            at = to
    if held:
        yield pa.Table.from_batches(held)


def near_histograms(histograms: list[bytes], size: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of indexes that connect all sets whose histograms allow a link."""
    bins = np.array([len(h) for h in histograms])
    pairs = []
    for width in np.unique(bins):
        # Linked sets differ in size by less than half, so their widths by one step at most.
        at = np.flatnonzero((bins == width) | (bins == 2 * width))
        if len(at) < 2:
            continue
        rows = np.stack([np.frombuffer(histograms[i], np.uint8).astype(np.int32).reshape(-1, width).sum(axis=0) for i in at])
        group = np.arange(len(at))
        for i in range(len(at) - 1):
            others = np.flatnonzero(group != group[i])
            both = size[at[others]] + size[at[i]]
            apart = np.abs(rows[others] - rows[i]).sum(axis=1)
            near = others[(100 + percent) * apart <= (100 - percent) * both]
            if len(near):
                pairs.extend((int(at[i]), int(at[j])) for j in near)
                group[np.isin(group, group[near])] = group[i]
    return pairs


def _near(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Connect the texts of each region whose histograms allow a link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = [], []
        for rows in _groups(batches, ["pivot"]):
            node, first = np.unique(rows["node"].to_numpy(), return_index=True)
            held = rows["histogram"].to_pylist()
            for i, j in near_histograms([held[k] for k in first], rows["n"].to_numpy()[first], percent):
                left.append(node[i])
                right.append(node[j])
            if len(left) > 10_000:
                yield pa.record_batch({"node": np.array(left), "low": np.array(right)})
                left, right = [], []
        yield pa.record_batch({"node": np.array(left, np.int64), "low": np.array(right, np.int64)})
    return run


def _near_texts(found: DataFrame, percent: int) -> DataFrame:
    """Edges ``node, low`` that connect at least all linked texts."""
    entries = found.select("node", F.explode("pivots").alias("pivot"))
    held = entries.groupBy("pivot").agg(
        F.min("node").alias("low"), F.max("node").alias("high"), F.count("node").alias("texts"),
        F.sum(F.hash("node").cast("long")).alias("a"), F.sum(F.hash("node", F.lit(1)).cast("long")).alias("b")).where("low < high")
    # Regions with the same texts are needed once.
    regions = held.groupBy("low", "high", "texts", "a", "b").agg(F.min("pivot").alias("pivot")).select("pivot", "low", "texts")
    members = entries.join(regions, "pivot").checkpoint()
    whole = members.where(F.col("texts") > REGION_TEXTS).where("node <> low").select("node", "low")
    histograms = found.where("histogram is not null").select("node", "n", "histogram").dropDuplicates(["node"])
    small = members.where(F.col("texts") <= REGION_TEXTS).select("pivot", "node").join(histograms, "node")
    near = small.repartition("pivot").sortWithinPartitions("pivot").mapInArrow(_near(percent), "node long, low long")
    return whole.unionByName(near).distinct()


def _join_blocks(percent: int, keys: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Link the texts of each block; ``rest`` marks those not joined to the region's pivot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, keys):
            node, first = np.unique(rows["node"].to_numpy(), return_index=True)
            payload = rows["shingles"]
            sets = [np.frombuffer(payload[int(i)].as_py(), np.uint64) for i in first]
            queries = None
            if "query" in rows.column_names:
                asked = np.unique(rows["node"].to_numpy()[rows["query"].to_numpy()])
                queries = np.isin(node, asked)
            group = linked_groups(sets, percent, queries)
            pivot = np.flatnonzero(node == rows["pivot"][0].as_py())
            rest = group != group[pivot[0]] if len(pivot) else np.ones(len(node), bool)
            yield pa.record_batch({"region": np.full(len(node), rows["region"][0].as_py()), "node": node, "root": node[group], "rest": pa.array(rest)})
    return run


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Edges ``node, root`` that connect exactly the linked texts of each region."""
    out = "region long, node long, root long, rest boolean"
    home = F.pmod(F.xxhash64("node"), F.col("blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    blocks = sets.withColumn("block", F.explode(F.when(F.col("node") == F.col("pivot"), every).otherwise(F.array(home))))
    keys = ["region", "block"]
    inside = blocks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_join_blocks(percent, keys), out).checkpoint()
    cut = sets.where("blocks > 1")
    if cut.isEmpty():
        return inside.select("node", "root")
    # Texts that a block did not join to the pivot meet every block, again in bounded parts.
    rest = inside.where("rest").select("region", "node").distinct()
    asked = cut.join(rest, ["region", "node"], "left_semi").withColumns({"part": home, "query": F.lit(True)})
    parts = asked.select("region", "part").distinct()
    asked = asked.withColumn("block", F.explode(every))
    rows = cut.withColumns({"block": home, "query": F.lit(False)}).join(parts, "region")
    keys = ["region", "block", "part"]
    across = rows.select(*asked.columns).unionByName(asked).repartition(*keys).sortWithinPartitions(*keys)
    return inside.select("node", "root").unionByName(across.mapInArrow(_join_blocks(percent, keys), out).select("node", "root"))


def _grouped(docs: DataFrame, doc_id: str, text: str, words: int, percent: int) -> DataFrame:
    """One row per document: ``id, text_hash, n, component`` and the group's smallest id, ``first_id``.

    ``component`` is null for texts without words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    shared = texts.select("text").mapInArrow(_count_shared(words), "shingle long, n long")
    top = shared.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(RANKED_LAST)
    last = np.sort(top.select("shingle").toArrow().column(0).to_numpy().view(np.uint64))

    schema = f"id {dict(texts.dtypes)['id']}, text_hash long, n long, node long, histogram binary, pivots array<long>"
    found = texts.mapInArrow(_regions(words, percent, last), schema).checkpoint()
    near = component_labels(_near_texts(found, percent), "node", "low")

    nodes = found.where("node is not null").groupBy("node").agg(F.min("id").alias("first_id"), F.min("text_hash").alias("text_hash"), F.max("n").alias("n"))
    members = near.join(nodes, "node").checkpoint()
    regions = members.groupBy(F.col("component").alias("region")).agg(
        (F.floor(F.sum("n") / BLOCK_SHINGLES) + 1).alias("blocks"), F.min("node").alias("pivot"))
    wanted = members.select(F.col("component").alias("region"), "node", "text_hash").join(regions, "region")
    sets = texts.select("text", "text_hash").join(wanted, "text_hash").select("region", "blocks", "pivot", "node", "text")
    sets = sets.mapInArrow(_sets(words), "region long, blocks long, pivot long, node long, shingles binary")
    links = _links(sets, percent)

    groups = component_labels(links.where("node <> root").distinct(), "node", "root")
    named = groups.join(nodes.select("node", "first_id"), "node")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("group_id"))
    linked = named.select("node", "component").join(smallest, "component")
    by_node = nodes.select("node", "first_id").join(linked, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), F.coalesce("group_id", "first_id").alias("first_id"))
    return found.select("id", "text_hash", "n", "node").join(by_node, "node", "left").select(
        "id", "text_hash", "n", "component", F.coalesce("first_id", "id").alias("first_id"))


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    A document's set holds its distinct ``words``-word shingles, or all words
    as one when it has fewer.  Two documents link when their sets have a
    Jaccard similarity of ``percent`` percent or more; ``component_id`` is the
    smallest id reachable by links.  Null texts and texts without words have
    an empty set, link with nothing and keep their own id.  Repeated rows and
    ids each keep a row; equal texts always share a component.  Shingles are
    compared by 64-bit hashes.
    """
    return _grouped(docs, doc_id, text, words, percent).select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.col("first_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of :func:`similar_groups`, the one with the smallest id, with all its columns.

    Documents without words all stay.  Of rows that repeat the kept id and
    text, one stays.
    """
    groups = _grouped(docs, doc_id, text, words, percent).where("component is not null")
    # The smallest id, and for repeated ids the text with the smallest hash.
    chosen = groups.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("_one")).select(
        F.col("_one.id").alias("_id"), F.col("_one.text_hash").alias("_hash"))
    # The documents travel as one column, so that theirs can have any names.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(doc_id).alias("_doc_id"), F.xxhash64(text).alias("_text_hash"),
                       (~F.coalesce(F.col(text), F.lit("")).rlike(r"[^\x20\x09-\x0D]")).alias("_wordless"))
    kept = rows.where("not _wordless").join(chosen, F.col("_doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left_semi")
    return kept.dropDuplicates(["_doc_id", "_text_hash"]).unionByName(rows.where("_wordless")).select("doc.*")
