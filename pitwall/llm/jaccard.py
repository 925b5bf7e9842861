"""Similarity join of documents by the Jaccard similarity of their word n-gram sets, with prefix trees.

How links are found without comparing all documents:

1. n-grams get one global order, rare ones first, from counts of all documents
   (kept in a table of fixed size, so unrelated n-grams may share a count; any
   order gives the same links, a good one makes them cheap).
2. Two sets that are similar enough must share an n-gram among the first few of
   each. Documents of similar size that share one meet at the least of them,
   their hub. Equal sets are one document here. Short parity bitmaps then drop
   those whose sets differ too much from all others that they meet.
3. Where documents meet, their sets go into a prefix tree, common n-grams first.
   A set is searched in the tree before it joins it: overlap with a branch is
   counted once for all sets below, branches that can't reach the similarity
   with their remaining n-grams are left out, and so are those that are already
   connected to the set. What comes out are the links of a spanning forest.
4. A hub with many documents is split into blocks that each hold the hub.
   Documents that their block doesn't connect to it are compared with all others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.features import Block, blocks, word_ngrams
from pitwall.llm.stored import stored
from pitwall.operators.graph import link_components

_COUNTERS = 1 << 20
_PIECES = 64
_CLASSES = 256
_SLOTS = 1 << 20


def _shingles(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of all n-grams by text; a shorter text is one n-gram by itself."""
    owner, words = block.words()
    texts, hashes = word_ngrams(owner, words, n)
    size = np.bincount(owner, minlength=block.size)
    for k in range(1, n):
        if (size == k).any():
            few = size[owner] == k
            more, short = word_ngrams(owner[few], words[few], k)
            texts, hashes = np.append(texts, more), np.append(hashes, short)
    order = np.argsort(texts, kind="stable")
    return texts[order], hashes[order]


def shingle_sets(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for _, block in blocks(texts):
        owner, hashes = _shingles(block, n)
        cuts = np.searchsorted(owner, np.arange(block.size + 1))
        for i in range(block.size):
            own = np.sort(hashes[cuts[i] : cuts[i + 1]])
            yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def _marks(own: np.ndarray, percent: int) -> tuple[int, int]:
    """Two fingerprints of a set. The low bits of the first are its size class: similar sets are at most one class apart."""
    size = int(np.log(max(len(own), 1)) / -np.log(percent / 100)) if percent < 100 else 0
    mark = own.sum(dtype=np.uint64) & np.uint64(2**64 - _CLASSES) | np.uint64(size % _CLASSES)
    check = ((own >> np.uint64(7)) * (own | np.uint64(1))).sum(dtype=np.uint64)
    return int(mark.view(np.int64)), int(check.view(np.int64))


def _parity(own: np.ndarray) -> bytes:
    """A bit for each slot of a hash table, set if an odd number of members fall there; at least as many slots as members.

    Members that two sets share cancel out when their bitmaps are added, so these differ in no more bits than the sets do.
    """
    slots = 1 << max(6, int(len(own) - 1).bit_length())
    odd = np.bincount((own & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _possible(sizes: np.ndarray, bitmaps: list[bytes], percent: int) -> np.ndarray:
    """Which sets could be similar enough to another one, by their bitmaps."""
    width = min(map(len, bitmaps))
    bits = np.zeros((len(bitmaps), width), np.uint8)
    for i, bitmap in enumerate(bitmaps):
        bits[i] = np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint8).reshape(-1, width), axis=0)
    found = np.zeros(len(bitmaps), bool)
    for i in range(len(bitmaps) - 1):
        apart = np.bitwise_count(bits[i + 1 :] ^ bits[i]).sum(1, dtype=np.int64)
        near = (100 + percent) * apart <= (100 - percent) * (sizes[i + 1 :] + sizes[i])
        found[i] |= near.any()
        found[i + 1 :] |= near
    return found


def _whole_groups(batches: Iterator[pd.DataFrame], cell: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows sorted by ``cell`` in frames that hold whole groups only, and where the groups start (the last start is the end)."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = rows[cell].to_numpy()
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1))) if len(rows) else np.zeros(1, int)
        if starts[-1]:
            yield rows.iloc[: starts[-1]], starts
        rest = rows.iloc[starts[-1] :].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest, np.array([0, len(rest)])


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(_COUNTERS - 1)).astype(np.int64)


def _count(texts: DataFrame, n: int) -> np.ndarray:
    """How often n-grams occur in all texts, in a table of ``_COUNTERS`` numbers."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            for _, block in blocks(batch["text"].tolist()):
                seen += np.bincount(_counter(_shingles(block, n)[1]), minlength=_COUNTERS)
        parts = [zlib.compress(part.tobytes(), 1) for part in seen.reshape(_PIECES, -1)]
        yield pd.DataFrame({"piece": range(_PIECES), "counts": parts})

    def total(part: pd.DataFrame) -> pd.DataFrame:
        added = sum(np.frombuffer(zlib.decompress(counts), np.int64) for counts in part["counts"])
        return pd.DataFrame({"piece": part["piece"][:1], "counts": [added.tobytes()]})

    kind = "piece int, counts binary"
    found = texts.mapInPandas(partial, kind).groupBy("piece").applyInPandas(total, kind).collect()
    counts = np.zeros((_PIECES, _COUNTERS // _PIECES), np.int64)
    for piece, part in found:
        counts[piece] = np.frombuffer(part, np.int64)
    return counts.ravel()


def _rare_first(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return hashes[np.argsort(counts[_counter(hashes)], kind="stable")]


class _Branch:
    """Sets that share ``path``; ``least`` and ``most`` are their sizes, ``one`` is any of them."""

    __slots__ = ("path", "children", "least", "most", "one", "connected", "ends")

    def __init__(self, path: np.ndarray, one: int, size: int):
        self.path, self.one, self.least, self.most = path, one, size, size
        self.children: dict[int, _Branch] = {}
        self.connected, self.ends = True, -1


def tree_links(sets: list[np.ndarray], counts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of positions in ``sets`` that connect whatever is linked, directly or through others, and no more.

    Sets are linked if 100 * common >= percent * united. They must be distinct and not empty.
    """
    known, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    place = np.empty(len(known), np.int64)
    local = np.bincount(inverse)
    place[np.lexsort((known, counts[_counter(known)], -local))] = np.arange(len(known))
    cuts = np.cumsum([len(s) for s in sets])[:-1]
    paths = [np.sort(p) for p in np.split(place[inverse], cuts)]

    group = list(range(len(sets)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    links, root, inside = [], _Branch(np.zeros(0, np.int64), -1, 0), np.zeros(len(known), bool)
    for x, path in enumerate(paths):
        size = len(path)
        inside[path] = True
        open_branches = [(branch, 0, 0) for branch in root.children.values()]
        while open_branches:
            branch, depth, common = open_branches.pop()
            if branch.connected and find(branch.one) == find(x):
                continue
            depth += len(branch.path)
            common += int(np.count_nonzero(inside[branch.path]))
            if branch.ends >= 0 and 100 * common >= percent * (size + depth - common) and find(branch.ends) != find(x):
                links.append((branch.ends, x))
                group[find(x)] = find(branch.ends)
            if branch.children:
                left = size - int(np.searchsorted(path, branch.path[-1], side="right"))
                other = min(max(depth + left, branch.least), branch.most)
                best = common + min(left, other - depth)
                if 100 * best >= percent * (size + other - best):
                    open_branches += [(child, depth, common) for child in branch.children.values()]
        inside[path] = False
        _insert(root, path, x, lambda a, b: find(a) == find(b))
    return links


def _insert(root: _Branch, path: np.ndarray, x: int, same) -> None:
    node, size = root, len(path)
    while True:
        child = node.children.get(int(path[0]))
        if child is None:
            leaf = _Branch(path, x, size)
            leaf.ends = x
            node.children[int(path[0])] = leaf
            return
        shared = min(len(path), len(child.path))
        differ = np.flatnonzero(path[:shared] != child.path[:shared])
        if len(differ):
            shared = int(differ[0])
        if shared < len(child.path):
            upper = _Branch(child.path[:shared], child.one, size)
            upper.least, upper.most, upper.connected = child.least, child.most, child.connected
            child.path = child.path[shared:]
            upper.children[int(child.path[0])] = child
            node.children[int(path[0])] = upper
            child = upper
        child.least, child.most = min(child.least, size), max(child.most, size)
        child.connected = child.connected and same(child.one, x)
        path = path[shared:]
        if not len(path):
            child.ends = x
            return
        node = child


def _meet(members: DataFrame, texts: DataFrame, cell: list[str], n: int, percent: int, counts) -> DataFrame:
    """Join the documents of each cell (columns ``cell`` and id): links as (size, hub, a, b), documents not connected to the hub with null b."""

    def links(size: int, hub: int, ids: np.ndarray, texts: list[str]) -> list[tuple]:
        order = np.argsort(ids, kind="stable")
        order = order[np.append(True, np.diff(ids[order]) != 0)]
        ids = ids[order]
        sets = list(shingle_sets([texts[i] for i in order], n))
        found = [(int(ids[a]), int(ids[b])) for a, b in tree_links(sets, counts.value, percent)]
        near, grown = {hub}, True
        while grown:
            before = len(near)
            for a, b in found:
                if a in near or b in near:
                    near |= {a, b}
            grown = len(near) > before
        return [(size, hub, a, b) for a, b in found] + [(size, hub, int(i), None) for i in ids if int(i) not in near]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, starts in _whole_groups(batches, cell):
            yield emit(rows, starts)

    def emit(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        sizes, hubs, ids, texts, out = *(rows[c].to_numpy() for c in ("size", "hub", "id")), rows["text"].tolist(), []
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            out += links(int(sizes[a]), int(hubs[a]), ids[a:b], texts[a:b])
        return pd.DataFrame(out, columns=["size", "hub", "a", "b"]).astype({"size": "int64", "hub": "int64", "a": "int64", "b": "Int64"})

    # Most texts meet no other. Their ids' slots, a table of bounded size, keep them out of the join.
    slot = F.pmod(F.hash("id"), F.lit(_SLOTS))
    wanted = members.select(slot.alias("slot")).distinct()
    texts = texts.withColumn("slot", slot).join(F.broadcast(wanted), "slot", "left_semi").drop("slot")
    rows = members.join(texts, "id").repartition(*cell).sortWithinPartitions(*cell)
    return rows.mapInPandas(run, "size long, hub long, a long, b long")


def similar_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 4, percent: int = 85, block: int = 400,
    few: int = 5_000_000,
) -> DataFrame:
    """For each document its ``key``, n_shingles and component_id, the least key that links lead to.

    Two documents are linked if their sets of ``n``-word shingles have at least
    ``percent`` hundredths of their union in common. Words end at ASCII white
    space; A-Z count as a-z. A text of fewer words is one shingle; a null text
    or one without words has none, is linked with nothing and is its own
    component. Keys are longs and name one text each; rows with a null key are
    left out, repeated rows come out as often as they go in. Other columns are
    ignored. Up to ``few`` links are put together in one task, more in rounds over all.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).filter("id is not null")
    counts = spark.sparkContext.broadcast(_count(texts.select("text"), n))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(len(own), *_marks(own, percent), _parity(own)) for own in shingle_sets(batch["text"].tolist(), n)]
            yield pd.DataFrame(rows, columns=["n_shingles", "mark", "check", "parity"]).assign(id=batch["id"].to_numpy())

    def firsts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for own in shingle_sets(batch["text"].tolist(), n):
                if len(own):
                    first = _rare_first(own, counts.value)[: len(own) - -(-percent * len(own) // 100) + 1]
                    rows.append((_marks(own, percent)[0], first.view(np.int64)))
            yield pd.DataFrame(rows, columns=["mark", "first"]).astype({"mark": "int64"})

    same = ["n_shingles", "mark", "check"]
    known = stored(texts.mapInPandas(sets, "id long, n_shingles long, mark long, check long, parity binary"), "sets")
    least = known.filter("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("least"))
    owners = stored(known.drop("parity").join(least, same, "left").select("id", "n_shingles", "mark", "least"), "owners")
    distinct = known.drop("check").join(owners.filter("id = least").select("id").distinct(), "id", "left_semi")

    # Equal sets have one mark, so here they count once. The rare different sets with one mark just meet as well.
    first = texts.select("text").mapInPandas(firsts, "mark long, first array<long>").select("mark", F.explode("first").alias("shingle"))
    shared = first.groupBy("shingle").agg(F.min("mark").alias("hub"), F.max("mark").alias("last")).filter("hub < last")
    near = stored(first.join(shared.drop("last"), "shingle").select("hub", "mark").distinct(), "near")
    members = stored(_cells(near, distinct, block, percent), "members")
    sizes = members.groupBy("size", "hub").agg(F.ceil(F.count("id") / block).cast("int").alias("blocks"))
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    one = F.array(F.pmod(F.hash("id"), "blocks"))
    placed = members.join(sizes, ["size", "hub"]).withColumn(
        "block", F.explode(F.when(F.col("id") == F.col("hub"), everywhere).otherwise(one))
    )
    cell = ["size", "hub", "block"]
    found = stored(_meet(placed.select(*cell, "id"), texts, cell, n, percent, counts), "links")

    apart = found.filter("b is null").select("size", "hub", F.col("a").alias("id")).join(sizes.filter("blocks > 1"), ["size", "hub"])
    parts = apart.groupBy("size", "hub").agg(F.ceil(F.count("id") / block).cast("int").alias("parts"))
    left = apart.join(parts, ["size", "hub"]).select(
        "size", "hub", F.explode(everywhere).alias("block"), F.pmod(F.hash("id"), "parts").alias("part"), "id"
    )
    each = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    right = placed.join(parts, ["size", "hub"]).select("size", "hub", "block", each, "id")
    rest = _meet(left.union(right), texts, [*cell, "part"], n, percent, counts)
    links = stored(found.union(rest).filter("b is not null").select("a", "b"), "pairs")
    components = _components(links, few).withColumnRenamed("id", "least")
    return owners.drop("mark").join(components, "least", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "least", "id").alias("component_id")
    )


def _components(links: DataFrame, few: int) -> DataFrame:
    """(id, component_id) for every id in ``links``: the least id it is connected to.

    A link takes 16 bytes, so a bounded number of them fits into one task; that
    saves the many small shuffles of a search over all machines.
    """
    if links.count() > few:
        return link_components(links)

    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = np.concatenate([np.zeros((0, 2), np.int64), *(b.to_numpy(np.int64) for b in batches)])
        ids, places = np.unique(pairs, return_inverse=True)
        a, b = places.reshape(-1, 2).T
        top = np.arange(len(ids))
        while (top[a] != top[b]).any():
            one, other = top[a], top[b]
            np.minimum.at(top, one, other)
            np.minimum.at(top, other, one)
            while (top[top] != top).any():
                top = top[top]
        yield pd.DataFrame({"id": ids, "component_id": ids[top]})

    return links.coalesce(1).mapInPandas(connect, "id long, component_id long")


def _cells(near: DataFrame, sets: DataFrame, block: int, percent: int) -> DataFrame:
    """(size, hub, id): who meets where, from (hub, mark) rows. The hub of a cell is its least id.

    Similar sets are in one size class or in neighbouring ones, so a cell holds
    the sets of class ``size`` and those of the class below, if both or several
    of the upper class are there. Cells of more than ``block`` documents stay whole.
    """
    own = F.col("mark").bitwiseAND(_CLASSES - 1)
    near = near.withColumn("own", own).withColumn("size", F.explode(F.array("own", (F.col("own") + 1) % _CLASSES)))
    used = near.groupBy("size", "hub").agg(
        F.min("mark").alias("first"), F.max("mark").alias("last"), F.bool_or(F.col("own") == F.col("size")).alias("upper"),
        F.count("mark").alias("members"),
    )
    used = used.filter("first < last and upper").select("size", "hub", "members")
    near = near.join(used, ["size", "hub"]).select("size", "hub", "mark", "members").join(sets, "mark").drop("mark")

    def possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, starts in _whole_groups(batches, ["size", "hub"]):
            sizes, bitmaps = rows["n_shingles"].to_numpy(), rows["parity"].tolist()
            keep = np.concatenate([_possible(sizes[a:b], bitmaps[a:b], percent) for a, b in zip(starts[:-1], starts[1:], strict=True)])
            yield rows.loc[keep, ["size", "hub", "id"]]

    small = near.filter(F.col("members") <= block).drop("members").repartition("size", "hub").sortWithinPartitions("size", "hub")
    large = near.filter(F.col("members") > block).select("size", "hub", "id")
    near = stored(small.mapInPandas(possible, "size long, hub long, id long").union(large), "cells")
    least = near.groupBy("size", "hub").agg(F.min("id").alias("least"))
    return near.join(least, ["size", "hub"]).select("size", F.col("least").alias("hub"), "id").distinct()
