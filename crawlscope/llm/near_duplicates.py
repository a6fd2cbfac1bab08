"""Near-duplicate documents: an exact Jaccard join on word shingles, up to connected components.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.75.  A document of ``n`` shingles then has at most
``p - 1 = n - ceil(0.75 n)`` shingles that its partner lacks.

*Which documents can have a partner.*  In any one order of all shingles, a
prefix of ``p - 1 + l`` shingles holds at least ``l`` that the partner has too.
A first pass takes the shingles below a fixed hash from every document, a
second one all shingles of those that pass.  Little but real copies remains.

*Prefixes with several matches.*  The rest is indexed by its rarest shingles.
Each document chooses ``l`` by cost: a longer prefix means more index entries
to read, but two documents must then share more of them before their whole
sets are compared.

*Groups.*  Documents with a common prefix shingle meet at the hub of that
shingle, the one among them that shares most with others.  Copies of one text
have one or a few hubs between them, so each text travels a few times, not once
per partner.  Large groups are dealt to tasks in blocks, every two blocks
meeting once, so that no task holds more than two of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.components import components
from crawlscope.llm.storage import stored
from crawlscope.llm.textbytes import chunks, shingles

REGION = 0.35
# What comparing two whole sets costs, in index entries read.
COMPARISON = 8
MATCHES = np.array([1, 2, 4, 8, 16, 32])
# A block of a large group holds about this many documents, or this many shingles if that is less.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 500_000
SHARD_BYTES = 64 << 20
LEAST_SHARDS = 64
# Words of 64 bits in the filter that rules out texts before they are shuffled.
FILTER_WORDS = 1 << 20


def _overlap(n: np.ndarray | int) -> np.ndarray | int:
    """Fewest shingles that a set of ``n`` shares with any partner: 0.75 n, rounded up."""
    return (3 * n + 3) // 4


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, texts in chunks(column, lower=True):
        hashes, begins = shingles(texts)
        for k in range(len(begins) - 1):
            yield np.unique(hashes[begins[k] : begins[k + 1]])


def _pieces(rows: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``size`` at a time."""
    for batch in rows:
        yield from (batch.slice(k, size) for k in range(0, len(batch), size))


def _once(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop rows (node, text, ...) whose node the task has passed on before."""
    seen = np.zeros(0, np.int64)
    for batch in rows:
        nodes, first = np.unique(batch.column(0).to_numpy(), return_index=True)
        new = ~np.isin(nodes, seen)
        seen = np.concatenate([seen, nodes[new]])
        yield batch.take(pa.array(np.sort(first[new])))


def _packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Binary values, each holding ``values`` from one edge to the next."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _prefixes(region: float, shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deal the prefix shingles of each document to shards, packed by document."""
    limit = np.uint64(min(int(region * 2**64), 2**64 - 1))

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(_once(rows), 2500):
            nodes = batch.column(0).to_numpy()
            sets = list(_sets(batch.column(1)))
            size = np.array([len(s) for s in sets], np.int64)
            cut = np.array([np.searchsorted(s, limit, "right") for s in sets], np.int64)
            need = cut - (size - _overlap(size))
            free = np.flatnonzero((need <= 0) & (size > 0))  # too short a prefix to tell
            grams = np.concatenate([s[:c] for s, c in zip(sets, cut)] or [np.zeros(0, np.uint64)])
            owner = np.repeat(np.arange(len(sets)), cut)
            shard = (grams % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            grams, owner, shard = grams[order], owner[order], shard[order]
            new = np.flatnonzero(np.diff(owner, prepend=-1).astype(bool) | np.diff(shard, prepend=-1).astype(bool))
            runs = np.diff(np.append(new, len(owner)))
            own, of = owner[new], shard[new]
            ids, first = np.unique(of, return_index=True)
            edges = np.append(first, len(of))
            bounds = np.append(new[first], len(grams)) if len(new) else np.zeros(1, np.int64)
            ids, edges, bounds = np.append(ids, len(nodes) % shards), np.append(edges, len(of) + len(free)), np.append(bounds, len(grams))
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), _packed((grams >> np.uint64(20)).astype(np.uint32), bounds),
                _packed(np.append(nodes[own], nodes[free]), edges),
                _packed(np.append(runs, np.zeros(len(free))).astype(np.int32), edges),
                _packed(np.append(need[own], np.zeros(len(free))).astype(np.int32), edges),
            ], ["shard", "grams", "nodes", "runs", "need"])

    return run


def _shared(table: pa.Table) -> pa.Table:
    """For each document of a shard: how many of its shingles another document has too."""
    grams, nodes, runs, need = (
        np.frombuffer(b"".join(table[c].to_pylist()), kind)
        for c, kind in (("grams", np.uint32), ("nodes", np.int64), ("runs", np.int32), ("need", np.int32))
    )
    kinds, number = np.unique(nodes, return_inverse=True)
    needed = np.zeros(len(kinds), np.int64)
    needed[number] = need
    owner = np.repeat(number, runs)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    first = np.flatnonzero(np.diff(grams.astype(np.int64), prepend=-1))
    many = np.diff(np.append(first, len(grams)))
    unlike = np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first) if len(first) else first
    common = np.repeat(unlike, many).astype(bool)
    shared = np.bincount(owner[common], minlength=len(kinds))
    kept = (shared > 0) | (needed <= 0)
    return pa.table({"node": kinds[kept], "shared": shared[kept], "need": needed[kept]})


def _candidates(texts: DataFrame, region: float, shards: int) -> DataFrame:
    """Documents (``node``) whose prefix has enough shared shingles."""
    dealt = texts.select("node", "text").mapInArrow(
        _prefixes(region, shards), "shard long, grams binary, nodes binary, runs binary, need binary"
    )
    counts = dealt.groupBy("shard").applyInArrow(_shared, "node long, shared long, need long")
    total = counts.groupBy("node").agg(F.sum("shared").alias("shared"), F.min("need").alias("need"))
    return total.filter("shared >= need").select("node")


def _likely_texts(texts: DataFrame, likely: DataFrame) -> DataFrame:
    """The distinct texts whose ``node`` is in ``likely``.

    A Bloom filter drops most others before the shuffle.  It has at most
    ``FILTER_WORDS`` rows, so it can be broadcast whatever the number of
    documents; the more it holds, the more texts pass it on to the exact join.
    """
    word = (F.col("node").bitwiseAND(F.lit(FILTER_WORDS - 1))).alias("word")
    bits = F.expr("shiftleft(1L, cast(shiftright(node, 32) & 63 as int)) | shiftleft(1L, cast(shiftright(node, 40) & 63 as int))")
    words = likely.groupBy(word).agg(F.bit_or(bits).alias("bits"))
    passed = texts.withColumn("word", word).join(F.broadcast(words), "word").filter(F.col("bits").bitwiseAND(bits) == bits)
    once = passed.select("node", "text").mapInArrow(_once, "node long, text string")
    return once.join(likely, "node", "left_semi").dropDuplicates(["node"])


def _index(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every shingle of each document (node, text), with the size of its set."""
    for batch in _pieces(rows, 500):
        sets = list(_sets(batch.column(1)))
        size = np.array([len(s) for s in sets], np.int64)
        own = np.repeat(np.arange(len(sets)), size)
        grams = np.concatenate(sets or [np.zeros(0, np.uint64)])
        columns = (grams.view(np.int64), batch.column(0).to_numpy()[own], size[own].astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "node", "n"])


def _chosen_matches(often: np.ndarray, n: int) -> tuple[int, int]:
    """Matches to ask for, and the prefix length for them, of a set of ``n`` whose shared shingles are ``often`` used.

    ``often`` is in ascending order; the shingles that no other document has come before it.
    """
    first = len(often) - _overlap(n)  # prefix length, less the matches asked for
    matches = MATCHES[first + MATCHES <= len(often)]
    entries = np.cumsum(often)[first + matches - 1]
    # At most entries / matches documents can share that many.
    best = int(np.argmin(entries + COMPARISON * entries / matches))
    return int(matches[best]), int(first + matches[best])


def _prefix(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The prefix of each document (node, n, shared: how often each shingle is used, and its hash)."""
    for batch in rows:
        matches, prefixes, ties = [], [], []
        for n, shared in zip(batch.column(1).to_pylist(), batch.column(2)):
            often, gram = (shared.values.field(k).to_numpy() for k in (0, 1))
            ties.append(int(often.sum()))
            if len(often) < _overlap(n):
                matches.append(0)
                prefixes.append(gram[:0])
                continue
            order = np.lexsort((gram, often))
            need, length = _chosen_matches(often[order], n)
            matches.append(need)
            prefixes.append(gram[order[:length]])
        arrays = [batch.column(0), batch.column(1), pa.array(matches, pa.int32()), pa.array(ties, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(arrays, ["node", "n", "matches", "ties", "prefix"])


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many values every two of the sets have in common."""
    k = len(sets)
    own = np.repeat(np.arange(k), [len(s) for s in sets])
    _, value, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(value, kind="stable")
    own, often = own[order], often[value[order]]
    out = np.zeros((k, k), np.float32)
    # Frequent values by matrix products, rare ones pair by pair.
    dense = often * 16 > k
    members = own[dense & (often > 1)]
    _, column = np.unique(value[order][dense & (often > 1)], return_inverse=True)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        part = slice(*np.searchsorted(column, [first, first + 2048]))
        has = np.zeros((k, 2048), np.float32)
        has[members[part], column[part] - first] = 1
        out += has @ has.T
    for size in np.unique(often[~dense & (often > 1)]):
        members = own[~dense & (often == size)].reshape(-1, size)
        for some in np.array_split(members, len(members) * size * size // 4_000_000 + 1):
            pairs = some[:, :, None] * k + some[:, None, :]
            out += np.bincount(pairs.ravel(), minlength=k * k).reshape(k, k)
    return out


def _group_links(table: pa.Table) -> pa.Table:
    """Links between the documents of a group (node, n, matches, prefix, text), as one of each component to the others."""
    table = table.combine_chunks()
    node, n, matches = (table[c].to_numpy() for c in ("node", "n", "matches"))
    met = _common([p.values.to_numpy() for p in table["prefix"]])
    likely = (met >= np.minimum.outer(matches, matches)) & (4 * np.minimum.outer(n, n) >= 3 * np.maximum.outer(n, n))
    np.fill_diagonal(likely, False)
    some = np.flatnonzero(likely.any(1))
    if not len(some):
        return pa.table({"a": node[:0], "b": node[:0]})
    texts = table["text"].combine_chunks().take(pa.array(some))
    both = _common(list(_sets(texts)))
    node, n = node[some], n[some]
    linked = likely[np.ix_(some, some)] & (7 * both >= 3 * np.add.outer(n, n))
    np.fill_diagonal(linked, True)
    root = np.arange(len(some))
    while True:
        least = np.where(linked, root, len(some)).min(1)
        least = np.minimum(least, least[least])
        if np.array_equal(least, root):
            break
        root = least
    far = root != np.arange(len(some))
    return pa.table({"a": node[far], "b": node[root[far]]})


def _groups(prefixes: DataFrame) -> DataFrame:
    """``node``, and the group in which it meets others: a hub and two of the hub's blocks."""
    entries = prefixes.select("node", "n", "ties", F.explode("prefix").alias("gram"))
    hubs = entries.groupBy("gram").agg(F.max(F.struct("ties", "node")).alias("hub"), F.count("*").alias("many"))
    hubs = hubs.filter("many > 1").select("gram", F.col("hub.node").alias("hub"))
    members = entries.join(hubs, "gram").select("hub", "node", "n").distinct()
    size = F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n") / BLOCK_SHINGLES)
    blocks = members.groupBy("hub").agg(F.ceil(size).cast("int").alias("blocks"), F.count("*").alias("many")).filter("many > 1")
    members = members.join(blocks, "hub").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))
    )
    members = members.withColumn("other", F.explode(other))
    return members.select("node", "hub", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def _roots(texts: DataFrame) -> DataFrame:
    """``node`` and ``root`` of the components that all links between ``texts`` (node, text) make."""
    entries = texts.select("node", "text").mapInArrow(_index, "gram long, node long, n int")
    often = entries.groupBy("gram").agg(F.count("*").alias("often")).filter("often > 1")
    shared = entries.join(often, "gram").groupBy("node").agg(F.first("n").alias("n"), F.collect_list(F.struct("often", "gram")).alias("shared"))
    prefixes = shared.mapInArrow(_prefix, "node long, n int, matches int, ties long, prefix array<long>").filter("matches > 0")
    prefixes = stored(prefixes, "copy-prefixes")
    groups = stored(_groups(prefixes), "copy-groups")
    full = prefixes.drop("ties").join(texts.select("node", "text"), "node")
    met = groups.join(full, "node").groupBy("hub", "low", "high")
    return components(stored(met.applyInArrow(_group_links, "a long, b long"), "copy-links"))


def _sizes(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        sizes = pa.array([len(s) for s in _sets(batch.column(2))], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sizes], ["__key", "node", "n_shingles"])


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest key among the documents reachable by
    links.  Words are compared without regard to ASCII case.  A text of fewer
    than five words is one shingle; null texts and texts without words have
    none and link with nothing.
    """
    rows = docs.select(F.col(key).alias("__key"), F.xxhash64(text).alias("node"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    key_type = rows.schema["__key"].dataType.simpleString()
    sized = stored(rows.mapInArrow(_sizes, f"__key {key_type}, node long, n_shingles long"), "copy-sizes")
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = max(LEAST_SHARDS, size // SHARD_BYTES)

    texts = rows.select("node", "text")
    likely = stored(_candidates(texts, REGION, shards), "copy-candidates")
    likely_texts = stored(_likely_texts(texts, likely), "copy-texts")
    core = likely_texts.join(stored(_candidates(likely_texts, 1.0, shards), "copy-candidates"), "node")
    roots = _roots(stored(core, "copy-core"))

    joined = sized.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = joined.filter("n_shingles > 0").groupBy("root").agg(F.min("__key").alias("least"))
    component = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("__key"))
    return joined.join(least, "root", "left").select(F.col("__key").alias(key), "n_shingles", component.alias("component_id"))
