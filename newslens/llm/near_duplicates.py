"""Near-duplicate documents by ProbMinHash signatures.

Every text is a weighted set of five-word shingles (weight: how often the
shingle occurs). Its signature samples shingles in proportion to their weight:
each shingle is a Poisson process whose arrivals land in random registers, and
each register keeps its earliest arrival. Two registers agree with the
probability Jaccard similarity of the two texts. Processes are followed only
until no later arrival can change a register.

Signatures are cut into bands. Texts that share a band meet in a bucket. Most
members of a large group are joined by comparing them with one leader; members
that are still apart are all compared with each other. Each comparison counts
the shared shingles exactly. Links are then followed transitively to classes.

Identical texts are one text throughout, so a page copied a million times costs
one comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.hashing import U64, mix, shingles
from newslens.llm.tables import written
from newslens.sources.work import checkpointed

#: Two texts at the least similarity share no band once in about 300,000 times.
BANDS = 42
ROWS = 6
SIMILARITY = 0.8

#: Members of a bucket that are compared pair by pair.
FEW = 4
#: Texts, and shingles of texts, in about half of what is compared at a time.
TEXTS = 256
ELEMENTS = 1 << 20
#: Shingles counted at a time; bounds a task's memory.
COLUMNS = 4096
#: Shingles whose arrivals are drawn together; bounds a task's memory.
TOGETHER = 1 << 17


def signatures(sets: list[np.ndarray], registers: int = BANDS * ROWS) -> np.ndarray:
    """ProbMinHash signatures, one row per multiset of shingle hashes (none may
    be empty)."""
    kept = np.zeros((len(sets), registers), U64)
    first = np.full(len(sets) * registers, np.inf)
    items, weights, owner = [], [], []
    for i, s in enumerate(sets):
        u, n = np.unique(s, return_counts=True)
        items.append(u)
        weights.append(n)
        owner.append(np.full(len(u), i))
    item, weight, own = map(np.concatenate, (items, weights, owner))
    at, flat, step = np.zeros(len(item)), kept.reshape(-1), 0
    while len(item):
        step += 1
        draw = mix(item + U64(step * 0xD1342543DE82EF95 & (1 << 64) - 1))
        # The upper 40 bits give the waiting time, the lower 24 the register.
        at = at - np.log(((draw >> U64(24)).astype(np.float64) + 0.5) / (1 << 40)) / weight
        slot = own * registers + ((draw & U64(0xFFFFFF)) % U64(registers)).astype(np.int64)
        np.minimum.at(first, slot, at)
        won = first[slot] == at
        flat[slot[won]] = item[won]
        live = at < first.reshape(len(sets), registers).max(axis=1)[own]
        item, weight, own, at = item[live], weight[live], own[live], at[live]
    return kept


def band_hashes(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One bucket number per text and band."""
    parts = signature.reshape(len(signature), bands, -1)
    out = np.tile(np.arange(bands, dtype=U64), (len(signature), 1))
    for j in range(parts.shape[2]):
        out = mix(out * U64(0x9E3779B97F4A7C15) + parts[:, :, j])
    return out.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def signed(ids, digests, sets):
        some = [i for i, s in enumerate(sets) if len(s)]
        bands: list = [None] * len(sets)
        if some:
            for i, b in zip(some, band_hashes(signatures([sets[i] for i in some]))):
                bands[i] = b
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "digest", "bands"])

    for batch in batches:
        ids, digests, sets, size = [], [], [], 0
        for i, d, t in zip(*(batch.column(c) for c in ("doc_id", "digest", "text"))):
            ids.append(i.as_py())
            digests.append(d.as_py())
            sets.append(shingles(t.as_py() or ""))
            size += len(sets[-1])
            if size > TOGETHER:
                yield signed(ids, digests, sets)
                ids, digests, sets, size = [], [], [], 0
        if ids:
            yield signed(ids, digests, sets)


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles as a set: the second occurrence of one is an element of its
    own, so that shared elements count shared weight."""
    for batch in batches:
        for d, t in zip(batch.column("digest"), batch.column("text")):
            s = np.sort(shingles(t.as_py() or ""))
            new = np.diff(s, prepend=s[:1] + U64(1)) != 0
            start = np.maximum.accumulate(np.where(new, np.arange(len(s)), 0))
            nth = (np.arange(len(s)) - start).astype(U64)
            e = np.unique((mix(s + nth) >> U64(32)).astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array([d.as_py()], pa.binary()), pa.array([e], pa.list_(pa.int32()))], ["digest", "elements"])


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every end of the undirected edges ``a, b``: the least
    node that can be reached. Roots spread to neighbours and then jump to their
    own roots, so long chains need few passes."""
    both = checkpointed(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct())
    roots = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")))
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        spread = roots.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        jump = roots.select(F.col("node").alias("via"), F.col("root").alias("next"))
        new = checkpointed(spread.join(jump, "via").select("node", "old", F.least("via", "next").alias("root")))
        roots = new.select("node", "root")
        if new.where("root <> old").isEmpty():
            return roots


def _alike(pairs: DataFrame, elements: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``digest, lead`` that are at least that similar."""
    pairs = pairs.join(elements.select(F.col("digest").alias("lead"), F.col("elements").alias("x")), "lead")
    pairs = pairs.join(elements.select("digest", F.col("elements").alias("y")), "digest")
    # Lengths alone rule out many pairs before their elements are compared.
    x, y, both = F.size("x"), F.size("y"), F.size(F.array_intersect("x", "y"))
    fits = F.least(x, y) >= similarity * F.greatest(x, y)
    alike = F.when(fits, both >= similarity * (x + y - both)).otherwise(False)
    return checkpointed(pairs.where(alike).select("digest", "lead"))


def _first_ends(links: DataFrame) -> DataFrame:
    """``digest, root``: where following the links ``digest, lead``, of which
    every text has at most one, ends. Each pass doubles the steps taken."""
    links = links.select("digest", F.col("lead").alias("root"))
    while True:
        on = links.select(F.col("digest").alias("root"), F.col("root").alias("next"))
        links = checkpointed(links.join(on, "root", "left").select(
            "digest", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            return links.select("digest", "root")


def _forest(link: np.ndarray) -> list[tuple[int, int]]:
    """Of the links of a square matrix, as few as join the same texts."""
    left, out = np.ones(len(link), bool), []
    for start in range(len(link)):
        todo = [start] if left[start] else []
        left[start] = False
        for i in todo:
            new = np.flatnonzero(link[i] & left).tolist()
            left[new] = False
            out += [(i, j) for j in new]
            todo += new
    return out


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share."""
    own = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, item, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    some = count > 1
    own, item = own[some[item]], (np.cumsum(some) - 1)[item[some[item]]]
    order = np.argsort(item, kind="stable")
    own, item = own[order], item[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(some.sum()), COLUMNS):
        a, z = np.searchsorted(item, [low, low + COLUMNS])
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[own[a:z], item[a:z] - low] = 1
        both += has @ has.T
    return both


def _compared(tile: pa.Table, similarity: float) -> pa.Table:
    """Links ``a, b`` that join the texts of a tile as all its links would."""
    tile = tile.combine_chunks()
    sets = [np.asarray(e.values) for e in tile["elements"]]
    size, both = np.array([len(s) for s in sets]), _shared(sets).astype(np.float64)
    root = np.unique(np.array(tile["root"].to_pylist(), object), return_inverse=True)[1]
    link = (both >= similarity * (size[:, None] + size - both)) & (root[:, None] != root)
    ends = np.array(_forest(link), np.int64).reshape(-1, 2)
    return pa.table({"a": tile["digest"].take(pa.array(ends[:, 0])), "b": tile["digest"].take(pa.array(ends[:, 1]))})


def _tiles(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """``bucket, tile, digest, root``: every two texts of a bucket that are of
    different roots meet in a tile of bounded size. Members are dealt to
    chunks, and each two chunks are a tile. Large classes have chunks of their
    own, which need not meet each other."""
    share = F.greatest(F.lit(ELEMENTS // TEXTS), F.col("n")).cast("long")
    members = members.join(sizes, "digest").withColumn("share", share)
    classes = members.groupBy("bucket", "root").agg(F.sum("share").alias("share"))
    classes = classes.withColumn("own", F.when(F.col("share") >= ELEMENTS, F.col("root")).otherwise(F.lit(b"")))
    chunks = checkpointed(classes.groupBy("bucket", "own").agg(F.ceil(F.sum("share") / ELEMENTS).alias("chunks")))
    dealt = members.join(classes.select("bucket", "root", "own"), ["bucket", "root"]).join(chunks, ["bucket", "own"]).select(
        "bucket", "digest", "root", F.struct("own", F.pmod(F.xxhash64("digest"), "chunks").alias("nth")).alias("chunk"))
    every = chunks.select("bucket", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("nth"))
    every = every.select("bucket", F.struct("own", "nth").alias("chunk"))
    low, high = every.withColumnRenamed("chunk", "low"), every.withColumnRenamed("chunk", "high")
    # A chunk of small classes also meets itself, in case it is the only one.
    meet = (F.col("low") <= F.col("high")) & ((F.col("low.own") != F.col("high.own")) | (F.col("low.own") == F.lit(b"")))
    tiles = low.join(high, "bucket").where(meet).withColumn("tile", F.struct("low", "high"))
    tiles = tiles.select("bucket", "tile", F.explode(F.array_distinct(F.array("low", "high"))).alias("chunk"))
    return dealt.join(tiles, ["bucket", "chunk"]).select("bucket", "tile", "digest", "root")


def _links(members: DataFrame, elements: DataFrame, similarity: float) -> DataFrame:
    """Verified links ``a, b`` that join all texts which links within buckets
    join.

    First every text is compared with the foremost leader it meets. Leaders are
    the texts that meet the most others over all buckets: the original of many
    edited copies is one, although its copies may be too far apart to match each
    other. This joins most of a large group. Then every two members of a bucket
    that are still apart are compared: in small buckets pair by pair, in others
    many at a time."""
    met = members.groupBy("digest").agg(F.sum("size").alias("met"))
    members = checkpointed(members.join(met, "digest").select("bucket", "digest", F.struct(-F.col("met"), F.xxhash64("digest"), "digest").alias("order")))
    first = members.groupBy("bucket").agg(F.min("order").alias("first"))
    pairs = members.join(first, "bucket").groupBy("digest").agg(F.min("first").alias("first"))
    found = _alike(pairs.select("digest", F.col("first.digest").alias("lead")).where("digest <> lead"), elements, similarity)
    members = members.join(_first_ends(found), "digest", "left").select(
        "bucket", "digest", F.coalesce("root", "digest").alias("root"))
    apart = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("root").alias("x"), F.max("root").alias("y"))
    members = checkpointed(members.join(apart.where("x <> y").select("bucket", "size"), "bucket"))
    few = members.where(F.col("size") <= FEW).select("bucket", "digest", "root")
    other = few.select("bucket", F.col("digest").alias("lead"), F.col("root").alias("lead_root"))
    pairs = few.join(other, "bucket").where("digest < lead and root <> lead_root").select("digest", "lead").distinct()
    found = found.union(_alike(pairs, elements, similarity)).select(F.col("digest").alias("a"), F.col("lead").alias("b"))
    many = members.where(F.col("size") > FEW).drop("size")
    tiles = _tiles(many, elements.select("digest", F.size("elements").alias("n"))).join(elements, "digest")
    return found.union(tiles.groupBy("bucket", "tile").applyInArrow(
        lambda tile: _compared(tile, similarity), "a binary, b binary"))


def text_classes(docs: DataFrame, *, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, digest, class_id`` for every row of ``docs`` (``doc_id, text``;
    other columns are ignored).

    ``class_id`` is the least ``doc_id`` among all documents that are linked,
    directly or through others, by a similarity of at least ``similarity``.
    Equal texts are always linked, also empty ones. A null text is linked to
    nothing: its class is its own id and its digest is null. Texts of one to
    four words are one shingle, so they match only texts of the same words."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.md5("text")).alias("digest"), "text")
    signed = written(docs.mapInArrow(_sign, "doc_id long, digest binary, bands array<long>"), "signatures")
    texts = signed.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("least"), F.first("bands").alias("bands"))
    members = texts.select("digest", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    open_ = written(members.join(shared, "bucket"), "buckets")
    wanted = open_.select("digest").distinct()
    elements = written(
        docs.select("digest", "text").join(wanted.hint("shuffle_hash"), "digest", "left_semi")
        .mapInArrow(_elements, "digest binary, elements array<int>").dropDuplicates(["digest"]), "shingles")
    roots = components(_links(open_, elements, similarity))
    least = texts.select("digest", "least")
    ids = roots.join(least, F.col("node") == F.col("digest")).groupBy("root").agg(F.min("least").alias("linked"))
    linked = roots.join(ids, "root").select(F.col("node").alias("digest"), "linked")
    classes = least.join(linked, "digest", "left").select("digest", F.coalesce("linked", "least").alias("class"))
    return signed.select("doc_id", "digest").join(classes, "digest", "left").select(
        "doc_id", "digest", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("class")).alias("class_id"))


def one_per_class(docs: DataFrame, *, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without near copies: of each class the row with the least
    ``doc_id`` stays, and one of it if that row is repeated. Rows with a null
    text all stay. All columns are kept as they are."""
    kept = checkpointed(text_classes(docs, similarity=similarity).where(
        "digest is not null and doc_id <=> class_id").groupBy("doc_id", "digest").count())
    names = docs.columns
    key, mine = F.unhex(F.md5("text")), "_kept_"
    tagged = docs.withColumn(f"{mine}digest", key)
    pick = kept.select(F.col("doc_id").alias(f"{mine}id"), F.col("digest").alias(f"{mine}d"), F.col("count").alias(f"{mine}n"))
    same = (F.col(f"{mine}digest") == F.col(f"{mine}d")) & F.col("doc_id").eqNullSafe(F.col(f"{mine}id"))
    once = tagged.join(pick.where(f"{mine}n = 1"), same, "left_semi")
    out = once.select(names).union(docs.where("text is null").select(names))
    if kept.where("count > 1").isEmpty():
        return out
    again = tagged.join(pick.where(f"{mine}n > 1"), same, "left_semi")
    return out.union(again.dropDuplicates(["doc_id", f"{mine}digest"]).select(names))
