"""A tamper-evident manifest of a table: one hash tree per group of records,
and one more over the groups.

The records of a group are the leaves, in order. Every run of 16 nodes has the
SHA-256 of their joined digests as its parent, until one node is left. Spark
deals each tree out in aligned blocks of three levels (up to 4096 nodes). The
block roots are the leaves of the next blocks above, so no task ever holds a
whole tree, however many records one group has.

The tree is persistent. A record that arrives with another digest starts a new
version, which copies only the nodes above that record and shares all others.
Inside its block the version copies at most three ancestors, then it continues
with those above the block, whose siblings :func:`_climb` has prepared.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.tables import join_listed, written
from newslens.operators.align import ordered_index

FAN = 16
BLOCK = FAN**3
#: Digests left and right of a node in its run, joined.
BESIDE = "array<struct<left:string,right:string>>"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a record: per column its length in UTF-8 bytes, a colon and
    the value as text, or ``-`` for null."""
    def part(c):
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Block:
    """Up to three levels of a tree over neighbouring nodes. ``of`` is the
    number of nodes on the lowest level of the whole tree: a tree with fewer
    levels than a block ends inside it."""

    def __init__(self, digests: list[str], of: int):
        self.levels = [digests]
        while of > 1 and len(self.levels) <= 3:
            below = self.levels[-1]
            self.levels.append([_hash("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
            of = -(-of // FAN)

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def beside(self, at: int) -> list[tuple[str, str]]:
        """The digests left and right of node ``at`` and of its ancestors."""
        out = []
        for level in self.levels[:-1]:
            first = at - at % FAN
            out.append(("".join(level[first:at]), "".join(level[at + 1 : first + FAN])))
            at //= FAN
        return out


def copied_path(digest: str, beside: list[tuple[str, str]]) -> list[str]:
    """The nodes that a version with this leaf copies, from the leaf to the root."""
    path = [digest]
    for left, right in beside:
        path.append(_hash(left + path[-1] + right))
    return path


def _sorted(nodes: pa.Table) -> dict[str, list]:
    return nodes.sort_by("position").to_pydict()


def _block_roots(nodes: DataFrame) -> DataFrame:
    """One row per block: its place among the blocks of its tree, and its root."""
    def roots(key, rows):
        found = _sorted(rows)
        of = found["of"][0]
        return pa.table({"tree": [key[0].as_py()], "of": [-(-of // BLOCK)], "position": [key[1].as_py()],
                         "digest": [Block(found["digest"], of).root]})

    by_block = nodes.select("tree", "of", "position", "digest").groupBy("tree", F.expr(f"position div {BLOCK}"))
    return by_block.applyInArrow(roots, "tree string, of long, position long, digest string")


def _climb(nodes: DataFrame) -> DataFrame:
    """For every node (``tree, of, position, digest``) the digests ``beside``
    its way to the top of its tree, and that ``top``."""
    if (nodes.agg(F.max("of")).first()[0] or 0) <= 1:
        return nodes.select("tree", "position", F.array().cast(BESIDE).alias("beside"), F.col("digest").alias("top"))

    def ways(_key, rows, above):
        found, upper = _sorted(rows), above.to_pylist()[0]
        block, rest = Block(found["digest"], found["of"][0]), [(x["left"], x["right"]) for x in upper["beside"]]
        beside = [[{"left": a, "right": b} for a, b in block.beside(i) + rest] for i in range(len(found["digest"]))]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": found["tree"], "position": found["position"], "beside": pa.array(beside, kind),
                         "top": [upper["top"]] * len(beside)})

    above = _climb(written(_block_roots(nodes), "manifest-nodes"))
    return nodes.select("tree", "of", "position", "digest").groupBy("tree", F.expr(f"position div {BLOCK}")).cogroup(
        above.groupBy("tree", "position")).applyInArrow(ways, f"tree string, position long, beside {BESIDE}, top string")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``position`` in its ``tree``, from 0, and the number of
    rows ``of`` that tree."""
    placed = ordered_index(rows, order, ["tree"], name="position").withColumn("position", F.col("position") - 1)
    return join_listed(placed, written(placed.groupBy("tree").agg(F.count(F.lit(1)).alias("of")), "manifest-sizes"), "tree")


def manifest(records: DataFrame, *, group: str = "source", key: str = "doc_id") -> DataFrame:
    """Place every record in the manifest and check it as it was received.

    ``records`` has the columns ``group``, ``key``, ``leaf`` (the digest of the
    record as published) and ``received`` (its digest as it arrived; null means
    unchanged). Groups are ordered bytewise with null first, records by key with
    null first, and records of one key by digest. Other columns are ignored.

    Returns, per record, ``key``, ``leaf``, the group's ``subroot``, the
    manifest's ``root``, ``proof_sha256`` (the digest of all siblings on the way
    to the root), ``copied`` (the nodes of the version that the received record
    starts, from leaf to root), ``folded_root`` (the last of them) and whether
    this is ``verified`` as the root. An empty table gives an empty result.
    """
    # A null group sorts before all others, the empty name included.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _numbered(records.select(tree.alias("tree"), F.col(key).alias("key"), F.col("leaf").alias("digest"),
                                      "received"), ["key", "digest"])
    ways = written(_climb(written(_block_roots(leaves), "manifest-nodes")), "manifest-ways")

    tops = ways.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("top").alias("digest"))
    groups = _numbered(tops, ["group"])
    over = groups.select("position", "group").join(_climb(groups).select(
        "position", F.col("beside").alias("over"), F.col("top").alias("root")), "position")
    over = written(over.select(F.col("group").alias("tree"), "over", "root"), "manifest-groups")
    ways = join_listed(ways, over, "tree").select(
        "tree", "position", F.concat("beside", "over").alias("beside"), F.col("top").alias("subroot"), "root")

    columns = {"leaf": "string", "subroot": "string", "root": "string", "proof_sha256": "string",
               "copied": "array<string>", "folded_root": "string", "verified": "boolean"}

    def prove(_key, rows, above):
        rows = rows.sort_by("position")
        found, upper = rows.select(["digest", "received", "of"]).to_pydict(), above.to_pylist()[0]
        block, rest = Block(found["digest"], found["of"][0]), [(x["left"], x["right"]) for x in upper["beside"]]
        out = {name: [] for name in columns}
        for i, (leaf, received) in enumerate(zip(found["digest"], found["received"])):
            beside = block.beside(i) + rest
            path = copied_path(received or leaf, beside)
            for name, value in zip(columns, (leaf, upper["subroot"], upper["root"], _hash("".join(a + b for a, b in beside)),
                                             path, path[-1], path[-1] == upper["root"])):
                out[name].append(value)
        return pa.table({"key": rows["key"], **out})

    kind = leaves.schema["key"].dataType.simpleString()
    proven = leaves.groupBy("tree", F.expr(f"position div {BLOCK}")).cogroup(ways.groupBy("tree", "position")).applyInArrow(
        prove, ", ".join([f"key {kind}", *(f"{n} {t}" for n, t in columns.items())]))
    return proven.withColumnRenamed("key", key)
