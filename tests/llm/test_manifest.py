"""The manifest against a hash tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from newslens.llm.manifest import manifest, record_digest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(level: list[str]) -> list[list[str]]:
    levels = [level]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + 16])) for i in range(0, len(below), 16)])
    return levels


def beside(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    out = []
    for level in levels[:-1]:
        first = at // 16 * 16
        out.append(("".join(level[first:at]), "".join(level[at + 1 : first + 16])))
        at //= 16
    return out


def expected(rows):
    """``rows``: (source, doc_id, leaf, received)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(row[0], []).append(row)
    trees = [tree([r[2] for r in rows]) for rows in groups.values()]
    top = tree([t[-1][0] for t in trees])
    for g, (t, members) in enumerate(zip(trees, groups.values())):
        for i, (_, key, leaf, received) in enumerate(members):
            ways, node = beside(t, i) + beside(top, g), received or leaf
            for left, right in ways:
                node = digest(left + node + right)
            yield key, leaf, t[-1][0], top[-1][0], digest("".join(a + b for a, b in ways)), node, node == top[-1][0]


def found(df):
    out = manifest(df)
    return sorted(out.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect(), key=str)


def test_trees_of_several_blocks_and_many_groups(spark):
    # One group of more than 4096 records, several of one, and a null and an empty name.
    rows = [("big", i, digest(f"b{i}"), digest("changed") if i % 500 == 0 else None) for i in range(4200)]
    rows += [(f"s{i}", 10_000 + i, digest(f"s{i}"), None) for i in range(18)]
    rows += [(None, 20_000, digest("n"), None), ("", 20_001, digest("e"), None), ("", None, digest("x"), None)]
    rows += [("é", 20_002, digest("same"), None)] * 2
    df = spark.createDataFrame(rows, "source string, doc_id long, leaf string, received string")
    # Columns with the names that the operator uses inside don't matter.
    df = df.withColumn("tree", F.lit(1)).withColumn("position", F.lit("x")).repartition(5)
    assert [tuple(r) for r in found(df)] == sorted(expected(rows), key=str)


def test_single_record_and_empty_table(spark):
    one = spark.createDataFrame([("a", 1, digest("r"), None)], "source string, doc_id long, leaf string, received string")
    assert [tuple(r) for r in found(one)] == [(1, digest("r"), digest("r"), digest("r"), digest(""), digest("r"), True)]
    assert found(one.where("doc_id > 1")) == []


def test_record_digest_counts_utf8_bytes(spark):
    row = spark.createDataFrame([(7, "é", None)], "a int, b string, c string").select(record_digest("a", "b", "c")).first()
    assert row[0] == digest("1:72:é-")


def test_copied_path_ends_at_the_changed_root(spark):
    rows = [("a", i, digest(str(i)), digest("new") if i == 20 else None) for i in range(40)]
    out = manifest(spark.createDataFrame(rows, "source string, doc_id long, leaf string, received string"))
    copied = {r.doc_id: r for r in out.collect()}
    assert len(copied[20].copied) == 3 and copied[20].copied[0] == digest("new")
    assert copied[20].copied[-1] == copied[20].folded_root != copied[20].root
    assert copied[21].copied[-1] == copied[21].root
