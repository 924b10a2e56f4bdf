"""A manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf, the SHA-256 of its columns. Within a group, leaves stand
in key order, and every `FAN` consecutive nodes are hashed into one until a
single node is left, the group's root. The groups' roots, in group order, are
hashed together likewise into the root of the dataset. A row's proof holds the
other nodes of each run on its way up, so whoever holds a row and its proof
can recompute the root without the rest of the data.

Leaves are cut into blocks of 8 ** 3 neighbours. Each block is hashed to its
top in one task, and the tops are the nodes of the next round, a five hundredth
of their number. On the way back each block is grouped with the proof of its
top, which holds all that the block needs from outside; there the rows' proofs
are completed and folded. No task sees more than a block, however large a group.

A null key or group comes first, and a null column is hashed as its own mark.
Repeated rows are leaves of their own, next to each other. An empty table
gives an empty manifest. Columns that are not named take no part.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dialsense.functions.shipping import ship_with_udfs
from dialsense.functions.storage import new_work_dir
from dialsense.llm.text import read_table

FAN = 8
#: Levels of a tree that one task hashes at once.
STEPS = 3
BLOCK = FAN ** STEPS

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(columns: Iterable[Column]) -> Column:
    """SHA-256 over the columns, each as its length in bytes, a colon and its text; `-` for null."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _stored(df: DataFrame) -> DataFrame:
    path = new_work_dir(df.sparkSession, "manifest")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """`df` with each row's place `pos` in its tree, from 0, and the tree's number of rows, `size`.

    Rows are sorted across tasks; a row's place is that within its task's share
    of the tree plus the sizes of the shares before it.
    """
    ordered = _stored(df.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                      .withColumn("at", F.monotonically_increasing_id()))
    share = F.shiftright("at", 33).alias("share")
    shares = ordered.groupBy("tree", share).agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    tree = W.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("share").rowsBetween(W.unboundedPreceding, -1))
    shares = shares.select("tree", "share", F.sum("n").over(tree).alias("size"),
                           (F.col("first") - F.coalesce(before, F.lit(0))).alias("zero"))
    return (ordered.withColumn("share", share).join(shares, ["tree", "share"])
            .withColumn("pos", F.col("at") - F.col("zero")).drop("at", "share", "zero"))


def tree_levels(nodes: list[str], size: int) -> list[list[str]]:
    """The nodes and the levels above them, up to the block's top or the tree's root."""
    levels = [nodes]
    while size > 1 and len(levels) <= STEPS:
        below = levels[-1]
        levels.append([sha256("".join(below[at:at + FAN]).encode()).hexdigest() for at in range(0, len(below), FAN)])
        size = -(-size // FAN)
    return levels


def block_proofs(levels: list[list[str]]) -> list[str]:
    """For each node of the lowest level, its runs up to the top: `<before>.<after>/` for each level."""
    proofs = [""]
    for nodes in levels[-2::-1]:
        runs = ["".join(nodes[at:at + FAN]) for at in range(0, len(nodes), FAN)]
        proofs = [f"{runs[i // FAN][:i % FAN * 64]}.{runs[i // FAN][(i % FAN + 1) * 64:]}/{proofs[i // FAN]}"
                  for i in range(len(nodes))]
    return proofs


def folded(node: str, proof: str) -> str:
    """The root that a node and its proof lead to."""
    for run in proof.split("/")[:-1]:
        before, after = run.split(".")
        node = sha256(f"{before}{node}{after}".encode()).hexdigest()
    return node


def _tops(nodes: DataFrame) -> DataFrame:
    """The top of each block, as a node of the next round."""

    def top(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("pos")
        size = int(frame["size"].iloc[0])
        return pd.DataFrame({"tree": [key[0]], "pos": [key[1]], "size": [-(-size // BLOCK)],
                             "node": [tree_levels(frame["node"].tolist(), size)[-1][0]]})

    block = F.floor(F.col("pos") / BLOCK).alias("block")
    return nodes.select("tree", "pos", "size", "node", block).groupBy("tree", "block").applyInPandas(
        top, "tree string, pos long, size long, node string")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Rounds of nodes, from the given ones to one root for each tree."""
    rounds = [nodes]
    most = nodes.agg(F.max("size")).first()[0] or 1
    while most > 1:
        rounds.append(_stored(_tops(rounds[-1])))
        most = -(-most // BLOCK)
    return rounds


def _blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.floor(F.col("pos") / BLOCK)).groupBy("tree", "block")


def _own_proofs(nodes: pd.DataFrame) -> tuple[list[list[str]], list[str]]:
    levels = tree_levels(nodes["node"].tolist(), int(nodes["size"].iloc[0]))
    return levels, block_proofs(levels)


def _proofs_below(nodes: DataFrame, proofs: DataFrame) -> DataFrame:
    """The proofs of `nodes`, given those of their blocks' tops."""

    def complete(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes, outer = nodes.sort_values("pos"), outer.iloc[0]
        return pd.DataFrame({"tree": nodes["tree"], "pos": nodes["pos"], "subroot": outer["subroot"],
                             "proof": [p + outer["proof"] for p in _own_proofs(nodes)[1]]})

    return _blocks(nodes).cogroup(proofs.groupBy("tree", "pos")).applyInPandas(complete, proofs.schema)


def manifest(rows: DataFrame, group: str, key: str, columns: Iterable[str],
             received: dict[str, Column] | None = None) -> DataFrame:
    """One leaf for each row, with its proof and what the row as received folds to.

    Returns (key, leaf, subroot, root, proof, folded_root): subroot is the root of
    the row's group. `received` gives columns as somebody holds them now; where
    they differ from those of `rows`, folded_root differs from root.
    """
    ship_with_udfs(__name__)
    own = [F.col(c) for c in columns]
    held = [(received or {}).get(c, F.col(c)) for c in columns]
    leaf = row_digest(own)
    # The mark of a null group sorts before that of every other one.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = _stored(rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("node"),
                                 (row_digest(held) if received else leaf).alias("held")))
    leaves = _numbered(leaves, ["key", "node", "held"])
    rounds = _climb(leaves)
    groups = _stored(_numbered(rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node"),
                               ["group"]))
    above = _climb(groups)
    proofs = above[-1].select("tree", "pos", F.lit("").alias("subroot"), F.lit("").alias("proof"))
    for nodes in above[-2::-1]:
        proofs = _proofs_below(nodes, proofs)
    proofs = groups.join(proofs.select("pos", "proof"), "pos").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("pos"), F.col("node").alias("subroot"), "proof")
    for nodes in rounds[-2:0:-1]:
        proofs = _proofs_below(nodes, proofs)

    def complete(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        leaves, outer = leaves.sort_values("pos"), outer.iloc[0]
        levels, own = _own_proofs(leaves)
        full = [p + outer["proof"] for p in own]
        return pd.DataFrame({
            "key": leaves["key"], "leaf": leaves["node"], "subroot": outer["subroot"],
            "root": folded(levels[-1][0], outer["proof"]), "proof": full,
            "folded_root": [folded(node, proof) for node, proof in zip(leaves["held"], full)]})

    schema = f"key {leaves.schema['key'].dataType.simpleString()}, leaf string, subroot string, root string, proof string, folded_root string"
    return (_blocks(leaves).cogroup(proofs.groupBy("tree", "pos")).applyInPandas(complete, schema)
            .withColumnRenamed("key", key))


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus manifest by language, checked against a copy in which every third document is lower-cased."""
    docs = read_table(spark, source_dir, "documents")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    text = F.when(third, F.translate("text", upper, upper.lower())).otherwise(F.col("text"))
    found = manifest(docs, "lang", "doc_id", COLUMNS, received={"text": text})
    siblings = F.replace(F.replace("proof", F.lit(".")), F.lit("/"))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
