"""The prefix tree of conversations: which openings they share, and how much text a shared cache would save.

A node stands for one distinct opening of d turns. The tree is peeled from its deepest level: the nodes of a
level are the conversations that end there together with the nodes left over from the level below, each
stripped of its last turn and merged. Counts over whole subtrees are complete as soon as a node appears, so
every level is worked out once and never revisited.

Texts leave the first step as digests. An opening is a string with a fixed width for each turn, so that
stripping a turn shortens the string. What a long conversation shares with no other is stripped at once, so there
are about as many rounds as the longest shared opening has turns, twice that at most. Each round is written to the
shared folder, where a lost executor finds it again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookline.session import materialize, work_dir

# Characters of a turn in a path: 32 hexadecimal digits of its digest and 12 of its text's size in bytes.
_DIGEST, _SIZE = 32, 12
_TURN = _DIGEST + _SIZE
# Conversations with equal turns are listed in blocks of this many consecutive ids.
_BLOCK = 1 << 14
# Parents with more than this share of all nodes as children are joined by broadcast; so there are at most a thousand.
_MANY = 1000
# Conversations longer than this are looked at for a part of their own, which is stripped at once.
_LONG = 8

_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per conv_id with ``turns``, an array of (role, text), from one row per turn.

    Turns follow their number, NULL first; equal numbers follow role and text. Repeated rows are turns of their
    own, and a NULL role or text is empty.
    """
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t.role, t.text)).alias("turns"))


def _step(turn: Column) -> Column:
    digest = F.sha2(F.concat_ws(" ", F.length(turn.role).cast("string"), turn.role, turn.text), 256)
    return F.concat(F.substring(digest, 1, _DIGEST), F.lpad(F.hex(F.octet_length(turn.text)), _SIZE, "0"))


def _last_size(path: Column) -> Column:
    return F.coalesce(F.conv(F.right(path, F.lit(_SIZE)), 16, 10).cast("long"), F.lit(0))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its sorted blocks, which are hashed as they pass and never held together."""
    path = digest = None
    n = first = 0

    def row() -> tuple:
        return path, first, n, digest.hexdigest()

    for batch in batches:
        done = []
        for p, ids, smallest, count in zip(*(batch.column(c).to_pylist() for c in ("path", "ids", "conv_id", "n_convs"))):
            if p != path:
                if path is not None:
                    done.append(row())
                path, first, n, digest = p, smallest, 0, hashlib.sha256()
            digest.update(("," * (n > 0) + ids).encode())
            n += count
        yield _ends(done)
    if path is not None:
        yield _ends([row()])


def _ends(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [("path", pa.string()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)],
                                      [name for name, _ in kinds])


def distinct_conversations(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of turns: path, smallest conv_id, number of conversations, and the SHA-256
    of their ids, ascending and joined by commas.

    A block of ids is the most that is collected at once, however many conversations are equal.
    """
    paths = conversations.select(
        "conv_id", F.array_join(F.transform(F.coalesce("turns", F.array().cast("array<struct<role: string, text: string>>")), _step), "").alias("path"))
    blocks = paths.groupBy("path", F.floor(F.col("conv_id") / _BLOCK).alias("block")).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return blocks.repartition("path").sortWithinPartitions("path", "block").select(
        "path", "conv_id", "n_convs", "ids").mapInArrow(_digests, "path string, conv_id long, n_convs long, ends_sha256 string")


def _strip_chains(ends: DataFrame, deepest: int) -> tuple[DataFrame, DataFrame]:
    """What enters the peeling, and the nodes that are left out of it.

    For lengths of 8, 16, 32 turns and so on, openings of that length are counted. A conversation that is alone with
    its opening has a chain of nodes behind it, whose values follow from its own turns. It enters the peeling like a
    merged child of that opening. The lengths add up to less than two whole conversations.
    """
    lengths = [_LONG << i for i in range(max(deepest, 1).bit_length()) if _LONG << i < deepest]
    cuts = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.col("depth"))
    openings = ends.select("conv_id", "depth", "path", F.explode(cuts).alias("cut"))
    alone = openings.groupBy(F.expr(f"left(path, cut * {_TURN})")).agg(
        F.count(F.lit(1)).alias("n"), *[F.min(c).alias(c) for c in ("conv_id", "depth", "cut")]).where("n = 1 and cut < depth")
    sizes = F.transform(F.sequence(F.col("cut") + 1, F.col("depth")), lambda d: F.struct(
        d.alias("depth"), _last_size(F.substring("path", F.lit(1), d * _TURN)).alias("size")))
    marked = ends.join(alone.groupBy("conv_id").agg(F.min("cut").cast("long").alias("cut")), "conv_id", "left").withColumn(
        "chain", F.when(F.col("cut").isNotNull(), sizes))
    entries = marked.select(
        "conv_id", "n_convs", F.when(F.col("cut").isNull(), F.col("ends_sha256")).alias("ends_sha256"),
        F.coalesce("cut", "depth").alias("depth"), F.expr(f"left(path, coalesce(cut, depth) * {_TURN})").alias("path"),
        *[F.col("cut").isNotNull().cast("long").alias(c) for c in ("n_children", "n_leaves")],
        F.coalesce((F.col("n_convs") - 1) * F.aggregate("chain", F.lit(0).cast("long"), lambda s, x: s + x.size), F.lit(0)).alias("saved"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("node.depth")).rowsBetween(Window.unboundedPreceding, 0)
    last = F.col("node.depth") == F.col("depth")
    chains = marked.select("conv_id", "n_convs", "ends_sha256", "depth", F.explode("chain").alias("node")).select(
        "conv_id", F.col("node.depth").alias("depth"), F.col("conv_id").alias("parent_conv_id"), "n_convs",
        (~last).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.sum("node.size").over(below)).alias("saved_tokens"), F.when(last, F.col("ends_sha256")).alias("ends_sha256"))
    return entries, chains


def _peel(entries: DataFrame, folder: str) -> DataFrame:
    """The nodes of all depths, each depth written below ``folder``, from the deepest up."""
    spark = entries.sparkSession
    entries.write.partitionBy("depth").parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    below = None
    for depth in range(entries.agg(F.max("depth")).first()[0], -1, -1):
        level = entries.where(F.col("depth") == depth).drop("depth")
        if below is not None:
            level = level.unionByName(below.select(
                F.substring("path", 1, depth * _TURN).alias("path"), "conv_id", "n_convs", F.lit(1).alias("n_children"),
                "n_leaves", F.col("saved_tokens").alias("saved"), F.lit(None).cast("string").alias("ends_sha256")))
        merged = level.groupBy("path").agg(
            F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")],
            F.max("ends_sha256").alias("ends_sha256"))
        merged.select(
            "path", "conv_id", "n_convs", "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
            (F.col("saved") + (F.col("n_convs") - 1) * _last_size(F.col("path"))).alias("saved_tokens"),
            "ends_sha256").write.parquet(f"{folder}/nodes/depth={depth}")
        below = spark.read.parquet(f"{folder}/nodes/depth={depth}")
    return spark.read.parquet(f"{folder}/nodes").withColumn("depth", F.col("depth").cast("long"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Adds parent_conv_id. The few parents with very many children are broadcast, so no task gets all of these."""
    total = nodes.count()
    parents = nodes.where("n_children > 0").select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                   (F.col("n_children") * _MANY > total).alias("many"))
    large, small = parents.where("many").drop("many"), parents.where("not many").drop("many")
    children = nodes.where("depth > 0").withColumn("parent", F.expr(f"substring(path, 1, length(path) - {_TURN})"))
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    of_large = children.join(F.broadcast(large), "parent")
    others = children.join(F.broadcast(large), "parent", "left_anti").join(small, "parent")
    return root.unionByName(of_large.drop("parent")).unionByName(others.drop("parent"))


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """One row per node of the prefix tree of ``conversations`` (conv_id, turns as ``gather_turns`` gives them).

    conv_id is the smallest one among the node's members, and depth its number of turns; the root has depth 0, and
    no parent_conv_id. n_convs counts members, n_children the nodes one turn longer, n_leaves the childless nodes
    of the subtree. saved_tokens sums, over the subtree, the bytes of a node's last text for every member but one.
    ends_sha256 is the digest of the ids of the conversations that end at the node. Conversations without turns
    end at the root; without conversations there is no node. Further columns are ignored.
    """
    spark = conversations.sparkSession
    ends = distinct_conversations(conversations.select("conv_id", "turns"))
    ends = materialize(ends.withColumn("depth", (F.length("path") / _TURN).cast("long")), "conversations")
    deepest = ends.agg(F.max("depth")).first()[0]
    if deepest is None:
        return spark.createDataFrame([], _NODE)
    entries, chains = _strip_chains(ends, deepest)
    nodes = _with_parents(_peel(entries, work_dir(spark, "conversation_tree", fresh=True)))
    return nodes.select(*chains.columns).unionByName(chains).withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())))
