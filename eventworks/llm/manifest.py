"""A Merkle manifest of a dataset, with a proof for every row.

Each row's digest is a leaf.  The leaves of a group (for documents, their source) form a
tree in which every three neighbours hash to the node above them; the groups' roots form
another such tree, whose root stands for the whole dataset.  Who holds that root can check
a single row with its proof, the digests of the neighbours on the way up.

Trees are built five levels at a time, so that a group of any size is spread over many
tasks.  The proofs come from pointer jumping: every node starts with its own step upwards
and, in each round, takes over the steps of the node it points at, so that its distance
doubles.  Leaves, the widest level, join the finished proof of the node above them once.

A step is the text of the node's run with ``*`` in its own place; a proof is its steps,
joined by commas.  Putting a digest in the place of ``*`` and hashing gives the next node.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventworks.llm.common import ranked, saved

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Neighbours that hash to one node, and levels that are built from one group of rows.
RUN, LEVELS = 3, 5
#: Rows of a group that find their tree through one line of a small table.
SPAN = 1 << 16
#: Node numbers are the number of the node's first leaf (or tree) and, in six bits, its
#: level, to which this is added in the tree over all groups.
UPPER = 32


def row_digest(*columns: Column | str) -> Column:
    """Hexadecimal sha256 of the values, each as ``length in bytes:text``, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def follow_proof(digest: Column, proof: Column) -> Column:
    """The root that a row's digest leads to; equal to the dataset's root if the row is unchanged."""
    steps = F.filter(F.split(proof, ","), lambda step: step != "")
    return F.aggregate(steps, digest, lambda node, step: F.sha2(F.replace(step, F.lit("*"), node), 256))


def proof_digest(proof: Column) -> Column:
    """Hexadecimal sha256 of all digests in a proof, from the leaf to the root, left to right."""
    return F.sha2(F.translate(proof, "*,", ""), 256)


def _height(size: Column) -> Column:
    """Levels above the leaves of a tree with ``size`` leaves."""
    powers = F.array(*[F.lit(RUN**i).cast("long") for i in range(40)])
    return F.size(F.filter(powers, lambda power: power < size))


def _above(digests: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / RUN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(digests, i * RUN + 1, F.lit(RUN)), ""), 256))


def _nodes(blocks: DataFrame, i: int, depth: int, upper: int, row: bool = False) -> DataFrame:
    """One level of all trees: ``id``, ``up`` (the node above), ``step``, ``digest`` and, for leaves, ``row``.

    The root of a tree has no step there; it is found in the tree above, if there is one.
    """
    digests = F.col(f"d{i}")

    def entry(digest: Column, at: Column) -> Column:
        left = F.slice(digests, at - at % RUN + 1, at % RUN)
        right = F.slice(digests, at + 2, F.lit(RUN - 1) - at % RUN)
        step = F.concat(F.array_join(left, ""), F.lit("*"), F.array_join(right, ""))
        return F.struct(step.alias("step"), digest.alias("digest"), *([F.col("members")[at]["row"].alias("row")] if row else []))

    found = blocks if row else blocks.where(F.col("height") > depth)
    found = found.select("tree", "height", "crown", (F.col("block") * RUN ** (LEVELS - i)).alias("first"), F.posexplode(F.transform(digests, entry)).alias("i", "entry"))
    pos = F.col("first") + F.col("i")
    parent = (F.col("tree") + F.floor(pos / RUN) * RUN ** (depth + 1)) * 64 + depth + 1 + upper
    return found.select(
        ((F.col("tree") + pos * RUN**depth) * 64 + depth + upper).alias("id"),
        F.when(F.col("height") > depth + 1, parent).otherwise(F.col("crown")).alias("up"),
        F.when(F.col("height") > depth, F.col("entry.step")).otherwise("").alias("step"),
        "entry.digest", *(["entry.row"] if row else []),
    )


def _grow(leaves: DataFrame, tallest: int, upper: int) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of all trees, one table a level from the leaves up, and the trees' roots.

    ``leaves`` has ``tree`` (number of the tree's first leaf), ``height``, ``crown`` (number
    of the tree's root in the tree above, or null), ``pos``, ``digest`` and ``row``.
    """
    tables, roots, base, level = [], [], 0, leaves
    while True:
        members = F.sort_array(F.collect_list(F.struct("pos", "digest", "row") if base == 0 else F.struct("pos", "digest")))
        blocks = level.groupBy("tree", "height", "crown", F.floor(F.col("pos") / RUN**LEVELS).alias("block")).agg(members.alias("members"))
        blocks = blocks.withColumn("d0", F.col("members.digest"))
        for i in range(LEVELS):
            blocks = blocks.withColumn(f"d{i + 1}", F.when(F.col("height") > base + i, _above(F.col(f"d{i}"))))
        blocks = saved(blocks, "tree-levels")
        tables += [_nodes(blocks, i, base + i, upper, row=base + i == 0) for i in range(LEVELS) if base + i < max(tallest, 1)]
        top = F.coalesce(*[F.col(f"d{i}") for i in range(LEVELS, -1, -1)])[0]
        roots.append(blocks.where(F.col("height") <= base + LEVELS).select("tree", top.alias("digest")))
        base += LEVELS
        if base >= tallest:
            return tables, reduce(DataFrame.unionByName, roots)
        level = blocks.where(F.col("height") > base).select("tree", "height", "crown", F.col("block").alias("pos"), F.col(f"d{LEVELS}")[0].alias("digest"))


def _proofs(nodes: DataFrame, tallest: int) -> DataFrame:
    """``id`` and ``proof`` for the nodes above leaves: pointer jumping up to the root.

    In a round each node's steps lead ``reach`` levels up.  Of a group's tree only levels
    that a later jump lands on stay; the tree over all groups stays whole.
    """
    reach = 1
    nodes = saved(nodes, "proofs")
    while reach < tallest:
        level = F.col("id") % 64
        left = nodes.where((level >= UPPER) | ((level - 1) % (2 * reach) == 0))
        # Nodes that have reached the root look for a number that doesn't exist, each another.
        left = left.withColumn("next", F.coalesce("up", -F.col("id") - 1))
        right = nodes.select(F.col("id").alias("next"), F.col("up").alias("far"), F.col("proof").alias("rest"), F.col("subroot").alias("top"))
        joined = left.join(right, "next", "left")
        nodes = saved(
            joined.select("id", F.col("far").alias("up"), F.concat_ws(",", "proof", "rest").alias("proof"), F.coalesce("subroot", "top").alias("subroot")), "proofs"
        )
        reach *= 2
    return nodes


def build_manifest(
    docs: DataFrame, columns: Sequence[str] = COLUMNS, group: str = "source", key: str = "doc_id", keep: Sequence[str] = ()
) -> DataFrame:
    """For every row: its ``key``, the columns ``keep``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    A leaf is the ``row_digest`` of ``columns``.  Groups are ordered by the bytes of their
    text, null first; rows of a group by ``key``, null first, then by leaf, so that repeated
    rows and keys have a defined order and other columns no influence.  A group of one row
    has its leaf as root.  An empty table gives an empty manifest.  Texts of any length are
    read once and leave only their digest.
    """
    # A first character tells null from text and keeps the order of bytes.
    named = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    row = F.struct(F.col(key).alias("key"), *[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)])
    leaves = saved(docs.select(named.alias("group"), F.col(key).alias("key"), row_digest(*columns).alias("digest"), row.alias("row")), "leaves")
    leaves = ranked(leaves, "place", F.col("group"), F.col("key"), F.col("digest")).withColumn("span", F.floor(F.col("place") / SPAN))
    spans = saved(leaves.groupBy("group", "span").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size")), "spans")
    trees = ranked(spans.groupBy("group").agg(F.min("tree").alias("tree"), F.sum("size").alias("size")), "rank", F.col("tree"))
    count, largest = trees.agg(F.count(F.lit(1)), F.max("size")).first()
    heights = docs.sparkSession.range(1).select(_height(F.lit(largest or 0)).alias("own"), _height(F.lit(count)).alias("upper")).first()
    crown = F.when(F.lit(count > 1), F.col("rank") * 64 + UPPER)
    trees = saved(trees.select("group", "tree", "rank", _height(F.col("size")).alias("height"), crown.alias("crown")), "trees")

    # A span holds a bounded part of a group, so the largest group isn't one join key.
    found = leaves.join(spans.select("group", "span").join(trees, "group"), ["group", "span"])
    own, subroots = _grow(found.select("tree", "height", "crown", (F.col("place") - F.col("tree")).alias("pos"), "digest", "row"), heights["own"], 0)
    tops = subroots.join(trees.select("tree", "rank"), "tree").select(
        F.lit(0).cast("long").alias("tree"), F.lit(heights["upper"]).alias("height"), F.lit(None).cast("long").alias("crown"),
        F.col("rank").alias("pos"), "digest", F.lit(None).cast("boolean").alias("row"),
    )
    outer, roots = _grow(tops, heights["upper"], UPPER)
    top = roots.first()
    root = F.lit(top["digest"] if top else None).cast("string")

    nothing = F.lit(None).cast("string")
    inner = [t.select("id", "up", F.col("step").alias("proof"), nothing.alias("subroot")) for t in own[1:]]
    inner += [t.where("step <> ''").select("id", "up", F.col("step").alias("proof"), (nothing if i else F.col("digest")).alias("subroot")) for i, t in enumerate(outer)]
    proofs = _proofs(reduce(DataFrame.unionByName, inner), heights["own"] + heights["upper"])
    proved = own[0].join(proofs.select(F.col("id").alias("up"), "proof", "subroot"), "up", "left")
    return proved.select(
        F.col("row.key").alias(key), *[F.col(f"row.kept_{i}").alias(c) for i, c in enumerate(keep)],
        F.col("digest").alias("leaf"), F.coalesce("subroot", root).alias("subroot"), root.alias("root"),
        F.array_join(F.filter(F.array("step", F.coalesce("proof", F.lit(""))), lambda s: s != ""), ",").alias("proof"),
    )
