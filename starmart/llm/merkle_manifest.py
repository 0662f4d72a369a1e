"""A manifest of hashes by which any document of a dataset can be checked on its own.

Each document's hash is a leaf.  Per source, every three successive nodes give
one node of the next level, up to one hash for the source; the sources' hashes
go on to one root in the same way.  A node's row holds its parent's name and
its children's hashes.  To check documents, a recursive query climbs from the
nodes over their leaves.  Along that way, each document's hash is put among the
stored ones of its siblings and hashed again; what comes out at the top must be
the root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.groups import saved
from starmart.workspace import fresh_folder

#: Successive nodes that give one of the next level.
WIDTH = 3
#: Columns of a document that count, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: A node is named by the first place under it and its level, in so many low bits.
LEVEL_BITS = 6
#: The topmost levels that together have so few nodes are climbed once for all documents, and the ways broadcast.
SHARED_NODES = 2_000
NODE_SCHEMA = "node long, parent long, seat int, children array<binary>, level int"

#: The way from each of the nodes `starts`: its own children, then for each step the siblings met and the seat among them.
CLIMB = """
WITH RECURSIVE climb (start, step, parent, seat, met_at, met) AS (
  SELECT node, 0, parent, seat, CAST(NULL AS INT), children FROM {starts}
  UNION ALL
  SELECT c.start, c.step + 1, n.parent, n.seat, c.seat, filter(n.children, (x, i) -> i <> c.seat)
  FROM climb c JOIN {nodes} n ON c.parent = n.node)
SELECT * FROM climb LIMIT ALL
"""


def hash_of(texts: Column) -> Column:
    """SHA-256, in 32 bytes, of texts put together."""
    return F.unhex(F.sha2(F.array_join(texts, ""), 256))


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def leaf_hash() -> Column:
    """Hash of a document's fields, each with its length in UTF-8 bytes before it, or `-` if it is null."""
    texts = [F.col(x).cast("string") for x in FIELDS]
    return hash_of(F.array(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)))


def numbered(rows: DataFrame, order: list[str], column: str, step: str) -> DataFrame:
    """`rows` stored in order, with their place from 0 on; sorted in parts, of which only the sizes are summed up in one task."""
    parts = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    parts = saved(parts.withColumn("__at", F.monotonically_increasing_id()), step)
    part = F.shiftright("__at", 33).alias("__part")
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy(part).agg(F.count("*").alias("n")).select(
        "__part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__before"))
    within = F.col("__at") - F.shiftleft("__part", 33)
    return parts.withColumn("__part", part).join(F.broadcast(sizes), "__part").withColumn(
        column, F.col("__before") + within).drop("__part", "__before", "__at")


def node(first: Column, place: Column, level: int, base_level: int) -> Column:
    """Name of the node at `place` in its tree's `level`, where the tree's first leaf, of level `base_level`, has place `first`."""
    return F.shiftleft(first + place * WIDTH ** (level - base_level), LEVEL_BITS) + level


def links(level: int, base_level: int) -> dict[str, Column]:
    """The parent of each node of a level, and its seat there; a tree's last node has the link of its tree."""
    above = node(F.col("first"), F.floor(F.col("place") / WIDTH), level + 1, base_level)
    return {"parent": F.when(F.col("n") > 1, above).otherwise(F.col("tree_parent")),
            "seat": F.when(F.col("n") > 1, F.col("place") % WIDTH).otherwise(F.col("tree_seat")).cast("int")}


def levels_above(leaves: int) -> int:
    """Levels over so many leaves until one node is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // WIDTH), levels + 1
    return levels


@dataclass(frozen=True)
class Manifest:
    """Stored tables: leaves (source, doc_id, hash, parent, seat and others), nodes (see NODE_SCHEMA), sources (first, subroot, root)."""

    leaves: DataFrame
    nodes: DataFrame
    sources: DataFrame


def build_levels(leaves: DataFrame, folder: str, base_level: int, top_level: int) -> list[DataFrame]:
    """Store all levels of the trees over `leaves` (first, n, tree_parent, tree_seat, place, hash); returns each level, leaves first."""
    spark, levels, tree = leaves.sparkSession, [leaves], ["first", "n", "tree_parent", "tree_seat"]
    for level in range(base_level + 1, top_level + 1):
        runs = levels[-1].where("n > 1").groupBy(*tree, F.floor(F.col("place") / WIDTH).alias("run")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("place", "hash"))), lambda x: x.hash).alias("children"))
        runs = runs.withColumns({"place": F.col("run"), "n": F.ceil(F.col("n") / WIDTH),
                                 "hash": hash_of(F.transform("children", hex_text))}).drop("run")
        runs = runs.withColumns({"node": node(F.col("first"), F.col("place"), level, base_level)} | links(level, base_level))
        runs.write.parquet(f"{folder}/level={level}")
        levels.append(spark.read.schema(runs.schema).parquet(f"{folder}/level={level}"))
    return levels


def build_manifest(docs: DataFrame) -> Manifest:
    """Build and store the manifest of `docs` (doc_id, source, lang, n_chars, text) in the session's shared folder.

    Within a source, leaves stand in order of doc_id, equal ones in order of
    their hash; sources in order of their UTF-8 bytes; nulls first.  Every row
    is a leaf, repeated ones too; other columns don't count.  Without documents
    there is no root.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "manifest_nodes")
    leaves = numbered(docs.select("source", "doc_id", leaf_hash().alias("hash")), ["source", "doc_id", "hash"], "at", "leaves")
    sources = saved(leaves.groupBy("source").agg(F.min("at").alias("first"), F.count("*").alias("n")), "source_sizes")
    most, total, count = sources.agg(F.max("n"), F.sum("n"), F.count("*")).first()
    height = levels_above(most or 0)
    top = height + levels_above(count)

    seats = numbered(sources, ["first"], "place", "sources")
    # The tree over the sources is named by places behind those of all leaves.
    seats = seats.select("source", "first", "n", "place", *(x.alias(f"tree_{name}") for name, x in {
        "parent": F.when(F.lit(count > 1), node(F.lit(total or 0), F.floor(F.col("place") / WIDTH), height + 1, height)),
        "seat": F.when(F.lit(count > 1), F.col("place") % WIDTH)}.items()))
    seats = saved(seats, "source_seats")
    leaves = leaves.join(seats.drop("place").withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    leaves = leaves.withColumn("place", F.col("at") - F.col("first"))
    leaves = saved(leaves.withColumns(links(0, 0)), "manifest_leaves")

    trees = build_levels(leaves, folder, 0, height)
    subroots = [level.where("n = 1").select("first", F.col("hash").alias("subroot")) for level in trees]
    while len(subroots) > 1:
        subroots.append(subroots.pop().union(subroots.pop()))
    subroots = saved(seats.select("source", "first", "place").join(subroots[0], "first"), "subroots")
    over = subroots.select(F.lit(total or 0).cast("long").alias("first"), F.lit(count).cast("long").alias("n"),
                           F.lit(None).cast("long").alias("tree_parent"), F.lit(None).cast("long").alias("tree_seat"),
                           "place", F.col("subroot").alias("hash"))
    root = build_levels(over, folder, height, top)[-1].first()
    nodes = spark.read.schema(NODE_SCHEMA).parquet(folder) if top else spark.createDataFrame([], NODE_SCHEMA)
    return Manifest(leaves, nodes, subroots.select("first", "subroot", F.lit(root and bytes(root.hash)).cast("binary").alias("root")))


def copies(rows: DataFrame) -> DataFrame:
    """Number the `rows` (source, doc_id, hash) that share source and doc_id, so that each meets one of the other side."""
    same = Window.partitionBy("source", "doc_id", F.when(F.col("doc_id").isNull(), F.col("hash"))).orderBy("hash")
    return rows.withColumn("copy", F.row_number().over(same))


def level_of(node: str) -> Column:
    return F.col(node).bitwiseAND((1 << LEVEL_BITS) - 1)


def around(siblings: Column, seat: Column) -> Column:
    """What is hashed before and after the node at `seat` among its siblings."""
    def text(hashes: Column) -> Column:
        return F.array_join(F.transform(hashes, hex_text), "")

    return F.struct(text(F.slice(siblings, F.lit(1), seat)).alias("before"),
                    text(F.slice(siblings, seat + 1, F.lit(WIDTH))).alias("after"))


def ways_up(starts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The way from each of `starts` through `nodes`: (start, children, steps, next_parent, next_seat), the latter two beyond `nodes`."""
    climbed = starts.sparkSession.sql(CLIMB, starts=starts, nodes=nodes).groupBy("start").agg(
        F.array_sort(F.collect_list(F.struct("step", "met_at", "met"))).alias("way"),
        F.max_by(F.struct("parent", "seat"), "step").alias("last"))
    steps = F.transform(F.slice("way", 2, 1 << LEVEL_BITS), lambda x: around(x.met, x.met_at))
    return climbed.select("start", F.col("way")[0].met.alias("children"), steps.alias("steps"),
                          F.col("last.parent").alias("next_parent"), F.col("last.seat").alias("next_seat"))


def folded_up(docs: DataFrame, ways: DataFrame) -> DataFrame:
    """`docs` (parent, seat, folded, proof and others) at the end of the way that starts at their parent; others stay where they are."""
    own = around(F.filter("children", lambda _, i: i != F.col("seat")), F.col("seat"))
    met = docs.join(ways, F.col("parent") == F.col("start"), "left").withColumn(
        "steps", F.when(F.col("start").isNotNull(), F.concat(F.array(own), "steps")).otherwise(F.array().cast("array<struct<before:string,after:string>>")))
    return met.withColumns({
        "folded": F.aggregate("steps", F.col("folded"), lambda folded, x: F.sha2(F.concat(x.before, folded, x.after), 256)),
        "proof": F.concat("proof", F.array_join(F.transform("steps", lambda x: F.concat(x.before, x.after)), "")),
        "parent": F.when(F.col("start").isNotNull(), F.col("next_parent")).otherwise(F.col("parent")),
        "seat": F.when(F.col("start").isNotNull(), F.col("next_seat")).otherwise(F.col("seat"))}).select(docs.columns)


def check_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Check `docs` against a manifest: (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for each document.

    leaf, subroot and root are the manifest's.  folded_root is what the
    document as it is now gives with the stored hashes of its siblings, whose
    digest is proof_sha256; verified tells whether that is the root.  Documents
    are found by source and doc_id; those that share both are paired in order
    of their hashes, those without doc_id by their hash.  What only one side
    has is not verified: without a leaf if the manifest lacks it, without
    folded_root if `docs` lacks it.
    """
    stored = copies(manifest.leaves.select("source", "doc_id", "hash", "at", "first", "parent", "seat")).join(manifest.sources, "first")
    now = copies(docs.select("source", "doc_id", leaf_hash().alias("hash"))).toDF("s", "d", "folded", "c")
    by_hash = F.col("doc_id").isNotNull() | (F.col("hash") == F.col("folded"))
    both = stored.join(now, F.col("source").eqNullSafe(F.col("s")) & F.col("doc_id").eqNullSafe(F.col("d"))
                       & (F.col("copy") == F.col("c")) & by_hash, "full_outer")
    # Documents that only one side has get names that no node has, all different, so that no task gets them all.
    nowhere = -F.abs(F.xxhash64("hash", "folded", "copy", "c"))
    found = both.select(
        F.coalesce("doc_id", "d").alias("doc_id"), F.col("hash").alias("leaf"), "subroot", "root",
        hex_text(F.col("folded")).alias("folded"), F.lit("").alias("proof"), "seat",
        F.coalesce(F.when(F.col("folded").isNotNull(), F.col("parent")), nowhere).alias("parent"))

    nodes, shared, left = manifest.nodes, 1 << LEVEL_BITS, SHARED_NODES
    for level, count in sorted(nodes.groupBy("level").count().collect(), reverse=True):
        left -= count
        shared = level if left >= 0 else shared
    over_leaves = [x[0] for x in manifest.leaves.select(level_of("parent")).distinct().collect()]
    below, above = nodes.where(F.col("level") < shared), nodes.where(F.col("level") >= shared)
    # Nodes of level 1 have no nodes below them, so no way leads to them.  Stored, so that no task groups ways and joins documents at once.
    ways = saved(ways_up(below.where(F.col("level").isin(over_leaves)), below.where("level > 1")), "ways")
    found = folded_up(found, ways)
    found = folded_up(found, F.broadcast(ways_up(above, F.broadcast(above))))
    return found.select(
        "doc_id", *(hex_text(F.col(x)).alias(x) for x in ("leaf", "subroot", "root")), F.sha2("proof", 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"), F.coalesce(F.col("folded") == hex_text(F.col("root")), F.lit(False)).alias("verified"))
