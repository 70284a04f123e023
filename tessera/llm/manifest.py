"""A Merkle tree over a dataset: one root digest vouches for every document.

Documents are the leaves, ordered by id within their language.  Two
neighbouring nodes make a parent (the last one may be alone) until one node,
the subtree's root, remains; the roots of the languages are combined in the same way.
Anyone who keeps the dataset's root can later check a single document with
the digests next to its way up, its proof, and without the other documents.

The tree is built from blocks of ``2 ** BLOCK_LEVELS`` neighbours.  A block
holds each of its levels as one string of concatenated hex digests: a parent
is the hash of a fixed-width piece of the level below, and a sibling is the
piece beside a node.  The blocks' top digests are the leaves of the next layer of
blocks, so a tree of any size takes a few small shuffles and no task sees
more than one block at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbering import bounded_broadcast, number_rows
from tessera.llm.common import documents, staged

BLOCK_LEVELS = 8
WIDTH = 64  # hex digits of a SHA-256 digest
GROUP_BROADCAST_ROWS = 100_000
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(*values: Column) -> Column:
    """SHA-256 of some values, each written as its length in bytes, a colon and itself; null as ``-``."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _parents(level: Column) -> Column:
    """The level above: one digest for every two of ``level``."""
    last = F.floor((F.length(level) - 1) / (2 * WIDTH)).cast("int")
    pair = lambda i: F.sha2(F.substring(level, i * 2 * WIDTH + 1, F.lit(2 * WIDTH)), 256)
    return F.array_join(F.transform(F.sequence(F.lit(0), last), pair), "")


def _steps(size: Column) -> Column:
    """The levels 0, 1, ... that a block of a tree of ``size`` nodes climbs: none if it is one node."""
    height = F.ceil(F.log2(size.cast("double"))).cast("int")
    return F.slice(F.array(*map(F.lit, range(BLOCK_LEVELS))), F.lit(1), F.least(height, F.lit(BLOCK_LEVELS)))


def build(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The layers of blocks above ``nodes`` (tree, size, place, node and any others), and each tree's root (tree, node).

    ``place`` counts the nodes of a tree from 0 to ``size`` - 1.
    """
    layers = []
    while True:
        block = F.floor(F.col("place") / 2**BLOCK_LEVELS).alias("block")
        members = F.struct("place", *(c for c in nodes.columns if c not in ("tree", "size", "place")))
        blocks = nodes.groupBy("tree", "size", block).agg(F.sort_array(F.collect_list(members)).alias("members"))
        lowest = F.array_join("members.node", "")
        levels = F.reduce(_steps(F.col("size")), F.array(lowest), lambda done, _: F.array_append(done, _parents(F.element_at(done, -1))))
        layers.append(staged(blocks.withColumn("levels", levels), "tree-blocks"))
        above = F.ceil(F.col("size") / 2**BLOCK_LEVELS).alias("size")
        nodes = layers[-1].select("tree", above, F.col("block").alias("place"), F.element_at("levels", -1).alias("node"))
        if nodes.where("size > 1").isEmpty():
            return layers, nodes.select("tree", "node")


def _siblings(place: Column, size: Column, levels: Column) -> Column:
    """What stands before and after a node and each of its parents within the block."""

    def beside(step: Column) -> Column:
        at = F.call_function("shiftright", (place % 2**BLOCK_LEVELS).cast("int"), step)
        other = F.substring(F.get(levels, step), at.bitwiseXOR(F.lit(1)) * WIDTH + 1, F.lit(WIDTH))
        is_right = at % 2 == 1
        return F.struct(F.when(is_right, other).otherwise("").alias("before"), F.when(is_right, "").otherwise(other).alias("after"))

    return F.transform(_steps(size), beside)


def prove(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every lowest node with its ``proof``: the siblings on its way up, then those of ``above`` (tree, proof)."""
    above = above.select("tree", F.lit(0).cast("bigint").alias("block"), F.col("proof").alias("rest"))
    for blocks in reversed(layers):
        own = blocks.schema["members"].dataType.elementType.names
        proof = lambda m: F.concat(_siblings(m["place"], F.col("size"), F.col("levels")), F.col("rest")).alias("proof")
        proved = F.transform("members", lambda m: F.struct(*(m[c].alias(c) for c in own), proof(m)))
        found = blocks.join(above, ["tree", "block"]).select("tree", F.inline(proved))
        above = found.select("tree", F.col("place").alias("block"), F.col("proof").alias("rest"))
    return found


def fold(digest: Column, proof: Column) -> Column:
    """The root to which ``digest`` leads with the siblings of ``proof``."""
    return F.reduce(proof, digest, lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))


def manifest(leaves: DataFrame) -> DataFrame:
    """Proofs for ``leaves`` (doc_id, lang, leaf and any others): adds ``proof``, ``subroot`` and ``root``.

    Languages are ordered by their bytes, null first, and leaves by doc_id, null
    first; rows with one doc_id by their digest.  Repeated rows are leaves of
    their own, and an empty table gives an empty result.
    """
    leaves = staged(leaves.withColumnRenamed("leaf", "node"), "leaves")
    ordered = number_rows(leaves, [F.col("lang"), F.col("doc_id"), F.col("node")], "position", start=0)
    groups = staged(ordered.groupBy("lang").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("size")), "groups")
    groups = staged(number_rows(groups, [F.col("first")], "tree", start=0), "groups")
    named = bounded_broadcast(groups.withColumnRenamed("lang", "of"), GROUP_BROADCAST_ROWS)
    nodes = ordered.join(named, F.col("lang").eqNullSafe(F.col("of"))).withColumn("place", F.col("position") - F.col("first"))
    layers, subroots = build(nodes.drop("of", "lang", "position", "first"))
    subroots = staged(subroots, "subroots")
    tops = subroots.select(F.lit(0).alias("tree"), F.lit(groups.count()).alias("size"), F.col("tree").alias("place"), "node")
    top_layers, roots = build(tops)
    root = roots.first()
    no_more = F.array().cast("array<struct<before: string, after: string>>")
    upper = prove(top_layers, roots.select("tree", no_more.alias("proof"))).select(F.col("place").alias("tree"), "proof")
    proved = prove(layers, upper).join(bounded_broadcast(subroots.withColumnRenamed("node", "subroot"), GROUP_BROADCAST_ROWS), "tree")
    return proved.drop("tree", "place").withColumnRenamed("node", "leaf").withColumn("root", F.lit(root and root["node"]))


def verify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of all ``documents``, tried out on changed ones.

    In a fixed seventh of the documents (by the checksum of their id) the
    character count is raised by one, as if the copy had been tampered with.
    ``folded_root`` is where such a document, or else the true one, leads with its proof, and
    ``verified`` whether that is the root.  ``proof_sha256`` is the hash of the proof.
    """
    docs = documents(spark, folder, *FIELDS)
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False))
    seen = F.when(changed, record_digest(*(F.col(c) + 1 if c == "n_chars" else F.col(c) for c in FIELDS)))
    leaves = docs.select("doc_id", "lang", record_digest(*map(F.col, FIELDS)).alias("leaf"), seen.alias("changed_leaf"))
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    proved = manifest(leaves).withColumn("folded_root", fold(F.coalesce("changed_leaf", "leaf"), F.col("proof")))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
