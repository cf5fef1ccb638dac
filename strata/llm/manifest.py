"""A Merkle manifest of a document table: one root digest, and a proof for each row.

Every document is a leaf.  The leaves of a language, in order of ``doc_id``,
form a tree in which eight neighbours become one node; the languages' roots
form such a tree in turn, whose root stands for the whole table.

Only every third level is stored.  A proof needs the levels in between too, so
the 512 stored nodes under one stored ancestor are hashed again when proofs are
made.  The nodes found that way are used for those 512 proofs and dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import dense_keys
from strata.session import materialize

FANOUT = 8
#: Levels from one stored level to the next.
STORED_EVERY = 3
#: Stored nodes under one stored ancestor.
_BLOCK = FANOUT**STORED_EVERY

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass
class Manifest:
    """Stored levels, leaves first, of the languages' trees and of the tree over them.

    Nodes have ``tree``, ``pos`` (from 0), ``size`` (nodes of the tree on this
    level) and ``node``, their digest.
    """

    documents: list[DataFrame]
    languages: list[DataFrame]
    root: str | None


def digest(text: Column) -> Column:
    """SHA-256 as lower-case hex digits."""
    return F.sha2(text.cast("binary"), 256)


def document_digest(fields: tuple[str, ...] = DOCUMENT_FIELDS) -> Column:
    """The digest of a row: each field's length in bytes, a colon and its value, or ``-`` for NULL."""
    value = lambda name: F.col(name).cast("string")
    sized = lambda name: F.concat(F.octet_length(value(name)).cast("string"), F.lit(":"), value(name))
    return digest(F.concat(*(F.coalesce(sized(name), F.lit("-")) for name in fields)))


def build_manifest(documents: DataFrame) -> Manifest:
    """Hash a table with the columns of ``documents`` into a manifest.

    Other columns are ignored.  A NULL ``doc_id`` or ``lang`` sorts first, and
    the NULL language has a tree of its own.  Rows with equal ids are ordered
    by their digests; equal rows are leaves of their own.  A table without
    rows has no root.
    """
    rows = documents.select("lang", "doc_id", document_digest().alias("node"))
    ranked = dense_keys(rows, [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("node")], "rank", "leaves")
    # A language's tree is named by its first leaf's rank, which keeps the languages' order.
    trees = ranked.groupBy(F.col("lang").alias("of")).agg(F.min("rank").alias("tree"), F.count("*").alias("size"))
    leaves = ranked.join(trees, F.col("lang").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("rank") - F.col("tree")).alias("pos"), "size", "node", "doc_id")
    levels = _levels(materialize(leaves, "manifest"))

    roots = dense_keys(levels[-1].select("tree", "node"), [F.col("tree")], "rank", "languages")
    count = F.lit(roots.count())
    above = _levels(materialize(roots.select(
        F.lit(0).cast("long").alias("tree"), (F.col("rank") - 1).alias("pos"), count.cast("long").alias("size"), "node",
        F.col("tree").alias("language")), "manifest"))
    top = above[-1].first()
    return Manifest(levels, above, top.node if top else None)


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels from the leaves up to one node for each tree."""
    levels, most = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        blocks = _with_interior(_blocks(levels[-1], "node"))
        levels.append(materialize(blocks.select(
            "tree", F.col("block").alias("pos"), F.ceil(F.col("size") / _BLOCK).alias("size"),
            F.get(f"level{STORED_EVERY}", F.lit(0)).alias("node")), "manifest"))
        most = -(-most // _BLOCK)
    return levels


def _blocks(nodes: DataFrame, *columns: str) -> DataFrame:
    """The nodes under one stored ancestor as one row, in order: at most 512."""
    return nodes.groupBy("tree", F.floor(F.col("pos") / _BLOCK).alias("block"), "size").agg(
        F.array_sort(F.collect_list(F.struct("pos", *columns))).alias("nodes")).withColumn(
        "level0", F.transform("nodes", lambda n: n.node))


def _with_interior(blocks: DataFrame) -> DataFrame:
    """Hash the levels up to the stored ancestor again, as ``level1`` to ``level3``; a root stays as it is."""
    for level in range(STORED_EVERY):
        own = F.col(f"level{level}")
        runs = F.sequence(F.lit(1), F.size(own), F.lit(FANOUT))
        above = F.transform(runs, lambda first: digest(F.array_join(F.slice(own, first, FANOUT), "")))
        blocks = blocks.withColumn(f"level{level + 1}", F.when(_is_folded(level), above).otherwise(own))
    return blocks


def _is_folded(level: int) -> Column:
    """Whether the tree has several nodes that many levels above the stored one."""
    return F.col("size") > FANOUT**level


def _descend(nodes: DataFrame, ancestors: DataFrame, columns: list[str], result: Callable[[Column, Column], list[Column]]) -> DataFrame:
    """For each node its siblings up to the root.

    ``ancestors`` has ``tree``, ``block``, the ``path`` from there on and more
    columns that are handed down.  ``result`` turns a node and its path into
    what is returned, so that long paths need not leave the task.
    """
    handed = [c for c in ancestors.columns if c not in ("tree", "block", "path")]
    blocks = _with_interior(_blocks(nodes, *columns).join(ancestors, ["tree", "block"]))

    def siblings(level: int, at: Column) -> Column:
        own = F.col(f"level{level}")
        at = F.floor(at / FANOUT**level).cast("int")
        first = at - at % FANOUT
        part = lambda start, length: F.array_join(F.slice(own, start + 1, length), "")
        both = F.struct(part(first, at - first).alias("before"), part(at + 1, first + FANOUT - 1 - at).alias("after"))
        return F.when(_is_folded(level), F.array(both)).otherwise(F.array().cast("array<struct<before:string,after:string>>"))

    path = lambda at: F.concat(*(siblings(level, at) for level in range(STORED_EVERY)), F.col("path"))
    found = F.transform("nodes", lambda n, i: F.struct(n.alias("own"), path(i).alias("up")))
    return (blocks.select("tree", *handed, F.explode(found).alias("found"))
            .select("tree", *handed, *result(F.col("found.own"), F.col("found.up"))))


def _paths(levels: list[DataFrame], tops: DataFrame, columns: list[str], result: Callable[[Column, Column], list[Column]]) -> DataFrame:
    """Descend from the trees' roots to their leaves."""
    if len(levels) == 1:  # trees of one node
        own = F.struct("pos", *columns)
        return levels[0].join(tops.drop("block"), "tree").withColumn("own", own).select(
            "tree", *(c for c in tops.columns if c not in ("tree", "block", "path")), *result(F.col("own"), F.col("path")))
    for nodes in levels[-2:0:-1]:
        tops = _descend(nodes, tops, ["node"], lambda own, up: [own.pos.alias("block"), up.alias("path")])
    return _descend(levels[0], tops, columns, result)


def verify_documents(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Check documents, as they are now, against a manifest made earlier.

    Returns one row for each leaf: ``doc_id``, ``leaf``, ``subroot`` (of its
    language), ``root``, ``proof_sha256`` (the digest of all siblings on the
    way up), ``folded_root`` (what the document's present content and those
    siblings give) and ``verified``: whether that is the manifest's root.

    A document that is gone has a NULL ``folded_root`` and is not verified.
    Where several rows have a leaf's id, one with the leaf's content counts,
    else the one with the smallest digest.  Rows with new ids are not reported.
    """
    shown = materialize(documents.select(F.col("doc_id").alias("id"), document_digest().alias("shown")), "shown")
    same_id = F.col("doc_id").eqNullSafe(F.col("id"))
    leaves = manifest.documents[0]
    exact = shown.distinct().withColumn("same", F.col("shown"))
    leaves = leaves.join(exact.drop("shown"), same_id & (F.col("node") == F.col("same")), "left").drop("id")
    leaves = leaves.join(shown.groupBy("id").agg(F.min("shown").alias("other")), same_id, "left").withColumn(
        "shown", F.coalesce("same", "other"))

    none = F.array().cast("array<struct<before:string,after:string>>")
    top = manifest.languages[-1].select("tree", F.lit(0).cast("long").alias("block"), none.alias("path"))
    languages = _paths(manifest.languages, top, ["node", "language"], lambda own, up: [
        own.language.alias("language"), own.node.alias("subroot"), up.alias("path")])
    tops = languages.select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("block"), "subroot", "path")

    fold = lambda leaf, up: F.aggregate(up, leaf, lambda node, s: digest(F.concat(s.before, node, s.after)))
    siblings = lambda up: F.array_join(F.transform(up, lambda s: F.concat(s.before, s.after)), "")
    found = _paths([leaves, *manifest.documents[1:]], tops, ["node", "doc_id", "shown"], lambda own, up: [
        own.doc_id.alias("doc_id"), own.node.alias("leaf"), digest(siblings(up)).alias("proof_sha256"), fold(own.shown, up).alias("folded_root")])
    root = F.lit(manifest.root).cast("string")
    return found.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                        F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
