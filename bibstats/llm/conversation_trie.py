"""The prefix trie of many conversations: which openings they share, and how much text that saves.

A node is a distinct sequence of first turns. Nodes get their names by halving: sequences
are cut at half their greatest length, the cut prefix is named, and both halves, the trie above the cut and
the forest below each cut prefix, are then cut in the same way at once. After as many cuts as the length has
bits, every turn stands alone under the name of all that comes before it.

Each node belongs to its smallest member. The nodes of one conversation form a chain that hangs from a
node of a smaller one, so the totals of whole chains are added to every node above them, and
no subtree is walked level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibstats.llm.tables import staged, with_running_totals

# Turns of a conversation that one row holds.
BLOCK_TURNS = 256


def hashed_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, depth, token and n_bytes of every turn of ``conversations`` (conv_id, turn, role, text).

    ``depth`` numbers a conversation's turns from 1 in the order of turn (null first), role and text. Equal
    tokens mean equal role and text; a null role or text is an empty one. Repeated rows are turns of their
    own, and turns without a conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("token"),
        F.octet_length(text).cast("bigint").alias("n_bytes"),
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    turns = with_running_totals(turns, order, "turns", drop=("turn", "role", "text"), before=F.lit(1))
    turns = staged(turns, "turn-places")
    first = turns.groupBy("conv_id").agg(F.min("before").alias("first"))
    return turns.join(first, "conv_id").select("conv_id", (F.col("before") - F.col("first") + 1).alias("depth"), "token", "n_bytes")


def _halved(rows: DataFrame, length: int) -> DataFrame:
    """Cut the ``turns`` of every row in halves until each stands alone; ``name`` then names all that comes before it."""
    half = 1 << (length - 1).bit_length()
    while half > 1:
        half //= 2
        upper, lower = F.slice("turns", 1, half), F.slice("turns", half + 1, half)
        cut = F.md5(F.concat("name", F.array_join(F.transform(upper, lambda t: t["token"]), "")))
        parts = F.array(F.struct("name", upper.alias("turns")), F.struct(cut.alias("name"), lower.alias("turns")))
        rows = rows.select("conv_id", F.explode(F.filter(parts, lambda p: F.size(p["turns"]) > 0)).alias("part")).select("conv_id", "part.*")
    return rows.select("conv_id", "name", F.col("turns")[0].alias("turn")).select("conv_id", "name", "turn.*")


def _named(blocks: DataFrame, longest: int, block_turns: int) -> DataFrame:
    """Name the prefix before every turn of ``blocks`` (conv_id, block, turns), for conversations of up to ``longest`` turns.

    What comes before a block is named in the same way, from one token for each earlier block.
    """
    if longest <= block_turns:
        return _halved(blocks.select("conv_id", F.lit("").alias("name"), "turns"), longest)
    blocks = staged(blocks, "turn-blocks")
    token = F.md5(F.array_join(F.transform("turns", lambda t: t["token"]), ""))
    above = blocks.select("conv_id", F.floor(F.col("block") / block_turns).alias("of"), F.struct(F.col("block").alias("at"), token.alias("token")).alias("turn"))
    above = above.groupBy("conv_id", F.col("of").alias("block")).agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    above = _named(above, -(-longest // block_turns), block_turns).select("conv_id", F.col("at").alias("block"), "name")
    return _halved(blocks.join(above, ["conv_id", "block"]).select("conv_id", "name", "turns"), block_turns)


def named_prefixes(turns: DataFrame, conv_ids: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """conv_id, depth, name, n_bytes and is_end for every number of first turns of every conversation, from 0.

    ``turns`` are as ``hashed_turns`` gives them, and ``conv_ids`` lists all conversations, those without turns
    too. Equal names mean equal first turns; ``n_bytes`` is the size of the last of them.
    """
    # A turn follows the prefix before it and ends the one that it completes.
    no_text = F.lit(None).cast("string")
    uses = F.array(
        F.struct((F.col("depth") - 1).alias("at"), F.col("token").alias("token"), F.lit(None).cast("bigint").alias("n_bytes")),
        F.struct(F.col("depth").alias("at"), no_text.alias("token"), F.col("n_bytes").alias("n_bytes")),
    )
    rows = turns.select("conv_id", F.explode(uses).alias("use")).select("conv_id", "use.*")
    rows = rows.unionByName(conv_ids.select("conv_id", F.lit(0).cast("bigint").alias("at"), no_text.alias("token"), F.lit(0).cast("bigint").alias("n_bytes")))
    longest = (turns.agg(F.max("depth")).first()[0] or 0) + 1

    def in_order(column: str):
        return F.array_sort(F.collect_list(F.when(F.col(column).isNotNull(), F.struct("at", column))))

    blocks = rows.groupBy("conv_id", F.floor(F.col("at") / block_turns).alias("block")).agg(
        in_order("n_bytes").alias("own"), in_order("token").alias("next")
    )
    both = F.transform(
        F.arrays_zip("own", "next"),
        lambda t: F.struct(t["own"]["at"].alias("at"), t["next"]["token"].alias("token"), t["own"]["n_bytes"].alias("n_bytes")),
    )
    named = _named(blocks.select("conv_id", "block", both.alias("turns")), longest, block_turns)
    return named.select("conv_id", F.col("at").alias("depth"), "name", "n_bytes", F.col("token").isNull().alias("is_end"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each run of equal names, over the ids of all its rows; runs may span batches."""
    open_name, digest = None, hashlib.sha256()
    for batch in batches:
        names, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        starts = [0, *(np.flatnonzero([a != b for a, b in zip(names[1:], names)]) + 1).tolist()] if names else []
        done = []
        for start, end in zip(starts, [*starts[1:], len(names)]):
            text = ",".join(map(str, ids[start:end]))
            if names[start] == open_name:
                digest.update(f",{text}".encode())
                continue
            if open_name is not None:
                done.append((open_name, digest.hexdigest()))
            open_name, digest = names[start], hashlib.sha256(text.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["name", "ends_sha256"])
    if open_name is not None:
        yield pa.RecordBatch.from_arrays([pa.array([open_name]), pa.array([digest.hexdigest()])], ["name", "ends_sha256"])


def end_digests(prefixes: DataFrame) -> DataFrame:
    """name and ends_sha256: a digest of the ids of the conversations that end at each node, in numerical order.

    A digest has to read its ids in order, so those of one node pass through one task; they stream past and are not held.
    """
    ends = prefixes.where("is_end").select("name", "conv_id")
    return ends.repartition("name").sortWithinPartitions("name", "conv_id").mapInArrow(_digests, "name string, ends_sha256 string")


def trie_nodes(turns: DataFrame, conv_ids: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each node: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    A node is named by its smallest member and its depth; the root has depth 0 and no parent. ``n_leaves`` and
    ``saved_tokens`` are totals of the subtree with its top: nodes without children, and the bytes of last turns that
    need not be stored again for the other members. ``ends_sha256`` digests the ids of the members
    without further turns, comma-joined. No conversations give no nodes.
    """
    prefixes = staged(named_prefixes(turns, conv_ids, block_turns), "prefixes")
    nodes = prefixes.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.count(F.lit(1)).alias("n_convs"),
        (F.count_if("is_end") == F.count(F.lit(1))).cast("bigint").alias("leaf"),
        ((F.count(F.lit(1)) - 1) * F.max("n_bytes")).alias("saved"),
    )
    # Sums from a chain's lower end up to, but not including, each of its nodes.
    nodes = with_running_totals(nodes, [F.col("conv_id"), F.desc("depth")], "trie-nodes", leaves_below=F.col("leaf"), saved_below=F.col("saved"))
    nodes = staged(nodes, "trie-chains")
    chains = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("top"),
        F.max("depth").alias("bottom"),
        F.sum("leaf").alias("chain_leaves"),
        F.sum("saved").alias("chain_saved"),
        F.min("leaves_below").alias("leaves_before"),
        F.min("saved_below").alias("saved_before"),
    )
    chains = staged(chains, "trie-chain-totals")
    passed = staged(prefixes.join(chains, "conv_id").where("depth < top").select("name", "conv_id", "depth", "top", "chain_leaves", "chain_saved"), "trie-grafts")
    grafts = passed.groupBy("name").agg(
        F.sum("chain_leaves").alias("leaves"), F.sum("chain_saved").alias("saved_above"), F.count_if(F.col("depth") == F.col("top") - 1).alias("hanging")
    )
    parents = passed.where("depth = top - 1").select("name", F.col("conv_id").alias("child"))
    parents = parents.join(nodes.select("name", F.col("conv_id").alias("hangs_from")), "name").select(F.col("child").alias("conv_id"), "hangs_from")
    chains = chains.select("conv_id", "top", "bottom", "leaves_before", "saved_before").join(parents, "conv_id", "left")

    def total(below: str, before: str, own: str, grafted: str):
        return F.col(below) - F.col(before) + F.col(own) + F.coalesce(grafted, F.lit(0))

    return (
        nodes.join(chains, "conv_id")
        .join(grafts, "name", "left")
        .join(end_digests(prefixes), "name", "left")
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("hangs_from")).alias("parent_conv_id"),
            "n_convs",
            (F.coalesce("hanging", F.lit(0)) + (F.col("depth") < F.col("bottom")).cast("bigint")).alias("n_children"),
            total("leaves_below", "leaves_before", "leaf", "leaves").alias("n_leaves"),
            total("saved_below", "saved_before", "saved", "saved_above").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
        )
    )


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The nodes (see ``trie_nodes``) of a table of turns: conv_id, turn, role, text. Other columns are ignored."""
    turns = staged(hashed_turns(conversations), "hashed-turns")
    return trie_nodes(turns, turns.select("conv_id").distinct())
