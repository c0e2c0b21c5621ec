"""The tree of shared beginnings of conversations, built from vertical bitmaps.

Conversations are dealt into shards of neighbouring ids. A shard has one
bitset for each (position, turn): the conversations that say this turn there.
Going down from all conversations of the shard, a node's bitset and the
postings of the next position give its children; bit counts give their sizes.
Nodes of different shards with the same turns are then merged, so a beginning
that a third of all conversations share costs one row in each shard.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import written

SHARD = 4096  # conversations at most
SHARD_BITS = 1 << 28  # of all postings together, which fewer, longer conversations reach first
NODE = "shard long, at long, above long, span long, name binary, depth long, least long, size long, ending long, chars long, ends string"
MERGED = "name binary, conv_id long, n_convs long, n_ending long, ends_sha256 string"
PART = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def rows_of(values: dict[str, list], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split(" ") for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(values[n], kinds[k]) for n, k in fields], [n for n, _ in fields])


def members_of(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def shard_nodes(ids: list[int], turns: list[list[bytes]], chars: list[list[int]]) -> dict[str, list]:
    """Every distinct beginning in a shard, parents before their children.

    `above` is the parent's place, `span` the number of nodes below and at a
    node, which follow one another. `name` is a hash of all turns so far.
    """
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ends: dict[int, int] = defaultdict(int)
    for own, said in enumerate(turns):
        bit = 1 << own
        ends[len(said)] |= bit
        for position, turn in enumerate(said):
            postings[position, turn] |= bit
    out: dict[str, list] = {c.split(" ")[0]: [] for c in NODE.split(", ")}
    below = [((1 << len(ids)) - 1, 0, b"", -1, 0)]
    while below:
        members, depth, name, above, length = below.pop()
        at = len(out["at"])
        ending = members & ends.get(depth, 0)
        row = {
            "at": at, "above": above, "span": 1, "name": name, "depth": depth, "least": ids[(members & -members).bit_length() - 1],
            "size": members.bit_count(), "ending": ending.bit_count(), "chars": length, "ends": ",".join(str(ids[i]) for i in members_of(ending)),
        }
        for column, value in row.items():
            out[column].append(value)
        rest = members ^ ending
        while rest:
            one = (rest & -rest).bit_length() - 1
            turn = turns[one][depth]
            child = members & postings[depth, turn]
            below.append((child, depth + 1, hashlib.md5(name + turn).digest(), at, chars[one][depth]))
            rest ^= child
    for at in range(len(out["at"]) - 1, 0, -1):
        out["span"][out["above"][at]] += out["span"][at]
    return out


def shard_tries(turns: DataFrame, most: int) -> DataFrame:
    """The nodes of all shards of at most so many conversations; `turns` has conv_id, said (null: only that there is such a conversation) and chars, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        ids: list[int] = []
        said: list[list[bytes]] = []
        chars: list[list[int]] = []
        count = 0

        def close() -> pa.RecordBatch:
            nodes = shard_nodes(ids, said, chars)
            nodes["shard"] = [shard] * len(nodes["at"])
            return rows_of(nodes, NODE)

        for batch in batches:
            for conversation, turn, length in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "said", "chars")), strict=True):
                if not ids or ids[-1] != conversation:
                    if len(ids) >= most or len(ids) * count > SHARD_BITS:
                        yield close()
                        ids, said, chars, count, shard = [], [], [], 0, shard + 1
                    ids.append(conversation)
                    said.append([])
                    chars.append([])
                if turn is not None:
                    said[-1].append(turn)
                    chars[-1].append(length)
                    count += 1
        if ids:
            yield close()

    return written(turns.mapInArrow(run, NODE), "tries")


def merged_nodes(nodes: DataFrame) -> DataFrame:
    """One row per distinct beginning: smallest member, sizes, and the hash of the ids that end there.

    Shards hold ascending ranges of ids, so the lists are read one after the other, never gathered.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, digest, listed = None, None, False
        for batch in batches:
            out: dict[str, list] = {c.split(" ")[0]: [] for c in MERGED.split(", ")}
            for name, least, size, ending, ends in zip(*(batch.column(c).to_pylist() for c in ("name", "least", "size", "ending", "ends")), strict=True):
                if held is None or held["name"] != name:
                    if held is not None:
                        for column, value in (held | {"ends_sha256": digest.hexdigest()}).items():
                            out[column].append(value)
                    held, digest, listed = {"name": name, "conv_id": least, "n_convs": 0, "n_ending": 0}, hashlib.sha256(), False
                held["n_convs"] += size
                held["n_ending"] += ending
                if ends:
                    digest.update(("," + ends if listed else ends).encode())
                    listed = True
            yield rows_of(out, MERGED)
        if held is not None:
            yield rows_of({k: [v] for k, v in (held | {"ends_sha256": digest.hexdigest()}).items()}, MERGED)

    rows = nodes.select("name", "least", "size", "ending", "ends")
    return rows.repartition("name").sortWithinPartitions("name", "least").mapInArrow(run, MERGED)


def sums_below(nodes: pa.Table) -> pa.Table:
    """A shard's share of what lies below its nodes. A node counts in the shard that has its smallest member."""
    nodes = nodes.sort_by("at")
    at, above, span, depth, least, chars, first, size, ending = (
        nodes[c].to_numpy() for c in ("at", "above", "span", "depth", "least", "chars", "conv_id", "n_convs", "n_ending")
    )
    own = least == first
    total = lambda values: (sums := np.append(0, np.cumsum(np.where(own, values, 0))))[at + span] - sums[at]
    parent = pa.array(first[above], pa.int64(), mask=above < 0)
    children = np.bincount(above[own & (above >= 0)], minlength=len(at))
    return pa.table({
        "conv_id": first, "depth": depth, "parent_conv_id": parent, "n_convs": size, "n_children": children,
        "n_leaves": total((ending == size).astype(np.int64)), "saved_tokens": total((size - 1) * chars), "ends_sha256": nodes["ends_sha256"],
    })


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """One row for each distinct sequence of first turns (role, text), the empty one included.

    `turns` has conv_id, turn, role and text; `conversations`, if given, names
    further conversations in conv_id, which may have no turns. Turns follow
    their number, unnumbered ones first; those with equal numbers have a fixed
    but arbitrary order. A null role or text is empty, rows without conv_id are left
    out, repeated rows are repeated turns, other columns are ignored. Without
    any conversation the result is empty.

    conv_id is the smallest conversation that begins so, which with depth
    names the node; parent_conv_id is that of the node above, null for the
    root. n_convs conversations begin so. n_children and n_leaves count the
    nodes right below and the childless ones at or below. saved_tokens is what a
    cache of shared beginnings saves at and below the node: each node's last
    text, in characters, for every conversation but the first. ends_sha256 is
    the hash of the conversations that end here, as ascending, comma-joined ids.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").alias("place"), said.alias("said"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.col("place").asc_nulls_first(), "said")
    nodes = shard_tries(ordered.select("conv_id", "said", "chars"), shard)
    joined = nodes.drop("ends", "size", "ending").join(merged_nodes(nodes), "name").drop("name")
    parts = joined.groupBy("shard").applyInArrow(sums_below, PART)
    return parts.groupBy("conv_id", "depth").agg(
        F.max("parent_conv_id").alias("parent_conv_id"), F.max("n_convs").alias("n_convs"),
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256"),
    )
