"""Prefix trie of conversations: which of them start alike, and what sharing the start would save.

Every distinct turn gets a number, so a conversation is a short row of numbers. Conversations are sorted
by these rows and dealt over ranges. Each range is cut into shards of bounded size, and each shard becomes a
ternary search tree, balanced by inserting the middle conversation first. One walk over the
tree, without recursion, adds up members, leaves and savings.

Only beginnings that a shard's first or last conversation has can go on in another shard. These few nodes,
one path at each edge, are merged in the order of the shards; all others are final.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgrid.llm.common import stored, words

SHARD_TURNS = 100_000
MEMBERS = 1 << 16  # conversation ids handed on in one row at most
NO_MEMBERS = hashlib.sha256().hexdigest()

NODE = ("shard long, place long, open boolean, parent long, depth long, turn long, words long, conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, parent_conv_id long")
MERGED = ("shard long, place long, node long, parent long, depth long, conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def _batches(rows: list[tuple], schema: pa.Schema, size: int = 10_000):
    for at in range(0, len(rows), size):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[at:at + size]), schema)], schema=schema)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])


class Tree:
    """A ternary search tree over rows of turn numbers. Node 0 is the root, which has no turn; as a child, 0 means none."""

    def __init__(self):
        self.turn, self.words = [0], [0]
        self.low, self.high, self.down = [0], [0], [0]
        self.members, self.least, self.ends = [0], [None], [NO_MEMBERS]

    def _new(self, turn: int, size: int) -> int:
        for field, value in ((self.turn, turn), (self.words, size), (self.low, 0), (self.high, 0), (self.down, 0),
                             (self.members, 0), (self.least, None), (self.ends, NO_MEMBERS)):
            field.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], sizes: list[int], members: int, least: int, ends: str) -> None:
        at = 0
        for turn, size in zip(turns, sizes):
            links, here = self.down, at
            while links[here] and self.turn[links[here]] != turn:
                here = links[here]
                links = self.low if turn < self.turn[here] else self.high
            if not links[here]:
                new = self._new(turn, size)
                links[here] = new
            at = links[here]
        self.members[at], self.least[at], self.ends[at] = members, least, ends

    def path(self, turns: list[int]) -> list[int]:
        """The nodes of a row of turns that was inserted, root first."""
        nodes = [0]
        for turn in turns:
            node = self.down[nodes[-1]]
            while self.turn[node] != turn:
                node = self.low[node] if turn < self.turn[node] else self.high[node]
            nodes.append(node)
        return nodes


def shard_nodes(shard: int, found: list[tuple]) -> list[tuple]:
    """All nodes of a shard as rows of ``NODE``. ``found``: distinct turns, sizes, members, least and ends, sorted by turns.

    Nodes on the first and last path are open: they count only what hangs off them here and is not open itself.
    """
    tree, spans = Tree(), [(0, len(found))]
    while spans:
        a, b = spans.pop()
        if a < b:
            middle = (a + b) // 2
            tree.insert(*found[middle])
            spans += [(a, middle), (middle + 1, b)]
    size = len(tree.turn)
    parent, depth, order, left = [0] * size, [0] * size, [], [(tree.down[0], 0)]
    while left:
        node, above = left.pop()
        if node:
            order.append(node)
            parent[node], depth[node] = above, depth[above] + 1
            left += [(tree.low[node], above), (tree.high[node], above), (tree.down[node], node)]
    edge = list(dict.fromkeys(tree.path(found[0][0]) + tree.path(found[-1][0])))  # in the order of a walk
    place = {node: i for i, node in enumerate(edge)}
    members, least = tree.members, tree.least
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in reversed(order):
        above = parent[node]
        members[above] += members[node]
        least[above] = least[node] if least[above] is None else min(least[above], least[node])
        if node not in place:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * tree.words[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    rows = []
    for node in [*edge, *(n for n in order if n not in place)]:
        above = parent[node]
        rows.append((shard, place.get(node), node in place, place.get(above), depth[node], tree.turn[node], tree.words[node], least[node],
                     members[node], children[node], leaves[node], saved[node], tree.ends[node], None if above in place else least[above]))
    return rows


def _shards(batches, shard_turns: int):
    """Trees over sorted conversations: rows of ``turns``, ``sizes`` and ``members`` (ids; a conversation may go on in the next row)."""
    first, shard, schema = TaskContext.get().partitionId() << 32, 0, _arrow(NODE)
    found, turns, held = [], None, 0

    def finished():
        return (turns, sizes, members, least, digest.hexdigest())

    for batch in batches:
        for now, size, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
            text = ",".join(map(str, ids))
            if now == turns:
                digest.update(f",{text}".encode())
                members, least = members + len(ids), min(least, ids[0])
                continue
            if turns is not None:
                found.append(finished())
                held += len(turns) + 1
                if held >= shard_turns:
                    yield from _batches(shard_nodes(first + shard, found), schema)
                    found, held, shard = [], 0, shard + 1
            turns, sizes, members, least, digest = now, size, len(ids), ids[0], hashlib.sha256(text.encode())
    if turns is not None:
        found.append(finished())
        yield from _batches(shard_nodes(first + shard, found), schema)


def _merged(batches):
    """Open nodes of all shards, in order, as rows of ``MERGED``: one per open node with its final ``node``, one per final node."""
    schema, path, numbers = _arrow(MERGED), [], 0

    def close():
        node = path.pop()
        node["leaves"] = node["leaves"] or 1
        node["saved"] += (node["members"] - 1) * node["words"]
        if path:
            above = path[-1]
            above["children"] += 1
            above["leaves"] += node["leaves"]
            above["saved"] += node["saved"]
        return (None, None, node["number"], path[-1]["number"] if path else None, len(path), node["least"], node["members"],
                node["children"], node["leaves"], node["saved"], node["ends"])

    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            depth = row["depth"]
            if len(path) > depth and path[depth]["turn"] != row["turn"]:
                while len(path) > depth:
                    rows.append(close())
            if len(path) == depth:
                path.append({"number": numbers, "turn": row["turn"], "words": row["words"], "least": row["conv_id"],
                             "members": 0, "children": 0, "leaves": 0, "saved": 0, "ends": NO_MEMBERS})
                numbers += 1
            node = path[depth]
            node["least"] = min(node["least"], row["conv_id"])
            for name, value in (("members", "n_convs"), ("children", "n_children"), ("leaves", "n_leaves"), ("saved", "saved_tokens")):
                node[name] += row[value]
            if row["ends_sha256"] != NO_MEMBERS:  # equal conversations are all in one shard
                node["ends"] = row["ends_sha256"]
            rows.append((row["shard"], row["place"], node["number"], *[None] * 8))
        yield from _batches(rows, schema)
    yield from _batches([close() for _ in range(len(path))], schema)


def _encoded(turns: DataFrame) -> DataFrame:
    """``conv``, ``at``, ``key``, ``id`` and ``size`` (words) of each turn; turns with equal role and text have equal ids."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The role's length keeps role and text apart in the joined string.
    key = F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text).cast("binary"), 256))
    keyed = stored(turns.select("conv", "at", key.alias("key"), F.size(words(F.col("text"))).cast("long").alias("size")), "turns")
    numbers = stored(keyed.select("key").distinct().select("key", F.monotonically_increasing_id().alias("id")), "dictionary")
    return keyed.join(numbers, "key")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text", shard_turns: int = SHARD_TURNS) -> DataFrame:
    """A row per distinct beginning of conversations, from the empty one (``depth`` 0) on.

    Columns: ``conv_id`` (the smallest conversation that starts so), ``depth``, ``parent_conv_id``, ``n_convs`` (how many start so),
    ``n_children``, ``n_leaves`` (beginnings below it, or itself, that nothing continues), ``saved_tokens`` (words that need not
    be processed again if each beginning from here on is processed once), ``ends_sha256`` (of the ids of the conversations that
    are just this, ascending and joined by commas).

    Turns go by ``turn``, a null first, then by content; repeated rows are turns of their own. A null role or text
    equals an empty one. Turns without a conversation's id are left out. ``conversations`` may
    list further ids, of conversations without turns, which are members of the root alone. A tree
    takes ``shard_turns`` turns and one more conversation at most.
    """
    rows = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv"), F.col(turn).alias("at"), F.col(role).alias("role"), F.col(text).alias("text"))
    encoded = _encoded(rows)
    if conversations is not None:
        listed = conversations.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).cast("long").alias("conv"))
        encoded = encoded.unionByName(listed.distinct(), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("at", "key", "id", "size"))))
    whole = encoded.groupBy("conv").agg(ordered.alias("turns")).select(
        "conv", F.col("turns.id").alias("turns"), F.col("turns.size").alias("sizes"))
    # Equal conversations travel together, a bounded range of ids in a row.
    part = F.floor(F.col("conv") / MEMBERS)
    grouped = stored(whole.groupBy("turns", part.alias("part")).agg(
        F.first("sizes").alias("sizes"), F.sort_array(F.collect_list("conv")).alias("members")), "conversations")
    nodes = stored(grouped.repartitionByRange("turns").sortWithinPartitions("turns", "part").select("turns", "sizes", "members")
                   .mapInArrow(lambda batches: _shards(batches, shard_turns), NODE), "shards")

    edges = nodes.where("open").drop("open", "parent", "parent_conv_id").repartition(1).sortWithinPartitions("shard", "place")
    merged = stored(edges.mapInArrow(_merged, MERGED), "edges")
    final = merged.where("shard is null")
    names = final.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    above = merged.where("shard is not null").join(names.withColumnRenamed("parent", "node"), "node").select(
        "shard", F.col("place").alias("parent"), "parent_conv_id")
    closed = nodes.where("not open")
    return (closed.where("parent is null").select(*result)
            .unionByName(closed.where("parent is not null").drop("parent_conv_id").join(above, ["shard", "parent"]).select(*result))
            .unionByName(final.join(names, "parent", "left").select(*result)))
