"""The shared beginnings of conversations, as a trie of turns.

Every distinct sequence of first turns is a node; conversations that begin with
it are its members. A turn is known by 16 bytes, a digest of its role and text,
and a conversation by its turns' digests in a row. These keys are sorted over
the cluster. Each task walks through its share and builds adaptive radix trees,
a bounded number of keys at a time: nodes grow through four layouts with their
number of children, and bytes without a branch are kept in one piece. Places
where a turn ends become nodes of the result.

A node whose members lie in one tree is final. Only those on the path between
two neighbouring trees are shared, so their figures are added up afterwards.
For that, each tree knows how many turns its first key shares with the key
before it and its last key with the one after, and leaves out what another
tree counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.plans.storage import cut_lineage

TURN_BYTES = 16
TREE_KEYS = 20_000  # a tree ends after so many different keys,
TREE_BYTES = 8 << 20  # or so many bytes of keys
ROWS_PER_BATCH = 20_000
WORD = r"[^\x20\x09-\x0D]+"
SMALL_LAYOUTS = (4, 16)
INDEXED = 48


class Few:
    """Up to 4, then up to 16 children: their bytes in order, and the children beside them."""

    def __init__(self, first: int, node: Node):
        self.size, self.bytes, self.nodes = SMALL_LAYOUTS[0], bytearray([first]), [node]

    def get(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return None if at < 0 else self.nodes[at]

    def put(self, byte: int, node: Node) -> Few | Indexed:
        if len(self.nodes) == SMALL_LAYOUTS[1]:
            return Indexed(self).put(byte, node)
        self.size = SMALL_LAYOUTS[len(self.nodes) >= SMALL_LAYOUTS[0]]
        at = sum(b < byte for b in self.bytes)
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def in_order(self) -> list[Node]:
        return self.nodes


class Indexed:
    """Up to 48 children: a table of 256 places says where each byte's child is."""

    def __init__(self, few: Few):
        self.places, self.nodes = bytearray(256), list(few.nodes)
        for at, byte in enumerate(few.bytes, 1):
            self.places[byte] = at

    def get(self, byte: int) -> Node | None:
        at = self.places[byte]
        return self.nodes[at - 1] if at else None

    def put(self, byte: int, node: Node) -> Indexed | Full:
        if len(self.nodes) == INDEXED:
            return Full(self).put(byte, node)
        self.nodes.append(node)
        self.places[byte] = len(self.nodes)
        return self

    def in_order(self) -> list[Node]:
        return [self.nodes[at - 1] for at in self.places if at]


class Full:
    """One slot for every byte."""

    def __init__(self, indexed: Indexed):
        self.nodes = [indexed.get(byte) for byte in range(256)]

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> Full:
        self.nodes[byte] = node
        return self

    def in_order(self) -> list[Node]:
        return [node for node in self.nodes if node is not None]


class Members:
    """The conversations of exactly one key, which arrive by ascending id."""

    __slots__ = ("key", "words", "smallest", "n", "_digest")

    def __init__(self, key: bytes, words: list[int], conv_id: int):
        self.key, self.words, self.smallest, self.n = key, words, conv_id, 1
        self._digest = hashlib.sha256(b"%d" % conv_id)

    def add(self, conv_id: int) -> None:
        self.n += 1
        self._digest.update(b",%d" % conv_id)

    @property
    def digest(self) -> str:
        return self._digest.hexdigest()


class Node:
    """A branch of the tree: ``path`` are the bytes that all keys below share, ``end`` the members whose key ends there."""

    __slots__ = ("path", "children", "end", "n", "smallest", "words", "tops", "below", "leaves", "saved")

    def __init__(self, path: bytes, end: Members | None = None):
        self.path, self.children, self.end = path, None, end

    def attach(self, byte: int, node: Node) -> None:
        self.children = Few(byte, node) if self.children is None else self.children.put(byte, node)


def shared_bytes(a: bytes, b: bytes) -> int:
    """How many bytes two keys have in common at the start."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def insert(node: Node, members: Members) -> None:
    """Add one key to the tree below ``node``."""
    key, at = members.key, 0
    while True:
        rest = key[at : at + len(node.path)]
        same = shared_bytes(node.path, rest)
        if same < len(node.path):
            below = Node(node.path[same + 1 :], node.end)
            below.children = node.children
            byte, node.path, node.children, node.end = node.path[same], node.path[:same], None, None
            node.attach(byte, below)
        at += same
        if at == len(key):
            node.end = members
            return
        child = node.children.get(key[at]) if node.children else None
        if child is None:
            node.attach(key[at], Node(key[at + 1 :], members))
            return
        node, at = child, at + 1


def path_ids(key: bytes, turns: int) -> list[bytes]:
    """Names of the nodes on a key's path, from the root to ``turns`` turns; the same in every tree."""
    digest, names = hashlib.blake2b(digest_size=TURN_BYTES), []
    for depth in range(turns + 1):
        digest.update(key[TURN_BYTES * (depth - 1) : TURN_BYTES * depth] if depth else b"")
        names.append(digest.copy().digest())
    return names


class Tree:
    """Radix tree over consecutive sorted keys.

    ``before`` and ``after`` are the turns that the first key shares with the
    key before it and the last key with the one after, -1 where there is none.
    """

    def __init__(self, members: list[Members], before: int, after: int):
        first, last = members[0].key, members[-1].key
        self.before, self.after = before, after
        self.names = path_ids(first, before), path_ids(last, after)
        self.goes_on = after * TURN_BYTES == len(last)  # the next key extends the last one
        self.root = Node(first, members[0])
        for found in members[1:]:
            insert(self.root, found)
        self._add_up()

    def _counted(self, depth: int, left: bool) -> bool:
        """Whether an earlier tree has this node too, and so counts it."""
        return left and depth <= self.before

    def _gain(self, node: Node, depth: int, left: bool) -> int:
        """Words saved at one node, whose last turn is stored once for all members."""
        return (node.n - (not self._counted(depth, left))) * node.words[depth - 1] if depth else 0

    def _add_up(self) -> None:
        """Fill in the figures of all branches, lowest first."""
        order = [(self.root, -1, True, True)]
        for node, above, left, right in order:  # grows while it is read
            below = node.children.in_order() if node.children else []
            end = above + 1 + len(node.path)
            order.extend((child, end, left and i == 0, right and i == len(below) - 1) for i, child in enumerate(below))
        for node, above, left, right in reversed(order):
            below = node.children.in_order() if node.children else []
            parts = [*([node.end] if node.end else []), *below]
            node.n = sum(part.n for part in parts)
            node.smallest = min(part.smallest for part in parts)
            node.words = parts[-1].words
            node.tops = node.below = sum(child.tops for child in below)
            node.leaves = sum(child.leaves for child in below) if below else int(not (right and self.goes_on))
            node.saved = sum(child.saved for child in below)
            if depths := turns_within(above, above + 1 + len(node.path)):
                node.tops = int(not self._counted(depths[0], left))
                node.saved += sum(self._gain(node, depth, left) for depth in depths)

    def nodes(self) -> Iterator[tuple]:
        """``NODE_COLUMNS`` of every node, parents first."""
        stack = [(self.root, -1, True, True, None, None)]
        while stack:
            node, above, left, right, parent, parent_name = stack.pop()
            end, saved = above + 1 + len(node.path), node.saved
            depths = turns_within(above, end)
            for depth in depths:
                name = self.names[0][depth] if self._counted(depth, left) else self.names[1][depth] if right and depth <= self.after else None
                children = node.below if depth == depths[-1] else int(not self._counted(depth + 1, left))
                ends = node.end.digest if node.end and depth * TURN_BYTES == end else None
                yield node.smallest, depth, parent, name, parent_name, node.n, children, node.leaves, saved, ends
                saved -= self._gain(node, depth, left)
                parent, parent_name = (node.smallest, None) if name is None else (None, name)
            below = node.children.in_order() if node.children else []
            stack.extend((child, end, left and i == 0, right and i == len(below) - 1, parent, parent_name) for i, child in enumerate(below))


def turns_within(above: int, end: int) -> range:
    """The turns that end among the bytes after ``above`` up to ``end``."""
    return range(above // TURN_BYTES + 1, end // TURN_BYTES + 1)


NODE_COLUMNS = (
    "conv_id long, depth long, parent_conv_id long, name binary, parent_name binary, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
_KINDS = [pa.binary() if "binary" in c else pa.string() if "string" in c else pa.int64() for c in NODE_COLUMNS.split(", ")]


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Members]]:
    """``(part, members)`` of each different key in turn."""
    held = None
    for batch in batches:
        for part, key, words, conv_id in zip(*[batch.column(c).to_pylist() for c in ("part", "key", "words", "conv_id")]):
            if held and held[1].key == key:
                held[1].add(conv_id)
            else:
                if held:
                    yield held
                held = part, Members(key, words, conv_id)
    if held:
        yield held


def _trees(keys: Iterator[tuple[int, Members]], shared: dict[int, tuple[int, int]], tree_keys: int) -> Iterator[Tree]:
    """Trees of bounded size over sorted keys; ``shared`` has the turns shared across the ends of each part."""
    held, size, before, part = [], 0, -1, None
    for part, members in keys:
        if not held:
            before = shared[part][0]
        elif len(held) >= tree_keys or size >= TREE_BYTES:
            after = shared_bytes(held[-1].key, members.key) // TURN_BYTES
            yield Tree(held, before, after)
            held, size, before = [], 0, after
        held.append(members)
        size += len(members.key)
    if held:
        yield Tree(held, before, shared[part][1])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, tree_keys: int = TREE_KEYS) -> DataFrame:
    """One row per distinct sequence of first turns of ``turns(conv_id, turn, role, text)``.

    ``conv_id`` is the node's smallest member and ``depth`` its number of
    turns; together they identify it. ``parent_conv_id`` is the same of the
    node a turn shorter, null for the root. ``n_convs`` counts members,
    ``n_children`` the nodes a turn longer, ``n_leaves`` the childless nodes
    from here on. ``saved_tokens`` are the words that need no second copy from
    here on when every node's last turn is stored once. ``ends_sha256`` digests
    the ids of the members that end here, ascending and joined by commas.

    Turns go by number, a missing one first, then by role and text; a row
    delivered twice is two turns. A null role or text counts as empty.
    ``conversations(conv_id)`` may list conversations that have no turns. Rows
    without a conv_id are left out. Without any conversation there is no row.
    A conversation is one row of 20 bytes a turn while keys are sorted.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").cast("long").alias("turn"),
            role.alias("role"),
            F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("id"),
            F.regexp_count(text, F.lit(WORD)).alias("words"),
        ).alias("turn"),
    )
    if conversations is not None:
        known = known.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    keys = (
        known.where("conv_id IS NOT NULL")
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
        .select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.words").alias("words"))
    )
    # Stored with their part, so that parts stay the same however often they are read.
    keys = cut_lineage(keys.repartitionByRange("key").sortWithinPartitions("key", "conv_id").withColumn("part", F.spark_partition_id()))
    # Two keys per part reach the driver; the sort itself keeps more of them there.
    ends = keys.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("part").collect()
    between = [-1, *[shared_bytes(a["last"], b["first"]) // TURN_BYTES for a, b in zip(ends, ends[1:])], -1]
    shared = {end["part"]: (between[i], between[i + 1]) for i, end in enumerate(ends)}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree in _trees(_keys(batches), shared, tree_keys):
            found = tree.nodes()
            while rows := list(islice(found, ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), _KINDS)], names=[c.split(" ")[0] for c in NODE_COLUMNS.split(", ")]
                )

    nodes = cut_lineage(keys.mapInArrow(build, NODE_COLUMNS))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    joined = nodes.where("name IS NOT NULL").groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_name").alias("parent_name"), *sums, F.max("ends_sha256").alias("ends_sha256")
    )
    parents = joined.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("shared_parent"))
    return (
        nodes.where("name IS NULL")
        .unionByName(joined, allowMissingColumns=True)
        .join(parents, "parent_name", "left")
        .select(
            "conv_id", "depth", F.coalesce("parent_conv_id", "shared_parent").alias("parent_conv_id"),
            "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
