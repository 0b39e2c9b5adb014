"""Build trie nodes from sorted paths within a single task.

Once sorted, all paths through a node are contiguous. A stack holds the nodes of the current path,
and a node and its subtree are complete at the first path that does not pass through it.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import attrgetter, itemgetter

import pyarrow as pa

# Each turn in a path is encoded as its content hash followed by its word count.
ID_BYTES, TURN_BYTES = 16, 20
BATCH_ROWS = 512

TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NUMERIC_COLUMNS = ("conv_id", "depth", "parent_conv_id", *TOTAL_COLUMNS, "n_words")
NODE_COLUMNS = (*NUMERIC_COLUMNS, "ending")
COLUMN_TYPES = dict.fromkeys(NUMERIC_COLUMNS, pa.int64()) | {
    "ending": pa.binary(),
    "path": pa.binary(),
}
SWEEP_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in NUMERIC_COLUMNS), "ending binary", "path binary"]
)


@dataclass
class Node:
    """A trie node with running totals. ``path`` is set only on a shard's partial head node."""

    conv_id: int
    depth: int
    n_words: int = 0
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ending: bytes | None = None
    path: bytes | None = None
    children: list["Node"] = field(default_factory=list)

    def add(
        self,
        conv_id: int,
        n_convs: int,
        n_children: int,
        n_leaves: int,
        saved_tokens: int,
    ) -> None:
        self.conv_id = min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_tokens += saved_tokens

    def complete(self) -> list["Node"]:
        """Add the node's own contribution to its subtree totals and release its children."""
        self.n_leaves = self.n_leaves or 1
        self.saved_tokens += (self.n_convs - 1) * self.n_words
        return self.release_children()

    def release_children(self) -> list["Node"]:
        """Detach and return the children, which were buffered until their parent id was final."""
        children, self.children = self.children, []
        for child in children:
            child.parent_conv_id = self.conv_id
        return children


def sweep_subtree(root: Node, entries: Iterable[tuple]) -> Iterator[Node]:
    """Yield all descendants of ``root`` and accumulate its totals. Its ``conv_id`` must be final.

    Each entry is ``(path, conv_id, n_convs, tail)``, with the minimum id and the count of the
    conversations on that path. If the path is only a prefix of those conversations, ``tail`` holds
    the ``ending`` of its last node and the totals of everything below that node.
    """
    stack, prev_path = [root], b""

    def pop_to_depth(depth: int) -> Iterator[Node]:
        while stack[-1].depth > depth:
            node = stack.pop()
            yield from node.complete()
            stack[-1].add(
                node.conv_id, node.n_convs, 1, node.n_leaves, node.saved_tokens
            )
            stack[-1].children.append(node)
        yield from root.release_children()

    for path, conv_id, n_convs, tail in entries:
        for start in range(root.depth * TURN_BYTES, len(path), TURN_BYTES):
            turn, depth = path[start : start + TURN_BYTES], start // TURN_BYTES
            if turn != prev_path[start : start + TURN_BYTES]:
                yield from pop_to_depth(depth)
                stack.append(
                    Node(conv_id, depth + 1, int.from_bytes(turn[ID_BYTES:], "big"))
                )
                prev_path = b""
        ending, *tail_totals = (
            tail.values() if tail else (hashlib.sha256(path).digest(), 0, 0, 0)
        )
        stack[-1].add(conv_id, n_convs, *tail_totals)
        stack[-1].ending, prev_path = ending, path
    yield from pop_to_depth(root.depth)


def sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert sorted ``(head, level, *entry)`` rows to trie nodes and partial totals per head."""

    def iter_nodes() -> Iterator[Node]:
        for (head, level), rows in groupby(as_rows(batches), itemgetter(0, 1)):
            root = Node(head, level)
            yield from sweep_subtree(root, iter_entries(root, rows))
            yield root

    def iter_entries(root: Node, rows: Iterable[tuple]) -> Iterator[tuple]:
        for _, level, path, *rest in rows:
            root.path = path[: level * TURN_BYTES]
            yield path, *rest

    return to_record_batches(map(attrgetter(*COLUMN_TYPES), iter_nodes()), COLUMN_TYPES)


def as_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def to_record_batches(
    rows: Iterator[tuple], types: Mapping[str, pa.DataType]
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, BATCH_ROWS)):
        yield pa.record_batch(list(zip(*chunk)), schema=pa.schema(types))
