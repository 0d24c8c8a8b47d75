"""An adaptive radix tree over byte strings (Leis et al. 2013).

Each node stores its children in the smallest of four layouts that fits them. Path compression merges each chain of
single-child nodes into one edge.
"""

from bisect import bisect
from collections.abc import Iterable, Iterator


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix."""
    length = min(len(left), len(right))
    difference = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (difference.bit_length() + 7) // 8


class _SortedLayout:
    """Node4/Node16 layout: up to 4 or 16 children, with a parallel array of sorted labels."""

    __slots__ = ("capacity", "_labels", "_slots")

    def __init__(self, capacity: int = 4):
        self.capacity = capacity
        self._labels = bytearray()
        self._slots = []

    def get(self, label: int) -> "Node | None":
        index = self._labels.find(label)
        return self._slots[index] if index >= 0 else None

    def add(self, label: int, child: "Node") -> "Layout":
        if len(self._slots) == self.capacity:
            return _grow_layout(
                self, _SortedLayout(16) if self.capacity < 16 else _IndexedLayout()
            ).add(label, child)
        index = bisect(self._labels, label)
        self._labels.insert(index, label)
        self._slots.insert(index, child)
        return self

    def items(self) -> Iterable[tuple[int, "Node"]]:
        return zip(self._labels, self._slots, strict=True)


class _IndexedLayout:
    """Node48 layout: up to 48 children, with a byte array mapping each label to its 1-based slot."""

    __slots__ = ("_index", "_slots")
    capacity = 48

    def __init__(self):
        self._index, self._slots = bytearray(256), [None]

    def get(self, label: int) -> "Node | None":
        return self._slots[self._index[label]]

    def add(self, label: int, child: "Node") -> "Layout":
        if len(self._slots) > self.capacity:
            return _grow_layout(self, _DirectLayout()).add(label, child)
        self._index[label] = len(self._slots)
        self._slots.append(child)
        return self

    def items(self) -> Iterable[tuple[int, "Node"]]:
        return (
            (label, self._slots[slot]) for label, slot in enumerate(self._index) if slot
        )


class _DirectLayout:
    """Node256 layout: one slot per possible label."""

    __slots__ = ("_slots",)
    capacity = 256

    def __init__(self):
        self._slots = [None] * self.capacity

    def get(self, label: int) -> "Node | None":
        return self._slots[label]

    def add(self, label: int, child: "Node") -> "Layout":
        self._slots[label] = child
        return self

    def items(self) -> Iterable[tuple[int, "Node"]]:
        return ((label, child) for label, child in enumerate(self._slots) if child)


Layout = _SortedLayout | _IndexedLayout | _DirectLayout


def _grow_layout(old_layout: Layout, new_layout: Layout) -> Layout:
    for label, child in old_layout.items():
        new_layout.add(label, child)
    return new_layout


class Node:
    """A node for the prefix ``keys[witness][:depth]``. ``ending`` is the index of the key that ends here, if any."""

    __slots__ = ("witness", "depth", "ending", "children")

    def __init__(
        self,
        key_index: int,
        depth: int,
        terminal_index: int | None = None,
        children: Layout | None = None,
    ):
        self.witness = key_index
        self.depth = depth
        self.ending = terminal_index
        self.children = children or _SortedLayout()


class RadixTree:
    """A radix tree over distinct keys, identified by their list index. A key may be a prefix of another."""

    def __init__(self, keys: list[bytes]):
        self.keys, self.root = keys, Node(0, 0)
        for key_index in range(len(keys)):
            self._insert(key_index)

    def _insert(self, key_index: int) -> None:
        key, node = self.keys[key_index], self.root
        while node.depth < len(key):
            child = node.children.get(key[node.depth])
            if child is None:
                child = Node(key_index, len(key))
                node.children = node.children.add(key[node.depth], child)
            else:
                edge = slice(node.depth, child.depth)
                self._fork(
                    child,
                    node.depth
                    + common_prefix_length(key[edge], self.keys[child.witness][edge]),
                )
            node = child
        node.ending = key_index

    def _fork(self, node: Node, depth: int) -> None:
        """Split the compressed edge to ``node`` at ``depth``, moving the remainder into a new child."""
        if depth < node.depth:
            child = Node(node.witness, node.depth, node.ending, node.children)
            node.depth, node.ending = depth, None
            node.children = _SortedLayout().add(self.keys[node.witness][depth], child)

    def walk(self) -> Iterator[tuple[int, Node]]:
        """Yield ``(parent_depth, node)`` in preorder, sorted by key. The root's parent depth is -1."""
        stack = [(-1, self.root)]
        while stack:
            parent_depth, node = stack.pop()
            yield parent_depth, node
            stack += reversed(
                [(node.depth, child) for _, child in node.children.items()]
            )
