"""An adaptive radix tree: byte strings with common beginnings stored once."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

from ledger_recon.llm.suffix_runs import common_prefix


class Sorted:
    """Up to 16 children beside their sorted first bytes."""

    def __init__(self):
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> Sorted | Indexed:
        at = bisect_left(self.bytes, byte)
        if self.bytes[at:at + 1] == bytes([byte]):
            self.nodes[at] = node
            return self
        if len(self.nodes) == 16:
            return Indexed(self).put(byte, node)
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class Indexed:
    """Up to 48 children, with a table of 256 bytes that says where each one is."""

    def __init__(self, smaller: Sorted):
        self.places, self.nodes = bytearray(256), list(smaller.nodes)
        for i, byte in enumerate(smaller.bytes, 1):
            self.places[byte] = i

    def get(self, byte: int) -> Node | None:
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def put(self, byte: int, node: Node) -> Indexed | Direct:
        if self.places[byte]:
            self.nodes[self.places[byte] - 1] = node
            return self
        if len(self.nodes) == 48:
            return Direct(self).put(byte, node)
        self.nodes.append(node)
        self.places[byte] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[p - 1] for p in self.places if p)


class Direct:
    """One place for each of the 256 bytes."""

    def __init__(self, smaller: Indexed):
        self.nodes = [smaller.get(byte) for byte in range(256)]

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> Direct:
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return (n for n in self.nodes if n is not None)


class Node:
    """``path`` holds the bytes from the parent to here; ``value`` belongs to the string that ends here."""

    __slots__ = ("path", "value", "children")

    def __init__(self, path: bytes = b"", value=None):
        self.path, self.value, self.children = path, value, Sorted()


def insert(root: Node, key: bytes, value) -> None:
    """Add a string with its value; a value that it had before is replaced."""
    node, at = root, 0
    while at < len(key):
        child = node.children.get(key[at])
        if child is None:
            node.children = node.children.put(key[at], Node(key[at:], value))
            return
        shared = common_prefix(child.path, key[at:at + len(child.path)], 0)
        if shared < len(child.path):
            fork = Node(child.path[:shared])
            child.path = child.path[shared:]
            fork.children = fork.children.put(child.path[0], child)
            node.children = node.children.put(key[at], fork)
            child = fork
        node, at = child, at + shared
    node.value = value
