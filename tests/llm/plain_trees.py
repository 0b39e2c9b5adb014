"""In-memory reference implementations of the prefix trie and the Merkle manifest."""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from tests.llm.corpus import words_of

Proof = list[tuple[str, str]]


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def build_trie_nodes(
    conversations: Mapping[int, Sequence[tuple[str, str]]],
) -> list[tuple]:
    """Return one row per trie node.

    Each row holds the smallest member id, depth, parent id, member, child and leaf counts, words
    saved by prefix sharing, and a digest of the ids of the conversations that end at the node.
    """
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, members):
        children[node[:-1]].add(node)
    rows = []
    for node, ids in members.items():
        subtree = [node]
        for descendant in subtree:
            subtree += children[descendant]
        parent_id = members[node[:-1]][0] if node else None
        num_leaves = sum(not children[descendant] for descendant in subtree)
        saved_words = sum(
            (len(members[n]) - 1) * len(words_of(n[-1][1])) for n in subtree if n
        )
        terminal_digest = sha256(
            ",".join(str(id_) for id_ in ids if len(conversations[id_]) == len(node))
        )
        rows.append(
            (
                ids[0],
                len(node),
                parent_id,
                len(ids),
                len(children[node]),
                num_leaves,
                saved_words,
                terminal_digest,
            )
        )
    return sorted(rows)


def hash_leaf(fields: Iterable) -> str:
    return sha256(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)
    )


def compute_root_from_proof(node_hash: str, proof: Proof) -> str:
    for left_siblings, right_siblings in proof:
        node_hash = sha256(left_siblings, node_hash, right_siblings)
    return node_hash


def build_merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[Proof]]:
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fanout] for start in range(0, len(nodes), fanout)]
    root, parent_proofs = build_merkle_tree(
        [sha256(*group) for group in groups], fanout
    )
    return root, [
        [("".join(group[:index]), "".join(group[index + 1 :])), *proof]
        for group, proof in zip(groups, parent_proofs)
        for index in range(len(group))
    ]


def manifest(
    rows: Iterable[tuple], fanout: int
) -> tuple[str, list[tuple[tuple, str, Proof]]]:
    """Return the Merkle root of ``(doc_id, source, ...)`` rows, and each row with its subroot and proof."""
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, hash_leaf(row))
    ):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        build_merkle_tree([hash_leaf(row) for row in by_source[source]], fanout)
        for source in sources
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return root, [
        (row, subroot, proof + subroot_proof)
        for source, (subroot, proofs), subroot_proof in zip(
            sources, trees, subroot_proofs
        )
        for row, proof in zip(by_source[source], proofs)
    ]
