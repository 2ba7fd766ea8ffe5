"""Pure-Python reference implementation of the Merkle manifest."""

import hashlib
from collections import defaultdict


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each node's proof: its left and right siblings at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = [
        nodes[start : start + arity] for start in range(0, len(nodes), arity)
    ]
    root, proofs = tree([sha256_hex(*siblings) for siblings in sibling_groups], arity)
    return root, [
        [("".join(siblings[:i]), "".join(siblings[i + 1 :])), *proof]
        for siblings, proof in zip(sibling_groups, proofs)
        for i in range(len(siblings))
    ]


def build_manifest(rows: list[tuple], arity: int = 2) -> list[tuple]:
    """Return ``(doc_id, leaf, subroot, root, proof)`` for rows of id, source, lang, length and text."""
    by_lang = defaultdict(list)
    for row in rows:
        by_lang[row[2]].append((row[0] is not None, row[0], hash_leaf(row)))
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [sorted(by_lang[lang]) for lang in langs]
    subtrees = [tree([leaf for *_, leaf in group], arity) for group in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], arity)
    return [
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(group, proofs)
    ]


def compute_root_from_proof(node: str, proof: list[tuple[str, str]]) -> str:
    for left_siblings, right_siblings in proof:
        node = sha256_hex(left_siblings, node, right_siblings)
    return node
