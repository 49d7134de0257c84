"""Brute-force reference implementations that compute the expected output of the operators."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from plantloss.llm.tokenizing import BYTE_LEVEL_VOCABULARY, vocabulary_path
from tests.llm.corpora import Rows


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def windows(items: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


@cache
def tokenizer(name: str = BYTE_LEVEL_VOCABULARY) -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_path(name)))


def token_ids(text: str | None, name: str = BYTE_LEVEL_VOCABULARY) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def quality_signals(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(trigrams := windows(words, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def closed_syncmers(text: str | None, k: int, s: int) -> list[tuple[int, bytes]]:
    data = (text or "").encode()
    smer_hashes = [
        zlib.crc32(data[start : start + s]) for start in range(len(data) - s + 1)
    ]
    return [
        (start, data[start : start + k])
        for start in range(len(data) - k + 1)
        if min(smer_hashes[start : start + k - s + 1])
        in (smer_hashes[start], smer_hashes[start + k - s])
    ]


def jaccard_classes(
    rows: Rows, width: int, threshold: float
) -> list[tuple[int | None, int, int | None]]:
    lowercase_words = [
        split_words((text or "").encode().lower().decode()) for _, text in rows
    ]
    shingle_sets = [
        set(windows(words, width)) or ({tuple(words)} if words else set())
        for words in lowercase_words
    ]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for ((left_id, _), left_shingles), ((right_id, _), right_shingles) in combinations(
        zip(rows, shingle_sets), 2
    ):
        overlap = len(left_shingles & right_shingles)
        if (
            None not in (left_id, right_id)
            and overlap
            and Fraction(overlap, len(left_shingles | right_shingles))
            >= Fraction(str(threshold))
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(components[doc_id]))
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def remove_repeated_spans(rows: Rows, width: int) -> list[list[str]]:
    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id_by_ngram.update(
            dict.fromkeys(windows(split_words(text), width), doc_id)
        )
    remaining_words = []
    for doc_id, text in rows:
        ngrams = [] if doc_id is None else windows(split_words(text), width)
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if min_doc_id_by_ngram[ngram] < doc_id
            for offset in range(width)
        }
        remaining_words.append(
            [
                word
                for position, word in enumerate(split_words(text))
                if position not in removed_positions
            ]
        )
    return remaining_words


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def deduplicate_lines(
    rows: Rows, max_edits: int, min_length: int
) -> list[tuple[int, str | None, int, int]]:
    """Return (id, remaining text, exact duplicate count, near-duplicate count) per row. Ids must be unique."""
    seen, results = {}, []
    for doc_id, text in sorted(rows):
        remaining_lines = []
        exact_duplicates = 0
        near_duplicates = 0
        for line in (text or "").split("\n"):
            char_counts = Counter(line)
            if split_words(line) and line in seen:
                exact_duplicates += 1
            elif split_words(line) and any(
                min(len(line), len(seen_line)) >= min_length
                and abs(len(line) - len(seen_line)) <= max_edits
                and (char_counts - seen[seen_line]).total() <= max_edits
                and edit_distance(line, seen_line) <= max_edits
                for seen_line in seen
            ):
                near_duplicates += 1
            else:
                remaining_lines.append(line)
            if split_words(line):
                seen[line] = char_counts
        results.append(
            (
                doc_id,
                None if text is None else "\n".join(remaining_lines),
                exact_duplicates,
                near_duplicates,
            )
        )
    return results


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def merkle_tree(leaves: list[str], arity: int) -> tuple[str, list[str]]:
    """Return the root hash and each leaf's Merkle proof as concatenated sibling hashes."""
    nodes, leaves_per_node, proofs = leaves, 1, [""] * len(leaves)
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index in range(len(leaves)):
            group_index, position = divmod(leaf_index // leaves_per_node, arity)
            proofs[leaf_index] += "".join(
                groups[group_index][:position] + groups[group_index][position + 1 :]
            )
        nodes, leaves_per_node = [
            sha256("".join(group)) for group in groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def merkle_manifest(rows: list[tuple], arity: int) -> list[tuple]:
    """Return (id, leaf, subroot, root, proof) for each (id, source, language, length, text) row."""
    entries_by_language = {}
    for row in sorted(
        rows, key=lambda row: (row[2] is not None, (row[2] or "").encode())
    ):
        leaf = sha256(
            "".join(
                "-" if value is None else f"{len(str(value).encode())}:{value}"
                for value in row
            )
        )
        entries_by_language.setdefault(row[2], []).append(
            (row[0] is not None, row[0], leaf)
        )
    subtrees = [
        merkle_tree([leaf for *_, leaf in sorted(entries)], arity)
        for entries in entries_by_language.values()
    ]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (doc_id, leaf, subroot, root, leaf_proof + subroot_proof)
        for entries, (subroot, leaf_proofs), subroot_proof in zip(
            entries_by_language.values(), subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), leaf_proof in zip(sorted(entries), leaf_proofs)
    ]


def group_conversations(rows: list[tuple]) -> dict[int | None, list[tuple[str, str]]]:
    """Group (id, turn, role, text) rows into each conversation's (role, text) pairs, ordered by turn."""
    turns_by_conv_id = {}
    for conv_id, turn, role, text in rows:
        turns_by_conv_id.setdefault(conv_id, []).append(
            (turn is not None, turn, role or "", text or "")
        )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv_id.items()
    }


def conversation_digests(turns: list[tuple[str, str]]) -> tuple[int, str, int, str]:
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
        len(assistant_text),
        sha256(assistant_text),
    )
