"""Brute-force, single-machine reference implementations of the text operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import regex
import xxhash

from tests.llm.corpora import sort_rows
from volmill.llm.licenses import COPYRIGHT_STATEMENT, LIST_NUMBER, SPELLING_VARIANTS


def remove_duplicate_spans(rows, min_length):
    """Return the id, byte length, spans seen in earlier documents and remaining bytes for each ``(doc_id, text)``."""
    texts = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen_rank, results = {}, []
    for doc_id, rank, data in sorted(texts, key=lambda text: text[1]):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                first_seen_rank.setdefault(data[start : start + min_length], rank)
                < rank
            ):
                duplicate_mask[start : start + min_length] = b"x" * min_length
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduped,
            )
        )
    return sort_rows(results)


def components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    members = {node: {node} for node in ids}
    for src, dst in edges:
        if members[src] is not members[dst]:
            merged = members[src] | members[dst]
            members.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in members.items()}


def shingle_components(rows, percent=80, n_words=5):
    """Return the id, shingle count and component id for each ``(doc_id, text)``, using all-pairs Jaccard similarity."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {
            tuple(words[i : i + n_words])
            for i in range(max(len(words) - n_words + 1, 1))
        } - {()}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    return sorted(
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in components(sets, edges).items()
    )


def cosine_components(rows, threshold):
    """Return the id, degree and component id per ``(vec_id, embedding, label)``, using all-pairs cosine similarity."""
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= threshold)
        & (labels == labels[:, None])
        & (ids != ids[:, None])
    )
    roots = components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return sorted(
        (vec_id, degree, roots[vec_id])
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(1).tolist())
    )


def sha256(text):
    """Return the SHA-256 hex digest of a string."""
    return hashlib.sha256(text.encode()).hexdigest()


def compute_leaf_hash(fields):
    """Return the Merkle leaf hash that the manifest uses for a row."""
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def _build_merkle_tree(hashes, fan_out):
    """Return the root hash and each leaf's proof path, given as its left and right sibling hashes at every level."""
    paths, positions = [[] for _ in hashes], range(len(hashes))
    while len(hashes) > 1:
        for path, position in zip(paths, positions):
            start = position - position % fan_out
            path.append(
                (
                    "".join(hashes[start:position]),
                    "".join(hashes[position + 1 : start + fan_out]),
                )
            )
        hashes = [
            sha256("".join(hashes[start : start + fan_out]))
            for start in range(0, len(hashes), fan_out)
        ]
        positions = [position // fan_out for position in positions]
    return hashes[0], paths


def merkle_proofs(rows, fan_out=16, transform=lambda row: row):
    """Return the id, leaf hash, subroot, root, proof and root recomputed from ``transform(row)`` for each row.

    The first two fields of each row must be the id and the source.
    """
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is None, row[0], compute_leaf_hash(row))
    ):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        _build_merkle_tree(
            [compute_leaf_hash(row) for row in by_source[source]], fan_out
        )
        for source in sources
    ]
    (root, upper_paths), results = (
        _build_merkle_tree([subroot for subroot, _ in trees], fan_out),
        [],
    )
    for source, (subroot, paths), upper_path in zip(sources, trees, upper_paths):
        for row, lower_path in zip(by_source[source], paths):
            computed_hash = compute_leaf_hash(transform(row))
            for left, right in lower_path + upper_path:
                computed_hash = sha256(left + computed_hash + right)
            proof = bytes.fromhex(
                "".join(left + right for left, right in lower_path + upper_path)
            )
            results.append(
                (row[0], compute_leaf_hash(row), subroot, root, proof, computed_hash)
            )
    return sort_rows(results)


def phrase_counts(rows, max_words=4):
    """Count n-grams (word tuples) per language in ``(lang, text)`` rows. The empty tuple holds the total word count."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def collocations(rows, top=2000, min_count=30):
    """Return the top-scoring phrases per language.

    Each row holds the language, rank, phrase, phrase count, left and right subphrase counts, total words and score.
    """
    counts = phrase_counts(rows)
    scored = defaultdict(list)
    subsumed = set()
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) >= 2 and count >= min_count
    }
    for (lang, words), count in candidates.items():
        subphrases = {
            words[start:end] for start, end in combinations(range(len(words) + 1), 2)
        } - {words}
        subsumed |= {
            (lang, subphrase)
            for subphrase in subphrases
            if 100 * count >= 80 * counts[lang, subphrase]
        }
    for (lang, words), count in candidates.items():
        if (lang, words) not in subsumed:
            splits = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            split = min(
                splits, key=lambda split_counts: 2_000_000 * count // sum(split_counts)
            )
            scored[lang].append(
                (
                    " ".join(words),
                    count,
                    *split,
                    counts[lang, ()],
                    2_000_000 * count // sum(split),
                )
            )
    return sorted(
        (lang, rank, *row)
        for lang, lang_rows in scored.items()
        for rank, row in enumerate(
            sorted(lang_rows, key=lambda row: (-row[-1], -row[1], row[0].encode()))[
                :top
            ],
            1,
        )
    )


def spark_hash(*values):
    """Compute Spark's ``xxhash64`` for NumPy integers and strings."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(
            value.encode() if isinstance(value, str) else value.tobytes(), state
        )
    return state - 2**64 * (state >= 2**63)


def feistel_position(index, size, seed=0):
    """Permute an index with an eight-round Feistel network, cycle walking until the result is below ``size``."""
    radix = math.ceil(math.sqrt(size))
    while True:
        left, right = divmod(index, radix)
        for round_num in range(1, 9):
            left, right = (
                right,
                (
                    left
                    + spark_hash(np.int64(seed), np.int32(round_num), np.int64(right))
                )
                % radix,
            )
        if (index := left * radix + right) < size:
            return index


def sample_doc_epochs(rows, quotas, block_tokens=16_384):
    """Sample ``(doc_id, epoch)`` pairs up to each source's token quota, reshuffling its blocks every epoch."""
    samples, seed = [], np.int32(0)
    for source, quota in quotas.items():
        sizes = {
            doc_id: len(text.encode().split())
            for doc_id, text, doc_source in rows
            if doc_source == source
        }
        n_blocks, token_offset = math.ceil(sum(sizes.values()) / block_tokens), 0
        blocks = {
            doc_id: np.int64(spark_hash(seed, np.int64(doc_id)) % n_blocks)
            for doc_id in sizes
        }
        for epoch in range(math.ceil(quota / sum(sizes.values()))):
            for doc_id in sorted(
                sizes,
                key=lambda id_: (
                    spark_hash(seed, source, np.int32(epoch), blocks[id_]),
                    id_,
                ),
            ):
                samples += [(doc_id, epoch)] * (
                    token_offset + sizes[doc_id] / 2 <= quota
                )
                token_offset += sizes[doc_id]
    return sorted(samples)


def _canonicalize(text):
    text = regex.sub(
        LIST_NUMBER, "\n", regex.sub(COPYRIGHT_STATEMENT, "\n", f"\n{text.lower()}")
    )
    text = "".join(char for char in text if char.isalnum() or char in "\n&")
    for replacement in SPELLING_VARIANTS.items():
        text = text.replace(*replacement)
    return text


def find_licenses(texts, catalog):
    """Yield the sorted license names found in each text, given a catalog of ``(license, text)`` pairs.

    After normalization, a license must match a line, a paragraph or the full text. Long ones also match as substrings.
    """
    name_by_text = {
        _canonicalize(text).replace("\n", ""): name for name, text in catalog
    }
    long_licenses = [
        license_text for license_text in name_by_text if len(license_text) >= 150
    ]
    for text in map(_canonicalize, texts):
        full_text, *parts = (
            part.replace("\n", "")
            for part in (text, *text.split("\n\n"), *text.split("\n"))
        )
        parts += [
            license_text for license_text in long_licenses if license_text in full_text
        ]
        yield sorted(
            {name_by_text[part] for part in (full_text, *parts) if part in name_by_text}
        )
