"""Naive reference implementations of the corpus operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash

from creditloom.llm.corpus import WORD_PATTERN


def remove_duplicate_substrings(rows, window_size):
    """Return a Counter of (`doc_id`, size, removed spans, kept bytes) by indexing every window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(texts, key=lambda doc: (doc[0] is None, doc[0])):
        for start in range(len(data) - window_size + 1):
            first_doc_by_window.setdefault(data[start : start + window_size], doc_id)
    expected = Counter()
    for doc_id, data in texts:
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if first_doc_by_window[data[start : start + window_size]] != doc_id:
                is_removed[start : start + window_size] = True
        bounds = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        deduplicated = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        expected[
            doc_id, len(data), tuple(zip(bounds[::2], bounds[1::2])), deduplicated
        ] += 1
    return expected


def token_pieces(rows, tokenizer, capacity):
    """Tokenize each row and yield (`doc_id`, `piece`, `start`, token IDs) for each chunk."""
    for doc_id, text, *_ in rows:
        token_ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, token_ids[start:end]


def pack_sequentially(lengths, capacity):
    """Bin-pack the lengths into sequences and return the sorted sequence sizes."""
    large = sorted(length for length in lengths if 3 * length > capacity)
    sizes = []
    while large:
        sizes.append(large.pop())
        if candidates := [length for length in large if sizes[-1] + length <= capacity]:
            sizes[-1] += candidates[-1]
            large.remove(candidates[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [size for size in sizes if size + length <= capacity]:
            sizes[sizes.index(max(candidates))] += length
        else:
            sizes.append(length)
    return sorted(sizes)


def get_sequence_sizes(placements):
    """Return sorted sequence sizes from (sequence, offset, length) triples, asserting no gaps."""
    sizes = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sizes[sequence]
        sizes[sequence] += length
    assert sorted(sizes) == list(range(len(sizes)))
    return sorted(sizes.values())


def recall_at_k(results, vectors, query_ids, k):
    """Compute recall@k against the exact nearest neighbours, and verify ranks and scores."""
    vectors, hits = vectors.astype(float), 0
    assert len(results) == k * len(query_ids)
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -math.inf
        neighbours = sorted(row[1:] for row in results if row.query_id == query_id)
        ranks, ids, actual_scores = map(list, zip(*neighbours))
        assert ranks == list(range(1, k + 1))
        assert ids == sorted(ids, key=lambda vec_id: (-scores[vec_id], vec_id))
        assert np.allclose(actual_scores, scores[ids], rtol=1e-12, atol=0)
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / len(results)


def simhash(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_hamming_pairs(hashes, max_dist):
    return [
        (a, b)
        for a in hashes
        for b in hashes
        if ((a ^ b) % 2**64).bit_count() <= max_dist
    ]


def simhash_groups(rows):
    """Return (`doc_id`, unsigned fingerprint, `component_id`) for each row."""
    hashed = [(doc_id, simhash(text)) for doc_id, text, *_ in rows]
    fingerprints = {value for _, value in hashed}
    components = connected_components(fingerprints, find_hamming_pairs(fingerprints, 4))

    def get_min_doc_id(component):
        return min(
            (n for n, value in hashed if value in component and n is not None),
            default=None,
        )

    return [
        (doc_id, value, get_min_doc_id(components[value])) for doc_id, value in hashed
    ]


def base_counts(text):
    words = re.findall(WORD_PATTERN, text := text or "")
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    frequency = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if frequency[ngram] > 1
        for n in range(5)
    }
    symbols = sum(character in "#*$%&|<>" for character in text)
    counts = (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *counts, len(words) < 10 or 100 * len(repeated) > 20 * len(words)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(doc_id, text, lang=None, source=None, n_chars=None):
    fields = (doc_id, source, lang, n_chars, text)
    return sha256(
        "".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def build_merkle_tree(nodes, fanout):
    """Build a Merkle tree in memory and return its root and each leaf's inclusion proof."""
    proofs, indices = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, index in zip(proofs, indices):
            group, offset = groups[index // fanout], index % fanout
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, indices = [sha256("".join(group)) for group in groups], [
            i // fanout for i in indices
        ]
    return nodes[0], proofs


def manifest(rows, fanout=16):
    """Return (row, leaf, subroot, root, proof) for each row."""
    sources = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0], leaf_of(*row))):
        sources[row[3]].append(row)
    names = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    trees = [
        build_merkle_tree([leaf_of(*row) for row in sources[name]], fanout)
        for name in names
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (row, leaf_of(*row), subroot, root, (*proof, *subroot_proof))
        for name, (subroot, proofs), subroot_proof in zip(names, trees, subroot_proofs)
        for row, proof in zip(sources[name], proofs)
    ]


def folded(node, proof):
    for left_siblings, right_siblings in proof:
        node = sha256(left_siblings + node + right_siblings)
    return node


def find_pattern_secrets(text, whole_matches=False):
    """Return (kind, start, end) for secrets matching known patterns, ordered by start and kind."""
    keywords = "(?i:password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", keywords + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    secrets = [
        (kind, *match.span(0 if whole_matches else 1))
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def find_periodic_runs(words, min_words=24, min_repeats=3):
    """Return (start, period, length) for each periodic run by checking every possible period."""
    words = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        bounds = np.flatnonzero(
            np.diff(words[period:] == words[:-period], prepend=0, append=0)
        )
        starts = bounds[::2]
        lengths = bounds[1::2] - bounds[::2] + period
        is_long_enough = lengths >= max(min_words, min_repeats * period)
        for start, length in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            periods.setdefault((start, length), period)
    return sorted(
        (start, period, length) for (start, length), period in periods.items()
    )


def remove_repeats(words, runs):
    dropped = {
        i
        for start, period, length in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]
