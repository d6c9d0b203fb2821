"""Single-machine brute-force reference implementations that give each operator's expected output."""

import hashlib
import itertools
import math
import os
import re
from collections import Counter, defaultdict
from fractions import Fraction

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import Rows

WHITESPACE = " \t\n\x0b\x0c\r"


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def deduplicate_documents(rows: Rows) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null doc ID, ordered by ID."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def sliding_windows(items, width: int) -> list:
    return [items[i : i + width] for i in range(len(items) - width + 1)]


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(pos + 1 for pos in positions if pos + 1 not in positions),
            strict=True,
        )
    )


def compute_rule_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(sliding_windows(words, 8))
    repeated = {
        pos + i
        for pos, ngram in enumerate(sliding_windows(words, 8))
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def line_dedup(rows: Rows, min_documents: int = 2) -> dict:
    """Map each doc ID to its line count, dropped line positions and deduplicated text."""
    docs_by_line = defaultdict(set)
    for doc_id, text in deduplicate_documents(rows).items():
        for line in text.split("\n"):
            docs_by_line[ascii_lower(line.strip(WHITESPACE))].add(doc_id)
    result = {}
    for doc_id, text in deduplicate_documents(rows).items():
        lines, dropped = text.split("\n"), []
        for position, line in enumerate(lines):
            key = ascii_lower(line.strip(WHITESPACE))
            if (
                len(key) >= 10
                and len(docs_by_line[key]) >= min_documents
                and min(docs_by_line[key]) != doc_id
            ):
                dropped.append(position)
        deduped_text = "\n".join(
            line for position, line in enumerate(lines) if position not in dropped
        )
        result[doc_id] = (len(lines), dropped, deduped_text)
    return result


def substring_dedup(rows: Rows, window: int = 20) -> dict:
    """Map each doc ID to its word count, removed word count, removed spans and remaining words."""
    seen, result = set(), {}
    for doc_id, text in deduplicate_documents(rows).items():
        words, removed = tuple(split_words(text)), set()
        for pos, ngram in enumerate(sliding_windows(words, window)):
            if ngram in seen:
                removed.update(range(pos, pos + window))
            seen.add(ngram)
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        result[doc_id] = (
            len(words),
            len(removed),
            positions_to_spans(removed),
            remaining_words,
        )
    return result


def byte_dedup(rows: Rows, min_bytes: int = 200) -> dict:
    """Map each doc ID to its byte count, removed byte count, removed spans and remaining bytes."""
    encoded = {
        doc_id: text.encode() for doc_id, text in deduplicate_documents(rows).items()
    }
    counts = Counter(
        ngram for data in encoded.values() for ngram in sliding_windows(data, min_bytes)
    )
    result = {}
    for doc_id, data in encoded.items():
        starts = {
            pos
            for pos, ngram in enumerate(sliding_windows(data, min_bytes))
            if counts[ngram] > 1
        }
        removed = {
            pos
            for start, end in positions_to_spans(starts)
            for pos in range(start, end - 1 + min_bytes)
        }
        remaining_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )
        result[doc_id] = (
            len(data),
            len(removed),
            positions_to_spans(removed),
            remaining_bytes,
        )
    return result


def build_shingle_sets(rows: Rows, width: int = 5) -> dict[int, set[str]]:
    shingle_sets = {}
    for doc_id, text in deduplicate_documents(rows).items():
        words = split_words(ascii_lower(text))
        shingle_sets[doc_id] = (
            set(map(" ".join, sliding_windows(words, min(width, len(words)))))
            if words
            else set()
        )
    return shingle_sets


def find_jaccard_pairs(
    shingle_sets: dict[int, set[str]], threshold: Fraction
) -> list[tuple[int, int, float]]:
    pairs = []
    for left_id, right_id in itertools.combinations(shingle_sets, 2):
        intersection_size = len(shingle_sets[left_id] & shingle_sets[right_id])
        union_size = (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - intersection_size
        )
        if intersection_size and Fraction(intersection_size, union_size) >= threshold:
            pairs.append((left_id, right_id, intersection_size / union_size))
    return pairs


def jaccard_groups(
    rows: Rows, width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> dict:
    """Map each doc ID to its shingle count and the smallest ID in its connected component."""
    shingle_sets = build_shingle_sets(rows, width)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id, _ in find_jaccard_pairs(shingle_sets, threshold):
        if components[left_id] is not components[right_id]:
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    }


def top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int = 10
) -> list[tuple]:
    """Return sorted (query ID, rank, neighbour ID, score) rows for each query's top k by dot product."""
    hits = []
    for query_id in sorted(query_ids):
        scores = [
            (
                -sum(x * y for x, y in zip(vectors[query_id], vector, strict=False)),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return hits


def hash_leaf(row: tuple) -> str:
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list]]:
    """Return the Merkle root and each leaf's inclusion proof (its left and right siblings at each level)."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
        for proof, pos in zip(proofs, positions, strict=True):
            group, offset = groups[pos // arity], pos % arity
            proof.append((group[:offset], group[offset + 1 :]))
        nodes, positions = [sha256("".join(group)) for group in groups], [
            pos // arity for pos in positions
        ]
    return nodes[0], proofs


def manifest(rows: list[tuple], arity: int = 3) -> list[tuple]:
    """Return (ID, source, position, leaf, subroot, root, proof) for rows that start with ID and source."""
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], hash_leaf(row))
    ):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        build_merkle_tree([hash_leaf(row) for row in by_source[source]], arity)
        for source in sources
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (
            row[0],
            source,
            position,
            hash_leaf(row),
            subroot,
            root,
            proofs[position] + subroot_proof,
        )
        for source, (subroot, proofs), subroot_proof in zip(
            sources, trees, subroot_proofs, strict=True
        )
        for position, row in enumerate(by_source[source])
    ]


def compute_root_from_proof(node: str, proof: list) -> str:
    for left_siblings, right_siblings in proof:
        node = sha256("".join([*left_siblings, node, *right_siblings]))
    return node


def compute_token_ranges(rows: Rows) -> dict[int, list[list[tuple[int, int, int]]]]:
    """Map each doc ID to both tokenizers' (token ID, start byte, end byte) lists, encoding texts unsplit."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokenizer_a = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer_b = SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )
    tokenizer_a.encode_special_tokens = True

    def get_piece_bytes(token_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("\u2581", " ").encode()
        )

    def add_byte_ranges(ids: list[int], tokens: list) -> list[tuple[int, int, int]]:
        ends = list(itertools.accumulate(map(len, tokens)))
        return list(zip(ids, [0, *ends], ends, strict=False))

    result = {}
    for doc_id, text in deduplicate_documents(rows).items():
        enc_a, ids_b = tokenizer_a.encode(
            " " + text, add_special_tokens=False
        ), tokenizer_b.encode(text)
        pieces = [get_piece_bytes(token_id) for token_id in ids_b]
        is_lossless = (
            b"".join(pieces)
            == f" {text}".encode()
            == tokenizer_a.decode(enc_a.ids).encode()
        )
        result[doc_id] = (
            [add_byte_ranges(enc_a.ids, enc_a.tokens), add_byte_ranges(ids_b, pieces)]
            if is_lossless
            else [[], []]
        )
    return result


def align_tokens(rows: Rows) -> dict[int, tuple[int, int, list[str], list[tuple]]]:
    """Map each doc ID to both token counts, its serialized groups and each link's positions and token IDs."""
    result = {}
    for doc_id, (a, b) in compute_token_ranges(rows).items():
        byte_to_token = [
            [pos for pos, (_, *span) in enumerate(tokens) for _ in range(*span)]
            for tokens in (a, b)
        ]
        links = [
            (i, j, a[i][0], b[j][0])
            for i, j in sorted(set(zip(*byte_to_token, strict=True)))
        ]
        boundaries = [0, *sorted({end for *_, end in a} & {end for *_, end in b})]
        groups = [
            "|".join(
                ",".join(
                    str(tokens[pos][0]) for pos in sorted(set(positions[start:end]))
                )
                for tokens, positions in zip((a, b), byte_to_token, strict=True)
            )
            for start, end in itertools.pairwise(boundaries)
        ]
        result[doc_id] = (len(a), len(b), groups, links)
    return result


def pair_counts(aligned: dict) -> dict[tuple[int, int], tuple[int, bool]]:
    """Map each linked token ID pair to its document frequency and whether that is the maximum for its A token."""
    counts = Counter(
        pair for *_, links in aligned.values() for pair in {link[2:] for link in links}
    )
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return {
        pair: (count, count == max_counts[pair[0]]) for pair, count in counts.items()
    }


def link_scores(aligned: dict, counts: dict) -> dict[int, tuple[int, int, int]]:
    """Map each doc ID to its link count, best-link count and the sum of its links' pair counts."""
    stats = {
        doc_id: [counts.get(link[2:], (0, False)) for link in links]
        for doc_id, (*_, links) in aligned.items()
    }
    return {
        doc_id: (
            len(links),
            sum(is_best for _, is_best in links),
            sum(count for count, _ in links),
        )
        for doc_id, links in stats.items()
    }


def tokenize_license_text(text: str) -> tuple[str, ...]:
    """Split text into lowercase alphanumeric tokens. A number keeps its dot if a nonzero minor version follows."""
    marked = re.sub(
        r"(?<=[0-9])\.(?=[0-9])(?!0\b)", "\0 ", text.lower().replace("\0", " ")
    )
    return tuple(re.findall(r"[^\W_]+\0?", marked))


def find_notice_matches(
    shingle_index: dict[tuple, list[int]], notice: str, width: int
) -> set[tuple]:
    """Return (start, end, mismatch score, containment) for each window that matches enough of the notice."""
    shingles = sliding_windows(tokenize_license_text(notice), width)
    hits = [
        (pos, shingle)
        for shingle in set(shingles)
        for pos in shingle_index.get(shingle, ())
    ]
    stride = 2 ** math.ceil(math.log2(len(shingles) + (len(shingles) + width - 1) / 4))
    matches = set()
    for window in {pos // stride - offset for pos, _ in hits for offset in (0, 1)}:
        positions, matched = zip(
            *(hit for hit in hits if 0 <= hit[0] // stride - window <= 1), strict=True
        )
        covered = [
            set(range(pos, pos + width))
            for pos, shingle in enumerate(shingles)
            if shingle in matched
        ]
        phrases = (
            range(
                len(tokenize_license_text(notice[: match.start()])),
                len(tokenize_license_text(notice[: match.end()])),
            )
            for match in re.finditer(r"\[\[.*?\]\]", notice)
        )
        required = [
            set(span)
            for phrase in phrases
            for span in sliding_windows(phrase, min(width, len(phrase)))
        ]
        n_matched = len(set(matched))
        n_total = len(set(shingles))
        if n_matched / n_total >= 0.8 and all(
            any(span <= shingle for shingle in covered) for span in required
        ):
            matches.add(
                (
                    min(positions),
                    max(positions) + width,
                    n_total - 2 * n_matched - width,
                    n_matched / n_total,
                )
            )
    return matches


def detect_licenses(rows: Rows, templates) -> list[tuple]:
    """Return (doc ID, license, containment, start, end) rows by checking every template against every document."""
    result = []
    widths = [min(5, len(tokenize_license_text(notice))) for _, notice in templates]
    for doc_id, text in deduplicate_documents(rows).items():
        shingle_index, overlap_groups, best = defaultdict(list), [], {}
        for width in set(widths):
            for pos, shingle in enumerate(
                sliding_windows(tokenize_license_text(text), width)
            ):
                shingle_index[shingle].append(pos)
        for match in sorted(
            (*match, name)
            for (name, notice), width in zip(templates, widths, strict=True)
            for match in find_notice_matches(shingle_index, notice, width)
        ):
            if not overlap_groups or match[0] >= max(
                end for _, end, *_ in overlap_groups[-1]
            ):
                overlap_groups.append([])
            overlap_groups[-1].append(match)
        for group in overlap_groups:
            for start, end, mismatch_score, containment, name in group:
                if mismatch_score == min(other[2] for other in group):
                    best[name] = min(
                        best.get(name, (math.inf,)),
                        (mismatch_score, start, end, containment),
                    )
        for name, (_, start, end, containment) in best.items():
            if not any(
                re.match(re.escape(name) + r"-(\d\.\d|only|or-later)", other)
                for other in best
            ):
                result.append((doc_id, name, containment, start, end))
    return sorted(result)
