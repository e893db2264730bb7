"""Brute-force reference implementations of the corpus operators over (doc_id, text) lists."""

import re
from collections import Counter
from itertools import combinations, groupby

from xxhash import xxh64_intdigest


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, width: int) -> list:
    items = items if isinstance(items, bytes) else tuple(items)
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def covered_positions(starts, width: int) -> set[int]:
    return {start + offset for start in starts for offset in range(width)}


def remove_repeated_spans(rows, width: int) -> list[tuple]:
    min_doc_ids = {}
    for doc_id, text in rows:
        if doc_id is not None:
            for window in windows(words(text), width):
                min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    result = []
    for doc_id, text in rows:
        doc_windows = [] if doc_id is None else enumerate(windows(words(text), width))
        removed = covered_positions(
            [start for start, window in doc_windows if min_doc_ids[window] < doc_id],
            width,
        )
        result.append(
            (doc_id, [word for i, word in enumerate(words(text)) if i not in removed])
        )
    return result


def kept_bytes(rows, width: int) -> list[tuple]:
    """Return (doc_id, remaining bytes, removed ranges) per row. Each ID must map to one text."""
    seen, removed_by_id = set(), {None: set()}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        starts = []
        for start, window in enumerate(windows((text or "").encode(), width)):
            if window in seen:
                starts.append(start)
            seen.add(window)
        removed_by_id[doc_id] = covered_positions(starts, width)
    return [
        (
            doc_id,
            bytes(
                byte
                for i, byte in enumerate((text or "").encode())
                if i not in removed_by_id[doc_id]
            ),
            runs(removed_by_id[doc_id]),
        )
        for doc_id, text in rows
    ]


def runs(positions: set[int]) -> list[tuple[int, int]]:
    grouped = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(run) for _, run in grouped)]


def shingles(text: str | None) -> frozenset:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(windows(tokens, min(5, len(tokens))) if tokens else [])


def near_duplicate_groups(rows) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    groups = {
        s: {s}
        for (doc_id, _), s in zip(rows, shingle_sets, strict=True)
        if doc_id is not None
    }
    for left, right in combinations(groups, 2):
        if 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right)):
            if 4 * (overlap := len(left & right)) >= 3 * (
                len(left) + len(right) - overlap
            ):
                merged = groups[left] | groups[right]
                groups.update(dict.fromkeys(merged, merged))
    min_doc_ids = {}
    for (doc_id, _), shingle_set in zip(rows, shingle_sets, strict=True):
        if doc_id is not None:
            min_doc_ids[shingle_set] = min(doc_id, min_doc_ids.get(shingle_set, doc_id))
    result = []
    for (doc_id, _), shingle_set in zip(rows, shingle_sets, strict=True):
        group_id = (
            min(map(min_doc_ids.get, groups[shingle_set]))
            if shingle_set and doc_id is not None
            else doc_id
        )
        result.append((doc_id, len(shingle_set), group_id, group_id == doc_id))
    return result


def quality_measures(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(tokens, 5))
    repeat_starts = [
        start
        for start, window in enumerate(windows(tokens, 5))
        if ngram_counts[window] > 1
    ]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_duplicate_lines,
        len(covered_positions(repeat_starts, 5)),
    )


def find_base_secrets(text: str | None) -> list[tuple]:
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
    ]
    rules.append(("hex", "[0-9a-f]+", 0, 24))
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda secret: secret[1])


def line_chunks(text: str | None) -> list[list[str]]:
    """Chunk lines where the two-line rolling hash goes from odd to even. Uses Spark's seed, 42."""
    lines = (text or "").split("\n")
    hashes = [xxh64_intdigest(line.encode(), seed=42) for line in lines]
    is_even = [
        curr % 2 == prev >> 63 for curr, prev in zip(hashes, [0, *hashes], strict=False)
    ]
    chunks = [[]]
    for i, line in enumerate(lines):
        if 1 < i < len(lines) - 1 and is_even[i - 1] and not is_even[i - 2]:
            chunks.append([])
        chunks[-1].append(line)
    return chunks


def remove_repeated_chunks(rows):
    """Yield (doc_id, line count, removed line count, removed chunk run count, remaining text)."""
    seen = set()
    for doc_id, text in sorted(rows):
        chunks = line_chunks(text)
        retained_lines = []
        n_removed_runs = 0
        prev_removed = False
        for lines in chunks:
            content = "\n".join(lines).encode()
            is_eligible = (
                len(content) >= 32 and sum(bool(words(line)) for line in lines) > 1
            )
            is_removed = is_eligible and content in seen
            seen.add(content)
            n_removed_runs += is_removed and not prev_removed
            retained_lines += [] if is_removed else lines
            prev_removed = is_removed
        n_lines = sum(map(len, chunks))
        yield doc_id, n_lines, n_lines - len(retained_lines), n_removed_runs, "\n".join(
            retained_lines
        )
