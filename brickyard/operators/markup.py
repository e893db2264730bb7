"""Index the elements of a batch of HTML pages within a task, without building DOM trees.

Pages are tokenized into a single sequence of tags, each followed by a text run. An element is
identified by the position of its start tag and extends to the position recorded in ``ends``.
Descendant lookup is then a binary search, vectorized over the whole batch.

Malformed markup is handled as follows: void and self-closing elements (including self-closing
scripts) are empty; a new ``p`` or ``li`` closes an open one; an end tag closes all elements up to
its matching start tag and is ignored if unmatched; the end of a page closes all open elements.
The contents of comments, scripts and styles are ignored.
"""

import html
import re
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MARKUP_PATTERN = re.compile(
    rb"""<(?:
        (script|style)(?=[\s/>]) (?!(?:[^>]*[\s"'])?/>) .*? (?:</\1\s*>|\Z)
      | !-- .*? (?:-->|\Z)
      | (?P<slash>/?) (?P<name>[a-z\xff][^\s/>]*+)
        (?P<rest> [^>=]*+ (?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+ ) (?:>|(?P<cut>\Z))
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELF_CLOSING_PATTERN = re.compile(rb"""[\s"']?/""")
_OVERLONG_ENTITY_PATTERN = re.compile(r"&#[0-9]{100,};?")

_VOID_TAGS = frozenset(
    b"area base br col embed hr img input link meta param source track wbr".split()
)
# Each page gets a sentinel root element, closed by the start of the next page. Its name is invalid
# UTF-8, so it cannot collide with page content.
_PAGE_TAG = b"<\xff>"
_CLOSED_BY_SIBLING = {b"\xff": 1, b"p": 2, b"li": 3}


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated integers of the given ranges and the offset of each range."""
    lengths = stops - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets


def _unescape(text: str) -> str:
    if "&" not in text:
        return text
    return html.unescape(
        _OVERLONG_ENTITY_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
    )


def _attributes(source: bytes) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE_PATTERN.findall(source.decode()))
    return {
        name.lower(): _unescape(double + single + unquoted)
        for name, double, single, unquoted in matches
    }


def _pieces(data: bytes, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Return a zero-copy view of ``data`` as alternating tag and text tokens."""
    offsets = np.append(np.column_stack([starts, stops]), len(data)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _tokenize_pages(
    pages: list[bytes],
) -> tuple[pa.Array, np.ndarray, list[re.Match | None]]:
    """Return the pages' tokens, an ID per tag, and the distinct parsed tags those IDs index."""
    data = _PAGE_TAG.join([b"", *pages, b""])
    page_stops = np.cumsum([len(_PAGE_TAG) + len(page) for page in pages])

    # Fast path: nearly every tag spans one angle bracket to the next, so use those as candidates.
    octets = np.frombuffer(data, np.uint8)
    brackets = np.flatnonzero((octets == ord("<")) | (octets == ord(">")))
    opening = np.flatnonzero(octets[brackets] == ord("<"))
    starts = brackets[opening]
    stops = brackets[opening + 1]
    stops += octets[stops] == ord(">")
    candidates = (
        _pieces(data, starts, stops)
        .take(np.arange(len(starts)) * 2)
        .dictionary_encode()
    )
    tag_ids = candidates.indices.to_numpy().copy()

    # Accept a candidate if no following text could extend the tag. Reparse the rest in context.
    tags = []
    for candidate in candidates.dictionary.to_pylist():
        tag = _MARKUP_PATTERN.match(candidate + b"\"'>")
        tags.append(tag if tag and tag.end() == len(candidate) else None)
    ambiguous = np.flatnonzero(np.array([not tag for tag in tags])[tag_ids])
    limits = page_stops[np.searchsorted(page_stops, starts[ambiguous])]
    stops[ambiguous] = cursor = 0
    for pos, start, limit in np.column_stack(
        [ambiguous, starts[ambiguous], limits]
    ).tolist():
        if start >= cursor and (tag := _MARKUP_PATTERN.match(data, start, limit)):
            stops[pos] = cursor = tag.end()
            if tag["name"]:
                tag_ids[pos] = len(tags)
                tags.append(tag)

    is_valid = stops > 0
    is_valid[1:] &= starts[1:] >= np.maximum.accumulate(stops)[:-1]
    return _pieces(data, starts[is_valid], stops[is_valid]), tag_ids[is_valid], tags


def _find_element_ends(codes: np.ndarray) -> np.ndarray:
    """Return each element's end position. Start tags have positive codes; end tags negate them."""
    max_sibling_code = len(_CLOSED_BY_SIBLING)
    ends = np.arange(len(codes))
    positions = np.flatnonzero(codes)

    # Match well-nested pairs in bulk, innermost first, until a pass finds too few to be worthwhile.
    while True:
        remaining = codes[positions]
        pairs = np.flatnonzero(
            (remaining[:-1] > max_sibling_code) & (remaining[:-1] == -remaining[1:])
        )
        if len(pairs) <= len(positions) // 32:
            break
        ends[positions[pairs]] = positions[pairs + 1]
        positions = np.delete(positions, [pairs, pairs + 1])

    stack, open_count = [], defaultdict(int)
    for pos, code in zip(positions.tolist(), remaining.tolist(), strict=True):
        if code <= max_sibling_code and open_count[abs(code)]:
            closed_code = None
            while closed_code != abs(code):
                start, closed_code = stack.pop()
                ends[start] = pos
                open_count[closed_code] -= 1
        if code > 0:
            stack.append((pos, code))
            open_count[code] += 1
    return ends


class PageIndex:
    """An index of the elements in a batch of UTF-8 pages. ``roots`` has one element per page."""

    def __init__(self, pages: list[bytes]):
        self._pieces, self._tag_ids, self._tags = _tokenize_pages(pages)
        self._start_tags = defaultdict(list)
        self._attributes = {}

        codes_by_name = dict(_CLOSED_BY_SIBLING)
        tag_codes = np.zeros(len(self._tags), np.int32)
        for tag_id, tag in enumerate(self._tags):
            if tag and tag["name"] and tag["cut"] is None:
                name = tag["name"].lower()
                if not tag["slash"]:
                    self._start_tags[name].append(tag_id)
                is_self_closing = _SELF_CLOSING_PATTERN.fullmatch(tag["rest"][-2:])
                if name not in _VOID_TAGS and (
                    not is_self_closing or name in _CLOSED_BY_SIBLING
                ):
                    code = codes_by_name.setdefault(name, len(codes_by_name) + 1)
                    tag_codes[tag_id] = (
                        -code if tag["slash"] or is_self_closing else code
                    )
        self.roots = np.flatnonzero(self._tag_ids == self._tag_ids[0])[:-1]
        self.ends = _find_element_ends(tag_codes[self._tag_ids])

    def find(
        self, name: str, predicate: Callable[[dict[str, str]], bool]
    ) -> np.ndarray:
        """Return the ``name`` elements whose attributes match ``predicate``, in document order."""
        is_match = np.zeros(len(self._tags), bool)
        for tag_id in self._start_tags[name.encode()]:
            if tag_id not in self._attributes:
                self._attributes[tag_id] = _attributes(self._tags[tag_id]["rest"])
            is_match[tag_id] = predicate(self._attributes[tag_id])
        return np.flatnonzero(is_match[self._tag_ids])

    def attribute(self, elements: np.ndarray, name: str) -> pa.Array:
        tag_ids = self._tag_ids[elements].tolist()
        return pa.array(
            [self._attributes.get(tag_id, {}).get(name) for tag_id in tag_ids],
            pa.string(),
        )

    def text_runs(self, elements: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Return the decoded text runs inside the elements and each element's offset into them."""
        positions, offsets = expand_ranges(elements, self.ends[elements])
        runs = self._pieces.take(positions * 2 + 1).view(pa.string())
        is_escaped = pc.match_substring(runs, "&")
        distinct = runs.filter(is_escaped).dictionary_encode()
        decoded = pa.array(map(_unescape, distinct.dictionary.to_pylist()), pa.string())
        return (
            pc.replace_with_mask(runs, is_escaped, decoded.take(distinct.indices)),
            offsets,
        )
