"""Extract columns from a DataFrame of HTML pages.

Nested captures define what to extract and determine the data type of each column::

    select_elements(pages, {
        "heading": First("h1", Text()),
        "links": First("nav", Every("a", Record(label=Text(), href=Attribute("href")))),
    })

Supported CSS selectors are ``tag``, ``tag.token``, ``tag#id``, ``tag[name]``, ``tag[name="whole"]``
and ``tag[name*="part"]``. They match descendants at any depth, in document order.
"""

import re
import sys
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from brickyard.functions.text import WHITE_SPACE
from brickyard.operators import markup
from brickyard.operators.markup import PageIndex, expand_ranges

# Pickle these modules by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SELECTOR = re.compile(
    r"(?P<tag>\w+)(?:\.(?P<token>[\w-]+)|#(?P<id>[\w-]+)"
    r'|\[(?P<name>[\w-]+)(?:="(?P<whole>.*)"|\*="(?P<part>.*)")?\])?'
)
_BYTES_PER_INDEX = 4 << 20


class Capture(ABC):
    """Base class for extracting a value from an element or a whole page."""

    data_type: DataType

    @abstractmethod
    def read(self, index: PageIndex, elements: np.ndarray) -> pa.Array:
        """Return one value per element."""


class Text(Capture):
    """Extract all text inside the element, untrimmed and concatenated without a separator."""

    data_type = StringType()

    def read(self, index, elements):
        runs, offsets = index.text_runs(elements)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, runs), "")


class Fragments(Capture):
    """Extract the element's trimmed, non-empty text runs, split at tags and comments."""

    data_type = ArrayType(StringType())

    def read(self, index, elements):
        runs, offsets = index.text_runs(elements)
        runs = pc.utf8_trim(runs, WHITE_SPACE)
        non_empty = np.flatnonzero(pc.binary_length(runs).to_numpy())
        return pa.ListArray.from_arrays(
            np.searchsorted(non_empty, offsets), runs.take(non_empty)
        )


class Attribute(Capture):
    """Extract an attribute value with entities decoded, or null if the attribute is missing."""

    data_type = StringType()

    def __init__(self, name: str):
        self.name = name.lower()

    def read(self, index, elements):
        return index.attribute(elements, self.name)


class Record(Capture):
    """Combine several captures of the same element into a struct."""

    def __init__(self, /, **captures: Capture):
        self.captures = captures
        self.data_type = StructType(
            [StructField(name, capture.data_type) for name, capture in captures.items()]
        )

    def read(self, index, elements):
        values = [capture.read(index, elements) for capture in self.captures.values()]
        return pa.StructArray.from_arrays(values, list(self.captures))


class _Search(Capture):
    def __init__(self, selector: str):
        parts = _SELECTOR.fullmatch(selector)
        if not parts:
            raise ValueError(f"Unsupported selector: {selector!r}")
        self.tag = parts["tag"].lower()
        self.name = (
            "class" if parts["token"] else "id" if parts["id"] else parts["name"]
        )
        self.token = parts["token"]
        self.part = parts["part"]
        self.whole = parts["id"] or parts["whole"]

    def _accepts(self, attributes: dict[str, str]) -> bool:
        if not self.name:
            return True
        value = attributes.get(self.name.lower())
        if value is None:
            return False
        if self.token:
            return self.token in value.split()
        if self.name == "class":
            value = " ".join(value.split())
        return (self.part or "") in value if self.whole is None else value == self.whole

    def _search(self, index: PageIndex, elements: np.ndarray):
        """Return all matches in the batch and the index range of those inside each element."""
        matches = index.find(self.tag, self._accepts)
        starts = np.searchsorted(matches, elements, side="right")
        return (
            matches,
            starts,
            np.maximum(starts, np.searchsorted(matches, index.ends[elements])),
        )


class First(_Search):
    """Apply a capture to the first match, or return null if nothing matches."""

    def __init__(self, selector: str, capture: Capture):
        super().__init__(selector)
        self.capture = capture
        self.data_type = capture.data_type

    def read(self, index, elements):
        matches, starts, stops = self._search(index, elements)
        has_match = starts < stops
        values = self.capture.read(index, matches[starts[has_match]])
        return values.take(pa.array(np.cumsum(has_match) - 1, mask=~has_match))


class Every(_Search):
    """Capture all matches as an array, optionally limited to the ``first`` or ``last`` N."""

    def __init__(self, selector: str, capture: Capture, first: int = 0, last: int = 0):
        super().__init__(selector)
        self.capture = capture
        self.first = first
        self.last = last
        self.data_type = ArrayType(capture.data_type)

    def read(self, index, elements):
        matches, starts, stops = self._search(index, elements)
        stops = np.minimum(stops, starts + self.first) if self.first else stops
        starts = np.maximum(starts, stops - self.last) if self.last else starts
        indices, offsets = expand_ranges(starts, stops)
        return pa.ListArray.from_arrays(
            offsets, self.capture.read(index, matches[indices])
        )


class Count(_Search):
    """Count the elements that match the selector."""

    data_type = IntegerType()

    def read(self, index, elements):
        _, starts, stops = self._search(index, elements)
        return pa.array(stops - starts, pa.int32())


class Labelled(Capture):
    """Pair labels and values by position into structs of ``label``, ``pos`` and captured ``value``.

    Duplicate labels keep their last occurrence. Pairs are selected before the capture is applied,
    so discarded values are never extracted.
    """

    def __init__(
        self, label: str, value: str, capture: Capture, only: Collection[str] = ()
    ):
        self.searches = (Count(label), Count(value))
        self.capture = capture
        self.only = list(only)
        pair_type = StructType().add("label", "string").add("pos", "integer")
        self.data_type = ArrayType(pair_type.add("value", capture.data_type))

    def read(self, index, elements):
        results = [search._search(index, elements) for search in self.searches]
        counts = np.minimum(*(stops - starts for _, starts, stops in results))
        pos, offsets = expand_ranges(np.zeros_like(counts), counts)
        parent_idx = np.repeat(np.arange(len(elements)), counts)
        labels, values = (
            matches[starts[parent_idx] + pos] for matches, starts, _ in results
        )
        texts = Text().read(index, labels)
        keys = parent_idx * len(texts) + texts.dictionary_encode().indices.to_numpy()
        last_idx = np.sort(len(keys) - 1 - np.unique(keys[::-1], return_index=True)[1])
        if self.only:
            last_idx = last_idx[
                pc.is_in(texts.take(last_idx), pa.array(self.only)).to_numpy(False)
            ]
        pairs = (
            texts.take(last_idx),
            pos[last_idx].astype(np.int32),
            self.capture.read(index, values[last_idx]),
        )
        pairs = pa.StructArray.from_arrays(pairs, ["label", "pos", "value"])
        return pa.ListArray.from_arrays(np.searchsorted(last_idx, offsets), pairs)


class Field(NamedTuple):
    """A capture and the Spark expression that decodes its raw result."""

    capture: Capture
    decode: Callable[[Column], Column] = lambda captured: captured


def parse_pages(pages: pa.Array, capture: Capture) -> pa.Array:
    """Apply a capture to an Arrow array of pages, returning null for null pages."""
    not_null = pages.is_valid().to_numpy(zero_copy_only=False)
    sources = pages.drop_null().cast(pa.large_binary()).to_pylist()
    try:
        pages.validate(full=True)
    except pa.ArrowInvalid:
        sources = [source.decode(errors="replace").encode() for source in sources]
    index = PageIndex(sources)
    return capture.read(index, index.roots).take(
        pa.array(np.cumsum(not_null) - 1, mask=~not_null)
    )


def select_elements(
    pages: DataFrame, captures: Mapping[str, Capture], html: str = "html"
) -> DataFrame:
    """Replace the ``html`` column with one column per capture, parsing each page once.

    Spark cannot push filters or projections down through this step, so apply them beforehand.
    """
    passthrough_schema = pages.drop(html).schema
    record = Record(**captures)
    schema = StructType(passthrough_schema.fields + record.data_type.fields)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch[html]).fill_null(0).to_numpy()
            boundaries = (
                np.flatnonzero(np.diff(np.cumsum(sizes) // _BYTES_PER_INDEX)) + 1
            )
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                chunk = batch[start:stop]
                columns = (
                    chunk.select(passthrough_schema.names).columns
                    + parse_pages(chunk[html], record).flatten()
                )
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return pages.mapInArrow(parse_batches, schema)


def extract_fields(pages: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Replace the ``html`` column with one decoded column per field, parsing each page once."""
    captured = select_elements(
        pages, {name: field.capture for name, field in fields.items()}
    )
    return captured.withColumns(
        {name: field.decode(col(name)) for name, field in fields.items()}
    )
