"""Encode batches of texts with the tokenizers library, caching the ids of each distinct word."""

import json
import re
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from brickyard.llm.arrays import (
    get_bytes_and_offsets,
    counts_to_offsets,
    pack_words,
    to_python_strings,
    mix64,
)

# Tokenizer steps that process each whitespace-delimited word independently of its context.
_LOCAL_NORMALIZERS = [
    *({"type": name} for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_SPACE_DROPPING_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]

_MAX_KNOWN_BYTES = 80 << 20
_SLOT_BITS = 23
_WORDS_PER_CALL = 128
# Words are encoded in batches, delimited by a character that rarely appears in them.
_SEPARATOR = "^"
# Latin and Cyrillic letters whose normalisation does not depend on adjacent letters.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿЁА-яё"


def encodes_word_by_word(tokenizer_json: str) -> bool:
    """Return whether the config guarantees that encoding words separately gives the same ids."""
    config = json.loads(tokenizer_json)

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = config.get(component)
        return step.get(sequence_key, [step]) if step else []

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and bool(pre_tokenizers)
        and pre_tokenizers[0] in _SPACE_DROPPING_SPLITTERS
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


class _WordCache:
    """Cache of token ids by word. Storage is append-only, which avoids copying existing entries."""

    def __init__(self):
        # Entry 0 is the cache-miss sentinel. On a hash collision, the latest word takes the slot.
        self.slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self.keys = bytearray(16)
        self.offsets = bytearray(16)
        self.ids = bytearray()

    def size(self) -> int:
        return len(self.keys) + len(self.offsets) + len(self.ids)

    def find(self, keys: np.ndarray) -> np.ndarray:
        entries = self.slots[self._slot(keys)]
        stored = (
            np.frombuffer(self.keys, np.uint64).reshape(-1, 2).take(entries, axis=0)
        )
        is_hit = (
            (stored[:, 0] == keys[:, 0])
            & (stored[:, 1] == keys[:, 1])
            & (keys[:, 1] != 0)
        )
        return np.where(is_hit, entries, 0)

    def add(self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        entries = self.slots[self._slot(keys)] = len(self.keys) // 16 + np.arange(
            len(keys)
        )
        self.keys += keys.tobytes()
        self.offsets += (len(self.ids) // 4 + np.cumsum(counts)).tobytes()
        self.ids += ids.tobytes()
        return entries

    def lists(self, entries: np.ndarray) -> pa.LargeListArray:
        offsets = np.frombuffer(self.offsets, np.int64)
        ids = np.frombuffer(self.ids, np.uint32)
        return pa.LargeListArray.from_arrays(offsets, ids).take(entries)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (mix64(mix64(keys[:, 0]) + keys[:, 1]) >> (64 - _SLOT_BITS)).astype(
            np.intp
        )


class _PlainWordEncoder:
    """Fast path for alphabetic words with an optional trailing period or comma.

    Normalisation and pre-tokenization dominate the library's runtime but are trivial for these
    words, so they are passed directly to the tokenizer's model. ``applies`` is true only if the
    model has an end-of-word suffix and a probe of every supported letter encodes identically.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.model = Tokenizer(tokenizer.model)
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.model.pre_tokenizer = Sequence([WhitespaceSplit(), byte_level])
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocab = self.model.get_vocab() if suffix else {}
        self.word_ends = np.array(
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        )

        letters = re.findall(f"[{_LETTERS}]", "".join(map(chr, range(0x500))))
        probe = f"{' '.join(letters)}, {''.join(letters)}."
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.applies = (
            not any(
                re.fullmatch(f"[{_LETTERS}.,]+", content) for content in added_tokens
            )
            and self._ids(probe)
            == tokenizer.encode(probe, add_special_tokens=False).ids
            and np.isin(self._ids(probe), self.word_ends).sum() == len(letters) + 3
        )

    def among(self, words: pa.Array) -> np.ndarray:
        matches = pc.match_substring_regex(words, f"^[{_LETTERS}]+[.,]?$")
        return matches.to_numpy(zero_copy_only=False) & self.applies

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batch_offsets = [*range(0, len(words), _WORDS_PER_CALL), len(words)]
        texts = pc.binary_join(
            pa.ListArray.from_arrays(batch_offsets, words), " "
        ).to_pylist()
        ids = np.fromiter(chain.from_iterable(map(self._ids, texts)), np.uint32)
        data, offsets = get_bytes_and_offsets(words)
        pretoken_counts = 1 + np.isin(data[offsets[1:] - 1], list(b".,"))
        ends = np.flatnonzero(np.isin(ids, self.word_ends))[
            np.cumsum(pretoken_counts) - 1
        ]
        return ids, np.diff(ends, prepend=-1)

    def _ids(self, text: str) -> list[int]:
        preprocessed = text.lower().replace(".", " .").replace(",", " ,")
        return self.model.encode_batch_fast([preprocessed], add_special_tokens=False)[
            0
        ].ids


class Encoder:
    """Per-task tokenizer that uses a size-bounded word cache when ``word_by_word`` is set."""

    def __init__(self, tokenizer_json: str, word_by_word: bool):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if word_by_word and isinstance(self.tokenizer.model, BPE):
            # Disable the BPE cache: words are already cached here, and it would outlive the task.
            self.tokenizer.model._resize_cache(0)
        self.word_by_word = word_by_word
        self.separator = self._ids(_SEPARATOR)
        self.plain = _PlainWordEncoder(self.tokenizer)
        self.known = _WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and each text's end offset."""
        if not self.word_by_word:
            ids, counts = self._one_by_one(to_python_strings(texts))
            return ids, np.cumsum(counts)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        id_lists = self._look_up(words.dictionary).take(words.indices)
        ends = id_lists.offsets.to_numpy()[word_lists.offsets.to_numpy()[1:]]
        return id_lists.flatten().to_numpy(), ends

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        if self.known.size() > _MAX_KNOWN_BYTES:
            self.known = _WordCache()
        keys = pack_words(*get_bytes_and_offsets(words))
        entries = self.known.find(keys)
        misses = np.flatnonzero(entries == 0)
        is_plain = self.plain.among(words.take(misses))
        for rows, encode in (
            (misses[is_plain], self.plain.encode),
            (misses[~is_plain], self._in_groups),
        ):
            if len(rows):
                entries[rows] = self.known.add(keys[rows], *encode(words.take(rows)))
        return self.known.lists(entries)

    def _in_groups(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = map(
            self._together, batched(to_python_strings(words), _WORDS_PER_CALL)
        )
        return tuple(map(np.concatenate, zip(*encoded, strict=True)))

    def _together(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in one call for speed, or individually if any produces the separator id."""
        if len(self.separator) == 1:
            ids = np.array(self._ids(f" {_SEPARATOR} ".join((*words, ""))), np.uint32)
            is_separator = ids == self.separator[0]
            ends = np.flatnonzero(is_separator)
            if len(ends) == len(words):
                return ids[~is_separator], np.diff(ends, prepend=-1) - 1
        return self._one_by_one(words)

    def _one_by_one(self, texts) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [self._ids(text) for text in texts]
        counts = np.fromiter(map(len, id_lists), np.int64)
        return (
            np.fromiter(
                chain.from_iterable(id_lists), np.uint32, counts_to_offsets(counts)[-1]
            ),
            counts,
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
