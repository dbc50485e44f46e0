"""Tokenize full texts with the ``tokenizers`` library, caching the token ids of frequent words."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quirework.llm.arrays import lengths_to_offsets
from quirework.llm.batches import (
    to_binary_array,
    flatten_binary_array,
    flatten_list_array,
    slice_text_batches,
)
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Binary columns store token ids as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

REMEMBERED_WORD_BYTES = 2 << 20
OFFSET_BYTES = 4
WORDS_PER_STRING = 64
STRINGS_PER_CALL = 512

# The token for the NUL byte in byte-level vocabularies, used here as a word separator.
NUL_TOKEN = "Ā"

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
_SURELY_NO_SPACE = np.array(
    [code > 0x20 and code not in _SPACE_LEADS for code in range(256)]
)


class Vocabulary:
    """A tokenizer definition that is loaded once and serialized with the tasks.

    ``file`` is resolved against ``folder``, which defaults to the ``TOKENIZER_DIR`` environment
    variable.
    """

    def __init__(
        self, file: str = "byte_bpe_50k.json", folder: str | None = None
    ) -> None:
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        self.definition = path.read_text(encoding="utf-8")
        self.encodes_words_alone = _supports_wordwise_encoding(
            json.loads(self.definition)
        )


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Check for plain byte-level BPE, whose tokens never span a ``_find_word_boundaries`` split."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and definition["normalizer"] is None
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and all(token["special"] for token in definition["added_tokens"])
        and [token for token in model["vocab"] if NUL_TOKEN in token] == [NUL_TOKEN]
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokenizer splits regardless of wider context.

    Splits occur before the last whitespace character preceding a word, also after that character
    unless it is a space, and between an ASCII letter and a following ASCII non-letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    separators = separators[
        _SURELY_NO_SPACE[data[separators + 1]] & ~is_boundary[separators + 1]
    ]
    is_boundary[separators] = True
    is_boundary[separators[data[separators] != ord(" ")] + 1] = True
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return np.flatnonzero(is_boundary)


def _encode_strings(
    tokenizer: Tokenizer, strings: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    id_chunks = []
    for start in range(0, len(strings), STRINGS_PER_CALL):
        batch = strings[start : start + STRINGS_PER_CALL].to_pylist()
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        id_chunks.append(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        )
    return flatten_list_array(pa.chunked_array(id_chunks, pa.list_(pa.uint32())))


class Encoder:
    """Encodes the texts of one task. Special tokens in the input are treated as ordinary text."""

    def __init__(self, vocabulary: Vocabulary, end_id: int) -> None:
        # Disable tokenizer parallelism by default, since Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = Tokenizer(self._tokenizer.model)
        self._merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self._by_word = vocabulary.encodes_words_alone
        self._words = pa.array([], pa.binary())
        self._spelled = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)
        self._end_id = end_id
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the document ids, token ids and offsets for each bounded slice of the input."""
        for batch in slice_text_batches(batches):
            yield batch["doc_id"], *self.encode(batch["text"])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with the end id appended to each text, and per-text offsets."""
        if self._by_word:
            ids, offsets = self._word_by_word(texts)
        else:
            ids, offsets = _encode_strings(self._tokenizer, texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes > REMEMBERED_WORD_BYTES:
            self._forget_rare_words()
        data, text_offsets = flatten_binary_array(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        n_cached = len(self._words)
        # Dictionary encoding preserves first-seen order, so cached words keep their indices.
        dict_encoded = pa.concat_arrays(
            [self._words, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        new_encodings = self._spell(self._words[n_cached:].cast(pa.string()))
        self._spelled = pa.concat_arrays([self._spelled, new_encodings])
        word_indices = dict_encoded.indices[n_cached:]
        word_counts = np.bincount(word_indices.to_numpy(), minlength=len(self._words))
        self._uses = word_counts + np.pad(self._uses, (0, len(new_encodings)))
        ids, offsets = flatten_binary_array(self._spelled.take(word_indices))
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _forget_rare_words(self) -> None:
        """Evict the least frequently used words until the cache fits its size limit.

        The cache is bounded because every slice rehashes all cached words.
        """
        by_frequency = np.argsort(-self._uses, kind="stable")
        sizes = pc.binary_length(self._words).to_numpy()[by_frequency] + OFFSET_BYTES
        keep_indices = by_frequency[
            : np.searchsorted(sizes.cumsum(), REMEMBERED_WORD_BYTES)
        ]
        self._words, self._spelled = self._words.take(keep_indices), self._spelled.take(
            keep_indices
        )
        self._uses = self._uses[keep_indices]

    def _spell(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as a binary value."""
        is_alpha = pc.match_substring_regex(words, r"^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-Ρα-ωЀ-ҁ]+$")
        is_alpha = is_alpha.to_numpy(zero_copy_only=False)
        non_alpha_encodings = to_binary_array(
            *_encode_strings(self._tokenizer, words.filter(~is_alpha))
        )
        encodings = pa.concat_arrays(
            [non_alpha_encodings, self._spell_plain(words.filter(is_alpha))]
        )
        return encodings.take(
            np.where(
                is_alpha,
                len(non_alpha_encodings) + is_alpha.cumsum(),
                (~is_alpha).cumsum(),
            )
            - 1
        )

    def _spell_plain(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words in NUL-separated batches, as they need no further splitting."""
        data, offsets = flatten_binary_array(
            pc.binary_join_element_wise(words, "", "\0")
        )
        strings = to_binary_array(
            data, np.append(offsets[:-1:WORDS_PER_STRING], offsets[-1])
        )
        ids, _ = _encode_strings(self._merger, strings.cast(pa.string()))
        is_separator = ids == self._merger.token_to_id(NUL_TOKEN)
        return to_binary_array(
            ids[~is_separator],
            lengths_to_offsets(np.diff(np.flatnonzero(is_separator), prepend=-1) - 1),
        )
