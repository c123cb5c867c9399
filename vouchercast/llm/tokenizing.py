"""Turning texts into token ids with the ``tokenizers`` library, inside a task."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from vouchercast.llm.batches import (
    to_binary_array,
    chunk_by_weight,
    lengths_to_offsets,
    concat_ranges,
)

# The library takes many times a text's size while it encodes it, so it gets this much at a time.
_BYTES_PER_CALL = 2**16
_WORDS_PER_STRING = 64

_SPACE = ord(" ")
# The bytes that can begin neither white space, as four lead bytes of UTF-8 can, nor a special token.
_IS_WORD_START_BYTE = np.array(
    [byte > _SPACE and byte not in b"\xc2\xe1\xe2\xe3<" for byte in range(256)]
)


class TextEncoder:
    """A tokenizer that neither truncates nor pads, and adds no special tokens."""

    def __init__(self, definition: str) -> None:
        # A task has one core. The library's own threads would each keep a cache, also beyond the task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.id_count = max(vocabulary.values()) + 1
        self._token_sizes = np.zeros(self.id_count, np.int32)
        self._token_sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._by_word = _preserves_word_boundaries(self._tokenizer)

    def encode(
        self, groups: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each array of UTF-8 texts, all their ids in a row and the offsets of the texts among them.

        Where the tokenizer encodes each word on its own anyway, every distinct word of all ``groups`` is handed
        to it only once. The ids are the same, at a fraction of the cost.
        """
        if not self._by_word:
            yield from (self._encode_strings(texts.to_pylist()) for texts in groups)
            return
        words, text_starts = zip(*(_split_words(texts.to_pylist()) for texts in groups))
        word_counts = [len(of_group) for of_group in words]
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        ids, id_offsets = self._encode_words(words.dictionary)
        id_counts = np.diff(id_offsets)
        for kinds, starts in zip(
            np.split(words.indices.to_numpy(), np.cumsum(word_counts)), text_starts
        ):
            yield ids[
                concat_ranges(id_offsets[kinds], id_counts[kinds])
            ], lengths_to_offsets(id_counts[kinds])[starts]

    def _encode_strings(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.empty(0, np.uint32)], []
        for chunk in chunk_by_weight(
            [len(text) + 1 for text in texts], _BYTES_PER_CALL
        ):
            strings = [text.decode() for text in texts[chunk]]
            encoded = [
                each.ids
                for each in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            counts += map(len, encoded)
        return np.concatenate(ids), lengths_to_offsets(counts)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words to a string, and tell their ids apart again by the bytes that each token stands for."""
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        data = words.buffers()[2].to_pybytes()[: offsets[-1]]
        # The first word of a text has no space to set it off, so it must be the first of its string.
        opens = ~np.isin(offsets, _find_word_starts(data))
        opens[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_strings(to_binary_array(data, offsets[opens]).to_pylist())
        return ids, np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), offsets)


def _find_word_starts(data: bytes) -> np.ndarray:
    """The spaces that stand right before a word. The byte-level pattern always begins a new unit at those."""
    values = np.frombuffer(data, np.uint8)
    spaces = np.flatnonzero(values[:-1] == _SPACE)
    return spaces[_IS_WORD_START_BYTE[values[spaces + 1]]]


def _split_words(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All bytes of the texts as words with their leading space, and the offsets of the texts among those."""
    data = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[text_offsets] = is_cut[_find_word_starts(data)] = True
    cuts = np.flatnonzero(is_cut)
    return to_binary_array(data, cuts).cast(pa.binary()), np.searchsorted(
        cuts, text_offsets
    )


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Whether this is a plain byte-level BPE, in which no token reaches across the space before a word."""
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(symbol) is not None for symbol in splitter.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or " " in token.content for token in added
        )
        and all(
            token.content.isascii() and token.content.startswith("<") for token in added
        )
    )
