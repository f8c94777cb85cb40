"""Encode texts as token ids using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

# Larger than other block sizes because the word cache is rehashed for every block.
TOKEN_BLOCK_BYTES = 8 * 1024**2
MAX_REMEMBERED_BYTES = 20 * 1024**2
ENCODE_CALL_BYTES = 64 * 1024
WORDS_PER_LINE = 200

# Latin, Greek or Cyrillic letters, optionally followed by a full stop or comma.
_PLAIN_WORD_PATTERN = r"^[^\PL\x{0530}-\x{10FFFF}]{1,64}[.,]?$"
_ASCII_PROBE = (
    "Sphinx of black quartz, judge my vow. SPHINX OF BLACK QUARTZ, JUDGE MY VOW."
)
_WHITE_SPACE_PROBE = " It's  of the\tNew York, 12 3\n\n. . é\r\n\x0b\x0cend "


@dataclass(frozen=True)
class TokenizerConfig:
    """A tokenizer file path, readable by every executor, and the end-of-document (EOS) token id."""

    path: str
    end_id: int

    @classmethod
    def in_folder(
        cls, file_name: str, end_id: int, folder: str | None = None
    ) -> TokenizerConfig:
        """Create a config for a tokenizer file in `folder`, which defaults to `TOKENIZER_DIR`."""
        return cls(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), end_id
        )

    def largest_id(self) -> int:
        """Return the maximum token id, including the EOS token."""
        return max(_get_encoder(self.path).largest_id, self.end_id)

    def documents(
        self, blocks: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each row's `doc_id` and the token ids of its full `text`, with EOS appended."""
        encoder = _get_encoder(self.path)
        for block in blocks:
            ids, ends = encoder.encode(block["text"].cast(pa.string()))
            ids_with_eos = np.insert(ids, ends, self.end_id)
            split_offsets = (ends + np.arange(1, len(ends) + 1))[:-1]
            yield from zip(
                block["doc_id"].to_pylist(),
                np.split(ids_with_eos, split_offsets),
                strict=True,
            )


class _Encoder:
    """Encodes texts, caching token ids per word if the tokenizer splits on and drops whitespace.

    Other tokenizers fall back to encoding full texts. Both paths produce the same token ids.
    """

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._ends_word = np.zeros(self.largest_id + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._bare_model = _bare_model(self._tokenizer)
        self._words = pa.array(_WHITE_SPACE_PROBE.split()).unique()
        self._word_ids = self._encode_each(self._words)
        probe = pa.array([_WHITE_SPACE_PROBE])
        self._by_words = np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the end offset of each text."""
        return (
            self._encode_words(texts) if self._by_words else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self._encode_each(texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[1:]

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        while self._words.nbytes + self._word_ids.nbytes > MAX_REMEMBERED_BYTES:
            # Evict the newest cache entries, since the words seen first tend to be frequent.
            n_retained = len(self._words) * 3 // 4
            self._words, self._word_ids = (
                self._words[:n_retained],
                self._word_ids[:n_retained],
            )
        n_cached = len(self._words)
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = pa.concat_arrays(
            [self._words, word_lists.values]
        ).dictionary_encode()
        new_word_ids = self._encode_unseen(dict_encoded.dictionary[n_cached:])
        self._words, self._word_ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._word_ids, new_word_ids]
        )
        ids = self._word_ids.take(dict_encoded.indices[n_cached:])
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[word_lists.offsets.to_numpy()[1:]],
        )

    def _encode_unseen(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_plain &= self._ends_word.any()
        is_ascii = pc.string_is_ascii(words).to_numpy(zero_copy_only=False)
        order = np.lexsort([is_plain & is_ascii, is_plain])
        plain_words = words.take(order[is_plain[order]])
        lines = (
            plain_words.slice(i, WORDS_PER_LINE)
            for i in range(0, len(plain_words), WORDS_PER_LINE)
        )
        parts = [
            self._encode_each(words.filter(~is_plain)),
            *map(self._encode_line, lines),
        ]
        return pa.concat_arrays(parts).take(order.argsort())

    def _encode_line(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words as one string, which halves the cost, and split at end-of-word tokens.

        Each word should produce one end-of-word token, plus one for trailing punctuation. If the
        total doesn't match, fall back to encoding each word separately.
        """
        word_list = words.to_pylist()
        line = " ".join(word_list)
        if self._bare_model and line.isascii():
            ids = _encode_ids(self._bare_model, _lowercase_and_split_punctuation(line))
        else:
            ids = _encode_ids(self._tokenizer, line)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        expected_counts = np.cumsum([1 + (word[-1] in ".,") for word in word_list])
        if len(ends) != expected_counts[-1]:
            return self._encode_each(words)
        return pa.ListArray.from_arrays(
            np.append(0, ends[expected_counts - 1]).astype(np.int32), ids
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // ENCODE_CALL_BYTES
        parts = []
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
        ):
            batch = texts[start:end].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            parts.append(
                pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
                )
            )
        return pa.concat_arrays(parts)


def _bare_model(tokenizer: Tokenizer) -> Tokenizer | None:
    """Return a model-only tokenizer as a fast path for plain ASCII words, or None if unsupported.

    This applies when the rest of the pipeline only lowercases and splits such words, so they can
    skip the expensive normalization and regex pre-tokenization.
    """
    model_only = Tokenizer(tokenizer.model)
    model_only.pre_tokenizer = WhitespaceSplit()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(re.fullmatch("[A-Za-z., ]+", token.content) for token in added_tokens):
        return None
    probe_ids = _encode_ids(model_only, _lowercase_and_split_punctuation(_ASCII_PROBE))
    return (
        model_only
        if np.array_equal(probe_ids, _encode_ids(tokenizer, _ASCII_PROBE))
        else None
    )


def _lowercase_and_split_punctuation(line: str) -> str:
    return line.lower().replace(".", " .").replace(",", " ,")


def _encode_ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, np.uint32)


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _Encoder:
    return _Encoder(path)
