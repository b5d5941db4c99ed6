"""Batch tokenization and sentence boundary detection using a tokenizer file from the ``tokenizers`` library."""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cartcast.llm.batches import WordCache, lengths_to_offsets

_SENTENCE_END = re.compile(r"""[.!?…]["'’”»)\]]*$""")

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level tokenizer, which covers every byte and encodes each word independently."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_plain_added_tokens = all(
        re.fullmatch(r"[!-+/-~-]+", token.content)
        and not (token.lstrip or token.rstrip or token.single_word)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    has_all_bytes = None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
    return (
        is_plain_byte_level
        and has_plain_added_tokens
        and has_all_bytes
        and tokenizer.normalizer is None
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the byte-level pre-tokenizer always splits, regardless of context.

    These are a space or newline after non-whitespace, and a period or comma after an ASCII letter.
    """
    offsets = np.flatnonzero(
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord("."))
        | (data == ord(","))
    )
    offsets = offsets[offsets >= 2]
    prev_bytes = data[offsets - 1]
    after_non_space = np.where(
        prev_bytes < 0x80,
        prev_bytes > 0x20,
        ~np.isin(data[offsets - 2], _WIDE_SPACE_BYTES),
    )
    after_letter = ((prev_bytes | 0x20) >= ord("a")) & ((prev_bytes | 0x20) <= ord("z"))
    return offsets[np.where(data[offsets] <= 0x20, after_non_space, after_letter)]


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Encode the words as one sequence, which is twice as fast as one by one, then split the ids by byte length."""
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    [encoding] = tokenizer.encode_batch_fast(
        [word_list], is_pretokenized=True, add_special_tokens=False
    )
    ids = np.array(encoding.ids, np.min_scalar_type(len(token_bytes)))
    word_offsets = np.searchsorted(
        lengths_to_offsets(token_bytes[ids]),
        lengths_to_offsets(pc.binary_length(words).to_numpy()),
    )
    return pa.ListArray.from_arrays(word_offsets, ids)


class Encoder:
    """Batch encoder that produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Most words in a corpus repeat, so with a byte-level tokenizer each distinct word is encoded once and cached. Other
    tokenizers fall back to encoding the full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        token_ids = range(self._tokenizer.get_vocab_size())
        is_wordwise = _supports_wordwise_encoding(self._tokenizer)
        token_texts = [self._tokenizer.decode([token_id]) for token_id in token_ids]
        self._ends_sentence = np.array(
            [bool(_SENTENCE_END.search(text)) for text in token_texts]
        )
        self._ends_line = np.array([text.endswith("\n") for text in token_texts])
        self._starts_word = np.array(
            [text[:1].isspace() or not is_wordwise for text in token_texts]
        )
        token_bytes = np.array(
            [len(self._tokenizer.id_to_token(token_id)) for token_id in token_ids]
        )
        self._memo = (
            WordCache(partial(_encode_words, self._tokenizer, token_bytes))
            if is_wordwise
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and the offsets that delimit each text."""
        if not self._memo:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            encoded = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        _, offsets_buffer, data_buffer = pa.concat_arrays(
            [texts.cast(pa.string())]
        ).buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
        data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[_word_starts(data)] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        encoded = self._memo(
            pa.StringArray.from_buffers(
                len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
            )
        )
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def sentence_starts(self, ids: np.ndarray) -> np.ndarray:
        """Return the indices in ``ids`` just after a line break, or after a sentence end followed by whitespace."""
        prev_ids, next_ids = ids[:-1], ids[1:]
        return (
            np.flatnonzero(
                self._ends_line[prev_ids]
                | self._ends_sentence[prev_ids] & self._starts_word[next_ids]
            )
            + 1
        )
