"""Encode full texts as token ids using a ``tokenizers`` vocabulary file."""

import os
import zlib
from functools import lru_cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer, pre_tokenizers

from hearthbook.llm.arrays import (
    list_array,
    lengths_to_offsets,
    run_positions,
    splitmix64,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
CACHE_SLOTS = 1 << 21

_KEY_BYTES = 24
_CACHED_IDS = 11
_FRAGMENTS_PER_CALL = 4096


def default_vocabulary() -> str:
    """Return the path of the default byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def checksums(ids: np.ndarray, lengths: np.ndarray) -> list[int]:
    """Compute the CRC-32 of each consecutive run of ids, encoded as little-endian uint32."""
    ids = np.ascontiguousarray(ids, "<u4")
    return [
        zlib.crc32(ids[start:end])
        for start, end in pairwise(lengths_to_offsets(lengths).tolist())
    ]


class Encoder:
    """Tokenizer wrapper that caches repeated words and produces the same ids as encoding full texts.

    A byte-level tokenizer never merges across pre-tokenization boundaries. Texts are split at offsets
    guaranteed to be such boundaries, and token ids are cached per fragment. For any other tokenizer
    type, texts are encoded without splitting.
    """

    def __init__(self, vocabulary_file: str):
        self._tokenizer = Tokenizer.from_file(vocabulary_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _splits_like_byte_level(self._tokenizer)
        self._cache = _FragmentCache(self._tokenizer.get_vocab_size())

    def encode(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, appending ``end_id`` to each. Return the concatenated ids and per-text counts."""
        content = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        split_mask = (
            _safe_split_mask(content)
            if self._may_cut
            else np.zeros(len(content) + 1, bool)
        )
        split_mask[text_offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(content)]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        ).dictionary_encode()
        encoded = self._ids_of(fragments.dictionary).take(fragments.indices)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(split_offsets, text_offsets)
        ]
        return (
            np.insert(encoded.values.to_numpy(), token_offsets[1:], end_id),
            np.diff(token_offsets) + 1,
        )

    def _ids_of(self, fragments: pa.LargeBinaryArray) -> pa.ListArray:
        keys = _FragmentCache.keys_of(fragments)
        is_cached, cached_ids = self._cache.find(keys)
        miss_indices = np.flatnonzero(~is_cached)
        id_chunks = [cached_ids]
        for start in range(0, len(miss_indices), _FRAGMENTS_PER_CALL):
            indices = miss_indices[start : start + _FRAGMENTS_PER_CALL]
            texts = [
                text.decode(errors="replace")
                for text in fragments.take(indices).to_numpy(zero_copy_only=False)
            ]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], cached_ids.type)
            )
            self._cache.store(keys[indices], id_chunks[-1])
        original_indices = np.concatenate([np.flatnonzero(is_cached), miss_indices])
        return pa.concat_arrays(id_chunks).take(
            np.argsort(original_indices, kind="stable")
        )


class _FragmentCache:
    """Fixed-size, direct-mapped cache of token ids for short fragments. A collision evicts the existing entry."""

    def __init__(self, vocabulary_size: int):
        self._keys = np.zeros((CACHE_SLOTS, _KEY_BYTES // 8), np.uint64)
        # Each row holds a token count followed by the token ids.
        self._ids = np.zeros(
            (CACHE_SLOTS, 1 + _CACHED_IDS), np.min_scalar_type(vocabulary_size)
        )

    @staticmethod
    def keys_of(fragments: pa.LargeBinaryArray) -> np.ndarray:
        """Build keys from each fragment's prefix and a length byte. Fragments too long for a key are never cached."""
        lengths = np.asarray(pc.binary_length(fragments))
        content = np.concatenate(
            [
                np.frombuffer(fragments.buffers()[2], np.uint8),
                np.zeros(_KEY_BYTES, np.uint8),
            ]
        )
        keys = sliding_window_view(content, _KEY_BYTES)[
            lengths_to_offsets(lengths)[:-1]
        ]
        keys[:, -1] = np.minimum(lengths, _KEY_BYTES)
        keys[:, :-1] *= np.arange(_KEY_BYTES - 1, dtype=np.uint8) < keys[:, -1:]
        return keys.view(np.uint64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of cache hits and the token ids for those hits."""
        slots = self._slots(keys)
        is_cached = np.logical_and.reduce([*(self._keys.take(slots, axis=0) == keys).T])
        rows = self._ids.take(slots[is_cached], axis=0)
        return is_cached, list_array(
            rows[:, 1:][np.arange(_CACHED_IDS) < rows[:, :1]].astype(np.int32),
            rows[:, 0],
        )

    def store(self, keys: np.ndarray, ids: pa.ListArray) -> None:
        """Cache the token ids of fragments within the key length and token count limits."""
        counts = np.asarray(ids.value_lengths())
        cacheable = np.flatnonzero(
            (keys.view(np.uint8)[:, -1] < _KEY_BYTES) & (counts <= _CACHED_IDS)
        )
        slots, first_indices = np.unique(
            self._slots(keys[cacheable]), return_index=True
        )
        selected = cacheable[first_indices]
        rows, positions = run_positions(counts[selected])
        self._keys[slots], self._ids[slots, 0] = keys[selected], counts[selected]
        self._ids[slots[rows], 1 + positions] = ids.take(selected).flatten().to_numpy()

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        hashes = reduce(
            lambda acc, key_part: splitmix64(acc ^ key_part), keys.T, np.uint64(0)
        )
        return (hashes % np.uint64(CACHE_SLOTS)).view(np.int64)


@lru_cache(maxsize=1)
def load_encoder(vocabulary_file: str) -> Encoder:
    """Return the per-process encoder, whose cache persists across tasks. The file must exist on every executor."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary_file)


def _splits_like_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or set(token.content) & set(" \n.,")
            for token in added_tokens
        )
    )


def _safe_split_mask(content: bytes) -> np.ndarray:
    """Return a mask of byte offsets where splitting does not change how either side is pre-tokenized."""
    padded = np.frombuffer(b"  " + content + b"  ", np.uint8)
    prev2 = padded[:-3]
    prev = padded[1:-2]
    current = padded[2:-1]
    following = padded[3:]
    # In UTF-8, every non-ASCII whitespace character starts with byte C2, E1, E2 or E3.
    may_be_whitespace = (
        (following <= 0x20) | (following == 0xC2) | _between(following, 0xE1, 0xE3)
    )
    return (
        ((current == ord(" ")) & ~may_be_whitespace)
        | (
            ((current == ord(".")) | (current == ord(",")))
            & _between(prev, ord("a"), ord("z"))
        )
        | ((current == ord("\n")) & _between(prev, ord("!"), ord("~")))
        | (
            (prev == ord("\n"))
            & _between(prev2, ord("!"), ord("~"))
            & _between(current, ord("!"), ord("~"))
        )
    )


def _between(values: np.ndarray, least: int, greatest: int) -> np.ndarray:
    return (values >= least) & (values <= greatest)
