"""Byte-level BPE encoding and decoding by forced-boundary splitting.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so there is always
a token boundary between them. Texts are split at these boundaries and at those of the tokenizer's
pre-tokenization pattern. The resulting fragments are short and mostly duplicates. Each distinct
fragment in a batch is encoded once, independently, and the results are concatenated.

Token ids match the ``tokenizers`` library for the same file, without added special tokens,
truncation or padding. As in that library, a special token that appears literally in a text is
encoded as its id. No shuffle is needed; only the vocabulary is broadcast, and its size is fixed by
the tokenizer file.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer, pre_tokenizers

from cinestrata.llm import arrays
from cinestrata.llm.corpus import with_derived_columns, apply_session_defaults

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Byte-level vocabularies map these bytes to the same code points, and the rest to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_UNICODE = {byte: byte for byte in _PRINTABLE} | {
    byte: 0x100 + index
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}

# Contraction suffixes that the byte-level pattern keeps attached to a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_NO_MERGE = np.iinfo(np.int32).max
_LONG_FRAGMENT_BYTES = 48


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize each row's text independently into ``token_ids``, empty for null or empty text.

    ``tokenizer`` is the path to a ``tokenizers`` JSON file and defaults to ``DEFAULT_TOKENIZER``
    in ``$TOKENIZER_DIR``. The file only needs to be readable on the driver.
    """
    udf = codec_udf(
        docs, tokenizer, "array<int>", lambda codec, texts: codec.encode_lists(texts)
    )
    return docs.withColumn("token_ids", udf(col("text")))


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, keeping special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    udf = codec_udf(encoded, tokenizer, "string", lambda codec, ids: codec.decode(ids))
    return encoded.withColumn("decoded", udf(col("token_ids")))


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Compute ``decode(encode(docs))`` with one Python worker per task instead of two."""

    def encode_and_decode(codec: Codec, texts: pa.Array) -> pa.Array:
        ids = codec.encode_lists(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)], ["token_ids", "decoded"]
        )

    udf = codec_udf(
        docs, tokenizer, "token_ids array<int>, decoded string", encode_and_decode
    )
    return with_derived_columns(
        docs,
        udf(col("text")),
        lambda result: {n: result[n] for n in ("token_ids", "decoded")},
    )


def codec_udf(
    df: DataFrame,
    tokenizer: str | None,
    return_type: str,
    batch_fn: Callable[[Codec, pa.Array], pa.Array],
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that calls ``batch_fn`` on each batch with the tokenizer's ``Codec``."""
    path = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tables = apply_session_defaults(df).sparkSession.sparkContext.broadcast(
        load_codec_tables(path)
    )

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(**tables.value)
        for batch in batches:
            yield batch_fn(codec, batch)

    return arrow_udf(apply, return_type)


def load_codec_tables(path: Path) -> dict:
    """Load the ``Codec`` arguments from a tokenizer file, which must use plain byte-level BPE."""
    source = path.read_text(encoding="utf-8")
    spec = json.loads(source)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        *(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    vocab = model["vocab"]
    unicode_to_byte = {char: byte for byte, char in _BYTE_TO_UNICODE.items()}
    tokens = {
        index: token.translate(unicode_to_byte).encode("latin-1")
        for token, index in vocab.items()
    }
    joinable = np.zeros((256, 256), bool)
    pairs = {pair for token in tokens.values() for pair in zip(token, token[1:])}
    joinable[tuple(np.array(list(pairs), int).reshape(-1, 2).T)] = True
    specials = {token["content"].encode(): token["id"] for token in added_tokens}
    tokens |= {index: token for token, index in specials.items()}
    merges = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    return {
        "source": source,
        "tokens": pa.array(
            [tokens.get(index, b"") for index in range(max(tokens) + 2)]
        ),
        "byte_ids": np.array(
            [vocab[chr(_BYTE_TO_UNICODE[byte])] for byte in range(256)], np.int32
        ),
        "merges": np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], int
        ).reshape(-1, 3),
        "joinable": joinable,
        "specials": specials,
    }


class Codec:
    """Encodes and decodes whole batches inside a task."""

    def __init__(
        self,
        source: str,
        tokens: pa.Array,
        byte_ids: np.ndarray,
        merges: np.ndarray,
        joinable: np.ndarray,
        specials: dict[bytes, int],
    ) -> None:
        self._source = source
        self._tokens = tokens
        self._byte_ids = byte_ids
        self._specials = specials
        self._forced = ~joinable.ravel()
        self._pairs = pd.Index(merges[:, 0] * len(tokens) + merges[:, 1])
        self._merged = merges[:, 2].astype(np.int32)
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, text_offsets = arrays.unpack_binary(texts)
        special_spans = self._special_spans(data, text_offsets)
        boundaries = np.concatenate([text_offsets, special_spans.ravel()])
        split_mask = self._pattern_cuts(data, boundaries)
        split_mask[1:-1] |= self._forced.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        starts, ends = special_spans.T
        split_mask[arrays.concat_ranges(starts + 1, ends - starts - 1)] = False

        offsets = np.flatnonzero(split_mask)
        fragments = arrays.pack_binary(data, offsets).dictionary_encode()
        encoded = self._encode_fragments(fragments.dictionary).take(fragments.indices)
        id_offsets = encoded.offsets.to_numpy()[np.searchsorted(offsets, text_offsets)]
        return encoded.values.to_numpy(), id_offsets.astype(np.int64)

    def encode_lists(self, texts: pa.Array) -> pa.Array:
        return arrays.to_list_array(*self.encode(texts))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        empty_token_id = len(self._tokens) - 1
        lookup_ids = np.where((ids >= 0) & (ids < empty_token_id), ids, empty_token_id)
        data, token_offsets = arrays.unpack_binary(self._tokens.take(lookup_ids))
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        texts = arrays.pack_binary(data, token_offsets[arrays.sizes_to_offsets(sizes)])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _special_spans(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        raw = data.tobytes()
        present = sorted(
            (token for token in self._specials if token in raw), key=len, reverse=True
        )
        spans = []
        if present:
            pattern = re.compile(b"|".join(map(re.escape, present)))
            for start, end in zip(text_offsets, text_offsets[1:]):
                spans += [match.span() for match in pattern.finditer(raw, start, end)]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _pattern_cuts(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of offsets where the byte-level pattern splits, restarting at boundaries.

        The pattern splits between letters, numbers, whitespace and other characters. When text
        follows a whitespace run, the run's last character is split off and, if it is a space,
        attached to that text.
        """
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        is_lead_byte = np.append(data & 0xC0 != 0x80, True)
        byte_split_mask = np.zeros(len(is_lead_byte), bool)
        byte_split_mask[boundaries] = True
        is_boundary = byte_split_mask[is_lead_byte]
        classes = self._kinds_of(chars)

        split_mask = is_boundary.copy()
        split_mask[1:-1] |= (classes[1:] != classes[:-1]) & (chars[:-1] != ord(" "))
        split_mask[:-2] |= (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
        )
        apostrophes = np.flatnonzero((chars == ord("'")) & split_mask[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[chars[matches + offset] == ord(letter)]
            split_mask[matches + 1], split_mask[matches + 1 + len(suffix)] = False, True
        byte_split_mask[is_lead_byte] = split_mask
        return byte_split_mask

    def _kinds_of(self, chars: np.ndarray) -> np.ndarray:
        """Classify characters, probing ``tokenizers`` for new ones as Unicode versions differ."""
        classes = self._kinds.take(chars)
        if classes.all():
            return classes
        split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        probes = {"a": _LETTER, "1": _NUMBER, "!": _OTHER}
        for char in np.unique(chars[classes == _UNKNOWN]):
            matches = (
                char_class
                for probe, char_class in probes.items()
                if len(split(probe + chr(char))) == 1
            )
            self._kinds[char] = next(matches, _SPACE)
        return self._kinds.take(chars)

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of each fragment.

        Fragments with the same symbol count are batched into a matrix. Each row applies its
        lowest-rank merge and moves to the next narrower matrix, until no merges remain.
        """
        data, offsets = arrays.unpack_binary(fragments)
        sizes = np.diff(offsets)
        symbols = self._byte_ids.take(data)
        for index, ids in self._exceptions(fragments, sizes):
            symbols[offsets[index] : offsets[index + 1]] = ids + [-1] * (
                sizes[index] - len(ids)
            )
            sizes[index] = 0

        initial_ranks = self._ranks(symbols, np.roll(symbols, -1))
        initial_ranks[offsets[1:] - 1] = _NO_MERGE
        max_width = sizes.max(initial=0)
        starts = np.empty(0, np.int64)
        ids = ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            positions = offsets[:-1][sizes == width, None] + np.arange(width)
            starts = np.concatenate([starts, positions[:, 0]])
            ids = np.concatenate([ids, symbols[positions]])
            ranks = np.concatenate([ranks, initial_ranks[positions]])
            symbols[positions] = -1
            merge_cols = ranks.argmin(axis=1)
            done = ranks[np.arange(len(merge_cols)), merge_cols] == _NO_MERGE
            symbols[starts[done, None] + np.arange(width)] = ids[done]
            starts = starts[~done]
            ids, ranks = self._merge(ids[~done], ranks[~done], merge_cols[~done])
        is_token = symbols >= 0
        return arrays.to_list_array(
            symbols[is_token], arrays.sizes_to_offsets(is_token)[offsets]
        )

    def _merge(
        self, ids: np.ndarray, ranks: np.ndarray, merge_cols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair starting at ``merge_cols`` in each row and re-rank the adjacent pairs."""
        num_rows, width = ids.shape
        ids, ranks, positions = (
            ids.ravel(),
            ranks.ravel(),
            np.arange(num_rows) * width + merge_cols,
        )
        ids[positions], ranks[positions] = self._merged[ranks[positions]], _NO_MERGE
        left = positions[merge_cols > 0]
        right = positions[merge_cols < width - 2]
        ranks[left - 1] = self._ranks(ids[left - 1], ids[left])
        ranks[right] = self._ranks(ids[right], ids[right + 2])
        return tuple(
            np.delete(flat, positions + 1).reshape(num_rows, width - 1)
            for flat in (ids, ranks)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            left.astype(np.int64) * len(self._tokens) + right
        )
        return np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32)

    def _exceptions(
        self, fragments: pa.Array, sizes: np.ndarray
    ) -> Iterator[tuple[int, list]]:
        """Yield ``(index, token ids)`` for special tokens and long fragments.

        Long fragments fall back to ``tokenizers``, whose heap-based merging is faster for them.
        """
        for token, token_id in self._specials.items():
            if (index := fragments.index(token).as_py()) >= 0:
                yield index, [token_id]
        for index in np.flatnonzero(sizes > _LONG_FRAGMENT_BYTES):
            byte_level_text = (
                fragments[index].as_py().decode("latin-1").translate(_BYTE_TO_UNICODE)
            )
            yield index, [
                token.id for token in self._library.model.tokenize(byte_level_text)
            ]

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._source)
