"""Byte-level BPE encoding and decoding using a vocabulary file from the ``tokenizers`` library.

Both operations are projections and need no shuffle. The fixed-size vocabulary is serialised in the task closure.
"""

import json
import os
from dataclasses import dataclass
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from kinseg.llm.bpe_merges import MergeTable, build_merge_table, merge_words
from kinseg.llm.frames import (
    limit_arrow_batch_size,
    text_or_empty,
    unpack_row,
    pack_row,
)
from kinseg.llm.hashing import to_list_array, slice_by_bytes
from kinseg.operators.kernels import register_pickle_by_value

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
# Byte-level pre-tokenisation pattern, which splits text into words before merging.
_PRETOKENISE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16, which the ``tokenizers`` library treats as symbols.
_NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
"""
_NEWER_CHAR_CLASS = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), f"[{_NEWER_CODE_POINTS}]"
)
_COMPAT_PRETOKENISE_PATTERN = "(?V1)" + regex.sub(
    r"\\p\{.\}",
    lambda match: f"[{match[0]}--{_NEWER_CHAR_CLASS}]",
    _PRETOKENISE_PATTERN,
)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: byte-to-id mapping, merge table, id-to-bytes mapping and special token ids."""

    byte_ids: np.ndarray
    merges: MergeTable
    spellings: pa.Array
    specials: dict[str, int]


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible ones map to themselves, the rest to code points from 256 up."""
    unused_code_points = count(256)
    return [
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(unused_code_points)
        )
        for byte in range(256)
    ]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a plain byte-level BPE vocabulary, by default from ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    config = json.loads(file.read_text(encoding="utf-8"))
    model = config["model"]
    pretokeniser = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported = [
        config["normalizer"],
        pretokeniser.get("add_prefix_space"),
        not pretokeniser.get("use_regex", True),
    ]
    unsupported += [model.get(name) for name in _UNSUPPORTED_OPTIONS]
    unsupported += [
        token[name]
        for token in added_tokens
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pretokeniser.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(f"{file} is not a plain byte-level BPE vocabulary")
    token_to_id = model["vocab"]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in token_to_id.items()
        if token not in special_tokens
    }
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in special_tokens.items()
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        np.array([token_to_id[char] for char in char_to_byte], dtype=np.int32),
        build_merge_table(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ]
        ),
        pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        ),
        special_tokens,
    )


def _pretokenise(texts: pa.Array, special_tokens: dict[str, int]) -> list[list[str]]:
    """Split each text into words. A special token is kept as a single word, and splitting restarts after it."""
    patterns = regex.compile(_PRETOKENISE_PATTERN), regex.compile(
        _COMPAT_PRETOKENISE_PATTERN
    )
    special_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, sorted(special_tokens, key=len, reverse=True))) or '(?!)'})"
    )
    words_by_text = []
    for text, has_newer_chars in zip(
        texts.to_pylist(),
        pc.match_substring_regex(texts, _NEWER_CHAR_CLASS).to_pylist(),
        strict=True,
    ):
        words_by_text.append([])
        for segment in special_pattern.split(text):
            words_by_text[-1] += (
                [segment]
                if segment in special_tokens
                else patterns[has_newer_chars].findall(segment, concurrent=False)
            )
    return words_by_text


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    special_tokens = vocabulary.specials
    words_by_text = _pretokenise(texts, vocabulary.specials)
    words = pa.array(
        list(chain(special_tokens, *words_by_text)), pa.binary()
    ).dictionary_encode()
    regular_words = words.dictionary[len(special_tokens) :]
    word_bytes = np.frombuffer(
        b"".join(regular_words.to_numpy(zero_copy_only=False)), np.uint8
    )
    merged = merge_words(
        vocabulary.merges,
        vocabulary.byte_ids[word_bytes],
        pc.binary_length(regular_words).to_numpy(),
    )
    tokens_by_word = pa.concat_arrays(
        [
            pa.array([[token_id] for token_id in special_tokens.values()], merged.type),
            merged,
        ]
    )
    tokens = tokens_by_word.take(words.indices[len(special_tokens) :])
    return pa.ListArray.from_arrays(
        tokens.offsets.take(np.cumsum([0, *map(len, words_by_text)])), tokens.values
    )


def _decode(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(
        flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary.spellings))
    )
    token_bytes = to_list_array(
        vocabulary.spellings.take(valid_ids).fill_null(b""),
        ids.value_lengths().fill_null(0).to_numpy(),
    )
    return pa.array(
        [
            raw.decode(errors="replace")
            for raw in pc.binary_join(token_bytes, b"").to_pylist()
        ],
        pa.string(),
    )


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise ``text`` into an ``ids`` column. Special tokens in the text are encoded, but none are added.

    Null or empty text yields an empty array. Texts and words are never truncated. Duplicate rows are each
    encoded, and empty input returns no rows.
    """

    @arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_encode(vocabulary, texts[chunk]) for chunk in slice_by_bytes(texts)]
        )

    return limit_arrow_batch_size(docs).withColumn(
        "ids", encode_udf(_valid_utf8_text())
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, including special tokens.

    A null array yields an empty string. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode(vocabulary, ids)

    return limit_arrow_batch_size(df).withColumn("decoded", decode_udf("ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute ``decode(encode(docs))`` in a single UDF, so data is transferred to Python only once."""

    @arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        encoded = (_encode(vocabulary, texts[chunk]) for chunk in slice_by_bytes(texts))
        pairs = [
            pa.StructArray.from_arrays(
                [ids, _decode(vocabulary, ids)], ["ids", "decoded"]
            )
            for ids in encoded
        ]
        return pa.concat_arrays(pairs)

    result = limit_arrow_batch_size(docs).select(
        pack_row(), round_trip_udf(_valid_utf8_text()).alias("both")
    )
    return unpack_row(result, {"ids": col("both.ids"), "decoded": col("both.decoded")})


register_pickle_by_value(__name__)
