"""A byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file."""

import json
import os
import re
from functools import lru_cache
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lessontrail.llm.merges import MergeList

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

_MAX_FILE_BYTES = 64 << 20

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(0x100)) - set(_PRINTABLE))
_SYMBOL_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(_UNPRINTABLE, 0x100)
)
_SYMBOLS = [chr(symbol) for symbol in sorted(_SYMBOL_TO_BYTE, key=_SYMBOL_TO_BYTE.get)]


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file's contents to the executors, after checking its size."""
    if Path(path).stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} has more than {_MAX_FILE_BYTES} bytes")
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Vocabulary:
    """The tokens, merges, normalizer and pre-tokenizer defined by a vocabulary file.

    The last two are delegated to the ``tokenizers`` library, as they depend on its Unicode tables.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(map(model.get, unsupported)):
            raise ValueError("only plain byte-level BPE is supported")
        ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.tokens = [""] * (max((ids | self.special_ids).values()) + 1)
        for token, token_id in (ids | self.special_ids).items():
            self.tokens[token_id] = token
        self.decodes_to_bytes = config["decoder"] is not None
        self.is_lossless = self.decodes_to_bytes and not (
            config["normalizer"] or self._word_end
        )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = MergeList(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            lengths=[len(token.removesuffix(self._word_end)) for token in self.tokens],
            inner_ids=[ids[symbol] for symbol in _SYMBOLS],
            final_ids=[ids[symbol + self._word_end] for symbol in _SYMBOLS],
        )

        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": empty_model, "added_tokens": []})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def words(self, text: str, match_special: bool = False) -> list[bytes | int]:
        """Split text into normalised words, with special tokens as ids if ``match_special``."""
        words = []
        for index, part in enumerate(
            self._special.split(text) if match_special else [text]
        ):
            if index % 2:
                words.append(self.special_ids[part])
            else:
                normalised = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    _symbols_to_bytes(word)
                    for word, _ in self._splitter.pre_tokenize_str(normalised)
                ]
        return words

    def token_bytes(self) -> list[bytes]:
        """Return each token's decoded bytes, replacing the end-of-word suffix with a space."""

        def decode_token(token: str) -> bytes:
            if token in self.special_ids:
                return token.encode()
            stem = token.removesuffix(self._word_end)
            return _symbols_to_bytes(stem) + b" " * (stem != token)

        return list(map(decode_token, self.tokens))


@lru_cache(maxsize=2)
def load_vocabulary(definition: str) -> Vocabulary:
    """Build a vocabulary from its JSON definition, cached per process."""
    return Vocabulary(definition)


def _symbols_to_bytes(symbols: str) -> bytes:
    return symbols.translate(_SYMBOL_TO_BYTE).encode("latin-1")
