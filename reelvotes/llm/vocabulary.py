"""Loading and pre-tokenization for byte-level BPE vocabularies in the ``tokenizers`` JSON format."""

import json
import os
import re
from collections.abc import Callable, Hashable, Iterator
from functools import cached_property
from pathlib import Path

import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

MAX_FILE_BYTES = 64 << 20

# The two supported split patterns: one drops whitespace, the other keeps a leading space with each word.
SPACE_DROPPING_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE_KEEPING_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class BoundedCache(dict):
    """A memoization cache for ``compute``. It is cleared when full, so cache hits need no eviction bookkeeping."""

    def __init__(self, compute: Callable, max_entries: int = 650_000) -> None:
        self._compute = compute
        self._max_entries = max_entries

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self._max_entries:
            self.clear()
        result = self[key] = self._compute(key)
        return result


def read_definition(name: str, folder: str | None = None) -> bytes:
    """Read the file ``name`` from ``folder`` (default ``$TOKENIZER_DIR``), raising if it is too large to broadcast."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    return path.read_bytes()


def share_vocabulary(
    spark: SparkSession, name: str, folder: str | None = None
) -> Broadcast[str]:
    """Validate a vocabulary file and broadcast it to the executors."""
    definition = read_definition(name, folder).decode()
    Vocabulary(definition)
    return spark.sparkContext.broadcast(definition)


def _split_pattern(config: dict) -> str:
    """Return the tokenizer's split pattern, rejecting any config under which a piece could span two words."""

    def get_steps(component: dict | None, sequence_key: str) -> list[dict]:
        return component.get(sequence_key, [component]) if component else []

    *splits, byte_level = get_steps(config["pre_tokenizer"], "pretokenizers") or [{}]
    patterns = [split.get("pattern", {}).get("Regex") for split in splits]
    patterns += [SPACE_KEEPING_PATTERN] * byte_level.get("use_regex", True)
    allowed_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    if patterns == [SPACE_DROPPING_PATTERN]:
        allowed_normalizers.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_supported = (
        patterns in ([SPACE_DROPPING_PATTERN], [SPACE_KEEPING_PATTERN])
        and (byte_level.get("type"), byte_level.get("add_prefix_space"))
        == ("ByteLevel", False)
        and all(
            step in allowed_normalizers
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and all(
            step["type"] == "ByteLevel"
            for step in get_steps(config["decoder"], "decoders")
        )
        and model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        and not any(regex.search(r"\s", token["content"]) for token in added_tokens)
    )
    if not is_supported:
        raise ValueError(
            "Only byte-level BPE vocabularies that split text word by word are supported"
        )
    return patterns[0]


def _compile_latin1_pattern(pattern: str) -> re.Pattern:
    """Compile a split pattern with its Unicode classes expanded over Latin-1, where all Unicode versions agree."""

    def expand_class(character_class: re.Match) -> str:
        return f"[{re.escape(''.join(regex.findall(character_class[0], bytes(range(256)).decode('latin-1'))))}]"

    return re.compile(re.sub(r"\[.*?\]|\\p\{.\}|\\[sS]", expand_class, pattern))


class Vocabulary:
    """Splits text into words, and words into the pieces (pre-tokens) within which BPE merges apply.

    No piece crosses a boundary from non-whitespace to whitespace, so the words between those boundaries
    can be tokenized independently and cached. A piece is encoded as one symbol per UTF-8 byte.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._pattern = _split_pattern(config)
        self._latin_pieces = _compile_latin1_pattern(self._pattern).findall
        self._model = config["model"]
        self.library = Tokenizer.from_str(definition)
        self._normalize = (
            self.library.normalizer.normalize_str if self.library.normalizer else str
        )
        self._fold_case = str.lower if self._normalize("A") == "a" else str
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_pattern = (
            "|".join(map(re.escape, sorted(self._special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        self._around_specials = re.compile(f"({special_pattern})").split
        self._needs_library = re.compile(rf"[^\x00-\xff]|{special_pattern}").search
        self._spaced_words = regex.compile(r"\s*+\S+|\s+").findall
        # Printable bytes map to themselves; the rest map to code points starting at 256.
        unprintable = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        self._byte_symbols = {byte: byte for byte in range(256)} | dict(
            zip(unprintable, range(256, 512))
        )

    def words(self, text: str) -> list[str]:
        """Split ``text`` into words that can be tokenized independently without changing the result."""
        if self._pattern == SPACE_DROPPING_PATTERN:
            return text.replace("\n", " ").split(" ")
        return self._spaced_words(text)

    def pieces(self, word: str) -> list[str | int]:
        """Pre-tokenize a word into pieces. Special tokens are returned as their ids."""
        if self._needs_library(word):
            return list(self._library_pieces(word))
        matches = self._latin_pieces(self._fold_case(word))
        if word.isascii() and word.isprintable() and " " not in word:
            return matches
        return [
            piece.encode().decode("latin-1").translate(self._byte_symbols)
            for piece in matches
        ]

    def symbols(self, piece: str) -> list[int]:
        """Return a piece's symbol ids before any merges."""
        token_ids = self._model["vocab"]
        return [
            *map(token_ids.__getitem__, piece[:-1]),
            token_ids[piece[-1] + (self._model["end_of_word_suffix"] or "")],
        ]

    @cached_property
    def merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """A mapping from each mergeable pair of ids to its rank and merged id."""
        token_ids = self._model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in self._model["merges"]
        )
        return {
            (token_ids[left], token_ids[right]): (rank, token_ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }

    def _library_pieces(self, word: str) -> Iterator[str | int]:
        for part in self._around_specials(word):
            if part in self._special_ids:
                yield self._special_ids[part]
            else:
                yield from (
                    piece
                    for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(
                        self._normalize(part)
                    )
                )
