"""Adapter exposing the words, symbols and merges of a SentencePiece BPE model for token counting."""

import re
from functools import cached_property

from sentencepiece import SentencePieceProcessor

# The SentencePiece normalizer replaces spaces with this character.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
WORD_PATTERN = re.compile(f"{SPACE_MARKER}*+[^{SPACE_MARKER}]+|{SPACE_MARKER}+")
# Sentinel id for each byte of an out-of-vocabulary character. It is never merged.
RAW_BYTE = -1


class SentencePieceModel:
    """Implements the :class:`~reelvotes.llm.vocabulary.Vocabulary` tokenization steps for a serialized ``.model`` file.

    The initial symbols are characters. The file has no merge table: adjacent symbols merge if their concatenation
    is in the vocabulary, and the highest-scoring token is merged first.
    """

    def __init__(self, model_proto: bytes) -> None:
        self.library = processor = SentencePieceProcessor(model_proto=model_proto)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in reserved_checks)
        ]
        self.ids = dict(zip(processor.id_to_piece(normal_ids), normal_ids))
        if not processor.is_byte(processor.piece_to_id("<0x00>")) or not all(
            map(WORD_PATTERN.fullmatch, self.ids)
        ):
            raise ValueError(
                "Only models that fall back on bytes and split text word by word are supported"
            )

    def words(self, text: str) -> list[str]:
        """Normalize the text and split it before each run of spaces."""
        return WORD_PATTERN.findall(self.library.normalize(text))

    def pieces(self, word: str) -> list[str]:
        """Return the word as a single piece, without further splitting."""
        return [word]

    def symbols(self, piece: str) -> list[int]:
        """Return the symbol ids of a piece before any merges are applied."""
        ids_per_char = (
            [self.ids[char]] if char in self.ids else [RAW_BYTE] * len(char.encode())
            for char in piece
        )
        return [symbol for symbols in ids_per_char for symbol in symbols]

    @cached_property
    def merges(self) -> dict[tuple[int, int], tuple[float, int]]:
        """Mapping from each mergeable pair of ids to its rank and merged id. Ranks may tie."""
        return {
            (self.ids[token[:split]], self.ids[token[split:]]): (
                -self.library.get_score(merged_id),
                merged_id,
            )
            for token, merged_id in self.ids.items()
            for split in range(1, len(token))
            if token[:split] in self.ids and token[split:] in self.ids
        }
