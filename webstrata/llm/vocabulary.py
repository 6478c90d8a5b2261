"""Load the vocabulary of a public SentencePiece model."""

import os
from collections.abc import Iterator
from pathlib import Path

import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"
# Represents a space within a piece.
WORD_BOUNDARY_MARKER = "▁"

# Field numbers and model type enum values from the SentencePiece protobuf schema.
_TRAINER_SPEC, _MODEL_TYPE, _USER_SYMBOLS = 2, 3, 31
_MODEL_TYPES = {1: "unigram", 2: "bpe", 3: "word", 4: "char"}


class Vocabulary:
    """A SentencePiece model, loaded on the driver and copied to tasks. The default is read from ``TOKENIZER_DIR``."""

    def __init__(self, path: str | None = None):
        model = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        self.processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        trainer_spec = dict(
            _parse_protobuf_fields(
                b"".join(
                    value
                    for number, value in _parse_protobuf_fields(model)
                    if number == _TRAINER_SPEC
                )
            )
        )
        self.model_type = _MODEL_TYPES[trainer_spec.get(_MODEL_TYPE, 1)]
        self.has_user_symbols = _USER_SYMBOLS in trainer_spec

        self.pieces = processor.id_to_piece(list(range(len(processor))))
        self.byte_ids = [i for i in range(len(processor)) if processor.is_byte(i)]
        special_token_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self.ids = {
            piece: i
            for i, piece in enumerate(self.pieces)
            if not any(check(i) for check in special_token_checks)
        }
        self.scores = {piece: processor.get_score(i) for piece, i in self.ids.items()}


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each protobuf field. Needed because the library does not expose the model type."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += length
            yield field_number, message[offset - length : offset]
