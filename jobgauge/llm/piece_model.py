"""Convert a byte-level BPE vocabulary to a SentencePiece model.

Rank-based BPE merges the adjacent pair whose concatenation has the lowest rank, while SentencePiece
merges the pair with the highest score; both break ties leftmost first. Using negated ranks as
scores therefore gives the same encoding, provided each byte maps to one character and the
normaliser is the identity. No merge list or training is needed.
"""

import base64
import codecs
import struct
from collections.abc import Mapping
from pathlib import Path

# Byte b maps to the character U+0100 + b, which has no special meaning in SentencePiece.
_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))

# Enum values from the SentencePiece model format.
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_BPE_MODEL = 2
# Scores are 32-bit floats, which represent integers exactly up to this value.
_MAX_RANK = 2**24


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, with one Base64 token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    ranks.pop(b"", None)
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a single byte, so it can't encode every text")
    if len({rank for rank in ranks.values() if 0 <= rank <= _MAX_RANK}) < len(ranks):
        raise ValueError(
            f"The ranks of {path} must be distinct, and between 0 and {_MAX_RANK}"
        )
    return ranks


def spell(data: bytes) -> str:
    """Map bytes to characters in the model's alphabet."""
    return codecs.charmap_decode(data, "strict", _ALPHABET)[0]


def unspell(piece: str) -> bytes:
    """Map a piece back to bytes. This is the inverse of ``spell``."""
    return bytes(ord(char) - ord(_ALPHABET[0]) for char in piece)


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([low_bits | 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    match value:
        case int():
            return _encode_varint(field_number << 3) + _encode_varint(value)
        case float():
            return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        case _:
            return (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )


def _encode_piece(text: str, score: float, piece_type: int = _NORMAL_PIECE) -> bytes:
    return _encode_field(
        1,
        _encode_field(1, text.encode())
        + _encode_field(2, score)
        + _encode_field(3, piece_type),
    )


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Return the contents of a ``.model`` file, with the required ``<unk>`` piece last."""
    pieces = [
        _encode_piece(spell(token), -float(rank)) for token, rank in ranks.items()
    ]
    pieces.append(_encode_piece("<unk>", 0.0, _UNKNOWN_PIECE))
    trainer_spec = _encode_field(3, _BPE_MODEL) + _encode_field(4, len(pieces))
    # Disable the dummy prefix, extra whitespace removal and whitespace escaping.
    normalizer_spec = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    return b"".join(
        [*pieces, _encode_field(2, trainer_spec), _encode_field(3, normalizer_spec)]
    )
