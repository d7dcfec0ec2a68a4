"""Parse a SentencePiece model file and build an equivalent tokenizer with the `tokenizers` library."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Enum values from the SentencePiece protobuf schema: model types and piece types.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    type: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding settings of a SentencePiece model."""

    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def parse(cls, serialised: bytes) -> "PieceModel":
        """Parse a serialised `ModelProto` using the field numbers and defaults of its published schema."""
        model = _fields(serialised)
        trainer, normaliser = (
            _parse_scalar_fields(b"".join(model[field_number]))
            for field_number in (2, 3)
        )
        if (
            trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE)
            or trainer.get(24)
            or not normaliser.get(5, True)
        ):
            raise ValueError(
                "Only unigram and BPE models that mark the start of a word are supported."
            )
        pieces = (
            Piece(
                piece[1].decode(),
                struct.unpack("<f", piece.get(2, bytes(4)))[0],
                piece.get(3, NORMAL),
            )
            for piece in map(_parse_scalar_fields, model[1])
        )
        return cls(
            pieces=tuple(pieces),
            algorithm=trainer.get(3, UNIGRAM),
            byte_fallback=bool(trainer.get(35)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normaliser.get(2, b""),
            add_dummy_prefix=bool(normaliser.get(3, True)),
            remove_extra_spaces=bool(normaliser.get(4, True)),
        )

    @property
    def encodes_word_by_word(self) -> bool:
        """Whether encoding `a b` always gives the pieces of `a` followed by those of `b`."""
        has_multiword_pieces = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        return (
            self.add_dummy_prefix
            and not has_multiword_pieces
            and (self.remove_extra_spaces or not self.character_map)
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with this model's normaliser, space marker, vocabulary and byte fallback.

        Control tokens such as `<s>` in the input are encoded as ordinary text.
        """
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._byte_pairs()
        )
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.remove_extra_spaces:
            steps.append(normalizers.Replace(Regex(r"\A +| +\z|(?<= ) +"), ""))
        if self.add_dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        tokenizer.normalizer = normalizers.Sequence(steps)
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, prepend_scheme="never", split=False
        )
        tokenizer.decoder = decoders.Sequence(
            [decoders.ByteFallback(), decoders.Fuse()]
        )
        return tokenizer

    def surface(self, decoded: str) -> str:
        """Convert the concatenated pieces from the tokenizer's decoder back to surface text."""
        text = decoded.removeprefix(SPACE_MARKER) if self.add_dummy_prefix else decoded
        return text.replace(" ", self.unknown_surface).replace(SPACE_MARKER, " ")

    def _names(self) -> list[str]:
        """Return the token string for each piece.

        Pieces that must never match input contain a space, since all input spaces are replaced by `SPACE_MARKER`.
        """
        reserved_formats = {UNKNOWN: " ", CONTROL: " {}", UNUSED: " {}"}
        return [
            reserved_formats.get(piece.type, "{}").format(piece.text)
            for piece in self.pieces
        ]

    def _unigram(self) -> models.Unigram:
        tokens = self._names()
        vocab = [(token, piece.score) for token, piece in zip(tokens, self.pieces)]
        return models.Unigram(vocab, tokens.index(" "), self.byte_fallback)

    def _byte_pairs(self) -> models.BPE:
        """Build a BPE model with a merge for every split of a piece into two others, ranked by that piece's score.

        Ties are broken by the longer left part, which matches merging the leftmost pair first.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.type in (NORMAL, USER_DEFINED)
        }
        splits = [(text[:i], text[i:]) for text in scores for i in range(1, len(text))]
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
        vocab = {token: token_id for token_id, token in enumerate(self._names())}
        return models.BPE(
            vocab,
            merges,
            cache_capacity=0,
            unk_token=" ",
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_scalar_fields(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into values by field number: integers for varints and bytes for other wire types."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
