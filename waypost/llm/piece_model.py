"""Parse a SentencePiece model protobuf and convert it for the `tokenizers` library."""

import os
import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

MARKER = "▁"

# The piece types and model types of the SentencePiece file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

_FIXED_WIDTHS = {1: 8, 5: 4}
_MAX_MODEL_BYTES = 64 * 2**20


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and encoding options from a model file. A piece's id is its index in `pieces`."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse the contents of a `.model` file. Raises ValueError for options that `tokenizers` cannot reproduce."""
        model_proto = _parse_protobuf_fields(serialized)
        trainer_spec = _parse_protobuf_fields(b"".join(model_proto[2]))
        normalizer_spec = _parse_protobuf_fields(b"".join(model_proto[3]))
        pieces = [
            Piece(
                piece[1][0].decode(),
                struct.unpack("<f", _last_or_default(piece[2], bytes(4)))[0],
                _last_or_default(piece[3], NORMAL),
            )
            for piece in map(_parse_protobuf_fields, model_proto[1])
        ]
        algorithm = _last_or_default(trainer_spec[3], UNIGRAM)
        whitespace_as_suffix = _last_or_default(trainer_spec[24], 0)
        escapes_spaces = _last_or_default(normalizer_spec[5], 1)
        if (
            algorithm not in (UNIGRAM, BPE)
            or whitespace_as_suffix
            or not escapes_spaces
            or not pieces
        ):
            raise ValueError(
                "Only unigram and BPE models that mark the start of words are supported."
            )
        return cls(
            pieces,
            algorithm,
            byte_fallback=bool(_last_or_default(trainer_spec[35], 0)),
            unknown_surface=_last_or_default(trainer_spec[44], " ⁇ ".encode()).decode(),
            character_map=_last_or_default(normalizer_spec[2], b""),
            adds_prefix=bool(_last_or_default(normalizer_spec[3], 1)),
            squeezes_spaces=bool(_last_or_default(normalizer_spec[4], 1)),
        )

    def tokenizer(self) -> Tokenizer:
        """Build the full tokenizer pipeline. Control tokens in the input, such as `<s>`, are treated as plain text.

        A space is appended to the vocabulary as an extra token. Normalised text contains no spaces, so it
        can serve as a separator when multiple words are encoded in one line.
        """
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = self._normalizer()
        if symbols := sorted(self._texts(USER_DEFINED), key=len, reverse=True):
            escaped_symbols = (
                "".join(rf"\x{{{ord(char):x}}}" for char in symbol)
                for symbol in symbols
            )
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                Regex("|".join(escaped_symbols)), "isolated"
            )
        tokenizer.decoder = self._decoder()
        return tokenizer

    def _normalizer(self) -> normalizers.Normalizer:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(rf"\A |[ {MARKER}]+\z"), ""))
        if self.adds_prefix:
            steps.append(normalizers.Prepend(MARKER))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])

    def _decoder(self) -> decoders.Decoder:
        steps = [decoders.ByteFallback(), decoders.Fuse()]
        steps += [
            decoders.Replace(self._name(piece), "")
            for piece in self.pieces
            if piece.kind == CONTROL
        ]
        if self.adds_prefix:
            steps.append(decoders.Strip(MARKER, left=1))
        steps += [
            decoders.Replace(self._unknown_name, self.unknown_surface),
            decoders.Replace(MARKER, " "),
        ]
        return decoders.Sequence(steps)

    def _unigram(self) -> models.Unigram:
        vocab = [(self._name(piece), piece.score) for piece in self.pieces] + [
            (" ", 0.0)
        ]
        unknown_id = [piece.kind for piece in self.pieces].index(UNKNOWN)
        return models.Unigram(vocab, unknown_id, self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model. The file stores no merge list, so any two pieces that concatenate to a third form a merge.

        Merges are ranked by the merged piece's score. Ties go to the leftmost: in a run of spaces, the longest left part.
        """
        normal_pieces = set(self._texts(NORMAL))
        merges = sorted(
            (
                -piece.score,
                -split_index,
                piece.text[:split_index],
                piece.text[split_index:],
            )
            for piece in self.pieces
            if piece.kind == NORMAL
            for split_index in range(1, len(piece.text))
            if piece.text[:split_index] in normal_pieces
            and piece.text[split_index:] in normal_pieces
        )
        return models.BPE(
            {self._name(piece): token_id for token_id, piece in enumerate(self.pieces)}
            | {" ": len(self.pieces)},
            [merge[2:] for merge in merges],
            unk_token=self._unknown_name,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            # No merge produces user-defined symbols, so they are isolated by the pre-tokenizer and looked up directly.
            ignore_merges=bool(self._texts(USER_DEFINED)),
        )

    def _texts(self, kind: int) -> list[str]:
        return [piece.text for piece in self.pieces if piece.kind == kind]

    @property
    def _unknown_name(self) -> str:
        return next(self._name(piece) for piece in self.pieces if piece.kind == UNKNOWN)

    @staticmethod
    def _name(piece: Piece) -> str:
        """Return the vocabulary key. Reserved pieces are prefixed with spaces so they never match normalised text."""
        return (
            f"  {piece.text}"
            if piece.kind in (UNKNOWN, CONTROL, UNUSED)
            else piece.text
        )


@dataclass(frozen=True)
class PieceTokenizer:
    """A model ready to broadcast to executors, holding the original protobuf and the equivalent `tokenizers` JSON."""

    serialized: bytes
    rebuilt: str
    rewrites_text: bool
    adds_prefix: bool
    keeps_words_apart: bool

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "PieceTokenizer":
        if len(serialized) > _MAX_MODEL_BYTES:
            raise ValueError(
                f"A model of more than {_MAX_MODEL_BYTES} bytes is too large to broadcast."
            )
        model = PieceModel.parse(serialized)
        return cls(
            serialized,
            model.tokenizer().to_str(),
            rewrites_text=bool(model.character_map) or model.squeezes_spaces,
            adds_prefix=model.adds_prefix,
            keeps_words_apart=not any(
                MARKER in piece.text.lstrip(MARKER) for piece in model.pieces
            ),
        )

    @classmethod
    def load(
        cls, name: str = "piece_bpe_32k.model", model_dir: str | None = None
    ) -> "PieceTokenizer":
        """Load a model from a local directory, defaulting to the `TOKENIZER_DIR` environment variable."""
        model_dir = model_dir or os.environ.get("TOKENIZER_DIR")
        if not model_dir:
            raise ValueError(
                "Pass the folder of the tokenizer, or name it in TOKENIZER_DIR."
            )
        return cls.from_bytes(Path(model_dir, name).read_bytes())


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into value lists keyed by field number: integers for varints, otherwise bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            width, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (_FIXED_WIDTHS.get(tag & 7), offset)
            )
            if width is None or offset + width > len(message):
                raise ValueError("Not a SentencePiece model file.")
            value = message[offset : offset + width]
            offset = offset + width
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 127) << 7 * index
        if byte < 128:
            return value, offset + index + 1
    raise ValueError("Not a SentencePiece model file.")


def _last_or_default(values: list, default):
    return values[-1] if values else default
