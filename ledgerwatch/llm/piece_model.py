"""Loader for the vocabulary and settings of a SentencePiece model file."""

from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

WORD_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary and its settings, with the word marker replaced by a space.

    ``surfaces`` holds the bytes that each id decodes to. ``byte_ids`` is empty unless the model uses
    byte fallback. ``normaliser`` is the serialised model if it normalises text, and empty otherwise.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: pa.Array
    byte_ids: dict[int, int]
    unknown_id: int
    merges_pairs: bool
    marks_start: bool
    normaliser: bytes

    def ids_of(self, piece: str) -> list[int]:
        if piece in self.ids or not self.byte_ids:
            return [self.ids.get(piece, self.unknown_id)]
        return [self.byte_ids[byte] for byte in piece.encode()]


def read_piece_model(path: Path) -> PieceModel:
    """Load a SentencePiece model, raising ``ValueError`` if its token ids cannot be reproduced exactly."""
    serialised = path.read_bytes()
    proto = ModelProto.FromString(serialised)
    piece_types = ModelProto.SentencePiece
    trainer_spec = proto.trainer_spec
    normalizer_spec = proto.normalizer_spec
    if (
        trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or trainer_spec.treat_whitespace_as_suffix
    ):
        raise ValueError(
            f"{path} is not a unigram or byte-pair model that marks the starts of words"
        )
    if any(
        piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for piece in proto.pieces
    ):
        raise ValueError(
            f"{path} has user-defined or unused pieces, which are not supported"
        )

    ids = {}
    scores = {}
    byte_ids = {}
    surfaces = []
    unknown_id = 0
    for piece_id, piece in enumerate(proto.pieces):
        text = piece.piece.replace(WORD_MARKER, " ")
        surface = b""
        if piece.type == piece_types.NORMAL:
            ids[text], scores[text], surface = piece_id, piece.score, text.encode()
        elif piece.type == piece_types.BYTE:
            surface = bytes.fromhex(text.removeprefix("<0x").removesuffix(">"))
            byte_ids[surface[0]] = piece_id
        elif piece.type == piece_types.UNKNOWN:
            unknown_id = piece_id
            surface = trainer_spec.unk_surface.encode()
        surfaces.append(surface)
    needs_normalisation = (
        normalizer_spec.precompiled_charsmap or normalizer_spec.remove_extra_whitespaces
    )
    return PieceModel(
        ids,
        scores,
        pa.array(surfaces, pa.binary()),
        byte_ids,
        unknown_id,
        merges_pairs=trainer_spec.model_type == TrainerSpec.BPE,
        marks_start=normalizer_spec.add_dummy_prefix,
        normaliser=serialised if needs_normalisation else b"",
    )
