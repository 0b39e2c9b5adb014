"""SentencePiece model loading. The ``sentencepiece`` package is used only for its protobuf schema."""

from dataclasses import dataclass

from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from stratafit.errors import InvalidArgumentError
from stratafit.llm.tokens import resolve_vocabulary_path

DEFAULT_MODEL = "piece_bpe_32k.model"

# Model files represent a space with this character, so it also counts as a space in input text.
SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"

Piece = ModelProto.SentencePiece


@dataclass(frozen=True)
class SentencePieceModel:
    """A BPE vocabulary with ``SPACE_SYMBOL`` replaced by literal spaces.

    Attributes:
        ids: The token id of each piece that BPE can produce.
        costs: The merge cost of each such piece; the lowest cost merges first, leftmost on ties.
        byte_ids: The byte-fallback token id of each byte, for out-of-vocabulary characters.
        surfaces: The bytes that each token id decodes to.
        adds_blank: Whether to prepend a space, so that the first word is tokenized like the rest.
    """

    ids: dict[str, int]
    costs: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    adds_blank: bool
    begin_id: int
    end_id: int
    unknown_id: int


def load_sentencepiece_model(path: str | None = None) -> SentencePieceModel:
    """Load a BPE model, rejecting any model whose encoding cannot be reproduced exactly."""
    model = ModelProto.FromString(
        resolve_vocabulary_path(path, DEFAULT_MODEL).read_bytes()
    )
    _require_supported(model)
    trainer = model.trainer_spec
    ids = {}
    costs = {}
    byte_ids = [0] * 256
    surfaces = []
    for token_id, piece in enumerate(model.pieces):
        text = piece.piece.replace(SPACE_SYMBOL, " ")
        if piece.type == Piece.BYTE:
            byte_ids[byte := int(text.strip("<>"), 16)] = token_id
            surfaces.append(bytes([byte]))
        elif piece.type == Piece.NORMAL:
            ids[text], costs[text] = token_id, -piece.score
            surfaces.append(text.encode())
        else:
            surfaces.append(
                trainer.unk_surface.encode() if token_id == trainer.unk_id else b""
            )
    add_prefix_space = model.normalizer_spec.add_dummy_prefix
    special_ids = trainer.bos_id, trainer.eos_id, trainer.unk_id
    return SentencePieceModel(
        ids, costs, byte_ids, surfaces, add_prefix_space, *special_ids
    )


def _require_supported(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    pieces = {piece.piece for piece in model.pieces if piece.type == Piece.NORMAL}
    unsupported_features = {
        "is not of the merge type": trainer.model_type != TrainerSpec.BPE,
        "has no pieces for bytes": not trainer.byte_fallback,
        "rewrites characters": normalizer.precompiled_charsmap
        or model.denormalizer_spec.precompiled_charsmap,
        "drops or moves blanks": normalizer.remove_extra_whitespaces
        or trainer.treat_whitespace_as_suffix
        or not normalizer.escape_whitespaces,
        "has user-defined or unused pieces": any(
            piece.type in (Piece.USER_DEFINED, Piece.UNUSED) for piece in model.pieces
        ),
        "has pieces that span words": any(
            SPACE_SYMBOL in piece.lstrip(SPACE_SYMBOL) for piece in pieces
        ),
        "merges characters that have no piece": not pieces.issuperset("".join(pieces)),
    }
    for description, is_present in unsupported_features.items():
        if is_present:
            raise InvalidArgumentError(
                f"a SentencePiece model that {description} is not supported"
            )
