"""Reading a SentencePiece model file: its pieces, their scores, and how text splits before them."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"  # stands for a blank inside pieces


@dataclass
class PieceModel:
    """Normal pieces with score and id, and the ids of the 256 byte pieces."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    longest: int = field(init=False)

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.scores))


def read_file(spark: SparkSession, path: str) -> bytes:
    """A small file from any file system that Spark reads, or else from the driver's own disk."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    with open(path, "rb") as file:
        return file.read()


def load_pieces(spark: SparkSession, path: str) -> PieceModel:
    """Read the model at ``path``.

    Supports models as they are common for language models: identity
    normalisation, a blank added in front, byte fallback, and blanks only at
    the start of a piece.
    """
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(read_file(spark, path))
    spec, kinds = proto.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
    normal = {p.piece: (p.score, i) for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
    byte_ids = [i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE]
    if (spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix
            or len(byte_ids) != 256 or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in normal)):
        raise ValueError("this kind of SentencePiece model is not supported")
    return PieceModel({p: s for p, (s, _) in normal.items()}, {p: i for p, (_, i) in normal.items()}, byte_ids)


# No piece has a blank after another character, so each of these parts is segmented on its own.
PRE_TOKEN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def pre_tokens(text: str) -> list[str]:
    """Parts of a text, with blanks marked and one added in front; none for an empty text."""
    return PRE_TOKEN.findall(SPACE + text.replace(" ", SPACE)) if text else []
