"""SentencePiece encoding and decoding that matches the library exactly, in a single scan without a shuffle."""

from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col
from pyspark.sql.types import ArrayType
from sentencepiece import SentencePieceProcessor

from goldpan.llm.execution import make_batch_udf, temp_column_name, sanitize_text
from goldpan.llm.kernels.pieces import (
    SPACE_MARKER,
    Decoder,
    Encoder,
    Transcoder,
    Vocabulary,
    unpack_ids,
)

# Detects unsupported models: it encodes differently if the model normalizes text, trims whitespace or is not BPE.
_PROBE_TEXT = "  Unbelievably  Ｗide ﬁne-tuning,\tre-tokenized 1234 \U0001faa4\n "


def read_vocabulary(model_path: str) -> Vocabulary:
    """Read the vocabulary of a SentencePiece model file. Its size is fixed by the file, so it is safe to broadcast."""
    model = SentencePieceProcessor(model_file=model_path)
    ids, byte_ids, surfaces = {}, [], []
    for piece_id in range(model.vocab_size()):
        piece = model.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
        if model.is_byte(piece_id):
            byte_ids.append(piece_id)
            surfaces.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(piece_id) or model.is_unknown(piece_id):
            surfaces.append(model.decode([piece_id]).encode())
        else:
            ids[piece] = piece_id
            surfaces.append(piece.encode())
    scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
    return Vocabulary(
        ids,
        scores,
        sorted(byte_ids, key=surfaces.__getitem__),
        model.bos_id(),
        model.eos_id(),
        surfaces,
    )


@dataclass(frozen=True)
class PieceCodec:
    """Encoder and decoder for a BPE model with byte fallback and no text normalization.

    For each prefix of a text, an Aho-Corasick automaton lists the pieces that end it, and a pairwise compatibility
    check selects the one that can follow the preceding piece. The ids are recovered by backtracking through that table.

    ``ids`` is an integer array or, with ``packed``, a binary value of little-endian uint32s. All rows are preserved,
    including nulls and duplicates. So are all columns, except that an output column overwrites one of the same name.
    """

    vocabulary: Vocabulary
    add_begin: bool = True
    add_end: bool = True
    packed: bool = False

    @classmethod
    def load(
        cls,
        model_path: str,
        *,
        add_begin: bool = True,
        add_end: bool = True,
        packed: bool = False,
    ) -> Self:
        """Load a model file, raising ``ValueError`` if the model type is unsupported."""
        vocabulary = read_vocabulary(model_path)
        expected = SentencePieceProcessor(model_file=model_path).encode(_PROBE_TEXT)
        encoder = Encoder(vocabulary, add_begin=False, add_end=False)
        if len(vocabulary.byte_ids) != 256 or unpack_ids(
            encoder(pa.array([_PROBE_TEXT]))
        ).to_pylist() != [expected]:
            raise ValueError(
                f"{model_path} is not a BPE model with byte fallback and without normalization"
            )
        return cls(vocabulary, add_begin, add_end, packed)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` into an ``ids`` column, without truncation. Null or empty text gets only BOS and EOS ids."""
        return self._transcode(docs, decode=False)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids``, in array or packed form, into a ``decoded`` text column.

        Null ids are skipped and a null array is treated as empty. An invalid UTF-8 byte becomes U+FFFD, and an
        out-of-vocabulary id raises an error.
        """
        ids = (
            array_compact("ids")
            if isinstance(encoded.schema["ids"].dataType, ArrayType)
            else col("ids")
        )
        decode_udf = make_batch_udf(
            encoded.sparkSession, "string", Decoder, self.vocabulary
        )
        return encoded.withColumn("decoded", decode_udf(ids))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` in a single Python UDF pass."""
        return self._transcode(docs, decode=True)

    def _transcode(self, docs: DataFrame, decode: bool) -> DataFrame:
        fields = {"ids": "binary" if self.packed else "array<int>"} | (
            {"decoded": "string"} if decode else {}
        )
        schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
        transcode_udf = make_batch_udf(
            docs.sparkSession,
            schema,
            Transcoder,
            self.vocabulary,
            self.add_begin,
            self.add_end,
            self.packed,
            decode,
        )
        result_col = temp_column_name("pieces")
        docs = docs.withColumn(result_col, transcode_udf(sanitize_text()))
        return docs.withColumns({name: col(result_col)[name] for name in fields}).drop(
            result_col
        )
