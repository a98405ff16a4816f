"""SentencePiece encoding and decoding of DataFrame columns. Neither needs a shuffle."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, lit

from slopewise.llm.arrays import (
    to_list_array,
    map_slices,
    run_starts,
    to_python_strings,
)
from slopewise.llm.frames import as_text, normalize_id
from slopewise.llm.piece_model import BYTE, CONTROL, SPACE_SYMBOL, UNKNOWN, PieceModel
from slopewise.llm.viterbi import StreamingViterbi

# Placeholder for an unknown piece in decoded text.
_UNKNOWN_TEXT = " ⁇ "

_INVALID_BYTE_PATTERN = re.compile(r"[\udc80-\udcff]")


class Tokenizer:
    """Column functions for one model. Each Python worker initializes the model once and caches it across tasks."""

    def __init__(self, spark: SparkSession, model: PieceModel) -> None:
        self._in_worker = spark.sparkContext.broadcast({"model": model.serialized})

    def encode(self, text: Column) -> Column:
        """Encode text of any length to token ids using streaming Viterbi, without BOS or EOS tokens.

        Null stays null, and empty text gives an empty array. Out-of-vocabulary characters fall back to UTF-8 bytes if
        the model has byte pieces, and to the unknown id otherwise. Ties go to the path with the longer last piece.
        """
        return self._apply(_Codec.encode, text.cast("string"), "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text. This is the inverse of `encode`, up to the model's normalization.

        Null stays null, and an empty array gives empty text. Control pieces are skipped, null or out-of-range ids
        decode as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
        """
        return self._apply(_Codec.decode, ids.cast("array<long>"), "string")

    def tokenize(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return `(doc_id, ids, round_trip, n_tokens)` per row; `round_trip` is true if the ids decode to the text.

        Duplicate rows and null ids are preserved, other columns are ignored, and empty input gives empty output.
        """
        return_type = "struct<ids: array<int>, round_trip: boolean>"
        result_col = self._apply(
            _Codec.encode_and_check, as_text(text_column), return_type
        )
        encoded = (
            docs.select(normalize_id(docs, id_column), result_col)
            .toDF("doc_id", "checked")
            .select("doc_id", "checked.*")
        )
        return encoded.withColumn(
            "n_tokens", coalesce(array_size("ids"), lit(0)).cast("long")
        )

    def _apply(
        self, method: Callable[[_Codec, pa.Array], pa.Array], values: Column, kind: str
    ) -> Column:
        broadcast_state = self._in_worker

        def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            worker_cache = broadcast_state.value
            if "codec" not in worker_cache:
                worker_cache["codec"] = _Codec(PieceModel.parse(worker_cache["model"]))
            return (method(worker_cache["codec"], batch) for batch in batches)

        return map_slices(values, process_batches, kind)


class _Codec:
    def __init__(self, model: PieceModel) -> None:
        self._normalize = sentencepiece.SentencePieceProcessor(
            model_proto=model.serialized
        ).normalize
        self._search = StreamingViterbi(model)
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._is_text = np.array(model.kinds) != CONTROL
        # Store two surface forms per piece: first all mid-text forms, then all start-of-text forms.
        initial_forms = [
            piece.removeprefix(SPACE_SYMBOL) if model.drops_leading_space else piece
            for piece in model.pieces
        ]
        self._surfaces = pa.array(
            map(_piece_to_bytes, [*model.pieces, *initial_forms], model.kinds * 2),
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        rows = zip(to_python_strings(texts), texts.is_valid().to_pylist())
        ids = [
            self._search.encode(self._normalize(text)) if is_valid else None
            for text, is_valid in rows
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def decode(self, rows: pa.Array) -> pa.Array:
        ids = rows.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._is_text)), ids, self._unknown_id)
        is_text = self._is_text[ids]
        row_indices = np.repeat(
            np.arange(len(rows)), rows.value_lengths().fill_null(0).to_numpy()
        )[is_text]
        surfaces = self._surfaces.take(
            ids[is_text] + len(self._is_text) * run_starts(row_indices)
        )
        # A multi-byte character never spans a control piece.
        run_offsets = np.flatnonzero(
            run_starts(row_indices, np.cumsum(~is_text)[is_text])
        )
        runs = pc.binary_join(
            to_list_array(surfaces, np.diff(run_offsets, append=len(row_indices))), b""
        )
        parts_by_row = [
            [] if is_valid else None for is_valid in rows.is_valid().to_pylist()
        ]
        for row_idx, raw in zip(row_indices[run_offsets], runs.to_pylist()):
            parts_by_row[row_idx].append(_decode_utf8(raw))
        return pa.array(
            [None if parts is None else "".join(parts) for parts in parts_by_row],
            pa.string(),
        )

    def encode_and_check(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        round_trip_ok = pc.equal(self.decode(ids), texts).fill_null(True)
        return pa.StructArray.from_arrays([ids, round_trip_ok], ["ids", "round_trip"])


def _piece_to_bytes(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece.strip("<>"), 16)])
    return (
        {CONTROL: "", UNKNOWN: _UNKNOWN_TEXT}
        .get(kind, piece.replace(SPACE_SYMBOL, " "))
        .encode()
    )


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", raw.decode(errors="surrogateescape")
        )
