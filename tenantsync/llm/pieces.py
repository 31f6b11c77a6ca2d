"""SentencePiece segmentation sampling for subword regularization, and decoding. Neither requires a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tenantsync.llm.arrays import to_list_array, ragged_indices, iter_text_chunks
from tenantsync.llm.frames import valid_utf8_text
from tenantsync.llm.piece_lattice import Lattice, PieceTrie

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# A lattice and its samples use about 100 times as much memory as the input text.
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: each id's bytes and log-probability, and the dummy prefix prepended to a text.

    ``ordinary`` lists the non-special ids that can match text, and ``byte_ids`` maps each byte to its fallback id.
    """

    surfaces: list[bytes]
    scores: np.ndarray
    ordinary: list[int]
    byte_ids: np.ndarray
    prefix: bytes

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if the list is null or contains a null or out-of-vocabulary id."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.surfaces))
            ),
            flat_ids,
            None,
        )
        surfaces = to_list_array(
            pa.array(self.surfaces).take(valid_ids),
            ids.value_lengths().fill_null(0).to_numpy(),
        )
        joined = pc.if_else(ids.is_valid(), pc.binary_join(surfaces, b""), None)
        return pa.array(
            [data and data.removeprefix(self.prefix) for data in joined.to_pylist()],
            pa.binary(),
        )


def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece ``.model`` file, which must have byte fallback. Only the driver needs the file.

    A unigram model provides its own log-probabilities. A BPE model stores only the merge order, so its piece
    probabilities are derived from merge rank using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte fallback, so it can't encode every text")
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [
        piece
        for piece in ids
        if not any(is_special(piece) for is_special in special_checks)
    ]
    surfaces = {
        piece: model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
        for piece in normal_ids
    }
    surfaces |= {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}

    scores = np.array([model.get_score(piece) for piece in ids])
    if (scores == scores.round()).all():
        inverse_ranks = 1 / np.arange(1, len(normal_ids) + 1)
        scores[normal_ids] = np.log(inverse_ranks / inverse_ranks.sum())
    prefix = b" " if model.normalize("a").startswith(_SPACE_MARK) else b""
    return PieceModel(
        [surfaces.get(piece, b"") for piece in ids],
        scores,
        normal_ids,
        np.array(byte_ids),
        prefix,
    )


def sample_segmentations(
    docs: DataFrame,
    model: PieceModel,
    samples: int = 2,
    alpha: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each full ``text``, or all of them if fewer exist.

    Segmentations are sampled in proportion to their probability raised to ``alpha``. Returns one row per sample:
    ``doc_id``, ``sample`` (1-based, in sampling order), the piece ``ids``, their ``log_probability``,
    ``log_inclusion`` and ``round_trip`` (whether the ids decode back to the text). Weighting samples by
    ``exp(log_probability - log_inclusion)`` gives unbiased estimates over all segmentations.

    Sampling depends only on ``seed``, ``doc_id`` and the text, so retries and duplicate rows give identical results.
    Texts are not normalized. An empty text produces one row with empty ids, and a null text one row with null ids.
    Tied segmentations are equally likely. Other columns are ignored, and empty input produces no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = PieceModel(**broadcast_model.value)
        trie = PieceTrie(
            {local_model.surfaces[piece]: piece for piece in local_model.ordinary}
        )
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            yield _encode(chunk, local_model, trie, samples, alpha)

    doc_id = F.col("doc_id").cast("long")
    schema = "doc_id long, sample int, ids array<int>, log_probability double, log_inclusion double, round_trip boolean"
    return docs.select(
        doc_id, valid_utf8_text(), F.xxhash64(F.lit(seed), doc_id).alias("seed")
    ).mapInArrow(encode_batches, schema)


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``text`` column decoded from ``ids``.

    Control ids are skipped, and invalid UTF-8 is replaced with U+FFFD. The text is null if ``ids`` is null or
    contains a null or out-of-vocabulary id.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return PieceModel(**broadcast_model.value).decode(ids)

    return df.withColumn("text", F.make_valid_utf8(decode("ids").cast("string")))


def _encode(
    chunk: pa.RecordBatch,
    model: PieceModel,
    trie: PieceTrie,
    samples: int,
    alpha: float,
) -> pa.RecordBatch:
    texts = chunk["text"].fill_null("").cast(pa.binary())
    prefixed_texts = [text and model.prefix + text for text in texts.to_pylist()]
    lattice = Lattice(prefixed_texts, trie, alpha * model.scores, model.byte_ids)
    samples_by_doc = list(
        lattice.sample(chunk["seed"].to_numpy().view(np.uint64), samples)
    )
    doc_indices, sample_indices = ragged_indices(
        [len(doc_samples) for doc_samples in samples_by_doc]
    )
    paths, log_probabilities, log_inclusions = zip(
        *(sample for doc_samples in samples_by_doc for sample in doc_samples)
    )
    ids = to_list_array(np.concatenate(paths), [len(path) for path in paths])
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "sample": pa.array(sample_indices + 1, pa.int32()),
            "ids": pa.ListArray.from_arrays(
                ids.offsets, ids.values, mask=chunk["text"].is_null().take(doc_indices)
            ),
            "log_probability": pa.array(log_probabilities),
            "log_inclusion": pa.array(log_inclusions),
            "round_trip": pc.equal(model.decode(ids), texts.take(doc_indices)),
        }
    )
