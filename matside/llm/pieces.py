"""Encode texts as the N-best sequences of SentencePiece ids, and decode ids to text.

No piece spans two bytes that are never adjacent in the vocabulary, so texts are split at those boundaries into *chunks*
(mostly words) that are segmented independently. One lattice is built per distinct chunk in a block of texts. A text's
N-best segmentations differ from its best in at most N - 1 chunks, those with the smallest score margin to their
second-best path, so the backward A* search covers only these. The result matches a search over the whole text.
"""

from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matside.llm import arrays
from matside.llm.lattice import CHARACTER_BYTES, Lattice, PieceTrie

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_BLOCK_BYTES = arrays.MIB
_DECODED_ROWS = 256

_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODING_SCHEMA = """ids array<int>, score double, round_trip boolean,
    alternatives array<struct<score: double, edits: array<struct<start: int, end: int, ids: array<int>>>>>"""


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert integer BPE merge ranks to log probabilities using Zipf's law. Unigram scores are returned unchanged."""
    if np.any(scores != np.rint(scores)):
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(weights / weights.sum())


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary that can be serialised to tasks. Its size depends only on the model file."""

    trie: PieceTrie
    spellings: pa.Array
    separable: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model file with byte fallback. Texts are not normalised, so decoding restores them exactly."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        fallback = {
            piece: bytes([int(model.id_to_piece(piece)[1:-1], 16)])
            for piece in ids
            if model.is_byte(piece)
        }
        if len(fallback) != 256:
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text"
            )
        vocab = {
            piece: model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in ids
            if not (
                piece in fallback
                or model.is_control(piece)
                or model.is_unknown(piece)
                or model.is_unused(piece)
            )
        }
        vocab_scores = _log_probabilities(
            np.array([model.get_score(piece) for piece in vocab])
        )
        scores = np.full(len(ids), vocab_scores.min())
        scores[list(vocab)] = vocab_scores

        separable = np.tile(np.frombuffer(CHARACTER_BYTES, np.uint8) > 0, 256)
        separable[
            [
                256 * left + right
                for token in vocab.values()
                for left, right in pairwise(token)
            ]
        ] = False
        piece_bytes = pa.array(
            [vocab.get(piece) or fallback.get(piece, b"") for piece in ids],
            pa.large_binary(),
        )
        return cls(
            PieceTrie.of(vocab, sorted(fallback, key=fallback.get), scores),
            piece_bytes,
            separable,
        )

    def _chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded chunks and each text's chunk offsets. Non-empty texts get a leading space."""
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        data, offsets = arrays.flatten_bytes(
            pc.if_else(
                pc.equal(binary, b""),
                binary,
                pc.binary_replace_slice(binary, 0, 0, b" "),
            )
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.to_string_array(
            data, boundaries
        ).dictionary_encode(), np.searchsorted(boundaries, offsets)

    def _encode_block(self, texts: pa.Array, n_best: int) -> pa.Array:
        chunks, chunk_offsets = self._chunks(texts)
        lattice = Lattice(self.trie, *arrays.flatten_bytes(chunks.dictionary))
        pieces, path_offsets, margins = lattice.best_paths()

        chunk_ids = chunks.indices.to_numpy()
        sizes = np.diff(path_offsets)[chunk_ids]
        ids = pieces[arrays.concat_ranges(path_offsets[chunk_ids], sizes)]
        id_offsets = arrays.sizes_to_offsets(sizes)
        chunk_scores, margins = (
            lattice.best[lattice.last_nodes][chunk_ids],
            margins[chunk_ids],
        )

        def find_alternatives(
            start: int, stop: int, score: float
        ) -> list[tuple[float, list]]:
            if (n_candidates := min(n_best - 1, stop - start)) < 1:
                return []
            positions = start + np.sort(
                np.argpartition(margins[start:stop], n_candidates - 1)[:n_candidates]
            )
            spans = [
                (id_offsets[pos : pos + 2] - id_offsets[start]).tolist()
                for pos in positions
            ]
            (_, best_path), *other_paths = islice(
                lattice.ranked_paths(chunk_ids[positions]), n_best
            )
            return [
                (
                    score - loss,
                    [
                        (*span, new)
                        for span, old, new in zip(spans, best_path, path)
                        if new != old
                    ],
                )
                for loss, path in other_paths
            ]

        bounds = list(pairwise(chunk_offsets.tolist()))
        scores = [float(chunk_scores[start:stop].sum()) for start, stop in bounds]
        alternatives = [
            find_alternatives(*span, score) for span, score in zip(bounds, scores)
        ]
        sequences = arrays.to_list_array(ids, id_offsets[chunk_offsets])
        columns = {
            "ids": sequences,
            "score": pa.array(scores, pa.float64()),
            "round_trip": pc.equal(
                self._decode_block(sequences), texts.cast(pa.binary())
            ),
            "alternatives": pa.array(alternatives, _ALTERNATIVES_TYPE),
        }
        return pa.StructArray.from_arrays(
            columns.values(), list(columns), mask=texts.is_null()
        )

    def encode(self, text: Column, n_best: int = 1) -> Column:
        """Encode each full text as a struct of its best ``ids``, their log probability ``score``, and ``alternatives``.

        The alternatives are the next-best segmentations in rank order, for up to ``n_best`` segmentations in total.
        Each has a ``score`` and a list of ``edits`` relative to ``ids``, which :func:`get_segmentation` applies.
        Tie-breaking depends only on the text. ``round_trip`` is true if the ids decode to the original text. A null
        text returns null, and an empty text returns no ids and a score of 0.
        """
        if n_best < 1:
            raise ValueError("n_best must be at least 1")

        @F.arrow_udf(_ENCODING_SCHEMA)
        def encode_texts(texts: pa.Array) -> pa.Array:
            blocks = arrays.block_slices(texts, _BLOCK_BYTES)
            return pa.concat_arrays(
                [self._encode_block(texts[block], n_best) for block in blocks]
            )

        return encode_texts(text)

    def _decode_block(self, ids: pa.Array) -> pa.Array:
        pieces = pc.list_flatten(ids)
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(pieces, 0), pc.less(pieces, len(self.spellings))),
            pieces,
            None,
        )
        data, offsets = arrays.flatten_bytes(self.spellings.take(valid_ids))
        decoded = arrays.to_string_array(
            data, offsets[arrays.sizes_to_offsets(arrays.list_sizes(ids))]
        ).view(pa.large_binary())
        texts = pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )
        return pc.if_else(ids.is_valid(), texts, None).cast(pa.binary())

    def decode(self, ids: Column) -> Column:
        """Decode an array of ids to text. A null array returns null.

        Null, unknown and control ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """

        @F.arrow_udf("binary")
        def decode_ids(sequences: pa.Array) -> pa.Array:
            starts = range(0, max(len(sequences), 1), _DECODED_ROWS)
            return pa.concat_arrays(
                [
                    self._decode_block(sequences.slice(start, _DECODED_ROWS))
                    for start in starts
                ]
            )

        return F.make_valid_utf8(decode_ids(ids).cast("string"))


def get_segmentation(encoding: Column, rank: int) -> Column:
    """Return the ids of the segmentation at the zero-based ``rank`` in an ``encode`` result, or null if absent."""
    ids = encoding["ids"]
    if rank == 0:
        return ids

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["end"] + 1, F.size(acc))
        return F.concat(F.slice(acc, 1, edit["start"]), edit["ids"], suffix)

    return F.aggregate(
        F.reverse(F.get(encoding["alternatives"], rank - 1)["edits"]), ids, apply_edit
    )


def encode_documents(docs: DataFrame, model: PieceModel, n_best: int = 1) -> DataFrame:
    """Return ``doc_id``, ``n_pieces`` and the fields of :meth:`PieceModel.encode` for every row, including duplicates.

    Other columns are ignored, and empty input returns no rows. A very long text is encoded in a single task, which
    needs about 40 bytes of memory per byte of prose.
    """
    encoded = docs.select("doc_id", model.encode(F.col("text"), n_best).alias("best"))
    return encoded.select(
        "doc_id", F.array_size("best.ids").alias("n_pieces"), "best.*"
    )
