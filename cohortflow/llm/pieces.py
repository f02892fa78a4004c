"""SentencePiece encoding and decoding (Kudo and Richardson, 2018) with a pretrained model.

An Aho-Corasick automaton over the pieces drives a single Viterbi pass: at each character its output
links list the pieces that end there, and each relaxes the best score of that position.

Unigram scores are log probabilities, so the highest-scoring path is the encoding. BPE scores are
merge priorities, and maximising their sum does not reproduce the merges. For BPE, a transition
between two pieces is therefore allowed only if merging their characters yields the same two pieces.
Exactly one path satisfies this constraint, and it is the BPE encoding.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from cohortflow.llm import text
from cohortflow.llm.automaton import NO_PATTERN, ROOT, Automaton
from cohortflow.llm.batches import (
    Columns,
    as_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    map_to_struct,
)
from cohortflow.llm.frames import sanitise_text, with_struct_fields
from cohortflow.sources import files

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
LONG_SEGMENT = 64
MAX_CACHED_PAIRS = 1 << 19
ENCODING_BYTES = 1 << 21


class PieceModel:
    """The vocabulary and lookup tables of a serialised unigram or BPE model.

    Pieces are stored with plain spaces in place of the whitespace marker.
    """

    def __init__(self, model_bytes: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        trainer = proto.trainer_spec
        types = proto.SentencePiece
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or trainer.treat_whitespace_as_suffix
            or not proto.normalizer_spec.escape_whitespaces
            or any(
                piece.type in (types.USER_DEFINED, types.UNUSED)
                for piece in proto.pieces
            )
        ):
            raise ValueError(
                "only plain unigram and BPE models with leading spaces are supported"
            )
        self.normaliser = SentencePieceProcessor(model_proto=model_bytes)
        self.leading_space = " " if proto.normalizer_spec.add_dummy_prefix else ""
        self.merges = trainer.model_type == trainer.BPE
        self.unknown = self.normaliser.unk_id()
        self.byte_ids = np.full(256, self.unknown) if trainer.byte_fallback else None
        self.pieces = [""] * len(proto.pieces)
        surfaces = [b""] * len(proto.pieces)
        surfaces[self.unknown] = trainer.unk_surface.encode()
        for piece_id, piece in enumerate(proto.pieces):
            if piece.type == types.NORMAL:
                self.pieces[piece_id] = piece.piece.replace(SPACE_MARK, " ")
                surfaces[piece_id] = self.pieces[piece_id].encode()
            elif piece.type == types.BYTE:
                surfaces[piece_id] = bytes([int(piece.piece.strip("<>"), 16)])
                self.byte_ids[surfaces[piece_id][0]] = piece_id
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.ids = {
            piece: piece_id for piece_id, piece in enumerate(self.pieces) if piece
        }
        self.automaton = Automaton(self.ids)
        self.lengths = np.array([len(piece) or 1 for piece in self.pieces])
        self.scores = np.array([piece.score for piece in proto.pieces])
        self.scores[self.unknown] = self.scores.min() - UNKNOWN_PENALTY
        self.inseparable = np.zeros((256, 256), bool)
        self.inseparable[:, 0x80:0xC0] = True
        for pair in {pair for piece in self.ids for pair in pairwise(piece.encode())}:
            self.inseparable[pair] = True
        self._verdicts: dict[int, bool] = {}

    def _merge(self, characters: str) -> list[str]:
        symbols = list(characters)
        while candidates := [
            (-self.scores.item(self.ids[left + right]), pos)
            for pos, (left, right) in enumerate(pairwise(symbols))
            if left + right in self.ids
        ]:
            _, pos = min(candidates)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols

    def may_follow(self, pair: int) -> bool:
        """Return whether BPE reproduces a pair of pieces, packed as ``first << 32 | second``."""
        if pair not in self._verdicts:
            if len(self._verdicts) >= MAX_CACHED_PAIRS:
                self._verdicts.clear()
            pair_pieces = [
                self.pieces[n] for n in divmod(pair, 1 << 32) if self.pieces[n]
            ]
            self._verdicts[pair] = self._merge("".join(pair_pieces)) == pair_pieces
        return self._verdicts[pair]


class _Lattice:
    """A Viterbi lattice over a batch of segments.

    Each segment has a start node and one node after each character. A node stores the score and
    last piece of the best path that ends there.
    """

    def __init__(self, model: PieceModel, segments: pa.Array):
        self.model = model
        self.points, offsets = text.to_code_points(text.add_affixes(segments, " ", ""))
        self.begins = offsets[:-1]
        self.sizes = np.diff(offsets) - 1
        self.best = np.full(len(self.points), -np.inf)
        self.best[self.begins] = 0.0
        self.last = np.full(len(self.points), model.unknown)

    def _relax(self, ends: np.ndarray, pieces: np.ndarray, check_merges: bool) -> None:
        starts = ends - self.model.lengths[pieces]
        scores = self.best[starts] + self.model.scores[pieces]
        better = np.flatnonzero(scores > self.best[ends])
        if check_merges:
            inverse, pairs = pd.factorize(
                self.last[starts[better]] << 32 | pieces[better]
            )
            better = better[
                np.fromiter(map(self.model.may_follow, pairs.tolist()), bool)[inverse]
            ]
        self.best[ends[better]], self.last[ends[better]] = (
            scores[better],
            pieces[better],
        )

    def _search_together(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Run vectorised Viterbi on short segments and yield the selected pieces' end nodes."""
        model = self.model
        automaton = self.model.automaton
        nodes = starts
        ends = starts + sizes
        states = np.full(len(starts), ROOT)
        while len(active := np.flatnonzero(nodes < ends)):
            nodes, ends = nodes[active] + 1, ends[active]
            states = automaton.step_all(states[active], self.points[nodes])
            rows = np.arange(len(nodes))
            pieces = automaton.longest[states]
            is_unknown = np.ones(len(nodes), bool)
            while len(matched := np.flatnonzero(pieces != NO_PATTERN)):
                rows, pieces = rows[matched], pieces[matched]
                self._relax(nodes[rows], pieces, model.merges)
                is_unknown[rows] = model.lengths[pieces] > 1
                pieces = automaton.shorter[pieces]
            self._relax(
                nodes[is_unknown], np.full(is_unknown.sum(), model.unknown), False
            )
        nodes = starts + sizes
        while len(active := np.flatnonzero(nodes > starts)):
            nodes, starts = nodes[active], starts[active]
            yield nodes
            nodes = nodes - model.lengths[self.last[nodes]]

    def _search_alone(self, segment_start: int, size: int) -> Iterator[int]:
        """Run scalar Viterbi on one long segment, where vectorising would only add overhead."""
        model = self.model
        automaton = self.model.automaton
        best_scores = self.best
        last_pieces = self.last
        state = ROOT

        def relax(end: int, piece: int, check_merges: bool) -> None:
            start = end - model.lengths.item(piece)
            score = best_scores.item(start) + model.scores.item(piece)
            if score > best_scores.item(end):
                if not check_merges or model.may_follow(
                    last_pieces.item(start) << 32 | piece
                ):
                    best_scores[end], last_pieces[end] = score, piece

        for node in range(segment_start + 1, segment_start + size + 1):
            state = automaton.step(state, self.points.item(node))
            piece, is_unknown = automaton.longest.item(state), True
            while piece != NO_PATTERN:
                relax(node, piece, model.merges)
                piece, is_unknown = (
                    automaton.shorter.item(piece),
                    model.lengths.item(piece) > 1,
                )
            if is_unknown:
                relax(node, model.unknown, False)
        while node > segment_start:
            yield node
            node -= model.lengths.item(last_pieces.item(node))

    def chosen(self) -> np.ndarray:
        """Return the id of the best-path piece ending at each character, or ``NO_PATTERN``."""
        pieces = np.full(len(self.points), NO_PATTERN)
        is_short = self.sizes <= LONG_SEGMENT
        for nodes in self._search_together(self.begins[is_short], self.sizes[is_short]):
            pieces[nodes] = self.last[nodes]
        for start, size in zip(
            self.begins[~is_short].tolist(), self.sizes[~is_short].tolist()
        ):
            nodes = np.fromiter(self._search_alone(start, size), np.int64)
            pieces[nodes] = self.last[nodes]
        return np.delete(pieces, self.begins)


def _encode_segments(model: PieceModel, segments: pa.Array) -> pa.ListArray:
    """Encode each segment, using byte fallback for unknown characters if the model supports it."""
    data, offsets = text.to_utf8_bytes(segments)
    is_lead_byte = (data & 0xC0) != 0x80
    piece_by_byte = _Lattice(model, segments).chosen()[np.cumsum(is_lead_byte) - 1]
    ids = np.where(is_lead_byte, piece_by_byte, NO_PATTERN)
    if model.byte_ids is not None:
        ids = np.where(piece_by_byte == model.unknown, model.byte_ids[data], ids)
    emitted = np.flatnonzero(ids != NO_PATTERN)
    return as_lists(np.searchsorted(emitted, offsets), ids[emitted].astype(np.int32))


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Return the piece ids of each text.

    Texts are split into segments between bytes that are never adjacent in any piece. No piece can
    span such a boundary, so each distinct segment is encoded only once.
    """
    normalised = [
        model.normaliser.normalize(t).replace(SPACE_MARK, " ")
        for t in texts.to_pylist()
    ]
    data, offsets = text.to_utf8_bytes(pa.array(normalised, pa.large_string()))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.inseparable.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = text.from_utf8_bytes(data, boundaries).dictionary_encode()
    encoded = _encode_segments(model, segments.dictionary).take(segments.indices)
    token_offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
    ids = encoded.values.to_numpy()
    if model.byte_ids is not None:
        return as_lists(token_offsets, ids)
    # Collapse consecutive unknown characters within a text into one unknown piece.
    unknown_rows = np.where(
        ids == model.unknown, offsets_to_parent_indices(token_offsets), -1
    )
    keep_indices = np.flatnonzero(
        (unknown_rows < 0) | (np.diff(unknown_rows, prepend=-1) != 0)
    )
    return as_lists(np.searchsorted(keep_indices, token_offsets), ids[keep_indices])


def decode_ids(model: PieceModel, token_ids: pa.ListArray) -> pa.Array:
    """Decode each list of piece ids to text."""
    ids = token_ids.flatten().fill_null(model.unknown).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.pieces)), ids, model.unknown)
    offsets = lengths_to_offsets(
        pc.list_value_length(token_ids).fill_null(0).to_numpy()
    )
    separator = pa.scalar(b"", pa.large_binary())
    raw_texts = pc.binary_join(
        as_lists(offsets, model.surfaces.take(ids)), separator
    ).to_pylist()
    texts = [
        raw.decode(errors="replace").removeprefix(model.leading_space)
        for raw in raw_texts
    ]
    return pa.array(texts, pa.string())


def load_piece_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a SentencePiece model from any file system accessible to Spark."""
    return PieceModel(files.read_bytes(spark, path))


def encode_pieces(
    documents: DataFrame, model: PieceModel, *, verify: bool = False
) -> DataFrame:
    """Tokenise the full ``text`` and add ``token_ids`` and ``n_tokens``, without a shuffle.

    With ``verify``, also add ``round_trip``, which is true if the ids decode to the original text.
    The round trip fails if the model normalises the text or lacks the byte pieces it needs, or if
    the text contains the whitespace marker U+2581, which decodes as a space. Null or empty text has
    no ids. Duplicate rows get identical encodings, and score ties favour the longer last piece.
    Empty input produces empty output. Existing columns with the same names are overwritten.
    """

    def encode(texts: pa.Array) -> Columns:
        ids = encode_texts(model, texts)
        columns = {"token_ids": ids, "n_tokens": pc.list_value_length(ids)}
        if verify:
            columns["round_trip"] = pc.equal(decode_ids(model, ids), texts)
        return columns

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_struct_fields(
        documents,
        map_to_struct(encode, schema, sanitise_text(), piece_bytes=ENCODING_BYTES),
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, overwriting it if it already exists.

    A null list decodes to an empty string. Control pieces are dropped, null and out-of-vocabulary
    ids decode as the unknown piece, and invalid UTF-8 bytes become replacement characters.
    """

    def decode(token_ids: pa.ListArray) -> Columns:
        return {"text": decode_ids(model, token_ids)}

    return with_struct_fields(
        encoded, map_to_struct(decode, "text string", F.col("token_ids"))
    )
