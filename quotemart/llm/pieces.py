"""SentencePiece encoding and decoding, with a Viterbi search over many words at once.

Texts are cut before runs of spaces, each distinct word is encoded once, and
words of equal length advance together: hashes of all their substrings are
looked up among the sorted hashes of the pieces, and at each position one array
operation extends every word.

* Unigram vocabularies: the path with the highest sum of scores wins.
* Byte-pair vocabularies: merging leaves exactly one path on which every two
  neighbours stand as they would after merging, so a step is allowed only
  between such neighbours, and the allowed path is the answer.

Ids equal those of the SentencePiece library for models that keep texts as they
are and mark a word's start with a space before it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quotemart.llm.tables import id_and_text
from quotemart.llm.words import mix, prefix_sums, span_hashes, text_chunks

_BASE = np.uint64(0x9E3779B97F4A7C17)
_SPACE = "▁"
#: The first 20 bits of a hash tell for most substrings that they are no piece.
_PRESENT_SHIFT = np.uint64(44)
#: Distinct words whose pieces a task remembers.
REMEMBERED = 1_000_000
#: Bytes of text encoded at once: more of them share more words.
CHUNK_BYTES = 4_000_000


def _powers(size: int) -> np.ndarray:
    out = np.full(size, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


class Vocabulary:
    """Pieces of a model file in arrays, sorted by the hashes of their characters."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        count = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i) for i in range(count)]
        texts = ["" if s else model.id_to_piece(i) for i, s in enumerate(special)]
        scores = np.array([model.get_score(i) for i in range(count)])
        self.unknown = count
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        self.unknown_id = model.unk_id()
        self.has_bytes = bool(model.is_byte(int(self.byte_ids[0])))
        self.bytes = [t.replace(_SPACE, " ").encode() for t in texts]
        if self.has_bytes:
            for b, i in enumerate(self.byte_ids):
                self.bytes[i] = bytes([b])
        self.lengths = np.array([len(t) for t in texts] + [1], dtype=np.int64)
        self.raw = np.array([self._raw(t) for t in texts] + [0], dtype=np.uint64)
        self.scores = np.append(scores, scores.min() - 10).astype(np.float64)
        named = np.flatnonzero(self.lengths[:-1])
        order = np.argsort(mix(self.raw[named]), kind="stable")
        self.keys, self.ids = mix(self.raw[named])[order], named[order]
        self.present = np.zeros(1 << 20, dtype=bool)
        self.present[self.keys >> _PRESENT_SHIFT] = True
        self.longest = int(self.lengths.max())
        self.merging = bool(np.all(scores[named] == np.round(scores[named])) and scores[named].min() < -1)
        self.splits_lines = not any("\n" in t for t in texts)
        if self.merging:
            self._merges(texts, scores)

    @staticmethod
    def _raw(text: str) -> np.uint64:
        chars = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
        return np.sum(mix(chars) * _powers(len(chars) or 1)[:len(chars)], dtype=np.uint64)

    def find(self, raw: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these character hashes; -1 where there is none."""
        wanted = mix(raw).ravel()
        maybe = np.flatnonzero(self.present[wanted >> _PRESENT_SHIFT])
        at = np.minimum(np.searchsorted(self.keys, wanted[maybe]), len(self.keys) - 1)
        out = np.full(len(wanted), -1, dtype=np.int64)
        out[maybe] = np.where(self.keys[at] == wanted[maybe], self.ids[at], -1)
        return out.reshape(raw.shape)

    def _merges(self, texts: list[str], scores: np.ndarray) -> None:
        """The last merge of every piece: its rank and its two halves, from merging the piece's own characters."""
        by_text = {t: i for i, t in enumerate(texts) if t}
        self.rank = np.full(len(texts) + 1, -1, dtype=np.int64)
        self.left, self.right = (np.full(len(texts) + 1, -1, dtype=np.int64) for _ in range(2))
        self.reachable = np.ones(len(texts) + 1, dtype=bool)
        for text, piece in by_text.items():
            parts, last = list(text), None
            while len(parts) > 1:
                options = [(-scores[by_text[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in by_text]
                if not options:
                    break
                _, i = min(options)
                last = parts[i], parts[i + 1]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.reachable[piece] = len(parts) == 1
            if last and len(parts) == 1:
                self.rank[piece] = -int(scores[piece])
                self.left[piece], self.right[piece] = (by_text.get(x, self.unknown) for x in last)
        self.known_pairs, self.known_answers = np.full(1 << 20, -1, dtype=np.int64), np.zeros(1 << 20, dtype=bool)

    def neighbours(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the joined characters of two pieces gives these two pieces again."""
        pairs = left * (self.unknown + 1) + right
        slots = mix(pairs) >> _PRESENT_SHIFT
        answers, fresh = self.known_answers[slots], np.flatnonzero(self.known_pairs[slots] != pairs)
        if len(fresh):
            answers[fresh] = self._stand(left[fresh], right[fresh])
            self.known_pairs[slots[fresh]], self.known_answers[slots[fresh]] = pairs[fresh], answers[fresh]
        return answers

    def _stand(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Undo the merges next to the border, the latest first, and look for one across it that would have come earlier."""
        stands, open_pairs = np.ones(len(left), dtype=bool), np.arange(len(left))
        limit = np.full(len(left), np.iinfo(np.int64).max)
        powers = _powers(self.longest + 1)
        while len(open_pairs):
            joined = self.find(self.raw[left] + self.raw[right] * powers[self.lengths[left]])
            joined[(left == self.unknown) | (right == self.unknown)] = -1
            crossed = (joined >= 0) & (-self.scores[joined] < limit)
            stands[open_pairs[crossed]] = False
            undo_left = self.rank[left] > self.rank[right]
            rest = ~crossed & ((self.rank[left] >= 0) | (self.rank[right] >= 0))
            limit = np.where(undo_left, self.rank[left], self.rank[right] + 1)[rest]
            left, right = np.where(undo_left, self.right[left], left)[rest], np.where(undo_left, right, self.left[right])[rest]
            open_pairs = open_pairs[rest]
        return stands

    def encode_equal(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids, word after word, of words that all have the same number of characters, and how many each has."""
        size, rows = len(words[0]), np.arange(len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").reshape(len(words), size)
        powers = _powers(size + 1)
        sums = np.zeros((len(words), size + 1), dtype=np.uint64)
        np.cumsum(mix(chars) * powers[:size], axis=1, out=sums[:, 1:])
        down = np.full(size + 1, pow(int(_BASE), -1, 2**64), dtype=np.uint64)
        down[0] = 1
        down = np.cumprod(down)
        longest = min(size, self.longest)
        found = [None] + [self.find((sums[:, n:] - sums[:, :-n]) * down[:size + 1 - n]) for n in range(1, longest + 1)]
        found[1] = np.where(found[1] < 0, self.unknown, found[1])

        last = np.full((len(words), size + 1), -1, dtype=np.int64)
        best = np.full((len(words), size + 1), -np.inf)
        best[:, 0] = 0
        for stop in range(1, size + 1):
            sizes = np.arange(1, min(longest, stop) + 1)
            piece, before = np.stack([found[n][:, stop - n] for n in sizes]), last[:, stop - sizes].T
            if self.merging:
                which, row = np.nonzero((piece >= 0) & ((before >= 0) | (sizes == stop)[:, None]))
                right, left = piece[which, row], before[which, row]
                able = self.reachable[right]
                inner = np.flatnonzero(able & (left >= 0))
                able[inner] = self.neighbours(left[inner], right[inner])
                last[row[able], stop] = right[able]
            else:
                total = np.where(piece >= 0, best[:, stop - sizes].T + self.scores[piece], -np.inf)
                top = np.argmax(total, axis=0)
                best[:, stop], last[:, stop] = total[top, rows], piece[top, rows]

        at, steps = np.full(len(words), size), []
        while at.any():
            piece = np.where(at > 0, last[rows, at], -1)
            steps.append(piece)
            at = at - np.where(piece >= 0, self.lengths[piece], 0)
        path = np.array(steps[::-1]).T
        taken = path >= 0
        pieces, counts = path[taken], taken.sum(axis=1)
        strange = np.flatnonzero((path == self.unknown).any(axis=1))
        if len(strange):
            split = np.split(pieces, np.cumsum(counts)[:-1])
            for i in strange:
                split[i] = self._spell(words[i], split[i])
                counts[i] = len(split[i])
            pieces = np.concatenate(split)
        return pieces, counts

    def _spell(self, word: str, pieces: np.ndarray) -> np.ndarray:
        """Replace unknown characters by the pieces of their bytes."""
        out, at = [], 0
        for piece in pieces:
            if piece != self.unknown:
                out.append([piece])
            else:
                out.append(self.byte_ids[list(word[at].encode())] if self.has_bytes else [self.unknown_id])
            at += self.lengths[piece]
        return np.concatenate(out).astype(np.int64)


def _runs(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of runs laid end to end, and where each run begins among them."""
    totals = np.concatenate([[0], np.cumsum(sizes)])
    positions = np.repeat((starts - totals[:-1]).astype(np.int32), sizes)
    positions += np.arange(totals[-1], dtype=np.int32)
    return positions, totals


class Encoder:
    """Encodes and decodes texts and remembers the words it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()
        sizes = np.array([len(b) for b in vocabulary.bytes], dtype=np.int64)
        self.piece_sizes, self.piece_starts = sizes, np.cumsum(sizes) - sizes
        self.piece_bytes = np.frombuffer(b"".join(vocabulary.bytes), dtype=np.uint8)

    def _forget(self) -> None:
        self.names = np.zeros(0, dtype=np.uint64)
        self.starts, self.sizes, self.pieces = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32)

    def _learn(self, names: np.ndarray, words: list[str]) -> None:
        by_size: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_size.setdefault(len(word), []).append(i)
        groups = list(by_size.values())
        pieces, counts = zip(*(self.vocabulary.encode_equal([words[i] for i in group]) for group in groups))
        names, sizes = names[np.concatenate(groups)], np.concatenate(counts)
        starts = len(self.pieces) + np.cumsum(sizes) - sizes
        every = np.concatenate([self.names, names])
        order = np.argsort(every, kind="stable")
        self.names, self.pieces = every[order], np.concatenate([self.pieces, *(x.astype(np.int32) for x in pieces)])
        self.starts, self.sizes = np.concatenate([self.starts, starts])[order], np.concatenate([self.sizes, sizes])[order]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' piece ids in a row, and where each text's begin."""
        spaced = [b" " + t.replace(_SPACE.encode(), b" ") if t else b"" for t in texts]
        begins = np.concatenate([[0], np.cumsum([len(t) for t in spaced])])
        buffer = np.frombuffer(b"".join(spaced), dtype=np.uint8)
        if not len(buffer):
            return np.zeros(0, dtype=np.int32), np.zeros(len(texts) + 1, dtype=np.int64)
        space, edge = buffer == 32, np.zeros(len(buffer) + 1, dtype=bool)
        edge[:-1] = space & ~np.concatenate([[False], space[:-1]])
        if self.vocabulary.splits_lines:
            lines = np.flatnonzero(buffer == 10)
            edge[lines] = edge[lines + 1] = True
        edge[begins] = True
        cuts = np.flatnonzero(edge)
        starts, ends = cuts[:-1], cuts[1:]
        names = span_hashes(prefix_sums(buffer), starts, ends)
        distinct, first, inverse = np.unique(names, return_index=True, return_inverse=True)
        if len(self.names) > REMEMBERED:
            self._forget()
        fresh = ~np.isin(distinct, self.names, assume_unique=True)
        if fresh.any():
            raw = buffer.tobytes()
            self._learn(distinct[fresh], [raw[starts[i]:ends[i]].decode().replace(" ", _SPACE) for i in first[fresh]])
        at = np.searchsorted(self.names, distinct)[inverse]
        take, totals = _runs(self.starts[at], self.sizes[at])
        return self.pieces[take], totals[np.searchsorted(starts, begins)]

    def decode(self, pieces: np.ndarray, begins: np.ndarray) -> list[bytes]:
        """Texts of the piece ids from ``begins[i]`` to ``begins[i + 1]``."""
        take, totals = _runs(self.piece_starts[pieces], self.piece_sizes[pieces])
        raw = self.piece_bytes[take].tobytes()
        return [raw[totals[a] + 1:totals[b]] if b > a else b"" for a, b in zip(begins[:-1], begins[1:])]


def encode_documents(documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text",
                     other_columns: Sequence[str] = ()) -> DataFrame:
    """``id_column``, ``pieces`` (ids), ``n_pieces`` and ``restored``: whether decoding gives the text back.

    ``model_file`` is read on the driver.  Null and empty texts have no pieces.
    A text is not restored only if it contains the mark U+2581, which stands for
    a space, or characters that a vocabulary without byte pieces lacks.  Rows
    with a null id are left out and rows that repeat an id are encoded one by one.
    ``other_columns`` are returned unchanged, the rest is ignored, and the rows of
    a partition keep their order.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Vocabulary(model_file))
    others = documents.select(*other_columns).schema if other_columns else StructType()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for begin, texts in text_chunks(batch.column(1), CHUNK_BYTES):
                pieces, begins = encoder.encode(texts)
                restored = [a == b for a, b in zip(encoder.decode(pieces, begins), texts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(texts)), pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(pieces)),
                                                  pa.array(np.diff(begins)), pa.array(restored, pa.bool_()),
                                                  *(x.slice(begin, len(texts)) for x in batch.columns[2:])],
                                                 ["id", "pieces", "n_pieces", "restored", *other_columns])

    returned = StructType.fromDDL("id long, pieces array<int>, n_pieces long, restored boolean")
    return (id_and_text(documents, id_column, text_column, other_columns).mapInArrow(run, StructType(returned.fields + others.fields))
            .withColumnRenamed("id", id_column))


def decode_documents(encoded: DataFrame, model_file: str, id_column: str = "doc_id", pieces_column: str = "pieces") -> DataFrame:
    """``id_column`` and ``text`` of piece ids; null ids of pieces give the empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            lists = [np.array(x or [], dtype=np.int64) for x in batch.column(1).to_pylist()]
            begins = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
            texts = encoder.decode(np.concatenate([np.zeros(0, dtype=np.int64), *lists]), begins)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([t.decode(errors="replace") for t in texts], pa.string())], ["id", "text"])

    return encoded.selectExpr(f"`{id_column}` as id", f"`{pieces_column}` as pieces").mapInArrow(run, "id long, text string").withColumnRenamed("id", id_column)
