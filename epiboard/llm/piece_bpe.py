"""Encoding and decoding of text with a SentencePiece BPE model.

Words are merged together in rounds on flat numpy arrays: each round finds
every word's best-scored pair of neighbouring symbols with one segmented
minimum, merges its occurrences from the left, and compacts the arrays. Words
without a pair left drop out. Each Python worker keeps the ids of words that it
has merged, so a word costs its rounds once.

A word here is a stretch of text that no piece of the vocabulary reaches
across, so words can be merged apart from each other.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from epiboard.llm.columns import WordIds, add_columns

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max


class PieceModel:
    """Merge tables and word ids of one model.

    Supported are BPE models with byte fallback, a dummy prefix and no text
    normalisation; any other model is refused with a ValueError.
    """

    def __init__(self, content: bytes):
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(content)
        trainer, normalizer = model.trainer_spec, model.normalizer_spec
        kind = model.SentencePiece
        plain = (normalizer.name == "identity" and normalizer.add_dummy_prefix
                 and not normalizer.remove_extra_whitespaces and normalizer.escape_whitespaces)
        if (trainer.model_type != trainer.BPE or not trainer.byte_fallback or not plain
                or trainer.treat_whitespace_as_suffix
                or any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in model.pieces)):
            raise ValueError("not a BPE model with byte fallback and identity normalisation")
        self.bos, self.eos = trainer.bos_id, trainer.eos_id
        self.size = len(model.pieces)
        self.surface = []
        self.byte_ids = np.zeros(256, np.int32)
        pieces, scores = {}, {}
        for number, piece in enumerate(model.pieces):
            surface = b""
            if piece.type == kind.NORMAL:
                pieces[piece.piece], scores[number] = number, piece.score
                surface = piece.piece.replace(SPACE, " ").encode()
            elif piece.type == kind.BYTE:
                value = int(piece.piece[1:-1], 16)
                self.byte_ids[value] = number
                surface = bytes([value])
            elif piece.type == kind.UNKNOWN:
                surface = trainer.unk_surface.encode()
            self.surface.append(surface)
        self.spaced = {number for piece, number in pieces.items() if piece[0] == SPACE}
        self.pieces, self.scores = pieces, scores

    @functools.cached_property
    def known(self) -> WordIds:
        """Ids of known words. The merge tables are built here, as decoding needs none."""
        self._build_pairs(self.pieces, self.scores)
        self._build_splitter(self.pieces)
        return WordIds(self._word_ids)

    def _build_pairs(self, pieces: dict[str, int], scores: dict[int, float]) -> None:
        # Symbols are piece ids, or size + code point for other characters.
        self.char_symbol = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, number in pieces.items():
            if len(piece) == 1:
                self.char_symbol[ord(piece)] = number
        ordered = {score: rank for rank, score in enumerate(sorted(set(scores.values()),
                                                                   reverse=True))}
        rank_of = {number: ordered[score] for number, score in scores.items()}
        self.span = self.size + 0x110000
        # In these ranks merging one occurrence can change what comes next:
        # pieces that share a score, and pieces that are part of a better one.
        one_by_one = np.bincount(list(rank_of.values()), minlength=len(ordered)) > 1
        rows = []
        for piece, number in pieces.items():
            rank = rank_of[number]
            for cut in range(1, len(piece)):
                sides = []
                for side in (piece[:cut], piece[cut:]):
                    symbol = pieces.get(side)
                    if symbol is None and len(side) == 1:
                        symbol = self.size + ord(side)
                    sides.append(symbol)
                if None in sides:
                    continue
                rows.append((sides[0] * self.span + sides[1], rank, number))
                for side, text in zip(sides, (piece[:cut], piece[cut:])):
                    if len(text) > 1 and rank < rank_of[side]:
                        one_by_one[rank_of[side]] = True
        table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)
        self.pair_keys = np.append(table[:, 0], np.iinfo(np.int64).max)
        self.pair_rank = np.append(table[:, 1], NO_PAIR).astype(np.int32)
        self.pair_piece = np.append(table[:, 2], 0)
        self.one_by_one = one_by_one

    def _build_splitter(self, pieces: dict[str, int]) -> None:
        inner = {char for piece in pieces if len(piece) > 1 for char in piece} - {SPACE}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("a piece reaches across white space")
        joined = "".join(map(re.escape, sorted(inner)))
        self.words = re.compile(f"{SPACE}*[{joined}]+|{SPACE}+|[^{joined}{SPACE}]").findall
        # White space alone merges from the left into the longest blank piece
        # again and again, so long runs are cut into such pieces beforehand.
        blank = max((len(piece) for piece in pieces if not piece.strip(SPACE)), default=1)
        merged, _ = self._merge([SPACE * (2 * blank + 1)])
        whole = pieces.get(SPACE * blank)
        self.blank = blank if merged.tolist()[:2] == [whole, whole] else 0
        self.long_blank = SPACE * (2 * blank + 1)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left * self.span + right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_rank[at], NO_PAIR), self.pair_piece[at]

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all words and the number of the word each belongs to."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbol = self.char_symbol[codes]
        word = np.repeat(np.arange(len(words)), list(map(len, words)))
        rank, piece = np.full(len(symbol), NO_PAIR, np.int32), np.zeros(len(symbol), np.int64)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside], piece[inside] = self._pairs(symbol[inside], symbol[inside + 1])
        done = []
        while len(symbol):
            start = np.flatnonzero(np.diff(word, prepend=-1))
            size = np.diff(start, append=len(word))
            best = np.repeat(np.minimum.reduceat(rank, start), size)
            ended = best == NO_PAIR
            if ended.any():
                done.append((symbol[ended], word[ended]))
                going = ~ended
                symbol, word, rank, piece, best = (x[going] for x in (symbol, word, rank, piece, best))
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == best)
            # Of overlapping pairs (a run of one symbol) every other one merges.
            count = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, count, 0))
            later = np.diff(word[at], prepend=-1) == 0
            at = at[((count - run) % 2 == 0) & ~(later & self.one_by_one[rank[at]])]
            symbol[at] = piece[at]
            kept = np.ones(len(symbol), bool)
            kept[at + 1] = False
            symbol, word, rank, piece = (x[kept] for x in (symbol, word, rank, piece))
            at = at - np.arange(len(at))
            at = np.concatenate([at, at[at > 0] - 1])
            rank[at] = NO_PAIR
            at = at[at + 1 < len(word)]
            at = at[word[at] == word[at + 1]]
            rank[at], piece[at] = self._pairs(symbol[at], symbol[at + 1])
        return (np.concatenate([x for x, _ in done] or [np.zeros(0, np.int64)]),
                np.concatenate([x for _, x in done] or [np.zeros(0, np.int64)]))

    def _spell_out(self, symbol: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters outside the vocabulary by their bytes' pieces."""
        outside = symbol >= self.size
        if not outside.any():
            return symbol, word
        chars, which = np.unique(symbol[outside] - self.size, return_inverse=True)
        spelt = [chr(char).encode() for char in chars]
        table = np.array([list(text.ljust(4, b"\0")) for text in spelt])
        count = np.ones(len(symbol), np.int64)
        count[outside] = np.array([len(text) for text in spelt])[which]
        row = np.zeros(len(symbol), np.int64)
        row[outside] = which
        first = np.repeat(np.cumsum(count) - count, count)
        symbol, word, row, outside = (np.repeat(x, count) for x in (symbol, word, row, outside))
        nth = np.arange(len(symbol)) - first
        return np.where(outside, self.byte_ids[table[row, np.where(outside, nth, 0)]], symbol), word

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        symbol, word = self._spell_out(*self._merge(words))
        begin = np.flatnonzero(np.diff(word, prepend=-1))
        start = np.zeros(len(words), np.int64)
        start[word[begin]] = begin
        return symbol, start, np.bincount(word, minlength=len(words))

    def _split(self, text: str) -> list[str]:
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE)
        if not self.blank or self.long_blank not in text:
            return self.words(text)
        words = []
        for word in self.words(text):
            extra = max(0, (len(word) - len(word.lstrip(SPACE)) - 1) // self.blank - 1)
            words += [SPACE * self.blank] * extra + [word[extra * self.blank:]]
        return words

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin and end."""
        known = self.known
        ids, bounds = known.encode([self._split(text or "") for text in texts])
        ids = np.insert(ids, np.repeat(bounds, 2)[1:-1],
                        np.tile(np.array([self.bos, self.eos], np.int32), len(texts)))
        return ids, bounds + 2 * np.arange(len(bounds))

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that are no UTF-8 become U+FFFD each."""
        text = b"".join(map(self.surface.__getitem__, ids))
        if text[:1] == b" " and next(filter(self.surface.__getitem__, ids)) in self.spaced:
            text = text[1:]
        return text.decode(errors="each_byte")


def _replace_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


@functools.lru_cache(maxsize=2)
def load_model(content: bytes) -> PieceModel:
    """The model of a file's content, built once in each Python worker."""
    import codecs
    codecs.register_error("each_byte", _replace_each_byte)
    return PieceModel(content)


def encode_pieces(df: DataFrame, model_file: str, text: str = "text",
                  ids: str = "piece_ids", decoded: str | None = None) -> DataFrame:
    """Add ``ids``: the text's piece ids between the begin and the end id.

    A null or empty text has only those two ids. ``decoded`` names a further
    column for the text that the ids decode to.
    """
    with open(model_file, "rb") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())
    added = StructType([StructField(ids, ArrayType(IntegerType(), False), False)])
    if decoded:
        added.add(decoded, StringType())

    def compute(texts: pa.Array) -> list[pa.Array]:
        loaded = load_model(model.value)
        flat, bounds = loaded.encode(texts.to_pylist())
        result = [pa.ListArray.from_arrays(
            pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()),
            type=pa.list_(pa.field("element", pa.int32(), False)))]
        if decoded:
            result.append(pa.array([loaded.decode(flat[a:b].tolist())
                                    for a, b in zip(bounds, bounds[1:])], pa.string()))
        return result

    return add_columns(df, text, added, compute)


def decode_pieces(df: DataFrame, model_file: str, ids: str = "piece_ids",
                  text: str = "decoded") -> DataFrame:
    """Add ``text``: what the piece ids stand for; null where the ids are null."""
    with open(model_file, "rb") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())
    added = StructType([StructField(text, StringType())])

    def compute(rows: pa.Array) -> list[pa.Array]:
        decode = load_model(model.value).decode
        return [pa.array((None if row is None else decode(row) for row in rows.to_pylist()),
                         pa.string())]

    return add_columns(df, ids, added, compute)
