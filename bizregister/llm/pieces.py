"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

All different words of a batch of texts stand in one flat array of symbols. In
each round every word finds the pair of neighbouring symbols with the best
rank among its own, merges that pair wherever it stands, from the left, and the
array is compacted. Words without a pair left are done. The rounds needed are
those of the hardest word, and each works on the words that remain.

Merging all places of a pair at once is exact as long as the merged symbol
cannot form a pair that ranks as well or better. The few symbols that can are
known from the vocabulary; they are merged at one place a round.

The sentencepiece library supplies the vocabulary and the normaliser.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizregister.llm.words import BASE_INVERSE, U64, by_size, mix, powers, prefix_sums

SPACE = "▁"
NO_RANK = np.int32(2**31 - 1)
#: Bytes of text encoded together: more share more words, fewer take less memory (about 50 bytes for each).
BLOCK = 1 << 20


def _ragged(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """first[0], first[0]+1, ... (lengths[0] of them), then first[1], ..."""
    past = np.cumsum(lengths)
    return np.repeat(first - past + lengths, lengths) + np.arange(past[-1] if len(past) else 0)


class PieceCodec:
    """A BPE vocabulary with byte fallback, as lookup tables."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = m = SentencePieceProcessor(model_file=model_path)
        size = m.get_piece_size()
        pieces = [m.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i))]
        self.bytes = np.array([m.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if any(m.is_unused(i) for i in plain) or not all(m.is_byte(int(i)) for i in self.bytes):
            raise ValueError("only BPE models with byte fallback and without unused pieces are supported")
        self.begin, self.end = m.bos_id(), m.eos_id()

        ids = {pieces[i]: i for i in plain}
        for char in sorted({c for i in plain for c in pieces[i]} - ids.keys()):
            ids[char] = len(pieces)  # a symbol that only merges know; alone it falls back to bytes
            pieces.append(char)
        scores = np.array([m.get_score(i) for i in plain])
        ranks = np.full(len(pieces), -1, np.int32)
        ranks[plain] = np.unique(-scores, return_inverse=True)[1]
        pairs = {}
        for i in plain:
            for cut in range(1, len(pieces[i])):
                left, right = ids.get(pieces[i][:cut]), ids.get(pieces[i][cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        self.pairs = pd.Index(np.array(list(pairs), np.int64))
        self.merged = np.array(list(pairs.values()), np.int32)
        self.ranks = ranks
        self.early = np.zeros(len(pieces), bool)  # may form a pair that ranks as well or better
        for side in (self.pairs.to_numpy() >> 32, self.pairs.to_numpy() & 0xFFFFFFFF):
            self.early[side[ranks[self.merged] <= ranks[side]]] = True
        self.known = size
        chars = {ord(p): i for p, i in ids.items() if len(p) == 1}
        self.chars = np.full(0x110000, -1, np.int32)
        self.chars[list(chars)] = list(chars.values())
        self.cuts = not any(SPACE in p.lstrip(SPACE) for p in ids)  # no piece goes on into the next word

        texts = [b"" if m.is_control(i) else bytes([int(pieces[i][3:5], 16)]) if m.is_byte(i)
                 else " ⁇ ".encode() if m.is_unknown(i) else pieces[i].replace(SPACE, " ").encode()
                 for i in range(size)]
        self.texts = pa.array(texts, pa.large_binary())
        self.silent = np.array([not t for t in texts])
        self.spaced = np.array([pieces[i].startswith(SPACE) for i in range(size)])
        self.drops_space = m.decode(m.encode("a")) == "a" and m.encode("a", out_type=str)[0].startswith(SPACE)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair; NO_RANK where the vocabulary has none."""
        at = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        merged = self.merged[at]
        return np.where(at >= 0, self.ranks[merged], NO_RANK), merged

    def merge(self, chars: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words given as code points: all ids, and how many each word has."""
        symbols = self.chars[chars]
        unknown = symbols < 0
        symbols[unknown] = -1 - chars[unknown].astype(np.int32)  # keeps the code point for the fallback
        word = np.arange(len(lengths))
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        rank = np.full(len(symbols), NO_RANK)
        merged = np.zeros(len(symbols), np.int32)
        todo = np.arange(len(symbols) - 1)
        while len(symbols):
            starts = np.cumsum(lengths) - lengths
            last = np.zeros(len(symbols), bool)
            last[starts[1:] - 1] = last[-1] = True
            todo = todo[~last[todo]]
            rank[todo], merged[todo] = self._pair_ranks(symbols[todo], symbols[todo + 1])
            rank[last] = NO_RANK
            best = np.minimum.reduceat(rank, starts)
            over = best == NO_RANK
            if over.any():
                out = np.repeat(over, lengths)
                done.append((word[over], lengths[over], symbols[out]))
                symbols, rank, merged = symbols[~out], rank[~out], merged[~out]
                word, lengths, best = word[~over], lengths[~over], best[~over]
                starts = np.cumsum(lengths) - lengths
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == np.repeat(best, lengths))
            of = np.searchsorted(starts, hit, "right") - 1
            # Of hits that overlap, every other one merges, from the left.
            new = np.append(True, np.diff(hit) > 1)
            run = np.maximum.accumulate(np.where(new, np.arange(len(hit)), 0))
            take = (np.arange(len(hit)) - run) % 2 == 0
            careful = np.zeros(len(lengths), bool)
            careful[of[self.early[merged[hit]]]] = True
            take &= ~careful[of] | np.append(True, np.diff(of) > 0)
            hit, of = hit[take], of[take]
            symbols[hit] = merged[hit]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            at = np.cumsum(keep)[hit] - 1
            symbols, rank, merged = symbols[keep], rank[keep], merged[keep]
            lengths = lengths - np.bincount(of, minlength=len(lengths))
            again = np.zeros(len(symbols), bool)  # a pair here has a new symbol
            again[at] = again[at[at > 0] - 1] = True
            todo = np.flatnonzero(again[:-1])
        if not done:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        word, lengths, symbols = (np.concatenate(x) for x in zip(*done))
        ids, sizes = self._with_bytes(symbols)
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(lengths))]
        order = np.argsort(word)
        lengths = np.diff(ends)[order]
        return ids[_ragged(ends[:-1][order], lengths)], lengths

    def _with_bytes(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters outside the vocabulary by their bytes; also how many ids each symbol gives."""
        sizes = np.ones(len(symbols), np.int64)
        odd = np.flatnonzero((symbols < 0) | (symbols >= self.known))
        if not len(odd):
            return symbols, sizes
        char = [chr(-1 - s) if s < 0 else self._extra(s) for s in symbols[odd].tolist()]
        data = [c.encode() for c in char]
        sizes[odd] = [len(d) for d in data]
        ids = np.repeat(symbols, sizes)
        first = (np.cumsum(sizes) - sizes)[odd]
        ids[_ragged(first, sizes[odd])] = self.bytes[np.frombuffer(b"".join(data), np.uint8)]
        return ids, sizes

    def _extra(self, symbol: int) -> str:
        return chr(int(np.flatnonzero(self.chars == symbol)[0]))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, with begin and end ids, and how many each text has."""
        clean = self.model.normalize(texts) if texts else []
        chars = np.frombuffer("".join(clean).encode("utf-32-le"), np.uint32)
        at = np.append(0, np.cumsum([len(t) for t in clean])).astype(np.int64)
        begins = np.zeros(len(chars) + 1, bool)
        if self.cuts:
            space = chars == ord(SPACE)
            begins[1:-1] = space[1:] & ~space[:-1]
        begins[at] = True
        begins[-1] = False
        starts = np.flatnonzero(begins)
        lengths = np.diff(np.append(starts, len(chars)))
        ids, sizes, which = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(starts):
            sums = prefix_sums(mix(chars.astype(U64) + U64(1)))
            names = (sums[starts + lengths] - sums[starts]) * powers(BASE_INVERSE, len(chars))[starts]
            _, one, which = np.unique(mix(names + lengths.astype(U64)), return_index=True, return_inverse=True)
            ids, sizes = self.merge(chars[_ragged(starts[one], lengths[one])], lengths[one])
        count = sizes[which]
        tokens = np.append(0, np.cumsum(count))[np.searchsorted(starts, at)]
        totals = np.diff(tokens) + 2
        out = np.empty(totals.sum(), np.int32)
        ends = np.cumsum(totals)
        inner = np.ones(len(out), bool)
        inner[ends - 1] = inner[ends - totals] = False
        out[inner] = ids[_ragged((np.cumsum(sizes) - sizes)[which], count)]
        out[ends - totals], out[ends - 1] = self.begin, self.end
        return out, totals

    def decode(self, ids: np.ndarray, totals: np.ndarray) -> pa.Array:
        """The text of each run of ids, as the library's own decoding gives it."""
        ends = np.append(0, np.cumsum(totals))
        data = self.texts.take(pa.array(ids))
        sizes = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(ids) + 1] if len(ids) \
            else np.zeros(1, np.int64)
        first, past = sizes[ends[:-1]].copy(), sizes[ends[1:]]
        raw = memoryview(data.buffers()[2]) if len(ids) and data.buffers()[2] else b""
        if self.drops_space and len(ids):
            heard = np.flatnonzero(~self.silent[ids])
            at = np.searchsorted(heard, ends[:-1])
            has = at < np.searchsorted(heard, ends[1:])
            first[has] += self.spaced[ids[heard[at[has]]]]
        # Byte pieces that are no valid UTF-8, or that a control id keeps apart, are left to the library.
        inner = self.silent[ids]
        inner[ends[:-1][totals > 0]] = inner[ends[1:][totals > 0] - 1] = False
        apart = np.diff(np.append(0, np.cumsum(inner))[ends]) > 0
        out = []
        for i, (a, b) in enumerate(zip(first.tolist(), past.tolist())):
            try:
                text = None if apart[i] else str(raw[a:b], "utf-8") if b > a else ""
            except UnicodeDecodeError:
                text = None
            out.append(self.model.decode(ids[ends[i]:ends[i + 1]].tolist()) if text is None else text)
        return pa.array(out, pa.string())


@cache
def _codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def _encode_rows(name: str, decode: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(SparkFiles.get(name))
        for batch in batches:
            for part in by_size(batch, "text", BLOCK):
                ids, totals = codec.encode([t or "" for t in part["text"].to_pylist()])
                ends = np.append(0, np.cumsum(totals * 4)).astype(np.int32)
                packed = pa.BinaryArray.from_buffers(pa.binary(), len(totals), [
                    None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
                texts = [codec.decode(ids, totals)] if decode else []
                yield pa.RecordBatch.from_arrays([part["id"], packed, *texts], ["id", "ids", "decoded"][:2 + decode])
    return rows


def _decode_rows(name: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(SparkFiles.get(name))
        for batch in batches:
            for part in by_size(batch, "ids", BLOCK):
                ids = part["ids"].to_pylist()
                totals = np.array([len(x or b"") // 4 for x in ids], np.int64)
                text = codec.decode(np.frombuffer(b"".join(x or b"" for x in ids), "<u4").astype(np.int64), totals)
                yield pa.RecordBatch.from_arrays([part["id"], part["ids"], text], ["id", "ids", "decoded"])
    return rows


def _ship(df: DataFrame, model_path: str) -> str:
    """Send the model file to every executor; returns its name there."""
    df.sparkSession.sparkContext.addFile(model_path)
    return model_path.rstrip("/").rpartition("/")[2]


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                  decode: bool = False) -> DataFrame:
    """Encode each whole text with a SentencePiece BPE model.

    Returns one row per input row: the id and ``ids``, the token ids with begin
    and end ids as little-endian unsigned 32-bit integers. A null text is
    encoded as an empty one. ``decode`` adds ``decoded``, the text that the ids
    give again, in the same pass and the same Python process.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_encode_rows(_ship(docs, model_path), decode),
                            f"id {kind}, ids binary" + ", decoded string" * decode).withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each row's packed token ids. Null ids give an empty text."""
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_decode_rows(_ship(encoded, model_path)), f"id {kind}, ids binary, decoded string") \
        .withColumnRenamed("id", id_col)
