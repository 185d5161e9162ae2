"""SentencePiece BPE: documents to piece ids by a published model, and back.

Merging neighbours by score gives each prefix of a text one last piece, whatever follows.
The encoder therefore walks a text once: an automaton finds the pieces that end at each
character, and the one that the piece before it leaves alone is the prefix's last piece.
Going back from the end of the text through these last pieces recovers all ids.
"""

from __future__ import annotations

import codecs
import os
import re
import struct
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.llm.batches import bounded

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"         # stands for a blank within pieces
NEVER = 1 << 60          # rank of pairs that don't merge
CACHED_WORDS = 300_000   # distinct words whose ids a task remembers; it starts afresh beyond that

codecs.register_error("replace-each-byte", lambda error: ("\ufffd", error.start + 1))


class Pieces:
    """The pieces of a BPE model and the order in which they merge."""

    def __init__(self, path: str | None = None):
        """Read a model file; by default the one in TOKENIZER_DIR."""
        model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
        self.texts = [model.id_to_piece(i) for i in range(model.vocab_size())]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(model.vocab_size())]
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        own = set(self.byte_ids)
        self.ids = {text: i for i, text in enumerate(self.texts) if i not in own and not special[i]}
        self.ranks = {text: -model.get_score(i) for text, i in self.ids.items()}
        joined = [text for text in self.ids if BLANK in text.lstrip(BLANK)]
        if joined or len(own) < 256 or model.normalize(" Ａ  b ") != f"{BLANK * 2}Ａ{BLANK * 2}b{BLANK}":
            raise ValueError("only models with byte pieces, plain text and pieces within words are supported")
        self.specials = {i for i, odd in enumerate(special) if odd}

    @cached_property
    def table(self) -> PrefixTable:
        return PrefixTable(self)

    @cached_property
    def spellings(self) -> pa.Array:
        """What each id stands for in a decoded text; control pieces stand for nothing."""
        out = [text.replace(BLANK, " ").encode() for text in self.texts]
        for byte, i in enumerate(self.byte_ids):
            out[i] = bytes([byte])
        for i in self.specials:
            out[i] = b""
        return pa.array(out, pa.large_binary())


class PrefixTable(dict):
    """Ids of each word met so far as little-endian 32-bit integers."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.texts, self.ids, self.ranks, self.byte_ids = pieces.texts, pieces.ids, pieces.ranks, pieces.byte_ids
        self.apart: dict[int, bool] = {}
        self.growth: dict[int, tuple] = {}
        self.automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            if self._history(i)[0] is not None:
                self.automaton.add_word(text, (i, len(text)))
        self.automaton.make_automaton()
        self.longest = max(map(len, self.ids))
        # No piece goes on after a word's end, and characters without a piece stand alone.
        known = "".join(map(re.escape, sorted({c for text in self.ids for c in text} - {BLANK})))
        self.parts = re.compile(f"{BLANK}*[{known}]+|{BLANK}+|.", re.DOTALL).findall
        self.words = re.compile(f"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n" if "\n" not in known else f"{BLANK}*[^{BLANK}]+|{BLANK}+").findall

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts; each starts with a blank of its own unless it is empty."""
        words = [self.words(BLANK + text.replace(" ", BLANK)) if text else [] for text in texts]
        if len(self) > CACHED_WORDS:
            self.clear()
        self._learn({word for own in words for word in own if word not in self})
        return [b"".join([self[word] for word in own]) for own in words]

    def _learn(self, words: set[str]) -> None:
        """Work out new words in order, so that each starts from the prefixes it shares with the one before."""
        apart, iterate = self.apart, self.automaton.iter
        before, last = "", [(0, 0)]  # the last piece of each prefix of the word before, and its length
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            before = word
            del last[shared + 1:]
            last += [None] * (len(word) - shared)
            for end, found in iterate(word, max(0, shared + 1 - self.longest)):
                if end < shared or last[end + 1]:
                    continue
                start = end + 1 - found[1]
                if start:
                    if not last[start]:
                        continue
                    pair = last[start][0] << 32 | found[0]
                    stays = apart.get(pair)
                    if stays is None:
                        stays = apart[pair] = self._stay_apart(last[start][0], found[0])
                    if not stays:
                        continue
                last[end + 1] = found
            if None in last:
                self[word] = b"".join(map(self._part, self.parts(word)))
            else:
                self[word] = self._back(last)

    def _part(self, part: str) -> bytes:
        """Ids of a stretch of known characters, or of one without a piece."""
        if len(part) == 1 and part not in self.ids:
            return np.array([self.byte_ids[byte] for byte in part.encode()], dtype="<u4").tobytes()
        if part not in self:
            self._learn({part})
        return self[part]

    @staticmethod
    def _back(last: list[tuple[int, int]]) -> bytes:
        """The ids of a text, found from its end through the last pieces of its prefixes."""
        ids, at = [], len(last) - 1
        while at:
            piece, size = last[at]
            ids.append(piece)
            at -= size
        return struct.pack(f"<{len(ids)}I", *ids[::-1])

    def _history(self, piece: int) -> tuple:
        """Ranks of the merges that build a piece, with its first and last part before each.

        A piece that merging its characters doesn't give has no history.
        """
        if piece not in self.growth:
            parts, ranks, firsts, lasts = list(self.texts[piece]), [], [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    break
                ranks.append(rank)
                firsts.append(parts[0])
                lasts.append(parts[-1])
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            whole = len(parts) == 1
            self.growth[piece] = (ranks + [NEVER], firsts + parts, lasts + parts) if whole else (None, None, None)
        return self.growth[piece]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the characters of both pieces gives these two again.

        Each piece grows as it does alone until a merge across their border comes first;
        of equal ranks the leftmost merges.
        """
        left_ranks, _, ends = self._history(left)
        right_ranks, starts, _ = self._history(right)
        i = j = 0
        while True:
            across = self.ranks.get(ends[i] + starts[j], NEVER)
            if across < left_ranks[i] and across <= right_ranks[j] and across < NEVER:
                return False
            if left_ranks[i] == right_ranks[j] == NEVER:
                return True
            if left_ranks[i] <= right_ranks[j]:
                i += 1
            else:
                j += 1


def encode(docs: DataFrame, pieces: Pieces, text_col: str = "text", ids_col: str = "tokens") -> DataFrame:
    """Add the piece ids of each whole text as an array of integers.

    No begin or end ids are added, and nothing is sampled. Null and empty texts have no
    ids. All rows and other columns stay as they are; a column named like ``ids_col`` is
    replaced.
    """
    docs = docs.drop(ids_col) if ids_col != text_col else docs
    schema = docs.withColumn(ids_col, F.array().cast("array<int>")).schema
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value.table  # stays with the Python process for its next tasks
        for batch in bounded(batches, at, pc.binary_length):
            coded = table.encode(batch.column(at).to_pylist())
            ends = np.cumsum([0, *(len(c) // 4 for c in coded)], dtype=np.int32)
            ids = pa.array(np.frombuffer(b"".join(coded), dtype="<i4"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), ids)],
                                             names=schema.names)

    return docs.mapInArrow(add, schema)


def decode(tokens: DataFrame, pieces: Pieces, ids_col: str = "tokens", text_col: str = "decoded") -> DataFrame:
    """Add the text of each row's ids; null id lists give an empty text.

    The blank that encoding put before a text is taken off again. Bytes that form no
    character become U+FFFD each, control ids give nothing, and an id that the model
    lacks is an error. A column named like ``text_col`` is replaced.
    """
    tokens = tokens.drop(text_col)
    schema = tokens.withColumn(text_col, F.lit("")).schema
    at = tokens.columns.index(ids_col)
    shared = tokens.sparkSession.sparkContext.broadcast(pieces)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, at, pc.list_value_length):
            texts = pa.array(decoded_texts(batch.column(at), shared.value), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=schema.names)

    return tokens.mapInArrow(add, schema)


def decoded_texts(lists: pa.ListArray, pieces: Pieces) -> list[str]:
    """Texts of lists of ids: all pieces laid end to end, cut where a list ends."""
    ids, ends = lists.flatten(), np.cumsum([0, *pc.list_value_length(lists).fill_null(0).to_pylist()])
    spelled = pieces.spellings.take(ids)
    _, offsets, data = spelled.buffers()
    edges, data = np.frombuffer(offsets, dtype=np.int64)[:len(ids) + 1], memoryview(data or b"")
    texts = []
    for low, high in zip(ends[:-1].tolist(), ends[1:].tolist()):
        while low < high and ids[low].as_py() in pieces.specials:
            low += 1
        added = low < high and pieces.texts[ids[low].as_py()].startswith(BLANK)
        texts.append(str(data[edges[low] + added:edges[high]], "utf-8", "replace-each-byte"))
    return texts


def corpus_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Id counts and digests of every document, encoded and decoded again."""
    pieces = Pieces()
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    coded = encode(docs, pieces).select(
        "doc_id", "tokens", F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"))
    return decode(coded, pieces).select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "ids_sha256",
                                        F.sha2("decoded", 256).alias("decoded_sha256"))
