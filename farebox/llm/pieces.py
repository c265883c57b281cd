"""SentencePiece encoding and decoding by backtracking over longest matches.

Byte-pair merging has one result for a text: the sequence of pieces in which
every two neighbours, merged again from their characters, come out as the same
two pieces. So a text is encoded from left to right: at each position an
Aho-Corasick automaton names the pieces that start there, the longest compatible
one is taken, and where none is left the position is marked as failed and the
last piece is taken back. Text is first cut into words and runs of other signs,
which no piece spans, and the encodings of words are remembered.

Null text counts as empty: its encoding is the begin and end ids alone. Any
string can be encoded; characters without a piece become byte pieces.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from farebox.llm.batches import map_texts
from farebox.llm.corpus import read_table, tokenizer_file, whole_text

MODEL = "piece_bpe_32k.model"
BLANK = "▁"
NEVER = float("-inf")
#: Text is cut here before encoding: blanks with a Latin word or number, blanks with other signs, blanks at the end.
WORDS = f"{BLANK}*[0-9A-Za-zÀ-ɏ]+|{BLANK}*[^0-9A-Za-zÀ-ɏ{BLANK}]+|{BLANK}+"
#: Words whose encodings a worker remembers.
WORDS_KEPT = 600_000
#: Neighbours that a worker remembers as compatible or not.
PAIRS_KEPT = 1_000_000
#: Characters that the automaton reads ahead.
STRIDE = 4096


class PieceCodec:
    """Encoder and decoder of a byte-pair SentencePiece model with byte pieces and no text normalisation."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.begin, self.end = model.bos_id(), model.eos_id()
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i)}
        self.byte_ids = {int(model.id_to_piece(i)[3:-1], 16): i for i in range(size) if model.is_byte(i)}
        normal = [i for i in range(size) if i not in special and not model.is_byte(i)]
        self.ids = {model.id_to_piece(i): i for i in normal}
        self.names = {i: piece for piece, i in self.ids.items()}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.bytes_of = [b""] * size
        for i in normal:
            self.bytes_of[i] = self.names[i].replace(BLANK, " ").encode()
        for value, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([value])
        self.bytes_of[model.unk_id()] = " ⁇ ".encode()
        self.blanks = max((n for n in range(1, self.longest + 1) if BLANK * n in self.ids), default=1)
        if any(len(re.findall(WORDS, piece)) > 1 for piece in self.ids):
            raise ValueError("a piece of this model spans words")
        spelled = [piece for piece in self.ids if not piece.startswith(BLANK * 2)]
        self.automaton = ahocorasick.Automaton()
        for piece in spelled:
            self.automaton.add_word(piece, (len(piece), self.ids[piece]))
        self.automaton.make_automaton()
        starts = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), None) for piece in spelled}
        #: By id: the next shorter piece that starts a piece, as (length, id).
        self.shorter = {self.ids[piece]: start and (len(start), self.ids[start]) for piece, start in starts.items()}
        self.letters = {piece for piece in self.ids if len(piece) == 1}
        letters = "".join(map(re.escape, self.letters))
        self.known = re.compile(f"[{letters}]+|[^{letters}]+")
        self.pairs: dict[tuple, bool] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, text: str) -> list[int]:
        """The pieces of a short text by merging: the best-scored neighbours first, of equals the leftmost."""
        parts, score = list(text), self.scores.get
        joins = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while joins and (best := max(joins)) > NEVER:
            at = joins.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joins[at]
            if at:
                joins[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(joins):
                joins[at] = score(parts[at] + parts[at + 1], NEVER)
        return [self.ids[part] for part in parts]

    def compatible(self, left: int | None, right: int) -> bool:
        """Whether two neighbours (or a first piece alone) come out the same when merged again."""
        same = self.pairs.get((left, right))
        if same is None:
            before = [] if left is None else [left]
            same = self.merge("".join(self.names[i] for i in [*before, right])) == [*before, right]
            if len(self.pairs) >= PAIRS_KEPT:
                self.pairs.clear()
            self.pairs[left, right] = same
        return same

    def longest_matches(self, text: str, block: int) -> dict[int, tuple[int, int]]:
        """By start within one stride of the text: the longest piece there, as (length, id)."""
        found = self.automaton.iter(text, block * STRIDE, min(len(text), (block + 1) * STRIDE + self.longest))
        return {last - match[0] + 1: match for last, match in found}

    def encode_run(self, text: str) -> list[int]:
        """The pieces of a run of characters that all have pieces and no two blanks."""
        ids: list[int | None] = [None]
        ends, failed, size = [0], bytearray(len(text) + 1), len(text)
        block, longest, pairs, shorter = -1, {}, self.pairs, self.shorter
        at = 0
        while at < size:
            if at // STRIDE != block:
                block = at // STRIDE
                longest = self.longest_matches(text, block)
            last, match = ids[-1], longest[at]
            while match:
                length, piece = match
                if not failed[at + length] and (pairs.get((last, piece)) or self.compatible(last, piece)):
                    ids.append(piece)
                    at += length
                    ends.append(at)
                    break
                match = shorter[piece]
            else:
                failed[at] = 1
                ids.pop()
                ends.pop()
                at = ends[-1]
        return ids[1:]

    def encode_word(self, word: str) -> bytes:
        """Ids, 4 bytes each, of a word with the blanks before it, or of blanks at the end of a text."""
        bare = word.lstrip(BLANK)
        before = len(word) - len(bare)
        head = BLANK if bare and before else ""
        ids: list[int] = []
        for run in self.known.findall(head + bare):
            ids += self.encode_run(run) if run[0] in self.letters else [self.byte_ids[b] for b in run.encode()]
        # All runs of blanks have one score, the lowest: they merge last and from the left.
        before -= len(head)
        if head and before and ids[0] == self.ids[BLANK]:
            before, ids = before + 1, ids[1:]
        full = max(0, before // self.blanks - 1)
        blanks = [self.ids[BLANK * self.blanks]] * full + self.merge(BLANK * (before - full * self.blanks))
        return np.array(blanks + ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """All ids as little-endian unsigned 32-bit integers, with begin and end."""
        words, known = re.findall(WORDS, BLANK + text.replace(" ", BLANK)) if text else [], self.words
        parts = [np.array([self.begin], "<u4").tobytes()]
        for word in words:
            ids = known.get(word)
            if ids is None:
                if len(known) >= WORDS_KEPT:
                    known.clear()
                ids = self.encode_word(word)
                if len(word) < 64:
                    known[word] = ids
            parts.append(ids)
        parts.append(np.array([self.end], "<u4").tobytes())
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        """The text of ids; the blank before the first word goes, control ids have no text."""
        data = b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return data.removeprefix(b" ").decode(errors="replace")


@lru_cache(2)
def codec(model_file: str) -> PieceCodec:
    """The codec of a model, loaded once for each worker."""
    return PieceCodec(model_file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (begin and end included) and ``decoded`` text of every row."""

    def start():
        pieces = codec(model_file)

        def encode(texts: list[str]) -> list[pa.Array]:
            ids = [pieces.encode(text) for text in texts]
            lists = pa.array([np.frombuffer(x, "<u4").astype("int32") for x in ids], pa.list_(pa.int32()))
            return [lists, pa.array([pieces.decode(x) for x in ids], pa.string())]

        return encode

    return map_texts(docs.select("doc_id", whole_text(docs["text"]).alias("text")), "ids array<int>, decoded string", start)


def digest_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the digests of the ids and of the decoded text of every row."""

    def start():
        pieces = codec(model_file)

        def encode(texts: list[str]) -> list[pa.Array]:
            ids = [pieces.encode(text) for text in texts]
            return [
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(pieces.decode(x).encode()).hexdigest() for x in ids], pa.string()),
            ]

        return encode

    added = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs.select("doc_id", whole_text(docs["text"]).alias("text")), added, start)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digests of every document's encoding, begin and end included, and of the text decoded from it."""
    return digest_documents(read_table(spark, data_dir, "documents"), tokenizer_file(MODEL))
