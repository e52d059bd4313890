"""SentencePiece BPE encoding by an agenda of symbol pairs, and decoding."""

from __future__ import annotations

import hashlib
import heapq
import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrow_text import map_slices
from cohortwise.llm.word_cache import WordCache

SPACE = "▁"
#: Runs of spaces with the word after them. No piece spans two such parts, or a line break.
PART = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class PieceAgenda:
    """The pieces of a merge-type model with byte fallback, and their scores.

    A word starts as single characters. All neighbouring pairs that form a piece
    wait in an agenda, best score first and leftmost among equals; each pair taken
    from it is merged if both sides still stand, and the new symbol's pairs join it.
    """

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.bytes = {int(library.id_to_piece(i)[3:5], 16): i for i in ids if library.is_byte(i)}
        plain = [i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.pieces = {library.id_to_piece(i): (-library.get_score(i), i) for i in plain}
        if len(self.bytes) != 256 or any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.pieces):
            raise ValueError("only models with byte fallback whose pieces stay within a word are supported")
        self.said = {i: p.replace(SPACE, " ").encode() for p, (_, i) in self.pieces.items()} | {i: bytes([b]) for b, i in self.bytes.items()}

    def encode_part(self, part: str) -> list[int]:
        pieces = self.pieces
        if part in pieces and len(part) == 1:
            return [pieces[part][1]]
        symbols: list[str] = list(part)
        after = [*range(1, len(part)), -1]
        before = [*range(-1, len(part) - 1)]
        agenda = [(pieces[pair][0], i, pair) for i in range(len(part) - 1) if (pair := part[i: i + 2]) in pieces]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if right < 0 or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue  # one side has merged elsewhere
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following >= 0:
                before[following] = left
                if (new := pair + symbols[following]) in pieces:
                    heapq.heappush(agenda, (pieces[new][0], left, new))
            if (previous := before[left]) >= 0 and (new := symbols[previous] + pair) in pieces:
                heapq.heappush(agenda, (pieces[new][0], previous, new))
        out: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in pieces:
                out.append(pieces[symbol][1])
            else:
                out += [self.bytes[b] for b in symbol.encode()]
        return out

    def parts(self, text: str) -> list[str]:
        """A text's independent parts, after the model's leading space."""
        return PART.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def decode(self, ids: list[int]) -> bytes:
        """The UTF-8 bytes that ids stand for, with the leading space."""
        return b"".join(map(self.said.__getitem__, ids))


def encode_and_decode(df: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text with a SentencePiece BPE model, and decode the ids again.

    model: the content of the model file. Returns one row per input row: id_col,
    n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256
    (of the decoded text). A null or empty text has no ids. Other columns are left
    out, so their names can't clash; null and repeated ids pass through.

    In each batch one text is also encoded and decoded by the sentencepiece
    library; a difference, as a model with its own normalisation rules would
    cause, stops the job.
    """
    def make():
        agenda = PieceAgenda(model)
        cache = WordCache(400_000)

        def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column("text").fill_null("").to_pylist()
            cut = [agenda.parts(t) for t in texts]
            cache.make_room()
            if new := list({p for parts in cut for p in parts if p not in cache}):
                found = map(agenda.encode_part, new)
                cache.add(new, ((len(ids), ",".join(map(str, ids)), agenda.decode(ids)) for ids in found))
            rows = []
            checked = False
            for text, parts in zip(texts, cut):
                known = [cache[p] for p in parts]
                ids = ",".join([k[1] for k in known])
                decoded = b"".join([k[2] for k in known])[1:]
                if text and not checked:
                    theirs = agenda.library.encode(text)
                    if ids != ",".join(map(str, theirs)) or decoded != agenda.library.decode(theirs).encode():
                        raise ValueError("the sentencepiece library encodes or decodes a text differently with this model")
                    checked = True
                rows.append((sum([k[0] for k in known]), hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            counts, ids, texts = zip(*rows) if rows else ((), (), ())
            return pa.record_batch({"id": batch.column("id"), "n_tokens": pa.array(counts, pa.int64()),
                                    "ids_sha256": pa.array(ids, pa.string()), "decoded_sha256": pa.array(texts, pa.string())})

        return encode

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_slices(rows, make, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)
