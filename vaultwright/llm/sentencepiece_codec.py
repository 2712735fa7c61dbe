"""SentencePiece encoding that keeps, for every piece, its span of bytes in the original text."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from vaultwright.llm.frames import carried, inner_name, restored, small_batches

SPACE = "▁"
SPACE_BYTES = SPACE.encode()
#: A run of spaces with the word after it; no piece crosses into the next one.
SEGMENT = re.compile(r" *[^ ]+| +")


class CharacterMap:
    """The model's compiled character map: a double-array trie and its replacement texts."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.texts = blob[4 + size:]

    def longest_prefix(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Bytes consumed and their replacement for the longest rule that matches at ``start``."""
        if not self.units:
            return None
        node, found = 0, None
        node ^= self._offset(self.units[0])
        for i in range(start, len(text)):
            node ^= text[i]
            if node >= len(self.units) or self.units[node] & 0x800000FF != text[i]:
                break
            unit = self.units[node]
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                at = self.units[node] & 0x7FFFFFFF
                found = i + 1 - start, self.texts[at:self.texts.index(b"\0", at)]
        return found

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)


@dataclass
class Encoding:
    """Token ids and, in UTF-8 bytes of the original text, where each piece begins and ends."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class OffsetEncoder:
    """Encodes as the sentencepiece library does and projects pieces onto the source bytes."""

    def __init__(self, model: bytes, cached_segments: int = 60_000):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = proto.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.piece_bytes = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces], "int32")
        self.unknown = self.processor.unk_id()
        self.space_id = self.processor.piece_to_id(SPACE)
        plain = not self.map.units and self.rules.add_dummy_prefix and not self.rules.remove_extra_whitespaces
        # Words can be encoded one by one if no piece holds a space after another character.
        self.by_segment = (plain and self.rules.escape_whitespaces and self.space_id != self.unknown
                           and not proto.trainer_spec.treat_whitespace_as_suffix
                           and not any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
                           and not any(p.type == p.USER_DEFINED for p in proto.pieces))
        self.segment = lru_cache(cached_segments)(self._segment)

    def _lengths(self, text: str, ids: list[int]) -> np.ndarray:
        """Normalised bytes that each piece covers; an unknown piece shows its own surface."""
        lengths = self.piece_bytes[np.array(ids, "int64")] if ids else np.zeros(0, "int32")
        if self.unknown in ids:
            surfaces = self.processor.encode(text, out_type=str)
            lengths = np.where(np.array(ids) == self.unknown, [len(s.encode()) for s in surfaces], lengths)
        return lengths.astype("int32")

    def _segment(self, segment: str) -> tuple[bytes, bytes]:
        """A segment's ids and piece lengths as packed integers. It starts with a space,
        which the library adds by itself, so the rest is handed over."""
        ids = [self.space_id] if segment == " " else self.processor.encode(segment[1:])
        lengths = self._lengths(segment[1:], ids) if segment != " " else self.piece_bytes[ids]
        return np.array(ids, "int32").tobytes(), lengths.tobytes()

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text as the model sees it, and for each of its bytes the byte it came from.

        The alignment has one entry more than the text: the end of the source.
        """
        source = text.encode()
        if not source:
            return b"", np.zeros(1, "int32")
        space = SPACE_BYTES if self.rules.escape_whitespaces else b" "
        if not self.map.units and not self.rules.remove_extra_whitespaces:
            raw = np.frombuffer(source, "uint8")
            width = np.where(raw == 32, len(space), 1)
            origin = np.repeat(np.arange(len(raw), dtype="int32"), width)
            out = source.replace(b" ", space)
        else:
            pieces, spots, i = [], [], 0
            while i < len(source):
                n = 1 if source[i] < 0x80 else 2 if source[i] < 0xE0 else 3 if source[i] < 0xF0 else 4
                used, new = self.map.longest_prefix(source, i) or (n, source[i:i + n])
                for c in new.decode():
                    pieces.append(c)
                    spots.append(i)
                i += used
            if self.rules.remove_extra_whitespaces:
                keep = [k for k, c in enumerate(pieces) if c != " " or (k and pieces[k - 1] != " ")]
                while keep and pieces[keep[-1]] == " ":
                    keep.pop()
                pieces, spots = [pieces[k] for k in keep], [spots[k] for k in keep]
            encoded = [space if c == " " else c.encode() for c in pieces]
            origin = np.repeat(np.array(spots, "int32"), [len(c) for c in encoded])
            out = b"".join(encoded)
        if self.rules.add_dummy_prefix and out:
            out, origin = space + out, np.concatenate([np.full(len(space), origin[0], "int32"), origin])
        return out, np.append(origin, np.int32(len(source)))

    def encode(self, text: str | None) -> Encoding:
        """Ids and source spans of a whole text; null counts as empty.

        The space that the model puts before a text has no source, so a piece
        made only of it has an empty span.
        """
        text = text or ""
        if self.by_segment:
            found = list(map(self.segment, SEGMENT.findall(" " + text.replace(SPACE, " ")))) if text else []
            ids = np.frombuffer(b"".join(f[0] for f in found), "int32")
            lengths = np.frombuffer(b"".join(f[1] for f in found), "int32")
        else:
            listed = self.processor.encode(text)
            ids, lengths = np.array(listed, "int32"), self._lengths(text, listed)
        normalised, origin = self.normalise(text)
        stops = np.cumsum(lengths, dtype="int64")
        if len(stops) and stops[-1] != len(normalised):
            raise ValueError("the pieces do not cover the normalised text")
        begins = stops - lengths
        return Encoding(ids, origin[begins], origin[stops])

    def decode(self, ids: np.ndarray) -> str:
        return self.processor.decode(ids.tolist())


def encode_texts(df: DataFrame, model_path: str, text: str = "text", part_bytes: int = 1 << 20) -> DataFrame:
    """``df`` with ``token_ids``, ``token_starts`` and ``token_ends`` (arrays of int).

    Starts and ends are byte positions in the UTF-8 text, which is encoded whole.
    A null or empty text gives empty arrays. Results leave a task after about
    ``part_bytes`` of text, as they are several times larger.
    """
    small_batches(df.sparkSession)
    model, place = df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes()), df.columns.index(text)
    added = ["token_ids", "token_starts", "token_ends"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = OffsetEncoder(model.value)
        for batch in batches:
            found, held, first = [], 0, 0
            for i, t in enumerate(batch.column(place).to_pylist()):
                found.append(encoder.encode(t))
                held += len(t or "")
                if held > part_bytes or i + 1 == batch.num_rows:
                    stops = np.cumsum([0, *(len(e.ids) for e in found)]).astype("int32")
                    lists = [pa.ListArray.from_arrays(pa.array(stops), pa.array(np.concatenate([getattr(e, kind) for e in found])))
                             for kind in ("ids", "starts", "ends")]
                    yield pa.RecordBatch.from_arrays([*batch.slice(first, len(found)).columns, *lists], [*batch.schema.names, *added])
                    found, held, first = [], 0, i + 1

    work = carried(df)
    schema = T.StructType([*work.schema.fields, *(T.StructField(name, T.ArrayType(T.IntegerType())) for name in added)])
    return restored(work.mapInArrow(encode, schema), df, *added)


def encoding_digests(df: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``df`` with ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``spans_sha256``.

    Encodes and decodes each whole text in one pass and keeps only fingerprints:
    of the ids' decimal text joined by commas, of the decoded text, and of the
    pieces' begin and end bytes (little-endian 32-bit integers).
    """
    small_batches(df.sparkSession)
    model = df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, spans_sha256 string")
    def digest(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = OffsetEncoder(model.value)
        decimal = [str(i) for i in range(encoder.processor.get_piece_size())]
        for texts in parts:
            rows = []
            for t in texts:
                e = encoder.encode(t)
                ids = e.ids.tolist()
                rows.append((len(ids), hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(encoder.processor.decode(ids).encode()).hexdigest(),
                             hashlib.sha256(e.starts.astype("<i4").tobytes() + e.ends.astype("<i4").tobytes()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "spans_sha256"])

    work = carried(df).select("*", digest(inner_name(df, text)).alias("d")).select("*", "d.*")
    return restored(work, df, "n_tokens", "ids_sha256", "decoded_sha256", "spans_sha256")
