"""Token ids in compressed files from which single documents can be read.

A file holds documents in ascending key order. Their ids, little-endian unsigned 32-bit integers, lie in
independent Zstandard frames of whole documents. A skippable frame with each document's key and number of ids
follows, and then the seek table of the seekable Zstandard format: compressed size, size and checksum of each
frame. Any Zstandard program can unpack a file; a reader that wants one document reads the tables at the
end and the one frame that holds it.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.storage import open_path, staged
from touchline.llm.texts import byte_view, slices
from touchline.sources.sinks import scratch_dir

FRAME_BYTES = 1 << 20
_SKIPPABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_INDEX = 0x184D2A50
#: Distinct parts of words whose ids a Python worker remembers.
_REMEMBERED = 1_000_000
#: Bytes of text that are encoded at once.
_ENCODED = 1 << 24


class TokenFileWriter:
    """Write documents to ``out``, an open binary file, in the order in which they come."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES, level: int = 3):
        self.out, self.frame_bytes = out, frame_bytes
        self.packer = zstandard.ZstdCompressor(level=level)
        self.held, self.size, self.frames, self.docs = [], 0, [], []

    def add(self, key: int, ids: bytes) -> None:
        self.docs.append((key, len(ids) // 4))
        self.held.append(ids)
        self.size += len(ids)
        if self.size >= self.frame_bytes:
            self._flush()

    def _flush(self) -> None:
        raw = b"".join(self.held)
        packed = self.packer.compress(raw)
        self.out.write(packed)
        self.frames.append((len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.held, self.size = [], 0

    def close(self) -> None:
        if self.held:
            self._flush()
        index = self.packer.compress(np.array(self.docs, "<i8").tobytes())
        self.out.write(struct.pack("<II", _INDEX, len(index)) + index)
        # The table must describe everything before it, so the index is a frame without content.
        frames = [*self.frames, (len(index) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)]
        table = b"".join(struct.pack("<III", *f) for f in frames) + struct.pack("<IBI", len(frames), 0x80, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)


class TokenFileReader:
    """Read single documents from ``source``, an open binary file that can seek."""

    def __init__(self, source, size: int):
        self.source = source
        count, flags, magic = struct.unpack("<IBI", self._range(size - 9, 9))
        if magic != _SEEKABLE or flags & 0x80 == 0:
            raise ValueError("not a token file: it has no seek table with checksums")
        table = self._range(size - 9 - 12 * count, 12 * count)
        self.frames = np.frombuffer(table, "<u4").reshape(-1, 3).astype(np.int64)
        self.at = np.concatenate([[0], np.cumsum(self.frames[:, 0])])
        index = self._range(self.at[-2] + 8, self.frames[-1, 0] - 8)
        self.keys, self.counts = np.frombuffer(zstandard.ZstdDecompressor().decompress(index), "<i8").reshape(-1, 2).T
        self.starts = np.concatenate([[0], np.cumsum(self.counts)])
        self.begins = np.concatenate([[0], np.cumsum(self.frames[:-1, 1])]) // 4
        self.open = (-1, b"")

    def _range(self, at: int, size: int) -> bytes:
        self.source.seek(int(at))
        return self.source.read(int(size))

    def _frame(self, k: int) -> bytes:
        if self.open[0] != k:
            packed, size, check = self.frames[k]
            raw = zstandard.ZstdDecompressor().decompress(self._range(self.at[k], packed), max_output_size=int(size)) if size else b""
            if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != check:
                raise ValueError(f"frame {k} is damaged: its checksum differs")
            self.open = (k, raw)
        return self.open[1]

    def document(self, i: int) -> bytes:
        """The ids of the i-th document of the file; only its frame is read."""
        if not self.counts[i]:
            return b""
        k = int(np.searchsorted(self.begins, self.starts[i], "right")) - 1
        while self.begins[k + 1] <= self.starts[i]:
            k += 1
        at = int(self.starts[i] - self.begins[k]) * 4
        return self._frame(k)[at : at + int(self.counts[i]) * 4]


def _spans(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all values, one after the other, and where those of each end, from 0 on."""
    ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(np.fromiter(map(len, values), np.int64, len(values)))]) // 4
    return np.frombuffer(b"".join(values), "<u4"), ends


def _gather(ids: np.ndarray, ends: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``_spans``, of the values that ``used`` numbers, in its order."""
    starts, size = ends[:-1][used], np.diff(ends)[used]
    out = np.concatenate([np.zeros(1, np.int64), np.cumsum(size)])
    return ids[np.repeat(starts - out[:-1], size) + np.arange(out[-1])], out


class WordEncoder:
    """Turn texts into ids, for a tokenizer file that never joins words across white space.

    Words repeat, so what stands between two spaces is encoded once for many texts. Most of it is a known word with
    other marks around it. Where the file says how it splits such parts and marks their last token, parts are remembered, and
    new ones are encoded many at a time, one space apart, and told apart by those marks.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        steps = (settings.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        suffix = settings["model"].get("end_of_word_suffix")
        lower = "Lowercase" in [n.get("type") for n in (settings.get("normalizer") or {}).get("normalizers", [])]
        pattern = (steps[0].get("pattern") or {}).get("Regex")
        self.split = regex.compile(pattern + "|\n").findall if pattern and suffix and lower else None
        # Texts can hold what the file has as tokens of their own; the library finds these before anything else.
        own = [t["content"] for t in settings.get("added_tokens", [])]
        self.own = regex.compile("|".join(map(regex.escape, own))).search if own else lambda word: None
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, k in self.tokenizer.get_vocab().items():
            self.last[k] = bool(suffix) and token.endswith(suffix)
        self.parts: dict[str, bytes] = {}
        # Parts are in lower case and split already, so they skip these steps.
        at_spaces = {"type": "Split", "pattern": {"String": " "}, "behavior": "Removed", "invert": False}
        bare = settings | {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": [at_spaces, *steps[1:]]}}
        self.bare = Tokenizer.from_str(json.dumps(bare)) if self.split else None

    def _each(self, words: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, parts: list[str]) -> None:
        for i in range(0, len(parts), 1000):
            some = parts[i : i + 1000]
            ids = np.array(self.bare.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.last[ids]) + 1
            found = self._each(some) if len(ends) != len(some) else [ids[a:b].tobytes() for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
            self.parts.update(zip(some, found, strict=True))

    def _is_plain(self, words: str) -> bool:
        """Whether lower case and composed forms are beyond doubt, as they are in the first 256 characters only."""
        return (words.isascii() or max(words) < "\u0100") and not self.own(words)

    def _plain(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that stand in lines of their own."""
        parts = pa.array(self.split(words.lower()), pa.string()).dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        if len(self.parts) > _REMEMBERED:
            self.parts = {}
        self.parts["\n"] = b""
        self._learn([p for p in distinct if p not in self.parts])
        used = parts.indices.to_numpy()
        ids, ends = _gather(*_spans([self.parts[p] for p in distinct]), used)
        borders = np.flatnonzero(used == distinct.index("\n")) if "\n" in distinct else used[:0]
        return ids, np.concatenate([[0], ends[borders], ends[-1:]])

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lines = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), "\n")[0].as_py()
        if self.split and self._is_plain(lines or "-"):
            return self._plain(lines)
        words = words.to_pylist()
        if self.split is None:
            return _spans(self._each(words))
        plain = np.array([self._is_plain(w or "-") for w in words])
        kinds = [[w for w, p in zip(words, plain.tolist(), strict=True) if p == kind] for kind in (True, False)]
        (ids, ends), (more, more_ends) = self._plain("\n".join(kinds[0])) if kinds[0] else _spans([]), _spans(self._each(kinds[1]))
        order = np.empty(len(words), np.int64)
        order[np.argsort(~plain, kind="stable")] = np.arange(len(words))
        return _gather(np.concatenate([ids, more]), np.concatenate([ends, ends[-1] + more_ends[1:]]), order)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where those of each end, from 0 on."""
        lists = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        ids, ends = _gather(*self._words(words.dictionary), words.indices.to_numpy())
        return ids, ends[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])]


_ENCODERS: dict[str, WordEncoder] = {}


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode ``docs`` into files in ``folder``; return the list of files that count.

    Null texts count as empty and have the end id alone. Rows with a null key are left out; rows that share a key are documents of
    their own, in the order of their texts.
    The list has ``path``, ``first`` (smallest key), ``n_tokens`` and ``start`` (tokens in all files before it).
    Each task writes a file with a name of its own and reports it when it is complete, so files of tasks that
    failed or ran twice are never listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(tokenizer) or _ENCODERS.setdefault(tokenizer, WordEncoder(tokenizer))
        end, path = struct.pack("<I", end_id), f"{folder}/{uuid.uuid4().hex}.zst"
        files, place = open_path(path)
        out = first = None
        total = 0
        for batch in batches:
            if len(batch) and out is None:
                files.create_dir(place.rpartition("/")[0], recursive=True)
                out, first = files.open_output_stream(place, compression=None), batch.column(0)[0].as_py()
                writer = TokenFileWriter(out)
            for i, j in slices(byte_view(batch.column(1))[1], _ENCODED):
                ids, ends = encoder.encode(batch.column(1).slice(i, j - i))
                ids, cuts = ids.tobytes(), (4 * ends).tolist()
                total += len(ids) // 4 + j - i
                for own, a, b in zip(batch.column(0).slice(i, j - i).to_pylist(), cuts[:-1], cuts[1:], strict=True):
                    writer.add(own, ids[a:b] + end)
        if out is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "first": pa.array([first], pa.int64()), "n_tokens": pa.array([total], pa.int64())})

    ordered = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), text).repartitionByRange(key).sortWithinPartitions(key, text)
    files = staged(ordered.mapInArrow(write, "path string, first long, n_tokens long"), "token-files")
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, key: str = "doc_id", ids: bool = False) -> DataFrame:
    """One row per document from the listed files: key, ``start``, ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                where, place = open_path(row["path"])
                with where.open_input_file(place) as source:
                    reader = TokenFileReader(source, source.size())
                    for i in range(0, len(reader.keys), 4096):
                        some = slice(i, i + 4096)
                        found = [reader.document(k) for k in range(*some.indices(len(reader.keys)))]
                        columns = {
                            key: pa.array(reader.keys[some]), "start": pa.array(reader.starts[:-1][some] + row["start"]),
                            "n_tokens": pa.array(reader.counts[some]), "ids_crc32": pa.array([zlib.crc32(x) for x in found], pa.int64()),
                        }
                        if ids:
                            columns["ids"] = pa.array([np.frombuffer(x, "<u4").astype(np.int64) for x in found], pa.list_(pa.int64()))
                        yield pa.RecordBatch.from_pydict(columns)

    schema = f"`{key}` long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * ids
    # With a number given, files stay apart; else adaptive execution would put these few rows into one task.
    return files.select("path", "start").repartition(max(1, files.count())).mapInArrow(read, schema)


def token_folder(docs: DataFrame) -> str:
    """A new folder for token files in the cluster's shared storage."""
    return scratch_dir(docs.sparkSession, "tokens")


__all__ = ["TokenFileReader", "TokenFileWriter", "WordEncoder", "read_token_files", "token_folder", "write_token_files"]
