"""SentencePiece encoding and decoding as exchanges and folds over the words of a corpus.

Pieces never reach across a space, nor between two characters that no piece holds side by side, such as a letter and a comma. Texts are
cut there, and the distinct parts, here called words, are encoded:

1. Tasks turn blocks of documents into lists of distinct words and numbers that point to them.
2. Words are dealt over tasks by their letters, so that equal words of all blocks meet. They move as lists, one for each block and task.
3. The pieces found in a word are the edges of its lattice, and a fold over the edges leaves the best path. Tasks do this for
   many words at a time.
4. The paths go back to the blocks that need them, where documents are put together.

Which path is best depends on how the table was made. Tables of merges, whose scores are ranks, take the path that merging in order
of rank leaves: the highest sum is not what their encoder gives. There the fold goes over edges by rank and keeps the places where
pieces still meet. Unigram tables score paths by the sum of their pieces (``viterbi``).
"""

from __future__ import annotations

import functools
import heapq
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.storage import staged
from touchline.llm.texts import byte_view, mix, slices

SPACE = "▁"
BLOCK_BYTES = 8 << 20
#: Text whose words one task encodes.
PART_BYTES = 16 << 20
#: Characters of a word that is folded together with others; longer words are merged one by one.
LONGEST = 61
#: Characters that are folded at once.
_FOLDED = 1 << 19
#: A random number for each byte; their sum tells where a word goes.
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))
#: Ids that are decoded at once.
_DECODED = 1 << 20
#: Numbers from here on stand for a character without a piece, which is spelled in bytes.
_SPELLED = 1 << 20


@dataclass(frozen=True)
class Pieces:
    """A piece table: text, score and id of each piece, and the id of byte 0 (the others follow it)."""

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    ids: tuple[int, ...]
    byte_zero: int

    @classmethod
    def load(cls, path: str) -> Pieces:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        return cls(tuple(map(model.id_to_piece, plain)), tuple(map(model.get_score, plain)), tuple(plain), model.piece_to_id("<0x00>"))

    @functools.cached_property
    def known(self) -> dict[str, tuple[float, int]]:
        return {t: (-s, i) for t, s, i in zip(self.texts, self.scores, self.ids, strict=True)}

    @functools.cached_property
    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """A number for each character, 0 for those that no piece joins to another, and which numbers some piece holds side by side."""
        pairs = {t[i : i + 2] for t in self.texts for i in range(len(t) - 1)}
        number = np.zeros(0x110000, np.uint16)
        characters = sorted(set("".join(pairs)))
        number[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        joined = np.zeros((len(characters) + 1, len(characters) + 1), bool)
        for a, b in pairs:
            # A space always begins a word.
            joined[number[ord(a)], number[ord(b)]] = b != SPACE
        return number, joined

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """First bytes of the words in UTF-8 text whose spaces are pieces' spaces."""
        number, joined = self.neighbours
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        kinds = number[points]
        return np.flatnonzero((data & 0xC0) != 0x80)[np.concatenate([[True], ~joined[kinds[:-1], kinds[1:]]])] if len(data) else np.zeros(0, np.int64)

    @functools.cached_property
    def tree(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The beginnings of all pieces as a tree: its steps, sorted, and the rank and the id at the end of each step, -1 where no piece ends.

        A step is the number of the one before it, counted from 1, and a character.
        """
        beginnings = sorted({t[:k] for t in self.texts for k in range(1, len(t) + 1)}, key=lambda t: (len(t), t))
        number = {t: k for k, t in enumerate(beginnings, 1)} | {"": 0}
        steps = np.array([number[t[:-1]] << 21 | ord(t[-1]) for t in beginnings], np.int64)
        place = {s: k for k, s in enumerate(sorted(set(self.scores), reverse=True))}
        ends = np.full((2, len(steps)), -1, np.int64)
        ends[:, [number[t] - 1 for t in self.texts]] = [[place[s] for s in self.scores], self.ids]
        return steps, *ends

    def table(self, spark: SparkSession) -> DataFrame:
        """piece, score, id and place (the rank of the score, best first)."""
        place = {s: k for k, s in enumerate(sorted(set(self.scores), reverse=True))}
        rows = [(t, float(s), i, place[s]) for t, s, i in zip(self.texts, self.scores, self.ids, strict=True)]
        return spark.createDataFrame(rows, "piece string, score double, id long, place long")

    def spell(self, character: str) -> list[int]:
        return [self.byte_zero + b for b in character.encode()]

    def merge(self, word: str) -> list[int]:
        """One word by merging neighbours, best score first and then from the left; for words that are too long to fold with others."""
        parts, after, before = list(word), list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if 0 <= i and after[i] < len(word) and (text := parts[i] + parts[after[i]]) in self.known:
                heapq.heappush(queue, (self.known[text][0], i, text))

        for i in range(len(word) - 1):
            offer(i)
        while queue:
            _, i, text = heapq.heappop(queue)
            if parts[i] and after[i] < len(word) and parts[i] + parts[after[i]] == text:
                gone = after[i]
                parts[i], parts[gone], after[i] = text, "", after[gone]
                if after[i] < len(word):
                    before[after[i]] = i
                offer(before[i])
                offer(i)
        return [self.known[p][1] if p in self.known else _SPELLED + ord(p) for p in parts if p]

    def merges(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each of some distinct words has, and the ids of all, by a table of merges."""
        sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        counts, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, j in slices(np.concatenate([[0], np.cumsum(sizes)]), _FOLDED):
            points = np.frombuffer(byte_view(words.slice(i, j - i))[0].tobytes().decode().encode("utf-32-le"), "<u4").astype(np.int64)
            for out, new in zip((counts, ids), self._fold(points, np.concatenate([[0], np.cumsum(sizes[i:j])])), strict=True):
                out.append(new)
        return np.concatenate(counts), np.concatenate(ids)

    def _lattice(self, points: np.ndarray, word: np.ndarray, offsets: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, ...]:
        """Begin, end, rank and id of each piece that stands in a word at one of the places ``begin``."""
        steps, ranks, ids = self.tree
        edges, step, size = [], np.zeros(len(begin), np.int64), 0
        while len(begin):
            wanted = step << 21 | points[begin + size]
            step = np.minimum(np.searchsorted(steps, wanted), len(steps) - 1)
            known = steps[step] == wanted
            begin, step, size = begin[known], step[known], size + 1
            piece = ids[step] >= 0
            edges.append((begin[piece], begin[piece] + size, ranks[step[piece]], ids[step[piece]]))
            more = begin + size < offsets[word[begin] + 1]
            begin, step = begin[more], step[more] + 1
        return tuple(map(np.concatenate, zip(*edges, strict=True))) if edges else (np.zeros(0, np.int64),) * 4

    def _fold(self, points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the edges of each word by rank, then from the left; the fold takes one edge of every word at a time.

        The state holds the places where two pieces meet. An edge whose ends are such places, with one more between, clears that one.
        """
        sizes = np.diff(offsets)
        word = np.repeat(np.arange(len(sizes)), sizes)
        begin, end, rank, piece = self._lattice(points, word, offsets, np.flatnonzero(sizes[word] <= LONGEST))
        ids, meets, after = points + _SPELLED, np.ones(len(points), bool), np.arange(1, len(points) + 2)
        single = end - begin == 1
        ids[begin[single]] = piece[single]

        begin, end, rank, piece = (x[~single] for x in (begin, end, rank, piece))
        # Edges come by size and place, which a stable sort by word, rank and place keeps for equal ones.
        order = np.argsort((word[begin] << 27 | rank) << 6 | begin - offsets[word[begin]], kind="stable")
        begin, end, piece = begin[order], end[order], piece[order]
        edges = np.bincount(word[begin], minlength=len(sizes))
        first = (np.cumsum(edges) - edges)[np.argsort(-edges, kind="stable")]
        left = len(edges) - np.cumsum(np.bincount(edges))
        for k, words in enumerate(left[:-1].tolist()):
            at = first[:words] + k
            a, b = begin[at], end[at]
            middle = after[a]
            merged = meets[a] & (after[np.minimum(middle, len(points))] == b)
            a, at = a[merged], at[merged]
            meets[middle[merged]] = False
            after[a], ids[a] = b[merged], piece[at]

        for k in np.flatnonzero(sizes > LONGEST):
            own = slice(offsets[k], offsets[k + 1])
            path = self.merge("".join(map(chr, points[own])))
            meets[own] = np.arange(sizes[k]) < len(path)
            ids[own][: len(path)] = path
        return np.add.reduceat(meets, offsets[:-1], dtype=np.int64) if len(sizes) else sizes, ids[meets]


def lattice(words: DataFrame, pieces: DataFrame, longest: int) -> DataFrame:
    """``words`` (column word, distinct) with ``edges``: (begin, end, place, score, id) of each piece found in the word."""
    begins = words.select("word", F.explode(F.sequence(F.lit(0), F.char_length("word") - 1)).alias("begin"))
    size = F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.char_length("word") - F.col("begin")))).alias("size")
    parts = begins.select("word", "begin", size).withColumn("piece", F.expr("substring(word, begin + 1, size)"))
    found = parts.join(F.broadcast(pieces), "piece", "left").where("id is not null or size = 1")
    return found.select("word", "begin", (F.col("begin") + F.col("size")).alias("end"), "place", "score", F.coalesce("id", F.ascii("piece") + _SPELLED).alias("id"))


def viterbi(words: DataFrame, pieces: DataFrame, longest: int, spelled: float = -20.0) -> DataFrame:
    """``word`` and its ``ids`` by a unigram table: the path with the highest sum of scores.

    The fold keeps, for each place so far, the best sum and the ids of its path. A character without a piece
    counts ``spelled``.
    """
    edge = F.struct("end", "begin", F.coalesce("score", F.lit(spelled)).alias("score"), F.col("id").cast("int").alias("id"))
    edges = lattice(words, pieces, longest).groupBy("word").agg(F.collect_list(edge).alias("edges"))
    start = F.array(F.struct(F.lit(0.0).alias("score"), F.array().cast("array<int>").alias("ids")))

    def step(paths: Column, place: Column) -> Column:
        def extended(e: Column) -> Column:
            before = F.element_at(paths, e["begin"] + 1)
            return F.struct((before["score"] + e["score"]).alias("score"), F.concat(before["ids"], F.array(e["id"])).alias("ids"))

        return F.concat(paths, F.array(F.array_max(F.transform(F.filter("edges", lambda e: e["end"] == place), extended))))

    paths = F.aggregate(F.sequence(F.lit(1), F.char_length("word")), start, step)
    return edges.select("word", F.element_at(paths, -1)["ids"].alias("ids"))


def _frugal(task):
    """``task`` for workers that wait for others afterwards: at its end, memory that is free again goes back to the machine."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return run


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers, equal bytes of all of them side by side."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes())


def _unpack(raw: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(raw), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _blocks(pieces, parts: int):
    """A task that makes blocks of documents: a row for the words of each part, and one for the documents.

    The latter has their keys, how many words each has, the words' numbers, and the part of each distinct word. Frequent words have
    low numbers, from 1 on. Those that stand only once come last, in order, so 0 is enough to name the next of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces.value
        for batch in batches:
            for i, j in slices(byte_view(batch.column(1))[1], BLOCK_BYTES):
                texts = pc.replace_substring(pc.fill_null(batch.column(1).slice(i, j - i), ""), " ", SPACE)
                data, offsets = byte_view(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(SPACE, texts, "")))
                # Each text begins with a space, so a cut lies at its first byte.
                cuts = [(table.cuts(data[offsets[a] : offsets[b]]) + offsets[a]).astype(np.int32) for a, b in slices(offsets)]
                cuts = np.concatenate([*cuts, offsets[-1:].astype(np.int32)])
                words = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
                words = words.dictionary_encode()
                counts = np.diff(np.searchsorted(cuts, offsets))

                letters, begins = byte_view(words.dictionary)
                sums = np.add.reduceat(_LETTERS[letters], begins[:-1]) if len(letters) else np.zeros(0, np.uint64)
                part = (mix(sums) % np.uint64(parts)).astype(np.int64)
                uses = words.indices.to_numpy(zero_copy_only=False)
                often = np.bincount(uses, minlength=len(part))
                ranked = np.argsort(-often, kind="stable")
                number = np.empty(len(part), np.int64)
                number[ranked] = np.arange(1, len(part) + 1)
                number[often == 1] = 0
                part = part[ranked]
                order = np.argsort(part, kind="stable")
                first = np.flatnonzero(np.diff(part[order], prepend=-1))
                lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), words.dictionary.take(pa.array(ranked[order])))
                block, none = uuid.uuid4().hex[:12], [None] * len(first)
                keys = pa.array([*none, batch.column(0).slice(i, j - i).to_pylist()], pa.list_(batch.column(0).type))
                # No word has a plain space, so one between words tells them apart.
                packed = [zstandard.ZstdCompressor(level=3).compress(x.as_buffer()) for x in pc.binary_join(lists, " ")]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block] * (len(first) + 1)), pa.array([*part[order[first]].tolist(), None], pa.int64()), pa.array([*packed, None], pa.binary()), keys,
                        *(pa.array([*none, _pack(x)], pa.binary()) for x in (counts, number[uses], part)),
                    ],
                    names=["block", "part", "words", "keys", "counts", "numbers", "parts"],
                )

    return run


def _gather(flat: np.ndarray, sizes: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of lists that lie in ``flat`` one after the other, those that ``uses`` names: their sizes and what they hold."""
    starts, size = (np.cumsum(sizes) - sizes)[uses], sizes[uses]
    return size, flat[np.repeat(starts - (np.cumsum(size) - size), size) + np.arange(size.sum())]


def _lists(column: pa.Array) -> pa.Array:
    """Lists of words as they were before they were packed."""
    return pc.split_pattern(pa.array([zstandard.ZstdDecompressor().decompress(x.as_py()) for x in column], pa.binary()).cast(pa.string()), " ")


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.set_column(batch.schema.names.index("words"), "words", _lists(batch.column("words")))


def _encode_words(pieces):
    """A task that encodes lists of words, each distinct word of a few megabytes once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces.value
        for batch in batches:
            for i, j in slices(byte_view(batch.column("words"))[1], BLOCK_BYTES // 4):
                lists = _lists(batch.column("words").slice(i, j - i))
                words = lists.flatten().dictionary_encode()
                sizes, ids = table.merges(words.dictionary)
                uses = np.split(words.indices.to_numpy(zero_copy_only=False), np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))[:-1])
                found = [tuple(map(_pack, _gather(ids, sizes, some))) for some in uses]
                packed = [pa.array(column, pa.binary()) for column in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([*(batch.column(n).slice(i, j - i) for n in ("block", "part")), *packed], names=["block", "part", "sizes", "ids"])

    return run


def _pack_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists of words' ids in the form that blocks take."""
    for batch in batches:
        paths = [row.values for row in batch.column("paths")]
        packed = [[_pack(x.to_numpy(zero_copy_only=False)) for x in column] for column in ([p.value_lengths() for p in paths], [p.flatten() for p in paths])]
        yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("part"), *(pa.array(c, pa.binary()) for c in packed)], names=["block", "part", "sizes", "ids"])


def _assemble(pieces):
    """A task that puts documents together from the ids of their block's words, which come before the block's row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, spaces = pieces.value, {}
        sizes, ids = [], []
        for batch in batches:
            for k, words in enumerate(batch.column("part").is_valid().to_pylist()):
                if words:
                    sizes.append(_unpack(batch.column("sizes")[k].as_py()))
                    ids.append(_unpack(batch.column("ids")[k].as_py()))
                else:
                    none = np.zeros(0, np.int32)
                    yield from _documents(table, batch.slice(k, 1), np.concatenate([none, *ids]), np.concatenate([none, *sizes]).astype(np.int64), spaces)
                    sizes, ids = [], []

    return run


def _documents(table: Pieces, row: pa.RecordBatch, flat: np.ndarray, sizes: np.ndarray, spaces: dict) -> Iterator[pa.RecordBatch]:
    keys, (counts, uses, parts) = row.column("keys")[0].values, (_unpack(row.column(n)[0].as_py()) for n in ("counts", "numbers", "parts"))
    once = uses == 0
    uses[once] = np.arange(once.sum()) + len(parts) - once.sum() + 1
    # Words come part by part.
    place = np.empty(len(parts), np.int64)
    place[np.argsort(parts, kind="stable")] = np.arange(len(parts))
    uses = place[uses - 1]
    alone = table.known.get(SPACE, (0, -1))[1]
    ends = np.concatenate([[0], np.cumsum(counts)])
    for first in range(0, len(keys), 256):
        last = min(first + 256, len(keys))
        size, found = _gather(flat, sizes, uses[ends[first] : ends[last]])
        cuts = np.concatenate([[0], np.cumsum(size)])[ends[first : last + 1] - ends[first]]
        out = [found[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        odd = np.unique(np.searchsorted(cuts, np.flatnonzero((found >= _SPELLED) | ((found == alone) & np.append(found[1:] == alone, False))), "right") - 1)
        for k in odd:
            out[k] = _finish(table, out[k], alone, spaces)
        flat_out = np.concatenate(out) if out else found
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in out])])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat_out, pa.int32()))
        yield pa.RecordBatch.from_arrays([keys.slice(first, last - first), lists], names=["id", "ids"])


def _finish(table: Pieces, ids: np.ndarray, alone: int, spaces: dict[int, list[int]]) -> np.ndarray:
    """Spell characters without a piece, and join spaces that stand side by side."""
    same = np.flatnonzero(np.diff(np.concatenate([[0], (ids == alone).astype(np.int8), [0]])))
    changes = [(a, b, None) for a, b in zip(same[::2], same[1::2], strict=True) if b - a > 1]
    changes += [(k, k + 1, chr(ids[k] - _SPELLED)) for k in np.flatnonzero(ids >= _SPELLED)]
    out, at = [], 0
    for a, b, character in sorted(changes):
        new = table.spell(character) if character else spaces.get(b - a) or spaces.setdefault(b - a, table.merge(SPACE * (b - a)))
        out += [ids[at:a], np.array(new, np.int32)]
        at = b
    return np.concatenate([*out, ids[at:]])


def encode(docs: DataFrame, pieces: Pieces, fold=None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``ids``. A null or empty text has an empty list.

    ``pieces`` is taken as a table of merges, unless ``fold`` finds the paths of distinct words in another way, as ``viterbi`` does.
    """
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    source = docs.select(F.col(key), F.col(text))
    table = spark.sparkContext.broadcast(pieces)
    parts = 1 + (source.agg(F.sum(F.octet_length(text))).first()[0] or 0) // PART_BYTES
    schema = f"block string, part long, words binary, keys array<{kind}>, counts binary, numbers binary, parts binary"
    blocks = staged(source.mapInArrow(_frugal(_blocks(table, parts)), schema), "word-blocks")
    lists = blocks.where("part is not null").select("block", "part", "words")
    schema = "block string, part long, sizes binary, ids binary"
    if fold:
        uses = lists.mapInArrow(_spread, "block string, part long, words array<string>").select("block", "part", F.posexplode("words").alias("number", "word"))
        words = fold(uses.select("word").distinct(), pieces.table(spark), max(map(len, pieces.texts)))
        paths = F.sort_array(F.collect_list(F.struct("number", "ids")))["ids"].alias("paths")
        found = uses.join(words, "word").groupBy("block", "part").agg(paths).mapInArrow(_pack_paths, schema)
    else:
        found = lists.repartition(parts, "part").mapInArrow(_frugal(_encode_words(table)), schema)
    together = found.unionByName(blocks.where("part is null").drop("words"), allowMissingColumns=True)
    together = together.repartition("block").sortWithinPartitions("block", F.col("part").asc_nulls_last())
    out = together.mapInArrow(_frugal(_assemble(table)), f"id {kind}, ids array<int>")
    return out.withColumnRenamed("id", key)


def decode(encoded: DataFrame, pieces: Pieces, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with ``text``, what its ``ids`` spell. Null ids give a null text; ids without a piece or byte are left out."""
    spelled = [b""] * (max(*pieces.ids, pieces.byte_zero + 255) + 1)
    for k in range(256):
        spelled[pieces.byte_zero + k] = bytes([k])
    for piece, k in zip(pieces.texts, pieces.ids, strict=True):
        spelled[k] = piece.replace(SPACE, " ").encode()
    spelled = encoded.sparkSession.sparkContext.broadcast(spelled)
    schema = encoded.withColumn(text, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(spelled.value, pa.binary())
        for batch in batches:
            sizes = pc.fill_null(batch.column(ids).value_lengths(), 0).to_numpy(zero_copy_only=False)
            for i, j in slices(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), _DECODED):
                part = batch.slice(i, j - i)
                lists = part.column(ids)
                data = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes[i:j])]), pa.int32()), table.take(lists.flatten()))
                joined = pc.binary_join(data, b"").to_pylist()
                texts = [None if null else raw.decode(errors="replace").removeprefix(" ") for raw, null in zip(joined, lists.is_null().to_pylist(), strict=True)]
                columns = dict(zip(part.schema.names, part.columns, strict=True)) | {text: pa.array(texts, pa.string())}
                yield pa.RecordBatch.from_arrays([columns[n] for n in schema.names], names=schema.names)

    return encoded.mapInArrow(_frugal(run), schema)


__all__ = ["Pieces", "decode", "encode", "lattice", "viterbi"]
