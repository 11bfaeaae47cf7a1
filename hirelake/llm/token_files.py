"""Token ids of a corpus in binary files that give any token without decoding a block.

Ids are stored as directly addressable codes: a level holds eight bits of each id, a bitmap
tells which ids go on in the next level, and a directory of ranks tells where. Reading token i
takes one byte, one bit and one rank per level. Small ids take one byte, others two or more.

A file holds whole documents in order of their ids:

    8 bytes   length of the header
    header    JSON: documents, tokens, and (offset, bytes) of each section
    keys      JSON list of the documents' ids
    ends      int64, the end of each document in tokens
    then for each level, from the lowest bits on:
    chunksK   uint8, eight bits of each id that reaches level K
    moreK     one bit an id, whether it goes on in level K + 1
    ranksK    int64, set bits of moreK before each block of 512
"""

from __future__ import annotations

import functools
import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from hirelake.session import materialize

#: A file is closed after the document that brings it to this many tokens.
FILE_TOKENS = 1 << 24
#: Text sorted in one task, on average; a task may write several files.
TASK_BYTES = 32 << 20
#: Size of the words whose ids a worker remembers (about a million words); beyond that it starts anew,
#: as finding a block's words among more of them takes longer than encoding the rare ones again.
WORD_BYTES = 1 << 24
#: Text encoded at once; a longer text is encoded alone.
BLOCK_BYTES = 8 << 20
_JOINED = 200
_RANK_BITS = 512
_MARK = "\x01"
_INDEX = "part int, seq int, path string, documents long, tokens long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and path[6:7] != "/" else path)


def _take(ids: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids, ends) of the chosen rows, one after the other; row i holds the ids up to ``ends[i]``."""
    sizes = np.diff(ends, prepend=0)[rows]
    out = np.cumsum(sizes)
    return ids[np.arange(out[-1]) + np.repeat(ends[rows] - out, sizes)], out


class Encoder:
    """Ids of whole texts as little-endian uint32 bytes, each text closed by ``end_id``.

    If the tokenizer drops white space, no token spans two words, and each different word is
    encoded once; texts are then put together from the ids of their words. Otherwise texts are
    encoded as they are.
    """

    def __init__(self, path: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.end = np.uint32(end_id).tobytes()
        self.mark = self._ids(_MARK)
        probe = "Ab, 1 c\n\nd  's e"
        own_mark = len(self.mark) == 1 and self.mark != self._ids("\x02")
        self.by_word = own_mark and self._ids(probe) == [i for w in probe.split() for i in self._ids(w)]
        self.folds = self._ids("Ab") == self._ids("ab")
        self.marks = "".join(c for c in ".,!?;:" if self._ids("ab" + c) == self._ids("ab") + self._ids(c))
        self.plain = self._plain() if self.by_word else None
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _plain(self) -> Tokenizer | None:
        """The same model without the steps that leave words of small letters as they are, if its tokens show where words end."""
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            return None
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        plain = Tokenizer(self.tokenizer.model)
        plain.pre_tokenizer = WhitespaceSplit()
        words = sorted(w for w in (t.removesuffix(suffix) for t in vocabulary) if w.isascii() and w.isalpha() and w.islower())
        probe = " ".join(words[::10] + [a + b for a, b in zip(words[::20], words[7::20], strict=False)])
        return plain if plain.encode(probe).ids == self._ids(probe) else None

    def _forget(self) -> None:
        self.words, self.ids, self.ends = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _parts(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """(stems, marks at their ends) with the same ids: many words differ only in a capital or a comma."""
        simple = pc.match_substring_regex(words, rf"^\pL+[{self.marks}]?$" if self.marks else r"^\pL+$")
        stems = pc.utf8_rtrim(words, characters=self.marks) if self.marks else words
        last = pc.utf8_slice_codeunits(words, -1)
        marks = pc.if_else(pc.and_(simple, pc.is_in(last, value_set=pa.array(list(self.marks), pa.string()))), last, "")
        return pc.if_else(simple, pc.ascii_lower(stems) if self.folds else stems, words), marks

    def _learn(self, words: pa.Array, small: bool) -> None:
        """Encode different words in blocks: those of small letters joined by spaces, others by a mark."""
        tokenizer, gap = (self.plain, " ") if small else (self.tokenizer, f" {_MARK} ")
        cuts = np.append(np.arange(0, len(words), _JOINED), len(words)).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts), words), gap).to_pylist()
        ids, sizes = [self.ids], []
        for i, text in enumerate(joined):
            block = np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            if small:
                size = np.diff(np.flatnonzero(self.closing[block]), prepend=-1)
            else:
                own = block != self.mark[0]
                size = np.diff(np.flatnonzero(np.append(~own, True)), prepend=-1) - 1
                block = block[own]
            if len(size) != cuts[i + 1] - cuts[i]:  # a word that holds the mark, or is more than one word to the tokenizer
                each = [self._ids(w) for w in words[cuts[i] : cuts[i + 1]].to_pylist()]
                block, size = np.array([x for e in each for x in e], np.uint32), np.array([len(e) for e in each])
            ids.append(block)
            sizes.append(size)
        before = len(self.ids)
        self.words, self.ids = pa.concat_arrays([self.words, words]), np.concatenate(ids)
        self.ends = np.concatenate([self.ends, before + np.cumsum(np.concatenate(sizes))])

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where different words stand among the known ones; new ones are learned."""
        places = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().copy()
        small = pc.match_substring_regex(words, "^[a-z]+$").to_numpy(zero_copy_only=False) & (self.plain is not None)
        for kind in (True, False):
            new = np.flatnonzero((places < 0) & (small == kind))
            if len(new):
                places[new] = len(self.words) + np.arange(len(new))
                self._learn(words.take(pa.array(new)), kind)
        return places

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self.by_word:
            return [np.array(e.ids, np.uint32).tobytes() + self.end for e in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
        if self.words.nbytes > WORD_BYTES:
            self._forget()
        split = pc.split_pattern(pc.replace_substring(texts.cast(pa.string()), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        parts = pa.concat_arrays(self._parts(words.dictionary)).dictionary_encode()
        stems, marks = self._places(parts.dictionary)[parts.indices.to_numpy()].reshape(2, -1)
        ids, ends = _take(self.ids, self.ends, np.stack([stems, marks], axis=1).ravel())
        ids, ends = _take(ids, ends[1::2], words.indices.to_numpy())
        data, stops = memoryview(ids.tobytes()), (4 * ends[np.cumsum(pc.list_value_length(split).to_numpy()) - 1]).tolist()
        return [b"".join((data[a:b], self.end)) for a, b in zip([0, *stops], stops, strict=False)]


@functools.lru_cache(maxsize=2)
def encoder(path: str, end_id: int) -> Encoder:
    """The encoder of this worker process, kept from task to task."""
    return Encoder(path, end_id)


def pack(ids: np.ndarray) -> dict[str, np.ndarray]:
    """Chunks, continuation bitmap and rank directory of each level of ``ids``."""
    sections, level = {}, 0
    while level == 0 or len(ids):
        more = ids > 255
        set_bits = np.add.reduceat(more, np.arange(0, len(more), _RANK_BITS), dtype=np.int64) if len(more) else np.zeros(0, np.int64)
        sections[f"chunks{level}"] = ids.astype(np.uint8)
        sections[f"more{level}"] = np.packbits(more, bitorder="little")
        sections[f"ranks{level}"] = np.cumsum(set_bits) - set_bits
        ids, level = ids[more] >> 8, level + 1
    return sections


def write_file(path: str, keys: list, ids: list[bytes]) -> int:
    """Write documents with their ids (uint32 bytes) to a new file; returns the number of tokens."""
    ends = np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)
    sections = {"keys": json.dumps(keys).encode(), "ends": ends.tobytes()}
    sections |= {name: x.tobytes() for name, x in pack(np.frombuffer(b"".join(ids), np.uint32)).items()}
    places, at = {}, 0
    for name, data in sections.items():
        places[name], at = (at, len(data)), at + len(data)
    header = json.dumps({"documents": len(keys), "tokens": int(ends[-1]) if len(ends) else 0, "sections": places}).encode()
    store, place = _open(path)
    store.create_dir(place.rpartition("/")[0], recursive=True)
    with store.open_output_stream(place, compression=None) as out:
        for data in (len(header).to_bytes(8, "little"), header, *sections.values()):
            out.write(data)
    return int(ends[-1]) if len(ends) else 0


class TokenFile:
    """Reads single tokens, ranges and documents of a file, each with a few short reads."""

    def __init__(self, path: str):
        store, place = _open(path)
        self._file = store.open_input_file(place)
        size = int.from_bytes(self._file.read(8), "little")
        header = json.loads(self._file.read(size))
        self.tokens, self._first, self._sections = header["tokens"], 8 + size, header["sections"]

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def _read(self, name: str, kind: type, start: int = 0, end: int | None = None) -> np.ndarray:
        at, size = self._sections[name]
        width = np.dtype(kind).itemsize
        end = size if end is None else min(end * width, size)
        return np.frombuffer(self._file.read_at(max(end - start * width, 0), self._first + at + start * width), kind)

    @functools.cached_property
    def keys(self) -> list:
        at, size = self._sections["keys"]
        return json.loads(self._file.read_at(size, self._first + at))

    @functools.cached_property
    def ends(self) -> np.ndarray:
        return self._read("ends", np.int64)

    def ids(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """Ids of the tokens from ``start`` to before ``end`` (within a level: what is left of them)."""
        if start >= end:
            return np.zeros(0, np.uint32)
        out = self._read(f"chunks{level}", np.uint8, start, end).astype(np.uint32)
        block = start // _RANK_BITS
        bits = np.unpackbits(self._read(f"more{level}", np.uint8, block * _RANK_BITS // 8, (end + 7) // 8), bitorder="little").astype(bool)
        before, more = bits[: start - block * _RANK_BITS], bits[start - block * _RANK_BITS : end - block * _RANK_BITS]
        if more.any():
            rank = int(self._read(f"ranks{level}", np.int64, block, block + 1)[0]) + int(before.sum())
            out[more] |= self.ids(rank, rank + int(more.sum()), level + 1) << 8
        return out

    def document(self, i: int) -> np.ndarray:
        """Ids of the file's ``i``-th document."""
        return self.ids(int(self.ends[i - 1]) if i else 0, int(self.ends[i]))


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of up to ``BLOCK_BYTES`` of text, or one longer text."""
    ends, first = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64), 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, side="right")))
        yield batch.slice(first, last - first)
        first = last


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 1, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode every text of ``documents`` (doc_id, text) into token files in ``folder``; returns their index.

    Files follow each other in ascending doc_id, null first; the index has (part, seq, path,
    documents, tokens, start), start being the number of tokens in all files before. Null texts
    count as empty, so they hold ``end_id`` alone; repeated rows stay; an empty table gives no
    files. doc_id is a long or a string. ``tokenizer`` is a file of the tokenizers library, and
    it and ``folder`` must be reachable by all executors. A task that runs again writes new
    files, and the index lists those of the run that counted.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    tasks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TASK_BYTES + 1

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer, end_id).encode, TaskContext.get().partitionId()
        keys, ids, size, seq = [], [], 0, 0

        def close() -> pa.RecordBatch:
            path = f"{folder}/tokens-{part:06d}-{seq:04d}-{uuid.uuid4().hex[:8]}.bin"
            tokens = write_file(path, keys, ids)
            row = {"part": part, "seq": seq, "path": path, "documents": len(keys), "tokens": tokens}
            return pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]))

        for batch in batches:
            for block in _blocks(batch):
                for key, data in zip(block["doc_id"].to_pylist(), encode(block["text"]), strict=True):
                    keys.append(key)
                    ids.append(data)
                    size += len(data) // 4
                    if size >= file_tokens:
                        yield close()
                        keys, ids, size, seq = [], [], 0, seq + 1
        if keys:
            yield close()

    ordered = rows.repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id", "text")
    index = materialize(ordered.mapInArrow(write, _INDEX))
    # One row a file: the running total is small work for one task.
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return index.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_documents(index: DataFrame, doc_id: str = "long") -> DataFrame:
    """(doc_id, start, ids) of every document in the indexed files; ``doc_id`` is the type of their ids, long or string."""
    schema = f"doc_id {doc_id}, start long, ids array<long>"
    kinds = pa.schema([("doc_id", pa.string() if doc_id == "string" else pa.int64()), ("start", pa.int64()), ("ids", pa.list_(pa.int64()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, keys, ends, ids in stored_blocks(batches):
            lengths = np.concatenate([[0], np.cumsum(ends)]).astype(np.int32)
            starts = pa.array(start + lengths[:-1].astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(keys, kinds.field(0).type), starts, pa.ListArray.from_arrays(pa.array(lengths), pa.array(ids.astype(np.int64)))], schema=kinds)

    return _by_file(index.select("path", "start")).mapInArrow(read, schema)


def _by_file(files: DataFrame) -> DataFrame:
    return files.repartition(max(1, files.count()))


def stored_blocks(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[tuple[int, list, np.ndarray, np.ndarray]]:
    """(start, keys, lengths, ids) of consecutive documents of about ``most`` tokens, from rows (path, start)."""
    for batch in batches:
        for row in batch.to_pylist():
            with TokenFile(row["path"]) as file:
                ends, first = file.ends, 0
                while first < len(ends):
                    begin = int(ends[first - 1]) if first else 0
                    last = max(first + 1, int(np.searchsorted(ends, begin + most)))
                    yield row["start"] + begin, file.keys[first:last], np.diff(ends[first:last], prepend=begin), file.ids(begin, int(ends[last - 1]))
                    first = last


def checksums(index: DataFrame, doc_id: str = "long") -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from the indexed files.

    ``doc_id`` is the type of the documents' ids, long or string.

    The checksum is the crc32 of the ids as little-endian unsigned 32-bit integers.
    """
    kinds = pa.schema([("doc_id", pa.string() if doc_id == "string" else pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, keys, lengths, ids in stored_blocks(batches):
            ends, data = np.cumsum(lengths), memoryview(ids.astype("<u4").tobytes())
            crc = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, kinds.field(0).type), pa.array(start + ends - lengths), pa.array(lengths), pa.array(crc, pa.int64())], schema=kinds)

    return _by_file(index.select("path", "start")).mapInArrow(read, f"doc_id {doc_id}, start long, n_tokens long, ids_crc32 long")
