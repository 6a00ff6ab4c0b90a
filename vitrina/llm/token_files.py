"""Token ids of a corpus as Arrow stream files of equal-length sequences with masks."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.bpe import PATTERN
from vitrina.llm.common import stored
from vitrina.session import run_folder

#: A place between a character that is no white space and plain white space: every pre-token ends there.
BETWEEN_WORDS = re.compile(r"(?<=\S)(?=[ \n\t\r])")
BEFORE_BLANK = re.compile(r"[\s\0] |\0")
INDEX = "doc_id long, file string, position long, n_tokens long"


#: Byte-level vocabularies write a byte as its Latin-1 character if that is visible, the others as characters from 256 on.
HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(HIDDEN)}


def pieces_of(text: str) -> list[str]:
    """``text`` cut at such places; single blanks between words are cut at by plain string functions."""
    return BETWEEN_WORDS.split(text) if BEFORE_BLANK.search(text) else text.replace(" ", "\0 ").split("\0")


def _packed(kind: str, ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}{kind}", *ids)


class WordEncoder:
    """Encodes texts with the `tokenizers` library, each different word once.

    Byte-level BPE never merges across the start of a white-space run, so a
    text's ids are those of its pieces.  A new piece is split into pre-tokens,
    and each new one goes through the tokenizer's model.
    The memory of known ones is emptied when it has ``capacity`` of either.
    """

    def __init__(self, vocabulary: bytes, capacity: int = 1_000_000):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary.decode())
        if tokenizer.normalizer is not None:
            raise ValueError("a tokenizer that changes texts first can't encode them word by word")
        self.model, self.split = tokenizer.model, regex.compile(PATTERN).findall
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 65536 else "<u4")
        self.pack = partial(_packed, "H" if self.dtype.itemsize == 2 else "I")
        self.known: dict[str, bytes] = {}
        self.tokens: dict[str, bytes] = {}
        self.capacity = capacity

    def _token(self, token: str) -> bytes:
        found = self.tokens.get(token)
        if found is None:
            visible = token.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            found = self.tokens[token] = self.pack([t.id for t in self.model.tokenize(visible)])
        return found

    def encode(self, text: str) -> np.ndarray:
        pieces = pieces_of(text)
        if max(len(self.known), len(self.tokens)) > self.capacity:
            self.known.clear()
            self.tokens.clear()
        for piece in pieces:
            if piece not in self.known:
                self.known[piece] = b"".join([self._token(token) for token in self.split(piece)])
        return np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), self.dtype)


@lru_cache(maxsize=1)
def encoder_of(vocabulary: bytes) -> WordEncoder:
    """One encoder per worker process, so that later tasks know the words of earlier ones."""
    return WordEncoder(vocabulary)


def file_system(folder: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


class SequenceWriter:
    """Writes a stream of ids as record batches of ``rows`` sequences of ``length`` ids each.

    Column ``tokens`` is a fixed-size list of ids, ``mask`` one of booleans:
    true for ids, false for the padding behind the last one.
    """

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, length: int, rows: int):
        value = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("tokens", pa.list_(value, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_stream(sink, self.schema)
        self.length, self.rows, self.dtype = length, rows, dtype
        self.waiting: list[np.ndarray] = []
        self.size = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= self.length * self.rows:
            self._write(self.length * self.rows)

    def _write(self, step: int) -> None:
        ids, at = np.concatenate(self.waiting), 0
        while len(ids) - at >= step:
            self._batch(ids[at : at + step], step)
            at += step
        self.waiting, self.size = [ids[at:]], len(ids) - at

    def _batch(self, ids: np.ndarray, step: int) -> None:
        padded = np.zeros(step, self.dtype)
        padded[: len(ids)] = ids
        columns = [padded, np.arange(step) < len(ids)]
        self.writer.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(c), self.length) for c in columns], schema=self.schema))

    def close(self) -> None:
        if self.size:
            self._batch(np.concatenate(self.waiting), -(-self.size // self.length) * self.length)
        self.writer.close()


class SequenceFile:
    """Random access to a written file; on a local disk the arrays are views of the mapped file."""

    def __init__(self, path: str):
        fs, name = file_system(path)
        local = isinstance(fs, pa.fs.LocalFileSystem)
        source = pa.memory_map(name) if local else fs.open_input_file(name)
        self.batches = list(pa.ipc.open_stream(source))
        self.rows = self.batches[0].num_rows if self.batches else 1
        self.length = self.batches[0]["tokens"].type.list_size if self.batches else 1

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of sequence ``i``."""
        batch, row = self.batches[i // self.rows], i % self.rows
        return batch["tokens"][row].values.to_numpy(), batch["mask"][row].values.to_numpy(zero_copy_only=False)

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` consecutive ids from position ``start`` of the file."""
        size, parts = self.rows * self.length, []
        while count:
            values = self.batches[start // size]["tokens"].flatten().to_numpy()[start % size :][:count]
            parts.append(values)
            start, count = start + len(values), count - len(values)
        return parts[0] if len(parts) == 1 else np.concatenate([*parts, np.zeros(0, np.uint16)])


def write_token_files(
    docs: DataFrame, vocabulary: bytes, folder: str, end_id: int | None = None, length: int = 2048, rows: int = 64
) -> DataFrame:
    """Encodes ``docs`` (doc_id, text) into Arrow stream files under ``folder``; returns their index.

    Files hold the documents in ascending order of doc_id (NULL first, equal
    ones by text), each with ``end_id`` behind it if given, packed into
    sequences of ``length`` ids.  Only a file's last sequence is padded.  A NULL
    text is an empty one.  The index has a row per document: doc_id, file, the
    position of its first id in the file, and its number of ids.  A task writes
    its file under another name first and renames it at the end, so a repeated
    task replaces the same file.
    """
    target = folder.rstrip("/")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary)
        task = TaskContext.get()
        fs, base = file_system(target)
        fs.create_dir(base)
        name = f"tokens-{task.partitionId():06d}.arrows"
        draft = f"{base}/.{name}.{task.taskAttemptId()}"
        end, position = np.array([] if end_id is None else [end_id], encoder.dtype), 0
        with fs.open_output_stream(draft) as sink:
            out = SequenceWriter(sink, encoder.dtype, length, rows)
            for b in batches:
                starts, sizes = [], []
                for text in b["text"]:
                    ids = np.concatenate([encoder.encode(text.as_py() or ""), end])
                    out.add(ids)
                    starts.append(position)
                    sizes.append(len(ids))
                    position += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [b["doc_id"], pa.repeat(f"{target}/{name}", len(sizes)), pa.array(starts, pa.int64()),
                     pa.array(sizes, pa.int64())], ["doc_id", "file", "position", "n_tokens"])
            out.close()
        fs.move(draft, f"{base}/{name}")

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(run, INDEX), "token-index")


def with_starts(index: DataFrame) -> DataFrame:
    """The index with ``start``: the number of ids of all documents before this one."""
    sizes = index.groupBy("file").agg(F.sum("n_tokens").alias("size"))  # one row per file
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return index.join(offsets, "file").withColumn("start", F.col("before") + F.col("position")).drop("before")


def map_documents(index: DataFrame, column: str, kind: str, of_ids) -> DataFrame:
    """The index with ``column``: ``of_ids`` of each document's ids, read back from the files."""
    as_arrow = {"long": pa.int64(), "string": pa.string()}[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = opened = None
        for b in batches:
            found = []
            for file, start, count in zip(*(b[c].to_pylist() for c in ("file", "position", "n_tokens"))):
                if file != name:
                    name, opened = file, SequenceFile(file)
                found.append(of_ids(opened.ids(start, count)))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(found, as_arrow)], [*b.schema.names, column])

    return index.mapInArrow(run, f"{INDEX}, {column} {kind}")


def new_folder(docs: DataFrame) -> str:
    return run_folder(docs.sparkSession, "token-files")
