"""Training data as Arrow files of token ids in sequences of equal length.

Documents are encoded in order of their ids and packed end to end. A file is in Arrow's file format,
which is its stream format with an index of record batches, and its columns have a fixed size per
row: a reader that maps it into memory gets any sequence, and the mask that goes with it, without
reading or copying anything else. Only a file's last sequence is padded.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from candlelake.llm.archives import opened
from candlelake.llm.encoding import byte_letters
from candlelake.llm.words import sliced
from candlelake.workspace import fresh_dir, ship_package

SEQUENCE_TOKENS = 2048
SEQUENCES_PER_BATCH = 512
#: A file ends with the first document that takes it to this many tokens.
FILE_TOKENS = 64 << 20
END_ID = 0
#: The parts of documents in a sequence, in order; `ends` when the document does not go on in the next.
PARTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("tokens", pa.int32()), ("ends", pa.bool_())]))


#: How byte-level vocabularies cut texts before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Token ids of a byte-level vocabulary, as the tokenizers library gives them.

    The library spends most of its time on keeping track of positions, so another one with the same
    merges does the work. Only a text with over a million white-space characters in a row, where that
    one gives up, goes to the library itself.
    """

    def __init__(self, description: str) -> None:
        parsed = json.loads(description)
        vocabulary, special = parsed["model"]["vocab"], {t["content"]: t["id"] for t in parsed["added_tokens"]}
        made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in parsed["model"]["merges"]]
        if parsed["pre_tokenizer"]["type"] != "ByteLevel" or parsed["normalizer"] or made != sorted(made):
            raise ValueError("expected a byte-level vocabulary whose ids are in the order of its merges")
        codes = {letter: code for code, letter in enumerate(byte_letters())}
        ranks = {bytes(map(codes.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
        self.fast = Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self.library = Tokenizer.from_str(description)
        self.library.no_truncation()
        self.library.no_padding()

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            return self.library.encode(text, add_special_tokens=False).ids


class SequenceFile:
    """Random access to the sequences of an open file, as views of its memory where it is mapped."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.reader = pa.ipc.open_file(source)
        self.batches = self.reader.num_record_batches
        self.last = len(self.reader.get_batch(self.batches - 1)) if self.batches else 0

    def __len__(self) -> int:
        return max(self.batches - 1, 0) * SEQUENCES_PER_BATCH + self.last

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Token ids of a sequence, and whether each is text rather than padding."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        batch, row = self.reader.get_batch(index // SEQUENCES_PER_BATCH), index % SEQUENCES_PER_BATCH
        return batch.column("ids")[row].values.to_numpy(), batch.column("mask")[row].values

    def documents(self) -> Iterator[tuple[int | None, np.ndarray, bool]]:
        """The parts of documents in order: doc_id, token ids, and whether the document ends there."""
        for number in range(self.batches):
            batch = self.reader.get_batch(number)
            ids, at = batch.column("ids").flatten().to_numpy(), 0
            for part in batch.column("documents").flatten().to_pylist():
                yield part["doc_id"], ids[at : at + part["tokens"]], part["ends"]
                at += part["tokens"]


class SequenceWriter:
    """Packs documents into sequences and writes a record batch whenever one is full."""

    def __init__(self, sink: pa.NativeFile, id_type: pa.DataType, length: int) -> None:
        self.length, self.id_type = length, id_type
        self.schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length)), ("documents", PARTS)])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.ids = np.zeros((SEQUENCES_PER_BATCH, length), id_type.to_pandas_dtype())
        self.parts: list[list[dict]] = [[]]
        self.used = self.total = self.documents = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        begin = 0
        while begin < len(ids):
            if self.used == self.length:
                self.next_sequence()
            taken = min(self.length - self.used, len(ids) - begin)
            self.ids[len(self.parts) - 1, self.used : self.used + taken] = ids[begin : begin + taken]
            begin, self.used = begin + taken, self.used + taken
            self.parts[-1].append({"doc_id": doc_id, "tokens": taken, "ends": begin == len(ids)})
        self.total += len(ids)
        self.documents += 1

    def next_sequence(self) -> None:
        if len(self.parts) == SEQUENCES_PER_BATCH:
            self.write()
        else:
            self.parts.append([])
        self.used = 0

    def write(self) -> None:
        count = len(self.parts)
        mask = np.ones((count, self.length), bool)
        mask[-1, self.used :] = False
        self.ids[count - 1, self.used :] = 0
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(self.ids[:count].ravel(), self.id_type), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask.ravel()), self.length),
            pa.array(self.parts, PARTS),
        ]
        self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
        self.parts = [[]]

    def close(self) -> None:
        self.write()
        self.writer.close()


def write_token_files(
    documents: DataFrame, tokenizer_file: str, folder: str, sequence_tokens: int = SEQUENCE_TOKENS, file_tokens: int = FILE_TOKENS
) -> DataFrame:
    """Encode whole texts and write them to files under `folder`, in ascending order of doc_id.

    Each document ends with the id 0. NULL and empty texts consist of that id alone; rows that share
    a doc_id follow each other by text, and rows without one come last. Ids take 16 bits where the
    vocabulary allows. Returns the files in order: path, place, documents, tokens and `start`, the
    number of tokens in the files before. An empty table makes no file.

    Every attempt of a task writes files of its own; only those of attempts that succeeded are
    listed, so what lost executors leave behind is never read.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        description = file.read()
    id_type = pa.uint16() if Tokenizer.from_str(description).get_vocab_size() <= 1 << 16 else pa.uint32()
    sent = spark.sparkContext.broadcast(description)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(sent.value)
        store, root = opened(folder)
        store.create_dir(root, recursive=True)
        place, name, sink, writer = TaskContext.get().partitionId() << 33, "", None, None

        def listed() -> pa.RecordBatch:
            writer.close()
            sink.close()
            return pa.RecordBatch.from_pydict(
                {"path": [name], "place": [place], "documents": [writer.documents], "tokens": [writer.total]}
            )

        for batch in sliced(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                if writer is None:
                    name = f"{uuid.uuid4().hex}.arrow"
                    sink = store.open_output_stream(f"{root}/{name}", compression=None)
                    writer = SequenceWriter(sink, id_type, sequence_tokens)
                writer.add(doc_id, np.array([*tokenizer.encode(text or ""), END_ID], np.uint32))
                if writer.total >= file_tokens:
                    yield listed()
                    writer, place = None, place + 1
        if writer:
            yield listed()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    order = [F.col("doc_id").asc_nulls_last(), F.col("text").asc_nulls_first()]
    rows = rows.repartitionByRange(order[0]).sortWithinPartitions(*order)
    listing, schema = fresh_dir(spark, "token-file-list"), "path string, place bigint, documents bigint, tokens bigint"
    rows.mapInArrow(write, schema).write.parquet(listing)
    earlier = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.schema(schema).parquet(listing).withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """One row per document in the listed files: doc_id, `start` (the number of tokens before it),
    n_tokens and ids_crc32, the checksum of its ids as little-endian 32-bit integers."""
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = opened(folder)
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with store.open_input_file(f"{root}/{path}") as source:
                    rows, size, checksum = [], 0, 0
                    for doc_id, ids, ends in SequenceFile(source).documents():
                        size, checksum = size + len(ids), zlib.crc32(ids.astype("<u4"), checksum)
                        if ends:
                            rows.append((doc_id, start, size, checksum))
                            start, size, checksum = start + size, 0, 0
                    yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    #: A stated number, since the list of paths is so short that Spark would read them all in one task.
    spread = files.repartition(max(files.count(), 1), "path")
    return spread.mapInArrow(read, ", ".join(f"{name} bigint" for name in names))
