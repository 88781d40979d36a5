"""Token ids of a corpus in Arrow files of equal-length sequences.

Documents follow each other by id, each with an end id, and their ids are cut into
sequences of one length.  A file holds record batches of equally many sequences, as
fixed-size lists of ids and of a mask that is false where the last sequence is
filled up.  So the place of any sequence follows from its number, and a memory map
gives it without copying or decoding.  An index file beside it has the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adega.llm.tokens import text_encoder

SEQUENCE_IDS = 1024
BATCH_SEQUENCES = 512
END_ID = 0


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"\w+:/", uri):
        return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
    return fs.LocalFileSystem(), uri


def _shared(spark: SparkSession, folder: str) -> str:
    """``folder`` with its file system, so that tasks write where Spark itself does; without one, the default is meant."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


class TokenFile:
    """Random access to the ids of one file, mapped into memory where the file is local."""

    def __init__(self, uri: str):
        system, path = _open(uri)
        source = pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)
        self.batches = pa.ipc.open_file(source)
        self.length = self.batches.schema.field("ids").type.list_size
        self.in_batch = BATCH_SEQUENCES * self.length

    def sequence(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of one sequence."""
        row = self.batches.get_batch(number // BATCH_SEQUENCES).slice(number % BATCH_SEQUENCES, 1)
        return row["ids"].flatten().to_numpy(), row["mask"].flatten()

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from ``start`` on, counted over the sequences of the file."""
        parts = []
        while count:
            values = self.batches.get_batch(start // self.in_batch)["ids"].flatten()
            part = values.slice(start % self.in_batch, count).to_numpy()
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint32)])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, length: int = SEQUENCE_IDS) -> None:
    """Write ``docs (doc_id, text)`` to ``folder``, which all machines must share; ``tokenizer`` is the file's text.

    Null and empty texts have the end id alone.  Rows with one id follow each other by
    text; rows without id come first.  Each task attempt writes files of its own and the list in
    ``folder/files`` names those that count, so lost executors leave nothing wrong.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)
    folder = _shared(docs.sparkSession, folder)

    def write(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(spec.value)
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
        system, path = _open(folder)
        system.create_dir(path)
        kind = pa.from_numpy_dtype(encoder.dtype)
        schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        index = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        end = np.array([END_ID], encoder.dtype).tobytes()
        total, n_docs, held = 0, 0, bytearray()
        full = length * BATCH_SEQUENCES * encoder.dtype.itemsize

        def batch(data: bytes) -> pa.RecordBatch:
            ids = np.frombuffer(data, encoder.dtype)
            rows = -(-len(ids) // length)
            ids = np.concatenate([ids, np.full(rows * length - len(ids), END_ID, encoder.dtype)])
            mask = np.arange(rows * length) < len(data) // encoder.dtype.itemsize
            return pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (ids, mask)],
                                              schema=schema)

        with (system.open_output_stream(f"{path}/{name}.arrow") as out, pa.ipc.new_file(out, schema) as ids_file,
              system.open_output_stream(f"{path}/{name}.index.arrow") as out2, pa.ipc.new_file(out2, index) as index_file):
            for part in rows:
                sizes = []
                for found in encoder.encode(x.as_py() for x in part["text"]):
                    sizes.append(len(found) // encoder.dtype.itemsize + 1)
                    held += found + end
                    while len(held) >= full:
                        ids_file.write_batch(batch(bytes(held[:full])))
                        del held[:full]
                sizes = np.array(sizes, np.int64)
                starts = total + np.cumsum(sizes) - sizes
                index_file.write_batch(pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(starts), pa.array(sizes)], schema=index))
                total, n_docs = total + int(sizes.sum()), n_docs + len(sizes)
            if held:
                ids_file.write_batch(batch(bytes(held)))
        yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "file": [name], "n_docs": [n_docs], "n_tokens": [total]})

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, "part long, file string, n_docs long, n_tokens long").write.parquet(f"{folder}/files"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in ``folder``.

    ``start`` counts the ids of all documents before it; ``ids``, with the end id, are
    little-endian unsigned 32-bit integers in one binary value.
    """
    folder = _shared(spark, folder)
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in rows for r in batch.to_pylist()):
            tokens = TokenFile(f"{folder}/{row['file']}.arrow")
            system, path = _open(f"{folder}/{row['file']}.index.arrow")
            with system.open_input_file(path) as source:
                index = pa.ipc.open_file(source)
                for part in (index.get_batch(i).slice(at, 500) for i in range(index.num_record_batches)
                             for at in range(0, index.get_batch(i).num_rows, 500)):
                    ids = [tokens.ids(a, n).astype("<u4").tobytes()
                           for a, n in zip(part["start"].to_pylist(), part["n_tokens"].to_pylist(), strict=True)]
                    starts = pa.array(part["start"].to_numpy() + row["before"])
                    yield pa.RecordBatch.from_arrays([part["doc_id"], starts, part["n_tokens"], pa.array(ids, pa.binary())],
                                                     ["doc_id", "start", "n_tokens", "ids"])

    # A row stands for a whole file, so the rows are dealt out by number, which adaptive execution leaves as it is.
    return (placed.where("n_docs > 0").select("file", "before").repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
