"""Token ids as flat binary files for training loaders.

A data set is a folder with three files for each partition and one table:

* ``part-N.tokens``: the ids of all its documents one after the other, as little-endian unsigned integers of
  16 bits where the vocabulary allows it, else of 32 bits;
* ``part-N.offsets``: 64-bit numbers; document ``i`` holds the ids from ``offsets[i]`` up to ``offsets[i +
  1]``, counted from the start of the file;
* ``part-N.documents``: the 64-bit ids of the documents;
* ``parts``: a Parquet table with the files' names, counts and bases. A part's base is the number of ids in
  all parts before it, so ``base + offsets[i]`` is a position in the whole data set.

Documents are in ascending order of their ids over all parts. All files can be memory-mapped.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridescope.llm.files import NewFile, locate
from ridescope.llm.word_ids import WordIds, slices
from ridescope.storage import new_folder

NO_ID = np.iinfo(np.int64).min


@dataclass
class SharedTokenizer:
    """A tokenizer for all tasks of a worker, which also share its table of words."""

    tokenizer_json: str

    @cached_property
    def tokenizer(self):
        # Every core has a task of its own already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.tokenizer_json)

    @cached_property
    def dtype(self) -> str:
        return id_type(self.tokenizer.get_vocab_size(with_added_tokens=True))

    @cached_property
    def words(self) -> WordIds:
        return WordIds(self.encode)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words``, encoded together, and how many of them each word has."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ends = np.cumsum([len(word) + 1 for word in words])
        word = np.searchsorted(ends, [start for start, _ in found.offsets], "right")
        return np.array(found.ids, np.int32), np.bincount(word, minlength=len(words))


def id_type(vocabulary_size: int) -> str:
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` to it, and write the data set described above.

    ``tokenizer_json`` is the content of a tokenizer file whose pre-tokenizer drops white space. A null or
    empty text is just the end id. Rows that share an id are written one after the other; a null id comes
    first. Other columns are ignored. An empty table gives a data set without parts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(SharedTokenizer(tokenizer_json))

    def write(batches):
        part = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if part is None:
                part, dtype = TaskContext.get().partitionId(), shared.value.dtype
                tokens, offsets, ids = [NewFile(folder, f"part-{part:05d}.{kind}")
                                        for kind in ("tokens", "offsets", "documents")]
                offsets.write(np.zeros(1, "<i8").tobytes())
            for texts in slices(batch.column(1)):
                found, ends = shared.value.words.encode_texts(texts)
                written = tokens.size // np.dtype(dtype).itemsize
                tokens.write(np.insert(found, ends, end_id).astype(dtype).tobytes())
                offsets.write((written + ends + np.arange(1, len(ends) + 1)).astype("<i8").tobytes())
            ids.write(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
        if part is not None:
            for file in (tokens, offsets, ids):
                file.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "dtype": [dtype],
                "documents": pa.array([ids.size // 8], pa.int64()),
                "tokens": pa.array([tokens.size // np.dtype(dtype).itemsize], pa.int64())})

    in_order = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                .repartitionByRange("id").sortWithinPartitions("id"))
    parts = in_order.mapInArrow(write, "part int, dtype string, documents long, tokens long")
    parts.write.parquet(f"{folder}/counts")
    # One row for each part.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (docs.sparkSession.read.schema(parts.schema).parquet(f"{folder}/counts")
     .withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
     .write.parquet(f"{folder}/parts"))


def read_token_files(spark: SparkSession, folder: str, rows_per_batch: int = 2000) -> DataFrame:
    """The documents of a data set: ``doc_id``, ``start`` and ``ids``.

    ``start`` is the position of a document's first id in the whole data set. ``ids`` are its ids as
    little-endian unsigned 32-bit integers. Files on a mounted file system are memory-mapped.
    """
    def open_file(name: str, dtype: str) -> np.ndarray:
        system, path = locate(f"{folder}/{name}")
        if system.type_name == "local":
            return np.memmap(path, dtype=dtype, mode="r")
        with system.open_input_file(path) as file:
            return np.frombuffer(file.read_buffer(), dtype=dtype)

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                name = f"part-{row['part']:05d}"
                tokens = open_file(f"{name}.tokens", row["dtype"])
                offsets, ids = open_file(f"{name}.offsets", "<i8"), open_file(f"{name}.documents", "<i8")
                for at in range(0, len(ids), rows_per_batch):
                    some = np.array(ids[at:at + rows_per_batch])
                    ends = offsets[at:at + len(some) + 1]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(some, pa.int64(), mask=some == NO_ID),
                        "start": pa.array(ends[:-1] + row["base"], pa.int64()),
                        "ids": pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(ends[:-1], ends[1:])],
                                        pa.binary())})

    parts = spark.read.parquet(f"{folder}/parts")
    return (parts.repartition(max(1, parts.count()), "part")
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def tokenize_documents(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the texts of ``docs`` as token files and describe every document from the files.

    ``tokenizer_file`` is a tokenizer of the tokenizers library, by default ``word_bpe_49k.json`` in the
    folder that TOKENIZER_DIR names. Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the
    checksum of its ids.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    folder = new_folder(docs.sparkSession, "tokens")
    write_token_files(docs, folder, tokenizer_json, end_id)
    return read_token_files(docs.sparkSession, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents as binary files: position, count and checksum of each document."""
    return tokenize_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
