"""Token ids as flat unsigned integer files that training jobs can memory-map.

Documents are range-partitioned by id, and every partition writes one shard of three flat
little-endian files::

    NAME.tokens    the ids of all its documents end to end, 16 bits each if the vocabulary allows, else 32
    NAME.offsets   one unsigned 64-bit offset per document, and the end of the last
    NAME.ids       the documents' ids, signed 64-bit

An index table names the shards in order. The place of a shard in the whole corpus, its
base, is the sum of the tokens before it. So document ``i`` of a shard starts at
``base + offsets[i]``, and any token range is found without reading what lies before it.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import cache
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SHARD = "shard int, name string, n_docs long, n_tokens long, width int"
#: Stands for a missing document id in the ids file.
NO_ID = np.iinfo(np.int64).min
#: Words whose ids a worker remembers; beyond that it forgets those it has not met for longest.
REMEMBERED_WORDS = 1_000_000
#: Bytes of text encoded at a time. More would share more words, and take more memory.
TEXT_BYTES = 4 << 20
#: New words encoded as one text, and the rare word put between them.
TOGETHER, MARK = 100, "\x01"


class WordEncoder:
    """Encodes UTF-8 texts word by word and remembers the ids of words it has met.

    Exact for tokenizers that drop white space and never join what it separates: a text's
    ids are then those of its words.
    """

    def __init__(self, path: str, end_id: int) -> None:
        # Spark runs a task on every core; threads of the library's own would only compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        self.end = end_id.to_bytes(self.width, "little")
        # Words met lately, and those met before them.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids

    def _spell(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word.

        A call for each word would cost more than its encoding, so many form one text. Its marks show where the words
        end. A surplus of marks means that some word holds one itself, and then each is encoded alone.
        """
        parts = [words[k : k + TOGETHER] for k in range(0, len(words), TOGETHER)]
        found = self.tokenizer.encode_batch_fast([f" {MARK} ".join(part) for part in parts], add_special_tokens=False)
        for part, encoded in zip(parts, found):
            ids = np.array(encoded.ids, f"<u{self.width}")
            marks = np.flatnonzero(ids == self.mark[0]) if len(self.mark) == 1 else ids[:0]
            if len(marks) == len(part) - 1:
                packed, ends = ids.tobytes(), (marks * self.width).tolist()
                yield from (packed[a:b] for a, b in zip([0, *(e + self.width for e in ends)], [*ends, len(packed)]))
            else:
                alone = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
                yield from (np.array(e.ids, f"<u{self.width}").tobytes() for e in alone)

    def _learn(self, words: list[str]) -> None:
        """Makes sure that ``known`` has all these words. Once full it becomes ``older``, and what was older is forgotten."""
        missing = [w for w in words if w not in self.known]
        if len(self.known) + len(missing) > REMEMBERED_WORDS // 2:
            self.older, self.known, missing = self.known, {}, words
        new = [w for w in missing if w not in self.older]
        self.known.update((w, self.older[w]) for w in missing if w in self.older)
        self.known.update(zip(new, self._spell(new)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and where each text's end."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = words.flatten().dictionary_encode()
        # Much faster than to_pylist, which makes an Arrow scalar of every word first.
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        spelled = [*map(self.known.__getitem__, distinct), self.end]
        lengths = np.fromiter(map(len, spelled), np.int64, len(spelled)) // self.width
        bounds = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
        # The end id counts as one more word behind each text.
        order = np.insert(coded.indices.to_numpy().astype(np.int64), bounds, len(distinct))
        sizes = lengths[order]
        ends = np.cumsum(sizes)
        source = np.repeat((np.cumsum(lengths) - lengths)[order] - (ends - sizes), sizes) + np.arange(ends[-1])
        return np.frombuffer(b"".join(spelled), f"<u{self.width}")[source], ends[bounds + np.arange(len(bounds))]


#: One encoder for all tasks of a worker.
_encoder = cache(WordEncoder)


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder, which may be a plain path."""
    return fs.FileSystem.from_uri(uri if "://" in uri else f"file://{os.path.abspath(uri.removeprefix('file:'))}")


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Writes one partition. A repeated task writes files of another name, and the index has those of the one that ended."""
    from pyspark import TaskContext

    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    shard, encoder = TaskContext.get().partitionId(), _encoder(tokenizer, end_id)
    name = f"{shard:06d}-{uuid.uuid4().hex[:12]}"
    ids, ends, size = [np.empty(0, np.int64)], [np.zeros(1, np.int64)], 0
    with store.open_output_stream(f"{path}/{name}.tokens") as out:
        for batch in batches:
            ids.append(batch.column("id").fill_null(NO_ID).to_numpy(zero_copy_only=False))
            texts = batch.column("text")
            rows = max(1, len(texts) * TEXT_BYTES // max(1, texts.nbytes))
            for first in range(0, len(texts), rows):
                tokens, stops = encoder.encode(texts.slice(first, rows))
                out.write(tokens.tobytes())
                ends.append(size + stops)
                size += len(tokens)
    if len(ends) == 1:
        return
    ends = np.concatenate(ends)
    for kind, values in (("offsets", ends.astype("<u8")), ("ids", np.concatenate(ids).astype("<i8"))):
        with store.open_output_stream(f"{path}/{name}.{kind}") as out:
            out.write(values.tobytes())
    yield pa.RecordBatch.from_pydict(
        {"shard": pa.array([shard], pa.int32()), "name": [name], "n_docs": [len(ends) - 1], "n_tokens": [size], "width": pa.array([encoder.width], pa.int32())}
    )


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all texts into ``folder`` in ascending order of ``id_col`` (a long); returns the index.

    ``folder`` must be new and shared by all executors. ``tokenizer`` is the path of a
    tokenizer file that drops white space. ``end_id`` is appended to each document. A null
    or empty text has only that. Rows without id come first; rows that repeat an id are
    documents of their own, in any order. The index ``(shard, name, n_docs, n_tokens, width,
    base)`` is stored as ``folder/index`` and has no row for an empty table.
    """
    spark = docs.sparkSession
    written = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "id")
        .sortWithinPartitions("id")
        .mapInArrow(lambda batches: _write_shard(batches, f"{folder}/shards", tokenizer, end_id), SHARD)
    )
    written.write.parquet(f"{folder}/written")
    shards = spark.read.schema(SHARD).parquet(f"{folder}/written")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(f"{folder}/index")
    return spark.read.schema(f"{SHARD}, base long").parquet(f"{folder}/index")


def map_file(folder: str, name: str, dtype: str) -> np.ndarray:
    """A flat file as an array: memory-mapped on a mounted file system, else read."""
    store, path = _store(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", dtype=dtype, mode="r")
    with store.open_input_file(f"{path}/{name}") as file:
        return np.frombuffer(file.read(), dtype=dtype)


def _read_shards(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            tokens = map_file(folder, f"{shard['name']}.tokens", f"<u{shard['width']}")
            offsets = map_file(folder, f"{shard['name']}.offsets", "<u8").astype(np.int64)
            ids = map_file(folder, f"{shard['name']}.ids", "<i8")
            sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, mask=ids == NO_ID), pa.array(offsets[:-1] + shard["base"]), pa.array(np.diff(offsets)), pa.array(sums, pa.int64())],
                ["id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` per document, from the files.

    ``start`` counts the tokens of all documents before; the check sum is over the ids as
    little-endian unsigned 32-bit integers, whatever their width in the file.
    """
    index = spark.read.schema(f"{SHARD}, base long").parquet(f"{folder}/index")
    # A stated number keeps the few rows of the index apart, so that many tasks read the files.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return index.repartition(tasks, "shard").mapInArrow(
        lambda batches: _read_shards(batches, f"{folder}/shards"), "id long, start long, n_tokens long, ids_crc32 long"
    )
