"""Token ids of a corpus in compressed blocks, in order of document key.

The ids are coded with one Huffman code made from their counts over the
whole corpus. A store is a folder with two Parquet tables:

* `codes`: id, bits (the length of its code; the canonical code follows);
* `blocks`: part, block, keys and ends (documents in order and where each
  one's ids end), n_ids, packed (the bits) and checkpoints (bit offsets from
  which decoding can start).

Every block is decoded on its own. Blocks hold whole documents, and about a
million ids; a longer document has a block to itself.

Null texts count as empty and hold the end id only. Null keys come first;
documents with equal keys stand side by side. An empty table gives a store
without blocks.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dronewatch.llm import huffman
from dronewatch.llm.byte_bpe import byte_characters
from dronewatch.llm.pieces import PieceEncoder, in_parts, texts_of
from dronewatch.sources.workdir import new_run_folder

BLOCK_IDS = 1 << 20
#: A plain word before a blank or a stop, else everything up to the next ASCII blank.
_PIECE = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[ \t-\r.,!])|[^ \t-\r]+")
_PLAIN_WORD = re.compile("[a-zà-öø-ÿ]+")


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """Encoder of a word-level tokenizer file; strings of special tokens are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    made = Tokenizer.from_file(path)
    made.encode_special_tokens = True
    model, show = made.model, byte_characters()

    def encode(pieces: list[str]) -> list[list[int]]:
        # A plain word passes normalization and splitting unchanged, so the model alone encodes it, in half the time.
        plain = [_PLAIN_WORD.fullmatch(p) is not None for p in pieces]
        others = iter(made.encode_batch_fast([p for p, own in zip(pieces, plain) if not own],
                                             add_special_tokens=False))
        return [[t.id for t in model.tokenize(p if p.isascii() else "".join([show[b] for b in p.encode()]))]
                if own else next(others).ids for p, own in zip(pieces, plain)]

    return PieceEncoder(encode)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, ids): the ids of each document and the end id, as little-endian 16-bit or 32-bit integers.

    The width is 16 bits where the tokenizer has no more than 65,536 ids.
    """
    wide = id_type(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            ids, ends = piece_encoder(tokenizer_path)(
                [_PIECE.findall(_lower(t)) for t in texts_of(batch)])
            data = np.insert(ids, ends, end_id).astype(wide)
            places = (ends + np.arange(1, len(ends) + 1)) * data.itemsize
            packed = pa.Array.from_buffers(pa.large_binary(), len(ends), [
                None, pa.py_buffer(np.concatenate([[0], places]).astype(np.int64)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([batch["key"], packed.cast(pa.binary())], names=["key", "ids"])

    chosen = docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text")
    return chosen.mapInArrow(run, f"key {chosen.schema['key'].dataType.simpleString()}, ids binary")


def _lower(text: str) -> str:
    """A-Z in lower case, as the tokenizer would make them: fewer distinct pieces to learn."""
    return text.encode().lower().decode()


def id_type(tokenizer_path: str) -> str:
    return "<u2" if Tokenizer.from_file(tokenizer_path).get_vocab_size(with_added_tokens=True) <= 1 << 16 else "<u4"


def id_counts(tokens: DataFrame, wide: str) -> DataFrame:
    """How often each id occurs in rows of packed ids; one row per id and task is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), wide), minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())],
                                         names=["id", "n"])

    return tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id",
          text: str = "text") -> None:
    """Tokenize `docs` and write the store to the new folder `path`."""
    spark = docs.sparkSession
    wide = id_type(tokenizer_path)
    raw = new_run_folder(spark, "token-ids")
    tokenize(docs, tokenizer_path, end_id, key, text).write.option("compression", "zstd").parquet(raw)
    tokens = spark.read.parquet(raw)
    counted = id_counts(tokens, wide).toPandas()  # one row per id of the vocabulary
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"]] = counted["n"]
    lengths = huffman.code_lengths(counts)
    used = np.flatnonzero(lengths)
    spark.createDataFrame(pd.DataFrame({"id": used, "bits": lengths[used].astype(int)}),
                          "id long, bits int").coalesce(1).write.parquet(f"{path}/codes")
    codes = huffman.canonical_codes(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, keys, held, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            kind = batch.schema.field("key").type
            for k, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
                ids = np.frombuffer(ids, wide)
                if held and size + len(ids) > BLOCK_IDS:
                    yield pack(part, block, keys, held, kind)
                    block, keys, held, size = block + 1, [], [], 0
                keys.append(k)
                held.append(ids)
                size += len(ids)
        if held:
            yield pack(part, block, keys, held, kind)

    def pack(part: int, block: int, keys: list, held: list[np.ndarray], kind: pa.DataType) -> pa.RecordBatch:
        ends = np.cumsum([len(x) for x in held])
        packed, checkpoints = huffman.encode(np.concatenate(held), lengths, codes)
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([keys], pa.list_(kind)),
             pa.array([ends], pa.list_(pa.int64())), pa.array([int(ends[-1])], pa.int64()),
             pa.array([packed], pa.binary()), pa.array([checkpoints], pa.list_(pa.int64()))],
            names=["part", "block", "keys", "ends", "n_ids", "packed", "checkpoints"])

    kind = tokens.schema["key"].dataType.simpleString()
    (tokens.repartitionByRange(F.col("key").asc_nulls_first()).sortWithinPartitions(F.col("key").asc_nulls_first())
     .mapInArrow(run, f"part int, block int, keys array<{kind}>, ends array<long>, n_ids long, "
                      "packed binary, checkpoints array<long>")
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_lengths(spark: SparkSession, path: str) -> np.ndarray:
    """Code lengths by id; one row per id of the vocabulary."""
    rows = spark.read.parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.uint8)
    lengths[rows["id"]] = rows["bits"]
    return lengths


def read(spark: SparkSession, path: str, digest_only: bool = False) -> DataFrame:
    """Documents of a store: key, start (ids of all documents before it), n_tokens and ids.

    With digest_only, ids_crc32 (of the ids as little-endian 32-bit integers)
    takes the place of the ids.
    """
    lengths = read_lengths(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("s"))
              .join(parts, "part").select("part", "block", (F.col("part_start") + F.col("s")).alias("block_start")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch[n][i] for n in batch.schema.names}
                ids = huffman.decode(row["packed"].as_py(), row["n_ids"].as_py(),
                                     row["checkpoints"].values.to_numpy(), table)
                ends = row["ends"].values.to_numpy()
                begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                if digest_only:
                    last = pa.array([zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(begins, ends)], pa.int64())
                else:
                    last = pa.ListArray.from_arrays(pa.array(np.concatenate([begins, ends[-1:]]), pa.int32()),
                                                    pa.array(ids, pa.int64()))
                same = np.zeros(len(ends), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [row["keys"].values, pa.array(same + row["part"].as_py()), pa.array(same + row["block"].as_py()),
                     pa.array(begins), pa.array(ends - begins), last],
                    names=["key", "part", "block", "begin", "n_tokens", "last"])

    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    decoded = blocks.mapInArrow(run, f"key {kind}, part int, block int, begin long, n_tokens long, "
                                     f"last {'long' if digest_only else 'array<long>'}")
    return decoded.join(starts, ["part", "block"]).select(
        "key", (F.col("block_start") + F.col("begin")).alias("start"), "n_tokens",
        F.col("last").alias("ids_crc32" if digest_only else "ids"))
