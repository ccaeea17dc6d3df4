"""Storage of a tokenized corpus as flat binary files that a trainer can memory-map.

Documents are sorted by ascending id and split into shards. Each shard has three little-endian
files under ``data/``:

- ``NAME.tokens``: the token ids, as uint16, or uint32 if they do not fit;
- ``NAME.offsets``: the uint64 offset of each document in that file, followed by the end offset;
- ``NAME.docs``: each document's id, as an int64 followed by a null-flag byte (1 for null).

The ``manifest`` Parquet table lists the shards with ``token_base`` and ``document_base``, the
prefix sums that convert shard-local offsets to corpus-wide offsets. This lets each task encode and
write in a single pass, without waiting for the size of any other shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from objectframe.llm.batches import (
    flatten_binary_array,
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
    iter_chunk_slices,
)
from objectframe.llm.frames import AliasedFrame, encode_utf8
from objectframe.llm.piece_encoder import PieceEncoder
from objectframe.llm.storage import TaskFolder, attempt_name
from objectframe.sources.files import Folder

_OFFSET_DTYPE = np.dtype("<u8")
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("is_null", "?")])
_ENCODE_CHUNK_BYTES = 4 << 20
_READ_CHUNK_TOKENS = 2 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    parse_special_tokens: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenFiles:
    """Tokenize each text, append ``end_id``, and write the token ids to a new ``folder``.

    Null or empty text is encoded as just ``end_id``. Null ids sort last. Rows with duplicate ids
    are all written, ordered by text hash. Empty input produces an empty manifest. Other columns are
    ignored. If ``parse_special_tokens`` is true (the tokenizer's own default), special tokens that
    appear literally in a text are encoded as those tokens; otherwise they are treated as plain text.
    """
    spark = documents.sparkSession
    if Folder(spark, folder).holds("manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    end_token = np.array(end_id, "<u2" if max_token_id < 1 << 16 else "<u4")
    setup = spark.sparkContext.broadcast(
        {"arguments": (tokenizer_json, parse_special_tokens)}
    )
    write_partition = partial(_write_shard, _data_uri(spark, folder), setup, end_token)

    source = AliasedFrame(documents)
    texts = source.frame.select(
        source[id_column].cast("long").alias("doc_id"),
        encode_utf8(source[text_column]).alias("bytes"),
    ).withColumn("tie", F.xxhash64("bytes"))
    sort_keys = [F.asc_nulls_last("doc_id"), F.asc("tie")]
    shards = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition,
            "shard long, name string, token_bytes long, documents long, tokens long",
        )
    )

    # Safe to collect: there is only one small row per partition.
    manifest = shards.toArrow().sort_by("shard")
    setup.unpersist()
    for size_column, base_column in (
        ("documents", "document_base"),
        ("tokens", "token_base"),
    ):
        manifest = manifest.append_column(
            base_column, [lengths_to_offsets(manifest[size_column].to_numpy())[:-1]]
        )
    spark.createDataFrame(manifest).coalesce(1).write.parquet(f"{folder}/manifest")
    return TokenFiles(spark, folder)


class TokenFiles:
    """Reader for the output of ``write_token_files``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.manifest = spark.read.parquet(f"{folder}/manifest")
        self._uri = _data_uri(spark, folder)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``token_ids`` per document."""
        return self._read("token_ids", "array<int>", _build_id_lists)

    def checksums(self) -> DataFrame:
        """Return the same rows as ``documents``, with ``ids_crc32`` instead of ``token_ids``.

        The CRC-32 is computed over the token ids as little-endian 32-bit integers.
        """
        return self._read("ids_crc32", "long", _compute_checksums)

    def _read(self, name: str, data_type: str, describe) -> DataFrame:
        partition_count = max(self.manifest.count(), 1)
        return self.manifest.repartition(partition_count).mapInArrow(
            partial(_read_shards, self._uri, name, describe),
            f"doc_id long, start long, n_tokens long, {name} {data_type}",
        )


class TokenShard:
    """A shard's files as arrays. ``shard[n]`` is a zero-copy view of document n's token ids."""

    def __init__(self, data_uri: str, name: str, token_bytes: int):
        def load_array(suffix: str, dtype: np.dtype) -> np.ndarray:
            with TaskFolder(data_uri).open(f"{name}.{suffix}") as file:
                return np.frombuffer(file.read_buffer(), dtype)

        self.tokens = load_array("tokens", np.dtype(f"<u{token_bytes}"))
        self.offsets = load_array("offsets", _OFFSET_DTYPE)
        self.documents = load_array("docs", _DOCUMENT_DTYPE)
        if len(self.offsets) != len(self) + 1 or self.offsets[-1] != len(self.tokens):
            raise ValueError(f"The files of shard {name} do not fit together")

    def __len__(self) -> int:
        return len(self.documents)

    def __getitem__(self, number: int) -> np.ndarray:
        return self.tokens[self.offsets[:-1][number] : self.offsets[1:][number]]


def _data_uri(spark: SparkSession, folder: str) -> str:
    return Folder(spark, f"{folder}/data").uri()


def _get_worker_encoder(setup: Broadcast) -> PieceEncoder:
    """Return this worker's encoder, creating it on first use.

    Workers retain broadcast values across tasks, so the encoder's piece cache is reused too.
    """
    if "encoder" not in setup.value:
        setup.value["encoder"] = PieceEncoder(*setup.value["arguments"])
    return setup.value["encoder"]


def _write_shard(
    uri: str, setup: Broadcast, end_id: np.ndarray, batches: Iterator[pa.RecordBatch]
):
    batch = next(batches, None)
    if batch is None:
        return
    folder = TaskFolder(uri)
    name = attempt_name()
    encoder = _get_worker_encoder(setup)
    document_count = token_count = 0
    with (
        folder.create(f"{name}.tokens") as token_file,
        folder.create(f"{name}.offsets") as offset_file,
        folder.create(f"{name}.docs") as document_file,
    ):
        offset_file.write(np.zeros(1, _OFFSET_DTYPE))
        while batch is not None:
            for rows in iter_chunk_slices(
                flatten_binary_array(batch["bytes"])[1], _ENCODE_CHUNK_BYTES
            ):
                token_ids, offsets = flatten_list_array(
                    encoder.encode(batch["bytes"][rows])
                )
                end_offsets = token_count + np.cumsum(np.diff(offsets) + 1)
                token_file.write(
                    np.insert(token_ids.astype(end_id.dtype), offsets[1:], end_id)
                )
                offset_file.write(end_offsets.astype(_OFFSET_DTYPE))
                token_count = int(end_offsets[-1])
            entries = np.empty(len(batch), _DOCUMENT_DTYPE)
            entries["id"] = batch["doc_id"].fill_null(0)
            entries["is_null"] = batch["doc_id"].is_null()
            document_file.write(entries.tobytes())
            document_count += len(batch)
            batch = next(batches, None)
    metadata = {
        "shard": TaskContext.get().partitionId(),
        "name": name,
        "token_bytes": end_id.itemsize,
    }
    yield pa.RecordBatch.from_pylist(
        [{**metadata, "documents": document_count, "tokens": token_count}]
    )


def _read_shards(uri: str, name: str, describe, batches: Iterator[pa.RecordBatch]):
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        shard = TokenShard(uri, entry["name"], entry["token_bytes"])
        offsets = shard.offsets.astype(np.int64)
        for rows in iter_chunk_slices(offsets, _READ_CHUNK_TOKENS):
            bounds = offsets[rows.start : rows.stop + 1]
            documents = shard.documents[rows]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["id"].copy(), mask=documents["is_null"].copy()
                    ),
                    "start": entry["token_base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    name: describe(
                        shard.tokens[bounds[0] : bounds[-1]], bounds - bounds[0]
                    ),
                }
            )


def _build_id_lists(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return build_list_array(tokens.astype(np.int32), offsets)


def _compute_checksums(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        map(zlib.crc32, np.split(tokens.astype("<u4"), offsets[1:-1])), pa.int64()
    )
