"""Sharded storage for a tokenized corpus that can be streamed for training or queried without decoding.

Each shard is a file of checksummed Zstandard frames, each prefixed with its length as a little-endian 64-bit integer:

    HLWM0001 | document ids and token counts as JSON | one frame per wavelet matrix bit plane | length 0

The `manifest` Parquet table is committed last and lists each shard with the corpus position of its first token.
"""

import json
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthlog.llm import storage
from hearthlog.llm.encoder import Encoder
from hearthlog.llm.pieces import PIECE_SLICE_BYTES, read_tokenizer_json
from hearthlog.llm.tasks import get_cached_model, slice_batches, text_or_empty
from hearthlog.llm.wavelet import BitPlane, WaveletMatrix
from hearthlog.llm.words import lengths_to_offsets
from hearthlog.operators.ordering import running_totals, repartition_for_explode
from hearthlog.sources.files import HadoopPath, escape_glob, write_parquet
from hearthlog.sources.scratch import stage
from hearthlog.workers import map_batches

_MAGIC = b"HLWM0001"
_LENGTH_STRUCT = struct.Struct("<Q")


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    eos_token_id: int = 0,
    shard_tokens: int = 2**21,
) -> "TokenShards":
    """Tokenize each full `text`, append `eos_token_id`, and write shards to a new directory in ascending `doc_id` order.

    Null text is treated as empty and produces only the EOS token. Rows are not deduplicated; ties on `doc_id` are
    broken by a hash of the text, and null ids sort last. Other columns are ignored. A shard is closed at the first
    document boundary at or after `shard_tokens`, so documents never span shards. Task retries are idempotent: they
    write the same bytes to the same file names.
    """
    spark = docs.sparkSession
    folder = storage.resolve_new_output_dir(spark, folder)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        read_tokenizer_json(tokenizer_path)
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_cached_model(Encoder, tokenizer_broadcast.value, eos_token_id)
        encoded_docs = (
            document
            for batch in slice_batches(batches, PIECE_SLICE_BYTES)
            for document in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            )
        )
        for shard_index, shard in enumerate(_build_shards(encoded_docs, shard_tokens)):
            file_name = storage.part_file_name(shard_index, ".wm")
            n_bytes = storage.publish(f"{folder}/{file_name}", shard.serialize())
            yield pa.record_batch(
                {
                    "shard": [file_name],
                    "n_tokens": [shard.matrix.size],
                    "n_bytes": [n_bytes],
                }
            )

    sorted_df = docs.select(F.col("doc_id").cast("long"), text_or_empty()).orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text")
    )
    shards_df = stage(
        map_batches(
            sorted_df, write_partition, "shard string, n_tokens bigint, n_bytes bigint"
        )
    )
    cumulative_df = running_totals(
        shards_df, [], ["shard"], {"start": F.col("n_tokens")}
    )
    write_parquet(
        cumulative_df.withColumn("start", F.expr("start - n_tokens")),
        f"{folder}/manifest",
    )
    return TokenShards(spark, folder)


class TokenShards:
    """Reader for the output of `write_shards`. Positions are token offsets from the start of the corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = HadoopPath(spark, folder).absolute()
        self.manifest = spark.read.parquet(escape_glob(f"{self._folder}/manifest"))

    def documents(self) -> DataFrame:
        """Return each document's id, start position and token ids."""

        def decode_documents(shard: Shard, shard_start: int) -> list:
            token_ids = pa.ListArray.from_arrays(
                shard.offsets.astype(np.int32), shard.matrix.decode().astype(np.int32)
            )
            return [shard.doc_ids, shard_start + shard.offsets[:-1], token_ids]

        return self._ask(
            self.manifest,
            decode_documents,
            "doc_id bigint, start bigint, ids array<int>",
        )

    def checksums(self) -> DataFrame:
        """Return each document's id, start position, length and the CRC-32 of its token ids as little-endian uint32."""

        def compute_checksums(shard: Shard, shard_start: int) -> list:
            token_ids = shard.matrix.decode().astype("<u4")
            crcs = [
                zlib.crc32(token_ids[start:stop])
                for start, stop in pairwise(shard.offsets)
            ]
            return [
                shard.doc_ids,
                shard_start + shard.offsets[:-1],
                np.diff(shard.offsets),
                crcs,
            ]

        return self._ask(
            self.manifest,
            compute_checksums,
            "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
        )

    def access(self, start: int, stop: int) -> DataFrame:
        """Return the token ids at positions in `[start, stop)`. Only shards that overlap the range are read."""

        def read_range(shard: Shard, shard_start: int) -> list:
            positions = np.arange(
                max(start, shard_start), min(stop, shard_start + shard.matrix.size)
            )
            return [positions, shard.matrix.access(positions - shard_start)]

        overlapping_df = self.manifest.where(
            (F.col("start") < stop) & (F.expr("start + n_tokens") > start)
        )
        return self._ask(overlapping_df, read_range, "position bigint, token_id bigint")

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the occurrences of each given token id. Returns no rows for an empty corpus."""
        unique_ids = np.unique(np.array(token_ids, np.int64))
        shard_counts_df = self._ask(
            self.manifest,
            lambda shard, _: [
                unique_ids,
                shard.matrix.rank(unique_ids, shard.matrix.size),
            ],
            "token_id long, n long",
        )
        return shard_counts_df.groupBy("token_id").agg(F.sum("n").alias("n"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the corpus position, document id and in-document offset of every occurrence of `token_id`."""

        def find_occurrences(shard: Shard, shard_start: int) -> list:
            (n_matches,) = shard.matrix.rank(np.array([token_id]), shard.matrix.size)
            positions = shard.matrix.select(token_id, np.arange(n_matches))
            doc_indices = np.searchsorted(shard.offsets, positions, side="right") - 1
            return [
                shard_start + positions,
                [shard.doc_ids[i] for i in doc_indices],
                positions - shard.offsets[doc_indices],
            ]

        return self._ask(
            self.manifest,
            find_occurrences,
            "position bigint, doc_id bigint, offset bigint",
        )

    def _ask(
        self,
        manifest_df: DataFrame,
        query_fn: Callable[["Shard", int], list],
        schema_ddl: str,
    ) -> DataFrame:
        folder = self._folder
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

        def query_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                yield pa.record_batch(
                    query_fn(Shard.read(f"{folder}/{entry['shard']}"), entry["start"]),
                    schema=schema,
                )

        return map_batches(
            repartition_for_explode(manifest_df.select("shard", "start")),
            query_partition,
            schema_ddl,
        )


@dataclass(frozen=True)
class Shard:
    """A group of complete documents. The tokens of `doc_ids[i]` are at matrix positions `[offsets[i], offsets[i + 1])`."""

    doc_ids: list[int | None]
    offsets: np.ndarray
    matrix: WaveletMatrix

    def serialize(self) -> Iterator[bytes]:
        metadata = json.dumps(
            {"doc_ids": self.doc_ids, "n_tokens": np.diff(self.offsets).tolist()}
        ).encode()
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        yield _MAGIC
        for section in (metadata, *(plane.packed for plane in self.matrix.planes)):
            frame = compressor.compress(section)
            yield _LENGTH_STRUCT.pack(len(frame)) + frame
        yield _LENGTH_STRUCT.pack(0)

    @classmethod
    def read(cls, path: str) -> "Shard":
        sections = []
        with storage.open_file(path) as stream:
            if stream.read(len(_MAGIC)) != _MAGIC:
                raise ValueError(f"{path} is not a token shard")
            try:
                while length := _LENGTH_STRUCT.unpack(stream.read(_LENGTH_STRUCT.size))[
                    0
                ]:
                    sections.append(
                        zstandard.decompress(stream.read(min(length, stream.size())))
                    )
            except (struct.error, zstandard.ZstdError) as error:
                raise ValueError(f"{path} is damaged") from error
        metadata = json.loads(sections[0])
        offsets = lengths_to_offsets(metadata["n_tokens"])
        planes = [BitPlane(packed, int(offsets[-1])) for packed in sections[1:]]
        return cls(metadata["doc_ids"], offsets, WaveletMatrix(planes))


def _build_shards(
    documents: Iterator[tuple[int | None, np.ndarray]], shard_tokens: int
) -> Iterator[Shard]:
    while True:
        doc_ids, sequences, offsets = [], [], [0]
        for doc_id, token_ids in documents:
            doc_ids.append(doc_id)
            sequences.append(token_ids)
            offsets.append(offsets[-1] + len(token_ids))
            if offsets[-1] >= shard_tokens:
                break
        if not doc_ids:
            return
        yield Shard(
            doc_ids, np.array(offsets), WaveletMatrix.of(np.concatenate(sequences))
        )
