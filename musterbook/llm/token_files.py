"""Read and write a corpus as binary files of token ids, transposed into planes and compressed.

Each file's ids are split into fixed-size blocks. A block is stored as one zstandard frame per *plane*: the least
significant byte of every id, then the next byte, and so on (or bit by bit). Common tokens have small ids, so the high
planes are mostly zero and compress far better separately. A ``.planes`` file is the concatenation of these frames.

The Parquet table ``index`` in the same folder has one row per file, with every frame's size and every document's id
and length, which allows random access to any token range. Only files listed in the index belong to the corpus: each
task attempt writes to unique file names, and Spark commits the index rows of only one attempt.
"""

from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from musterbook.llm.documents import doc_id, text_or_empty
from musterbook.llm.prefix_sums import exclusive_prefix_sum
from musterbook.llm.tasks import (
    Batches,
    sizes_to_offsets,
    map_batches,
    rebatch_by_text_size,
    chunk_ranges_by_size,
)
from musterbook.llm.tokenizing import broadcast_tokenizer, encoder_for, ids_to_binary
from musterbook.sources import files
from musterbook.sources.scratch import materialize

# Maps Hadoop URI schemes to their pyarrow equivalents, for the filesystems pyarrow supports.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}

_DOCUMENTS_PER_FILE = 1 << 16
_IDS_PER_READ = 1 << 21
_FILE_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "format": pa.struct(
            dict.fromkeys(("block_ids", "plane_bits", "planes"), pa.int32())
        ),
        "n_tokens": pa.int64(),
        "frame_bytes": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class PlaneFormat:
    """Block layout: ``block_ids`` ids stored as ``planes`` planes of ``plane_bits`` bits, least significant first."""

    block_ids: int
    plane_bits: int
    planes: int

    def split(self, block: np.ndarray) -> list[np.ndarray]:
        """Split a block into planes. Bit planes pack eight ids per byte, most significant bit first."""
        shifted = [
            (block >> (i * self.plane_bits)).astype(np.uint8)
            for i in range(self.planes)
        ]
        return (
            shifted
            if self.plane_bits == 8
            else [np.packbits(plane & 1) for plane in shifted]
        )

    def join(self, planes: list[np.ndarray]) -> np.ndarray:
        """Rebuild a block from its planes. Bit planes pad a file's final partial block with up to seven zeros."""
        planes = (
            planes
            if self.plane_bits == 8
            else (np.unpackbits(plane)[: self.block_ids] for plane in planes)
        )
        return sum(
            plane.astype(np.uint32) << (i * self.plane_bits)
            for i, plane in enumerate(planes)
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    plane_bits: int = 8,
    block_ids: int = 1 << 16,
    file_ids: int = 1 << 26,
) -> None:
    """Tokenize documents, append ``end_id`` to each, and write them to a new folder in ascending ``doc_id`` order.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes. A task rolls over to a new file after ``file_ids`` ids;
    documents never span files. Null or empty text is written as just ``end_id``. Null document ids sort first, and
    rows with duplicate ids are all written, ordered by text hash. Other columns are ignored, and empty input produces
    an empty index. Filesystems that pyarrow does not support are rejected before any task starts.
    """
    if plane_bits not in (1, 8) or block_ids < 1:
        raise ValueError("Planes have 1 or 8 bits, and a block holds at least one id.")
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds token files.")
    definition = broadcast_tokenizer(spark, tokenizer_path)
    id_bits = max(encoder_for(definition.value).largest_id, end_id).bit_length()
    layout = PlaneFormat(block_ids, plane_bits, planes=-(-id_bits // plane_bits))

    sort_keys = ("doc_id", xxhash64("text"))
    sorted_docs = (
        docs.select(doc_id(), text_or_empty())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_files,
        _resolve_folder_uri(spark, folder),
        definition,
        end_id,
        layout,
        file_ids,
    )
    file_records = materialize(
        map_batches(
            sorted_docs,
            write_partition,
            from_arrow_schema(_FILE_RECORD_SCHEMA).simpleString(),
        ),
        "token_files",
    )
    file_offsets = file_records.select(
        "file",
        exclusive_prefix_sum("n_tokens", Window.orderBy("file")).alias("first_token"),
    )
    file_records.join(file_offsets, "file").write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read the documents that overlap the corpus token range ``[start, stop)``, or all documents by default.

    Returns ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens`` and ``ids`` as little-endian
    unsigned 32-bit integers. Only the required blocks are read, and a corrupt block fails checksum validation.
    """
    first_token = col("first_token")
    index = spark.read.parquet(f"{folder}/index").where(
        (first_token < stop) & (first_token + col("n_tokens") > start)
    )
    read_partition = partial(
        _read_files, _resolve_folder_uri(spark, folder), start, stop
    )
    partitioned_by_file = index.repartitionByRange(max(1, index.count()), first_token)
    return map_batches(
        partitioned_by_file,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to its pyarrow equivalent. Raises ``ValueError`` if the scheme is unsupported."""
    scheme, _, rest = uri.partition(":")
    if scheme not in _ARROW_SCHEMES:
        raise ValueError(
            f"Token files cannot be kept at {uri}. The stores are {', '.join(_ARROW_SCHEMES)}."
        )
    return f"{_ARROW_SCHEMES[scheme]}:{rest}"


def _resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve a folder to a fully qualified pyarrow URI."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    return to_arrow_uri(fs.makeQualified(hadoop_path).toUri().toASCIIString())


class _PlaneWriter:
    """Buffers token ids and writes them one block at a time."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneFormat):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._waiting = np.empty(0, np.uint32)
        self.frame_bytes: list[int] = []
        self.n_tokens = 0

    def add(self, ids: np.ndarray) -> None:
        self.n_tokens += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._layout.block_ids:
            self.write_block()

    def write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._layout.block_ids])
        for plane in self._layout.split(block) if len(block) else ():
            self.frame_bytes.append(
                self._stream.write(self._compressor.compress(plane))
            )


def _write_files(
    uri: str,
    definition: Broadcast,
    end_id: int,
    layout: PlaneFormat,
    file_ids: int,
    batches: Batches,
) -> Batches:
    """Write one partition. File names sort in corpus order."""
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    batches = rebatch_by_text_size(batches)
    for file_number, first_batch in enumerate(batches):
        file_name = f"tokens-{TaskContext.get().partitionId():08d}-{file_number:06d}-{uuid4().hex}.planes"
        doc_ids, doc_tokens = [], []
        with fs.open_output_stream(f"{folder}/{file_name}") as stream:
            writer = _PlaneWriter(stream, layout)
            for batch in chain([first_batch], batches):
                ids, counts = encoder_for(definition.value).encode(
                    batch["text"], end_id
                )
                writer.add(ids)
                doc_ids += batch["doc_id"].to_pylist()
                doc_tokens += counts.tolist()
                if writer.n_tokens >= file_ids or len(doc_ids) >= _DOCUMENTS_PER_FILE:
                    break
            writer.write_block()
        record = (
            file_name,
            asdict(layout),
            writer.n_tokens,
            writer.frame_bytes,
            doc_ids,
            doc_tokens,
        )
        yield pa.record_batch([[value] for value in record], schema=_FILE_RECORD_SCHEMA)


def _read_files(uri: str, start: int, stop: int, index: Batches) -> Batches:
    fs, folder = FileSystem.from_uri(uri)
    for record in chain.from_iterable(batch.to_pylist() for batch in index):
        layout = PlaneFormat(**record["format"])
        frame_offsets = sizes_to_offsets(record["frame_bytes"])
        lengths = np.array(record["doc_tokens"])
        file_offset = record["first_token"]
        doc_offsets = sizes_to_offsets(lengths)
        doc_indices = np.flatnonzero(
            np.maximum(file_offset + doc_offsets[:-1], start)
            < np.minimum(file_offset + doc_offsets[1:], stop)
        )
        with fs.open_input_file(f"{folder}/{record['file']}") as file:
            for begin, end in chunk_ranges_by_size(lengths[doc_indices], _IDS_PER_READ):
                doc_slice = slice(doc_indices[begin], doc_indices[end - 1] + 1)
                ids = _read_ids(
                    file,
                    layout,
                    frame_offsets,
                    doc_offsets[doc_slice.start],
                    doc_offsets[doc_slice.stop],
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(record["doc_ids"][doc_slice], pa.int64()),
                        "start": file_offset + doc_offsets[doc_slice],
                        "n_tokens": lengths[doc_slice],
                        "ids": ids_to_binary(ids, lengths[doc_slice]),
                    }
                )


def _read_ids(
    file: pa.NativeFile,
    layout: PlaneFormat,
    frame_offsets: np.ndarray,
    start: int,
    stop: int,
) -> np.ndarray:
    """Fetch a file's token ids in the range ``[start, stop)`` with a single read."""
    first_block = start // layout.block_ids
    last_block = (stop - 1) // layout.block_ids
    offsets = frame_offsets[
        first_block * layout.planes : (last_block + 1) * layout.planes + 1
    ]
    compressed = np.frombuffer(
        file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
    )
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        np.frombuffer(decompress(frame), np.uint8)
        for frame in np.split(compressed, offsets[1:-1] - offsets[0])
    ]
    blocks = [
        layout.join(planes[i : i + layout.planes])
        for i in range(0, len(planes), layout.planes)
    ]
    block_offset = first_block * layout.block_ids
    return np.concatenate(blocks)[start - block_offset : stop - block_offset]
