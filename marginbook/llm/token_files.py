"""Read and write binary token files for training, with Elias-Fano encoded document boundaries.

A file starts with the concatenated token ids of its documents, stored as 2- or 4-byte little-endian integers so it
can be memory-mapped directly. These are followed by the boundaries and document ids, both Elias-Fano encoded, and a
footer. Each boundary takes about `2 + log2(mean length)` bits, compared with 64 in a plain offset table.

Each task attempt writes uniquely named files, and only the manifest, which Spark commits, determines which files
belong to the dataset. A lost executor can therefore leave orphaned files, but no missing or duplicate data.
"""

import struct
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from marginbook.functions.columns import alias_columns
from marginbook.llm import elias_fano
from marginbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
    slice_texts,
)
from marginbook.llm.elias_fano import EliasFano
from marginbook.llm.tasks import ship_package, sanitize_text
from marginbook.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    library_encoder,
    broadcast_tokenizer,
)
from marginbook.operators.ordered import sum_before, with_running_measures
from marginbook.sources.files import SharedPath, generate_unique_name

# Fields: boundary index bytes, document id index bytes, minimum document id, bytes per token id, magic bytes.
_FOOTER = struct.Struct("<IIqB8s")
_MAGIC = b"TOKENEF1"

_MANIFEST_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        "part": pa.int32(),
        "file": pa.string(),
        "documents": pa.int64(),
        "tokens": pa.int64(),
    }
)
_TOKENS_PER_READ = 1 << 20

# A tokenized slice of texts: (document ids, concatenated token ids, token count per document).
_Slice = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    eos_id: int,
    tokenizer_path: str | None = None,
    tokens_per_file: int = 1 << 27,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each full text, append `eos_id`, and write the tokens to a new folder in ascending document id order.

    A file is closed once it reaches `tokens_per_file` tokens; documents never span files. A null or empty text
    produces only `eos_id`. Null ids sort first, and rows with duplicate ids are all written in a deterministic order.
    Empty input produces an empty manifest. The folder must be on a file system that PyArrow supports.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    max_token_id = max(
        eos_id, *Tokenizer.from_str(tokenizer.value).get_vocab().values()
    )
    token_dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
    root = SharedPath(spark, folder).absolute().uri
    slice_bytes = min(ENCODING_SLICE_BYTES, tokens_per_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_Slice]:
        for batch in batches:
            for span in slice_texts(batch["text"], slice_bytes):
                ids, offsets = library_encoder(tokenizer.value)(batch["text"][span])
                yield batch["id"][span], np.insert(
                    ids.astype(token_dtype), offsets[1:], eos_id
                ), np.diff(offsets) + 1

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        slices = tokenize_batches(batches)
        for part, first_slice in enumerate(slices):
            fs, path = _resolve_file_system(root)
            fs.create_dir(path)
            name = generate_unique_name(f"tokens-{task:06}-{part:04}") + ".bin"
            with fs.open_output_stream(f"{path}/{name}") as stream:
                counts = _write_file(
                    stream,
                    chain([first_slice], slices),
                    tokens_per_file,
                    token_dtype.itemsize,
                )
            yield pa.RecordBatch.from_pylist(
                [{"task": task, "part": part, "file": name, **counts}], _MANIFEST_SCHEMA
            )

    texts_df = docs.select(
        *alias_columns(
            id=F.col(id_column).cast("bigint"), text=sanitize_text(text_column)
        )
    )
    # Including the text hash lets a heavily skewed id be split across several range partitions.
    sort_keys = ["id", F.xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(f"{root}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its name, `documents` and `tokens` counts, and global token offset (`start`)."""
    df = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        (SharedPath(spark, folder) / "manifest").uri
    )
    return with_running_measures(
        df, [], ["task", "part"], start=sum_before("tokens", "bigint")
    )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    `ids` is an array or, if `as_bytes` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    root = SharedPath(spark, folder).absolute().uri
    ids_type = pa.binary() if as_bytes else pa.list_(pa.int32())
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "start": pa.int64(),
            "n_tokens": pa.int64(),
            "ids": ids_type,
        }
    )

    def read_documents(file: TokenFile, start: int) -> Iterator[pa.RecordBatch]:
        doc_ids = file.doc_ids()
        boundaries = file.boundaries(0, len(file))
        for span in slice_by_size(np.diff(boundaries), _TOKENS_PER_READ):
            ids = file.tokens(span.start, span.stop).astype("<i4")
            offsets = boundaries[span.start : span.stop + 1] - boundaries[span.start]
            tokens = (
                [part.tobytes() for part in np.split(ids, offsets[1:-1])]
                if as_bytes
                else to_list_array(ids, offsets)
            )
            yield pa.record_batch(
                [doc_ids[span], boundaries[span] + start, np.diff(offsets), tokens],
                schema=schema,
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_file_system(root)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as source:
                yield from read_documents(TokenFile(source), entry["start"])

    manifest_df = read_manifest(spark, folder).select(
        "file", F.col("start").cast("bigint")
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return manifest_df.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


class TokenFile:
    """Random-access reader for the documents in an open token file, such as `pyarrow.memory_map(path)`."""

    def __init__(self, source: pa.NativeFile):
        footer_offset = source.size() - _FOOTER.size
        footer = (
            source.read_at(_FOOTER.size, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        boundary_bytes, doc_id_bytes, self._lowest_doc_id, self._width, _ = (
            _FOOTER.unpack(footer)
        )
        index = source.read_at(
            boundary_bytes + doc_id_bytes, footer_offset - doc_id_bytes - boundary_bytes
        )
        self._boundaries = EliasFano(index[:boundary_bytes])
        self._doc_ids = EliasFano(index[boundary_bytes:])
        self._source, self._null_ids = source, len(self) - len(self._doc_ids)

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def boundaries(self, start: int, stop: int) -> np.ndarray:
        """Return the start offsets of the documents at indices [start, stop), plus the end offset of the last one."""
        return self._boundaries.select(start, stop + 1).astype(np.int64)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids of the documents at indices [start, stop), using two index lookups and one read."""
        start_offset = self._boundaries[start]
        end_offset = self._boundaries[stop]
        buffer = self._source.read_at(
            (end_offset - start_offset) * self._width, start_offset * self._width
        )
        return np.frombuffer(buffer, f"<u{self._width}")

    def doc_ids(self) -> pa.Array:
        """Return all document ids in file order."""
        non_null_ids = self._doc_ids.select(0, len(self._doc_ids)).view(
            np.int64
        ) + np.int64(self._lowest_doc_id)
        return pa.concat_arrays(
            [pa.nulls(self._null_ids, pa.int64()), pa.array(non_null_ids)]
        )

    def find(self, doc_id: int) -> int:
        """Return the index of the first document with this id. Raises `KeyError` if it is not in the file."""
        relative_id = doc_id - self._lowest_doc_id
        position = bisect_left(self._doc_ids, relative_id)
        if position == len(self._doc_ids) or self._doc_ids[position] != relative_id:
            raise KeyError(doc_id)
        return self._null_ids + position


def _write_file(
    stream: pa.NativeFile, slices: Iterator[_Slice], token_limit: int, width: int
) -> dict[str, int]:
    """Write slices until `token_limit` is reached, then the index and footer. Returns document and token counts."""
    doc_ids, lengths, num_tokens = [], [], 0
    for slice_doc_ids, token_ids, slice_lengths in slices:
        stream.write(token_ids.tobytes())
        doc_ids.append(slice_doc_ids.drop_null().to_numpy().copy())
        lengths.append(slice_lengths)
        num_tokens += len(token_ids)
        if num_tokens >= token_limit:
            break
    non_null_ids = np.concatenate(doc_ids)
    offsets = lengths_to_offsets(np.concatenate(lengths))
    min_id = non_null_ids[0] if len(non_null_ids) else 0
    boundary_index = elias_fano.encode(offsets)
    id_index = elias_fano.encode((non_null_ids - min_id).view(np.uint64))
    stream.write(
        boundary_index
        + id_index
        + _FOOTER.pack(len(boundary_index), len(id_index), min_id, width, _MAGIC)
    )
    return {"documents": len(offsets) - 1, "tokens": num_tokens}


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
    )
