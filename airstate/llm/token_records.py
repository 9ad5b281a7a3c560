"""Token ids as files of length-delimited records, with an index for random reads.

A record is

    length of the data, 8 bytes | masked checksum of those 8 bytes, 4 bytes |
    data                        | masked checksum of the data, 4 bytes

where the data is one byte with the width of an id, 2 or 4, and the ids, with all numbers little-endian and unsigned.  A masked checksum is a CRC-32,
rotated and shifted by a constant, so that checksums of data that itself
holds checksums stay useful.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, urlencode

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from airstate.llm.tokens import encoder

INDEX = "doc_id long, file string, position long, size long, start_in_file long, n_tokens long"
_MASK = 0xA282EAD8


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + _MASK) & 0xFFFFFFFF


def framed(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join(
        (length, struct.pack("<I", masked(length)), data, struct.pack("<I", masked(data)))
    )


def unframed(record: bytes) -> bytes:
    """The data of one record; raises ``ValueError`` if any byte has changed."""
    length, length_sum = struct.unpack_from("<QI", record)
    data = record[12:-4]
    if (
        length_sum != masked(record[:8])
        or length != len(data)
        or struct.unpack("<I", record[-4:])[0] != masked(data)
    ):
        raise ValueError("damaged record")
    return data


def packed_ids(ids: np.ndarray) -> bytes:
    """Ids in 2 bytes each where they fit, else in 4, after a byte that says which."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    return bytes([width]) + ids.astype(f"<u{width}").tobytes()


def unpacked_ids(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype("<u4")


def arrow_address(spark: SparkSession, folder: str) -> str:
    """A folder's address as Arrow knows it, for tasks that write files themselves.

    Hadoop's ``s3a`` is Arrow's ``s3``; the session's endpoint and keys go with it.
    """
    scheme, _, rest = folder.partition("://")
    if not rest:
        return f"file://{folder}" if ":" not in folder else folder
    if scheme not in ("s3a", "s3n"):
        return folder
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()

    def setting(name: str) -> str:
        return hadoop.get(f"fs.s3a.{name}") or ""

    key, secret = (quote(setting(name), safe="") for name in ("access.key", "secret.key"))
    protocol, _, host = setting("endpoint").rpartition("://")
    plain = protocol == "http" or setting("connection.ssl.enabled") == "false"
    options = {"endpoint_override": host, "scheme": "http" if plain else "https", "region": setting("endpoint.region")}
    options = urlencode({k: v for k, v in options.items() if v})
    return f"s3://{f'{key}:{secret}@' if key else ''}{rest}?{options}"


def file_system(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address from ``arrow_address`` and the path on it."""
    return fs.FileSystem.from_uri(address)


def write_token_records(
    docs: DataFrame, tokenizer_path: str, end_id: int, folder: str
) -> DataFrame:
    """Write each document's ids, ending in ``end_id``, as one record, in
    ascending order of ``doc_id``; return the index.

    Each task writes one file under a name of its own.  The index holds only
    files of tasks that ended well, so those of lost or repeated tasks are
    never read.  Null and empty texts are the end id alone.  Rows of null
    ``doc_id`` come first, and repeated rows are each written.

    Store the returned index before use: evaluating it is what writes files.
    """
    address = arrow_address(docs.sparkSession, folder)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        system, root = file_system(address)
        out, position, start = None, 0, 0
        for batch in batches:
            if out is None and batch.num_rows:
                system.create_dir(root)
                name = f"{uuid.uuid4().hex}.records"
                out = system.open_output_stream(f"{root}/{name}")
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.append(encode(text), np.uint32(end_id))
                record = framed(packed_ids(ids))
                out.write(record)
                rows.append((doc_id, name, position, len(record), start, len(ids)))
                position += len(record)
                start += len(ids)
            if rows:
                names = [c.split()[0] for c in INDEX.split(", ")]
                yield pa.RecordBatch.from_pydict(
                    dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)),
                    pa.schema(
                        [(n, pa.string() if n == "file" else pa.int64()) for n in names]
                    ),
                )
        if out is not None:
            out.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id")
    return ordered.sortWithinPartitions("doc_id").mapInArrow(write, INDEX)


def with_starts(index: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids in all records before this one.

    Files are summed first, so only one row per file is put in order.
    """
    files = index.groupBy("file").agg(
        F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("file_tokens")
    )
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    files = files.select(
        "file", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("before")
    )
    return index.join(files, "file").withColumn("start", F.col("before") + F.col("start_in_file"))


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` names, in any order and from any subset
    of its rows, and add ``ids`` (binary, 4 bytes an id).

    Each record's checksums are verified.  Neighbouring rows of one file are
    read through one open file.
    """
    schema = StructType([*index.schema, StructField("ids", BinaryType())])
    address = arrow_address(index.sparkSession, folder)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(address)
        name, source = None, None
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows, found = batch.slice(first, 500), []
                columns = (rows.column(c).to_pylist() for c in ("file", "position", "size"))
                for file, position, size in zip(*columns, strict=True):
                    if file != name:
                        name, source = file, system.open_input_file(f"{root}/{file}")
                    source.seek(position)
                    found.append(unpacked_ids(unframed(source.read(size))).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(found, pa.binary())], [*rows.schema.names, "ids"]
                )

    return index.mapInArrow(read, schema)
