"""Ingestion of ZIP releases, each containing one ratings file and one catalogue file."""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.operators.joins import Lookup, join_lookups
from halfstar.session import register_pickle_by_value, get_shuffle_partitions
from halfstar.sources import text
from halfstar.sources.scratch import stage_with_metrics
from halfstar.sources.tables import SCHEMAS

register_pickle_by_value(__name__)

# Required members of a release. They may be in any directory of the archive.
RATINGS_MEMBER = "ratings.dat"
CATALOGUE_MEMBER = "movies.dat"

LANDED_SCHEMA = f"archive_id BIGINT, {SCHEMAS['ratings']}, title STRING, genres STRING"
# Spark and Arrow limit a binary value to just under 2 GiB.
MAX_ARCHIVE_BYTES = 2_000_000_000

_CHUNK_CHARS = 1 << 17
_CHUNKS_PER_BATCH = 128
_CHUNK_SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("file_name", pa.string()),
        ("member", pa.string()),
        ("chunk_no", pa.int64()),
        ("text", pa.string()),
        ("fault", pa.string()),
    ]
)

# Exceptions the standard library raises for truncated, corrupt or encrypted archives, or unsupported compression.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class _InvalidArchiveError(Exception):
    """Raised when an archive must be quarantined. The message is its ``fault`` code."""


def read_archives(
    spark: SparkSession, path: str, max_bytes: int = MAX_ARCHIVE_BYTES
) -> DataFrame:
    """Read the files under ``path`` as downloads with columns ``archive_id, file_name, zip_bytes, fault``.

    ``file_name`` is the full path. ``archive_id`` is a hash of the path and content, so a file fetched again
    with different content is a new download. Files that lack a ``.zip`` extension (case-insensitive) or exceed
    ``max_bytes`` are returned unread with a ``fault``. Spark skips empty files and names that start with
    ``_`` or ``.``.
    """
    file_listing = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(
            "xxhash64(path, length, modificationTime) AS archive_id",
            "path AS file_name",
            "binary(NULL) AS zip_bytes",
            f"IF(path ILIKE '%.zip', IF(length > {max_bytes:d}, 'too_large', NULL), 'not_named_zip') AS fault",
        )
    )
    zip_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[zZ][iI][pP]")
        .load(path)
    )
    readable = zip_files.where(col("length") <= max_bytes).selectExpr(
        "xxhash64(path, content)", "path", "content", "NULL"
    )
    return file_listing.where("fault IS NOT NULL").union(readable)


def extract_archives(archives: DataFrame) -> dict[str, DataFrame]:
    """Extract the archives and return the output tables, keyed by name.

    - ``ratings``: valid rating lines, joined to the catalogue from the same archive.
    - ``archives``: the id and name of every processed archive, valid or not.
    - ``quarantined_archives``: invalid archives, which produce no rows, with their ``fault``.
    - ``quarantined_lines``: rejected lines from valid archives, unchanged, with their ``fault``.

    ZIP archives are not splittable, so the task that reads one only decompresses it. It emits text chunks
    that are repartitioned across the cluster before being split into lines and parsed. Each member is decompressed
    once. If a checksum fails after chunks have been emitted, that archive's lines are filtered out of the output.
    """
    fault_expr = "fault" if "fault" in archives.columns else "string(NULL) AS fault"
    files = archives.selectExpr("archive_id", "file_name", "zip_bytes", fault_expr)
    chunks = files.mapInArrow(_decompress_batches, from_arrow_schema(_CHUNK_SCHEMA))
    lines = chunks.repartition(
        get_shuffle_partitions(archives.sparkSession), "archive_id", "chunk_no"
    ).selectExpr(
        "archive_id",
        "file_name",
        "chunk_no",
        "member",
        "fault",
        "explode_outer(split(text, chr(10))) AS raw_line",
    )
    # Nearly all lines are valid ratings. Parse them now so that only the few remaining lines are staged as text.
    is_rating = (col("member") == RATINGS_MEMBER) & text.is_valid_rating_line()
    parsed = lines.withColumn(
        "typed", when(is_rating, F.struct(*text.parse_rating_fields()))
    )
    pruned = parsed.withColumn("raw_line", expr("IF(typed IS NULL, raw_line, NULL)"))
    failed_mid_read = "fault IS NOT NULL AND chunk_no > 0"
    staged, metrics = stage_with_metrics(
        pruned, n_failed_late=f"count_if({failed_mid_read})"
    )

    archive_statuses = staged.where("member IS NULL").select(
        "archive_id", "file_name", "fault"
    )
    if metrics["n_failed_late"]:
        corrupt_ids = Lookup(
            staged.where(failed_mid_read).select("archive_id"),
            ("archive_id",),
            metrics["n_failed_late"],
        )
        staged = join_lookups(staged, corrupt_ids, how="left_anti")
    rating_lines, catalogue_lines = (
        staged.where(f"member = '{member}' AND raw_line IS NOT NULL").select(
            "archive_id", "member", "raw_line"
        )
        for member in (RATINGS_MEMBER, CATALOGUE_MEMBER)
    )
    catalogue = Lookup.staged(
        text.parse_catalogue(catalogue_lines, ["archive_id"]), "archive_id", "item_id"
    )
    rejected_lines = text.get_rejected_rating_lines(rating_lines).unionByName(
        text.get_rejected_catalogue_lines(catalogue_lines)
    )
    return {
        "ratings": join_lookups(
            staged.where("typed IS NOT NULL").select("archive_id", "typed.*"), catalogue
        ),
        "archives": archive_statuses.drop("fault"),
        "quarantined_archives": archive_statuses.where("fault IS NOT NULL"),
        "quarantined_lines": rejected_lines,
    }


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for archive_id, file_name, content, fault in zip(*batch.columns, strict=True):
            for chunk_no, chunk in enumerate(
                [{"fault": fault}]
                if fault.is_valid
                else _iter_archive_records(content.as_py())
            ):
                buffer.append(
                    {
                        "archive_id": archive_id,
                        "file_name": file_name,
                        "chunk_no": chunk_no,
                        **chunk,
                    }
                )
                if len(buffer) == _CHUNKS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
                    buffer = []
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)


def _iter_archive_records(content: bytes | None) -> Iterator[dict]:
    """Yield the chunks of an archive's members, then a status record with its ``fault`` (``None`` on success)."""
    try:
        chunks = _iter_member_chunks(*_open_archive(content))
        # Buffer the first batch of chunks. Most archives fit in it, so a corrupt one fails before emitting any.
        yield from list(islice(chunks, _CHUNKS_PER_BATCH))
        yield from chunks
    except _InvalidArchiveError as error:
        yield {"fault": str(error)}
    else:
        yield {"fault": None}


def _iter_member_chunks(
    archive: zipfile.ZipFile, members: dict[str, zipfile.ZipInfo]
) -> Iterator[dict]:
    """Yield each member's text in chunks split on line boundaries. Reading a member to EOF verifies its checksum."""
    try:
        for name, member in members.items():
            with io.TextIOWrapper(
                archive.open(member), encoding="utf-8", errors="replace"
            ) as reader:
                while chunk := reader.read(_CHUNK_CHARS) + reader.readline():
                    yield {"member": name, "text": chunk.removesuffix("\n")}
    except _DAMAGE as error:
        raise _InvalidArchiveError("damaged_member") from error


def _open_archive(
    content: bytes | None,
) -> tuple[zipfile.ZipFile, dict[str, zipfile.ZipInfo]]:
    """Open and validate an archive, and return it with its ratings and catalogue members."""
    if content is None:
        raise _InvalidArchiveError("not_downloaded")
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except _DAMAGE as error:
        raise _InvalidArchiveError("not_a_zip") from error
    # The central directory is at the end of a ZIP file, so a file truncated at the start still opens.
    if any(member.header_offset < 0 for member in archive.infolist()):
        raise _InvalidArchiveError("not_a_zip")

    members = {}
    for name in (RATINGS_MEMBER, CATALOGUE_MEMBER):
        matches = [
            member
            for member in archive.infolist()
            if member.filename.rpartition("/")[2] == name
        ]
        if len(matches) != 1:
            raise _InvalidArchiveError(
                "repeated_member" if matches else "missing_member"
            )
        members[name] = matches[0]
    return archive, members
