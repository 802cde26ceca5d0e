"""Read and publish full CSV exports."""

import uuid
from collections.abc import Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from jobgauge.sources.files import is_folder
from jobgauge.sources.versions import get_latest_version, publish_version

# The parser preallocates this many fields and aborts a file if any record has more.
MAX_FIELDS = 1_000_000

_OPTIONS = {
    "header": "true",
    "mode": "DROPMALFORMED",
    "escape": '"',
    # By default, the reader uses NUL for this option and strips it from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    # Parse all fields so the same malformed records are dropped whichever columns are selected.
    "columnPruning": "false",
    # Fail on a header mismatch instead of loading values into the wrong columns.
    "enforceSchema": "false",
}

# ``source_order`` packs a file split ID into its high bits and a row counter into its low 33 bits,
# matching the layout of ``monotonically_increasing_id``.
_ROW_BITS = 33
SPLIT_NUMBERS = 2 ** (63 - _ROW_BITS)

# Above this file count, the split ID ranges are joined with a shuffle instead of a broadcast.
_MAX_BROADCAST_FILES = 1_000_000


def _list_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return file sizes keyed and sorted by ``_metadata.file_path``, without reading contents."""
    try:
        files_df = spark.read.format("binaryFile").load(path)
        listing = files_df.select("_metadata.file_path", "length").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        listing = []
    if not listing:
        raise FileNotFoundError(f"No CSV export at {path}")
    return dict(sorted(listing))


def _with_source_order(scan_df: DataFrame, file_sizes: Mapping[str, int]) -> DataFrame:
    """Prepend ``source_order``, allocating split IDs to each file in proportion to its size."""
    spare_ids = SPLIT_NUMBERS - len(file_sizes)
    total_bytes = max(sum(file_sizes.values()), 1)
    bounds = [
        0,
        *accumulate(
            1 + spare_ids * size // total_bytes for size in file_sizes.values()
        ),
    ]
    split_ranges = pa.table(
        {"_file": list(file_sizes), "_first": bounds[:-1], "_stop": bounds[1:]}
    )
    split_ranges = scan_df.sparkSession.createDataFrame(split_ranges)
    if len(file_sizes) <= _MAX_BROADCAST_FILES:
        split_ranges = broadcast(split_ranges)

    indexed_df = scan_df.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        # All but the last split of a file have the same length, so this gives their split index.
        "_metadata.file_block_start DIV _metadata.file_block_length AS _split",
        "_metadata.file_block_start + _metadata.file_block_length = _metadata.file_size"
        " AS _is_last",
        f"monotonically_increasing_id() % {2**_ROW_BITS} AS _row",
    )
    split_id_expr = """CASE
        WHEN _is_last THEN _stop - 1
        WHEN _first + _split < _stop - 1 THEN _first + _split
        ELSE raise_error('Too many splits to number; raise spark.sql.files.maxPartitionBytes')
    END"""
    return (
        indexed_df.join(split_ranges, "_file")
        .selectExpr(
            f"shiftleft({split_id_expr}, {_ROW_BITS}) + _row AS source_order", "*"
        )
        .drop(*split_ranges.columns, "_split", "_is_last", "_row")
    )


def read_raw_csv(
    spark: SparkSession,
    path: str,
    multiline: bool = True,
    sep: str = ",",
    max_fields: int = MAX_FIELDS,
) -> DataFrame:
    """Read a UTF-8 CSV file, folder or glob into string columns named by the header.

    Records with too few or too many fields are dropped, and empty fields become null. The added
    ``source_order`` column increases with file name and position within the file, but is not
    consecutive. The "first seen" cleaning rules depend on it.

    Quoted fields may span lines, so each file is read by a single task. If no field spans lines,
    pass ``multiline=False`` to read a large file in parallel. For a folder written by
    ``publish_csv``, only the latest export is read.
    """
    if len(sep) != 1:
        raise ValueError("The field separator must be a single character")
    if is_folder(spark, path) and (
        subfolder := get_latest_version(spark, path)[1].get("export")
    ):
        path = f"{path}/{subfolder}"
    file_sizes = _list_file_sizes(spark, path)
    reader = spark.read.options(**_OPTIONS)
    scan_df = reader.csv(path, sep=sep, multiLine=multiline, maxColumns=max_fields)
    if "source_order" in map(str.lower, scan_df.columns):
        raise ValueError(
            f"The export at {path} has a column named source_order, which is reserved"
        )
    return _with_source_order(scan_df, file_sizes)


def publish_csv(df: DataFrame, folder: str) -> str:
    """Publish a DataFrame of strings as the folder's latest export and return its subfolder path.

    Each file has a header. The export is committed atomically once all files are written, so a
    failed job leaves the previous export intact. Files of earlier exports are never deleted.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    subfolder = f"export-{uuid.uuid4().hex}"
    version, manifest = get_latest_version(spark, folder)
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = df.write.options(**_OPTIONS, **whitespace_options)
    writer.csv(f"{folder}/{subfolder}", quoteAll=True, emptyValue="")
    publish_version(spark, folder, version + 1, manifest | {"export": subfolder})
    return f"{folder}/{subfolder}"
