"""Landing directory and parser for scanner CSV exports.

Each upload is one file: either ``exports/kind=<box|dest>/load_id=<number>.csv`` or a file of any
name in a ``load_id=<number>`` directory. It is followed by a receipt, one JSON line in any new file
under ``receipts/``, which records the uploader and upload time. Files are read as lines of text, so
a malformed quote corrupts only one line and large files can be split across tasks.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorstats.functions.columns import first_match
from floorstats.functions.scans import is_complete
from floorstats.rules import BOX, SCAN_KINDS
from floorstats.sources import schemas
from floorstats.sources.folder import Folder
from floorstats.sources.inputs import file_stream_options
from floorstats.sources.scratch import spool

_FIELDS = schemas.EXPORT_FIELDS[BOX]
_RAW_COLUMNS = ("file_path", "text")
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_RECEIPT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
_CSV_OPTIONS = {
    "escape": '"',
    # If unset, this defaults to the NUL character, which is then dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "misfit",
}
# An unknown kind can be arbitrary text, so its partition value is hex-encoded with this prefix.
_HEX_PREFIX = "0x"
# Spark's CSV parser fails the whole job on a line with over 20,480 fields.
_SAFE_LENGTH = 20_000
# Maximum number of load IDs in an IN filter; larger sets fall back to a min/max range filter.
LISTED_UPLOADS = 10_000


@dataclass(frozen=True)
class ExportLayout:
    """CSV format of the scanner exports.

    Attributes:
        delimiter: Field separator.
        fields: Ordered field names for each scan kind. Unknown fields are parsed and ignored.
        time_pattern: Java regex matching the entire timestamp field, with the named groups
            ``year``, ``month``, ``day`` and ``time``. Defaults to strict yyyy-MM-dd HH:mm:ss.
    """

    delimiter: str = ","
    fields: Mapping[str, Sequence[str]] = field(
        default_factory=schemas.EXPORT_FIELDS.copy
    )
    time_pattern: str = (
        r"(?<year>\d{4})-(?<month>\d\d)-(?<day>\d\d) (?<time>\d\d:\d\d:\d\d)"
    )


STANDARD_LAYOUT = ExportLayout()


class Inbox:
    """A directory of uploaded exports and their receipts."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        folder.make("exports")
        folder.make("receipts")
        self.spark = spark
        self.folder = folder.path
        self._exports = f"{folder.path}/exports"
        self._receipts = f"{folder.path}/receipts"

    def hand_in(self, uploads: DataFrame) -> None:
        """Write uploads from rows with the receipt columns and file contents in ``csv_text``."""
        kind = F.col("kind")
        encoded_kind = F.when(kind.isin(*SCAN_KINDS), kind).otherwise(
            F.concat(F.lit(_HEX_PREFIX), F.hex(kind))
        )
        files = uploads.select(encoded_kind.alias("kind"), "load_id", "csv_text")
        repartitioned = files.repartition(
            self.spark.sparkContext.defaultParallelism, "load_id"
        )
        repartitioned.write.partitionBy("kind", "load_id").mode("append").text(
            self._exports
        )
        receipt_writer = uploads.drop("csv_text").write.options(**_RECEIPT_OPTIONS)
        receipt_writer.mode("append").json(self._receipts)

    def receipt_stream(self) -> DataFrame:
        """Return a stream of raw lines from the receipt files."""
        reader = self.spark.readStream.options(
            **_TEXT_OPTIONS, **file_stream_options(LISTED_UPLOADS)
        )
        return (
            reader.text(self._receipts)
            .select("_metadata.file_path", "value")
            .toDF(*_RAW_COLUMNS)
        )

    def text(self) -> DataFrame:
        """Read the raw lines of all exports. Filtering on ``load_id`` prunes whole files."""
        return _with_source_metadata(
            self.spark.read.options(**_TEXT_OPTIONS).text(self._exports)
        )

    def text_of(self, receipts: DataFrame) -> DataFrame:
        """Read the raw lines of the given uploads and of any misnamed files.

        Above ``LISTED_UPLOADS`` receipts, a range filter is used and may include other uploads.
        """
        load_ids = [
            str(load_id)
            for (load_id,) in receipts.select("load_id").take(LISTED_UPLOADS + 1)
        ]
        load_filter = F.expr(f"load_id IN ({', '.join(load_ids) or 'NULL'})")
        if len(load_ids) > LISTED_UPLOADS:
            min_id, max_id = receipts.agg(F.min("load_id"), F.max("load_id")).first()
            load_filter = F.col("load_id").between(min_id, max_id)
        return self.text().filter(F.isnull("load_id") | load_filter)

    def text_stream(self, files_per_batch: int) -> DataFrame:
        """Return a stream of raw lines from the export files."""
        reader = self.spark.readStream.options(
            **_TEXT_OPTIONS, **file_stream_options(files_per_batch)
        )
        return _with_source_metadata(reader.text(self._exports))


def parse_receipts(lines: DataFrame) -> DataFrame:
    """Parse JSON receipts, setting ``reject_reason`` if ``load_id`` or ``loaded_at`` is missing."""
    receipt = F.from_json("text", schemas.RECEIPT, _RECEIPT_OPTIONS).alias("receipt")
    parsed = lines.filter(F.col("text").rlike(r"\S")).select("*", receipt)
    reject_reason = first_match(
        {"bad_receipt": F.isnull("load_id") | F.isnull("loaded_at")}
    )
    return parsed.select(*_RAW_COLUMNS, "receipt.*").withColumn(
        "reject_reason", reject_reason
    )


def find_misnamed_files(raw_lines: DataFrame) -> DataFrame:
    """Return files with no valid ``load_id`` in their path, which ``parse_exports`` skips."""
    files = raw_lines.filter(F.isnull("load_id")).select("file_path").distinct()
    return files.withColumns({"text": F.lit(""), "reject_reason": F.lit("no_load_id")})


def parse_exports(
    raw_lines: DataFrame, layout: ExportLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Parse raw export lines into typed scans, one row per line, skipping headers and empty lines.

    ``raw_lines`` must not have been shuffled. Accepted lines have a null ``reject_reason``; rejected
    lines have null scan fields and retain ``file_path`` and ``text``. The files are parsed only
    once, however often the result is read.
    """
    position_columns = {
        "file": F.xxhash64("file_path"),
        "position": F.monotonically_increasing_id(),
    }
    lines = spool(
        _validate_lines(
            raw_lines.filter(F.isnotnull("load_id")).withColumns(position_columns),
            layout,
        )
    )

    # Line number = position within the file split + line count of all preceding splits.
    split_key = ["load_id", "file", "split_start"]
    split_sizes = lines.groupBy(*split_key).agg(
        F.count("*").alias("lines"), F.max("position").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("load_id").orderBy(*split_key)
    )
    offsets = spool(
        split_sizes.select(
            *split_key, (cumulative_lines - F.col("last")).alias("shift")
        )
    )
    return (
        lines.join(offsets, split_key)
        .withColumn("line_no", F.col("position") + F.col("shift"))
        .filter((F.col("line_no") > 1) & ~F.col("text").eqNullSafe(""))
        .select("load_id", "line_no", "kind", *_FIELDS, "reject_reason", *_RAW_COLUMNS)
    )


def _with_source_metadata(raw_lines: DataFrame) -> DataFrame:
    """Add each line's file path and split offset, plus the load ID and kind from that path."""
    path = F.col("_metadata.file_path")

    def extract_partition_value(name: str) -> Column:
        return F.substring_index(F.substring_index(path, f"/{name}=", -1), "/", 1)

    kind = extract_partition_value("kind")
    decoded_kind = F.unhex(F.substr(kind, F.lit(len(_HEX_PREFIX) + 1))).cast("string")
    line = F.col("value")
    return raw_lines.select(
        F.substring_index(extract_partition_value("load_id"), ".", 1)
        .try_cast("bigint")
        .alias("load_id"),
        F.when(kind.startswith(_HEX_PREFIX), decoded_kind)
        .otherwise(kind)
        .alias("kind"),
        path.alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("text"),
    )


def _validate_lines(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    """Add typed scan fields to valid lines and a ``reject_reason`` to invalid ones."""
    parsed = _with_fields(lines, layout).withColumn(
        "time", _parse_timestamp(F.col("moved_at"), layout)
    )
    reject_conditions = {
        "kind": ~F.col("kind").isin(*SCAN_KINDS),
        "field_count": F.isnotnull("misfit") | F.col("too_wide"),
        "missing": ~is_complete(),
        "bad_time": F.isnull("time") | (F.year("time") < 1),
    }
    is_accepted = F.isnull("reject_reason")
    values = {name: F.col(name) for name in _FIELDS} | {"moved_at": F.col("time")}
    return (
        parsed.withColumn("reject_reason", first_match(reject_conditions))
        .withColumns(
            {name: F.when(is_accepted, value) for name, value in values.items()}
        )
        .withColumns({name: F.when(~is_accepted, F.col(name)) for name in _RAW_COLUMNS})
        .drop("time", "misfit", "too_wide")
    )


def _with_fields(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    """Parse each line with its kind's CSV schema; ``misfit`` is set on a field count mismatch."""
    fields_by_kind = {kind: (*layout.fields[kind], "misfit") for kind in SCAN_KINDS}

    def parse_record(kind: str) -> Column:
        schema = ", ".join(f"`{name}` string" for name in fields_by_kind[kind])
        text = F.when((F.col("kind") == kind) & ~F.col("too_wide"), F.col("text"))
        return F.from_csv(text, schema, {**_CSV_OPTIONS, "sep": layout.delimiter})

    def coalesce_field(name: str) -> Column:
        candidates = (
            F.col(kind)[name] for kind in SCAN_KINDS if name in fields_by_kind[kind]
        )
        return F.coalesce(*candidates, F.lit(None).cast("string"))

    flagged_lines = lines.withColumn("too_wide", _is_too_wide(F.col("text"), layout))
    records = flagged_lines.withColumns(
        {kind: parse_record(kind) for kind in SCAN_KINDS}
    )
    fields = {name: coalesce_field(name) for name in (*_FIELDS, "misfit")}
    return records.withColumns(fields).drop(*SCAN_KINDS)


def _is_too_wide(line: Column, layout: ExportLayout) -> Column:
    """Flag lines with too many delimiters to parse, unless inside a few properly quoted fields."""
    delimiter = re.escape(layout.delimiter)
    field_pattern = f'(?:"(?:[^"]++|"")*+"|(?!")(?:(?!{delimiter}).)*+)'
    max_fields = max(map(len, layout.fields.values()))
    record_pattern = (
        rf"(?s)\A{field_pattern}(?:{delimiter}{field_pattern}){{0,{max_fields}}}\z"
    )
    has_many_delimiters = F.regexp_count(line, F.lit(delimiter)) >= _SAFE_LENGTH
    return (
        (F.octet_length(line) >= _SAFE_LENGTH)
        & has_many_delimiters
        & ~line.rlike(record_pattern)
    )


def _parse_timestamp(raw_timestamp: Column, layout: ExportLayout) -> Column:
    """Parse a timestamp, returning null on a pattern mismatch or an invalid date or time."""
    anchored_pattern = rf"\A(?:{layout.time_pattern})\z"
    iso_timestamp = raw_timestamp
    if layout.time_pattern != STANDARD_LAYOUT.time_pattern:
        iso_timestamp = F.regexp_replace(
            raw_timestamp, anchored_pattern, "${year}-${month}-${day} ${time}"
        )
    return F.when(
        raw_timestamp.rlike(anchored_pattern), iso_timestamp.try_cast("timestamp_ntz")
    )
