"""Store a table as a CSV sheet: one header row followed by the data rows in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    floor,
    format_string,
    lit,
    monotonically_increasing_id,
    posexplode,
    transform,
)

from leadtrail.functions.text import null_to_blank
from leadtrail.operators.ranking import number_rows
from leadtrail.storage import files
from leadtrail.storage.versions import Version, VersionedFolder

# Roughly the row limit of a spreadsheet application. Longer sheets are split across files.
LINES_PER_PAGE = 1_000_000
STAMP_FILE = "stamp.txt"

# RFC 4180 quoting, so that any text round-trips unchanged.
CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class PublishedSheet(VersionedFolder):
    """A sheet that is overwritten atomically. Each page is one file, written by its own task."""

    def replace(
        self, df: DataFrame, stamp: str = "", lines_per_page: int = LINES_PER_PAGE
    ) -> None:
        """Write ``df`` ordered by its 1-based ``row_no``, which is dropped from the output.

        ``stamp`` is written to a sidecar file and committed together with the pages.
        """
        headers = [name for name in df.columns if name != "row_no"]
        header_row = self.spark.range(1).select(
            col("id").alias("row_no"), *(lit(name).alias(name) for name in headers)
        )
        data_rows = df.select(
            "row_no", *(df[f"`{name}`"].cast("string") for name in headers)
        )
        page = format_string("%06d", floor(col("row_no") / lines_per_page))
        pages = (
            header_row.union(data_rows)
            .withColumn("page", page)
            .repartition("page")
            .sortWithinPartitions("page", "row_no")
            .drop("row_no")
        )
        with self.new_version("sheet") as target:
            # Quote all values, or a U+FEFF at the start of a page is read as a byte order mark.
            pages.write.options(**CSV_DIALECT).partitionBy("page").csv(
                target, quoteAll=True
            )
            files.create_file(self.spark, f"{target}/{STAMP_FILE}", stamp)

    def read(self) -> tuple[DataFrame, str]:
        """Return the latest sync's cells and stamp, both read from the same version."""
        version = self.latest()
        return self._cells(version), files.read_file(
            self.spark, f"{version.path}/{STAMP_FILE}"
        )

    def read_cells(self) -> DataFrame:
        """Return one row per data cell, with its ``row_no``, ``column_no``, header and text."""
        return self._cells(self.latest())

    def _cells(self, version: Version) -> DataFrame:
        # Multiline CSV files are not splittable, so the ID preserves row order within each file.
        lines = (
            self.spark.read.options(**CSV_DIALECT)
            .csv(version.path, recursiveFileLookup=True, pathGlobFilter="*.csv")
            .select(
                transform(array("*"), null_to_blank).alias("cells"),
                "_metadata.file_path",
                monotonically_increasing_id().alias("position"),
            )
        )
        numbered = number_rows(lines, ["file_path", "position"], "line_no")
        headers = numbered.where("line_no = 1").first().cells
        return (
            numbered.where("line_no > 1")
            .select("line_no", posexplode("cells").alias("offset", "cell"))
            .select(
                (col("line_no") - 1).alias("row_no"),
                (col("offset") + 1).alias("column_no"),
                lit(headers)[col("offset")].alias("label"),
                "cell",
            )
        )
