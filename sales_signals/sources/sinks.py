"""Writers for result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                file_rows: int = 0) -> None:
    """Overwrite the table at ``path`` as a whole.

    CSV gets a header row and ``"`` as quote and escape character, so text
    with commas and quotes round-trips; Parquet keeps the column types.
    With ``file_rows``, no file has more rows than that.
    """
    writer = df.write.mode("overwrite").format(fmt).option("maxRecordsPerFile", file_rows)
    if fmt == "csv":
        # Keep microseconds, which the default CSV timestamp layout drops.
        writer = (
            writer.option("header", True).option("quote", '"').option("escape", '"')
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
