"""CSV output for external consumers, at fixed paths under the warehouse, where a plain read returns each row once.

Commas, quotes, line breaks, leading and trailing whitespace and microseconds all round-trip. Empty strings are read
back as null.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from farewind import files
from farewind.operators.columns import create_empty_df
from farewind.schemas import to_ddl

_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "quoteAll": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Multiline CSV files are not splittable (one task reads each file), so keep them small.
    "maxRecordsPerFile": "1000000",
}


def export_csv(df: DataFrame, root: str, name: str) -> None:
    """Overwrite ``<root>/exports/<name>`` with ``df``."""
    df.hint("rebalance").write.options(**_WRITE_OPTIONS).csv(
        f"{root}/exports/{name}", mode="overwrite"
    )


class DatedCsv:
    """A CSV dataset partitioned like incoming files, as ``<root>/staging/<area>/kind=<kind>/load_date=<date>``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        area: str,
        kind: str,
        columns: Mapping[str, str],
    ):
        self.spark = spark
        self.path = f"{root}/staging/{area}/kind={kind}"
        self.columns = columns

    def is_complete(self) -> bool:
        """Return whether a full write of all days has completed."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def write(self, df: DataFrame, all_days: bool = False) -> None:
        """Overwrite the ``load_date`` partitions present in ``df``, or the whole dataset if ``all_days`` is set."""
        writer = (
            df.select(*self.columns, "load_date")
            .hint("rebalance", "load_date")
            .write.partitionBy("load_date")
        )
        writer.options(
            **_WRITE_OPTIONS, partitionOverwriteMode="static" if all_days else "dynamic"
        )
        writer.csv(self.path, mode="overwrite")

    def read(self, malformed: str | None = None) -> DataFrame:
        """Read ``load_date`` and the declared columns, which are matched by position.

        A corrupt record fails the read, unless ``malformed`` names a column to capture it in.
        """
        columns = {**self.columns, **({malformed: "string"} if malformed else {})}
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, {"load_date": "date", **columns})
        reader = self.spark.read.schema(
            to_ddl({**columns, "load_date": "date"})
        ).options(**_DIALECT, multiLine=True)
        mode = "PERMISSIVE" if malformed else "FAILFAST"
        return reader.csv(
            self.path, mode=mode, columnNameOfCorruptRecord=malformed
        ).select("load_date", *columns)
