"""Read a job's input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallybridge.functions.numbers import leading_number
from tallybridge.model import SOURCE_OF, Table
from tallybridge.sources.deliveries import Delivery, json_columns, parse_json_lines
from tallybridge.sources.folders import Folder, escape_glob
from tallybridge.sources.formats import FORMATS, reader_options

CATALOG_PREFIX = "catalog:"
TABLE_PLACEHOLDER = "{table}"


class Inputs:
    """Reader for the input tables at ``location``, which takes one of three forms.

    * A folder that contains each table as ``<name>.<format>``: one file, or a folder of files.
    * A Parquet path template with a ``{table}`` placeholder, such as ``out/{table}/zone=clean``.
    * ``catalog:<database>`` for Spark catalog tables in any storage format. Without a database,
      names are resolved as in SQL, so any DataFrame can be supplied as a temporary view.

    Columns are matched by name. A file with a missing column is rejected on first access.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location)
        self._in_catalog = self.location.startswith(CATALOG_PREFIX)
        self._frames: dict[Table, DataFrame] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        """Return the table as stored, conformed to its declared schema."""
        if table not in self._frames:
            if self._in_catalog:
                dfs = [self.spark.table(self._catalog_name(table))]
            else:
                dfs = [
                    delivery.read(self.spark, table)
                    for delivery in self._deliveries(table)
                ]
            conformed_dfs = (_conform_to_schema(df, table) for df in dfs)
            self._frames[table] = reduce(lambda a, b: a.union(b), conformed_dfs)
        return self._frames[table]

    def __contains__(self, table: Table) -> bool:
        if self._in_catalog:
            return self.spark.catalog.tableExists(self._catalog_name(table))
        return table in self._frames or bool(self._find(table))

    def typed(self, table: Table) -> DataFrame:
        """Return the table with its string weight column, if any, parsed as a leading number."""
        if "ntgew" in table.text_columns:
            return self[table].withColumn("ntgew", leading_number("ntgew"))
        return self[table]

    def both_sides(self, target: Table) -> tuple[DataFrame, DataFrame]:
        """Return the source extract and the target table, with matching column types."""
        return self.typed(SOURCE_OF[target]), self[target]

    def stream(self, table: Table, files_per_batch: int) -> DataFrame:
        """Read the table as a stream of its existing files and any that are added later."""
        # A large maxFileAge also picks up files that are copied in with an old modification time.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        reader = self.spark.readStream.options(**options)
        if self._in_catalog:
            return _conform_to_schema(reader.table(self._catalog_name(table)), table)
        (delivery,) = self._deliveries(table)
        file_format = delivery.file_format
        schema = self[table].schema
        parent, name = escape_glob(delivery.location).rsplit("/", 1)
        # The file source treats a plain path as a folder; a glob can also match a single file.
        glob = f"{parent}/{{{name}}}"
        if file_format == "json":
            return parse_json_lines(reader.text(glob)).select(json_columns(table))
        stream_df = reader.load(
            glob, file_format, schema, **reader_options(file_format)
        )
        return _conform_to_schema(stream_df, table)

    def lie_in(self, folder: Folder) -> bool:
        """Return whether the input files are known to be located under ``folder``."""
        if self._in_catalog:
            return False
        return folder.holds(
            Folder(self.spark, self.location.replace(TABLE_PLACEHOLDER, "any"))
        )

    def _catalog_name(self, table: Table) -> str:
        return f"{self.location.removeprefix(CATALOG_PREFIX)}.{table.name}".lstrip(".")

    def _find(self, table: Table) -> Sequence[Delivery]:
        if TABLE_PLACEHOLDER in self.location:
            paths = {"parquet": self.location.replace(TABLE_PLACEHOLDER, table.name)}
        else:
            paths = {ext: f"{self.location}/{table.name}.{ext}" for ext in FORMATS}
        folders = (
            (Folder(self.spark, path), file_format)
            for file_format, path in paths.items()
        )
        return next(
            (
                [Delivery(folder.path, fmt)]
                for folder, fmt in folders
                if folder.exists()
            ),
            [],
        )

    def _deliveries(self, table: Table) -> Sequence[Delivery]:
        if not (deliveries := self._find(table)):
            raise FileNotFoundError(
                f"No files of the table {table.name} at {self.location}."
            )
        return deliveries


class DeliveredInputs(Inputs):
    """Inputs defined by a mapping of table names to deliveries, which can be in any location."""

    def __init__(
        self, spark: SparkSession, deliveries: Mapping[str, Sequence[Delivery]]
    ) -> None:
        self._listed = {name.lower(): entries for name, entries in deliveries.items()}
        self._paths = [
            delivery.location for entries in deliveries.values() for delivery in entries
        ]
        super().__init__(spark, f"[{', '.join(self._paths)}]")

    def lie_in(self, folder: Folder) -> bool:
        return any(folder.holds(Folder(self.spark, path)) for path in self._paths)

    def _find(self, table: Table) -> Sequence[Delivery]:
        return self._listed.get(table.name, [])


def _conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the declared columns, dropping extras such as partition columns."""
    return (
        df if df.schema == table.schema else df.select(table.columns).to(table.schema)
    )
