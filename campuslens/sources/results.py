"""The result database that statistics, clusters and rules are published to.

Results go to a relational database over JDBC when a URL is configured, and
to a folder of Parquet tables otherwise.  Both take an explicit mode:
``append`` adds rows, ``overwrite`` replaces the table.

Session settings read by :meth:`ResultStore.from_session`:

* ``spark.campuslens.results.url`` -- JDBC URL of the result database
* ``spark.campuslens.results.user`` / ``.password`` / ``.driver`` -- connection properties
* ``spark.campuslens.results.batchsize`` -- rows per insert batch (default 1000)
* ``spark.campuslens.results.varchar`` -- width of text columns in created tables; by default
  they have the database's unbounded text type, since joined titles can be very long
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuslens.sources.sinks import save_table

_PREFIX = "spark.campuslens.results."


def _text_columns_as_varchar(df: DataFrame, width: int) -> str:
    # Some databases cannot filter or index unbounded text.
    return ", ".join(f"{f.name} VARCHAR({width})" for f in df.schema.fields
                     if f.dataType.simpleString() == "string")


class ResultStore:
    """Publishes DataFrames to a JDBC database or, without a URL, to a folder."""

    def __init__(self, url: str | None = None, properties: dict[str, str] | None = None,
                 folder: str | None = None, batch_size: int = 1000, varchar_width: int | None = None):
        if not url and not folder:
            raise ValueError("a JDBC url or a folder is needed")
        self.url = url
        self.properties = dict(properties or {})
        self.folder = folder.rstrip("/") if folder else None
        self.batch_size = batch_size
        self.varchar_width = varchar_width

    @classmethod
    def from_session(cls, spark: SparkSession, folder: str) -> ResultStore:
        """The database named in the session settings, else ``folder``."""
        conf = spark.conf
        url = conf.get(_PREFIX + "url", None)
        props = {}
        for key in ("user", "password", "driver"):
            value = conf.get(_PREFIX + key, None)
            if value:
                props[key] = value
        batch = int(conf.get(_PREFIX + "batchsize", "1000"))
        width = conf.get(_PREFIX + "varchar", None)
        return cls(url=url or None, properties=props, folder=folder, batch_size=batch,
                   varchar_width=int(width) if width else None)

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        if mode not in ("append", "overwrite"):
            raise ValueError("mode must be 'append' or 'overwrite'")
        if self.url:
            writer = (df.write.format("jdbc").mode(mode)
                      .option("url", self.url).option("dbtable", table)
                      .option("batchsize", self.batch_size).options(**self.properties))
            text_columns = self.varchar_width and _text_columns_as_varchar(df, self.varchar_width)
            if text_columns:
                writer = writer.option("createTableColumnTypes", text_columns)
            writer.save()
        else:
            save_table(df, f"{self.folder}/{table}", mode=mode)

    def append(self, df: DataFrame, table: str) -> None:
        self.write(df, table, "append")

    def overwrite(self, df: DataFrame, table: str) -> None:
        self.write(df, table, "overwrite")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if self.url:
            return (spark.read.format("jdbc").option("url", self.url)
                    .option("dbtable", table).options(**self.properties).load())
        return spark.read.parquet(f"{self.folder}/{table}")
