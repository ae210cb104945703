"""Loading the purchasing extracts with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.sources import schemas


class MissingColumnsError(ValueError):
    """An extract lacks columns its declared schema requires."""


def conform(df: DataFrame, schema: T.StructType, name: str = "extract") -> DataFrame:
    """Select the declared columns of ``df`` in order, cast to their types.

    Raises :class:`MissingColumnsError` when a declared column is absent.
    Casts to the type a column already has are removed by the optimizer, so
    filters and column pruning still reach the Parquet scan.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"{name} lacks columns {missing}")
    return df.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_extract(spark: SparkSession, path: str, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Read one Parquet extract with its declared schema.

    By default the schema is handed to the reader, so no file footer is read
    while planning.  With ``strict`` the files' own schema is read first and
    a missing column fails the load (:class:`MissingColumnsError`).
    """
    if strict:
        return conform(spark.read.parquet(path), schema, path)
    return spark.read.schema(schema).parquet(path)


class Extracts:
    """The extracts of one folder, each read lazily on first use.

    ``folder`` holds ``po_header.parquet``, ``po_item.parquet`` and so on.
    Tables can also be passed in directly, e.g. in tests or when the
    extracts come from a catalog: ``Extracts(spark, po_header=df, ...)``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, strict: bool = False,
                 **tables: DataFrame):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self.strict = strict
        for name, df in tables.items():
            if name not in schemas.EXTRACTS:
                raise KeyError(f"unknown extract {name}")
            self.__dict__[name] = conform(df, schemas.EXTRACTS[name], name)

    def _load(self, name: str) -> DataFrame:
        if self.folder is None:
            raise KeyError(f"extract {name} was not given")
        return read_extract(
            self.spark, f"{self.folder}/{name}.parquet", schemas.EXTRACTS[name], self.strict
        )

    @cached_property
    def po_header(self) -> DataFrame:
        return self._load("po_header")

    @cached_property
    def po_item(self) -> DataFrame:
        return self._load("po_item")

    @cached_property
    def goods_receipt(self) -> DataFrame:
        return self._load("goods_receipt")

    @cached_property
    def invoice_header(self) -> DataFrame:
        return self._load("invoice_header")

    @cached_property
    def payment(self) -> DataFrame:
        return self._load("payment")

    @cached_property
    def vendor_terms(self) -> DataFrame:
        return self._load("vendor_terms")

    @cached_property
    def vendor_master(self) -> DataFrame:
        return self._load("vendor_master")

    @cached_property
    def material_master(self) -> DataFrame:
        return self._load("material_master")

    def replace(self, **tables: DataFrame) -> "Extracts":
        """A copy with some extracts swapped, e.g. filtered to a moment."""
        out = Extracts(self.spark, self.folder, self.strict)
        loaded = {name: df for name, df in self.__dict__.items() if name in schemas.EXTRACTS}
        out.__dict__.update(loaded | tables)
        return out


def load_extracts(spark: SparkSession, folder: str, strict: bool = False) -> Extracts:
    """The extracts stored as ``<folder>/<name>.parquet``."""
    return Extracts(spark, folder, strict)
