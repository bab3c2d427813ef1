"""Loading the raw tables of one delivery folder and staging them once per plan."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators.staging import stage_deductions, stage_shipments
from claimlens.sources.tables import read_table, table_path


class Inputs:
    """Lazy access to the raw and staged tables below one folder.

    Each table is read at most once per ``Inputs`` object and nothing runs
    until an action, so a plan that touches two tables scans only those two.
    """

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet", check: bool = True) -> None:
        self.spark, self.base, self.fmt, self.check = spark, base, fmt, check
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """The raw table; its files' schemas are verified first unless ``check`` is off."""
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, table_path(self.base, name, self.fmt), name, self.fmt,
                                         check=self.check)
        return self._raw[name]

    @cached_property
    def deductions(self) -> DataFrame:
        """Staged claims (load time left out so repeated reads compare equal)."""
        return stage_deductions(self.raw("deductions"), with_load_time=False)

    @cached_property
    def shipments(self) -> DataFrame:
        """Staged shipments (load time left out)."""
        return stage_shipments(self.raw("shipments"), with_load_time=False)

    @property
    def retailers(self) -> DataFrame:
        return self.raw("retailers")

    @property
    def warehouses(self) -> DataFrame:
        return self.raw("warehouses")

    @property
    def products(self) -> DataFrame:
        return self.raw("products")

    @property
    def carriers(self) -> DataFrame:
        return self.raw("carriers")

    @property
    def reason_codes(self) -> DataFrame:
        return self.raw("reason_codes")

    @property
    def promotions(self) -> DataFrame:
        return self.raw("promotions")
