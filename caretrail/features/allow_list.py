"""Restrict the event codes used as predictors to those in an allow-list."""

from collections import ChainMap
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.frames import Tables
from caretrail.operators.joins import INLINE_MAX_ROWS, collect_if_small, skew_join
from caretrail.schema import DOMAINS, Domain
from caretrail.sources.side_files import ALLOW_LIST, parse_feature_list
from caretrail.sources.tables import InputFolder


class AllowList:
    """Allowed codes parsed from a free-text `line` column. Small lists are inlined; large ones are joined."""

    def __init__(self, lines_df: DataFrame, inline_max_rows: int = INLINE_MAX_ROWS):
        self._codes = (
            parse_feature_list(lines_df).select("domain", "concept_id").dropna()
        )
        self._inlined = collect_if_small(self._codes, inline_max_rows)

    @classmethod
    def read(cls, tables: InputFolder, source: str = ALLOW_LIST) -> Self:
        """Read the allow-list from `source`: a path if it contains a slash, otherwise a side file name."""
        return cls(
            tables.spark.read.text(source).toDF("line")
            if "/" in source
            else tables.side_file(source)
        )

    def _restricted(self, events_df: DataFrame, domain: Domain) -> DataFrame:
        code_col = domain.code
        if self._inlined is None:
            allowed_df = self._codes.where(F.col("domain") == domain.name)
            joined_df = skew_join(
                events_df,
                allowed_df.selectExpr(
                    f"concept_id AS {code_col}", "concept_id AS _listed"
                ),
                code_col,
            )
            return joined_df.withColumn(code_col, F.col("_listed")).drop("_listed")
        allowed_ids = [
            entry["concept_id"]
            for entry in self._inlined.to_pylist()
            if entry["domain"] == domain.name
        ]
        is_allowed = (
            f"{code_col} IN ({', '.join(map(str, allowed_ids))})"
            if allowed_ids
            else "false"
        )
        return events_df.withColumn(
            code_col, F.expr(f"IF({is_allowed}, {code_col}, NULL)")
        )

    def applied_to(self, tables: Tables) -> Tables:
        """Return the batch or streaming tables with event codes outside the allow-list set to null.

        No rows are dropped, so each event's date, type and quantity still contribute to the features.
        """
        masked_tables = {
            domain.table.name: self._restricted(tables[domain.table.name], domain)
            for domain in DOMAINS
        }
        return ChainMap(masked_tables, tables)
