"""Build the three standard feature tables (window, lookback and history) from an input folder.

Code lists are restricted to `allow_list`, which is resolved by `AllowList.read`. Without an
allow-list, all codes are included.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from caretrail.concurrency import run_concurrently
from caretrail.features.allow_list import AllowList
from caretrail.features.builder import build_features
from caretrail.features.scopes import (
    LookbackScope,
    Scope,
    TumblingWindowScope,
    FullHistoryScope,
    get_last_visits,
    build_window_grid,
)
from caretrail.functions.dates import HORIZON_DAYS, WINDOW_DAYS, WindowGrid
from caretrail.operators.concepts import ConceptNameLookup
from caretrail.schema import CONCEPT, VISIT
from caretrail.sources.side_files import ALLOW_LIST
from caretrail.sources.tables import InputFolder


def _build_feature_table(
    tables: InputFolder,
    scope_factory: Callable[[], Scope],
    labelled: bool,
    allow_list: str | None,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    scope, masked_tables, name_lookup = run_concurrently(
        tables.spark,
        scope_factory,
        lambda: (
            AllowList.read(tables, allow_list).applied_to(tables)
            if allow_list
            else tables
        ),
        lambda: ConceptNameLookup(tables[CONCEPT.name]),
    )
    return build_features(
        masked_tables,
        scope,
        labelled=labelled,
        horizon_days=horizon_days,
        names=name_lookup,
    )


def window_table(
    tables: InputFolder,
    labelled: bool = True,
    window_days: int = WINDOW_DAYS,
    allow_list: str | None = ALLOW_LIST,
    origin: date | None = None,
) -> DataFrame:
    """Build windowed features: all windows with labels for training, or each person's latest, unlabelled, for scoring.

    Windows are aligned to `origin`, which defaults to the earliest visit of a known person.
    """

    def build_scope() -> Scope:
        grid = (
            WindowGrid(origin, window_days)
            if origin
            else build_window_grid(tables, window_days)
        )
        return TumblingWindowScope(grid, latest_only=not labelled)

    return _build_feature_table(tables, build_scope, labelled, allow_list)


def lookback_table(
    tables: InputFolder,
    labelled: bool = True,
    days: int = WINDOW_DAYS,
    horizon_days: int = HORIZON_DAYS,
    allow_list: str | None = ALLOW_LIST,
) -> DataFrame:
    """Build features over a lookback of `days` days ending on each person's last visit."""
    anchors_df = get_last_visits(tables[VISIT.name])
    return _build_feature_table(
        tables,
        lambda: LookbackScope(anchors_df, days),
        labelled,
        allow_list,
        horizon_days,
    )


def history_table(
    tables: InputFolder, labelled: bool = True, allow_list: str | None = ALLOW_LIST
) -> DataFrame:
    """Build features over each person's full history."""
    return _build_feature_table(tables, FullHistoryScope, labelled, allow_list)
