"""Reprocess quarantined lines with more lenient validation rules."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardflow.functions.clock import timestamp_ntz_lit
from wardflow.ingest.lake import Lake
from wardflow.ingest.validate import LENIENT, ValidationRules, is_valid, validate_lines
from wardflow.storage.scratch import materialize, scratch_scope

_RELEASED_FROM = "released_from_quarantine_version"


@scratch_scope()
def release_recoverable_lines(
    lake: Lake, run_ts: datetime, rules: ValidationRules = LENIENT
) -> int:
    """Move quarantined lines that pass ``rules`` to the clean table and return their count.

    The clean table is written first and records the quarantine version it was loaded from. If a
    run fails between the two writes, the retry only removes those lines from the quarantine and
    does not append them again. The retry must use the same rules as the failed run.
    """

    def revalidate(df: DataFrame) -> DataFrame:
        return validate_lines(df.drop("reasons"), rules)

    quarantine = lake.quarantine
    progress = {_RELEASED_FROM: quarantine.version().number}
    lines = unreleased = materialize(revalidate(quarantine.read()))
    if not (recovered_count := lines.where(is_valid()).count()):
        return 0

    released_version = lake.clean.version().progress.get(_RELEASED_FROM)
    if released_version is not None and not quarantine.reached(
        {_RELEASED_FROM: released_version}
    ):
        unreleased = revalidate(quarantine.added_since(released_version))
    lineage_cols = {
        "landed_file": col("filepath"),
        "converted_ts": timestamp_ntz_lit(run_ts),
    }
    lake.clean.append(unreleased.where(is_valid()).withColumns(lineage_cols), progress)
    quarantine.replace(lines.where(~is_valid()), progress)
    return recovered_count
