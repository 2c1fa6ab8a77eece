"""Incrementally load each input row exactly once, and pin a run to a snapshot of its input files."""

import logging
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headgate.functions.fingerprints import content_hash
from headgate.functions.timestamps import EPOCH, floor_to, timestamp_ntz_literal
from headgate.storage.files import Journal
from headgate.storage.tables import Table

logger = logging.getLogger(__name__)


def append_new_loads(
    target: Table, arrivals: DataFrame, period: timedelta, origin: datetime = EPOCH
) -> None:
    """Append arrivals that are not yet in `target`, with one append per `arrived_at` window.

    Change detection scans only the event IDs and arrival times. Windows whose fingerprint has changed are diffed
    against the rows already loaded, which handles both late-arriving rows and rewritten files.
    """
    arrived_at = F.col("arrived_at")
    loaded_versions = target.version().notes
    fingerprint = content_hash(arrivals.select("event_id", "arrived_at").schema)
    for start, version in sorted(
        arrivals.groupBy(floor_to(arrived_at, period, origin))
        .agg(fingerprint)
        .collect()
    ):
        if loaded_versions.get(str(start)) != version:
            in_window = (arrived_at >= timestamp_ntz_literal(start)) & (
                arrived_at < timestamp_ntz_literal(start + period)
            )
            batch_df = arrivals.filter(in_window)
            new_df = (
                batch_df.exceptAll(target.read().filter(in_window))
                if str(start) in loaded_versions
                else batch_df
            )
            target.append(new_df, **{str(start): version})


def read_pinned_snapshot(df: DataFrame, journal: Journal) -> DataFrame:
    """Return rows from the files that existed when `journal` was first used, skipping files added since.

    Falls back to all rows if any pinned file is missing or the input does not expose file metadata.
    """
    try:
        file_path = df.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        logger.warning(
            "The input does not show its files, so a resumed run reads it as it stands then"
        )
        return df
    current_files = {path for (path,) in df.select(file_path).distinct().collect()}
    if not journal.length():
        journal.append({"files": sorted(current_files)})
    pinned_files = set(journal.entry(1)["files"])
    if not pinned_files <= current_files:
        logger.warning(
            "The input has been rewritten since this run began; going on with it as it stands"
        )
        return df
    return (
        df
        if pinned_files == current_files
        else df.filter(~file_path.isin(sorted(current_files - pinned_files)))
    )
