"""The clean trip table that the reports of a session share.

Removing repeated trips shuffles all of them, so it should happen once, not once per report.  The first
report over a landing folder stores the clean trips below the checkpoint folder; later ones read that table.
Enriching them needs no shuffle and is done in each report, with the factor list as it is then.

The table belongs to the trip files it was made from: if a file is added, replaced or removed, the next
report stores a new one.  Tables are never removed here; they go with the checkpoint folder.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from cabcarbon.fleets import fleets as resolve_fleets
from cabcarbon.plans.landing import Landing
from cabcarbon.plans.tables import replace_table, table_exists
from cabcarbon.session import new_work_dir

_tables: dict[tuple, str] = {}


def _trip_file_state(land: Landing) -> tuple:
    """Number and checksum of the trip files' paths, sizes and times; their contents are not read."""
    paths = [land.trip_files] if land.trip_files else [land.trip_path(f) for f in resolve_fleets(land.fleets)]
    files = land.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return tuple(files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime") % (1 << 31))).first())


def with_shared_clean_trips(land: Landing) -> Landing:
    """``land`` with its clean trips read from the session's stored table, which is written if there is none yet."""
    application = land.spark.sparkContext.applicationId
    made_from = (land.root, land.trip_files, land.first_year, land.last_year, land.allow_gaps, land.rules, resolve_fleets(land.fleets))
    key = (application, *map(repr, made_from), _trip_file_state(land))
    if key not in _tables or not table_exists(land.spark, _tables[key]):
        path = new_work_dir(land.spark, "shared_clean_trips")
        replace_table(land.clean(), path, name="shared_clean_trips")
        _tables[key] = path
    return replace(land, clean_table=_tables[key])
