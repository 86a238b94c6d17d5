"""The families of delimited files that land on the stage."""

from __future__ import annotations

from eltkit.plans.incidents import NAMES
from eltkit.sources.formats import FileFormat

WEBLOGS = FileFormat("weblogs", "weblogs/*", "#", ("timestamp", "latitude", "longitude", "visitor_id", "mobile", "browser"), header=1)
ACCOUNTS = FileFormat("accounts", "accounts/*", ":", ("user_name", "password", "user_id", "group_id", "comment", "home_directory", "shell"))
TOLL_VEHICLES = FileFormat("toll_vehicles", "toll/*/vehicle-data.csv", ",", ("row_id", "passed_at", "vehicle_id", "vehicle_type", "axles", "vehicle_code"))
TOLL_PLAZAS = FileFormat("toll_plazas", "toll/*/tollplaza-data.tsv", "\t", ("row_id", "passed_at", "vehicle_id", "vehicle_type", "axles", "plaza_id", "plaza_code"))
INCIDENTS = FileFormat("incidents", "incidents/*", ",", tuple(NAMES), header=1, quotes=True, nulls=("NULL",))
REGIONS = FileFormat("regions", "reference/*", ",", ("noc", "region", "notes"), header=1, quotes=True)
STAGED_FORMATS = [WEBLOGS, ACCOUNTS, TOLL_VEHICLES, TOLL_PLAZAS, INCIDENTS, REGIONS]
