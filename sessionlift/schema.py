"""Session export schema: its columns and the fields nested in its JSON columns."""

from __future__ import annotations

import re
from typing import NamedTuple

SPLIT = "is_test"
ROW_ID = "row_id"
VISITOR = "full_visitor_id"
DAY = "visit_date"
START_TIME = "visit_start_time"
REVENUE = "transaction_revenue"

# A row ID is the row's position in its export, so it is unique only within a split.
ROW_KEY = (SPLIT, ROW_ID)
SESSION_KEY = (VISITOR, START_TIME)
ID_COLUMNS = (*ROW_KEY, DAY, VISITOR, "session_id", "visit_id", START_TIME)


class Field(NamedTuple):
    """A top-level key in a JSON column."""

    cell: str
    key: str


def snake_case(key: str) -> str:
    """Convert a camelCase key to snake_case, e.g. ``deviceCategory`` to ``device_category``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", key).lower()


def _build_fields(**keys_by_column: str) -> dict[str, Field]:
    return {
        snake_case(key): Field(column, key)
        for column, keys in keys_by_column.items()
        for key in keys.split()
    }


# Keys that the export format declares for each JSON column. The core fields are those in the flattened table.
CORE_FIELDS = _build_fields(
    device="browser deviceCategory isMobile operatingSystem",
    geo_network="city continent country metro networkDomain region subContinent",
    totals="bounces hits newVisits pageviews transactionRevenue",
    traffic_source="adContent campaign isTrueDirect keyword medium referralPath source",
)
DECLARED_FIELDS = CORE_FIELDS | _build_fields(
    device="browserSize browserVersion flashVersion language mobileDeviceBranding mobileDeviceInfo "
    "mobileDeviceMarketingName mobileDeviceModel mobileInputSelector operatingSystemVersion "
    "screenColors screenResolution",
    geo_network="cityId latitude longitude networkLocation",
    totals="visits",
    traffic_source="adwordsClickInfo campaignCode",
)

JSON_COLUMNS = ("device", "geo_network", "totals", "traffic_source")
NESTED_FIELD = "adwords_click_info"
SCALAR_COLUMNS = (
    "channel_grouping",
    DAY,
    VISITOR,
    "visit_id",
    "visit_number",
    START_TIME,
)
FLAT_COLUMNS = (*SCALAR_COLUMNS, *CORE_FIELDS)

FLAGS = ("is_mobile", "is_true_direct")
MEASURES = ("bounces", "hits", "new_visits", "pageviews")
TOTALS = (*MEASURES, REVENUE)
TEXT_CATEGORIES = (
    "channel_grouping",
    *(name for name in CORE_FIELDS if name not in TOTALS + FLAGS),
)

# Exact placeholder strings that the export uses for missing values.
PLACEHOLDERS = (
    "not available in demo dataset",
    "(not set)",
    "(not provided)",
    "(none)",
)

# Maps the export's CSV header names, in file order, to column names.
EXPORT_HEADER = {
    "channelGrouping": "channel_grouping",
    "date": DAY,
    "device": "device",
    "fullVisitorId": VISITOR,
    "geoNetwork": "geo_network",
    "sessionId": "session_id",
    "totals": "totals",
    "trafficSource": "traffic_source",
    "visitId": "visit_id",
    "visitNumber": "visit_number",
    "visitStartTime": START_TIME,
}

# Full exports end with the hit log column, which can contain line breaks.
FULL_EXPORT_HEADER = EXPORT_HEADER | {"hitLog": "hit_log"}
