"""Feature definitions for the revenue models: feature crosses, category mapping rules and fill values."""

from __future__ import annotations

from itertools import product

from sessionlift.functions.text import CategoryRule

# Sentinel gap, in hours, used in feature tables when there is no previous or next session.
NO_NEIGHBOUR_GAP = -2562048

# Pairs of date/time components to cross.
CALENDAR_PAIRS = (
    ("hour", "day"),
    ("hour", "weekday"),
    ("hour", "month"),
    ("hour", "week"),
    ("day", "weekday"),
    ("day", "month"),
    ("day", "week"),
    ("weekday", "month"),
)

# Input columns for the categorical feature crosses: explicit pairs, a geography Cartesian product and two triples.
NAMED_PAIRS = (
    ("source", "country"),
    ("campaign", "medium"),
    ("browser", "device_category"),
    ("browser", "operating_system"),
    ("device_category", "channel_grouping"),
    ("browser", "channel_grouping"),
    ("operating_system", "channel_grouping"),
)
GEO_COLUMNS = (
    "city",
    "continent",
    "country",
    "metro",
    "network_domain",
    "region",
    "sub_continent",
)
GEO_CROSS_COLUMNS = ("browser", "device_category", "operating_system", "source")
TRIPLES = (("ad_content", "source", "country"), ("medium", "source", "country"))
CROSSES = (*NAMED_PAIRS, *product(GEO_COLUMNS, GEO_CROSS_COLUMNS), *TRIPLES)

# Browsers that keep their own category, and substrings that identify a mobile browser.
MAJOR_BROWSERS = (
    "chrome",
    "safari",
    "firefox",
    "internet explorer",
    "edge",
    "opera",
    "coc coc",
    "maxthon",
    "iron",
)
MOBILE_BROWSER_KEYWORDS = (
    "android samsung mini iphone in-app playstation mozilla chrome blackberry nokia browser amazon "
    "lunascape netscape konqueror puffin"
).split()

# Keywords that map a traffic source to its category, in order of precedence.
SOURCE_KEYWORDS = (
    "yahoo facebook reddit bing quora outlook linkedin pinterest ask siliconvalley lunametrics amazon "
    "mysearch qiita messenger twitter t.co vk.com search edu mail ad golang direct dealspotr sashihara "
    "phandroid baidu mdn duckduckgo seroundtable metrics sogou businessinsider github gophergala yandex "
    "msn dfa feedly arstechnica squishable flipboard t-online.de sm.cn wow partners"
).split()

BROWSER_RULES = (
    CategoryRule(MAJOR_BROWSERS, whole=True),
    CategoryRule(MOBILE_BROWSER_KEYWORDS, "mobile browser"),
    CategoryRule(["(not set)"]),
)
AD_CONTENT_RULES = (
    CategoryRule(["google"], "google"),
    CategoryRule(["placement", "placememnt"], "placement"),
    CategoryRule(["(not set)", "nan"]),
    CategoryRule(["ad"], "ad"),
)
SOURCE_RULES = (
    CategoryRule(["google"], "google"),
    CategoryRule(["youtube"], "youtube"),
    CategoryRule(["(not set)", "nan"]),
    *(CategoryRule([keyword], keyword) for keyword in SOURCE_KEYWORDS),
)
