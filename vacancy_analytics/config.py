"""Defaults of the search configuration and the warehouse model.

Every value here is a default for a parameter of some job; callers can pass
their own.
"""

from __future__ import annotations

import datetime as _dt

# Paging of the search service: postings per page and pages read per pull,
# so at most 200 postings are taken for one (country, category) search.
RESULTS_PER_PAGE = 50
MAX_PAGES = 4

# Buckets of the stored raw table, by advert id.  All loads into one table must
# agree on it; large tables want as many as spark.sql.shuffle.partitions.
RAW_BUCKETS = 16

# Postings older than this many days are outside the search scope.
MAX_DAYS_OLD = 30

# Characters stripped from both ends of text by clean(): the space, the
# no-break space, the Ogham space mark, U+2000 to U+200A, the narrow no-break
# space, the medium mathematical space and the ideographic space.  Tabs and
# newlines are kept.
SPACES = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Placeholder for unknown companies and missing place levels.
UNKNOWN = "__UNKNOWN__"

# Text written for a NULL part when hashing the location key.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# Currency by exact country code; anything else is 'UNKNOWN'.
CURRENCY_BY_COUNTRY = {"gb": "GBP"}

# Category classes of the tags that are not occupations.  Every other tag of
# the searched category list is an occupation; tags outside it get no class.
NON_OCCUPATION_CLASSES = {
    "graduate-jobs": "Career stage",
    "part-time-jobs": "Contract type",
    "charity-voluntary-jobs": "Employer type",
    "consultancy-jobs": "Employer type",
    "other-general-jobs": "Residual",
    "unknown": "Residual",
}
OCCUPATION = "Occupation"
TAG_TYPES = ["Occupation", "Career stage", "Contract type", "Employer type", "Residual"]

# The calendar dimension covers [CALENDAR_START, CALENDAR_END).
CALENDAR_START = _dt.date(2026, 5, 1)
CALENDAR_END = _dt.date(2027, 5, 1)

# Build time stamped on fact rows when the caller gives none.
DEFAULT_BUILT_AT = _dt.datetime(2027, 5, 1, 0, 0, 0)

# Reference time of the search-scope filter.
DEFAULT_AS_OF = _dt.datetime(2027, 5, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)
