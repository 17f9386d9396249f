"""The file families of the landing area and their declared schemas.

Files arrive as ``inbound/<family>/<name>.<ext>``. CSV families carry a
header line; JSON-lines families hold one object per line. Declaring the
schema avoids an inference pass over the data and fixes the types whatever a
particular delivery happens to contain.
"""

from __future__ import annotations

# People records (CSV).
PERSONS = (
    "id bigint, first_name string, last_name string, email string, phone string, "
    "birth_date string, city string, country string, joined_at timestamp_ntz, "
    "salary string, notes string"
)

# Account records (CSV) as loaded into the lake.
ACCOUNTS = (
    "acc_no string, person_id bigint, opened_on date, branch string, balance double, "
    "currency string, status string, last_txn_at timestamp_ntz"
)

# Account records with the strict types that decide quarantine.
ACCOUNTS_STRICT = (
    "acc_no string, person_id bigint, opened_on date, branch string, balance decimal(14,2), "
    "currency string, status string, last_txn_at timestamp_ntz"
)

# Staff results (CSV). Revenue and rating stay text: revenue may carry
# thousands separators, which a typed read would silently reject.
PERFORMANCE = (
    "staff_id bigint, period string, region string, units int, revenue string, "
    "rating string, recorded_at timestamp_ntz"
)

# Price observations (CSV).
PRICES_CSV = "store_id string, item_code string, observed_on string, price string, currency string, channel string"

# Price observations (JSON lines), read as text and typed afterwards, since
# a price may be a number or text with a leading "$".
PRICES_JSON = "store string, item string, date string, price string, cur string, channel string"

# Member exports (JSON lines), nested or flat. Points may be numbers or text.
MEMBERS_JSON = (
    "_id struct<`$oid`: string>, name string, email string, "
    "address struct<city: string, country: string, postcode: string>, city string, tags array<string>, points string"
)

# Rule-table names of the parsed families.
RULE_TABLES = {"persons": "pers", "accounts": "acc", "performance": "perf"}

FAMILY_KEYS = {"pers": ("id",), "acc": ("acc_no",), "perf": ("staff_id", "period")}
