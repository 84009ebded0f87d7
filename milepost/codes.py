"""Reference codes and thresholds for the loyalty programme."""

# Tier codes and their display names, from lowest to highest.
TIER_NAMES = {"BRZ": "Bronze", "SLV": "Silver", "GLD": "Gold", "PLT": "Platinum"}
TIER_CODES = tuple(TIER_NAMES)

# Per-country member tables, keyed by standard country code.
COUNTRY_TABLE_NAMES = {
    "IND": "table_india",
    "USA": "table_usa",
    "CAN": "table_canada",
    "AUS": "table_australia",
    "PHL": "table_philippines",
}
COUNTRY_CODES = tuple(COUNTRY_TABLE_NAMES)

# Account activity flags.
ACTIVE, INACTIVE = ACTIVITY_FLAGS = ("A", "I")

# Redemption statuses.
COMPLETED, PENDING, CANCELLED = STATUSES = ("COMPLETED", "PENDING", "CANCELLED")

# Whether miles were redeemed with the programme's own airline or with a partner.
INTERNAL, ALLIANCE_PARTNER = PARTNER_TYPES = ("INTERNAL", "ALLIANCE_PARTNER")

# Orphan reasons: why a valid redemption has no matching valid member.
MEMBER_QUARANTINED = "MEMBER_EXISTS_BUT_CURRENTLY_QUARANTINED"
MEMBER_UNKNOWN = "MEMBER_NOT_ENROLLED_OR_UNKNOWN"

# A member is stale if their last flight was more than this many days ago.
STALE_AFTER_DAYS = 90
STALE, FRESH = STALE_FLAGS = ("Y", "N")
