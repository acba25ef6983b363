"""Reference data for the enforcement programme: its city, camera types, accounts and codes."""

from decimal import Decimal

CITY = "Verrowick"
STATE = "ZQ"

# The city's bounding box. Bounds are exclusive.
LATITUDE_RANGE = (Decimal("39.2"), Decimal("39.38"))
LONGITUDE_RANGE = (Decimal("-76.73"), Decimal("-76.52"))

RED_LIGHT = "RL"
OVER_HEIGHT = "OH"
SPEED = "SC"
ALL_TYPES = "ALL"

# One vendor's site serves these two types; another vendor's portal serves the speed cameras.
SITE_TYPES = (RED_LIGHT, OVER_HEIGHT)
CAMERA_TYPES = (RED_LIGHT, OVER_HEIGHT, SPEED)

# The request value and display label for "all locations" in the site's report forms.
ALL_LOCATIONS = "999"
ALL_LOCATIONS_LABEL = "All Locations"

# Outcome categories that both vendors' counts are mapped to.
VIOLATION_CATEGORIES = {
    0: "Unknown",
    1: "In Process",
    2: "Non Violations",
    3: "Controllable Reject",
    4: "Uncontrollable Reject",
    5: "Violation Issued",
}
UNKNOWN_CATEGORY = 0
ISSUED_CATEGORY = 5

# The possible final statuses of an event review.
REVIEW_STATUSES = (
    "Approved",
    "Sent To Supervisor",
    "Timed Out",
    "Lawful Turn",
    "Frame Too Dark",
    "Tag Smeared",
    "View Blocked",
    "Lens Fogged",
    "Escorted Convoy",
    "Owner Not Found",
    "Clip Cut Short",
    "Sensor Fault",
)

# The ledger's agency code for the programme, and the wildcard code for all agencies.
AGENCY = "55"
ALL_AGENCIES = "0"

# Legacy ledger accounts by camera type. Red-light and speed contractors share one account.
SHARED_ACCOUNT = "200738500900462"
ACCOUNTS = {
    RED_LIGHT: (
        "B00742144100000",
        "B00742244100000",
        "200738500900418",
        SHARED_ACCOUNT,
    ),
    OVER_HEIGHT: ("2007000000441058320071904",),
    SPEED: ("B00742344100000", "200738501700418", SHARED_ACCOUNT),
}


def resolve_camera_types(
    requested: str, supported: tuple[str, ...] = SITE_TYPES
) -> tuple[str, ...]:
    """Expand a camera type or ``ALL_TYPES`` to a tuple; raise ``ValueError`` if unsupported."""
    if requested == ALL_TYPES:
        return supported
    if requested not in supported:
        choices = ", ".join((*supported, ALL_TYPES))
        raise ValueError(f"Camera type {requested!r} is not one of {choices}")
    return (requested,)
