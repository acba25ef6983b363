"""Normalize camera addresses to the format used in geocoder requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanetally.programme import CITY, STATE

# Replacements are applied in order: block markers, local road names, the highway
# abbreviation, then directions of travel.
ADDRESS_REPLACEMENTS = {
    " BLK ": " ",
    " BLOCK ": " ",
    "JONES FALLS": "I-83",
    "BLKLOCH": "LOCH",
    " HW": " HWY",
    " SB": "",
    " NB": "",
    " WB": "",
    " EB": "",
}
CARDINAL_DIRECTIONS = ("NORTH", "SOUTH", "EAST", "WEST")


def standard_address(address: Column | str, whole_words: bool = False) -> Column:
    """Uppercase an address, apply the replacements and expand a direction after the house number.

    By default, replacements also match inside words (``HWY`` becomes ``HWYY``), because cached
    geocoder responses are keyed on that form. Set ``whole_words`` to leave longer words unchanged.
    """
    normalized = F.upper(address)
    for old, new in ADDRESS_REPLACEMENTS.items():
        if whole_words:
            normalized = F.regexp_replace(normalized, rf"{old}\b", new)
        else:
            normalized = F.replace(normalized, F.lit(old), F.lit(new))
    for direction in CARDINAL_DIRECTIONS:
        normalized = F.regexp_replace(
            normalized, rf"^([0-9]*) {direction[0]}\.? ", f"$1 {direction} "
        )
    return normalized


def query_address(
    address: Column | str, city: str = CITY, state: str = STATE
) -> Column:
    """Return the normalized address with the city and state appended."""
    return F.concat(standard_address(address), F.lit(f", {city}, {state}"))
