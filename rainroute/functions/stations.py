"""Extract fields from weather station records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An identifier is a station code followed by a network number. Network 3 contains the FAA airport codes.
_AIRPORT_IDENTIFIER = r"\A(\w+)\s+3\z"


def airport_code(sids: Column) -> Column:
    """Return the first airport code in a station's identifiers, or null if there is none."""
    airport_ids = F.filter(sids, lambda sid: sid.rlike(_AIRPORT_IDENTIFIER))
    return F.regexp_extract(F.get(airport_ids, 0), _AIRPORT_IDENTIFIER, 1)


def concat_identifiers(sids: Column) -> Column:
    return F.concat_ws(", ", sids)


def coordinates(long_lat: Column) -> dict[str, Column]:
    """Unpack the weather service's [longitude, latitude] array. Missing elements are null."""
    return {"long": F.get(long_lat, 0), "lat": F.get(long_lat, 1)}


def reading_text(reading: Column) -> Column:
    """Extract the raw precipitation value. A reading has one value per requested element, with precipitation first."""
    return F.get(reading, 0)
