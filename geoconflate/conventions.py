"""Region-specific settings for administrative levels and for street and district naming."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Maps each street type code used by the registers to the Ukrainian word appended to the street name.
STREET_TYPE_WORDS = {
    "street": "вулиця",
    "lane": "провулок",
    "avenue": "проспект",
    "slope": "узвіз",
    "impasse": "тупік",
    "embankment": "набережна",
    "square": "площа",
}


@dataclass(frozen=True)
class Conventions:
    """All language- and region-specific settings other than the curated rules.

    Attributes:
        type_words: the word appended to a street name for each type code.
        locality: a qualifier that appears in register names but not in addresses.
        district_suffix: the suffix appended to a register's area name to get the district polygon's name.
        lost_letter: the letter substituted for two consecutive U+FFFD characters in a district name.
        district_level: the admin_level of district polygons.
        town_level: the admin_level of the polygons used to group published street lists.
    """

    type_words: Mapping[str, str] = field(default_factory=STREET_TYPE_WORDS.copy)
    locality: str = " (Зелмирівка)"
    district_suffix: str = " район"
    lost_letter: str = "а"
    district_level: str = "7"
    town_level: str = "6"


DEFAULT_CONVENTIONS = Conventions()
