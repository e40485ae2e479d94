"""Localised month names, with column expressions to detect them and map them to month numbers."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    str_to_map,
    try_element_at,
)


@dataclass(frozen=True)
class MonthNames:
    """Month names for one language. `spellings` lists each month's lowercase names, January to December.

    `stems` are the prefixes that identify a string as a month-name date, even if it fails to parse.
    """

    spellings: tuple[tuple[str, ...], ...]
    stems: tuple[str, ...]

    @property
    def numbers(self) -> dict[str, str]:
        """A mapping from each spelling to its month number, `01` to `12`."""
        return {
            name: f"{number:02}"
            for number, names in enumerate(self.spellings, 1)
            for name in names
        }

    def number_of(self, month_name: Column) -> Column:
        """Return the two-digit number for a lowercase month name, or null if it is unknown."""
        entries = ",".join(f"{name}:{number}" for name, number in self.numbers.items())
        return try_element_at(str_to_map(lit(entries)), month_name)

    def starts(self, text: Column) -> Column:
        """Check whether the string starts with a month stem, ignoring case."""
        return self.may_start(text) & lower(text).rlike(f"^(?:{'|'.join(self.stems)})")

    def may_start(self, text: Column) -> Column:
        """Pre-filter with a single comparison that accepts all month-name dates and rejects numeric dates."""
        return text >= min(stem[0].upper() for stem in self.stems)

    def translate(self, text: Column) -> Column:
        """Lowercase the string and replace the longest leading month name with its number."""
        lowered = lower(text)
        month_pattern = f"^(?:{'|'.join(sorted(self.numbers, key=len, reverse=True))})"
        month_number = self.number_of(regexp_extract(lowered, month_pattern, 0))
        return coalesce(regexp_replace(lowered, month_pattern, month_number), lowered)


# Russian month names in the nominative and genitive cases, and their common prefixes.
RUSSIAN = MonthNames(
    spellings=(
        ("январь", "января"),
        ("февраль", "февраля"),
        ("март", "марта"),
        ("апрель", "апреля"),
        ("май", "мая"),
        ("июнь", "июня"),
        ("июль", "июля"),
        ("август", "августа"),
        ("сентябрь", "сентября"),
        ("октябрь", "октября"),
        ("ноябрь", "ноября"),
        ("декабрь", "декабря"),
    ),
    stems=tuple(
        "январ феврал март апрел май мая июн июл август сентябр октябр ноябр декабр".split()
    ),
)
