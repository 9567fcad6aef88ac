"""Repair of report messages spoiled by known producer faults."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CREATED = r'("created"\s*:\s*"\d{4}-\d{2}-\d{2})'
_CLOCK = r"\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?"
_NUMBER = r'("(?:danger_level|survivors)"\s*:\s*'

#: What is looked for in a message, and what replaces it.
REPAIRS = [
    (rf'{_CREATED} ({_CLOCK})', "$1T$2"),  # a blank in place of the T
    (rf'{_CREATED}(T{_CLOCK})(?:Z|[+-]\d{{2}}(?::?\d{{2}})?)"', '$1$2"'),  # a zone after the clock time
    (rf"{_NUMBER}-?\d+)\.0+(?=\s*[,}}])", "$1"),  # a fraction of zeros
    (rf'{_NUMBER})"(-?\d+)"', "$1$2"),  # an integer in quotes
]


def repaired_report(message: Column) -> Column:
    """The message with known faults of single values mended; all else stays as written.

    Names inside a text field are not touched: their quotes are escaped there.
    """
    for pattern, replacement in REPAIRS:
        message = F.regexp_replace(message, F.lit(pattern), F.lit(replacement))
    return message
