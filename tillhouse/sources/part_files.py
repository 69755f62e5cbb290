"""Build compact globs that match most of a folder's part files without listing each one.

Spark numbers output files by task, so the files untouched by a merge form a few consecutive ranges.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby

PART_PREFIX = "/part-"

_MAX_RANGES = 64
_PART_NUMBER_DIGITS = 5


def get_part_folder(path: str) -> str:
    """Return the parent folder of a part file or part file glob. Other paths are returned unchanged."""
    return path.partition(PART_PREFIX)[0]


def number_of(file: str) -> int:
    return int(file.rpartition(PART_PREFIX)[2].partition("-")[0])


def find_longest_ranges(numbers: Iterable[int]) -> list[range]:
    """Return the longest ranges of consecutive numbers, capped at `_MAX_RANGES` to keep the glob short."""
    groups = (
        list(group)
        for _, group in groupby(
            enumerate(sorted(set(numbers))), lambda pair: pair[1] - pair[0]
        )
    )
    return sorted(
        (range(group[0][1], group[-1][1] + 1) for group in groups),
        key=len,
        reverse=True,
    )[:_MAX_RANGES]


def build_part_glob(folder: str, part_ranges: Iterable[range]) -> str:
    """Build a Hadoop glob matching only the folder's part files numbered within `part_ranges`."""
    return f"{folder}{PART_PREFIX}{{{','.join(term for part_range in part_ranges for term in _range_to_glob_terms(part_range))}}}-*"


def _range_to_glob_terms(part_range: range) -> Iterator[str]:
    """Yield glob terms such as `00[1-3]??` that cover a range, each as wide as its starting number allows."""
    start = part_range.start
    while start < part_range.stop:
        n_wildcards = max(
            n
            for n in range(_PART_NUMBER_DIGITS)
            if start % 10**n == 0 and start + 10**n <= part_range.stop
        )
        *prefix_digits, low_digit = (
            f"{start // 10**n_wildcards:0{_PART_NUMBER_DIGITS - n_wildcards}}"
        )
        n_steps = min(10 - int(low_digit), (part_range.stop - start) // 10**n_wildcards)
        yield f"{''.join(prefix_digits)}[{low_digit}-{int(low_digit) + n_steps - 1}]{'?' * n_wildcards}"
        start += n_steps * 10**n_wildcards
