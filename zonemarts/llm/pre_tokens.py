"""Pre-tokenization: splitting text into the words within which byte-level BPE applies merges.

Regex engines follow different Unicode versions and disagree on whether thousands of recent
characters are letters. The character classes are therefore read from the ``tokenizers`` library's
engine once on the driver, and shipped to the executors as explicit ranges.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable
from functools import cache
from itertools import groupby

# The standard pre-tokenization regex for byte-level vocabularies.
PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Maximum number of characters the pattern inspects past the end of a match.
PATTERN_LOOKAHEAD = 2

_SUPPLEMENTARY_PLANES = "\U00010000-\U0010ffff"
# Code points are classified in blocks of this size. The surrogates fill exactly one block.
_BLOCK_SIZE = 0x800


class PreTokenizer:
    """Implements ``PRE_TOKEN`` for explicit sets of letters, digits and whitespace.

    ``alphanumeric`` and ``space`` are character classes without brackets, for other patterns.
    """

    def __init__(self, letters: str, digits: str, spaces: str) -> None:
        self.alphanumeric = _to_regex_ranges(letters + digits)
        self.space = _to_regex_ranges(spaces)
        bmp_letters, bmp_digits = (
            _to_regex_ranges(c for c in chars if c <= "\uffff")
            for chars in (letters, digits)
        )
        non_bmp_classes = [
            _to_regex_ranges(c for c in chars if c > "\uffff")
            for chars in (letters, digits)
        ]
        bmp_classes = [
            bmp_letters,
            bmp_digits,
            f"^{self.space}{bmp_letters}{bmp_digits}{_SUPPLEMENTARY_PLANES}",
        ]
        self._basic_plane = self._pattern(
            *(f"[{char_class}]+" for char_class in bmp_classes)
        )
        # Ranges above U+FFFF are scanned linearly, so a lookahead skips them for BMP characters.
        self._any_text = self._pattern(
            *(
                f"(?:[{bmp}]++|(?=[{_SUPPLEMENTARY_PLANES}])[{non_bmp}])++"
                for bmp, non_bmp in zip(
                    bmp_classes, [*non_bmp_classes, f"^{''.join(non_bmp_classes)}"]
                )
            )
        )

    def _pattern(self, letters: str, digits: str, others: str) -> re.Pattern:
        return re.compile(
            f" ?{letters}|'(?:s|t|re|ve|m|ll|d)| ?{digits}| ?{others}"
            f"|[{self.space}]+(?![^{self.space}])|[{self.space}]+"
        )

    def cut(self, text: str) -> list[str]:
        is_bmp_only = len(text.encode("utf-16-le")) == 2 * len(text)
        return (self._basic_plane if is_bmp_only else self._any_text).findall(text)


@cache
def default_pre_tokenizer() -> PreTokenizer:
    """Return a pre-tokenizer that matches the installed ``tokenizers`` on every code point."""
    # Imported lazily because executors load this module and may not have the library installed.
    from tokenizers import Regex, normalizers

    starts = [
        *range(0, 0xD800, _BLOCK_SIZE),
        *range(0xE000, sys.maxunicode, _BLOCK_SIZE),
    ]
    blocks = ["".join(map(chr, range(start, start + _BLOCK_SIZE))) for start in starts]
    filters = (
        normalizers.Replace(Regex(f"[^{char_class}]+"), "")
        for char_class in (r"\p{L}", r"\p{N}", r"\s")
    )
    return PreTokenizer(
        *("".join(map(char_filter.normalize_str, blocks)) for char_filter in filters)
    )


def _to_regex_ranges(characters: Iterable[str]) -> str:
    runs = groupby(
        enumerate(sorted(characters)), lambda entry: ord(entry[1]) - entry[0]
    )
    char_runs = ([character for _, character in run] for _, run in runs)
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in char_runs)
