"""Detection of a text's dominant Unicode script."""

from functools import cache

import numpy as np
import regex

# Unicode script names. Japanese kana count as Han, since texts mix them freely.
_LETTER_PATTERNS = {
    "Latin": r"\p{Latin}",
    "Cyrillic": r"\p{Cyrillic}",
    "Greek": r"\p{Greek}",
    "Arabic": r"\p{Arabic}",
    "Hebrew": r"\p{Hebrew}",
    "Devanagari": r"\p{Devanagari}",
    "Thai": r"\p{Thai}",
    "Hangul": r"\p{Hangul}",
    "Han": r"[\p{Han}\p{Hiragana}\p{Katakana}]",
}
NO_SCRIPT, OTHER_SCRIPT = "None", "Other"
SCRIPTS = (NO_SCRIPT, *_LETTER_PATTERNS, OTHER_SCRIPT)

_LETTER_CODE_POINT_LIMIT = 0x40000


@cache
def _build_script_lookup() -> np.ndarray:
    """Build a lookup table from code point to index in ``SCRIPTS``."""
    characters = np.arange(_LETTER_CODE_POINT_LIMIT + 1, dtype="<u4").tobytes()
    characters = characters.decode("utf-32-le", "surrogatepass")
    lookup = np.zeros(len(characters), np.uint8)
    for script, pattern in {OTHER_SCRIPT: r"\p{L}", **_LETTER_PATTERNS}.items():
        for match in regex.finditer(f"{pattern}+", characters):
            lookup[match.start() : match.end()] = SCRIPTS.index(script)
    return lookup


def detect_dominant_script(text: str) -> str:
    """Return the script with the most letters in ``text``, breaking ties by ``SCRIPTS`` order."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    letter_counts = np.bincount(
        _build_script_lookup().take(code_points, mode="clip"), minlength=1
    )
    letter_counts[SCRIPTS.index(NO_SCRIPT)] = 0
    return SCRIPTS[letter_counts.argmax()]
