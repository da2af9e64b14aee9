"""A French stemmer implementing Martin Porter's original Snowball algorithm.

A suffix is removed only if it lies within the required region of the word: after the first
non-initial vowel (RV), after the first syllable (R1) or after the second (R2). Uppercase I, U and Y
mark vowels that are treated as consonants.
"""

import re
from typing import NamedTuple

VOWELS = frozenset("aeiouyâàëéêèïîôûù")


def _suffix_set(suffixes: str) -> frozenset[str]:
    return frozenset(suffixes.split())


# Suffix groups from the published algorithm.
_PLAIN = _suffix_set("ance iqUe isme able iste eux ances iqUes ismes ables istes")
_AGENT_SUFFIXES = _suffix_set("atrice ateur ation atrices ateurs ations")
_SUFFIX_REPLACEMENTS = {
    **dict.fromkeys(_suffix_set("logie logies"), "log"),
    **dict.fromkeys(_suffix_set("usion ution usions utions"), "u"),
    **dict.fromkeys(_suffix_set("ence ences"), "ent"),
}
_EMENT_SUFFIXES = _suffix_set("ement ements")
_ITE_SUFFIXES = _suffix_set("ité ités")
_IF_SUFFIXES = _suffix_set("if ive ifs ives")
_PLURAL_SUFFIXES = _suffix_set("eaux aux")
_FEMININE_SUFFIXES = _suffix_set("euse euses")
_ISSEMENT_SUFFIXES = _suffix_set("issement issements")
_ADVERB_REPLACEMENTS = {"amment": "ant", "emment": "ent", "ment": "", "ments": ""}
_STANDARD_SUFFIXES = _PLAIN.union(
    _AGENT_SUFFIXES,
    _SUFFIX_REPLACEMENTS,
    _EMENT_SUFFIXES,
    _ITE_SUFFIXES,
    _IF_SUFFIXES,
    _PLURAL_SUFFIXES,
    _FEMININE_SUFFIXES,
    _ISSEMENT_SUFFIXES,
    _ADVERB_REPLACEMENTS,
)
_I_VERB_SUFFIXES = _suffix_set(
    "îmes ît îtes i ie ies ir ira irai iraIent irais irait iras irent irez iriez irions irons "
    "iront is issaIent issais issait issant issante issantes issants isse issent isses issez "
    "issiez issions issons it"
)
_E_VERB_SUFFIXES = _suffix_set(
    "é ée ées és èrent er era erai eraIent erais erait eras erez eriez erions erons eront ez iez"
)
_A_VERB_SUFFIXES = _suffix_set(
    "âmes ât âtes a ai aIent ais ait ant ante antes ants as asse assent asses assiez assions"
)
_OTHER_VERB_SUFFIXES = _E_VERB_SUFFIXES | _A_VERB_SUFFIXES | {"ions"}
_RESIDUAL_SUFFIXES = _suffix_set("ion ier ière Ier Ière e ë")
_MAX_SUFFIX_LENGTH = max(
    map(len, _STANDARD_SUFFIXES | _I_VERB_SUFFIXES | _OTHER_VERB_SUFFIXES)
)

_VOWEL_CHARS = "".join(sorted(VOWELS))
_RV = re.compile(
    f"[{_VOWEL_CHARS}]{{2}}.|par|col|tap|.[^{_VOWEL_CHARS}]*[{_VOWEL_CHARS}]"
)
_SYLLABLE_END = re.compile(f"[{_VOWEL_CHARS}][^{_VOWEL_CHARS}]")
_CLOSED_ACCENT = re.compile(f"[éè](?=[^{_VOWEL_CHARS}]+$)")
_UNMARK = str.maketrans("IUY", "iuy")


class _Regions(NamedTuple):
    rv: int
    r1: int
    r2: int


def stem(word: str) -> str:
    """Return the stem of a lowercase word."""
    word = _mark_consonants(word)
    regions = _find_regions(word)
    suffix = _find_longest_suffix(word, _STANDARD_SUFFIXES)
    if suffix in _ADVERB_REPLACEMENTS:
        word = _remove_adverb_suffix(word, suffix, regions)
        stemmed = word
    else:
        stemmed = _remove_standard_suffix(word, suffix, regions)
    if stemmed == word:
        stemmed = _remove_verb_suffix(word, regions)

    if stemmed == word:
        stemmed = _remove_residual_suffix(word, regions)
    else:
        stemmed = _replace_suffix(_replace_suffix(stemmed, "Y", 0, "i"), "ç", 0, "c")
    if stemmed.endswith(("enn", "onn", "ett", "ell", "eill")):
        stemmed = stemmed[:-1]
    return _CLOSED_ACCENT.sub("e", stemmed).translate(_UNMARK)


def _mark_consonants(word: str) -> str:
    letters = [*word, ""]
    for i in range(len(word) - 1):
        first, second, third = letters[i : i + 3]
        if first in VOWELS and (second == "y" or (second in "iu" and third in VOWELS)):
            letters[i + 1] = second.upper()
        elif first == "y" and second in VOWELS:
            letters[i] = "Y"
        elif first == "q" and second == "u":
            letters[i + 1] = "U"
    return "".join(letters)


def _find_regions(word: str) -> _Regions:
    def get_match_end(match: re.Match | None) -> int:
        return match.end() if match else len(word)

    r1 = get_match_end(_SYLLABLE_END.search(word))
    return _Regions(
        get_match_end(_RV.match(word)),
        r1,
        get_match_end(_SYLLABLE_END.search(word, r1)),
    )


def _find_longest_suffix(
    word: str, suffixes: frozenset[str], region_start: int = 0
) -> str:
    """Return the longest matching suffix within the region, or '' if none matches."""
    offsets = range(max(region_start, len(word) - _MAX_SUFFIX_LENGTH), len(word))
    return next((word[i:] for i in offsets if word[i:] in suffixes), "")


def _has_suffix(word: str, suffix: str, region_start: int) -> bool:
    return word.endswith(suffix, region_start)


def _replace_suffix(
    word: str, suffix: str, region_start: int, replacement: str = ""
) -> str:
    """Replace the suffix if it lies within the region; otherwise return the word unchanged."""
    return (
        word[: -len(suffix)] + replacement
        if _has_suffix(word, suffix, region_start)
        else word
    )


def _remove_or_replace_suffix(
    word: str, suffix: str, r2: int, replacement: str, region_start: int = 0
) -> str:
    """Remove the suffix if it lies in R2; otherwise replace it if it lies in the wider region."""
    if _has_suffix(word, suffix, r2):
        return word[: -len(suffix)]
    return _replace_suffix(word, suffix, region_start, replacement)


def _remove_standard_suffix(word: str, suffix: str, regions: _Regions) -> str:
    rv, r1, r2 = regions
    base = word.removesuffix(suffix)
    if suffix in _PLURAL_SUFFIXES:
        return (
            word[:-1] if suffix == "eaux" else _replace_suffix(word, suffix, r1, "al")
        )
    if suffix in _FEMININE_SUFFIXES:
        return _remove_or_replace_suffix(word, suffix, r2, "eux", r1)
    if suffix in _ISSEMENT_SUFFIXES:
        return base if len(base) >= r1 and base[-1] not in VOWELS else word
    if suffix in _EMENT_SUFFIXES:
        return _reduce_ement_stem(base, regions) if len(base) >= rv else word
    if len(base) < r2:
        return word
    if suffix in _AGENT_SUFFIXES:
        return _remove_or_replace_suffix(base, "ic", r2, "iqU")
    if suffix in _IF_SUFFIXES and _has_suffix(base, "at", r2):
        return _remove_or_replace_suffix(base[:-2], "ic", r2, "iqU")
    if suffix in _ITE_SUFFIXES:
        for inner_suffix, replacement in (("abil", "abl"), ("ic", "iqU"), ("iv", "iv")):
            if base.endswith(inner_suffix):
                return _remove_or_replace_suffix(base, inner_suffix, r2, replacement)
    return base + _SUFFIX_REPLACEMENTS.get(suffix, "")


def _reduce_ement_stem(base: str, regions: _Regions) -> str:
    rv, r1, r2 = regions
    if _has_suffix(base, "iv", r2):
        return _replace_suffix(base[:-2], "at", r2)
    if base.endswith(("abl", "iqU")):
        return _replace_suffix(base, base[-3:], r2)
    if base.endswith(("ièr", "Ièr")):
        return _replace_suffix(base, base[-3:], rv, "i")
    return _remove_or_replace_suffix(base, "eus", r2, "eux", r1)


def _remove_adverb_suffix(word: str, suffix: str, regions: _Regions) -> str:
    if _ADVERB_REPLACEMENTS[suffix]:
        return _replace_suffix(word, suffix, regions.rv, _ADVERB_REPLACEMENTS[suffix])
    base = word.removesuffix(suffix)
    return base if len(base) > regions.rv and base[-1] in VOWELS else word


def _remove_verb_suffix(word: str, regions: _Regions) -> str:
    base = word.removesuffix(_find_longest_suffix(word, _I_VERB_SUFFIXES, regions.rv))
    if regions.rv < len(base) < len(word) and base[-1] not in VOWELS:
        return base
    suffix = _find_longest_suffix(word, _OTHER_VERB_SUFFIXES, regions.rv)
    if suffix == "ions":
        return _replace_suffix(word, suffix, regions.r2)
    base = word.removesuffix(suffix)
    return (
        _replace_suffix(base, "e", regions.rv) if suffix in _A_VERB_SUFFIXES else base
    )


def _remove_residual_suffix(word: str, regions: _Regions) -> str:
    if len(word) > 1 and word[-1] == "s" and word[-2] not in "aiouès":
        word = word[:-1]
    suffix = _find_longest_suffix(word, _RESIDUAL_SUFFIXES, regions.rv)
    if suffix == "ion":
        after_s_or_t = word.endswith(("sion", "tion"), regions.rv)
        return _replace_suffix(word, suffix, regions.r2) if after_s_or_t else word
    if suffix == "ë":
        return _replace_suffix(word, "guë", regions.rv, "gu")
    return word.removesuffix(suffix) + ("i" if len(suffix) > 1 else "")
