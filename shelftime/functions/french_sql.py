"""A DuckDB SQL implementation of the French Snowball stemmer, used to cross-check ``french``.

It shares no code or suffix tables with that module: each step is a list of regular expressions
that must match within a region of the word ``w``.
"""

_VOWELS = "aeiouyâàëéêèïîôûù"
_V, _C = f"[{_VOWELS}]", f"[^{_VOWELS}]"
_FIRST_GROUP_REF = r"\1"
_DELETE_RULE = ("", "0", "")

# Maps each standard suffix pattern to its required region and an ordered list of rules. Each rule
# is (pattern preceding the suffix, region that must contain both, replacement for both).
_STANDARD_RULES = {
    "ances?|iqUes?|ismes?|ables?|istes?|eux": ("r2", [_DELETE_RULE]),
    "atrices?|ateurs?|ations?": (
        "r2",
        [("ic", "r2", ""), ("ic", "0", "iqU"), _DELETE_RULE],
    ),
    "logies?": ("r2", [("", "0", "log")]),
    "usions?|utions?": ("r2", [("", "0", "u")]),
    "ences?": ("r2", [("", "0", "ent")]),
    "ements?": (
        "rv",
        [
            ("ativ|iv|eus|abl|iqU", "r2", ""),
            ("eus", "r1", "eux"),
            ("[iI]èr", "rv", "i"),
            _DELETE_RULE,
        ],
    ),
    "ités?": (
        "r2",
        [
            ("abil|ic|iv", "r2", ""),
            ("abil", "0", "abl"),
            ("ic", "0", "iqU"),
            _DELETE_RULE,
        ],
    ),
    "ifs?|ives?": ("r2", [_DELETE_RULE]),
    "eaux": ("0", [("", "0", "eau")]),
    "aux": ("r1", [("", "0", "al")]),
    "euses?": ("r1", [("", "r2", ""), ("", "0", "eux")]),
}
_ADVERB_PATTERN = "[ae]mment|ments?"
_I_VERB_PATTERN = (
    "îmes|ît|îtes|i|ie|ies|ir|ira|irai|iraIent|irais|irait|iras|irent|irez|iriez|irions|irons|"
    "iront|is|issaIent|issais|issait|issant|issante|issantes|issants|isse|issent|isses|issez|"
    "issiez|issions|issons|it"
)
_E_VERB_PATTERN = "ée?s?|èrent|er|era|erai|eraIent|erais|erait|eras|erez|eriez|erions|erons|eront|i?ez"
_A_VERB_PATTERN = (
    "âmes|ât|âtes|a|ai|aIent|ais|ait|ante?s?|as|asse|assent|asses|assiez|assions"
)


def _ends_with_sql(region: str, pattern: str) -> str:
    return f"regexp_matches(w[{region} + 1:], '(?:{pattern})$')"


def _replace_suffix_sql(region: str, pattern: str, replacement: str = "") -> str:
    return f"w[:{region}] || regexp_replace(w[{region} + 1:], '(?:{pattern})$', '{replacement}')"


def _standard_suffix_cases_sql() -> str:
    return "\n".join(
        f"""WHEN regexp_full_match(suffix, '{pattern}') AND length(w) - length(suffix) >= {region}
            AND {_ends_with_sql(rule_region, f"({preceding})({pattern})")}
        THEN {_replace_suffix_sql(rule_region, f"({preceding})({pattern})", replacement)}"""
        for pattern, (region, rules) in _STANDARD_RULES.items()
        for preceding, rule_region, replacement in rules
    )


def build_stem_ctes(words_table: str) -> str:
    """Build recursive CTEs ending in ``stems``, which maps each ``word`` to its ``stem``."""
    return rf"""marking(word, w, place) AS (
        SELECT DISTINCT word, word, 1 FROM {words_table}
        UNION ALL
        SELECT word, CASE
            WHEN regexp_matches(w[place:], '^({_V}[iu]{_V}|{_V}y|qu)')
            THEN w[:place] || upper(w[place + 1]) || w[place + 2:]
            WHEN regexp_matches(w[place:], '^y{_V}') THEN w[:place - 1] || 'Y' || w[place + 1:]
            ELSE w END, place + 1
        FROM marking WHERE place < length(w)
    ), marked AS MATERIALIZED (
        SELECT word, w,
            length(regexp_extract(w, '^({_V}{_V}.|par|col|tap|.{_C}*{_V}|.*)')) AS rv,
            length(regexp_extract(w, '^({_C}*{_V}+{_C}|.*)')) AS r1,
            length(regexp_extract(w, '^(({_C}*{_V}+{_C}){{2}}|.*)')) AS r2,
            regexp_extract(w, '({"|".join(_STANDARD_RULES)}|issements?|{_ADVERB_PATTERN})$') AS suffix
        FROM marking WHERE place = length(w)
    ), after_standard AS MATERIALIZED (
        SELECT word, rv, r2, shorter AS w,
            shorter != w AND NOT regexp_full_match(suffix, '{_ADVERB_PATTERN}') AS done
        FROM (
            SELECT *, CASE
                WHEN {_ends_with_sql("r2", "icati(f|ve)s?")} THEN {_replace_suffix_sql("0", "icati(f|ve)s?")}
                WHEN {_ends_with_sql("r2", "ati(f|ve)s?")}
                THEN regexp_replace({_replace_suffix_sql("0", "ati(f|ve)s?")}, 'ic$', 'iqU')
                {_standard_suffix_cases_sql()}
                WHEN suffix LIKE 'issement%' AND {_ends_with_sql("r1", "issements?")}
                THEN {_replace_suffix_sql("0", f"({_C})issements?", _FIRST_GROUP_REF)}
                WHEN suffix LIKE '_mment' THEN {_replace_suffix_sql("rv", "([ae])mment", _FIRST_GROUP_REF + "nt")}
                WHEN suffix LIKE 'ment%' THEN {_replace_suffix_sql("rv", f"({_V})ments?", _FIRST_GROUP_REF)}
                ELSE w END AS shorter
            FROM marked
        )
    ), after_verb AS MATERIALIZED (
        SELECT word, rv, r2, done OR shorter != w AS done,
            IF(done OR shorter != w, shorter, regexp_replace(w, '([^aiouès])s$', '\1')) AS w
        FROM (
            SELECT *, CASE
                WHEN done THEN w
                WHEN regexp_matches({_replace_suffix_sql("rv", _I_VERB_PATTERN, " ")}, '{_C} $')
                    AND NOT regexp_full_match(w[rv + 1:], '{_I_VERB_PATTERN}')
                THEN {_replace_suffix_sql("rv", _I_VERB_PATTERN)}
                WHEN {_ends_with_sql("rv", f"{_E_VERB_PATTERN}|{_A_VERB_PATTERN}")}
                THEN {_replace_suffix_sql("rv", f"{_E_VERB_PATTERN}|e?({_A_VERB_PATTERN})")}
                ELSE {_replace_suffix_sql("greatest(rv, r2)", "ions")} END AS shorter
            FROM after_standard
        )
    ), after_residue AS MATERIALIZED (
        SELECT word, CASE
            WHEN done THEN regexp_replace(regexp_replace(w, 'Y$', 'i'), 'ç$', 'c')
            WHEN {_ends_with_sql("rv", "[st]ion")} THEN {_replace_suffix_sql("r2", "ion")}
            WHEN {_ends_with_sql("rv", "[iI](er|ère)")} THEN {_replace_suffix_sql("rv", "[iI](er|ère)", "i")}
            WHEN {_ends_with_sql("rv", "guë")} THEN w[:-2]
            ELSE {_replace_suffix_sql("rv", "e")} END AS w
        FROM after_verb
    ), stems AS (
        SELECT word, translate(regexp_replace(
            IF({_ends_with_sql("0", "enn|onn|ett|ell|eill")}, w[:-2], w), '[éè]({_C}+)$', 'e\1'
        ), 'IUY', 'iuy') AS stem
        FROM after_residue
    )"""
