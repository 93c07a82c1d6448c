"""Stemmers for tokens (strings without whitespace).

Each step is a replacement that references its input once, so a stemmer is a flat expression chain
that supports whole-stage codegen. In intermediate results, ``Y`` marks a y that acts as a
consonant, and whitespace marks the position for the next replacement.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlex.functions.segmentation import regex_alternation

Stemmer = Callable[[Column], Column]

_V = "[aeiouy]"
_C = "[^aeiouy]"
_SHORT_SYLLABLE_FINAL_C = "[^aeiouywxY]"
_SYLLABLE = f"{_C}*+{_V}++{_C}"
_HAS_VOWEL = f"{_C}*+{_V}.*"
_ION_NEEDS_S_OR_T = "(?:(?!ion)|(?<=[st]))"

# Default suffixes and minimum word length for the regexp stemmer.
REGEXP_STEM_SUFFIXES = ("ing", "s", "e", "able")
REGEXP_STEM_MIN_LENGTH = 4

# Suffix tables for steps 2 to 4 in Porter, "An algorithm for suffix stripping" (1980).
_PORTER_STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_PORTER_STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_PORTER_STEP_4 = (
    "al",
    "ance",
    "ence",
    "er",
    "ic",
    "able",
    "ible",
    "ant",
    "ement",
    "ment",
    "ent",
    "ion",
    "ou",
    "ism",
    "ate",
    "iti",
    "ous",
    "ive",
    "ize",
)

# Exception lists and suffix tables from the published English Snowball (Porter2) algorithm.
_SNOWBALL_EXCEPTIONS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_SNOWBALL_INVARIANT = ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")
_SNOWBALL_INVARIANT_SINGULARS = (
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
)
_SNOWBALL_PREFIXES = ("gener", "commun", "arsen")
_SNOWBALL_STEP_2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
_SNOWBALL_STEP_3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
_SNOWBALL_STEP_4 = (
    "al",
    "ance",
    "ence",
    "er",
    "ic",
    "able",
    "ible",
    "ant",
    "ement",
    "ment",
    "ent",
    "ism",
    "ate",
    "iti",
    "ous",
    "ive",
    "ize",
    "ion",
)


def pattern_stem(
    token: Column, pattern: str, min_length: int = REGEXP_STEM_MIN_LENGTH
) -> Column:
    """Remove all matches of a Java regex from tokens of at least ``min_length`` characters.

    Matches are found left to right in a single pass. The result may be empty.
    """
    stripped = F.regexp_replace(token, pattern, "")
    return F.when(F.length(token) >= min_length, stripped).otherwise(token)


def regexp_stem(
    token: Column,
    endings: Sequence[str] = REGEXP_STEM_SUFFIXES,
    min_length: int = REGEXP_STEM_MIN_LENGTH,
) -> Column:
    """Strip the longest matching literal suffix in ``endings`` (case-sensitive) via ``pattern_stem``."""
    return pattern_stem(token, rf"{regex_alternation(endings)}\z", min_length)


def porter_stem(token: Column) -> Column:
    """Lowercase the token and stem it with the original Porter (1980) algorithm."""
    one_syllable = f"{_SYLLABLE}.*"
    two_syllables = f"{_SYLLABLE}{_SYLLABLE}.*"
    short_stem = f"{_C}+{_V}{_SHORT_SYLLABLE_FINAL_C}"

    word = F.lower(token)
    stem = _mark_consonant_y(word)
    stem = F.regexp_replace(stem, r"(?<=ss|i)es\z|(?<!s)s\z", "")
    stem = _replace_full_match(stem, f"({_HAS_VOWEL})(?:(?<!e)ed|ing)", "$1 ")
    stem = _replace_full_match(stem, f"({one_syllable})eed", "$1ee")
    stem = _repair_ed_ing_stem(stem, short_stem, undoubled="[^aeiouylsz]")
    stem = _replace_full_match(stem, f"({_HAS_VOWEL})[yY]", "$1i")
    stem = _replace_suffix(stem, _PORTER_STEP_2, one_syllable)
    stem = _replace_suffix(stem, _PORTER_STEP_3, one_syllable)
    stem = _remove_suffix(stem, _PORTER_STEP_4, two_syllables + _ION_NEEDS_S_OR_T)
    stem = _replace_full_match(stem, rf"(?!{short_stem}e\z)({one_syllable})e", "$1")
    stem = _replace_full_match(stem, f"(?={two_syllables})(.*l)l", "$1")
    return F.when(F.length(word) > 2, _remove_markers(stem)).otherwise(word)


def snowball_stem(token: Column) -> Column:
    """Lowercase the token and stem it with the classic English Snowball (Porter2) algorithm."""
    before_r1 = f"(?>{regex_alternation(_SNOWBALL_PREFIXES)}|{_SYLLABLE})"
    r1_stem = f"{before_r1}.*"
    r2_stem = f"{before_r1}{_SYLLABLE}.*"
    short_syllable_stem = f"(?:.*{_C}{_V}{_SHORT_SYLLABLE_FINAL_C}|{_V}{_C})"
    step_2_guard = "(?:(?!ogi)|(?<=l))(?:(?!li)|(?<=[cdeghkmnrt]))"

    word = F.lower(token)
    stem = _mark_consonant_y(F.regexp_replace(word, r"\A'|(?:'s'|'s|')\z", ""))
    plural = f"(.*ss)es|(..+i)e[ds]|(.?ie)[ds]|({_HAS_VOWEL}[^us])s"
    stem = _replace_full_match(stem, plural, "$1$2$3$4")
    # Append a tab to invariant words so that no later suffix rule matches.
    stem = _replace_full_match(
        stem, regex_alternation(_SNOWBALL_INVARIANT_SINGULARS), "$0\t"
    )
    stem = _replace_full_match(stem, f"({_HAS_VOWEL})(?:(?<!e)ed|ing)(?:ly)?", "$1 ")
    stem = _replace_full_match(stem, f"({r1_stem})eed(?:ly)?", "$1ee")
    stem = _repair_ed_ing_stem(
        stem, f"(?={short_syllable_stem} ){before_r1}", undoubled="[bdfgmnprt]"
    )
    stem = _replace_full_match(stem, f"(.+{_C})[yY]", "$1i")
    stem = _replace_suffix(stem, _SNOWBALL_STEP_2, r1_stem + step_2_guard)
    stem = _replace_suffix(stem, _SNOWBALL_STEP_3, f"{r1_stem}(?!ative)|{r2_stem}")
    stem = _remove_suffix(stem, _SNOWBALL_STEP_4, r2_stem + _ION_NEEDS_S_OR_T)
    final_letter = rf"({r2_stem})(?:e|(?<=l)l)|(?!{short_syllable_stem}e\z)({r1_stem})e"
    stem = _replace_full_match(stem, final_letter, "$1$2")

    exceptions = F.map_from_arrays(
        F.lit(list(_SNOWBALL_EXCEPTIONS)), F.lit(list(_SNOWBALL_EXCEPTIONS.values()))
    )
    is_invariant = (F.length(word) <= 2) | word.isin(*_SNOWBALL_INVARIANT)
    return F.when(is_invariant, word).otherwise(
        F.coalesce(exceptions[word], _remove_markers(stem))
    )


STEMMERS: dict[str, Stemmer] = {
    "porter": porter_stem,
    "snowball": snowball_stem,
    "regexp": regexp_stem,
}


def _replace_full_match(word: Column, word_pattern: str, replacement: str) -> Column:
    return F.regexp_replace(word, rf"\A(?:{word_pattern})\z", replacement)


def _mark_consonant_y(word: Column) -> Column:
    return F.regexp_replace(word, rf"(\A|{_V})y", "$1Y")


def _remove_markers(word: Column) -> Column:
    return F.replace(F.btrim(word, F.lit("\t")), F.lit("Y"), F.lit("y"))


def _longest_suffix_pattern(endings: Iterable[str], stem_pattern: str) -> str:
    """Build a regex matching ``stem_pattern`` (group 2) before the word's longest suffix (group 1)."""
    return rf"(?=.*?({regex_alternation(endings)})\z)({stem_pattern})\1"


def _remove_suffix(word: Column, endings: Iterable[str], stem_pattern: str) -> Column:
    return _replace_full_match(
        word, _longest_suffix_pattern(endings, stem_pattern), "$2"
    )


def _replace_suffix(
    word: Column, replacements: Mapping[str, str], stem_pattern: str
) -> Column:
    word = _replace_full_match(
        word, _longest_suffix_pattern(replacements, stem_pattern), "$2 $1 "
    )
    for suffix, replacement in replacements.items():
        word = F.replace(word, F.lit(f" {suffix} "), F.lit(replacement))
    return word


def _repair_ed_ing_stem(word: Column, short_stem: str, undoubled: str) -> Column:
    """Restore a final e or collapse a double consonant where a space marks a removed -ed or -ing."""
    word = F.regexp_replace(word, rf"(at|bl|iz|\A{short_stem}) ", "$1e")
    return F.regexp_replace(word, rf"({undoubled})\1 | ", "$1")
