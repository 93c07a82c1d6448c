"""Step-by-step reference Porter and Porter2 stemmers, with explicit measures and regions."""


def _table(rules):
    return dict(rule.partition(":")[::2] for rule in rules.split())


SHARED_STEP_2_RULES = (
    "ational:ate tional:tion enci:ence anci:ance izer:ize abli:able alli:al entli:ent ousli:ous "
    "ization:ize ation:ate ator:ate alism:al iveness:ive fulness:ful ousness:ous aliti:al "
    "iviti:ive biliti:ble"
)
SHARED_STEP_3_RULES = "icate:ic ative alize:al iciti:ic ical:ic ful ness"
SHARED_STEP_4_RULES = (
    "al ance ence er ic able ible ant ement ment ent ion ism ate iti ous ive ize"
)
PORTER_RULES = [
    _table(f"{SHARED_STEP_2_RULES} eli:e"),
    _table(SHARED_STEP_3_RULES),
    _table(f"{SHARED_STEP_4_RULES} ou"),
]
PORTER2_RULES = [
    _table(f"{SHARED_STEP_2_RULES} bli:ble ogi:og fulli:ful lessli:less li"),
    _table(f"{SHARED_STEP_3_RULES} tional:tion ational:ate"),
    _table(SHARED_STEP_4_RULES),
]
EXCEPTIONS = _table(
    "skis:ski skies:sky dying:die lying:lie tying:tie idly:idl gently:gentl ugly:ugli early:earli "
    "only:onli singly:singl sky:sky news:news howe:howe atlas:atlas cosmos:cosmos bias:bias "
    "andes:andes"
)


def _cv_pattern(word):
    """Return a pattern with "c" for each consonant and "v" for each vowel in the word."""
    pattern = ""
    for char in word:
        pattern += (
            "v" if char in "aeiou" or (char == "y" and pattern.endswith("c")) else "c"
        )
    return pattern


def _measure(word):
    return _cv_pattern(word).count("vc")


def _ends_cvc(word):
    return _cv_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _split_suffix(word, endings):
    suffix = max(
        (ending for ending in endings if word.endswith(ending)), key=len, default=""
    )
    return word[: len(word) - len(suffix)], suffix


def porter(token):
    word = token.lower()
    if len(word) <= 2:
        return word
    plural_rules = _table("sses:ss ies:i ss:ss s")
    stem, suffix = _split_suffix(word, plural_rules)
    word = stem + plural_rules.get(suffix, "")
    stem, suffix = _split_suffix(word, ("eed", "ed", "ing"))
    if suffix == "eed":
        word = word[:-1] if _measure(stem) else word
    elif suffix and "v" in _cv_pattern(stem):
        word = stem
        if stem.endswith(("at", "bl", "iz")) or (
            _measure(stem) == 1 and _ends_cvc(stem)
        ):
            word += "e"
        elif (
            _cv_pattern(stem).endswith("cc")
            and stem[-1] == stem[-2]
            and stem[-1] not in "lsz"
        ):
            word = stem[:-1]
    if word.endswith("y") and "v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    for rules, min_measure in zip(PORTER_RULES, (1, 1, 2)):
        stem, suffix = _split_suffix(word, rules)
        if (
            suffix
            and _measure(stem) >= min_measure
            and (suffix != "ion" or stem[-1] in "st")
        ):
            word = stem + rules[suffix]
    if word.endswith("e") and _measure(word[:-1]) > (1 if _ends_cvc(word[:-1]) else 0):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _region_start(word, start):
    vc_idx = _cv_pattern(word).find("vc", start)
    return len(word) if vc_idx < 0 else vc_idx + 2


def _ends_in_short_syllable(word):
    return _ends_cvc(word) or _cv_pattern(word) == "vc"


def porter2(token):
    word = token.lower()
    if len(word) <= 2 or word in EXCEPTIONS:
        return EXCEPTIONS.get(word, word)
    word = word.removeprefix("'")
    prefix_lengths = [
        len(prefix)
        for prefix in ("gener", "commun", "arsen")
        if word.startswith(prefix)
    ]
    r1 = prefix_lengths[0] if prefix_lengths else _region_start(word, 0)
    r2 = _region_start(word, r1)
    word, _ = _split_suffix(word, ("'", "'s", "'s'"))

    stem, suffix = _split_suffix(word, ("sses", "ied", "ies", "us", "ss", "s"))
    if suffix == "sses":
        word = stem + "ss"
    elif suffix in ("ied", "ies"):
        word = stem + ("i" if len(stem) > 1 else "ie")
    elif suffix == "s" and "v" in _cv_pattern(stem)[:-1]:
        word = stem
    if word in "inning outing canning herring earring proceed exceed succeed".split():
        return word

    stem, suffix = _split_suffix(word, ("eed", "eedly", "ed", "edly", "ing", "ingly"))
    if suffix.startswith("eed"):
        word = stem + "ee" if len(stem) >= r1 else word
    elif suffix and "v" in _cv_pattern(stem):
        word = stem
        if stem.endswith(("at", "bl", "iz")) or (
            len(stem) == r1 and _ends_in_short_syllable(stem)
        ):
            word += "e"
        elif stem.endswith(tuple(char * 2 for char in "bdfgmnprt")):
            word = stem[:-1]
    if len(word) > 2 and word[-1] == "y" and _cv_pattern(word)[-2] == "c":
        word = word[:-1] + "i"

    valid_stem_endings = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}
    for rules, region in zip(PORTER2_RULES, (r1, r1, r2)):
        stem, suffix = _split_suffix(word, rules)
        if suffix and len(stem) >= (r2 if suffix == "ative" else region):
            if (
                suffix not in valid_stem_endings
                or stem[-1] in valid_stem_endings[suffix]
            ):
                word = stem + rules[suffix]
    stem = word[:-1]
    if word.endswith(("e", "ll")) and len(stem) >= r2:
        return stem
    return (
        stem
        if word.endswith("e") and len(stem) >= r1 and not _ends_in_short_syllable(stem)
        else word
    )


def simple(token):
    return (
        _split_suffix(token, ("ing", "s", "e", "able"))[0] if len(token) >= 4 else token
    )
