"""Test stemmers on published examples, and on random words against a pure-Python reference."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlex.functions.stemming import porter_stem, regexp_stem, snowball_stem
from ledgerlex.sources.literals import create_small_df
from tests.support import plain_stemmers

PORTER_CASES = """
caresses:caress ponies:poni cats:cat feed:feed agreed:agre plastered:plaster bled:bled sing:sing
motoring:motor conflated:conflat troubled:troubl sized:size hopping:hop falling:fall hissing:hiss
failing:fail filing:file happy:happi sky:sky relational:relat conditional:condit rational:ration
generalizations:gener oscillators:oscil replacement:replac adoption:adopt controll:control
roll:roll studies:studi Hoping:hope generously:gener quietly:quietli skies:ski journey:journei
eaten:eaten writing:write history:histori finalized:final congratulations:congratul goes:goe is:is
"""
SNOWBALL_CASES = """
consigned:consign consistently:consist consolatory:consolatori conspiracy:conspiraci knives:knive
knightly:knight kneeling:kneel constable:constabl ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi
studies:studi Hoping:hope generously:generous quietly:quiet skies:sky news:news innings:inning
university:univers 'll:ll dog's:dog fairly:fair sportingly:sport communism:communism say:say
"""
REGEXP_CASES = (
    "Hoping:Hop values:value reliable:reli use:use PLANS:PLANS able: ingeating:ingeat"
)


def collect_stems(spark, stemmer, words):
    df = create_small_df(spark, [(word,) for word in words], "word string").repartition(
        8
    )
    return dict(df.select("word", stemmer(F.col("word")).alias("stem")).collect())


@pytest.mark.parametrize(
    ("stemmer", "cases"),
    [
        (porter_stem, PORTER_CASES),
        (snowball_stem, SNOWBALL_CASES),
        (regexp_stem, REGEXP_CASES),
    ],
    ids=["porter", "snowball", "regexp"],
)
def test_known_stems(spark, stemmer, cases):
    expected = dict(case.split(":") for case in cases.split()) | {None: None, "": ""}
    assert collect_stems(spark, stemmer, expected) == expected


def test_regexp_stemmer_matches_custom_suffixes_literally(spark):
    words = ["a.x", "abx", "ly", "sly"]
    actual = collect_stems(
        spark, lambda word: regexp_stem(word, [".x", "ly"], min_length=3), words
    )
    assert actual == {"a.x": "a", "abx": "abx", "ly": "ly", "sly": "s"}


@pytest.mark.parametrize(
    ("stemmer", "plain"),
    [(porter_stem, plain_stemmers.porter), (snowball_stem, plain_stemmers.porter2)],
)
def test_stemmer_matches_reference_on_random_words(spark, stemmer, plain):
    prefixes = [
        *"aeiouyybcdlstwxz'é😀Y",
        "gener",
        "commun",
        "arsen",
        "tt",
        "ll",
        "inn",
        "proc",
        "sk",
    ]
    suffixes = sorted(
        set().union(*plain_stemmers.PORTER_RULES, *plain_stemmers.PORTER2_RULES)
    )
    suffixes += (
        3 * "s s es ies ied sses us ed eed ing ly y e l ' 's 's' at bl iz".split()
    )
    rng = random.Random(11)
    words = {
        "".join(rng.choices(prefixes, k=rng.randint(0, 5)))
        + "".join(rng.choices(suffixes, k=rng.randint(0, 3)))
        for _ in range(80_000)
    }
    for word, stem in collect_stems(spark, stemmer, words).items():
        assert stem == plain(word), word
