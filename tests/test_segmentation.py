"""Test sentence splitters and tokenizers on known cases and against a pure-Python reference."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlex.functions import segmentation
from ledgerlex.sources.literals import create_small_df
from tests.support import plain_text


@pytest.fixture(scope="module")
def split(spark):
    def apply_splitter(splitter, texts):
        df = create_small_df(
            spark, list(enumerate(texts)), "no int, text string"
        ).repartition(8)
        arrow_table = df.select("no", splitter(F.col("text"))).toArrow().sort_by("no")
        return arrow_table.column(1).to_pylist()

    return apply_splitter


def test_splits_simple_text_into_sentences_and_tokens(split):
    sentences = [
        "Natural Language Processing (NLP) is amazing.",
        "It helps computers understand text.",
    ]
    assert split(segmentation.sentences, [" ".join(sentences)]) == [sentences]
    assert split(segmentation.sentence_tokens, sentences) == [
        ["Natural", "Language", "Processing", "(", "NLP", ")", "is", "amazing", "."],
        ["It", "helps", "computers", "understand", "text", "."],
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("It rains. it pours!  Why?", ["It rains.", "it pours!", "Why?"]),
        (
            'Ask (Dr. J. Lee) now. "Go." Then\nrun',
            ["Ask (Dr. J. Lee) now.", '"Go."', "Then\nrun"],
        ),
        ("rain.Then sun", ["rain.Then sun"]),
        (" \u00a0\n", []),
        (None, None),
    ],
)
def test_sentences(split, text, expected):
    assert split(segmentation.sentences, [text]) == [expected]


def test_sentence_splitter_accepts_custom_abbreviations(split):
    actual = split(
        lambda text: segmentation.sentences(text, ["approx"]), ["Approx. ten. Dr. No"]
    )
    assert actual == [["Approx. ten.", "Dr.", "No"]]


@pytest.mark.parametrize(
    ("tokenizer", "text", "expected"),
    [
        (
            segmentation.word_tokens,
            "Tea (hot) is good. It is.",
            "Tea ( hot ) is good . It is .",
        ),
        (
            segmentation.treebank_tokens,
            "Hello,all. Come in! now.",
            "Hello , all. Come in ! now .",
        ),
        (segmentation.word_tokens, "isn't isn’t Cannot", "is n't isn ’ t Can not"),
        (segmentation.word_tokens, 'He said "well-made."', "He said `` well-made . ''"),
        (
            segmentation.word_tokens,
            "Dr. X paid $1,200 at 4:30pm",
            "Dr. X paid $ 1,200 at 4:30pm",
        ),
        (segmentation.wordpunct_tokens, "isn't self-made?!", "isn ' t self - made ?!"),
        (segmentation.whitespace_tokens, " a,b\u00a0c\td. ", "a,b c d."),
    ],
)
def test_tokenizers(split, tokenizer, text, expected):
    assert split(tokenizer, [text]) == [expected.split()]


@pytest.mark.parametrize(
    ("splitter", "plain"),
    [
        (segmentation.sentences, plain_text.sentences),
        (segmentation.treebank_tokens, plain_text.treebank),
        (segmentation.word_tokens, plain_text.word_tokens),
    ],
)
def test_splitter_matches_reference_on_random_text(split, splitter, plain):
    # Deliberately garbled fuzz input, built from fragments that the rules treat specially.
    fragments = [
        *"....''\"\",:-!?()[]<>{}“”‘’$`_     \n\u00a0aB7é😀𝒜ſ",
        "\u0301",
        "\u2028",
        "\x1c",
    ]
    fragments += (
        "n't N'T 's 'll 'VE can not cannot Dr mRs e.g i.e st word -- ...".split()
    )
    rng = random.Random(7)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(30_000)
    ]
    for text, actual in zip(texts, split(splitter, texts)):
        assert actual == plain(text), repr(text)


@pytest.mark.parametrize(
    "unit", ["word ", "x", "Dr. ", ".", " ", "'", ")", "(", '"', "a.b ", ". "]
)
def test_tokenizes_long_text_without_truncation(split, unit):
    text = f"Start {unit * 100_000}end."
    assert split(segmentation.word_tokens, [text]) == [plain_text.word_tokens(text)]
