"""Sentence splitters and tokenizers. Each maps a text column to an array of strings.

Whitespace means Unicode whitespace, including no-break spaces. Unbounded quantifiers are possessive
or apply to single characters, so long texts cannot overflow the regex engine's stack.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"
OPENING_PUNCTUATION = r"""["'“‘(\[{]"""
CLOSING_PUNCTUATION = r"""["'”’)\]}]"""

# Words whose trailing period does not end a sentence.
ABBREVIATIONS = ("mr", "mrs", "ms", "dr", "prof", "dept", "st", "vs", "e.g", "i.e")
# Suffixes that the Penn Treebank treats as separate tokens.
CLITICS = ("n't", "'s", "'m", "'d", "'ll", "'re", "'ve", "'")


def regex_alternation(literals: Iterable[str]) -> str:
    """Build a regex that matches any of the given strings literally."""
    quoted = [
        literal if literal.isalnum() else rf"\Q{literal}\E" for literal in literals
    ]
    return f"(?:{'|'.join(quoted)})" if quoted else "(?!)"


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract all regex matches, left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def is_alphabetic(token: Column) -> Column:
    """Check whether the token contains only Unicode letters."""
    return token.rlike(r"\A\p{L}+\z")


def whitespace_tokens(text: Column) -> Column:
    """Split text on whitespace into non-empty tokens."""
    return find_all(text, f"{NON_SPACE}+")


def wordpunct_tokens(text: Column) -> Column:
    """Split text into runs of letters, numbers and underscores, and runs of other non-whitespace."""
    return find_all(text, rf"[\p{{L}}\p{{N}}_]+|[^{SPACE}\p{{L}}\p{{N}}_]+")


def sentences(text: Column, abbreviations: Sequence[str] = ABBREVIATIONS) -> Column:
    """Split text into sentences, preserving punctuation and internal whitespace.

    A sentence ends at a word ending in ``.``, ``!`` or ``?`` plus any closing quotes or brackets,
    unless that word is an initial or an abbreviation. The next word need not be capitalized.
    """
    non_terminal_words = rf"[^.!?]*{SPACE}"
    abbreviation = (
        rf"{OPENING_PUNCTUATION}*+(?:\p{{L}}|(?i:{regex_alternation(abbreviations)}))\."
    )
    word_with_inner_punct = (
        rf"(?!{NON_SPACE}*[.!?]{CLOSING_PUNCTUATION}*+{SPACE}){NON_SPACE}++"
    )
    continuation = (
        rf"(?:{non_terminal_words}|(?:{abbreviation}|{word_with_inner_punct}){SPACE}++)"
    )
    return find_all(
        text, rf"(?={NON_SPACE})(?:{continuation}(?={NON_SPACE}))*+{NON_SPACE}+"
    )


def treebank_tokens(text: Column) -> Column:
    """Apply Penn Treebank tokenization to the whole text, splitting off only the final period."""
    return _tokenize_treebank(
        text, marks=r"[()\[\]{}<>;@#$%&?!]", closers=r"""[)\]}>"']"""
    )


def sentence_tokens(sentence: Column) -> Column:
    """Apply Treebank tokenization to one sentence, also splitting off curly quotes."""
    return _tokenize_treebank(
        sentence, marks=r"[()\[\]{}<>;@#$%&?!“”‘’]", closers=r"""[)\]}>"'”’]"""
    )


def word_tokens(text: Column) -> Column:
    """Tokenize each sentence of a text and flatten the tokens into one array."""
    return F.flatten(F.transform(sentences(text), sentence_tokens))


def _tokenize_treebank(text: Column, marks: str, closers: str) -> Column:
    """Tokenize in a single pass. Only text with straight double quotes needs preprocessing."""
    final_period = rf"\.(?<!\.\.)(?={closers}*+{SPACE}*+\z)"
    punctuation = rf"{marks}|[,:](?![0-9])|\.\.\.|--|{final_period}"
    token_end = rf"(?:{SPACE}|\z|{punctuation})"
    clitic = f"(?i:{regex_alternation(CLITICS)})"
    # Most tokens are plain words; trying them first halves the cost of the scan.
    plain_word = rf"(?![cC][aA][nN])(?>\w+)(?= |{token_end})"
    cannot_prefix = rf"(?i:can(?=not{clitic}?{token_end}))"
    fallback = rf"{NON_SPACE}+?(?={token_end}|(?<!'){clitic}{token_end})"
    token = (
        rf"({plain_word}|(?={NON_SPACE})(?:{punctuation}|{cannot_prefix}|{fallback})) ?"
    )

    with_open_quotes = F.regexp_replace(text, rf'"(?<![^{SPACE}(\[{{<]")', " `` ")
    normalized = F.replace(
        F.regexp_replace(with_open_quotes, final_period, " . "),
        F.lit('"'),
        F.lit(" '' "),
    )
    return find_all(
        F.when(text.contains('"'), normalized).otherwise(text), token, group=1
    )
