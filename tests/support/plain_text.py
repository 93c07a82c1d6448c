"""Python references for sentence splitting, tokenization, lemmatization, POS tagging and NER."""

from collections import Counter, defaultdict
from functools import cache

import regex

SPACES = frozenset("\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") | {
    chr(code) for code in range(0x2000, 0x200B)
}
ABBREVIATIONS = "mr. mrs. ms. dr. prof. dept. st. vs. e.g. i.e.".split()
LEMMA_SUFFIX_RULES = {
    "n": "s: ses:s ves:f xes:x zes:z ches:ch shes:sh men:man ies:y",
    "v": "s: es: ed: ing: ies:y es:e ed:e ing:e",
    "a": "er: est: er:e est:e",
    "r": "",
}
WORD = regex.compile(r"\P{White_Space}+")


def ascii_lower(text):
    return "".join(char.lower() if char.isascii() else char for char in text)


def ends_sentence(word):
    stripped = word.lstrip("\"'“‘([{")
    is_initial = len(stripped) == 2 and stripped[0].isalpha() and stripped[1] == "."
    if is_initial or ascii_lower(stripped) in ABBREVIATIONS:
        return False
    return word.rstrip("\"'”’)]}").endswith((".", "!", "?"))


@cache
def sentences(text):
    words = list(WORD.finditer(text or ""))
    result = []
    start = None
    for word in words:
        start = word.start() if start is None else start
        if word is words[-1] or ends_sentence(word[0]):
            result.append(text[start : word.end()])
            start = None
    return result


def _split_piece(word):
    parts = [word]
    for clitic in ("n't", "'s", "'m", "'d", "'ll", "'re", "'ve", "'"):
        base = word[: -len(clitic)]
        if ascii_lower(word).endswith(clitic) and base and not base.endswith("'"):
            parts = [base, word[len(base) :]]
    if ascii_lower(parts[0]) == "cannot":
        parts[:1] = parts[0][:3], parts[0][3:]
    return parts


@cache
def treebank(text, curly=False):
    closing_chars = ")]}>\"'" + ("”’" if curly else "")
    punctuation = "()[]{}<>;@#$%&?!" + ("“”‘’" if curly else "")
    body = text.rstrip("".join(SPACES)).rstrip(closing_chars)
    final_period_idx = (
        len(body) - 1 if body.endswith(".") and not body.endswith("..") else None
    )
    tokens, buffer, idx = [], "", 0
    while idx < len(text):
        char, width = text[idx], 1
        if text.startswith(("...", "--"), idx):
            width = 3 if char == "." else 2
            delimiter = char * width
        elif char == '"':
            delimiter = (
                "``"
                if idx == 0 or text[idx - 1] in SPACES or text[idx - 1] in "([{<"
                else "''"
            )
        elif char in punctuation or idx == final_period_idx:
            delimiter = char
        elif char in ",:" and not "0" <= text[idx + 1 : idx + 2] <= "9":
            delimiter = char
        else:
            delimiter = "" if char in SPACES else None
        if delimiter is None:
            buffer += char
        else:
            tokens += [*_split_piece(buffer), delimiter]
            buffer = ""
        idx += width
    return [token for token in tokens + _split_piece(buffer) if token]


def sentence_words(text):
    return [treebank(sentence, curly=True) for sentence in sentences(text)]


def word_tokens(text):
    return [token for words in sentence_words(text) for token in words]


class Dictionary:
    def __init__(self, lexicon):
        self.headwords = {(word, pos) for word, pos, base in lexicon if base is None}
        self.bases = defaultdict(list)
        for word, pos, base in lexicon:
            if base is not None:
                self.bases[word, pos].append(base)

    def lemma(self, word, pos):
        rules = [rule.split(":") for rule in LEMMA_SUFFIX_RULES[pos].split()]
        rewrites = [word[: -len(old)] + new for old, new in rules if word.endswith(old)]
        candidates = [word, *self.bases.get((word, pos), rewrites)]
        valid_lemmas = [form for form in candidates if (form, pos) in self.headwords]
        return min(valid_lemmas, key=lambda form: (len(form), form), default=word)

    def verb_of_token(self, token):
        return self.lemma(token.lower(), "v")


def annotations(sentence):
    """Return a sentence row's annotated tokens as (word, tag, entity) tuples."""
    return [
        tuple(token.values()) if token else (None,) * 3
        for token in sentence.tokens or []
    ]


class MajorityTagger:
    def __init__(self, train):
        self.words = defaultdict(Counter)
        self.suffixes = defaultdict(Counter)
        for word, tag, _ in (
            token for sentence in train for token in annotations(sentence)
        ):
            if word is not None and tag is not None:
                self.words[word][tag] += 1
                if len(word) > 3:
                    self.suffixes[word[-3:]][tag] += 1

    def tag(self, word):
        if word is None:
            return "NN"
        if word not in self.words and regex.match(r"[0-9\p{Lu}]", word):
            return "CD" if word[0].isdigit() else "NNP"
        counts = self.words.get(word) or (
            len(word) > 3 and self.suffixes.get(word[-3:])
        )
        return min(counts, key=lambda tag: (-counts[tag], tag)) if counts else "NN"


def longest_matches(words, get_kind, max_length):
    """Yield (start, end, entity, kind) for each non-overlapping leftmost-longest match."""
    start = 0
    while start < len(words):
        for end in range(min(start + max_length, len(words)), start, -1):
            entity = " ".join(words[start:end])
            if kind := get_kind(entity):
                yield start, end - 1, entity, kind
                start = end - 1
                break
        start += 1


class Reviews:
    def __init__(self, rows, stop_words, dictionary):
        self.with_text = [review for review in rows if review.text is not None]
        self._cleaned = {
            review.text: " ".join(
                dictionary.lemma(token, "n")
                for token in word_tokens(review.text.lower())
                if token.isalpha() and token not in stop_words
            )
            for review in self.with_text
        }

    def labelled(self, split):
        return [
            row for row in self.with_text if row.split == split and row.label in (0, 1)
        ]

    def cleaned(self, review):
        return self._cleaned.get(review.text)

    def terms(self, review):
        return self.cleaned(review).split()

    def examples(self, rows):
        return [(review.label, self.terms(review)) for review in rows]
