"""Synthetic edge-case rows added to the sample tables for testing."""

NAN, INF = float("nan"), float("inf")
NOON = "2024-06-01 12:00:00"
FIRST_ID = 9_000_000

TEXTS = [
    None,
    "",
    " \t\u00a0\r\n",
    "the of and",
    "...",
    "We are building the cities. We aren't!",
    '"Dr. J. Smith cannot come," she said. (Mr. Lee can\'t.) "Why?" \'E.G. this.\' Dr.) ends',
    "It isn’t “fine.” Rain.Then well-made,cheap goods: 1,200 at 4:30pm -- or 5:00 am…",
    "Wait.... what---no\u2028line\u0085breaks\u3000here.\u00a0Done.>",
    "He'd've CANNOT's dogs' ''quoted'' o'clock's' y'all'll",
    "Café cafe\u0301 ΟΔΟΣ İstanbul 한국어 𝒜. 😀ing x😀y " + "long" * 30,
    "On March 3, 1999 or 4 May 2020 or 24-09-1989 it cost $5 million, 1900 dollars or 20% "
    "(twenty percent); in 2100, June 31, $ or ten billion dollar.",
    "Prof. Dr. Ada Vale met Mr. at Oddwater Bay Road Company near Oddwater Bay Road End.",
    "Oddwater Oddwater Oddwater Bay Oddwater",
    "oddices oddgeese oddless oddmen oddblank oddaxes oddpair",
    *["no stop at all in Oddwater Bay " * 3000] * 2,
]


def _token(word, tag, entity):
    return {"word": word, "tag": tag, "entity": entity}


_SENTENCES = [
    None,
    [],
    [None, _token("Ada", "NNP", "I-PERSON"), _token(None, "NNP", "I-PERSON")],
    [
        _token("Ada", None, "B-PERSON"),
        _token("Vale", "NNP", "I-LOCATION"),
        _token("", "NN", "O"),
    ],
    [
        _token("Ada", "NNP", "B-PERSON"),
        _token("Bo", "NNP", "B-PERSON"),
        _token("x", "NN", None),
    ],
]

_CSV_LINES = {
    "_blank_header.csv": [
        "",
        f"X-1,u1,X-twice,+2,1.5e2,{NOON},Moved",
        "",
        '"X-20","","X-twice","2147483648","1,249.00",,"Tresk, Republic of",extra',
        "# a remark",
        ",,,,,,",
        "X-21,u1,X-nameless,3.0,NaN",
        f"X-22, u1 ,X-twice,-1,.5,{NOON},  ",
    ],
    "only_header.csv": [
        "order_id,user_id,product_id,quantity,price,order_timestamp,country"
    ],
}

EDGE_CASE_ROWS = {
    "order_feed": [
        (None, None, None, None, None, None, None),
        ("X-1", "u1", None, 1, 1.0, NOON, "Nowhere"),
        ("X-1", "u1", "X-twice", None, None, "2024-02-30 00:00:00", "Only Here"),
        ("X-2", "u1", "X-twice", 1, None, NOON, "nan land"),
        ("X-2", "u1", "X-twice", 1, NAN, NOON, "nan land"),
        ("X-3", None, "X-nameless", 1, NAN, NOON, "a/b=c:%41"),
        ("X-3", "", "X-nameless", 1, 50.0, "2024-1-5 1:02:03", "a/b=c:%41"),
        ("X-4", "u2", "X-nameless", 0, INF, f"{NOON}\n", "007"),
        ("X-5", "u2", "x-twice", -2, -200.0, "2024-06-01 24:00:00", "   "),
        ("X-6", "u2", "X-unlisted", -1, None, "1969-12-31 23:59:59", "null land"),
        ("X-7", "u3", "X-twice", 3, 199.99, "2024-06-02 00:00:00", "nan land"),
        ("X-8", "u3", "X-twice", 3, 49.99, "2024-05-01 00:00:00", "nan land"),
        ("", "u3", "", 2, 200.0, NOON, "tab\t"),
    ],
    "product_catalog": [
        (None, "No id", "Books", "2020"),
        ("X-twice", " Twice ", " BOOKS ", " 2020-2-3T04:05 "),
        ("X-twice", None, "  ", "2021-02-30"),
        ("X-nameless", None, None, "0000-01-01"),
        ("X-unsold", "n" * 40_000, "books", "2020-07"),
        ("X-unsold", "", "books", "2020-07 x"),
    ],
    "order_csv_lines": [
        (name, line_no, line)
        for name, lines in _CSV_LINES.items()
        for line_no, line in enumerate(lines, 1)
    ],
    "speeches": [(FIRST_ID + idx, "english", text) for idx, text in enumerate(TEXTS)],
    "documents": [
        *((FIRST_ID + idx, text, None, "made up", 0) for idx, text in enumerate(TEXTS)),
        (-1, " ", "blank", "made up", 1),
    ],
    "labels": [
        (FIRST_ID, 1, 1),
        (FIRST_ID + 1, 1, 0),
        (FIRST_ID + 2, 0, 2),
        (-2, 0, 0),
    ],
    "reviews": [
        (FIRST_ID + 100 * split_idx + idx, None, None, split, text, idx % 2)
        for split_idx, split in enumerate(("train", "test", "new", "Other"))
        for idx, text in enumerate(TEXTS)
    ],
    "eval_logits": [
        (FIRST_ID + 100 + idx, 9, logits)
        for idx, logits in enumerate(
            [
                [0.0, 2000.0],
                [1000.0, 1001.0],
                [0.0, 0.0],
                [INF, 0.0],
                [None, 1.0],
                [1.0] * 3,
                [],
            ]
        )
    ],
    "tagged_sentences": [
        (FIRST_ID + 100 * split_idx + idx, split, tokens)
        for split_idx, split in enumerate(("train", "test"))
        for idx, tokens in enumerate(_SENTENCES)
    ],
    "stop_words": [("english", "the"), ("english", ""), ("klingon", "building")],
    "lexicon": [
        ("oddices", "n", "odd ice"),
        ("odd ice", "n", None),
        ("oddgeese", "n", "oddgoose"),
        ("oddless", "n", "no headword"),
        ("oddles", "n", None),
        ("oddman", "n", None),
        ("oddmen", "n", None),
        ("oddaxe", "n", None),
        ("oddax", "n", None),
        ("oddpair", "n", "oddb"),
        ("oddpair", "n", "odda"),
        ("oddb", "n", None),
        ("odda", "n", None),
    ],
    "gazetteer": [
        (" ", "PERSON"),
        ("Oddwater", "LOCATION"),
        ("Oddwater Oddwater", "PERSON"),
        (" Oddwater\u00a0 Bay ", "ORGANIZATION"),
        ("Oddwater Bay", "LOCATION"),
        ("Bay Road", "LOCATION"),
        ("Road End", "LOCATION"),
    ],
}
