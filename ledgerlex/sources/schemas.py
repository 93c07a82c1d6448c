"""Explicit schemas for the input and curated tables. Schema inference is never used."""

ORDERS = (
    "order_id string, user_id string, product_id string, quantity int, price double, "
    "order_timestamp string, country string"
)
PRODUCTS = "product_id string, product_name string, category string, launch_date string"
CLEAN_ORDERS = f"{ORDERS}, order_ts timestamp"
ENRICHED_ORDERS = (
    "product_id string, order_id string, user_id string, quantity int, price double, "
    "order_timestamp string, country string, order_ts timestamp, product_name string, "
    "category string, launch_date date, total_amount double, price_bucket string"
)
REVIEWS = (
    "review_id bigint, film_id bigint, posted_at timestamp_ntz, split string, text string, "
    "label int"
)

TABLES = {
    "order_feed": ORDERS,
    "order_csv_lines": "file_name string, line_no bigint, line string",
    "product_catalog": PRODUCTS,
    "reviews": REVIEWS,
    "eval_logits": "review_id bigint, epoch_no int, logits array<double>",
    "speeches": "speech_id bigint, lang string, text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "tagged_sentences": (
        "sentence_id bigint, split string, "
        "tokens array<struct<word: string, tag: string, entity: string>>"
    ),
    "stop_words": "lang string, word string",
    "lexicon": "word string, pos string, base_form string",
    "gazetteer": "phrase string, kind string",
    "wordpiece_vocab": "piece_id bigint, piece string",
    "tagset": "tag string, description string",
}


def column_names(flat_schema: str) -> list[str]:
    """Return the column names, in order, of a DDL schema without nested types."""
    return [column.split()[0] for column in flat_schema.split(",")]
