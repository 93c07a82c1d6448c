"""End-to-end corpus jobs. ``documents`` has a unique id as its first column, and ``text``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlex.functions.stemming import porter_stem, snowball_stem
from ledgerlex.operators.reshape import union_labelled
from ledgerlex.operators.text import tokens, vocabulary
from ledgerlex.operators.text.chunker import EntityChunker, train_chunker
from ledgerlex.operators.text.lemmas import VERB
from ledgerlex.operators.text.lookup_tagger import describe_tags
from ledgerlex.operators.text.normalize import (
    TokenNormalizer,
    make_lemma_normalizer,
    normalize,
    make_chained_stem_normalizers,
)
from ledgerlex.operators.text.pos_tagger import (
    PosTagger,
    tagging_accuracy,
    train_tagger,
)
from ledgerlex.operators.text.spans import annotated_spans, span_scores
from ledgerlex.operators.text.stopwords import StopList
from ledgerlex.plans.result import JobResult
from ledgerlex.session import run_concurrently
from ledgerlex.sources.files import write_and_reload, write_and_reload_all

STOP_LANGUAGE = "english"


def _sentence_keys(documents: DataFrame) -> list[str]:
    return [documents.columns[0], "sent_idx"]


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(documents.columns[0], "text")


def _filter_split(annotated: DataFrame, split: str) -> DataFrame:
    return annotated.filter(F.col("split") == split)


def tokenize_corpus(documents: DataFrame, output_dir: str) -> JobResult:
    """Write the sentence table and three token tables, and count their rows per document."""
    id_col = documents.columns[0]
    texts = _select_texts(documents)
    tables = {
        "sentences": tokens.sentence_table(texts),
        "word_tokens": tokens.word_token_table(texts),
        "wordpunct_tokens": tokens.wordpunct_token_table(texts),
        "treebank_tokens": tokens.treebank_token_table(texts),
    }
    saved_tables = write_and_reload_all(documents.sparkSession, tables, output_dir)
    # Include the source documents so that a document with no tokens still gets a row.
    ids_by_table = {
        name: table.select(id_col)
        for name, table in {"": documents, **saved_tables}.items()
    }
    count_exprs = [
        F.count_if(F.col("origin") == name).alias(f"n_{name}") for name in saved_tables
    ]
    return JobResult(
        union_labelled(ids_by_table, "origin").groupBy(id_col).agg(*count_exprs),
        saved_tables,
    )


def compare_stemmers(documents: DataFrame, output_dir: str) -> JobResult:
    """Write the vocabulary with three stems and list the words where Porter and Snowball differ."""
    word_counts = vocabulary.word_counts(
        tokens.word_token_table(_select_texts(documents))
    )
    stems = write_and_reload(vocabulary.with_stems(word_counts), f"{output_dir}/stems")
    return JobResult(vocabulary.stemmer_disagreements(stems), {"stems": stems})


def normalize_sentences(
    documents: DataFrame, stop_words: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Normalize each sentence in three passes, each applied to the output of the previous one.

    Every pass re-tokenizes and removes stop words. The first then applies Porter stemming, the
    second Snowball stemming and the third verb lemmatization.
    """
    keys = _sentence_keys(documents)
    stop_list = StopList(stop_words, STOP_LANGUAGE)

    def apply_pass(
        df: DataFrame,
        input_col: str,
        normalizer: TokenNormalizer,
        output_col: str,
        *keep_cols: str,
    ) -> DataFrame:
        return normalize(
            df, keys, F.col(input_col), stop_list, normalizer, output_col, keep_cols
        )

    texts = _select_texts(documents)
    (porter, snowball), verb_lemmatizer = run_concurrently(
        documents.sparkSession,
        lambda: make_chained_stem_normalizers(
            [porter_stem, snowball_stem], tokens.word_token_table(texts)
        ),
        lambda: make_lemma_normalizer(lexicon, VERB),
    )
    porter_df = apply_pass(
        tokens.sentence_table(texts), "sentence", porter, "after_porter"
    )
    snowball_df = apply_pass(
        porter_df, "after_porter", snowball, "after_snowball", "after_porter"
    )
    return apply_pass(
        snowball_df,
        "after_snowball",
        verb_lemmatizer,
        "after_lemma",
        "after_porter",
        "after_snowball",
    )


def train_pos_tagger(annotated: DataFrame, output_dir: str) -> JobResult:
    """Train a tagger on the train split, then tag and evaluate the test split.

    The model is saved to ``<output_dir>/tagger``.
    """
    train_tagger(_filter_split(annotated, "train"), f"{output_dir}/tagger")
    tagger = PosTagger(annotated.sparkSession, f"{output_dir}/tagger")
    predictions = write_and_reload(
        tagger.retag(_filter_split(annotated, "test")), f"{output_dir}/test_tags"
    )
    accuracy = write_and_reload(tagging_accuracy(predictions), f"{output_dir}/accuracy")
    return JobResult(predictions, {"accuracy": accuracy})


def tag_content_words(
    documents: DataFrame, stop_words: DataFrame, tagset: DataFrame, model_dir: str
) -> DataFrame:
    """Remove stop words, then tag the remaining tokens with ``<model_dir>/tagger``."""
    keys = _sentence_keys(documents)
    tagger = PosTagger(documents.sparkSession, f"{model_dir}/tagger")
    sentences = tokens.sentence_words(_select_texts(documents))
    stop_list = StopList(stop_words, STOP_LANGUAGE)
    tagged = tagger.tag(stop_list.remove_from_sentences(sentences, keys), keys)
    return describe_tags(
        tokens.explode_token_arrays(tagged, keys, token="words", tag="tags"), tagset
    )


def save_entity_models(
    annotated: DataFrame, gazetteer: DataFrame, model_dir: str
) -> None:
    """Train on the train split and save ``<model_dir>/tagger`` and ``<model_dir>/chunker``."""
    train_df = _filter_split(annotated, "train")
    run_concurrently(
        annotated.sparkSession,
        lambda: train_tagger(train_df, f"{model_dir}/tagger"),
        lambda: train_chunker(train_df, gazetteer, f"{model_dir}/chunker"),
    )


def _load_chunker(documents: DataFrame, model_dir: str) -> EntityChunker:
    spark = documents.sparkSession
    return EntityChunker(
        spark, f"{model_dir}/chunker", PosTagger(spark, f"{model_dir}/tagger")
    )


def train_entity_chunker(
    annotated: DataFrame, gazetteer: DataFrame, output_dir: str
) -> JobResult:
    """Train a tagger and a chunker, save them to ``output_dir`` and evaluate on the test split."""
    save_entity_models(annotated, gazetteer, output_dir)
    keys = ["sentence_id"]
    test_df = _filter_split(annotated, "test")
    sentences = test_df.select(*keys, F.col("tokens.word").alias("words"))
    predictions = write_and_reload(
        _load_chunker(annotated, output_dir).entities(sentences, keys),
        f"{output_dir}/test_entities",
    )
    scores = write_and_reload(
        span_scores(predictions, annotated_spans(test_df, keys), keys),
        f"{output_dir}/span_scores",
    )
    return JobResult(predictions, {"span_scores": scores})


def find_named_entities(documents: DataFrame, model_dir: str) -> DataFrame:
    """Tokenize, tag and chunk every sentence with the models saved in ``model_dir``."""
    sentences = tokens.sentence_words(_select_texts(documents))
    return _load_chunker(documents, model_dir).entities(
        sentences, _sentence_keys(documents)
    )


def annotate_corpus(
    documents: DataFrame, tagset: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Write every token to ``output_dir`` with its POS tag, tag description and entity label.

    The models saved in ``model_dir`` run on full sentences, including stop words.
    """
    keys = _sentence_keys(documents)
    sentences = tokens.sentence_words(_select_texts(documents))
    annotated = _load_chunker(documents, model_dir).annotate(sentences, keys)
    with_positions = annotated.withColumn(
        "positions", F.transform("words", lambda _, position: position)
    )
    tokens_df = tokens.explode_token_arrays(
        with_positions, keys, token="words", tag="tags", entity_label="labels"
    )
    columns = *keys, "tok_idx", "token", "tag", "description", "entity_label"
    return write_and_reload(
        describe_tags(tokens_df, tagset).select(*columns), output_dir
    )
