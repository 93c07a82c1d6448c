"""Corpus queries over ``speeches``, ``documents``, ``tagged_sentences`` and the word lists."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlex.functions import stemming
from ledgerlex.operators.text import (
    boundaries,
    entities,
    lemmas,
    lookup_tagger,
    normalize,
    pos_tagger,
    spans,
    tag_rules,
    tokens,
    vocabulary,
)
from ledgerlex.operators.text.stopwords import StopList
from ledgerlex.plans.text import jobs
from ledgerlex.sources.literals import create_small_df
from ledgerlex.sources.parallelism import partition_by_id
from ledgerlex.sources.scratch import create_scratch_folder
from ledgerlex.sources.tables import load_corpus, load_table

_SENTENCE = ("speech_id", "sent_idx")


def _load_speeches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_corpus(spark, data_dir, "speeches").select("speech_id", "text")


def _tokens_by_speech(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens.word_token_table(
        partition_by_id(_load_speeches(spark, data_dir), "speech_id")
    )


def _load_annotated_sentences(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    sentences = load_corpus(spark, data_dir, "tagged_sentences")
    return sentences if split is None else sentences.filter(F.col("split") == split)


def _fit_lookup_tagger(
    spark: SparkSession, data_dir: str
) -> lookup_tagger.LookupTagger:
    return lookup_tagger.LookupTagger.fit(
        _load_annotated_sentences(spark, data_dir, "train")
    )


def _lookup_tagged_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _fit_lookup_tagger(spark, data_dir)
        .tag(word_tokens(spark, data_dir))
        .drop("is_unseen")
    )


def _train_entity_models(spark: SparkSession, data_dir: str) -> str:
    model_dir = create_scratch_folder(spark, "chunker")
    gazetteer = load_table(spark, data_dir, "gazetteer")
    jobs.save_entity_models(
        _load_annotated_sentences(spark, data_dir), gazetteer, model_dir
    )
    return model_dir


def _normalize_sentences(
    spark: SparkSession, data_dir: str, reducer: normalize.TokenNormalizer
) -> DataFrame:
    stop_list = StopList(load_table(spark, data_dir, "stop_words"), jobs.STOP_LANGUAGE)
    sentences = split_sentences(spark, data_dir)
    return normalize.normalize(
        sentences, _SENTENCE, F.col("sentence"), stop_list, reducer, "normalized"
    )


# Sentences and tokens


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each speech into sentences, preserving punctuation and order."""
    return tokens.sentence_table(_load_speeches(spark, data_dir))


def learned_sentence_splitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split speeches into sentences using abbreviations and sentence starters learned from them."""
    speeches = _load_speeches(spark, data_dir)
    model = boundaries.learn_boundaries(speeches)
    return boundaries.split_sentences(speeches, ["speech_id"], model)


def learned_boundary_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the splitter's learned abbreviations and sentence starters for inspection."""
    model = boundaries.learn_boundaries(_load_speeches(spark, data_dir))
    abbreviations = model.abbreviations.select(F.lit("abbreviation").alias("kind"), "*")
    return abbreviations.union(model.starters.select(F.lit("starter"), "*"))


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each sentence, treating punctuation and clitics as separate tokens."""
    return tokens.word_token_table(_load_speeches(spark, data_dir))


def treebank_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply Treebank tokenization to each speech, without sentence splitting."""
    return tokens.treebank_token_table(_load_speeches(spark, data_dir))


def wordpunct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each speech into runs of word characters and runs of punctuation."""
    return tokens.wordpunct_token_table(_load_speeches(spark, data_dir))


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document on whitespace."""
    documents = load_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return tokens.whitespace_token_table(documents)


def tokenize_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sentence table and three token tables, and count their rows per speech."""
    return jobs.tokenize_corpus(
        _load_speeches(spark, data_dir), create_scratch_folder(spark, "tokens")
    ).table


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each speech and remove the stop words for its language."""
    with_lang = tokens.word_token_table(load_corpus(spark, data_dir, "speeches"))
    return (
        StopList(load_table(spark, data_dir, "stop_words"))
        .remove_from(with_lang)
        .drop("lang")
    )


# Vocabulary, stems and lemmas


def alphabetic_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total count and document frequency of each lowercased alphabetic word."""
    words = tokens.alpha_tokens(_tokens_by_speech(spark, data_dir))
    return vocabulary.dispersion(words, "speech_id", "token").toDF(
        "word", "n", "n_speeches"
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count and approximate distinct word count per language."""
    return vocabulary.approx_vocabulary_size(
        load_corpus(spark, data_dir, "documents"), "lang"
    )


def porter_stem_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct token with its Porter stem and frequency."""
    return vocabulary.stem_index(word_tokens(spark, data_dir), stemming.porter_stem)


def snowball_stem_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct token with its English Snowball stem and frequency."""
    return vocabulary.stem_index(word_tokens(spark, data_dir), stemming.snowball_stem)


def regexp_stem_index(
    spark: SparkSession,
    data_dir: str,
    endings: Sequence[str] = stemming.REGEXP_STEM_SUFFIXES,
    min_length: int = stemming.REGEXP_STEM_MIN_LENGTH,
) -> DataFrame:
    """Count each distinct token and stem it by stripping the longest suffix in ``endings``."""
    stemmer = partial(stemming.regexp_stem, endings=endings, min_length=min_length)
    return vocabulary.stem_index(word_tokens(spark, data_dir), stemmer)


def pattern_stem_conflations(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "^re|ing$|s$|e$|able$",
    min_length: int = stemming.REGEXP_STEM_MIN_LENGTH,
) -> DataFrame:
    """Find distinct words that share a regex stem, excluding stop words case-insensitively."""
    stop_words = load_table(spark, data_dir, "stop_words")
    stop_list = StopList(stop_words, jobs.STOP_LANGUAGE, case_sensitive=False)
    stemmer = partial(stemming.pattern_stem, pattern=pattern, min_length=min_length)
    stem_index = vocabulary.stem_index(word_tokens(spark, data_dir), stemmer)
    return vocabulary.find_stem_conflations(stop_list.remove_from(stem_index))


def compare_stemmers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stemmed vocabulary and list the words where Porter and Snowball differ."""
    return jobs.compare_stemmers(
        _load_speeches(spark, data_dir), create_scratch_folder(spark, "stems")
    ).table


def lemmatize_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each word as a noun, a verb, an adjective and an adverb."""
    word_counts = vocabulary.word_counts(word_tokens(spark, data_dir))
    return vocabulary.with_lemmas(word_counts, load_table(spark, data_dir, "lexicon"))


def vocabulary_size_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each stemmer and lemmatizer reduces the alphabetic vocabulary."""
    word_counts = vocabulary.word_counts(
        tokens.alpha_tokens(word_tokens(spark, data_dir))
    )
    return vocabulary.vocabulary_reduction_by_method(
        word_counts, load_table(spark, data_dir, "lexicon")
    )


def porter_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each sentence with stop word removal and Porter stemming."""
    normalizer = normalize.make_stem_normalizer(
        stemming.porter_stem, word_tokens(spark, data_dir)
    )
    return _normalize_sentences(spark, data_dir, normalizer)


def snowball_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each sentence with stop word removal and Snowball stemming."""
    normalizer = normalize.make_stem_normalizer(
        stemming.snowball_stem, word_tokens(spark, data_dir)
    )
    return _normalize_sentences(spark, data_dir, normalizer)


def lemma_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each sentence with stop word removal and verb lemmatization."""
    lexicon = load_table(spark, data_dir, "lexicon")
    return _normalize_sentences(
        spark, data_dir, normalize.make_lemma_normalizer(lexicon, lemmas.VERB)
    )


def normalize_sentences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each sentence in three chained passes: Porter, Snowball and verb lemmatization."""
    stop_words = load_table(spark, data_dir, "stop_words")
    lexicon = load_table(spark, data_dir, "lexicon")
    return jobs.normalize_sentences(
        _load_speeches(spark, data_dir), stop_words, lexicon
    )


def tag_aware_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each token using the part of speech assigned by the lookup tagger."""
    tagged = _lookup_tagged_tokens(spark, data_dir)
    with_pos = tagged.withColumn("pos", lemmas.pos_of_tag(F.col("tag")))
    lemmatizer = lemmas.Lemmatizer(load_table(spark, data_dir, "lexicon"))
    return lemmatizer.lemmatize(with_pos, F.lower("token"), F.col("pos"), "lemma")


# Parts of speech


def fit_tag_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tag for each word and suffix in the train split."""
    return lookup_tagger.fit_tag_tables(
        _load_annotated_sentences(spark, data_dir, "train")
    )


def lookup_pos_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each token by word lookup, word shape and suffix, and add the tag description."""
    tagset = load_table(spark, data_dir, "tagset")
    return lookup_tagger.describe_tags(_lookup_tagged_tokens(spark, data_dir), tagset)


def lookup_tagger_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lookup tagger's confusion matrix on the test split."""
    return _fit_lookup_tagger(spark, data_dir).confusion(
        _load_annotated_sentences(spark, data_dir, "test")
    )


def learn_tag_context_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten context rules that best correct the lookup tagger, in application order."""
    train_df = _load_annotated_sentences(spark, data_dir, "train")
    rules = tag_rules.learn_context_rules(train_df, _fit_lookup_tagger(spark, data_dir))
    return create_small_df(spark, rules, tag_rules.RULES_SCHEMA)


def corrected_pos_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each token with the lookup tagger, then correct the tags with learned context rules."""
    tagger = _fit_lookup_tagger(spark, data_dir)
    rules = tag_rules.learn_context_rules(
        _load_annotated_sentences(spark, data_dir, "train"), tagger
    )
    tagged = tagger.tag(_tokens_by_speech(spark, data_dir))
    return tag_rules.apply_context_rules(tagged, _SENTENCE, rules)


def train_pos_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the context-aware tagger, and return its predictions on the test split."""
    return jobs.train_pos_tagger(
        _load_annotated_sentences(spark, data_dir),
        create_scratch_folder(spark, "tagger"),
    ).table


def pos_tagging_job(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Tag the non-stop words in the speeches, training a tagger if no saved one is given."""
    if models is None:
        models = create_scratch_folder(spark, "tagger")
        pos_tagger.train_tagger(
            _load_annotated_sentences(spark, data_dir, "train"), f"{models}/tagger"
        )
    stop_words = load_table(spark, data_dir, "stop_words")
    tagset = load_table(spark, data_dir, "tagset")
    return jobs.tag_content_words(
        _load_speeches(spark, data_dir), stop_words, tagset, models
    )


# Named entities


def gazetteer_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every mention of a person, place or organization listed in the gazetteer."""
    sentences = tokens.sentence_words(_load_speeches(spark, data_dir))
    gazetteer = load_table(spark, data_dir, "gazetteer")
    return entities.extract_gazetteer_entities(sentences, _SENTENCE, gazetteer)


def entity_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions and distinct speeches for each gazetteer entity."""
    mentions = gazetteer_entities(spark, data_dir)
    counts = vocabulary.dispersion(mentions, "speech_id", "entity", "kind")
    return counts.toDF("entity", "kind", "mentions", "n_speeches")


def numeric_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract dates, times, monetary amounts and percentages from the speeches."""
    return entities.extract_numeric_entities(
        tokens.sentence_words(_load_speeches(spark, data_dir)), _SENTENCE
    )


def proper_name_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract proper noun spans and classify them by gazetteer, title or company suffix."""
    tagged = _lookup_tagged_tokens(spark, data_dir)
    gazetteer = load_table(spark, data_dir, "gazetteer")
    return entities.extract_proper_name_entities(tagged, _SENTENCE, gazetteer)


def annotated_entity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the hand-annotated entity labels to typed spans."""
    annotated = load_table(spark, data_dir, "tagged_sentences")
    return spans.annotated_spans(annotated, ["sentence_id", "split"])


def named_entity_job(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Extract named entities from the speeches, training models if no saved ones are given."""
    models = models or _train_entity_models(spark, data_dir)
    return jobs.find_named_entities(_load_speeches(spark, data_dir), models)


def annotate_corpus_job(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Write every token in the speeches with its predicted POS tag and entity label."""
    models = models or _train_entity_models(spark, data_dir)
    tagset = load_table(spark, data_dir, "tagset")
    path = path or create_scratch_folder(spark, "annotated")
    return jobs.annotate_corpus(_load_speeches(spark, data_dir), tagset, models, path)
