"""Token-level and per-headline jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.text import assemble_document, explode_positions, folded_word, sentences, token_texts
from newslens.operators import entities as E
from newslens.operators.annotate import DEFAULT_MAX_TOKENS, annotate
from newslens.operators.lookup import bounded_broadcast
from newslens.operators.mentions import annotated_articles
from newslens.operators.models import Gazetteer
from newslens.operators.prepare import dedupe_by_key
from newslens.operators.sentiment import classify_sentiment as classify
from newslens.operators.sentiment import score_sentiment as score
from newslens.operators.sentiment import tone_columns
from newslens.sources import lake
from newslens.sources import tables as T

NER_OUTPUT = ("article_id", "text", "source_domain", "date_publish", "language")


def _distinct_articles(spark, root, *cols) -> DataFrame:
    return dedupe_by_key(T.articles(spark, root).select("article_id", *cols))


def _day_rows(spark, root, day, language) -> DataFrame:
    """Records of one crawl day and language from the flat table (the filter
    reaches the Parquet scan)."""
    d = lake.crawl_day(day)
    a = T.articles(spark, root)
    return a.where((F.col("date_crawled") == F.lit(d)) & (F.col("language") == F.lit(language)))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Every headline token with its position and code-point offsets."""
    a = _distinct_articles(spark, root, "title")
    return E.token_rows(a, text="title")


def tag_tokens(spark: SparkSession, root: str, max_tokens: int = DEFAULT_MAX_TOKENS) -> DataFrame:
    """IOB tag of every headline token from the gazetteer."""
    a = _distinct_articles(spark, root, "title")
    ann = annotate(a, text="title", gazetteer=T.gazetteer(spark, root), max_tokens=max_tokens, distinct=True)
    tags = E.tags_from_spans()
    z = F.arrays_zip(F.col("_words").alias("t"), tags.alias("tag"))
    return explode_positions(ann, z, "article_id", pos="position", value="z").select(
        "article_id", F.col("position").cast("int").alias("position"),
        F.col("z.t").alias("token"), F.col("z.tag").alias("tag"),
    )


def _token_vectors(spark, root) -> DataFrame:
    return T.table(spark, root, "token_vectors")


def embed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every headline token with its vector (zeros when the token is unknown)."""
    toks = E.token_rows(_distinct_articles(spark, root, "title"), text="title")
    emb = E.embed_token_rows(toks, _token_vectors(spark, root))
    return emb.select("article_id", "position", "token", "vector")


def _embedding_tagger(spark, root) -> E.EmbeddingTagger:
    return E.EmbeddingTagger(_token_vectors(spark, root), T.table(spark, root, "tag_head"))


def _embedding_tags(spark, root, articles: DataFrame) -> DataFrame:
    """The articles with ``_words`` and ``_tags`` from the embedding route,
    in-row when the vocabulary is within the inline bound; per-token rows
    joined to the vocabulary's tags and regrouped otherwise."""
    tagger = _embedding_tagger(spark, root)
    by_tag, head, dflt = tagger.plan()
    a = articles.withColumn("_words", token_texts("title"))
    if by_tag is not None:
        from newslens.functions.dictionary import token_tags

        return a.withColumn("_tags", token_tags(F.col("_words"), by_tag, dflt, DEFAULT_MAX_TOKENS))
    # Copies of a record share their id, so only one of them is tagged.
    once = dedupe_by_key(articles.select("article_id", "title"))
    tagged = E.tag_token_rows(E.token_rows(once, text="title"), _token_vectors(spark, root), head)
    grouped = tagged.groupBy("article_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "tag"))).alias("_pt")
    ).select("article_id", F.transform("_pt", lambda x: x["tag"]).alias("_tags"))
    return a.join(grouped, "article_id", "left")


def tag_from_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every headline token tagged by the linear head over its vector."""
    t = _embedding_tags(spark, root, _distinct_articles(spark, root, "title"))
    return explode_positions(t, "_tags", "article_id", pos="position", value="tag").select(
        "article_id", F.col("position").cast("int").alias("position"), "tag"
    )


def _embedding_spans(spark, root, articles: DataFrame) -> DataFrame:
    """Articles with ``_spans`` (token ranges) via the embedding route."""
    t = _embedding_tags(spark, root, articles)
    return t.withColumn("_spans", E.chunk_tags(F.coalesce("_tags", F.array().cast("array<string>")))).drop(
        "_tags", "_words"
    )


def chunk_entities(spark: SparkSession, root: str) -> DataFrame:
    """Typed spans merged from embedding-route tags, one row per span."""
    a = _distinct_articles(spark, root, "title")
    s = E.locate_spans(_embedding_spans(spark, root, a), "title")
    return explode_positions(s, "_spans", "article_id", "title", pos="span_index", value="sp").select(
        "article_id", F.col("span_index").cast("int").alias("span_index"),
        F.substring("title", F.col("sp.begin") + 1, F.col("sp.end") - F.col("sp.begin")).alias("name"),
        F.col("sp.type").alias("type"),
        F.col("sp.begin").alias("begin"),
        F.col("sp.end").alias("end"),
    )


def extract_entities_embedding_route(spark: SparkSession, root: str, day=None, language: str = "en") -> DataFrame:
    """Entities of one crawl day and language found through the embedding
    route; one row per record, duplicates kept (tagged in-row per record)."""
    rows = _day_rows(spark, root, day, language)
    j = E.locate_spans(_embedding_spans(spark, root, rows), "title")
    return j.select(
        "article_id", F.col("title").alias("text"), "language",
        E.entity_pairs(E.mentions("title")).alias("entities"),
    )


def classify_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Tone label, class probabilities and score of every distinct article."""
    a = _distinct_articles(spark, root, "title")
    return classify(a, T.lexicon(spark, root), text="title", distinct=True).select(
        "article_id", "label", "probabilities", "score"
    )


def extract_entities(spark: SparkSession, root: str, day=None, language: str = "en") -> DataFrame:
    """Entity lists of every record of one crawl day and language, including
    records without any."""
    rows = _day_rows(spark, root, day, language).withColumnRenamed("title", "text")
    out = E.extract_entities(rows, T.gazetteer(spark, root), text="text")
    return out.select(*NER_OUTPUT, "entities")


def filter_with_entities(spark: SparkSession, root: str, day=None, language: str = "en") -> DataFrame:
    """Records of one crawl day and language whose headline mentions an entity."""
    return E.filter_with_entities(extract_entities(spark, root, day, language)).select("article_id", "text", "entities")


def score_sentiment(spark: SparkSession, root: str, day=None, language: str = "en") -> DataFrame:
    """Headline scores and labelled entity lists for one crawl day and language."""
    ner = extract_entities(spark, root, day, language)
    out = score(ner, T.lexicon(spark, root), text="text")
    return out.select(
        *NER_OUTPUT, "positive", "neutral", "negative", "score", "Predicted_Entity_and_Sentiment"
    )


def token_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and articles of each lower-cased token in English headlines."""
    a = T.articles(spark, root).where(F.col("language") == "en")
    a = dedupe_by_key(a.select("article_id", "title"))
    toks = E.token_rows(a, text="title").select("article_id", F.lower("token").alias("token"))
    return toks.groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("article_id").alias("articles")
    )


def attach_scores(spark: SparkSession, root: str) -> DataFrame:
    """Articles of all days joined by key to tone scores computed separately
    for each distinct titled article."""
    from newslens.operators.align import attach_scores as attach
    from newslens.operators.sentiment import tone_columns, with_tone_sum

    a = T.articles(spark, root)
    titled = dedupe_by_key(a.where(F.col("title").isNotNull()).select("article_id", "title"))
    s = with_tone_sum(titled, T.lexicon(spark, root), text="title", distinct=True)
    t = tone_columns("_s")
    scores = s.select("article_id", *[t[c].alias(c) for c in ("positive", "neutral", "negative", "score")])
    return attach(a.select("article_id", "title"), scores)


def headline_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct article: mentions, tone label and score (a building block
    for custom reports)."""
    return annotated_articles(T.articles(spark, root), T.gazetteer(spark, root), T.lexicon(spark, root))


def _span_names(words: str = "_words", spans: str = "_spans"):
    """The tokens of each span, joined by single spaces."""
    return F.transform(spans, lambda s: F.array_join(F.slice(words, s["first"] + 1, s["last"] - s["first"] + 1), " "))


def description_entity_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """One row per entity mention in the articles' descriptions, with the tone
    of the sentence that it stands in. Sentences of any length are searched whole."""
    a = _distinct_articles(spark, root, "description", "date_crawled", "language")
    cut = sentences(assemble_document("description"))
    rows = explode_positions(a, cut, "article_id", "date_crawled", "language", pos="sentence_index", value="_sentence")
    rows = rows.select("*", "_sentence.text", F.concat_ws(":", "article_id", "sentence_index").alias("_key"))
    ann = annotate(rows, key="_key", text="text", gazetteer=T.gazetteer(spark, root), lexicon=T.lexicon(spark, root),
                   max_tokens=None, distinct=True)
    found = F.arrays_zip(_span_names().alias("name"), F.transform("_spans", lambda s: s["type"]).alias("type"))
    keep = ("article_id", "sentence_index", "date_crawled", "language", "_s")
    m = explode_positions(ann, found, *keep, pos="mention_index", value="m")
    tone = tone_columns("_s")
    return m.select("article_id", "sentence_index", "mention_index", "m.name", "m.type", tone["label"].alias("label"),
                    tone["score"].alias("score"), "date_crawled", "language")


def compare_entity_models(spark: SparkSession, root: str) -> DataFrame:
    """Mentions that the gazetteer and the embedding route agree on, and those
    that only one of them finds, per language and entity type."""
    a = _distinct_articles(spark, root, "title", "language")
    g = annotate(a, text="title", gazetteer=T.gazetteer(spark, root), distinct=True)
    bare = F.transform("_spans", lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last"), s["type"].alias("type")))
    both = _embedding_spans(spark, root, g.select("article_id", "title", "language", bare.cast(E.SPANS_TYPE).alias("_named")))
    both = both.withColumn("_agreed", F.array_intersect("_named", "_spans"))

    def marked(spans, mark):
        return F.transform(spans, lambda s: F.struct(s["type"].alias("type"), F.lit(mark).alias("mark")))

    found = F.concat(marked("_agreed", "both"), marked(F.array_except("_named", "_agreed"), "gazetteer"),
                     marked(F.array_except("_spans", "_agreed"), "embedding"))
    m = explode_positions(both, found, "language", value="m").groupBy("language", F.col("m.type").alias("type"))
    return m.agg(*[F.count_if(F.col("m.mark") == mark).alias(name) for mark, name in (
        ("both", "agreed"), ("gazetteer", "gazetteer_only"), ("embedding", "embedding_only"))])


def missed_entity_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Mentions of each entity that match exactly, and those that match without
    regard to case and possessives. Of names that then are equal, the one with
    the smallest id gets the mention."""
    names = T.table(spark, root, "entity_names").select("entity_id", "name", "type")
    folded = names.select("entity_id", F.array_join(F.transform(F.split("name", " "), folded_word), " ").alias("name"))
    folded = folded.groupBy("name").agg(F.min("entity_id").alias("entity_id"))

    a = _distinct_articles(spark, root, "title")
    exact = annotate(a, text="title", gazetteer=Gazetteer(names), distinct=True).select(
        "article_id", "title", _span_names().alias("_exact"))
    loose = annotate(exact, text="title", gazetteer=Gazetteer(folded.withColumn("type", F.lit("any"))), distinct=True, fold=folded_word)
    loose = loose.withColumn("_words", F.transform("_words", folded_word)).withColumn("_loose", _span_names())

    def marked(found, mark):
        return F.transform(found, lambda n: F.struct(n.alias("name"), F.lit(mark).alias("loose")))

    found = F.concat(marked("_exact", False), marked("_loose", True))
    counts = explode_positions(loose, found, value="m").groupBy("m.name", "m.loose").agg(F.count(F.lit(1)).alias("n"))
    keys = names.select("entity_id", "name", F.lit(False).alias("loose")).unionByName(folded.withColumn("loose", F.lit(True)))
    per_entity = counts.join(bounded_broadcast(keys), ["name", "loose"]).groupBy("entity_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("loose") == mark, F.col("n"))), F.lit(0)).alias(name)
          for mark, name in ((False, "exact_mentions"), (True, "loose_mentions"))])
    return per_entity.join(bounded_broadcast(names), "entity_id").select(
        "entity_id", "name", "type", "exact_mentions", "loose_mentions",
        (F.col("loose_mentions") - F.col("exact_mentions")).alias("gain"))
