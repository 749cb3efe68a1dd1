"""Predefined corpus jobs. Each takes a SparkSession and the directory containing the input Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.llm import language_model, licenses, mixing, packing, quality_rules, warc
from alphaloom.llm.decontamination import measure_contamination
from alphaloom.llm.exact_dedup import DigestIndex
from alphaloom.llm.hard_negatives import mine_hard_negatives
from alphaloom.llm.jaccard_join import JaccardJoin
from alphaloom.llm.positional_index import PositionalIndex
from alphaloom.llm.token_shards import TokenShards
from alphaloom.llm.tokenizing import Encoding, get_tokenizer_path
from alphaloom.llm.weak_labels import QualityClassifier
from alphaloom.llm.whitening import Whitening
from alphaloom.sources.storage import new_scratch_location
from alphaloom.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
PAGES = Table("pages", "page_id bigint, url string, html string")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>, label int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")

LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}

# License names that are reported separately when they match exactly.
BASE_PHRASES = ("mit license", "apache license", "general public license")

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = keep_id AS kept,
       text_sha256
FROM digests
"""

HARD_NEGATIVES_SQL = """
WITH usable AS (
    SELECT vec_id, if(vec_id % 7 = 0, (label + 1) % 10, label) AS label,
           list_transform(embedding, lambda c: floor(256 * c::DOUBLE)) AS x
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda c: isfinite(c))) = len(embedding)
), scores AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS same, list_dot_product(a.x, b.x)::BIGINT AS score
    FROM usable a JOIN usable b ON a.vec_id % 50 = 0 AND a.vec_id != b.vec_id
), positives AS (
    FROM scores WHERE same QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.same AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE (EOS id 0) and pack them into 1,024-token sequences stratified by source."""
    return packing.pack_documents(
        docs,
        Encoding.load(
            docs.sparkSession, get_tokenizer_path("byte_bpe_50k.json"), end_id=0
        ),
    )


def fit_language_rates(
    docs: DataFrame, reviewed_docs: DataFrame, max_rate: float
) -> DataFrame:
    """Fit sampling rates targeting ``LANGUAGE_WEIGHTS``, using ``lang`` as a label only for ``reviewed_docs``.

    Returns the columns of ``mixing.fit_sampling_rates`` and the most probable ``domain``.
    """
    labels = docs.selectExpr("doc_id", "lang AS domain").join(
        reviewed_docs.select("doc_id"), "doc_id", "left_semi"
    )
    classifier = mixing.DomainClassifier.fit(docs, labels, list(LANGUAGE_WEIGHTS))
    mixture = mixing.MixtureConfig(LANGUAGE_WEIGHTS, max_rate=max_rate)
    rates = mixing.fit_sampling_rates(
        classifier.predict(docs), classifier.domains, mixture
    )
    domain_names = F.array(*map(F.lit, classifier.domains)).cast("array<string>")
    top_domain_index = F.array_position("posteriors", F.array_max("posteriors")).cast(
        "int"
    )
    return rates.withColumn("domain", F.element_at(domain_names, top_domain_index))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    pieces = build_training_pieces(DOCUMENTS.load(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return DigestIndex(new_scratch_location(spark, "digests")).add(
        DOCUMENTS.load(spark, data_dir)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and log-bilinear models trained with a 1/7 holdout."""
    docs = DOCUMENTS.load(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = language_model.train(docs.filter(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    scores = model.score(docs).withColumn("held_out", is_held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and failed rules. ``base_failed`` flags short or repetitive documents."""
    evaluated = quality_rules.evaluate_documents(DOCUMENTS.load(spark, data_dir))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["n_words", "repeat_share"])
    ).alias("base_failed")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *metric_cols,
        base_failed,
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication and read each page's record back."""
    archive_dir = new_scratch_location(spark, "warc")
    warc.write_archives(PAGES.load(spark, data_dir), archive_dir)
    return warc.read_archives(archive_dir).select(
        warc.parse_page_id("warc-record-id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("warc-refers-to").alias("refers_to"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact ``BASE_PHRASES`` matches, all matched licenses and the best similarity score."""
    notices = licenses.find_notices(DOCUMENTS.load(spark, data_dir))
    base_matches = F.filter(
        "matches",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(*BASE_PHRASES),
    )
    similarities = F.transform(
        "matches", lambda match: 1 - match["edits"] / F.length(match["phrase"])
    )

    def format_labels(labels_col: str) -> Column:
        return F.concat_ws(",", F.sort_array(F.array_distinct(labels_col)))

    return notices.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weak label and its quality score from a classifier trained only on weak labels."""
    docs = DOCUMENTS.load(spark, data_dir)
    classifier = QualityClassifier.fit(docs)
    return classifier.score(docs).join(classifier.weak_labels.drop("votes"), "doc_id")


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count for the target language mix, preserving corpus size."""
    rates = fit_language_rates(
        DOCUMENTS.load(spark, data_dir), LABELS.load(spark, data_dir), max_rate=4
    )
    return rates.select(
        "doc_id",
        "n_tokens",
        "domain",
        F.array_max("posteriors").alias("posterior"),
        "rate",
        "copies",
    )


def sharded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write word-level BPE ids (EOS id 1) to wavelet shards and read back each document's offset and checksum."""
    shards = TokenShards(new_scratch_location(spark, "tokens"))
    shards.write(
        DOCUMENTS.load(spark, data_dir),
        Encoding.load(spark, get_tokenizer_path("word_bpe_49k.json"), end_id=1),
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and degree, at a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin.prepare(DOCUMENTS.load(spark, data_dir)).classes()


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine three hard negatives for each anchor's top five positives. Anchors are rows with ids divisible by 50.

    To simulate label noise, rows with ids divisible by 7 are relabeled as ``(label + 1) % 10``.
    """
    label = F.when(
        F.col("vec_id") % 7 == 0, (F.col("label").cast("long") + 1) % 10
    ).otherwise(F.col("label"))
    return mine_hard_negatives(
        EMBEDDINGS.load(spark, data_dir).withColumn("label", label),
        F.col("vec_id") % 50 == 0,
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's first four whitened components, with explained variance and fit diagnostics."""
    vectors = EMBEDDINGS.load(spark, data_dir)
    model = Whitening.fit(vectors, n_components=4)
    whitened = model.transform(vectors).withColumn(
        "deviation", model.deviation(F.col("x"))
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (F.col("index") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "index").alias(
            "explained"
        ),
        F.lit(model.identity_error()).alias("identity_error"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matching item ids."""
    index = PositionalIndex.build(
        DOCUMENTS.load(spark, data_dir), new_scratch_location(spark, "postings")
    )
    item_ids_csv = F.concat_ws(
        ",", F.sort_array(F.col("item_ids").cast("array<string>"))
    )
    return measure_contamination(index, BENCHMARK.load(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
